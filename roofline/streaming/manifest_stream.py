"""The heights job driven by a stream of manifest appends.

The manifest is an append-only folder of Parquet files with one ``nl_name``
column; each file appended by the ingest job becomes part of a micro-batch.
Every micro-batch runs the heights job for its distinct names. The heights
job skips finished names and records a name only once its outputs are complete, so a batch replayed after a failure, or a name appended
twice, adds nothing. Progress (which manifest files were consumed) lives in
the stream's checkpoint folder; a restarted stream continues from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roofline.plans.heights import run_heights

MANIFEST_SCHEMA = "nl_name STRING"


def start_heights_stream(spark: SparkSession, folder: str, manifest_dir: str,
                         out_dir: str, checkpoint: str,
                         available_now: bool = True,
                         interval: str = "1 minute") -> StreamingQuery:
    """Start the stream; with ``available_now`` it stops once caught up.

    ``folder`` holds the static tables, ``manifest_dir`` the appended
    manifest files, ``out_dir`` the job outputs and ``checkpoint`` the stream
    progress (both on shared storage on a cluster).
    """
    names = spark.readStream.schema(MANIFEST_SCHEMA).parquet(manifest_dir)

    def process(batch: DataFrame, batch_id: int) -> None:
        run_heights(batch.sparkSession, folder, out_dir, names=batch.select("nl_name").distinct())

    w = names.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime=interval)
    return w.start()
