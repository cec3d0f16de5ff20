"""Helpers shared by the corpus operators."""

from __future__ import annotations

import ctypes
import gc

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roofline.session import new_run_dir, ship_package

#: A word is a run of anything but ASCII white space. ``bytes.split()`` finds
#: the same runs.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Cuts the lineage, so a lost executor never sends work back past this
    point, and gives the planner the true size, so that it broadcasts the
    table in later joins only below its threshold.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def release_memory() -> None:
    """Give freed memory back to the system.

    Python workers outlive their tasks. What they keep for later use would
    count against the memory of stages that run no Python at all.
    """
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only GNU systems have it
    if trim is not None:
        trim(0)


def map_batches(df: DataFrame, function, schema: str) -> DataFrame:
    """``mapInArrow`` with this package importable on the executors."""

    def run(batches):
        try:
            yield from function(batches)
        finally:
            release_memory()

    ship_package(df.sparkSession)
    return df.mapInArrow(run, schema)


def slices(batch: pa.RecordBatch, column: str, most_bytes: int = 4 << 20):
    """Cut an Arrow batch into runs of rows of about ``most_bytes`` of text.

    Keeps the memory of a task bounded when a batch holds many long texts. A
    single text longer than that comes alone.
    """
    size = pc.binary_length(batch.column(column)).fill_null(0).to_pylist()
    first = total = 0
    for i, n in enumerate(size):
        if total and total + n > most_bytes:
            yield batch.slice(first, i - first)
            first, total = i, 0
        total += n
    if first < len(size):
        yield batch.slice(first)


def text_bytes(column: str = "text"):
    """The text as UTF-8 bytes; null counts as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def grouped(batches, *on: str):
    """Groups of rows with equal values in the columns ``on``, from a stream sorted by them."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(c).to_numpy(zero_copy_only=False) for c in on], 1)
        bounds = np.flatnonzero((keys[1:] != keys[:-1]).any(1)) + 1
        for start, stop in zip([0, *bounds], [*bounds, len(keys)]):
            if held and (keys[start] != last).any():
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
            last = keys[start]
    if held:
        yield pa.Table.from_batches(held)


def block_pairs(rows: DataFrame, buckets: DataFrame, on: list[str], node: str, block: int) -> DataFrame:
    """Deal the rows of each bucket so that any two of them meet in one group.

    ``buckets`` has the columns ``on`` and ``held``, the rows of the bucket. A
    bucket of more than ``block`` rows is cut into blocks, and each pair of
    blocks is a group of its own, so no group exceeds about twice ``block``
    rows. Adds ``meeting``, the group, and ``side``: 0 and 1 are compared with
    each other, 2 among themselves. The result is partitioned and sorted by
    ``meeting``.
    """
    blocks = F.ceil(F.col("held") / F.lit(block)).cast("int")
    own = F.pmod(F.xxhash64(F.lit(1), node), F.col("blocks")).cast("int")
    dealt = (
        rows.join(buckets, on)
        .withColumn("blocks", blocks)
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("meeting", F.xxhash64(*on, F.least("own", "other"), F.greatest("own", "other")))
        .withColumn(
            "side", F.when(F.col("own") == F.col("other"), 2).when(F.col("own") < F.col("other"), 0).otherwise(1)
        )
        .drop("held", "blocks", "own", "other")
    )
    return dealt.repartition("meeting").sortWithinPartitions("meeting")
