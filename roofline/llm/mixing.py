"""Mixing sources to target weights by hash thresholds.

Documents are taken in the order of a hash of their id, as many as fit the
budget of their source. The threshold is found without sorting: sizes are
summed by source and hash bucket, and only the bucket in which the budget runs
out is split again, until it holds a single hash. Only DataFrame operations
are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import WORD, read_table, stored

WEIGHTS = (5, 2, 1)
#: Each level splits the boundary bucket into 2 ** LEVEL_BITS buckets.
LEVEL_BITS = 12
HASH_BITS = 60


def hash_of(doc_id: Column) -> Column:
    return F.shiftrightunsigned(F.xxhash64(doc_id), 64 - HASH_BITS)


def source_targets(sizes: DataFrame, weights, share: float, most: float) -> DataFrame:
    """One row per source: source, source_size and target.

    All sources together get ``share`` times the size of all documents, split
    by weight; weights repeat over the sources in code-point order, null last.
    A target stops at ``most`` times the size of its source and the excess goes
    to the others by weight, until none is above its limit.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    # Sources whose limit is lowest for their weight reach it first.
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), F.col("place"))
    table = F.array(*[F.lit(float(w)) for w in weights])
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("place", F.row_number().over(by_name))
        .withColumn("weight", F.get(table, (F.col("place") - 1) % len(weights)))
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("budget", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn(
            "level",
            (F.col("budget") - F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
            / F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing)),
        )
        .withColumn("full", F.col("limit") <= F.col("level") * F.col("weight"))
        # The level of the first source that stays below its limit holds for all others.
        .withColumn("common", F.max(F.when(~F.col("full"), F.col("level"))).over(everything))
        .select(
            "source",
            "source_size",
            F.when(F.col("full"), F.col("limit")).otherwise(F.col("common") * F.col("weight")).alias("target"),
        )
    )


def row_hash() -> Column:
    """Decides which documents of a source are taken; null ids are told apart by their texts."""
    return F.when(F.col("doc_id").isNull(), hash_of(F.col("text"))).otherwise(hash_of(F.col("doc_id")))


def source_cuts(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` with ``whole`` (times every document is taken) and ``below``.

    Documents whose hash is under ``below`` are taken once more. The last one
    is taken if that brings the source nearer to its target.
    """
    open_ = targets.withColumn(
        "whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    ).select(
        "*",
        (F.col("target") - F.col("whole") * F.col("source_size")).alias("rest"),
        F.lit(0).cast("long").alias("prefix"),
    )
    done = None
    for used in range(LEVEL_BITS, HASH_BITS + 1, LEVEL_BITS):
        shift = HASH_BITS - used
        prefix = F.shiftright("hash", shift)
        narrow = open_.select(F.col("source").alias("of"), F.col("prefix").alias("under"))
        buckets = (
            sizes.join(
                narrow,
                F.col("source").eqNullSafe(F.col("of"))
                & (F.shiftright("hash", shift + LEVEL_BITS) == F.col("under")),
            )
            .groupBy("source", prefix.alias("bucket"))
            .agg(F.sum("size").alias("held"), F.min("hash").alias("low"), F.max("hash").alias("high"))
        )
        # At most 2 ** LEVEL_BITS rows for each source.
        before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
        buckets = buckets.select(
            F.col("source").alias("of"), "bucket", "held", "low", "high",
            F.coalesce(F.sum("held").over(before), F.lit(0)).alias("before"),
        )
        boundary = stored(
            open_.join(
                buckets,
                F.col("source").eqNullSafe(F.col("of"))
                & (F.col("before") <= F.col("rest"))
                & (F.col("rest") < F.col("before") + F.col("held")),
                "left",
            ).withColumn("left_over", F.col("rest") - F.col("before")),
            "mix-level",
        )
        single = F.col("bucket").isNull() | (F.col("low") == F.col("high")) | F.lit(shift == 0)
        ended = boundary.where(single).select(
            "source", "source_size", "target", "whole",
            # No boundary: the rest is nought, or rounding put it at the very end.
            F.when(F.col("bucket").isNull(), F.when(F.col("rest") > 0, F.lit(1 << HASH_BITS)).otherwise(0))
            .when(2 * F.col("left_over") >= F.col("held"), F.col("high") + 1)
            .otherwise(F.col("low"))
            .cast("long")
            .alias("below"),
        )
        done = ended if done is None else done.unionByName(ended)
        open_ = boundary.where(~single).select(
            "source", "source_size", "target", "whole",
            F.col("left_over").alias("rest"), F.col("bucket").alias("prefix"),
        )
        if open_.isEmpty():
            break
    return stored(done, "mix-cuts")


def copies() -> Column:
    """How often a row with columns hash, whole and below is taken."""
    return F.col("whole") + (F.col("hash") < F.col("below")).cast("long")


def mix(docs: DataFrame, weights=WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """What the mix takes of each row of ``docs``.

    Returns doc_id, size (words), source_size, target and taken (words, repeats
    counted). A null text has size 0; null sources form one source, placed
    last; rows with equal ids are taken together, null ids if their texts are equal. Other columns are ignored.
    """
    sizes = stored(
        docs.select(
            F.col("doc_id"), F.col("source"), row_hash().alias("hash"),
            F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ),
        "mix-sizes",
    )
    cuts = source_cuts(sizes, source_targets(sizes, weights, share, most)).withColumnRenamed("source", "of")
    return sizes.join(cuts, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * copies()).alias("taken")
    )


def mixed_documents(docs: DataFrame, weights=WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The mix itself: rows of ``docs``, repeated as often as they are taken.

    Documents without a word add nothing to a mix and are left out.
    """
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = stored(docs.select("source", row_hash().alias("hash"), size.alias("size")), "mix-sizes")
    cuts = source_cuts(sizes, source_targets(sizes, weights, share, most)).select(
        F.col("source").alias("of"), "whole", "below"
    )
    rows = docs.select(F.struct("*").alias("row"), row_hash().alias("hash"))
    return (
        rows.where(F.col("row.text").rlike(r"[^\x20\x09-\x0D]"))
        .join(cuts, F.col("row.source").eqNullSafe(F.col("of")))
        .select("row", F.explode(F.array_repeat(F.lit(0), copies().cast("int"))).alias("copy"))
        .select("row.*")
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """All documents mixed to the target weights of their sources."""
    return mix(read_table(spark, folder, "documents"))
