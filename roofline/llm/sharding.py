"""Sharding by jump consistent hashing (Lamping and Veach, 2014).

A row's shard follows from its key and the number of shards alone. When a
shard is appended, about one row in n + 1 moves, always into the new shard.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .common import read_table, stored

#: Rows of a shard are numbered inside this many buckets, then shifted by the
#: rows of the buckets before, so that no task sorts a whole shard.
BUCKETS = 4_096


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard (0 to ``shards`` - 1) of each unsigned 64-bit key."""
    key = keys.astype(np.uint64).copy()
    shard = np.zeros(len(key), np.int64)
    jump = np.zeros(len(key), np.int64)
    live = np.arange(len(key))
    with np.errstate(over="ignore"):
        while len(live):
            shard[live] = jump[live]
            key[live] = key[live] * np.uint64(2862933555777941757) + np.uint64(1)
            step = float(1 << 31) / ((key[live] >> np.uint64(33)).astype(np.float64) + 1)
            jump[live] = ((shard[live] + 1) * step).astype(np.int64)
            live = live[jump[live] < shards]
    return shard


def shard_of(key: Column, shards: int) -> Column:
    """Column form of ``jump_hash`` over a hash of ``key``, stable across runs."""

    @F.pandas_udf("int")
    def jump(hashed: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashed.to_numpy(np.int64).view(np.uint64), shards))

    return jump(F.xxhash64(key))


def assign_shards(docs: DataFrame, shards: int) -> DataFrame:
    """Shard and place of each row of ``docs`` by its doc_id.

    Returns doc_id, size (UTF-8 bytes of the text plus 1; a null text has
    none), text_crc32, shard, slot (gapless from 0 within the shard) and
    grown_shard, the shard once one more is appended. Rows with a null doc_id
    share one key; repeated rows go to the same shard, each with its own slot;
    other columns are ignored.
    """
    text = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    rows = stored(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            shard_of(F.col("doc_id").cast("long"), shards).alias("shard"),
            shard_of(F.col("doc_id").cast("long"), shards + 1).alias("grown_shard"),
            F.pmod(F.xxhash64("doc_id", F.crc32(text)), F.lit(BUCKETS)).alias("bucket"),
        ),
        "shards",
    )
    # Shards x BUCKETS rows at most.
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = (
        rows.groupBy("shard", "bucket")
        .count()
        .select("shard", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    )
    inside = Window.partitionBy("shard", "bucket").orderBy("doc_id", "text_crc32", "size")
    return (
        rows.withColumn("slot", F.row_number().over(inside) - 1)
        .join(first, ["shard", "bucket"])
        .select(
            "doc_id", "size", "text_crc32", "shard",
            (F.col("first") + F.col("slot")).alias("slot"), "grown_shard",
        )
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document dealt into eight shards by its key."""
    return assign_shards(read_table(spark, folder, "documents"), 8).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
