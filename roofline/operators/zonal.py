"""Zonal statistics: per-footprint mean of the height raster.

Spans of a footprint are joined with the height-raster line of their row on
``(nl_name, row)``; each span reduces its slice of the line to a sum, a valid
count and a zero count, and a partial+final aggregation per footprint gives
the mean. Cells with value 0 (the raster's nodata tag) and missing cells are
left out of the mean.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _slice(sp: DataFrame, lines: DataFrame) -> DataFrame:
    j = sp.join(lines, ["nl_name", "row"])
    return j.withColumn("_seg", F.slice("chm", F.col("c0") + 1, F.col("c1") - F.col("c0") + 1))


def zonal_mean(footprints: DataFrame, sp: DataFrame, lines: DataFrame,
               keys: Sequence[str]) -> DataFrame:
    """``keys..., mean_value, n_cells, n_zero`` for every footprint row.

    ``keys`` must include ``nl_name``; ``sp`` are the footprints' spans,
    ``lines`` the height-raster lines (``nl_name, row, chm``). Footprints
    without covered cells keep a row with NULL mean and zero counts.
    """
    keys = list(keys)
    s = _slice(sp, lines)
    valid = F.filter("_seg", lambda v: v.isNotNull() & (v != 0))
    per = s.select(
        *keys,
        F.aggregate(valid, F.lit(0.0), lambda a, v: a + v.cast("double")).alias("s"),
        F.size(valid).alias("n"),
        F.size(F.filter("_seg", lambda v: v == 0)).alias("z"),
    )
    agg = per.groupBy(*keys).agg(
        F.sum("s").alias("_s"),
        F.sum("n").cast("bigint").alias("n_cells"),
        F.sum("z").cast("bigint").alias("n_zero"),
    )
    out = footprints.select(*keys).join(agg, keys, "left")
    return out.select(
        *keys,
        F.when(F.col("n_cells") > 0, F.col("_s") / F.col("n_cells")).alias("mean_value"),
        F.coalesce("n_cells", F.lit(0)).cast("bigint").alias("n_cells"),
        F.coalesce("n_zero", F.lit(0)).cast("bigint").alias("n_zero"),
    )


def covered_cells(sp: DataFrame, lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys..., row, col, chm`` for every covered cell."""
    keys = list(keys)
    s = _slice(sp, lines)
    return s.select(*keys, "row", "c0", F.posexplode("_seg").alias("k", "chm")).select(
        *keys, "row", (F.col("c0") + F.col("k")).cast("int").alias("col"), "chm"
    )
