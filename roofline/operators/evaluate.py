"""Comparison of estimated and measured building heights.

Measured height (truth) is roof level minus ground level. A pair is a
footprint with both truth and estimate. The error percentage
``|(| |truth| - |estimate| |) / truth| * 100`` is NULL when truth is 0; the
filtered pairs are those with an error percentage in [0, 100]. RMSE is reported
over all pairs (as the evaluation job does) and over the filtered pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roofline.operators.ordering import ordinal

# Class bins of the three class maps (upper bounds, inclusive).
BINS_HEIGHT_DIFFERENCE = (-4.0, -3.0, -2.0, -1.0, 0.0, 1.0, 2.0, 3.0, 4.0, 5.0)
BINS_ABSOLUTE_DIFFERENCE = (0.5, 1.0, 1.5, 2.5, 3.0, 4.0)
BINS_ERROR_PERCENTAGE = (1.0, 5.0, 10.0, 25.0, 50.0, 100.0)


def truth(dak="dd_h_dak_m", maaiveld="h_maaiveld") -> Column:
    return F.col(dak) - F.col(maaiveld)


def error_percentage(t: Column, e: Column) -> Column:
    return F.abs(F.try_divide(F.abs(F.abs(t) - F.abs(e)), t)) * 100.0


def pairs(estimates: DataFrame, truths: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows with both ``truth`` and ``mean_value``, plus derived differences."""
    keys = list(keys)
    j = estimates.join(truths, keys).filter(
        F.col("truth").isNotNull() & F.col("mean_value").isNotNull()
    )
    return j.select(
        *[c for c in j.columns],
        error_percentage(F.col("truth"), F.col("mean_value")).alias("error_percentage"),
        (F.col("truth") - F.col("mean_value")).alias("height_difference"),
        F.abs(F.col("truth") - F.col("mean_value")).alias("absolute_difference"),
    )


def filtered(p: DataFrame) -> DataFrame:
    return p.filter(F.col("error_percentage").between(0.0, 100.0))


def rmse(t: Column, e: Column) -> Column:
    return F.sqrt(F.avg(F.pow(t - e, 2)))


def rmse_by(p: DataFrame, group: Sequence[str]) -> DataFrame:
    return p.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        rmse(F.col("truth"), F.col("mean_value")).alias("rmse"),
    )


def class_of(v: Column, bins: Sequence[float]) -> Column:
    """Number of bins the value is strictly greater than (0 = lowest class)."""
    arr = F.array(*[F.lit(float(b)) for b in bins])
    return F.size(F.filter(arr, lambda b: v > b))


def class_counts(p: DataFrame, value: str, bins: Sequence[float],
                 group: Sequence[str] = ("nl_name",)) -> DataFrame:
    """Counts per class with the class bounds (NULL at the open ends)."""
    arr = F.array(*[F.lit(float(b)) for b in bins])
    c = p.select(*group, class_of(F.col(value), bins).alias("class"))
    agg = c.groupBy(*group, "class").agg(F.count(F.lit(1)).alias("n"))
    return agg.select(
        *group,
        F.col("class").cast("int").alias("class"),
        F.when(F.col("class") > 0, F.get(arr, F.col("class") - 1)).alias("lower"),
        F.when(F.col("class") < len(bins), F.get(arr, F.col("class"))).alias("upper"),
        "n",
    )


def null_report(estimates: DataFrame, truths: DataFrame, keys: Sequence[str]) -> DataFrame:
    keys = list(keys)
    j = estimates.join(truths, keys)
    nt = F.col("truth").isNull()
    ne = F.col("mean_value").isNull()
    return j.groupBy("nl_name").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(nt).alias("n_null_truth"),
        F.count_if(ne).alias("n_null_estimate"),
        F.count_if(nt & ne).alias("n_null_both"),
        F.count_if(~nt & ~ne).alias("n_pairs"),
    )


def comparison_series(fp: DataFrame) -> DataFrame:
    """Filtered pairs numbered 1..n per name by (sheet, fid, identificatie)."""
    s = fp.select(
        "nl_name", "sheet", "fid", "identificatie",
        F.col("truth"), F.col("mean_value").alias("estimate"),
        "error_percentage", "height_difference",
    )
    return ordinal(s, ["sheet", "fid", "identificatie"], ["nl_name"], name="idx")


def overall(p: DataFrame) -> DataFrame:
    """One row: RMSE over all pairs and over the filtered pairs."""
    ok = F.col("error_percentage").between(0.0, 100.0)
    sq = F.pow(F.col("truth") - F.col("mean_value"), 2)
    return p.agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.sqrt(F.avg(sq)).alias("rmse_all"),
        F.count_if(ok).alias("n_filtered"),
        F.sqrt(F.avg(F.when(ok, sq))).alias("rmse_filtered"),
        F.count_if(F.col("truth") == 0).alias("n_truth_zero"),
    )


def summary_by(p: DataFrame, group: Sequence[str]) -> DataFrame:
    """Pairs, RMSE over all pairs and over filtered pairs, per group."""
    ok = F.col("error_percentage").between(0.0, 100.0)
    sq = F.pow(F.col("truth") - F.col("mean_value"), 2)
    return p.groupBy(*group).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.sqrt(F.avg(sq)).alias("rmse_all"),
        F.count_if(ok).alias("n_filtered"),
        F.sqrt(F.avg(F.when(ok, sq))).alias("rmse_filtered"),
    )
