"""Height raster (canopy/height model): surface minus filled terrain.

Computed line by line: each surface line is joined with the filled terrain
line of the same name and row, and ``zip_with`` subtracts them in FLOAT, so the
raster is never exploded into cells for the computation itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roofline.operators import raster as R

# Heights outside this range are set to 0 (negative or implausibly tall).
MAX_HEIGHT = 1000.0


def clamp(d: Column) -> Column:
    """NaN -> NULL; below 0 or above the maximum -> 0; else unchanged."""
    return (
        F.when(F.isnan(d), F.lit(None).cast("float"))
        .when((d < 0) | (d > MAX_HEIGHT), F.lit(0.0).cast("float"))
        .otherwise(d)
        .cast("float")
    )


def chm_lines(names: DataFrame, raster_meta: DataFrame, raster_line: DataFrame,
              filled: DataFrame) -> DataFrame:
    """``nl_name, row, chm`` lines for ``names`` (one column ``nl_name``).

    Surface values are used raw (their nodata is not masked); the output grid
    is the surface grid.
    """
    dsm = raster_line.filter(F.col("coverage") == R.DSM).join(
        names.select("nl_name"), "nl_name", "left_semi"
    )
    t = filled.select("nl_name", "row", F.col("vals").alias("_t"))
    j = dsm.select("nl_name", "row", F.col("vals").alias("_s")).join(
        t, ["nl_name", "row"], "left"
    )
    chm = F.when(
        F.col("_t").isNull(), F.transform("_s", lambda s: F.lit(None).cast("float"))
    ).otherwise(
        F.slice(F.zip_with("_s", "_t", lambda s, tv: clamp(s - tv)), 1, F.size("_s"))
    )
    return j.select("nl_name", "row", chm.alias("chm"))


def on_surface_grid(raster_meta: DataFrame, filled: DataFrame) -> DataFrame:
    """Filled terrain lines laid on the surface grid of their name.

    Each surface cell takes the terrain cell that its centre lies in, or NULL
    outside the terrain raster.
    """
    m = R.meta(raster_meta)
    s, t = (
        m.where(F.col("coverage") == c).select("nl_name", *[F.col(x).alias(p + x) for x in R.META_COLS])
        for c, p in ((R.DSM, "s_"), (R.DTM, "t_"))
    )
    rows = s.join(t, "nl_name").where("s_n_rows > 0 AND s_n_cols > 0").withColumn(
        "row", F.explode(F.sequence(F.lit(0), F.col("s_n_rows") - 1))
    )
    below = F.floor((R.cell_y("row", "s_") - F.col("t_origin_y")) / F.col("t_px_h")).cast("int")
    lines = filled.select("nl_name", F.col("row").alias("t_row"), F.col("vals").alias("t_vals"))

    def terrain(c):
        x = F.col("s_origin_x") + (c + 0.5) * F.col("s_px_w")
        return F.get("t_vals", F.floor((x - F.col("t_origin_x")) / F.col("t_px_w")).cast("int"))

    vals = F.transform(F.sequence(F.lit(0), F.col("s_n_cols") - 1), terrain)
    return rows.withColumn("t_row", below).join(lines, ["nl_name", "t_row"]).select(
        "nl_name", "row", vals.alias("vals")
    )


def chm_cells(lines: DataFrame) -> DataFrame:
    return lines.select("nl_name", "row", F.posexplode("chm").alias("col", "chm"))


def chm_summary(lines: DataFrame) -> DataFrame:
    """Zero, missing and positive cell counts per name, with sum and max."""
    pos = F.filter("chm", lambda v: v > 0)
    per = lines.select(
        "nl_name",
        F.size("chm").alias("n"),
        F.size(F.filter("chm", lambda v: v == 0)).alias("z"),
        F.size(F.filter("chm", lambda v: v.isNull())).alias("m"),
        F.size(pos).alias("p"),
        F.aggregate(pos, F.lit(0.0), lambda a, v: a + v.cast("double")).alias("s"),
        F.array_max(pos).alias("mx"),
    )
    agg = per.groupBy("nl_name").agg(
        F.sum("n").cast("bigint").alias("n_cells"),
        F.sum("z").cast("bigint").alias("n_zero"),
        F.sum("m").cast("bigint").alias("n_missing"),
        F.sum("p").cast("bigint").alias("n_valid"),
        F.sum("s").alias("_s"),
        F.max("mx").cast("double").alias("max_valid"),
    )
    return agg.select(
        "nl_name", "n_cells", "n_zero", "n_missing", "n_valid",
        F.when(F.col("n_valid") > 0, F.col("_s")).alias("sum_valid"), "max_valid",
    )
