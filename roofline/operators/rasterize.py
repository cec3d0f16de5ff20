"""Polygon rasterisation as scanline spans.

A cell belongs to a polygon when its centre ``(origin_x + (col + 0.5) * px_w,
origin_y + (row + 0.5) * px_h)`` is inside by the even-odd rule over all rings,
with half-open crossings: an edge counts at height ``y`` when
``(y1 > y) <> (y2 > y)`` and the centre's x is not less than the crossing x.
For each grid line crossing the polygon's box, the sorted crossings pair up
into spans ``[x_a, x_b)``; each span becomes an inclusive column range.
Everything is a per-row expression, so rasterising needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roofline.functions import geometry as G

GRID = ("origin_x", "origin_y", "px_w", "px_h", "n_rows", "n_cols")


def _xc(c: Column) -> Column:
    return F.col("origin_x") + (c + 0.5) * F.col("px_w")


def grid_box() -> Column:
    """Bounds of a raster from its grid columns."""
    x, y = F.col("origin_x"), F.col("origin_y")
    far_x, far_y = x + F.col("n_cols") * F.col("px_w"), y + F.col("n_rows") * F.col("px_h")
    return F.struct(
        F.least(x, far_x).alias("xmin"), F.least(y, far_y).alias("ymin"),
        F.greatest(x, far_x).alias("xmax"), F.greatest(y, far_y).alias("ymax"),
    )


def first_col_at_or_after(a: Column) -> Column:
    """Smallest column whose centre x is >= a (exact float test)."""
    g = F.ceil((a - F.col("origin_x")) / F.col("px_w") - 0.5)
    return F.when(_xc(g - 1) >= a, g - 1).when(_xc(g) >= a, g).otherwise(g + 1)


def last_col_before(b: Column) -> Column:
    """Largest column whose centre x is < b (exact float test)."""
    h = F.ceil((b - F.col("origin_x")) / F.col("px_w") - 0.5) - 1
    return F.when(_xc(h + 1) < b, h + 1).when(_xc(h) < b, h).otherwise(h - 1)


def spans(df: DataFrame, keys: Sequence[str], geom: str = "geom") -> DataFrame:
    """``keys..., row, c0, c1``: inclusive column ranges of covered cells.

    ``df`` must carry the grid columns ``origin_x, origin_y, px_w, px_h,
    n_rows, n_cols`` (``px_w > 0``). Cells outside the grid are dropped.
    """
    keys = list(keys)
    d = df.select(
        *keys, *GRID,
        F.filter(G.edges(geom), lambda e: e["y1"] != e["y2"]).alias("_e"),
        G.bounds(geom).alias("_b"),
    )
    r_a = (F.col("_b.ymin") - F.col("origin_y")) / F.col("px_h") - 0.5
    r_b = (F.col("_b.ymax") - F.col("origin_y")) / F.col("px_h") - 0.5
    r0 = F.greatest(F.floor(F.least(r_a, r_b)), F.lit(0)).cast("int")
    r1 = F.least(F.ceil(F.greatest(r_a, r_b)), F.col("n_rows") - 1).cast("int")
    d = d.withColumn(
        "row",
        F.explode(F.when(r0 <= r1, F.sequence(r0, r1)).otherwise(F.array().cast("array<int>"))),
    )
    yc = F.col("origin_y") + (F.col("row") + 0.5) * F.col("px_h")
    xs = F.array_sort(
        F.transform(F.filter("_e", lambda e: G.straddles(e, yc)), lambda e: G.crossing_x(e, yc))
    )
    d = d.withColumn("_xs", xs)
    half = (F.size("_xs") / 2).cast("int")
    pairs = F.when(
        half > 0,
        F.transform(
            F.sequence(F.lit(0), half - 1),
            lambda k: F.struct(F.col("_xs")[k * 2].alias("a"), F.col("_xs")[k * 2 + 1].alias("b")),
        ),
    ).otherwise(F.array().cast("array<struct<a:double,b:double>>"))
    d = d.select(*keys, *GRID, "row", F.explode(pairs).alias("_s"))
    c0 = F.greatest(first_col_at_or_after(F.col("_s.a")), F.lit(0)).cast("int")
    c1 = F.least(last_col_before(F.col("_s.b")), F.col("n_cols") - 1).cast("int")
    return d.select(*keys, "row", c0.alias("c0"), c1.alias("c1")).filter("c0 <= c1")


def united_cells(sp: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per cell that any span covers; tasks hold one grid line at a time."""
    line = sp.groupBy(*keys, "row").agg(F.collect_set(F.struct("c0", "c1")).alias("_s"))
    cells = F.array_distinct(F.flatten(F.transform("_s", lambda s: F.sequence(s["c0"], s["c1"]))))
    return line.select(*keys, "row", F.explode(cells).alias("col"))
