"""Spatial candidate joins without cross joins.

Both sides are assigned the cells of a regular grid that their bounding boxes
cover; an equi-join on the cell finds candidate pairs, and a pair is kept only
in the cell holding the lower-left corner of the two boxes' overlap, so every
overlapping pair appears exactly once without a ``distinct``. Exact predicates
run on the candidates afterwards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roofline.functions import geometry as G

CELL = "STRUCT<gx: BIGINT, gy: BIGINT>"


def point_cell(x, y, size: float) -> Column:
    return F.struct(
        F.floor(G.col(x) / size).alias("gx"), F.floor(G.col(y) / size).alias("gy")
    )


def box_cells(b, size: float) -> Column:
    """Grid cells covered by a closed box ``struct(xmin, ymin, xmax, ymax)``."""
    b = G.col(b)
    x0 = F.floor(b["xmin"] / size)
    x1 = F.floor(b["xmax"] / size)
    y0 = F.floor(b["ymin"] / size)
    y1 = F.floor(b["ymax"] / size)
    return F.flatten(
        F.transform(
            F.sequence(x0, x1),
            lambda gx: F.transform(
                F.sequence(y0, y1), lambda gy: F.struct(gx.alias("gx"), gy.alias("gy"))
            ),
        )
    )


def box_pairs(
    left: DataFrame, right: DataFrame, left_box: str, right_box: str, size: float
) -> DataFrame:
    """All pairs whose closed boxes overlap, each pair once.

    ``left_box`` / ``right_box`` name bounds-struct columns of the two inputs;
    the column names of the inputs must not clash.
    """
    lc = left.withColumn("_cell", F.explode(box_cells(left_box, size)))
    rc = right.withColumn("_cell", F.explode(box_cells(right_box, size)))
    lb = F.col(left_box)
    rb = F.col(right_box)
    ref = point_cell(
        F.greatest(lb["xmin"], rb["xmin"]), F.greatest(lb["ymin"], rb["ymin"]), size
    )
    return (
        lc.join(rc, "_cell")
        .filter(G.bbox_intersects(lb, rb))
        .filter(F.col("_cell") == ref)
        .drop("_cell")
    )
