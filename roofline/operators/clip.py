"""Clipping footprints to neighbourhood masks.

Footprints are cut to the union of a request's outlines (the mask). A grid tells
which cells the mask's edges come near. A footprint in other cells lies wholly
inside or outside, which the edges crossed beside its cell decide. The rest are
compared with the edges at their height: one whose box no edge enters lies wholly
on one side too. Only footprints that an edge may cut go through the exact polygon
kernel in Arrow batches. There a footprint carries only the mask edges whose
y-range meets its own y-range, which are the only edges that can change its
result.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

from roofline.functions import geometry as G
from roofline.functions import polygon as P

PAIR_RESULT = T.StructType([
    T.StructField("area", T.DoubleType()), T.StructField("geom", G.MPOLY_TYPE)
])

# Relative slack when comparing the clipped area with the footprint area.
REL_AREA_TOL = 1e-9

# Slack (metres) around a footprint's box when looking for edges that enter it.
BOX_SLACK = 1e-5

# Sides of the grid cells, in map units. A footprint is looked up in the
# smallest cells that are no smaller than itself.
CELL_SIDES = (*(128.0 * 4**k for k in range(7)), float("inf"))
CELL = ("_side", "_gx", "_gy")


def _to_mpoly(polys) -> list:
    return [
        [[{"x": float(x), "y": float(y)} for x, y in ring] for ring in poly] for poly in polys
    ]


def _subject(s) -> list:
    return P.polygons_from_flat(s["xs"], s["ys"], s["ring_sizes"], s["poly_rings"])


@pandas_udf(PAIR_RESULT)
def _intersection_udf(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    areas, geoms = [], []
    for k in range(len(a)):
        polys, ar = P.intersect(_subject(a.iloc[k]), _subject(b.iloc[k]))
        areas.append(ar)
        geoms.append(_to_mpoly(polys))
    return pd.DataFrame({"area": areas, "geom": geoms})


@pandas_udf(T.BooleanType())
def _touches_udf(a: pd.DataFrame, b: pd.DataFrame) -> pd.Series:
    return pd.Series(
        [P.touches(_subject(a.iloc[k]), _subject(b.iloc[k])) for k in range(len(a))]
    )


# The kernels are deterministic, but marking them otherwise keeps the
# optimizer from inlining them into filters or conditional expressions,
# where Python functions cannot be evaluated.
_intersection_udf = _intersection_udf.asNondeterministic()
_touches_udf = _touches_udf.asNondeterministic()


def intersection(a, b) -> Column:
    """Exact ``a ∩ b`` of two geometry columns: ``struct(area, geom)``."""
    return _intersection_udf(G.polygons_flat(a), G.polygons_flat(b))


def touches(a, b) -> Column:
    """Boundaries meet while interiors do not overlap."""
    return _touches_udf(G.polygons_flat(a), G.polygons_flat(b))


def mask_from_outlines(outl: DataFrame, key: str) -> DataFrame:
    """One row per ``key``: all outline polygons oriented, plus the mask box."""
    o = outl.select(key, G.oriented("geom").alias("geom"), G.bounds("geom").alias("b"))
    return o.groupBy(key).agg(
        F.flatten(F.collect_list("geom")).alias("mask"),
        F.struct(
            F.min("b.xmin").alias("xmin"), F.min("b.ymin").alias("ymin"),
            F.max("b.xmax").alias("xmax"), F.max("b.ymax").alias("ymax"),
        ).alias("mask_box"),
    )


def _tagged_edges(mask) -> Column:
    """All edges of a mask with the number of their polygon: x1, y1, x2, y2, part."""
    return F.flatten(
        F.transform(
            mask,
            lambda p, pi: F.transform(
                F.flatten(F.transform(p, G.ring_edges)),
                lambda e: F.struct(
                    e["x1"].alias("x1"), e["y1"].alias("y1"),
                    e["x2"].alias("x2"), e["y2"].alias("y2"), pi.alias("part"),
                ),
            ),
        )
    )


def _band_edges(edges: Column, ymin: Column, ymax: Column) -> Column:
    """Mask edges whose y-range meets ``[ymin, ymax]``."""
    eps = P.EPS
    return F.filter(
        edges,
        lambda e: (F.greatest(e["y1"], e["y2"]) >= ymin - eps)
        & (F.least(e["y1"], e["y2"]) <= ymax + eps),
    )


_KERNEL_IN = ("_xs", "_ys", "_rs", "_pr")
_EDGE = ("x1", "y1", "x2", "y2", "part")
_ARROW_MPOLY = pa.list_(pa.list_(pa.list_(pa.struct([("x", pa.float64()), ("y", pa.float64())]))))
_KERNEL_OUT = T.StructType([
    T.StructField("_area", T.DoubleType()),
    T.StructField("_full", T.DoubleType()),
    T.StructField("_cg", G.MPOLY_TYPE),
])


def _side_of_mask(xs, ys, x1, y1, x2, y2) -> bool | None:
    """Whether a footprint lies inside the mask; None where an edge may reach it.

    The edges are those of the mask whose y-range meets the footprint's.
    """
    left, right = np.min(xs) - P.EPS, np.max(xs) + P.EPS
    beyond = np.minimum(x1, x2) > right
    if not np.all(beyond | (np.maximum(x1, x2) < left)):
        return None
    y = ys[0]
    turns = np.sum(beyond & (y1 <= y) & (y2 > y)) - np.sum(beyond & (y2 <= y) & (y1 > y))
    return bool(turns != 0)


def _lists(column: pa.ListArray, field: str | None = None) -> list[np.ndarray]:
    """The lists of an Arrow column, or a field of their structs, as views of one array."""
    values = column.values if field is None else column.values.field(field)
    values, at = values.to_numpy(zero_copy_only=False), column.offsets.to_numpy()
    return [values[i:j] for i, j in zip(at[:-1], at[1:])]


def _clip_partition(batches):
    """``mapInArrow`` body: clip each footprint of a batch against its mask band.

    Footprints whose area ``_whole`` is given lie wholly inside and stay uncut.
    """
    for batch in batches:
        areas = batch.column("_whole").to_pylist()
        fulls, geoms = list(areas), [None] * len(areas)
        band = batch.column("_band")
        rows = zip(*(_lists(batch.column(c)) for c in _KERNEL_IN), *(_lists(band, f) for f in _EDGE))
        for i, (xs, ys, rs, pr, x1, y1, x2, y2, ep) in enumerate(rows):
            if areas[i] is not None:
                continue
            subj = P.polygons_from_flat(xs, ys, rs, pr)
            fulls[i] = full = P.geometry_area(subj)
            inside = _side_of_mask(xs, ys, x1, y1, x2, y2) if len(xs) else False
            if inside is None:
                polys, areas[i] = P.intersect_edges(subj, np.column_stack([x1, y1, x2, y2]), ep.astype(int))
            else:
                polys, areas[i] = (subj, full) if inside else ([], 0.0)
            geoms[i] = _to_mpoly(polys)
        kept = [c for c in batch.schema.names if c not in (*_KERNEL_IN, "_band", "_whole")]
        found = [pa.array(areas, pa.float64()), pa.array(fulls, pa.float64()), pa.array(geoms, _ARROW_MPOLY)]
        yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *found], [*kept, *_KERNEL_OUT.names])


def _cut(d: DataFrame, keep: list[str], geom: str, mask: str, cut: Column) -> DataFrame:
    """The columns ``keep`` of each footprint with the kernel's results.

    Where ``cut`` is false, a footprint is known to lie wholly inside.
    """
    flat = G.polygons_flat(geom)
    band = _band_edges(F.col(mask), F.col("_fb.ymin"), F.col("_fb.ymax"))
    fields = [flat[c] for c in ("xs", "ys", "ring_sizes", "poly_rings")]
    kin = d.select(
        *keep, F.when(~cut, G.area(geom)).alias("_whole"), F.when(cut, band).alias("_band"),
        *[F.when(cut, f).alias(c) for f, c in zip(fields, _KERNEL_IN)],
    )
    schema = T.StructType([f for f in d.schema.fields if f.name in keep] + list(_KERNEL_OUT.fields))
    return kin.mapInArrow(_clip_partition, schema)


def clip_to_mask(df: DataFrame, geom: str = "geom", mask: str = "mask",
                 mask_box: str = "mask_box", keep_outside: bool = True) -> DataFrame:
    """Add ``relation``, ``area``, ``full_area`` and ``clip_geom`` columns.

    ``relation`` is 'inside' (wholly within the mask, edge contact allowed),
    'outside' (zero-area intersection) or 'straddles'. Only rows whose box
    meets the mask box reach the polygon kernel (``mapInArrow``, Arrow
    batches, one pass per partition); with ``keep_outside=False`` the others
    are dropped instead of being reported as 'outside'. The mask itself is not
    shipped to the kernel, only the mask edges in the footprint's y-band.
    """
    return _clip_to_edges(df.withColumn(mask, _tagged_edges(mask)), geom, mask, mask_box, keep_outside)


def _clip_to_edges(df: DataFrame, geom: str, mask: str, mask_box: str, keep_outside: bool) -> DataFrame:
    """:func:`clip_to_mask` where ``mask`` holds the mask's edges."""
    d = df.withColumn("_fb", G.bounds(geom))
    near = F.coalesce(G.bbox_intersects("_fb", mask_box), F.lit(False))
    keep = [c for c in d.columns if c not in (mask, mask_box, "_fb")]
    out = _cut(d.filter(near), keep, geom, mask, F.lit(True))
    if keep_outside:
        far = d.filter(~near).select(
            *keep,
            F.lit(None).cast("double").alias("_area"),
            F.lit(None).cast("double").alias("_full"),
            F.lit(None).cast(G.MPOLY).alias("_cg"),
        )
        out = out.unionByName(far)
    return _related(out, geom)


def _related(out: DataFrame, geom: str) -> DataFrame:
    """The kernel's results as the columns of :func:`clip_to_mask`."""
    full = F.coalesce(F.col("_full"), G.area(geom))
    a = F.coalesce(F.col("_area"), F.lit(0.0))
    tol = F.lit(P.AREA_EPS) + F.lit(REL_AREA_TOL) * F.abs(full)
    relation = (
        F.when(a <= P.AREA_EPS, F.lit("outside"))
        .when(F.abs(full - a) <= tol, F.lit("inside"))
        .otherwise(F.lit("straddles"))
    )
    return (
        out.withColumn("relation", relation)
        .withColumn("area", a)
        .withColumn("full_area", full)
        .withColumn("clip_geom", F.col("_cg"))
        .drop("_area", "_full", "_cg")
    )


def _mask_edges(masks: DataFrame, key: str) -> DataFrame:
    """Every edge of every mask with each cell side: key, place, x1, y1, x2, y2, part, _side."""
    sides = F.explode(F.array(*[F.lit(s) for s in CELL_SIDES]))
    return masks.select(key, F.posexplode(_tagged_edges("mask")).alias("place", "e")).select(
        key, "place", "e.*", sides.alias("_side")
    )


def _rows_reached(a: Column, b: Column) -> Column:
    """Rows (or columns) of cells from which a footprint can reach ``[a, b]``."""
    low = F.floor((F.least(a, b) - P.EPS) / F.col("_side")) - 1
    return F.explode(F.sequence(low, F.floor((F.greatest(a, b) + P.EPS) / F.col("_side"))))


def _edges_by_row(edges: DataFrame, key: str) -> DataFrame:
    """For each row of cells, the mask edges that footprints there can reach in height."""
    edge = F.struct("place", "x1", "y1", "x2", "y2", "part")
    return (
        edges.select(key, "_side", edge.alias("e"), _rows_reached(F.col("y1"), F.col("y2")).alias("_gy"))
        .groupBy(key, "_side", "_gy").agg(F.sort_array(F.collect_list("e")).alias("_edges"))
    )


def _cells_near_edges(edges: DataFrame, key: str) -> DataFrame:
    """Cells from which a footprint of at most their size can reach an edge.

    A footprint belongs to the cell of its lower-left corner and may reach into
    the next cell to the right and above.
    """
    rows = edges.select(key, "_side", "x1", "x2", _rows_reached(F.col("y1"), F.col("y2")).alias("_gy"))
    return rows.select(key, "_side", _rows_reached(F.col("x1"), F.col("x2")).alias("_gx"), "_gy").distinct()


def _crossings(edges: DataFrame, key: str) -> DataFrame:
    """Where edges cross the middle of each row of cells, and whether upwards."""
    x1, y1, x2, y2, side = (F.col(c) for c in ("x1", "y1", "x2", "y2", "_side"))
    first = F.ceil(F.least(y1, y2) / side - 0.5)
    last = F.ceil(F.greatest(y1, y2) / side - 0.5) - 1
    at = (F.col("_gy") + 0.5) * side
    return (
        edges.where(first <= last).withColumn("_gy", F.explode(F.sequence(first, last)))
        .select(key, "_side", "_gy", (x1 + (at - y1) * (x2 - x1) / (y2 - y1)).alias("x"), F.signum(y2 - y1).alias("up"))
        .groupBy(key, "_side", "_gy").agg(F.collect_list(F.struct("x", "up")).alias("_crossed"))
    )


def _once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once for each row.

    A plain column would be computed again in every filter and join condition
    that the optimizer moves below it. Beside a row number it is left in place.
    """
    numbered = F.struct(value.alias("value"), F.monotonically_increasing_id().alias("n"))
    return df.withColumn(name, numbered).withColumn(name, F.col(name)["value"])


def _placed(df: DataFrame) -> DataFrame:
    """Add the box of each footprint and the cell in which it is looked up."""
    size = F.greatest(F.col("_fb.xmax") - F.col("_fb.xmin"), F.col("_fb.ymax") - F.col("_fb.ymin"))
    side = F.coalesce(*[F.when(size <= s, F.lit(s)) for s in CELL_SIDES], F.lit(CELL_SIDES[-1]))
    return (
        _once(df, "_fb", G.bounds("geom")).withColumn("_side", side)
        .withColumn("_gx", F.floor(F.col("_fb.xmin") / F.col("_side")))
        .withColumn("_gy", F.floor(F.col("_fb.ymin") / F.col("_side")))
    )


def _cells_inside(edges: DataFrame, key: str) -> DataFrame:
    """Cells whose middle lies inside the mask."""
    crossed = _crossings(edges, key).select(key, "_side", "_gy", F.array_sort("_crossed").alias("c"))
    n = F.size("c")

    def between(i):
        turns = F.aggregate(F.slice("c", i + 1, n), F.lit(0.0), lambda t, c: t + c["up"])
        first, after = (F.ceil(F.get("c", k)["x"] / F.col("_side") - 0.5) for k in (i - 1, i))
        return F.when((turns != 0) & (first < after), F.sequence(first, after - 1))

    runs = F.filter(F.transform(F.sequence(F.lit(1), n - 1), between), lambda r: r.isNotNull())
    return crossed.where(n > 1).select(key, "_side", F.explode(F.flatten(runs)).alias("_gx"), "_gy")


def _beside(edges: str) -> Column:
    """How the mask's edges pass the box of a footprint: ``struct(enters, turns)``.

    ``enters`` tells whether an edge may enter the box. If none does, the
    footprint lies inside the mask where ``turns`` is not 0.
    """
    left, right = F.col("_fb.xmin") - BOX_SLACK, F.col("_fb.xmax") + BOX_SLACK
    bottom, top = F.col("_fb.ymin"), F.col("_fb.ymax")

    def passed(e):
        x1, y1, x2, y2 = (e[c] for c in ("x1", "y1", "x2", "y2"))
        low, high = F.least(y1, y2), F.greatest(y1, y2)
        # Flat edges count with their whole width: their x at a height is not exact.
        steep = high - low > F.abs(x2 - x1) * 1e-3

        def at(y, end):
            return F.when(steep, x1 + (F.least(F.greatest(y, low), high) - y1) * (x2 - x1) / (y2 - y1)).otherwise(end)

        up = F.when((y1 <= bottom) & (y2 > bottom), 1).when((y2 <= bottom) & (y1 > bottom), -1).otherwise(0)
        return F.struct(at(bottom, x1).alias("a"), at(top, x2).alias("b"), up.alias("up"))

    near = F.filter(
        edges, lambda e: (F.greatest(e["y1"], e["y2"]) >= bottom - P.EPS) & (F.least(e["y1"], e["y2"]) <= top + P.EPS)
    )
    return F.aggregate(
        F.transform(near, passed),
        F.struct(F.lit(False).alias("enters"), F.lit(0).alias("turns")),
        lambda s, e: F.struct(
            (s["enters"] | ((F.least(e["a"], e["b"]) <= right) & (F.greatest(e["a"], e["b"]) >= left))).alias("enters"),
            (s["turns"] + F.when(F.least(e["a"], e["b"]) > right, e["up"]).otherwise(0)).alias("turns"),
        ),
    )


def clip_met(df: DataFrame, wanted: DataFrame, masks: DataFrame, key: str, within: list[str]) -> DataFrame:
    """Footprints of ``df`` that may share area with a mask, cut to it.

    ``wanted`` has ``key`` and the columns ``within``: a footprint is compared
    with the masks whose key is listed with its own values of these. ``masks``
    has ``key``, mask and mask_box. The result has one row for each footprint
    and mask, with ``key`` and the columns of :func:`clip_to_mask`. Footprints
    away from a mask never meet it, however many are wanted.
    """
    edges = _mask_edges(masks, key)
    cells = (
        _cells_near_edges(edges, key).withColumn("_edge", F.lit(True))
        .unionByName(_cells_inside(edges, key).withColumn("_edge", F.lit(False)))
        .groupBy(key, *CELL).agg(F.max("_edge").alias("_edge"))
    )
    met = _placed(df).join(cells, list(CELL)).join(wanted.select(key, *within).distinct(), [key, *within])
    columns = [key, *df.columns] if key not in df.columns else df.columns
    beside = F.when(F.col("_edge"), _beside("_edges"))
    sided = _once(met.join(_edges_by_row(edges, key), [key, "_side", "_gy"], "left"), "_beside", beside)
    cut = F.coalesce(F.col("_beside.enters"), F.lit(False))
    # Footprints that an edge may cut cost far more than others and lie close together.
    spread = (
        sided.where(cut | F.coalesce(F.col("_beside.turns") != 0, F.lit(True)))
        .select(*columns, "_fb", cut.alias("_cut"), F.when(cut, F.col("_edges")).alias("_edges"))
        .repartition(key, F.xxhash64("geom"))
    )
    return _related(_cut(spread, columns, "geom", "_edges", F.col("_cut")), "geom")


def clip_to_masks(df: DataFrame, masks: DataFrame, key: str, keep_outside: bool = True) -> DataFrame:
    """Like :func:`clip_to_mask`, for ``df`` without its masks.

    ``masks`` has ``key``, mask and mask_box. Rows of ``df`` whose key has no
    mask are left out.
    """
    boxed = _placed(df.join(masks.select(key, "mask_box"), key))
    near = F.coalesce(G.bbox_intersects("_fb", "mask_box"), F.lit(False))
    edges = _mask_edges(masks, key)
    met = _cells_near_edges(edges, key).withColumn("_edge", F.lit(True))
    placed = boxed.where(near).join(met, [key, *CELL], "left").withColumn("_edge", F.coalesce("_edge", F.lit(False)))
    cut = clip_to_mask(
        placed.where("_edge").select(*df.columns).join(masks.select(key, "mask", "mask_box"), key), keep_outside=keep_outside
    )
    right = F.filter("_crossed", lambda c: c["x"] > (F.col("_gx") + 0.5) * F.col("_side"))
    turns = F.aggregate(right, F.lit(0.0), lambda n, c: n + c["up"])
    full = G.area("geom")

    def whole(rows, relation, area):
        return rows.select(
            *df.columns, relation.alias("relation"), area.alias("area"), full.alias("full_area"),
            F.lit(None).cast(G.MPOLY).alias("clip_geom"),
        )

    clear = placed.where("NOT _edge").join(_crossings(edges, key), [key, "_side", "_gy"], "left").withColumn(
        "_in", F.coalesce(turns != 0, F.lit(False))
    )
    # A footprint without an area shares none with the mask.
    inside = F.col("_in") & (full > P.AREA_EPS)
    if not keep_outside:
        clear = clear.where(inside)
    found = whole(clear, F.when(inside, "inside").otherwise("outside"), F.when(inside, full).otherwise(0.0))
    if keep_outside:
        found = found.unionByName(whole(boxed.where(~near), F.lit("outside"), F.lit(0.0)))
    return cut.select(*found.columns).unionByName(found)
