"""Planar geometry as Spark Column expressions.

Geometry values use the nested-array model of the landed tables
(``MPOLY``): polygons -> rings -> vertices ``struct<x double, y double>``; the
first ring of a polygon is its outer ring, further rings are holes; rings are
closed; orientation is free. All functions below build JVM expressions from
higher-order functions (``transform``, ``aggregate``, ``filter``), so they run
inside the scan stage without Python.

Area and centroid sums translate each ring to its first vertex before the
cross products, which keeps full precision for national-grid coordinates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINT = "STRUCT<x: DOUBLE, y: DOUBLE>"
RING = f"ARRAY<{POINT}>"
POLYGON = f"ARRAY<{RING}>"
MPOLY = f"ARRAY<{POLYGON}>"
EDGE = "STRUCT<x1: DOUBLE, y1: DOUBLE, x2: DOUBLE, y2: DOUBLE>"

# The same geometry type as a DataType (usable where no session is active,
# e.g. return types of Python UDFs defined at import time in workers).
POINT_TYPE = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
MPOLY_TYPE = T.ArrayType(T.ArrayType(T.ArrayType(POINT_TYPE)))

# Points closer than this (metres) to a segment count as lying on it.
ON_EDGE_EPS = 1e-9
# How far (metres) from an outline its two sides are looked at.
SIDE_STEP = 1e-6


def _empty(type_ddl: str) -> Column:
    return F.array().cast(f"ARRAY<{type_ddl}>")


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def vertices(geom) -> Column:
    """All vertices of all rings, closing repeats included."""
    return F.flatten(F.flatten(col(geom)))


def n_vertices(geom) -> Column:
    return F.size(vertices(geom))


def bounds(geom) -> Column:
    """``struct(xmin, ymin, xmax, ymax)`` over every vertex of every ring."""
    v = vertices(geom)
    xs, ys = v["x"], v["y"]
    return F.struct(
        F.array_min(xs).alias("xmin"),
        F.array_min(ys).alias("ymin"),
        F.array_max(xs).alias("xmax"),
        F.array_max(ys).alias("ymax"),
    )


def ring_edges(ring) -> Column:
    """Consecutive vertex pairs of a ring as ``struct(x1, y1, x2, y2)``."""
    ring = col(ring)
    n = F.size(ring)
    return F.when(
        n >= 2,
        F.transform(
            F.sequence(F.lit(0), n - 2),
            lambda i: F.struct(
                ring[i]["x"].alias("x1"),
                ring[i]["y"].alias("y1"),
                ring[i + 1]["x"].alias("x2"),
                ring[i + 1]["y"].alias("y2"),
            ),
        ),
    ).otherwise(_empty(EDGE))


def edges(geom) -> Column:
    """Edges of every ring of every polygon, in one flat array."""
    return F.flatten(F.transform(F.flatten(col(geom)), ring_edges))


def _ring_moments(ring: Column) -> Column:
    """Signed area and first moments of a ring about its first vertex.

    Fan triangulation from vertex 0: works for closed and open rings alike.
    Returns ``struct(a, mx, my, x0, y0)``; the ring centroid is
    ``(x0 + mx / a, y0 + my / a)``. The ring is walked once: higher-order
    functions are evaluated without common-subexpression elimination, so every
    use of an ``aggregate`` result would walk it again.
    """
    n = F.size(ring)
    x0 = ring[0]["x"]
    y0 = ring[0]["y"]
    idx = F.when(n >= 3, F.sequence(F.lit(1), n - 2)).otherwise(_empty("INT"))
    zero = F.struct(
        F.lit(0.0).alias("a"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"),
        x0.alias("x0"), y0.alias("y0"),
    )

    def step(acc, i):
        xi = ring[i]["x"] - acc["x0"]
        yi = ring[i]["y"] - acc["y0"]
        xj = ring[i + 1]["x"] - acc["x0"]
        yj = ring[i + 1]["y"] - acc["y0"]
        t = (xi * yj - xj * yi) / 2.0
        return F.struct(
            (acc["a"] + t).alias("a"),
            (acc["mx"] + t * (xi + xj) / 3.0).alias("mx"),
            (acc["my"] + t * (yi + yj) / 3.0).alias("my"),
            acc["x0"].alias("x0"),
            acc["y0"].alias("y0"),
        )

    return F.aggregate(idx, zero, step)


def ring_signed_area(ring) -> Column:
    return _ring_moments(col(ring))["a"]


def _weighted_rings(geom) -> Column:
    """Per ring: weight (+|area| outer, -|area| hole) and weighted moments.

    The moments of each ring are computed once into an array; the weights are
    then read from that array's elements.
    """
    rings = F.flatten(
        F.transform(
            col(geom),
            lambda p: F.transform(
                p, lambda r, j: F.struct(_ring_moments(r).alias("m"), j.alias("j"))
            ),
        )
    )

    def weight(s):
        m = s["m"]
        sign = F.when(s["j"] == 0, F.lit(1.0)).otherwise(F.lit(-1.0))
        a_abs = F.abs(m["a"])
        sg = F.signum(m["a"])
        return F.struct(
            (sign * a_abs).alias("w"),
            (sign * (a_abs * m["x0"] + sg * m["mx"])).alias("wx"),
            (sign * (a_abs * m["y0"] + sg * m["my"])).alias("wy"),
        )

    return F.transform(rings, weight)


def moments(geom) -> Column:
    """``struct(w, wx, wy)``: area and area-weighted coordinate sums."""
    return F.aggregate(
        _weighted_rings(geom),
        F.struct(F.lit(0.0).alias("w"), F.lit(0.0).alias("wx"), F.lit(0.0).alias("wy")),
        lambda acc, r: F.struct(
            (acc["w"] + r["w"]).alias("w"),
            (acc["wx"] + r["wx"]).alias("wx"),
            (acc["wy"] + r["wy"]).alias("wy"),
        ),
    )


def area(geom) -> Column:
    """Planar area: outer rings minus holes, orientation ignored."""
    return F.aggregate(_weighted_rings(geom), F.lit(0.0), lambda acc, r: acc + r["w"])


def centroid_of_moments(m) -> Column:
    """Centroid ``struct(x, y)`` from :func:`moments`; NULL when the area is 0."""
    m = col(m)
    ok = m["w"] != 0
    return F.struct(
        F.when(ok, m["wx"] / m["w"]).alias("x"),
        F.when(ok, m["wy"] / m["w"]).alias("y"),
    )


def centroid(geom) -> Column:
    """Area-weighted centroid ``struct(x, y)``; NULL when the area is 0.

    Select :func:`moments` into a column first when both area and centroid
    are needed, so the rings are walked once.
    """
    return F.aggregate(
        _weighted_rings(geom),
        F.struct(F.lit(0.0).alias("w"), F.lit(0.0).alias("wx"), F.lit(0.0).alias("wy")),
        lambda acc, r: F.struct(
            (acc["w"] + r["w"]).alias("w"),
            (acc["wx"] + r["wx"]).alias("wx"),
            (acc["wy"] + r["wy"]).alias("wy"),
        ),
        lambda acc: F.struct(
            F.when(acc["w"] != 0, acc["wx"] / acc["w"]).alias("x"),
            F.when(acc["w"] != 0, acc["wy"] / acc["w"]).alias("y"),
        ),
    )


def crossing_x(e, py) -> Column:
    """x where edge ``e`` meets the horizontal line ``y = py`` (non-horizontal)."""
    return e["x1"] + (py - e["y1"]) * (e["x2"] - e["x1"]) / (e["y2"] - e["y1"])


def straddles(e, py) -> Column:
    """Half-open straddle rule ``(y1 > py) <> (y2 > py)``."""
    return (e["y1"] > py) != (e["y2"] > py)


def contains_point(geom_edges, px, py) -> Column:
    """Even-odd point-in-polygon over an edge array, half-open crossings.

    A point counts as inside when an odd number of edges straddle its y and
    cross at an x not greater than the point's x. ``geom_edges`` is the output
    of :func:`edges` (compute it once per row and reuse it).
    """
    px = col(px)
    py = col(py)
    return F.aggregate(
        col(geom_edges),
        F.lit(False),
        lambda acc, e: acc
        != F.when(straddles(e, py), px >= crossing_x(e, py)).otherwise(F.lit(False)),
    )


def on_boundary(geom_edges, px, py, eps: float = ON_EDGE_EPS) -> Column:
    """Whether the point lies on some edge (within ``eps`` metres)."""
    px = col(px)
    py = col(py)

    def near(e):
        dx = e["x2"] - e["x1"]
        dy = e["y2"] - e["y1"]
        length = F.sqrt(dx * dx + dy * dy)
        cross = dx * (py - e["y1"]) - dy * (px - e["x1"])
        return (
            (F.abs(cross) <= eps * F.greatest(length, F.lit(1e-300)))
            & (px >= F.least(e["x1"], e["x2"]) - eps)
            & (px <= F.greatest(e["x1"], e["x2"]) + eps)
            & (py >= F.least(e["y1"], e["y2"]) - eps)
            & (py <= F.greatest(e["y1"], e["y2"]) + eps)
        )

    return F.exists(col(geom_edges), near)


def _middles(own, other) -> Column:
    """Middles of the pieces of the edges ``own``, cut by the lines through ``other``.

    No piece crosses an edge of ``other``, so its middle tells where all of it
    lies. ``nx`` and ``ny`` are a step of ``SIDE_STEP`` across the piece.
    """

    def pieces(e):
        dx, dy = e["x2"] - e["x1"], e["y2"] - e["y1"]
        step = SIDE_STEP / F.greatest(F.sqrt(dx * dx + dy * dy), F.lit(SIDE_STEP))

        def place(o):
            ox, oy = o["x2"] - o["x1"], o["y2"] - o["y1"]
            turn = dx * oy - dy * ox
            return F.when(turn != 0, ((o["x1"] - e["x1"]) * oy - (o["y1"] - e["y1"]) * ox) / turn)

        cuts = F.filter(F.transform(other, place), lambda t: (t > 0) & (t < 1))
        ends = F.array_sort(F.concat(F.array(F.lit(0.0)), cuts, F.array(F.lit(1.0))))

        def middle(t, i):
            half = (t[i] + t[i + 1]) / 2
            return F.struct(
                (e["x1"] + half * dx).alias("x"), (e["y1"] + half * dy).alias("y"),
                (-dy * step).alias("nx"), (dx * step).alias("ny"),
            )

        # The one-element array keeps the cuts from being worked out for every piece.
        return F.flatten(F.transform(
            F.array(ends),
            lambda t: F.transform(F.sequence(F.lit(0), F.size(t) - 2), lambda i: middle(t, i)),
        ))

    return F.flatten(F.transform(own, pieces))


def within(own, container) -> Column:
    """Whether a geometry lies in another one, borders included; both as :func:`edges`.

    Right for containers of any shape: along the whole outline its inner side
    must lie in the container, and no border of the container, such as a hole,
    may lie inside.
    """
    own, container = col(own), col(container)

    def kept(m, side):
        x, y = m["x"] + side * m["nx"], m["y"] + side * m["ny"]
        inner = contains_point(own, x, y) & ~on_boundary(own, x, y)
        return ~inner | contains_point(container, x, y) | on_boundary(container, x, y)

    stays = F.forall(_middles(own, container), lambda m: kept(m, 1) & kept(m, -1))
    holed = F.exists(
        _middles(container, own),
        lambda m: contains_point(own, m["x"], m["y"]) & ~on_boundary(own, m["x"], m["y"]),
    )
    return stays & ~holed


def oriented(geom) -> Column:
    """Same geometry with outer rings counter-clockwise and holes clockwise."""

    def fix(r, j):
        a = ring_signed_area(r)
        flip = F.when(j == 0, a < 0).otherwise(a > 0)
        return F.when(flip, F.reverse(r)).otherwise(r)

    return F.transform(col(geom), lambda p: F.transform(p, fix))


def polygons_flat(geom) -> Column:
    """Flat coordinate arrays for the polygon kernel.

    ``struct(xs, ys, ring_sizes, poly_rings)``: all vertex coordinates in
    order, the vertex count of every ring, and the ring count of every polygon.
    """
    g = col(geom)
    v = vertices(g)
    return F.struct(
        v["x"].alias("xs"),
        v["y"].alias("ys"),
        F.flatten(F.transform(g, lambda p: F.transform(p, lambda r: F.size(r)))).alias(
            "ring_sizes"
        ),
        F.transform(g, lambda p: F.size(p)).alias("poly_rings"),
    )


def geojson_coordinates(geom) -> Column:
    """MultiPolygon coordinates as nested ``[x, y]`` arrays."""
    return F.transform(
        col(geom),
        lambda p: F.transform(p, lambda r: F.transform(r, lambda v: F.array(v["x"], v["y"]))),
    )


def bbox_intersects(a, b) -> Column:
    """Closed bounding-box overlap of two ``bounds`` structs."""
    a = col(a)
    b = col(b)
    return (
        (a["xmin"] <= b["xmax"])
        & (b["xmin"] <= a["xmax"])
        & (a["ymin"] <= b["ymax"])
        & (b["ymin"] <= a["ymax"])
    )
