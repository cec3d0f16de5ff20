"""Planar geometry expressions against hand-computed values."""

import math

from roofline.functions import geometry as G
from roofline.operators import sheets as SH

GEOM = "g ARRAY<ARRAY<ARRAY<STRUCT<x: DOUBLE, y: DOUBLE>>>>"


def ring(*pts):
    pts = list(pts) + [pts[0]]
    return [{"x": float(x), "y": float(y)} for x, y in pts]


def test_area_centroid_bounds_with_hole_and_two_parts(spark):
    square_with_hole = [ring((0, 0), (10, 0), (10, 10), (0, 10)), ring((2, 2), (2, 4), (4, 4), (4, 2))]
    clockwise_square = [ring((20, 0), (20, 2), (22, 2), (22, 0))]
    df = spark.createDataFrame([([square_with_hole, clockwise_square],)], GEOM)
    r = df.select(
        G.area("g").alias("a"), G.centroid("g").alias("c"), G.bounds("g").alias("b"),
        G.n_vertices("g").alias("n"),
    ).first()
    assert math.isclose(r.a, 100 - 4 + 4)
    # moments: outer 100 at (5,5), hole -4 at (3,3), square 4 at (21,1)
    assert math.isclose(r.c.x, (500 - 12 + 84) / 100)
    assert math.isclose(r.c.y, (500 - 12 + 4) / 100)
    assert (r.b.xmin, r.b.ymin, r.b.xmax, r.b.ymax) == (0, 0, 22, 10)
    assert r.n == 15


def test_national_grid_coordinates_keep_precision(spark):
    x0, y0 = 155000.0, 463000.0
    sq = [ring((x0, y0), (x0 + 0.5, y0), (x0 + 0.5, y0 + 0.5), (x0, y0 + 0.5))]
    r = spark.createDataFrame([([sq],)], GEOM).select(G.area("g").alias("a"), G.centroid("g").alias("c")).first()
    assert math.isclose(r.a, 0.25, rel_tol=1e-12)
    assert math.isclose(r.c.x, x0 + 0.25, rel_tol=1e-14)


def test_rectangle_contacts(spark):
    rows = [
        ("A", [[ring((0, 0), (5, 0), (5, 5), (0, 5))]]),
        ("B", [[ring((5, 0), (10, 0), (10, 5), (5, 5))]]),   # shares an edge with A
        ("C", [[ring((5, 5), (10, 5), (10, 10), (5, 10))]]),  # corner contact with A
        ("D", [[ring((4, 4), (6, 4), (6, 6), (4, 6))]]),      # overlaps A, B and C
        ("E", [[ring((20, 20), (21, 20), (21, 21), (20, 21))]]),
    ]
    sheet = spark.createDataFrame(
        [(k, g, 28992) for k, g in rows],
        f"kaartblad_nr STRING, geom {G.MPOLY}, srid INT",
    )
    got = {(r.kaartblad_nr, r.neighbour) for r in SH.touching(sheet).collect()}
    want = {("A", "B"), ("A", "C"), ("B", "C")}
    assert got == want | {(b, a) for a, b in want}


def test_sheet_suffix(spark):
    df = spark.createDataFrame([("M_25GN1",), ("M_a_b",), ("NOSEP",)], "k STRING")
    assert [r.s for r in df.select(SH.suffix("k").alias("s")).collect()] == ["25gn1", "a_b", None]
