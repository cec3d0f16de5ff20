"""Sheet matching, outlines and raster windows on small rows with known answers."""

from pyspark.sql import functions as F

from roofline.functions import geometry as G
from roofline.operators import raster as R
from roofline.operators import requests as RQ
from roofline.operators import sheets as SH


def ring(*points):
    return [(float(x), float(y)) for x, y in (*points, points[0])]


def box(x0, y0, x1, y1):
    return ring((x0, y0), (x1, y0), (x1, y1), (x0, y1))


SHEETS = [  # four tiles around (1000, 1000), one far away
    ("M_A1", [[box(0, 0, 1000, 1000)]]), ("M_A2", [[box(1000, 0, 2000, 1000)]]),
    ("M_B1", [[box(0, 1000, 1000, 2000)]]), ("M_B2", [[box(1000, 1000, 2000, 2000)]]),
    ("M_Z9", [[box(9000, 9000, 10000, 10000)]]),
]
OUTLINES = [
    (1, "BU1", [[box(100, 100, 400, 300)]]),  # inside one sheet
    (1, "BU2", [[box(1500, 1500, 1600, 1600)]]),  # so is this, in a later one
    (2, "BU3", [[box(800, 100, 1100, 300)]]),  # across two, its centre in the first
    (3, "BU4", [[box(900, 100, 1100, 300)]]),  # its centre lies on a border
    (4, "BU5", [[box(0, 0, 1000, 1000)]]),  # fills its sheet
]


def tables(spark):
    return (
        spark.createDataFrame(OUTLINES, f"request_id LONG, bu_code STRING, geom {G.MPOLY}"),
        spark.createDataFrame(SHEETS, f"kaartblad_nr STRING, geom {G.MPOLY}"),
    )


def test_requests_get_their_sheets_and_footprints(spark):
    outlines, sheet = tables(spark)
    first = SH.first_match(SH.within(outlines, sheet))
    assert {r.request_id: r.suffix for r in first.collect()} == {1: "a1", 4: "a1"}
    centres = RQ.outline_centroids(outlines).select("request_id", "centre_x", "centre_y").distinct()
    matched = SH.match(
        outlines.select("request_id").distinct(), first, SH.centre_sheet(centres, sheet), SH.touching(sheet)
    )
    got = {r.request_id: (r.suffixes, r.fallback) for r in matched.collect()}
    assert got == {
        1: (["a1"], False), 2: (["a1", "a2", "b1", "b2"], True), 3: (None, True), 4: (["a1"], False),
    }
    building = spark.createDataFrame([("a1", 1), ("a1", 1), ("b2", 2), ("z9", 3)], "sheet STRING, fid LONG")
    rows = SH.buildings_for_sheets(matched, building).select("request_id", "fid").collect()
    assert sorted(map(tuple, rows)) == [(1, 1), (1, 1), (2, 1), (2, 1), (2, 2), (4, 1), (4, 1)]


def test_containers_of_any_shape(spark):
    u_shape = [[ring((0, 0), (9, 0), (9, 9), (6, 9), (6, 3), (3, 3), (3, 9), (0, 9))]]
    holed = [[box(0, 0, 9, 9), box(3, 3, 6, 6)]]
    cases = [
        (u_shape, [[box(1, 5, 8, 7)]], False),  # bridges the gap, all corners inside
        (u_shape, [[box(0, 0, 9, 3)]], True),
        (u_shape, u_shape, True),
        (holed, [[box(1, 1, 8, 8)]], False),  # surrounds the hole
        (holed, [[box(1, 1, 8, 8), box(3, 3, 6, 6)]], True),
        (holed, [[box(3, 3, 6, 6)]], False),  # fills the hole
        (holed, [[box(0, 0, 3, 9)], [box(6, 1, 8, 8)]], True),
    ]
    rows = spark.createDataFrame(
        [(k, a, b) for k, (a, b, _) in enumerate(cases)], f"k INT, sheet {G.MPOLY}, own {G.MPOLY}"
    ).select("k", G.within(G.edges("own"), G.edges("sheet")).alias("inside"))
    assert {r.k: r.inside for r in rows.collect()} == {k: c[2] for k, c in enumerate(cases)}


def test_outlines_bounds_and_centres(spark):
    outlines, _ = tables(spark)
    boundary = outlines.select("bu_code", "geom", F.lit(28992).alias("srid"))
    chosen = spark.createDataFrame([(7, "BU1"), (7, "BU3"), (8, "bu1")], "request_id LONG, bu_code STRING")
    found = RQ.outlines(chosen, boundary)
    assert sorted((r.request_id, r.bu_code) for r in found.collect()) == [(7, "BU1"), (7, "BU3")]
    assert [tuple(r) for r in RQ.request_bounds(found).collect()] == [(7, 100.0, 100.0, 1100.0, 300.0)]
    centres = {r.bu_code: tuple(r)[2:] for r in RQ.outline_centroids(found).collect()}
    assert centres == {"BU1": (250.0, 200.0, 600.0, 200.0), "BU3": (950.0, 200.0, 600.0, 200.0)}


def test_window_takes_cells_whose_centre_lies_in_the_box(spark):
    meta = spark.createDataFrame(
        [("n", "dsm_05m", 10.0, 20.0, 1.0, -1.0, 4, 5, -1.0, 28992)],
        "nl_name STRING, coverage STRING, origin_x DOUBLE, origin_y DOUBLE, px_w DOUBLE, px_h DOUBLE,"
        " n_rows INT, n_cols INT, nodata DOUBLE, srid INT",
    )
    lines = spark.createDataFrame(
        [("n", "dsm_05m", r, [float(10 * r + c) for c in range(5)]) for r in range(4)],
        "nl_name STRING, coverage STRING, row INT, vals ARRAY<FLOAT>",
    )
    bounds = spark.createDataFrame(
        [(1, 11.5, 17.4, 13.4, 18.6)], "request_id LONG, xmin DOUBLE, ymin DOUBLE, xmax DOUBLE, ymax DOUBLE"
    )
    names = spark.createDataFrame([(1, "n")], "request_id LONG, nl_name STRING")
    got = sorted((r.row, r.col, r.v) for r in R.window_cells(bounds, names, meta, lines).collect())
    assert got == [(1, 1, 11.0), (1, 2, 12.0), (2, 1, 21.0), (2, 2, 22.0)]
