"""Rasterised zonal mean and polygon clipping against brute force."""

import math

import numpy as np
from pyspark.sql import functions as F

from roofline.functions import geometry as G
from roofline.operators import clip as C
from roofline.operators import rasterize as RZ
from roofline.operators import zonal as Z

KEYS = ["nl_name", "fid"]


def ring(*pts):
    pts = list(pts) + [pts[0]]
    return [{"x": float(x), "y": float(y)} for x, y in pts]


def _inside(poly_rings, px, py):
    """Even-odd over all rings, half-open crossings, x >= crossing."""
    n = 0
    for r in poly_rings:
        for a, b in zip(r, r[1:]):
            (x1, y1), (x2, y2) = (a["x"], a["y"]), (b["x"], b["y"])
            if (y1 > py) != (y2 > py):
                xc = x1 + (py - y1) * (x2 - x1) / (y2 - y1)
                if px >= xc:
                    n += 1
    return n % 2 == 1


FOOTPRINTS = {
    1: [[ring((1, 1), (7.3, 1), (7.3, 4.2), (4.1, 4.2), (4.1, 8.9), (1, 8.9))]],  # L-shape
    2: [[ring((10, 2), (16, 2), (16, 8), (10, 8)), ring((12, 4), (12, 6), (14, 6), (14, 4))]],  # courtyard
    3: [[ring((3, 12), (9, 10.5), (11, 16), (4.5, 17.5))]],  # rotated
    4: [[ring((18.6, 18.6), (19.4, 18.6), (19.4, 19.4), (18.6, 19.4))]],  # covers no centre
    5: [[ring((-5, -5), (2, -5), (2, 2), (-5, 2))]],  # partly outside the grid
}


def test_zonal_mean_matches_point_in_polygon(spark):
    rows, cols, ox, oy, pw, ph = 20, 20, 0.0, 20.0, 1.0, -1.0
    rng = np.random.default_rng(7)
    chm = rng.integers(0, 40, size=(rows, cols)).astype(np.float32) / 4
    chm[rng.random((rows, cols)) < 0.1] = np.nan
    grid = dict(origin_x=ox, origin_y=oy, px_w=pw, px_h=ph, n_rows=rows, n_cols=cols)
    fp = spark.createDataFrame(
        [("n", k, g, *grid.values()) for k, g in FOOTPRINTS.items()],
        f"nl_name STRING, fid BIGINT, geom {G.MPOLY}, origin_x DOUBLE, origin_y DOUBLE, "
        "px_w DOUBLE, px_h DOUBLE, n_rows INT, n_cols INT",
    )
    lines = spark.createDataFrame(
        [("n", r, [None if math.isnan(v) else float(v) for v in chm[r]]) for r in range(rows)],
        "nl_name STRING, row INT, chm ARRAY<FLOAT>",
    )
    sp = RZ.spans(fp, KEYS)
    got = {r.fid: r for r in Z.zonal_mean(fp, sp, lines, KEYS).collect()}
    for k, g in FOOTPRINTS.items():
        vals = []
        zeros = 0
        for r in range(rows):
            for c in range(cols):
                px, py = ox + (c + 0.5) * pw, oy + (r + 0.5) * ph
                if any(_inside(p, px, py) for p in g):
                    v = chm[r, c]
                    if v == 0:
                        zeros += 1
                    elif not math.isnan(v):
                        vals.append(float(v))
        assert got[k].n_cells == len(vals), k
        assert got[k].n_zero == zeros, k
        if vals:
            assert math.isclose(got[k].mean_value, sum(vals) / len(vals), rel_tol=1e-9)
        else:
            assert got[k].mean_value is None


def test_clip_relation_and_area(spark):
    # mask: L-shaped outline plus a separate square
    mask_rows = [
        (1, [[ring((0, 0), (20, 0), (20, 12), (12, 12), (12, 20), (0, 20))]]),
        (1, [[ring((30, 0), (40, 0), (40, 10), (30, 10))]]),
    ]
    outl = spark.createDataFrame(mask_rows, f"request_id BIGINT, geom {G.MPOLY}")
    masks = C.mask_from_outlines(outl, "request_id")
    fps = [
        (1, 1, [[ring((2, 2), (6, 2), (6, 6), (2, 6))]]),          # inside
        (1, 2, [[ring((10, 10), (16, 10), (16, 16), (10, 16))]]),  # straddles the notch
        (1, 3, [[ring((14, 14), (18, 14), (18, 18), (14, 18))]]),  # in the notch: outside
        (1, 4, [[ring((18, 0), (34, 0), (34, 4), (18, 4))]]),      # spans both parts
        (1, 5, [[ring((20, 0), (25, 0), (25, 5), (20, 5))]]),      # edge contact only
    ]
    b = spark.createDataFrame(fps, f"request_id BIGINT, fid BIGINT, geom {G.MPOLY}").join(masks, "request_id")
    got = {r.fid: r for r in C.clip_to_mask(b).collect()}
    assert got[1].relation == "inside" and math.isclose(got[1].area, 16)
    assert got[2].relation == "straddles" and math.isclose(got[2].area, 36 - 16)
    assert got[3].relation == "outside" and got[3].area == 0
    assert got[4].relation == "straddles" and math.isclose(got[4].area, 2 * 4 + 4 * 4)
    assert got[5].relation == "outside"
    assert math.isclose(got[2].full_area, 36)
    clipped_area = spark.createDataFrame([(got[2].clip_geom,)], f"g {G.MPOLY}").select(G.area("g")).first()[0]
    assert math.isclose(clipped_area, 20)


def test_grid_of_edges_gives_the_same_clip_as_the_whole_mask(spark):
    rng = np.random.default_rng(3)

    def box(x, y, w, h):
        return ring((x, y), (x + w, y), (x + w, y + h), (x, y + h))

    hole = box(600, 600, 500, 400)[::-1]
    outl = spark.createDataFrame(
        [
            (1, [[ring((0, 0), (3000, 0), (3000, 400), (1500, 400), (1500, 2900), (0, 2900)), hole]]),  # L with a hole
            (1, [[box(700, 700, 100, 100)]]),  # another outline inside the hole
            (2, [[box(-5000, -5000, 12000, 12000)]]),
        ],
        f"request_id BIGINT, geom {G.MPOLY}",
    )
    made = [(int(r), k, [[box(*map(float, (*rng.uniform(-200, 3100, 2), *rng.choice([8, 90, 700], 2))))]])
            for r in (1, 2) for k in range(300)]
    made += [(1, 1000, [[box(-600, -600, 5000, 5000)]]), (2, 1000, [[box(0, 0, 0, 0)]]), (3, 1, [[box(0, 0, 9, 9)]])]
    b = spark.createDataFrame(made, f"request_id BIGINT, fid BIGINT, geom {G.MPOLY}")
    masks = C.mask_from_outlines(outl, "request_id")
    want = {(r.request_id, r.fid): r for r in C.clip_to_mask(b.join(masks, "request_id")).collect()}
    for keep in (True, False):
        got = {(r.request_id, r.fid): r for r in C.clip_to_masks(b, masks, "request_id", keep).collect()}
        assert {k for k, r in want.items() if keep or r.relation != "outside"} <= set(got) <= set(want)
        for k, r in got.items():
            assert r.relation == want[k].relation, k
            assert math.isclose(r.area, want[k].area, abs_tol=1e-6) and math.isclose(r.full_area, want[k].full_area)

    # Only pairs whose files are wanted are compared, and those away from the mask not at all.
    files = b.withColumn("sheet", F.concat(F.lit("s"), F.col("request_id"))).withColumnRenamed("request_id", "own")
    wanted = spark.createDataFrame([(1, "s1"), (2, "s2"), (2, "s2"), (2, "s9")], "request_id BIGINT, sheet STRING")
    rows = C.clip_met(files, wanted, masks, "request_id", ["sheet"]).where("relation <> 'outside'").collect()
    assert {(r.request_id, r.fid) for r in rows} == {k for k, r in want.items() if r.relation != "outside"}
    assert len(rows) == len({(r.request_id, r.fid) for r in rows}) and all(r.own == r.request_id for r in rows)
    for r in rows:
        k = (r.request_id, r.fid)
        assert r.relation == want[k].relation and math.isclose(r.area, want[k].area, abs_tol=1e-6)
    assert {r.relation for r in want.values()} == {"inside", "outside", "straddles"}


def test_only_footprints_that_an_edge_may_enter_are_cut(spark):
    rng = np.random.default_rng(5)
    tilted = [(0, 40), (170, 0), (230, 150), (120, 130), (60, 220)]
    hole = ring((90, 60), (100, 90), (130, 80))
    outl = spark.createDataFrame(
        [(1, [[ring(*tilted), hole]]), (1, [[ring((100, 70), (300, 70.0001), (300, 100), (100, 100))]])],
        f"request_id BIGINT, geom {G.MPOLY}",
    )
    masks = C.mask_from_outlines(outl, "request_id")
    made = []
    for k in range(600):
        x, y = map(float, rng.uniform(-40, 320, 2))
        made.append((1, k, [[ring((x, y), (x + 9, y + 2), (x + 7, y + 10), (x - 2, y + 8))]]))
    b = spark.createDataFrame(made, f"request_id BIGINT, fid BIGINT, geom {G.MPOLY}")
    want = {r.fid: r for r in C.clip_to_mask(b.join(masks, "request_id")).collect() if r.relation != "outside"}
    files = b.select("fid", "geom", F.lit("s").alias("sheet"))
    wanted = spark.createDataFrame([(1, "s")], "request_id BIGINT, sheet STRING")
    rows = C.clip_met(files, wanted, masks, "request_id", ["sheet"]).collect()
    got = {r.fid: r for r in rows if r.relation != "outside"}
    assert set(got) == set(want) and len(rows) < 400
    for k, r in got.items():
        assert r.relation == want[k].relation, k
        assert math.isclose(r.area, want[k].area, abs_tol=1e-6) and math.isclose(r.full_area, want[k].full_area)
    inside = [r for r in got.values() if r.relation == "inside"]
    assert sum(r.clip_geom is None for r in inside) > len(inside) / 2


def test_cells_of_overlapping_outlines_come_once(spark):
    sp = spark.createDataFrame(
        [("a", 0, 1, 4), ("a", 0, 3, 6), ("a", 0, 1, 4), ("a", 1, 2, 2), ("b", 0, 0, 1)],
        "nl_name STRING, row INT, c0 INT, c1 INT",
    )
    cells = [tuple(r) for r in RZ.united_cells(sp, ["nl_name"]).collect()]
    assert sorted(cells) == [("a", 0, c) for c in range(1, 7)] + [("a", 1, 2), ("b", 0, 0), ("b", 0, 1)]
