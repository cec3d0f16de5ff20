"""Nearest-cell terrain fill and the height raster against brute force."""

import math

import numpy as np
import pytest

from roofline.operators import chm as CH
from roofline.operators import fill as FI

META = "nl_name STRING, coverage STRING, origin_x DOUBLE, origin_y DOUBLE, px_w DOUBLE, " \
       "px_h DOUBLE, n_rows INT, n_cols INT, nodata DOUBLE, srid INT"
LINE = "nl_name STRING, coverage STRING, row INT, vals ARRAY<FLOAT>"
NODATA = -9999.0


def _grid(seed, rows, cols, hole_share):
    rng = np.random.default_rng(seed)
    v = rng.integers(0, 80, size=(rows, cols)).astype(np.float32) / 8
    holes = rng.random((rows, cols)) < hole_share
    v[holes] = NODATA
    # a wide gap and a NaN cell, so ties and long searches occur
    v[2:5, 1:9] = NODATA
    v[0, 0] = np.nan
    return v


def _brute(v):
    known = ~(np.isnan(v) | (v == np.float32(NODATA)))
    kr, kc = np.nonzero(known)
    out = {}
    for r, c in zip(*np.nonzero(~known)):
        d2 = (kr - r) ** 2 + (kc - c) ** 2
        best = min(zip(d2, kr, kc))
        out[(int(r), int(c))] = (int(best[1]), int(best[2]), int(best[0]), float(v[best[1], best[2]]))
    return out


def _frames(spark, grids):
    meta, lines = [], []
    for name, v in grids.items():
        meta.append((name, "dtm_05m", 0.0, 100.0, 1.0, -1.0, v.shape[0], v.shape[1], NODATA, 28992))
        for r in range(v.shape[0]):
            lines.append((name, "dtm_05m", r, [float(x) for x in v[r]]))
    return spark.createDataFrame(meta, META), spark.createDataFrame(lines, LINE)


@pytest.mark.parametrize("band, chunk", [(256, 4096), (3, 4), (1, 1)])
def test_fill_matches_brute_force(spark, band, chunk):
    grids = {"a": _grid(1, 12, 15, 0.3), "b": _grid(2, 9, 20, 0.6), "c": _grid(3, 40, 11, 0.97),
             "whole": np.arange(12, dtype=np.float32).reshape(3, 4)}
    meta, lines = _frames(spark, grids)
    f = FI.fill_terrain(meta, lines, band, chunk).cache()
    holes = f.selectExpr("nl_name", "row", "explode(holes) AS h").selectExpr(
        "nl_name", "row", "h.col", "h.src_row", "h.src_col", "h.d2", "h.v"
    ).collect()
    got = {(r.nl_name, r.row, r.col): (r.src_row, r.src_col, r.d2, r.v) for r in holes}
    want = {}
    for name, v in grids.items():
        for k, val in _brute(v).items():
            want[(name, *k)] = val
    assert got.keys() == want.keys()
    for k in want:
        assert got[k][:3] == want[k][:3], k
        assert math.isclose(got[k][3], want[k][3], rel_tol=1e-6)
    # known cells keep their value and every line is complete
    vals = {(r.nl_name, r.row): r.vals for r in f.collect()}
    for name, v in grids.items():
        for r in range(v.shape[0]):
            line = vals[(name, r)]
            assert len(line) == v.shape[1]
            for c in range(v.shape[1]):
                if (name, r, c) in want:
                    assert math.isclose(line[c], want[(name, r, c)][3], rel_tol=1e-6)
                else:
                    assert math.isclose(line[c], float(v[r, c]), rel_tol=1e-6)


def test_raster_without_known_cells_gives_no_holes(spark):
    v = np.full((3, 4), NODATA, dtype=np.float32)
    meta, lines = _frames(spark, {"empty": v})
    assert FI.known_terrain_names(meta, lines).count() == 0
    f = FI.fill_terrain(meta, lines)
    assert f.selectExpr("explode(holes)").count() == 0


def test_clamp_rules(spark):
    df = spark.createDataFrame(
        [(float("nan"),), (-1.0,), (0.0,), (12.5,), (1000.0,), (1000.5,), (3.4028235e38,)],
        "d FLOAT",
    )
    got = [r.c for r in df.select(CH.clamp(df.d).alias("c")).collect()]
    assert got[0] is None
    assert got[1:] == [0.0, 0.0, 12.5, 1000.0, 0.0, 0.0]
