"""Built density, mosaic and shadows on small rows with known answers."""

import math
import tempfile

import numpy as np
import pytest

from roofline.functions.geometry import MPOLY
from roofline.operators import mosaic as M
from roofline.operators import shade as SHD


def box(x0, y0, x1, y1):
    ring = [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]
    return [{"x": float(x), "y": float(y)} for x, y in ring]


def test_mosaic_equals_means_of_the_original_cells(spark):
    rng = np.random.default_rng(5)
    grids = {"a": (-40.0, 30.0, 1.0, -1.0, 50, 90), "b": (10.0, 700.0, 2.5, -2.5, 280, 20)}  # they overlap
    lines, points = [], []
    for name, (x0, y0, w, h, n_rows, n_cols) in grids.items():
        for r in range(n_rows):
            vals = [None if rng.random() < 0.3 else float(rng.integers(0, 99)) for _ in range(n_cols)]
            lines.append((name, r, vals))
            points += [(x0 + (c + 0.5) * w, y0 + (r + 0.5) * h, v) for c, v in enumerate(vals) if v is not None]
    lines = spark.createDataFrame(lines, "nl_name string, row int, chm array<float>")
    grid = spark.createDataFrame(
        [(n, *g) for n, g in grids.items()],
        "nl_name string, origin_x double, origin_y double, px_w double, px_h double, n_rows int, n_cols int",
    )
    path = f"{tempfile.mkdtemp(prefix='run-', dir='/tmp')}/mosaic"
    got = M.write_mosaic(M.finest_cells(lines, grid, "chm"), path).collect()
    want = {}
    for level in range(M.LEVELS):
        side = M.CELL * 2**level
        for x, y, v in points:
            want.setdefault((level, int(x // side), int(y // side)), []).append(v)
    found = {}
    for t in got:
        assert len(t.vals) == M.TILE**2
        assert t.n_known == sum(v is not None for v in t.vals) > 0
        for i, v in enumerate(t.vals):
            if v is not None:
                line, col = divmod(i, M.TILE)
                found[t.level, t.tile_x * M.TILE + col, t.tile_y * M.TILE + M.TILE - 1 - line] = v
    assert found.keys() == want.keys()
    assert all(found[k] == pytest.approx(np.mean(v), rel=1e-6) for k, v in want.items())

    window = M.read_window(spark, path, 0, 5.0, 350.0, 20.0, 400.0)
    assert {(t.tile_x, t.tile_y) for t in window.collect()} == {(0, 1)}
    plan = window._jdf.queryExecution().executedPlan().toString()
    assert "block_x" in plan.split("PartitionFilters")[1].split("PushedFilters")[0]


@pytest.mark.parametrize("band", [1, 4, 256])
def test_shadows_match_brute_force(spark, band):
    rng = np.random.default_rng(7)
    grids = {"north up": -0.5, "south up": 2.0}
    lines, want = [], {}
    for name, px_h in grids.items():
        top = rng.integers(0, 12, size=(11, 6)).astype(float)
        top[rng.random(top.shape) < 0.2] = np.nan
        for r in range(11):
            lines.append((name, r, [None if np.isnan(v) else v for v in top[r].tolist()]))
            for c in range(6):
                bits = 0
                for k, e in enumerate(SHD.ELEVATIONS):
                    d = (r - np.arange(11)) * px_h  # metres further south
                    higher = top[:, c] - top[r, c] > d * math.tan(math.radians(e))
                    bits |= int((higher & (d > 0)).any()) << k
                want[name, r, c] = None if np.isnan(top[r, c]) else bits
    tops = spark.createDataFrame(lines, "nl_name string, row int, top array<double>")
    sizes = spark.createDataFrame(list(grids.items()), "nl_name string, px_h double")
    shade = SHD.shadows(tops, sizes, band).cache()
    assert {(r.nl_name, r.row, c): v for r in shade.collect() for c, v in enumerate(r.shade)} == want
    assert len(set(want.values())) > 3

    spans = spark.createDataFrame(
        [("north up", 1, 2, 1, 4), ("north up", 1, 3, 0, 0)], "nl_name string, row_id int, row int, c0 int, c1 int"
    )
    own = [v for v in [want["north up", 2, c] for c in range(1, 5)] + [want["north up", 3, 0]] if v is not None]
    (got,) = SHD.shaded_cells(spans, shade, ["nl_name", "row_id"]).collect()
    assert got.n_cells == len(own)
    assert got.shaded == [sum(v >> k & 1 for v in own) for k in range(3)]
