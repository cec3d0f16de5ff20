"""Exact nearest-known-cell fill of terrain gaps.

A hole ``(r, c)`` takes the value of the known cell minimising
``(row - r)^2 + (col - c)^2`` in index units, ties to the smaller source row,
then the smaller source column. This is a separable Euclidean distance
transform (Saito & Toriwaki 1994; Felzenszwalb & Huttenlocher 2012) over bands
of lines:

1. each band notes the first and last known cell of every column;
2. these are passed on from band to band, so that each band learns the nearest
   known cells above and below it;
3. each band finds the nearest known cell in the column of every cell. Along a
   line, the lower envelope of the parabolas ``(c - c')^2 + g(c')`` then gives
   each hole its nearest known cell, in time linear in the width of the gap.

Lines stay arrays throughout. A task holds one band of one raster in steps 1
and 3, and a few columns of band edges in step 2. Rasters without holes skip all
steps, and lines without holes pass through unchanged.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roofline.operators import raster as R

#: Lines in a band.
BAND = 256
#: Columns whose band edges are passed on together.
CHUNK = 4096

EDGES = (
    "nl_name string, band int, chunk int, first_row array<int>, first_v array<float>, "
    "last_row array<int>, last_v array<float>"
)
CARRIED = (
    "nl_name string, band int, chunk int, above_row array<int>, above_v array<float>, "
    "below_row array<int>, below_v array<float>"
)
FILLED = (
    "nl_name string, row int, vals array<float>, hole_col array<int>, src_row array<int>, "
    "src_col array<int>, d2 array<bigint>"
)
HOLES = "array<struct<col:int,src_row:int,src_col:int,d2:bigint,v:float>>"


def padded(arrays, fill, dtype) -> np.ndarray:
    """Arrays of any length as the rows of one matrix; None counts as empty."""
    arrays = [() if a is None else a for a in arrays]
    out = np.full((len(arrays), max(map(len, arrays), default=0)), fill, dtype)
    for line, a in zip(out, arrays):
        line[: len(a)] = a
    return out


def band_cells(lines: pd.DataFrame):
    """Row numbers, values and known flags of a band, from north to south."""
    lines = lines.sort_values("row")
    vals = padded(lines["vals"], np.nan, np.float32)
    known = ~np.isnan(vals)
    nodata = lines["nodata"].iloc[0]
    if not pd.isna(nodata):
        known &= vals != np.float32(nodata)
    return lines, lines["row"].to_numpy(np.int32), vals, known


def band_edges(key: tuple, lines: pd.DataFrame, chunk: int = CHUNK) -> pd.DataFrame:
    """First and last known cell of each column; row -1 where there is none."""
    _, rows, vals, known = band_cells(lines)
    some, at = known.any(axis=0), np.arange(vals.shape[1])
    out = {"first": known.argmax(axis=0), "last": len(rows) - 1 - known[::-1].argmax(axis=0)}
    found = []
    for k, start in enumerate(range(0, vals.shape[1], chunk)):
        part = slice(start, start + chunk)
        cells = []
        for i in out.values():
            cells += [np.where(some, rows[i], -1)[part], np.where(some, vals[i, at], 0)[part]]
        found.append((*key, k, *cells))
    return pd.DataFrame(found, columns=["nl_name", "band", "chunk", "first_row", "first_v", "last_row", "last_v"])


def pass_on(key: tuple, edges: pd.DataFrame) -> pd.DataFrame:
    """For each band, the nearest known cells in the bands above and below it."""
    edges = edges.sort_values("band")
    out = edges[["nl_name", "band", "chunk"]].copy()
    for side, edge, order in (("above", "last", 1), ("below", "first", -1)):
        rows, vals = padded(edges[f"{edge}_row"], -1, np.int32)[::order], padded(edges[f"{edge}_v"], 0, np.float32)[::order]
        row, v = np.full(rows.shape[1], -1, np.int32), np.zeros(rows.shape[1], np.float32)
        seen = []
        for r, x in zip(rows, vals):
            seen.append((row, v))
            row, v = np.where(r >= 0, r, row), np.where(r >= 0, x, v)
        out[f"{side}_row"], out[f"{side}_v"] = ([s[i] for s in seen[::order]] for i in (0, 1))
    return out


def nearest_columns(first: int, row: int, rows: list) -> list:
    """For each column, the column whose known cell is nearest to it in line ``row``.

    ``rows`` holds the row of the known cell nearest to the line in each column
    from ``first`` on, -1 where there is none. Empty without any known cell.
    """
    # Lower envelope: from column ``starts[k]`` on, the cell of ``best[k]`` wins.
    best, starts = [], []
    for col, r in enumerate(rows, first):
        if r < 0:
            continue
        g = (r - row) ** 2
        start = first
        while best:
            k, rk, gk = best[-1]
            whole, rest = divmod(g + col * col - gk - k * k, 2 * (col - k))
            # Where both are equally far, the smaller row wins, then the smaller column.
            start = whole if rest == 0 and r < rk else whole + 1
            if start > starts[-1]:
                break
            best.pop()
            starts.pop()
            start = first
        best.append((col, r, g))
        starts.append(start)
    found = []
    for k, (col, _, _) in enumerate(best):
        end = first + len(rows)
        stop = min(starts[k + 1], end) if k + 1 < len(best) else end
        found += [col] * (stop - max(starts[k], first))
    return found


def fill_band(key: tuple, lines: pd.DataFrame, carried: pd.DataFrame) -> pd.DataFrame:
    """Fill the lines of a band that have holes."""
    columns = ["nl_name", "row", "vals", "hole_col", "src_row", "src_col", "d2"]
    if not len(lines) or not lines["holes"].any():
        return pd.DataFrame(columns=columns)
    lines, rows, vals, known = band_cells(lines)
    n, width = vals.shape
    sides = {}
    carried = carried.sort_values("chunk")
    for side in ("above", "below"):
        sides[side] = [np.concatenate(list(carried[f"{side}_{x}"]))[:width] for x in ("row", "v")]
    # The row before and after the band's own stand for the cells carried in.
    at = np.arange(1, n + 1, dtype=np.int32)[:, None]
    up = np.maximum.accumulate(np.where(known, at, 0), axis=0)
    down = np.minimum.accumulate(np.where(known, at, n + 1)[::-1], axis=0)[::-1]
    own = np.broadcast_to(rows[:, None], vals.shape)
    all_rows = np.vstack([sides["above"][0], own, sides["below"][0]])
    all_vals = np.vstack([sides["above"][1], vals, sides["below"][1]])
    cols = np.arange(width)
    above, below = all_rows[up, cols], all_rows[down, cols]
    lower = (above < 0) | ((below >= 0) & (below - own < own - above))
    src_row, src_v = np.where(lower, below, above), all_vals[np.where(lower, down, up), cols]

    out = []
    for i in np.flatnonzero(lines["holes"].to_numpy(bool)):
        size, row = len(lines["vals"].iloc[i]), int(rows[i])
        turns = np.flatnonzero(np.diff(np.concatenate([[True], known[i, :size], [True]]).astype(np.int8)))
        line = vals[i, :size].copy()
        holes, sources = [], []
        for a, b in turns.reshape(-1, 2).tolist():
            # No cell beyond the known ones beside a gap can be nearer than they are.
            first = max(a - 1, 0)
            near = nearest_columns(first, row, src_row[i, first : min(b + 1, size)].tolist())
            if near:
                holes.append(np.arange(a, b))
                sources.append(np.array(near[a - first : b - first]))
            else:
                line[a:b] = 0
        hole = np.concatenate(holes) if holes else np.zeros(0, np.int64)
        source = np.concatenate(sources) if sources else np.zeros(0, np.int64)
        found = src_row[i, source]
        line[hole] = src_v[i, source]
        out.append((key[0], row, line, hole, found, source, (hole - source) ** 2 + (found.astype(np.int64) - row) ** 2))
    return pd.DataFrame(out, columns=columns)


def fill_terrain(raster_meta: DataFrame, raster_line: DataFrame, band: int = BAND, chunk: int = CHUNK) -> DataFrame:
    """Filled terrain lines: ``nl_name, row, vals, holes`` per terrain line.

    ``holes`` is ``array<struct<col, src_row, src_col, d2, v>>`` (empty for
    lines without holes and for rasters without any known cell, whose holes
    are written as 0). A null cell is a hole. Tasks hold ``band`` lines, and the
    edges of ``chunk`` columns.
    """
    lm = R.lines_with_meta(raster_meta, raster_line).filter(F.col("coverage") == R.DTM)
    hole = F.exists("vals", lambda x: F.coalesce(R.is_missing(x, F.col("nodata")), F.lit(True)))
    lines = lm.select(
        "nl_name", "row", "vals", "nodata", F.coalesce(hole, F.lit(False)).alias("holes"),
        F.floor(F.col("row") / band).cast("int").alias("band"),
    )
    clean = lines.where("NOT holes").select("nl_name", "row", "vals", F.array().cast(HOLES).alias("holes"))
    gaps = lines.join(lines.where("holes").select("nl_name").distinct(), "nl_name", "left_semi")
    bands = gaps.groupBy("nl_name", "band")

    def edges(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return band_edges(key, rows, chunk)

    carried = bands.applyInPandas(edges, EDGES).groupBy("nl_name", "chunk").applyInPandas(pass_on, CARRIED)
    filled = bands.cogroup(carried.groupBy("nl_name", "band")).applyInPandas(fill_band, FILLED)
    holes = F.transform(
        F.arrays_zip("hole_col", "src_row", "src_col", "d2"),
        lambda s: F.struct(
            s["hole_col"].alias("col"), s["src_row"].alias("src_row"), s["src_col"].alias("src_col"),
            s["d2"].alias("d2"), F.get("vals", s["hole_col"]).alias("v"),
        ),
    )
    return clean.unionByName(filled.select("nl_name", "row", "vals", holes.alias("holes")))


def known_terrain_names(raster_meta: DataFrame, raster_line: DataFrame) -> DataFrame:
    """Names whose terrain raster has at least one known cell."""
    lm = R.lines_with_meta(raster_meta, raster_line).filter(F.col("coverage") == R.DTM)
    return (
        lm.filter(F.exists("vals", lambda x: ~R.is_missing(x, F.col("nodata"))))
        .select("nl_name")
        .distinct()
    )
