"""Which raster cells lie in shadow at noon, for several elevations of the sun.

The sun stands due south. A cell is in shadow when a cell ``d`` metres further
south in its column has a top more than ``d * tan(elevation)`` above its own. With
``reach = top + y * tan(elevation)`` this means that a cell further south reaches
higher. So each band of lines notes how high its columns reach, these are passed
on northwards, and a running maximum within each band decides. No distance is
too far, and a task holds one band of one raster.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roofline.operators.fill import BAND, CHUNK, padded

#: Noon in midwinter, at the equinoxes and in midsummer, in degrees.
ELEVATIONS = (15, 38, 61)

PEAKS = "nl_name string, band int, chunk int, sun int, peak array<double>"
SHADE = "nl_name string, row int, shade array<int>"


def reaches(lines: pd.DataFrame):
    """Lines from south to north, their tops, and how high each cell reaches by sun.

    Cells without a top reach nowhere.
    """
    y = lines["row"] * lines["px_h"]
    lines = lines.assign(y=y).sort_values("y")
    tops = padded(lines["top"], np.nan, np.float64)
    rise = lines["y"].to_numpy(float)[:, None]
    blank = np.isnan(tops)
    return lines, blank, [np.where(blank, -np.inf, tops + rise * math.tan(math.radians(e))) for e in ELEVATIONS]


def band_peaks(key: tuple, lines: pd.DataFrame) -> pd.DataFrame:
    """How high each column of a band reaches, by sun and chunk of columns."""
    found = []
    for sun, reach in enumerate(reaches(lines)[2]):
        peak = reach.max(axis=0)
        found += [(*key, k, sun, peak[s : s + CHUNK]) for k, s in enumerate(range(0, len(peak), CHUNK))]
    return pd.DataFrame(found, columns=["nl_name", "band", "chunk", "sun", "peak"])


def pass_north(key: tuple, peaks: pd.DataFrame) -> pd.DataFrame:
    """For each band, how high the columns of all bands south of it reach."""
    peaks = peaks.sort_values("band")
    highest = np.maximum.accumulate(padded(peaks["peak"], -np.inf, np.float64), axis=0)
    south = np.vstack([np.full((1, highest.shape[1]), -np.inf), highest[:-1]])
    return peaks.assign(peak=list(south))


def band_shade(key: tuple, lines: pd.DataFrame, south: pd.DataFrame) -> pd.DataFrame:
    """Shadow of each cell of a band: bit k is set if the sun of elevation k misses it."""
    if not len(lines):
        return pd.DataFrame(columns=["nl_name", "row", "shade"])
    lines, blank, suns = reaches(lines)
    shade = np.zeros(blank.shape, np.int32)
    for sun, reach in enumerate(suns):
        parts = list(south[south["sun"] == sun].sort_values("chunk")["peak"])
        before = np.concatenate(parts)[None, : blank.shape[1]] if parts else reach[:0]
        highest = np.maximum.accumulate(np.vstack([before, reach[:-1]]), axis=0)[: len(reach)]
        shade |= (highest > reach).astype(np.int32) << sun
    out = [
        [None if b else s for s, b in zip(line[: len(top)].tolist(), gone.tolist())] if top is not None else None
        for line, gone, top in zip(shade, blank, lines["top"])
    ]
    return pd.DataFrame({"nl_name": key[0], "row": lines["row"], "shade": out})


def shadows(tops: DataFrame, grids: DataFrame, band: int = BAND) -> DataFrame:
    """Shadow rasters in lines: nl_name, row, shade.

    ``tops`` has nl_name, row and top, the height above sea level of each cell;
    ``grids`` px_h of each name. Bit k of a cell of ``shade`` is set if it lies in
    shadow at ``ELEVATIONS[k]``. Cells without a top (null) cast no shadow and stay null.
    """
    # Bands are numbered from south to north, whichever way the lines run.
    south = F.floor(F.col("row") * F.signum("px_h") / band).cast("int")
    lines = tops.join(grids.select("nl_name", "px_h"), "nl_name").withColumn("band", south)
    bands = lines.groupBy("nl_name", "band")
    beyond = bands.applyInPandas(band_peaks, PEAKS).groupBy("nl_name", "chunk", "sun").applyInPandas(pass_north, PEAKS)
    return bands.cogroup(beyond.groupBy("nl_name", "band")).applyInPandas(band_shade, SHADE)


def shaded_cells(spans: DataFrame, shade: DataFrame, keys: list[str]) -> DataFrame:
    """Cells with a top and shaded cells of each footprint: keys, n_cells, shaded.

    ``spans`` has the keys, row, c0 and c1; ``shaded`` a count for each elevation.
    """
    own = F.filter(F.slice("shade", F.col("c0") + 1, F.col("c1") - F.col("c0") + 1), lambda s: s.isNotNull())
    cut = spans.join(shade, ["nl_name", "row"]).withColumn("own", own)

    def hit(bit: int):
        return F.sum(F.size(F.filter("own", lambda s: s.bitwiseAND(F.lit(bit)) != 0)))

    suns = range(len(ELEVATIONS))
    counts = [hit(1 << k).alias(f"n{k}") for k in suns]
    sums = cut.groupBy(*keys).agg(F.sum(F.size("own")).alias("n_cells"), *counts)
    return sums.select(*keys, "n_cells", F.array(*[f"n{k}" for k in suns]).alias("shaded"))
