"""One seamless raster from many overlapping ones, in square tiles and levels.

Level 0 has cells of ``CELL`` map units; each further level doubles their side.
Every level keeps sums and counts, so a coarse cell is the mean of the original
values in it, not of finer cells. Tiles are stored by level and by blocks of
tiles, so that reading a map window skips all other folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roofline.operators import raster as R

#: Side of the cells of level 0, in map units.
CELL = 2.5
#: Cells along the side of a tile.
TILE = 128
#: Tiles along the side of a block, which is one folder of each level.
BLOCK = 16
LEVELS = 7

TILES = "level int, tile_x bigint, tile_y bigint, vals array<float>, n_known int, block_x bigint, block_y bigint"


def finest_cells(lines: DataFrame, grids: DataFrame, values: str) -> DataFrame:
    """Sum and count of the values in each cell of level 0: gx, gy, total, n.

    ``lines`` has nl_name, row and an array named ``values``; ``grids`` the
    origin and cell size of each name. Null values are left out.
    """
    placed = lines.join(grids.select("nl_name", "origin_x", "origin_y", "px_w", "px_h"), "nl_name")
    each = placed.select(
        "origin_x", "px_w", F.floor(R.cell_y("row") / CELL).alias("gy"), F.posexplode(values).alias("col", "v")
    ).where("v IS NOT NULL")
    return each.groupBy(F.floor(R.cell_x("col") / CELL).alias("gx"), "gy").agg(
        F.sum(F.col("v").cast("double")).alias("total"), F.count("*").alias("n")
    )


def coarser(cells: DataFrame) -> DataFrame:
    """Four cells of a level become one of the next."""
    return cells.groupBy(F.shiftright("gx", 1).alias("gx"), F.shiftright("gy", 1).alias("gy")).agg(
        F.sum("total").alias("total"), F.sum("n").alias("n")
    )


def tiles(cells: DataFrame) -> DataFrame:
    """Tiles with at least one value: tile_x, tile_y, vals, n_known.

    ``vals`` runs from north to south, and each line from west to east.
    """
    side = F.lit(TILE)
    lines = cells.groupBy(
        F.floor(F.col("gx") / side).alias("tile_x"), F.floor(F.col("gy") / side).alias("tile_y"),
        (TILE - 1 - F.pmod("gy", side)).cast("int").alias("line"),
    ).agg(
        F.map_from_entries(F.collect_list(F.struct(
            F.pmod("gx", side).cast("int"), (F.col("total") / F.col("n")).cast("float")
        ))).alias("known")
    )
    places = F.sequence(F.lit(0), side - 1)
    whole = lines.select(
        "tile_x", "tile_y", "line", F.size("known").alias("n"),
        F.transform(places, lambda i: F.try_element_at("known", i)).alias("cells"),
    ).groupBy("tile_x", "tile_y").agg(
        F.map_from_entries(F.collect_list(F.struct("line", "cells"))).alias("lines"), F.sum("n").cast("int").alias("n_known")
    )
    blank = F.array_repeat(F.lit(None).cast("float"), TILE)
    vals = F.flatten(F.transform(places, lambda i: F.coalesce(F.try_element_at("lines", i), blank)))
    return whole.select("tile_x", "tile_y", vals.alias("vals"), "n_known")


def write_mosaic(cells: DataFrame, path: str) -> DataFrame:
    """Write the tiles of all levels to ``path`` and return them."""
    made = None
    for level in range(LEVELS):
        # Each level is made from the one before, a quarter of its size or more.
        cells = (coarser(cells) if level else cells).checkpoint()
        own = tiles(cells).select(F.lit(level).alias("level"), "*")
        made = own if made is None else made.union(own)
    blocks = [F.floor(F.col(f"tile_{a}") / BLOCK).alias(f"block_{a}") for a in "xy"]
    made.select("*", *blocks).repartition("level", "block_x", "block_y").write.partitionBy(
        "level", "block_x", "block_y"
    ).parquet(path)
    return read_mosaic(cells.sparkSession, path)


def read_mosaic(spark: SparkSession, path: str) -> DataFrame:
    """All tiles: level, tile_x, tile_y, vals, n_known."""
    return spark.read.schema(TILES).parquet(path).select("level", "tile_x", "tile_y", "vals", "n_known")


def read_window(spark: SparkSession, path: str, level: int, xmin: float, ymin: float, xmax: float, ymax: float) -> DataFrame:
    """Tiles of a level that meet a map window; only their blocks are read."""
    side = CELL * 2**level * TILE
    found = spark.read.schema(TILES).parquet(path).where(F.col("level") == level)
    for axis, low, high in (("x", xmin, xmax), ("y", ymin, ymax)):
        first, last = int(low // side), int(high // side)
        found = found.where(F.col(f"block_{axis}").between(first // BLOCK, last // BLOCK))
        found = found.where(F.col(f"tile_{axis}").between(first, last))
    return found.select("level", "tile_x", "tile_y", "vals", "n_known")
