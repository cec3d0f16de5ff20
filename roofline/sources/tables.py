"""Readers of the landed workflow tables.

Every table is one Parquet dataset ``<folder>/<name>.parquet``. Reads are lazy,
so Catalyst prunes columns and pushes filters into the scan of each query.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from roofline.functions.geometry import MPOLY
from roofline.session import ship_package

TABLES = (
    "registry",
    "boundary",
    "sheet",
    "building",
    "request",
    "manifest",
    "raster_meta",
    "raster_line",
)

# Declared schemas: a scan never infers, and a missing optional column fails
# loudly at analysis time instead of producing silently wrong types.
SCHEMAS = {
    "registry": "bu_code STRING, bu_naam STRING, gm_code STRING, gm_naam STRING",
    "boundary": f"bu_code STRING, bu_naam STRING, gm_naam STRING, geom {MPOLY}, srid INT",
    "sheet": f"kaartblad_nr STRING, geom {MPOLY}, srid INT",
    "building": (
        "sheet STRING, fid BIGINT, identificatie STRING, bouwjaar INT, "
        "h_maaiveld DOUBLE, dd_h_dak_m DOUBLE, dd_h_dak_max DOUBLE, "
        f"geom {MPOLY}, srid INT"
    ),
    "request": "request_id BIGINT, gm_naam STRING, picks STRING",
    "manifest": "nl_name STRING",
    "raster_meta": (
        "nl_name STRING, coverage STRING, origin_x DOUBLE, origin_y DOUBLE, "
        "px_w DOUBLE, px_h DOUBLE, n_rows INT, n_cols INT, nodata DOUBLE, srid INT"
    ),
    "raster_line": "nl_name STRING, coverage STRING, row INT, vals ARRAY<FLOAT>",
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


class Tables:
    """Lazy handles on the landed tables of one folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        ship_package(spark)

    def path(self, name: str) -> str:
        return table_path(self.folder, name)

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def registry(self) -> DataFrame:
        return self.read("registry")

    @cached_property
    def boundary(self) -> DataFrame:
        return self.read("boundary")

    @cached_property
    def sheet(self) -> DataFrame:
        return self.read("sheet")

    @cached_property
    def building(self) -> DataFrame:
        return self.read("building")

    @cached_property
    def request(self) -> DataFrame:
        return self.read("request")

    @cached_property
    def manifest(self) -> DataFrame:
        return self.read("manifest")

    @cached_property
    def raster_meta(self) -> DataFrame:
        return self.read("raster_meta")

    @cached_property
    def raster_line(self) -> DataFrame:
        return self.read("raster_line")
