"""Lands the register, the outlines and the map-sheet index from delivered files.

The register comes as CSV with a header, the others as GeoJSON feature
collections. They become the tables that the workflow reads, so it can run on
``out_dir`` once footprints and rasters are there as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roofline.functions.geometry import MPOLY
from roofline.sources.geojson import read_collections
from roofline.sources.tables import SCHEMAS, Tables, table_path

#: Quotes are doubled inside quotes. An empty field is null, a quoted empty one is "";
#: the reader tells them apart by a null value that no text has.
CSV = {
    "header": True, "quote": '"', "escape": '"', "multiLine": True, "nullValue": "\0", "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "maxCharsPerColumn": -1,
    "enforceSchema": False, "mode": "FAILFAST",
}


def land_deliveries(spark: SparkSession, registry: str, boundary: str, sheet: str, out_dir: str) -> Tables:
    """Write the tables registry, boundary and sheet to ``out_dir``.

    The first three paths name the delivered files. Values are kept as they are,
    and so are repeated rows. A damaged file or feature fails the job. As values
    may hold line breaks, one task reads a CSV file, row by row; collections are
    read by many tasks.
    """
    outlines = read_collections(spark, boundary, "bu_code string, bu_naam string, gm_naam string, srid int")
    index = read_collections(spark, sheet, "kaartbladNr string, srid int")
    landed = {
        "registry": spark.read.schema(SCHEMAS["registry"]).options(**CSV).csv(registry),
        "boundary": outlines.select("bu_code", "bu_naam", "gm_naam", "geom", "srid"),
        "sheet": index.select(F.col("kaartbladNr").alias("kaartblad_nr"), "geom", "srid"),
    }
    for name, rows in landed.items():
        rows.write.mode("overwrite").parquet(table_path(out_dir, name))
    return Tables(spark, out_dir)


def landed_rows(t: Tables) -> DataFrame:
    """Rows of the three tables under common column names; what a table lacks is null."""

    def rows(source: str, code: str, **own):
        columns = {"name": "string", "gm_code": "string", "gm_naam": "string", "geom": MPOLY, "srid": "int"}
        return getattr(t, source).select(
            F.lit(source).alias("source"), F.col(code).alias("code"),
            *[(F.col(own[c]) if c in own else F.lit(None).cast(kind)).alias(c) for c, kind in columns.items()],
        )

    return (
        rows("registry", "bu_code", name="bu_naam", gm_code="gm_code", gm_naam="gm_naam")
        .union(rows("boundary", "bu_code", name="bu_naam", gm_naam="gm_naam", geom="geom", srid="srid"))
        .union(rows("sheet", "kaartblad_nr", geom="geom", srid="srid"))
    )
