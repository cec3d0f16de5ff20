"""Named queries over a folder of landed tables.

Every function takes a SparkSession and the folder holding the tables and
returns a DataFrame. Stages shared by several branches are computed at the call
and kept in the checkpoint folder; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roofline import session as S
from roofline.functions import geometry as G
from roofline.operators import chm as CH
from roofline.operators import clip as C
from roofline.operators import evaluate as EV
from roofline.operators import raster as R
from roofline.operators import requests as RQ
from roofline.operators.spatial import box_pairs
from roofline.plans.workflow import KEYS, ROW, Workflow
from roofline.sources.tables import Tables

GEOM_KEYS = ("sheet", "fid", "identificatie")


def _wf(spark: SparkSession, folder: str) -> Workflow:
    return Workflow(spark, folder)


# ------------------------------------------------------------------ register

def registry_municipalities(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct municipalities, 1-based code-point position, name count."""
    return _wf(spark, folder).municipalities


def registry_neighbourhood_list(spark: SparkSession, folder: str) -> DataFrame:
    """Per municipality, the numbered list requests pick from."""
    return _wf(spark, folder).neighbourhoods


def parse_picks(spark: SparkSession, folder: str) -> DataFrame:
    """Validity, parsed positions and refusal reason of every request."""
    return _wf(spark, folder).parsed.select("request_id", "valid", "positions", "reason")


def select_neighbourhoods(spark: SparkSession, folder: str) -> DataFrame:
    """Register codes and names each valid request selects."""
    return _wf(spark, folder).selected.select("request_id", "bu_code", "bu_naam")


def request_name(spark: SparkSession, folder: str) -> DataFrame:
    """Name of each valid request: the key of its rasters and results."""
    return _wf(spark, folder).request_names


def boundary_by_code(spark: SparkSession, folder: str) -> DataFrame:
    """Outlines of each valid request's selected codes."""
    return _wf(spark, folder).outlines


def missing_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    """Register codes without an outline."""
    t = Tables(spark, folder)
    return RQ.missing_boundaries(t.registry, t.boundary)


def request_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Bounding box of each request's outlines (the raster fetch window)."""
    return _wf(spark, folder).bounds


def outline_centroids(spark: SparkSession, folder: str) -> DataFrame:
    """Area centroid of each outline and the centre of its request."""
    return _wf(spark, folder).centroids


# -------------------------------------------------------------------- sheets

def sheet_within(spark: SparkSession, folder: str) -> DataFrame:
    """Sheets that wholly contain each requested outline."""
    return _wf(spark, folder).within


def sheet_first_match(spark: SparkSession, folder: str) -> DataFrame:
    """The single sheet read for requests with a containing sheet."""
    return _wf(spark, folder).first_match


def sheet_centre(spark: SparkSession, folder: str) -> DataFrame:
    """Sheet holding the centre of requests no sheet contains."""
    return _wf(spark, folder).centre_sheet


def sheet_touching(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered pairs of touching sheets (neighbours of the fallback)."""
    return _wf(spark, folder).touching


def match_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Sheet suffixes whose footprint files each request needs."""
    return _wf(spark, folder).matched


def buildings_for_sheets(spark: SparkSession, folder: str) -> DataFrame:
    """Footprint rows of each request's matched sheets, merged."""
    return _wf(spark, folder).buildings.select(
        "request_id", "sheet", "identificatie", "h_maaiveld", "dd_h_dak_m", "geom"
    )


# ---------------------------------------------------------------- footprints

def footprint_sheet_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Buildings delivered more than once, in one or several sheet files."""
    b = Tables(spark, folder).building.filter(F.trim("identificatie") != "")
    return (
        b.groupBy("identificatie")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.array_sort(F.collect_set("sheet")).alias("sheets"),
            (F.min("geom") == F.max("geom")).alias("same_geometry"),
        )
        .filter(F.col("n_rows") > 1)
    )


def footprint_geometry_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Area, centroid, bounds and vertex count of every footprint row."""
    b = Tables(spark, folder).building
    s = b.select(
        *GEOM_KEYS, G.moments("geom").alias("m"),
        G.bounds("geom").alias("b"), G.n_vertices("geom").alias("n_vertices"),
    )
    c = G.centroid_of_moments("m")
    return s.select(
        *GEOM_KEYS, F.col("m.w").alias("area"), c["x"].alias("cx"), c["y"].alias("cy"),
        "b.xmin", "b.ymin", "b.xmax", "b.ymax", "n_vertices",
    )


def footprints_per_sheet(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, buildings and missing heights per footprint file."""
    b = Tables(spark, folder).building
    return b.groupBy("sheet").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("identificatie").alias("n_buildings"),
        F.count_if(F.col("dd_h_dak_m").isNull()).alias("n_null_roof"),
        F.count_if(F.col("h_maaiveld").isNull()).alias("n_null_ground"),
    )


def building_relation(spark: SparkSession, folder: str) -> DataFrame:
    """Each gathered footprint as inside, straddling or outside its outlines."""
    return _wf(spark, folder).relation


def boundary_buildings_count(spark: SparkSession, folder: str) -> DataFrame:
    """Per name, footprints inside, straddling and outside its outlines."""
    return _wf(spark, folder).relation_counts


def clip_area_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each clipped footprint's area inside its outlines."""
    c = _wf(spark, folder).clipped
    return c.select(
        *KEYS, "full_area", "area",
        F.when(F.col("full_area") != 0, F.col("area") / F.col("full_area")).alias("share"),
    )


def clip_polygon_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exact intersection of every outline with every footprint it meets.

    Candidate pairs come from a grid join on bounding boxes; the kernel cuts
    each pair (concave outlines, holes, several parts, shared edges and vertex
    contacts included). Pairs with a zero-area intersection are dropped.
    """
    t = Tables(spark, folder)
    o = t.boundary.select(
        "bu_code", F.col("geom").alias("o_geom"), G.bounds("geom").alias("o_box")
    )
    b = t.building.select(
        *GEOM_KEYS, F.col("geom").alias("b_geom"), G.bounds("geom").alias("b_box")
    )
    pairs = box_pairs(o, b, "o_box", "b_box", 500.0)
    r = pairs.withColumn("_i", C.intersection("b_geom", "o_geom"))
    return r.filter(F.col("_i.area") > 0).select(
        "bu_code", *GEOM_KEYS, F.col("_i.area").alias("area"), F.col("_i.geom").alias("geom")
    )


def reproject_wgs84(spark: SparkSession, folder: str) -> DataFrame:
    """Clipped footprint geometry in WGS 84 longitude/latitude."""
    return _wf(spark, folder).wgs84.drop("row_id")


def truth_height(spark: SparkSession, folder: str) -> DataFrame:
    """Measured height (roof minus ground) of each clipped footprint."""
    return _wf(spark, folder).truths.select(*KEYS, "truth")


# ------------------------------------------------------------------- rasters

def manifest_names(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct manifest names with their line counts."""
    return _wf(spark, folder).manifest_names


def raster_inventory(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return R.inventory(t.raster_meta, t.raster_line)


def raster_pair_check(spark: SparkSession, folder: str) -> DataFrame:
    """Both rasters present with equal grids, per manifest name."""
    return _wf(spark, folder).pair_check


def stale_manifest_names(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest names whose rasters or producing request are gone."""
    wf = _wf(spark, folder)
    named = wf.request_names.select("nl_name").distinct().withColumn("_req", F.lit(True))
    j = wf.pair_check.join(named, "nl_name", "left")
    missing_raster = ~(F.col("has_dsm") & F.col("has_dtm"))
    missing_request = F.col("_req").isNull()
    return j.filter(missing_raster | missing_request).select(
        "nl_name", missing_raster.alias("missing_raster"), missing_request.alias("missing_request")
    )


def raster_cells(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return R.cells(t.raster_meta, t.raster_line)


def raster_nodata_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return R.nodata_counts(t.raster_meta, t.raster_line)


def raster_window(spark: SparkSession, folder: str) -> DataFrame:
    """Raster cells inside each request's bounding box."""
    wf = _wf(spark, folder)
    return R.window_cells(
        wf.bounds, wf.request_names.select("request_id", "nl_name"),
        wf.t.raster_meta, wf.t.raster_line,
    )


def raster_resample(spark: SparkSession, folder: str, factor: int = 2) -> DataFrame:
    """Rasters coarsened by ``factor`` (block means of non-missing cells)."""
    t = Tables(spark, folder)
    return R.resample(t.raster_meta, t.raster_line, factor)


def dtm_fill_nearest(spark: SparkSession, folder: str) -> DataFrame:
    """Every terrain hole with its nearest known cell and value."""
    from roofline.operators import fill as FI

    t = Tables(spark, folder)
    f = FI.fill_terrain(t.raster_meta, t.raster_line)
    return f.select("nl_name", "row", F.explode("holes").alias("h")).select(
        "nl_name", "row", F.col("h.col").alias("col"), F.col("h.src_row").alias("src_row"),
        F.col("h.src_col").alias("src_col"), F.col("h.d2").alias("d2"), F.col("h.v").alias("v"),
    )


def dtm_filled_raster(spark: SparkSession, folder: str) -> DataFrame:
    """The gap-filled terrain raster, cells without any source as 0."""
    from roofline.operators import fill as FI

    t = Tables(spark, folder)
    f = FI.fill_terrain(t.raster_meta, t.raster_line)
    return f.select("nl_name", "row", F.posexplode("vals").alias("col", "v"))


def chm_raster(spark: SparkSession, folder: str) -> DataFrame:
    """Height raster cells: surface minus filled terrain, clamped."""
    return CH.chm_cells(_wf(spark, folder).chm_lines)


def chm_summary(spark: SparkSession, folder: str) -> DataFrame:
    return CH.chm_summary(_wf(spark, folder).chm_lines)


def neighbourhood_mask_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Surface-grid cells inside each name's outline union."""
    return _wf(spark, folder).mask_cells


def srid_check(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinate-system codes of outlines, footprints and rasters per name."""
    wf = _wf(spark, folder)
    names = wf.manifest_names.select("nl_name")
    nr = names.join(wf.name_request, "nl_name", "left")
    o = nr.join(wf.outlines.select("request_id", "srid"), "request_id").groupBy("nl_name").agg(
        F.array_sort(F.collect_set("srid")).alias("outline_srids")
    )
    files = wf.t.building.groupBy("sheet").agg(F.collect_set("srid").alias("srids"))
    b = names.join(wf.wanted, "nl_name").join(files, "sheet").withColumn("srid", F.explode("srids")).groupBy("nl_name").agg(
        F.array_sort(F.collect_set("srid")).alias("footprint_srids")
    )
    r = wf.meta.groupBy("nl_name").agg(F.array_sort(F.collect_set("srid")).alias("raster_srids"))
    empty = F.array().cast("array<int>")
    j = names.join(o, "nl_name", "left").join(b, "nl_name", "left").join(r, "nl_name", "left")
    j = j.select(
        "nl_name",
        *[F.coalesce(c, empty).alias(c) for c in ("outline_srids", "footprint_srids", "raster_srids")],
    )
    consistent = (
        (F.size("outline_srids") == 1)
        & (F.col("outline_srids") == F.col("footprint_srids"))
        & (F.col("outline_srids") == F.col("raster_srids"))
    )
    return j.withColumn("consistent", consistent)


# ---------------------------------------------------------------- estimates

def footprint_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Height-raster cells covered by each clipped footprint."""
    return _wf(spark, folder).footprint_cells


def zonal_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Mean height of each clipped footprint (0 and missing cells skipped)."""
    return _wf(spark, folder).zonal.drop("row_id")


def zonal_mean_unclipped(spark: SparkSession, folder: str) -> DataFrame:
    """Mean height of every gathered footprint, uncut."""
    return _wf(spark, folder).zonal_unclipped


def building_heights(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated height of every clipped footprint of every ready name."""
    return _wf(spark, folder).zonal.select(*KEYS, "mean_value")


# ---------------------------------------------------------------- evaluation

def null_report(spark: SparkSession, folder: str) -> DataFrame:
    wf = _wf(spark, folder)
    return EV.null_report(wf.zonal.select(*ROW, "mean_value"), wf.truths, ROW)


def rmse_all(spark: SparkSession, folder: str) -> DataFrame:
    return EV.rmse_by(_wf(spark, folder).pairs, ["nl_name"])


def rmse_filtered(spark: SparkSession, folder: str) -> DataFrame:
    return EV.rmse_by(_wf(spark, folder).filtered_pairs, ["nl_name"])


def rmse_overall(spark: SparkSession, folder: str) -> DataFrame:
    return EV.overall(_wf(spark, folder).pairs)


def classes_height_difference(spark: SparkSession, folder: str) -> DataFrame:
    return EV.class_counts(
        _wf(spark, folder).filtered_pairs, "height_difference", EV.BINS_HEIGHT_DIFFERENCE
    )


def classes_absolute_difference(spark: SparkSession, folder: str) -> DataFrame:
    return EV.class_counts(
        _wf(spark, folder).filtered_pairs, "absolute_difference", EV.BINS_ABSOLUTE_DIFFERENCE
    )


def classes_error_percentage(spark: SparkSession, folder: str) -> DataFrame:
    return EV.class_counts(
        _wf(spark, folder).filtered_pairs, "error_percentage", EV.BINS_ERROR_PERCENTAGE
    )


def comparison_series(spark: SparkSession, folder: str) -> DataFrame:
    return _wf(spark, folder).series.select(*KEYS, "idx", "truth", "estimate")


def evaluation_head(spark: SparkSession, folder: str) -> DataFrame:
    """First five filtered comparison rows per name."""
    return _wf(spark, folder).series.filter(F.col("idx") <= 5).select(
        *KEYS, "idx", "truth", "estimate", "error_percentage", "height_difference"
    )


def municipality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per municipality: names, estimated footprints and RMSE."""
    wf = _wf(spark, folder)
    gm = wf.name_request.join(wf.t.request.select("request_id", "gm_naam"), "request_id")
    z = wf.zonal.join(gm.select("nl_name", "gm_naam"), "nl_name")
    base = z.groupBy("gm_naam").agg(
        F.count_distinct("nl_name").alias("n_names"), F.count(F.lit(1)).alias("n_footprints")
    )
    p = wf.pairs.join(gm.select("nl_name", "gm_naam"), "nl_name")
    s = EV.summary_by(p, ["gm_naam"])
    j = base.join(s, "gm_naam", "left")
    return j.select(
        "gm_naam", "n_names", "n_footprints",
        F.coalesce("n_pairs", F.lit(0)).cast("bigint").alias("n_pairs"), "rmse_all",
        "rmse_filtered",
    )


def sheet_error_summary(spark: SparkSession, folder: str) -> DataFrame:
    p = _wf(spark, folder).pairs
    return p.groupBy("sheet").agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg(F.col("truth") - F.col("mean_value")).alias("mean_difference"),
        EV.rmse(F.col("truth"), F.col("mean_value")).alias("rmse_all"),
    )


def height_by_year(spark: SparkSession, folder: str) -> DataFrame:
    p = _wf(spark, folder).pairs
    decade = (F.floor(F.col("bouwjaar") / 10) * 10).cast("int")
    return p.groupBy(decade.alias("decade")).agg(
        F.count(F.lit(1)).alias("n_pairs"),
        F.avg("truth").alias("mean_truth"),
        F.avg("mean_value").alias("mean_estimate"),
        EV.rmse(F.col("truth"), F.col("mean_value")).alias("rmse_all"),
    )


# ---------------------------------------------------------------------- maps


# Results of the simpler queries stated in plain SQL (DuckDB dialect), used by
# the tests as an independent statement of what the functions return.
MANIFEST_NAMES_SQL = """
SELECT nl_name, count(*) AS n_lines FROM manifest GROUP BY nl_name
"""

FOOTPRINTS_PER_SHEET_SQL = """
SELECT sheet, count(*) AS n_rows, count(DISTINCT identificatie) AS n_buildings,
       count(*) FILTER (WHERE dd_h_dak_m IS NULL) AS n_null_roof,
       count(*) FILTER (WHERE h_maaiveld IS NULL) AS n_null_ground
FROM building GROUP BY sheet
"""

FOOTPRINT_REPEATS_SQL = """
SELECT identificatie, count(*) AS n_rows, list_sort(list_distinct(list(sheet))) AS sheets,
       count(DISTINCT geom) = 1 AS same_geometry
FROM building WHERE trim(identificatie) <> ''
GROUP BY identificatie HAVING count(*) > 1
"""
