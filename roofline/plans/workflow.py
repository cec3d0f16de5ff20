"""The building-height workflow as one lazy plan over a table folder.

:class:`Workflow` exposes every stage of the chain as a memoized DataFrame:
requests -> selected outlines -> matched sheets -> gathered footprints ->
clipped footprints; manifest names -> raster checks -> filled terrain ->
height raster -> zonal means -> evaluation. Stages are built on first use, so
a query only plans what it needs, and Catalyst sees the whole chain at once.

Stages that feed several branches of the same plan are materialised with a
reliable checkpoint in the session's checkpoint folder: the small request-side
tables (parsed requests, selected codes, request names, outlines, sheet
contacts, matched sheets), the polygon kernel's output (clipped footprints),
the height raster lines (terrain fill included) and the per-footprint
estimates. Otherwise every branch would recompute them.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roofline.functions import geometry as G
from roofline.functions import reproject as RP
from roofline.operators import chm as CH
from roofline.operators import clip as C
from roofline.operators import evaluate as EV
from roofline.operators import fill as FI
from roofline.operators import layers as L
from roofline.operators import raster as R
from roofline.operators import rasterize as RZ
from roofline.operators import requests as RQ
from roofline.operators import sheets as SH
from roofline.operators import zonal as Z
from roofline.operators.spatial import box_pairs
from roofline.sources.tables import Tables

# A footprint row of a request name: the file it came from and its number.
KEYS = ("nl_name", "sheet", "fid", "identificatie")
# Files repeat some rows as a whole, so each gathered row gets a number as well.
ROW = (*KEYS, "row_id")

# Grid cell size (metres) of the candidate join between rasters and footprints.
RASTER_CELL = 500.0


class Workflow:
    def __init__(self, spark: SparkSession, folder: str, materialize: bool = True,
                 by_position: bool = False):
        self.spark = spark
        self.t = Tables(spark, folder)
        self.materialize = materialize
        # Whether terrain is looked up by map position instead of row and column.
        self.by_position = by_position

    def _keep(self, df: DataFrame) -> DataFrame:
        return df.checkpoint(eager=True) if self.materialize else df

    # ------------------------------------------------------------ requests
    @cached_property
    def municipalities(self) -> DataFrame:
        return RQ.municipalities(self.t.registry)

    @cached_property
    def neighbourhoods(self) -> DataFrame:
        return RQ.neighbourhood_list(self.t.registry)

    @cached_property
    def parsed(self) -> DataFrame:
        return self._keep(RQ.parse_picks(self.t.request, self.t.registry))

    @cached_property
    def picked(self) -> DataFrame:
        return RQ.picked_names(self.parsed, self.neighbourhoods)

    @cached_property
    def selected(self) -> DataFrame:
        return self._keep(RQ.selected_codes(self.picked, self.t.registry))

    @cached_property
    def request_names(self) -> DataFrame:
        return self._keep(RQ.request_names(self.parsed, self.picked))

    @cached_property
    def outlines(self) -> DataFrame:
        return self._keep(RQ.outlines(self.selected, self.t.boundary))

    @cached_property
    def bounds(self) -> DataFrame:
        return RQ.request_bounds(self.outlines)

    @cached_property
    def centroids(self) -> DataFrame:
        return RQ.outline_centroids(self.outlines)

    @cached_property
    def name_request(self) -> DataFrame:
        """Each request name with the lowest request id that produces it."""
        return self.request_names.groupBy("nl_name").agg(
            F.min("request_id").alias("request_id")
        )

    # -------------------------------------------------------------- sheets
    @cached_property
    def within(self) -> DataFrame:
        return SH.within(self.outlines, self.t.sheet)

    @cached_property
    def first_match(self) -> DataFrame:
        return SH.first_match(self.within)

    @cached_property
    def centre_sheet(self) -> DataFrame:
        centres = (
            self.centroids.select("request_id", "centre_x", "centre_y")
            .distinct()
            .join(self.within.select("request_id"), "request_id", "left_anti")
        )
        return SH.centre_sheet(centres, self.t.sheet)

    @cached_property
    def touching(self) -> DataFrame:
        return self._keep(SH.touching(self.t.sheet))

    @cached_property
    def matched(self) -> DataFrame:
        with_outlines = self.outlines.select("request_id").distinct()
        return self._keep(
            SH.match(with_outlines, self.first_match, self.centre_sheet, self.touching)
        )

    @cached_property
    def buildings(self) -> DataFrame:
        """Gathered footprint rows per request (``request_id`` + building)."""
        return SH.buildings_for_sheets(
            self.matched.filter(F.col("suffixes").isNotNull()), self.t.building
        )

    @cached_property
    def wanted(self) -> DataFrame:
        """Footprint files that each name reads: ``nl_name, request_id, sheet``."""
        sheets = SH.wanted_sheets(self.matched.filter(F.col("suffixes").isNotNull()))
        return self.name_request.join(sheets, "request_id")

    # ------------------------------------------------------------ clipping
    @cached_property
    def masks(self) -> DataFrame:
        return self._keep(C.mask_from_outlines(self.outlines, "request_id"))

    @cached_property
    def outline_crs(self) -> DataFrame:
        return self.outlines.groupBy("request_id").agg(F.min("srid").alias("o_srid"))

    def _in_outline_crs(self, df: DataFrame) -> DataFrame:
        """``geom`` in the outlines' coordinate system, with ``srid`` to match."""
        return df.withColumn(
            "geom",
            F.when(F.col("srid") == F.col("o_srid"), F.col("geom")).otherwise(
                RP.to_srid("geom", "srid", "o_srid")
            ),
        ).withColumn("srid", F.col("o_srid"))

    def _in_every_crs(self, df: DataFrame) -> DataFrame:
        """``df`` once in each coordinate system that outlines have (``o_srid``)."""
        return self._in_outline_crs(df.crossJoin(F.broadcast(self.outline_crs.select("o_srid").distinct())))

    @cached_property
    def relation(self) -> DataFrame:
        """Every gathered footprint of every request, classified."""
        b = self._in_outline_crs(self.buildings.join(self.outline_crs, "request_id"))
        return C.clip_to_masks(b, self.masks, "request_id").select(
            "request_id", "sheet", "fid", "identificatie", "relation"
        )

    def shared_area(self, footprints: DataFrame, wanted: DataFrame) -> DataFrame:
        """``footprints`` that share area with the outlines of a name, cut to them.

        ``wanted`` is :attr:`wanted`, or its rows of some names.
        """
        wanted = wanted.join(self.outline_crs, "request_id")
        masks = self.masks.join(wanted.select("request_id"), "request_id", "left_semi")
        c = C.clip_met(self._in_every_crs(footprints), wanted, masks, "request_id", ["sheet", "o_srid"])
        return c.where("relation <> 'outside'").join(self.name_request, "request_id")

    @cached_property
    def relation_counts(self) -> DataFrame:
        """Gathered footprints of each name by relation: ``nl_name, relation, n``.

        Those outside are the rest of all footprints in the name's files.
        """
        met = self.shared_area(self.t.building.select("sheet", "geom", "srid"), self.wanted)
        met = self._keep(met.groupBy("nl_name", "relation").agg(F.count(F.lit(1)).alias("n")))
        files = self.t.building.groupBy("sheet").agg(F.count(F.lit(1)).alias("n"))
        gathered = self.wanted.join(files, "sheet").select("nl_name", "n")
        rest = gathered.unionByName(met.select("nl_name", (-F.col("n")).alias("n"))).groupBy("nl_name").agg(
            F.sum("n").alias("n")
        )
        return met.unionByName(rest.where("n > 0").select("nl_name", F.lit("outside").alias("relation"), "n"))

    def clipped_for(self, names: DataFrame | None = None) -> DataFrame:
        """Footprints cut to their name's outline union (area > 0).

        ``names`` (column ``nl_name``) limits the work to some names.
        """
        wanted = self.wanted
        if names is not None:
            wanted = wanted.join(names.select("nl_name"), "nl_name", "left_semi")
        # Footprints without an identifier are told apart by their uncut shape.
        blank = F.col("identificatie").rlike(r"^\s*$")
        b = self.t.building.withColumn("shape", F.when(blank, F.sha2(F.to_json("geom"), 256)))
        c = self.shared_area(b, wanted)
        geom = F.when(F.col("relation") == "inside", F.col("geom")).otherwise(F.col("clip_geom"))
        return c.select(
            *KEYS, "request_id", "bouwjaar", "dd_h_dak_m", "dd_h_dak_max", "h_maaiveld", "shape", "area",
            "full_area", geom.alias("geom"), "srid",
            F.monotonically_increasing_id().alias("row_id"),
        )

    @cached_property
    def clipped(self) -> DataFrame:
        """Clipped footprints of every name, materialised once per workflow."""
        return self._keep(self.clipped_for())

    def use_clipped(self, clipped: DataFrame) -> None:
        """Use already written clipped footprints instead of clipping again."""
        self.__dict__["clipped"] = clipped

    def restrict_names(self, names: DataFrame) -> None:
        """Limit the raster and estimate stages to ``names`` (``nl_name``)."""
        self.__dict__["chm_names"] = names.select("nl_name")

    def use_names(self, names: DataFrame) -> None:
        """Process ``names`` (``nl_name``) instead of those of the manifest."""
        self.__dict__["manifest_names"] = names

    def keep_filled(self) -> None:
        """Fill the terrain once, for callers that use it more than once."""
        self.__dict__["filled"] = self._keep(self.filled)

    def use_filled(self, filled: DataFrame) -> None:
        """Use this filled terrain, which may hold other names as well."""
        self.__dict__["filled"] = filled

    def use_rasters(self, raster_meta: DataFrame, raster_line: DataFrame) -> None:
        """Use these rasters instead of the landed ones."""
        self.t.__dict__.update(raster_meta=raster_meta, raster_line=raster_line)

    @cached_property
    def truths(self) -> DataFrame:
        return self.clipped.select(*ROW, "bouwjaar", EV.truth().alias("truth"))

    # ------------------------------------------------------------- rasters
    @cached_property
    def meta(self) -> DataFrame:
        return R.meta(self.t.raster_meta)

    @cached_property
    def manifest_names(self) -> DataFrame:
        return self.t.manifest.groupBy("nl_name").agg(F.count(F.lit(1)).alias("n_lines"))

    @cached_property
    def pair_check(self) -> DataFrame:
        return R.pair_check(self.manifest_names, self.t.raster_meta)

    @cached_property
    def chm_names(self) -> DataFrame:
        """Ready manifest names whose terrain raster has a known cell."""
        ready = self.pair_check.filter("ready").select("nl_name")
        known = FI.known_terrain_names(
            self.t.raster_meta, self.t.raster_line.join(ready, "nl_name", "left_semi")
        )
        return self._keep(ready.join(known, "nl_name", "left_semi"))

    @cached_property
    def filled(self) -> DataFrame:
        lines = self.t.raster_line.join(self.chm_names, "nl_name", "left_semi")
        return FI.fill_terrain(self.t.raster_meta, lines)

    @cached_property
    def chm_lines(self) -> DataFrame:
        terrain = CH.on_surface_grid(self.t.raster_meta, self.filled) if self.by_position else self.filled
        return self._keep(
            CH.chm_lines(self.chm_names, self.t.raster_meta, self.t.raster_line, terrain)
        )

    @cached_property
    def dsm_grid(self) -> DataFrame:
        return self.meta.filter(F.col("coverage") == R.DSM).select("nl_name", *RZ.GRID)

    # --------------------------------------------------------------- zonal
    @cached_property
    def estimated(self) -> DataFrame:
        """Clipped footprints of names that have a height raster."""
        return self.clipped.join(self.chm_names, "nl_name", "left_semi")

    @cached_property
    def spans(self) -> DataFrame:
        return RZ.spans(self.estimated.join(self.dsm_grid, "nl_name"), ROW)

    @cached_property
    def zonal(self) -> DataFrame:
        return self._keep(Z.zonal_mean(self.estimated, self.spans, self.chm_lines, ROW))

    @cached_property
    def covered(self) -> DataFrame:
        """Height-raster cells of each clipped footprint row."""
        return Z.covered_cells(self.spans, self.chm_lines, ROW)

    @cached_property
    def footprint_cells(self) -> DataFrame:
        return self.covered.drop("row_id")

    @cached_property
    def written_grids(self) -> DataFrame:
        """Grid and nodata tag of the two rasters that are written for each name."""
        product = F.when(F.col("coverage") == R.DTM, "filled_terrain").otherwise("height")
        return self.meta.where(F.col("coverage").isin(R.DSM, R.DTM)).join(self.chm_names, "nl_name", "left_semi").select(
            "nl_name", product.alias("product"), "origin_x", "origin_y", "px_w", "px_h",
            "n_rows", "n_cols", F.lit(0.0).alias("nodata"), "srid",
        )

    @cached_property
    def zonal_unclipped(self) -> DataFrame:
        """Mean height of every gathered footprint, uncut.

        Only footprints whose box meets the raster are looked up in it. The others
        have no cells, so they are listed as they are read.
        """
        wanted = self.wanted.join(self.chm_names, "nl_name", "left_semi").join(self.outline_crs, "request_id")
        windows = self._keep(
            wanted.select("nl_name", "sheet", "o_srid").join(
                self.dsm_grid.select("nl_name", RZ.grid_box().alias("r_box")), "nl_name", "left"
            )
        )
        b = self._in_every_crs(self.t.building.select("sheet", "fid", "identificatie", "geom", "srid"))
        b = b.withColumn("b_box", G.bounds("geom"))
        boxes = windows.select("nl_name", "r_box").distinct()
        near = box_pairs(boxes, b, "r_box", "b_box", RASTER_CELL).join(
            windows.select("nl_name", "sheet", "o_srid"), ["nl_name", "sheet", "o_srid"], "left_semi"
        )
        near = self._keep(near.select(*KEYS, "geom", F.monotonically_increasing_id().alias("row_id")))
        sp = RZ.spans(near.join(self.dsm_grid, "nl_name"), ROW)
        found = Z.zonal_mean(near, sp, self.chm_lines, ROW).drop("n_zero", "row_id")
        meets = F.coalesce(G.bbox_intersects("r_box", "b_box"), F.lit(False))
        far = b.drop("geom").join(F.broadcast(windows), ["sheet", "o_srid"]).where(~meets)
        return found.unionByName(
            far.select(*KEYS, F.lit(None).cast("double").alias("mean_value"), F.lit(0).cast("bigint").alias("n_cells"))
        )

    @cached_property
    def mask_cells(self) -> DataFrame:
        o = self.name_request.join(self.outlines, "request_id").join(self.dsm_grid, "nl_name")
        return RZ.united_cells(RZ.spans(o, ["nl_name", "bu_code"]), ["nl_name"])

    # ---------------------------------------------------------- evaluation
    @cached_property
    def pairs(self) -> DataFrame:
        return EV.pairs(self.zonal.select(*ROW, "mean_value"), self.truths, ROW)

    @cached_property
    def filtered_pairs(self) -> DataFrame:
        return EV.filtered(self.pairs)

    @cached_property
    def series(self) -> DataFrame:
        return EV.comparison_series(self.filtered_pairs)

    # ---------------------------------------------------------- geography
    def lonlat(self, footprints: DataFrame) -> DataFrame:
        """``footprints`` with their shape in longitude/latitude (``geom_wgs84``)."""
        return footprints.select(
            *ROW, RP.to_srid("geom", "srid", F.lit(RP.WGS84)).alias("geom_wgs84")
        )

    @cached_property
    def wgs84(self) -> DataFrame:
        return self.lonlat(self.clipped)

    @cached_property
    def features(self) -> DataFrame:
        z = self.zonal.select(*ROW, "mean_value").join(self.lonlat(self.estimated), list(ROW))
        return z.select(
            *KEYS, "mean_value", "geom_wgs84",
            L.feature("geom_wgs84", F.col("mean_value").alias("MeanValue")).alias("feature"),
        )
