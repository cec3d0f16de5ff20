"""Map-sheet matching: which footprint files a request needs.

A request whose outline lies wholly inside a sheet reads only the first such
sheet (smallest code, then smallest sheet number). Otherwise the sheet that
holds the request centre strictly inside is read together with every sheet
touching it. Sheets may have any shape; for rectangles, the usual map tile, the
boxes alone decide.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roofline.functions import geometry as G
from roofline.operators import clip as C
from roofline.operators.spatial import box_cells, box_pairs, point_cell

# Grid cell size (metres) of the candidate joins between sheets and outlines.
SHEET_CELL = 2000.0


def suffix(kaartblad_nr) -> Column:
    """Lower-case part of the sheet number after the first '_' (NULL if none)."""
    k = G.col(kaartblad_nr)
    pos = F.instr(k, "_")
    return F.when(pos > 0, F.lower(F.substr(k, pos + 1, F.length(k))))


def _sheets(sheet: DataFrame) -> DataFrame:
    return sheet.select(
        "kaartblad_nr", F.col("geom").alias("s_geom"), G.bounds("geom").alias("s_box"),
        G.edges("geom").alias("s_edges"),
    )


def within(outl: DataFrame, sheet: DataFrame) -> DataFrame:
    """``request_id, bu_code, kaartblad_nr, suffix`` for closed containment."""
    s = _sheets(sheet).withColumn("_cell", F.explode(box_cells("s_box", SHEET_CELL)))
    o = outl.select("request_id", "bu_code", G.edges("geom").alias("o_edges"), G.bounds("geom").alias("o_box"))
    o = o.withColumn("_cell", point_cell("o_box.xmin", "o_box.ymin", SHEET_CELL))
    j = o.join(s, "_cell").filter(
        (F.col("o_box.xmin") >= F.col("s_box.xmin"))
        & (F.col("o_box.xmax") <= F.col("s_box.xmax"))
        & (F.col("o_box.ymin") >= F.col("s_box.ymin"))
        & (F.col("o_box.ymax") <= F.col("s_box.ymax"))
    )
    inside = is_box("s_geom", "s_box") | G.within("o_edges", "s_edges")
    return j.filter(inside).select(
        "request_id", "bu_code", "kaartblad_nr", suffix("kaartblad_nr").alias("suffix")
    )


def first_match(w: DataFrame) -> DataFrame:
    best = w.groupBy("request_id").agg(F.min(F.struct("bu_code", "kaartblad_nr")).alias("m"))
    return best.select(
        "request_id", F.col("m.kaartblad_nr").alias("kaartblad_nr"),
        suffix("m.kaartblad_nr").alias("suffix"),
    )


def centre_sheet(centres: DataFrame, sheet: DataFrame) -> DataFrame:
    """Smallest sheet holding each centre strictly inside (NULL when none).

    ``centres``: ``request_id, centre_x, centre_y``.
    """
    s = _sheets(sheet).withColumn("_cell", F.explode(box_cells("s_box", SHEET_CELL)))
    c = centres.withColumn("_cell", point_cell("centre_x", "centre_y", SHEET_CELL))
    hit = (
        c.join(s, "_cell")
        .filter(
            G.contains_point("s_edges", "centre_x", "centre_y")
            & ~G.on_boundary("s_edges", "centre_x", "centre_y")
        )
        .groupBy("request_id")
        .agg(F.min("kaartblad_nr").alias("kaartblad_nr"))
    )
    return centres.join(hit, "request_id", "left").select(
        "request_id", "centre_x", "centre_y", "kaartblad_nr"
    )


def is_box(geom, box) -> Column:
    """Whether a geometry is one axis-aligned rectangle without holes.

    A single simple ring whose area equals that of its bounding box fills the
    box, so it is the box itself.
    """
    g = G.col(geom)
    b = G.col(box)
    box_area = (b["xmax"] - b["xmin"]) * (b["ymax"] - b["ymin"])
    return (
        (F.size(g) == 1)
        & (F.size(g[0]) == 1)
        & (F.abs(G.area(g) - box_area) <= F.lit(1e-9) * F.greatest(box_area, F.lit(1.0)))
    )


def boxes_touch(a, b) -> Column:
    """Closed boxes meet while their interiors do not overlap (corners count)."""
    a, b = G.col(a), G.col(b)
    w = F.least(a["xmax"], b["xmax"]) - F.greatest(a["xmin"], b["xmin"])
    h = F.least(a["ymax"], b["ymax"]) - F.greatest(a["ymin"], b["ymin"])
    return (w >= 0) & (h >= 0) & ((w == 0) | (h == 0))


def touching(sheet: DataFrame) -> DataFrame:
    """Ordered pairs of different sheets whose boundaries meet, interiors apart.

    Candidate pairs come from a grid join on the sheet boxes. Pairs of two
    axis-aligned rectangles (the usual map tile) are decided exactly by their
    boxes; any other pair goes through the polygon kernel.
    """
    def side(p):
        return sheet.select(
            F.col("kaartblad_nr").alias(f"{p}_nr"), F.col("geom").alias(f"{p}_geom"),
            G.bounds("geom").alias(f"{p}_box"),
        ).withColumn(f"{p}_rect", is_box(f"{p}_geom", f"{p}_box"))

    pairs = box_pairs(side("a"), side("b"), "a_box", "b_box", SHEET_CELL).filter(
        F.col("a_nr") < F.col("b_nr")
    )
    rect = F.col("a_rect") & F.col("b_rect")
    by_box = pairs.filter(rect & boxes_touch("a_box", "b_box")).select("a_nr", "b_nr")
    by_kernel = (
        pairs.filter(~rect)
        .filter(C.touches("a_geom", "b_geom"))
        .select("a_nr", "b_nr")
    )
    t = by_box.unionByName(by_kernel)
    both = t.unionByName(t.select(F.col("b_nr").alias("a_nr"), F.col("a_nr").alias("b_nr")))
    return both.select(F.col("a_nr").alias("kaartblad_nr"), F.col("b_nr").alias("neighbour"))


def match(with_outlines: DataFrame, first: DataFrame, centre: DataFrame,
          touch: DataFrame) -> DataFrame:
    """``request_id, suffixes, fallback`` per request with outlines."""
    nb = touch.groupBy("kaartblad_nr").agg(
        F.array_sort(F.collect_list("neighbour")).alias("_nbs")
    )
    fb = centre.join(nb, "kaartblad_nr", "left").select(
        "request_id",
        F.when(
            F.col("kaartblad_nr").isNotNull(),
            F.concat(
                F.array(suffix("kaartblad_nr")),
                F.transform(F.coalesce("_nbs", F.array().cast("array<string>")), suffix),
            ),
        ).alias("_fb"),
    )
    r = (
        with_outlines.select("request_id")
        .join(first.select("request_id", F.col("suffix").alias("_first")), "request_id", "left")
        .join(fb, "request_id", "left")
    )
    return r.select(
        "request_id",
        F.when(F.col("_first").isNotNull(), F.array("_first")).otherwise(F.col("_fb")).alias(
            "suffixes"
        ),
        F.col("_first").isNull().alias("fallback"),
    )


def wanted_sheets(matched: DataFrame) -> DataFrame:
    """``request_id, sheet``: the footprint files each request reads."""
    return matched.select("request_id", F.explode(F.array_distinct("suffixes")).alias("sheet"))


def buildings_for_sheets(matched: DataFrame, building: DataFrame) -> DataFrame:
    """Footprint rows of each request's matched sheets (repeats kept).

    The small (request, suffix) table is joined to the footprint table on the
    sheet column, which lets the scan prune to the needed sheets.
    """
    return building.join(wanted_sheets(matched), "sheet")
