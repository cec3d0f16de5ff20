"""Rasters stored one grid line per row: metadata checks and cell views.

A raster is identified by ``(nl_name, coverage)``; ``raster_meta`` holds its
affine grid (origin of the top-left corner, pixel size, ``px_h`` negative for
north-up grids) and declared nodata, ``raster_line`` its lines of FLOAT cells.
Line-level work stays on arrays (``zip_with``, ``aggregate``); only queries
that return cells explode lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DSM = "dsm_05m"
DTM = "dtm_05m"
META_COLS = ("origin_x", "origin_y", "px_w", "px_h", "n_rows", "n_cols", "nodata", "srid")


def meta(raster_meta: DataFrame) -> DataFrame:
    """One metadata row per raster (copies of a key are identical)."""
    return raster_meta.dropDuplicates(["nl_name", "coverage"])


def newest(first: DataFrame, again: DataFrame, fetched: DataFrame) -> DataFrame:
    """``first`` with the rasters listed in ``fetched`` replaced by those of ``again``."""
    keys = ["nl_name", "coverage"]
    return first.join(fetched.select(*keys), keys, "left_anti").unionByName(again)


def is_missing(v, nodata) -> Column:
    """NaN, or exactly equal as FLOAT to the declared nodata (if any)."""
    v = F.col(v) if isinstance(v, str) else v
    nodata = F.col(nodata) if isinstance(nodata, str) else nodata
    return F.isnan(v) | (nodata.isNotNull() & (v == nodata.cast("float")))


def masked(v, nodata) -> Column:
    v = F.col(v) if isinstance(v, str) else v
    return F.when(~is_missing(v, nodata), v)


def cell_x(col, m_prefix: str = "") -> Column:
    return F.col(f"{m_prefix}origin_x") + (F.col(col) + 0.5) * F.col(f"{m_prefix}px_w")


def cell_y(row, m_prefix: str = "") -> Column:
    return F.col(f"{m_prefix}origin_y") + (F.col(row) + 0.5) * F.col(f"{m_prefix}px_h")


def lines_with_meta(raster_meta: DataFrame, raster_line: DataFrame) -> DataFrame:
    return raster_line.join(meta(raster_meta), ["nl_name", "coverage"])


def cells(raster_meta: DataFrame, raster_line: DataFrame) -> DataFrame:
    """One row per cell: map coordinates of its centre, value, raw value."""
    lm = lines_with_meta(raster_meta, raster_line)
    c = lm.select(
        "nl_name", "coverage", "row", "origin_x", "origin_y", "px_w", "px_h", "nodata",
        F.posexplode("vals").alias("col", "raw"),
    )
    return c.select(
        "nl_name", "coverage", "row", "col",
        cell_x("col").alias("x"), cell_y("row").alias("y"),
        masked("raw", "nodata").alias("v"), "raw",
    )


def inventory(raster_meta: DataFrame, raster_line: DataFrame) -> DataFrame:
    """Metadata of each raster with its line count and completeness."""
    m = meta(raster_meta)
    lines = raster_line.join(m.select("nl_name", "coverage", "n_rows", "n_cols"),
                             ["nl_name", "coverage"])
    stats = lines.groupBy("nl_name", "coverage").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_distinct("row").alias("_rows"),
        F.min("row").alias("_rmin"),
        F.max("row").alias("_rmax"),
        F.bool_and(F.size("vals") == F.col("n_cols")).alias("_widths"),
    )
    j = m.join(stats, ["nl_name", "coverage"], "left")
    complete = (
        (F.coalesce(F.col("n_lines"), F.lit(0)) == F.col("n_rows"))
        & (F.col("_rows") == F.col("n_rows"))
        & (F.col("_rmin") == 0)
        & (F.col("_rmax") == F.col("n_rows") - 1)
        & F.col("_widths")
    )
    return j.select(
        "nl_name", "coverage", "n_rows", "n_cols", "px_w", "px_h", "nodata",
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("bigint").alias("n_lines"),
        F.coalesce(complete, F.lit(False)).alias("complete"),
    )


def pair_check(names: DataFrame, raster_meta: DataFrame) -> DataFrame:
    """Per name: both rasters present, equal grid size, equal transform."""
    m = meta(raster_meta)
    s = m.filter(F.col("coverage") == DSM).select(
        "nl_name", *[F.col(c).alias(f"s_{c}") for c in META_COLS]
    )
    t = m.filter(F.col("coverage") == DTM).select(
        "nl_name", *[F.col(c).alias(f"t_{c}") for c in META_COLS]
    )
    j = names.select("nl_name").join(s, "nl_name", "left").join(t, "nl_name", "left")
    has_s = F.col("s_n_rows").isNotNull()
    has_t = F.col("t_n_rows").isNotNull()
    same_shape = has_s & has_t & (F.col("s_n_rows") == F.col("t_n_rows")) & (
        F.col("s_n_cols") == F.col("t_n_cols")
    )
    same_tf = has_s & has_t
    for c in ("origin_x", "origin_y", "px_w", "px_h"):
        same_tf = same_tf & (F.col(f"s_{c}") == F.col(f"t_{c}"))
    return j.select(
        "nl_name",
        has_s.alias("has_dsm"),
        has_t.alias("has_dtm"),
        F.coalesce(same_shape, F.lit(False)).alias("same_shape"),
        F.coalesce(same_tf, F.lit(False)).alias("same_transform"),
        F.coalesce(has_s & has_t & same_shape, F.lit(False)).alias("ready"),
    )


def nodata_counts(raster_meta: DataFrame, raster_line: DataFrame) -> DataFrame:
    """Per raster with lines: NaN, nodata, huge and valid-range statistics.

    Works on whole lines with array aggregates, so no cell rows are created.
    """
    lm = lines_with_meta(raster_meta, raster_line)
    nd = F.col("nodata").cast("float")
    has_nd = F.col("nodata").isNotNull()

    def count_if(pred):
        return F.size(F.filter("vals", pred))

    valid = F.filter("vals", lambda v: ~F.isnan(v) & ~(has_nd & (v == nd)))
    per_line = lm.select(
        "nl_name", "coverage",
        F.size("vals").alias("n"),
        count_if(lambda v: F.isnan(v)).alias("n_nan"),
        F.when(has_nd, count_if(lambda v: ~F.isnan(v) & (v == nd))).otherwise(0).alias("n_nd"),
        count_if(lambda v: ~F.isnan(v) & (F.abs(v) > F.lit(1e30))).alias("n_huge"),
        F.array_min(valid).alias("lo"),
        F.array_max(valid).alias("hi"),
    )
    return per_line.groupBy("nl_name", "coverage").agg(
        F.sum("n").cast("bigint").alias("n_cells"),
        F.sum("n_nan").cast("bigint").alias("n_nan"),
        F.sum("n_nd").cast("bigint").alias("n_nodata"),
        F.sum("n_huge").cast("bigint").alias("n_huge"),
        F.min("lo").alias("min_valid"),
        F.max("hi").alias("max_valid"),
    )


def window_cells(bounds: DataFrame, name_of: DataFrame, raster_meta: DataFrame,
                 raster_line: DataFrame) -> DataFrame:
    """Cells of each request's rasters whose centre lies in its bounding box.

    ``bounds``: ``request_id, xmin, ymin, xmax, ymax``; ``name_of``:
    ``request_id, nl_name``. Only the lines crossing the box are read, and only
    the column range inside it is exploded.
    """
    m = meta(raster_meta)
    req = bounds.join(name_of, "request_id").join(m, "nl_name")
    # Candidate line range from the box, then exact tests on cell centres.
    r_a = (F.col("ymin") - F.col("origin_y")) / F.col("px_h") - 0.5
    r_b = (F.col("ymax") - F.col("origin_y")) / F.col("px_h") - 0.5
    c_a = (F.col("xmin") - F.col("origin_x")) / F.col("px_w") - 0.5
    c_b = (F.col("xmax") - F.col("origin_x")) / F.col("px_w") - 0.5
    req = req.select(
        "request_id", "nl_name", "coverage", "origin_x", "origin_y", "px_w", "px_h",
        "nodata", "xmin", "ymin", "xmax", "ymax",
        F.greatest(F.floor(F.least(r_a, r_b)) - 1, F.lit(0)).alias("r0"),
        F.least(F.ceil(F.greatest(r_a, r_b)) + 1, F.col("n_rows") - 1).alias("r1"),
        F.greatest(F.floor(F.least(c_a, c_b)) - 1, F.lit(0)).alias("c0"),
        F.least(F.ceil(F.greatest(c_a, c_b)) + 1, F.col("n_cols") - 1).alias("c1"),
    )
    lines = raster_line.join(req, ["nl_name", "coverage"]).filter(
        (F.col("row") >= F.col("r0")) & (F.col("row") <= F.col("r1"))
    ).filter(F.col("c0") <= F.col("c1"))
    part = lines.select(
        "request_id", "coverage", "row", "c0", "origin_x", "origin_y", "px_w", "px_h",
        "nodata", "xmin", "ymin", "xmax", "ymax",
        F.posexplode(F.slice("vals", F.col("c0") + 1, F.col("c1") - F.col("c0") + 1)).alias(
            "k", "raw"
        ),
    ).withColumn("col", (F.col("c0") + F.col("k")).cast("int"))
    x = cell_x("col")
    y = cell_y("row")
    return part.filter(
        (x >= F.col("xmin")) & (x <= F.col("xmax")) & (y >= F.col("ymin")) & (y <= F.col("ymax"))
    ).select("request_id", "coverage", "row", "col", masked("raw", "nodata").alias("v"))


def resample(raster_meta: DataFrame, raster_line: DataFrame, factor: int = 2) -> DataFrame:
    """Block means over ``factor`` x ``factor`` cells, missing cells skipped.

    Each line is first reduced to per-block sums and counts with array
    functions; only those partial sums are shuffled to the block rows.
    """
    if factor < 1:
        raise ValueError("factor must be >= 1")
    k = int(factor)
    lm = lines_with_meta(raster_meta, raster_line)
    v = F.transform("vals", lambda x: masked(x, "nodata"))
    nb = F.floor((F.size("vals") + (k - 1)) / k).cast("int")
    blocks = F.transform(
        F.when(nb > 0, F.sequence(F.lit(0), nb - 1)).otherwise(F.array().cast("array<int>")),
        lambda b: F.struct(
            b.alias("bcol"),
            F.aggregate(
                F.slice(F.col("_v"), b * k + 1, F.lit(k)),
                F.struct(F.lit(0.0).alias("s"), F.lit(0).alias("n")),
                lambda acc, x: F.struct(
                    (acc["s"] + F.coalesce(x.cast("double"), F.lit(0.0))).alias("s"),
                    (acc["n"] + F.when(x.isNull(), 0).otherwise(1)).alias("n"),
                ),
            ).alias("sn"),
        ),
    )
    parts = lm.withColumn("_v", v).select(
        "nl_name", "coverage", F.floor(F.col("row") / k).cast("int").alias("brow"),
        F.explode(blocks).alias("b"),
    )
    agg = parts.groupBy("nl_name", "coverage", "brow", F.col("b.bcol").alias("bcol")).agg(
        F.sum("b.sn.s").alias("s"), F.sum("b.sn.n").alias("n")
    )
    return agg.select(
        "nl_name", "coverage", "brow", F.col("bcol").cast("int").alias("bcol"),
        F.when(F.col("n") > 0, F.col("s") / F.col("n")).alias("v"),
        F.col("n").cast("int").alias("n"),
    )


# The same results stated in plain SQL (DuckDB dialect), used by the tests as
# an independent statement of what the functions return.
PAIR_CHECK_SQL = """
WITH names AS (SELECT DISTINCT nl_name FROM manifest),
     s AS (SELECT * FROM raster_meta WHERE coverage = 'dsm_05m'),
     t AS (SELECT * FROM raster_meta WHERE coverage = 'dtm_05m')
SELECT n.nl_name,
       EXISTS (SELECT 1 FROM s WHERE s.nl_name = n.nl_name) AS has_dsm,
       EXISTS (SELECT 1 FROM t WHERE t.nl_name = n.nl_name) AS has_dtm,
       EXISTS (SELECT 1 FROM s JOIN t USING (nl_name)
               WHERE s.nl_name = n.nl_name AND s.n_rows = t.n_rows
                 AND s.n_cols = t.n_cols) AS same_shape,
       EXISTS (SELECT 1 FROM s JOIN t USING (nl_name)
               WHERE s.nl_name = n.nl_name AND s.origin_x = t.origin_x
                 AND s.origin_y = t.origin_y AND s.px_w = t.px_w
                 AND s.px_h = t.px_h) AS same_transform,
       EXISTS (SELECT 1 FROM s WHERE s.nl_name = n.nl_name)
         AND EXISTS (SELECT 1 FROM t WHERE t.nl_name = n.nl_name)
         AND EXISTS (SELECT 1 FROM s JOIN t USING (nl_name)
                     WHERE s.nl_name = n.nl_name AND s.n_rows = t.n_rows
                       AND s.n_cols = t.n_cols) AS ready
FROM names n
"""

NODATA_COUNTS_SQL = """
WITH m AS (SELECT DISTINCT nl_name, coverage, nodata FROM raster_meta),
     l AS (SELECT nl_name, coverage, vals FROM raster_line),
     c AS (SELECT l.nl_name, l.coverage, m.nodata, unnest(l.vals) AS v
           FROM l JOIN m USING (nl_name, coverage))
SELECT nl_name, coverage,
       count(*) AS n_cells,
       count(*) FILTER (WHERE isnan(v)) AS n_nan,
       count(*) FILTER (WHERE nodata IS NOT NULL AND NOT isnan(v)
                          AND v = CAST(nodata AS FLOAT)) AS n_nodata,
       count(*) FILTER (WHERE NOT isnan(v) AND abs(v) > 1e30) AS n_huge,
       min(v) FILTER (WHERE NOT isnan(v)
                        AND (nodata IS NULL OR v <> CAST(nodata AS FLOAT))) AS min_valid,
       max(v) FILTER (WHERE NOT isnan(v)
                        AND (nodata IS NULL OR v <> CAST(nodata AS FLOAT))) AS max_valid
FROM c GROUP BY nl_name, coverage
"""

CELLS_SQL = """
WITH m AS (SELECT DISTINCT nl_name, coverage, origin_x, origin_y, px_w, px_h, nodata
           FROM raster_meta),
u AS (SELECT nl_name, coverage, "row", generate_subscripts(vals, 1) AS i, unnest(vals) AS raw
      FROM raster_line)
SELECT u.nl_name, u.coverage, u."row", CAST(u.i - 1 AS INTEGER) AS col,
       m.origin_x + (u.i - 1 + 0.5) * m.px_w AS x,
       m.origin_y + (u."row" + 0.5) * m.px_h AS y,
       CASE WHEN isnan(u.raw) OR (m.nodata IS NOT NULL AND u.raw = CAST(m.nodata AS FLOAT))
            THEN NULL ELSE u.raw END AS v,
       u.raw
FROM u JOIN m USING (nl_name, coverage)
"""

INVENTORY_SQL = """
WITH m AS (SELECT DISTINCT * FROM raster_meta)
SELECT m.nl_name, m.coverage, m.n_rows, m.n_cols, m.px_w, m.px_h, m.nodata,
       count(l."row") AS n_lines,
       coalesce(count(l."row") = m.n_rows
                AND count(DISTINCT l."row") = m.n_rows
                AND min(l."row") = 0
                AND max(l."row") = m.n_rows - 1
                AND bool_and(len(l.vals) = m.n_cols), false) AS complete
FROM m LEFT JOIN raster_line l USING (nl_name, coverage)
GROUP BY m.nl_name, m.coverage, m.n_rows, m.n_cols, m.px_w, m.px_h, m.nodata
"""

# Block means with the default factor 2.
RESAMPLE_SQL = """
WITH m AS (SELECT DISTINCT nl_name, coverage, nodata FROM raster_meta),
u AS (SELECT nl_name, coverage, "row", generate_subscripts(vals, 1) - 1 AS col, unnest(vals) AS raw
      FROM raster_line),
c AS (SELECT u.nl_name, u.coverage, u."row", u.col,
             CASE WHEN isnan(u.raw) OR (m.nodata IS NOT NULL AND u.raw = CAST(m.nodata AS FLOAT))
                  THEN NULL ELSE u.raw END AS v
      FROM u JOIN m USING (nl_name, coverage))
SELECT nl_name, coverage, CAST("row" // 2 AS INTEGER) AS brow, CAST(col // 2 AS INTEGER) AS bcol,
       avg(CAST(v AS DOUBLE)) AS v, CAST(count(v) AS INTEGER) AS n
FROM c
GROUP BY nl_name, coverage, "row" // 2, col // 2
"""
