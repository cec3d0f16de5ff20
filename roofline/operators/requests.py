"""Neighbourhood selection: register lists, request parsing and outlines.

A request names a municipality and picks neighbourhoods by their 1-based
position in the municipality's list of distinct names sorted by code point.
Everything compares exactly: case, accents and trailing spaces count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roofline.functions import geometry as G
from roofline.operators.ordering import ordinal

# Reasons a request can be refused, in the order they are checked.
REASONS = ("unknown_municipality", "bad_picks", "no_outline", "no_sheet", "no_raster")


def municipalities(registry: DataFrame) -> DataFrame:
    """Distinct municipalities with their code-point position and name count."""
    counts = registry.groupBy("gm_naam").agg(
        F.count_distinct("bu_naam").alias("n_neighbourhoods")
    )
    return ordinal(counts, ["gm_naam"], name="position").select(
        "gm_naam", F.col("position").cast("int").alias("position"), "n_neighbourhoods"
    )


def neighbourhood_list(registry: DataFrame) -> DataFrame:
    """Per municipality, its distinct non-null names numbered 1..n."""
    names = registry.filter(F.col("bu_naam").isNotNull()).select("gm_naam", "bu_naam").distinct()
    return ordinal(names, ["bu_naam"], ["gm_naam"], name="position").select(
        "gm_naam", "bu_naam", F.col("position").cast("int").alias("position")
    )


def parse_picks(request: DataFrame, registry: DataFrame) -> DataFrame:
    """Validate each request: municipality, integer tokens, range 1..n."""
    known = registry.groupBy("gm_naam").agg(F.count_distinct("bu_naam").alias("_n"))
    trimmed = F.regexp_replace("picks", r"^\s+|\s+$", "")
    tokens = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, r"\s+")
    )
    r = request.join(known, "gm_naam", "left").withColumn("_tok", tokens)
    is_int = F.forall("_tok", lambda t: t.rlike(r"^[+-]?[0-9]+$"))
    parsed = F.transform("_tok", lambda t: t.try_cast("int"))
    in_range = F.forall(parsed, lambda p: p.isNotNull() & (p >= 1) & (p <= F.col("_n")))
    reason = (
        F.when(F.col("_n").isNull(), F.lit("unknown_municipality"))
        .when(~is_int, F.lit("not_a_number"))
        .when(F.size("_tok") == 0, F.lit("empty"))
        .when(~in_range, F.lit("out_of_range"))
    )
    return r.select(
        "request_id",
        "gm_naam",
        "picks",
        reason.isNull().alias("valid"),
        F.when(reason.isNull(), parsed).alias("positions"),
        reason.alias("reason"),
        F.size("_tok").alias("n_picked"),
    )


def picked_names(parsed: DataFrame, names: DataFrame) -> DataFrame:
    """``(request_id, gm_naam, i, bu_naam)``: the name at each pick, in order."""
    picks = parsed.filter("valid").select(
        "request_id", "gm_naam", F.posexplode("positions").alias("i", "position")
    )
    return picks.join(names, ["gm_naam", "position"]).select(
        "request_id", "gm_naam", "i", "bu_naam"
    )


def selected_codes(picked: DataFrame, registry: DataFrame) -> DataFrame:
    """Register codes of the request's municipality carrying a picked name."""
    wanted = picked.select("request_id", "gm_naam", "bu_naam").distinct()
    reg = registry.select("gm_naam", "bu_naam", "bu_code")
    return (
        wanted.join(reg, ["gm_naam", "bu_naam"])
        .groupBy("request_id", "bu_code")
        .agg(F.min("bu_naam").alias("bu_naam"))
    )


def request_names(parsed: DataFrame, picked: DataFrame) -> DataFrame:
    """Request name: picked names in pick order, spaces as '_', joined by '_'."""
    joined = picked.groupBy("request_id").agg(
        F.array_join(
            F.transform(
                F.array_sort(F.collect_list(F.struct("i", "bu_naam"))),
                lambda s: F.replace(s["bu_naam"], F.lit(" "), F.lit("_")),
            ),
            "_",
        ).alias("nl_name")
    )
    return parsed.filter("valid").select("request_id", "n_picked").join(
        joined, "request_id"
    ).select("request_id", "nl_name", F.col("n_picked").cast("int").alias("n_picked"))


def outlines(selected: DataFrame, boundary: DataFrame) -> DataFrame:
    """Boundary rows of the selected codes (exact, case-sensitive match)."""
    return selected.select("request_id", "bu_code").join(
        boundary.select("bu_code", "geom", "srid"), "bu_code"
    ).select("request_id", "bu_code", "geom", "srid")


def missing_boundaries(registry: DataFrame, boundary: DataFrame) -> DataFrame:
    codes = registry.groupBy("bu_code").agg(F.min("gm_naam").alias("gm_naam"))
    return codes.join(boundary.select("bu_code"), "bu_code", "left_anti")


def request_bounds(outl: DataFrame) -> DataFrame:
    """Bounding box over every vertex of every outline of a request."""
    b = outl.select("request_id", G.bounds("geom").alias("b"))
    return b.groupBy("request_id").agg(
        F.min("b.xmin").alias("xmin"),
        F.min("b.ymin").alias("ymin"),
        F.max("b.xmax").alias("xmax"),
        F.max("b.ymax").alias("ymax"),
    )


def outline_centroids(outl: DataFrame) -> DataFrame:
    """Area centroid of each outline and the request centre.

    The centre is the mean of the request's distinct centroid points.
    """
    c = outl.select("request_id", "bu_code", G.centroid("geom").alias("c")).select(
        "request_id", "bu_code", F.col("c.x").alias("cx"), F.col("c.y").alias("cy")
    )
    centre = (
        c.select("request_id", "cx", "cy")
        .distinct()
        .groupBy("request_id")
        .agg(F.avg("cx").alias("centre_x"), F.avg("cy").alias("centre_y"))
    )
    return c.join(centre, "request_id").select(
        "request_id", "bu_code", "cx", "cy", "centre_x", "centre_y"
    )


# The same results stated in plain SQL (DuckDB dialect, byte-order strings),
# used by the tests as an independent statement of what the functions return.
MUNICIPALITIES_SQL = """
SELECT gm_naam,
       CAST(row_number() OVER (ORDER BY gm_naam) AS INTEGER) AS position,
       n_neighbourhoods
FROM (SELECT gm_naam, count(DISTINCT bu_naam) AS n_neighbourhoods
      FROM registry GROUP BY gm_naam)
"""

NEIGHBOURHOOD_LIST_SQL = """
SELECT gm_naam, bu_naam,
       CAST(row_number() OVER (PARTITION BY gm_naam ORDER BY bu_naam) AS INTEGER) AS position
FROM (SELECT DISTINCT gm_naam, bu_naam FROM registry WHERE bu_naam IS NOT NULL)
"""

MISSING_BOUNDARIES_SQL = """
SELECT r.bu_code, min(r.gm_naam) AS gm_naam
FROM registry r
WHERE NOT EXISTS (SELECT 1 FROM boundary b WHERE b.bu_code = r.bu_code)
GROUP BY r.bu_code
"""

PARSE_PICKS_SQL = r"""
WITH known AS (SELECT gm_naam, count(DISTINCT bu_naam) AS n FROM registry GROUP BY gm_naam),
t AS (
  SELECT q.request_id, k.n,
         regexp_replace(q.picks, '^\s+|\s+$', '', 'g') AS p
  FROM request q LEFT JOIN known k USING (gm_naam)),
r AS (
  SELECT request_id, n,
         CASE WHEN p = '' THEN []::VARCHAR[] ELSE regexp_split_to_array(p, '\s+') END AS tok
  FROM t),
c AS (
  SELECT *,
         CASE WHEN n IS NULL THEN 'unknown_municipality'
              WHEN NOT coalesce(list_bool_and(list_transform(
                     tok, lambda x: regexp_full_match(x, '[+-]?[0-9]+'))), true) THEN 'not_a_number'
              WHEN len(tok) = 0 THEN 'empty'
              WHEN NOT list_bool_and(list_transform(
                     tok, lambda x: coalesce(TRY_CAST(x AS INTEGER) BETWEEN 1 AND n, false)))
                THEN 'out_of_range'
         END AS reason
  FROM r)
SELECT request_id, reason IS NULL AS valid,
       CASE WHEN reason IS NULL THEN list_transform(tok, lambda x: CAST(x AS INTEGER)) END AS positions,
       reason
FROM c
"""

REQUEST_NAME_SQL = r"""
WITH names AS (
  SELECT gm_naam, bu_naam,
         row_number() OVER (PARTITION BY gm_naam ORDER BY bu_naam) AS position
  FROM (SELECT DISTINCT gm_naam, bu_naam FROM registry WHERE bu_naam IS NOT NULL)),
known AS (SELECT gm_naam, count(DISTINCT bu_naam) AS n FROM registry GROUP BY gm_naam),
tok AS (
  SELECT q.request_id, q.gm_naam, k.n,
         regexp_split_to_array(regexp_replace(q.picks, '^\s+|\s+$', '', 'g'), '\s+') AS tok
  FROM request q JOIN known k USING (gm_naam)
  WHERE regexp_replace(q.picks, '^\s+|\s+$', '', 'g') <> ''),
ok AS (
  SELECT * FROM tok
  WHERE list_bool_and(list_transform(tok, lambda x: regexp_full_match(x, '[+-]?[0-9]+')))
    AND list_bool_and(list_transform(
          tok, lambda x: coalesce(TRY_CAST(x AS INTEGER) BETWEEN 1 AND n, false)))),
picks AS (
  SELECT request_id, gm_naam, len(tok) AS n_picked,
         unnest(range(1, len(tok) + 1)) AS i, unnest(tok) AS x
  FROM ok)
SELECT p.request_id,
       string_agg(replace(nm.bu_naam, ' ', '_'), '_' ORDER BY p.i) AS nl_name,
       CAST(min(p.n_picked) AS INTEGER) AS n_picked
FROM picks p JOIN names nm ON nm.gm_naam = p.gm_naam AND nm.position = CAST(p.x AS INTEGER)
GROUP BY p.request_id
"""

SELECT_NEIGHBOURHOODS_SQL = r"""
WITH names AS (
  SELECT gm_naam, bu_naam,
         row_number() OVER (PARTITION BY gm_naam ORDER BY bu_naam) AS position
  FROM (SELECT DISTINCT gm_naam, bu_naam FROM registry WHERE bu_naam IS NOT NULL)),
known AS (SELECT gm_naam, count(DISTINCT bu_naam) AS n FROM registry GROUP BY gm_naam),
tok AS (
  SELECT q.request_id, q.gm_naam, k.n,
         regexp_split_to_array(regexp_replace(q.picks, '^\s+|\s+$', '', 'g'), '\s+') AS tok
  FROM request q JOIN known k USING (gm_naam)
  WHERE regexp_replace(q.picks, '^\s+|\s+$', '', 'g') <> ''),
ok AS (
  SELECT * FROM tok
  WHERE list_bool_and(list_transform(tok, lambda x: regexp_full_match(x, '[+-]?[0-9]+')))
    AND list_bool_and(list_transform(
          tok, lambda x: coalesce(TRY_CAST(x AS INTEGER) BETWEEN 1 AND n, false)))),
picked AS (
  SELECT DISTINCT o.request_id, o.gm_naam, nm.bu_naam
  FROM (SELECT request_id, gm_naam, unnest(tok) AS x FROM ok) o
  JOIN names nm ON nm.gm_naam = o.gm_naam AND nm.position = CAST(o.x AS INTEGER))
SELECT p.request_id, r.bu_code, min(r.bu_naam) AS bu_naam
FROM picked p JOIN registry r ON r.gm_naam = p.gm_naam AND r.bu_naam = p.bu_naam
GROUP BY p.request_id, r.bu_code
"""
