"""Styling values of the 3-D and 2-D height maps.

Each estimated footprint gets an extrusion height ``10 * sqrt(mean)``, a colour
interpolated linearly per channel between the colour stops below (clamped
outside them, channels rounded half up) and a legend band.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roofline.functions import geometry as G

# Colour stops of the height ramp: height (m) and RGB of white, yellow,
# orange, darkred and purple.
COLOUR_STOPS = (
    (0.0, (255, 255, 255)),
    (5.0, (255, 255, 0)),
    (10.0, (255, 165, 0)),
    (15.0, (139, 0, 0)),
    (20.0, (128, 0, 128)),
)

# Legend bands: label and inclusive upper bound; heights above the last bound
# fall in the open top band.
BANDS = (("0-5m", 5.0), ("5-10m", 10.0), ("10-15m", 15.0))
TOP_BAND = ">15m"
ZERO_BAND = "0"


def extrusion(m: Column) -> Column:
    return 10.0 * F.sqrt(m)


def channel(m: Column, k: int) -> Column:
    """Channel ``k`` (0 red, 1 green, 2 blue) of the ramp at height ``m``."""
    first_h, first_c = COLOUR_STOPS[0]
    last_h, last_c = COLOUR_STOPS[-1]
    expr = F.when(m <= first_h, F.lit(float(first_c[k])))
    for (h0, c0), (h1, c1) in zip(COLOUR_STOPS[:-1], COLOUR_STOPS[1:]):
        frac = (m - h0) / (h1 - h0)
        expr = expr.when(m <= h1, c0[k] + frac * (c1[k] - c0[k]))
    expr = expr.otherwise(F.lit(float(last_c[k])))
    return F.floor(expr + 0.5).cast("int")


def band(m: Column) -> Column:
    expr = F.when(m == 0, F.lit(ZERO_BAND))
    for label, upper in BANDS:
        expr = expr.when(m <= upper, F.lit(label))
    return expr.otherwise(F.lit(TOP_BAND))


def feature(geom: str, *properties) -> Column:
    """GeoJSON feature text of a longitude/latitude geometry; null properties stay."""
    doc = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(
            F.lit("MultiPolygon").alias("type"), G.geojson_coordinates(geom).alias("coordinates")
        ).alias("geometry"),
        F.struct(*properties).alias("properties"),
    )
    return F.to_json(doc, {"ignoreNullFields": "false"})
