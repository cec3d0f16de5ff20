"""Coordinates and colours of the height maps."""

import pytest
from pyspark.sql import functions as F

from roofline.functions import reproject as RP
from roofline.operators import layers as L

# Church towers with published coordinates in both systems: x, y, longitude, latitude.
TOWERS = [
    (155000.0, 463000.0, 5.38720621, 52.15517440),
    (120700.723, 487525.501, 4.88352559, 52.37453253),
    (233883.131, 582065.167, 6.56820053, 53.21938317),
]


def test_known_points_within_half_a_metre(spark):
    points = spark.createDataFrame(TOWERS, "x DOUBLE, y DOUBLE, lon DOUBLE, lat DOUBLE")
    for r in points.select("x", "y", RP.wgs84_to_rd_point("lon", "lat").alias("p")).collect():
        assert r.p.x == pytest.approx(r.x, abs=0.5) and r.p.y == pytest.approx(r.y, abs=0.5)


def test_colours_bands_and_extrusion(spark):
    heights = {
        0.0: ("0", (255, 255, 255)), 2.5: ("0-5m", (255, 255, 128)), 5.0: ("0-5m", (255, 255, 0)),
        5.01: ("5-10m", (255, 255, 0)), 10.0: ("5-10m", (255, 165, 0)), 15.0: ("10-15m", (139, 0, 0)),
        20.0: (">15m", (128, 0, 128)), 90.0: (">15m", (128, 0, 128)),
    }
    m = F.col("m")
    rows = spark.createDataFrame([(h,) for h in heights], "m DOUBLE").select(
        "m", L.band(m).alias("band"), F.array(*[L.channel(m, k) for k in range(3)]).alias("rgb"),
        L.extrusion(m).alias("up"),
    ).collect()
    assert {r.m: (r.band, tuple(r.rgb)) for r in rows} == heights
    assert all(r.up == pytest.approx(10 * r.m**0.5) for r in rows)
