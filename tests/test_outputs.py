"""Outputs written per name, the 3-D model, refreshed heights and the whole workflow."""

import tempfile

import pytest
from roofline.operators import chm as CH
from roofline.plans.workflow import Workflow


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/odd"


@pytest.fixture(scope="module")
def wf(spark, folder):
    return Workflow(spark, folder)


def test_terrain_is_found_by_position(spark):
    meta = spark.createDataFrame(
        [("n", "dsm_05m", 0.0, 4.0, 1.0, -1.0, 4, 3, None, 1), ("n", "dtm_05m", 1.0, 4.0, 2.0, -2.0, 1, 1, None, 1)],
        "nl_name string, coverage string, origin_x double, origin_y double, px_w double, px_h double, "
        "n_rows int, n_cols int, nodata double, srid int",
    )
    filled = spark.createDataFrame([("n", 0, [7.0])], "nl_name string, row int, vals array<float>")
    got = {r.row: r.vals for r in CH.on_surface_grid(meta, filled).collect()}
    assert got == {0: [None, 7.0, 7.0], 1: [None, 7.0, 7.0]}
