"""Queries compared with their plain-SQL statements, run in DuckDB."""

import pytest

from conftest import duckdb_result, normalise
from roofline.operators import raster as R
from roofline.operators import requests as RQ
from roofline.plans import queries as Q

CASES = [
    (Q.registry_municipalities, RQ.MUNICIPALITIES_SQL, ["registry"]),
    (Q.registry_neighbourhood_list, RQ.NEIGHBOURHOOD_LIST_SQL, ["registry"]),
    (Q.missing_boundaries, RQ.MISSING_BOUNDARIES_SQL, ["registry", "boundary"]),
    (Q.raster_pair_check, R.PAIR_CHECK_SQL, ["manifest", "raster_meta"]),
    (Q.raster_nodata_counts, R.NODATA_COUNTS_SQL, ["raster_meta", "raster_line"]),
    (Q.manifest_names, Q.MANIFEST_NAMES_SQL, ["manifest"]),
    (Q.raster_cells, R.CELLS_SQL, ["raster_meta", "raster_line"]),
    (Q.raster_inventory, R.INVENTORY_SQL, ["raster_meta", "raster_line"]),
    (Q.raster_resample, R.RESAMPLE_SQL, ["raster_meta", "raster_line"]),
    (Q.parse_picks, RQ.PARSE_PICKS_SQL, ["request", "registry"]),
    (Q.request_name, RQ.REQUEST_NAME_SQL, ["request", "registry"]),
    (Q.select_neighbourhoods, RQ.SELECT_NEIGHBOURHOODS_SQL, ["request", "registry"]),
    (Q.footprints_per_sheet, Q.FOOTPRINTS_PER_SHEET_SQL, ["building"]),
    (Q.footprint_sheet_repeats, Q.FOOTPRINT_REPEATS_SQL, ["building"]),
]


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql,tables", CASES, ids=[c[0].__name__ for c in CASES])
def test_query_matches_sql(spark, data_dir, sf, query, sql, tables):
    folder = f"{data_dir}/{sf}"
    got = query(spark, folder)
    want = duckdb_result(folder, sql, tables)
    assert list(want.columns) == got.columns
    assert normalise(got.collect()) == normalise(want.itertuples(index=False))
