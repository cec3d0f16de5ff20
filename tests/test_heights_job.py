"""The heights job: resumable, idempotent, and driven by manifest appends."""

import tempfile

import pytest

from conftest import normalise
from roofline.plans import queries as Q
from roofline.plans.workflow import Workflow


def _rows(df):
    return normalise(df.select("nl_name", "sheet", "fid", "identificatie", "mean_value").collect())


def names(df):
    return {r.nl_name for r in df.select("nl_name").distinct().collect()}


def test_counts_of_relations_use_one_request_per_name(spark, data_dir):
    wf = Workflow(spark, f"{data_dir}/odd")
    want = wf.name_request.join(wf.relation, "request_id").groupBy("nl_name", "relation").count()
    assert normalise(Q.boundary_buildings_count(spark, f"{data_dir}/odd").collect()) == normalise(want.collect())
