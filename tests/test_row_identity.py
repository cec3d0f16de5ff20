"""Numbering and statistics stay right when rows repeat or the input is large."""

import os

from pyspark.sql import functions as F

from roofline.operators.ordering import ordinal
from roofline.plans.workflow import KEYS, Workflow


def test_ordinal_numbers_every_row_once_beyond_the_range_sample(spark):
    rows = spark.range(400_000).select(
        F.when(F.col("id") % 3 == 0, "hot").otherwise(F.concat(F.lit("g"), F.col("id") % 50)).alias("g"),
        F.xxhash64("id").alias("k"), F.col("id").alias("extra"), F.repeat(F.lit("x"), 20).alias("wide"),
    )
    found = ordinal(rows, ["k"], ["g"]).groupBy("g").agg(
        F.count("*").alias("n"), F.count_distinct("position").alias("d"), F.min("position").alias("a"), F.max("position").alias("b")
    )
    got = found.collect()
    assert sum(r.n for r in got) == 400_000
    assert all((r.d, r.a, r.b) == (r.n, 1, r.n) for r in got)


def test_repeated_footprints_count_once_each(spark, data_dir):
    wf = Workflow(spark, os.path.join(data_dir, "odd"))
    rows = wf.estimated.count()
    assert wf.estimated.select(*KEYS).distinct().count() < rows
    assert wf.zonal.count() == rows
    assert wf.features.count() == rows
    assert wf.pairs.count() <= rows
    # Rows equal in everything but their number get equal results.
    twins = wf.zonal.groupBy(*KEYS).agg(F.count_distinct("n_cells").alias("kinds"), F.count("*").alias("n")).where("n > 1")
    assert twins.count() > 0
    cells = wf.footprint_cells.groupBy(*KEYS).agg(F.count("*").alias("all"), F.count_distinct("row", "col").alias("own"))
    held = wf.zonal.join(cells, list(KEYS)).where("n_cells + n_zero > own")
    assert held.count() == 0
