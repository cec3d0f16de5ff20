"""Comparison measures on rows the test builds, including odd ones."""

import math

from roofline.operators import evaluate as EV

KEYS = ["nl_name", "fid"]


def test_pairs_filter_rmse_and_classes(spark):
    est = spark.createDataFrame(
        [("a", 1, 10.0), ("a", 2, 5.0), ("a", 3, None), ("a", 4, 3.0), ("a", 5, 1.0), ("b", 6, 2.5)],
        "nl_name STRING, fid BIGINT, mean_value DOUBLE",
    )
    tru = spark.createDataFrame(
        [("a", 1, 12.0), ("a", 2, 0.0), ("a", 3, 4.0), ("a", 4, None), ("a", 5, -2.0), ("b", 6, 2.0)],
        "nl_name STRING, fid BIGINT, truth DOUBLE",
    )
    p = EV.pairs(est, tru, KEYS)
    rows = {r.fid: r for r in p.collect()}
    assert set(rows) == {1, 2, 5, 6}
    assert rows[2].error_percentage is None  # truth 0
    assert math.isclose(rows[1].error_percentage, 2 / 12 * 100)
    assert math.isclose(rows[5].error_percentage, 50.0)  # |(|2|-|1|)/-2|*100
    r_all = {r.nl_name: r for r in EV.rmse_by(p, ["nl_name"]).collect()}
    assert r_all["a"].n_pairs == 3
    assert math.isclose(r_all["a"].rmse, math.sqrt((4 + 25 + 9) / 3))
    f = EV.filtered(p)
    assert {r.fid for r in f.collect()} == {1, 5, 6}
    cls = {(r.nl_name, r["class"]): r for r in EV.class_counts(f, "height_difference", EV.BINS_HEIGHT_DIFFERENCE).collect()}
    # differences: 2 -> class 6 (bins > -4..1), -3 -> class 1, -0.5 -> class 4
    assert cls[("a", 6)].n == 1 and cls[("a", 6)].lower == 1.0 and cls[("a", 6)].upper == 2.0
    assert cls[("a", 1)].n == 1 and cls[("a", 1)].lower == -4.0
    assert cls[("b", 4)].n == 1
    assert sum(r.n for r in cls.values()) == f.count()


def test_class_bounds_at_the_ends(spark):
    df = spark.createDataFrame([(0.2,), (0.5,), (9.0,)], "v DOUBLE")
    got = {r["class"]: r for r in EV.class_counts(df.withColumn("nl_name", df.v * 0), "v", EV.BINS_ABSOLUTE_DIFFERENCE, ("nl_name",)).collect()}
    assert got[0].n == 2 and got[0].lower is None and got[0].upper == 0.5
    assert got[6].n == 1 and got[6].lower == 4.0 and got[6].upper is None
