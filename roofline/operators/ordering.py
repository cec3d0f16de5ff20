"""Row numbering that stays parallel when one group holds most rows.

``row_number()`` over ``Window.partitionBy(group)`` sends every row of a group
to one task. :func:`ordinal` numbers rows within groups (or globally) by range
partitioning on ``(group, order)`` instead: a hot group spreads over many
range partitions, each partition numbers its own rows, and a small table of
per-partition counts gives every partition its offset. Rows are written with
their partition number before they are counted: range bounds come from a
sample, so two separate passes could draw them differently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ordinal(
    df: DataFrame,
    order_cols: Sequence[str],
    group_cols: Sequence[str] = (),
    name: str = "position",
    partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based ``name`` column: the row's rank within its group.

    Equivalent to ``row_number() OVER (PARTITION BY group ORDER BY order)``;
    rows with equal order keys are numbered in an unspecified order. The column
    is a BIGINT.
    """
    group_cols = list(group_cols)
    order_cols = list(order_cols)
    if partitions is None:
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(partitions, *group_cols, *order_cols).withColumn(
        "_pid", F.spark_partition_id()
    )
    local = ranged.withColumn(
        "_local",
        F.row_number().over(Window.partitionBy("_pid", *group_cols).orderBy(*order_cols)),
    ).checkpoint()
    counts = local.groupBy("_pid", *group_cols).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        "_pid", *group_cols, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")
    )
    return (
        local.join(offsets, ["_pid", *group_cols])
        .withColumn(name, (F.col("_local") + F.col("_off")).cast("bigint"))
        .drop("_pid", "_local", "_off")
    )
