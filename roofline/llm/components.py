"""Connected components of a graph of any size.

Alternates the large-star and small-star steps of Kiveris et al. (2014): every
step hangs the neighbours of a node under the smallest of them, until each
component is a star around its smallest node. Edges never outgrow the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored


def _hang(edges: DataFrame, least: DataFrame) -> DataFrame:
    """Edges (u, v) moved from u to the least neighbour of u."""
    return edges.join(least, "u").select(F.col("v").alias("high"), F.col("least").alias("low"))


def components(edges: DataFrame) -> DataFrame:
    """Columns node and root, for each node of ``edges`` (columns a and b, long).

    The root is the smallest node of the component. Loops, repeated edges and
    edges in both directions do no harm; null ends are ignored.
    """
    state = stored(
        edges.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(),
        "edges",
    )
    before = None
    while True:
        both = state.selectExpr("high as u", "low as v").union(state.selectExpr("low as u", "high as v"))
        # The smallest neighbours are stored: Spark can then split the edges of a hub.
        least = stored(both.groupBy("u").agg(F.least("u", F.min("v")).alias("least")), "least")
        large = _hang(both.where("v > u"), least).distinct()
        large = stored(large, "edges")
        under = large.selectExpr("high as u", "low as v")
        least = stored(under.groupBy("u").agg(F.min("v").alias("least")), "least")
        small = _hang(under, least).where("high != low").union(least.selectExpr("u as high", "least as low"))
        state = stored(small.distinct(), "edges")
        now = state.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == before or not now[0]:
            break
        before = now
    roots = state.select("low").distinct().select(F.col("low").alias("node"), F.col("low").alias("root"))
    return state.select(F.col("high").alias("node"), F.col("low").alias("root")).union(roots)
