"""Connected components of a link table, by repeated joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.common import staged


def _smallest(edges: DataFrame) -> DataFrame:
    """``u`` with the smallest of itself and its neighbours."""
    return edges.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``u, v``), named by its smallest node.

    Alternates two steps until the links are stars: larger neighbours of a node, then
    smaller ones, are linked to the smallest node around it.  The number of rounds grows
    with the logarithm of the longest chain; no neighbourhood is ever gathered in one place.
    """
    edges = staged(spark, links.where("u <> v").selectExpr("greatest(u, v) AS u", "least(u, v) AS v").distinct(), "links")
    mark = None
    while True:
        both = edges.unionByName(edges.selectExpr("v AS u", "u AS v"))
        large = both.join(_smallest(both), "u").where("v > u").selectExpr("v AS u", "m AS v").where("u <> v").distinct()
        near = _smallest(large)
        small = large.join(near, "u").selectExpr("v AS u", "m AS v").unionByName(near.selectExpr("u", "m AS v"))
        edges = staged(spark, small.where("u <> v").distinct(), "links")
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v") % 1_000_000_007)).first()
        if found == mark:
            break
        mark = found
    return edges.selectExpr("u AS node", "v AS component").unionByName(edges.selectExpr("v AS node", "v AS component").distinct())
