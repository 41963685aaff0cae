"""Route-graph jobs: reachability and PageRank over the distinct routes flown."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import graph as ops
from contrail.sources.tables import read_table


def route_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct directed (src, dst) routes of all flights, cancelled included."""
    fl = read_table(spark, base_dir, "ontime")
    return ops.distinct_edges(fl, "origin", "dest")


def route_reachability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every airport pair joined by a chain of routes, with the fewest hops."""
    return ops.transitive_closure(route_edges(spark, base_dir))


def airport_pagerank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unnormalised PageRank of airports over ten iterations."""
    ranks = ops.pagerank(route_edges(spark, base_dir), iterations=10)
    return ranks.select(F.col("node").alias("airport"), "rank")
