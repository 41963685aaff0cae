"""Connected components of a table of links, by rounds of joins that never leave the executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.session import checkpoint_root


def connected(links: DataFrame) -> DataFrame:
    """Columns node and root (the least node of its component) for every node of ``links`` (a, b).

    Each round hangs a node's larger neighbours, then its smaller ones, on the
    least node it sees, until nothing changes; the number of rounds grows with
    the logarithm of the longest chain. Minima are taken before the shuffle, so
    a node with very many links costs one row per task. Links of a node to
    itself and repeated links are harmless; without links the result is empty.
    """
    checkpoint_root(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).filter("u > v").distinct()
    edges = edges.checkpoint()
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
                edges.select(F.col("v"), F.col("v"))).distinct()
        state = now
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        edges = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = edges.filter("u > v").distinct()
        least = edges.groupBy("u").agg(F.min("v").alias("m"))
        edges = (edges.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least.select("u", "m")).filter("u > v").distinct().checkpoint())
