"""Graph iteration over edge tables: reachability (transitive closure) and PageRank.

Each loop step is a join and an aggregate. Step results are persisted (memory
and disk) and, every ``checkpoint_every`` steps, written as a reliable
checkpoint into the shared checkpoint folder, so lineage never grows more
than a few steps deep and a lost executor recomputes at most those steps.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.session import checkpoint_root


def distinct_edges(df: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct directed edges ``(src, dst)``."""
    return df.select(F.col(src).alias("src"), F.col(dst).alias("dst")).distinct()


def transitive_closure(edges: DataFrame, max_steps: int | None = None,
                       checkpoint_every: int = 3) -> DataFrame:
    """All pairs (src, dst) joined by a directed path, with the shortest hop count.

    Breadth-first and semi-naive: each step extends only the pairs first found
    in the previous step by one edge, and keeps the extensions not seen
    before. Pairs on a cycle give (x, x). Stops when a step finds nothing new.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    level = StorageLevel.MEMORY_AND_DISK
    e = distinct_edges(edges).persist(level)
    known = e.withColumn("hops", F.lit(1)).persist(level)
    frontier = known
    step = 1
    held = [e, known]
    while max_steps is None or step < max_steps:
        step += 1
        ext = (frontier.select("src", F.col("dst").alias("mid"))
                       .join(e.select(F.col("src").alias("mid"), "dst"), "mid")
                       .select("src", "dst").distinct()
                       .join(known.select("src", "dst"), ["src", "dst"], "left_anti")
                       .withColumn("hops", F.lit(step))
                       .persist(level))
        held.append(ext)
        if ext.isEmpty():
            break
        known = known.unionByName(ext)
        known = known.checkpoint() if step % checkpoint_every == 0 else known.persist(level)
        held.append(known)
        frontier = ext
    known = known.checkpoint()
    for d in held:
        d.unpersist()
    return known.select("src", "dst", F.col("hops").cast("int").alias("hops"))


def pagerank(edges: DataFrame, iterations: int = 10, damping: float = 0.85,
             checkpoint_every: int = 4) -> DataFrame:
    """Unnormalised PageRank over distinct edges.

    Sources start at 1.0; each step a node sends rank / out-degree along each
    edge and a node's new rank is (1 - damping) + damping * received. Nodes
    that receive nothing drop out; rank held by nodes without out-edges is
    lost.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    links = (distinct_edges(edges)
             .withColumn("outdeg", F.count(F.lit(1)).over(
                 Window.partitionBy("src")))
             .persist(StorageLevel.MEMORY_AND_DISK))
    ranks = links.select(F.col("src").alias("node")).distinct().withColumn("rank", F.lit(1.0))
    held = [links]
    for i in range(1, iterations + 1):
        contrib = (links.join(ranks.withColumnRenamed("node", "src"), "src")
                        .select(F.col("dst").alias("node"),
                                (F.col("rank") / F.col("outdeg")).alias("c")))
        ranks = (contrib.groupBy("node")
                        .agg((F.lit(1.0 - damping) + F.lit(damping) * F.sum("c")).alias("rank")))
        if i % checkpoint_every == 0 or i == iterations:
            ranks = ranks.checkpoint()
        else:
            ranks = ranks.persist(StorageLevel.MEMORY_AND_DISK)
            held.append(ranks)
    for d in held:
        d.unpersist()
    return ranks
