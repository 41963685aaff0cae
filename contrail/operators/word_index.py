"""Search for the word sets nearest to a given one, through an index from words to sets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.ranking import top_k
from contrail.sources.tables import publish_table


def publish_word_index(sets: DataFrame, key: Sequence[str], path: str) -> DataFrame:
    """Write and return the index of a table of (key, set): one row per word and set, with the set's size.

    Rows lie in order of word and size, so a search reads only the parts of the
    files that hold its words and sizes near its own.
    """
    rows = sets.select(*key, F.size("set").alias("size"), F.explode("set").alias("word"))
    publish_table(rows, path, ["word", "size"])
    return sets.sparkSession.read.parquet(path)


def nearest_sets(index: DataFrame, sets: DataFrame, words: DataFrame, key: Sequence[str], k: int = 2) -> DataFrame:
    """The k sets with the least Jaccard distance to the different ``words``: rank, key, distance; ties by key.

    Sets that are s alike differ in size by a factor of 1 / s at most. A first
    search looks at sets from half to twice the size of the query. What it finds
    at rank k tells which sizes can hold anything nearer, so a second search is
    needed only if that is less than half alike, and then has its own bound. Sets
    without a common word have distance 1 and fill up the ranks that are left.
    """
    words = words.select("word").distinct()
    n = words.count()

    def search(alike: float) -> DataFrame:
        near = index.filter((F.col("size") >= alike * n) & (F.col("size") * alike <= n))
        common = near.join(words, "word").groupBy(*key, "size").agg(F.count("*").alias("common"))
        distance = 1 - F.col("common") / (F.col("size") + n - F.col("common"))
        return top_k(common.withColumn("distance", distance), [F.asc("distance"), *map(F.asc, key)], k)

    found = search(0.5)
    worst = [r["distance"] for r in found.select("distance").collect()]
    if len(worst) < k or max(worst) > 0.5:
        # a little less than the bound, so that rounding loses no set
        found = search((1 - max(worst)) * (1 - 1e-9) if len(worst) == k else 0.0)
        if found.count() < k:
            others = sets.select(*key).join(found, list(key), "left_anti").orderBy(*key).limit(k).withColumn("distance", F.lit(1.0))
            found = top_k(found.select(*key, "distance").unionByName(others), [F.asc("distance"), *map(F.asc, key)], k)
    return found.select("rank", *key, "distance")
