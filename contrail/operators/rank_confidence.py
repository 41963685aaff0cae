"""How sure a ranking by means is: the rows of every group drawn anew many times (a bootstrap)."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.session import checkpoint_root


def redrawn_means(df: DataFrame, group: str, value: str, rounds: int = 1000, seed: int = 1,
                  block_values: int = 2000) -> DataFrame:
    """(group, round, n, mean): in each round a group of n rows draws n of them with replacement.

    Only how often each different value is drawn matters, so the rows are counted
    first. A group's values lie in blocks of about ``block_values``. A round deals the
    group's draws over its blocks by their sizes, then over each block's values. The
    first deal is the same in all tasks of a group, since its seed depends on the group
    alone. Null values count as no row.
    """
    checkpoint_root(df.sparkSession)
    counts = df.filter(F.col(value).isNotNull()).groupBy(F.col(group), F.col(value).cast("double").alias("v")).agg(
        F.count("*").alias("n")).checkpoint()
    widest = counts.groupBy(group).count().agg(F.max("count")).first()[0] or 0
    blocks = (counts.groupBy(group, F.pmod(F.xxhash64("v"), F.lit(widest // block_values + 1)).alias("block"))
              .agg(F.sort_array(F.collect_list(F.struct("v", "n"))).alias("rows"), F.sum("n").alias("size")))
    dealt = blocks.withColumn("sizes", F.sort_array(F.collect_list(F.struct("block", "size")).over(
        Window.partitionBy(group)))).select(
        F.col(group), "block", F.col("rows.v").alias("v"), F.col("rows.n").alias("n"),
        F.col("sizes.block").alias("blocks"), F.col("sizes.size").alias("sizes"))

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for key, block, v, n, names, sizes in batch.itertuples(index=False):
                own = zlib.crc32(str(None if pd.isna(key) else int(key) if isinstance(key, float) else key).encode())
                place = int(np.searchsorted(names, block))
                total = int(sizes.sum())
                draws = np.random.default_rng([seed, own]).multinomial(total, sizes / total, rounds)[:, place]
                drawn = np.random.default_rng([seed, own, place + 1]).multinomial(draws, n / n.sum())
                yield pd.DataFrame({group: pd.Series([key] * rounds, dtype=batch[group].dtype),
                                    "round": np.arange(rounds), "n": total, "part": drawn @ v})

    kind = df.schema[group].dataType.simpleString()
    parts = dealt.mapInPandas(draw, f"`{group}` {kind}, round int, n bigint, part double")
    return parts.groupBy(group, "round").agg(F.first("n").alias("n"), F.sum("part").alias("sum")).select(
        group, "round", "n", (F.col("sum") / F.col("n")).alias("mean"))


def airline_rank_confidence(fl: DataFrame, rounds: int = 1000, seed: int = 1) -> DataFrame:
    """Per airline its mean arrival delay, where it falls in 95% of the rounds, and how often it is the lowest.

    Returns airline_id, flights, mean_arr_delay, low, high and first_share. Flights
    without an arrival delay are left out; equal lowest means go to the lower airline_id.
    """
    means = redrawn_means(fl, "airline_id", "arr_delay", rounds, seed).checkpoint()
    tail = rounds // 40
    spread = means.groupBy("airline_id").agg(F.sort_array(F.collect_list("mean")).alias("m")).select(
        F.col("airline_id").alias("_id"), F.get("m", F.lit(tail)).alias("low"), F.get("m", F.lit(rounds - 1 - tail)).alias("high"))
    firsts = (means.groupBy("round").agg(F.min(F.struct("mean", "airline_id")).getField("airline_id").alias("_id"))
              .groupBy("_id").agg((F.count("*") / rounds).alias("first_share")))
    real = fl.filter(F.col("arr_delay").isNotNull()).groupBy("airline_id").agg(
        F.count("*").alias("flights"), F.avg("arr_delay").alias("mean_arr_delay"))
    both = spread.alias("s").join(firsts.alias("f"), F.col("s._id").eqNullSafe(F.col("f._id")), "left").select("s.*", "first_share")
    return real.join(both, F.col("airline_id").eqNullSafe(F.col("_id"))).select(
        "airline_id", "flights", "mean_arr_delay", "low", "high", F.coalesce("first_share", F.lit(0.0)).alias("first_share"))
