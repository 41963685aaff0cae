"""Global and per-group top-k with deterministic tie breaking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Order = Sequence[Column | str]


def top_k(df: DataFrame, order: Order, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank column.

    ``orderBy().limit()`` plans as a single TakeOrderedAndProject: each task
    keeps its own k best rows and only those k rows per task are merged, so
    nothing large is moved to one place. The rank is numbered over the k
    survivors only.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Order, k: int,
                    rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each group in ``order`` with a 1-based rank.

    The rank filter is recognised by Spark (WindowGroupLimit), which trims
    each group to k rows before the shuffle as well as after it.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
              .filter(F.col(rank_col) <= k))


def global_rank(df: DataFrame, order: Order, rank_col: str = "rank",
                dense: bool = False, partition_by: Sequence[str] = ()) -> DataFrame:
    """Rank rows by ``order`` (1-based), over the whole table or within ``partition_by`` groups.

    The table is range-partitioned by (groups, order) -- bounds come from a
    sample -- so even one group holding a third of all rows is spread over
    many tasks. Each range partition numbers its rows per group on its own;
    the per-(partition, group) counts (one small row each) give every piece
    its offset within the group; only groups crossing a partition boundary
    need one, so the offset table is bounded by the partition count and is
    broadcast. The numbered table is checkpointed first so counts and rows
    come from one and the same partitioning.

    ``dense=True`` gives a dense rank over exactly the ``order`` columns:
    range partitioning keeps equal keys in one partition, so per-partition
    distinct counts add up to the dense rank.
    """
    from contrail.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    groups = list(partition_by)
    local = F.dense_rank() if dense else F.row_number()
    tagged = (df.orderBy(*groups, *order)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_local", local.over(
                    Window.partitionBy("_pid", *groups).orderBy(*order)))
                .checkpoint())
    sizes = tagged.groupBy("_pid", *groups).agg(F.max("_local").alias("_n"))
    w_group = Window.partitionBy(*groups)
    offsets = (sizes.withColumn("_off", F.sum("_n").over(
                        w_group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)))
                    .withColumn("_first", F.min("_pid").over(w_group))
                    .filter(F.col("_pid") > F.col("_first"))
                    .select("_pid", *groups, "_off"))
    # Only groups crossing a partition boundary have an offset: a few rows per partition.
    return (tagged.join(F.broadcast(offsets), ["_pid", *groups], "left")
                  .withColumn(rank_col, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local"))
                              .cast("long"))
                  .drop("_pid", "_local", "_off"))


def running_aggregates(df: DataFrame, group: Sequence[str], order: Order,
                       specs: dict[str, tuple[str, Column]]) -> DataFrame:
    """Inclusive running aggregates per group in ``order``, spread over range partitions.

    ``specs`` maps an output column to (kind, input expression); kind 'sum'
    gives the running sum, kind 'last' the last non-null value so far. The
    table is range-partitioned by (group, order), so a group holding a large
    share of all rows is split into pieces over many tasks. Each piece
    computes its own running values; a piece that does not start its group
    adds the carry of the earlier pieces (sum of their sums, or their last
    non-null value). Only groups that cross a partition boundary need a
    carry, so the carry table has at most a few rows per partition and is
    broadcast.
    """
    from contrail.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    groups = list(group)
    base = df.select("*", *[expr.alias(f"_in_{n}") for n, (_, expr) in specs.items()])
    tagged = (base.orderBy(*groups, *order)
                  .withColumn("_pid", F.spark_partition_id())
                  .withColumn("_seq", F.monotonically_increasing_id()))
    w_local = (Window.partitionBy("_pid", *groups).orderBy("_seq")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    for n, (kind, _) in specs.items():
        col = F.col(f"_in_{n}")
        local = F.sum(col) if kind == "sum" else F.last(col, ignorenulls=True)
        tagged = tagged.withColumn(f"_loc_{n}", local.over(w_local))
    tagged = tagged.checkpoint()

    summaries = []
    for n, (kind, _) in specs.items():
        col = F.col(f"_in_{n}")
        if kind == "sum":
            summaries.append(F.sum(col).alias(f"_p_{n}"))
        else:
            summaries.append(F.max(F.when(col.isNotNull(), F.struct("_seq", col.alias("v"))))
                             .getField("v").alias(f"_p_{n}"))
    pieces = tagged.groupBy("_pid", *groups).agg(*summaries)
    w_before = (Window.partitionBy(*groups).orderBy("_pid")
                .rowsBetween(Window.unboundedPreceding, -1))
    carried = pieces
    for n, (kind, _) in specs.items():
        prev = F.sum(f"_p_{n}") if kind == "sum" else F.last(f"_p_{n}", ignorenulls=True)
        carried = carried.withColumn(f"_c_{n}", prev.over(w_before))
    carry = (carried.withColumn("_first", F.min("_pid").over(Window.partitionBy(*groups)))
                    .filter(F.col("_pid") > F.col("_first"))
                    .select("_pid", *groups, *[f"_c_{n}" for n in specs]))
    joined = tagged.join(F.broadcast(carry), ["_pid", *groups], "left")
    out = joined
    for n, (kind, _) in specs.items():
        loc, car = F.col(f"_loc_{n}"), F.col(f"_c_{n}")
        value = (F.coalesce(car, F.lit(0)) + loc) if kind == "sum" else F.coalesce(loc, car)
        out = out.withColumn(n, value)
    drop = ["_pid", "_seq", *[f"_{p}_{n}" for n in specs for p in ("in", "loc", "c")]]
    return out.drop(*drop)
