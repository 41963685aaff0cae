"""From which delay on to warn: limits per group, and what every possible limit would catch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.operators.flights import completed_flights
from contrail.operators.ranking import running_aggregates


def usual_delay_limits(fl: DataFrame, group: Sequence[str] = ("origin",), percent: int = 95) -> DataFrame:
    """Per group ``delay_limit``: the smallest departure delay that ``percent`` of its completed flights don't exceed.

    Exact: equal delays are counted before the shuffle, and the counts summed in order.
    """
    counts = completed_flights(fl).groupBy(*group, "dep_delay").agg(F.count("*").alias("n"))
    ran = running_aggregates(counts, group, ["dep_delay"], {"up_to": ("sum", F.col("n"))})
    # Both sides are grouped alike; the largest running sum is the group's size.
    sizes = ran.groupBy(*group).agg(F.max("up_to").alias("size"))
    return (ran.join(sizes, list(group)).filter(F.col("up_to") * 100 >= F.col("size") * percent)
            .groupBy(*group).agg(F.min("dep_delay").alias("delay_limit")))


def warning_thresholds(fl: DataFrame, late: float = 15.0) -> DataFrame:
    """What warning all flights that leave ``threshold`` minutes late or more would catch, per departure delay.

    Of completed flights, those that arrive ``late`` minutes late should be warned.
    Returns threshold, warned, hits, precision, recall, false_alarm_rate, f1 and best
    (the highest f1, of equal ones the highest threshold). A division by 0 gives 0;
    without flights there is no row.
    """
    counts = completed_flights(fl).groupBy(F.col("dep_delay").alias("threshold")).agg(
        F.count("*").alias("n"), F.count_if(F.col("arr_delay") >= late).alias("late"))
    ran = running_aggregates(counts, [], [F.desc("threshold")], {
        "warned": ("sum", F.col("n")), "hits": ("sum", F.col("late"))})
    totals = ran.agg(F.sum("n").alias("all"), F.sum("late").alias("all_late"))
    rated = ran.crossJoin(F.broadcast(totals)).select(
        "threshold", "warned", "hits", _ratio("hits", "warned").alias("precision"), _ratio("hits", "all_late").alias("recall"),
        _ratio("warned - hits", "all - all_late").alias("false_alarm_rate"), _ratio("2 * hits", "warned + all_late").alias("f1"))
    best = rated.agg(F.max(F.struct("f1", "threshold")).getField("threshold").alias("_best"))
    return rated.crossJoin(F.broadcast(best)).withColumn("best", F.col("threshold") == F.col("_best")).drop("_best")


def _ratio(part: str, whole: str) -> F.Column:
    return F.when(F.expr(whole) == 0, F.lit(0.0)).otherwise(F.expr(part) / F.expr(whole))


def curve_areas(thresholds: DataFrame) -> DataFrame:
    """One row with the areas under the ROC and the precision-recall curve of ``warning_thresholds``.

    Both curves are joined by straight lines; the second starts at recall 0 with the
    precision of the highest threshold. Each point needs the one before it, which a
    running value over range partitions brings along.
    """
    point = F.struct("false_alarm_rate", "recall", "precision")
    numbered = running_aggregates(thresholds.withColumn("_one", F.lit(1).cast("long")), [], [F.desc("threshold")],
                                  {"place": ("sum", F.col("_one"))}).select("place", point.alias("p"))
    both = numbered.unionByName(numbered.select((F.col("place") + 1).alias("place"), F.col("p").alias("before")),
                                allowMissingColumns=True)
    pairs = both.groupBy("place").agg(F.max("p").alias("p"), F.max("before").alias("b")).filter("p IS NOT NULL")
    start = F.coalesce("b.recall", F.lit(0.0))
    return pairs.agg(
        F.sum((F.col("p.false_alarm_rate") - F.coalesce("b.false_alarm_rate", F.lit(0.0)))
              * (F.col("p.recall") + start) / 2).alias("area_under_roc"),
        F.sum((F.col("p.recall") - start)
              * (F.col("p.precision") + F.coalesce("b.precision", "p.precision")) / 2).alias("area_under_pr"))
