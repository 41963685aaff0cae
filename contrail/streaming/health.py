"""Health of the message feed: how much arrives, cannot be read, or was delivered before.

Each batch adds two small tables to logs named by its number: message counts per
hour, and for every different valid value the hour of its earliest delivery. An
hour's redelivered messages are its valid ones less the values that came first in
it. If an earlier copy arrives late, its hour takes over as the first, so the
report corrects itself, whatever the batches were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.sources.feed import classify_messages
from contrail.streaming.feed import epoch_hour
from contrail.streaming.sinks import epoch_path, merge_log, read_log, run_available

HOUR, VALUE = ["topic", "hour"], ["topic", "digest"]


def record_deliveries(messages: DataFrame, out: str, checkpoint: str) -> None:
    """Keep the logs ``out``/hours and ``out``/firsts current with a message stream."""
    def write(batch: DataFrame, epoch: int) -> None:
        rows = classify_messages(batch).select(
            "topic", epoch_hour("arrival_ts").alias("hour"), F.col("reason").isNull().alias("valid"),
            F.when(F.col("reason").isNull(), F.unhex(F.sha2("value", 256))).alias("digest")).persist()
        try:
            _add(rows.groupBy(*HOUR).agg(F.count("*").alias("messages"), F.count_if(~F.col("valid")).alias("invalid")),
                 epoch_path(f"{out}/hours", epoch))
            _add(rows.filter("valid").groupBy(*VALUE).agg(F.min("hour").alias("hour")), epoch_path(f"{out}/firsts", epoch))
        finally:
            rows.unpersist()

    run_available(messages.writeStream.foreachBatch(write), checkpoint)


def _add(rows: DataFrame, path: str) -> None:
    rows.write.mode("overwrite").parquet(path)


def _total(hours: DataFrame) -> DataFrame:
    return hours.groupBy(*HOUR).agg(F.sum("messages").alias("messages"), F.sum("invalid").alias("invalid"))


def _first(firsts: DataFrame) -> DataFrame:
    return firsts.groupBy(*VALUE).agg(F.min("hour").alias("hour"))


def hourly_report(spark: SparkSession, out: str) -> DataFrame:
    """One row per topic and hour with any message: topic, hour, messages, invalid, redelivered."""
    merge_log(spark, f"{out}/hours", _total)
    merge_log(spark, f"{out}/firsts", _first)
    new = _first(read_log(spark, f"{out}/firsts")).groupBy(*HOUR).agg(F.count("*").alias("new"))
    return _total(read_log(spark, f"{out}/hours")).join(new, HOUR, "left").select(
        *HOUR, "messages", "invalid", (F.col("messages") - F.col("invalid") - F.coalesce("new", F.lit(0))).alias("redelivered"))
