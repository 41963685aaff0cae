"""Alerts for departures in the message feed that are unusually late for their airport.

Every batch adds its alerts to a log named by the batch number. A message that is
delivered again, maybe in a later batch, gives another entry under the digest of its
text; the reader keeps the earliest delivery, whatever the batches were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.sources.feed import classify_messages, typed_flights
from contrail.streaming.sinks import epoch_path, merge_log, read_log, run_available

ALERT = ["topic", "partition", "offset", "arrival_ts", "flight_date", "carrier", "flight_num", "origin", "dest",
         "dep_delay", "delay_limit"]


def record_alerts(messages: DataFrame, limits: DataFrame, out: str, checkpoint: str) -> None:
    """Keep the log ``out`` current: valid messages whose dep_delay is above their origin's ``delay_limit``."""
    def write(batch: DataFrame, epoch: int) -> None:
        flights = typed_flights(classify_messages(batch), F.unhex(F.sha2("value", 256)).alias("digest"))
        late = flights.join(limits, "origin").filter(F.col("dep_delay") > F.col("delay_limit"))
        _earliest(late).write.mode("overwrite").parquet(epoch_path(out, epoch))

    run_available(messages.writeStream.foreachBatch(write), checkpoint)


def _earliest(alerts: DataFrame) -> DataFrame:
    """Of the deliveries of one message that with the lowest arrival time, then partition, then offset."""
    first = F.struct("arrival_ts", "partition", "offset", *[c for c in ALERT[4:]])
    return alerts.groupBy("topic", "digest").agg(F.min(first).alias("first")).select("topic", "digest", "first.*")


def current_alerts(spark: SparkSession, out: str) -> DataFrame:
    """One row per message that gave an alert, with the place of its earliest delivery."""
    merge_log(spark, out, _earliest)
    return _earliest(read_log(spark, out)).select(*ALERT)
