"""Jobs on what delays and cancellations mean for travellers, over the ``ontime`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.operators import delay_limits, disruption, rank_confidence
from contrail.session import job_dir
from contrail.sources.tables import read_table

_COMPLETED = "cancelled = 0 AND diverted = 0 AND dep_delay IS NOT NULL AND arr_delay IS NOT NULL"

MISSED_CONNECTIONS_BY_HUB_SQL = f"""
WITH f AS (
  SELECT *, crs_dep_time // 100 * 60 + crs_dep_time % 100 AS leave, crs_arr_time // 100 * 60 + crs_arr_time % 100 AS arrive
  FROM ontime WHERE {_COMPLETED})
SELECT a.dest AS hub, CAST(count(*) AS BIGINT) AS connections,
       CAST(count(*) FILTER (a.arrive + a.arr_delay > b.leave + b.dep_delay) AS BIGINT) AS missed, missed / connections AS missed_share
FROM f a JOIN f b ON a.dest = b.origin AND a.flight_date = b.flight_date AND b.leave BETWEEN a.arrive + 30 AND a.arrive + 180
WHERE a.crs_arr_time > a.crs_dep_time
GROUP BY a.dest
"""


def missed_connections_by_hub(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of the same-day connections at each airport that delays made travellers miss."""
    return disruption.missed_connections(read_table(spark, base_dir, "ontime"))


REBOOK_CANCELLED_FLIGHTS_SQL = f"""
WITH c AS (SELECT DISTINCT flight_date, origin, dest, airline_id, flight_num, crs_dep_time FROM ontime WHERE cancelled = 1),
n AS (
  SELECT origin, dest, flight_date AS next_date, crs_dep_time AS next_dep_time, airline_id AS next_airline_id,
         flight_num AS next_flight_num, epoch(flight_date) // 60 + crs_dep_time // 100 * 60 + crs_dep_time % 100 AS due
  FROM ontime WHERE {_COMPLETED}
  QUALIFY row_number() OVER (PARTITION BY origin, dest, flight_date, crs_dep_time ORDER BY airline_id, flight_num) = 1)
SELECT c.* EXCLUDE (due), next_date, next_dep_time, next_airline_id, next_flight_num,
       CAST(n.due - c.due AS BIGINT) AS wait_minutes
FROM (SELECT *, epoch(flight_date) // 60 + crs_dep_time // 100 * 60 + crs_dep_time % 100 AS due FROM c) c
ASOF LEFT JOIN n ON c.origin = n.origin AND c.dest = n.dest AND c.due < n.due
"""


def rebook_cancelled_flights(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each cancelled flight the next one on its route that flew, and the wait for it."""
    return disruption.next_flights_out(read_table(spark, base_dir, "ontime"))


DELAY_ALERT_THRESHOLDS_SQL = f"""
WITH t AS (
  SELECT dep_delay AS threshold, count(*) AS n, count(*) FILTER (arr_delay >= 15) AS late
  FROM ontime WHERE {_COMPLETED} GROUP BY dep_delay),
r AS (
  SELECT threshold, sum(n) OVER w AS warned, sum(late) OVER w AS hits, sum(n) OVER () AS flights, sum(late) OVER () AS late
  FROM t WINDOW w AS (ORDER BY threshold DESC)),
s AS (
  SELECT threshold, CAST(warned AS BIGINT) AS warned, CAST(hits AS BIGINT) AS hits, hits / warned AS precision,
         coalesce(hits / nullif(late, 0), 0.0) AS recall,
         coalesce((warned - hits) / nullif(flights - late, 0), 0.0) AS false_alarm_rate, 2 * hits / (warned + late) AS f1
  FROM r)
SELECT *, row_number() OVER (ORDER BY f1 DESC, threshold DESC) = 1 AS best FROM s
"""


def delay_alert_thresholds(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """What a warning from each departure delay on would catch and miss, with the best delay marked.

    The areas under the ROC and precision-recall curves are written to ``out``/areas.
    """
    rated = delay_limits.warning_thresholds(read_table(spark, base_dir, "ontime"))
    out = out or job_dir(spark, "delay_alert_thresholds")
    delay_limits.curve_areas(rated).write.parquet(f"{out}/areas")
    return rated


def airline_rank_confidence(spark: SparkSession, base_dir: str) -> DataFrame:
    """How sure each airline's mean arrival delay and first place are, from flights drawn anew 1000 times."""
    return rank_confidence.airline_rank_confidence(read_table(spark, base_dir, "ontime"))
