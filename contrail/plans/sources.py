"""Ingestion jobs: raw archive lines, fixed-width weather, evolving folders, JSON, lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.relational import count_by_lookup, parse_json_column
from contrail.session import job_dir
from contrail.sources import archive_loads, ontime_lines, weather
from contrail.sources.tables import read_table


INGEST_ONTIME_ARCHIVES_SQL = r"""
WITH b AS (
  SELECT archive, line_no, line FROM ontime_lines
  WHERE regexp_full_match(line, '(?:"[^"]*"|[^,"]*)(?:,(?:"[^"]*"|[^,"]*))*')),
s AS (
  SELECT archive, line_no,
         list_transform(regexp_extract_all(line, '(?:^|,)("[^"]*"|[^,"]*)', 1),
                        lambda x: regexp_replace(x, '^"(.*)"$', '\1')) AS f
  FROM b),
v AS (
  SELECT * FROM s
  WHERE f[1] <> 'Year' AND len(f) = 56
    AND regexp_full_match(f[1], '-?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
    AND regexp_full_match(f[3], '-?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
    AND regexp_full_match(f[4], '-?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL
    AND regexp_full_match(f[11], '-?[0-9]+') AND TRY_CAST(f[11] AS INTEGER) IS NOT NULL
    AND regexp_full_match(f[24], '-?[0-9]+') AND TRY_CAST(f[24] AS INTEGER) IS NOT NULL
    AND regexp_full_match(f[6], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    AND TRY_STRPTIME(f[6], '%Y-%m-%d') IS NOT NULL
    AND f[12] <> '' AND f[18] <> ''
    AND (f[26] = '' OR regexp_full_match(f[26], '-?[0-9]+(\.[0-9]+)?'))
    AND (f[37] = '' OR regexp_full_match(f[37], '-?[0-9]+(\.[0-9]+)?'))
    AND (f[42] = '' OR regexp_full_match(f[42], '-?[0-9]+(\.[0-9]+)?'))
    AND (f[44] = '' OR regexp_full_match(f[44], '-?[0-9]+(\.[0-9]+)?')))
SELECT archive, line_no, CAST(f[6] AS DATE) AS flight_date, TRY_CAST(f[8] AS BIGINT) AS airline_id,
       f[9] AS carrier, CAST(f[11] AS INTEGER) AS flight_num, f[12] AS origin, f[18] AS dest,
       CAST(f[24] AS INTEGER) AS crs_dep_time,
       CASE WHEN f[26] <> '' THEN CAST(f[26] AS DOUBLE) END AS dep_delay,
       CASE WHEN f[37] <> '' THEN CAST(f[37] AS DOUBLE) END AS arr_delay,
       coalesce(CASE WHEN f[42] <> '' THEN CAST(f[42] AS DOUBLE) END = 1, false) AS cancelled,
       coalesce(CASE WHEN f[44] <> '' THEN CAST(f[44] AS DOUBLE) END = 1, false) AS diverted
FROM v
"""


def ingest_ontime_archives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw archive lines to typed flights (by year and month), quarantine and per-archive counts."""
    lines = read_table(spark, base_dir, "ontime_lines")
    return ontime_lines.ingest(lines, job_dir(spark, "ingest_ontime_archives"))


REFRESH_ROUTE_DELAYS_SQL = f"""
WITH t AS ({INGEST_ONTIME_ARCHIVES_SQL})
SELECT origin, dest, CAST(count(*) AS BIGINT) AS flights, sum(arr_delay) AS delay_sum,
       sum(arr_delay) / count(*) AS mean_arr_delay, max(flight_date) AS latest_flight
FROM t WHERE NOT cancelled AND NOT diverted AND dep_delay IS NOT NULL AND arr_delay IS NOT NULL
GROUP BY origin, dest
"""


def refresh_route_delays(spark: SparkSession, base_dir: str, out: str | None = None, loads: int = 2) -> DataFrame:
    """Route delays kept current while archives arrive; returns the table after the last load.

    The archives of the line table that ``out`` has not loaded yet are dealt over ``loads`` runs.
    """
    lines, out = read_table(spark, base_dir, "ontime_lines"), out or job_dir(spark, "refresh_route_delays")
    for run in range(loads):
        arrived = lines.filter(F.pmod(F.xxhash64("archive"), F.lit(loads)) == run)
        archive_loads.load_archives(archive_loads.not_loaded(arrived, out), out)
    return archive_loads.route_delays(spark, out)


WEATHER_MAX_TEMPERATURE_SQL = r"""
SELECT CAST(substr(line, 16, 4) AS INTEGER) AS year,
       max(CAST(substr(line, 88, 5) AS INTEGER)) AS max_temperature
FROM weather_lines
WHERE length(line) >= 93 AND substr(line, 88, 5) <> '+9999'
  AND substr(line, 93, 1) IN ('0', '1', '4', '5', '9')
  AND regexp_full_match(substr(line, 88, 5), '[+-][0-9]{4}')
  AND TRY_CAST(substr(line, 16, 4) AS INTEGER) IS NOT NULL
GROUP BY 1
"""


def weather_max_temperature(spark: SparkSession, base_dir: str) -> DataFrame:
    """Highest valid temperature per year from fixed-width station lines."""
    return weather.max_valid_temperature(read_table(spark, base_dir, "weather_lines"))


EVENTS_PROPS_PARSE_SQL = """
SELECT event_id, event_type, TRY_CAST(json_extract(props, '$.k') AS BIGINT) AS k FROM events
"""


def events_props_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse the JSON props of events with a declared schema."""
    ev = read_table(spark, base_dir, "events")
    return parse_json_column(ev, "props", keep=("event_id", "event_type"))


CUSTOMERS_BY_COUNTRY_SQL = """
SELECT CASE WHEN n.n_nationkey IS NULL
            THEN coalesce(CAST(c.c_nationkey AS VARCHAR), 'null') || ' - Unknown Country'
            ELSE n.n_name END AS country,
       c.c_mktsegment, CAST(count(*) AS BIGINT) AS customers
FROM customer c LEFT JOIN nation n ON c.c_nationkey = n.n_nationkey
GROUP BY 1, 2
"""


def customers_by_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers per country name and market segment; unknown codes get a fallback label."""
    return count_by_lookup(read_table(spark, base_dir, "customer"),
                           read_table(spark, base_dir, "nation"), "c_nationkey", "n_nationkey",
                           "n_name", "c_mktsegment")
