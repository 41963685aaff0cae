"""Flight jobs over the ``ontime`` table (and ``market`` where noted)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import flights as ops
from contrail.session import job_dir
from contrail.sources.tables import newest_version, publish_table, publish_version, read_table

# ---------------------------------------------------------------- traffic ---

AIRPORT_TRAFFIC_SQL = """
SELECT airport, CAST(count(*) AS BIGINT) AS flights
FROM (SELECT origin AS airport FROM ontime UNION ALL SELECT dest FROM ontime) t
GROUP BY airport
"""


def airport_traffic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flights per airport, counting each row at its origin and its destination."""
    return ops.airport_traffic(read_table(spark, base_dir, "ontime"))


TOP_AIRPORTS_SQL = """
WITH t AS (
  SELECT airport, CAST(count(*) AS BIGINT) AS flights
  FROM (SELECT origin AS airport FROM ontime UNION ALL SELECT dest FROM ontime) u
  GROUP BY airport)
SELECT CAST(row_number() OVER (ORDER BY flights DESC, airport) AS INTEGER) AS rank,
       airport, flights
FROM t QUALIFY rank <= 10
"""


def top_airports(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten busiest airports."""
    return ops.top_airports(read_table(spark, base_dir, "ontime"), k=10)


_AIRLINE_MEANS = """
WITH m AS (
  SELECT airline_id, avg(arr_delay) AS mean_arr_delay, CAST(count(*) AS BIGINT) AS flights
  FROM ontime WHERE arr_delay IS NOT NULL GROUP BY airline_id)
"""

BEST_AIRLINES_SQL = _AIRLINE_MEANS + """
SELECT CAST(row_number() OVER (ORDER BY mean_arr_delay, airline_id) AS INTEGER) AS rank,
       airline_id, mean_arr_delay, flights
FROM m QUALIFY rank <= 10
"""

WORST_AIRLINES_SQL = _AIRLINE_MEANS + """
SELECT CAST(row_number() OVER (ORDER BY mean_arr_delay DESC, airline_id) AS INTEGER) AS rank,
       airline_id, mean_arr_delay, flights
FROM m QUALIFY rank <= 10
"""


def best_airlines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten airlines with the lowest mean arrival delay."""
    return ops.best_airlines(read_table(spark, base_dir, "ontime"), k=10)


def worst_airlines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten airlines with the highest mean arrival delay."""
    return ops.best_airlines(read_table(spark, base_dir, "ontime"), k=10, worst=True)


WEEKDAY_ARRIVAL_DELAY_SQL = """
WITH d AS (
  SELECT CAST(isodow(flight_date) AS INTEGER) AS day_of_week, avg(arr_delay) AS mean_arr_delay,
         CAST(count(*) AS BIGINT) AS flights
  FROM ontime WHERE arr_delay IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY mean_arr_delay, day_of_week) AS INTEGER) AS rank,
       day_of_week, mean_arr_delay, flights
FROM d
"""


def weekday_arrival_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean arrival delay per weekday, best first."""
    return ops.weekday_arrival_delay(read_table(spark, base_dir, "ontime"))


CANCELLATION_COUNTS_SQL = """
SELECT unique_carrier, cancellation_code, CAST(count(*) AS BIGINT) AS flights
FROM ontime GROUP BY unique_carrier, cancellation_code
"""


def cancellation_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per carrier and cancellation reason."""
    return ops.cancellation_counts(read_table(spark, base_dir, "ontime"))


# ---------------------------------------------------------------- extracts --

_COMPLETED = "cancelled = 0 AND diverted = 0 AND dep_delay IS NOT NULL AND arr_delay IS NOT NULL"

CLEAN_ONTIME_EXTRACT_SQL = f"""
SELECT CAST(airline_id AS VARCHAR) AS airline_id, carrier, flight_num, origin, dest,
       dep_delay, dep_del15, arr_delay, arr_del15
FROM ontime WHERE {_COMPLETED}
"""


def clean_ontime_extract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the nine-column extract of completed flights as headerless TSV; return it read back."""
    from contrail.sources.files import read_delimited, write_delimited

    extract = ops.clean_extract(read_table(spark, base_dir, "ontime"))
    path = job_dir(spark, "clean_ontime_extract")
    write_delimited(extract, path, sep="\t")
    return read_delimited(spark, path, extract.schema, sep="\t")


ROUTE_EXTRACT_2008_SQL = f"""
SELECT flight_date, carrier, flight_num, origin, dest, crs_dep_time, arr_delay,
       CAST(cancelled AS INTEGER) AS cancelled, CAST(diverted AS INTEGER) AS diverted
FROM ontime WHERE {_COMPLETED} AND flight_date BETWEEN DATE '2008-01-01' AND DATE '2008-12-31'
"""


def route_extract_2008(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the 2008 route extract partitioned by flight date; return it read back."""
    from contrail.sources.files import write_partitioned

    extract = ops.route_extract(read_table(spark, base_dir, "ontime"), year=2008)
    path = job_dir(spark, "route_extract_2008")
    write_partitioned(extract, path, ["flight_date"], ["origin", "carrier", "flight_num"])
    back = spark.read.parquet(path)
    return back.select(*extract.columns)


# ---------------------------------------------------------- route delays ---

ROUTE_MEAN_ARRIVAL_DELAY_SQL = f"""
SELECT origin, dest, avg(arr_delay) AS mean_arr_delay, CAST(count(*) AS BIGINT) AS flights
FROM ontime WHERE {_COMPLETED} GROUP BY origin, dest
"""


def route_mean_arrival_delay(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Mean arrival delay per route, published as a table keyed by (origin, dest).

    With a folder ``out``, rows replace those of the same route in the version
    published there before; other routes stay.
    """
    from contrail.operators.keyed import upsert

    means = ops.route_mean_delay(read_table(spark, base_dir, "ontime"))
    root = out or job_dir(spark, "route_mean_arrival_delay")
    last = newest_version(spark, root)
    current = (spark.createDataFrame([], means.schema) if last is None
               else spark.read.parquet(f"{root}/version={last}"))
    return publish_version(upsert(current, means, ["origin", "dest"]), root, ["origin", "dest"])


ROUTE_DELAY_LOOKUP_SQL = f"""
WITH r AS (
  SELECT origin, dest, avg(arr_delay) AS mean_arr_delay, CAST(count(*) AS BIGINT) AS flights
  FROM ontime WHERE {_COMPLETED} GROUP BY origin, dest)
SELECT * FROM r WHERE (origin, dest) IN (SELECT (origin, dest) FROM market)
"""


def route_delay_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Look up route delays for the airport pairs listed in the passenger market, as written there.

    The request list is the market's (origin, dest) pairs exactly as stored,
    so requests with lower case or padding find nothing.
    """
    means = ops.route_mean_delay(read_table(spark, base_dir, "ontime"))
    requests = read_table(spark, base_dir, "market").select("origin", "dest")
    return ops.route_delay_lookup(means, requests)


_TOPK = """
SELECT {cols} FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY {part} ORDER BY {order}) AS INTEGER) AS rank
  FROM (SELECT {keys}, avg({metric}) AS {mean} FROM ontime WHERE """ + _COMPLETED + """
        GROUP BY {keys}) g) r
WHERE rank <= 10
"""

TOP_CARRIERS_BY_ORIGIN_SQL = _TOPK.format(
    cols="origin, rank, carrier, airline_id, mean_dep_delay", part="origin",
    order="mean_dep_delay, carrier, airline_id", keys="origin, carrier, airline_id",
    metric="dep_delay", mean="mean_dep_delay")
TOP_DESTINATIONS_BY_ORIGIN_SQL = _TOPK.format(
    cols="origin, rank, dest, mean_dep_delay", part="origin", order="mean_dep_delay, dest",
    keys="origin, dest", metric="dep_delay", mean="mean_dep_delay")
TOP_AIRLINES_BY_ROUTE_SQL = _TOPK.format(
    cols="origin, dest, rank, airline_id, mean_arr_delay", part="origin, dest",
    order="mean_arr_delay, airline_id", keys="origin, dest, airline_id", metric="arr_delay",
    mean="mean_arr_delay")
TOP_FLIGHTS_BY_ROUTE_SQL = _TOPK.format(
    cols="origin, dest, rank, flight_num, mean_arr_delay", part="origin, dest",
    order="mean_arr_delay, flight_num", keys="origin, dest, flight_num", metric="arr_delay",
    mean="mean_arr_delay")


def _published(spark: SparkSession, df: DataFrame, job: str, keys: list[str], out: str | None = None) -> DataFrame:
    """Publish as the next version below ``out``, or in a new folder; return what was written."""
    return publish_version(df, out or job_dir(spark, job), keys)


def top_carriers_by_origin(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Per origin the ten best carriers by mean departure delay, published by origin and rank.

    With a folder ``out``, the ranking replaces the one published there before.
    """
    ranked = ops.top_carriers_by_origin(read_table(spark, base_dir, "ontime"), k=10)
    return _published(spark, ranked, "top_carriers_by_origin", ["origin", "rank"], out)


def top_destinations_by_origin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per origin the ten best destinations by mean departure delay, published by origin and rank."""
    ranked = ops.top_destinations_by_origin(read_table(spark, base_dir, "ontime"), k=10)
    return _published(spark, ranked, "top_destinations_by_origin", ["origin", "rank"])


def top_airlines_by_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per route the ten best airlines by mean arrival delay, published by route and rank."""
    ranked = ops.top_airlines_by_route(read_table(spark, base_dir, "ontime"), k=10)
    return _published(spark, ranked, "top_airlines_by_route", ["origin", "dest", "rank"])


def top_flights_by_route(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per route the ten best flight numbers by mean arrival delay."""
    return ops.top_flights_by_route(read_table(spark, base_dir, "ontime"), k=10)


# ------------------------------------------------------ legs, itineraries ---

_BEST_LEGS = f"""
WITH c AS (
  SELECT *, CASE WHEN crs_dep_time < 1200 THEN 'am' WHEN crs_dep_time > 1200 THEN 'pm' END AS half
  FROM ontime WHERE {_COMPLETED}),
legs AS (
  SELECT flight_date, origin, dest, half, carrier, flight_num, crs_dep_time, arr_delay
  FROM c WHERE half IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY flight_date, origin, dest, half
                             ORDER BY arr_delay, crs_dep_time, carrier, flight_num) = 1)
"""

BEST_LEGS_SQL = _BEST_LEGS + "SELECT * FROM legs"

BEST_ITINERARIES_SQL = _BEST_LEGS + """,
itin AS (
  SELECT a.flight_date, a.origin, a.dest AS hub, b.dest, a.carrier AS first_carrier,
         a.flight_num AS first_flight_num, a.crs_dep_time AS first_dep_time,
         a.arr_delay AS first_arr_delay, b.flight_date AS second_date,
         b.carrier AS second_carrier, b.flight_num AS second_flight_num,
         b.crs_dep_time AS second_dep_time, b.arr_delay AS second_arr_delay
  FROM legs a JOIN legs b ON a.dest = b.origin AND b.flight_date = a.flight_date + 2
  WHERE a.half = 'am' AND b.half = 'pm' AND year(a.flight_date) = 2008)
SELECT * FROM itin
"""


def best_legs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Least-delayed completed flight per date, route and half of the day."""
    return ops.best_legs(read_table(spark, base_dir, "ontime"))


def best_itineraries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Best two-leg itineraries of 2008, published keyed by (origin, hub, dest, flight_date)."""
    itin = ops.best_itineraries(read_table(spark, base_dir, "ontime"), year=2008)
    return _published(spark, itin, "best_itineraries", ["origin", "hub", "dest", "flight_date"])


def round_trip_requests(fl: DataFrame, year: int = 2008) -> DataFrame:
    """Round-trip requests X->Y->X for every route flown on the first day of a month of ``year``."""
    return (fl.filter((F.year("flight_date") == year) & (F.dayofmonth("flight_date") == 1))
              .select("flight_date", "origin", F.col("dest").alias("hub"),
                      F.col("origin").alias("dest")))


ITINERARY_LOOKUP_SQL = BEST_ITINERARIES_SQL.replace("SELECT * FROM itin", """
SELECT flight_date, origin, hub, dest, first_carrier, first_flight_num, first_dep_time,
       second_carrier, second_flight_num, second_dep_time
FROM itin WHERE (flight_date, origin, hub, dest) IN (
  SELECT (flight_date, origin, dest, origin) FROM ontime
  WHERE year(flight_date) = 2008 AND day(flight_date) = 1)
""")


def itinerary_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer round-trip requests (first day of each 2008 month) from the itinerary table."""
    fl = read_table(spark, base_dir, "ontime")
    published = best_itineraries(spark, base_dir)
    return ops.itinerary_lookup(published, round_trip_requests(fl))


# ---------------------------------------------------------- connections ---

_CONN_LEGS = """
WITH l AS (
  SELECT flight_date, origin, dest, carrier, flight_num, crs_dep_time,
         coalesce(dep_delay, 0.0) AS dep, coalesce(arr_delay, 0.0) AS arr
  FROM ontime WHERE cancelled = 0)
"""

_PAIR_COLS = """a.flight_date, a.origin, a.dest AS hub, b.dest, a.carrier AS first_carrier,
       a.flight_num AS first_flight_num, b.carrier AS second_carrier,
       b.flight_num AS second_flight_num, a.dep + a.arr + b.dep + b.arr AS cost"""

ALL_CONNECTIONS_SQL = _CONN_LEGS + f"""
SELECT a.origin || '_' || a.dest || '_' || b.dest || '_' || strftime(a.flight_date, '%Y-%m-%d')
         AS route,
       {_PAIR_COLS}
FROM l a JOIN l b ON a.dest = b.origin AND b.flight_date = a.flight_date + 2
"""

CHEAPEST_CONNECTIONS_SQL = _CONN_LEGS + f"""
SELECT {_PAIR_COLS}
FROM l a JOIN l b ON a.dest = b.origin AND b.flight_date = a.flight_date + 2
QUALIFY row_number() OVER (
  PARTITION BY a.flight_date, a.origin, a.dest, b.dest
  ORDER BY a.dep + a.arr + b.dep + b.arr, a.carrier, a.flight_num, a.crs_dep_time,
           b.carrier, b.flight_num, b.crs_dep_time) = 1
"""


def all_connections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every two-leg connection with a two-day layover and its delay cost."""
    return ops.all_connections(read_table(spark, base_dir, "ontime"))


def cheapest_connections(spark: SparkSession, base_dir: str) -> DataFrame:
    """The cheapest connection per date and X-Y-Z."""
    return ops.cheapest_connections(read_table(spark, base_dir, "ontime"))


def busiest_hub_watchlist(fl: DataFrame) -> DataFrame:
    """Watch list: the busiest airport on the first day of every month it has arrivals."""
    hub = ops.top_airports(fl, 1).select(F.col("airport").alias("hub"))
    days = (fl.filter(F.dayofmonth("flight_date") == 1)
              .select("flight_date", F.col("dest").alias("hub")))
    return days.join(hub, "hub", "left_semi").distinct()


WATCHLIST_CONNECTIONS_SQL = _CONN_LEGS + f""",
hub AS (
  SELECT airport FROM (SELECT origin AS airport FROM ontime UNION ALL SELECT dest FROM ontime) u
  GROUP BY airport ORDER BY count(*) DESC, airport LIMIT 1),
w AS (SELECT DISTINCT flight_date, dest AS hub FROM ontime
      WHERE day(flight_date) = 1 AND dest IN (SELECT airport FROM hub))
SELECT {_PAIR_COLS}
FROM l a JOIN l b ON a.dest = b.origin AND b.flight_date = a.flight_date + 2
WHERE (a.flight_date, a.dest) IN (SELECT (flight_date, hub) FROM w)
"""


def watchlist_connections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connections through the busiest hub on the first day of each month."""
    fl = read_table(spark, base_dir, "ontime")
    return ops.watchlist_connections(fl, busiest_hub_watchlist(fl))


DISTINCT_ROUTES_SQL = """
SELECT origin, dest, bool_or(o) AS in_ontime, bool_or(m) AS in_market FROM (
  SELECT origin, dest, true AS o, false AS m FROM ontime
  UNION ALL
  SELECT upper(trim(origin)), upper(trim(dest)), false, true FROM market) u
GROUP BY origin, dest
"""


def distinct_routes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Directed pairs seen in flights or the passenger market."""
    return ops.distinct_routes(read_table(spark, base_dir, "ontime"),
                               read_table(spark, base_dir, "market"))


# ------------------------------------------------------- delay breakdowns ---

_CAUSES = ["carrier_delay", "weather_delay", "nas_delay", "security_delay", "late_aircraft_delay"]

CARRIER_DELAY_CAUSES_SQL = (
    "WITH s AS (SELECT unique_carrier, "
    + ", ".join(f"sum(coalesce({c}, 0.0)) AS {c}" for c in _CAUSES)
    + " FROM ontime GROUP BY unique_carrier), t AS (SELECT *, "
    + " + ".join(_CAUSES) + " AS total_minutes FROM s)\nSELECT unique_carrier, "
    + ", ".join(_CAUSES) + ", total_minutes, "
    + ", ".join(f"CASE WHEN total_minutes > 0 THEN {c} / total_minutes END AS {c}_share" for c in _CAUSES)
    + " FROM t")


def carrier_delay_causes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Arrival-delay minutes per carrier split by cause, with each cause's share."""
    return ops.delay_causes(read_table(spark, base_dir, "ontime"))


MONTHLY_ON_TIME_RATE_SQL = f"""
SELECT unique_carrier, year, month, CAST(count(*) AS BIGINT) AS flights,
       avg(CASE WHEN arr_del15 = 0 THEN 1.0 ELSE 0.0 END) AS on_time_rate
FROM ontime WHERE {_COMPLETED} AND arr_del15 IS NOT NULL
GROUP BY unique_carrier, year, month
"""


def monthly_on_time_rate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of completed flights arriving within 15 minutes, per carrier and month."""
    return ops.monthly_on_time_rate(read_table(spark, base_dir, "ontime"))


ROUTE_MARKET_SHARE_SQL = """
WITH p AS (SELECT upper(trim(origin)) AS origin, upper(trim(dest)) AS dest, unique_carrier,
                  CAST(sum(coalesce(passengers, 0)) AS BIGINT) AS passengers
           FROM market GROUP BY 1, 2, 3),
t AS (SELECT origin, dest, sum(passengers) AS r FROM p GROUP BY 1, 2)
SELECT p.origin, p.dest, p.unique_carrier, p.passengers,
       CASE WHEN t.r > 0 THEN p.passengers / t.r END AS share
FROM p JOIN t USING (origin, dest)
"""


def route_market_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each carrier's share of the passengers on every route of the market table."""
    return ops.route_market_share(read_table(spark, base_dir, "market"))


# -------------------------------------------------------- serving store ---

def publish_to_serving_store(spark: SparkSession, base_dir: str, store_format: str = "parquet",
                             store_options: dict | None = None) -> DataFrame:
    """Publish rankings, route delays and itineraries as serving tables keyed for lookups.

    Each table is clustered by its partition key and sorted by its full key,
    so a lookup reads few files and row groups. ``store_format`` may name a
    wide-column or document store connector on the classpath (its options in
    ``store_options``, with ``{table}`` replaced by the table name); the
    default writes Parquet below the shared folder. Returns one manifest row
    per table: name, partition key, sort key, rows and location.
    """
    fl = read_table(spark, base_dir, "ontime")
    tables = {
        "top_carriers_by_origin": (ops.top_carriers_by_origin(fl, 10), ["origin"], ["rank"]),
        "top_destinations_by_origin": (ops.top_destinations_by_origin(fl, 10), ["origin"], ["rank"]),
        "top_airlines_by_route": (ops.top_airlines_by_route(fl, 10), ["origin", "dest"], ["rank"]),
        "route_mean_arrival_delay": (ops.route_mean_delay(fl), ["origin", "dest"], []),
        "best_itineraries": (ops.best_itineraries(fl, 2008), ["origin", "hub", "dest"], ["flight_date"]),
    }
    root = job_dir(spark, "serving_store")
    manifest = []
    for name, (df, part, sort) in tables.items():
        keys = part + sort
        if store_format == "parquet":
            location = f"{root}/{name}"
            publish_table(df, location, keys)
            rows = spark.read.parquet(location).count()
        else:
            opts = {k: v.replace("{table}", name) for k, v in (store_options or {}).items()}
            laid = df.repartition(*part).sortWithinPartitions(*keys)
            laid.write.format(store_format).options(**opts).mode("append").save()
            location, rows = opts.get("table", name), df.count()
        manifest.append((name, ",".join(part), ",".join(sort), rows, location))
    return spark.createDataFrame(
        manifest, "table string, partition_key string, sort_key string, rows bigint, location string")
