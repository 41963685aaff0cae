"""Streaming jobs over the flight message feed and the document texts.

Each job reads its table as a file stream, runs the streaming query until
everything available is processed (``availableNow``), and returns the table
the query published, read back as a batch DataFrame. Every job keeps its
checkpoint below the shared checkpoint folder, so running the same query
again with the same checkpoint and output resumes where it stopped.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators.delay_limits import usual_delay_limits
from contrail.session import job_dir
from contrail.sources.tables import newest_version, publish_version, read_stream_table, read_table
from contrail.streaming import feed as sf
from contrail.streaming import alerts, health, trips
from contrail.streaming import text as st
from contrail.streaming.sinks import latest_snapshot, serving_view

# ------------------------------------------------------------ reference SQL --

_INT = "(regexp_full_match({x}, '-?[0-9]+') AND TRY_CAST({x} AS INTEGER) IS NOT NULL)"
_DEC = "({x} = '' OR regexp_full_match({x}, '-?[0-9]+(\\.[0-9]+)?'))"


def _all(fmt: str, positions: Sequence[int]) -> str:
    return " AND ".join(fmt.format(x=f"f[{p}]") for p in positions)


_YMD = ("CASE WHEN regexp_full_match(printf('%04d-%02d-%02d', TRY_CAST(f[1] AS INTEGER), "
        "TRY_CAST(f[2] AS INTEGER), TRY_CAST(f[3] AS INTEGER)), '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
        "THEN CAST(TRY_STRPTIME(printf('%04d-%02d-%02d', TRY_CAST(f[1] AS INTEGER), "
        "TRY_CAST(f[2] AS INTEGER), TRY_CAST(f[3] AS INTEGER)), '%Y-%m-%d') AS DATE) END")
_D14 = ("CASE WHEN regexp_full_match(f[5], '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
        "THEN CAST(TRY_STRPTIME(f[5], '%Y-%m-%d') AS DATE) END")

FEED_SQL = f"""
WITH m AS (
  SELECT topic, CAST("partition" AS INTEGER) AS "partition", CAST("offset" AS BIGINT) AS "offset",
         CAST(arrival_ts AS TIMESTAMP) AS arrival_ts, string_split(coalesce(value, ''), ',') AS f
  FROM flight_feed),
v AS (
  SELECT *, CASE WHEN topic = 'ontime14' THEN {_D14} ELSE {_YMD} END AS d FROM m
  WHERE (topic = 'ontime14' AND len(f) = 14 AND {_all(_INT, [1, 2, 3, 4, 8, 11, 13])}
         AND {_all(_DEC, [12, 14])})
     OR (topic = 'ontime13' AND len(f) = 13 AND {_all(_INT, [1, 2, 3, 4, 6, 9, 11])}
         AND {_all(_DEC, [10, 12])})),
p AS (
  SELECT topic, "partition", "offset", arrival_ts, d AS flight_date,
         CASE WHEN topic = 'ontime14' THEN TRY_CAST(f[6] AS BIGINT) END AS airline_id,
         CASE WHEN topic = 'ontime14' THEN f[7] ELSE f[5] END AS carrier,
         CAST(CASE WHEN topic = 'ontime14' THEN f[8] ELSE f[6] END AS INTEGER) AS flight_num,
         CASE WHEN topic = 'ontime14' THEN f[9] ELSE f[7] END AS origin,
         CASE WHEN topic = 'ontime14' THEN f[10] ELSE f[8] END AS dest,
         CAST(CASE WHEN topic = 'ontime14' THEN f[11] ELSE f[9] END AS INTEGER) AS crs_dep_time,
         TRY_CAST(nullif(CASE WHEN topic = 'ontime14' THEN f[12] ELSE f[10] END, '') AS DOUBLE)
           AS dep_delay,
         TRY_CAST(nullif(CASE WHEN topic = 'ontime14' THEN f[14] ELSE f[12] END, '') AS DOUBLE)
           AS arr_delay,
         CASE WHEN topic = 'ontime13' THEN coalesce(TRY_CAST(f[13] AS DOUBLE) = 1, false)
              ELSE false END AS cancelled
  FROM v WHERE d IS NOT NULL)
"""

PARSE_FLIGHT_FEED_SQL = FEED_SQL + "SELECT * FROM p"

STREAM_TOP_AIRPORTS_SQL = FEED_SQL + """,
t AS (SELECT airport, CAST(count(*) AS BIGINT) AS flights
      FROM (SELECT origin AS airport FROM p UNION ALL SELECT dest FROM p) GROUP BY airport)
SELECT CAST(row_number() OVER (ORDER BY flights DESC, airport) AS INTEGER) AS rank, airport, flights
FROM t QUALIFY rank <= 10
"""

STREAM_BEST_AIRLINES_SQL = FEED_SQL + """,
g AS (SELECT airline_id, carrier, sum(arr_delay) AS arr_delay_sum, CAST(count(*) AS BIGINT) AS flights
      FROM p WHERE topic = 'ontime14' AND dep_delay IS NOT NULL AND arr_delay IS NOT NULL
      GROUP BY airline_id, carrier)
SELECT CAST(row_number() OVER (ORDER BY arr_delay_sum / flights, airline_id, carrier) AS INTEGER)
         AS rank, airline_id, carrier, arr_delay_sum, flights, arr_delay_sum / flights AS mean_arr_delay
FROM g QUALIFY rank <= 10
"""

STREAM_ORIGIN_CARRIER_DELAY_SQL = FEED_SQL + """
SELECT origin, carrier, airline_id, sum(coalesce(dep_delay, 0.0)) AS dep_delay_sum,
       CAST(count(*) AS BIGINT) AS flights, sum(coalesce(dep_delay, 0.0)) / count(*) AS mean_dep_delay
FROM p WHERE topic = 'ontime14' GROUP BY origin, carrier, airline_id
"""

STREAM_ROUTE_DELAY_SQL = FEED_SQL + """
SELECT origin, dest, sum(coalesce(dep_delay, 0.0)) AS delay_sum, CAST(count(*) AS BIGINT) AS flights,
       sum(coalesce(dep_delay, 0.0)) / count(*) AS mean_delay
FROM p GROUP BY origin, dest
"""

STREAM_ROUTE_CARRIER_DELAY_SQL = FEED_SQL + """
SELECT origin, dest, carrier, sum(coalesce(arr_delay, 0.0)) AS arr_delay_sum,
       CAST(count(*) AS BIGINT) AS flights, sum(coalesce(arr_delay, 0.0)) / count(*) AS mean_arr_delay
FROM p GROUP BY origin, dest, carrier
"""

STREAM_TOP_CARRIERS_BY_ORIGIN_SQL = FEED_SQL + """,
g AS (SELECT origin, carrier, airline_id, sum(coalesce(dep_delay, 0.0)) / count(*) AS mean_dep_delay
      FROM p WHERE topic = 'ontime14' GROUP BY origin, carrier, airline_id)
SELECT origin, CAST(row_number() OVER (PARTITION BY origin ORDER BY mean_dep_delay, carrier, airline_id)
       AS INTEGER) AS rank, carrier, airline_id, mean_dep_delay
FROM g QUALIFY rank <= 10
"""

STREAM_CONNECTIONS_SQL = FEED_SQL + """,
l AS (SELECT flight_date, origin, dest, carrier, flight_num, coalesce(dep_delay, 0.0) AS dep,
             coalesce(arr_delay, 0.0) AS arr FROM p WHERE NOT cancelled)
SELECT a.origin || '_' || a.dest || '_' || b.dest || '_' || strftime(a.flight_date, '%Y-%m-%d') AS route,
       a.flight_num AS first_flight_num, b.flight_num AS second_flight_num,
       a.carrier AS first_carrier, b.carrier AS second_carrier, a.dep + a.arr + b.dep + b.arr AS cost
FROM l a JOIN l b ON a.dest = b.origin AND b.flight_date = a.flight_date + 2
"""

STAGE_FEED_LEGS_SQL = FEED_SQL + """,
l AS (SELECT flight_date, origin, dest, carrier, flight_num,
             coalesce(dep_delay, 0.0) + coalesce(arr_delay, 0.0) AS delay FROM p)
SELECT 'first' AS leg, flight_date AS leg_date, dest AS hub, carrier, flight_num, origin, dest, delay
FROM l
UNION ALL
SELECT 'second', CAST(flight_date - 2 AS DATE), origin, carrier, flight_num, origin, dest, delay FROM l
"""

STREAM_BEST_ITINERARIES_SQL = FEED_SQL + """,
l AS (SELECT flight_date, origin, dest, carrier, flight_num, crs_dep_time, coalesce(arr_delay, 0.0) AS arr
      FROM p WHERE NOT cancelled)
SELECT a.flight_date, a.origin, a.dest AS hub, b.dest, a.carrier AS first_carrier,
       a.flight_num AS first_flight_num, b.carrier AS second_carrier, b.flight_num AS second_flight_num,
       a.arr + b.arr AS delay
FROM l a JOIN l b ON a.dest = b.origin AND b.flight_date = a.flight_date + 2
WHERE a.crs_dep_time < 1200 AND b.crs_dep_time > 1200
QUALIFY row_number() OVER (
  PARTITION BY a.flight_date, a.origin, a.dest, b.dest
  ORDER BY a.arr + b.arr, a.carrier, a.flight_num, a.crs_dep_time, b.carrier, b.flight_num, b.crs_dep_time) = 1
"""

FEED_HOURLY_TOP_DELAYS_SQL = FEED_SQL + """,
g AS (SELECT date_trunc('hour', arrival_ts) AS hour, airline_id, avg(arr_delay) AS mean_arr_delay,
             CAST(count(*) AS BIGINT) AS flights
      FROM p WHERE topic = 'ontime14' AND arr_delay IS NOT NULL GROUP BY 1, 2)
SELECT hour, CAST(row_number() OVER (PARTITION BY hour ORDER BY mean_arr_delay DESC, airline_id)
       AS INTEGER) AS rank, airline_id, mean_arr_delay, flights
FROM g QUALIFY rank <= 10
"""

FEED_HEALTH_SQL = FEED_SQL + """,
r AS (
  SELECT m.topic, m.arrival_ts, p.topic IS NOT NULL AS valid,
         row_number() OVER (PARTITION BY m.topic, m.value, p.topic IS NOT NULL
                            ORDER BY m.arrival_ts, m."partition", m."offset") > 1 AS again
  FROM flight_feed m LEFT JOIN p ON m.topic = p.topic AND m."partition" = p."partition" AND m."offset" = p."offset")
SELECT topic, date_trunc('hour', CAST(arrival_ts AS TIMESTAMP)) AS hour, CAST(count(*) AS BIGINT) AS messages,
       CAST(count(*) FILTER (NOT valid) AS BIGINT) AS invalid,
       CAST(count(*) FILTER (valid AND again) AS BIGINT) AS redelivered
FROM r GROUP BY 1, 2
"""

FEED_DELAY_ALERTS_SQL = FEED_SQL + """,
h AS (SELECT origin, quantile_disc(dep_delay, 0.95) AS delay_limit FROM ontime
      WHERE cancelled = 0 AND diverted = 0 AND dep_delay IS NOT NULL AND arr_delay IS NOT NULL GROUP BY origin)
SELECT p.topic, p."partition", p."offset", p.arrival_ts, p.flight_date, p.carrier, p.flight_num, p.origin, p.dest,
       p.dep_delay, h.delay_limit
FROM p JOIN h USING (origin)
JOIN flight_feed m ON m.topic = p.topic AND m."partition" = p."partition" AND m."offset" = p."offset"
WHERE p.dep_delay > h.delay_limit
QUALIFY row_number() OVER (PARTITION BY m.topic, m.value ORDER BY p.arrival_ts, p."partition", p."offset") = 1
"""

WINDOWED_ORIGIN_COUNTS_SQL = FEED_SQL + """,
w AS (SELECT origin, time_bucket(INTERVAL 5 MINUTE, arrival_ts) AS s FROM p)
SELECT window_start, window_start + INTERVAL 10 MINUTE AS window_end, origin,
       CAST(count(*) AS BIGINT) AS messages
FROM (SELECT origin, s AS window_start FROM w
      UNION ALL SELECT origin, s - INTERVAL 5 MINUTE FROM w)
GROUP BY window_start, origin
"""

STREAM_WORD_COUNT_SQL = """
WITH t AS (
  SELECT unnest(string_split(line, ' ')) AS word
  FROM (SELECT unnest(string_split(text, chr(10))) AS line FROM documents WHERE text IS NOT NULL)
  UNION ALL SELECT 'hello' UNION ALL SELECT 'world')
SELECT word, CAST(count(*) AS BIGINT) AS count FROM t GROUP BY word
"""

# A small sentiment lexicon used by the lexicon-scoring stream: word and score.
DEFAULT_LEXICON = {
    "best": 3.0, "great": 2.5, "good": 2.0, "love": 2.0, "happy": 1.5, "fine": 1.0,
    "bien": 1.0, "bueno": 1.5, "gut": 1.5, "bon": 1.0,
    "sad": -1.0, "poor": -1.5, "wrong": -1.5, "bad": -2.0, "hate": -2.5, "worst": -3.0,
    "mal": -1.5, "schlecht": -2.0, "mauvais": -2.0, "malo": -1.5,
}

_TOKENS = r"SELECT unnest(regexp_extract_all(text, '[^ \t\n\r\f]+')) AS word FROM documents"

LEXICON_SCORES_SQL = f"""
WITH lex(word, score) AS (VALUES {", ".join(f"('{w}', {s})" for w, s in DEFAULT_LEXICON.items())}),
c AS (SELECT word, CAST(count(*) AS BIGINT) AS count FROM ({_TOKENS}) JOIN lex USING (word)
      GROUP BY word)
SELECT CAST(row_number() OVER (ORDER BY count * score DESC, word) AS INTEGER) AS rank, word, count,
       count * score AS weighted
FROM c JOIN lex USING (word) QUALIFY rank <= 5
"""

# Words dropped by the blocklist stream.
DEFAULT_BLOCKLIST = ["a", "b", "c"]

EXCLUDE_LISTED_WORDS_SQL = f"""
SELECT word, CAST(count(*) AS BIGINT) AS count FROM ({_TOKENS})
WHERE word NOT IN ('a', 'b', 'c') GROUP BY word
"""

# ------------------------------------------------------------------- jobs --
# A job given a folder ``out`` keeps its tables and its checkpoint there: called again, it takes up
# where it stopped and reads only new files. Without one, it starts afresh in a folder of its own.


#: Files of a backlog that one micro-batch takes.
BATCH_FILES = 256


def _feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_stream_table(spark, base_dir, "flight_feed", BATCH_FILES)


def _flights(spark: SparkSession, base_dir: str, topic: str | None = None) -> DataFrame:
    return sf.valid_flights(_feed(spark, base_dir), topic)


def parse_flight_feed(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Parse the feed stream into a flights table and a quarantine table; return the flights."""
    out = out or job_dir(spark, "parse_flight_feed")
    sf.parse_to_tables(_feed(spark, base_dir), out, f"{out}/_checkpoint")
    from contrail.sources.feed import FLIGHT_COLUMNS
    return spark.read.parquet(f"{out}/flights").select(*FLIGHT_COLUMNS)


def stream_top_airports(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Running top ten airports over the feed; the published table after the last batch."""
    out = out or job_dir(spark, "stream_top_airports")
    sf.running_top_airports(_flights(spark, base_dir), f"{out}/top", f"{out}/_checkpoint")
    return latest_snapshot(spark, f"{out}/top")


def stream_best_airlines(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Running lowest ten mean arrival delays per (airline, carrier)."""
    out = out or job_dir(spark, "stream_best_airlines")
    sf.running_best_airlines(_flights(spark, base_dir, "ontime14"), f"{out}/top",
                             f"{out}/_checkpoint")
    return latest_snapshot(spark, f"{out}/top")


def _serving(spark, base_dir, job, topic, keys, metric, sum_name, mean_name, out=None) -> DataFrame:
    out = out or job_dir(spark, job)
    sf.publish_running_mean(_flights(spark, base_dir, topic), keys, metric, sum_name, mean_name,
                            f"{out}/serving", f"{out}/_checkpoint")
    return serving_view(spark, f"{out}/serving", keys).select(
        *keys, sum_name, "flights", mean_name)


def stream_origin_carrier_delay(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Running mean departure delay per (origin, carrier, airline) in a keyed serving table."""
    return _serving(spark, base_dir, "stream_origin_carrier_delay", "ontime14",
                    ["origin", "carrier", "airline_id"], "dep_delay", "dep_delay_sum",
                    "mean_dep_delay", out)


def stream_route_delay(spark: SparkSession, base_dir: str, metric: str = "dep_delay",
                       out: str | None = None) -> DataFrame:
    """Running mean delay per directed route (departure delay by default)."""
    return _serving(spark, base_dir, "stream_route_delay", None, ["origin", "dest"], metric,
                    "delay_sum", "mean_delay", out)


def stream_route_carrier_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running mean arrival delay per (route, carrier code)."""
    return _serving(spark, base_dir, "stream_route_carrier_delay", None,
                    ["origin", "dest", "carrier"], "arr_delay", "arr_delay_sum", "mean_arr_delay")


def stream_top_carriers_by_origin(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per origin the ten lowest running mean departure delays, re-ranked every batch."""
    out = job_dir(spark, "stream_top_carriers_by_origin")
    sf.running_top_carriers_by_origin(_flights(spark, base_dir, "ontime14"), f"{out}/top",
                                      f"{out}/_checkpoint")
    return latest_snapshot(spark, f"{out}/top")


def stream_connections(spark: SparkSession, base_dir: str) -> DataFrame:
    """Two-leg connections found across the whole feed, appended to a connections table."""
    out = job_dir(spark, "stream_connections")
    sf.stream_connections(_flights(spark, base_dir), f"{out}/pairs", f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/pairs")


def stream_best_itineraries(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """For every day and X-Y-Z trip the two flights with the least arrival delay, kept current by the feed."""
    out = out or job_dir(spark, "stream_best_itineraries")
    trips.best_trips(_flights(spark, base_dir), f"{out}/trips", f"{out}/_checkpoint")
    return serving_view(spark, f"{out}/trips", trips.TRIP)


def stage_feed_legs(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and second legs staged into two tables; returns both tables' rows."""
    out = job_dir(spark, "stage_feed_legs")
    sf.stage_legs(_flights(spark, base_dir), f"{out}/legs", f"{out}/_checkpoint")
    cols = ["leg", "leg_date", "hub", "carrier", "flight_num", "origin", "dest", "delay"]
    first = spark.read.parquet(f"{out}/legs/first").select(*cols)
    second = spark.read.parquet(f"{out}/legs/second").select(*cols)
    return first.unionByName(second)


def feed_hourly_top_delays(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per arrival hour, the ten airlines with the highest mean arrival delay in that hour."""
    from contrail.sources.feed import parse_feed
    fl = parse_feed(read_table(spark, base_dir, "flight_feed")).filter(F.col("topic") == "ontime14")
    return sf.hourly_top_delays(fl, k=10)


def feed_health(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Per topic and hour: messages, those that could not be read, and those delivered before."""
    out = out or job_dir(spark, "feed_health")
    health.record_deliveries(_feed(spark, base_dir), out, f"{out}/_checkpoint")
    return health.hourly_report(spark, out)


def feed_delay_alerts(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Departures in the feed that are later than 95% of their airport's past flights.

    The limits are computed once per folder ``out``, so that a job that goes on after a stop judges alike.
    """
    out = out or job_dir(spark, "feed_delay_alerts")
    limits, version = f"{out}/limits", newest_version(spark, f"{out}/limits")
    if version is None:
        known = publish_version(usual_delay_limits(read_table(spark, base_dir, "ontime")), limits, ["origin"])
    else:
        known = spark.read.parquet(f"{limits}/version={version}")
    alerts.record_alerts(_feed(spark, base_dir), known, f"{out}/alerts", f"{out}/_checkpoint")
    return alerts.current_alerts(spark, f"{out}/alerts")


def windowed_origin_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages per origin in ten-minute windows sliding by five minutes of arrival time."""
    out = job_dir(spark, "windowed_origin_counts")
    sf.windowed_origin_counts(_flights(spark, base_dir), f"{out}/windows", f"{out}/_checkpoint")
    return serving_view(spark, f"{out}/windows", ["window_start", "origin"]).select(
        "window_start", "window_end", "origin", "messages")


def _texts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_stream_table(spark, base_dir, "documents").select("text")


def stream_word_count(spark: SparkSession, base_dir: str,
                      initial: Mapping[str, int] | None = None, out: str | None = None) -> DataFrame:
    """Running single-space word counts of document lines, seeded with initial counts."""
    out = out or job_dir(spark, "stream_word_count")
    st.running_word_count(_texts(spark, base_dir), f"{out}/counts", f"{out}/_checkpoint")
    seed = initial if initial is not None else {"hello": 1, "world": 1}
    return st.add_seed(serving_view(spark, f"{out}/counts", ["word"]), seed)


def lexicon_scores(spark: SparkSession, base_dir: str,
                   lexicon: Mapping[str, float] | None = None) -> DataFrame:
    """The five lexicon words with the highest count times score over the text stream."""
    out = job_dir(spark, "lexicon_scores")
    lex = spark.createDataFrame(list((lexicon or DEFAULT_LEXICON).items()), "word string, score double")
    st.running_lexicon_scores(_texts(spark, base_dir), lex, f"{out}/top", f"{out}/_checkpoint")
    return latest_snapshot(spark, f"{out}/top")


def exclude_listed_words(spark: SparkSession, base_dir: str,
                         blocklist: Sequence[str] = DEFAULT_BLOCKLIST, out: str | None = None) -> DataFrame:
    """Running word counts without blocklisted words (the dropped count is kept beside them)."""
    out = out or job_dir(spark, "exclude_listed_words")
    st.running_counts_excluding(_texts(spark, base_dir), blocklist, f"{out}/counts",
                                f"{out}/_checkpoint")
    dropped = st.dropped_total(spark, f"{out}/counts")
    publish_version(spark.createDataFrame([("dropped", dropped)], "counter string, value long"),
                    f"{out}/counters", ["counter"])
    return serving_view(spark, f"{out}/counts/words", ["word"]).select("word", "count")


# ------------------------------------------------------------ learners --

def streaming_kmeans(spark: SparkSession, base_dir: str, k: int = 4, dim: int = 64,
                     out: str | None = None) -> DataFrame:
    """Update k-means centres from the embedding stream and label the vectors with the result.

    The training stream is the embeddings table; the second, labelled stream
    is the same table read again and assigned to the final centres. Rows whose
    vector is missing or has not ``dim`` numbers are written to a quarantine
    table beside the labelled one.
    """
    from contrail.streaming import learn
    from contrail.streaming.sinks import run_available

    out = out or job_dir(spark, "streaming_kmeans")
    fits = F.coalesce(F.size("embedding") == dim, F.lit(False))
    vectors = read_stream_table(spark, base_dir, "embeddings")
    run_available(vectors.filter(~fits).writeStream.format("parquet").option("path", f"{out}/quarantine"),
                  f"{out}/_checkpoint_quarantine")
    learn.streaming_kmeans(vectors.filter(fits), "embedding", k, dim, f"{out}/models", f"{out}/_checkpoint")
    centres = learn.latest_state(spark, f"{out}/models")["centres"]
    labelled = learn.label_with_centres(vectors.filter(fits), "embedding", centres).select("vec_id", "label", "cluster")
    run_available(labelled.writeStream.format("parquet").option("path", f"{out}/labelled"),
                  f"{out}/_checkpoint_label")
    return spark.read.parquet(f"{out}/labelled")


def streaming_delay_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Refine arrival-delay weights per batch of ontime14 messages; score the ontime13 stream.

    Features are departure delay in hours (the target is arrival delay in
    hours), so gradient steps are well scaled; predictions are reported in
    minutes.
    """
    from contrail.streaming import learn
    from contrail.streaming.sinks import run_available

    out = job_dir(spark, "streaming_delay_regression")
    train = (_flights(spark, base_dir, "ontime14")
             .filter(F.col("dep_delay").isNotNull() & F.col("arr_delay").isNotNull())
             .select((F.col("dep_delay") / 60).alias("dep_h"), (F.col("arr_delay") / 60).alias("arr_h")))
    learn.streaming_linear_regression(train, ["dep_h"], "arr_h", f"{out}/models",
                                      f"{out}/_checkpoint", step=0.5, iterations=20)
    w = learn.latest_state(spark, f"{out}/models")["weights"]
    test = (_flights(spark, base_dir, "ontime13").filter(F.col("dep_delay").isNotNull())
            .select("topic", "partition", "offset", "dep_delay", "arr_delay",
                    ((F.lit(w[0]) + F.lit(w[1]) * F.col("dep_delay") / 60) * 60).alias("prediction")))
    run_available(test.writeStream.format("parquet").option("path", f"{out}/scored"),
                  f"{out}/_checkpoint_score")
    return spark.read.parquet(f"{out}/scored")
