"""Keyed-table jobs: the movie catalogue with its change requests, and store replays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import keyed as ops
from contrail.operators.telemetry import coordinator_requests
from contrail.session import job_dir
from contrail.sources.tables import publish_table, read_table

_CAT = """
WITH cat AS (
  SELECT DISTINCT ON (year, title) year, title, info.plot AS plot, info.rating AS rating,
         info.genres AS genres, info.actors AS actors
  FROM movies)
"""

MOVIES_PUT_UPSERT_SQL = _CAT + """,
p AS (
  SELECT year, title, plot, rating, genres, actors FROM movie_changes WHERE op = 'put'
  QUALIFY row_number() OVER (PARTITION BY year, title ORDER BY ts DESC, change_id DESC) = 1)
SELECT year, title, plot, rating, genres, actors, true AS changed FROM p
UNION ALL
SELECT year, title, plot, rating, genres, actors, false AS changed FROM cat c
WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.year = c.year AND p.title = c.title)
"""

MOVIES_GET_SQL = _CAT + """
SELECT g.change_id, g.year, g.title, c.title IS NOT NULL AS found, c.plot, c.rating, c.actors
FROM movie_changes g LEFT JOIN cat c ON g.year = c.year AND g.title = c.title
WHERE g.op = 'get'
"""

MOVIES_RANGE_QUERY_SQL = """
SELECT CAST(row_number() OVER (ORDER BY title) AS INTEGER) AS rank, year, title,
       info.genres AS genres, info.actors[1] AS first_actor
FROM (SELECT DISTINCT ON (year, title) * FROM movies) m
WHERE year = 1992 AND title BETWEEN 'A' AND 'L'
"""

MOVIES_SET_FIELDS_SQL = _CAT + """,
u AS (SELECT change_id, ts, year, title, plot AS p, rating AS r, actors AS a
      FROM movie_changes WHERE op = 'update')
SELECT u.change_id, u.year, u.title,
       CASE WHEN c.title IS NULL THEN 'absent' ELSE 'updated' END AS status,
       CASE WHEN c.title IS NOT NULL THEN coalesce(last_value(u.p IGNORE NULLS) OVER w, c.plot) END
         AS plot,
       CASE WHEN c.title IS NOT NULL THEN coalesce(last_value(u.r IGNORE NULLS) OVER w, c.rating) END
         AS rating,
       CASE WHEN c.title IS NOT NULL THEN coalesce(last_value(u.a IGNORE NULLS) OVER w, c.actors) END
         AS actors
FROM u LEFT JOIN cat c ON u.year = c.year AND u.title = c.title
WINDOW w AS (PARTITION BY u.year, u.title ORDER BY u.ts, u.change_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

MOVIES_ADD_RATING_SQL = _CAT + """,
i AS (SELECT year, title, sum(rating) AS inc, count(*) AS requests
      FROM movie_changes WHERE op = 'add_rating' GROUP BY year, title)
SELECT i.year, i.title,
       CASE WHEN c.title IS NULL THEN 'absent' WHEN c.rating IS NULL THEN 'no_rating'
            ELSE 'updated' END AS status,
       c.rating AS old_rating,
       CAST(CASE WHEN c.title IS NOT NULL AND c.rating IS NOT NULL THEN c.rating + i.inc END
            AS DECIMAL(4, 1)) AS new_rating,
       CAST(i.requests AS BIGINT) AS requests
FROM i LEFT JOIN cat c ON i.year = c.year AND i.title = c.title
"""

MOVIES_CONDITIONAL_DELETE_SQL = _CAT + """,
j AS (
  SELECT d.change_id, d.ts, d.year, d.title, c.title IS NOT NULL AS present,
         c.title IS NOT NULL AND (d.max_rating IS NULL
           OR (c.rating IS NOT NULL AND c.rating <= d.max_rating)) AS ok
  FROM movie_changes d LEFT JOIN cat c ON d.year = c.year AND d.title = c.title
  WHERE d.op = 'delete'),
s AS (
  SELECT *, coalesce(sum(CASE WHEN ok THEN 1 ELSE 0 END) OVER (
           PARTITION BY year, title ORDER BY ts, change_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS deleted_before
  FROM j)
SELECT change_id, year, title,
       CASE WHEN NOT present OR deleted_before > 0 THEN 'absent'
            WHEN ok THEN 'deleted' ELSE 'refused' END AS status
FROM s
"""


def _movies(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base_dir, "movies"), read_table(spark, base_dir, "movie_changes")


def movies_put_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load put requests into the catalogue; write it laid out by year and sorted by title."""
    movies, changes = _movies(spark, base_dir)
    result = ops.put_upsert(movies, changes)
    path = job_dir(spark, "movies_put_upsert")
    publish_table(result, path, ["year", "title"])
    return spark.read.parquet(path).select(*result.columns)


def movies_get(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer get requests by full key."""
    return ops.get_requests(*_movies(spark, base_dir))


def movies_range_query(spark: SparkSession, base_dir: str, year: int = 1992,
                       title_from: str = "A", title_to: str = "L") -> DataFrame:
    """Movies of one year with a title in an inclusive range."""
    return ops.range_query(read_table(spark, base_dir, "movies"), year, title_from, title_to)


def movies_set_fields(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply update requests and return the values after each."""
    return ops.set_fields(*_movies(spark, base_dir))


def movies_add_rating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Add rating increments per movie."""
    return ops.add_rating(*_movies(spark, base_dir))


def movies_trim_actors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Conditionally drop first actors, request by request."""
    return ops.trim_actors(*_movies(spark, base_dir))


def movies_conditional_delete(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply conditional deletes; write the remaining catalogue; return per-request status."""
    statuses, remaining = ops.conditional_delete(*_movies(spark, base_dir))
    publish_table(remaining, job_dir(spark, "movies_after_delete"), ["year", "title"])
    return statuses


def movies_apply_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay all change requests; write the final catalogue and the per-op report."""
    movies, changes = _movies(spark, base_dir)
    out = job_dir(spark, "movies_apply_changes")
    from pyspark import StorageLevel

    replay = ops.apply_changes(movies, changes).persist(StorageLevel.MEMORY_AND_DISK)
    items = replay.filter(F.col("kind") == "item").select(
        "year", "title", "plot", "rating", "genres", "actors")
    report = (replay.filter(F.col("kind") == "request").groupBy("op")
              .agg(F.count(F.when(F.col("applied"), 1)).alias("applied"),
                   F.count(F.when(~F.col("applied"), 1)).alias("ignored")))
    publish_table(items, f"{out}/catalogue", ["year", "title"])
    report.write.parquet(f"{out}/report")
    replay.unpersist()
    return spark.read.parquet(f"{out}/catalogue").select(*items.columns)


def kv_replay(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replay each store run's coordinator requests: outcome and value after each."""
    log = read_table(spark, base_dir, "cluster_log")
    return ops.kv_replay(coordinator_requests(log)).drop("set_by")


def kv_final_state(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final contents of each store run after its replay."""
    log = read_table(spark, base_dir, "cluster_log")
    return ops.kv_final_state(ops.kv_replay(coordinator_requests(log)))
