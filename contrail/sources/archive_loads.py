"""Route delays kept current while monthly archives arrive, without reading an archive twice.

A load reduces its archives to one row per archive and route: number of flights,
delay minutes and latest date. Such rows can be merged in any order, and leaving
out those of an archive takes it back. So the published table is made from the
rows of the newest load of every archive, however many lines the archives had.

Below one folder stand

* ``quarantine/load=N``: lines that could not be read, with the reason,
* ``sums/load=N``: the rows per archive and route,
* ``archives/load=N``: line counts per archive; written last, it makes the load count,
* ``routes/version=N``: the published table.

A load that died half-way has no finished ``archives`` folder and is passed over;
running it again repeats nothing. One load runs at a time.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.sources.ontime_lines import archive_report, classify_lines, rejected_lines, typed_flights
from contrail.sources.tables import newest_version, numbered_folders, publish_version

ROUTE = ["origin", "dest"]


def archive_route_sums(flights: DataFrame) -> DataFrame:
    """Completed flights per archive and route: archive, origin, dest, flights, delay_sum, latest_flight."""
    done = flights.filter(~F.col("cancelled") & ~F.col("diverted") & F.col("dep_delay").isNotNull() & F.col("arr_delay").isNotNull())
    return done.groupBy("archive", *ROUTE).agg(
        F.count("*").alias("flights"), F.sum("arr_delay").alias("delay_sum"), F.max("flight_date").alias("latest_flight"))


def merge_sums(sums: DataFrame) -> DataFrame:
    """One row per route from rows of several archives, with the mean arrival delay."""
    return sums.groupBy(*ROUTE).agg(
        F.sum("flights").alias("flights"), F.sum("delay_sum").alias("delay_sum"), F.max("latest_flight").alias("latest_flight")
    ).select(*ROUTE, "flights", "delay_sum", (F.col("delay_sum") / F.col("flights")).alias("mean_arr_delay"), "latest_flight")


def _loads(spark: SparkSession, out: str, table: str) -> DataFrame | None:
    """The rows of a table from all finished loads, with their number in ``load``."""
    done = numbered_folders(spark, f"{out}/archives", "load")
    if not done:
        return None
    return spark.read.option("basePath", f"{out}/{table}").parquet(*[f"{out}/{table}/load={n}" for n in done])


def loaded_archives(spark: SparkSession, out: str) -> DataFrame | None:
    """The load that counts for each archive: archive, load; None before the first load.

    It is the newest in which the archive had a readable line.
    """
    reports = _loads(spark, out, "archives")
    return reports and reports.filter("good > 0").groupBy("archive").agg(F.max("load").alias("load"))


def not_loaded(lines: DataFrame, out: str) -> DataFrame:
    """The lines of archives that no load has read yet."""
    loaded = loaded_archives(lines.sparkSession, out)
    return lines if loaded is None else lines.join(F.broadcast(loaded.select("archive")), "archive", "left_anti")


def load_archives(lines: DataFrame, out: str) -> None:
    """Add the archives of ``lines`` (archive, line_no, line) to the table below ``out``.

    An archive that was loaded before is replaced, unless none of its lines can
    be read now. Repeated lines count each time. Without lines nothing is written.
    """
    spark = lines.sparkSession
    classified = classify_lines(lines.select("archive", "line_no", "line")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if classified.isEmpty():
            return
        tables = ("quarantine", "sums", "archives")
        load = 1 + max((n for t in tables for n in numbered_folders(spark, f"{out}/{t}", "load", complete=False)), default=-1)
        rows = rejected_lines(classified), archive_route_sums(typed_flights(classified)), archive_report(classified)
        for table, df in zip(tables, rows):
            df.write.parquet(f"{out}/{table}/load={load}")
    finally:
        classified.unpersist()
    counting = loaded_archives(spark, out)
    # A row per archive: it stays small however many lines the archives have.
    sums = _loads(spark, out, "sums").join(F.broadcast(counting), ["archive", "load"])
    publish_version(merge_sums(sums), f"{out}/routes", ROUTE)


def route_delays(spark: SparkSession, out: str) -> DataFrame:
    """The published table: origin, dest, flights, delay_sum, mean_arr_delay, latest_flight."""
    version = newest_version(spark, f"{out}/routes")
    if version is None:
        return spark.createDataFrame([], "origin string, dest string, flights long, delay_sum double, "
                                         "mean_arr_delay double, latest_flight date")
    return spark.read.parquet(f"{out}/routes/version={version}")
