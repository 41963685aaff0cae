"""Raw monthly on-time CSV archives, one text line per row, into typed flights.

Lines are split by a regular expression that honours double quotes (city
names contain commas), validated field by field, and either typed or sent to
quarantine with a reason. Everything is column expressions, so parsing runs
inside whole-stage generated code on every partition of the line table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions.csv import (
    WELL_FORMED_CSV, csv_fields, is_decimal_or_empty, is_integer, number_or_null, real_date)

# 0-based positions of the fields the flights table uses in the 55-field prefix layout.
YEAR, MONTH, DAY, FLIGHT_DATE, AIRLINE_ID, CARRIER, FLIGHT_NUM = 0, 2, 3, 5, 7, 8, 10
ORIGIN, DEST, CRS_DEP_TIME, DEP_DELAY, ARR_DELAY, CANCELLED, DIVERTED = 11, 17, 23, 25, 36, 41, 43
FIELDS = 56  # 55 fields plus the empty one after the trailing comma

FLIGHT_COLUMNS = ["archive", "line_no", "flight_date", "airline_id", "carrier", "flight_num",
                  "origin", "dest", "crs_dep_time", "dep_delay", "arr_delay", "cancelled",
                  "diverted"]


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every line with its fields and a rejection reason (null for a good line).

    Header lines (first field 'Year') get the reason 'header'.
    """
    f = F.col("_f")

    def at(i):
        return F.get(f, i)

    reason = (
        F.when(F.col("line").isNotNull() & f.isNull(), "malformed quoting")
         .when(at(0) == "Year", "header")
         .when(F.size(f) != FIELDS, "field count")
         .when(~(is_integer(at(YEAR)) & is_integer(at(MONTH)) & is_integer(at(DAY))
                 & is_integer(at(FLIGHT_NUM)) & is_integer(at(CRS_DEP_TIME))), "bad integer")
         .when(real_date(at(FLIGHT_DATE)).isNull(), "bad date")
         .when((at(ORIGIN) == "") | (at(DEST) == ""), "missing airport")
         .when(~(is_decimal_or_empty(at(DEP_DELAY)) & is_decimal_or_empty(at(ARR_DELAY))
                 & is_decimal_or_empty(at(CANCELLED)) & is_decimal_or_empty(at(DIVERTED))),
               "bad number"))
    return (lines.withColumn("_f", F.when(F.col("line").rlike(WELL_FORMED_CSV),
                                          csv_fields(F.col("line"))))
                 .withColumn("reason", reason))


def typed_flights(classified: DataFrame) -> DataFrame:
    """Typed flight rows of the lines without a rejection reason."""
    f = F.col("_f")

    def at(i):
        return F.get(f, i)

    return (classified.filter(F.col("reason").isNull())
            .select("archive", "line_no",
                    real_date(at(FLIGHT_DATE)).alias("flight_date"),
                    F.expr(f"try_cast(_f[{AIRLINE_ID}] AS BIGINT)").alias("airline_id"),
                    at(CARRIER).alias("carrier"),
                    at(FLIGHT_NUM).try_cast("int").alias("flight_num"),
                    at(ORIGIN).alias("origin"), at(DEST).alias("dest"),
                    at(CRS_DEP_TIME).try_cast("int").alias("crs_dep_time"),
                    number_or_null(at(DEP_DELAY)).alias("dep_delay"),
                    number_or_null(at(ARR_DELAY)).alias("arr_delay"),
                    F.coalesce(number_or_null(at(CANCELLED)) == 1, F.lit(False)).alias("cancelled"),
                    F.coalesce(number_or_null(at(DIVERTED)) == 1, F.lit(False)).alias("diverted")))


def rejected_lines(classified: DataFrame) -> DataFrame:
    """Quarantine rows: archive, line_no, line and reason of every non-header bad line."""
    return (classified.filter(F.col("reason").isNotNull() & (F.col("reason") != "header"))
            .select("archive", "line_no", "line", "reason"))


def archive_report(classified: DataFrame) -> DataFrame:
    """Good, rejected and header line counts per archive."""
    r = F.col("reason")
    return (classified.groupBy("archive")
            .agg(F.count(F.when(r.isNull(), 1)).alias("good"),
                 F.count(F.when(r.isNotNull() & (r != "header"), 1)).alias("rejected"),
                 F.count(F.when(r == "header", 1)).alias("headers")))


def ingest(lines: DataFrame, out_dir: str) -> DataFrame:
    """Ingest raw lines: write flights (partitioned by year and month), quarantine and report.

    The classification is persisted (memory and disk) so the three outputs
    are written from one parse of the input; its lineage is one scan and one
    parse, so a lost executor's share is simply parsed again. Returns the
    flights table as read back.
    """
    from pyspark import StorageLevel

    spark = lines.sparkSession
    classified = classify_lines(lines.select("archive", "line_no", "line")).persist(
        StorageLevel.MEMORY_AND_DISK)
    from contrail.sources.files import write_partitioned

    flights = typed_flights(classified)
    write_partitioned(flights.withColumn("year", F.year("flight_date"))
                             .withColumn("month", F.month("flight_date")),
                      f"{out_dir}/flights", ["year", "month"], ["archive", "line_no"])
    rejected_lines(classified).write.parquet(f"{out_dir}/quarantine")
    archive_report(classified).write.parquet(f"{out_dir}/report")
    classified.unpersist()
    return spark.read.parquet(f"{out_dir}/flights").select(*FLIGHT_COLUMNS)
