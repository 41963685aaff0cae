"""Delimited text, partitioned Parquet folders and schema-evolving reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_AS_IT_IS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def write_delimited(df: DataFrame, path: str, sep: str = "\t", header: bool = False) -> None:
    """Write result rows as delimited text part files (TSV by default, no header).

    ``read_delimited`` gives back the same text: nothing is trimmed, quotes are
    doubled, and an empty text is quoted to tell it from null.
    """
    (df.write.mode("errorifexists").option("sep", sep).option("header", header).options(**_AS_IT_IS)
       .option("nullValue", "").option("emptyValue", '""').csv(path))


def read_delimited(spark: SparkSession, path: str, schema: StructType, sep: str = ",",
                   header: bool = False) -> DataFrame:
    """Read delimited text with a declared schema; quoted fields may hold the separator."""
    return (spark.read.schema(schema).option("sep", sep).option("header", header)
            .options(**_AS_IT_IS).option("mode", "PERMISSIVE")
            .option("nullValue", "\0")  # else a quoted empty text would be null, as an absent one is
            .csv(path))


def read_evolving(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet folder whose files differ in columns, merging their schemas.

    ``key=value`` folder names become typed partition columns; columns absent
    from some files read as null there.
    """
    return spark.read.option("mergeSchema", "true").parquet(path)


def write_partitioned(df: DataFrame, path: str, partition_by: list[str], spread_by: list[str],
                      partitions: int | None = None) -> None:
    """Write Parquet partitioned into ``key=value`` folders, one contiguous key range per task.

    Range partitioning by (partition columns, spread columns) gives each task
    a contiguous run of folder values, so it writes few files, while the
    spread columns let one very large folder value be split over several
    tasks instead of landing in one.
    """
    n = int(partitions or df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (df.repartitionByRange(n, *partition_by, *spread_by)
       .write.mode("errorifexists").partitionBy(*partition_by).parquet(path))
