"""Named Parquet tables below a base folder, and result-table publishing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def read_stream_table(spark: SparkSession, base_dir: str, name: str,
                      files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a file stream with its stored schema declared.

    The schema is taken from the stored files once and declared on the stream,
    so nothing is inferred per batch. ``files_per_trigger`` caps how many new
    files one micro-batch takes. A table may be one file or a folder of part files.
    """
    base = base_dir.rstrip("/")
    table = f"{base}/{name}.parquet"
    reader = spark.readStream.schema(spark.read.parquet(table).schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    status = _file_status(spark, table)
    if status is not None and status.isDirectory():
        return reader.parquet(table)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base)


def _file_status(spark: SparkSession, path: str):
    """Hadoop's status of a path in any file system Spark reads, or None where nothing is."""
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = where.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(where)
    return found[0] if found is not None and len(found) else None


def path_exists(spark: SparkSession, path: str) -> bool:
    return _file_status(spark, path) is not None


def numbered_folders(spark: SparkSession, root: str, name: str, complete: bool = True) -> list[int]:
    """Numbers N of the folders ``<root>/<name>=N`` in order; by default only of those written to the end."""
    folders = spark._jvm.org.apache.hadoop.fs.Path(f"{root}/{name}=*" + ("/_SUCCESS" if complete else ""))
    found = folders.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(folders) or []
    paths = [f.getPath().getParent() if complete else f.getPath() for f in found]
    return sorted(int(p.getName().split("=")[1]) for p in paths)


def newest_version(spark: SparkSession, root: str) -> int | None:
    """Number of the newest complete version of a published table, or None before the first."""
    return max(numbered_folders(spark, root, "version"), default=None)


def publish_version(df: DataFrame, root: str, keys: Sequence[str]) -> DataFrame:
    """Replace the table published below ``root``: write the next version and return it.

    Earlier versions stay until someone removes them, so jobs that still read one are not cut off.
    A version left half written by a job that died is passed over, by readers and by the next number.
    """
    spark = df.sparkSession
    path = f"{root}/version={max(numbered_folders(spark, root, 'version', complete=False), default=-1) + 1}"
    publish_table(df, path, keys)
    return spark.read.parquet(path).select(*df.columns)


def publish_table(df: DataFrame, path: str, keys: Sequence[str],
                  partition_by: Sequence[str] = (), mode: str = "errorifexists",
                  buckets: int | None = None) -> None:
    """Write a result table laid out for lookups by ``keys``.

    Rows are range-partitioned by the full key (bounds from a sample) and
    sorted inside each file, so every file covers one key range: a lookup
    reads the few files and row groups whose min/max statistics contain the
    key, and a key prefix holding many rows (a hub airport) is split over
    several files instead of one. ``partition_by`` adds folder partitioning
    for partition pruning.
    """
    n = int(buckets or df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    out = df.repartitionByRange(n, *partition_by, *keys).sortWithinPartitions(*partition_by, *keys)
    writer = out.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
