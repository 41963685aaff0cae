"""Thin, explicit-schema readers and writers over Spark's data sources."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """One row per text line (column ``value``)."""
    return spark.read.text(path)


def read_json(spark: SparkSession, path: str, schema: StructType | str,
              multiline: bool = False) -> DataFrame:
    """JSON lines (or one array with ``multiline``) with a declared schema; absent fields are null."""
    return spark.read.schema(schema).option("multiLine", multiline).json(path)


def project_positions(df: DataFrame, positions: Sequence[int],
                      names: Sequence[str] | None = None) -> DataFrame:
    """Keep columns by 0-based position, optionally renaming them."""
    cols = [df.columns[p] for p in positions]
    if names:
        return df.select(*[F.col(c).alias(n) for c, n in zip(cols, names)])
    return df.select(*cols)


def split_record_types(lines: DataFrame, sep: str, layouts: Mapping[int, Sequence[str]],
                       col: str = "value") -> dict[int, DataFrame]:
    """Route mixed delimited records by field count: one DataFrame of named string columns per layout.

    ``layouts`` maps a field count to the column names of records with that
    many fields. Records of any other length are returned whole under key 0.
    """
    parts = lines.select(F.split(F.col(col), sep, -1).alias("_f"))
    out = {}
    for n, names in layouts.items():
        out[n] = parts.filter(F.size("_f") == n).select(
            *[F.get("_f", i).alias(name) for i, name in enumerate(names)])
    known = F.size(F.split(F.col(col), sep, -1)).isin(list(layouts))
    out[0] = lines.filter(~F.coalesce(known, F.lit(False))).select(col)
    return out


def query(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Run SQL over DataFrames registered as temporary views under the given names."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)


def write_table(df: DataFrame, name: str, partition_by: Sequence[str] = (),
                bucket_by: Sequence[str] = (), buckets: int = 0, sort_by: Sequence[str] = (),
                mode: str = "errorifexists", path: str | None = None) -> None:
    """Save a catalog table, optionally partitioned, bucketed and sorted within buckets.

    Bucketing by a join key lets later joins on that key skip the shuffle. The
    files go to ``path``, or to the warehouse without one.
    """
    w = df.write.mode(mode).format("parquet")
    if path:
        w = w.option("path", path)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if bucket_by:
        w = w.bucketBy(buckets, *bucket_by)
        if sort_by:
            w = w.sortBy(*sort_by)
    w.saveAsTable(name)


def load_table(spark: SparkSession, name: str, ddl: str, source: DataFrame) -> DataFrame:
    """Create a catalog table if absent, append rows to it and return it."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({ddl}) USING parquet")
    source.write.insertInto(name)
    return spark.table(name)


def read_avro(spark: SparkSession, path: str, reader_schema: str | None = None) -> DataFrame:
    """Avro records, optionally narrowed by a reader schema (needs the spark-avro package)."""
    r = spark.read.format("avro")
    if reader_schema:
        r = r.option("avroSchema", reader_schema)
    return r.load(path)


def read_jdbc(spark: SparkSession, url: str, table: str,
              properties: Mapping[str, str] | None = None) -> DataFrame:
    """A relational table over JDBC."""
    return spark.read.jdbc(url, table, properties=dict(properties or {}))


def write_jdbc(df: DataFrame, url: str, table: str, column_types: str | None = None,
               properties: Mapping[str, str] | None = None, mode: str = "append") -> None:
    """Export rows to a relational table over JDBC, optionally with explicit column types."""
    w = df.write.mode(mode)
    if column_types:
        w = w.option("createTableColumnTypes", column_types)
    w.jdbc(url, table, properties=dict(properties or {}))


def read_labeled_vectors(spark: SparkSession, path: str, fmt: str = "libsvm",
                         zero_negative: bool = False) -> DataFrame:
    """Labelled feature vectors from LIBSVM files, or space-separated 'label f1 f2 ...' text.

    ``zero_negative`` maps label -1 to 0.
    """
    if fmt == "libsvm":
        df = spark.read.format("libsvm").load(path)
    else:
        from pyspark.ml.functions import array_to_vector
        parts = F.split(F.trim(F.col("value")), " +")
        df = spark.read.text(path).select(
            F.get(parts, 0).cast("double").alias("label"),
            array_to_vector(F.transform(F.slice(parts, F.lit(2), F.greatest(F.size(parts) - 1, F.lit(0))), lambda x: x.cast("double")))
            .alias("features"))
    if zero_negative:
        df = df.withColumn("label", F.when(F.col("label") == -1, 0.0).otherwise(F.col("label")))
    return df
