"""Re-runnable micro-batch sinks and their readers.

A micro-batch may be executed again after a failure, with the same batch id
and the same input. Every sink here writes one folder named by the batch id
(``epoch=N``), replacing only that folder, so a re-run writes the same rows
once. Readers pick the newest snapshot, or the newest row per key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from contrail.sources.tables import numbered_folders

BatchFn = Callable[[DataFrame, int], None]


def epoch_path(root: str, epoch: int) -> str:
    return f"{root}/epoch={epoch}"


def snapshot_sink(root: str, transform: Callable[[DataFrame], DataFrame] | None = None) -> BatchFn:
    """Replace the published table after each batch: write the batch's full result as a new epoch."""
    def write(batch: DataFrame, epoch: int) -> None:
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(epoch_path(root, epoch))
    return write


def update_log_sink(root: str, transform: Callable[[DataFrame], DataFrame] | None = None) -> BatchFn:
    """Append the rows a batch changed as a new epoch; after the first, empty batches write nothing."""
    def write(batch: DataFrame, epoch: int) -> None:
        if epoch and batch.isEmpty():
            return
        out = transform(batch) if transform else batch
        out.write.mode("overwrite").parquet(epoch_path(root, epoch))
    return write


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The newest epoch of a snapshot table, without its epoch column."""
    t = spark.read.parquet(root)
    newest = t.agg(F.max("epoch")).first()[0]
    return t.filter(F.col("epoch") == newest).drop("epoch")


def read_log(spark: SparkSession, root: str) -> DataFrame:
    """All rows of a log that still count, with their ``epoch``: the last merged snapshot and what came after it."""
    log, merged = spark.read.parquet(root), numbered_folders(spark, f"{root}/_merged", "through")
    if not merged:
        return log
    last = merged[-1]
    snapshot = spark.read.parquet(f"{root}/_merged/through={last}").withColumn("epoch", F.lit(last).cast(log.schema["epoch"].dataType))
    return snapshot.unionByName(log.filter(F.col("epoch") > last))


def merge_log(spark: SparkSession, root: str, merge: Callable[[DataFrame], DataFrame], most_epochs: int = 50) -> None:
    """Write ``merge`` of the whole log as a snapshot once ``most_epochs`` batches came since the last one.

    Readers then skip the older epochs, which whoever owns the folder may remove.
    """
    epochs = numbered_folders(spark, root, "epoch")
    last = max(numbered_folders(spark, f"{root}/_merged", "through"), default=-1)
    if len([e for e in epochs if e > last]) >= most_epochs:
        merge(read_log(spark, root)).drop("epoch").write.mode("overwrite").parquet(f"{root}/_merged/through={epochs[-1]}")


def newest_rows(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newest row per key of an update log."""
    w = Window.partitionBy(*keys).orderBy(F.desc("epoch"))
    return log.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1).drop("_r", "epoch")


def serving_view(spark: SparkSession, root: str, keys: Sequence[str]) -> DataFrame:
    """The newest row per key of an update log (the serving table's current contents).

    A batch writes each key once. While one batch or one merged snapshot holds the whole table,
    its rows are therefore returned as they are, without moving them to compare them.
    """
    merge_log(spark, root, lambda log: newest_rows(log, keys))
    log, merged = read_log(spark, root), numbered_folders(spark, f"{root}/_merged", "through")[-1:]
    later = [e for e in numbered_folders(spark, root, "epoch", complete=False) if e > max(merged, default=-1)]
    return log.drop("epoch") if len(merged + later) == 1 else newest_rows(log, keys)


def run_available(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> None:
    """Process everything available now, in as many micro-batches as the source cuts, then stop.

    Progress is kept in ``checkpoint``; running again resumes after the last
    committed batch, so nothing is lost or counted twice.
    """
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    q = w.start()
    q.awaitTermination()
    if q.exception():
        raise q.exception()


def per_batch(stream: DataFrame, query: Callable[[DataFrame], DataFrame], out: str,
              checkpoint: str) -> None:
    """Run a stateless query on each micro-batch alone and keep its result under the batch id."""
    def write(batch: DataFrame, epoch: int) -> None:
        query(batch).write.mode("overwrite").parquet(epoch_path(out, epoch))
    run_available(stream.writeStream.foreachBatch(write), checkpoint)


def socket_lines(spark: SparkSession, host: str, port: int, timestamps: bool = False) -> DataFrame:
    """Text lines from a socket (testing only; not fault tolerant)."""
    return (spark.readStream.format("socket").option("host", host).option("port", port)
            .option("includeTimestamp", timestamps).load())


def kafka_sink(df: DataFrame, servers: str, topic: str, checkpoint: str | None = None,
               key: str | None = None):
    """Publish rows as CSV text values (optionally keyed) to a Kafka topic, batch or stream."""
    value = F.to_csv(F.struct(*[F.col(c) for c in df.columns if c != key]))
    cols = [value.alias("value")] + ([F.col(key).cast("string").alias("key")] if key else [])
    out = df.select(*cols)
    if out.isStreaming:
        return (out.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
                .option("topic", topic).option("checkpointLocation", checkpoint).start())
    out.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    return None
