"""Exact random draws of rows with replacement, without moving or sorting the table."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.session import checkpoint_root


def draw_rows(df: DataFrame, draws: int | None = None, share: float = 0.1, seed: int = 1) -> DataFrame:
    """``draws`` rows of ``df`` (by default ``share`` of its rows, rounded down), each drawn from all rows.

    The draws are dealt over the table's partitions by a multinomial with the
    partitions' sizes, which are all that the driver sees; each task then draws
    places within its own partition. Both steps need the same partitions, which a
    scan of files has every time; the result of a shuffle is checkpointed first.
    An empty table gives no rows.
    """
    if "Exchange" in df._jdf.queryExecution().executedPlan().toString():
        checkpoint_root(df.sparkSession)
        df = df.checkpoint()
    sizes = dict(df.groupBy(F.spark_partition_id()).count().collect())
    rows, random = sum(sizes.values()), np.random.default_rng(seed)
    wanted = int(rows * share + 1e-9) if draws is None else draws
    parts = sorted(sizes)
    dealt = dict(zip(parts, random.multinomial(wanted, [sizes[p] / rows for p in parts]).tolist())) if rows else {}

    def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, places, size = 0, None, 0
        for batch in batches:
            if places is None and batch.num_rows:
                part = batch["__part"][0].as_py()
                size = sizes.get(part, 0)
                places = np.sort(np.random.default_rng([seed, part]).integers(0, max(size, 1), dealt.get(part, 0)))
            if places is not None:
                first, stop = np.searchsorted(places, [seen, seen + batch.num_rows])
                if stop > first:
                    yield batch.select(names).take(pa.array(places[first:stop] - seen))
            seen += batch.num_rows
        if seen != size:
            raise RuntimeError(f"a partition had {size} rows and now has {seen}: its input changed meanwhile")

    names = df.columns
    # Taken from the scan itself: a task's own number changes when the result is part of a union.
    return df.withColumn("__part", F.spark_partition_id()).mapInArrow(draw, df.schema)
