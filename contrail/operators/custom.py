"""User functions inside Spark plans: scalar, flat-map, grouped reduce and keyed state.

Each helper runs the user's pandas code inside tasks on Arrow batches; Spark
still partitions, shuffles and schedules the work.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout


def map_column(df: DataFrame, col: str, fn: Callable[[pd.Series], pd.Series], return_type: str,
               out: str | None = None) -> DataFrame:
    """Apply a vectorised user function to one column (a pandas UDF over Arrow batches)."""
    udf = F.pandas_udf(fn, return_type)
    return df.withColumn(out or col, udf(F.col(col)))


def flat_map(df: DataFrame, fn: Callable[[pd.DataFrame], pd.DataFrame], schema: str) -> DataFrame:
    """A user mapper that may emit any number of rows per input batch."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield fn(b)
    return df.mapInPandas(run, schema)


def reduce_groups(df: DataFrame, keys: Sequence[str], fn: Callable[[pd.DataFrame], pd.DataFrame],
                  schema: str, order_by: Sequence[str] = ()) -> DataFrame:
    """A user reducer over each key's rows (sorted by ``order_by``); a group must fit in a task."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return fn(pdf.sort_values(list(order_by)) if order_by else pdf)
    return df.groupBy(*keys).applyInPandas(run, schema)


def update_by_key(stream: DataFrame, keys: Sequence[str],
                  fn: Callable[[tuple, pd.DataFrame, object], tuple[pd.DataFrame, object]],
                  output_schema: str, state_schema: str, mode: str = "update") -> DataFrame:
    """Keep user state per key across micro-batches: ``fn(key, new_rows, state)`` -> (rows, state).

    ``state`` is None for a new key, else the tuple stored last time; the
    function returns the rows to emit and the tuple to store.
    """
    def run(key, pdfs, state):
        current = state.get if state.exists else None
        rows = pd.concat(list(pdfs)) if pdfs is not None else pd.DataFrame()
        out, new = fn(key, rows, current)
        state.update(new)
        yield out
    return stream.groupBy(*keys).applyInPandasWithState(
        run, output_schema, state_schema, mode, GroupStateTimeout.NoTimeout)


def count_by(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Global or grouped row count; null is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("count"))


def union_distinct(*dfs: DataFrame) -> DataFrame:
    """Set union of DataFrames with the same columns, duplicates removed."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out.distinct()


def equi_join(left: DataFrame, right: DataFrame, on: Sequence[str] | str) -> DataFrame:
    """Inner join on one key or a composite key."""
    return left.join(right, on, "inner")


def sort_rows(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Total order over the whole table (range-partitioned sort), duplicates kept."""
    return df.orderBy(*keys)
