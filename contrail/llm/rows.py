"""Row identity, byte access and row selection shared by the corpus operators."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.session import checkpoint_root

ROW = "__row"
#: The Java regular expression for the white space that separates words.
SPACE = r"[\x20\x09-\x0D]+"


def number_rows(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique row number in ``__row``, so that repeated ids and rows stay apart.

    The number follows from the position in the input files: every scan of the
    same files numbers them alike, also when a lost task runs again. Rows that
    come out of a shuffle have no fixed position, so they are checkpointed first.
    """
    if "Exchange" in docs._jdf.queryExecution().executedPlan().toString():
        checkpoint_root(docs.sparkSession)
        docs = docs.checkpoint()
    return docs.withColumn(ROW, F.monotonically_increasing_id())


def text_or_empty(name: str = "text") -> Column:
    """The text column as a string, null as the empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def utf8(column: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of an Arrow string column, null as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def keep_rows(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The rows of numbered ``docs`` whose number is in ``kept``, without the number.

    The numbers are the small side and are hashed, so texts are moved once and never sorted.
    """
    return docs.join(kept.select(ROW).hint("shuffle_hash"), ROW, "left_semi").drop(ROW)
