"""Relational lookups and parsing over dimension and event tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def count_by_lookup(facts: DataFrame, dim: DataFrame, fact_key: str, dim_key: str,
                    label: str, by: str, unknown: str = "Unknown Country",
                    out_label: str = "country", out_count: str = "customers") -> DataFrame:
    """Count facts per (looked-up label, ``by``); unmatched keys get '<key> - <unknown>'.

    A left join to the dimension (broadcast by Spark when its measured size is
    under the threshold), then a grouped count; dimension rows without facts
    do not appear.
    """
    d = dim.select(F.col(dim_key).alias("_dk"), F.col(label).alias("_label"))
    j = facts.join(d, facts[fact_key] == d["_dk"], "left")
    fallback = F.concat(F.coalesce(F.col(fact_key).cast("string"), F.lit("null")),
                        F.lit(f" - {unknown}"))
    name = F.when(F.col("_dk").isNull(), fallback).otherwise(F.col("_label"))
    return j.groupBy(name.alias(out_label), F.col(by)).agg(F.count(F.lit(1)).alias(out_count))


#: A field that no text has.
MARK = "__the_text_ends_here"
PROPS_SCHEMA = T.StructType([T.StructField("k", T.LongType())])


def parse_json_column(df: DataFrame, col: str, schema: T.StructType = PROPS_SCHEMA,
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse a JSON text column with a declared schema; absent or malformed fields are null.

    The whole text must be one object. The parser stops after the first value,
    so the text is read as the first of two elements of an array; the second is a
    mark that is found in its place only if the text is one value and no more.
    """
    marked = T.StructType([*schema.fields, T.StructField(MARK, T.BooleanType())])
    text = F.concat(F.lit("["), F.col(col), F.lit(f', {{"{MARK}": true}}]'))
    whole = F.from_json(text, T.ArrayType(marked), {"mode": "PERMISSIVE"})
    alone = (F.size(whole) == 2) & F.get(whole, F.lit(1))[MARK] & F.get(whole, F.lit(0))[MARK].isNull()
    parsed = F.when(alone, F.get(whole, F.lit(0)))
    return df.select(*keep, *[parsed[f.name].alias(f.name) for f in schema.fields])
