"""What each filter of a chain removes, in every order in which the chain can run.

Documents are first counted by the set of filters that they fail, as a bit mask.
Each mask then folds once over the array of all orders, which gives what happens
at every step of every order, weighted by the number of its documents. The
results of a part's masks are added element by element. So the work over orders
depends on the number of masks and not on the number of documents.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.rows import SPACE, text_or_empty

COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def text_filters(text: Column) -> dict[str, Column]:
    """The filters that look at a text alone; true means that it fails."""
    words = F.array_remove(F.split(text, SPACE), "")
    capitals = F.length(F.regexp_replace(text, r"[^A-Z]+", ""))
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * capitals > 3 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Documents per part and set of failed filters: part, mask, n, good, toxic.

    Bit i of ``mask`` is filter i of "ABCDE". The last one fails every document
    whose text stands under a smaller doc_id. Equal texts fail the other filters
    alike, so it is enough to know the first document of each text: all others
    of its kind fail E as well. Copies are reduced before they are moved.
    """
    text = text_or_empty()
    mask = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(text_filters(text).values())), F.lit(0))
    marks = labels.groupBy("doc_id").agg(*[
        F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(c) for c in ("quality", "toxic")])
    rows = docs.select("doc_id", F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("part"), mask.alias("mask"),
                       F.sha2(text, 256).alias("digest")).join(marks, "doc_id", "left")
    kind = F.struct("part", "mask", F.coalesce("quality", F.lit(0)).alias("good"), F.coalesce("toxic", F.lit(0)).alias("toxic"))
    per_text = rows.select("digest", "doc_id", kind.alias("kind")).groupBy("digest", "kind").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("first"))
    # Per text there are few kinds, so a text that fills a third of the table is a handful of rows here.
    texts = per_text.groupBy("digest").agg(
        F.collect_list(F.struct("kind", "n")).alias("kinds"), F.min(F.struct("first", "kind")).alias("first"))
    first = F.struct(F.col("first.kind").alias("kind"), F.lit(1).cast("long").alias("n"), F.lit(0).alias("copy"))
    copies = F.transform("kinds", lambda k: F.struct(
        k.kind.alias("kind"), (k.n - F.when(k.kind == F.col("first.kind"), 1).otherwise(0)).alias("n"), F.lit(16).alias("copy")))
    n = F.col("r.n")
    return texts.select(F.explode(F.concat(F.array(first), copies)).alias("r")).groupBy(
        F.col("r.kind.part").alias("part"), (F.col("r.kind.mask") + F.col("r.copy")).alias("mask")).agg(
        F.sum(n).alias("n"), F.sum(n * F.col("r.kind.good")).alias("good"), F.sum(n * F.col("r.kind.toxic")).alias("toxic"))


def audit_orders(counts: DataFrame, filters: str = "ABCDE") -> DataFrame:
    """One row per part, order of ``filters`` and step, from documents counted by ``failure_counts``.

    kept: still there after the step; removed: removed by it; redundant: fail
    its filter but were removed before; unique_fails: fail no other filter;
    good_lost and toxic_lost: removed documents of that label; shapley: what the
    step's filter removes, summed over all orders.
    """
    orders = F.array(*[F.array(*map(F.lit, order)) for order in permutations([1 << i for i in range(len(filters))])])

    def fold_order(order: Column) -> Column:
        """The steps of one order for documents with one mask, as structs of counts."""
        def step(state: Column, bit: Column) -> Column:
            fails, there = F.col("mask").bitwiseAND(bit) != 0, state["there"]
            count = lambda when, of="n": F.when(when, F.col(of)).otherwise(0)
            return F.struct((there & ~fails).alias("there"), F.concat(state["steps"], F.array(F.struct(
                count(there & ~fails).alias("kept"), count(there & fails).alias("removed"),
                count(~there & fails).alias("redundant"), count(F.col("mask") == bit).alias("unique_fails"),
                count(there & fails, "good").alias("good_lost"), count(there & fails, "toxic").alias("toxic_lost")))).alias("steps"))

        kind = "array<struct<" + ", ".join(f"{c}: bigint" for c in COUNTS) + ">>"
        start = F.struct(F.lit(True).alias("there"), F.array().cast(kind).alias("steps"))
        return F.aggregate(order, start, step, lambda state: state["steps"])

    add = lambda a, b: F.zip_with(a, b, lambda x, y: F.struct(*[(x[c] + y[c]).alias(c) for c in COUNTS]))
    cells = counts.withColumn("orders", orders).withColumn("cells", F.flatten(F.transform("orders", fold_order)))
    # A part has at most one row per mask, so what is collected is bounded.
    parts = cells.groupBy("part").agg(F.collect_list("cells").alias("all")).withColumn(
        "cells", F.aggregate(F.slice("all", 2, F.greatest(F.size("all") - 1, F.lit(0))), F.get("all", F.lit(0)), add))
    size = len(filters)
    names = F.array(*[F.lit("".join(order)) for order in permutations(filters)])
    steps = parts.select("part", names.alias("names"), "cells", F.posexplode("cells").alias("at", "cell")).select(
        "part", "cells", F.get("names", F.floor(F.col("at") / size).cast("int")).alias("filter_order"),
        (F.col("at") % size + 1).cast("int").alias("step"), "cell.*")
    own = F.substring("filter_order", F.col("step"), F.lit(1))
    totals = steps.groupBy("part", own.alias("filter")).agg(F.sum("removed").alias("shapley"))
    return steps.withColumn("filter", own).join(totals, ["part", "filter"]).select(
        "part", "filter_order", "step", *COUNTS, "shapley")


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The audit of the five text filters over ``docs``, one part per value of lang (null: the empty string).

    Null texts count as empty, and a document without label as neither good nor
    toxic. Other columns are ignored; an empty table has no parts.
    """
    return audit_orders(failure_counts(docs, labels))
