"""Jobs move and hold no more than their input calls for, and still give whole results; all rows are made up."""

from __future__ import annotations

import datetime
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from contrail.operators import flights, models
from contrail.streaming import sinks

DAY = datetime.date(2007, 5, 1)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_set_pairs_send_no_table_to_all_tasks(spark):
    sets = spark.createDataFrame([(1, ["a", "b"]), (2, ["a", "b"])], "id int, set array<string>")
    pairs = models.jaccard_pairs(sets, ["id"])
    assert "Broadcast" not in _plan(pairs) and pairs.count() == 1


def test_document_means_over_several_blocks(spark):
    vectors = spark.createDataFrame([("a", [1.0, 0.0]), ("b", [0.0, 4.0])], "word string, vector array<double>")
    docs = spark.createDataFrame([(i, ["a", "b", "b", "c"][:1 + i % 4]) for i in range(9)] + [(0, ["b"])], "doc_id long, tokens array<string>")
    means = models.mean_vectors(docs, vectors, block=2)
    got = {r.doc_id: r.vector for r in means.collect()}
    assert len(got) == 9 and got[0] == [0.5, 2.0] and got[1] == [0.5, 2.0] and got[3] == pytest.approx([1 / 3, 8 / 3])


def _legs(spark):
    rows = [(DAY + datetime.timedelta(i % 3), "ABC"[i // 3 % 3], "BCA"[i // 2 % 3], "XX", i, 900, float(i), None, 0.0) for i in range(60)]
    return spark.createDataFrame(rows, "flight_date date, origin string, dest string, carrier string, flight_num int, "
                                       "crs_dep_time int, dep_delay double, arr_delay double, cancelled double")


def test_dates_are_written_per_leg_not_per_pair(spark):
    plan = _plan(flights.all_connections(_legs(spark)))
    assert "date_format" in plan and "date_format" not in plan[:plan.index("Join")]


def test_busy_hub_is_paired_in_pieces(spark):
    fl = _legs(spark)
    watch = spark.createDataFrame([(DAY, "A"), (DAY, "B"), (DAY, "B")], "flight_date date, hub string")
    every = flights.all_connections(fl).join(watch.distinct(), ["flight_date", "hub"], "left_semi")
    got = flights.watchlist_connections(fl, watch, piece=2)
    assert "_piece" in _plan(got)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, every.select(*got.columns).collect())) and got.count() > 9


def test_parts_hold_few_rows(spark):
    assert max(models.spread(spark.range(1000, numPartitions=1), 100).rdd.glom().map(len).collect()) <= 150
    assert models.spread(spark.range(10, numPartitions=2), 100).rdd.getNumPartitions() == 2


def test_topics_read_texts_once(spark):
    docs = spark.createDataFrame([(i, "a b c a" if i % 2 else "c d") for i in range(20)], "doc_id long, text string")
    calls = spark.sparkContext.accumulator(0)
    seen = F.udf(lambda t: (calls.add(1), t)[1])
    _, likelihood, perplexity = models.topics(docs.withColumn("text", seen("text")), list("abcd"), k=2, iterations=3)
    assert calls.value == 20 and perplexity == pytest.approx(-likelihood / 60)


def test_tuned_text_model_reads_tokens(spark, tmp_path):
    docs = spark.createDataFrame([(i, f"good w{i % 7}" if i % 2 else f"bad w{i % 5}") for i in range(80)], "doc_id long, text string")
    calls = spark.sparkContext.accumulator(0)
    seen = F.udf(lambda t: (calls.add(1), t)[1])
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    rows = models.tune_text_classifier(docs.withColumn("text", seen("text")), labels, f"{tmp_path}/model", (10, 100)).collect()
    assert len(rows) == 4 and sum(r.chosen for r in rows) == 1 and calls.value == 80
    scored = PipelineModel.load(f"{tmp_path}/model").transform(models.token_column(docs))
    assert scored.filter(F.col("prediction") == F.col("doc_id") % 2).count() > 70


def test_log_of_one_batch_or_snapshot_is_read_without_moving_it(spark, tmp_path):
    root, write = f"{tmp_path}/log", sinks.update_log_sink(f"{tmp_path}/log")
    rows = lambda *r: spark.createDataFrame(r, "k string, n int")
    write(rows(("a", 1), (None, 2)), 0)
    view = sinks.serving_view(spark, root, ["k"])
    assert "Exchange" not in _plan(view) and set(map(tuple, view.collect())) == {("a", 1), (None, 2)}
    write(rows((None, 3), ("b", 4)), 1)
    newest = {("a", 1), (None, 3), ("b", 4)}
    assert set(map(tuple, sinks.serving_view(spark, root, ["k"]).collect())) == newest
    sinks.merge_log(spark, root, lambda log: sinks.newest_rows(log, ["k"]), 2)
    view = sinks.serving_view(spark, root, ["k"])
    assert "Exchange" not in _plan(view) and set(map(tuple, view.collect())) == newest
    write(rows(("a", 5)), 2)
    assert set(map(tuple, sinks.serving_view(spark, root, ["k"]).collect())) == {("a", 5), (None, 3), ("b", 4)}
