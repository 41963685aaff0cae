"""Word-set search against all distances, exact draws with replacement, and joins of bucketed tables."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from contrail.operators.resampling import draw_rows
from contrail.operators.word_index import nearest_sets, publish_word_index
from contrail.plans import ml
from contrail.session import job_dir
from contrail.sources.tables import read_table


@pytest.fixture(scope="module")
def word_sets(spark):
    r = random.Random(1)
    rows = [(i, r.sample("abcdefghijklmnopqrstuvwxyz", r.choice([1, 2, 5, 12, 20]))) for i in range(60)] + [(60, ["é"]), (61, ["é"])]
    sets = spark.createDataFrame(rows, "id int, set array<string>")
    return rows, sets, publish_word_index(sets, ["id"], job_dir(spark, "word_index"))


@pytest.mark.parametrize("words", ["ab", "abcdefghijkl", "é", "", "1234", "aéxyz123456789", "aabbcc"])
def test_nearest_sets_match_all_distances(spark, word_sets, words):
    rows, sets, index = word_sets
    query = spark.createDataFrame([(w,) for w in words], "word string")
    a = set(words)
    want = sorted((1 - len(a & set(b)) / len(a | set(b)), i) for i, b in rows)
    for k in (1, 4, 100):
        got = nearest_sets(index, sets, query, ["id"], k).orderBy("rank").collect()
        assert [(r["rank"], r.id) for r in got] == [(n, i) for n, (_, i) in enumerate(want[:k], 1)]
        assert all(abs(r.distance - d) < 1e-12 for r, (d, _) in zip(got, want))


def test_search_for_a_text_ignores_case_order_and_repeats(spark):
    a = ml.plot_search(spark, data_dir("sf0.001"), "The  storm of the old HARBOUR").collect()
    assert a == ml.plot_search(spark, data_dir("sf0.001"), "harbour old of storm the the").collect()


def test_draws_are_exact_and_from_all_rows(spark):
    table = spark.range(0, 20000, 1, 7).withColumn("year", F.col("id") % 3)
    got = draw_rows(table).collect()
    assert len(got) == 2000 and all(0 <= r.id < 20000 and r.year == r.id % 3 for r in got)
    assert max(Counter(r.id for r in got).values()) > 1
    assert got == draw_rows(table).collect() != draw_rows(table, seed=2).collect()
    many = Counter(r.id for r in draw_rows(spark.range(0, 10, 1, 3), draws=40000).collect())
    assert all(abs(many[i] - 4000) < 6 * 60 for i in range(10))  # sd 60
    assert draw_rows(table.orderBy("id").limit(9), share=0.5).count() == 4
    assert draw_rows(table.limit(0)).count() == 0


def test_resampled_flights_are_flights(spark):
    flights, drawn = read_table(spark, data_dir("sf0.001"), "ontime"), ml.resample_flights(spark, data_dir("sf0.001"))
    assert drawn.count() == flights.count() // 10
    assert drawn.subtract(flights.select(drawn.columns)).count() == 0
    both = drawn.unionAll(drawn)  # the same rows wherever the result is used
    assert both.groupBy(*drawn.columns).count().filter("count % 2 = 1").count() == 0
