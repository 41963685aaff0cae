"""Shared-table model jobs against NumPy, and best unknown pairs against the full product."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from contrail.operators import delay_models, models
from contrail.operators.flights import completed_flights
from contrail.plans import ml
from contrail.session import job_dir
from contrail.sources.tables import read_table


@pytest.fixture(scope="module")
def flights(spark):
    return read_table(spark, data_dir("sf0.001"), "ontime")


def test_customers_and_parts_recommend_only_unknown_pairs(spark):
    ratings = spark.createDataFrame([(u, i, float(u * i % 7 + 1)) for u in range(12) for i in range(15) if (u + i) % 3], "u long, i long, r double")
    for got, key, other in ((models.best_users(ratings, "u", "i", "r", 3), "i", "u"), (models.recommend(ratings, "u", "i", "r", 3)[0], "u", "i")):
        rows = got.collect()
        assert got.join(ratings, ["u", "i"]).count() == 0 and len({(r[key], r[other]) for r in rows}) == len(rows)
        assert set(Counter(r[key] for r in rows).values()) == {3}
        score = {(r[key], r["rank"]): r.score for r in rows}
        assert all(score[k, n] >= score.get((k, n + 1), -np.inf) for k, n in score)


def test_class_metrics_match_counts(spark):
    r = np.random.default_rng(5)
    pairs = [(float(a), float(b)) for a, b in zip(r.choice([0, 1, 3], 200), r.choice([0, 1, 4], 200))]
    got = {x.cause: tuple(x)[1:] for x in delay_models.class_metrics(
        spark.createDataFrame(pairs, "label double, prediction double"), delay_models.CAUSES).collect()}
    assert set(got) == {delay_models.CAUSES[i] for i in (0, 1, 3, 4)}
    for i in (0, 1, 3, 4):
        actual, predicted, correct = sum(a == i for a, _ in pairs), sum(b == i for _, b in pairs), sum(a == b == i for a, b in pairs)
        p, q = correct / predicted if predicted else 0.0, correct / actual if actual else 0.0
        assert got[delay_models.CAUSES[i]] == pytest.approx((actual, predicted, correct, p, q, 2 * p * q / (p + q) if p + q else 0.0))


def test_main_cause_takes_the_first_of_equal_minutes(spark):
    rows = [(1.0, 5.0, 5.0, None, 0.0), (0.0, None, 0.0, 0.0, 0.0), (None, None, None, None, 2.0), (3.0, 0.0, 0.0, 0.0, 3.0)]
    table = spark.createDataFrame(rows, ", ".join(f"{c}_delay double" for c in delay_models.CAUSES))
    assert [r[0] for r in table.select(delay_models.main_cause()).collect()] == [1.0, None, 4.0, 0.0]


def test_tuned_settings(spark, flights):
    report = job_dir(spark, "tuned")
    rows = delay_models.tune_linear(flights, report).collect()
    spread = completed_flights(flights).agg(F.stddev_pop("arr_delay")).first()[0]
    assert len({r[:3] for r in rows}) == 12 and all(r.rmse < spread for r in rows)
    assert [r.rmse for r in rows if r.chosen] == [min(r.rmse for r in rows)]
    final = spark.read.parquet(report).first()
    assert 0 < final["rows"] < flights.count() / 5 and final["rmse"] < spread


def test_compared_trees(spark, flights):
    rows = {(r.task, r.model): r for r in ml.compare_delay_models(spark, data_dir("sf0.001")).collect()}
    test = completed_flights(flights).filter("flight_date >= '2008-01-01'")
    n, variance, late = test.agg(F.count("*"), F.var_pop("arr_delay"), F.avg((F.col("arr_delay") >= 15).cast("double"))).first()
    assert len(rows) == 6 and {r.test_rows for r in rows.values()} == {n}
    for (task, model), r in rows.items():
        if task == "minutes":
            assert r.r2 == pytest.approx(1 - r.rmse ** 2 / variance) and r.auc_roc is r.accuracy is None
        else:
            # the 32 scores that a single tree can give rank flights less finely
            assert r.auc_roc >= (0.85 if model == "tree" else 0.9) and r.accuracy >= max(late, 1 - late) and r.rmse is r.r2 is None
    assert sorted(t for (t, _), r in rows.items() if r.best) == ["late", "minutes"]


def test_regression_metrics_match_numpy(spark):
    r = np.random.default_rng(1)
    y, p = r.normal(5, 3, 300), r.normal(5, 3, 300)
    table = spark.createDataFrame([(float(a), float(b)) for a, b in zip(y, p)], "arr_delay double, prediction double")
    got = models._regression_metrics(table, ["rmse", "mse", "mae", "r2", "explained_variance"]).first()
    e = y - p
    assert tuple(got) == pytest.approx((300, np.sqrt((e**2).mean()), (e**2).mean(), abs(e).mean(),
                                        1 - (e**2).sum() / ((y - y.mean())**2).sum(), ((p - y.mean())**2).mean()))
