"""Model and statistics jobs: the laws their results must obey."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from contrail.operators.flights import completed_flights
from contrail.plans import ml
from contrail.sources.tables import read_table

SF = "sf0.01"


def _one(df):
    return df.first().asDict()


def _majority(spark):
    fl = completed_flights(read_table(spark, data_dir(SF), "ontime"))
    test = fl.filter(F.col("flight_date") >= F.lit("2008-01-01").cast("date"))
    p = test.agg(F.avg("arr_del15")).first()[0]
    return max(p, 1 - p)


def test_classifiers(spark):
    base = data_dir(SF)
    maj = _majority(spark)
    lr = _one(ml.delay_classifier(spark, base))
    assert lr["auc_roc"] >= 0.9 and lr["accuracy"] >= maj
    rf = _one(ml.delay_forest(spark, base))
    assert rf["auc_roc"] >= 0.9 and rf["accuracy"] >= maj
    dt = _one(ml.delay_tree(spark, base))
    assert dt["accuracy"] >= maj and dt["nodes"] <= 63
    assert _one(ml.delay_linear_svm(spark, base))["auc_roc"] >= 0.9
    assert _one(ml.delay_perceptron(spark, base))["accuracy"] >= maj


def test_regressions(spark):
    base = data_dir(SF)
    r = _one(ml.delay_regression(spark, base))
    assert r["r2"] >= 0.8 and math.isclose(r["rmse"] ** 2, r["mse"], rel_tol=1e-9)
    assert _one(ml.delay_boosted_trees(spark, base))["r2"] >= 0.8


def test_glm_is_ordinary_least_squares(spark):
    base = data_dir(SF)
    got = {r.term: r for r in ml.delay_glm(spark, base).collect()}
    pdf = completed_flights(read_table(spark, base, "ontime")).select(
        "dep_delay", "distance", "arr_delay").toPandas()
    X = np.column_stack([np.ones(len(pdf)), pdf.dep_delay, pdf.distance])
    beta, *_ = np.linalg.lstsq(X, pdf.arr_delay.to_numpy(), rcond=None)
    for name, b in zip(["intercept", "dep_delay", "distance"], beta):
        assert math.isclose(got[name].coefficient, b, rel_tol=1e-6, abs_tol=1e-9)
        assert math.isclose(got[name].t_value, got[name].coefficient / got[name].std_error, rel_tol=1e-9)


def test_isotonic_laws(spark):
    base = data_dir(SF)
    fit = ml.delay_isotonic(spark, base).orderBy("dep_delay").toPandas()
    assert (np.diff(fit.fitted) >= -1e-9).all()
    pts = completed_flights(read_table(spark, base, "ontime")).select("dep_delay", "arr_delay").toPandas()
    m = pts.merge(fit, on="dep_delay")
    assert math.isclose(m.fitted.mean(), pts.arr_delay.mean(), rel_tol=1e-6, abs_tol=1e-6)


def test_clusters_and_mixture(spark):
    base = data_dir(SF)
    km = ml.airport_delay_clusters(spark, base).toPandas()
    assert set(km.cluster) <= {0, 1, 2, 3} and km.airport.is_unique
    mix = ml.airport_delay_mixture(spark, base).toPandas()
    for p, k in zip(mix.probability, mix.prediction):
        assert abs(sum(p) - 1) < 1e-6 and int(np.argmax(p)) == k
    bis = ml.airport_bisecting_clusters(spark, base).toPandas()
    assert bis.airport.is_unique and bis.cluster.nunique() <= 4
    pic = ml.route_graph_clusters(spark, base).toPandas()
    assert pic.airport.is_unique and set(pic.cluster) <= {0, 1, 2}


def test_quantile_buckets_within_error(spark):
    base = data_dir(SF)
    b = ml.delay_quantile_buckets(spark, base).toPandas()
    vals = read_table(spark, base, "ontime").filter("arr_delay IS NOT NULL").select("arr_delay").toPandas()
    n = len(vals)
    biggest = vals.arr_delay.value_counts().max()
    assert b.flights.sum() == n
    for f in b.flights:
        assert abs(f - n / 5) <= 0.002 * n + biggest


def test_statistics_against_numpy(spark):
    base = data_dir(SF)
    chi = _one(ml.delay_chi_square(spark, base))
    pdf = read_table(spark, base, "ontime").filter("arr_del15 IS NOT NULL").select(
        "unique_carrier", "arr_del15").toPandas()
    table = pdf.groupby(["unique_carrier", "arr_del15"]).size().unstack(fill_value=0).to_numpy()
    expected = table.sum(1, keepdims=True) * table.sum(0, keepdims=True) / table.sum()
    assert math.isclose(chi["statistic"], ((table - expected) ** 2 / expected).sum(), rel_tol=1e-9)
    assert chi["dof"] == (table.shape[0] - 1) * (table.shape[1] - 1)
    ks = _one(ml.dep_delay_ks_test(spark, base))
    x = read_table(spark, base, "ontime").filter("dep_delay IS NOT NULL").select("dep_delay").toPandas().dep_delay
    z = np.sort(((x - x.mean()) / x.std(ddof=1)).to_numpy())
    cdf = np.array([0.5 * (1 + math.erf(v / math.sqrt(2))) for v in z])
    i = np.arange(1, len(z) + 1)
    d = max((i / len(z) - cdf).max(), (cdf - (i - 1) / len(z)).max())
    assert ks["n"] == len(z) and math.isclose(ks["statistic"], d, rel_tol=1e-6)


def test_samples(spark):
    base = data_dir(SF)
    n = read_table(spark, base, "ontime").count()
    s = ml.sample_flights(spark, base).count()
    assert abs(s - 0.1 * n) <= 4 * math.sqrt(n * 0.09)
    parts = ml.train_test_split(spark, base)
    assert parts.count() == n
    t = parts.filter("part = 'test'").count()
    assert abs(t - 0.2 * n) <= 4 * math.sqrt(0.16 * n)


def test_similarity_recall(spark):
    base = data_dir(SF)
    pairs = ml.similar_airports(spark, base).toPandas()
    prof = ml._profiles(spark, base).toPandas()
    v = {a: np.array(f.toArray()) for a, f in zip(prof.airport, prof.features)}
    names = sorted(v)
    true = {(a, b) for i, a in enumerate(names) for b in names[i + 1:] if np.linalg.norm(v[a] - v[b]) < 1.0}
    got = {(a, b) for a, b in zip(pairs.a, pairs.b)}
    assert got <= true and len(got) >= 0.8 * len(true)
    for a, b, d in zip(pairs.a, pairs.b, pairs.distance):
        assert math.isclose(d, np.linalg.norm(v[a] - v[b]), rel_tol=1e-9)


@pytest.mark.parametrize("job", ["document_topics", "word_synonyms", "frequent_brand_sets",
                                 "text_quality_classifier", "part_recommendations"])
def test_text_and_basket_models_run(spark, job):
    out = getattr(ml, job)(spark, data_dir("sf0.001")).toPandas()
    assert len(out) > 0
    if job == "word_synonyms":
        assert (out.word != out.synonym).all() and out.similarity.between(-1, 1).all()
    if job == "part_recommendations":
        assert not out.duplicated(["c_custkey", "l_partkey"]).any()


def test_cancellation_reason_metrics(spark):
    rows = ml.cancellation_reason_classifier(spark, data_dir(SF)).collect()
    assert {r.model for r in rows} == {"one_vs_rest", "naive_bayes"}
    for r in rows:
        assert math.isclose(r.weighted_recall, r.accuracy, rel_tol=1e-9)
        for v in (r.accuracy, r.weighted_precision, r.weighted_recall, r.weighted_f1,
                  r.weighted_false_positive_rate):
            assert 0.0 <= v <= 1.0
