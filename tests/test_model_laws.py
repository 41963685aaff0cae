"""Laws and brute-force comparisons for jobs whose exact output SQL cannot state."""

from __future__ import annotations

import itertools
import math

import numpy as np
from pyspark.sql import functions as F

from conftest import data_dir
from contrail.functions.text import whitespace_tokens
from contrail.operators.models import jaccard_pairs
from contrail.plans import ml, streams
from contrail.sources.tables import read_table

SMALL = "sf0.001"


def _profile_matrix(spark, base):
    prof = ml._profiles(spark, base).toPandas().sort_values("airport")
    return prof.airport.tolist(), np.array([f.toArray() for f in prof.features])


def test_pca_and_svd_against_numpy(spark):
    base = data_dir("sf0.01")
    names, X = _profile_matrix(spark, base)
    cov = np.cov(X, rowvar=False)
    vals, vecs = np.linalg.eigh(cov)
    top = vecs[:, np.argsort(vals)[::-1][:2]]
    want = X @ top
    got = ml.airport_pca(spark, base).toPandas().set_index("airport").loc[names]
    for j, c in enumerate(["pc1", "pc2"]):
        assert np.allclose(np.abs(got[c].to_numpy()), np.abs(want[:, j]), atol=1e-6)
    sv = [r.singular_value for r in ml.airport_svd(spark, base).orderBy("idx").collect()]
    assert np.allclose(sv, np.linalg.svd(X, compute_uv=False)[:3], rtol=1e-6)


def test_similar_plots_recall(spark):
    base = data_dir("sf0.01")
    movies = read_table(spark, base, "movies").dropDuplicates(["year", "title"]).filter(
        F.col("info.plot").isNotNull())
    sets = {(r.year, r.title): set(r.s) for r in movies.select(
        "year", "title", F.array_distinct(whitespace_tokens(F.lower("info.plot"))).alias("s")).collect()
        if r.s}
    keys = sorted(sets)
    true = {}
    for a, b in itertools.combinations(keys, 2):
        d = 1 - len(sets[a] & sets[b]) / len(sets[a] | sets[b])
        if d < 0.6:
            true[(a, b)] = d
    got = {((r.a_year, r.a_title), (r.b_year, r.b_title)): r.distance
           for r in ml.similar_plots(spark, base).collect()}
    assert set(got) <= set(true)
    assert len(got) >= 0.8 * len(true)
    assert all(math.isclose(got[k], true[k], rel_tol=1e-9) for k in got)


def test_set_pairs_need_no_vocabulary(spark):
    """Nothing is gathered from the words before the pairs themselves are asked for."""
    words = [[f"w{i}" for i in range(20)], [f"w{i}" for i in range(1, 21)], ["rare"], ["rare"], ["alone"], []]
    sets = spark.createDataFrame(list(enumerate(words)), "id int, set array<string>")
    context = spark.sparkContext
    context.setJobGroup("set pairs", "set pairs")
    try:
        pairs = jaccard_pairs(sets, ["id"])
        assert not context.statusTracker().getJobIdsForGroup("set pairs")
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    got = {(r.a_id, r.b_id): r.distance for r in pairs.collect()}
    assert pairs.count() == len(got) == 2
    assert got[2, 3] == 0 and math.isclose(got[0, 1], 1 - 19 / 21)


def test_frequent_brand_sets_brute_force(spark):
    base = data_dir(SMALL)
    li = read_table(spark, base, "lineitem").select("l_orderkey", "l_partkey").toPandas()
    part = read_table(spark, base, "part").select("p_partkey", "p_brand").toPandas()
    m = li.merge(part, left_on="l_partkey", right_on="p_partkey", how="left")
    baskets = {k: {b for b in g.p_brand if isinstance(b, str)} for k, g in m.groupby("l_orderkey")}
    n = len(baskets)
    min_count = math.ceil(0.02 * n)
    got = {tuple(r["items"]): r["baskets"] for r in ml.frequent_brand_sets(spark, base).collect()}
    singles = {}
    for items in baskets.values():
        for b in items:
            singles[b] = singles.get(b, 0) + 1
    want1 = {(b,): c for b, c in singles.items() if c >= min_count}
    assert {k: v for k, v in got.items() if len(k) == 1} == want1
    for k, v in got.items():
        assert v == sum(1 for items in baskets.values() if set(k) <= items)


def test_multilabel_metrics_brute_force(spark):
    from contrail.operators.models import multilabel_metrics
    rows = [(["a", "b"], ["a"]), ([], ["b"]), (["c"], ["c"]), (["a"], [])]
    df = spark.createDataFrame(rows, "prediction array<string>, label array<string>")
    got = {(r.scope, r.label, r.metric): r.value for r in multilabel_metrics(df).collect()}
    assert math.isclose(got[("documents", None, "precision")], (0.5 + 0 + 1 + 0) / 4)
    assert math.isclose(got[("documents", None, "recall")], (1 + 0 + 1 + 0) / 4)
    assert math.isclose(got[("documents", None, "subset_accuracy")], 1 / 4)
    assert math.isclose(got[("documents", None, "hamming_loss")], (1 + 1 + 0 + 1) / (4 * 3))
    assert math.isclose(got[("micro", None, "micro_precision")], 2 / 4)
    assert math.isclose(got[("label", "a", "precision")], 1 / 2)


def test_text_models_laws(spark):
    base = data_dir(SMALL)
    topics = ml.document_topics(spark, base).toPandas()
    for _, g in topics.groupby("topic"):
        w = g.sort_values("term_rank").weight.to_numpy()
        assert (np.diff(w) <= 1e-12).all()
    syn = ml.word_synonyms(spark, base).toPandas()
    for _, g in syn.groupby("word"):
        s = g.sort_values("rank").similarity.to_numpy()
        assert (np.diff(s) <= 1e-9).all()
    tuned = ml.tune_text_classifier(spark, base).toPandas()
    assert tuned.chosen.sum() == 1 and len(tuned) == 6
    scored = ml.text_quality_classifier(spark, base).toPandas()
    assert scored.doc_id.is_unique
    assert ((scored.probability > 0.5).astype(int) == scored.prediction).all()


def test_recommendations_laws(spark):
    base = data_dir(SMALL)
    recs = ml.part_recommendations(spark, base).toPandas()
    li = read_table(spark, base, "lineitem").join(
        read_table(spark, base, "orders"), F.col("l_orderkey") == F.col("o_orderkey")).select(
        F.col("o_custkey").alias("c_custkey"), "l_partkey").distinct().toPandas()
    rated = set(zip(li.c_custkey, li.l_partkey))
    assert not any((c, p) in rated for c, p in zip(recs.c_custkey, recs.l_partkey))
    for _, g in recs.groupby("c_custkey"):
        assert (np.diff(g.sort_values("rank").score.to_numpy()) <= 1e-6).all()
        assert len(g) <= 10


def test_stratified_sample_bounds(spark):
    base = data_dir("sf0.01")
    fl = read_table(spark, base, "ontime")
    n = {r.unique_carrier: r["count"] for r in fl.groupBy("unique_carrier").count().collect()}
    top = sorted(n.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
    got = {r.unique_carrier: r["count"] for r in
           ml.stratified_flight_sample(spark, base).groupBy("unique_carrier").count().collect()}
    for c, nc in n.items():
        f = 0.5 if c == top else 0.1
        assert abs(got.get(c, 0) - f * nc) <= 4 * math.sqrt(nc * f * (1 - f)) + 1


def test_streaming_kmeans_labels_every_vector(spark):
    base = data_dir(SMALL)
    out = streams.streaming_kmeans(spark, base, k=4)
    assert out.count() == read_table(spark, base, "embeddings").filter("embedding IS NOT NULL").count()
    assert set(r.cluster for r in out.select("cluster").distinct().collect()) <= {0, 1, 2, 3}


def test_streaming_kmeans_keeps_vectors_of_other_lengths(spark, tmp_path):
    """The first vector is a stray one; it decides nothing and is written out with the others."""
    vectors = [[1.0] * 3, *[[float(i), 0.0] for i in range(6)], None, []]
    rows = spark.createDataFrame([(i, v, 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, label int")
    rows.coalesce(1).write.parquet(f"{tmp_path}/embeddings.parquet")
    out = streams.streaming_kmeans(spark, str(tmp_path), k=2, dim=2, out=f"{tmp_path}/out")
    assert {r.vec_id for r in out.collect()} == set(range(1, 7))
    rejected = spark.read.parquet(f"{tmp_path}/out/quarantine").collect()
    assert {r.vec_id: r.embedding for r in rejected} == {0: [1.0] * 3, 7: None, 8: []}
