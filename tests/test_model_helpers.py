"""Generic model, metric and statistics helpers on planted signals."""

from __future__ import annotations

import math

from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import functions as F

from contrail.operators import features, models


def _planted(spark, n=400):
    rows = [(float(i % 2), Vectors.dense([float(i % 2) * 2 + (i % 7) / 10.0, (i % 5) / 5.0]))
            for i in range(n)]
    return spark.createDataFrame(rows, ["label", "features"])


def test_trees_beat_trivial_baseline(spark):
    df = _planted(spark)
    for kind in ("tree", "forest", "boosted"):
        m = models.tree_model(df, kind=kind, task="classification", depth=3, trees=5, iterations=5)
        acc = m.transform(df).agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
        assert acc > 0.9, kind
        r = models.tree_model(df, kind=kind, task="regression", depth=3, trees=5, iterations=5)
        assert r.transform(df).count() == 400


def test_logistic_and_binary_metrics(spark):
    df = _planted(spark)
    model, scored = models.logistic_regression(df, reg=0.01, family="multinomial")
    s = scored.select("label", F.get(vector_to_array("probability"), 1).alias("score"))
    m = models.binary_metrics(s).first()
    assert m["auc_roc"] > 0.95 and 0 < m["best_f1"] <= 1


def test_hashed_tf_idf_and_slicer(spark):
    docs = spark.createDataFrame([(["a", "b"],), (["a"],)], "tokens array<string>")
    out = features.hashed_tf_idf(docs, features=32).collect()
    assert len(out) == 2
    df = spark.createDataFrame([(Vectors.dense([1.0, 2.0, 3.0]),)], ["v"])
    assert list(features.slice_features(df, "v", [0, 2]).first()["sliced"]) == [1.0, 3.0]
