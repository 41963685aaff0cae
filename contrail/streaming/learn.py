"""Streaming learners: k-means centres and linear-regression weights updated per micro-batch.

Each batch's statistics are a distributed aggregate (cluster sums and
counts, or the gradient sum); only the model itself -- k centres or a weight
vector -- lives on the driver between batches. The model after every batch
is written under its batch id, so a restarted query continues from the last
committed model.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.sources.tables import path_exists
from contrail.streaming.sinks import run_available


def _sq_dist(arr: Column, centre: Sequence[float]) -> Column:
    c = F.array(*[F.lit(float(x)) for x in centre])
    return F.aggregate(F.zip_with(arr, c, lambda a, b: (a - b) * (a - b)), F.lit(0.0),
                       lambda acc, x: acc + x)


def nearest_centre(arr: Column, centres: np.ndarray) -> Column:
    """Index of the nearest centre (squared Euclidean), ties to the lower index."""
    best = F.least(*[F.struct(_sq_dist(arr, c).alias("d"), F.lit(i).alias("i"))
                     for i, c in enumerate(centres)]) if len(centres) > 1 else \
        F.struct(_sq_dist(arr, centres[0]).alias("d"), F.lit(0).alias("i"))
    return best["i"]


def _load_state(spark: SparkSession, path: str, before: int | None = None):
    """The newest model, or the newest saved before batch ``before``; None if there is none."""
    if not path_exists(spark, path):
        return None
    saved = spark.read.schema("epoch long, state string").json(path)
    if before is not None:
        saved = saved.filter(F.col("epoch") < before)
    rows = saved.orderBy(F.desc("epoch")).limit(1).collect()
    return json.loads(rows[0]["state"]) if rows else None


def streaming_kmeans(vectors: DataFrame, col: str, k: int, dim: int, models_path: str,
                     checkpoint: str, decay: float = 1.0, seed: int = 1) -> None:
    """Update k centres from each batch with a forgetting factor ``decay``.

    New centre = (old * n_old * decay + batch sum) / (n_old * decay + batch count),
    as in streaming k-means; the initial centres are seeded standard normals.
    """
    spark = vectors.sparkSession
    start = {"centres": np.random.default_rng(seed).standard_normal((k, dim)).tolist(), "weights": [0.0] * k}

    def update(batch: DataFrame, epoch: int) -> None:
        # A batch that runs again after a stop starts from the same model as before.
        state = _load_state(spark, models_path, epoch) or start
        centres = np.array(state["centres"])
        weights = np.array(state["weights"])
        arr = F.col(col).cast("array<double>")
        stats = (batch.select(nearest_centre(arr, centres).alias("c"), arr.alias("v"))
                      .groupBy("c").agg(F.count(F.lit(1)).alias("n"),
                                        F.array(*[F.sum(F.get("v", j)) for j in range(dim)]).alias("s"))
                      .collect())
        weights = weights * decay
        for r in stats:
            c, n, s = r["c"], r["n"], np.array(r["s"], dtype=float)
            total = weights[c] + n
            centres[c] = (centres[c] * weights[c] + s) / total
            weights[c] = total
        state = {"centres": centres.tolist(), "weights": weights.tolist()}
        spark.createDataFrame([(epoch, json.dumps(state))], "epoch long, state string") \
            .write.mode("overwrite").json(f"{models_path}/epoch={epoch}")

    run_available(vectors.writeStream.foreachBatch(update), checkpoint)


def label_with_centres(vectors: DataFrame, col: str, centres: Sequence[Sequence[float]]) -> DataFrame:
    """Assign every vector of a (batch or streaming) DataFrame to its nearest centre."""
    return vectors.withColumn("cluster", nearest_centre(F.col(col).cast("array<double>"),
                                                        np.array(centres)))


def streaming_linear_regression(rows: DataFrame, features: Sequence[str], label: str,
                                models_path: str, checkpoint: str, step: float = 0.1,
                                iterations: int = 20) -> None:
    """Gradient steps on the squared loss per batch, starting from the last saved weights.

    Each step's gradient is one distributed aggregate over the batch; the
    weight vector (intercept first) is saved under the batch id.
    """
    spark = rows.sparkSession

    def update(batch: DataFrame, epoch: int) -> None:
        state = _load_state(spark, models_path, epoch) or {"weights": [0.0] * (len(features) + 1)}
        data = batch.select(*[F.col(f).cast("double") for f in features],
                            F.col(label).cast("double").alias("_y")).dropna().persist()
        w = np.array(state["weights"])
        for _ in range(iterations):
            pred = F.lit(float(w[0]))
            for j, f in enumerate(features):
                pred = pred + F.lit(float(w[j + 1])) * F.col(f)
            err = pred - F.col("_y")
            g = data.agg(F.count(F.lit(1)).alias("n"), F.sum(err).alias("g0"),
                         *[F.sum(err * F.col(f)).alias(f"g{j + 1}") for j, f in enumerate(features)]
                         ).first()
            if not g["n"]:
                break
            grad = np.array([g[f"g{j}"] for j in range(len(features) + 1)], dtype=float) / g["n"]
            w = w - step * grad
        data.unpersist()
        state = {"weights": w.tolist()}
        spark.createDataFrame([(epoch, json.dumps(state))], "epoch long, state string") \
            .write.mode("overwrite").json(f"{models_path}/epoch={epoch}")

    run_available(rows.writeStream.foreachBatch(update), checkpoint)


def latest_state(spark: SparkSession, models_path: str) -> dict:
    """The model saved after the newest batch."""
    return _load_state(spark, models_path)
