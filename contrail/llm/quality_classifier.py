"""Text quality by regularised quadratic discriminant analysis of document statistics.

Each class is a normal distribution over transformed statistics of the whole
text. Its covariance is shrunk towards the covariance common to all classes and
that towards its diagonal, so rare classes and constant statistics do no harm.
The score is the class probability from the difference of log densities, whose
Mahalanobis distances use Cholesky factors computed once per class.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.rows import text_or_empty, utf8
from contrail.session import checkpoint_root

STATISTICS = ("log_words", "word_length", "capitals", "digits", "symbols", "marks", "sentence_ends",
              "distinct_words", "distinct_lines", "compression", "line_words")
SHRINK_CLASS, SHRINK_DIAGONAL = 0.1, 0.05


def statistics(text: bytes) -> list[float]:
    """Transformed statistics of one text; each is finite, also for an empty one."""
    bytes_of = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    words, lines = text.split(), text.split(b"\n")
    n, size = max(1, len(words)), max(1, len(text))

    def share(chars: bytes, of: int) -> float:
        return math.sqrt(int(bytes_of[list(chars)].sum()) / of)

    return [math.log1p(len(words)), math.log1p(sum(map(len, words)) / n),
            share(range(65, 91), size), share(range(48, 58), size), share(b"#*$%&|<>{}[]\\^~_=+@", n), share(b"!?", n), share(b".,;:", n),
            len(set(words)) / n, len(set(lines)) / len(lines),
            math.log(len(zlib.compress(text, 1)) / (size + 11)), math.log1p(len(words) / len(lines))]


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [statistics(t) for t in utf8(batch["text"])]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "x"])


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and its statistics ``x``; null texts count as empty."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(_measure, f"doc_id {kind}, x array<double>")


@dataclass(frozen=True)
class Discriminant:
    """Per class 0 and 1: log prior less half the log determinant, mean, and inverse Cholesky factor."""

    offsets: tuple[float, float]
    means: tuple[np.ndarray, np.ndarray]
    whiten: tuple[np.ndarray, np.ndarray]

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row."""
        log_density = [o - 0.5 * (((x - m) @ w.T) ** 2).sum(1) for o, m, w in zip(self.offsets, self.means, self.whiten)]
        return 1 / (1 + np.exp(np.clip(log_density[0] - log_density[1], -500, 500)))


def fit(labelled: DataFrame) -> Discriminant:
    """Fit classes 0 and 1 on all rows of ``x`` and ``label``; other labels are ignored.

    Means and covariances are plain aggregates, so only two rows of moments
    reach the driver. A class without rows gets the moments of the other one, so
    that only the prior speaks; without any rows every score is one half.
    """
    d = len(STATISTICS)
    pairs = [(i, j) for i in range(d) for j in range(i + 1)]
    x = [F.get("x", F.lit(i)) for i in range(d)]
    rows = {r["label"]: r for r in labelled.filter("label in (0, 1)").groupBy("label").agg(
        F.count("*").alias("n"), *[F.avg(x[i]).alias(f"m{i}") for i in range(d)],
        *[F.covar_pop(x[i], x[j]).alias(f"c{i}_{j}") for i, j in pairs]).collect()}
    counts = [rows[c]["n"] if c in rows else 0 for c in (0, 1)]
    means, covariances = [], []
    for c in (0, 1):
        r = rows.get(c) or rows.get(1 - c)
        cov = np.zeros((d, d))
        for i, j in pairs:
            cov[i, j] = cov[j, i] = r[f"c{i}_{j}"] if r else 0
        means.append(np.array([r[f"m{i}"] if r else 0.0 for i in range(d)]))
        covariances.append(cov)
    pooled = sum((n + 1) * c for n, c in zip(counts, covariances)) / (sum(counts) + 2)
    offsets, whiten = [], []
    for n, cov in zip(counts, covariances):
        cov = (1 - SHRINK_CLASS) * cov + SHRINK_CLASS * pooled
        cov = (1 - SHRINK_DIAGONAL) * cov + SHRINK_DIAGONAL * np.diag(np.diag(pooled)) + 1e-6 * np.eye(d)
        factor = np.linalg.cholesky(cov)
        offsets.append(math.log((n + 1) / (sum(counts) + 2)) - np.log(np.diag(factor)).sum())
        whiten.append(np.linalg.inv(factor))
    return Discriminant(tuple(offsets), tuple(means), tuple(whiten))


def score_quality(docs: DataFrame, labels: DataFrame, fold: str = "pmod(crc32(cast(doc_id as string)), 3) = 1") -> DataFrame:
    """doc_id, held_out, score and predicted for every row of ``docs``.

    ``labels`` has doc_id and quality (0 or 1; null is no label). Rows for which
    the SQL expression ``fold`` holds are held out of the fit. A null doc_id has
    no label and is not held out. Repeated labels count once each.
    """
    checkpoint_root(docs.sparkSession)
    stats = text_statistics(docs).withColumn("held_out", F.coalesce(F.expr(fold), F.lit(False))).checkpoint()
    model = fit(stats.filter("not held_out").join(
        labels.select("doc_id", F.col("quality").cast("int").alias("label")), "doc_id"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["x"].flatten().to_numpy().reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["held_out"], pa.array(model.score(x))], ["doc_id", "held_out", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return stats.mapInArrow(score, f"doc_id {kind}, held_out boolean, score double").withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
