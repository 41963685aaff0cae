"""The language of web pages from several pieces of evidence, combined by Bayes' rule.

* the text: likelihood of its hashed letter triples under each language;
* the markup: the language that the page declares, trusted as far as such
  declarations agree with the texts;
* the address: languages seen on the same host, smoothed by those under the same
  suffix, smoothed in turn by those of the whole table.

What a page itself adds to these counts is taken out again before it is judged.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.rows import text_or_empty, utf8
from contrail.llm.url_rules import split_url
from contrail.session import checkpoint_root

TRIPLES = 1 << 15
#: A triple says less than its own likelihood, as it overlaps its neighbours.
TEXT_WEIGHT = 1 / 3
#: Pages that the next wider prior weighs as much as.
HOST_WEIGHT, SUFFIX_WEIGHT, DECLARED_WEIGHT = 5.0, 20.0, 5.0
#: What opens hidden markup, and what closes it.
OPENS = re.compile(rb"<(?:!--|(script|style)\b)?", re.I)
CLOSES = {"comment": re.compile(rb"-->"), "tag": re.compile(rb">"),
          **{t: re.compile(rb"</%s\s*>" % t.encode(), re.I) for t in ("script", "style")}}
DECLARED = r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)"


def visible_text(html: bytes) -> bytes:
    """A page with a space for every comment, script, style and tag.

    What is never closed counts as the next simpler thing: a comment or script as a
    tag, a tag as text. A closing mark that is missing once is not looked for again,
    so the time grows with the length of the page only.
    """
    out, at, missing = [], 0, set()
    while found := OPENS.search(html, at):
        start = found.start()
        kind = found[1].decode().lower() if found[1] else "comment" if len(found[0]) > 1 else "tag"
        end = None
        for closer in dict.fromkeys((kind, "tag")):
            end = None if closer in missing else CLOSES[closer].search(html, found.end() if closer == kind else start)
            if end:
                break
            missing.add(closer)
        if not end:  # no tag ends from here on
            break
        out.append(html[at:start])
        at = end.end()
    return b" ".join([*out, html[at:]])


def triples(text: bytes) -> np.ndarray:
    """Hashes of all runs of three bytes, A-Z in lower case and digits left out."""
    x = np.frombuffer(text.lower().translate(None, b"0123456789"), np.uint8).astype(np.uint32)
    return ((x[:-2] * 65599 + x[1:-1]) * 65599 + x[2:]) * np.uint32(2654435761) >> np.uint32(17) if len(x) > 2 else x[:0]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"].to_pylist(), utf8(batch["text"])):
            counts.setdefault(lang, np.zeros(TRIPLES, np.int64))
            counts[lang] += np.bincount(triples(text), minlength=TRIPLES)
    for lang, found in counts.items():
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_pydict({"lang": pa.array([lang] * len(used)), "triple": used, "n": found[used]})


def fit_languages(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages in order, and the log likelihood of each triple, from all rows with text and lang.

    The driver gets at most TRIPLES numbers per language. Without labelled rows
    there is one language, "und".
    """
    rows = (docs.filter("lang is not null").select("lang", text_or_empty().alias("text"))
            .mapInArrow(_count, "lang string, triple long, n long").groupBy("lang", "triple").agg(F.sum("n").alias("n")).toPandas())
    langs = sorted(rows["lang"].unique()) or ["und"]
    counts = np.full((len(langs), TRIPLES), 0.5)
    place = {lang: i for i, lang in enumerate(langs)}
    counts[rows["lang"].map(place).to_numpy(int), rows["triple"].to_numpy(int)] += rows["n"].to_numpy(float)
    return langs, np.log(counts / counts.sum(1, keepdims=True))


def _posterior(logs: Column) -> Column:
    """Probabilities from an array of log weights."""
    top = F.array_max(logs)
    total = F.aggregate(logs, F.lit(0.0), lambda a, x: a + F.exp(x - top))
    return F.transform(logs, lambda x: F.exp(x - top) / total)


def identify_languages(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """One row per page: page_id, lang, probability, declared, text_lang and probabilities.

    ``docs`` (text, lang) teaches the languages; ``pages`` has page_id, url and
    html. A page without text, declaration and address gets the commonest
    language. Of equally likely languages the first in the alphabet wins.
    """
    checkpoint_root(pages.sparkSession)
    langs, logs = fit_languages(docs)
    n = len(langs)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [TEXT_WEIGHT * logs[:, triples(visible_text(t))].sum(1) for t in utf8(batch["html"])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.list_(pa.float64()))],
                                             [*batch.schema.names[:-1], "likelihood"])

    html = F.coalesce("html", F.lit(""))
    declared = F.lower(F.regexp_extract(html, DECLARED, 1))
    host = split_url(F.col("url"))[0]
    kind = pages.schema["page_id"].dataType.simpleString()
    evidence = pages.select(
        "page_id", F.when(declared.isin(langs), declared).otherwise("").alias("declared"), host.alias("host"),
        F.regexp_extract(host, r"([^.:]*)(:\d*)?$", 1).alias("suffix"), html.alias("html")).mapInArrow(
            read, f"page_id {kind}, declared string, host string, suffix string, likelihood array<double>")
    evidence = evidence.withColumn("own", _posterior(F.col("likelihood"))).checkpoint()

    def sums(by: str) -> DataFrame:
        return evidence.groupBy(by).agg(F.array(*[F.sum(F.get("own", F.lit(i))) for i in range(n)]).alias(f"by_{by}"))

    total = evidence.agg(*[F.sum(F.get("own", F.lit(i))) for i in range(n)]).first()
    everywhere = [((x or 0) + 1) / (sum(y or 0 for y in total) + n) for x in total]
    # declarations and suffixes are few; hosts may be many, so Spark picks that join by size
    joined = evidence.join(sums("declared"), "declared").join(sums("suffix"), "suffix").join(sums("host"), "host")

    def at(name: str, i: int) -> Column:
        return F.get(F.col(name), F.lit(i))

    def others(name: str, i: int) -> Column:
        return F.greatest(at(name, i) - at("own", i), F.lit(0.0))

    def size(name: str) -> Column:
        return sum((others(name, i) for i in range(n)), F.lit(0.0))

    joined = joined.select("*", size("by_suffix").alias("n_suffix"), size("by_host").alias("n_host"))
    joined = joined.withColumn("near", F.array(*[
        (others("by_suffix", i) + SUFFIX_WEIGHT * everywhere[i]) / (F.col("n_suffix") + SUFFIX_WEIGHT) for i in range(n)]))
    weights = [at("likelihood", i)
               + F.log((others("by_host", i) + HOST_WEIGHT * at("near", i)) / (F.col("n_host") + HOST_WEIGHT))
               + F.log((others("by_declared", i) + DECLARED_WEIGHT * everywhere[i]) / (total[i] or 0.0) if total[i] else F.lit(1.0))
               for i in range(n)]
    names = F.array(*map(F.lit, langs))
    fused = joined.withColumn("probabilities", _posterior(F.array(*weights)))
    best = F.array_max("probabilities")
    return fused.select(
        "page_id", F.get(names, F.array_position("probabilities", best).cast("int") - 1).alias("lang"), best.alias("probability"),
        F.nullif("declared", F.lit("")).alias("declared"),
        F.get(names, F.array_position("own", F.array_max("own")).cast("int") - 1).alias("text_lang"),
        F.map_from_arrays(names, "probabilities").alias("probabilities"))
