"""The corpus operators with production parameters, each over its whole table below a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from contrail.llm import (decontamination, exact_dedup, filter_audit, language_id, language_model, packing, pieces,
                          quality_classifier, quality_rules, simhash_dedup, suffix_dedup, url_rules)
from contrail.llm.rows import ROW, number_rows

#: The example lists of the pages table: a host and the start of a path.
URL_RULES = (("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"),
             ("allow", "com/fr/"), ("block", "com/de/"))


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """For every document, which of the documents with the same text stays."""
    docs = number_rows(_table(spark, base, "documents"))
    return exact_dedup.duplicate_groups(docs, digest_all=True).drop(ROW)


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash_dedup.near_duplicates(number_rows(_table(spark, base, "documents"))).drop(ROW, "kept")


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, base, "documents"))


def rule_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Text counts of every document and the verdict of the voting rules."""
    return quality_rules.judge(_table(spark, base, "documents"))


def repeated_passages(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document stands earlier in the corpus, and a digest of what stays."""
    return suffix_dedup.summarise_repeats(_table(spark, base, "documents"))


def url_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Allow or block for the address of every page."""
    return url_rules.filter_urls(_table(spark, base, "pages"), URL_RULES)


def text_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones."""
    return quality_classifier.score_quality(_table(spark, base, "documents"), _table(spark, base, "labels"))


def page_languages(spark: SparkSession, base: str) -> DataFrame:
    """Language of every page from its text, markup and address."""
    return language_id.identify_languages(_table(spark, base, "pages"), _table(spark, base, "documents"))


def piece_segmentations(spark: SparkSession, base: str) -> DataFrame:
    """The three best segmentations of every document, and whether the best one restores it."""
    return pieces.summarise_segmentations(_table(spark, base, "documents"))


def text_probabilities(spark: SparkSession, base: str) -> DataFrame:
    """Log probability of every document under the word model and under plain word counts."""
    return language_model.score_texts(_table(spark, base, "documents"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """How much of every document stands in benchmark items, and in which."""
    return decontamination.summarise_contamination(_table(spark, base, "documents"), _table(spark, base, "benchmark"))


def filter_orders(spark: SparkSession, base: str) -> DataFrame:
    """What each text filter removes at every step of every order, by language."""
    return filter_audit.audit_filters(_table(spark, base, "documents"), _table(spark, base, "labels"))
