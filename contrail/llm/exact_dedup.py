"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash.

Texts count as equal when they are identical without ASCII white space. The
first scan reduces each text to its length and a hash of its first bytes;
counts per length and prefix tell which texts can have a copy at all. Only
those are hashed in full by the second scan. What passes from scan to scan is
a bitmap of fixed size: two keys that share a bit cost one needless hash and
change no result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.rows import ROW, keep_rows, number_rows, text_or_empty, utf8
from contrail.session import checkpoint_root

WHITE = b" \t\n\x0b\x0c\r"
PREFIX_BYTES = 256
#: Bits per row that bitmap_construct_agg returns.
BUCKET_BITS = 32768


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Length and prefix hash of each text without white space."""
    for batch in batches:
        texts = [t.translate(None, WHITE) for t in utf8(batch["text"])]
        yield pa.RecordBatch.from_pydict({
            "length": pa.array(map(len, texts), pa.int64()),
            "prefix": pa.array([xxhash.xxh3_64_intdigest(t[:PREFIX_BYTES]) >> 1 for t in texts], pa.int64())})


def _candidate_bits(docs: DataFrame, bits: int) -> np.ndarray:
    """A bitmap with a bit for every (length, prefix) that two or more rows share."""
    keys = docs.select(text_or_empty().alias("text")).mapInArrow(_measure, "length long, prefix long")
    by_prefix = keys.groupBy("length", "prefix").agg(F.count("*").alias("n"))
    shared = by_prefix.filter("n > 1").select(((F.col("length") * 1_000_003 + F.col("prefix") % bits) % bits).alias("at"))
    # bitmap positions start at 1
    rows = (shared.groupBy(F.bitmap_bucket_number(F.col("at") + 1).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(F.col("at") + 1)).alias("bits")).collect())
    out = np.zeros(bits // 8, np.uint8)
    for r in rows:
        start = (r["bucket"] - 1) * BUCKET_BITS // 8
        out[start:start + BUCKET_BITS // 8] = np.frombuffer(r["bits"], np.uint8)
    return out


def duplicate_groups(docs: DataFrame, digest_all: bool = False, filter_bits: int = 1 << 26) -> DataFrame:
    """One row per row of numbered ``docs``: __row, doc_id, keep_id, group_size, kept, text_sha256.

    Of equal texts the one with the most code points in its original form stays,
    then the smallest doc_id (null last), then the first row. Null and white
    texts equal the empty text. A text without possible copy is its own group;
    its text_sha256 is null unless ``digest_all``. ``filter_bits`` (a multiple of
    32768) fixes the size of the bitmap that the driver sends out. An empty
    table gives an empty result; other columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(_candidate_bits(docs, filter_bits))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bitmap = shared.value
        for batch in batches:
            out, shares = [], []
            for text in utf8(batch["text"]):
                text = text.translate(None, WHITE)
                prefix = xxhash.xxh3_64_intdigest(text[:PREFIX_BYTES]) >> 1
                at = (len(text) * 1_000_003 + prefix % filter_bits) % filter_bits
                shares.append(bool(bitmap[at >> 3] >> (at & 7) & 1))
                out.append(hashlib.sha256(text).digest() if shares[-1] or digest_all else None)
            yield pa.RecordBatch.from_arrays(
                [batch[ROW], batch["doc_id"], batch["chars"], pa.array(out, pa.binary()), pa.array(shares)],
                [ROW, "doc_id", "chars", "digest", "shares"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = (docs.select(ROW, "doc_id", text_or_empty().alias("text"), F.length(text_or_empty()).alias("chars"))
            .mapInArrow(digest, f"{ROW} long, doc_id {kind}, chars int, digest binary, shares boolean").checkpoint())
    order = F.struct(-F.col("chars"), F.col("doc_id").isNull(), "doc_id", ROW)
    candidates = rows.filter("shares")
    groups = (candidates.groupBy("digest")
              .agg(F.count("*").alias("group_size"), F.min(order).alias("first")).filter("group_size > 1")
              .checkpoint())  # on its own, so that Spark can split a large group of copies in the join
    digest = F.lower(F.hex("digest")).alias("text_sha256")
    grouped = candidates.join(groups, "digest", "left").select(
        ROW, "doc_id",
        F.when(F.col("first").isNull(), F.col("doc_id")).otherwise(F.col("first.doc_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col(f"first.{ROW}") == F.col(ROW), F.lit(True)).alias("kept"), digest)
    # A text that shares its length and prefix with no other takes no part in the grouping.
    return grouped.unionAll(rows.filter("not shares").select(
        ROW, "doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), digest))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns as they were."""
    numbered = number_rows(docs)
    return keep_rows(numbered, duplicate_groups(numbered).filter("kept"))
