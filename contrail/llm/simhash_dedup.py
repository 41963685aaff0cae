"""SimHash near-duplicates, compared only where both texts reach the same anchor point.

Two fingerprints of 64 bits that differ in at most three differ in at most one
within the first or the second half. The anchors of a half are the words of the
Hamming code over 31 of its bits: every value lies within one bit of exactly one
anchor, its home (covering radius 1). A fingerprint is therefore sent to all
anchors within two bits (radius 1 plus threshold 1), 16 at most, and a partner
is sure to stand at its home. All 64 bits decide in the end, so no link is lost
and none is wrong.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.components import connected
from contrail.llm.rows import ROW, keep_rows, number_rows, text_or_empty, utf8
from contrail.session import checkpoint_root

SHINGLE_WORDS = 3
MAX_BITS = 3
HASH_SEED = 42
LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))
#: Runs of an anchor up to this many fingerprints are compared shift by shift, larger ones outwards.
SHORT_RUN = 32

#: For each 16 bits, the xor of the places (from 1) of its set bits: the code's syndrome.
_PLACES = np.zeros(65536, np.uint8)
for _bit in range(16):
    _PLACES ^= np.where(np.arange(65536) >> _bit & 1, _bit + 1, 0).astype(np.uint8)
_PARITY = (np.bitwise_count(np.arange(65536, dtype=np.uint32)) & 1).astype(np.uint8)
#: For each syndrome, the bits to flip to reach every anchor within two bits; the home comes first.
_FLIPS = np.array([[0] * 16] + [
    [1 << s - 1] + [1 << i - 1 | 1 << (i ^ s) - 1 for i in range(1, 32) if 0 < i < (i ^ s)] for s in range(1, 32)], np.int64)


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of the lower-cased words' shingles; fewer words count as one shingle, none gives 0."""
    words = text.translate(LOWER).split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.array([xxhash.xxh64_intdigest(b" ".join(r), seed=HASH_SEED) for r in runs], "<u8")
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65536):
        part = hashes[at:at + 65536]
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def anchors(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For uint64 fingerprints: the keys of all anchors to visit, and the place of each one's print."""
    keys, owners = [], []
    for half in (0, 1):
        x = (prints >> np.uint64(32 * half) & np.uint64(0x7FFFFFFF)).astype(np.int64)
        low, high = x & 0xFFFF, x >> 16
        # places 17 to 31 are 16 more than those of the upper bits: 16 counts once per set bit
        syndrome = _PLACES[low] ^ _PLACES[high] ^ (_PARITY[high] << 4)
        reach = x[:, None] ^ _FLIPS[syndrome]
        used = (syndrome != 0)[:, None] | (np.arange(16) == 0)
        keys.append((reach | half << 31)[used])
        owners.append(np.broadcast_to(np.arange(len(x))[:, None], reach.shape)[used])
    return np.concatenate(keys), np.concatenate(owners)


def _visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = batch["print"].to_numpy(zero_copy_only=False)
        for at in range(0, len(prints), 65536):
            keys, owners = anchors(prints[at:at + 65536].view(np.uint64))
            yield pa.RecordBatch.from_pydict({"anchor": keys, "print": prints[at:at + 65536][owners]})


def _outward(prints: np.ndarray, max_bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that join all close prints of one anchor: each print is reached once, not from every partner."""
    rest = prints
    while rest.size:
        edge, rest = [rest[0]], rest[1:]
        while edge and rest.size:
            start = edge.pop()
            near = np.bitwise_count(rest ^ start) <= max_bits
            if near.any():
                found, rest = rest[near], rest[~near]
                edge.extend(found)
                yield np.full(len(found), start), found


def _compare(max_bits: int):
    def links(keys: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        sizes = np.diff(np.r_[starts, len(keys)])
        out = [pair for i in np.flatnonzero(sizes > SHORT_RUN)
               for pair in _outward(prints[starts[i]:starts[i] + sizes[i]], max_bits)]
        short = np.repeat((sizes > 1) & (sizes <= SHORT_RUN), sizes)
        keys, prints = keys[short], prints[short]
        for shift in range(1, SHORT_RUN):
            same = np.flatnonzero(keys[shift:] == keys[:-shift])
            if not same.size:
                break
            a, b = prints[same], prints[same + shift]
            near = np.bitwise_count(a ^ b) <= max_bits
            out.append((a[near], b[near]))
        a, b = (np.concatenate([p[i] for p in out]) if out else np.zeros(0, np.uint64) for i in (0, 1))
        return pa.RecordBatch.from_pydict({"a": a.view(np.int64), "b": b.view(np.int64)})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Batches come sorted by anchor; the last anchor of a batch waits for the next one."""
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for batch in batches:
            if not batch.num_rows:
                continue
            keys = batch["anchor"].to_numpy()
            prints = batch["print"].to_numpy().view(np.uint64)
            cut = int(np.searchsorted(keys, keys[-1]))
            if held and (cut or held[0][0][0] != keys[-1]):
                held.append((keys[:cut], prints[:cut]))
                yield links(*(np.concatenate([h[i] for h in held]) for i in (0, 1)))
                held = []
            elif cut:
                yield links(keys[:cut], prints[:cut])
            held.append((keys[cut:], prints[cut:]))
        if held:
            yield links(*(np.concatenate([h[i] for h in held]) for i in (0, 1)))

    return compare


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """One row per row of numbered ``docs``: __row, doc_id, fingerprint, component_id, kept.

    Rows whose fingerprints differ in at most three bits are linked, directly or
    through others; component_id is the least doc_id of such a group and kept
    marks one row of it (null ids come last). Null and empty texts have
    fingerprint 0. Equal fingerprints are one point, so copies are never paired;
    what one task holds of an anchor is 8 bytes per different fingerprint.
    """
    checkpoint_root(docs.sparkSession)

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t, shingle) for t in utf8(batch["text"])], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch[ROW], batch["doc_id"], pa.array(found)], [ROW, "doc_id", "print"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = (docs.select(ROW, "doc_id", text_or_empty().alias("text"))
            .mapInArrow(prints, f"{ROW} long, doc_id {kind}, print long").checkpoint())
    visits = rows.select("print").distinct().mapInArrow(_visit, "anchor long, print long")
    links = visits.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compare(MAX_BITS), "a long, b long")
    roots = connected(links.distinct()).withColumnRenamed("node", "print")
    placed = rows.join(roots, "print", "left").withColumn("root", F.coalesce("root", "print"))
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW)).alias("first")
    groups = placed.groupBy("root").agg(first).checkpoint()  # on its own, so that Spark can split a large group in the join
    return placed.join(groups, "root").select(
        ROW, "doc_id", F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"), (F.col(f"first.{ROW}") == F.col(ROW)).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, all columns as they were."""
    numbered = number_rows(docs)
    return keep_rows(numbered, near_duplicates(numbered).filter("kept"))
