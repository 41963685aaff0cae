"""Passages of benchmark items in documents, found through an FM-index of each shard of the corpus.

A shard is a few megabytes of texts in the order in which a task reads them, so
no text is moved. Its words are numbered by the vocabulary of the test phrases;
all other words are one separator, which no phrase crosses. Then

1. the suffixes of this sequence are sorted by prefix doubling,
2. the words before them go into a wavelet tree, which counts any word before any place,
3. all phrases are searched backwards at once, one word a step,
4. occurrences walk back to the next sampled suffix, which tells their place,
5. overlapping occurrences are merged into the spans to remove.

Words are compared by 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.rows import ROW, number_rows, text_or_empty, utf8

WINDOW = 10
#: Bytes of text that are indexed together, unless one text is longer.
SHARD_BYTES = 4_000_000
#: Words in an index: two ranks and a place must fit in 64 bits.
INDEX_WORDS = 1 << 20
#: Every so many places of an index, the place of the suffix is kept.
SAMPLED = 8
#: Bytes of benchmark texts that are sent out and searched at a time.
PHRASE_BYTES = 4_000_000
#: Longer words are hashed one by one.
_LONG = 256
_ODD = np.uint64(0x9E3779B97F4A7C15)
_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def _letters() -> np.ndarray:
    """For each byte its lower case, or 0 if it is no part of a word: digits, letters and all beyond ASCII are."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    for first, stop in ((0, 48), (58, 65), (91, 97), (123, 128)):
        table[first:stop] = 0
    return table


_LETTERS = _letters()


def hash_words(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and hash of every word of a UTF-8 text; A-Z count as a-z."""
    letters = np.zeros(len(text) + 8, np.uint8)
    np.take(_LETTERS, np.frombuffer(text, np.uint8), out=letters[:len(text)])
    inside = letters != 0
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    edges = np.r_[0, edges] if len(text) and inside[0] else edges
    starts, ends = edges[::2], edges[1::2]
    lengths = ends - starts
    eights = np.ndarray((len(text) + 1,), "<u8", letters, strides=(1,))
    hashes = lengths.astype(np.uint64) * _ODD
    live = np.flatnonzero(lengths <= _LONG)
    for at in range(0, _LONG, 8):
        live = live[lengths[live] > at]
        if not len(live):
            break
        part = eights[starts[live] + at] & _MASKS[np.minimum(lengths[live] - at, 8)]
        mixed = (hashes[live] ^ part) * _ODD
        hashes[live] = mixed ^ (mixed >> np.uint64(29))
    for i in np.flatnonzero(lengths > _LONG):
        hashes[i] = xxhash.xxh3_64_intdigest(letters[starts[i]:ends[i]].tobytes())
    return starts, ends, hashes


@dataclass(frozen=True)
class Phrases:
    """Different phrases of a benchmark and the items that they stand in.

    ``words`` are the sorted hashes of the vocabulary; word i has the number i + 1.
    A row of ``steps`` is a phrase from its last word to its first, then zeros.
    Phrase i stands in ``items[owners[first[i]:first[i + 1]]]``.
    """

    words: np.ndarray
    steps: np.ndarray
    first: np.ndarray
    owners: np.ndarray
    items: list[str | None]

    @staticmethod
    def of(rows: list[tuple[str | None, str | None]], window: int) -> Phrases:
        """All runs of ``window`` words of (item id, text) rows; a shorter text is one phrase."""
        hashed = [hash_words((text or "").encode())[2] for _, text in rows]
        words = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashed]))
        found, owner = [np.zeros((0, window), np.int32)], [np.zeros(0, np.int64)]
        for i, item in enumerate(hashed):
            numbers = (np.searchsorted(words, item) + 1).astype(np.int32)[::-1]
            if len(numbers):
                numbers = np.r_[numbers, np.zeros(max(0, window - len(numbers)), np.int32)]
                found.append(np.lib.stride_tricks.sliding_window_view(numbers, window))
                owner.append(np.full(len(found[-1]), i))
        steps, phrase = np.unique(np.concatenate(found), axis=0, return_inverse=True)
        pairs = np.unique(np.stack([phrase.ravel(), np.concatenate(owner)], axis=1), axis=0)
        return Phrases(words, steps, np.searchsorted(pairs[:, 0], np.arange(len(steps) + 1)), pairs[:, 1],
                       [item for item, _ in rows])


class Bits:
    """A bit vector that counts the ones before any place."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) >> 6) + 1 << 6, bool)
        padded[:len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view("<u8")
        self.before = np.r_[0, np.cumsum(np.bitwise_count(self.words), dtype=np.int64)]

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool)

    def rank(self, at: np.ndarray) -> np.ndarray:
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at >> 6] + np.bitwise_count(self.words[at >> 6] & below)


class WaveletTree:
    """Counts any symbol before any place of a sequence, a bit of the symbol at a time."""

    def __init__(self, symbols: np.ndarray, width: int):
        self.levels: list[tuple[int, Bits, int]] = []
        for bit in reversed(range(width)):
            ones = (symbols >> bit & 1).astype(bool)
            self.levels.append((bit, Bits(ones), len(ones) - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        self.first = np.zeros(1 << width, np.int64)  # where a symbol's run starts below the last level
        starts = np.flatnonzero(np.r_[True, symbols[1:] != symbols[:-1]])
        self.first[symbols[starts]] = starts

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol, which must occur, stands before its place."""
        for bit, ones, zeros in self.levels:
            up = ones.rank(at)
            at = np.where(symbols >> bit & 1, zeros + up, at - up)
        return at - self.first[symbols]

    def symbol_and_rank(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol at each place, and how often it stands before."""
        symbols = np.zeros(len(at), np.int64)
        for bit, ones, zeros in self.levels:
            one, up = ones.get(at), ones.rank(at)
            symbols |= one.astype(np.int64) << bit
            at = np.where(one, zeros + up, at - up)
        return symbols, at - self.first[symbols]


def sort_suffixes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Places of all suffixes in sorted order; each ends at its first 0, and equal ones keep their order."""
    n = len(symbols)
    place_bits = np.uint64(n.bit_length())
    places = np.arange(n, dtype=np.uint64)
    zeros = np.flatnonzero(symbols == 0)
    left = np.r_[zeros, n][np.searchsorted(zeros, np.arange(n))] - np.arange(n)  # symbols up to the next 0
    depth = (64 - int(place_bits)) // width
    key = np.zeros(n, np.uint64)
    for i in range(min(depth, n)):
        key <<= np.uint64(width)
        key[:n - i] |= np.where(left[:n - i] > i, symbols[i:], 0).astype(np.uint64)
    while True:
        ordered = np.sort(key << place_bits | places)
        order = (ordered & (np.uint64(1) << place_bits) - np.uint64(1)).astype(np.int64)
        ordered >>= place_bits
        new = np.r_[True, ordered[1:] != ordered[:-1]]
        if depth >= left.max(initial=0) or new.all():
            return order
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(new)
        after = np.zeros(n, np.uint64)
        more = np.flatnonzero(left > depth)
        after[more] = rank[more + depth]
        key = rank << place_bits | after
        depth *= 2


class FmIndex:
    """Search of a sequence of numbered words, in which 0 separates runs."""

    def __init__(self, symbols: np.ndarray, width: int):
        order = sort_suffixes(symbols, width)
        self.tree = WaveletTree(symbols[order - 1], width)
        counts = np.bincount(symbols, minlength=1 << width)
        self.counts, self.starts = counts, np.cumsum(counts) - counts
        sampled = (order % SAMPLED == 0) | (symbols[order - 1] == 0)  # no step leads across a separator
        self.sampled, self.places = Bits(sampled), order[sampled]

    def search(self, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last suffix (excluded) that each phrase starts."""
        low, high = np.zeros(len(steps), np.int64), np.full(len(steps), self.counts.sum())
        live = np.arange(len(steps))
        for step in steps.T.astype(np.int64):
            live = live[step[live] > 0]
            known = self.counts[step[live]] > 0
            high[live[~known]] = low[live[~known]]
            live = live[known]
            word = step[live]
            low[live] = self.starts[word] + self.tree.rank(word, low[live])
            high[live] = self.starts[word] + self.tree.rank(word, high[live])
            live = live[high[live] > low[live]]
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """The places of suffixes given by their rank."""
        out = np.empty(len(rows), np.int64)
        live = np.arange(len(rows))
        for steps in count():
            known = self.sampled.get(rows)
            out[live[known]] = self.places[self.sampled.rank(rows[known])] + steps
            live, rows = live[~known], rows[~known]
            if not len(live):
                return out
            symbols, ranks = self.tree.symbol_and_rank(rows)
            rows = self.starts[symbols] + ranks


def find_phrases(words: np.ndarray, texts: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """(phrase, number of its first word) of every occurrence; ``texts`` has the text of each word."""
    at = np.searchsorted(phrases.words, words)
    known = np.flatnonzero(phrases.words[np.minimum(at, len(phrases.words) - 1)] == words) if len(phrases.words) else at[:0]
    if not len(known):
        return known, known
    after_gap = np.r_[True, (np.diff(known) > 1) | (np.diff(texts[known]) > 0)]
    places = np.arange(len(known)) + np.cumsum(after_gap)
    symbols, word_at = np.zeros(places[-1] + 2, np.int64), np.zeros(places[-1] + 2, np.int64)
    symbols[places], word_at[places] = at[known] + 1, known
    index = FmIndex(symbols, len(phrases.words).bit_length())
    low, high = index.search(phrases.steps)
    sizes = np.maximum(high - low, 0)
    rows = np.repeat(low - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    return np.repeat(np.arange(len(sizes)), sizes), word_at[index.locate(rows)]


def search_shard(texts: list[bytes], phrases: Phrases) -> list[tuple[int, int, list[str], list[dict[str, int]]]]:
    """For each text: words, words within any phrase, ids of the items found, and merged spans in bytes."""
    starts, ends, hashes = hash_words(b"\0".join(texts))
    first_byte = np.cumsum([0, *(len(t) + 1 for t in texts)])
    text_of = np.searchsorted(first_byte, starts, "right") - 1
    lengths = np.count_nonzero(phrases.steps, axis=1)
    overlap = phrases.steps.shape[1] - 1
    change = np.zeros(len(starts) + 1, np.int64)
    found = []
    for at in range(0, max(1, len(starts) - overlap), INDEX_WORDS - overlap):
        part = slice(at, at + INDEX_WORDS)
        phrase, word = find_phrases(hashes[part], text_of[part], phrases)
        word = word + at
        change += np.bincount(word, minlength=len(change))
        change -= np.bincount(word + lengths[phrase], minlength=len(change))
        found.append(np.unique(text_of[word] * len(lengths) + phrase))
    hit = np.cumsum(change)[:-1] > 0
    n_words, n_hit = (np.bincount(text_of[x], minlength=len(texts)).tolist() for x in (slice(None), hit))
    items: list[set[int]] = [set() for _ in texts]
    for text, phrase in zip(*(x.tolist() for x in np.divmod(np.unique(np.concatenate(found)), max(1, len(lengths))))):
        items[text].update(phrases.owners[phrases.first[phrase]:phrases.first[phrase + 1]].tolist())
    spans: list[list[dict[str, int]]] = [[] for _ in texts]
    joined = hit[1:] & hit[:-1] & (text_of[1:] == text_of[:-1])
    opens, closes = np.flatnonzero(hit & ~np.r_[False, joined][:len(hit)]), np.flatnonzero(hit & ~np.r_[joined, False][:len(hit)])
    for text, first, last in zip(text_of[opens].tolist(), opens.tolist(), closes.tolist()):
        spans[text].append({"start": int(starts[first] - first_byte[text]), "stop": int(ends[last] - first_byte[text]),
                            "words": last - first + 1, "word": first})
    first_word = np.searchsorted(text_of, np.arange(len(texts)))
    for text, own in enumerate(spans):
        for span in own:
            span["word"] -= int(first_word[text])
    return [(n_words[i], n_hit[i], [phrases.items[k] for k in items[i] if phrases.items[k] is not None], spans[i])
            for i in range(len(texts))]


_SPANS = "array<struct<start: long, stop: long, word: long, words: long>>"
_SPANS_ARROW = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "stop", "word", "words")]))


def _phrase_blocks(benchmark: DataFrame, window: int) -> Iterator[Phrases]:
    """The benchmark's phrases, in blocks of bounded size."""
    rows = benchmark.select(F.col("item_id").cast("string").alias("item"), F.col("text").cast("string").alias("text"))
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // PHRASE_BYTES + 1
    for block in range(blocks):
        yield Phrases.of([tuple(r) for r in rows.filter(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == block).collect()], window)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans of several blocks of phrases as disjoint ones, with the words that they cover."""
    for batch in batches:
        out = []
        for spans in batch["spans"].to_pylist():
            merged: list[dict[str, int]] = []
            for span in sorted(spans, key=lambda s: (s["word"], s["words"])):
                last = merged[-1] if merged else None
                if last and span["word"] <= last["word"] + last["words"]:
                    last["words"] = max(last["words"], span["word"] + span["words"] - last["word"])
                    last["stop"] = max(last["stop"], span["stop"])
                else:
                    merged.append(span)
            out.append(merged)
        names = batch.schema.names
        columns = dict(zip(names, batch.columns)) | {
            "spans": pa.array(out, _SPANS_ARROW), "n_hit": pa.array([sum(s["words"] for s in m) for m in out], pa.int64())}
        yield pa.RecordBatch.from_pydict({n: columns[n] for n in names})


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per row of numbered ``docs``: __row, doc_id, n_words, n_hit, items and spans.

    A phrase is ``window`` words in a row of an item, or all words of a shorter
    one. n_hit counts the words inside any phrase that occurs, ``items`` lists
    the ids (as strings, each once) of the items it stands in, and ``spans`` are
    the merged passages with their place in bytes and in words. Null texts have
    no words; repeated rows are reported each. An item without id marks words
    but is not listed. Other columns are ignored, and an empty benchmark finds
    nothing. Larger benchmarks are searched in blocks, with one pass each.
    """
    context = docs.sparkSession.sparkContext
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"{ROW} long, doc_id {kind}, n_words long, n_hit long, items array<string>, spans {_SPANS}"

    def search(shared) -> DataFrame:
        def report(held: list[pa.RecordBatch]) -> pa.RecordBatch:
            n_words, n_hit, items, spans = zip(*search_shard(
                list(chain.from_iterable(utf8(b["text"]) for b in held)), shared.value))
            table = pa.Table.from_batches([b.select([ROW, "doc_id"]) for b in held]).combine_chunks()
            return pa.RecordBatch.from_arrays(
                [*(table[c].chunk(0) for c in (ROW, "doc_id")), pa.array(n_words, pa.int64()), pa.array(n_hit, pa.int64()),
                 pa.array([sorted(set(i)) for i in items], pa.list_(pa.string())), pa.array(spans, _SPANS_ARROW)],
                [ROW, "doc_id", "n_words", "n_hit", "items", "spans"])

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held, size = [], 0
            for batch in batches:
                for at in range(0, batch.num_rows, 500):
                    held.append(batch.slice(at, 500))
                    size += held[-1]["text"].nbytes
                    if size >= SHARD_BYTES:
                        yield report(held)
                        held, size = [], 0
            if held:
                yield report(held)

        return docs.select(ROW, "doc_id", text_or_empty().alias("text")).mapInArrow(scan, schema)

    found = [search(context.broadcast(phrases)) for phrases in _phrase_blocks(benchmark, window)]
    if len(found) == 1:
        return found[0]
    every = found[0]
    for more in found[1:]:
        every = every.unionAll(more)
    return every.groupBy(ROW).agg(
        F.first("doc_id").alias("doc_id"), F.first("n_words").alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
        F.array_distinct(F.flatten(F.collect_list("items"))).alias("items"),
        F.flatten(F.collect_list("spans")).alias("spans")).mapInArrow(_merge, schema)


def summarise_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: doc_id, n_words, n_hit, n_items, items_sha256, contaminated.

    The digest is of the item ids as sorted strings with commas between them.
    """
    return benchmark_passages(number_rows(docs), benchmark, window).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def cut_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` without the benchmark's passages; all rows and other columns stay as they are."""
    numbered = number_rows(docs)
    spans = benchmark_passages(numbered.select(ROW, "doc_id", "text"), benchmark, window).filter("n_hit > 0").select(
        ROW, F.col("spans").alias("__spans"))
    names = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            for i, own in enumerate(batch["__spans"].to_pylist()):
                if own:
                    text = texts[i].encode()
                    edges = [0, *chain.from_iterable((s["start"], s["stop"]) for s in own), len(text)]
                    texts[i] = b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])).decode()
            batch = batch.select(names)
            yield batch.set_column(names.index("text"), "text", pa.array(texts, pa.string()))

    return numbered.join(spans.hint("shuffle_hash"), ROW, "left").mapInArrow(cut, docs.schema)
