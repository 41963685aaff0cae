"""Text probabilities under a hierarchical Pitman-Yor model of words.

Each word is drawn in the restaurant of the word before it. The parent of that
restaurant is the one of the last letter of the word before; these share one
parent, which is drawn from a base that keeps most of its weight for words never
seen. In a word's restaurant each dish has one table, as in interpolated
Kneser-Ney smoothing. Above, who sits where is not known: the numbers of tables
are sampled by Gibbs sweeps over Chinese-restaurant seatings, and the predictive
probabilities of the sweeps are averaged.

Documents are handled in blocks. A block sends the count of each pair of words to
the bucket of the pair. It gets back the count in all blocks, and whether it is
the one that reports the pair: each pair is a customer of the letter's restaurant
once. Then it sends what it has of each (word, letter) to the bucket of the word
and gets back one probability for each. Traffic follows the different pairs of a
block, not its length, and pairs with a frequent word spread over all buckets. A
sweep reads the totals of the sweep before, of which there are a few numbers per
letter; apart from these, all that concerns a word is in one bucket.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.rows import ROW, number_rows, text_or_empty, utf8
from contrail.llm.simhash_dedup import LOWER
from contrail.session import checkpoint_root

CONTEXTS = 32
BLOCK_BITS = 11
BLOCKS_PER_BUCKET = 4
SWEEPS, BURN_IN = 4, 1
WORD_DISCOUNT, WORD_STRENGTH = 0.7, 1.0
DISCOUNT, STRENGTH = 0.8, 10.0
ROOT_DISCOUNT, ROOT_STRENGTH = 0.7, 10.0
#: Base weight of all unseen words together; the seen ones share the rest.
UNSEEN = 0.9
END = xxhash.xxh3_64_intdigest(b" end ")  # no word has a space


#: Odd, so that different words before a word give different pairs.
PAIR = np.uint64(0x9E3779B97F4A7C15)


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Per token of the texts, ends included: key, word before and pair; and the tokens of each text.

    The key is the word's hash with the last letter of the word before in the
    lowest 5 bits. A text's first word comes after an end.
    """
    hashes, letters, sizes = [], [], []
    for text in texts:
        words = text.translate(LOWER).split()
        hashes += [*map(xxhash.xxh3_64_intdigest, words), END]
        letters += [0, *[w[-1] & 31 for w in words]]
        sizes.append(len(words) + 1)
    word = np.array(hashes, np.uint64)
    before = np.roll(word, 1)
    return word & ~np.uint64(CONTEXTS - 1) | np.array(letters, np.uint64), before, before * PAIR + word, np.array(sizes, np.int64)


def _pack(numbers: np.ndarray) -> bytes:
    """Numbers from 0 up, in as few bytes each as the largest needs, compressed; the first byte is that width."""
    small = numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))
    return bytes([small.itemsize]) + zlib.compress(small.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed[1:]), f"u{packed[0]}").astype(np.int64)


def _cuts(keys: np.ndarray, buckets: int) -> np.ndarray:
    """Where each bucket's share of sorted keys starts, and the end."""
    owner = (keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
    return np.searchsorted(owner, np.arange(buckets + 1, dtype=np.uint64))


def _deal(block: int, keys: np.ndarray, counts: np.ndarray, buckets: int) -> dict[str, pa.Array]:
    """A row for each bucket that has some of a block's sorted keys; ``counts`` has a column per key."""
    cuts = _cuts(keys, buckets)
    used = np.flatnonzero(np.diff(cuts))
    return {"bucket": pa.array(used, pa.int32()), "block": pa.array([block] * len(used), pa.int64()),
            "keys": pa.array([keys[cuts[i]:cuts[i + 1]].tobytes() for i in used], pa.binary()),
            "counts": pa.array([_pack(counts[:, cuts[i]:cuts[i + 1]]) for i in used], pa.binary())}


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, list[bytes], list[bool]]]:
    """Number, texts and training marks of each block; its rows follow each other."""
    now, texts, train = -1, [], []
    for batch in batches:
        for block, learn, text in zip(batch["block"].to_pylist(), batch["train"].to_pylist(), utf8(batch["text"])):
            if block != now and texts:
                yield now, texts, train
                texts, train = [], []
            now = block
            texts.append(text)
            train.append(learn)
    if texts:
        yield now, texts, train


def _count_pairs(buckets: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, texts, train in _blocks(batches):
            _, _, pairs, sizes = tokens(texts)
            keys, place = np.unique(pairs, return_inverse=True)
            yield pa.RecordBatch.from_pydict(_deal(block, keys, np.bincount(place, np.repeat(train, sizes), len(keys))[None], buckets))
    return count


def _merge_pairs(table: pa.Table) -> pa.Table:
    """For each block and pair that it sent, twice the count in all blocks, plus 1 in the first block that learns from it."""
    table = table.sort_by("block")
    sent = [np.frombuffer(k, np.uint64) for k in table["keys"].to_pylist()]
    keys, place = np.unique(np.concatenate(sent), return_inverse=True)
    counts = np.concatenate([_unpack(c) for c in table["counts"].to_pylist()])
    totals = 2 * np.bincount(place, counts, len(keys)).astype(np.int64)[place]
    learnt = np.flatnonzero(counts)
    totals[learnt[np.unique(place[learnt], return_index=True)[1]]] += 1
    ends = np.cumsum([0, *map(len, sent)])
    return pa.table({"block": table["block"], "bucket": table["bucket"],
                     "pairs": pa.array([_pack(totals[a:b]) for a, b in zip(ends, ends[1:])], pa.binary())})


def _pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of a block's texts in one piece, one text a line."""
    for block, texts, train in _blocks(batches):
        lines = b"\n".join(b" ".join(t.translate(LOWER).split()) for t in texts)
        yield pa.RecordBatch.from_pydict({"block": pa.array([block], pa.int64()), "lines": pa.array([zlib.compress(lines)], pa.binary()),
                                          "train": pa.array([bytes(train)], pa.binary())})


def _count_words(buckets: int):
    """Three counts per key of a block: in training texts, pairs that the block reports, and those after the word.

    The last stands at the first key of the word.
    """
    def count(block: pa.Table, answer: pa.Table) -> pa.Table:
        texts = zlib.decompress(block["lines"][0].as_py()).split(b"\n")
        found, before, pairs, sizes = tokens(texts)
        keys, place = np.unique(found, return_inverse=True)
        one_of_pair = np.unique(pairs, return_index=True)[1]
        reported = one_of_pair[_joined(answer.sort_by("bucket")["pairs"], _unpack) & 1 > 0]
        after = np.searchsorted(keys >> np.uint64(5), before[reported] >> np.uint64(5))
        return pa.table(_deal(block["block"][0].as_py(), keys, np.stack([
            np.bincount(place, np.repeat(np.frombuffer(block["train"][0].as_py(), np.uint8), sizes), len(keys)),
            np.bincount(place[reported], minlength=len(keys)), np.bincount(after, minlength=len(keys))]), buckets))
    return count


def _joined(column: pa.ChunkedArray, read) -> np.ndarray:
    """The numbers of all rows in one array."""
    return np.concatenate([np.zeros(0, np.int64), *map(read, column.drop_null().to_pylist())])


def _merge_bucket(table: pa.Table) -> pa.Table:
    """The bucket's different keys with their counts, and for each block the steps between the places of its keys."""
    sent = [np.frombuffer(k, np.uint64) for k in table["keys"].to_pylist()]
    keys, place = np.unique(np.concatenate(sent), return_inverse=True)
    counts = np.concatenate([_unpack(c).reshape(3, -1) for c in table["counts"].to_pylist()], axis=1)
    learnt, customers, after = (np.bincount(place, c, len(keys)) for c in counts)
    ends = np.cumsum([0, *map(len, sent)])
    places = [_pack(np.diff(place[a:b], prepend=0)) for a, b in zip(ends, ends[1:])]
    return pa.table({
        "bucket": pa.array([table["bucket"][0].as_py()], pa.int32()), "keys": pa.array([keys.tobytes()], pa.binary()),
        "counts": pa.array([_pack(customers)], pa.binary()), "learnt": pa.array([_pack(learnt)], pa.binary()),
        "after": pa.array([_pack(after)], pa.binary()),
        "blocks": pa.array([table["block"].to_pylist()], pa.list_(pa.int64())), "places": pa.array([places], pa.list_(pa.binary()))})


def seat(customers: np.ndarray, fresh: np.ndarray, discount: float, rng: np.random.Generator) -> np.ndarray:
    """Tables taken by each dish's customers, who come one after another; ``fresh`` weighs a new table.

    The first customer takes a table. Later ones come in groups of an eighth of
    those seated, within which the chance of a new table hardly moves.
    """
    tables = np.minimum(customers, 1)
    seated, open_ = tables.copy(), np.flatnonzero(customers > 1)
    while open_.size:
        group = np.minimum(np.maximum(seated[open_] >> 3, 1), customers[open_] - seated[open_])
        chance = fresh[open_] / (fresh[open_] + seated[open_] - discount * tables[open_])
        tables[open_] += rng.binomial(group, chance)
        seated[open_] += group
        open_ = open_[seated[open_] < customers[open_]]
    return tables


def sweeps(keys: np.ndarray, counts: np.ndarray, totals: list[np.ndarray], seed: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(tables, predictive probability) of each key after each sweep.

    ``totals`` has a row per sweep: customers per context, tables per context,
    and the number of different words. The same seed gives the same seatings.
    """
    context = (keys & np.uint64(CONTEXTS - 1)).astype(int)
    words = keys >> np.uint64(5)
    word = np.cumsum(np.r_[False, words[1:] != words[:-1]]) if len(keys) else context
    tables, rng = np.minimum(counts, 1), np.random.default_rng(seed)
    for customers, taken, different in (np.split(t, [CONTEXTS, 2 * CONTEXTS]) for t in totals):
        vocabulary, parent = different[0], taken.sum()
        spare = (ROOT_STRENGTH + ROOT_DISCOUNT * vocabulary) / (ROOT_STRENGTH + parent)
        back = (STRENGTH + DISCOUNT * taken) / (STRENGTH + customers)

        def root() -> np.ndarray:
            sent = np.bincount(word, tables)
            known = (sent - ROOT_DISCOUNT) / (ROOT_STRENGTH + parent) + spare * (1 - UNSEEN) / max(vocabulary, 1)
            return np.where(sent > 0, known, spare * UNSEEN)[word]

        tables = seat(counts, (STRENGTH + DISCOUNT * taken)[context] * root(), DISCOUNT, rng)
        yield tables, (counts - DISCOUNT * tables) / (STRENGTH + customers)[context] + back[context] * root()


def _sums(totals: list[np.ndarray]):
    """Per bucket the totals after the given sweeps, and at the end the number of training tokens."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for bucket, k, c, n in zip(*(batch[n].to_pylist() for n in ("bucket", "keys", "counts", "learnt"))):
                keys, counts = np.frombuffer(k, np.uint64), _unpack(c)
                tables = np.minimum(counts, 1)
                for tables, _ in sweeps(keys, counts, totals, bucket):
                    pass
                context = (keys & np.uint64(CONTEXTS - 1)).astype(int)
                different = len(np.unique(keys[counts > 0] >> np.uint64(5)))
                out = np.r_[np.bincount(context, counts, CONTEXTS), np.bincount(context, tables, CONTEXTS), different, _unpack(n).sum()]
                yield pa.RecordBatch.from_pydict({"i": np.arange(len(out)), "n": out.astype(float)})
    return add


def _answers(totals: list[np.ndarray]):
    """For each block of a bucket: the probability of each key it sent, and per word its count and the different words after it."""
    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                bucket, k, c, n, f, blocks, places = (
                    batch[n][row].as_py() for n in ("bucket", "keys", "counts", "learnt", "after", "blocks", "places"))
                keys, counts = np.frombuffer(k, np.uint64), _unpack(c)
                chances = [p for _, p in sweeps(keys, counts, totals, bucket)][BURN_IN:]
                mean = (sum(chances) / len(chances)).astype(np.float32)
                word = np.unique(keys >> np.uint64(5), return_inverse=True)[1]
                known, after = np.bincount(word, _unpack(n)), np.bincount(word, _unpack(f))
                for block, p in zip(blocks, places):
                    at = np.cumsum(_unpack(p))
                    words = np.unique(word[at])
                    yield pa.RecordBatch.from_pydict({
                        "block": pa.array([block], pa.int64()), "bucket": pa.array([bucket], pa.int32()),
                        "pairs": pa.array([None], pa.binary()), "chances": pa.array([mean[at].tobytes()], pa.binary()),
                        "known": pa.array([_pack(known[words])], pa.binary()), "after": pa.array([_pack(after[words])], pa.binary())})
    return answer


def score_texts(docs: DataFrame, fold: str = "pmod(crc32(cast(doc_id as string)), 10) = 0") -> DataFrame:
    """Per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score (log10).

    Rows for which the SQL expression ``fold`` holds are held out; a null doc_id
    is not. Null texts count as empty: their end is their only token. base_score
    comes from word counts with 0.1 added; score is the model's. Perplexity is
    ``pow(10, -sum(score) / sum(n_tokens))``. Without any training text all
    words are unseen.
    """
    checkpoint_root(docs.sparkSession)
    rows = number_rows(docs).select(
        "doc_id", F.shiftright(ROW, BLOCK_BITS).alias("block"), text_or_empty().alias("text"),
        (~F.coalesce(F.expr(fold), F.lit(False))).alias("train"))
    buckets = rows.select("block").distinct().count() // BLOCKS_PER_BUCKET + 1
    texts, sent = rows.select("block", "train", "text"), "bucket int, block long, keys binary, counts binary"
    pairs = texts.mapInArrow(_count_pairs(buckets), sent).groupBy("bucket").applyInArrow(
        _merge_pairs, "block long, bucket int, pairs binary").checkpoint()
    counted = texts.mapInArrow(_pack_texts, "block long, lines binary, train binary").groupBy("block").cogroup(
        pairs.groupBy("block")).applyInArrow(_count_words(buckets), sent)
    state = counted.groupBy("bucket").applyInArrow(
        _merge_bucket, "bucket int, keys binary, counts binary, learnt binary, after binary, blocks array<long>, places array<binary>").checkpoint()
    totals: list[np.ndarray] = []
    for _ in range(SWEEPS):
        found = state.select("bucket", "keys", "counts", "learnt").mapInArrow(_sums(totals), "i long, n double").groupBy("i").agg(F.sum("n").alias("n")).collect()
        now = np.zeros(2 * CONTEXTS + 2)
        for r in found:
            now[r["i"]] = r["n"]
        totals.append(now)
    n_words, n_train = map(int, totals[0][-2:])
    answers = state.mapInArrow(_answers(totals), "block long, bucket int, pairs binary, chances binary, known binary, after binary")
    answers = answers.unionByName(pairs, allowMissingColumns=True)

    def score(block: pa.Table, answer: pa.Table) -> pa.Table:
        answer = answer.sort_by("bucket")
        found, _, both, sizes = tokens(utf8(block["text"].combine_chunks()))
        keys, place = np.unique(found, return_inverse=True)
        word = np.unique(keys >> np.uint64(5), return_inverse=True)[1][place]
        context = np.roll(word, 1)
        count = _joined(answer["known"], _unpack)
        known, seated = count[word], count[context]
        spare = WORD_STRENGTH + WORD_DISCOUNT * _joined(answer["after"], _unpack)[context]
        pair = (_joined(answer["pairs"], _unpack) >> 1)[np.unique(both, return_inverse=True)[1]]
        parent = _joined(answer["chances"], lambda p: np.frombuffer(p, np.float32))[place]
        logs = np.log10((np.maximum(pair - WORD_DISCOUNT, 0) + spare * parent) / (WORD_STRENGTH + seated))
        base = np.log10((known + 0.1) / (n_train + 0.1 * (n_words + 1)))
        owner = np.repeat(np.arange(len(sizes)), sizes)

        def per_doc(values: np.ndarray) -> np.ndarray:
            return np.bincount(owner, values, len(sizes))

        return pa.table({
            "doc_id": block["doc_id"], "held_out": pa.array([not t for t in block["train"].to_pylist()], pa.bool_()), "n_tokens": sizes,
            "n_known": per_doc(known > 0).astype(np.int64), "train_tokens": np.full(len(sizes), n_train),
            "base_score": per_doc(base), "score": per_doc(logs)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        score, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
