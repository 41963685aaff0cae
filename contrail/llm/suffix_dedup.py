"""Remove passages that stand earlier in the corpus, by a distributed merge sort of suffixes.

Every string of ``LENGTH`` bytes has an anchor: the run of ``GRAM`` bytes inside
it with the least hash. Equal strings have equal anchors at equal places, so it
is enough to sort the suffixes that start at anchors, about one byte in thirty.

1. Each block of documents lists its anchors; those seen once in the corpus drop out.
2. A block sorts the suffixes at its remaining anchors and sends them as
   front-coded runs: common prefix with the one before, then the rest.
3. Runs are combined by a loser tree that knows each head's common prefix with
   the last suffix taken, and reads bytes only beyond it. The common prefixes of
   neighbours, with the bytes left of each anchor, tell which strings are equal.
4. Each block cuts the bytes that repeats cover.

Steps 2 and 4 deal texts out by block in the same way, so Spark moves them once.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.llm.rows import ROW, number_rows, text_or_empty, utf8
from contrail.session import checkpoint_root

LENGTH, GRAM = 100, 40
LEFT = LENGTH - GRAM  # an anchor starts at most this many bytes into its string
#: Rows of the input that are cut and sorted together.
BLOCK_BITS = 11
BLOCK, ORDER = "__block", "__order"
#: Suffixes that one task merges, as a mean.
MERGE_SUFFIXES = 200_000
_STEP = 1 << 20
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F], np.uint64)
_RUN = np.dtype([("doc", "<i8"), ("row", "<i8"), ("at", "<i8"), ("left", "u1"), ("right", "u1"), ("before", "V60")])


def gram_hashes(text: bytes) -> np.ndarray:
    """A hash of the GRAM bytes from each place of the text."""
    words = np.ndarray((len(text) - 7,), "<u8", text, strides=(1,))
    n = len(text) - GRAM + 1
    out = words[:n] * _ODD[0]
    for i in range(1, 5):
        out += words[8 * i:8 * i + n] * _ODD[i]
    out ^= out >> np.uint64(29)
    out *= _ODD[1]
    return out ^ (out >> np.uint64(32))


def find_anchors(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of all anchors: of equal least hashes in a string the leftmost counts."""
    if len(text) < LENGTH:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes, found = gram_hashes(text), []
    for start in range(0, len(text) - LENGTH + 1, _STEP - LEFT):
        part = hashes[start:start + _STEP]
        least = part & ~np.uint64(_STEP - 1) | np.arange(len(part), dtype=np.uint64)
        for shift in (1, 2, 4, 8, 16):
            least = np.minimum(least[:-shift], least[shift:])
        least = np.minimum(least[:-(LEFT + 1 - 32)], least[LEFT + 1 - 32:])
        at = (least & np.uint64(_STEP - 1)).astype(np.int64)
        found.append(start + at[np.r_[True, at[1:] != at[:-1]]])
    places = np.unique(np.concatenate(found))
    return places, hashes[places]


def _list_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per block and different anchor hash; twice: the block has it more than once."""
    def rows(block: int, held: list[np.ndarray]) -> pa.RecordBatch:
        hashes, counts = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_pydict({"hash": hashes.view(np.int64), "block": np.full(len(hashes), block), "twice": pa.array(counts > 1)})

    now, held = -1, []
    for batch in batches:
        for block, text in zip(batch[BLOCK].to_pylist(), utf8(batch["text"])):
            if block != now and held:
                yield rows(now, held)
                held = []
            now = block
            held.append(find_anchors(text)[1])
    if held:
        yield rows(now, held)


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by hash, those whose hash stands in several blocks or twice in one."""
    last = None
    for batch in batches:
        if last is not None:
            batch = pa.Table.from_batches([last, batch]).combine_chunks().to_batches()[0]
        if batch.num_rows < 2:
            last = batch if batch.num_rows else last
            continue
        hashes = batch["hash"].to_numpy()
        same = np.r_[False, hashes[1:] == hashes[:-1]]
        keep = same | np.r_[same[1:], False] | batch["twice"].to_numpy(zero_copy_only=False)
        # the last row waits for the next batch, and then knows what it had in common with this one
        last = pa.RecordBatch.from_pydict({"hash": batch["hash"][-1:], "block": batch["block"][-1:], "twice": pa.array(keep[-1:])})
        yield batch.slice(0, batch.num_rows - 1).filter(pa.array(keep[:-1])).select(["hash", "block"])
    if last is not None:
        yield last.filter(last["twice"]).select(["hash", "block"])


def front_code(suffixes: list[bytes]) -> bytes:
    """Sorted suffixes of LENGTH bytes: all common prefixes with the one before, then all rests."""
    common, rest, before = bytearray(), [], None
    for s in suffixes:
        n = 0 if before is None else common_prefix(int.from_bytes(before), int.from_bytes(s))
        common.append(n)
        rest.append(s[n:])
        before = s
    return bytes(common) + b"".join(rest)


#: Masks of what is left of a suffix, read as a number, behind a known prefix.
_RESTS = [(1 << 8 * (LENGTH - n)) - 1 for n in range(LENGTH + 1)]


def common_prefix(a: int, b: int) -> int:
    """Equal leading bytes of two suffixes, read as numbers of LENGTH bytes."""
    return LENGTH - (((a ^ b).bit_length() + 7) >> 3)


def read_run(coded: bytes, count: int) -> Iterator[tuple[int, int]]:
    """(common prefix with the one before, suffix as a number) of a front-coded run."""
    at, before = count, b""
    for n in coded[:count]:
        before = before[:n] + coded[at:at + LENGTH - n]
        at += LENGTH - n
        yield n, int.from_bytes(before)


def merge_runs(runs: list[Iterator[tuple[int, int]]]) -> Iterator[tuple[int, int]]:
    """(run, common prefix with the suffix taken before) for all suffixes in sorted order.

    Each node of the tree keeps the loser of its match with its common prefix
    with the winner. Who shares more with the last suffix taken comes first;
    only at a draw are bytes compared, and then only those beyond the known prefix.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    end = (-1, 0)
    heads = [0] * size

    def pull(run: int) -> tuple[int, int]:
        common, heads[run] = next(runs[run], end) if run < len(runs) else end
        return run, common

    def play(a: tuple[int, int], b: tuple[int, int]) -> tuple[tuple[int, int], tuple[int, int]]:
        """(winner, loser); an ended run has the common prefix -1 and loses."""
        if a[1] != b[1]:
            return (a, b) if a[1] > b[1] else (b, a)
        if a[1] < 0:
            return a, b
        rest = _RESTS[a[1]]
        x, y = heads[a[0]] & rest, heads[b[0]] & rest
        n = common_prefix(x, y)
        return (a, (b[0], n)) if x <= y else (b, (a[0], n))

    losers: list[tuple[int, int]] = [end] * size
    level = [pull(r) for r in range(size)]
    while len(level) > 1:
        matches = [play(level[i], level[i + 1]) for i in range(0, len(level), 2)]
        losers[len(matches):2 * len(matches)] = [m[1] for m in matches]
        level = [m[0] for m in matches]
    best = level[0]
    while best[1] >= 0:
        yield best
        node, best = (best[0] + size) >> 1, pull(best[0])
        while node:
            best, losers[node] = play(best, losers[node])
            node >>= 1


_SORTED = pa.schema({"part": pa.int64(), "count": pa.int64(), "meta": pa.binary(), "run": pa.binary(), "spans": pa.binary()})
_SPAN = np.dtype([("row", "<i8"), ("start", "<i8"), ("stop", "<i8")])


def _sort_block(docs: pa.Table, shared: pa.Table, parts: int) -> pa.Table:
    """One row per part with the block's front-coded run, and one with the spans that repeat within the block."""
    wanted = np.sort(shared["hash"].to_numpy())
    first: dict[tuple[bytes, bytes], tuple] = {}
    out, spans = [], []
    ids, rows = docs[ORDER].to_pylist(), docs[ROW].to_pylist()
    order = sorted(range(len(ids)), key=lambda i: (ids[i], rows[i]))
    texts = utf8(docs["text"].combine_chunks())
    for i in order if len(wanted) else ():
        text = texts[i]
        places, hashes = find_anchors(text)
        at = np.minimum(np.searchsorted(wanted, hashes), len(wanted) - 1)
        known = wanted[at] == hashes
        for x, h in zip(places[known].tolist(), hashes[known].tolist()):
            key = text[max(0, x - LEFT):x], text[x:x + LENGTH]
            if key not in first:
                first[key] = ids[i], rows[i], x, h % parts
                continue
            left, right = len(key[0]), len(key[1])
            if left + right >= LENGTH:  # every string around this anchor stands earlier in the block
                if spans and spans[-1][0] == rows[i] and x - left <= spans[-1][2]:
                    spans[-1][2] = max(spans[-1][2], x + right)
                else:
                    spans.append([rows[i], x - left, x + right])
    runs: dict[int, list] = {}
    for (before, after), (doc, row, x, part) in first.items():
        runs.setdefault(part, []).append((after.ljust(LENGTH, b"\0"), doc, row, x, len(before), len(after), before[::-1]))
    for part, found in runs.items():
        found.sort()
        out.append({"part": part, "count": len(found), "run": zlib.compress(front_code([f[0] for f in found]), 1),
                    "meta": zlib.compress(np.array([f[1:] for f in found], _RUN).tobytes(), 1)})
    if spans:
        out.append({"part": docs[BLOCK][0].as_py() % parts, "spans": zlib.compress(np.array([tuple(x) for x in spans], _SPAN).tobytes(), 1)})
    return pa.Table.from_pylist(out, _SORTED)


def _merge_part(table: pa.Table) -> pa.Table:
    """Spans around the anchors of one part that repeat an earlier string, and those that blocks found alone."""
    own = [np.frombuffer(zlib.decompress(x), _SPAN) for x in table["spans"].drop_null().to_pylist()]
    table = table.filter(table["run"].is_valid())
    merged = _merge_sorted(table) if table.num_rows else np.zeros(0, _SPAN)
    spans = np.concatenate([merged, *own])
    return pa.table({BLOCK: spans["row"] >> BLOCK_BITS, **{c: spans[c] for c in _SPAN.names}})


def _merge_sorted(table: pa.Table) -> np.ndarray:
    metas = [np.frombuffer(zlib.decompress(m), _RUN) for m in table["meta"].to_pylist()]
    runs = [read_run(zlib.decompress(r), n) for r, n in zip(table["run"].to_pylist(), table["count"].to_pylist())]
    starts = np.cumsum([0, *map(len, metas)])[:-1].tolist()
    taken, places, common = [0] * len(runs), [], []
    for run, n in merge_runs(runs):
        places.append(starts[run] + taken[run])
        taken[run] += 1
        common.append(n)
    meta, common = np.concatenate(metas)[places], np.array(common)
    before = np.frombuffer(meta["before"].tobytes(), np.uint8).reshape(-1, LEFT)
    rank = np.empty(len(meta), np.int64)
    rank[np.lexsort((meta["at"], meta["row"], meta["doc"]))] = np.arange(len(meta))
    most, least = np.full(len(meta), -1), np.full(len(meta), LENGTH)
    left_hash = np.zeros(len(meta), np.uint64)
    for offset in range(LEFT + 1):
        if offset:
            left_hash = (left_hash + before[:, offset - 1] + np.uint64(1)) * _ODD[0]
            left_hash ^= left_hash >> np.uint64(31)
        group = np.cumsum(common < LENGTH - offset).astype(np.uint64)  # equal from the anchor on
        valid = np.flatnonzero((meta["left"] >= offset) & (meta["right"] >= LENGTH - offset))
        key = left_hash[valid] ^ group[valid] * _ODD[1]
        order = np.lexsort((rank[valid], key))
        key = key[order]
        repeated = valid[order[1:][key[1:] == key[:-1]]]
        most[repeated] = offset
        least[repeated] = np.minimum(least[repeated], offset)
    hit = most >= 0
    spans = np.zeros(hit.sum(), _SPAN)
    spans["row"], spans["start"], spans["stop"] = meta["row"][hit], (meta["at"] - most)[hit], (meta["at"] - least)[hit] + LENGTH
    return spans


def text_blocks(docs: DataFrame) -> DataFrame:
    """``docs`` with row number, block, and the id that says which document is earlier (null is the largest)."""
    return number_rows(docs).withColumns({
        BLOCK: F.shiftright(ROW, BLOCK_BITS), ORDER: F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1))})


def repeated_spans(blocks: DataFrame) -> DataFrame:
    """__block, row, start and stop (bytes) of passages of ``text_blocks`` that stand earlier.

    Earlier means a smaller doc_id, or the same document further left; of
    repeated ids the first row. Spans may overlap.
    """
    checkpoint_root(blocks.sparkSession)
    shared = (blocks.select(BLOCK, "text").mapInArrow(_list_anchors, "hash long, block long, twice boolean")
              .repartition("hash").sortWithinPartitions("hash").mapInArrow(_shared, "hash long, block long").checkpoint())
    parts = shared.count() // MERGE_SUFFIXES + 1
    runs = blocks.groupBy(BLOCK).cogroup(shared.groupBy("block")).applyInArrow(
        lambda d, s: _sort_block(d, _unsigned(s), parts), "part long, count long, meta binary, run binary, spans binary")
    return runs.groupBy("part").applyInArrow(_merge_part, f"{BLOCK} long, row long, start long, stop long")


def _unsigned(shared: pa.Table) -> pa.Table:
    return pa.table({"hash": shared["hash"].to_numpy().view(np.uint64)})


def _cuts(rows: pa.Array, spans: pa.Table) -> dict[int, list[tuple[int, int]]]:
    """Per row its maximal removed runs."""
    out: dict[int, list[tuple[int, int]]] = {}
    for row, start, stop in sorted(zip(*(spans[c].to_pylist() for c in ("row", "start", "stop")))):
        runs = out.setdefault(row, [])
        if runs and start <= runs[-1][1]:
            runs[-1] = runs[-1][0], max(stop, runs[-1][1])
        else:
            runs.append((start, stop))
    return out


def _kept(text: bytes, runs: list[tuple[int, int]]) -> bytes:
    edges = [0, *[e for run in runs for e in run], len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def summarise_repeats(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans, and kept_sha256 of the bytes that stay."""
    blocks = text_blocks(docs.select("doc_id", text_or_empty().alias("text")))

    def measure(block: pa.Table, spans: pa.Table) -> pa.Table:
        cuts, out = _cuts(block[ROW], spans), []
        for row, text in zip(block[ROW].to_pylist(), utf8(block["text"].combine_chunks())):
            runs = cuts.get(row, [])
            out.append((len(text), sum(b - a for a, b in runs), len(runs), hashlib.sha256(_kept(text, runs)).hexdigest()))
        columns = list(zip(*out)) or [()] * 4
        return pa.table({"doc_id": block["doc_id"], **{n: pa.array(c, k) for n, c, k in zip(
            ("n_bytes", "n_removed", "n_spans", "kept_sha256"), columns, (pa.int64(),) * 3 + (pa.string(),))}})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return blocks.groupBy(BLOCK).cogroup(repeated_spans(blocks).groupBy(BLOCK)).applyInArrow(
        measure, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def cut_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; every row and all other columns stay.

    Characters of which only some bytes are covered go with the passage. Where
    there is a column n_chars, it counts the new text.
    """
    blocks = text_blocks(docs)
    names = docs.columns

    def cut(block: pa.Table, spans: pa.Table) -> pa.Table:
        cuts = _cuts(block[ROW], spans)
        texts = [t if r not in cuts else _kept(t.encode(), cuts[r]).decode(errors="ignore")
                 for r, t in zip(block[ROW].to_pylist(), block["text"].to_pylist())]
        return block.select(names).set_column(names.index("text"), "text", pa.array(texts, pa.string()))

    out = blocks.groupBy(BLOCK).cogroup(repeated_spans(blocks).groupBy(BLOCK)).applyInArrow(cut, docs.schema)
    return out.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in names else out
