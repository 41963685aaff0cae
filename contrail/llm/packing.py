"""Pack tokenised documents into sequences of fixed length by bounded-space best fit.

Each task keeps a fixed number of open sequences. A bit set has a bit for every
amount of free space that some open sequence has, so the tightest fit for a
piece is its lowest bit at or above the piece's length. When all are open and
none fits, the fullest is closed.
"""

from __future__ import annotations

import gc
import os
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from contrail.llm.rows import ROW, number_rows, text_or_empty
from contrail.session import checkpoint_root

SEQUENCE_TOKENS = 1024
END_ID = 2
OPEN_SEQUENCES = 4096
#: Pieces that one task packs: enough for the sequences left open at its end not to count.
TASK_PIECES = 500_000
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Byte-level BPE never merges across these parts of a text, so equal parts have equal ids.
PARTS = re.compile(rf" ?[^\W_]+| ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
#: Parts whose ids a worker remembers, and characters that it splits at a time.
PARTS_KNOWN, CHUNK = 1_300_000, 1 << 20
#: New parts that are encoded as the lines of one text.
LINES = 200


class PartTokenizer:
    """Ids as little-endian 32-bit bytes; parts seen before are looked up, not encoded again."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.parts: dict[str, bytes] = {}
        self.line_end = self.tokenizer.encode("\n", add_special_tokens=False).ids

    def _learn(self, new: list[str]) -> None:
        """Remember the ids of new parts.

        Most are asked for as lines of few texts, which costs less than a text
        each; those of white space would merge with a line's end.
        """
        single = [p for p in new if p.isspace()]
        words = [p for p in new if not p.isspace()]
        groups = [words[at:at + LINES] for at in range(0, len(words), LINES)]
        for group, found in zip(groups, self.tokenizer.encode_batch_fast(
                ["\n".join(g) for g in groups], add_special_tokens=False)):
            ids = np.array(found.ids, "<u4")
            ends = [*(4 * np.flatnonzero(ids == self.line_end[0])).tolist(), 4 * len(ids)]
            if len(self.line_end) > 1 or len(ends) != len(group):  # not a vocabulary that keeps lines apart
                single += group
                continue
            ids, start = ids.tobytes(), 0
            for part, end in zip(group, ends):
                self.parts[part] = ids[start:end]
                start = end + 4
        for part, found in zip(single, self.tokenizer.encode_batch_fast(single, add_special_tokens=False)):
            self.parts[part] = array("I", found.ids).tobytes()

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of whole texts. One that contains a special token goes to the tokenizer as it is."""
        whole = {i for s in self.special for i, t in enumerate(texts) if s in t}
        split = [PARTS.findall(t) if i not in whole else () for i, t in enumerate(texts)]
        new = list(set().union(*split).difference(self.parts))
        if len(self.parts) + len(new) > PARTS_KNOWN:
            self.parts.clear()
            new = list(set().union(*split))
        self._learn(new)
        out = [b"".join(map(self.parts.__getitem__, p)) for p in split]
        for i in whole:
            out[i] = array("I", self.tokenizer.encode(texts[i], add_special_tokens=False).ids).tobytes()
        return out


_loaded: dict[str, PartTokenizer] = {}


def _groups(texts: list[str]) -> Iterator[list[str]]:
    """Runs of texts of about CHUNK characters together."""
    group, size = [], 0
    for text in texts:
        group.append(text)
        size += len(text)
        if size >= CHUNK:
            yield group
            group, size = [], 0
    if group:
        yield group


def cut(length: int, most: int) -> Iterator[tuple[int, int]]:
    """(start, length) of a document's pieces: only the first may be shorter than ``most``."""
    first = length % most or most
    yield 0, min(first, length)
    for start in range(first, length, most):
        yield start, most


class OpenSequences:
    """Best fit over a bounded number of open sequences."""

    def __init__(self, size: int, most_open: int):
        self.size, self.most_open = size, most_open
        self.free = 0  # bit f: some open sequence has f places left
        self.by_free: list[list[int]] = [[] for _ in range(size + 1)]
        self.open = self.made = 0

    def _take(self, places: int) -> int:
        sequence = self.by_free[places].pop()
        if not self.by_free[places]:
            self.free ^= 1 << places
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The (sequence, offset) of a piece of 1 to ``size`` tokens."""
        fits = self.free >> length
        if fits:
            places = length + (fits & -fits).bit_length() - 1
            sequence = self._take(places)
        else:
            if self.open == self.most_open:
                self._take((self.free & -self.free).bit_length() - 1)  # the fullest closes
            places, sequence = self.size, self.made
            self.made += 1
        left = places - length
        if left:
            self.by_free[left].append(sequence)
            self.free |= 1 << left
            self.open += 1
        return sequence, self.size - places


def token_pieces(docs: DataFrame, tokenizer: str, most: int = SEQUENCE_TOKENS, end_id: int = END_ID,
                 keep_ids: bool = True) -> DataFrame:
    """The pieces of every document: __row, doc_id, piece, start, length, ids_crc32, and ids with ``end_id`` last.

    Without ``keep_ids`` the column ids is null, which saves moving all tokens out of the workers.
    """
    end = end_id.to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task per core
        if tokenizer not in _loaded:
            _loaded[tokenizer] = PartTokenizer(tokenizer)
        # Nothing here refers to itself, and looking for such garbage among millions of parts takes long.
        gc.disable()
        try:
            yield from pieces_of(batches)
        finally:
            gc.enable()

    def pieces_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for group in _groups(batch["text"].to_pylist()):
                out = []
                for i, ids in enumerate(_loaded[tokenizer].encode(group), at):
                    ids += end
                    out += [(i, n, start, length, ids[4 * start:4 * (start + length)])
                            for n, (start, length) in enumerate(cut(len(ids) // 4, most))]
                at += len(group)
                owner, piece, start, length, ids = zip(*out)
                owner = pa.array(owner)
                yield pa.RecordBatch.from_pydict({
                    ROW: batch[ROW].take(owner), "doc_id": batch["doc_id"].take(owner), "piece": pa.array(piece, pa.int32()),
                    "start": pa.array(start), "length": pa.array(length), "ids_crc32": pa.array(map(zlib.crc32, ids), pa.int64()),
                    "ids": pa.array(ids, pa.binary()) if keep_ids else pa.nulls(len(ids), pa.binary())})

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select(ROW, "doc_id", text_or_empty().alias("text")).mapInArrow(
        encode, f"{ROW} long, doc_id {kind}, piece int, start long, length long, ids_crc32 long, ids binary")


def place_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS, most_open: int = OPEN_SEQUENCES) -> DataFrame:
    """``pieces`` (with __row, piece and length) with sequence_id and offset.

    Pieces are dealt out by a hash of their row, so every task sees all lengths
    in a mixed order that stays the same when a lost task runs again.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base, state = TaskContext.get().partitionId() << 33, OpenSequences(size, most_open)
        for batch in batches:
            placed = [state.place(n) for n in batch["length"].to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([base + s for s, _ in placed], pa.int64()), pa.array([o for _, o in placed], pa.int64())],
                [*batch.schema.names, "sequence_id", "offset"])

    tasks = -(-pieces.count() // TASK_PIECES) or 1
    mixed = pieces.repartition(tasks, ROW, "piece").sortWithinPartitions(F.xxhash64(ROW, "piece"), ROW, "piece")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    return mixed.mapInArrow(pack, f"{fields}, sequence_id long, offset long")


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document stands: doc_id, piece, start, length, ids_crc32, sequence_id, offset.

    A document is its ids and an end id; null counts as empty and is the end id
    alone. Only documents longer than a sequence are cut. Repeated rows are
    packed each on its own. ``tokenizer`` is the path of a tokenizer file and
    defaults to the 50k byte-level one in the folder TOKENIZER_DIR. The ids are
    reproducible from text and start, so only their places are kept.
    """
    checkpoint_root(docs.sparkSession)
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return place_pieces(token_pieces(number_rows(docs), path, keep_ids=False).drop("ids").checkpoint()).drop(ROW)
