"""N-best segmentation of texts into the pieces of a SentencePiece vocabulary, and back.

No piece holds both letters and digits or marks, nor a character before a space,
so the lattice of a text is a chain of small ones: runs of letters, runs of marks
and single digits, each with the spaces before it. In each, the forward Viterbi pass gives the best score up to every place. A backward A*
search from the end uses these scores as its estimate of what is left; as they
are exact, it meets whole segmentations in order of score and visits no path in
vain. The n best segmentations of a text differ from the best one in few runs,
which are found by their gaps.

The vocabulary was built by merges, whose order is known but not their
probability; by Zipf's law the k-th piece is given probability 1/k.
"""

from __future__ import annotations

import heapq
import math
import os
import re
from array import array
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from contrail.llm.rows import text_or_empty

#: A text is cut between these runs, unless the vocabulary has a piece that spans such a cut.
UNITS = re.compile(r" *[^\W\d_²³¹]+| *(?:[^\w ]|[_²³¹])+| *\d| +")
WORDS = re.compile(r" +[^ ]*|[^ ]+")
#: Runs whose segmentations a worker remembers.
KNOWN = 600_000
SPACE_MARK = "▁"


class PieceLattice:
    """Pieces of one vocabulary with their scores."""

    def __init__(self, path: str, n_best: int):
        model = SentencePieceProcessor(model_file=path)
        self.n_best = n_best
        self.bytes_of = [b""] * model.vocab_size()
        self.pieces: dict[str, tuple[int, float]] = {}
        self.byte_ids = [0] * 256
        for i in range(model.vocab_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
                self.bytes_of[i] = bytes([int(piece[3:5], 16)])
            elif not model.is_control(i) and not model.is_unknown(i):
                self.bytes_of[i] = piece.replace(SPACE_MARK, " ").encode()
                self.pieces[piece.replace(SPACE_MARK, " ")] = i, -math.log(i + 1)
        self.longest = max(map(len, self.pieces))
        self.units = UNITS if all(len(UNITS.findall(p)) == 1 for p in self.pieces) else WORDS
        #: Finds all pieces in a word, by end and then the longest first.
        self.finder = ahocorasick.Automaton()
        for piece, (i, score) in self.pieces.items():
            self.finder.add_word(piece, (len(piece), i, score))
        self.finder.make_automaton()
        self.characters = {p for p in self.pieces if len(p) == 1}
        self.byte_score = -math.log(model.vocab_size())
        self.known: dict[str, tuple[float, bytes, float]] = {}

    def edges(self, unit: str) -> list[tuple[int, int, float, tuple[int, ...]]]:
        """(start, end, score, ids) of all pieces in a word, by start; lone characters fall back to bytes."""
        out, get, length = [], self.pieces.get, len(unit)
        for start in range(length):
            for end in range(start + 1, min(length, start + self.longest) + 1):
                found = get(unit[start:end])
                if found:
                    out.append((start, end, found[1], found[:1]))
            if unit[start] not in self.pieces:
                ids = tuple(self.byte_ids[b] for b in unit[start].encode())
                out.append((start, start + 1, self.byte_score * len(ids), ids))
        return out

    def viterbi(self, unit: str) -> tuple[float, bytes, float]:
        """Best score and ids of a word, and what its second best segmentation would cost more."""
        if not self.characters.issuperset(unit):  # some characters become bytes
            (score, _, ids), *others = self.segment(unit, 2)
            return score, ids, others[0][1] if others else math.inf
        # For every place, the two best scores up to it and the last piece of the best way.
        best, second, last = [0.0], [-math.inf], [(0, 0)]
        top = other = -math.inf
        choice = last[0]
        for _, found in self.finder.iter(unit):
            length, _, score = found
            total = best[-length] + score
            if total > top:
                other = max(top, second[-length] + score)
                top, choice = total, found
            elif total > other:
                other = total
            if length == 1:  # the last piece that ends here
                best.append(top)
                second.append(other)
                last.append(choice)
                top = other = -math.inf
        ids, place = [], len(unit)
        while place:
            ids.append(last[place][1])
            place -= last[place][0]
        ids.reverse()
        return best[-1], array("I", ids).tobytes(), best[-1] - second[-1]

    def segment(self, unit: str, n_best: int) -> list[tuple[float, float, bytes]]:
        """The n best (score, loss against the best, ids as little-endian 32-bit bytes) of one word, by A* from its end.

        The queue is in order of loss, which stays exactly the same along the
        best way on; of equal losses the latest goes first, so a long word with
        very many equal segmentations is still walked straight to its start.
        """
        into: list[list] = [[] for _ in range(len(unit) + 1)]
        best = [0.0] + [-math.inf] * len(unit)
        for start, end, score, ids in self.edges(unit):
            into[end].append((start, score, ids))
            best[end] = max(best[end], best[start] + score)
        queue: list = [(0.0, 0, len(unit), None)]
        found, made = [], 0
        while queue and len(found) < n_best:
            loss, _, place, path = heapq.heappop(queue)
            if not place:
                ids = array("I")
                while path:
                    ids.extend(path[0])
                    path = path[1]
                found.append((best[-1] - loss, loss, ids.tobytes()))
                continue
            for start, score, ids in into[place]:
                made -= 1
                heapq.heappush(queue, (loss + (best[place] - (best[start] + score)), made, start, (ids, path)))
        return found

    def encode(self, text: str) -> list[tuple[float, bytes]]:
        """The n best (score, ids) of a text, best first; an empty text has one, without ids."""
        units = self.units.findall(" " + text) if text else []
        if len(self.known) > KNOWN:
            self.known.clear()
        for unit in set(units).difference(self.known):
            self.known[unit] = self.viterbi(unit)
        if not units:
            return [(0.0, b"")]
        scores, parts, gaps = map(list, zip(*map(self.known.__getitem__, units)))
        top = sum(scores)
        # the n best texts can only differ in the n - 1 runs with the cheapest second choice
        ways: list[tuple[float, tuple]] = [(0.0, ())]
        for _ in range(min(self.n_best - 1, len(gaps))):
            i = gaps.index(min(gaps))
            if gaps[i] == math.inf:
                break
            gaps[i] = math.inf
            choices = self.segment(units[i], self.n_best)
            ways = heapq.nsmallest(self.n_best, [
                (loss + more, (*swaps, (i, ids)) if k else swaps)
                for loss, swaps in ways for k, (_, more, ids) in enumerate(choices)])
        out = []
        for loss, swaps in ways:
            changed = parts
            if swaps:
                changed = parts.copy()
                for i, ids in swaps:
                    changed[i] = ids
            out.append((top - loss, b"".join(changed)))
        return out

    def decode(self, ids: bytes) -> str:
        """The text of a segmentation, without the space put before the first word."""
        return b"".join(map(self.bytes_of.__getitem__, array("I", ids)))[1:].decode()


_loaded: dict[tuple[str, int], PieceLattice] = {}


def lattice(path: str, n_best: int = 1) -> PieceLattice:
    """The worker's lattice for a model file, kept between tasks."""
    if (path, n_best) not in _loaded:
        _loaded[path, n_best] = PieceLattice(path, n_best)
    return _loaded[path, n_best]


def encode_texts(docs: DataFrame, model: str, n_best: int = 3) -> DataFrame:
    """doc_id, text and segmentations: the ``n_best`` (score, ids) of each whole text, best first.

    Null counts as empty. ids hold 32-bit little-endian numbers. Characters
    outside the vocabulary become their bytes, so every text can be restored.
    """
    kinds = pa.list_(pa.struct([("score", pa.float64()), ("ids", pa.binary())]))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = lattice(model, n_best)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found = [[{"score": s, "ids": i} for s, i in pieces.encode(t)] for t in part["text"].to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(found, kinds)], [*part.schema.names, "segmentations"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        encode, f"doc_id {kind}, text string, segmentations array<struct<score double, ids binary>>")


def decode_texts(encoded: DataFrame, model: str, ids: str = "ids") -> DataFrame:
    """``encoded`` with the text restored from the column ``ids`` in ``decoded``; null ids give null."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = lattice(model)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                texts = [None if x is None else pieces.decode(x) for x in part[ids].to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, "decoded"])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    return encoded.mapInArrow(decode, f"{fields}, decoded string")


def summarise_segmentations(docs: DataFrame, model: str | None = None, n_best: int = 3) -> DataFrame:
    """Per document: doc_id, n_pieces, ids_crc32, scores (best first) and round_trip.

    ``model`` defaults to the 32k vocabulary in the folder TOKENIZER_DIR. Only
    the best ids and a digest of the text go on to be decoded and compared.
    """
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_texts(docs, path, n_best).select(
        "doc_id", F.col("segmentations.score").alias("scores"), F.sha2("text", 256).alias("digest"),
        F.get("segmentations", F.lit(0)).ids.alias("ids"))
    return decode_texts(encoded, path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_pieces"), F.crc32("ids").alias("ids_crc32"),
        "scores", (F.sha2("decoded", 256) == F.col("digest")).alias("round_trip"))
