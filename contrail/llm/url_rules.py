"""Allow and block lists over hosts and paths, looked up in a sorted array of digests.

The rules' strings are hashed to 64 bits and sorted into two files: the digests,
and the strings with their verdicts. Executors map the digests into memory, so
that a large list costs no heap and is shared by all workers of a machine. The
keys of a whole batch of addresses are probed in one binary search, and a hit
counts only if the stored string is the same.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Longest rule list that the driver will sort and send out: half a gigabyte of digests.
MOST_RULES = 1 << 26


class DigestArray:
    """Sorted digests in ``<base>.keys``; string i is bytes ends[i-1] to ends[i] of ``<base>.text``."""

    def __init__(self, base: str):
        self.keys, self.ends, self.verdicts = (np.load(f"{base}.{x}.npy", mmap_mode="r") for x in ("keys", "ends", "verdicts"))
        self.text = np.memmap(f"{base}.text", np.uint8, "r")
        self.path_lengths, self.longest_host = np.load(f"{base}.paths.npy").tolist(), int(np.load(f"{base}.longest.npy"))

    @staticmethod
    def write(base: str, rules: Iterable[tuple[str, str]]) -> list[str]:
        """Write the files of (verdict, rule) pairs; of a rule given twice, block wins. Returns their paths."""
        verdicts: dict[bytes, bool] = {}
        for verdict, rule in rules:
            key = rule.encode()
            verdicts[key] = verdicts.get(key, True) and verdict == "allow"
        if len(verdicts) > MOST_RULES:
            raise ValueError(f"{len(verdicts)} rules; the limit is {MOST_RULES}")
        rows = sorted((xxhash.xxh64_intdigest(rule), rule) for rule in verdicts)
        np.save(f"{base}.keys.npy", np.array([k for k, _ in rows], np.uint64))
        np.save(f"{base}.ends.npy", np.cumsum([len(r) for _, r in rows], dtype=np.int64))
        np.save(f"{base}.verdicts.npy", np.array([verdicts[r] for _, r in rows], bool))
        np.save(f"{base}.paths.npy", np.array(sorted({len(r) - r.index(b"/") for r in verdicts}), np.int64))
        np.save(f"{base}.longest.npy", max((r.index(b"/") for r in verdicts), default=0))
        with open(f"{base}.text", "wb") as out:
            out.write(b"".join(r for _, r in rows) or b"\0")
        return [f"{base}.{x}" for x in ("keys.npy", "ends.npy", "verdicts.npy", "paths.npy", "longest.npy", "text")]

    def find(self, wanted: list[bytes]) -> np.ndarray:
        """The place of each string, or -1."""
        digests = np.array([xxhash.xxh64_intdigest(w) for w in wanted], np.uint64)
        at = np.searchsorted(self.keys, digests)
        out = np.full(len(wanted), -1, np.int64)
        for i in np.flatnonzero(self.keys[np.minimum(at, len(self.keys) - 1)] == digests) if len(self.keys) else ():
            place = at[i]
            while place < len(self.keys) and self.keys[place] == digests[i]:  # equal digests stand together
                start = self.ends[place - 1] if place else 0
                if self.text[start:self.ends[place]].tobytes() == wanted[i]:
                    out[i] = place
                    break
                place += 1
        return out


def candidates(host: str, path: str, path_lengths: list[int], longest_host: int) -> Iterator[bytes]:
    """Every string by which a rule could fit: each parent of the host that a rule may have, with each start of the path."""
    host_bytes, path_bytes = host.encode(), path.encode()
    at = len(host_bytes) or -1
    while at >= 0:
        at = host_bytes.rfind(b".", 0, at)  # -1 before the whole host
        parent = host_bytes[at + 1:]
        if len(parent) > longest_host:
            return
        for n in path_lengths:
            if n > len(path_bytes):
                break
            yield parent + path_bytes[:n]


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z in lower case) and path of an address; both empty for null or without ``://``."""
    at = F.locate("://", url)
    rest = F.when(at > 0, F.substr(url, at + 3)).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    path = F.regexp_extract(F.substr(rest, F.length(host) + 1), r"^([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def publish_rules(spark: SparkSession, rules: Iterable[tuple[str, str]]) -> str:
    """Sort the rules on the driver and send the files to every executor; returns their common name."""
    name = f"rules-{uuid.uuid4().hex}"
    for path in DigestArray.write(os.path.join(tempfile.mkdtemp(prefix="url-rules-"), name), rules):
        spark.sparkContext.addFile(path)
    return name


def filter_urls(pages: DataFrame, rules: Iterable[tuple[str, str]], default: str = "allow") -> DataFrame:
    """One row per page: page_id, host, path, rule and verdict.

    ``rules`` are pairs such as ("block", "example.org/private/"): a host and the
    start of a path. A rule fits its host and all subdomains; the longest
    fitting one decides, and without one the verdict is ``default`` and rule is
    null. Null or malformed addresses have an empty host, which no rule fits.
    """
    name = publish_rules(pages.sparkSession, rules)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = DigestArray(SparkFiles.get(name + ".text").removesuffix(".text"))
        for batch in batches:
            keys, owners = [], []
            for i, (host, path) in enumerate(zip(batch["host"].to_pylist(), batch["path"].to_pylist())):
                found = list(candidates(host, path, index.path_lengths, index.longest_host))
                keys += found
                owners += [i] * len(found)
            best: dict[int, tuple[int, int]] = {}
            places = index.find(keys)
            for k in np.flatnonzero(places >= 0):
                best[owners[k]] = max(best.get(owners[k], (-1, -1)), (len(keys[k]), int(k)))
            rule = [keys[best[i][1]].decode() if i in best else None for i in range(batch.num_rows)]
            verdict = [("allow" if index.verdicts[places[best[i][1]]] else "block") if i in best else default
                       for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(rule, pa.string()), pa.array(verdict, pa.string())],
                                             [*batch.schema.names, "rule", "verdict"])

    host, path = split_url(F.col("url"))
    kind = pages.schema["page_id"].dataType.simpleString()
    return pages.select("page_id", host.alias("host"), path.alias("path")).mapInArrow(
        judge, f"page_id {kind}, host string, path string, rule string, verdict string")
