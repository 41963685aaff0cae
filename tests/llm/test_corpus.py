"""The corpus operators against brute force over small made-up rows, odd ones included."""

from __future__ import annotations

import collections
import hashlib
import itertools
import math
import os
import random
import re
import time
import zlib
from array import array

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from contrail.llm import (components, exact_dedup, language_id, language_model, packing, pieces, quality_classifier,
                          quality_rules, simhash_dedup, suffix_dedup, url_rules)
from contrail.llm.rows import number_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in ("ka", "lo", "mi", "ru", "te", "so") for b in ("na", "ri", "vo", "le", "du")]


def prose(seed: int, n: int) -> str:
    """Made-up sentences of n words."""
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + (".\n" if i % 11 == 10 else "") for i in range(n))


def made_up() -> list[tuple]:
    """Copies with other spaces, near copies, shared passages, repeated and null rows, long and empty texts."""
    texts = [prose(i, 60 + i) for i in range(12)]
    texts += [texts[0].replace(" ", "  "), texts[0], texts[1] + " end", prose(3, 30) + " " + texts[2] + " " + prose(4, 30),
              None, "", " \n\t", "é" * 150, "ab" * 300, texts[5][20:] + "é中", "x", prose(9, 4000)]
    rows = [(i, t, "en", "made up", len(t or "")) for i, t in enumerate(texts)]
    return rows + [rows[3], (None, texts[6], None, None, None), (None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates_match_grouping(docs):
    squeeze = lambda t: re.sub(r"[\x20\x09-\x0D]", "", t or "")
    groups = collections.defaultdict(list)
    for i, t, *_ in made_up():
        groups[squeeze(t)].append((-len(t or ""), i is None, i))
    got = exact_dedup.duplicate_groups(number_rows(docs), digest_all=True).collect()
    want = collections.Counter(
        (i, min(g)[2], len(g), hashlib.sha256(k.encode()).hexdigest()) for k, g in groups.items() for _, _, i in g)
    assert collections.Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert sum(r.kept for r in got) == len(groups) == exact_dedup.drop_exact_duplicates(docs).count()


def test_fingerprint_counts_every_shingle():
    text = "One  two\tthree FOUR one two three"
    words = text.lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), seed=42) for i in range(len(words) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash_dedup.fingerprint(text.encode()) == want
    assert simhash_dedup.fingerprint(b" \n") == 0
    assert simhash_dedup.fingerprint(b"A b") == xxhash.xxh64_intdigest(b"a b", seed=42)


def test_anchors_meet_for_every_pair_within_three_bits():
    r = random.Random(5)
    for _ in range(300):
        a = r.getrandbits(64)
        b = a
        for bit in r.sample(range(64), 3):
            b ^= 1 << bit
        keys = [set(simhash_dedup.anchors(np.array([x], np.uint64))[0].tolist()) for x in (a, b)]
        assert keys[0] & keys[1]


def test_near_duplicates_match_all_pairs(docs):
    rows = simhash_dedup.near_duplicates(number_rows(docs)).collect()
    prints = [simhash_dedup.fingerprint((t or "").encode()) for _, t, *_ in made_up()]
    group = list(range(len(prints)))
    for i, j in itertools.combinations(range(len(prints)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= 3:
            group = [group[i] if g == group[j] else g for g in group]
    ids = [r[0] for r in made_up()]
    first = {g: min((x is None, x) for x, h in zip(ids, group) if h == g)[1] for g in group}
    assert collections.Counter((r.doc_id, r.fingerprint, r.component_id) for r in rows) == collections.Counter(
        (i, f"{p:016x}", first[g]) for i, p, g in zip(ids, prints, group))
    assert sum(r.kept for r in rows) == len(set(group))


def test_crowded_anchor_links_all_close_prints(spark):
    """A chain of prints within one anchor: all joined, with far fewer links than pairs."""
    prints = np.array([i ^ i >> 1 for i in range(200)], np.uint64) << np.uint64(40)
    links = list(simhash_dedup._outward(prints, 1))
    assert sum(len(b) for _, b in links) == 199


def test_components_follow_long_chains(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)]
    got = {r.node: r.root for r in components.connected(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def covered(rows: list[tuple], length: int = 100) -> list[tuple]:
    seen: set[bytes] = set()
    out = []
    for i, text in sorted(((i if i is not None else 2**62, t) for i, t, *_ in rows), key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - length + 1):
            if data[at:at + length] in seen:
                gone[at:at + length] = b"\1" * length
            seen.add(data[at:at + length])
        kept = bytes(c for c, g in zip(data, gone) if not g)
        out.append((len(data), sum(gone), len(re.findall(b"\1+", gone)), hashlib.sha256(kept).hexdigest()))
    return out


def test_repeated_passages_match_brute_force(docs):
    got = suffix_dedup.summarise_repeats(docs).collect()
    assert collections.Counter(tuple(r)[1:] for r in got) == collections.Counter(covered(made_up()))
    left = suffix_dedup.cut_repeats(docs)
    assert left.columns == docs.columns and left.count() == docs.count()


def test_merge_of_front_coded_runs_is_sorted():
    r = random.Random(2)
    runs = [sorted(bytes(r.choices(b"ab", k=6)).ljust(suffix_dedup.LENGTH, b"\0") for _ in range(n)) for n in (9, 0, 30, 1, 17)]
    coded = [suffix_dedup.read_run(suffix_dedup.front_code(run), len(run)) for run in runs]
    taken, places = [], [0] * len(runs)
    for run, common in suffix_dedup.merge_runs(coded):
        now = runs[run][places[run]]
        places[run] += 1
        assert not taken or common == len(os.path.commonprefix([taken[-1], now]))
        taken.append(now)
    assert taken == sorted(itertools.chain(*runs))


def test_packing_places_every_token_once(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    want = collections.Counter()
    for i, t, *_ in made_up():
        ids = array("I", [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2])
        for n, (start, length) in enumerate(packing.cut(len(ids), 1024)):
            want[i, n, start, length, zlib.crc32(ids[start:start + length].tobytes())] += 1
    got = packing.pack_documents(docs, path).collect()
    assert collections.Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == want
    sequences = collections.defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for parts in sequences.values():
        ends = [0, *itertools.accumulate(n for _, n in sorted(parts))]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 1024


def test_special_tokens_and_forgotten_parts(monkeypatch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    plain = Tokenizer.from_file(path)
    monkeypatch.setattr(packing, "PARTS_KNOWN", 40)  # parts are forgotten and learnt again
    parts = packing.PartTokenizer(path)
    texts = [prose(i % 5, 30) for i in range(12)] + [
        "a<|endoftext|>b", "<|endoftext|>", " <|endoftext|>\n\n x", "don't 12ab  c\n\td é中ß _x_ ...", "ﬁ ٣ ª²", ""]
    for text in texts + texts[::-1]:
        assert list(array("I", parts.encode([text])[0])) == plain.encode(text, add_special_tokens=False).ids
    assert 50256 in plain.encode(texts[-6], add_special_tokens=False).ids


def test_hidden_markup_matches_a_plain_pattern():
    hidden = re.compile(rb"<!--.*?-->|<(script|style)\b.*?</\1\s*>|<[^>]*>", re.S | re.I)
    r = random.Random(8)
    bits = [b"<!--", b"-->", b"<script", b" a=1>", b"</SCRIPT >", b"<style>", b"</style>", b"<p>", b"<", b">", b"text", b"scripts", b"-", b"\n"]
    for _ in range(3000):
        page = b"".join(r.choice(bits) for _ in range(r.randrange(14)))
        assert language_id.visible_text(page) == hidden.sub(b" ", page), page


def test_odd_pages_hosts_and_texts_take_seconds():
    start = time.monotonic()
    for bit in (b"<!--", b"<script ", b"<", b"<style>x</script>"):
        assert len(language_id.visible_text(bit * (10**6 // len(bit)))) <= 10**6
    assert len(list(url_rules.candidates("a." * 10**5 + "org", "/x/y", [1, 3], 20))) < 40
    text = "a" * 5 * 10**6
    places, hashes = suffix_dedup.find_anchors(text.encode())
    docs = pa.table({suffix_dedup.ORDER: [1], "__row": [0], "text": [text], suffix_dedup.BLOCK: [0]})
    found = suffix_dedup._sort_block(docs, pa.table({"hash": np.unique(hashes)}), 1)
    spans = np.concatenate([np.frombuffer(zlib.decompress(x), suffix_dedup._SPAN) for x in found["spans"].drop_null().to_pylist()])
    assert len(places) > 10**6 and len(spans) == 1 and spans["stop"][0] == len(text)
    assert time.monotonic() - start < 60


def test_fullest_sequence_closes_first():
    state = packing.OpenSequences(10, 2)
    assert [state.place(n) for n in (8, 6, 7, 4, 3)] == [(0, 0), (1, 0), (2, 0), (1, 6), (2, 7)]


def test_rule_counts_match_plain_python(docs):
    def counts(text: str) -> tuple:
        words = text.encode().split()
        words = [w.decode() for w in words]
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        seen = collections.Counter(windows)
        twice = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 8)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\x0c\r")]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(twice))
    rows = made_up() + [(50, "a b c d e f g h\n" * 4 + "### | <b>", None, None, 1)]
    got = quality_rules.judge(docs.sparkSession.createDataFrame(rows, SCHEMA)).collect()
    assert collections.Counter(tuple(r)[1:6] for r in got) == collections.Counter(counts(t or "") for _, t, *_ in rows)
    assert all(not (r.base_failed and r.kept) for r in got)


def test_rules_drop_junk_and_keep_prose(spark):
    """Shouting and symbol junk, made up for this test, among ordinary texts."""
    junk = [" ".join(f"{w.upper()}!!" for w in prose(i, 60).split()) for i in range(6)]
    junk += [" ".join(f"{w}$$$ |" for w in prose(i, 60).split()) for i in range(6)]
    rows = [(i, t, "en", "s", 1) for i, t in enumerate([prose(i, 80) for i in range(60)] + junk)]
    kept = {r.doc_id for r in quality_rules.drop_low_quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert kept == set(range(60))


def test_classifier_learns_held_out_labels(spark):
    rows = [(i, prose(i, 60) if i % 3 else " ".join(w.upper() + "!!" for w in prose(i, 50).split()), "en", "s", 1) for i in range(150)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 150)] + [(7, None)], "doc_id long, quality int")
    got = quality_classifier.score_quality(spark.createDataFrame(rows + made_up()[-1:], SCHEMA), labels).collect()
    held = [r for r in got if r.held_out]
    assert len(got) == 151 and len(held) > 20 and all(0 <= r.score <= 1 for r in got)
    assert all(r.predicted == int(r.doc_id % 3 > 0) for r in held)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in got if r.doc_id is not None)


def test_text_probabilities(docs):
    tokens = lambda t: [*(t or "").encode().lower().split(), None]
    train = collections.Counter(w for i, t, *_ in made_up() if i is None or zlib.crc32(str(i).encode()) % 10 for w in tokens(t))
    n, v = sum(train.values()), len(train)
    want = sorted((len(tokens(t)), sum(w in train for w in tokens(t)), n,
                   sum(math.log10((train[w] + 0.1) / (n + 0.1 * (v + 1))) for w in tokens(t))) for _, t, *_ in made_up())
    got = language_model.score_texts(docs).collect()
    for a, b in zip(sorted(tuple(r)[2:6] for r in got), want):
        assert a[:3] == b[:3] and a[3] == pytest.approx(b[3])
    assert all(r.score < 0 for r in got)
    assert sum(r.score for r in got) > sum(r.base_score for r in got)


def test_the_whole_word_before_counts(spark):
    """Made up: 'tan' and 'ron' end alike, but other words follow them."""
    pairs = ["tan left", "ron right"] * 40
    asked = ["tan left", "ron left", "ron right", "tan right"]
    rows = spark.createDataFrame(list(enumerate(pairs + asked)), "doc_id long, text string")
    got = {r.doc_id: r.score for r in language_model.score_texts(rows, "doc_id >= 80").collect()}
    assert got[80] > got[81] + 1 and got[82] > got[83] + 1


def test_word_probabilities_sum_to_one():
    """Over all words of a context and the unseen ones."""
    keys = np.sort(np.array([w << 5 | u for w in range(1, 40) for u in (0, 1)], np.uint64))
    counts = np.arange(len(keys)) % 7 + 1
    context = (keys & np.uint64(31)).astype(int)
    tables = np.minimum(counts, 1)
    for _ in range(3):
        totals = [np.r_[np.bincount(context, counts, 32), np.bincount(context, tables, 32), 39].astype(float)]
        tables, chance = next(language_model.sweeps(keys, counts, totals, 1))
    totals = [np.r_[np.bincount(context, counts, 32), np.bincount(context, tables, 32), 39].astype(float)]
    again, chance = next(language_model.sweeps(keys, counts, totals, 1))
    unseen = next(language_model.sweeps(np.array([99 << 5], np.uint64), np.array([0]), totals, 1))[1][0]
    assert chance[context == 0].sum() + unseen == pytest.approx(1, abs=0.05)
    assert (again <= counts).all() and (again >= 1).all()


def test_page_languages(spark):
    other = lambda i: " ".join(w[::-1] for w in prose(i, 80).split())
    docs = spark.createDataFrame([(i, prose(i, 80) if i % 2 else other(i), "aa" if i % 2 else "bb", "s", 1) for i in range(40)]
                                 + made_up()[-1:], SCHEMA)
    page = lambda i, lang, text: (i, f"http://{lang}.example.com/{i}", f'<html lang="{lang}"><script>x</script><p>{text}</p></html>')
    pages = [page(i, "aa", prose(100 + i, 40)) for i in range(20)] + [page(20 + i, "bb", other(200 + i)) for i in range(20)]
    pages += [(90, "http://bb.example.com/", None), (91, None, None), (92, "http://aa.example.com/x", "<html lang=bb>" + prose(7, 60))]
    got = {r.page_id: r.lang for r in language_id.identify_languages(
        spark.createDataFrame(pages, "page_id long, url string, html string"), docs).collect()}
    assert len(got) == len(pages) and all(got[i] == ("aa" if i < 20 else "bb") for i in range(40))
    assert got[90] == "bb" and got[92] == "aa"


def test_segmentations_match_enumeration_and_restore_texts(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    lattice = pieces.PieceLattice(path, 3)

    def every(text: str) -> list[float]:
        ways: list[list[float]] = [[0.0]] + [[] for _ in text]
        for a in range(len(text)):
            for b in range(a + 1, len(text) + 1):
                if text[a:b] in lattice.pieces:
                    ways[b] += [w + lattice.pieces[text[a:b]][1] for w in ways[a]]
            if text[a] not in lattice.pieces:
                ways[a + 1] += [w + lattice.byte_score * len(text[a].encode()) for w in ways[a]]
        return sorted(ways[-1], reverse=True)[:3]

    r = random.Random(1)
    for _ in range(100):
        text = "".join(r.choices("the an\nr中 😀.", k=r.randint(1, 9)))
        found = lattice.encode(text)
        assert [s for s, _ in found] == pytest.approx(every(" " + text))
        assert all(lattice.decode(ids) == text for _, ids in found)
    tied = "a" * 20_000 + "中" * 2_000  # made up: very many equal segmentations
    assert [lattice.decode(ids) for _, ids in lattice.encode(tied)] == [tied] * 3
    assert all(x.round_trip for x in pieces.summarise_segmentations(docs, path).collect())


def test_url_rules(spark):
    urls = {1: ("http://A.Example.ORG/es/x?q", "block", "example.org/es/"), 2: ("https://example.org/en/12", "block", "example.org/en/1"),
            3: ("https://x.org/", "allow", "org/"), 4: ("http://x.org", "allow", None), 5: (None, "allow", None), 6: ("no address", "allow", None),
            7: ("http://notexample.org/es/", "allow", "org/"), 8: ("http://a.com/de/#x", "block", "com/de/"), 9: ("http://a.com?/de/", "allow", None)}
    rules = [("allow", "org/"), ("block", "example.org/es/"), ("block", "example.org/en/1"), ("block", "com/de/")]
    pages = spark.createDataFrame([(i, u[0]) for i, u in urls.items()], "page_id long, url string")
    got = {r.page_id: r for r in url_rules.filter_urls(pages, rules).collect()}
    assert {i: (r.verdict, r.rule) for i, r in got.items()} == {i: u[1:] for i, u in urls.items()}
    assert got[1].host == "a.example.org" and got[1].path == "/es/x" and got[5].host == got[5].path == ""
    assert url_rules.filter_urls(pages, []).filter("verdict = 'allow'").count() == len(urls)


def test_pipeline_and_empty_tables(spark, docs, empty, tmp_path):
    for name, table in (("rows", docs), ("none", empty)):
        table.write.parquet(f"{tmp_path}/{name}/documents.parquet")
    packed = corpus_pipeline.run(spark, f"{tmp_path}/rows").collect()
    assert packed and len({r.sequence_id for r in packed}) < len(packed)
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert quality_classifier.score_quality(empty, labels).count() == 0
    assert language_model.score_texts(empty).count() == 0
    assert language_id.identify_languages(pages, empty).count() == 0


def test_extra_columns_pass_through(docs):
    """Columns named like those the operators make themselves."""
    odd = docs.withColumns({"kept": F.lit(1), "digest": F.lit("d"), "print": F.lit(2), "block": F.lit(3), "votes": F.lit("v")})
    for drop in (exact_dedup.drop_exact_duplicates, simhash_dedup.drop_near_duplicates, suffix_dedup.cut_repeats,
                 quality_rules.drop_low_quality):
        out = drop(odd)
        assert sorted(out.columns) == sorted(odd.columns) and out.filter("kept = 1 and votes = 'v'").count() == out.count()
