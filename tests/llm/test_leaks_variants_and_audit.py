"""Benchmark passages, spelling variants and the filter audit against brute force over made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from contrail.llm import decontamination, filter_audit, spelling
from contrail.llm.rows import number_rows

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, lang string, spans string"
NAMES = ["ka", "LO", "mi9", "ru", "té", "so", "中文", "x" * 300]


def made_up_texts(seed: int, n: int) -> list[str]:
    """Made-up texts of few different words, so that phrases repeat."""
    r = random.Random(seed)
    return [" ".join(r.choice(NAMES) + r.choice(["", "", ",", "\n"]) for _ in range(r.choice([0, 3, 12, 90]))) for _ in range(n)]


@pytest.fixture(scope="module")
def leaks(spark):
    """Items and documents that hold some of them whole, in part, twice, and none; nulls and repeated rows."""
    items = [(i, t) for i, t in enumerate(made_up_texts(1, 12))] + [(50, "alone"), (51, None), (None, "ru ru ru nothing"), (3, "so far")]
    texts = made_up_texts(2, 30) + [f"Before it {t} after" for _, t in items if t] + [None, "", "--", "a ALONE b", "ru-ru-ru nothing so FAR", "ka " * 5000]
    docs = [(i, t, "en", "other") for i, t in enumerate(texts)] + [(0, texts[0], None, None), (None, items[2][1], "en", None)]
    return docs, items, spark.createDataFrame(docs, DOCS).repartition(3), spark.createDataFrame(items, "item_id long, text string")


def expected_leaks(docs, items, window):
    split = lambda t: WORD.findall((t or "").translate({c: c + 32 for c in range(65, 91)}))
    phrases = defaultdict(set)
    for item, text in items:
        words = split(text)
        for k in range(max(1, len(words) - window + 1) if words else 0):
            phrases[tuple(words[k:k + window])].add(item)
    for doc, text, *_ in docs:
        words, hit, found = split(text), set(), set()
        for n in {len(p) for p in phrases}:
            for k in range(len(words) - n + 1):
                if (owners := phrases.get(tuple(words[k:k + n]))) is not None:
                    hit.update(range(k, k + n))
                    found |= owners
        yield doc, len(words), len(hit), tuple(sorted(str(i) for i in found if i is not None))


@pytest.mark.parametrize("window", [2, 10])
def test_benchmark_passages_match_brute_force(leaks, window, monkeypatch):
    docs, items, table, benchmark = leaks
    want = Counter(expected_leaks(docs, items, window))
    got = decontamination.benchmark_passages(number_rows(table), benchmark, window).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(r["items"])) for r in got) == want
    assert all(sum(s.words for s in r.spans) == r.n_hit for r in got)
    monkeypatch.setattr(decontamination, "PHRASE_BYTES", 900)  # several blocks of phrases, the same result
    got = decontamination.benchmark_passages(number_rows(table), benchmark, window).collect()
    assert Counter((r.doc_id, r.n_words, r.n_hit, tuple(sorted(r["items"]))) for r in got) == want


def test_long_text_is_indexed_in_parts(leaks, monkeypatch):
    docs, items, *_ = leaks
    phrases = decontamination.Phrases.of([(str(i), t) for i, t in items], 10)
    texts = [(t or "").encode() for _, t, *_ in docs]
    whole = decontamination.search_shard(texts, phrases)
    monkeypatch.setattr(decontamination, "INDEX_WORDS", 40)
    assert [r[:2] for r in decontamination.search_shard(texts, phrases)] == [r[:2] for r in whole]


def test_cut_passages_leave_the_rest(spark, leaks):
    docs = spark.createDataFrame([(1, "One. é Two, three FOUR! é five", "en", "x"), (2, None, None, None), (1, "clean", "en", "y")], DOCS)
    benchmark = spark.createDataFrame([(7, "two three four")], "item_id long, text string")
    got = decontamination.cut_benchmark_passages(docs, benchmark)
    assert got.columns == docs.columns
    assert sorted(map(str, (r.text for r in got.collect()))) == ["None", "One. é ! é five", "clean"]


def test_wavelet_tree_and_suffixes():
    r = np.random.default_rng(3)
    symbols = r.integers(0, 6, 400)
    tree = decontamination.WaveletTree(symbols, 3)
    for at in (0, 1, 63, 64, 200, 399):
        s, rank = tree.symbol_and_rank(np.array([at]))
        assert s[0] == symbols[at] and rank[0] == (symbols[:at] == symbols[at]).sum() == tree.rank(s, np.array([at]))[0]
    runs = "".join(map(str, symbols)) + "0"
    order = decontamination.sort_suffixes(np.r_[symbols, 0], 3).tolist()
    assert order == sorted(range(len(runs)), key=lambda i: (runs[i:runs.index("0", i)], i))


def test_no_benchmark_and_no_documents(spark, leaks):
    _, _, table, benchmark = leaks
    nothing = spark.createDataFrame([], "item_id long, text string")
    rows = decontamination.summarise_contamination(table, nothing).collect()
    assert len(rows) == table.count() and not any(r.contaminated or r.n_items for r in rows)
    assert decontamination.summarise_contamination(spark.createDataFrame([], DOCS), benchmark).count() == 0


def is_near(a: str, b: str) -> bool:
    """One code point inserted, deleted or replaced."""
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_spelling_variants_match_all_pairs(spark):
    r = random.Random(4)
    words = Counter()
    for _ in range(40):
        word = "".join(r.choice(["an", "na", "ß", "oo", "é", "t"]) for _ in range(6))[:9]
        words[word] += r.choice([2, 30, 500])
        for _ in range(6):
            i = r.randrange(len(word))
            word = r.choice([word[:i] + word[i + 1:], word[:i] + r.choice("anoé") + word[i:], word[:i] + "n" + word[i + 1:]])
            words[word] += r.choice([1, 2, 3, 40])
    words.update({"a" * 8: 5, "a" * 7: 5, "variant": 2, "variants": 30, "variantsy": 400, "variantsyo": 5000})
    table = spark.createDataFrame([(w, i) for w, n in words.items() for i in range(n)] + [(None, 0)], "word string, n long")
    known = {w: n for w, n in words.items() if n > 1 and len(w) > 6}
    near = {w: [x for x in known if is_near(w, x)] for w in known}
    form = {w: f for w in known if near[w] and known[f := min(near[w], key=lambda x: (-known[x], x))] >= 10 * known[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    got = spelling.group_variants(table).collect()
    assert len(form) > 20 and any(root(w) != f for w, f in form.items())
    assert sorted(map(tuple, got), key=str) == sorted(
        ((w, form.get(w), root(w), n, len(near[w]), known.get(form.get(w))) for w, n in known.items()), key=str)


def test_words_are_whole_runs(spark):
    docs = spark.createDataFrame([(1, "Abcdefg-ÀÉdefgh9abcdef, xabcdefgh"), (2, None), (3, "")], "doc_id long, text string")
    assert sorted(r.word for r in spelling.corpus_words(docs).collect()) == ["abcdefg", "xabcdefgh", "ÀÉdefgh"]
    assert spelling.group_variants(spelling.corpus_words(docs.limit(0))).count() == 0


def test_filter_audit_matches_a_replay(spark):
    r = random.Random(6)
    texts = [" ".join(r.choice(["a", "B", "c#", "dd", "e", str(r.random())]) for _ in range(r.choice([0, 5, 230]))) for _ in range(25)]
    docs = [(i, r.choice([*texts, None]), r.choice(["en", "de", "", None]), "x") for i in range(120)]
    labels = [(i, r.choice([0, 1, None]), r.choice([0, 1])) for i in range(0, 150, 2)]
    marks, first, cells = {i: (q == 1, t == 1) for i, q, t in labels}, {}, Counter()
    for i, text, lang, _ in docs:
        text = text or ""
        words = text.split()
        fails = (len(words) < 200, 100 * len(set(words)) < 50 * len(words),
                 100 * sum("A" <= c <= "Z" for c in text) > 3 * len(text), bool(re.search(r"[#$%&*|]", text)), first.setdefault(text, i) < i)
        cells[lang or "", "".join(f for f, x in zip("ABCDE", fails) if x), *marks.get(i, (False, False))] += 1
    want, shapley = defaultdict(lambda: [0] * 6), Counter()
    for order in map("".join, permutations("ABCDE")):
        for (part, fails, good, toxic), n in cells.items():
            there = True
            for step, f in enumerate(order, 1):
                removed = n * (there and f in fails)
                there = there and f not in fails
                row = (n * there, removed, n * (f in fails) - removed, n * (fails == f), removed * good, removed * toxic)
                want[part, order, step] = [a + b for a, b in zip(want[part, order, step], row)]
                shapley[part, f] += removed
    table = spark.createDataFrame(docs, "doc_id long, text string, lang string, mask string").repartition(4)
    got = filter_audit.audit_filters(table, spark.createDataFrame(labels, "doc_id long, quality int, toxic int")).collect()
    assert len(got) == len(want) == 3 * 600
    assert all([*r[3:]] == [*want[r.part, r.filter_order, r.step], shapley[r.part, r.filter_order[r.step - 1]]] for r in got)
    assert filter_audit.audit_filters(table.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int")).count() == 0
