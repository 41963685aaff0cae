"""Spelling variants of a corpus' words, found through pivotal grams.

Two words are near if one code point is inserted, deleted or replaced. All
bigrams have a common order, rarest first. A word's prefix is its three rarest
bigrams; two of them that do not overlap are its pivots. One edit cannot touch
both, so of two near words the one whose prefix ends earlier in the order has a
pivot that stands in the prefix of the other.

A bigram may be shared by a large part of a vocabulary, so words that share one
are not compared pair by pair. The edit lies to one side of the common gram, and
the rest of both words is the same around it: pivots are looked up together with
the word that remains when one place beside the gram is left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.session import checkpoint_root

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LETTERS = r"[a-zÀ-ÿ]"
MIN_LENGTH, MIN_COUNT = 7, 2
#: A form is this many times as frequent as the variants that it stands for.
FACTOR = 10
GRAM, PIVOTS = 2, 2
#: Bigrams of one edit's prefix.
PREFIX = GRAM + 1


def corpus_words(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Every run of letters of at least ``min_length`` code points, as (doc_id, word); A-Z become a-z.

    Null texts have no words.
    """
    lower = F.translate(F.col("text").cast("string"), UPPER, LOWER)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(
        lower, F.lit(f"{LETTERS}{{{min_length},}}"), F.lit(0))).alias("word"))


def choose_pivots(prefix: list[tuple[int, int]], weights: list[int]) -> tuple[int, ...]:
    """Places of PIVOTS grams that do not overlap and have the least weight together.

    ``prefix`` lists (place, rank) by place. For each gram, ``done`` has the
    cheapest choice of 1, 2, ... grams that ends with it.
    """
    done: list[dict[int, tuple[int, tuple[int, ...]]]] = []
    for place, rank in prefix:
        free = [d for (other, _), d in zip(prefix, done) if other + GRAM <= place]
        chosen = {1: (weights[rank], (place,))}
        for k in range(2, PIVOTS + 1):
            before = [d[k - 1] for d in free if k - 1 in d]
            if before:
                cost, places = min(before)
                chosen[k] = cost + weights[rank], (*places, place)
        done.append(chosen)
    return min(d[PIVOTS] for d in done if PIVOTS in d)[1]


def word_keys(word: str, ranks: dict[str, int], weights: list[int], pivots: bool) -> tuple[set[int], int]:
    """Keys under which a word looks for others (``pivots``) or is found, and the rank at which its prefix ends.

    A key is a hash of a gram and of the word, whole or without one place outside the gram.
    """
    grams = sorted((ranks[word[i:i + GRAM]], i) for i in range(len(word) - GRAM + 1))
    last = grams[PREFIX - 1][0]
    prefix = sorted((place, rank) for rank, place in grams if rank <= last)  # with all grams of the last rank
    rank_at = dict(prefix)
    places = choose_pivots(prefix, weights) if pivots else tuple(rank_at)
    keys = set()
    for i in range(len(word)):
        rest = (word[:i] + word[i + 1:]).encode()
        for place in places:
            if not place <= i < place + GRAM:
                keys.add(xxhash.xxh3_64_intdigest(rest, rank_at[place]) >> 1)
                if pivots:
                    break  # one pivot that the edit leaves alone is enough
    whole = word.encode()
    keys.update(xxhash.xxh3_64_intdigest(whole, rank_at[place]) >> 1 for place in places)
    return keys, last


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of near words, both ways, of a table of different words with counts: word, n, near, near_n.

    Words need at least four code points, so that two pivots fit.
    """
    grams = F.transform(F.sequence(F.lit(1), F.length("word") - (GRAM - 1)), lambda i: F.substring(F.col("word"), i, F.lit(GRAM)))
    # The alphabet bounds this list: 90 letters make 8100 bigrams.
    counted = words.select(F.explode(grams).alias("gram")).groupBy("gram").count().orderBy("count", "gram").collect()
    ranks, weights = {r["gram"]: i for i, r in enumerate(counted)}, [r["count"] for r in counted]

    def keyed(pivots: bool) -> DataFrame:
        def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, 2000):
                    part = batch.slice(at, 2000)
                    keys, owners, ends = [], [], []
                    for i, word in enumerate(part["word"].to_pylist()):
                        own, last = word_keys(word, ranks, weights, pivots)
                        keys += own
                        owners += [i] * len(own)
                        ends += [last] * len(own)
                    owner = pa.array(owners, pa.int32())
                    yield pa.RecordBatch.from_pydict({"key": pa.array(keys, pa.int64()), "last": pa.array(ends, pa.int32()),
                                                      "word": part["word"].take(owner), "n": part["n"].take(owner)})
        return words.select("word", "n").mapInArrow(emit, "key long, last int, word string, n long")

    a, b = keyed(True).alias("a"), keyed(False).alias("b")
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.last") <= F.col("b.last")) & (F.col("a.word") != F.col("b.word")))
    pairs = pairs.filter(F.levenshtein("a.word", "b.word", 1) == 1)
    one, other = (F.struct(F.col(f"{x}.word").alias("word"), F.col(f"{x}.n").alias("n")) for x in "ab")
    both = F.explode(F.array(F.struct(one.alias("x"), other.alias("y")), F.struct(other.alias("x"), one.alias("y"))))
    return pairs.select(both.alias("p")).select(
        "p.x.word", "p.x.n", F.col("p.y.word").alias("near"), F.col("p.y.n").alias("near_n")).distinct()


def follow_forms(forms: DataFrame) -> DataFrame:
    """The last form of every word that has one, as (word, root), of a table of (word, form, form_n).

    Every step is FACTOR times as frequent as the one before, so the greatest
    count bounds the length of a chain. Each pass doubles how far a word sees.
    """
    roots = forms.filter("form is not null").select("word", F.col("form").alias("root"))
    most, steps = forms.agg(F.max("form_n")).first()[0] or 0, 1
    while FACTOR ** (steps + 1) <= most:
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root")).checkpoint()
        steps *= 2
    return roots


def group_variants(words: DataFrame) -> DataFrame:
    """Variants among the rows of a table with a column ``word``: word, form, root, n, n_near, form_n.

    n counts a word's rows, so repeated rows count each; null words are left out,
    as are words of fewer than MIN_LENGTH code points or MIN_COUNT rows. n_near
    counts the near words. A word's form is its most frequent near word, if that
    is FACTOR times as frequent; of ties the first in code-point order. root
    follows the forms to the last. An empty table gives an empty result.
    """
    checkpoint_root(words.sparkSession)
    known = (words.groupBy("word").agg(F.count("*").alias("n"))
             .filter((F.col("n") >= MIN_COUNT) & (F.length("word") >= MIN_LENGTH)).checkpoint())
    best = near_words(known).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("n"), F.col("near").alias("word"))).alias("best"))
    enough = -F.col("best.n") >= FACTOR * F.col("n")
    forms = known.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(enough, F.col("best.word")).alias("form"), F.when(enough, -F.col("best.n")).alias("form_n")).checkpoint()
    return forms.join(follow_forms(forms), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
