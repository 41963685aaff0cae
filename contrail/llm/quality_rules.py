"""Document quality by weak supervision: rules vote, and their votes are weighed by learnt accuracy.

No rule rejects a document alone. Each votes good (1), bad (-1) or abstains
(0). Expectation-maximisation over the counts of vote patterns estimates how
often each rule is right on good and on bad documents, without labels; a
document stays if the posterior probability that it is good reaches one half.
All work is done by built-in column functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.rows import ROW, SPACE, number_rows, text_or_empty
from contrail.session import checkpoint_root

STATS = "__stats"
WINDOW = 8
#: (statistic, good if at most, bad if at least); between the two a rule abstains.
RULES = (
    ("symbols_per_word", 0.02, 0.1),
    ("capital_share", 0.15, 0.5),
    ("repeated_share", 0.0, 0.3),
    ("duplicate_line_share", 0.0, 0.55),
    ("shouts_per_word", 0.02, 0.1),
    ("odd_word_length", 0.0, 3.0),
)
#: Before any data: the share of good documents, and the chance that a rule votes good on a good
#: and on a bad one (each rule sees one kind of fault only); they weigh as much as PSEUDO documents.
START_GOOD, GOOD_VOTE, BAD_VOTE, PSEUDO = 0.8, 0.999, 0.8, 50
#: Thresholds are set so that good documents seldom break them. That belief weighs TRUST times the
#: data: else the commonest single fault would be taken for a trait of good documents.
TRUST = 4


def with_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with a struct of counts and ratios of its whole text in ``__stats``.

    Null texts count as empty; every ratio of an empty text is 0.
    """
    t, w, h, s = (F.col(f"__quality_{x}") for x in ("text", "words", "windows", "sorted"))
    out = docs.withColumn("__quality_text", text_or_empty())
    out = out.withColumn("__quality_words", F.array_remove(F.split(t, SPACE), ""))
    out = out.withColumn("__quality_windows", F.when(
        F.size(w) >= WINDOW, F.transform(F.sequence(F.lit(1), F.size(w) - (WINDOW - 1)),
                                         lambda i: F.xxhash64(F.slice(w, i, WINDOW)))))
    out = out.withColumn("__quality_sorted", F.when(
        F.size(F.array_distinct(h)) < F.size(h),
        F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))))
    twice = F.filter(s, lambda e, k: (e.x == F.get(s, k - 1).x) | F.coalesce(e.x == F.get(s, k + 1).x, F.lit(False)))
    out = out.withColumn("__quality_starts", F.sort_array(F.transform(twice, lambda e: e.i)))
    covered = F.aggregate(
        "__quality_starts", F.struct(F.lit(0).alias("n"), F.lit(-WINDOW).alias("last")),
        lambda a, p: F.struct((a.n + F.least(F.lit(WINDOW), p - a["last"])).alias("n"), p.alias("last")),
        lambda a: a.n)
    out = out.withColumn("__quality_lines", F.filter(F.split(t, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")))
    lines = F.col("__quality_lines")

    def count(pattern: str) -> Column:
        return F.length(F.regexp_replace(t, pattern, "")).cast("long")

    out = out.withColumn("__quality_counts", F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.concat_ws("", w)).cast("long").alias("word_chars"),
        count(r"[^#*$%&|<>]+").alias("n_symbols"),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
        count(r"\P{Lu}+").alias("n_capitals"), count(r"[^!?]+").alias("n_shouts"),
        F.size(lines).alias("n_lines")))
    c = F.col("__quality_counts")
    words, chars = F.greatest(c.n_words, F.lit(1)), F.greatest(c.word_chars, F.lit(1))
    return out.withColumn(STATS, F.struct(
        "__quality_counts.*",
        (c.n_symbols / words).alias("symbols_per_word"), (c.n_capitals / chars).alias("capital_share"),
        (c.n_repeat_words / words).alias("repeated_share"),
        (c.n_dup_lines / F.greatest(c.n_lines, F.lit(1))).alias("duplicate_line_share"),
        (c.n_shouts / words).alias("shouts_per_word"),
        F.when(c.n_words > 0, F.greatest(F.lit(0.0), F.abs(c.word_chars / words - 6.5) - 3.5))
        .otherwise(0.0).alias("odd_word_length"),
    )).drop(*[f"__quality_{x}" for x in ("text", "words", "windows", "sorted", "starts", "lines", "counts")])


def votes() -> Column:
    """The votes of all rules as an array of -1, 0 and 1."""
    return F.array(*[F.when(F.col(f"{STATS}.{name}") >= bad, -1)
                     .when(F.col(f"{STATS}.{name}") <= good, 1).otherwise(0) for name, good, bad in RULES])


def base_failed() -> Column:
    """True for texts under 20 words, or with over 30% of their words in repeated windows."""
    s = F.col(STATS)
    return (s.n_words < 20) | (100 * s.n_repeat_words > 30 * s.n_words)


@dataclass(frozen=True)
class RuleModel:
    """Share of good documents, and each rule's chance to vote good on a good and on a bad one."""

    prior: float
    good: tuple[float, ...]
    bad: tuple[float, ...]

    def posterior(self, votes: Column) -> Column:
        """Probability that a document with these votes is good; abstentions say nothing."""
        odds = F.lit(math.log(self.prior / (1 - self.prior)))
        for i, (g, b) in enumerate(zip(self.good, self.bad)):
            vote = F.get(votes, F.lit(i))
            odds += F.when(vote == 1, math.log(g / b)).when(vote == -1, math.log((1 - g) / (1 - b))).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def fit_rules(votes: DataFrame, rounds: int = 12) -> RuleModel:
    """Estimate rule accuracies from a table with a ``votes`` array per document.

    The documents are first counted per vote pattern, of which there are at most
    3 ** len(RULES), so every round works on a small table. Pseudo-counts keep
    all chances between 0 and 1, also for an empty table.
    """
    n = len(RULES)
    patterns = votes.groupBy("votes").count().coalesce(1).checkpoint()
    start = RuleModel(START_GOOD, (GOOD_VOTE,) * n, (BAD_VOTE,) * n)
    model = start
    for _ in range(rounds):
        good = F.col("count") * F.col("p")
        sums = [F.sum(F.when(F.get("votes", F.lit(i)) == v, x)).alias(f"{side}{i}_{v}")
                for i in range(n) for v in (1, -1) for side, x in (("g", good), ("b", F.col("count") - good))]
        r = patterns.withColumn("p", model.posterior(F.col("votes"))).agg(
            F.sum("count").alias("n"), F.sum(good).alias("good"), *sums).first()

        def chance(side: str, i: int, before: float) -> float:
            up, down = (r[f"{side}{i}_{v}"] or 0.0 for v in (1, -1))
            weight = PSEUDO + (TRUST * (r["n"] or 0) if side == "g" else 0)
            return (up + weight * before) / (up + down + weight)

        model = RuleModel(((r["good"] or 0) + PSEUDO * start.prior) / ((r["n"] or 0) + PSEUDO),
                          tuple(chance("g", i, GOOD_VOTE) for i in range(n)),
                          tuple(chance("b", i, BAD_VOTE) for i in range(n)))
    return model


def judge(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, its counts, base_failed, kept and good_probability."""
    checkpoint_root(docs.sparkSession)
    stats = (with_statistics(docs.select("doc_id", "text")).drop("text")
             .withColumn("votes", votes()).withColumn("base_failed", base_failed()).checkpoint())
    quality = fit_rules(stats).posterior(F.col("votes"))
    return stats.select(
        "doc_id", *[f"{STATS}.{c}" for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        "base_failed", (~F.col("base_failed") & (quality >= 0.5)).alias("kept"), quality.alias("good_probability"))


def drop_low_quality(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that the rules reject.

    The statistics are computed again when the rows are filtered, which costs
    less than moving every text to a join.
    """
    checkpoint_root(docs.sparkSession)
    model = fit_rules(with_statistics(docs.select("text")).select(votes().alias("votes")))
    # Spark moves no filter below a row number, so the statistics are computed once, not per use.
    judged = number_rows(with_statistics(docs))
    keep = ~base_failed() & (model.posterior(votes()) >= 0.5) & (F.col(ROW) >= 0)
    return judged.filter(keep).drop(STATS, ROW)
