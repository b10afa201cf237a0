"""Text quality by weak supervision: rules vote or abstain, and their agreement tells how far to trust each.

No rule decides alone.  Each looks at one trait of a text and votes good, bad or not at all.  With no
labels, expectation-maximisation estimates from all texts how often every rule is right about good and
about bad ones, and turns the votes on a text into the probability that it is good.

Votes are few, so texts are counted per pattern of votes first (at most three to the power of the
number of rules) and the estimate runs on those counts, whatever the size of the corpus.

Null, empty and blank texts have no words and every count 0; no rule votes on them and they fail the
basic check.  Repeated rows count each time, very long texts are read whole and an empty table gives an
empty result.  Carried columns keep their names; the added struct column takes a free one.
"""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm.frames import free_name
from ludex.plans.common import output_dir, write_and_read

SPACE = r"\x20\x09-\x0D"
LEAST_WORDS = 50
MOST_REPEATED = 50  # percent of the words
ROUNDS = 100  # of the estimate, at most; it ends once nothing moves by TOLERANCE
TOLERANCE = 1e-4
#: Texts that each estimate is based on besides those counted, half of them on either side.
PRIOR_TEXTS = 2.0
_PLACE = (1 << 31) - 1  # the low bits of a number that holds half a hash and a place


class Rule(NamedTuple):
    """Votes good while a trait is at most ``good``, bad from ``bad`` on, and abstains between them or without a value."""

    name: str
    trait: str  # SQL over the counts of :func:`text_traits`
    good: float
    bad: float


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", 0.02, 0.1),
    Rule("repeats", "try_divide(n_repeat_words, n_words)", 0.1, 0.3),
    Rule("lines", "try_divide(n_dup_lines, n_lines)", 0.1, 0.3),
    Rule("bare", "try_divide(n_bare, n_words)", 0.05, 0.2),
    Rule("capitals", "try_divide(n_capitals, n_letters)", 0.2, 0.5),
    Rule("spelling", "1 - try_divide(n_letters, word_chars)", 0.12, 0.25),
    Rule("word_length", "abs(try_divide(word_chars, n_words) - 5.5)", 2.5, 5),
)


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _neighbours(ranked: str, alike, of) -> Column:
    """``of`` both elements of every pair of neighbours that are ``alike``, in order and once each."""
    n = F.greatest(F.size(ranked) - 1, F.lit(0))
    pairs = F.zip_with(F.slice(ranked, 1, n), F.slice(ranked, 2, n), lambda x, y: F.when(alike(x, y), F.array(of(x), of(y))))
    return F.sort_array(F.array_distinct(F.flatten(F.filter(pairs, lambda x: x.isNotNull()))))


def text_traits(texts: DataFrame) -> DataFrame:
    """Counts over the column ``text``, beside the column ``kept``.

    n_words, word_chars (characters in words), n_symbols, n_bare (words without letter or digit), n_letters, n_capitals, n_lines (with a word),
    n_dup_lines (equal to an earlier one) and n_repeat_words: words in a run of three words that the text
    holds at least twice.  For these, runs are hashed; texts with a repeated hash go on and have their
    places sorted by half a hash, which is quick, and then those that share it by the whole.
    """
    words = F.array_remove(F.split("text", f"[{SPACE}]+"), "")
    runs = _let(words, lambda w: F.struct(
        F.size(w).alias("n"), F.length(F.array_join(w, "")).alias("chars"),
        F.when(F.size(w) > 3, F.transform(F.sequence(F.lit(1), F.size(w) - 2), lambda i: F.xxhash64(
            F.element_at(w, i), F.element_at(w, i + 1), F.element_at(w, i + 2)))).alias("hashes")))
    lines = _let(F.filter(F.split("text", "\n"), lambda line: line.rlike(f"[^{SPACE}]")),
                 lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("different")))

    def without(pattern: str) -> Column:
        return F.length(F.regexp_replace("text", pattern, ""))

    counted = texts.withColumn("text", F.coalesce("text", F.lit(""))).select(
        "kept", runs.alias("runs"), lines.alias("lines"), without(r"[^#*$%&|<>]+").alias("n_symbols"), without(r"\P{L}+").alias("n_letters"),
        without(r"\P{Lu}+").alias("n_capitals"), F.regexp_count("text", F.lit(rf"(?<![^{SPACE}])[^\p{{L}}\p{{N}}{SPACE}]++(?![^{SPACE}])")).alias("n_bare"))
    named = counted.select("*", F.col("runs.n").alias("n_words"), F.col("runs.chars").alias("word_chars"), F.col("runs.hashes").alias("hashes"),
                           F.col("lines.n").alias("n_lines"), (F.col("lines.n") - F.col("lines.different")).alias("n_dup_lines")).drop("runs", "lines")
    halves = named.withColumn("ranked", F.when(F.size(F.array_distinct("hashes")) < F.size("hashes"), F.sort_array(
        F.transform("hashes", lambda h, i: h.bitwiseAND(~_PLACE).bitwiseOR(i.cast("long"))))))
    likely = halves.withColumn("likely", _neighbours("ranked", lambda x, y: F.shiftright(x, 31) == F.shiftright(y, 31), lambda x: x.bitwiseAND(_PLACE).cast("int")))
    whole = likely.withColumn("ranked", F.sort_array(F.transform("likely", lambda i: F.struct(F.element_at("hashes", i + 1).alias("h"), i.alias("i")))))
    again = whole.withColumn("likely", _neighbours("ranked", lambda x, y: x["h"] == y["h"], lambda x: x["i"]))
    # Each place adds the words up to the next place, three at most.
    steps = F.zip_with("likely", F.slice("likely", 2, F.greatest(F.size("likely"), F.lit(1))), lambda x, y: F.least(F.coalesce(y - x, F.lit(3)), F.lit(3)))
    repeated = F.coalesce(F.aggregate(steps, F.lit(0), lambda total, x: total + x), F.lit(0))
    names = ["n_words", "word_chars", "n_symbols", "n_bare", "n_letters", "n_capitals", "n_lines", "n_dup_lines"]
    return again.select("kept", *[F.col(c).cast("long").alias(c) for c in names], repeated.cast("long").alias("n_repeat_words"))


def votes(rules: tuple[Rule, ...] = RULES) -> list[Column]:
    """1 (good), -1 (bad) or 0 (abstains) of every rule, over the columns of :func:`text_traits`."""
    return [F.when(F.expr(r.trait) <= r.good, 1).when(F.expr(r.trait) >= r.bad, -1).otherwise(0).alias(r.name) for r in rules]


class Trust(NamedTuple):
    """What agreement tells: the share of good texts, and how often each rule's votes are right about good and bad ones."""

    good_share: float
    right: dict[str, tuple[float, float]]


def good_probability(trust: Trust) -> Column:
    """Probability that a text is good, given the votes on it; abstaining says nothing."""
    odds = F.lit(math.log(trust.good_share / (1 - trust.good_share)))
    for name, (of_good, of_bad) in trust.right.items():
        odds += F.when(F.col(name) > 0, math.log(of_good / (1 - of_bad))).when(F.col(name) < 0, math.log((1 - of_good) / of_bad)).otherwise(0.0)
    return 1 / (1 + F.exp(-odds))


def estimate_trust(patterns: DataFrame, names: list[str], rounds: int = ROUNDS) -> Trust:
    """Estimate how far to trust each rule from how many texts (``n``) have which votes.

    The first guess takes the share of good votes for the probability.  A rule never counts as worse
    than chance, so good and bad can't change places.
    """
    good_votes, cast = (sum(F.col(name).isin(*which).cast("int") for name in names) for which in ([1], [1, -1]))
    chance = F.coalesce(F.try_divide(good_votes, cast), F.lit(0.5))
    trust = None
    for _ in range(rounds):
        weighed = patterns.select("*", (F.col("n") * chance).alias("w_good")).select("*", (F.col("n") - F.col("w_good")).alias("w_bad"))
        sums = [F.sum(F.when(F.col(name) == vote, F.col(weight))).alias(f"{name} {vote} {weight}") for name in names for weight in ("w_good", "w_bad") for vote in (1, -1)]
        found = weighed.agg(F.sum("w_good").alias("good"), F.sum("n").alias("n"), *sums).first()
        share = ((found["good"] or 0) + PRIOR_TEXTS / 2) / ((found["n"] or 0) + PRIOR_TEXTS)
        right = {}
        for name in names:
            up_good, down_good, up_bad, down_bad = (found[f"{name} {vote} {weight}"] or 0 for weight in ("w_good", "w_bad") for vote in (1, -1))
            of_good = (up_good + PRIOR_TEXTS / 2) / (up_good + down_good + PRIOR_TEXTS)
            of_bad = (down_bad + PRIOR_TEXTS / 2) / (up_bad + down_bad + PRIOR_TEXTS)
            right[name] = of_good, max(of_bad, 1 - of_good)
        before, trust = trust, Trust(share, right)
        if before and all(abs(a - b) < TOLERANCE for x, y in zip(right.values(), before.right.values()) for a, b in zip(x, y)):
            break
        chance = good_probability(trust)
    return trust


def judge_texts(spark: SparkSession, docs: DataFrame, text_col: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` without its text, with a struct of its traits, votes and ``probability`` of being good in the last column.

    Texts are read once; their traits are stored.
    """
    carried = [c for c in docs.columns if c != text_col]
    kept = F.struct(*[F.col(f"`{c}`") for c in carried]) if carried else F.lit(0)
    traits = text_traits(docs.select(kept.alias("kept"), F.col(text_col).alias("text")))
    base, names = output_dir(spark, "weak_supervision"), [r.name for r in rules]
    judged = write_and_read(spark, traits.select("*", *votes(rules)), f"{base}/votes")
    patterns = write_and_read(spark, judged.groupBy(*names).agg(F.count("*").alias("n")).coalesce(1), f"{base}/patterns")  # few rows
    probability = good_probability(estimate_trust(patterns, names)).alias("probability")
    found = F.struct(*[c for c in judged.columns if c != "kept"], probability).alias(free_name(docs, "judged"))
    return judged.select(*[F.col(f"kept.`{c}`") for c in carried], found)


def document_verdicts(spark: SparkSession, folder: str, least: float = 0.5) -> DataFrame:
    """Which documents to keep: those that pass the basic check and are good with a probability of ``least`` or more."""
    found = judge_texts(spark, spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))
    return found.select("doc_id", "judged.*").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (~failed & (F.col("probability") >= least)).alias("kept"), "probability")
