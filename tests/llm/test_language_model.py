"""The backoff automaton against a plain Python model of the same smoothing, on small made-up texts."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from ludex.llm import lm_score


def plain_scores(rows, order):
    """log10 probability of every text, from dictionaries of n-gram counts."""
    cut = lambda t: ["<start>", *re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()), "<end>"]
    count = Counter()
    for _, text, held_out in rows:
        words = cut(text)
        count.update(tuple(words[i : i + k]) for k in range(1, order + 1) for i in range(len(words) - k + 1) if not held_out)
    tokens = {g: c for g, c in count.items() if len(g) == 1 and g != ("<start>",)}
    n, once = sum(tokens.values()), sum(c == 1 for c in tokens.values())
    growth = []
    for k in range(1, order):
        groups = {}
        for gram, c in count.items():
            if len(gram) == k and gram != ("<start>",):
                groups.setdefault(c.bit_length(), []).append(c)
        followers, low, high = sum(len(g) == k + 1 for g in count), 0.01, 0.99
        for _ in range(30):
            x = (low + high) / 2
            expected = sum(len(g) * (sum(g) / len(g)) ** x for g in groups.values())
            low, high = (x, high) if expected < followers else (low, x)
        growth.append((low + high) / 2)

    def chance(context, word):
        if not context:
            unseen = (once + 1) / (n + 2)
            return tokens[word,] / n * (1 - unseen) if (word,) in tokens else unseen
        shorter, c = chance(context[1:], word), count[context]
        if not c:
            return shorter
        x = growth[len(context) - 1]
        return (1 - x * c ** (x - 1)) * count[*context, word] / c + x * c ** (x - 1) * shorter

    def score(words):
        return sum(math.log10(chance(tuple(words[max(0, i - order + 1) : i]), words[i])) for i in range(1, len(words)))

    return {i: score(cut(text)) for i, text, _ in rows}


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_equal_a_plain_model(spark, order):
    draw = random.Random(order)
    words = ["".join(draw.choices("abcdé", k=draw.randint(1, 3))) for _ in range(120)]
    texts = [" ".join(draw.choices(words, weights=range(1, 121), k=k)) for k in (0, 1, 2, 3, 255, 256, 257, 3000, *range(5, 60))]
    rows = [(i, t, i % 5 == 2) for i, t in enumerate([None, *texts, texts[5], "never seen before", "\t A  a\n"])]
    docs = spark.createDataFrame(rows, "id long, text string, held_out boolean")
    want = plain_scores(rows, order)
    for limits in ({}, {"block_bytes": 3000, "shard_bytes": 1000}):
        got = {r["id"]: r["score"] for r in lm_score.score_texts(docs, order, **limits).collect()}
        assert got.keys() == want.keys()
        assert all(math.isclose(got[i], want[i], rel_tol=1e-9, abs_tol=1e-9) for i in want)


def test_a_model_without_training_texts_scores_all(spark):
    docs = spark.createDataFrame([(1, "a b", True), (2, None, True)], "id long, text string, held_out boolean")
    assert {(r["id"], r["n_tokens"], r["n_known"], r["train_tokens"]) for r in lm_score.score_texts(docs).collect()} == {(1, 3, 0, 0), (2, 1, 0, 0)}


def test_messages_never_outnumber_ngrams(spark):
    import pyarrow as pa

    rows = pa.table({"text": ["a b c", "a b"], "held_out": [False, False], "block": pa.array([0, 0], pa.int32())})
    few, many = (lm_score._requests(3, 48, shards)(rows) for shards in (1, 1 << 20))
    assert few.num_rows == 1 and many.num_rows <= len(lm_score.unpack(few["keys"][0].as_py()))
