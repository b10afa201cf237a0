"""Text verdicts, hard negatives and token alignment against brute-force versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import json
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from ludex.llm import hard_negatives, token_alignment, weak_supervision

WORD = r"[^\x20\x09-\x0D]+"
_draw = random.Random(11)


def prose(n: int) -> str:
    return " ".join("".join(_draw.choices("aeinrstlé", k=_draw.randint(2, 9))) for _ in range(n)) + "."


# Made up for the tests: clean texts, junk of several kinds, nulls, blanks, repeats, odd spaces and a very long text.
GOOD = [prose(_draw.randint(60, 200)) for _ in range(60)]
JUNK = [re.sub(" ", "&&& ", prose(90)) for _ in range(6)] + [re.sub(" ", "!! ", prose(90)).upper() for _ in range(6)] + [re.sub(" ", " | ", prose(90)) for _ in range(6)]
ODD = [None, "", " \n\t ", "one", "a b c a b c", "a a a a", "a a a a a b a a a", "same line\nsame line\n\n\nsame line ", "é  x　 y", "á ﬁ 🙂<|endoftext|> z\n\n \n b  ",
       "a▁b c", "tab\tend \n", "x" * 5000, "word " * 20_000, prose(30_000)]
TEXTS = GOOD + JUNK + ODD + ODD[:5]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "r", "j", 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, row string, judged string, pairs int")


def folder_with(tmp_path, **tables) -> str:
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def traits(text):
    words, at = re.findall(WORD, text or ""), defaultdict(list)
    for i in range(len(words) - 2):
        at[tuple(words[i : i + 3])].append(i)
    repeated = len({i + k for v in at.values() if len(v) > 1 for i in v for k in range(3)})
    lines = [x for x in (text or "").split("\n") if re.search(WORD, x)]
    failed = len(words) < 50 or 100 * repeated > 50 * len(words)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), repeated, failed


def test_verdicts_count_like_plain_python_and_tell_junk_apart(spark, docs, tmp_path):
    found = {r[0]: r for r in weak_supervision.document_verdicts(spark, folder_with(tmp_path, documents=docs)).collect()}
    assert {i: tuple(r[1:7]) for i, r in found.items()} == {i: traits(t) for i, t in enumerate(TEXTS)}
    assert all(found[i]["kept"] for i in range(len(GOOD)))
    assert not any(found[i]["kept"] for i in range(len(GOOD), len(GOOD) + len(JUNK)))


def test_rules_keep_clashing_columns_and_empty_tables(spark, docs):
    judged = weak_supervision.judge_texts(spark, docs)
    assert judged.columns == ["doc_id", "row", "judged", "pairs", "judged_"] and judged.where("judged = 'j'").count() == len(TEXTS)
    assert weak_supervision.judge_texts(spark, docs.limit(0)).count() == 0


def test_estimated_trust_equals_how_votes_were_drawn(spark):
    """Votes drawn with known accuracies: the estimate finds them without seeing which texts are good."""
    draw, right, rows = np.random.default_rng(3), {"a": (0.95, 0.8), "b": (0.9, 0.7), "c": (0.97, 0.6), "d": (0.85, 0.9)}, Counter()
    for good in draw.random(40_000) < 0.8:
        cast = draw.random(4) < 0.9
        rows[tuple(int(c) * (1 if (draw.random() < (x if good else 1 - y)) else -1) for c, (x, y) in zip(cast, right.values()))] += 1
    patterns = spark.createDataFrame([(*k, n) for k, n in rows.items()], "a int, b int, c int, d int, n long")
    trust = weak_supervision.estimate_trust(patterns, list(right))
    assert abs(trust.good_share - 0.8) < 0.03
    for name, (of_good, of_bad) in right.items():
        assert abs(trust.right[name][0] - of_good) < 0.03 and abs(trust.right[name][1] - of_bad) < 0.06


def mined(rows, is_anchor):
    """Plain search over rows of (id, label, whole vector)."""
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    x, out = np.array([r[2] for r in rows]), []
    for k in range(len(rows)):
        if not is_anchor(int(ids[k])):
            continue
        score = x @ x[k]
        ranked = np.lexsort((ids, -score))
        for p in [j for j in ranked if labels[j] == labels[k] and j != k][:5]:
            below = [j for j in ranked if labels[j] != labels[k] and 80 * score[p] <= 100 * score[j] <= 100 * score[p]][:5]
            out += [(int(ids[k]), int(ids[p]), n, int(ids[j]), int(score[p]), int(score[j])) for n, j in enumerate(below, 1)]
    return sorted(out)


@pytest.mark.parametrize("spread", [0.02, 0.3, 5.0])
def test_hard_negatives_equal_a_plain_search(spark, monkeypatch, spread):
    """Tight clusters are searched by bounds alone, scattered vectors by whole products; small groups and chunks."""
    monkeypatch.setattr(hard_negatives, "GROUP_ANCHORS", 7)
    monkeypatch.setattr(hard_negatives, "CHUNK_ROWS", 16)
    draw = np.random.default_rng(4)
    centres = draw.normal(size=(6, 12))
    rows = [(i, int(draw.integers(0, 3)), [int(v) for v in np.floor(256 * (centres[i % 6] + spread * draw.normal(size=12)))]) for i in range(400)]
    rows += [(i + 1000, *rows[i][1:]) for i in range(0, 60, 3)]  # ties
    table = spark.createDataFrame(rows, "id long, label long, vector array<long>")
    found = hard_negatives.mine_hard_negatives(spark, table, F.col("id") % 10 == 0)
    want = mined(rows, lambda i: i % 10 == 0)
    assert sorted(tuple(r) for r in found.collect()) == want and want


def test_bounds_spare_most_rows_of_tight_clusters(monkeypatch):
    """Rows far from an anchor's window are never scored."""
    draw = np.random.default_rng(5)
    centres = np.eye(8) * 1000
    anchors = np.floor(centres[np.arange(40) % 8] + draw.normal(size=(40, 8))).astype(np.int64)
    order, parent, length = hard_negatives.spanning_tree(anchors)
    rows = np.floor(centres[np.arange(4000) % 8] + draw.normal(size=(4000, 8))).astype(np.int64)
    monkeypatch.setattr(hard_negatives, "DENSE", 0.5)
    wanted = lambda places, low, high: (high >= 900_000) & (low <= 1_100_000)
    found = hard_negatives.scored_overlaps(anchors[order], parent, length, rows, wanted)
    assert 40 * 500 <= len(found.anchor) < 40 * 4000 / 3
    assert (found.score == (anchors[order][found.anchor] * rows[found.row]).sum(axis=1)).all()


def test_vectors_with_missing_parts_take_no_part(spark, tmp_path):
    inf = float("inf")
    rows = [(0, [1.0, 0.0], 1), (100, [1.0, 0.1], 1), (1, [0.9, 0.0], 2), (2, None, 2), (3, [None, 1.0], 2), (4, [math.nan, 1.0], 2), (5, [-inf, 1.0], 2), (6, [1.0, 1.0], None),
            (8, [0.95], 2), (0, [1.0, 0.0], 1)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    found = hard_negatives.embedding_hard_negatives(spark, folder_with(tmp_path / "a", embeddings=table)).collect()
    # Ids 0 have label 2 (divisible by 7), so 1 and 8 are their positives and 100 is the only row of label 1.
    assert {(r["anchor_id"], r["negative_id"]) for r in found} == {(0, 100)}
    assert hard_negatives.embedding_hard_negatives(spark, folder_with(tmp_path / "b", embeddings=table.limit(0))).count() == 0


def plain_alignment(texts):
    """Tokens, groups and links found with one library call and one loop per text."""
    import sentencepiece
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    path = os.path.join(folder, token_alignment.BYTE_TOKENIZER)
    a_side = Tokenizer.from_file(path)
    a_side.encode_special_tokens = True
    b_side = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.PIECE_TOKENIZER))
    with open(path, encoding="utf-8") as f:
        spelled = token_alignment.byte_level_spellings(json.load(f))
    found, counts, best = [], Counter(), Counter()
    for text in texts:
        a, b = (a_side.encode(" " + text, add_special_tokens=False).ids, b_side.encode(text)) if text else ([], [])
        names = [b_side.id_to_piece(i) for i in b]
        sides = [spelled[i] for i in a], [bytes([int(n[3:5], 16)]) if b_side.is_byte(i) else n.replace("▁", " ").encode() for i, n in zip(b, names)]
        if not text or any(b"".join(s) != (" " + text).encode() for s in sides):
            found.append(([], [], [], []))
            continue
        ends = {e: k for k, e in enumerate(np.cumsum([len(t) for t in sides[0]]))}
        pairs = [(ends[e], k) for k, e in enumerate(np.cumsum([len(t) for t in sides[1]])) if e in ends]
        starts = [(0, 0)] + [(i + 1, j + 1) for i, j in pairs]
        groups = [f"{','.join(map(str, a[s : i + 1]))}|{','.join(map(str, b[t : j + 1]))}" for (s, t), (i, j) in zip(starts, pairs)]
        found.append((a, b, [(a[i], b[j]) for i, j in pairs], groups))
        counts.update(found[-1][2])
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(i, len(a), len(b), len(g), len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links),
             hashlib.sha256(";".join(g).encode()).hexdigest() if g else "") for i, (a, b, links, g) in enumerate(found)]


@pytest.mark.parametrize("frequent", [1, 1 << 20])
def test_token_alignment_equals_a_plain_merge(spark, docs, monkeypatch, frequent):
    """Once with every pair looked up through a shuffle, once with all sent to the texts."""
    monkeypatch.setattr(token_alignment, "FREQUENT", frequent)
    tokenizers = token_alignment.load_tokenizers(os.environ["TOKENIZER_DIR"])
    found = sorted(tuple(r) for r in token_alignment.alignment_report(spark, docs, tokenizers).collect())
    assert found == plain_alignment(TEXTS)
    assert token_alignment.alignment_report(spark, docs.limit(0), tokenizers).count() == 0


def test_aligned_tokens_end_together(spark, docs):
    tokenizers = token_alignment.load_tokenizers(os.environ["TOKENIZER_DIR"])
    sizes = [v.size for v in (tokenizers.load().words_a, tokenizers.load().words_b)]
    rows = token_alignment.aligned_tokens(docs, tokenizers).collect()
    assert len(rows) == len(TEXTS)
    for r in rows:
        ends = [np.cumsum(size[np.array(r[f"tokens_{s}"], int)])[np.array(r[f"linked_{s}"], int)].tolist() for size, s in zip(sizes, "ab")]
        assert ends[0] == ends[1] and (not r["tokens_a"] or ends[0][-1] == len((" " + TEXTS[r["key"]]).encode()))
