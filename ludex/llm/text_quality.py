"""Text quality by ordinal cumulative-link regression on graded ratings.

One weight per hashed token is shared by all grades, and ordered thresholds cut the resulting
line into grades: P(grade <= k) = sigmoid(threshold_k - score).  Tokens are runs of letters and
digits, and runs of other printable ASCII characters, so both vocabulary and punctuation habits
count.  A token counts by presence, which lets a single telling word speak in a long text.  Three more features
hold how repetitive the text is and how much punctuation and how many capitals it has.

Defined cases: a null or empty text has no token and is graded as such; ratings
without a matching text, or that are null, aren't learned from; without any rating every probability
is null and no text is kept.  Repeated ratings each count; repeated documents each get a row.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm.frames import free_name, slices
from ludex.llm.ftrl import Leader
from ludex.llm.words import hash_spans, text_bytes

BUCKETS = 1 << 18
#: Rated texts that the model is fitted on, about.
FIT_ROWS = 20_000
SHARDS = 4
EPOCHS = 16


class QualityModel(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray  # ascending, one fewer than there are grades


def token_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct token buckets of each text, texts in order, and how many each has."""
    raw, at = text_bytes(texts)
    data = np.zeros(len(raw) + 9, np.uint8)
    data[1 : len(raw) + 1] = raw
    body = data[1 : len(raw) + 1]
    body += ((raw - np.uint8(65)) < 26).astype(np.uint8) << 5
    kind = np.zeros(len(data), np.int8)  # 0 space and control, 1 punctuation, 2 letters, digits and non-ASCII
    kind[1 : len(raw) + 1] = (body > 32).astype(np.int8) + (((body - np.uint8(97)) < 26) | ((body - np.uint8(48)) < 10) | (body > 127))
    change = np.zeros(len(data), bool)
    change[1:] = kind[1:] != kind[:-1]
    change[at[:-1] + 1] = True
    edge = np.flatnonzero(change)
    start, end = edge[:-1], edge[1:]
    real = (kind[start] > 0) & (end > start)
    start, end = start[real], end[real]
    owner = np.searchsorted(at, start - 1, side="right") - 1
    bucket = (hash_spans(data, start, end - start) >> np.uint64(64 - BUCKETS.bit_length() + 1)).astype(np.int64)
    n = len(at) - 1
    distinct = np.bincount(np.unique(owner * BUCKETS + bucket) // BUCKETS, minlength=n)
    marks = np.bincount(owner[kind[start] == 1], minlength=n)
    upper = np.diff(np.r_[0, np.cumsum((raw - np.uint8(65)) < 26)][at])
    # Habits of the whole text, each as one of ten levels: repetition, punctuation, capitals.
    total = np.maximum(np.bincount(owner, minlength=n), 1)
    levels = [np.minimum(part * 10 // whole, 9) + 10 * k for k, (part, whole) in enumerate(
        [(distinct, total), (marks, total), (upper, np.maximum(np.diff(at), 1))])]
    pairs = np.unique(np.concatenate([owner * BUCKETS + bucket, *(np.arange(n) * BUCKETS + x for x in levels)]))
    return pairs % BUCKETS, np.bincount(pairs // BUCKETS, minlength=len(at) - 1)


def _sigmoid(x):
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def _fit_shard(grades: int):
    """Fit one shard of the rated texts; its result is one row with weights and thresholds."""

    def fit(rows: pa.Table) -> pa.Table:
        bucket, counts = token_buckets(rows["text"])
        ends, grade = np.cumsum(counts), rows["grade"].to_numpy()
        leader, order = Leader(BUCKETS, 1, rate=1.0, l1=6.0, l2=1e-4), np.random.default_rng(7)
        share = np.cumsum(np.bincount(grade, minlength=grades))[:-1] + 0.5
        cuts = np.log(share / (len(grade) + 1 - share))
        spread = np.ones(grades - 1)
        for _ in range(EPOCHS):
            for i in order.permutation(len(grade)):
                own, g = bucket[ends[i] - counts[i] : ends[i]], grade[i]
                w = leader.weights(own)
                score = w.sum()
                upper = _sigmoid(cuts[g] - score) if g < grades - 1 else 1.0
                lower = _sigmoid(cuts[g - 1] - score) if g else 0.0
                leader.update(own, np.full((len(own), 1), 1 - upper - lower), w)
                for k, slope in ((g, -upper * (1 - upper)), (g - 1, lower * (1 - lower))):
                    if 0 <= k < grades - 1:
                        step = slope / max(upper - lower, 1e-6)
                        spread[k] += step * step
                        cuts[k] -= 0.1 * step / np.sqrt(spread[k])
                cuts = np.maximum.accumulate(cuts)
        return pa.table({"weights": pa.array([leader.weights().astype(np.float32).tobytes()], pa.binary()), "cuts": pa.array([cuts.tolist()])})

    return fit


def training_sample(rows: DataFrame, n: int, fit_rows: int) -> DataFrame:
    """About ``fit_rows`` of ``n`` rated texts at most, drawn by hash and dealt to shards; repeats of a text and grade count once."""
    draw = F.xxhash64("text")
    drawn = rows.where(F.pmod(draw, F.lit(1_000_003)) < 1_000_003 * fit_rows / n).distinct()
    return drawn.withColumn("shard", F.pmod(F.shiftright(draw, 32), F.lit(SHARDS)))


def fit_quality(rated: DataFrame, grades: int, fit_rows: int = FIT_ROWS) -> QualityModel | None:
    """Learn from the columns text and grade (0 is worst) of ``rated``; None without any rated text."""
    rows = rated.where("text IS NOT NULL AND grade IS NOT NULL").select("text", F.col("grade").cast("int").alias("grade"))
    n = rows.count()
    if not n:
        return None
    fitted = training_sample(rows, n, fit_rows).groupBy("shard").applyInArrow(_fit_shard(grades), "weights binary, cuts array<double>").collect()  # SHARDS rows
    return QualityModel(np.mean([np.frombuffer(r["weights"], np.float32) for r in fitted], axis=0), np.mean([r["cuts"] for r in fitted], axis=0)) if fitted else None


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """The columns of ``docs`` but the text, with ``quality``: an array of P(grade > k) for each k."""
    kept, name = [c for c in docs.columns if c != "text"], free_name(docs, "quality")
    if model is None:
        return docs.select(*kept, F.lit(None).cast("array<double>").alias(name))

    def score(batches):
        for part in slices(batches, "text"):
            bucket, counts = token_buckets(part.column("text"))
            total = np.r_[0, np.cumsum(model.weights[bucket], dtype=np.float64)]
            ends = np.cumsum(counts)
            tails = _sigmoid((total[ends] - total[ends - counts])[:, None] - model.thresholds)
            yield pa.RecordBatch.from_arrays([part.column(c) for c in kept] + [pa.array(list(tails), pa.list_(pa.float64()))], kept + [name])

    types = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in kept)
    return docs.select(*kept, "text").mapInArrow(score, f"{types}`{name}` array<double>")


def document_quality(spark: SparkSession, folder: str, least: float = 0.5) -> DataFrame:
    """Expected grade of every document and whether it is selected.

    Grades: 0 toxic, 1 harmless but poor, 2 good.  A document is kept when the probability of the
    top grade is at least ``least``.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    tails = score_quality(docs, fit_quality(docs.join(labels.select("doc_id", grade.alias("grade")), "doc_id"), 3))
    return tails.select("doc_id", F.aggregate("quality", F.lit(0.0), lambda a, p: a + p).alias("expected_grade"),
                        (1 - F.col("quality")[0]).alias("toxic_probability"), F.col("quality")[1].alias("top_probability"),
                        F.coalesce(F.col("quality")[1] >= least, F.lit(False)).alias("kept"))
