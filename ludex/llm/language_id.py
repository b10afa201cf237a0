"""Language identification by multinomial logistic regression on TF-IDF character n-grams.

Features are character pairs and triples of the lower-cased text, hashed into a fixed number of
buckets; their weight is relative frequency times inverse document frequency, counted over all
labelled documents.  Training runs follow-the-regularised-leader with an elastic net on several
shards of a bounded sample in parallel and averages the results; a held-back part of the sample
then sets the temperature that calibrates the probabilities.

Defined cases: a null text, or one without a letter, is ``und`` with score 1; rows without a label
are not learned from; with no labelled row at all every text is ``und`` with score 0.  Only text
and label are read, so other columns can have any names.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm.frames import free_name, slices
from ludex.llm.ftrl import Leader

UNKNOWN = "und"
BUCKETS = 1 << 16
#: Rows per language that the weights are fitted on, about; document frequencies cover all rows.
FIT_ROWS = 1500
SHARDS = 4
EPOCHS = 12


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # bucket x language, times inverse document frequency
    bias: np.ndarray
    temperature: float


def ngram_buckets(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of the pair and of the triple at every character, and each text's end in them."""
    lowered = [(t or "").lower() for t in texts]
    ends = np.cumsum([len(t) + 1 for t in lowered])
    # A closing space per text pads its last n-grams, so none of them mixes two texts' letters.
    chars = np.frombuffer((" ".join(lowered) + "   ").encode("utf-32-le", "surrogatepass"), np.uint32)
    a, b, c = (chars[k : k + ends[-1]] for k in range(3))
    c = np.where(b == 32, np.uint32(32), c)
    pair = a * np.uint32(0x9E3779B1) + b * np.uint32(0x85EBCA6B)
    pair ^= pair >> np.uint32(15)
    triple = (pair ^ c * np.uint32(0xC2B2AE35)) * np.uint32(0x27D4EB2F)
    shift = np.uint32(32 - BUCKETS.bit_length() + 1)
    return (pair * np.uint32(0x165667B1)) >> shift, (triple ^ triple >> np.uint32(15)) * np.uint32(0x9E3779B1) >> shift, ends


def _document_frequencies(batches):
    """Partial counts of the documents that hold each bucket, one row per bucket and task."""
    seen, n = np.zeros(BUCKETS, np.int64), 0
    for part in slices(batches, "text", 1 << 20):
        pair, triple, ends = ngram_buckets(part.column("text").to_pylist())
        for at, end in zip(np.r_[0, ends[:-1]], ends):
            held = np.zeros(BUCKETS, bool)
            held[pair[at:end]] = held[triple[at:end]] = True
            seen += held
        n += len(ends)
    held = np.flatnonzero(seen)
    yield pa.RecordBatch.from_arrays([pa.array(np.r_[held, -1]), pa.array(np.r_[seen[held], n])], ["bucket", "n"])


def _examples(texts: list[str], idf: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """Distinct buckets of each text and their TF-IDF values."""
    found = []
    for text in texts:
        pair, triple, _ = ngram_buckets([text])
        bucket, count = np.unique(np.concatenate([pair, triple]), return_counts=True)
        found.append((bucket, count / count.sum() * idf[bucket]))
    return found


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def _trainer(languages: list[str], idf: np.ndarray):
    """Fit one shard of the sample; its result is one row with weights and bias."""

    def fit(rows: pa.Table) -> pa.Table:
        examples, labels = _examples(rows["text"].to_pylist(), idf), [languages.index(x) for x in rows["lang"].to_pylist()]
        leader, order = Leader(BUCKETS + 1, len(languages), rate=2.0, l1=1e-4, l2=1e-4), np.random.default_rng(7)
        for _ in range(EPOCHS):
            for i in order.permutation(len(examples)):
                bucket, value = np.r_[examples[i][0], BUCKETS], np.r_[examples[i][1], 0.1]
                w = leader.weights(bucket)
                error = _softmax(value @ w)
                error[labels[i]] -= 1
                leader.update(bucket, np.outer(value, error), w)
        return pa.table({"weights": pa.array([leader.weights().astype(np.float32).tobytes()], pa.binary())})

    return fit


def training_sample(rows: DataFrame, sizes: dict[str, int], fit_rows: int) -> DataFrame:
    """About ``fit_rows`` rows of each language at most, dealt to shards.

    Texts are drawn by hash, so neither ids nor order matter, and a text counts once however often it is repeated.
    """
    share = F.element_at(F.create_map(*[x for k, v in sizes.items() for x in (F.lit(k), F.lit(fit_rows / v))]), F.col("lang"))
    draw = F.xxhash64("text")
    drawn = rows.where(F.pmod(draw, F.lit(1_000_003)) < share * 1_000_003).select("text", "lang").distinct()
    return drawn.withColumn("shard", F.pmod(F.shiftright(draw, 32), F.lit(SHARDS + 1)))


def fit_languages(docs: DataFrame, fit_rows: int = FIT_ROWS) -> LanguageModel:
    """Learn from the columns text and lang of ``docs``."""
    rows = docs.select("text", "lang").where("text IS NOT NULL AND lang IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}  # one row per language
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros((BUCKETS, 0)), np.zeros(0), 1.0)
    counted = rows.select("text").mapInArrow(_document_frequencies, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    n = np.zeros(BUCKETS + 1)
    for r in counted.toLocalIterator():  # at most one row per bucket
        n[r["bucket"]] = r["n"]
    idf = np.log((1 + n[-1]) / (1 + n[:-1])) + 1
    sample = training_sample(rows, sizes, fit_rows)
    fitted = [np.frombuffer(r["weights"], np.float32).reshape(-1, len(languages)) for r in sample.where(F.col("shard") < SHARDS)
              .groupBy("shard").applyInArrow(_trainer(languages, idf), "weights binary").collect()]  # SHARDS rows
    weights = np.mean(fitted, axis=0, dtype=np.float64) if fitted else np.zeros((BUCKETS + 1, len(languages)))
    model = LanguageModel(languages, (weights[:-1] * idf[:, None]).astype(np.float32), weights[-1] * 0.1, 1.0)
    held = _logits(sample.where(F.col("shard") == SHARDS), model).select("lang", "logits").toPandas()
    return model._replace(temperature=_temperature(held, languages))


def _temperature(held, languages: list[str]) -> float:
    """The temperature, out of a fine grid, under which held-back labels are likeliest."""
    if not len(held):
        return 1.0
    x, y = np.array(held["logits"].tolist()), held["lang"].map(languages.index).to_numpy()
    grid = np.geomspace(0.02, 5, 100)
    return float(min(grid, key=lambda t: -np.log(_softmax(x / t)[np.arange(len(y)), y] + 1e-9).mean()))


def _logits(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with the text replaced by one logit per language; a null text counts as empty."""
    kept = [c for c in docs.columns if c != "text"]
    columns = [np.ascontiguousarray(w) for w in model.weights.T]

    def score(batches):
        for part in slices(batches, "text", 1 << 20):
            pair, triple, ends = ngram_buckets(part.column("text").to_pylist())
            starts = np.r_[0, ends[:-1]]
            logits = [np.add.reduceat(w[pair] + w[triple], starts) / (2 * (ends - starts)) + b for w, b in zip(columns, model.bias)]
            found = pa.array(list(np.stack(logits, axis=1).astype(np.float64)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([part.column(c) for c in kept] + [found], kept + ["logits"])

    types = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in kept)
    return docs.select(*kept, "text").mapInArrow(score, f"{types}{', ' if types else ''}logits array<double>")


def predict_languages(docs: DataFrame, model: LanguageModel, carry: list[str] | None = None) -> DataFrame:
    """The columns ``carry`` of ``docs`` (default: all but text) with a struct ``language`` of name and score."""
    carry = [c for c in docs.columns if c != "text"] if carry is None else carry
    name = free_name(docs, "language")
    unknown = ~F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))

    def as_struct(lang: Column, score: Column) -> Column:
        return F.struct(lang.alias("name"), score.alias("score"))

    if not model.languages:
        return docs.select(*carry, as_struct(F.lit(UNKNOWN), F.when(unknown, 1.0).otherwise(0.0)).alias(name))
    rows = _logits(docs.select(F.struct(*[F.col(c) for c in carry]).alias("kept") if carry else F.lit(0).alias("kept"), unknown.alias("unknown"), "text"), model)
    top = F.array_max("logits")
    score = 1 / F.aggregate("logits", F.lit(0.0), lambda a, x: a + F.exp((x - top) / F.lit(model.temperature)))
    names = F.array(*map(F.lit, model.languages))
    best = F.element_at(names, F.array_position("logits", top).cast("int"))
    return rows.select(*(["kept.*"] if carry else []), F.when(F.col("unknown"), as_struct(F.lit(UNKNOWN), F.lit(1.0))).otherwise(as_struct(best, score)).alias(name))


def held_out(doc_id: Column, parts: int) -> Column:
    """True for the fixed share of documents (one in ``parts``, by id) that models never learn from."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")), F.lit(parts)) == 2


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    apart = held_out(F.col("doc_id"), 4)
    found = predict_languages(docs.select("doc_id", apart.alias("held_out"), "text"), fit_languages(docs.where(~apart)))
    return found.select("doc_id", "held_out", F.col("language.name").alias("lang_pred"), "language.score")
