"""Language-model scores from a weighted backoff automaton learned from the corpus.

States of the automaton are the n-grams seen in training.  A state has an arc for every token seen
after it and a failure arc, with a weight, to the state without its oldest token.  Scoring walks a text
once from left to right, carries the state and adds up log10 probabilities.

The automaton grows with the corpus and is never held whole.  Texts are dealt into blocks of bounded
size.  Each block sends its distinct n-grams, with their training counts, to shards by hash; a shard adds
up counts over all blocks and answers every block in the order of its request.  A block then holds
exactly the part of the automaton that its own texts can reach.  An n-gram's rows are combined per block
before the shuffle, so common ones cost no more than rare ones, and a block sends nothing to shards
that hold none of its n-grams, so there are never more messages than n-grams.

Probabilities interpolate linearly: P(w | h) = (1 - b(h)) c(hw) / c(h) + b(h) P(w | shorter h), where the
failure weight b is the chance that a context seen c(h) times is followed by something new, from Heaps'
law fitted to the corpus.  Unseen tokens share one outcome, whose chance is that of tokens seen once.

Defined cases: a null text is empty, and an empty text is the end token alone; repeated rows each count
and each get a score; with no training text every token is unseen; an empty table gives no rows; a very
long text is scored whole, in one block.  Rows equal in both id and text share a block, so ids should differ.
Only id, text and held_out are read, so other columns can have any names.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm.frames import text_size
from ludex.llm.language_id import held_out
from ludex.llm.words import mix, mix_in, split_words

ORDER = 3  # at most 3: the lowest two bits of an n-gram's key hold its length
BLOCK_BYTES = 8 << 20
SHARD_BYTES = 12 << 20  # of text, for which a shard holds a few million n-grams
RUN = 256  # tokens that one lane of the traversal walks
_START, _END = np.uint64(0x5BD1E995_00000000), np.uint64(0x1B873593_00000001)
_CLASSES = 64


def key_bits(size: int) -> int:
    """Width of n-gram keys for ``size`` bytes of text.

    It grows with the corpus, so that the chance of taking an unseen n-gram for a seen one stays below 1 in 100,000.
    """
    return min(64, max(size, 1).bit_length() + 20)


class Grams:
    """Tokens of a block and the n-grams that start at each place of their sequence."""

    def __init__(self, texts: pa.Array, order: int, bits: int):
        words = split_words(texts)
        self.length = words.counts + 1  # with the end token
        ends = np.cumsum(words.counts + 2)
        first = ends - words.counts - 2
        sequence = np.zeros(ends[-1] if len(ends) else 0, np.uint64)
        inner = np.ones(len(sequence), bool)
        inner[first] = inner[ends - 1] = False
        sequence[inner] = words.hash
        sequence[first], sequence[ends - 1] = _START, _END
        real = np.ones(len(sequence), bool)
        real[first] = False
        self.spots = np.flatnonzero(real)  # where tokens are, in the sequence with start marks
        self.depth = self.spots - np.repeat(first, self.length)  # tokens before, the start mark included
        unit, shift = np.uint64(4), np.uint64(64 - bits)
        levels, run = [(sequence >> shift) // unit * unit + real], sequence  # start marks have length 0
        for k in range(2, order + 1):
            run = mix(mix_in(run[:-1] * np.uint64(k), sequence[k - 1 :]))
            levels.append((run >> shift) // unit * unit + np.uint64(k))
        self.held = [np.ones(len(sequence), bool)] + [self._within(k, len(sequence)) for k in range(2, order + 1)]
        # Sorted distinct keys, and the place in them of the n-gram of each length that starts at each position.
        self.keys, place = np.unique(np.concatenate([x[h] for x, h in zip(levels, self.held)]), return_inverse=True)
        self.places = np.zeros((order, len(sequence)), np.int64)
        at = 0
        for row, held in zip(self.places, self.held):
            count = int(held.sum())
            row[: len(held)][held] = place[at : at + count]
            at += count

    def _within(self, k: int, n: int) -> np.ndarray:
        held = np.zeros(max(n - k + 1, 0), bool)
        held[self.spots[self.depth >= k - 1] - k + 1] = True
        return held


def pack(values: np.ndarray) -> bytes:
    """Whole numbers in little room: stored byte plane by byte plane, and compressed."""
    planes = np.ascontiguousarray(values.astype("<u8").view(np.uint8).reshape(-1, 8).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], 8 * n, "zstd", asbytes=True), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view("<u8").ravel()


def _requests(order: int, bits: int, shards: int):
    def ask(rows: pa.Table) -> pa.Table:
        grams = Grams(rows["text"], order, bits)
        learned = np.repeat(~rows["held_out"].to_numpy(), grams.length + 1)  # start marks included
        counts = np.zeros(len(grams.keys), np.int64)
        for place, held in zip(grams.places, grams.held):
            counts += np.bincount(place[: len(held)][held & learned[: len(held)]], minlength=len(counts))
        top = grams.keys >> np.uint64(bits - 32) if bits > 32 else grams.keys << np.uint64(32 - bits)
        shard = (top * np.uint64(shards) >> np.uint64(32)).astype(np.int32)  # keys are sorted, so shards are too
        cut = np.r_[0, np.flatnonzero(np.diff(shard)) + 1, len(shard)]
        spans = list(zip(cut, cut[1:]))
        return pa.table({
            "shard": pa.array(shard[cut[:-1]]), "block": pa.array([rows["block"][0].as_py()] * len(spans), pa.int32()),
            "keys": pa.array([pack(np.diff(grams.keys[a:b], prepend=np.uint64(0))) for a, b in spans], pa.binary()),
            "counts": pa.array([pack(counts[a:b]) for a, b in spans], pa.binary())})

    return ask


def _added_up(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """A shard's distinct keys, their counts over all blocks, and the keys that each block asked for."""
    asked = [np.cumsum(unpack(k), dtype=np.uint64) for k in rows["keys"].to_pylist()]
    keys, place = np.unique(np.concatenate(asked), return_inverse=True)
    counts = np.concatenate([unpack(c) for c in rows["counts"].to_pylist()])
    total = np.bincount(place, counts, len(keys)).astype(np.int64)
    return keys, total, np.split(place, np.cumsum([len(a) for a in asked])[:-1])


def _answers(rows: pa.Table) -> pa.Table:
    _, total, places = _added_up(rows)
    return pa.table({"block": rows["block"], "shard": rows["shard"], "totals": pa.array([pack(total[p]) for p in places], pa.binary())})


def _shard_classes(rows: pa.Table) -> pa.Table:
    """Per n-gram length and power of two of the count: how many n-grams a shard has, and their counts' sum."""
    keys, total, _ = _added_up(rows)
    group = (keys % np.uint64(4)).astype(np.int64) * _CLASSES + np.frexp(total.astype(float))[1]
    number = np.bincount(group, minlength=4 * _CLASSES)
    mass = np.bincount(group, total, 4 * _CLASSES).astype(np.int64)
    some = np.flatnonzero(number)
    return pa.table({"class": pa.array(some, pa.int32()), "number": pa.array(number[some], pa.int64()), "mass": pa.array(mass[some])})


def _heaps(number: np.ndarray, mass: np.ndarray, followers: int) -> float:
    """Exponent x under which contexts seen c times have c^x distinct followers in all."""
    mean = mass / np.maximum(number, 1)
    low, high = 0.01, 0.99
    for _ in range(30):
        x = (low + high) / 2
        low, high = (x, high) if (number * mean**x).sum() < followers else (low, x)
    return (low + high) / 2


def _corpus_figures(order: int):
    """Training tokens, distinct ones, those seen once, and Heaps' exponent after contexts of each length."""
    def figures(rows: pa.Table) -> pa.Table:
        known = np.zeros((2, 4 * _CLASSES), np.int64)
        known[:, rows["class"].to_numpy()] = rows["number"].to_numpy(), rows["mass"].to_numpy()
        number, mass = known.reshape(2, 4, _CLASSES)[:, :, 1:]  # class 0 holds what was never seen in training
        growth = [_heaps(number[k], mass[k], number[k + 1].sum()) for k in range(1, order)]
        return pa.table({"figures": pa.array([[mass[1].sum(), number[1].sum(), number[1, 0], *growth]], pa.list_(pa.float64()))})

    return figures


class Automaton:
    """The states, arcs and failure arcs that a block's texts can reach."""

    def __init__(self, grams: Grams, total: np.ndarray, figures: np.ndarray):
        n, _, once, *growth = figures
        self.grams, self.seen, self.order = grams, total > 0, len(grams.places)
        unseen = (once + 1) / (n + 2)
        arc = np.where(self.seen, total / max(n, 1) * (1 - unseen), unseen)
        fail = np.ones(len(total))
        for k in range(2, self.order + 1):
            at = np.flatnonzero(grams.held[k - 1])
            own, context, shorter = grams.places[k - 1, at], grams.places[k - 2, at], grams.places[k - 2, at + 1]
            count = np.maximum(total[context], 1.0)
            back = np.where(self.seen[context], growth[k - 2] * count ** (growth[k - 2] - 1), 1.0)
            fail[context] = back
            arc[own] = (1 - back) * total[own] / count + back * arc[shorter]
        self.arc, self.fail = np.log10(arc), np.log10(fail)

    def walk(self) -> np.ndarray:
        """log10 probability of every token of the block.

        The tokens are cut into runs, one per lane, and all lanes advance together.  A lane sets out a few tokens early,
        with no context, and so has the right state when its own run begins.
        """
        grams, longest = self.grams, self.order - 1
        out = np.zeros(len(grams.spots))
        lanes = np.arange(0, len(out), RUN)
        state = np.zeros(len(lanes), np.int64)  # how many of the last tokens the state remembers
        for step in range(-longest, RUN):
            live = np.flatnonzero((lanes + step >= 0) & (lanes + step < len(out)))
            token = lanes[live] + step
            spot, held = grams.spots[token], np.where(grams.depth[token] == 1, min(1, longest), state[live])
            score, arc = np.zeros(len(live)), grams.places[held, spot - held]
            while len(stuck := np.flatnonzero(~self.seen[arc] & (held > 0))):
                begin = spot[stuck] - held[stuck]
                score[stuck] += self.fail[grams.places[held[stuck] - 1, begin]]
                held[stuck] -= 1
                arc[stuck] = grams.places[held[stuck], begin + 1]
            state[live] = np.minimum(held + self.seen[arc], longest)
            if step >= 0:
                out[token] = score + self.arc[arc]
        return out


def _scores(order: int, bits: int):
    def score(rows: pa.Table, answers: pa.Table) -> pa.Table:
        grams = Grams(rows["text"], order, bits)
        total = np.concatenate([unpack(t) for t in answers.sort_by("shard")["totals"].to_pylist()]).astype(np.int64)
        figures = np.array(rows["figures"][0].as_py())
        n, types = int(figures[0]), int(figures[1])
        seen = total[grams.places[0, grams.spots]]
        at = np.cumsum(grams.length) - grams.length
        sums = [np.add.reduceat(x, at) for x in (np.log10((seen + 1) / (n + types + 1)), Automaton(grams, total, figures).walk())]
        return pa.table({
            "id": rows["id"], "held_out": rows["held_out"], "n_tokens": pa.array(grams.length, pa.int64()),
            "n_known": pa.array(np.add.reduceat((seen > 0).astype(np.int64), at)), "train_tokens": pa.array([n] * len(at), pa.int64()),
            "base_score": pa.array(sums[0]), "score": pa.array(sums[1])})

    return score


def score_texts(docs: DataFrame, order: int = ORDER, block_bytes: int = BLOCK_BYTES, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Score every text of ``docs`` (id, text, held_out) with a model of those that are not held out.

    ``base_score`` is the same sum under single-token counts plus one.
    """
    size = text_size(docs)
    bits, blocks, shards = key_bits(size), max(1, -(-size // block_bytes)), max(1, -(-size // shard_bytes))
    dealt = docs.select("id", "text", "held_out", F.pmod(F.xxhash64("text", "id"), F.lit(blocks)).cast("int").alias("block"))
    dealt = dealt.repartition(blocks, "block")  # read by both the requests and the scores
    requests = dealt.groupBy("block").applyInArrow(_requests(order, bits, shards), "shard int, block int, keys binary, counts binary")
    requests = requests.repartition(shards, "shard")  # read by both the answers and the corpus figures
    answers = requests.groupBy("shard").applyInArrow(_answers, "block int, shard int, totals binary")
    classes = requests.groupBy("shard").applyInArrow(_shard_classes, "class int, number long, mass long")
    classes = classes.groupBy("class").agg(F.sum("number").alias("number"), F.sum("mass").alias("mass"))
    figures = classes.groupBy().applyInArrow(_corpus_figures(order), "figures array<double>")
    id_type = docs.schema["id"].dataType.simpleString()
    return dealt.withColumn("figures", figures.scalar()).groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(
        _scores(order, bits), f"id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents with a model of six sevenths of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return score_texts(docs.select(F.col("doc_id").alias("id"), "text", held_out(F.col("doc_id"), 7).alias("held_out"))).withColumnRenamed("id", "doc_id")
