"""Subword segmentations sampled without replacement, and their decoding.

For every text this draws its ``samples`` best-ranked segmentations under Gumbel noise (Gumbel top-k),
which are distinct and distributed like draws without replacement.  The search is a perturbed A*: a
node is a prefix of a segmentation, its exact future cost comes from a backward pass over the lattice of
pieces, and the child that inherits its parent's noise is always the best open node.  So the search runs
straight to the end of a text, leaves one open node per step (everything else that step could have been),
and resumes at the best open one.  In the code noise is kept as the logarithm of an arrival time, minus
the Gumbel value: the earliest node is the best.

The pieces and their order come from a SentencePiece model file, which stores only ranks for BPE
models; a piece's probability is taken as falling with its rank (Zipf's law).  Bytes without a piece use
the model's byte pieces, so every text has a segmentation and decodes to exactly itself.

Noise depends only on the row's key, so results don't change with partitions, batches or retries.

Defined cases: a null or empty text has the empty segmentation, with probability 1; texts with fewer
segmentations than asked for give all they have; rows with equal keys and texts give equal results.
"""

from __future__ import annotations

import os
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm.frames import slices
from ludex.llm.words import hash_spans, mix, text_bytes

SAMPLES = 2
MODEL = "piece_bpe_32k.model"
TEXT_BYTES = 512 << 10  # of texts in work at once
_SPACE = 32
_SALT = np.uint64(0x9E3779B97F4A7C15)


class Pieces(NamedTuple):
    """Spellings with spaces as in texts, and log-probabilities, by piece id; b"" for control pieces."""

    spelling: list[bytes]
    weight: np.ndarray
    byte: np.ndarray  # piece id of each byte value


def load_pieces(path: str) -> Pieces:
    """Read the pieces of a SentencePiece model with byte fallback."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    n = model.get_piece_size()
    spelling, byte = [b""] * n, np.zeros(256, np.int32)
    for i in range(n):
        if model.is_byte(i):
            value = int(model.id_to_piece(i)[3:-1], 16)
            spelling[i], byte[value] = bytes([value]), i
        elif not (model.is_control(i) or model.is_unknown(i)):
            spelling[i] = model.id_to_piece(i).replace("▁", " ").encode()
    rank = np.arange(n) + 10.0
    rank[byte] = 100.0 * n
    return Pieces(spelling, np.log(1 / rank / (1 / rank).sum()), byte)


class Lattice:
    """Pieces as a byte trie, for building lattices of many words at once."""

    def __init__(self, pieces: Pieces):
        children: list[dict] = [{}]
        self.piece = [-1]
        for i, spelling in enumerate(pieces.spelling):
            if len(spelling) == 1 and pieces.byte[spelling[0]] == i and self._known(children, spelling):
                continue  # the byte has a piece of its own
            node = 0
            for b in spelling:
                if b not in children[node]:
                    children[node][b] = len(children)
                    children.append({})
                    self.piece.append(-1)
                node = children[node][b]
            if node and (self.piece[node] < 0 or pieces.byte[spelling[0]] == self.piece[node]):
                self.piece[node] = i
        following = np.zeros((len(children), 256), np.int32)
        for node, own in enumerate(children):
            following[node, list(own)] = list(own.values())
        self.next = following.ravel()
        self.piece = np.array(self.piece, np.int32)
        self.weight = pieces.weight

    def _known(self, children: list[dict], spelling: bytes) -> bool:
        node = children[0].get(spelling[0])
        return node is not None and self.piece[node] >= 0

    def build(self, data: np.ndarray, ends: np.ndarray) -> None:
        """Edges between the byte positions of concatenated words, and each one's chance at its source."""
        n = len(data)
        end = np.repeat(ends, np.diff(np.r_[0, ends])).astype(np.int32)
        at, node, depth = np.arange(n, dtype=np.int32), np.zeros(n, np.int32), 0
        source, target, piece = [], [], []
        while len(at):
            node = self.next.take((node << 8) + data.take(at + depth))
            depth += 1
            found = self.piece.take(node)
            hit = found >= 0
            source.append(at[hit]), target.append(at[hit] + depth), piece.append(found[hit])
            more = (node > 0) & (at + depth < end.take(at))
            at, node = at[more], node[more]
        # Longest pieces first: they tend to be the likeliest, and draws look at edges in this order.
        source, target, piece = (np.concatenate(x[::-1]) for x in (source, target, piece))
        order = np.argsort(source, kind="stable")
        by_source = source[order], target[order], piece[order]
        left = end[by_source[0]] - by_source[0]  # bytes to the word's end: shorter rests are solved first
        solving = np.argsort(left.astype(np.uint16) if left.max() < 1 << 16 else left, kind="stable")
        source, target, piece = (x[solving] for x in by_source)
        left, value, future = left[solving], self.weight[piece], np.zeros(n + 1)
        future_at = np.where(target == end[source], n, target)
        cuts = np.r_[np.flatnonzero(np.diff(left, prepend=-1)), len(left)]
        for a, b in zip(cuts, cuts[1:]):
            value[a:b] += future[future_at[a:b]]
            first = np.flatnonzero(np.diff(source[a:b], prepend=-1))
            most = np.maximum.reduceat(value[a:b], first)
            size = np.diff(np.r_[first, b - a])
            total = most + np.log(np.add.reduceat(np.exp(value[a:b] - np.repeat(most, size)), first))
            future[source[a:b][first]] = total
            value[a:b] -= np.repeat(total, size)
        self.source, target, self.edge_piece = by_source
        self.target = np.where(target == end[self.source], -1, target).astype(np.int32)  # -1: the word is complete
        self.log_chance = np.empty_like(value)
        self.log_chance[solving] = np.rint(value * 2**26) / 2**26  # sums are exact, in any order and batch
        self.first = np.r_[0, np.cumsum(np.bincount(self.source, minlength=n))].astype(np.int32)
        upto = np.r_[0, np.cumsum(np.exp(self.log_chance))]
        self.within = (upto[1:] - np.repeat(upto[self.first[:-1]], np.diff(self.first))).astype(np.float32)
        self.within[self.first[1:] - 1] = np.inf  # rounding never runs into the next source's edges
        self.alone = (self.first[1:] - self.first[:-1] == 1)[self.source]  # edges without an alternative

    def draw(self, start: np.ndarray, seed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Edges from each start position to its word's end, chosen by their chances, and how many each start has."""
        live, at, steps, count = np.arange(len(start)), start, [], np.zeros(len(start), np.int64)
        while len(live):
            u = _uniform(seed[live] + np.uint64(len(steps))).astype(np.float32)
            edge = self.first[at]
            later = np.flatnonzero(u > self.within[edge])
            while len(later):
                edge[later] += 1
                later = later[u[later] > self.within[edge[later]]]
            steps.append((live, edge))
            count[live] += 1
            at = self.target[edge]
            live, at = live[at >= 0], at[at >= 0]
        begin, edges = np.cumsum(count) - count, np.zeros(count.sum(), np.int32)
        for k, (who, edge) in enumerate(steps):
            edges[begin[who] + k] = edge
        return edges, count


def _uniform(counter: np.ndarray) -> np.ndarray:
    """Numbers in (0, 1), one per counter."""
    return ((mix(counter * _SALT) >> np.uint64(12)).astype(np.float64) + 0.5) / 2**52


def _split(texts: pa.Array):
    """Words with the spaces before them: their bytes, ends, and the first word of each text.

    A space is put before every non-empty text.  No piece runs from another byte to a space.
    """
    raw, at = text_bytes(texts)
    size = np.diff(at)
    filled = size > 0
    begin = at[:-1] + np.cumsum(filled) - filled
    data = np.full(len(raw) + filled.sum() + 8, _SPACE, np.uint8)
    inner = np.ones(len(data) - 8, bool)
    inner[begin[filled]] = False
    data[:-8][inner] = raw
    cut = data[:-8] == _SPACE
    cut[1:] &= data[:-9] != _SPACE
    newline = data[:-8] == 10  # only ever a byte piece
    cut |= newline
    cut[1:] |= newline[:-1]
    cut[begin[filled]] = True
    start = np.flatnonzero(cut)
    return data, start, np.r_[start[1:], len(data) - 8].astype(np.int64), np.searchsorted(start, np.r_[begin, len(data) - 8])


def _spans(begin: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Indices of all spans, one span after another."""
    return np.arange(length.sum()) + np.repeat(begin - np.cumsum(length) + length, length)


def _earliest(times: np.ndarray, group: np.ndarray, groups: int) -> tuple[np.ndarray, np.ndarray]:
    """Each group's earliest time and its index; infinite for groups without one.  ``group`` is sorted."""
    least, index = np.full(groups, np.inf), np.zeros(groups, np.int64)
    if len(group):
        first = np.flatnonzero(np.diff(group, prepend=-1))
        least[group[first]] = np.minimum.reduceat(times, first)
        hits = np.flatnonzero(times == least[group])[::-1]
        index[group[hits]] = hits
    return least, index


def _gumbel_wait(counter: np.ndarray) -> np.ndarray:
    """Logarithms of exponential waiting times, one per counter."""
    return np.log(-np.log(_uniform(counter)))


class _Open(NamedTuple):
    """Open nodes, one per text: everything that one step of a path could have been instead."""

    arrival: np.ndarray  # infinite where a text has none
    path: np.ndarray  # index of the path
    step: np.ndarray
    out: np.ndarray  # edges ruled out there, -1 for none


def sample_texts(lattice: Lattice, word: np.ndarray, text_at: np.ndarray, seed: np.ndarray, samples: int):
    """Distinct segmentations of non-empty texts: (text, rank, edges, lengths, log-probability, inclusion chance).

    ``word`` has the lattice position of every word and ``text_at`` the first word of each text.  Every
    round finds the next-best segmentation of all texts at once.
    """
    n, last = len(seed), text_at[1:]
    key = mix(seed)
    who, rank = np.arange(n), np.zeros(n, np.int64)  # text and rank of every path found
    edges, word_of = np.zeros(0, np.int32), np.zeros(0, np.int64)  # of all paths, one after another
    begin, size, total = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    texts, ranks, nodes = np.zeros(0, np.int64), np.zeros(0, np.int64), []
    arrival, since, head = _gumbel_wait(seed + np.uint64(1)), np.zeros(n, np.int64), np.zeros(0, np.int32)
    origin, pick, from_word, go_on = np.zeros(n, np.int64), None, text_at[:-1], np.full(n, -1)
    for turn in range(samples):
        # Draw the rest of each path: from inside a word where its last piece ended there, and all later words.
        words = last[who] - from_word
        at = _spans(from_word, words)
        start = word[at]
        inside = go_on >= 0
        start[(np.cumsum(words) - words)[inside]] = go_on[inside]
        place = at - np.repeat(text_at[who], words)
        fresh, count = lattice.draw(start, np.repeat(mix(key[who] + np.uint64(turn)), words) + place.astype(np.uint64) * np.uint64(1 << 20))
        upto = np.r_[0, np.cumsum(count)][np.r_[0, np.cumsum(words)]]
        more = np.diff(upto)
        # Put it behind the steps shared with the path it leaves.
        length, shared = since + more, np.maximum(since - 1, 0)
        own = np.cumsum(length) - length
        path, path_word = np.empty(length.sum(), np.int32), np.empty(length.sum(), np.int64)
        if turn:
            old, new = _spans(begin[origin], shared), _spans(own, shared)
            path[new], path_word[new] = edges[old], word_of[old]
            path[own + shared], path_word[own + shared] = pick, head
        new = _spans(own + since, more)
        path[new], path_word[new] = fresh, np.repeat(at, count)
        chance = np.r_[0, np.cumsum(lattice.log_chance[path])]
        # Open the best nodes that can still matter: one per segmentation to come, and one to bound what is left.
        choice = new[~lattice.alone[fresh]]
        group = np.repeat(np.arange(len(who)), more)[~lattice.alone[fresh]]
        step = choice - own[group]
        its = lattice.log_chance[path[choice]]
        waits = _gumbel_wait(mix(key[who] + np.uint64(turn + (1 << 16)))[group] + step.astype(np.uint64))
        waits -= chance[choice] - chance[own[group]] + np.log(-np.expm1(np.minimum(its, -1e-9)))
        for _ in range(samples - turn):
            least, index = _earliest(waits, group, len(who))
            node = _Open(np.full(n, np.inf), np.zeros(n, np.int64), np.zeros(n, np.int64), np.full((n, samples), -1))
            some = np.flatnonzero(least < np.inf)
            index = index[some]
            node.arrival[who[some]] = np.logaddexp(arrival[some], least[some])
            node.path[who[some]] = len(begin) + some
            node.step[who[some]] = step[index]
            node.out[who[some], 0] = path[choice[index]]
            waits[index] = np.inf
            nodes.append(node)
        begin, size = np.r_[begin, len(edges) + own], np.r_[size, length]
        total = np.r_[total, chance[own + length] - chance[own]]
        edges, word_of = np.r_[edges, path], np.r_[word_of, path_word]
        texts, ranks = np.r_[texts, who], np.r_[ranks, np.full(len(who), turn)]
        # The earliest open node of a text holds its next segmentation.
        arrivals = np.stack([node.arrival for node in nodes])
        best, bound = arrivals.argmin(axis=0), arrivals.min(axis=0)
        who = np.flatnonzero(bound < np.inf)
        if turn == samples - 1 or not len(who):
            break
        best, arrival = best[who], bound[who]
        origin, shared, out = (np.stack([node[k] for node in nodes])[best, who] for k in (1, 2, 3))
        for k, node in enumerate(nodes):
            node.arrival[who[best == k]] = np.inf
        instead = edges[begin[origin] + shared]
        head = word_of[begin[origin] + shared]
        source = lattice.source[instead]
        options = lattice.first[source + 1] - lattice.first[source]
        edge, group = _spans(lattice.first[source], options), np.repeat(np.arange(len(who)), options)
        kept = ~(edge[:, None] == out[group]).any(axis=1)
        edge, group = edge[kept], group[kept]
        noise = mix(key[who] + np.uint64(turn + (2 << 16)))
        index = _earliest(_gumbel_wait(noise[group] + edge.astype(np.uint64) - lattice.first[source][group].astype(np.uint64)) - lattice.log_chance[edge], group, len(who))[1]
        pick = edge[index]
        # What is left of the node stays open, without the piece just picked.
        left = np.exp(lattice.log_chance[edge])
        left[index] = 0
        left = np.bincount(group, left, len(who))
        some = np.flatnonzero(left > 0)
        log_chance = np.r_[0, np.cumsum(lattice.log_chance[edges])]
        before = log_chance[begin[origin] + shared] - log_chance[begin[origin]]
        node = _Open(np.full(n, np.inf), np.zeros(n, np.int64), np.zeros(n, np.int64), np.full((n, samples), -1))
        node.arrival[who[some]] = np.logaddexp(arrival[some], _gumbel_wait(noise[some] - np.uint64(1)) - before[some] - np.log(left[some]))
        node.path[who], node.step[who] = origin, shared
        node.out[who] = np.c_[pick, out[:, :-1]]
        nodes.append(node)
        since, go_on = shared + 1, lattice.target[pick]
        from_word = head + (go_on < 0)
    return texts, ranks, edges, size, total, -np.expm1(-np.exp(np.minimum(total + bound[texts], 50.0)))


def encode_batches(batches, pieces: Pieces, samples: int = SAMPLES):
    """Segmentations of record batches with key, seed and text, for :func:`sample_segmentations`.

    Lattices and paths take a hundred times the memory of their texts, so few texts are in work at once.
    """
    lattice = Lattice(pieces)
    for part in slices(batches, "text", TEXT_BYTES):
        data, start, end, text_at = _split(part.column("text"))
        names, one, same = np.unique(hash_spans(data, start, end - start), return_index=True, return_inverse=True)
        length = (end - start)[one]
        ends = np.cumsum(length)
        spread = np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - length, length) + np.repeat(start[one], length)
        if len(names):
            lattice.build(data[spread], ends)
        word = (ends - length)[same]
        seeds = part.column("seed").to_numpy(zero_copy_only=False).view(np.uint64)
        filled, empty = np.flatnonzero(np.diff(text_at)), np.flatnonzero(np.diff(text_at) == 0)
        text, rank, edges, size, chance, inclusion = sample_texts(lattice, word, np.r_[text_at[filled], len(word)], seeds[filled], samples) if len(filled) else [np.zeros(0, np.int64)] * 6
        none = np.zeros(len(empty), np.int64)
        lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(np.r_[size, none])], pa.int32()), pa.array(lattice.edge_piece[edges] if len(edges) else edges, pa.int32()))
        yield pa.RecordBatch.from_arrays(
            [part.column("key").take(pa.array(np.r_[filled[text], empty])), pa.array(np.r_[rank, none], pa.int32()), lists,
             pa.array(np.r_[chance, none], pa.float64()), pa.array(np.r_[inclusion, none + 1], pa.float64())],
            ["key", "rank", "pieces", "log_probability", "inclusion"])


def sample_segmentations(docs: DataFrame, pieces: Pieces, samples: int = SAMPLES, key_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Up to ``samples`` rows per text: key, rank (from 0), pieces, log_probability and inclusion.

    ``inclusion`` is the chance that the segmentation is in such a sample, for weighting.
    """
    key = docs.schema[key_col].dataType.simpleString()
    return docs.select(F.col(key_col).alias("key"), F.xxhash64(key_col).alias("seed"), F.col(text_col).alias("text")).mapInArrow(
        lambda batches: encode_batches(batches, pieces, samples), f"key {key}, rank int, pieces array<int>, log_probability double, inclusion double")


def decode_pieces(encoded: DataFrame, pieces: Pieces) -> DataFrame:
    """``encoded`` (key, rank, pieces) with the pieces turned back into text."""

    def decode(batches):
        for batch in batches:
            texts = [b"".join([pieces.spelling[i] for i in ids])[1:].decode() for ids in batch.column("pieces").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("key"), batch.column("rank"), pa.array(texts, pa.string())], ["key", "rank", "text"])

    key = encoded.schema["key"].dataType.simpleString()
    return encoded.select("key", "rank", "pieces").mapInArrow(decode, f"key {key}, rank int, text string")


def document_segmentations(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Sampled segmentations of all documents; the model file defaults to one in TOKENIZER_DIR."""
    pieces = load_pieces(model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))
    return sample_segmentations(spark.read.parquet(f"{folder}/documents.parquet"), pieces).withColumnRenamed("key", "doc_id")
