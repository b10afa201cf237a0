"""How the tokens of two tokenizers line up in the same texts.

A *cut* is a byte offset where a token of each tokenizer ends; cuts split a text into groups of
tokens that spell the same bytes, and the two tokens that end at a cut are *linked*.  Counted over
a corpus, links tell which token of one vocabulary stands for which of the other, as needed to
carry embeddings or teacher scores across.

All texts of a batch are merged in lockstep: one state vector holds each text's next token in A and
in B, every step advances whichever ends first, a shared end gives a link, and finished texts leave
the vector.  Long texts enter as several stretches, so a few of them don't keep it nearly empty.

Null and empty texts, and texts that a tokenizer doesn't spell out byte for byte, have no tokens.
Repeated rows count each time; very long texts are read whole; an empty table gives an empty result.
Columns other than the text are carried by name and can't clash with the operator's own.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Callable
from functools import lru_cache
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ludex.llm.frames import slices
from ludex.llm.words import hash_spans, text_bytes
from ludex.plans.common import output_dir, write_and_read

BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
#: How a byte-level tokenizer cuts a text before it merges bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
STRETCH = 1024  # bytes of a text that one entry of the state vector covers
BATCH_BYTES = 4 << 20
#: Pairs with more than one in FREQUENT of all links, so fewer than FREQUENT pairs, are looked up where the texts are.
FREQUENT = 1 << 20


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers from each ``start`` on, ``size`` of them, joined."""
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


class Vocabulary(NamedTuple):
    """The bytes of every token of a vocabulary, by id."""

    data: np.ndarray
    start: np.ndarray
    size: np.ndarray

    @classmethod
    def of(cls, spellings: list[bytes]) -> Vocabulary:
        size = np.array([len(s) for s in spellings], np.int64)
        return cls(np.frombuffer(b"".join(spellings), np.uint8), np.cumsum(size) - size, size)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        """Bytes of the tokens ``ids``, joined."""
        return self.data[_ranges(self.start[ids], self.size[ids])]


class Loaded(NamedTuple):
    """Both tokenizers ready for use; each encoder takes texts that begin with a space and gives all ids and how many each text has."""

    encode_a: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]
    words_a: Vocabulary
    encode_b: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]
    words_b: Vocabulary
    by_word: bool  # no token of B goes on past a word's end into a space, and none of A ever does


class Tokenizers(NamedTuple):
    """Files of the two tokenizers, read once and sent to the tasks as they are."""

    bytewise: bytes  # a byte-level BPE tokenizer in JSON: A
    pieces: bytes  # a SentencePiece model: B

    def load(self) -> Loaded:
        """Build both tokenizers, once per task."""
        spelled = byte_level_spellings(json.loads(self.bytewise))
        ranks = {s: i for i, s in enumerate(spelled) if s}
        a = tiktoken.Encoding("bytewise", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        b = sentencepiece.SentencePieceProcessor(model_proto=self.pieces)
        names = [b.id_to_piece(i) for i in range(b.get_piece_size())]
        spellings = [bytes([int(n[3:5], 16)]) if b.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
        by_word = all("▁" not in n.lstrip("▁") for n in names)
        words_a = Vocabulary.of(spelled)
        return Loaded(
            lambda words: _encode_joined(a.encode_ordinary, words_a, words) if by_word else _flat([a.encode_ordinary(w) for w in words]), words_a,
            lambda words: _flat(b.encode([w[1:] for w in words], num_threads=1)), Vocabulary.of(spellings),  # B adds the space itself
            by_word)


def _flat(encoded: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all lists, joined, and how many each has."""
    count = np.fromiter(map(len, encoded), np.int64, len(encoded))
    return np.fromiter(chain.from_iterable(encoded), np.int64, count.sum()), count


def _encode_joined(encode: Callable[[str], list[int]], known: Vocabulary, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Tokens of each word as :func:`_flat` gives them, found in one call.

    A word that ends in white space would run on into the next one's space, so these are encoded alone.
    """
    alone = np.array([w[-1].isspace() for w in words], bool)
    ids = np.array(encode("".join(w for w, x in zip(words, alone) if not x)), np.int64)
    ends = np.cumsum([len(w.encode()) for w, x in zip(words, alone) if not x])
    count = np.zeros(len(words), np.int64)
    count[~alone] = np.diff(np.searchsorted(np.cumsum(known.size[ids]), ends, "right"), prepend=0)
    rest, count[alone] = _flat([encode(w) for w, x in zip(words, alone) if x])
    of_rest = np.repeat(alone, count)
    found = np.empty(len(of_rest), np.int64)
    found[of_rest], found[~of_rest] = rest, ids
    return found, count


def load_tokenizers(folder: str) -> Tokenizers:
    """Read both tokenizer files on the driver."""
    with open(os.path.join(folder, BYTE_TOKENIZER), "rb") as a, open(os.path.join(folder, PIECE_TOKENIZER), "rb") as b:
        return Tokenizers(a.read(), b.read())


def byte_level_spellings(tokenizer: dict) -> list[bytes]:
    """Bytes of every mergeable token of a byte-level tokenizer, by id; special tokens spell nothing.

    Such files write each byte as one printable character: printable Latin-1 bytes as themselves,
    the others as the characters from U+0100 on, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}
    special = {t["id"] for t in tokenizer["added_tokens"]}
    vocabulary = tokenizer["model"]["vocab"]
    spelled = [b""] * (max(chain(vocabulary.values(), special), default=-1) + 1)
    for token, i in vocabulary.items():
        if i not in special:
            spelled[i] = bytes(byte_of[c] for c in token)
    return spelled


def shared_ends(end_a: np.ndarray, end_b: np.ndarray, text_end: np.ndarray, stretch: int = STRETCH) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``end_a`` and ``end_b`` of all pairs with equal ends, in order.

    Both hold the ends of all tokens of a batch of joined texts, which end at ``text_end``.
    """
    size = np.diff(text_end, prepend=0)
    parts = -(-size // stretch)
    k = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    begin = np.repeat(text_end - size, parts) + k * stretch
    stop = np.minimum(begin + stretch, np.repeat(text_end, parts))
    beyond = np.iinfo(np.int64).max
    end_a, end_b = np.append(end_a, beyond), np.append(end_b, beyond)
    a, b = np.searchsorted(end_a, begin, "right"), np.searchsorted(end_b, begin, "right")
    found = [(a[:0], b[:0])]
    while len(a):
        at_a, at_b = end_a[a], end_b[b]
        live = np.minimum(at_a, at_b) <= stop
        if not live.all():
            a, b, stop, at_a, at_b = a[live], b[live], stop[live], at_a[live], at_b[live]
        both = at_a == at_b
        found.append((a[both], b[both]))
        a, b = a + (at_a <= at_b), b + (at_b <= at_a)
    # Ends rise in both, so sorting each side keeps the pairs together.
    return tuple(np.sort(np.concatenate(side)) for side in zip(*found))


class Alignment(NamedTuple):
    """Tokens and links of a batch of texts; ``*_at`` are offsets, one more than texts."""

    a: np.ndarray  # token ids
    b: np.ndarray
    a_at: np.ndarray
    b_at: np.ndarray
    link_a: np.ndarray  # positions in a and b of linked tokens
    link_b: np.ndarray
    link_at: np.ndarray


def _word_starts(data: np.ndarray, text_start: np.ndarray) -> np.ndarray:
    """Where texts begin and where a space follows a character that is no white space, but for a text's last.

    After a non-ASCII character only those of two bytes from U+00C0 on count, none of which is white space.
    """
    before, lead = data[1:-1], data[:-2]
    word = np.where(before < 128, (before > 32) & (before < 127), (lead > 194) & (lead < 224))
    starts = np.zeros(len(data), bool)
    starts[2:] = (data[2:] == 32) & word
    starts[np.append(text_start[1:], len(data)) - 1] = False
    starts[text_start] = True
    return np.flatnonzero(starts)


def align_texts(texts: pa.Array, loaded: Loaded) -> Alignment:
    """Tokenize a column of texts both ways and link the tokens.

    Tokens don't reach past a word's end into the next space, so each distinct word of the batch is
    tokenized once.
    """
    raw, at = text_bytes(texts)
    size = np.diff(at)
    size = size + (size > 0)  # with a space before each text that isn't empty
    text_end = np.cumsum(size)
    text_start = (text_end - size)[size > 0]
    data = np.zeros(text_end[-1] + 8 if len(size) else 8, np.uint8)  # padded for hashing
    inside = np.ones(len(data) - 8, bool)
    inside[text_start] = False
    data[:-8][inside], data[text_start] = raw, 32
    start = _word_starts(data[:-8], text_start) if loaded.by_word and len(raw) else text_start
    length = np.diff(start, append=len(data) - 8)
    _, one, word = np.unique(hash_spans(data, start, length), return_index=True, return_inverse=True)
    joined = data[_ranges(start[one], length[one])]
    ends = np.cumsum(length[one])
    spelled = joined.tobytes()
    words = [spelled[s:e].decode() for s, e in zip(ends - length[one], ends)]
    right, sides = np.ones(len(words), bool), []
    for encode, known in ((loaded.encode_a, loaded.words_a), (loaded.encode_b, loaded.words_b)):
        ids, count = encode(words)
        owner = np.repeat(np.arange(len(words)), count)
        right &= np.bincount(owner, known.size[ids], len(words)) == length[one]
        sides.append((ids, count, owner, known))
    for ids, _, owner, known in sides:  # words of the right length can still differ
        fits = np.repeat(right, length[one])
        differs = known.spell(ids[right[owner]]) != joined[fits]
        right[np.repeat(np.arange(len(words)), length[one])[fits][differs]] = False
    text = np.searchsorted(text_end, start, "right")
    good = np.bincount(text, ~right[word], len(size)) == 0
    word, text = word[good[text]], text[good[text]]
    tokens, offsets = [], []
    for ids, count, _, _ in sides:
        tokens.append(ids[_ranges((np.cumsum(count) - count)[word], count[word])])
        offsets.append(np.append(0, np.cumsum(np.bincount(text, count[word], len(size)).astype(np.int64))))
    (a, b), (a_at, b_at) = tokens, offsets
    link_a, link_b = shared_ends(np.cumsum(loaded.words_a.size[a]), np.cumsum(loaded.words_b.size[b]), np.cumsum(np.where(good, size, 0)))
    return Alignment(a, b, a_at, b_at, link_a, link_b, np.searchsorted(link_a, a_at))


def aligned_tokens(docs: DataFrame, tokenizers: Tokenizers, key_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per text: key, tokens_a, tokens_b, and linked_a and linked_b, the places of linked tokens in them.

    The tokens after one linked place, up to the next, form a group in each list.
    """

    def align(batches):
        loaded = tokenizers.load()
        for part in slices(batches, "text", BATCH_BYTES):
            f = align_texts(part.column("text"), loaded)

            def lists(values, at):
                return pa.ListArray.from_arrays(pa.array(at, pa.int32()), pa.array(values, pa.int32()))

            places = [link - np.repeat(at[:-1], np.diff(f.link_at)) for link, at in ((f.link_a, f.a_at), (f.link_b, f.b_at))]
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), lists(f.a, f.a_at), lists(f.b, f.b_at), *[lists(p, f.link_at) for p in places]],
                ["key", "tokens_a", "tokens_b", "linked_a", "linked_b"])

    key = docs.schema[key_col].dataType.simpleString()
    return docs.select(F.col(key_col).alias("key"), F.col(text_col).alias("text")).mapInArrow(
        align, f"key {key}, tokens_a array<int>, tokens_b array<int>, linked_a array<int>, linked_b array<int>")


@lru_cache(maxsize=4)
def _digits(bits: int) -> np.ndarray:
    """Decimal digits of all numbers of so many bits, a row each, filled up with zero bytes."""
    return np.array([str(i) for i in range(1 << bits)], "S").view(np.uint8).reshape(1 << bits, -1)


def group_digests(f: Alignment) -> list[str]:
    """SHA-256 of each text's groups written as ``a1,a2|b1;a3|b2,b3``; '' for texts without tokens."""
    digits = _digits(int(max(f.a.max(initial=0), f.b.max(initial=0))).bit_length())
    width = digits.shape[1]
    line = np.zeros((len(f.a) + len(f.b), width + 1), np.uint8)
    for ids, link, other, last in ((f.a, f.link_a, np.append(0, f.link_b + 1), ord("|")), (f.b, f.link_b, np.append(f.link_a + 1, 0), ord(";"))):
        mark = np.full(len(ids), ord(","), np.uint8)
        mark[link] = last
        place = np.arange(len(ids)) + other[np.searchsorted(link, np.arange(len(ids)))]
        line[place, :width], line[place, width] = digits[ids], mark
    used = line != 0
    upto = np.append(0, np.cumsum(used.sum(axis=1)))[f.a_at + f.b_at]
    written = memoryview(line[used])
    return [hashlib.sha256(written[s : e - 1]).hexdigest() if e > s else "" for s, e in zip(upto[:-1], upto[1:])]


def _summaries(docs: DataFrame, tokenizers: Tokenizers) -> DataFrame:
    """Counts and group digest of every text of ``docs`` (key, text), and how often each pair is linked in it."""

    def summarise(batches):
        loaded = tokenizers.load()
        for part in slices(batches, "text", BATCH_BYTES):
            f = align_texts(part.column("text"), loaded)
            n, links, size_b = part.num_rows, np.diff(f.link_at), len(loaded.words_b.size)
            codes = len(loaded.words_a.size) * size_b  # a pair's code is a * size_b + b
            keys = np.sort(np.repeat(np.arange(n), links) * codes + f.a[f.link_a] * size_b + f.b[f.link_b])
            first = np.flatnonzero(np.diff(keys, prepend=-1))
            at = pa.array(np.searchsorted(keys[first], np.arange(n + 1) * codes), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [part.column("key"), *[pa.array(x, pa.int64()) for x in (np.diff(f.a_at), np.diff(f.b_at), links)], pa.array(group_digests(f), pa.string()),
                 pa.ListArray.from_arrays(at, pa.array(keys[first] % codes, pa.int64())),
                 pa.ListArray.from_arrays(at, pa.array(np.diff(first, append=len(keys)), pa.int32()))],
                ["key", "n_a", "n_b", "n_links", "digest", "pairs", "times"])

    key = docs.schema["key"].dataType.simpleString()
    return docs.mapInArrow(summarise, f"key {key}, n_a long, n_b long, n_links long, digest string, pairs array<long>, times array<int>")


def alignment_report(spark: SparkSession, docs: DataFrame, tokenizers: Tokenizers, key_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well each text's links agree with the corpus: one row per text.

    Columns: key, n_a, n_b, n_groups, n_links, n_best (links whose pair is the commonest of its B token,
    ties included), count_sum (corpus-wide count of every link's pair, added up) and groups_sha256.

    Texts are tokenized once and stored with their distinct pairs.  Counts of frequent pairs, whose
    number has a fixed bound, are sent to the stored texts; only rarer pairs are shuffled to theirs.
    """
    base = output_dir(spark, "token_alignment")
    texts = docs.select(F.col(key_col).alias("key"), F.col(text_col).alias("text"))
    found = write_and_read(spark, _summaries(texts, tokenizers).select(F.monotonically_increasing_id().alias("row"), "*"), f"{base}/texts")
    pairs = found.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("p")).select("row", F.col("p.pairs").alias("pair"), F.col("p.times").alias("times"))
    size_b = sentencepiece.SentencePieceProcessor(model_proto=tokenizers.pieces).get_piece_size()
    counts = write_and_read(spark, pairs.groupBy("pair").agg(F.sum("times").alias("n")).withColumn("b", F.col("pair") % size_b), f"{base}/pairs")
    top = F.broadcast(counts.groupBy("b").agg(F.max("n").alias("top")))  # a row per token of B
    known = counts.join(top, "b").select("pair", "n", (F.col("n") == F.col("top")).alias("best"))
    least = (counts.agg(F.sum("n")).first()[0] or 0) / FREQUENT
    often, rest = F.broadcast(known.where(F.col("n") > least)), known.where(F.col("n") <= least)
    links = [pairs.join(often, "pair"), pairs.join(often.select("pair"), "pair", "left_anti").join(rest, "pair")]
    sums = [x.groupBy("row").agg(F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("n")).alias("count_sum")) for x in links]
    told = ["key", "n_a", "n_b", "n_links", "digest"]
    both = found.select("row", *told).unionByName(sums[0].unionByName(sums[1]), allowMissingColumns=True)
    return both.groupBy("row").agg(*[F.max(c).alias(c) for c in told], *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("n_best", "count_sum")]).select(
        F.col("key").alias(key_col), "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", F.col("digest").alias("groups_sha256"))


def document_alignments(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Alignment of all documents' tokens; the tokenizers' folder defaults to TOKENIZER_DIR."""
    tokenizers = load_tokenizers(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return alignment_report(spark, spark.read.parquet(f"{folder}/documents.parquet"), tokenizers)
