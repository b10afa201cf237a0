"""Words of Arrow text columns as NumPy arrays: byte spans and 64-bit hashes.

Works on whole record batches at a time, straight on the UTF-8 buffers, so a
task handles tens of millions of words a second without a Python object per word.
A word is a run of bytes other than space and the controls 0x09 to 0x0D, after
lower-casing A to Z only.  None of those bytes occurs inside a multi-byte UTF-8
character, so byte spans are character spans.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_MIX = np.uint64(0x9E3779B97F4A7C15)
_FOLD = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)
#: Keeps the lowest n bytes of an 8-byte little-endian load, for n from 0 to 8.
_KEEP = np.array([(1 << (8 * n)) - 1 for n in range(9)], dtype=np.uint64)


class Words(NamedTuple):
    """Words of a batch in text order."""

    row: np.ndarray  # index of the text each word belongs to
    start: np.ndarray  # byte span within ``data``
    end: np.ndarray
    hash: np.ndarray  # uint64, equal for equal words
    data: np.ndarray  # lower-cased bytes of all texts, zero-padded at the end
    counts: np.ndarray  # words per text


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    h = (h ^ (h >> _SHIFT)) * _FOLD
    h = (h ^ (h >> _SHIFT)) * _FOLD
    return h ^ (h >> _SHIFT)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a string column and the offsets of its rows; null counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    n = len(texts)
    if not n:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64, n + 1, texts.offset * 8)
    size = int(at[-1] - at[0])
    return (np.frombuffer(data, np.uint8, size, int(at[0])) if size else np.zeros(0, np.uint8)), at - at[0]


def hash_spans(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Hash of each byte span of ``data``, which must be padded with 8 bytes."""
    loads = np.ndarray((max(len(data) - 7, 0),), "<u8", data, strides=(1,))
    h = length.astype(np.uint64) * _MIX
    if not len(start):
        return h
    at, left, live = start, length, None
    while True:
        part = loads[at] & _KEEP[np.minimum(left, 8)]
        if live is None:
            h = mix_in(h, part)
        else:
            h[live] = mix_in(h[live], part)
        more = np.flatnonzero(left > 8)
        if not len(more):
            return mix(h)
        live = more if live is None else live[more]
        at, left = at[more] + 8, left[more] - 8


def mix_in(h: np.ndarray, part: np.ndarray) -> np.ndarray:
    """Fold the next 64 bits into running hashes; the order of parts matters."""
    h = (h ^ part) * _MIX
    return h ^ (h >> _SHIFT)


def split_words(texts: pa.Array) -> Words:
    """Words of every text of a column, in order."""
    raw, at = text_bytes(texts)
    data = np.zeros(len(raw) + 8, np.uint8)
    data[: len(raw)] = raw
    data[: len(raw)] += ((raw - np.uint8(65)) < 26).astype(np.uint8) << 5
    inside = np.zeros(len(raw) + 1, bool)
    inside[:-1] = (raw != 32) & ((raw - np.uint8(9)) > 4)
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    edges = at[:-1][at[:-1] < len(raw)]
    begins[edges] = inside[edges]  # a text begins anew even when the one before ends in a word
    start = np.flatnonzero(begins)
    stops = ~inside
    stops[edges] = True
    stop = np.flatnonzero(stops)
    end = stop[np.searchsorted(stop, start, side="right")] if len(start) else start
    upto = np.searchsorted(start, at)
    counts = np.diff(upto)
    row = np.repeat(np.arange(len(counts)), counts)
    return Words(row, start, end, hash_spans(data, start, end - start), data, counts)


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of ``size`` consecutive word hashes; the caller drops runs across texts."""
    n = max(len(words) - size + 1, 0)
    h = np.full(n, size, np.uint64) * _MIX
    for k in range(size):
        h = mix_in(h, words[k : k + n])
    return mix(h)
