"""Words, lines and n-gram fingerprints of many texts at once, as flat numpy arrays.

A word is a run of bytes other than ASCII white space (space, tab, line feed, vertical tab, form
feed, carriage return). A batch of texts is one byte buffer; words of all texts lie in one flat
array, and `first[i]:first[i + 1]` are the words of text i. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20  # texts handled at once; a longer text is handled alone
PIECE_BYTES = 1 << 18  # bytes hashed at once within a block

SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
#: Everything but letters, digits and non-ASCII characters, for words without punctuation.
PUNCTUATION = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
_MIX = np.uint64(0xD6E8FEB86659FD93)


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2^64."""
    inverse = np.uint64(pow(int(_BASE), -1, 1 << 64))
    up, down = np.full(PIECE_BYTES, _BASE), np.full(PIECE_BYTES, inverse)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


@lru_cache(maxsize=2)
def _byte_values(fold_case: bool) -> np.ndarray:
    values = np.random.default_rng(20260813).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
    return values[LOWER] if fold_case else values


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of a 64-bit value over all bits."""
    h = (h ^ (h >> np.uint64(32))) * _MIX
    h = (h ^ (h >> np.uint64(32))) * _MIX
    return h ^ (h >> np.uint64(32))


@dataclass
class Texts:
    """The bytes of several texts; text i is data[offsets[i]:offsets[i + 1]]."""

    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def texts_of(column: pa.Array) -> Texts:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    if not len(column):
        return Texts(np.zeros(0, np.uint8), np.zeros(1, np.int64))
    data = column.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return Texts(data[offsets[0]:offsets[-1]], offsets - offsets[0])


def blocks(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Cut record batches into runs of rows whose texts hold BLOCK_BYTES at most, or one text."""
    for batch in batches:
        texts = texts_of(batch.column(column))
        start = 0
        while start < len(texts):
            limit = texts.offsets[start] + BLOCK_BYTES
            end = max(start + 1, int(np.searchsorted(texts.offsets, limit, "right")) - 1)
            o = texts.offsets[start:end + 1]
            yield batch.slice(start, end - start), Texts(texts.data[o[0]:o[-1]], o - o[0])
            start = end
        del batch, texts
        pa.default_memory_pool().release_unused()  # workers live on between tasks, and several share a machine


@dataclass
class Words:
    """Words of several texts: byte ranges, fingerprints, and where each text's words begin."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    hash: np.ndarray

    def text_index(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def split_words(texts: Texts, fold_case: bool = False, between: np.ndarray = SPACE) -> Words:
    """Words of the texts; fold_case ignores the difference between A-Z and a-z, `between` tells the bytes
    that separate words."""
    gap = between[texts.data]
    n = len(gap)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(none, none, np.zeros(len(texts.offsets), np.int64), np.zeros(0, np.uint64))
    edge = np.zeros(n + 1, bool)  # a text begins here, so a word does too
    edge[texts.offsets] = True
    before = np.concatenate([[True], gap[:-1]]) | edge[:-1]
    after = np.concatenate([gap[1:], [True]]) | edge[1:]
    start, end = np.flatnonzero(~gap & before), np.flatnonzero(~gap & after) + 1
    first = np.searchsorted(start, texts.offsets)
    return Words(start, end, first, hash_ranges(texts.data, start, end, fold_case))


def hash_ranges(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold_case: bool) -> np.ndarray:
    """Fingerprint of each byte range; the ranges are in order and don't overlap."""
    up, down = _powers()
    values = _byte_values(fold_case)
    out = np.zeros(len(start), np.uint64)
    i = 0
    while i < len(start):
        base = start[i]
        j = int(np.searchsorted(end, base + PIECE_BYTES, "right"))
        if j == i:  # one range longer than a piece: fold it piece by piece
            h = 0
            for k in range(base, end[i], PIECE_BYTES):
                part = values[data[k:min(end[i], k + PIECE_BYTES)]]
                h = (h * int(_MIX) + int((part * up[:len(part)]).sum(dtype=np.uint64))) % (1 << 64)
            out[i], i = h, i + 1
            continue
        part = values[data[base:end[j - 1]]]
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(part * up[:len(part)], dtype=np.uint64)])
        out[i:j] = (total[end[i:j] - base] - total[start[i:j] - base]) * down[start[i:j] - base]
        i = j
    return mix(out)


def windows(h: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprint of each run of `size` words within one text, and the index of its first word."""
    n = len(h) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = h[:n].copy()
    for k in range(1, size):
        out = out * _MIX + h[k:n + k]
    last = np.repeat(first[1:], np.diff(first))[:n]
    inside = np.flatnonzero(np.arange(n) + size <= last)
    return mix(out[inside]), inside


def code_points(texts: Texts, at: np.ndarray) -> np.ndarray:
    """The offset in code points, from the start of its text, of each byte offset of the block."""
    before = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
    text = np.clip(np.searchsorted(texts.offsets, at, "right") - 1, 0, None)
    return before[at] - before[texts.offsets[text]]


def signed(h: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's BIGINT."""
    return h.view(np.int64)
