"""Byte-level byte-pair encoding of texts to token ids and back.

Words from the vocabulary's split pattern are encoded many at a time: their symbols lie in one flat
numpy array, and each round merges the lowest-ranked pair of every word that still has one. Pairs
are looked up by binary search in the sorted keys of all merges. Words seen before in the same
task are taken from a cache. Ids are those of the vocabulary file's own library, special tokens in
the text included.

Token ids are kept as BINARY, four little-endian bytes each, the form that training readers map
into memory. A null or empty text has no ids; no ids decode to an empty text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaysight.llm.store import text_batches
from quaysight.llm.words import blocks

SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
#: The same pattern for texts within Latin-1, where the letters, numbers and white space can be written out.
LATIN_SPLIT = re.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-zªµºÀ-ÖØ-öø-ÿ]+| ?[0-9²³¹¼-¾]+"
    r"| ?[^\t-\r \x85\xa0A-Za-zªµºÀ-ÖØ-öø-ÿ0-9²³¹¼-¾]+|[\t-\r \x85\xa0]+(?![^\t-\r \x85\xa0])|[\t-\r \x85\xa0]+")
CACHED_WORDS = 200_000
NONE = np.iinfo(np.int64).max


@dataclass
class Vocabulary:
    """Merge table, byte symbols and token bytes, small enough to travel with each task (about 2 MB)."""

    keys: np.ndarray  # left id << 32 | right id of each merge, sorted
    ranks: np.ndarray
    merged: np.ndarray
    byte_ids: np.ndarray
    token_bytes: np.ndarray  # bytes of all tokens, one after the other
    token_at: np.ndarray
    special: dict[str, int]


def load_vocabulary(path: str) -> Vocabulary:
    """Read a byte-level BPE vocabulary in the tokenizers library's JSON form."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    ids = spec["model"]["vocab"]
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    # Bytes are written as characters: printable Latin-1 as itself, the others from code point 256 on.
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    char = {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(sorted({*range(256)} - {*plain}))}
    byte = {c: b for b, c in char.items()}
    merges = [m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]]
    keys = np.array([ids[a] << 32 | ids[b] for a, b in merges], np.int64)
    merged = np.array([ids[a + b] for a, b in merges], np.int64)
    order = np.argsort(keys)
    tokens = {i: bytes(byte[c] for c in t) for t, i in ids.items()} | {i: t.encode() for t, i in special.items()}
    listed = [tokens.get(i, b"") for i in range(max(tokens) + 1)]
    return Vocabulary(
        keys[order], order.astype(np.int64), merged[order], np.array([ids[char[b]] for b in range(256)], np.int64),
        np.frombuffer(b"".join(listed), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in listed])]), special)


def merge_words(words: list[str], v: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Ids of all words, one after the other, and where each word's begin."""
    raw = [w.encode() for w in words]
    word = np.repeat(np.arange(len(raw)), [len(b) for b in raw])
    ids = v.byte_ids[np.frombuffer(b"".join(raw), np.uint8)]
    slot, rank = np.zeros(len(ids), np.int64), np.full(len(ids), NONE)
    changed = np.arange(len(ids) - 1)
    done_ids, done_word = [], []
    while len(ids):
        pair = (ids[changed] << 32) | ids[changed + 1]
        at = np.minimum(np.searchsorted(v.keys, pair), len(v.keys) - 1)
        known = (v.keys[at] == pair) & (word[changed] == word[changed + 1])
        slot[changed], rank[changed] = at, np.where(known, v.ranks[at], NONE)
        begins = np.flatnonzero(np.concatenate([[True], word[1:] != word[:-1]]))
        sizes = np.diff(np.append(begins, len(ids)))
        best = np.repeat(np.minimum.reduceat(rank, begins), sizes)
        over = best == NONE
        done_ids.append(ids[over])
        done_word.append(word[over])
        place = np.flatnonzero((rank == best) & ~over)
        # In a run of equal symbols every second pair is merged, from the left.
        run = np.flatnonzero(np.concatenate([[True], np.diff(place) != 1]))[:len(place)]
        place = place[(np.arange(len(place)) - np.repeat(run, np.diff(np.append(run, len(place))))) % 2 == 0]
        ids[place] = v.merged[slot[place]]
        keep = ~over
        keep[place + 1] = False
        moved = np.cumsum(keep)[place] - 1
        ids, word, slot, rank = ids[keep], word[keep], slot[keep], rank[keep]
        rank[moved] = NONE
        changed = np.concatenate([moved, moved[moved > 0] - 1])
        changed = changed[changed < len(ids) - 1]
    ids, word = np.concatenate([*done_ids, ids]), np.concatenate([*done_word, word])
    order = np.argsort(word, kind="stable")
    return ids[order], np.searchsorted(word[order], np.arange(len(raw) + 1))


def split(text: str) -> list[str]:
    try:
        text.encode("latin-1")
    except UnicodeEncodeError:
        return SPLIT.findall(text)
    return LATIN_SPLIT.findall(text)


class _Encoder:
    """Encodes texts within one task, remembering the ids of CACHED_WORDS words at most."""

    def __init__(self, v: Vocabulary):
        self.v = v
        self.special = regex.compile("|".join(map(regex.escape, v.special))) if v.special else None
        self.forget()

    def forget(self) -> None:
        self.index: dict[str, int] = {}
        self.ids, self.at = np.zeros(0, np.int64), np.zeros(1, np.int64)

    def words(self, text: str) -> list[str]:
        if not self.special or not self.special.search(text):
            return split(text)
        out, start = [], 0
        for m in self.special.finditer(text):
            out += [*split(text[start:m.start()]), "\0" + m[0]]
            start = m.end()
        return out + split(text[start:])

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        if len(self.index) > CACHED_WORDS:
            self.forget()
        words, counts = [], [0]
        for text in texts:
            words += self.words(text)
            counts.append(len(words))
        new = [w for w in dict.fromkeys(words) if w not in self.index]
        if new:
            special = {"\0" + t: i for t, i in self.v.special.items()}
            ids, at = merge_words([w if w not in special else "" for w in new], self.v)
            for k, w in enumerate(new):
                if w in special:
                    ids, at = np.insert(ids, at[k], special[w]), at + (np.arange(len(at)) > k)
            self.index.update(zip(new, range(len(self.index), len(self.index) + len(new))))
            self.at = np.concatenate([self.at, self.at[-1] + at[1:]])
            self.ids = np.concatenate([self.ids, ids])
        code = np.fromiter(map(self.index.__getitem__, words), np.int64, len(words))
        ids, ends = _gather(self.ids, self.at, code)
        return ids, ends[counts]


def _gather(values: np.ndarray, at: np.ndarray, code: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """values[at[c]:at[c + 1]] of each c in code, one after the other, and where each begins."""
    size = at[code + 1] - at[code]
    ends = np.concatenate([[0], np.cumsum(size)])
    return values[np.repeat(at[code] - ends[:-1], size) + np.arange(ends[-1])], ends


def encode(docs: DataFrame, vocabulary: Vocabulary, text: str = "text", to: str = "token_ids") -> DataFrame:
    """Add column `to` with the token ids of column `text`."""
    text_batches(docs.sparkSession)
    @F.arrow_udf("binary")
    def ids_of(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(vocabulary)
        for column in columns:
            parts = []
            for rows, _ in blocks([pa.RecordBatch.from_arrays([column], ["text"])]):
                ids, at = encoder.encode([t or "" for t in rows.column("text").to_pylist()])
                parts.append(_binary(ids.astype("<u4"), at * 4))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.binary())
    return docs.withColumn(to, ids_of(text))


def decode(docs: DataFrame, vocabulary: Vocabulary, ids: str = "token_ids", to: str = "decoded") -> DataFrame:
    """Add column `to` with the text of the token ids in column `ids`; broken UTF-8 becomes U+FFFD."""
    text_batches(docs.sparkSession)
    @F.arrow_udf("string")
    def text_of(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            out = []
            for b in column:
                code = np.frombuffer(b.as_py() or b"", "<u4").astype(np.int64)
                out.append(_gather(vocabulary.token_bytes, vocabulary.token_at, code)[0].tobytes().decode("utf-8", "replace"))
            yield pa.array(out, pa.string())
    return docs.withColumn(to, text_of(ids))


def _binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1,
                                 [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(values.tobytes())])
