"""Removal of passages that an earlier text, or an earlier place in the same text, already holds.

Texts are factored against the corpus in the manner of relative Lempel-Ziv parsing. The dictionary's
phrases are runs of SPAN words; a phrase belongs to its first occurrence, by doc_id and then by place.
Reading a text from left to right, the longest run of phrases that occur earlier is a factor, whose
words are a duplicate span; everything else is kept. A phrase that crosses the end of a factor is
looked up itself, so two neighbouring factors never hide a new passage between them.

Most phrases occur once, and finding that out must not cost a shuffle of all phrases. So blocks of
BLOCK words are indexed by anchors first: within every phrase, the run of ANCHOR words with the
smallest fingerprint. Equal phrases have equal anchors, so a block whose anchors all occur once holds
no duplicate. Only phrases with their anchor in one of the other blocks enter the dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaysight.llm.store import landed, small
from quaysight.llm.words import blocks, signed, split_words, windows

SPAN = 20
ANCHOR = 8
BLOCK = 32
KNOWN_ENTRIES = 5_000_000  # blocks, some 170 MB, whose counts may travel to every executor


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Keep each passage of SPAN words or more only where it occurs first.

    `docs` has doc_id and text; returns doc_id, n_words, n_removed, and kept, the remaining words joined by
    one space. Null texts are empty; texts with fewer than SPAN words stay whole. A null doc_id comes
    before all others. Rows that share a doc_id don't count as earlier than one another.
    """
    texts = docs.select(F.coalesce("doc_id", F.lit(-(1 << 63))).alias("place"), "doc_id", "text", F.xxhash64("text").alias("text_key"))
    single = (texts.select("text", "text_key").mapInArrow(_anchors, "anchor BIGINT, text_key BIGINT, block INT")
              .groupBy("anchor").agg(F.count("*").alias("n"), F.min("text_key").alias("text_key"), F.min("block").alias("block"))
              .where("n = 1").groupBy("text_key", "block").agg(F.count("*").cast("int").alias("single"))
              .groupBy("text_key").agg(F.collect_list(F.struct("block", "single")).alias("known")))
    texts = texts.join(small(landed(single, "single-anchors"), KNOWN_ENTRIES, "known"), "text_key", "left")
    owned = (texts.select("place", "text", "known").mapInArrow(_phrases, "phrase BIGINT, place BIGINT")
             .groupBy("phrase").agg(F.min("place").alias("place"))
             .groupBy("place").agg(F.collect_list("phrase").alias("owned")))
    return (texts.join(landed(owned, "owned-phrases"), "place", "left").select("doc_id", "text", "known", "owned")
            .mapInArrow(_factored, "doc_id BIGINT, n_words BIGINT, n_removed BIGINT, kept STRING"))


def _anchors_of(words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each anchor place once: fingerprint, text, block; and for every phrase the number of its anchor place."""
    runs, at = windows(words.hash, words.first, ANCHOR)
    reach = SPAN - ANCHOR + 1
    n = len(runs) - reach + 1
    if n <= 0:
        none = np.zeros(0, np.int64)
        return np.zeros(0, np.uint64), none, none, none
    where = np.flatnonzero(at[:n] + reach - 1 == at[reach - 1:])  # phrases within one text
    begin, least = where, runs[where]
    for k in range(1, reach):  # the smallest run of each phrase, the leftmost of equal ones
        other = runs[begin + k]
        less = other < least
        least, where = np.where(less, other, least), np.where(less, begin + k, where)
    new = np.ones(len(where), bool)
    new[1:] = where[1:] != where[:-1]
    text = words.text_index()[at[where[new]]]
    return least[new], text, (at[where[new]] - words.first[text]) // BLOCK, np.cumsum(new) - 1


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in blocks(batches):
        anchor, text, block, _ = _anchors_of(split_words(texts))
        yield pa.RecordBatch.from_arrays(
            [pa.array(signed(anchor)), rows.column("text_key").take(pa.array(text)), pa.array(block, pa.int32())],
            ["anchor", "text_key", "block"])


def _open_phrases(rows: pa.RecordBatch, words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Phrases of blocks with an anchor that occurs elsewhere: fingerprint, first word, text."""
    phrases, at = windows(words.hash, words.first, SPAN)
    text = words.text_index()[at]
    _, owner, block, place = _anchors_of(words)
    sizes = np.diff(words.first) // BLOCK + 1
    begin = np.concatenate([[0], np.cumsum(sizes)])
    count = np.bincount(begin[owner] + block, minlength=begin[-1])
    known = rows.column("known")
    flat = known.flatten()
    holder = np.repeat(np.arange(len(known)), known.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
    np.subtract.at(count, begin[holder] + flat.field("block").to_numpy(), flat.field("single").to_numpy())
    live = count[begin[owner] + block][place] > 0
    return phrases[live], at[live], text[live]


def _phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in blocks(batches):
        phrase, _, text = _open_phrases(rows, split_words(texts))
        yield pa.RecordBatch.from_arrays([pa.array(signed(phrase)), rows.column("place").take(pa.array(text))], ["phrase", "place"])


def _factored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, texts in blocks(batches):
        words = split_words(texts)
        phrase, at, text = _open_phrases(rows, words)
        owned = rows.column("owned")
        holder = np.repeat(np.arange(len(owned)), owned.value_lengths().fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
        mine = np.stack([holder.astype(np.uint64), owned.flatten().to_numpy().view(np.uint64)])
        new = _first_owned(np.stack([text.astype(np.uint64), phrase]), mine)
        edge = np.zeros(len(words.hash) + SPAN + 1, np.int64)
        np.add.at(edge, at[~new], 1)
        np.add.at(edge, at[~new] + SPAN, -1)
        gone = np.cumsum(edge)[:len(words.hash)] > 0
        removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[words.first])
        kept = []
        for i, t in enumerate(rows.column("text").cast(pa.large_binary())):
            own = (t.as_py() or b"").split()
            if removed[i]:
                own = compress(own, ~gone[words.first[i]:words.first[i + 1]])
            kept.append(b" ".join(own))
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.array(np.diff(words.first)), pa.array(removed),
             pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "n_words", "n_removed", "kept"])


def _first_owned(phrases: np.ndarray, owned: np.ndarray) -> np.ndarray:
    """Which phrases (text, fingerprint; by place) belong to their text and occur in it for the first time."""
    n = phrases.shape[1]
    both = np.concatenate([phrases, owned], axis=1)
    order = np.lexsort((np.arange(both.shape[1]), both[1], both[0]))
    new = np.ones(len(order), bool)
    new[1:] = (both[:, order[1:]] != both[:, order[:-1]]).any(0)
    group = np.cumsum(new) - 1
    has_owner = np.zeros(len(order) and group[-1] + 1, bool)
    has_owner[group[order >= n]] = True
    out = np.zeros(len(order), bool)
    out[order] = new & has_owner[group]
    return out[:n]
