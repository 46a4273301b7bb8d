"""Training texts that hold passages of benchmark items, copied, edited or paraphrased.

Words are compared without punctuation and letter case. Where a text holds any SEED consecutive words
of an item, the passage around them is aligned with the item word by word (Smith-Waterman: 2 for an
equal word, -1 for another, a missing or an added one). The score is the share of the item's highest
possible score, 1 for a whole copy. A passage with too few of the item's words to reach the threshold
is not aligned.

The benchmark is read in parts of PART_CHARS characters at most, each of which travels with the
tasks; a larger benchmark only means more passes. Items with fewer than SEED words, null and empty
ones match nothing, as do null and empty texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaysight.llm.store import landed, no_rows, small, text_batches
from quaysight.llm.words import PUNCTUATION, blocks, code_points, signed, split_words, texts_of, windows

SEED = 3
PART_CHARS = 8_000_000
PAIRS = 1_000_000  # pairs of a text's run and an item's that are looked at together
THRESHOLD = 0.5
FOUND = "doc_id BIGINT, text_key BIGINT, item_id BIGINT, score DOUBLE, start INT, `end` INT"


class _Items:
    """Words of the benchmark items and their runs of SEED words."""

    def __init__(self, rows: pa.Table):
        self.ids = rows.column("item_id").to_pylist()
        words = split_words(texts_of(rows.column("text")), fold_case=True, between=PUNCTUATION)
        self.words, self.first = words.hash, words.first
        runs, at = windows(words.hash, words.first, SEED)
        order = np.argsort(runs, kind="stable")
        self.runs, self.at, self.item = runs[order], at[order], words.text_index()[at[order]]


class _Lookup:
    """Finds which of many fingerprints are among a few sorted ones."""

    def __init__(self, known: np.ndarray):
        self.known = np.unique(known)
        self.bits = np.zeros(1 << 22, bool)
        self.bits[(self.known >> np.uint64(42)).astype(np.int64)] = True

    def __call__(self, h: np.ndarray) -> np.ndarray:
        near = np.flatnonzero(self.bits[(h >> np.uint64(42)).astype(np.int64)])
        at = np.minimum(np.searchsorted(self.known, h[near]), len(self.known) - 1)
        return near[self.known[at] == h[near]]


def find_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """One row per text of `docs` (doc_id, text) and benchmark item (item_id, text) that it holds.

    Returns doc_id, text_key (xxhash64 of the text), item_id, score, and where the passage lies in code
    points. Repeated rows of either table give repeated rows; other columns are ignored.
    """
    text_batches(docs.sparkSession)
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    items = benchmark.where("length(text) > 0").select("item_id", "text")
    parts = -(-(items.agg(F.sum(F.length("text"))).first()[0] or 0) // PART_CHARS)
    found = no_rows(docs.sparkSession, FOUND)
    for part in range(parts):
        known = _Items(items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).toArrow())
        if not len(known.runs):
            continue
        found = found.unionByName(texts.mapInArrow(_align(known, _Lookup(known.runs), threshold), FOUND))
    return found


def without_leaks(docs: DataFrame, benchmark: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of `docs` that hold no benchmark passage, with all their columns."""
    leaks = small(landed(find_leaks(docs, benchmark, threshold).select("doc_id", "text_key").distinct(), "leaks"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", F.xxhash64("text").alias("text_key"))
    same = rows.doc_id.eqNullSafe(leaks.doc_id) & (rows.text_key == leaks.text_key)
    return rows.join(leaks, same, "left_anti").select("row.*")


def _align(items: _Items, lookup: _Lookup, threshold: float):
    def run(batches):
        for rows, texts in blocks(batches):
            words = split_words(texts, fold_case=True, between=PUNCTUATION)
            runs, at = windows(words.hash, words.first, SEED)
            hit = lookup(runs)
            item, text, begin = _passages(items, runs[hit], at[hit], words)
            out = []
            for i, low, high in zip(*_groups(item)):
                own = items.words[items.first[i]:items.first[i + 1]]
                for k in range(low, high, 2048):
                    end = min(k + 2048, high)
                    out += _scored(own, int(i), text[k:end], begin[k:end], words, threshold)
            best = {}
            for t, i, score, a, b in out:
                if (t, i) not in best or score > best[t, i][0]:
                    best[t, i] = (score, a, b)
            keys = sorted(best)
            found = np.array([t for t, _ in keys], np.int64)
            start = words.start[np.array([best[k][1] for k in keys], np.int64)]
            last = words.end[np.array([best[k][2] for k in keys], np.int64)] - 1
            while len(last) and ((texts.data[last] & 0xC0) == 0x80).any():  # to the first byte of the last character
                last = last - ((texts.data[last] & 0xC0) == 0x80)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(found)), rows.column("text_key").take(pa.array(found)),
                 pa.array([items.ids[i] for _, i in keys], pa.int64()), pa.array([best[k][0] for k in keys], pa.float64()),
                 pa.array(code_points(texts, start), pa.int32()), pa.array(code_points(texts, last) + 1, pa.int32())],
                ["doc_id", "text_key", "item_id", "score", "start", "end"])
    return run


def _groups(item: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each value of a sorted array, where it begins and where it ends."""
    value, low = np.unique(item, return_index=True)
    return value, low, np.append(low[1:], len(item))


def _passages(items: _Items, runs: np.ndarray, at: np.ndarray, words):
    """Item, text and first word of each passage to align, by item: where the item would begin, in steps of half an item."""
    low, high = np.searchsorted(items.runs, runs, "left"), np.searchsorted(items.runs, runs, "right")
    total = np.cumsum(high - low)
    cuts = np.searchsorted(total, np.arange(PAIRS, total[-1], PAIRS)) if len(total) else []
    found = [np.zeros((3, 0), np.int64)]
    for part in np.split(np.arange(len(runs)), cuts):
        size = (high - low)[part]
        seed = np.repeat(low[part], size) + np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        place = np.repeat(at[part], size)
        item = items.item[seed]
        text = words.text_index()[place]
        begin = place - (items.at[seed] - items.first[item]) - words.first[text]
        step = np.maximum((items.first[1:] - items.first[:-1])[item] // 2, 1)
        found.append(_once(np.stack([item, text, (begin // step) * step])))
    item, text, begin = _once(np.concatenate(found, axis=1))
    return item, text, begin + words.first[text]


def _once(columns: np.ndarray) -> np.ndarray:
    """The different columns in order."""
    columns = columns[:, np.lexsort(columns[::-1])]
    return columns[:, np.concatenate([[True], (np.diff(columns, axis=1) != 0).any(0)])[:columns.shape[1]]]


def _scored(own: np.ndarray, item: int, text: np.ndarray, begin: np.ndarray, words, threshold: float) -> list[tuple]:
    """Passages that reach the threshold: text, item, score, first and last word."""
    n = len(own)
    pad = n // 2 + 4
    index = begin[:, None] - pad + np.arange(2 * n + 2 * pad)
    inside = (index >= words.first[text][:, None]) & (index < words.first[text + 1][:, None])
    passage = np.where(inside, words.hash[np.clip(index, 0, len(words.hash) - 1)], 0)
    # Each equal word adds 2 to the score, so fewer of them than this can't reach the threshold.
    known = np.sort(own)
    equal = known[np.minimum(np.searchsorted(known, passage), n - 1)] == passage
    able = np.flatnonzero((equal & inside).sum(1) >= threshold * n)
    if not len(able):
        return []
    text, index, passage = text[able], index[able], passage[able]
    score, last = smith_waterman(own, passage)
    good = np.flatnonzero(score >= threshold * 2 * n)
    if not len(good):
        return []
    # The alignment's start is the end of the best alignment of both sequences read backwards.
    upto = np.arange(passage.shape[1])[None] <= last[good][:, None]
    _, back = smith_waterman(own[::-1], np.where(upto, passage[good], 0)[:, ::-1])
    first = passage.shape[1] - 1 - back
    return [(int(text[g]), item, float(score[g]) / (2 * n), int(index[g, f]), int(index[g, last[g]])) for g, f in zip(good, first)]


def smith_waterman(item: np.ndarray, passages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Best local alignment score of the item with each passage (a row), and its last column."""
    rows, width = passages.shape
    ramp = np.arange(width, dtype=np.int32)
    above = np.zeros((rows, width), np.int32)
    best, last = np.zeros(rows, np.int32), np.zeros(rows, np.int64)
    for word in item:
        diagonal = np.zeros_like(above)
        diagonal[:, 1:] = above[:, :-1]
        here = np.maximum(diagonal + np.where(passages == word, 2, -1), above - 1)
        here = np.maximum(here, 0).astype(np.int32)
        # A gap within the passage costs 1 a word, so the best start of it is a running maximum.
        above = np.maximum.accumulate(here + ramp, axis=1) - ramp
        top = above.argmax(1)
        score = above[np.arange(rows), top]
        better = score > best
        best, last = np.where(better, score, best), np.where(better, top, last)
    return best, last
