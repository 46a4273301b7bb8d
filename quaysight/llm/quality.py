"""Text quality: fixed rules on words and lines, and a trained judgement of the writing itself.

The judgement is a logistic regression on hashed words, word pairs and character n-grams, fitted on
labelled texts and calibrated on labelled texts kept out of the fit. Texts are scored in Arrow
batches against fixed thresholds. Training reads TRAIN_ROWS labelled texts at most, whole, drawn by a hash of
doc_id; every text is measured and scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaysight.llm.store import text_batches
from quaysight.llm.words import Texts, blocks, mix, split_words, texts_of, windows

TRAIN_ROWS = 3_000
BINS = 1 << 16
KEEP_AT = 0.5
MIN_WORDS = 50
MAX_REPEATED = 50  # percent of words in repeated runs of three
SYMBOLS = np.isin(np.arange(256), [*b"#*$%&|<>"])
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass
class Judge:
    weights: np.ndarray
    intercept: float
    slope: float
    offset: float


def measure(texts: Texts, raw: list[str]) -> np.ndarray:
    """A row of MEASURES for each text."""
    words = split_words(texts)
    runs, at = windows(words.hash, words.first, 3)
    owner = words.text_index()
    own = mix(runs + owner[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))  # equal within one text only
    order = np.argsort(own)
    same = own[order][1:] == own[order][:-1]
    again = np.zeros(len(own), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    covered = np.zeros(len(owner) + 3, np.int64)
    for k in range(3):
        covered[at[again] + k] = 1
    total = lambda flags, first: np.diff(np.concatenate([[0], np.cumsum(flags)])[first])
    lead = (texts.data & 0xC0) != 0x80
    gap = np.isin(texts.data, np.frombuffer(b" \t\n\v\f\r", np.uint8))
    lines = [_repeated_lines(t) for t in raw]
    return np.stack([np.diff(words.first), total(lead & ~gap, texts.offsets), total(SYMBOLS[texts.data], texts.offsets),
                     np.array(lines, np.int64), total(covered[:len(owner)], words.first)], 1)


def _repeated_lines(text: str) -> int:
    if "\n" not in text:
        return 0
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines) - len(set(lines))


def _bins(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashed features of all texts, flat, and the text that each belongs to."""
    words = split_words(texts)
    pairs, at = windows(words.hash, words.first, 2)
    owner = words.text_index()
    data = texts.data.astype(np.uint32)
    text = np.repeat(np.arange(len(texts)), np.diff(texts.offsets))
    grams, owners = [], []
    for n in (1, 3):
        end = len(data) - n + 1
        if end > 0:
            g = data[:end].copy()
            for k in range(1, n):
                g = g * np.uint32(257) + data[k:end + k]
            grams.append(((g + np.uint32(n)) * np.uint32(2654435761)) >> np.uint32(16))
            owners.append(text[:end])
    top = lambda h: (h >> np.uint64(48)).astype(np.uint32)
    return np.concatenate([top(words.hash), top(pairs), *grams]).astype(np.int64), np.concatenate([owner, owner[at], *owners])


def _scores(weights: np.ndarray, texts: Texts) -> np.ndarray:
    """Mean weight of each text's features."""
    bins, owner = _bins(texts)
    n = len(texts)
    return np.bincount(owner, weights[bins], n) / np.maximum(np.bincount(owner, minlength=n), 1)


def train(docs: DataFrame, labels: DataFrame) -> Judge:
    """Fit on the texts of `docs` (doc_id, text) that `labels` (doc_id, quality: 0 or 1) marks.

    Null ids, texts and labels are left out; a doc_id labelled twice counts as good only if all labels say
    so. Without both kinds of text every text is judged good.
    """
    chosen = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAIN_ROWS))
    rows = (docs.where("text is not null").select("doc_id", "text")
            .join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id")).toArrow())
    good = rows.column("quality").to_numpy().astype(np.float64)
    if not 0 < good.sum() < len(good):
        return Judge(np.zeros(BINS), 0.0, 0.0, 10.0)
    pairs, counts = [], []
    for k in range(0, len(good), 200):
        bins, owner = _bins(texts_of(rows.column("text").slice(k, 200)))
        pair, count = np.unique((owner + k) * BINS + bins, return_counts=True)
        pairs.append(pair)
        counts.append(count)
    owner, bins = np.divmod(np.concatenate(pairs), BINS)
    share = np.concatenate(counts).astype(np.float64)
    share /= np.maximum(np.bincount(owner, share, len(good)), 1)[owner]
    value = share * 30
    fit = np.arange(len(good)) % 5 != 0  # a fifth calibrates
    balance = np.where(good == 1, 0.5 / good.mean(), 0.5 / (1 - good.mean())) * fit
    w, seen, b, b_seen = np.zeros(BINS), np.full(BINS, 1e-4), 0.0, 1e-4
    for _ in range(150):
        p = 1 / (1 + np.exp(-np.clip(np.bincount(owner, w[bins] * value, len(good)) + b, -30, 30)))
        error = (good - p) * balance
        g = np.bincount(bins, error[owner] * value, BINS) - 0.1 * w
        seen += g * g
        w += 0.3 * g / np.sqrt(seen)
        b_seen += error.sum() ** 2
        b += 0.3 * error.sum() / np.sqrt(b_seen)
    w *= 30
    held = ~fit if 0 < good[~fit].sum() < (~fit).sum() else fit
    x, y = (np.bincount(owner, w[bins] * share, len(good)) + b)[held], good[held]
    a = np.array([1.0, 0.0])
    design = np.stack([x, np.ones_like(x)], 1)
    for _ in range(30):  # Platt scaling by Newton steps
        p = 1 / (1 + np.exp(-np.clip(design @ a, -30, 30)))
        a += np.linalg.solve((design * (p * (1 - p))[:, None]).T @ design + 1e-2 * np.eye(2), design.T @ (y - p) - 1e-2 * (a - [1, 0]))
    return Judge(w, float(b), float(a[0]), float(a[1]))


def assess(docs: DataFrame, judge: Judge, text: str = "text", to: str = "quality") -> DataFrame:
    """Add column `to`: a struct of the MEASURES and score, the probability that the text is good.

    Null texts are measured as empty ones, which have no words and the score of the intercept.
    """
    text_batches(docs.sparkSession)
    kind = "struct<" + ", ".join(f"{m}: bigint" for m in MEASURES) + ", score: double>"

    @F.arrow_udf(kind)
    def assessed(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            measures, scores = [np.zeros((0, len(MEASURES)), np.int64)], [np.zeros(0)]
            for rows, texts in blocks([pa.RecordBatch.from_arrays([column], ["text"])]):
                measures.append(measure(texts, [t or "" for t in rows.column("text").to_pylist()]))
                x = judge.slope * (_scores(judge.weights, texts) + judge.intercept) + judge.offset
                scores.append(1 / (1 + np.exp(-np.clip(x, -30, 30))))
            table = np.concatenate(measures)
            yield pa.StructArray.from_arrays(
                [*(pa.array(c) for c in np.ascontiguousarray(table.T)), pa.array(np.concatenate(scores))], [*MEASURES, "score"])
    return docs.withColumn(to, assessed(text))


def verdicts(assessed: DataFrame, quality: str = "quality") -> DataFrame:
    """Add base_failed (too short or too repetitive) and kept (passes the rules and is judged good)."""
    words, repeated = F.col(f"{quality}.n_words"), F.col(f"{quality}.n_repeat_words")
    failed = (words < MIN_WORDS) | (100 * repeated > MAX_REPEATED * words)
    return assessed.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col(f"{quality}.score") >= KEEP_AT))
