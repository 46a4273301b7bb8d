"""Toxic spans and document scores from a linear-chain conditional random field.

Only whole documents are labelled, so training first labels tokens: a word, or the first letters of
words that share a stem, counts as toxic if it stands in many different surroundings in toxic
documents and in next to none in the others. (Counting surroundings, not documents, keeps copies of
one toxic text from making all of its words toxic.) The field then learns weights of words, word
beginnings and the change between plain and toxic tokens from these labels. A text's score combines
its tokens' forward-backward marginals in a small calibrated logistic model.

Training reads TRAIN_ROWS labelled texts at most, whole, drawn by a hash of doc_id. All of their toxic chains
and PLAIN_CHAINS of the others, also drawn at random, fit the field. Every text is scored whole, and its score
depends on the text alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaysight.llm.store import text_batches
from quaysight.llm.words import PUNCTUATION, Texts, blocks, code_points, hash_ranges, mix, split_words, texts_of

TRAIN_ROWS = 3_000
CHAIN = 64  # tokens of one chain; longer texts are several chains
MARGIN = 16  # tokens before and after a chain that are read for context; farther ones don't change a marginal
BINS = 1 << 18
BEGINNINGS = (4, 5, 6)  # bytes of a word that stand for its stem
MIN_SURROUNDINGS = 4
CHANCE = 0.05  # expected number of plain words that only chance puts in toxic texts
PLAIN_CHAINS = 6_000  # chains without a toxic token that are kept for training
SPAN_THRESHOLD = 0.5


@dataclass
class Field:
    """Weights: toxic against plain per feature bin, the 2 x 2 changes of tag, and the score's calibration."""

    weights: np.ndarray
    change: np.ndarray
    calibration: np.ndarray


def train(docs: DataFrame, labels: DataFrame) -> Field:
    """Fit on the texts of `docs` (doc_id, text) that `labels` (doc_id, toxic: 0 or 1) marks.

    Null ids, labels and texts are left out; a doc_id labelled twice counts as toxic if any label says so.
    Without both kinds of document every text gets the share of toxic ones as its score.
    """
    chosen = (labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAIN_ROWS))
    rows = (docs.where("text is not null").select("doc_id", "text")
            .join(F.broadcast(chosen), "doc_id").dropDuplicates(["doc_id"]).orderBy("doc_id").toArrow())
    toxic = rows.column("toxic").to_numpy().astype(np.int64)
    texts = texts_of(rows.column("text"))
    share = (toxic.sum() + 0.5) / (len(toxic) + 1)
    field = Field(np.zeros(BINS), np.zeros((2, 2)), np.array([np.log(share / (1 - share)), 0, 0, 0]))
    if not 0 < toxic.sum() < len(toxic):
        return field
    words, features = _features(texts)
    owner = words.text_index()
    tags = _token_labels(words, features, owner, toxic)
    _fit(field, features % np.uint64(BINS), tags, _chains(words.first))
    signals = _signals(_marginals(field, features, words.first), words.first)
    field.calibration = _logistic(signals, toxic)
    return field


def score(docs: DataFrame, field: Field, text: str = "text", to: str = "toxicity") -> DataFrame:
    """Add column `to`: STRUCT<score: DOUBLE, spans: ARRAY<STRUCT<start, end>>>.

    The score lies between 0 and 1; spans are the toxic runs of words in code points, end exclusive.
    Null and empty texts have no spans and the score of a text without toxic words.
    """
    text_batches(docs.sparkSession)
    spans = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf("score double, spans array<struct<start: int, end: int>>")
    def scored(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = []
            for _, texts in blocks([pa.RecordBatch.from_arrays([column], ["text"])]):
                words, features = _features(texts)
                p = _marginals(field, features, words.first)
                s = _signals(p, words.first)
                value = 1 / (1 + np.exp(-(s @ field.calibration[1:] + field.calibration[0])))
                hit, owner = p >= SPAN_THRESHOLD, words.text_index()
                new = hit & ~np.concatenate([[False], hit[:-1] & (owner[1:] == owner[:-1])])[:len(hit)]
                last = hit & ~np.concatenate([hit[1:] & (owner[1:] == owner[:-1]), [False]])[:len(hit)]
                start, end = words.start[new], words.end[last]
                at = code_points(texts, start)
                runs = pa.StructArray.from_arrays(
                    [pa.array(at, pa.int32()), pa.array(at + _length(texts, start, end), pa.int32())], ["start", "end"])
                first = np.searchsorted(owner[new], np.arange(len(texts) + 1))
                parts.append(pa.StructArray.from_arrays(
                    [pa.array(value), pa.ListArray.from_arrays(pa.array(first, pa.int32()), runs)], ["score", "spans"]))
            yield pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("score", pa.float64()), ("spans", spans)]))
    return docs.withColumn(to, scored(text))


def held_out(doc_id: Column) -> Column:
    """The third of all documents whose labels are kept for evaluation."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def _length(texts: Texts, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Code points between byte offsets."""
    before = np.concatenate([[0], np.cumsum((texts.data & 0xC0) != 0x80)])
    return before[end] - before[start]


def _features(texts: Texts):
    """Words without punctuation, and a column of feature fingerprints for each: itself and its beginnings."""
    words = split_words(texts, fold_case=True, between=PUNCTUATION)
    beginnings = [hash_ranges(texts.data, words.start, np.minimum(words.start + k, words.end), True) + np.uint64(k)
                  for k in BEGINNINGS]
    return words, np.stack([words.hash, *beginnings])


def _token_labels(words, features: np.ndarray, owner: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    n = len(words.hash)
    before = np.concatenate([[0], words.hash[:-1]]).astype(np.uint64)
    after = np.concatenate([words.hash[1:], [0]]).astype(np.uint64)
    around = before * np.uint64(31) + after
    in_toxic = toxic[owner].astype(bool)
    tags = np.zeros(n, bool)
    for column in features:
        _, once = np.unique(mix(column ^ mix(around + in_toxic.astype(np.uint64))), return_index=True)
        value, at = np.unique(column[once], return_inverse=True)
        bad = np.bincount(at, weights=in_toxic[once], minlength=len(value))
        good = np.bincount(at, minlength=len(value)) - bad
        # Toxic texts also hold plain words: a toxic one must be all but absent elsewhere, and too frequent for chance.
        often = bad >= MIN_SURROUNDINGS
        strong = value[often & (good <= 0.02 * bad) & (in_toxic.mean() ** bad * often.sum() <= CHANCE)]
        tags |= np.isin(column, strong)
    return tags & in_toxic


def _chains(first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each chain of CHAIN tokens at most."""
    count = -(-np.diff(first) // CHAIN)
    number = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    start = np.repeat(first[:-1], count) + number * CHAIN
    return start, np.minimum(np.repeat(first[1:], count) - start, CHAIN)


def _forward_backward(emission: np.ndarray, length: np.ndarray, change: np.ndarray):
    """Marginals of the toxic tag for chains (rows) of padded emissions, and expected changes of tag."""
    rows, steps = emission.shape
    potential = np.exp(np.clip(np.stack([np.zeros_like(emission), emission], 2), -30, 30))
    move = np.exp(change)
    inside = np.arange(steps)[None] < length[:, None]
    forward = np.empty((rows, steps, 2))
    state = np.ones((rows, 2))
    for t in range(steps):
        state = potential[:, t] * (state @ move if t else state)
        state /= state.sum(1, keepdims=True)
        forward[:, t] = state
    backward, expected = np.ones((rows, 2)), np.zeros((2, 2))
    marginal = np.zeros((rows, steps))
    for t in range(steps - 1, -1, -1):
        both = forward[:, t] * backward
        marginal[:, t] = both[:, 1] / both.sum(1)
        if t:
            into = potential[:, t] * backward
            pair = forward[:, t - 1, :, None] * move[None] * into[:, None, :]
            live = inside[:, t]
            expected += (pair[live] / pair[live].sum((1, 2), keepdims=True)).sum(0)
            step = into @ move.T
            backward = np.where(live[:, None], step / step.sum(1, keepdims=True), 1.0)
    return np.where(inside, marginal, 0), expected


def _fit(field: Field, bins: np.ndarray, tags: np.ndarray, chains, rounds: int = 60, rate: float = 0.3) -> None:
    """Maximise the regularised likelihood of the tags by adaptive gradient steps."""
    start, length = chains
    total = np.concatenate([[0], np.cumsum(tags)])
    toxic = np.flatnonzero(total[start + length] > total[start])
    plain = np.random.default_rng(7).permutation(np.flatnonzero(total[start + length] == total[start]))[:PLAIN_CHAINS]
    keep = np.concatenate([toxic, plain])
    start, length = start[keep], length[keep]
    index = np.minimum(start[:, None] + np.arange(CHAIN), len(tags) - 1)
    inside = np.arange(CHAIN)[None] < length[:, None]
    used, at = np.unique(bins[:, index], return_inverse=True)
    at = at.reshape(len(bins), *index.shape)
    truth = np.where(inside, tags[index], False)
    moves = np.zeros((2, 2))
    np.add.at(moves, (truth[:, :-1][inside[:, 1:]].astype(int), truth[:, 1:][inside[:, 1:]].astype(int)), 1)
    w, seen = np.zeros(len(used)), np.full(len(used), 1e-6)
    change, change_seen = np.zeros((2, 2)), np.full((2, 2), 1e-6)
    for _ in range(rounds):
        marginal, expected = _forward_backward(w[at].sum(0), length, change)
        error = np.where(inside, truth - marginal, 0)
        gradient = sum(np.bincount(a.ravel(), weights=error.ravel(), minlength=len(w)) for a in at) - 0.02 * w
        seen += gradient ** 2
        w += rate * gradient / np.sqrt(seen)
        step = moves - expected - 0.02 * change
        change_seen += step ** 2
        change += rate * step / np.sqrt(change_seen)
    field.weights[used.astype(np.int64)] = w
    field.change = change


def _marginals(field: Field, features: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Probability that each word is toxic."""
    n = features.shape[1]
    emission = field.weights[(features % np.uint64(BINS)).astype(np.int64)].sum(0)
    start, length = _chains(first)
    text = np.searchsorted(first, start, "right") - 1
    begin, end = np.maximum(start - MARGIN, first[text]), np.minimum(start + length + MARGIN, first[text + 1])
    out = np.zeros(n)
    for k in range(0, len(start), 4096):
        b, l = begin[k:k + 4096], (end - begin)[k:k + 4096]
        index = b[:, None] + np.arange(l.max())
        inside = np.arange(l.max())[None] < l[:, None]
        marginal, _ = _forward_backward(np.where(inside, emission[np.minimum(index, n - 1)], 0), l, field.change)
        own = (index >= start[k:k + 4096, None]) & (index < (start + length)[k:k + 4096, None])
        out[index[own]] = marginal[own]
    return out


def _signals(p: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per text: the most toxic word, how many toxic words are expected, and their share."""
    total = np.concatenate([[0.0], np.cumsum(p)])
    expected = total[first[1:]] - total[first[:-1]]
    count = np.diff(first)
    most = np.zeros(len(count))
    some = np.flatnonzero(count)
    if len(some):
        most[some] = np.maximum.reduceat(p, first[some])
    return np.stack([most, np.log1p(np.maximum(expected, 0)), np.sqrt(np.maximum(expected, 0) / np.maximum(count, 1))], 1)


def _logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton steps; the first coefficient is the intercept."""
    x = np.concatenate([np.ones((len(x), 1)), x], 1)
    w, penalty = np.zeros(x.shape[1]), np.diag([1e-3, *[ridge] * (x.shape[1] - 1)])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
    return w
