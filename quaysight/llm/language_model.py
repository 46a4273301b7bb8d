"""Score texts by a maximum-entropy language model that is trained on the corpus itself.

Every word that the training texts hold is counted, in a table as large as the vocabulary. The most frequent
words are symbols of their own; all others share symbols by their last letters. A token's
probability is that of its symbol, given the tokens before it, times the share of the word in its symbol. The
symbol's probability is factored into two small softmaxes, one over classes of symbols and one over the
members of the class. Both add up weights of features hashed to rows of a table: the last word, the last two
words together, and the word before the last alone (a skip).

Training reads every text once, in a few rounds that share the texts out. In a round, each task starts from the
common weights, takes gradient steps on its own texts, and returns how far it moved each row of weights. The
moves are averaged, each by the number of tokens behind it, into the next common weights.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType

from quaysight.llm.store import landed, text_batches
from quaysight.llm.words import Texts, blocks, signed, split_words

CLASSES = MEMBERS = 32
OWN = (CLASSES - 1) * MEMBERS  # symbols of single words, the end of a text among them; the last class is for endings
START = CLASSES * MEMBERS  # stands before a text's first word
END = -1  # the word that ends every text; no fingerprint of a real word is negative
AT_HAND = 1 << 16  # frequent words that every task holds; the others' counts are joined
CLASS_ROWS, MEMBER_ROWS = 1 << 14, 1 << 15  # rows of weights, whose number is a power of two
ROUNDS = 2
TASK_TOKENS = 1 << 22  # of all texts; a task returns a table of weights, so many small tasks would return much
STEP_TOKENS, SCORED_TOKENS = 1 << 15, 1 << 18  # taken at once; contexts that repeat among them are worked out once
RATE = 0.3
MERGED_ROWS = 1 << 10  # rows of weights that are averaged together


@dataclass
class Known:
    """What every task holds: totals, the frequent words (sorted by word), and the weights."""

    tokens: int
    types: int
    ending_tokens: np.ndarray  # of words that share an ending's symbol
    ending_types: np.ndarray
    word: np.ndarray
    n: np.ndarray
    symbol: np.ndarray
    class_bias: np.ndarray
    member_bias: np.ndarray
    weights: np.ndarray  # rows for classes, then rows for members


@dataclass
class Model:
    counts: DataFrame  # word, ending and n of every word
    known: Known


def fingerprints(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """63-bit fingerprint and ending of each word, A-Z taken as a-z, and where each text's words begin."""
    w = split_words(texts, fold_case=True)
    last = texts.data[w.end - 1].astype(np.int64) & 0x1F
    before = np.where(w.end - w.start > 1, texts.data[np.maximum(w.end - 2, 0)], 0).astype(np.int64) & 0x1F
    return signed(w.hash >> np.uint64(1)), (last * 7 + before) % MEMBERS, w.first


def count_words(texts: DataFrame, text: str = "text") -> DataFrame:
    """word (its fingerprint), ending and n for every word of the texts, the end of each text included."""
    def run(batches):
        held, size = [], 0
        for _, own in blocks(batches):
            word, ending, _ = fingerprints(own)
            word, at, n = np.unique(word, return_index=True, return_counts=True)
            held += [(np.append(word, END), np.append(ending[at], 0), np.append(n, len(own)))]
            size += len(word)
            if size > 1_000_000:
                held = [_added(held)]
                if 2 * len(held[0][0]) > size:
                    yield _columns(held.pop(), ("word", "ending", "n"))
                size = len(held[0][0]) if held else 0
        if held:
            yield _columns(_added(held), ("word", "ending", "n"))

    text_batches(texts.sparkSession)
    counted = texts.select(F.col(text).alias("text")).mapInArrow(run, "word long, ending long, n long")
    return landed(counted.groupBy("word", "ending").agg(F.sum("n").alias("n")), "word-counts")


def _added(parts: list[tuple[np.ndarray, ...]]) -> tuple[np.ndarray, ...]:
    word, ending, n = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(word, kind="stable")
    first = np.flatnonzero(np.append(True, np.diff(word[order]) != 0))
    return word[order][first], ending[order][first], np.add.reduceat(n[order], first)


def _columns(values, names) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x) for x in values], list(names))


def train(texts: DataFrame, text: str = "text") -> Model:
    """Fit the model to all texts; null texts are empty ones, and without any text every word is unknown."""
    texts = texts.select(F.col(text).alias("text"))
    counts = count_words(texts)
    known = _untrained(counts)
    for k in range(ROUNDS):
        share = texts.where(F.pmod(F.xxhash64("text", F.lit("round")), F.lit(ROUNDS)) == k)
        known.weights = known.weights + _moves(share.coalesce(max(1, known.tokens // TASK_TOKENS)), known)
    return Model(counts, known)


def _untrained(counts: DataFrame) -> Known:
    level = F.floor(F.log2("n") * 16)  # words are taken by levels of frequency, from the top, so none need sorting
    least, taken = None, 1
    for r in sorted(counts.groupBy(level.alias("level")).agg(F.count("*").alias("words")).collect(), reverse=True):
        taken += r["words"]
        if taken > AT_HAND:
            break
        least = r["level"]
    top = counts.where((F.col("word") == END) | (level >= F.lit(least))).collect()  # AT_HAND words at most
    top = sorted(top, key=lambda r: (r["word"] != END, -r["n"], r["word"])) or [{"word": END, "ending": 0, "n": 0}]
    word, ending, n = (np.array([r[c] for r in top], np.int64) for c in ("word", "ending", "n"))
    symbol = np.where(np.arange(len(word)) < OWN, np.arange(len(word)), OWN + ending)
    own = counts.join(F.broadcast(counts.sparkSession.createDataFrame([(int(w),) for w in word[:OWN]], "word long")), "word", "left_anti")
    tokens, types = np.zeros(MEMBERS, np.int64), np.zeros(MEMBERS, np.int64)
    for r in own.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("types")).collect():  # one row an ending
        tokens[r["ending"]], types[r["ending"]] = r["n"], r["types"]
    mass = np.full(START, 1e-30)  # no mass for symbols without a word
    mass[:min(len(n), OWN)] = n[:OWN]
    mass[OWN:] = tokens + 0.5
    mass = mass.reshape(CLASSES, MEMBERS)
    total = mass.sum(1, keepdims=True)
    order = np.argsort(word)
    return Known(int(tokens.sum() + n[:OWN].sum()), int(types.sum() + (n[:OWN] > 0).sum()), tokens, types, word[order], n[order], symbol[order],
                 np.log(np.maximum(total[:, 0] / total.sum(), 1e-30)).astype(np.float32), np.log(mass / total).astype(np.float32),
                 np.zeros((CLASS_ROWS + MEMBER_ROWS, MEMBERS), np.float32))


def _sequence(own: Texts, model: Known):
    """Symbols of all tokens with the end of each text in its place, and the words' fingerprints, endings and places at hand."""
    word, ending, first = fingerprints(own)
    at = np.minimum(np.searchsorted(model.word, word), len(model.word) - 1)
    known = model.word[at] == word
    texts = np.arange(len(own))
    symbols = np.zeros(len(word) + len(own), np.int64)  # the end of a text is symbol 0
    place = np.arange(len(word)) + np.repeat(texts, np.diff(first))
    symbols[place] = np.where(known, model.symbol[at], OWN + ending)
    return symbols, first + np.arange(len(first)), place, word, ending, np.where(known, at, -1)


def _contexts(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The last two symbols before each token as one number."""
    before = []
    for back in (1, 2):
        shifted = np.full(len(symbols), START)
        shifted[back:] = symbols[:-back]
        for k in range(back):
            shifted[np.minimum(first[:-1] + k, first[1:] - 1)] = START
        before.append(shifted)
    return (before[1] << 12) | before[0]


def _rows(context: np.ndarray, group: np.ndarray | None = None) -> list[np.ndarray]:
    """Rows of weights that speak in a context for the class or, given the class, for its member."""
    last, pair, skip = context & 0xFFF, context | 1 << 40, (context >> 12) | 2 << 40
    size, start = (CLASS_ROWS, 0) if group is None else (MEMBER_ROWS, CLASS_ROWS)
    key = lambda x: (x if group is None else x | group << 48).astype(np.uint64) + np.uint64(1)
    hashed = lambda x: (key(x) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(65 - size.bit_length())
    return [hashed(x).astype(np.int32) + start for x in (last, pair, skip)]


def _softmax(weights: np.ndarray, bias: np.ndarray, rows: list[np.ndarray]) -> np.ndarray:
    scores = bias + np.take(weights, rows[0], 0)
    for r in rows[1:]:
        scores += np.take(weights, r, 0)
    np.exp(np.minimum(scores, 80, out=scores), out=scores)
    scores /= scores.sum(1, keepdims=True)
    return scores


def _factors(model: Known, symbols: np.ndarray, context: np.ndarray):
    """For both softmaxes: probabilities, one line for each different context; each token's line and outcome; the rows that spoke."""
    group, member = np.divmod(symbols, MEMBERS)
    contexts, line = np.unique(context, return_inverse=True)
    rows = _rows(contexts)
    yield _softmax(model.weights, model.class_bias, rows), line, group, rows
    different, line = np.unique(line * CLASSES + group, return_inverse=True)
    place, group = np.divmod(different, CLASSES)
    rows = _rows(contexts[place], group)
    yield _softmax(model.weights, model.member_bias[group], rows), line, member, rows


def _moves(texts: DataFrame, model: Known) -> np.ndarray:
    """How far one round moves the weights."""
    def run(batches):
        own = replace(model, weights=model.weights.copy())
        seen, square = np.zeros(len(own.weights), np.int64), np.full(len(own.weights), 1e-2, np.float32)
        for _, block in blocks(batches):
            symbols, first, *_ = _sequence(block, own)
            context = _contexts(symbols, first)
            for at in range(0, len(symbols), STEP_TOKENS):
                for p, line, outcome, rows in _factors(own, symbols[at:at + STEP_TOKENS], context[at:at + STEP_TOKENS]):
                    n = np.bincount(line, minlength=len(p))
                    p *= n[:, None]
                    p -= np.bincount(line * MEMBERS + outcome, minlength=p.size).reshape(p.shape)
                    _descend(own.weights, square, seen, p, n, np.concatenate(rows))
        if seen.any():
            moved = own.weights - model.weights
            for at in range(0, len(seen), MERGED_ROWS):
                part = slice(at, at + MERGED_ROWS)
                yield _columns(([at], [seen[part].astype(np.int32).tobytes()], [moved[part].astype(np.float16).tobytes()]), ("at", "n", "moved"))

    def merge(batches):
        total: dict[int, tuple] = {}
        for batch in batches:
            for at, n, moved in zip(*(batch.column(c) for c in ("at", "n", "moved"))):
                n = np.frombuffer(n.as_buffer(), np.int32).astype(np.float64)[:, None]
                moved = np.frombuffer(moved.as_buffer(), np.float16).reshape(-1, MEMBERS) * n
                old = total.get(at.as_py(), (0, 0))
                total[at.as_py()] = (old[0] + n, old[1] + moved)
        for at, (n, moved) in total.items():
            mean = moved / np.maximum(n, 1)
            yield _columns(([at], [mean.astype(np.float32).tobytes()]), ("at", "moved"))

    moves = texts.mapInArrow(run, "at long, n binary, moved binary").repartition("at").mapInArrow(merge, "at long, moved binary").collect()
    out = np.zeros_like(model.weights)
    for r in moves:  # as large as the weights
        out[r["at"]:r["at"] + MERGED_ROWS] = np.frombuffer(r["moved"], np.float32).reshape(-1, MEMBERS)
    return out


def _descend(weights: np.ndarray, square: np.ndarray, seen: np.ndarray, gradient: np.ndarray, n: np.ndarray, rows: np.ndarray) -> None:
    """One step down for the rows that spoke, with n tokens behind each line; rows that have moved far take shorter steps."""
    order = np.argsort(rows.astype(np.uint16), kind="stable")  # row numbers fit, and short integers sort faster
    rows, line = rows[order], order % len(gradient)
    start = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
    row = rows[start]
    # numpy adds fastest along lines, and two weights at once as one complex number.
    by_weight = np.ascontiguousarray(np.take(gradient.view(np.complex64), line, 0).T)
    total = np.ascontiguousarray(np.add.reduceat(by_weight, start, axis=1).T).view(np.float32)
    seen[row] += np.add.reduceat(n[line], start)
    square[row] += np.einsum("ij,ij->i", total, total) / MEMBERS
    total *= (RATE / np.sqrt(square[row]))[:, None]
    weights[row] = np.take(weights, row, 0) - total


def score(docs: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """Returns row (the input row without its text, as a struct), n_tokens, n_known, base_score and score.

    Both scores are log10 probabilities of the whole text with its end: base_score by word counts alone, with one
    added to each count and one place for all unknown words; score by the model, which treats the words of an
    ending alike. A null text is an empty one, and repeated rows are scored each.
    """
    counts, model = model.counts, model.known
    base_total = model.tokens + model.types + 1
    ending_total = (model.ending_tokens + model.ending_types + 1).astype(np.float64)
    names = ("n_tokens", "n_known", "base_score", "score", "rest")

    def run(batches):
        base = np.log10((model.n + 1) / base_total)
        within = np.where(model.symbol < OWN, 0, np.log10((model.n + 1) / ending_total[model.symbol % MEMBERS]))
        for batch, block in blocks(batches):
            symbols, first, place, word, ending, at = _sequence(block, model)
            context = _contexts(symbols, first)
            chance = np.zeros(len(symbols))
            for k in range(0, len(symbols), SCORED_TOKENS):
                for p, line, outcome, _ in _factors(model, symbols[k:k + SCORED_TOKENS], context[k:k + SCORED_TOKENS]):
                    chance[k:k + SCORED_TOKENS] += np.log10(np.maximum(p[line, outcome], 1e-30))
            plain = np.full(len(symbols), base[0])  # the end of a text is the first word at hand
            hand = at >= 0
            plain[place] = np.where(hand, base[at], 0)
            chance[place] += np.where(hand, within[at], 0)
            known = np.full(len(symbols), int(model.n[0] > 0))
            known[place] = hand
            total = lambda x: np.add.reduceat(x, first[:-1])
            gone = np.flatnonzero(~hand)
            text_of = place - np.arange(len(place))
            sizes = np.bincount(text_of[gone], minlength=len(block))
            rest = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)), pa.int32()),
                                            pa.StructArray.from_arrays([pa.array(word[gone]), pa.array(ending[gone])], ["word", "ending"]))
            yield pa.RecordBatch.from_arrays([batch.column("row"), *map(pa.array, (np.diff(first), total(known), total(plain), total(chance))), rest], ["row", *names])

    text_batches(docs.sparkSession)
    words = ArrayType(StructType().add("word", "long").add("ending", "long"))
    schema = StructType([StructField("row", docs.drop(text).schema)])
    for name, kind in zip(names, ("long", "long", "double", "double", words)):
        schema = schema.add(name, kind)
    found = docs.select(F.struct(*docs.drop(text).columns).alias("row"), F.col(text).alias("text")).mapInArrow(run, schema)
    found = landed(found.withColumn("place", F.monotonically_increasing_id()), "partly-scored")
    rest = found.select("place", F.explode("rest").alias("w")).select("place", "w.*").groupBy("place", "word", "ending").agg(F.count("*").alias("times"))
    of_ending = F.element_at(F.array(*map(F.lit, ending_total.tolist())), F.col("ending").cast("int") + 1)
    c = F.coalesce(F.col("n"), F.lit(0))
    added = rest.join(counts.select("word", "n"), "word", "left").groupBy("place").agg(
        F.sum(F.when(c > 0, F.col("times")).otherwise(0)).alias("known"),
        F.sum(F.col("times") * F.log10((c + 1) / F.lit(float(base_total)))).alias("base"),
        F.sum(F.col("times") * F.log10((c + 1) / of_ending)).alias("own"))
    plus = lambda column, more: (F.col(column) + F.coalesce(F.col(more), F.lit(0))).alias(column)
    return found.join(added, "place", "left").select("row", "n_tokens", plus("n_known", "known"), plus("base_score", "base"), plus("score", "own"))
