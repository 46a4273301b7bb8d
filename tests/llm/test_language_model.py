"""Counts equal a plain count, the model's probabilities add up to one, and it expects unseen texts better than counts do."""

import math
import random
import re
from collections import Counter

import numpy as np
from made import texts
from pyspark.sql import functions as F
from quaysight.llm import language_model as lm

MADE_GRAMMAR = {"the": ["cat", "dog", "ship"], "cat": ["sees", "eats"], "dog": ["sees", "eats"], "ship": ["sails"],
                "sees": ["the"], "eats": ["fish"], "sails": ["home"], "fish": ["and"], "home": ["and"], "and": ["the"]}


def tokens(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")) + [None]


def test_word_counts_equal_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(lm, "AT_HAND", 50)  # most words' counts are joined
    rows = texts(12)
    seen = Counter(t for i, x in rows if i % 3 for t in tokens(x))
    total = sum(seen.values())
    docs = spark.createDataFrame([(i, x, "a", 1.5) for i, x in rows + rows[:5]], "doc_id long, text string, row string, score double")
    of = {i: x for i, x in rows}
    model = lm.train(docs.limit(len(rows)).where("doc_id % 3 != 0"))
    assert (model.known.tokens, model.known.types) == (total, len(seen))
    found = lm.score(docs, model).collect()
    assert len(found) == len(rows) + 5
    for x in found:
        own = tokens(of[x.row.doc_id])
        assert (x.n_tokens, x.n_known, x.row.row) == (len(own), sum(t in seen for t in own), "a")
        assert math.isclose(x.base_score, sum(math.log10((seen[t] + 1) / (total + len(seen) + 1)) for t in own), rel_tol=1e-9)
        assert -1e9 < x.score < 0


def test_learns_what_follows_and_stays_a_probability(spark):
    r = random.Random(2)
    def sentence(n):
        words = ["the"]
        while len(words) < n:
            words.append(r.choice(MADE_GRAMMAR[words[-1]]))
        return " ".join(words)
    model = lm.train(spark.createDataFrame([(sentence(60),) for _ in range(400)], "text string"))
    scored = lambda texts: lm.score(spark.createDataFrame([(t, t) for t in texts], "text string, own string"), model).collect()
    new = scored([sentence(60) for _ in range(20)])
    assert all(x.score > 0.6 * x.base_score for x in new)
    # Every word that may follow, one that was never seen for each ending, and the end of the text.
    seen = sorted({*MADE_GRAMMAR})
    endings = {}
    for a in "abcdefghijklmnopqrstuvwxyz{|}~":
        for b in "abcdefghijklmnopqrstuvwxyz{|}~0123456789":
            word = "9" + b + a
            endings.setdefault(int(lm.fingerprints(lm.Texts(np.frombuffer(word.encode(), np.uint8), np.array([0, len(word)])))[1][0]), word)
    assert len(endings) == lm.MEMBERS
    start = "the dog sees the"
    score = {x.row.own: x.score for x in scored([start, *(f"{start} {w}" for w in [*seen, *endings.values()])])}
    # P(start, w, end) summed over w is below P(start goes on), so each part stays within the whole.
    assert sum(10 ** s for s in score.values()) <= 1
    known = model.known
    symbols, first, *_ = lm._sequence(lm.Texts(np.frombuffer(start.encode(), np.uint8), np.array([0, len(start)])), known)
    for p, *_ in lm._factors(known, symbols, lm._contexts(symbols, first)):
        assert np.allclose(p.sum(1), 1, atol=1e-4)


def test_no_texts(spark):
    nothing = spark.createDataFrame([], "text string")
    model = lm.train(nothing)
    assert model.known.tokens == 0 and lm.score(nothing.withColumn("doc_id", F.lit(1)), model).collect() == []
    x = lm.score(spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string"), model).collect()
    assert sorted((y.n_tokens, y.n_known, y.base_score) for y in x) == [(1, 0, 0), (3, 0, 0)]
