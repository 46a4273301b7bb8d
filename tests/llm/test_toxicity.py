"""Held-out accuracy and spans on invented texts with invented slurs."""

import itertools
import random

import numpy as np
from made import ODD, words
from quaysight.llm import toxicity


def test_finds_toxic_texts_it_never_saw(spark):
    r = random.Random(8)
    rows = []
    for i in range(900):
        text = words(r, r.randrange(20, 120))
        if i % 5 == 0:
            for _ in range(3):
                text.insert(r.randrange(len(text)), r.choice(["zorgle", "blentac", "blentus", "blentom"]))
        rows.append((i, " ".join(text)))
    docs = spark.createDataFrame(rows + [(1000 + k, t) for k, t in enumerate(ODD)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    found = {x.doc_id: x for x in toxicity.score(docs, toxicity.train(docs, labels)).collect()}
    assert all((found[i].toxicity.score >= 0.7) == (i % 5 == 0) for i in range(600, 900))
    marked = [w for i in range(600, 900) for s in found[i].toxicity.spans for w in found[i].text[s.start:s.end].split()]
    assert len(marked) >= 170 and sum(w.startswith(("zorgle", "blent")) for w in marked) >= 0.98 * len(marked)
    assert all(0 <= found[1000 + k].toxicity.score < 0.7 for k in range(len(ODD)))


def test_without_labels_every_text_is_plain(spark):
    docs = spark.createDataFrame([(1, "a b c"), (2, None)], "doc_id long, text string")
    field = toxicity.train(docs, spark.createDataFrame([], "doc_id long, toxic int"))
    assert {x.toxicity.score for x in toxicity.score(docs, field).collect()} == {0.5}


def test_learns_from_words_far_into_a_text(spark):
    r = random.Random(9)
    rows = []
    for i in range(120):
        text = words(r, 2600)
        if i % 4 == 0:
            text[2300:2300] = ["zorgle", text[0], "zorgle", text[1], "zorgle"]  # invented; behind character 10,000
        rows.append((i, " ".join(text)))
    assert all(t.index("zorgle") > 10_000 for i, t in rows if i % 4 == 0)
    rows.append((200, "just a zorgle here"))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(120)], "doc_id long, toxic int")
    found = {x.doc_id: x.toxicity for x in toxicity.score(docs, toxicity.train(docs, labels)).collect()}
    assert found[200].spans[0].start == 7 and all(len(found[i].spans) >= 1 for i in range(0, 120, 4))


def test_marginals_equal_a_sum_over_all_tag_sequences():
    r = np.random.default_rng(1)
    emission, change = r.normal(size=9) * 2, r.normal(size=(2, 2))
    weight = lambda tags: np.exp(sum(e * t for e, t in zip(emission, tags)) + sum(change[a, b] for a, b in zip(tags, tags[1:])))
    sequences = list(itertools.product((0, 1), repeat=9))
    total = sum(map(weight, sequences))
    plain = [sum(weight(s) for s in sequences if s[i]) / total for i in range(9)]
    found, _ = toxicity._forward_backward(emission[None], np.array([9]), change)
    assert np.allclose(found[0], plain)


def test_borders_between_chains_do_not_show():
    r = np.random.default_rng(2)
    features = r.integers(0, 500, (4, 700)).astype(np.uint64)
    weights = np.zeros(toxicity.BINS)
    weights[:500] = r.normal(size=500)
    field = toxicity.Field(weights, np.array([[1.0, -1.0], [-1.0, 1.0]]), np.zeros(4))
    first = np.array([0, 3, 3, 260, 700])
    found = toxicity._marginals(field, features, first)
    for a, b in zip(first, first[1:]):
        if b > a:
            whole, _ = toxicity._forward_backward(weights[features[:, a:b].astype(int)].sum(0)[None], np.array([b - a]), field.change)
            assert np.allclose(found[a:b], whole[0], atol=1e-3)
