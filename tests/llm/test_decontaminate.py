"""Copies and edited copies of benchmark items are found where they stand; other texts aren't."""

import random

from made import ODD, edited, words
from quaysight.llm import decontaminate


def test_finds_edited_copies(spark):
    r = random.Random(5)
    items = [words(r, r.randrange(15, 60)) for _ in range(20)]
    rows, truth = [], {}
    for i in range(300):
        text = words(r, 100)
        if i % 3 == 0:
            k = i % 20
            passage = edited(r, items[k], (i % 4) * 0.05)
            truth[i] = (k, " ".join(passage))
            text = text[:40] + passage + text[40:]
        rows.append((i, " É ".join([" ".join(text[:20]), " ".join(text[20:])])))
    rows += [(1000 + k, t) for k, t in enumerate(ODD)]
    docs = spark.createDataFrame([(*x, "x") for x in rows], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(k, ", ".join(t).upper()) for k, t in enumerate(items)] + [(90, None), (91, ""), (92, "a b")], "item_id long, text string")
    found = {x.doc_id: x for x in decontaminate.find_leaks(docs, benchmark).collect()}
    assert {i: x.item_id for i, x in found.items()} == {i: k for i, (k, _) in truth.items()}
    for i, x in found.items():
        if i % 4 == 0:
            assert x.score == 1 and dict(rows)[i][x.start:x.end] == truth[i][1]
    kept = decontaminate.without_leaks(docs, benchmark)
    assert kept.columns == docs.columns and {x.doc_id for x in kept.collect()} == {i for i, _ in rows} - set(truth)
    assert decontaminate.find_leaks(docs, benchmark.limit(0)).count() == 0


def test_finds_copies_with_every_fifth_word_replaced(spark):
    r = random.Random(8)
    items = [[f"item{k}word{i}" for i in range(20)] for k in range(10)]
    rows = []
    for k, item in enumerate(items):
        passage = [f"new{i}" if i % 5 == k % 5 else w for i, w in enumerate(item)]
        rows.append((k, " ".join(words(r, 30) + passage + words(r, 30))))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)], "item_id long, text string")
    found = decontaminate.find_leaks(docs, benchmark).collect()
    assert sorted((x.doc_id, x.item_id) for x in found) == [(k, k) for k in range(10)]
    assert all(x.score >= 0.65 for x in found)
