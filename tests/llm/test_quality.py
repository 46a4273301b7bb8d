"""Measures against plain counting, and the judge's accuracy on texts it never saw."""

import random
import re

from made import texts, words
from quaysight.llm import quality


def expected(text):
    text = text or ""
    w = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
    covered = {i + k for i, r in enumerate(runs) if runs.count(r) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), sum(x in lines[:i] for i, x in enumerate(lines)), len(covered))


def test_measures_equal_plain_counting(spark):
    r = random.Random(2)
    rows = texts(4, 20) + [(500 + k, "".join(r.choice(["a", "b ", "\n", "é", "#", "| ", " a b c "]) for _ in range(60))) for k in range(60)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, score int")
    judge = quality.train(docs, spark.createDataFrame([], "doc_id long, quality int"))
    got = {x.doc_id: tuple(x.quality)[:5] for x in quality.assess(docs, judge).collect()}
    assert got == {i: expected(t) for i, t in rows}


def test_judge_tells_symbols_from_prose(spark):
    r = random.Random(9)
    rows = [(i, " ".join(w + ("%%" if i % 2 else "") for w in words(r, 80)), int(i % 2 == 0)) for i in range(600)]
    docs = spark.createDataFrame([x[:2] for x in rows], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows[:300]] + [(None, 1), (2, None)], "doc_id long, quality int")
    found = quality.verdicts(quality.assess(docs.where("doc_id >= 300"), quality.train(docs, labels))).collect()
    assert sum(x.kept == (x.doc_id % 2 == 0) for x in found) >= 295
