"""Removal of repeated passages against a plain walk through all windows."""

import re

from made import texts
from quaysight.llm import repeats


def expected(rows, span=20):
    first, split = {}, {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in rows}
    for i in sorted(split):
        for k in range(len(split[i]) - span + 1):
            first.setdefault(tuple(split[i][k:k + span]), (i, k))
    out = {}
    for i, w in split.items():
        gone = set()
        for k in range(len(w) - span + 1):
            if first[tuple(w[k:k + span])] != (i, k):
                gone.update(range(k, k + span))
        out[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    return out


def test_equals_looking_up_every_window(spark):
    rows = texts(5) + [(1000, "same " * 70), (1001, "same " * 30), (1002, " ".join(f"p{i % 23}" for i in range(400)))]
    docs = spark.createDataFrame([(t, i, 0) for i, t in rows], "text string, doc_id long, known int")
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeats.remove_repeats(docs).collect()}
    assert got == expected(rows)


def test_repeated_rows_and_missing_ids(spark):
    passage = " ".join(f"w{i}" for i in range(25))
    docs = spark.createDataFrame([(4, passage), (4, passage), (9, "new " + passage), (None, "short")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in repeats.remove_repeats(docs).collect())
    assert got == [(0, 0), (4, 0), (4, 0), (9, 25)]
    assert repeats.remove_repeats(docs.limit(0)).count() == 0
