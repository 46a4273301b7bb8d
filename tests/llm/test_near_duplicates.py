"""The n-gram join against all pairs compared one by one."""

import re

from made import texts
from quaysight.llm import ngram_join
from quaysight.llm.components import components

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text, size=5):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def groups(rows):
    sets = {i: shingles(t) for i, t in rows}
    label = {i: i for i in sets}
    linked = [(i, j) for i in sets for j in sets if i < j and sets[i] and sets[j]
              and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    changed = True
    while changed:
        changed = False
        for i, j in linked:
            low = min(label[i], label[j])
            changed |= label[i] != low or label[j] != low
            label[i] = label[j] = low
    return {(i, len(sets[i]), label[i]) for i in sets}


def test_equals_comparing_all_pairs(spark):
    rows = texts(3)
    docs = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, component long")
    got = {(r.doc_id, r.n_grams, r.component_id) for r in ngram_join.near_duplicates(docs).collect()}
    assert got == groups(rows)


def test_keeps_one_row_of_each_group(spark):
    rows = [(7, "a b c d e f g"), (3, "a b c d e f g"), (5, "other words stand here alone"), (5, "other words stand here alone"),
            (8, None), (9, ""), (None, "a b c d e f g"), (None, "nobody knows the number of this one")]
    docs = spark.createDataFrame([(*r, "kept as it is") for r in rows], "doc_id long, text string, gone_id string")
    kept = ngram_join.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [
        (0, "nobody knows the number of this one"), (3, "a b c d e f g"), (5, "other words stand here alone"), (8, ""), (9, "")]


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert ngram_join.near_duplicates(docs).count() == 0
    assert ngram_join.without_near_duplicates(docs).count() == 0


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 140)] + [(5, 5)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 140)}
