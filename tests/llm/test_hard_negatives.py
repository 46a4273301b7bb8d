"""Negatives equal those of a plain search over all pairs; walks stop early where candidates point elsewhere."""

import numpy as np
from pyspark.sql import functions as F
from quaysight.llm import hard_negatives


def plain(rows, every, scale):
    whole = {i: (label, np.floor(np.array(v, np.float64) * scale).astype(np.int64)) for i, v, label in rows}
    found = set()
    for a, (label, x) in whole.items():
        if a % every:
            continue
        scored = sorted((-int(x @ y), i) for i, (_, y) in whole.items() if i != a)
        same = [(i, -s) for s, i in scored if whole[i][0] == label][:5]
        for p, score in same:
            fit = [(i, -s) for s, i in scored if whole[i][0] != label and 50 * score <= -100 * s <= 95 * score]
            found |= {(a, p, k + 1, i, score, s) for k, (i, s) in enumerate(fit[:3])}
    return found


def test_equals_search_over_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 100)
    monkeypatch.setattr(hard_negatives, "CLUSTER_ROWS", 20)
    monkeypatch.setattr(hard_negatives, "STEP", 16)
    monkeypatch.setattr(hard_negatives, "SLICE_BLOCKS", 2)
    monkeypatch.setattr(hard_negatives, "GROUP_CLUSTERS", 3)
    r = np.random.default_rng(3)
    centres = r.normal(size=(6, 5))
    rows = []
    for i in range(900):
        v = centres[i % 6] + r.normal(size=5) * 0.4 if i % 10 else centres[0]  # a tenth are copies, so scores tie
        rows.append((i, v.astype(np.float32).tolist(), int(r.integers(0, 4)) if i % 3 else 1))
    rows += [(900, [0.0] * 5, 2), (905, [-9.0] * 5, 77)]
    odd = [(910, None, 1), (915, [1.0] * 5, None), (920, [float("nan")] * 5, 1), (925, [None] * 5, 1), (930, [1.0], 1)]
    table = spark.createDataFrame([(*x, "x") for x in rows + odd], "vec_id long, embedding array<float>, label int, id string").repartition(4)
    found = hard_negatives.mine(table, F.col("vec_id") % 5 == 0, scale=64)
    own = [tuple(x) for x in found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect()]
    assert len(own) == len(set(own)) and set(own) == plain(rows, 5, 64) and own
    assert hard_negatives.mine(table.limit(0), F.col("vec_id") % 5 == 0).collect() == []


def test_walk_stops_early():
    r = np.random.default_rng(4)
    near, away = r.normal(size=(100, 8)) * 0.1 + 1, r.normal(size=(5000, 8)) * 0.1 + np.array([1, -1] * 4)
    points = np.floor(np.concatenate([away, near]) * 256)
    anchors = np.floor((r.normal(size=(10, 8)) * 0.1 + 1) * 256)
    wishes = np.column_stack([np.arange(10), np.zeros(10), np.zeros(10)]).astype(np.int64)
    cluster = hard_negatives._cluster(np.arange(10) + 10_000, np.zeros(10, np.int64), anchors, wishes, 8, 5, None)
    scored = hard_negatives.walk(cluster, np.arange(5100), np.zeros(5100, np.int64), points, True)
    assert scored <= hard_negatives.STEP
    scores = (anchors @ points.T).astype(np.int64)
    assert np.array_equal(cluster.best_score, -np.sort(-scores, 1)[:, :5])
