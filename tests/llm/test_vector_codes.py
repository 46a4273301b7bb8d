"""Codes, errors and codebooks equal those of a plain round-by-round computation over all vectors."""

import numpy as np
import pytest
from quaysight.llm import vector_codes


def plain(vectors, parts, entries, rounds, scale):
    whole = np.floor(np.array(vectors, np.float64) * scale).astype(np.int64)
    cut = whole.reshape(len(whole), parts, -1)
    books = [cut[:entries, k].copy() for k in range(parts)]
    nearest = lambda k: ((cut[:, k, None] - books[k][None]) ** 2).sum(2)
    for _ in range(rounds):
        for k in range(parts):
            best = nearest(k).argmin(1)
            for e in set(best.tolist()):
                mine = cut[best == e, k]
                books[k][e] = mine.sum(0) // len(mine)
    found = [nearest(k) for k in range(parts)]
    return np.stack([d.argmin(1) for d in found], 1), sum(d.min(1) for d in found), np.stack(books)


@pytest.mark.parametrize("n, spread", [(3000, 0.02), (700, 1.0), (5, 1.0)])
def test_equals_plain_rounds(spark, n, spread):
    r = np.random.default_rng(n)
    centres = r.normal(size=(20, 8))
    vectors = (centres[r.integers(0, 20, n)] + r.normal(size=(n, 8)) * spread).astype(np.float32)
    vectors[n // 2:n // 2 + n // 10] = vectors[0]  # a group of copies
    rows = [(i, v.tolist(), "a", i % 3) for i, v in enumerate(vectors)]
    odd = [None, [], [None] * 8, [float("nan")] * 8, [float("inf")] * 8, [1e30] * 8, [1.0] * 7]
    rows += [(n + i, v, None, None) for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, code string, row int").repartition(3)
    coded, books = vector_codes.compress(table, parts=4, entries=6, rounds=4, scale=1000)
    code, error, own = plain(vectors, 4, 6, 4, 1000)
    assert np.array_equal(books, own)
    found = {x.row.vec_id: x for x in coded.collect()}
    assert sorted(found) == list(range(n))
    assert all(bytes(found[i].code) == code[i].astype(np.uint8).tobytes() and found[i].error == error[i] for i in range(n))
    assert found[1].row.code == "a" and found[1].row.row == 1


def test_parts_that_need_filling_and_no_rows(spark):
    table = spark.createDataFrame([(1, [0.5, 1.5, 2.5]), (2, [0.5, 1.5, -2.5])], "vec_id long, embedding array<double>")
    coded, books = vector_codes.compress(table, parts=2, entries=2, rounds=1, scale=2)
    assert books.tolist() == [[[1, 3], [1, 3]], [[5, 0], [-5, 0]]]
    assert {x.row.vec_id: (list(bytes(x.code)), x.error) for x in coded.collect()} == {1: ([0, 0], 0), 2: ([0, 1], 0)}
    coded, books = vector_codes.compress(table.limit(0))
    assert coded.collect() == [] and books.shape[1] == 0
