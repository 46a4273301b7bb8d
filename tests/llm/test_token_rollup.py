"""Totals follow inserts, deletes and revised counts; a batch counts once."""

import uuid

from quaysight.llm import token_rollup as rollup
from quaysight.session import storage_root
from quaysight.sources.lake import Lake

COUNTS = "source string, lang string, tokenizer string, n_tokens long"


def test_totals_equal_a_count_from_scratch(spark):
    r = rollup.Rollup(Lake(spark, storage_root(spark)), f"rollup-{uuid.uuid4().hex}")
    assert r.totals().count() == 0
    first = spark.createDataFrame([("a", "en", "v1", 5), ("a", "en", "v1", 7), ("b", None, "v1", None)], COUNTS)
    assert r.commit("monday", rollup.inserted(first))
    assert not r.commit("monday", rollup.inserted(first))
    assert r.commit("tuesday", rollup.revised(first.where("n_tokens = 7"), first.where("n_tokens = 7").selectExpr(
        "source", "lang", "'v2' tokenizer", "n_tokens + 2L n_tokens")))
    assert r.commit("wednesday", rollup.deleted(first.where("source = 'b'")))
    assert r.commit("thursday", rollup.inserted(first.limit(0)))
    assert sorted(map(tuple, r.totals().collect())) == [("a", "en", "v1", 1, 5), ("a", "en", "v2", 1, 9)]
    assert r.batches() == ["monday", "thursday", "tuesday", "wednesday"]
