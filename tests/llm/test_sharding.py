"""Shards of exact sizes in random order; the matrix has the right margins and spread."""

import zlib

from pyspark.sql import functions as F

from quaysight.llm import queries, sharding


def test_every_row_once_in_shards_of_equal_size(spark):
    rows = spark.range(1003).select(F.when(F.col("id") % 3 == 0, None).otherwise(7).alias("shard_key"), "id").repartition(11)
    got = [(r.shard, r.slot, r.id) for r in sharding.shuffle_into_shards(rows, 8).collect()]
    assert sorted(i for _, _, i in got) == list(range(1003))
    for shard in range(8):
        slots = sorted(s for k, s, _ in got if k == shard)
        assert slots == list(range(125 + (shard < 3)))
    in_order = [i for _, _, i in sorted(got)]
    assert sum(a < b for a, b in zip(in_order, in_order[1:])) < 600


def test_fewer_rows_than_shards(spark):
    assert sharding.shuffle_into_shards(spark.range(0), 4).count() == 0
    got = sharding.shuffle_into_shards(spark.range(2), 4).collect()
    assert sorted((r.shard, r.slot) for r in got) == [(0, 0), (1, 0)]


def test_matrix_follows_the_hypergeometric_law(spark):
    counts = spark.createDataFrame([(0, 30), (1, 50), (3, 20)], "part long, n long").cache()
    drawn = []
    for seed in range(60):
        rows = {r.part: r.share for r in sharding.communication_matrix(counts, [60, 40], 3, seed).collect()}
        assert {p: sum(s) for p, s in rows.items()} == {0: 30, 1: 50, 3: 20}
        assert [sum(s[k] for s in rows.values()) for k in (0, 1)] == [60, 40]
        drawn.append(rows[0][0])
    mean = sum(drawn) / len(drawn)
    variance = sum((x - mean) ** 2 for x in drawn) / len(drawn)
    assert abs(mean - 18) < 1.2  # 30 * 60 / 100, standard error 0.29
    assert 2.5 < variance < 9  # 30 * 0.6 * 0.4 * 70 / 99 = 5.1


def test_shards_hold_whole_documents(spark, tmp_path):
    texts = [None, "", "é" * 3_000_000, *(f"text {i} " * 50 for i in range(40))]
    docs = spark.createDataFrame([(i, t, "web") for i, t in enumerate(texts)], "doc_id long, text string, source string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = queries.shard_documents(spark, str(tmp_path))
    files = [f for f in got.inputFiles() if "/shard=" in f]
    written = spark.read.parquet(*files)
    assert {(r.doc_id, r.text, r.source) for r in written.select("doc_id", "text", "source").collect()} == {
        (i, t, "web") for i, t in enumerate(texts)}
    rows = {r.doc_id: r for r in got.collect()}
    assert {i: r.size for i, r in rows.items()} == {i: len((t or "").encode()) + 1 for i, t in enumerate(texts)}
    assert {i: r.text_crc32 for i, r in rows.items()} == {i: None if t is None else zlib.crc32(t.encode()) for i, t in enumerate(texts)}


def test_any_column_name_is_kept(spark):
    rows = spark.range(50).selectExpr("id AS shard", "id * 2 AS slot", "id * 3 AS _key", "id * 4 AS _part", "'x' AS Shard_")
    got = sharding.shuffle_into_shards(rows, 4)
    assert got.columns == [*rows.columns, "shard__", "slot_"]
    assert sorted(tuple(r)[:5] for r in got.collect()) == sorted(map(tuple, rows.collect()))
    assert got.groupBy("shard__").count().where("count between 12 and 13").count() == 4
