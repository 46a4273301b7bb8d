"""Feed files keep every value, broken records are set aside, and a missing column stops the load."""

import uuid

import pytest
from pyspark.sql import functions as F

from quaysight.session import storage_root
from quaysight.sources.feed_files import MissingColumnError, load_feed_files
from quaysight.sources.lake import Lake
from quaysight.sources.tables import SCHEMAS, Tables

# Made-up values that are easily changed on the way.
ODD_TEXTS = (None, "", " padded ", 'say "hi"', "back\\slash", "two\nlines", "a\r\nb", "comma, semicolon;", "ßü漢😀", "null", "NaN")


@pytest.fixture
def lake(spark):
    return Lake(spark, f"{storage_root(spark)}/imports-{uuid.uuid4().hex}")


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _events(spark):
    values = [(i, f"C{i}", t, t, 0.1 + i / 3) for i, t in enumerate(ODD_TEXTS, 1)]
    rows = spark.createDataFrame(values, "ingest_seq long, container_id string, port_id string, trade_lane string, port_congestion double")
    empty = spark.createDataFrame([], SCHEMAS["terminal_events"])
    return empty.unionByName(rows, allowMissingColumns=True)


def test_json_keeps_values_and_sets_broken_lines_aside(spark, lake):
    rows = _events(spark)
    record = F.to_json(F.struct(*rows.columns))
    rows.select(record).coalesce(1).write.text(f"{lake.root}/lines")
    spark.createDataFrame([('{"ingest_seq": 99, "container_id": "C99"',)], "value string").write.mode("append").text(f"{lake.root}/lines")
    loaded, broken = load_feed_files(lake, f"{lake.root}/lines", "terminal_events", "json_lines", ("container_id",))
    _same(loaded, rows)
    assert [r["record"] for r in broken.collect()] == ['{"ingest_seq": 99, "container_id": "C99"']
    assert broken.first()["file"].endswith(".txt")
    rows.agg(F.concat(F.lit("["), F.array_join(F.collect_list(record), ",\n"), F.lit("]"))).write.text(f"{lake.root}/array")
    loaded, broken = load_feed_files(lake, f"{lake.root}/array", "terminal_events", "json_array", ("container_id",))
    _same(loaded, rows)
    assert broken.count() == 0


def test_csv_keeps_values(spark, lake):
    rows = spark.createDataFrame([], SCHEMAS["completed_voyages"]).unionByName(
        spark.createDataFrame([(f"C{i}", t, 1.5) for i, t in enumerate(ODD_TEXTS)], "container_id string, lease_type string, origin_congestion double")
        .withColumns({"scheduled_departure": F.timestamp_micros(F.lit(1786000000123456)), "per_diem_rate_usd": F.lit("12.30").cast("decimal(18,2)")}),
        allowMissingColumns=True)
    text = dict(header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False,
                timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
    rows.write.options(**text).csv(f"{lake.root}/csv")
    loaded, broken = load_feed_files(lake, f"{lake.root}/csv", "completed_voyages", "csv")
    assert broken.count() == 0
    _same(loaded, rows)


def test_missing_column_fails_and_json_stands_in_for_parquet(spark, lake):
    rows = _events(spark)
    rows.drop("container_id").write.json(f"{lake.root}/cut")
    with pytest.raises(MissingColumnError, match="container_id"):
        load_feed_files(lake, f"{lake.root}/cut", "terminal_events", "json_lines", ("container_id",))
    rows.write.json(f"{lake.root}/terminal_events.json")
    _same(Tables(spark, lake.root).terminal_events, rows)
