"""Jobs that keep state between runs: nothing is lost or doubled when a run is repeated or a table is cut into files."""

import os
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from quaysight.operators import quality, vessels
from quaysight.plans import alerts, history, publish, reports, scoring, state
from quaysight.plans.common import Job
from quaysight.sources.book import Book
from quaysight.streaming import jobs

HOUR = timedelta(hours=1)
AS_OF = scoring.AS_OF


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_streams_read_folders_of_files_in_any_order(spark, own_copy):
    events = spark.read.parquet(f"{own_copy}/terminal_events.parquet")
    events.repartition(3, "container_id").write.parquet(f"{own_copy}/split/terminal_events.parquet")
    spark.read.parquet(f"{own_copy}/port_codes.parquet").write.parquet(f"{own_copy}/split/port_codes.parquet")
    _same(jobs.stream_dedup_events(spark, f"{own_copy}/split"), scoring.dedup_events(spark, own_copy))
    _same(jobs.stream_latest_event(spark, f"{own_copy}/split"), scoring.latest_event(spark, own_copy))


def test_stream_goes_on_after_new_files(spark, own_copy):
    events = spark.read.parquet(f"{own_copy}/terminal_events.parquet")
    middle = events.approxQuantile("ingest_seq", [0.5], 0)[0]
    spark.read.parquet(f"{own_copy}/port_codes.parquet").write.parquet(f"{own_copy}/live/port_codes.parquet")
    for part in (F.col("ingest_seq") <= middle, F.col("ingest_seq") > middle):
        events.where(part).write.mode("append").parquet(f"{own_copy}/live/terminal_events.parquet")
        got = jobs.stream_dedup_events(spark, f"{own_copy}/live")
        assert got.count() == got.select("container_id", "event_type", F.window("event_ts", "5 minutes")).distinct().count()
    _same(got, scoring.dedup_events(spark, own_copy))


def test_history_keeps_every_run_once(spark, own_copy):
    for at, run in ((AS_OF, 1441), (AS_OF + HOUR, 1442), (AS_OF + 25 * HOUR, 1442)):
        history.history_maintenance(spark, own_copy, at, run)
    kept = history.appended_history(Job(spark, own_copy))
    size = scoring.container_risk(spark, own_copy).count()
    assert {r["run"]: r["count"] for r in kept.groupBy("run").count().collect()} == {1441: size, 1442: size}
    assert kept.where("run = 1442").select("ts").distinct().count() == 1


def test_repeated_alert_run_keeps_its_digests(spark, own_copy):
    first = alerts.escalation_alert_run(spark, own_copy)
    assert first.count() > 0
    before = first.collect()
    assert sorted(alerts.escalation_alert_run(spark, own_copy).collect()) == sorted(before)
    assert alerts.escalation_alert_run(spark, own_copy, AS_OF + HOUR, 1442).join(first, "owner_email", "left_semi").count() == 0


def test_catch_up_in_two_steps_equals_one(spark, own_copy):
    end = datetime(2026, 8, 13, tzinfo=timezone.utc)
    start = end - 3 * HOUR
    state.state_catch_up(spark, own_copy, end - timedelta(minutes=30), start)
    in_steps = state.state_catch_up(spark, own_copy, end, start)
    other = f"{own_copy}/again"
    for name in ("voyage_state", "port_codes"):
        spark.read.parquet(f"{own_copy}/{name}.parquet").write.parquet(f"{other}/{name}.parquet")
    _same(in_steps, state.state_catch_up(spark, other, end, start))


def test_feed_without_a_required_column_fails(spark, own_copy):
    for name in ("terminal_events", "lease_contracts", "ais_pings"):
        rows = spark.read.parquet(f"{own_copy}/{name}.parquet")
        rows.drop("speed_knots").write.parquet(f"{own_copy}/cut/{name}.parquet")
    with pytest.raises(quality.FeedContractError, match="speed_knots"):
        reports.check_feed_contract(spark, f"{own_copy}/cut")


def test_delivered_boxes_keep_their_vessel(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    t = Job(spark, base).tables
    registry = spark.createDataFrame(
        [(9000001 + i, f"SHIP {i}", 150_000, "live_ais", 1.0, 2.0) for i in range(4)],
        "imo_number long, vessel_name string, dwt int, position_source string, lat double, lon double")
    for c in vessels.REGISTRY_COLUMNS:
        if c not in registry.columns:
            registry = registry.withColumn(c, F.lit(None).cast("string"))
    boxes = t.voyage_state.limit(1).drop("container_id", "lifecycle_stage", "vessel_name", "berthed_vessel").crossJoin(
        spark.createDataFrame([("port", "ARRIVED", "A", None), ("berth", "OVERDUE", "", "B"), ("done", "COMPLETE", "", "C"),
                               ("named", "AT_SEA", "D", None), ("free", "AT_SEA", "", None)],
                              "container_id string, lifecycle_stage string, vessel_name string, berthed_vessel string"))
    got = {r["container_id"]: (r["assignment"], r["vessel_name"]) for r in vessels.assign_vessels(boxes, registry).collect()}
    assert got["port"] == ("kept", "A") and got["berth"] == ("kept", "B") and got["done"] == ("kept", "C")
    assert got["named"] == ("locked", "D") and got["free"][0] == "assigned" and got["free"][1].startswith("SHIP")


def test_new_files_bring_every_table_up_to_date(spark, own_copy):
    live = f"{own_copy}/live"
    for name in ("voyage_state", "port_codes", "alert_log", "owner_routes"):
        spark.read.parquet(f"{own_copy}/{name}.parquet").write.parquet(f"{live}/{name}.parquet")
    for part in (0, 1):
        for name in jobs.FEED_TABLES:
            rows = spark.read.parquet(f"{own_copy}/{name}.parquet")
            rows.where(F.pmod(F.xxhash64("ingest_seq"), F.lit(20)).isin(0) == bool(part)).write.mode("append").parquet(f"{live}/{name}.parquet")
        got = jobs.incremental_case_state(spark, live)
    _same(jobs.incremental_refresh(spark, live), scoring.container_risk(spark, own_copy))
    alerted = alerts.update_alert_state(spark, own_copy)
    _same(got.where("escalation_count is not null").select(*alerted.columns), alerted.where("escalation_count is not null"))
    cases = state.upsert_ledger(spark, own_copy).select("container_id", "status", "first_seen")
    _same(got.where("status is not null").select(*cases.columns), cases)


def test_a_new_file_rewrites_only_groups_that_it_touches(spark, own_copy):
    def changed(table, row):
        before = Book(Job(spark, own_copy).lake, "refresh").tables
        row.write.mode("append").parquet(f"{own_copy}/{table}.parquet")
        _same(jobs.incremental_refresh(spark, own_copy), scoring.container_risk(spark, own_copy))
        after = Book(Job(spark, own_copy).lake, "refresh").tables
        return {t for t in after if after[t] != before.get(t)}

    contracts = spark.read.parquet(f"{own_copy}/lease_contracts.parquet")
    jobs.incremental_refresh(spark, own_copy)
    box = scoring.container_risk(spark, own_copy).first()["container_id"]
    new = contracts.where(F.col("container_id") == box).limit(1).withColumns({"ingest_seq": F.lit(10**9), "per_diem_rate": F.lit(77).cast("decimal(18,2)")})
    group = new.select(F.pmod(F.xxhash64("container_id"), F.lit(jobs.GROUPS))).first()[0]
    assert changed("lease_contracts", new) == {f"{t}/{group}" for t in ("lease_contracts", "silver", "gold")}
    pings = spark.read.parquet(f"{own_copy}/ais_pings.parquet").where("imo_number > 0").limit(1)
    unknown = pings.withColumns({"ingest_seq": F.lit(10**9), "imo_number": F.lit(1).cast("long")})  # carries no container
    assert {t.split("/")[0] for t in changed("ais_pings", unknown)} == {"ais_pings", "positions"}
    ship = scoring.container_risk(spark, own_copy).where("vessel_name is not null").first()["imo_number"]
    aboard = scoring.container_risk(spark, own_copy).where(F.col("imo_number") == ship)
    first = spark.read.parquet(f"{own_copy}/ais_pings.parquet").where((F.col("imo_number") == ship) & F.expr("current_lat + current_lon is not null")).limit(1)
    renamed = first.withColumns({"ingest_seq": F.lit(-1).cast("long"), "vessel_name": F.lit("RENAMED")}).localCheckpoint()
    groups = {str(r[0]) for r in aboard.select(F.pmod(F.xxhash64("container_id"), F.lit(jobs.GROUPS))).collect()}
    assert {t.split("/")[1] for t in changed("ais_pings", renamed) if t.startswith("silver")} == groups


def test_new_files_are_landed_without_reading_them_again(spark, own_copy, monkeypatch):
    searched = []
    monkeypatch.setattr(jobs, "_values", lambda rows, column: searched.append(column) or [])
    _same(jobs.incremental_refresh(spark, own_copy), scoring.container_risk(spark, own_copy))
    assert not searched


def test_rescoring_replaces_only_its_runs(spark, own_copy):
    publish.warehouse_publish(spark, own_copy)
    first = publish.rescore_history(spark, own_copy).collect()
    size = spark.table(publish.GOLD_HISTORY).count()
    assert sorted(publish.rescore_history(spark, own_copy).collect()) == sorted(first) and len(first) == 7
    assert spark.table(publish.GOLD_HISTORY).count() == size == sum(r["containers"] for r in first) + scoring.container_risk(spark, own_copy).count()
    gold = scoring.container_risk(spark, own_copy, publish.RESCORED[0])
    assert min(first)["critical"] == gold.where("action_status = 'Critical'").count()
    later = AS_OF + timedelta(days=200)
    rows = gold.withColumns({"run_date": F.lit(later.date()), "run_id": F.lit(9000), "note": F.lit("new column")})
    publish.keep_in_history(spark, rows, [(later, 9000)], later)
    kept = spark.table(publish.GOLD_HISTORY)
    assert kept.select("run_id", "note").distinct().collect() == [(9000, "new column")]


def test_vessel_pools_are_ranked_in_several_tasks(spark):
    registry = spark.range(1000).selectExpr(
        "id * 7 % 1000 AS imo_number", "id AS mmsi", "'V' AS vessel_name", "id * 200 AS dwt", "0D AS lat", "0D AS lon", "'estimated' AS position_source")
    rows = vessels.vessel_pools(registry).withColumn("task", F.spark_partition_id()).where("pool = 'ALL'").collect()
    assert sorted((r.slot, r.imo_number, r.pool_size) for r in rows) == [(i, i, 1000) for i in range(1000)]
    assert len({r.task for r in rows}) > 1
