"""Reports, journeys, ledger and positions on a few made-up rows, with results worked out by hand."""

from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from test_market_and_vessels import listed, table

from quaysight.operators import alerts, history, marts, quality, star, voyage

AS_OF = datetime(2026, 8, 13, tzinfo=timezone.utc)
NOW = AS_OF.replace(tzinfo=None)
GOLD = ("container_id string, contract_id string, lease_type string, trade_lane string, trade_lane_label string, vessel_name string, imo_number long, current_loc string, "
        "origin_locode string, origin_label string, dest_locode string, dest_label string, eta_parsed timestamp, lfd_parsed timestamp, days_to_lfd double, agreed_free_days int, "
        "per_diem_rate decimal(18,2), burn_rate_usd decimal(18,2), action_status string, priority_score int, lifecycle_stage string, sim_run_count int, current_lat double, "
        "current_lon double, voyage_pct double, projected_exposure_7d_usd decimal(18,2), repo_strategy string, run_ts timestamp")


@pytest.fixture
def gold(spark):
    def row(box, lease, lane, dtl, burn, status, score, stage, vessel="SEA STAR", exposure=10):
        return (box, "K" + box, lease, lane, lane and lane.title(), vessel, 9000001, f"At Sea ({vessel})", "CNSHA", "Shanghai", "NLRTM", "Rotterdam", NOW, NOW, dtl, 5,
                Decimal("12.50"), Decimal(burn), status, score, stage, 7, 1.23456, 2.0, 33.33, Decimal(exposure), "N/A", NOW)
    rows = [row("A", "One-Way", "TRANS_PAC", -15.0, "100.10", "Critical", 10, "OVERDUE"), row("B", "One-Way", "TRANS_PAC", 1.5, "12.50", "Warning", 7, "IN_FREE_DAYS"),
            row("C", "Long-Term", "TRANS_PAC", None, "12.50", "Safe", 1, "AT_SEA", None), row("D", "Long-Term", None, 9.25, "3.00", "Safe", 7, "GATE_IN", "Ärö")]
    return spark.createDataFrame(rows, GOLD)


def test_staged_reports(gold):
    staged = marts.stage_containers(gold)
    assert len(staged.columns) == 24 and not {"current_loc", "current_lat", "sim_run_count"} & set(staged.columns)
    assert listed(staged.where("container_id = 'A'"), "days_to_last_free_day per_diem_rate_usd accrued_penalty_usd voyage_pct last_free_day_ts") == [(-15.0, 12.5, 100.1, 33.33, NOW)]
    lanes = [tuple(r) for r in marts.lane_performance(staged).select("trade_lane", "container_count", "critical_count", "avg_buffer_days", "total_burn_usd", "avg_burn_usd",
                                                                    "total_projected_7d_exposure_usd", "pct_critical").collect()]
    assert lanes == [("TRANS_PAC", 3, 1, -6.75, 125.1, 41.7, 30.0, 33.3), (None, 1, 0, 9.25, 3.0, 3.0, 10.0, 0.0)]
    assert [r.container_id for r in marts.triage_worklist(staged).collect()] == ["A", "B", "D", "C"]
    assert [r.container_id for r in marts.search_fleet(gold, q="ÄRÖ").collect()] == ["D"]
    assert [r.container_id for r in marts.search_fleet(gold, status="Safe", lane="TRANS_PAC").collect()] == ["C"]
    assert [r.container_id for r in marts.search_fleet(gold, q="star) cnsha").collect()] == ["A", "B"]
    assert [r.container_id for r in marts.status_report(gold, "Safe").collect()] == ["D", "C"] and marts.status_report(gold).count() == 4


def test_summary_and_star_schema(gold):
    doc = marts.summary_document(gold, AS_OF, 7).first()
    assert (doc.run, doc.generated_at, doc.kpis.total_containers, doc.kpis.critical_penalty_usd, doc.kpis.avg_days_to_lfd) == (7, NOW, 4, Decimal("100.10"), -1.4)
    assert [x[0] for x in doc.by_lane] == [None, "TRANS_PAC"] and [x[0] for x in doc.by_lease] == ["Long-Term", "One-Way"]
    assert [x.container_id for x in doc.top5] == ["A", "B", "D", "C"]
    slices = {(r.trade_lane, r.lease_type, r.lane_all, r.lease_all): r for r in star.fleet_measures(gold).collect()}
    assert len(slices) == 3 + 2 + 2 + 1
    total, unnamed = slices[None, None, True, True], slices[None, None, False, True]
    assert (total.containers, total.total_burn, total.critical_share, total.utilization, total.avg_priority) == (4, Decimal("128.10"), 0.25, 0.5, 6.25)
    assert unnamed.containers == 1 and slices["TRANS_PAC", "One-Way", False, False].avg_dtl == -6.75
    fact = star.fact_container_status(gold, AS_OF, 7)
    assert listed(fact.where("container_id = 'A'"), "run_id run_date days_to_lfd") == [(7, AS_OF.date(), -15.0)]
    dims = star.dimensions(gold, fact)
    assert listed(dims["dim_port"], "code label") == [("CNSHA", "Shanghai"), ("NLRTM", "Rotterdam")]
    assert listed(dims["dim_lane"], "trade_lane region_pair") == [("TRANS_PAC", "Asia-North America")] and dims["dim_date"].count() == 1


def test_checks_list_what_fails(gold):
    staged = marts.stage_containers(gold.unionByName(gold.where("container_id = 'A'").withColumn("lease_type", F.lit("Hire")).withColumn("trade_lane", F.lit("MARS"))))
    models = {"stg": staged, "lane": marts.lane_performance(staged), "status": staged, "lane_dim": quality.lane_dimension(gold.sparkSession)}
    empty = {(r.model, r.column_name): (r.failing_rows, r.sample_ids) for r in quality.check_not_null(models).collect()}
    assert len(empty) == 13 and empty["stg", "trade_lane"] == (1, ["D"]) and empty["lane", "trade_lane"] == (1, []) and empty["stg", "run_ts"] == (0, [])
    assert listed(quality.check_unique(models), "model column_name value rows") == [("status", "container_id", "A", 2), ("stg", "container_id", "A", 2)]
    assert listed(quality.check_accepted_values(models), "model column_name value rows") == [("stg", "lease_type", "Hire", 1)]
    assert {(r.value, r.rows) for r in quality.check_relationships(models, models["lane_dim"]).collect()} == {("MARS", 1)}


def test_snapshots_and_journeys(spark, gold):
    new = history.append_snapshots(gold.unionByName(gold.limit(1).withColumn("container_id", F.lit(" "))), AS_OF + timedelta(microseconds=5), 9)
    assert listed(new.where("container_id = 'A'"), "ts run stage lat dtl status burn pct vessel loc") == [
        (NOW, 9, "OVERDUE", 1.235, -15.0, "Critical", 100.1, 33.3, "SEA STAR", "At Sea (SEA STAR)")] and new.count() == 4
    hours = table(spark, "container_history", [("A", NOW - timedelta(hours=h), 100 - h, "AT_SEA") for h in range(14)] + [("Z", NOW, 100, "AT_SEA")], "container_id, ts, run, stage")
    a = history.container_journey(hours).where("container_id = 'A'").first()
    assert (a.snapshot_count, a.first_ts, a.last_ts) == (14, NOW - timedelta(hours=13), NOW) and [x.run for x in a.recent] == list(range(89, 101))
    active = history.active_journeys(gold, hours).collect()
    assert [(r.container_id, r.snapshot_count, r.first_ts, len(r.snapshots)) for r in active] == [("A", 14, NOW - timedelta(hours=13), 14)]


def test_ledger_keeps_first_sightings_and_closures(spark):
    columns = "container_id, lifecycle_stage, penalty_accrued_usd, spawned_at, last_updated, completed_at, closure_reason"
    old = table(spark, "voyage_state", [("A", "AT_SEA", Decimal(0), NOW - timedelta(9), NOW - timedelta(1), None, None), ("B", "COMPLETE", Decimal(5), NOW - timedelta(9), NOW, NOW - timedelta(3), "paid"),
                                        ("C", "OVERDUE", Decimal(7), NOW - timedelta(9), NOW, None, None)], columns)
    new = table(spark, "voyage_state", [("A", "COMPLETE", Decimal(8), NOW, NOW, NOW, "late"), ("N", "GATE_IN", Decimal(0), NOW, NOW, None, None)], columns)
    ledger = voyage.upsert_ledger(voyage.ledger_from_state(old), new, AS_OF)
    assert listed(ledger, "container_id status penalty_accrued_usd first_seen completed_at closure_reason") == [
        ("A", "resolved", Decimal(8), NOW - timedelta(9), NOW, "late"), ("B", "resolved", Decimal(5), NOW - timedelta(9), NOW - timedelta(3), "paid"),
        ("C", "active", Decimal(7), NOW - timedelta(9), None, None), ("N", "active", Decimal(0), NOW, None, None)]
    assert [r.container_id for r in voyage.resolved_ledger(ledger).collect()] == ["B", "A"]
    assert [r.container_id for r in voyage.resolved_ledger(ledger, 1).collect()] == ["A"]


def test_positions_milestones_and_closing_snapshots(spark):
    ports = table(spark, "port_codes", [("CNSHA", "Shanghai", False, 30.0, 170.0, []), ("USLAX", "Los Angeles", False, 40.0, -170.0, [])], "code, label, surplus, lat, lon, aliases")
    rows = [("A", "GATE_IN", 1.0, 100, None), ("B", "AT_SEA", 25.0, 100, "SEA STAR"), ("C", "ARRIVED", 1.0, 100, None), ("D", "OVERDUE", 1.0, 100, None)]
    state = table(spark, "voyage_state", [(*r, "CNSHA", "USLAX") for r in rows], "container_id, lifecycle_stage, stage_hours_elapsed, transit_hours, vessel_name, origin_locode, dest_locode")
    assert listed(voyage.estimate_position(state, ports), "container_id current_lat current_lon current_loc") == [
        ("A", 30.0, 170.0, "Origin terminal — CNSHA"), ("B", 32.5, 175.0, "At Sea (SEA STAR)"), ("C", 40.0, -170.0, "Arrived — USLAX"), ("D", 40.0, -170.0, "Terminal — USLAX")]
    assert listed(voyage.expected_milestone(state, AS_OF), "container_id eta nav_status expected_event event_port") == [
        ("A", NOW, "moored", "Gate-In", "CNSHA"), ("B", NOW + timedelta(hours=75), "underway", "Loaded", "USLAX"),
        ("C", NOW, "moored", "Discharged", "USLAX"), ("D", NOW, "moored", "Discharged", "USLAX")]
    late = table(spark, "voyage_state", [("D", "OVERDUE", NOW - timedelta(days=21), NOW - timedelta(hours=12), Decimal("10.00"), Decimal("100.04"), 1.23456)],
                 "container_id, lifecycle_stage, lfd_iso, last_updated, per_diem_rate, penalty_accrued_usd, current_lat")
    closed = voyage.closure_snapshots(voyage.tick(late, ports, AS_OF), AS_OF, 3)
    assert listed(closed, "container_id ts run stage dtl status burn pct loc") == [
        ("D", NOW, 3, "COMPLETE", 0.0, "Resolved", 105.0, 100.0, "Case closed — Resolved after 21.0d overdue (14d escalation +")]
