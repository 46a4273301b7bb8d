"""Boundary cases of the risk, state, alert and market rules on small frames built here."""

from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from quaysight.functions import rules
from quaysight.functions.ports import standardize_ports
from quaysight.functions.times import as_of_literal, iso_timestamp
from quaysight.operators import alerts, clean, voyage

AS_OF = datetime(2026, 8, 13, tzinfo=timezone.utc)


def _ports(spark):
    # a made-up three-port dimension for the tests
    return spark.createDataFrame(
        [("CNSHA", "Shanghai, CN", False, 31.23, 121.49, 17.0, ["shanghai", "shanghi"]),
         ("NLRTM", "Rotterdam, NL", True, 51.95, 4.14, 11.0, ["rotterdam", "rotter-dam", "rtm"]),
         ("DEHAM", "Hamburg, DE", True, 53.54, 9.98, None, ["hamburg", "hambg", "de-ham"])],
        "code STRING, label STRING, surplus BOOLEAN, lat DOUBLE, lon DOUBLE, avg_wait_h DOUBLE, aliases ARRAY<STRING>")


def test_port_texts_are_matched_by_code_then_alias(spark):
    ports = spark.createDataFrame([("KRPUS", ["pusan", "south harbour"]), ("INPAV", ["krpus", "mumbai"]), ("VNSGN", ["saigon"])], "code string, aliases array<string>")
    expected = {"krPus": "KRPUS", "\tSaigon ": "VNSGN", "SOUTH HARBOUR": "KRPUS", "south  harbour": "SOUTH  HARBOUR",
                "Mumbai Port": "MUMBAI PORT", "sãigon": "SÃIGON", "": "UNKNOWN", " \n ": "", None: "UNKNOWN"}
    raw = spark.createDataFrame([(t,) for t in expected], "raw string")
    assert {r.raw: r.code for r in standardize_ports(raw, ports, {"raw": "code"}).collect()} == expected


def test_iso_timestamps(spark):
    cases = {
        "2026-08-13": datetime(2026, 8, 13), "2026-08-13T10:00:00Z": datetime(2026, 8, 13, 10),
        " 2026-08-13 10:00:00 ": datetime(2026, 8, 13, 10), "2026-08-13T10:00:00+02:00": datetime(2026, 8, 13, 8),
        "2026-08-13T10:00:00.5+00:00": datetime(2026, 8, 13, 10, 0, 0, 500000),
        "2026-02-30": None, "13/08/2026 10:00": None, "N/A": None, "": None, "2026-08-13T24:00:00": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t STRING").select("t", iso_timestamp(F.col("t")).alias("p"))
    assert {r["t"]: r["p"] for r in df.collect()} == cases


def _score(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_status_and_burn_thresholds(spark):
    df = spark.createDataFrame([(float(d),) for d in (-10, -1, 0, 0.1, 1, 2, 2.1, 10, 30)], "d DOUBLE")
    out = df.select("d", rules.action_status(F.col("d").cast("decimal(12,2)")).alias("s")).collect()
    expected = ["Critical"] * 3 + ["Warning"] * 3 + ["Safe"] * 3
    assert [r["s"] for r in sorted(out, key=lambda r: r["d"])] == expected
    burn = spark.createDataFrame([(-5.0, "150"), (0.0, "130"), (1.5, "85"), (10.0, "45")], "d DOUBLE, r STRING").select(
        rules.burn_rate(F.col("d").cast("decimal(12,2)"), F.lit("AT_SEA"), F.lit(None).cast("decimal(18,2)"),
                        F.col("r").cast("decimal(18,2)")).alias("b"))
    assert [r["b"] for r in burn.collect()] == [Decimal("750.00"), Decimal("0.00"), Decimal("85.00"), Decimal("45.00")]


def test_lfd_five_minutes_ahead_is_critical(spark):
    df = spark.range(1).select(rules.days_to_lfd(as_of_literal(AS_OF + timedelta(minutes=5)), as_of_literal(AS_OF)).alias("d"))
    d = df.select("d", rules.action_status(F.col("d")).alias("s")).first()
    assert d["d"] == Decimal("0.00") and d["s"] == "Critical"


def test_priority_boundaries(spark):
    rows = [(-3.0, "Critical", "OVERDUE", 8), (-3.01, "Critical", "OVERDUE", 9), (-7.0, "Critical", "OVERDUE", 9),
            (-7.01, "Critical", "OVERDUE", 10), (1.0, "Warning", "ARRIVED", 3), (1.0, "Warning", "GATE_IN", 4),
            (0.5, "Warning", "IN_FREE_DAYS", 7), (5.0, "Safe", "IN_FREE_DAYS", 5), (10.0, "Safe", "AT_SEA", 1)]
    df = spark.createDataFrame(rows, "d DOUBLE, s STRING, g STRING, want INT")
    got = df.select("want", rules.priority_score(F.col("s"), F.col("g"), F.col("d").cast("decimal(12,2)"), F.lit(5.0)).alias("p"))
    assert all(r["want"] == r["p"] for r in got.collect())


def test_projected_exposure_examples(spark):
    rows = [("IN_FREE_DAYS", 2.0, "0", "100", "500.00"), ("IN_FREE_DAYS", 7.0, "0", "100", "0.00"),
            ("IN_FREE_DAYS", -0.5, "0", "100", "700.00"), ("OVERDUE", -112.04, "21603.12", "199", "22996.12"),
            ("COMPLETE", -1.0, "5", "100", "0.00")]
    df = spark.createDataFrame(rows, "g STRING, d DOUBLE, b STRING, r STRING, want STRING")
    out = df.select("want", rules.projected_exposure(F.col("g"), F.col("d").cast("decimal(12,2)"),
                                                     F.col("b").cast("decimal(18,2)"), F.col("r").cast("decimal(18,2)")).alias("x"))
    assert all(Decimal(r["want"]) == r["x"] for r in out.collect())


STATE_SCHEMA = ("container_id STRING, lifecycle_stage STRING, stage_hours_elapsed DOUBLE, total_hours_elapsed DOUBLE, "
                "gate_in_hours INT, transit_hours INT, lfd_iso TIMESTAMP, last_updated TIMESTAMP, "
                "penalty_accrued_usd DECIMAL(18,2), per_diem_rate DECIMAL(18,2), completed_at TIMESTAMP, "
                "closure_reason STRING")


def _state(spark, rows):
    return spark.createDataFrame([r + (None, None) for r in rows], STATE_SCHEMA)


def test_stage_cascade(spark):
    lfd = AS_OF + timedelta(days=30)
    rows = [("A", "GATE_IN", 0.0, 0.0, 10, 48, lfd, AS_OF - timedelta(hours=60), None, Decimal("100")),
            ("B", "GATE_IN", 0.0, 0.0, 10, 48, lfd, AS_OF - timedelta(hours=75), None, Decimal("100"))]
    out = {r["container_id"]: r for r in voyage.scheduled_stage(_state(spark, rows), AS_OF).collect()}
    assert (out["A"]["lifecycle_stage"], out["A"]["stage_hours_elapsed"]) == ("ARRIVED", 2.0)
    assert (out["B"]["lifecycle_stage"], out["B"]["stage_hours_elapsed"]) == ("IN_FREE_DAYS", 0.0)


def test_penalty_accrual_and_closure(spark):
    rows = [("P", "OVERDUE", 5.0, 5.0, 10, 48, AS_OF - timedelta(days=2), AS_OF - timedelta(hours=6),
             Decimal("100.00"), Decimal("120.00")),
            ("C", "OVERDUE", 5.0, 5.0, 10, 48, AS_OF - timedelta(days=21), AS_OF, Decimal("10.00"), Decimal("1.00")),
            ("Q", "OVERDUE", 5.0, 5.0, 10, 48, AS_OF - timedelta(days=20, hours=23), AS_OF, Decimal("10.00"), Decimal("1.00"))]
    staged = voyage.accrue_penalty(voyage.scheduled_stage(_state(spark, rows), AS_OF), AS_OF)
    closed = {r["container_id"]: r for r in voyage.close_cases(staged, AS_OF).collect()}
    assert closed["P"]["penalty_accrued_usd"] == Decimal("130.00")
    assert closed["C"]["lifecycle_stage"] == "COMPLETE"
    assert closed["C"]["closure_reason"] == "Resolved after 21.0d overdue (14d escalation + 7d grace)"
    assert closed["Q"]["lifecycle_stage"] == "OVERDUE"


def test_replay_changes_nothing(spark):
    rows = [("P", "OVERDUE", 5.0, 5.0, 10, 48, AS_OF - timedelta(days=2), AS_OF, Decimal("100.00"), Decimal("120.00"))]
    out = voyage.accrue_penalty(voyage.scheduled_stage(_state(spark, rows), AS_OF), AS_OF).first()
    assert out["penalty_accrued_usd"] == Decimal("100.00") and out["stage_hours_elapsed"] == 5.0


def test_escalation_cooldown(spark):
    gold = spark.createDataFrame(
        [("A", -13.99), ("B", -14.0), ("C", -20.0), ("D", -20.0)], "container_id STRING, days_to_lfd DOUBLE"
    ).select("*", *[F.lit(None).cast("string").alias(c) for c in
                    ("trade_lane", "trade_lane_label", "vessel_name", "dest_label", "repo_strategy")],
             F.lit(1).cast("decimal(18,2)").alias("burn_rate_usd"),
             F.lit(1).cast("decimal(18,2)").alias("projected_exposure_7d_usd"))
    iso = "%Y-%m-%dT%H:%M:%S+00:00"
    state = spark.createDataFrame(
        [("C", AS_OF, 1, (AS_OF - timedelta(days=6.99)).strftime(iso), None),
         ("D", AS_OF, 2, (AS_OF - timedelta(days=7)).strftime(iso), None)],
        "container_id STRING, first_alert_at TIMESTAMP, escalation_count INT, last_alert_at STRING, owner_email STRING")
    due = {r["container_id"]: r["previous_alerts"] for r in alerts.escalations_due(gold, state, AS_OF).collect()}
    assert due == {"B": 0, "D": 2}


def test_dedup_buckets_and_latest_fields(spark):
    base = "2026-08-01T00:0"
    events = spark.createDataFrame(
        [(1, "ABCU1234567", "Gate-In", base + "1:00Z", "RTM", 9000001),
         (2, "ABCU1234567", "Gate-In", base + "4:59Z", "RTM", 9000001),
         (3, "ABCU1234567", "Gate-In", base + "5:01Z", "Hamburg", None)],
        "ingest_seq BIGINT, container_id STRING, event_type STRING, event_time STRING, port_id STRING, imo_number BIGINT",
    ).select("*", F.lit(None).cast("string").alias("trade_lane"), F.lit(None).cast("double").alias("port_congestion"),
             F.lit(None).cast("string").alias("terminal_code"))
    kept = clean.dedup_events(events, _ports(spark))
    assert sorted(r["ingest_seq"] for r in kept.collect()) == [1, 3]
    latest = clean.latest_event(kept).first()
    assert latest["imo_number"] == 9000001 and latest["port_locode"] == "DEHAM"
    assert latest["event_ts"] == datetime(2026, 8, 1, 0, 5, 1)


def test_dedup_keeps_the_same_message_in_any_order(spark):
    # made up: two messages that share time and number but name different ports
    rows = [(1, "ABCU1234567", "Gate-In", "2026-08-01T00:01:00Z", port, 9000001, None, None, None) for port in ("NLRTM", "DEHAM")]
    schema = ("ingest_seq BIGINT, container_id STRING, event_type STRING, event_time STRING, port_id STRING, imo_number BIGINT, "
              "trade_lane STRING, port_congestion DOUBLE, terminal_code STRING")
    for order in (rows, rows[::-1]):
        kept = clean.dedup_events(spark.createDataFrame(order, schema).coalesce(1), _ports(spark)).collect()
        assert [(r["container_id"], r["event_type"], r["port_locode"]) for r in kept] == [("ABCU1234567", "Gate-In", "DEHAM")]


def test_first_ping_without_position_removes_group(spark):
    pings = spark.createDataFrame(
        [(1, 9000001, "2026-08-20", None, 1.0), (2, 9000001, "2026-08-20", 5.0, 1.0), (3, 9000002, "2026-08-20", 5.0, 1.0)],
        "ingest_seq BIGINT, imo_number BIGINT, next_port_eta STRING, current_lat DOUBLE, current_lon DOUBLE",
    ).select("*", F.lit("V").alias("vessel_name"), F.lit("RTM").alias("next_port"), F.lit(10.0).alias("speed_knots"))
    assert [r["ingest_seq"] for r in clean.clean_ais(pings, _ports(spark)).collect()] == [3]
