"""Trips, port stays, demurrage, empties, lanes and desks on small rows with expected values worked out by hand."""

import os
import statistics
from datetime import date, datetime, timezone
from decimal import Decimal

import numpy as np
import pytest

from quaysight.operators import planning, trips
from quaysight.plans import planning as jobs

AS_OF = datetime(2026, 8, 13, tzinfo=timezone.utc)
PORTS = "code string, label string, surplus boolean"


def at(day, hour=0, month=7):
    return datetime(2026, month, day, hour, tzinfo=timezone.utc)


def found(df, *columns):
    return sorted((tuple(r[c] for c in columns) for r in df.collect()), key=str)


@pytest.fixture
def seen(spark):
    rows = [("A", "Gate-In", at(1), "P"), ("A", "Loaded", at(2), "P"), ("A", "Loaded", at(3), "X"), ("A", "Discharged", at(12), "Q"),
            ("A", "Gate-Out", at(20), "Q"), ("A", "Gate-In", at(21), "Q"), ("A", "Loaded", at(22), "Q"), ("A", "Discharged", at(25), "P"),
            ("B", "Discharged", at(5), "Q"), ("B", "Customs Hold", at(6), "Q"), ("C", "Loaded", at(4), "P"), ("C", "Gate-In", at(4), "P")]
    events = spark.createDataFrame(rows, "container_id string, event_type string, event_ts timestamp, port_locode string")
    state = spark.createDataFrame([("A", 48), ("B", 10)], "container_id string, transit_hours int")
    return trips.voyage_actuals(events, state)


def test_trips_start_when_milestones_go_back(seen):
    assert found(seen, "container_id", "trip_no", "load_port", "discharge_port", "actual_hours", "deviation_hours") == [
        ("A", 1, "P", "Q", 240.0, None), ("A", 2, "Q", "P", 72.0, 24.0), ("B", 1, None, "Q", None, None), ("C", 1, "P", None, None, None)]


def test_demurrage_is_split_by_month(spark, seen):
    terms = spark.createDataFrame(
        [("A", "c1", at(30), Decimal("10.01")), ("B", "c2", at(31, 12), None), ("C", "c3", at(1), Decimal("5.00")), ("D", "c4", at(1), Decimal("5.00"))],
        "container_id string, contract_id string, lfd_parsed timestamp, per_diem_rate decimal(18,2)")
    got = trips.demurrage_statement(seen, terms, AS_OF)
    assert found(got, "container_id", "month", "chargeable_days", "amount_usd") == [
        ("A", date(2026, 7, 1), 2.0, Decimal("20.02")), ("A", date(2026, 8, 1), 12.0, Decimal("120.12")),
        ("B", date(2026, 7, 1), 0.5, None), ("B", date(2026, 8, 1), 12.0, None)]
    half = trips.demurrage_statement(seen.where("container_id = 'A'"), terms, at(30, 12))
    assert found(half, "amount_usd") == [(Decimal("5.01"),)]  # 5.005 away from zero


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_port_stays_match_sorted_lists(spark, data_root, folder):
    base = os.path.join(data_root, folder)
    lengths = {}
    for r in trips.port_stays(jobs.voyage_actuals(spark, base)).collect():
        lengths.setdefault((r["port"], r["stay"]), []).append(r["micros"] / 3.6e9)
    got = jobs.port_dwell_report(spark, base).collect()
    assert len(got) == len(lengths) > 0
    for r in got:
        hours = lengths[r["port"], r["stay"]]
        assert r["stays"] == len(hours)
        assert np.allclose([r["mean_hours"], r["median_hours"], r["p90_hours"]],
                           [statistics.fmean(hours), statistics.median(hours), np.percentile(hours, 90)])


def test_reposition_plan_counts_every_box_once(spark):
    boxes = spark.createDataFrame(
        [("AT_SEA", "P", "One-Way", 48, 10, 24.0), ("AT_SEA", "P", None, 10, 10, 24.0), ("GATE_IN", "P", "Long-Term", 24, 10, 12.0),
         ("GATE_IN", "Q", "One-Way", 24, 10, 10.0), ("AT_SEA", None, "One-Way", None, 10, 1.0), ("OVERDUE", "P", "One-Way", 1, 1, 1.0)],
        "lifecycle_stage string, dest_locode string, lease_type string, transit_hours int, gate_in_hours int, stage_hours_elapsed double")
    ports = spark.createDataFrame([("P", "Port", True), ("Q", "Quay", False)], PORTS)
    assert found(planning.reposition_plan(boxes, ports, AS_OF), "dest_locode", "arrival_date", "containers", "one_way_match",
                 "reposition_empty", "await_demand") == [
        ("P", date(2026, 8, 13), 1, 0, 1, 0), ("P", date(2026, 8, 14), 2, 1, 1, 0), ("Q", date(2026, 8, 14), 1, 0, 0, 1), (None, None, 1, 0, 0, 1)]


@pytest.fixture
def snapshots(spark):
    rows = [("A", at(1, 1), 1, "AT_SEA", 9.0, "Safe", 5.0), ("A", at(1, 2), 2, "OVERDUE", -1.0, "Critical", 30.0),
            ("A", at(1, 2), 2, "OVERDUE", -1.0, "Critical", 30.0), ("B", at(1, 2), 2, "IN_FREE_DAYS", 3.0, "Safe", None),
            ("C", at(1, 2), 2, "OVERDUE", -2.0, None, 7.0), ("D", at(1, 1), 1, "OVERDUE", -9.0, "Critical", 1.0), ("D", at(1, 2), 2, "COMPLETE", -9.0, "Resolved", 1.0)]
    return spark.createDataFrame(rows, "container_id string, ts timestamp, run int, stage string, dtl double, status string, burn double")


@pytest.fixture
def terms(spark):
    contracts = spark.createDataFrame([("A", "L1", Decimal("10.00")), ("B", None, None)], "container_id string, trade_lane string, per_diem_rate decimal(18,2)")
    state = spark.createDataFrame([("A", "L9", Decimal("1.00")), ("B", "L1", Decimal("2.00"))], contracts.schema)
    return planning.lane_and_rate(contracts, state)


def test_lane_exposure_takes_the_last_snapshots_of_a_day(snapshots, terms):
    got = planning.lane_exposure_trend(snapshots, terms)
    assert found(got, "trade_lane", "containers", "unrated", "exposure_7d_usd", "burn_usd") == [
        ("L1", 2, 0, 100.0 + 8.0, 30.0), (None, 1, 1, 7.0, 7.0)]


def test_every_overdue_box_has_one_desk(spark, snapshots, terms):
    routes = spark.createDataFrame([("lane", "L1", "Ann", None), ("lane", "L1", "Ann", None), ("container", "D", "Dan", "d@x.org")],
                                   "scope string, route_key string, owner_name string, owner_email string")
    assert found(planning.owner_workload(snapshots, terms, routes), "run", "owner_name", "overdue_containers", "burn_usd") == [
        (1, "Dan", 1, 1.0), (2, "Ann", 1, 30.0), (2, None, 1, 7.0)]
