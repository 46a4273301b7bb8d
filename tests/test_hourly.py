"""State carries on from run to run: no alert, case or snapshot is lost or doubled, whatever breaks off or is repeated."""

import uuid
from collections import Counter
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from quaysight.operators import history as snapshots
from quaysight.plans import alerts, history, hourly, scoring, state
from quaysight.plans.common import Job
from quaysight.session import storage_root
from quaysight.sources.book import Book
from quaysight.sources.tables import SCHEMAS

AS_OF, HOUR, DAY = scoring.AS_OF, timedelta(hours=1), timedelta(days=1)


def _rows(df):
    return sorted(map(str, df.collect()))


def test_every_alerted_container_is_in_one_queued_digest(spark, own_copy):
    live = f"{own_copy}/live"
    for name in ("terminal_events", "ais_pings", "voyage_state", "port_codes", "alert_log", "owner_routes", "lease_contracts"):
        rows = spark.read.parquet(f"{own_copy}/{name}.parquet")
        if name == "lease_contracts":
            rows = rows.where(F.pmod(F.xxhash64("container_id"), F.lit(2)) == 0)
        rows.write.parquet(f"{live}/{name}.parquet")
    first = alerts.escalation_alert_run(spark, live)
    sizes = [sum(r.container_count for r in first.collect())]
    late = spark.read.parquet(f"{own_copy}/lease_contracts.parquet").where(F.pmod(F.xxhash64("container_id"), F.lit(2)) == 1)
    late.write.mode("append").parquet(f"{live}/lease_contracts.parquet")
    for at in (AS_OF, AS_OF, AS_OF + 8 * DAY):  # late rows, a repeated run, a later clock; all with one run number
        sizes.append(sum(r.container_count for r in alerts.escalation_alert_run(spark, live, at).collect()))
    assert 0 < sizes[0] < sizes[1] == sizes[2] and sizes[3] > 0
    # Containers that were missing at first have lost their alert state, so more of them are due.
    assert sizes[1] >= sum(r.container_count for r in alerts.owner_digests(spark, own_copy).collect())
    book = Book(Job(spark, live).lake, "alerts")
    queued = Counter((r.container_id, r.alerted_at) for r in book.read("queued").collect())
    marked = {(r.container_id, datetime.fromisoformat(r.last_alert_at).replace(tzinfo=None)) for r in book.read("alert_state").collect()
              if r.last_alert_at and r.last_alert_at >= "2026-08-13"}
    assert set(queued.values()) == {1} and marked <= set(queued)
    assert book.read("digests").agg(F.sum("container_count")).first()[0] == len(queued)
    assert {t for _, t in marked} == {(AS_OF + 8 * DAY).replace(tzinfo=None)}


def test_runs_carry_on_from_one_another(spark, own_copy, monkeypatch):
    times = (AS_OF, AS_OF + HOUR, AS_OF + DAY)

    def broken(*_):
        raise RuntimeError("no alerts today")
    with monkeypatch.context() as m:
        m.setattr(hourly, "queue_alerts", broken)
        with pytest.raises(RuntimeError):
            hourly.hourly_fleet_run(spark, own_copy, times[:1])
    book = hourly.fleet_book(spark, own_copy)
    assert book.read("gold").count() > 0 and book.read("manifest") is None
    found = {r.run: r for r in hourly.hourly_fleet_run(spark, own_copy, times).collect()}
    assert list(sorted(found)) == [1441, 1442, 1443]
    assert _rows(hourly.hourly_fleet_run(spark, own_copy, times)) == sorted(map(str, found.values()))

    tick = state.fleet_state_tick(spark, own_copy).collect()
    closed = {r.container_id for r in tick if r.lifecycle_stage == "COMPLETE"}
    assert closed and found[1441].closed_cases == len(closed) and found[1441].active_cases == len(tick) - len(closed)
    assert found[1442].active_cases + found[1442].closed_cases == found[1441].active_cases
    digests = alerts.owner_digests(spark, own_copy).collect()
    assert found[1441].alerts_queued <= sum(r.container_count for r in digests)  # closed cases raise none
    assert all(r.critical + r.warning + r.safe == r.gold_rows for r in found.values())

    book = hourly.fleet_book(spark, own_copy)
    ledger = {r.container_id: r.status for r in book.read("ledger").collect()}
    assert all(ledger[c] == "resolved" for c in closed)
    assert not closed & {r.container_id for r in book.read("gold").collect()}
    journeys = {r.container_id: r for r in hourly.fleet_journeys(spark, own_copy).collect()}
    assert all(journeys[c].recent[-1].stage == "COMPLETE" and journeys[c].recent[-1].run == 1441 for c in closed)
    assert set(Counter(r.container_id for r in book.read("queued").collect()).values()) == {1}


def test_ticks_start_from_the_last_one(spark, own_copy):
    first = state.fleet_state_tick(spark, own_copy, AS_OF, 1441)
    again = state.fleet_state_tick(spark, own_copy, AS_OF, 1441)
    assert _rows(first) == _rows(again)
    second = state.fleet_state_tick(spark, own_copy, AS_OF + HOUR, 1442)
    steps = state.state_catch_up(spark, own_copy, AS_OF + HOUR, AS_OF - HOUR).where("completed_at is null or completed_at > timestamp'2026-08-13'")
    assert _rows(second.select("container_id", "lifecycle_stage", "penalty_accrued_usd")) == _rows(steps.select("container_id", "lifecycle_stage", "penalty_accrued_usd"))
    closed = state.close_cases(spark, own_copy)
    ledger = Book(Job(spark, own_copy).lake, "closing").read("ledger")
    assert closed.count() > 0 and closed.join(ledger.where("status = 'resolved'"), "container_id").count() == closed.count()


def test_retention_writes_only_days_that_lose_rows(spark):
    at = datetime(2026, 3, 31, 12, tzinfo=timezone.utc)
    made = [(c, at - timedelta(hours=h), 10_000 - h) for h in range(0, 24 * 33, 3) for c in "AB"]
    made += [("B", at - timedelta(days=20, hours=h % 9), 9_500 - h // 50) for h in range(600)]  # many rows, some of them equal
    rows = spark.createDataFrame(made, "container_id string, ts timestamp, run int")
    rows = spark.createDataFrame([], SCHEMAS["container_history"]).unionByName(rows, allowMissingColumns=True)
    folder = f"{storage_root(spark)}/retention-{uuid.uuid4().hex}"
    rows.coalesce(1).write.parquet(f"{folder}/container_history.parquet")
    key = lambda df: sorted((r.container_id, r.run, r.ts) for r in df.collect())
    assert key(history.retain_history(spark, folder, at)) == key(snapshots.retain_history(rows, at))
    before = Book(Job(spark, folder).lake, "retained").tables
    later = at + timedelta(days=2)
    assert key(history.retain_history(spark, folder, later)) == key(snapshots.retain_history(rows, later))
    after = Book(Job(spark, folder).lake, "retained").tables
    edge = f"{history.SNAPSHOTS}/{(later - timedelta(days=30)).date()}"
    assert set(before) > set(after) and {d for d in after if after[d] != before[d]} == {edge}
    assert key(history.retain_history(spark, folder, at)) == key(snapshots.retain_history(rows, at))


def test_retention_reads_only_days_again_that_lose_rows(spark, monkeypatch):
    at = datetime(2026, 3, 31, 12, tzinfo=timezone.utc)
    made = [(c, at - timedelta(hours=h), 10_000 - h) for h in range(0, 24 * 33, 6) for c in ("A", None)]
    made += [("B", at - timedelta(days=10), 9_000)] * 800  # more than are kept of a container, all equal
    rows = spark.createDataFrame([], SCHEMAS["container_history"]).unionByName(
        spark.createDataFrame(made, "container_id string, ts timestamp, run int"), allowMissingColumns=True)
    folder = f"{storage_root(spark)}/retention-{uuid.uuid4().hex}"
    rows.write.parquet(f"{folder}/container_history.parquet")
    again, within_cuts = [], snapshots.within_cuts

    def read(rows, cuts):
        again.append({f.split("snap_date=")[1][:10] for f in rows.inputFiles()})
        return within_cuts(rows, cuts)
    monkeypatch.setattr(snapshots, "within_cuts", read)
    assert _rows(history.retain_history(spark, folder, at)) == _rows(snapshots.retain_history(rows, at))
    assert again == [{str((at - timedelta(days=d)).date()) for d in (10, 30)}]
    book = Book(Job(spark, folder).lake, "retained")
    assert history.retain_days(book, at) == (0, book.read_parts(history.SNAPSHOTS).count())
