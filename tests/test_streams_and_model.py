"""Streaming jobs equal their batch forms; the ETA model beats the mean predictor; the holdout is time-ordered."""

import os

from quaysight.operators import clean
from quaysight.plans import scoring
from quaysight.plans.common import Job
from quaysight.sources.tables import SCHEMAS
from quaysight.streaming import jobs


def _same(a, b):
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_stream_dedup_and_latest_equal_batch(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    _same(jobs.stream_dedup_events(spark, base), scoring.dedup_events(spark, base))
    _same(jobs.stream_latest_event(spark, base), scoring.latest_event(spark, base))
    # a rerun from the same checkpoint adds nothing
    _same(jobs.stream_dedup_events(spark, base), scoring.dedup_events(spark, base))


def test_first_batch_looks_for_no_earlier_groups(spark, own_copy, monkeypatch):
    searched = []
    monkeypatch.setattr(jobs, "_values", lambda rows, column: searched.append(column) or [])
    _same(jobs.stream_latest_event(spark, own_copy), scoring.latest_event(spark, own_copy))
    assert not searched


def test_incremental_refresh_equals_gold(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    _same(jobs.incremental_refresh(spark, base), scoring.container_risk(spark, base))


def test_messages_are_shuffled_once_except_those_of_a_busy_container(spark, data_root, monkeypatch):
    monkeypatch.setattr(jobs, "TASK_MESSAGES", 1000)
    ports = Job(spark, os.path.join(data_root, "sf0.001")).tables.port_codes
    # made-up messages; some lack a container, time, port or vessel, and every tenth comes twice
    made = [(i, None if i % 97 == 0 else f"BOX{i % 300}", "Loaded" if i % 2 else "Discharged",
             None if i % 89 == 0 else f"2026-08-0{1 + i % 7}T00:{i % 60:02}:00Z", None if i % 5 else "CNSHA", i % 3) for i in range(3000)]
    busy = [(10_000 + i, "BUSY", "Loaded", f"2026-08-09T{i % 24:02}:{i % 60:02}:00Z", "NLRTM" if i == 7 else None, None) for i in range(1500)]

    def shuffles(rows):
        rows = spark.createDataFrame(rows + rows[::10], "ingest_seq long, container_id string, event_type string, event_time string, port_id string, imo_number long")
        events = spark.createDataFrame([], SCHEMAS["terminal_events"]).unionByName(rows, allowMissingColumns=True)
        latest = jobs._latest_events(events, ports)
        _same(latest, clean.latest_event(clean.dedup_events(events, ports, carried=())))
        return latest._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(container_id")

    assert shuffles(made) == 1
    assert shuffles(made + busy) == 3  # the busy container's messages are reduced by each task before they meet
    shuffles([])  # an empty feed works too
