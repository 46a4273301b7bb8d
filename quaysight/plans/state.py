"""Voyage state jobs: the hourly tick, its ledger and closure history, and catch-up.

A tick reads the snapshot that the last one committed and writes the next one to a new folder. The ledger and
the closing snapshots are written next, and one page of the run's book, which readers go by, names all three.
"""

from __future__ import annotations

import hashlib
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaysight import config
from quaysight.functions.times import as_of_literal
from quaysight.operators import voyage
from quaysight.plans.common import Job, fingerprint
from quaysight.plans.history import add_snapshots
from quaysight.sources.book import Book
from quaysight.sources.tables import Tables

AS_OF = config.DEFAULT_AS_OF
RUN = config.DEFAULT_RUN


def _tables(spark: SparkSession, base_dir: str):
    return Job(spark, base_dir).tables


def scheduled_stage(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    t = _tables(spark, base_dir)
    return voyage.scheduled_stage(voyage.active(t.voyage_state), as_of).select(
        "container_id", "lifecycle_stage", "stage_hours_elapsed", "total_hours_elapsed")


def accrue_penalty(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    t = _tables(spark, base_dir)
    staged = voyage.scheduled_stage(voyage.active(t.voyage_state), as_of)
    return voyage.accrue_penalty(staged, as_of).select("container_id", "lifecycle_stage", "penalty_accrued_usd")


def advance(book: Book, tables: Tables, as_of: datetime, run: int, step=voyage.tick) -> DataFrame:
    """Take all open cases to as_of; returns them, those closed now marked by `_closed_now`.

    The first run starts from the input tables, each later one from what the last one committed. Containers that
    the input holds and the ledger doesn't know yet join. Closed cases are resolved in the ledger, end their journey
    with a closing snapshot, and are not taken up again. Nothing takes effect before the book's next page.
    """
    state, ledger = book.read("voyage_state"), book.read("ledger")
    if ledger is None:
        state, ledger = tables.voyage_state, voyage.ledger_from_state(tables.voyage_state)
    else:
        new = tables.voyage_state.join(ledger, "container_id", "left_anti")
        state = state.select(*voyage.STATE_COLUMNS).unionByName(new.select(*voyage.STATE_COLUMNS))
        ledger = ledger.unionByName(voyage.ledger_from_state(new))
    ticked = book.write(step(state, tables.port_codes, as_of), "voyage_state")
    book.write(voyage.upsert_ledger(ledger, voyage.tick_snapshot(ticked), as_of), "ledger")
    add_snapshots(book, voyage.closure_snapshots(ticked, as_of, run))
    return ticked


def _advanced(job: Job, name: str, as_of: datetime, run: int, step=voyage.tick) -> DataFrame:
    """Advance the state that the job keeps under `name`, or read the result if as_of has been reached on this input.

    A changed input table, or a time before the last run's, starts anew from the input.
    """
    book = Book(job.lake, name)
    source, at = fingerprint(job.tables.voyage_state), as_of.isoformat()
    if book.facts.get("source") != source or book.facts["as_of"] > at:
        book.tables = {}
    elif book.facts["as_of"] == at:
        return book.read("voyage_state")
    ticked = advance(book, job.tables, as_of, run, step)
    book.commit(source=source, as_of=at)
    return ticked


def _close_only(state: DataFrame, port_codes: DataFrame, as_of: datetime) -> DataFrame:
    accrued = voyage.accrue_penalty(voyage.scheduled_stage(voyage.active(state), as_of), as_of)
    return voyage.close_cases(accrued, as_of).withColumn("last_updated", as_of_literal(as_of))


def close_cases(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF, run: int = RUN) -> DataFrame:
    """Cases closed at as_of; they leave the active state, are resolved in the ledger and end their journey."""
    cases = _advanced(Job(spark, base_dir), "closing", as_of, run, _close_only)
    return cases.where("_closed_now").select("container_id", "lifecycle_stage", "completed_at", "closure_reason", "penalty_accrued_usd")


def estimate_position(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    t = _tables(spark, base_dir)
    staged = voyage.scheduled_stage(voyage.active(t.voyage_state), as_of)
    return voyage.estimate_position(staged, t.port_codes).select("container_id", "current_lat", "current_lon", "current_loc")


def expected_milestone(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return voyage.expected_milestone(_tables(spark, base_dir).voyage_state, as_of)


def ticked_state(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    t = _tables(spark, base_dir)
    return voyage.tick(t.voyage_state, t.port_codes, as_of)


def fleet_state_tick(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF, run: int = RUN) -> DataFrame:
    """Advance every open case to as_of; snapshot, ledger and closing snapshots take effect together."""
    return _advanced(Job(spark, base_dir), "state", as_of, run).select(*voyage.TICK_COLUMNS)


def stage_distribution(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    ticked = ticked_state(spark, base_dir, as_of)
    return voyage.active(ticked).groupBy("lifecycle_stage").agg(F.count(F.lit(1)).alias("containers"))


def upsert_ledger(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    t = _tables(spark, base_dir)
    ticked = voyage.tick_snapshot(voyage.tick(t.voyage_state, t.port_codes, as_of))
    ledger = voyage.upsert_ledger(voyage.ledger_from_state(t.voyage_state), ticked, as_of)
    return spark.read.parquet(Job(spark, base_dir).lake.write(ledger, "ledger/cases"))


def resolved_ledger(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return voyage.resolved_ledger(upsert_ledger(spark, base_dir, as_of))


def closure_snapshots(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF, run: int = RUN) -> DataFrame:
    return voyage.closure_snapshots(ticked_state(spark, base_dir, as_of), as_of, run)


def catch_up_times(start: datetime, as_of: datetime) -> list[datetime]:
    """Hourly run times after `start` up to as_of, then as_of itself if not reached."""
    times, t = [], start + timedelta(hours=1)
    while t <= as_of:
        times.append(t)
        t += timedelta(hours=1)
    if not times or times[-1] < as_of:
        times.append(as_of)
    return times


def state_catch_up(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF, start: datetime | None = None) -> DataFrame:
    """Replay one tick per missed hour up to as_of; each tick's snapshot is committed before the next.

    Ticks are named by their run time and by what the replay started from, so a
    rerun resumes after the last hour that both have in common. Closed containers
    leave the active set and keep their closing row.
    """
    job = Job(spark, base_dir)
    t = job.tables
    state0 = voyage.active(t.voyage_state)
    if start is None:
        row = state0.agg(F.max("last_updated").alias("s")).first()
        start = row["s"] if row and row["s"] else as_of
    if start.tzinfo is None:
        start = start.replace(tzinfo=config.DEFAULT_AS_OF.tzinfo)
    times = catch_up_times(start, as_of)
    source = hashlib.md5(fingerprint(t.voyage_state).encode()).hexdigest()
    prefix = f"state/catch_up/{start.strftime('%Y%m%dT%H%M%S')}-{source}"
    names = [f"{prefix}/tick-{at.strftime('%Y%m%dT%H%M%S')}" for at in times]
    state = state0.select(*voyage.STATE_COLUMNS)
    first = 0
    for i in range(len(times) - 1, -1, -1):
        if job.lake.exists(names[i]):
            state, first = job.lake.read(names[i]), i + 1
            break
    for i in range(first, len(times)):
        closed_before = state.where(F.col("lifecycle_stage") == "COMPLETE")
        nxt = voyage.tick_snapshot(voyage.tick(state, t.port_codes, times[i])).unionByName(closed_before)
        path = job.lake.write(nxt, names[i])
        state = spark.read.parquet(path)
    return state.select(
        "container_id", "lifecycle_stage", "stage_hours_elapsed", "total_hours_elapsed", "penalty_accrued_usd",
        "completed_at", "closure_reason", "current_lat", "current_lon", "last_updated",
    )
