"""History and journey jobs over container snapshots."""

from __future__ import annotations

import time
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quaysight import config
from quaysight.functions.times import as_of_literal
from quaysight.operators import history
from quaysight.operators.voyage import HISTORY_COLUMNS
from quaysight.plans.common import Job, fingerprint, gold_frame, log
from quaysight.session import storage_root
from quaysight.sources.book import Book

AS_OF = config.DEFAULT_AS_OF
RUN = config.DEFAULT_RUN
APPENDED = "history/appended_snapshots"
SNAPSHOTS = "snapshots"


def append_snapshots(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF, run: int = RUN) -> DataFrame:
    return history.append_snapshots(gold_frame(Job(spark, base_dir).tables, as_of, run), as_of, run)


def _retained_with_counts(job: Job, rows: DataFrame, as_of: datetime, appended: int) -> DataFrame:
    """Apply retention, log how many rows were appended and pruned and how many containers are tracked."""
    obs_in, obs_out = Observation("history_in"), Observation("history_kept")
    counted = rows.observe(obs_in, F.count(F.lit(1)).alias("rows"))
    kept = history.retain_history(counted, as_of).observe(obs_out, F.count(F.lit(1)).alias("rows"))
    storage_root(job.spark)
    kept = kept.checkpoint(eager=True)
    log.info("history appended=%s pruned=%s tracked=%s", appended, obs_in.get["rows"] - obs_out.get["rows"],
             kept.select("container_id").distinct().count())
    return kept.select(*HISTORY_COLUMNS)


def retain_days(book: Book, as_of: datetime) -> tuple[int, int]:
    """Apply retention to a history kept by date; returns how many rows went and how many stay.

    Whole days before the limit are left out unread. The others are counted in one pass, and only days that lose rows
    are read and written again.
    """
    rules = config.SETTINGS.history
    since = as_of - timedelta(days=rules.retention_days)
    old = [d for d in book.parts(SNAPSHOTS) if d < str(since.date())]
    gone = book.read_parts(SNAPSHOTS, old).count() if old else 0
    for day in old:
        del book.tables[f"{SNAPSHOTS}/{day}"]
    rows = book.read_parts(SNAPSHOTS)
    if rows is None:
        return gone, 0
    in_time = F.col("ts") >= as_of_literal(since)
    storage_root(rows.sparkSession)
    cuts = history.retention_cuts(rows.where(in_time), rules.max_snapshots).checkpoint(eager=True)
    before, after = history.retained_by_day(rows, cuts, in_time)
    changed = [d for d in before if after[d] < before[d]]
    if changed:
        again = history.within_cuts(book.read_parts(SNAPSHOTS, changed).where(in_time), cuts)
        for day in changed:
            del book.tables[f"{SNAPSHOTS}/{day}"]
        book.write_parts(again.withColumn("snap_date", F.to_date("ts")), SNAPSHOTS, "snap_date")
    return gone + sum(before.values()) - sum(after.values()), sum(after.values())


def add_snapshots(book: Book, rows: DataFrame) -> None:
    book.write_parts(rows.where("ts is not null").select(*HISTORY_COLUMNS).withColumn("snap_date", F.to_date("ts")), SNAPSHOTS, "snap_date", add=True)


def retain_history(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """The retained history. It is kept by date, and a later run writes only dates again from which rows go.

    Another history, or a time before the last run's, starts from the input table.
    """
    job = Job(spark, base_dir)
    book = Book(job.lake, "retained")
    source = fingerprint(job.tables.container_history)
    if book.facts.get("source") != source or book.facts["as_of"] > as_of.isoformat():
        book.tables = {}
        add_snapshots(book, job.tables.container_history)
    pruned, _ = retain_days(book, as_of)
    book.commit(source=source, as_of=as_of.isoformat())
    kept = book.read_parts(SNAPSHOTS)
    kept = kept if kept is not None else job.tables.container_history.limit(0)
    log.info("history pruned=%s tracked=%s", pruned, kept.select("container_id").distinct().count())
    return kept.select(*HISTORY_COLUMNS)


def appended_history(job: Job) -> DataFrame:
    """Snapshots that earlier and current runs appended; of a run that was repeated, its last attempt."""
    rows = job.lake.read_partitioned(APPENDED)
    last = rows.groupBy("run_id").agg(F.max("attempt").alias("attempt"))
    return rows.join(last, ["run_id", "attempt"]).select(*HISTORY_COLUMNS)


def history_maintenance(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF, run: int = RUN) -> DataFrame:
    """Append this run's snapshots (replacing any earlier attempt of the run), then apply retention.

    Appended rows stay in the history table, partitioned by date, run and attempt; retention is applied to
    what is read, so no earlier run's rows are ever rewritten.
    """
    job = Job(spark, base_dir)
    t = job.tables
    obs = Observation("appended")
    new = history.append_snapshots(gold_frame(t, as_of, run), as_of, run).observe(obs, F.count(F.lit(1)).alias("rows"))
    job.lake.append_partitions(
        new.withColumns({"snap_date": F.to_date("ts"), "run_id": F.col("run"), "attempt": F.lit(time.time_ns())}),
        APPENDED, ("snap_date", "run_id", "attempt"))
    written = appended_history(job)
    runs = written.select("run").distinct()
    combined = t.container_history.join(runs, "run", "left_anti").select(*HISTORY_COLUMNS).unionByName(written)
    return _retained_with_counts(job, combined, as_of, obs.get["rows"])


def active_journeys(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    t = Job(spark, base_dir).tables
    retained = history.retain_history(t.container_history, as_of)
    return history.active_journeys(gold_frame(t, as_of, RUN), retained)


def container_journey(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    t = Job(spark, base_dir).tables
    return history.container_journey(history.retain_history(t.container_history, as_of))


def date_dimension(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.date_dimension(Job(spark, base_dir).tables.container_history)


def buffer_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    return history.buffer_trend(Job(spark, base_dir).tables.container_history)
