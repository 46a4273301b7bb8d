"""The whole hourly run, from feeds to risk table, history, alerts and manifest.

Each run carries on from the voyage state, case ledger, history and alert state that the last one left in the
fleet's book. It commits twice: once the fleet is scored, and once its alerts are queued. If alerting fails, the
scored run stands, and the next call queues its alerts before it goes on.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quaysight import config
from quaysight.operators import history, marts, voyage
from quaysight.operators.joins import join_voyage_state, label_dimensions
from quaysight.operators.risk import GOLD_COLUMNS, score_containers
from quaysight.plans.alerts import queue_alerts
from quaysight.plans.common import Job, silver_frame
from quaysight.plans.history import SNAPSHOTS, add_snapshots, retain_days
from quaysight.plans.state import advance
from quaysight.sources.book import Book

FIRST = config.DEFAULT_AS_OF
RUN_TIMES = (FIRST, FIRST + timedelta(hours=1), FIRST + timedelta(days=1))
MANIFEST = ("run INT, run_ts TIMESTAMP, active_cases BIGINT, closed_cases BIGINT, gold_rows BIGINT, critical BIGINT, "
            "warning BIGINT, safe BIGINT, alerts_queued BIGINT, digests BIGINT, history_rows BIGINT")


def fleet_book(spark: SparkSession, base_dir: str) -> Book:
    """What the hourly runs keep: voyage_state, ledger, gold, summary, alert_state, queued, digests, manifest, and snapshots by day."""
    return Book(Job(spark, base_dir).lake, "fleet")


def hourly_fleet_run(spark: SparkSession, base_dir: str, run_times: tuple[datetime, ...] = RUN_TIMES) -> DataFrame:
    """Do the runs of these times, earliest first, that haven't been done; returns a row for each of them.

    A run that is finished isn't repeated, and a time before the last finished run can't be caught up, as that would
    change what later runs started from.
    """
    job, book = Job(spark, base_dir), fleet_book(spark, base_dir)
    silver = None
    for at in sorted(run_times):
        last, name = book.facts.get("scored", ""), at.isoformat()
        if name > last:
            if silver is None:
                silver = spark.read.parquet(job.lake.write(silver_frame(job.tables), "fleet/silver"))
            _score(job, book, silver, at)
        if name >= last and book.facts.get("alerted", "") < name:
            _alert(job, book, at)
    return book.read("manifest").where(F.col("run_ts").isin(list(run_times)))


def _score(job: Job, book: Book, silver: DataFrame, at: datetime) -> None:
    """Tick the voyage state, score what is open, and keep the history."""
    t = job.tables
    if "run" not in book.facts:
        add_snapshots(book, t.container_history)
        run = (t.container_history.agg(F.max("run")).first()[0] or 0) + 1
    else:
        run = book.facts["run"] + 1
    ticked = advance(book, t, at, run)
    closed = book.read("ledger").where("status = 'resolved'")
    open_ = label_dimensions(join_voyage_state(silver.join(closed, "container_id", "left_anti"), ticked), t.port_codes)
    counts, status = Observation(), F.col("action_status")
    gold = book.write(score_containers(open_, at, run).select(*GOLD_COLUMNS).observe(
        counts, F.count(F.lit(1)).alias("gold_rows"), *(F.count_if(status == s).alias(s.lower()) for s in ("Critical", "Warning", "Safe"))), "gold")
    book.write(marts.summary_document(gold, at, run), "summary")
    add_snapshots(book, history.append_snapshots(gold, at, run))
    _, kept = retain_days(book, at)
    cases = ticked.agg(F.count_if(~F.col("_closed_now")).alias("active_cases"), F.count_if("_closed_now").alias("closed_cases")).first()
    book.commit(scored=at.isoformat(), run=run, counts=counts.get | cases.asDict() | {"history_rows": kept})


def _alert(job: Job, book: Book, at: datetime) -> None:
    """Queue the alerts of the scored run and write its manifest."""
    state, run = book.read("alert_state"), book.facts["run"]
    queued = queue_alerts(book, book.read("gold"), job.tables.alert_log if state is None else state, job.tables.owner_routes, at, run)
    owner = F.coalesce("owner_email", F.lit(config.SETTINGS.alerts.unrouted))
    found = queued.agg(F.count("*").alias("alerts_queued"), F.count_distinct(owner).alias("digests")).first()
    row = {"run": run, "run_ts": at, **book.facts["counts"], **found.asDict()}
    manifest = job.spark.createDataFrame([], MANIFEST)
    book.write(job.spark.createDataFrame([tuple(row[c] for c in manifest.columns)], MANIFEST), "manifest", add=True)
    book.commit(alerted=at.isoformat())


def fleet_journeys(spark: SparkSession, base_dir: str) -> DataFrame:
    """The journey of each container in the history that the hourly runs keep; a closed case ends with its closing snapshot."""
    rows = fleet_book(spark, base_dir).read_parts(SNAPSHOTS)
    if rows is None:
        raise ValueError("no hourly run has been done on this folder")
    return history.container_journey(rows.select(*voyage.HISTORY_COLUMNS))
