"""Escalation alert jobs.

The alert state is a keyed table. The hourly run reads the last committed state (or the landed alert log
on the first run) and commits the new state together with the alerts and digests that it stands for.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quaysight import config
from quaysight.operators import alerts
from quaysight.plans.common import Job, gold_frame, log
from quaysight.session import storage_root
from quaysight.sources.book import Book

AS_OF = config.DEFAULT_AS_OF
RUN = config.DEFAULT_RUN


def _gold(job: Job, as_of: datetime) -> DataFrame:
    return gold_frame(job.tables, as_of, RUN)


def _overdue_gold(job: Job, as_of: datetime) -> DataFrame:
    """The Gold rows that alerts are about, scored once for all steps that read them."""
    storage_root(job.spark)
    return alerts.overdue(_gold(job, as_of)).checkpoint(eager=True)


def clear_resolved_alerts(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    job = Job(spark, base_dir)
    state = job.tables.alert_log
    obs = Observation("alert_state_in")
    kept = alerts.clear_resolved_alerts(_gold(job, as_of), state.observe(obs, F.count(F.lit(1)).alias("rows")))
    storage_root(spark)
    kept = kept.checkpoint(eager=True)
    log.info("alerts cleared=%s", obs.get["rows"] - kept.count())
    return kept


def escalations_due(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    job = Job(spark, base_dir)
    gold = _overdue_gold(job, as_of)
    state = alerts.clear_resolved_alerts(gold, job.tables.alert_log)
    return alerts.escalations_due(gold, state, as_of)


def route_owners(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    job = Job(spark, base_dir)
    due = escalations_due(spark, base_dir, as_of)
    return alerts.route_owners(due, job.tables.owner_routes).select("container_id", "owner_scope", "owner_name", "owner_email")


def _routed(job: Job, as_of: datetime, state: DataFrame) -> tuple[DataFrame, DataFrame]:
    gold = _overdue_gold(job, as_of)
    cleared = alerts.clear_resolved_alerts(gold, state)
    due = alerts.escalations_due(gold, cleared, as_of)
    return cleared, alerts.route_owners(due, job.tables.owner_routes)


def owner_digests(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    job = Job(spark, base_dir)
    storage_root(spark)
    _, routed = _routed(job, as_of, job.tables.alert_log)
    return spark.read.parquet(job.lake.write(alerts.owner_digests(routed.checkpoint(eager=True)), "alerts/digests"))


def update_alert_state(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    job = Job(spark, base_dir)
    cleared, routed = _routed(job, as_of, job.tables.alert_log)
    return spark.read.parquet(job.lake.write(alerts.update_alert_state(cleared, routed, as_of), "alerts/updated_log"))


def queue_alerts(book: Book, gold: DataFrame, state: DataFrame, routes: DataFrame, as_of: datetime, run: int) -> DataFrame:
    """Queue an alert for every container that is due and take it into the alert state; returns what was queued.

    `queued` has one row for each container and alert. The digests and the alert state are both derived from
    the rows written there, and all three take effect with the book's next page. So each container
    marked as alerted is in exactly one digest.
    """
    overdue = book.write(alerts.overdue(gold), "overdue")
    cleared = alerts.clear_resolved_alerts(overdue, state)
    due = alerts.route_owners(alerts.escalations_due(overdue, cleared, as_of), routes)
    of_run = {"alerted_at": F.lit(as_of).cast("timestamp"), "run_id": F.lit(run), "digest": F.lit(uuid.uuid4().hex)}
    queued = book.write(due.withColumns(of_run), "queued", add=True)
    book.write(alerts.owner_digests(queued).withColumns(of_run), "digests", add=True)
    book.write(alerts.update_alert_state(cleared, queued, as_of), "alert_state")
    return queued


def escalation_alert_run(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF, run: int = RUN) -> DataFrame:
    """Clear, find, route and queue; returns what is queued for as_of, one digest per owner.

    A repeated run finds its containers alerted already and queues only what later data adds.
    """
    job = Job(spark, base_dir)
    book = Book(job.lake, "alerts")
    state = book.read("alert_state")
    queue_alerts(book, _gold(job, as_of), job.tables.alert_log if state is None else state, job.tables.owner_routes, as_of, run)
    book.commit(as_of=as_of.isoformat())
    return alerts.owner_digests(book.read("queued").where(F.col("alerted_at") == F.lit(as_of)))
