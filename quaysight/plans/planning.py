"""Jobs for finance, port and equipment planning: trips, port stays, demurrage, empties, lanes and desks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quaysight import config
from quaysight.operators import planning, trips, voyage
from quaysight.operators.clean import clean_contracts, dedup_events
from quaysight.plans.common import Job
from quaysight.sources.tables import Tables

AS_OF = config.DEFAULT_AS_OF


def _trips(t: Tables) -> DataFrame:
    return trips.voyage_actuals(dedup_events(t.terminal_events, t.port_codes, carried=()), t.voyage_state)


def _terms(t: Tables) -> DataFrame:
    return planning.lane_and_rate(clean_contracts(t.lease_contracts, t.port_codes), t.voyage_state)


def voyage_actuals(spark: SparkSession, base_dir: str) -> DataFrame:
    return _trips(Job(spark, base_dir).tables)


def port_dwell_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stays per port; the trips are written once, as the report reads them twice."""
    job = Job(spark, base_dir)
    written = spark.read.parquet(job.lake.write(_trips(job.tables), "planning/trips"))
    return trips.port_dwell_report(written, job.tables.port_codes)


def demurrage_statement(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    t = Job(spark, base_dir).tables
    return trips.demurrage_statement(_trips(t), clean_contracts(t.lease_contracts, t.port_codes), as_of)


def reposition_plan(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    t = Job(spark, base_dir).tables
    return planning.reposition_plan(voyage.scheduled_stage(voyage.active(t.voyage_state), as_of), t.port_codes, as_of)


def lane_exposure_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Job(spark, base_dir).tables
    return planning.lane_exposure_trend(t.container_history, _terms(t))


def owner_workload(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Job(spark, base_dir).tables
    return planning.owner_workload(t.container_history, _terms(t), t.owner_routes)
