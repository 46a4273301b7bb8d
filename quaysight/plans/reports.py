"""Report, mart and data-test jobs over Gold.

Single-pass reports read Gold lazily in the same plan, so Catalyst prunes it to
the few columns they aggregate. Jobs that read Gold many times (the summary,
the data tests) first cut its lineage with a reliable checkpoint in the shared
checkpoint folder, so the feeds are cleaned and scored once per job.
"""

from __future__ import annotations

import time
from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quaysight import config
from quaysight.operators import marts, quality
from quaysight.operators.risk import GOLD_COLUMNS
from quaysight.sources.tables import table_path
from quaysight.plans.common import Job, gold_frame
from quaysight.session import storage_root

AS_OF = config.DEFAULT_AS_OF
RUN = config.DEFAULT_RUN


def _gold(spark: SparkSession, base_dir: str, as_of: datetime, run: int) -> DataFrame:
    return gold_frame(Job(spark, base_dir).tables, as_of, run)


def materialized_gold(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF, run: int = RUN) -> DataFrame:
    """Gold computed once and checkpointed (lineage cut) for jobs that read it repeatedly."""
    storage_root(spark)
    return _gold(spark, base_dir, as_of, run).checkpoint(eager=True)


def fleet_kpis(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return marts.fleet_kpis(_gold(spark, base_dir, as_of, RUN))


def lane_summary(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return marts.lane_summary(_gold(spark, base_dir, as_of, RUN))


def lease_summary(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return marts.lease_summary(_gold(spark, base_dir, as_of, RUN))


def top_priority(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return marts.top_priority(_gold(spark, base_dir, as_of, RUN))


def summary_document(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF, run: int = RUN) -> DataFrame:
    """The nested run summary, also written as one JSON document for the run."""
    job = Job(spark, base_dir)
    doc = marts.summary_document(materialized_gold(spark, base_dir, as_of, run), as_of, run)
    path = job.lake.write(doc.coalesce(1), f"gold/summary/run={run}", fmt="json")
    return spark.read.schema(doc.schema).json(path)


def lane_pivot(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return marts.lane_pivot(_gold(spark, base_dir, as_of, RUN))


def lease_pivot(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return marts.lease_pivot(_gold(spark, base_dir, as_of, RUN))


def priority_segments(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return marts.priority_segments(_gold(spark, base_dir, as_of, RUN))


def status_tally(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return marts.status_tally(_gold(spark, base_dir, as_of, RUN))


def lane_recommendation(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return marts.lane_recommendation(_gold(spark, base_dir, as_of, RUN))


def stage_containers(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return marts.stage_containers(_gold(spark, base_dir, as_of, RUN))


def lane_performance(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Lane performance mart, written as a mart table."""
    job = Job(spark, base_dir)
    mart = marts.lane_performance(marts.stage_containers(_gold(spark, base_dir, as_of, RUN)))
    path = job.lake.write(mart, "marts/lane_performance")
    return spark.read.parquet(path).orderBy(F.col("pct_critical").desc(), F.col("trade_lane"))


def triage_worklist(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Container triage list, written as a mart table."""
    job = Job(spark, base_dir)
    mart = marts.stage_containers(_gold(spark, base_dir, as_of, RUN)).select(*marts.TRIAGE_COLUMNS)
    path = job.lake.write(mart, "marts/container_status")
    return marts.triage_worklist(spark.read.parquet(path))


def search_fleet(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF, status: str | None = None,
                 lane: str | None = None, q: str | None = None) -> DataFrame:
    return marts.search_fleet(_gold(spark, base_dir, as_of, RUN), status, lane, q)


def status_report(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF, status: str | None = None) -> DataFrame:
    return marts.status_report(_gold(spark, base_dir, as_of, RUN), status)


# ---------------------------------------------------------------- data tests
def _models(spark: SparkSession, gold: DataFrame) -> dict[str, DataFrame]:
    stg = marts.stage_containers(gold)
    return {
        "stg": stg,
        "lane": marts.lane_performance(stg),
        "status": stg.select(*marts.TRIAGE_COLUMNS),
        "lane_dim": quality.lane_dimension(spark),
    }


def check_not_null(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return quality.check_not_null(_models(spark, materialized_gold(spark, base_dir, as_of)))


def check_unique(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return quality.check_unique(_models(spark, materialized_gold(spark, base_dir, as_of)))


def check_accepted_values(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return quality.check_accepted_values(_models(spark, materialized_gold(spark, base_dir, as_of)))


def check_relationships(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    models = _models(spark, materialized_gold(spark, base_dir, as_of))
    return quality.check_relationships(models, quality.lane_dimension(spark))


def check_feed_contract(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violating feed rows by rule, also written to a quarantine table.

    Raises FeedContractError if a feed's files lack a required column.
    """
    job = Job(spark, base_dir)
    t = job.tables
    for feed, table in (("events", "terminal_events"), ("contracts", "lease_contracts"), ("ais", "ais_pings")):
        quality.require_columns(feed, spark.read.parquet(table_path(base_dir, table)))
    bad = quality.check_feed_contract(t.terminal_events, t.lease_contracts, t.ais_pings)
    path = job.lake.write(bad, "quarantine/feed_contract")
    return spark.read.parquet(path)


def mart_build(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF, run: int = RUN) -> DataFrame:
    """Write the staging view and both marts from Gold, then run the 20 mart tests on what was written."""
    job = Job(spark, base_dir)
    gold = materialized_gold(spark, base_dir, as_of, run)
    stg_path = job.lake.write(marts.stage_containers(gold), "marts/stg_containers")
    stg = spark.read.parquet(stg_path)
    lane_path = job.lake.write(marts.lane_performance(stg), "marts/lane_performance")
    status_path = job.lake.write(stg.select(*marts.TRIAGE_COLUMNS), "marts/container_status")
    models = {"stg": stg, "lane": spark.read.parquet(lane_path), "status": spark.read.parquet(status_path)}
    return quality.mart_test_results(models)


# ---------------------------------------------------------------- run audit
def run_manifest(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF, run: int = RUN,
                 environment: str = config.DEFAULT_ENVIRONMENT) -> DataFrame:
    """Score and write Gold, counting rows and statuses on the write itself, and write the manifest beside it."""
    started = time.monotonic()
    job = Job(spark, base_dir)
    gold = gold_frame(job.tables, as_of, run).select(*GOLD_COLUMNS)
    obs = Observation("gold_write")
    status = F.col("action_status")
    observed = gold.observe(
        obs,
        F.count(F.lit(1)).alias("gold_rows"),
        F.count_if(status == "Critical").alias("critical"),
        F.count_if(status == "Warning").alias("warning"),
        F.count_if(status == "Safe").alias("safe"),
    )
    job.lake.write(observed, f"gold/containers_run={run}")
    m = obs.get
    duration = time.monotonic() - started
    manifest = spark.createDataFrame(
        [(run, as_of, environment, m["gold_rows"], m["critical"], m["warning"], m["safe"], sorted(job.tables.read), duration)],
        "run_id INT, run_ts TIMESTAMP, environment STRING, gold_rows BIGINT, critical BIGINT, warning BIGINT, "
        "safe BIGINT, inputs ARRAY<STRING>, duration_s DOUBLE",
    )
    path = job.lake.write(manifest.coalesce(1), f"gold/manifest_run={run}", fmt="json")
    return spark.read.schema(manifest.schema).json(path)
