"""Jobs of the cleaning and scoring layers: feed cleaning, Silver, risk rules and Gold.

Each public function takes the Spark session and the folder holding the input
tables and returns a DataFrame; jobs that publish a layer also write it.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quaysight import config
from quaysight.functions import rules
from quaysight.functions.times import as_of_literal
from quaysight.operators import clean
from quaysight.operators.joins import SILVER_COLUMNS, join_vessel_position, join_voyage_state, label_dimensions, merge_silver
from quaysight.operators.risk import GOLD_COLUMNS, priority_order
from quaysight.plans.common import Job, gold_frame, log, silver_frame

AS_OF = config.DEFAULT_AS_OF
RUN = config.DEFAULT_RUN


# ---------------------------------------------------------------- cleaning
def standardize_port(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw port text in the feeds with its standard code and occurrence count."""
    t = Job(spark, base_dir).tables
    sources = [
        t.terminal_events.select(F.col("port_id").alias("raw_port")),
        t.lease_contracts.select(F.col("origin_port").alias("raw_port")),
        t.lease_contracts.select(F.col("destination_port").alias("raw_port")),
        t.ais_pings.select(F.col("next_port").alias("raw_port")),
        t.port_reports.select(F.col("port_code").alias("raw_port")),
    ]
    return clean.raw_port_frequencies(sources, t.port_codes)


def parse_feed_timestamps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feed time text with its parsed UTC timestamp (null when invalid)."""
    t = Job(spark, base_dir).tables
    return clean.parse_feed_timestamps(
        {"terminal_events": t.terminal_events, "ais_pings": t.ais_pings, "lease_contracts": t.lease_contracts}
    )


def clean_ais(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Job(spark, base_dir).tables
    return clean.clean_ais(t.ais_pings, t.port_codes)


def dedup_events(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Job(spark, base_dir).tables
    return clean.dedup_events(t.terminal_events, t.port_codes)


def latest_event(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Job(spark, base_dir).tables
    return clean.latest_event(clean.dedup_events(t.terminal_events, t.port_codes))


def clean_contracts(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Job(spark, base_dir).tables
    return clean.clean_contracts(t.lease_contracts, t.port_codes)


def join_vessel_position_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest event per container with its vessel's first clean ping."""
    t = Job(spark, base_dir).tables
    latest = clean.latest_event(clean.dedup_events(t.terminal_events, t.port_codes))
    pings = clean.first_ping_per_vessel(clean.clean_ais(t.ais_pings, t.port_codes))
    return join_vessel_position(latest, pings).select(
        "container_id", "imo_number", "vessel_name", "current_lat", "current_lon", "next_port_locode",
        "eta_parsed", "speed_knots",
    )


def silver_clean_run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build Silver, write it as Parquet and JSON Lines, and log counts around each dedup.

    The counts come from observations attached to the plan, so they are
    collected by the write itself instead of by extra scans.
    """
    job = Job(spark, base_dir)
    t = job.tables
    obs = {name: Observation(name) for name in ("events_in", "events_deduped", "pings_in", "pings_kept", "contracts_in", "contracts_kept")}
    events = t.terminal_events.observe(obs["events_in"], F.count(F.lit(1)).alias("rows"))
    deduped = clean.dedup_events(events, t.port_codes).observe(obs["events_deduped"], F.count(F.lit(1)).alias("rows"))
    pings = t.ais_pings.observe(obs["pings_in"], F.count(F.lit(1)).alias("rows"))
    kept = clean.clean_ais(pings, t.port_codes).observe(obs["pings_kept"], F.count(F.lit(1)).alias("rows"))
    contracts = t.lease_contracts.observe(obs["contracts_in"], F.count(F.lit(1)).alias("rows"))
    current = clean.clean_contracts(contracts, t.port_codes).observe(obs["contracts_kept"], F.count(F.lit(1)).alias("rows"))
    positioned = join_vessel_position(clean.latest_event(deduped), clean.first_ping_per_vessel(kept))
    silver = merge_silver(positioned, current).select(*SILVER_COLUMNS)
    path = job.lake.write(silver, "silver/merged_containers")
    written = spark.read.parquet(path)
    job.lake.write(written, "silver/merged_containers_json", fmt="json")
    for name, o in obs.items():
        log.info("silver %s rows=%s", name, o.get.get("rows"))
    return written


def join_voyage_state_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Job(spark, base_dir).tables
    return join_voyage_state(silver_frame(t), t.voyage_state).select(
        "container_id", "state_stage", "lifecycle_stage", "penalty_accrued_usd", "current_lat", "current_lon",
        "vessel_name", "imo_number",
    )


def label_dimensions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Job(spark, base_dir).tables
    return label_dimensions(silver_frame(t), t.port_codes).select(
        "container_id", "trade_lane", "trade_lane_label", "origin_locode", "origin_label", "dest_locode", "dest_label",
    )


# ---------------------------------------------------------------- rules over voyage state
def _state_dtl(t, as_of: datetime) -> DataFrame:
    clock = as_of_literal(as_of)
    return t.voyage_state.withColumn("_dtl", rules.days_to_lfd(F.col("lfd_iso"), clock)).withColumn(
        "_status", rules.action_status(F.col("_dtl"))
    )


def days_to_lfd_status(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    s = _state_dtl(Job(spark, base_dir).tables, as_of)
    return s.select("container_id", F.col("_dtl").cast("double").alias("days_to_lfd"), F.col("_status").alias("action_status"))


def burn_rate(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    s = _state_dtl(Job(spark, base_dir).tables, as_of)
    return s.select(
        "container_id",
        rules.burn_rate(F.col("_dtl"), F.col("lifecycle_stage"), F.col("penalty_accrued_usd"), F.col("per_diem_rate")).alias(
            "burn_rate_usd"
        ),
    )


def _state_eta_days() -> F.Column:
    gap = F.col("transit_hours") - F.col("stage_hours_elapsed")
    return F.when(gap.isNotNull(), F.round(F.greatest(gap, F.lit(0.0)) / 24.0, 1))


def priority_score(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    s = _state_dtl(Job(spark, base_dir).tables, as_of)
    return s.select(
        "container_id",
        rules.priority_score(F.col("_status"), F.col("lifecycle_stage"), F.col("_dtl"), _state_eta_days()).alias(
            "priority_score"
        ),
    )


def projected_exposure(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF, horizon: int = 7) -> DataFrame:
    s = _state_dtl(Job(spark, base_dir).tables, as_of).withColumn(
        "_burn", rules.burn_rate(F.col("_dtl"), F.col("lifecycle_stage"), F.col("penalty_accrued_usd"), F.col("per_diem_rate"))
    )
    return s.select(
        "container_id",
        rules.projected_exposure(F.col("lifecycle_stage"), F.col("_dtl"), F.col("_burn"), F.col("per_diem_rate"), horizon).alias(
            "projected_exposure_7d_usd"
        ),
    )


def reposition_strategy(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    t = Job(spark, base_dir).tables
    s = _state_dtl(t, as_of)
    surplus = F.broadcast(t.port_codes.select(F.col("code").alias("_code"), F.col("surplus").alias("_surplus")))
    s = s.join(surplus, s["dest_locode"] == surplus["_code"], "left")
    return s.select(
        "container_id",
        rules.reposition_strategy(F.col("lifecycle_stage"), F.col("_status"), F.col("_surplus"), F.col("lease_type")).alias(
            "repo_strategy"
        ),
    )


def voyage_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Job(spark, base_dir).tables
    return t.voyage_state.select(
        "container_id",
        rules.voyage_progress(F.col("lifecycle_stage"), F.col("stage_hours_elapsed"), F.col("transit_hours")).alias("voyage_pct"),
    )


def eta_days_remaining(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    clock = as_of_literal(as_of)
    silver = silver_frame(Job(spark, base_dir).tables)
    eta = rules.imputed_eta(F.col("eta_parsed"), F.col("trade_lane"), clock)
    return silver.select(
        "container_id",
        eta.alias("eta"),
        F.col("eta_parsed").isNull().alias("imputed"),
        rules.eta_days_remaining(eta, clock).alias("eta_days"),
    )


def location_label(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Job(spark, base_dir).tables
    labelled = label_dimensions(silver_frame(t), t.port_codes)
    return labelled.select(
        "container_id",
        rules.location_label(F.col("vessel_name"), F.col("event_port_label"), F.col("port_locode")).alias("current_loc"),
    )


# ---------------------------------------------------------------- Gold
def container_risk(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF, run: int = RUN) -> DataFrame:
    """Score every Silver container into Gold, write it as Parquet, return it by priority."""
    job = Job(spark, base_dir)
    gold = gold_frame(job.tables, as_of, run)
    path = job.lake.write(gold, "gold/containers")
    return spark.read.parquet(path).select(*GOLD_COLUMNS).orderBy(*priority_order())


def gold_rows(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF, run: int = RUN) -> DataFrame:
    """Gold as a lazy frame (not written), for reports that read it in the same plan."""
    return gold_frame(Job(spark, base_dir).tables, as_of, run)

