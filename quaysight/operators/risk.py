"""Gold: the 28-column container risk table.

One projection over Silver joined to voyage state and labels. Every rule is
computed once per row in a staged projection; later rules read the earlier
columns instead of recomputing them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaysight.functions import rules
from quaysight.functions.times import as_of_literal

GOLD_COLUMNS = (
    "container_id", "contract_id", "lease_type", "trade_lane", "trade_lane_label", "vessel_name", "imo_number",
    "current_loc", "origin_locode", "origin_label", "dest_locode", "dest_label", "eta_parsed", "lfd_parsed",
    "days_to_lfd", "agreed_free_days", "per_diem_rate", "burn_rate_usd", "action_status", "priority_score",
    "lifecycle_stage", "sim_run_count", "current_lat", "current_lon", "voyage_pct", "projected_exposure_7d_usd",
    "repo_strategy", "run_ts",
)


def priority_order() -> list[Column]:
    """Display order of Gold: most urgent first, then least buffer, then id."""
    return [F.col("priority_score").desc(), F.col("days_to_lfd").asc_nulls_last(), F.col("container_id").asc()]


def score_containers(enriched: DataFrame, as_of: datetime, run: int) -> DataFrame:
    """Score Silver rows that carry state (join_voyage_state) and labels (label_dimensions)."""
    clock = as_of_literal(as_of)
    staged = (
        enriched.withColumn("_dtl", rules.days_to_lfd(F.col("lfd_parsed"), clock))
        .withColumn("action_status", rules.action_status(F.col("_dtl")))
        .withColumn("eta_parsed", rules.imputed_eta(F.col("eta_parsed"), F.col("trade_lane"), clock))
        .withColumn("_eta_days", rules.eta_days_remaining(F.col("eta_parsed"), clock))
        .withColumn(
            "burn_rate_usd",
            rules.burn_rate(F.col("_dtl"), F.col("lifecycle_stage"), F.col("penalty_accrued_usd"), F.col("per_diem_rate")),
        )
        .withColumn(
            "priority_score",
            rules.priority_score(F.col("action_status"), F.col("lifecycle_stage"), F.col("_dtl"), F.col("_eta_days")),
        )
        .withColumn(
            "projected_exposure_7d_usd",
            rules.projected_exposure(F.col("lifecycle_stage"), F.col("_dtl"), F.col("burn_rate_usd"), F.col("per_diem_rate")),
        )
        .withColumn(
            "repo_strategy",
            rules.reposition_strategy(F.col("lifecycle_stage"), F.col("action_status"), F.col("dest_surplus"), F.col("lease_type")),
        )
        .withColumn(
            "voyage_pct",
            F.when(F.col("state_stage").isNull(), F.lit(50.0)).otherwise(
                rules.voyage_progress(F.col("state_stage"), F.col("state_stage_hours"), F.col("state_transit_hours"))
            ),
        )
        .withColumn(
            "current_loc",
            rules.location_label(F.col("vessel_name"), F.col("event_port_label"), F.col("port_locode")),
        )
        .withColumn("days_to_lfd", F.col("_dtl").cast("double"))
        .withColumn("sim_run_count", F.lit(run).cast("int"))
        .withColumn("run_ts", clock)
    )
    return staged.select(*GOLD_COLUMNS)
