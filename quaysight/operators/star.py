"""Star schema and BI measures over Gold.

Dimensions are distinct keys of the fact (one row per key); the measures for
every lane x lease slice and their totals come from one `cube` aggregation,
which Spark evaluates with an Expand plus partial aggregation.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaysight.functions.rules import lane_label, lane_region
from quaysight.functions.times import as_of_literal
from quaysight.operators.history import date_dimension


def fact_container_status(gold: DataFrame, as_of: datetime, run: int) -> DataFrame:
    return gold.select(
        "container_id", F.lit(run).cast("int").alias("run_id"), F.to_date(as_of_literal(as_of)).alias("run_date"),
        "trade_lane", "lease_type", "imo_number", "origin_locode", "dest_locode", "days_to_lfd", "burn_rate_usd",
        "projected_exposure_7d_usd", "priority_score", "action_status", "lifecycle_stage",
    )


def dimensions(gold: DataFrame, fact: DataFrame) -> dict[str, DataFrame]:
    """Vessel, lease, port (both roles), lane and date dimensions, one row per key."""
    vessels = gold.where(F.col("imo_number").isNotNull()).groupBy("imo_number").agg(F.min("vessel_name").alias("vessel_name"))
    leases = gold.where(F.col("lease_type").isNotNull()).select("lease_type").distinct()
    roles = gold.select(F.col("origin_locode").alias("code"), F.col("origin_label").alias("label")).unionByName(
        gold.select(F.col("dest_locode").alias("code"), F.col("dest_label").alias("label")))
    ports = roles.where(F.col("code").isNotNull()).groupBy("code").agg(F.min("label").alias("label"))
    lanes = gold.where(F.col("trade_lane").isNotNull()).select("trade_lane").distinct().select(
        "trade_lane", lane_label(F.col("trade_lane")).alias("trade_lane_label"),
        lane_region(F.col("trade_lane")).alias("region_pair"))
    dates = date_dimension(fact.select(F.col("run_date").cast("timestamp").alias("ts")))
    return {"dim_vessel": vessels, "dim_lease": leases, "dim_port": ports, "dim_lane": lanes, "dim_date": dates}


def fleet_measures(gold: DataFrame) -> DataFrame:
    """Measures for every (lane, lease) slice, each lane, each lease and the total."""
    agg = gold.cube("trade_lane", "lease_type").agg(
        F.grouping("trade_lane").alias("_gl"), F.grouping("lease_type").alias("_gs"),
        F.count(F.lit(1)).alias("containers"),
        F.avg("days_to_lfd").alias("avg_dtl"),
        F.coalesce(F.sum("burn_rate_usd"), F.lit(0)).cast("decimal(18,2)").alias("total_burn"),
        F.coalesce(F.sum("projected_exposure_7d_usd"), F.lit(0)).cast("decimal(18,2)").alias("total_exposure"),
        F.count_if(F.col("action_status") == "Critical").alias("_crit"),
        F.count_if(F.col("lifecycle_stage").isin("AT_SEA", "GATE_IN")).alias("_util"),
        F.avg("priority_score").alias("avg_priority"),
    )
    return agg.select(
        "trade_lane", "lease_type", (F.col("_gl") == 1).alias("lane_all"), (F.col("_gs") == 1).alias("lease_all"),
        "containers", "avg_dtl", "total_burn", "total_exposure",
        (F.col("_crit") / F.col("containers")).alias("critical_share"),
        (F.col("_util") / F.col("containers")).alias("utilization"),
        "avg_priority",
    )
