"""Joins that build Silver and attach state, labels and port context.

Fact-to-fact joins (events to contracts, Silver to voyage state) are left to the
planner: adaptive execution measures the shuffled sides at run time and
switches to a broadcast only when one side is actually small, otherwise it
keeps a sort-merge join. Only fixed-size dimensions (ports) are broadcast by
hint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaysight.functions.rules import lane_label

SILVER_COLUMNS = (
    "container_id", "event_type", "event_time", "port_locode", "imo_number", "trade_lane", "vessel_name",
    "current_lat", "current_lon", "next_port_locode", "eta_parsed", "speed_knots", "contract_id", "lease_type",
    "origin_locode", "dest_locode", "agreed_free_days", "per_diem_rate", "lfd_parsed",
)

PING_FIELDS = ("vessel_name", "current_lat", "current_lon", "next_port_locode", "eta_parsed", "speed_knots")


def join_vessel_position(latest: DataFrame, vessel_pings: DataFrame) -> DataFrame:
    """Each container's latest event with its vessel's first clean ping (null IMO matches nothing)."""
    pings = vessel_pings.select(F.col("imo_number").alias("_ping_imo"), *PING_FIELDS)
    return latest.join(pings, latest["imo_number"] == pings["_ping_imo"], "left").drop("_ping_imo")


def merge_silver(positioned: DataFrame, contracts: DataFrame) -> DataFrame:
    """Inner join to the current contract; the contract's lane wins over the event's."""
    c = contracts.select(
        "container_id", "contract_id", "lease_type", "origin_locode", "dest_locode",
        F.col("trade_lane").alias("_contract_lane"), "agreed_free_days", "per_diem_rate", "lfd_parsed",
    )
    joined = positioned.join(c, "container_id", "inner")
    return joined.select(
        "container_id", "event_type", F.col("event_ts").alias("event_time"), "port_locode", "imo_number",
        F.coalesce(F.col("_contract_lane"), F.col("trade_lane")).alias("trade_lane"),
        *PING_FIELDS, "contract_id", "lease_type", "origin_locode", "dest_locode", "agreed_free_days",
        "per_diem_rate", "lfd_parsed",
    )


STATE_COLUMNS = ("lifecycle_stage", "penalty_accrued_usd", "current_lat", "current_lon",
                 "stage_hours_elapsed", "transit_hours")


def join_voyage_state(silver: DataFrame, voyage_state: DataFrame) -> DataFrame:
    """Add state stage, penalty and position; without state: AT_SEA, null penalty, (0, 0)."""
    state = voyage_state.select(
        F.col("container_id").alias("_state_id"),
        F.col("lifecycle_stage").alias("state_stage"),
        F.col("penalty_accrued_usd").alias("_state_penalty"),
        F.col("current_lat").alias("_state_lat"),
        F.col("current_lon").alias("_state_lon"),
        F.col("stage_hours_elapsed").alias("state_stage_hours"),
        F.col("transit_hours").alias("state_transit_hours"),
    )
    joined = silver.join(state, silver["container_id"] == state["_state_id"], "left")
    matched = F.col("_state_id").isNotNull()
    return (
        joined.withColumn("lifecycle_stage", F.coalesce(F.col("state_stage"), F.lit("AT_SEA")))
        .withColumn("penalty_accrued_usd", F.col("_state_penalty"))
        .withColumn("current_lat", F.when(matched, F.col("_state_lat")).otherwise(F.lit(0.0)))
        .withColumn("current_lon", F.when(matched, F.col("_state_lon")).otherwise(F.lit(0.0)))
        .drop("_state_id", "_state_penalty", "_state_lat", "_state_lon")
    )


def label_dimensions(silver: DataFrame, port_codes: DataFrame) -> DataFrame:
    """Lane label plus origin, destination and event-port labels (falling back to the code)."""
    ports = port_codes.select("code", "label", "surplus")
    out = silver.withColumn("trade_lane_label", lane_label(F.col("trade_lane")))
    for role, col in (("origin", "origin_locode"), ("dest", "dest_locode"), ("event_port", "port_locode")):
        p = F.broadcast(ports.select(
            F.col("code").alias(f"_{role}_code"),
            F.col("label").alias(f"_{role}_label"),
            F.col("surplus").alias(f"_{role}_surplus"),
        ))
        out = out.join(p, out[col] == p[f"_{role}_code"], "left").drop(f"_{role}_code")
    return (
        out.withColumn("origin_label", F.coalesce(F.col("_origin_label"), F.col("origin_locode")))
        .withColumn("dest_label", F.coalesce(F.col("_dest_label"), F.col("dest_locode")))
        .withColumn("dest_surplus", F.col("_dest_surplus"))
        .withColumn("event_port_label", F.col("_event_port_label"))
        .drop("_origin_label", "_dest_label", "_origin_surplus", "_dest_surplus", "_event_port_label",
              "_event_port_surplus")
    )
