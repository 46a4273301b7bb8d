"""Voyage state machine: one hourly tick advances every tracked container.

A tick is a pure projection of the previous state snapshot: `(state, as_of) ->
next state`. It adds the elapsed hours, cascades the stage changes, accrues
penalty in exact decimal arithmetic, closes long-overdue cases and estimates the
position. There is no per-row Python and no shuffle except the broadcast port
lookup.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quaysight.config import SETTINGS
from quaysight.functions.times import MICROS_PER_DAY, MICROS_PER_HOUR, add_hours, as_of_literal

MONEY = "decimal(18,2)"
DASH = " — "

STATE_COLUMNS = (
    "container_id", "contract_id", "lease_type", "trade_lane", "vessel_name", "imo_number", "operator",
    "origin_locode", "dest_locode", "free_days", "per_diem_rate", "transit_hours", "gate_in_hours", "lfd_iso",
    "lifecycle_stage", "stage_hours_elapsed", "total_hours_elapsed", "penalty_accrued_usd", "spawned_at",
    "completed_at", "current_lat", "current_lon", "current_loc", "speed_knots", "vessel_locked", "spawn_run",
    "berthed_vessel", "last_updated", "closure_reason",
)

TICK_COLUMNS = (
    "container_id", "lifecycle_stage", "stage_hours_elapsed", "total_hours_elapsed", "penalty_accrued_usd",
    "completed_at", "closure_reason", "current_lat", "current_lon", "last_updated", "lfd_iso", "per_diem_rate",
    "dest_locode", "origin_locode",
)


def active(state: DataFrame) -> DataFrame:
    return state.where(F.col("lifecycle_stage").isNull() | (F.col("lifecycle_stage") != "COMPLETE"))


def _elapsed_micros(clock: Column) -> Column:
    """Microseconds since the row's last update, 0 if negative or unknown."""
    diff = F.unix_micros(clock) - F.unix_micros(F.col("last_updated"))
    return F.coalesce(F.greatest(diff, F.lit(0)), F.lit(0))


def scheduled_stage(state: DataFrame, as_of: datetime) -> DataFrame:
    """Add the elapsed hours and cascade GATE_IN -> AT_SEA -> ARRIVED -> IN_FREE_DAYS -> OVERDUE."""
    clock = as_of_literal(as_of)
    dwell = SETTINGS.lifecycle.arrival_dwell_hours
    stage, hours = F.col("lifecycle_stage"), F.col("stage_hours_elapsed")
    out = (
        state.withColumn("_h_us", _elapsed_micros(clock))
        .withColumn("_h", F.col("_h_us") / F.lit(float(MICROS_PER_HOUR)))
        .withColumn("stage_hours_elapsed", F.coalesce(hours, F.lit(0.0)) + F.col("_h"))
        .withColumn("total_hours_elapsed", F.coalesce(F.col("total_hours_elapsed"), F.lit(0.0)) + F.col("_h"))
    )
    gate = (stage == "GATE_IN") & (hours >= F.col("gate_in_hours"))
    out = out.withColumns({
        "lifecycle_stage": F.when(gate, F.lit("AT_SEA")).otherwise(stage),
        "stage_hours_elapsed": F.when(gate, hours - F.col("gate_in_hours")).otherwise(hours),
    })
    sea = (stage == "AT_SEA") & (hours >= F.col("transit_hours"))
    out = out.withColumns({
        "lifecycle_stage": F.when(sea, F.lit("ARRIVED")).otherwise(stage),
        "stage_hours_elapsed": F.when(sea, hours - F.col("transit_hours")).otherwise(hours),
    })
    arrived = (stage == "ARRIVED") & (hours >= dwell)
    out = out.withColumns({
        "lifecycle_stage": F.when(arrived, F.lit("IN_FREE_DAYS")).otherwise(stage),
        "stage_hours_elapsed": F.when(arrived, F.lit(0.0)).otherwise(hours),
    })
    return out.withColumn(
        "lifecycle_stage",
        F.when(stage.isin("IN_FREE_DAYS", "OVERDUE"),
               F.when(F.col("lfd_iso") <= clock, F.lit("OVERDUE")).otherwise(F.lit("IN_FREE_DAYS"))).otherwise(stage),
    )


def accrue_penalty(staged: DataFrame, as_of: datetime) -> DataFrame:
    """Charge elapsed hours x per diem past the LFD (whole run at the crossing), cents half up."""
    clock = as_of_literal(as_of)
    stage = F.col("lifecycle_stage")
    in_port = stage.isin("IN_FREE_DAYS", "OVERDUE")
    past = F.col("lfd_iso") <= clock
    increment = F.col("_h_us").cast("decimal(20,0)") * F.col("per_diem_rate") / F.lit(MICROS_PER_DAY).cast("decimal(12,0)")
    accrued = F.round(F.coalesce(F.col("penalty_accrued_usd"), F.lit(0).cast(MONEY)) + increment, 2).cast(MONEY)
    return staged.withColumns({
        "penalty_accrued_usd": F.when(in_port & past, accrued)
        .when(in_port, F.lit(0).cast(MONEY))
        .otherwise(F.col("penalty_accrued_usd")),
        "lifecycle_stage": F.when(in_port & past, F.lit("OVERDUE")).when(in_port, F.lit("IN_FREE_DAYS")).otherwise(stage),
    })


def close_cases(accrued: DataFrame, as_of: datetime) -> DataFrame:
    """Close cases overdue for escalation + grace days or more; mark them COMPLETE with a reason."""
    clock = as_of_literal(as_of)
    rules = SETTINGS.lifecycle
    overdue_days = (F.unix_micros(clock) - F.unix_micros(F.col("lfd_iso"))).cast("decimal(20,0)") / F.lit(
        MICROS_PER_DAY).cast("decimal(12,0)")
    closing = (F.col("lifecycle_stage") == "OVERDUE") & (overdue_days >= rules.closure_days)
    reason = F.concat(
        F.lit("Resolved after "), F.round(overdue_days, 1).cast("decimal(20,1)").cast("string"),
        F.lit(f"d overdue ({rules.escalation_days}d escalation + {rules.grace_days}d grace)"),
    )
    return accrued.withColumns({
        "_closed_now": closing,
        "_stage_before_close": F.col("lifecycle_stage"),
        "lifecycle_stage": F.when(closing, F.lit("COMPLETE")).otherwise(F.col("lifecycle_stage")),
        "completed_at": F.when(closing, clock).otherwise(F.col("completed_at")),
        "closure_reason": F.when(closing, reason).otherwise(F.col("closure_reason")),
    })


def port_positions(port_codes: DataFrame) -> DataFrame:
    return port_codes.select("code", "lat", "lon")


def carrying_vessel(vessel_name: Column, berthed: Column) -> Column:
    trimmed = F.trim(vessel_name)
    return F.when(trimmed.isNotNull() & (trimmed != ""), trimmed).otherwise(berthed)


def _wrap180(x: Column) -> Column:
    """Wrap a longitude into [-180, 180)."""
    return F.pmod(x + F.lit(180.0), F.lit(360.0)) - F.lit(180.0)


def estimate_position(state: DataFrame, port_codes: DataFrame, stage_col: str = "lifecycle_stage") -> DataFrame:
    """Position and location text from the stage: origin, along the route (shorter way round), or destination."""
    ports = F.broadcast(port_positions(port_codes))
    o = ports.select(F.col("code").alias("_o_code"), F.col("lat").alias("_o_lat"), F.col("lon").alias("_o_lon"))
    d = ports.select(F.col("code").alias("_d_code"), F.col("lat").alias("_d_lat"), F.col("lon").alias("_d_lon"))
    out = state.join(o, state["origin_locode"] == o["_o_code"], "left").join(d, state["dest_locode"] == d["_d_code"], "left")
    olat, olon = F.coalesce(F.col("_o_lat"), F.lit(0.0)), F.coalesce(F.col("_o_lon"), F.lit(0.0))
    dlat, dlon = F.coalesce(F.col("_d_lat"), F.lit(0.0)), F.coalesce(F.col("_d_lon"), F.lit(0.0))
    # only unknown ports give (0, 0); a known port always has both coordinates or neither
    stage = F.col(stage_col)
    t = F.least(F.lit(1.0), F.coalesce(F.col("stage_hours_elapsed"), F.lit(0.0))
                / F.greatest(F.col("transit_hours").cast("double"), F.lit(1.0)))
    diff = dlon - olon
    diff = diff - F.lit(360.0) * F.ceil((diff - F.lit(180.0)) / F.lit(360.0))
    sea_lat = F.round(olat + t * (dlat - olat), 4)
    sea_lon = F.round(_wrap180(olon + t * diff), 4)
    vessel = carrying_vessel(F.col("vessel_name"), F.col("berthed_vessel"))
    at_dest = stage.isin("ARRIVED", "DISCHARGING", "IN_FREE_DAYS", "OVERDUE")
    lat = F.when(stage == "GATE_IN", olat).when(stage == "AT_SEA", sea_lat).when(at_dest, dlat).otherwise(F.col("current_lat"))
    lon = F.when(stage == "GATE_IN", olon).when(stage == "AT_SEA", sea_lon).when(at_dest, dlon).otherwise(F.col("current_lon"))
    loc = (
        F.when(stage == "GATE_IN", F.concat(F.lit("Origin terminal" + DASH), F.col("origin_locode")))
        .when(stage == "AT_SEA", F.concat(F.lit("At Sea ("), F.coalesce(vessel, F.lit("")), F.lit(")")))
        .when(stage.isin("ARRIVED", "DISCHARGING"), F.concat(F.lit("Arrived" + DASH), F.col("dest_locode")))
        .when(stage.isin("IN_FREE_DAYS", "OVERDUE"), F.concat(F.lit("Terminal" + DASH), F.col("dest_locode")))
        .otherwise(F.col("current_loc"))
    )
    return out.withColumns({"current_lat": lat, "current_lon": lon, "current_loc": loc}).drop(
        "_o_code", "_o_lat", "_o_lon", "_d_code", "_d_lat", "_d_lon"
    )


def tick(state: DataFrame, port_codes: DataFrame, as_of: datetime) -> DataFrame:
    """One hourly tick over the active containers; closed-this-tick rows stay, flagged `_closed_now`."""
    staged = scheduled_stage(active(state), as_of)
    accrued = accrue_penalty(staged, as_of)
    closed = close_cases(accrued, as_of)
    positioned = estimate_position(closed, port_codes, stage_col="_stage_before_close")
    return positioned.withColumn("last_updated", as_of_literal(as_of))


def tick_snapshot(ticked: DataFrame) -> DataFrame:
    """The next state snapshot: all state columns, helpers dropped."""
    return ticked.select(*STATE_COLUMNS)


def expected_milestone(state: DataFrame, as_of: datetime) -> DataFrame:
    clock = as_of_literal(as_of)
    stage = F.col("lifecycle_stage")
    remaining = F.greatest(F.col("transit_hours") - F.col("stage_hours_elapsed"), F.lit(0.0))
    return state.select(
        "container_id",
        F.when(stage == "AT_SEA", add_hours(clock, remaining)).otherwise(clock).alias("eta"),
        F.when(stage == "AT_SEA", F.lit("underway")).otherwise(F.lit("moored")).alias("nav_status"),
        F.when(stage == "GATE_IN", "Gate-In").when(stage == "AT_SEA", "Loaded")
        .when(stage.isin("ARRIVED", "IN_FREE_DAYS", "OVERDUE"), "Discharged").when(stage == "COMPLETE", "Gate-Out")
        .otherwise("Gate-In").alias("expected_event"),
        F.when(stage == "GATE_IN", F.col("origin_locode")).otherwise(F.col("dest_locode")).alias("event_port"),
    )


# ---------------------------------------------------------------- ledger and closure history
LEDGER_COLUMNS = (
    "container_id", "status", "trade_lane", "lease_type", "vessel_name", "origin_locode", "dest_locode",
    "per_diem_rate", "lifecycle_stage", "penalty_accrued_usd", "first_seen", "last_updated", "completed_at",
    "closure_reason",
)
LEDGER_FIELDS = ("trade_lane", "lease_type", "vessel_name", "origin_locode", "dest_locode", "per_diem_rate",
                 "lifecycle_stage", "penalty_accrued_usd")


def ledger_from_state(state: DataFrame) -> DataFrame:
    return state.select(
        "container_id",
        F.when(F.col("lifecycle_stage") == "COMPLETE", "resolved").otherwise("active").alias("status"),
        *LEDGER_FIELDS,
        F.col("spawned_at").alias("first_seen"), "last_updated", "completed_at", "closure_reason",
    )


def upsert_ledger(previous: DataFrame, updates: DataFrame, as_of: datetime) -> DataFrame:
    """Type-1 upsert keyed by container: newest values win, first sighting kept, absent rows unchanged."""
    clock = as_of_literal(as_of)
    u = updates.select(
        F.col("container_id").alias("_u_id"), *[F.col(c).alias(f"_u_{c}") for c in LEDGER_FIELDS],
        F.col("completed_at").alias("_u_completed_at"), F.col("closure_reason").alias("_u_closure_reason"),
    )
    joined = previous.join(u, previous["container_id"] == u["_u_id"], "full_outer")
    has_update = F.col("_u_id").isNotNull()
    resolved_now = F.col("_u_lifecycle_stage") == "COMPLETE"
    cols = [F.coalesce(F.col("_u_id"), F.col("container_id")).alias("container_id"),
            F.when(has_update, F.when(resolved_now, "resolved").otherwise("active")).otherwise(F.col("status")).alias("status")]
    cols += [F.when(has_update, F.col(f"_u_{c}")).otherwise(F.col(c)).alias(c) for c in LEDGER_FIELDS]
    cols += [
        F.when(has_update & F.col("container_id").isNull(), clock).otherwise(F.col("first_seen")).alias("first_seen"),
        F.when(has_update, clock).otherwise(F.col("last_updated")).alias("last_updated"),
        F.when(has_update & resolved_now, F.col("_u_completed_at")).otherwise(F.col("completed_at")).alias("completed_at"),
        F.when(has_update & resolved_now, F.col("_u_closure_reason")).otherwise(F.col("closure_reason")).alias("closure_reason"),
    ]
    return joined.select(*cols)


def resolved_ledger(ledger: DataFrame, k: int = 500) -> DataFrame:
    """The k most recently resolved records, oldest first (a bounded top-k)."""
    latest = (
        ledger.where(F.col("status") == "resolved")
        .orderBy(F.col("completed_at").desc_nulls_last(), F.col("container_id").asc())
        .limit(k)
    )
    return latest.orderBy(F.col("completed_at").asc_nulls_first(), F.col("container_id").asc())


HISTORY_COLUMNS = ("container_id", "ts", "run", "stage", "lat", "lon", "dtl", "status", "burn", "pct", "vessel", "loc")


def closure_snapshots(ticked: DataFrame, as_of: datetime, run: int) -> DataFrame:
    """The final history row of every case closed in this tick."""
    closed = ticked.where(F.col("_closed_now"))
    return closed.select(
        "container_id",
        as_of_literal(as_of).alias("ts"),
        F.lit(run).cast("int").alias("run"),
        F.lit("COMPLETE").alias("stage"),
        F.round(F.col("current_lat"), 3).alias("lat"),
        F.round(F.col("current_lon"), 3).alias("lon"),
        F.lit(0.0).alias("dtl"),
        F.lit("Resolved").alias("status"),
        F.round(F.col("penalty_accrued_usd"), 1).cast("double").alias("burn"),
        F.lit(100.0).alias("pct"),
        F.substring(carrying_vessel(F.col("vessel_name"), F.col("berthed_vessel")), 1, 30).alias("vessel"),
        F.substring(F.concat(F.lit("Case closed" + DASH), F.col("closure_reason")), 1, 60).alias("loc"),
    )
