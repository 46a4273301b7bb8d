"""Planning views: empties due in port, exposure of each trade lane by day, workload of the owner desks."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaysight import config
from quaysight.config import SETTINGS
from quaysight.functions.rules import exposure_amount, reposition_strategy
from quaysight.functions.times import add_hours, as_of_literal
from quaysight.operators.alerts import route_owners


def reposition_plan(staged: DataFrame, port_codes: DataFrame, as_of: datetime) -> DataFrame:
    """Boxes due per destination port and day, by what to do with them once they are discharged.

    `staged` is the voyage state as `scheduled_stage` leaves it at as_of.
    """
    def left(total: str):
        hours = F.col(total) - F.col("stage_hours_elapsed")
        return F.when(hours < 0, F.lit(0.0)).otherwise(hours)

    remaining = F.when(F.col("lifecycle_stage") == "AT_SEA", left("transit_hours")).otherwise(
        left("gate_in_hours") + F.col("transit_hours"))
    ports = F.broadcast(port_codes.select(F.col("code").alias("dest_locode"), "surplus"))
    plan = reposition_strategy(F.lit("DISCHARGING"), F.lit("Safe"), F.col("surplus"), F.col("lease_type"))
    due = staged.where(F.col("lifecycle_stage").isin("GATE_IN", "AT_SEA")).join(ports, "dest_locode", "left").select(
        "dest_locode", F.to_date(add_hours(as_of_literal(as_of), remaining)).alias("arrival_date"), plan.alias("plan"))
    return due.groupBy("dest_locode", "arrival_date").agg(
        F.count(F.lit(1)).alias("containers"),
        F.count_if(F.col("plan") == config.STRATEGY_ONE_WAY).alias("one_way_match"),
        F.count_if(F.col("plan") == config.STRATEGY_REPOSITION).alias("reposition_empty"),
        F.count_if(F.col("plan") == config.STRATEGY_AWAIT).alias("await_demand"))


def lane_and_rate(contracts: DataFrame, state: DataFrame) -> DataFrame:
    """Trade lane and daily rate per container: from its current contract, else from its voyage state."""
    s = state.select("container_id", F.col("trade_lane").alias("_lane"), F.col("per_diem_rate").alias("_rate"))
    return contracts.select("container_id", "trade_lane", "per_diem_rate").join(s, "container_id", "full_outer").select(
        "container_id", F.coalesce("trade_lane", "_lane").alias("trade_lane"), F.coalesce("per_diem_rate", "_rate").alias("rate"))


def lane_exposure_trend(snapshots: DataFrame, terms: DataFrame) -> DataFrame:
    """Seven-day exposure and burn per day and lane, from each container's last snapshots of the day.

    `terms` is the result of `lane_and_rate`. Snapshots that a retried run appended again change
    nothing; a container resolved in its last snapshot of a day is left out on that day.
    """
    burn, rate = F.coalesce("burn", F.lit(0.0)), F.coalesce(F.col("rate").cast("double"), F.lit(0.0))
    exposure = exposure_amount(F.col("stage"), F.col("dtl"), burn, rate, SETTINGS.risk.horizon_days)
    rows = snapshots.join(terms, "container_id", "left").select(
        "container_id", "ts", "trade_lane", F.col("rate").isNull().alias("unrated"), burn.alias("burn"),
        exposure.cast("double").alias("exposure"), F.col("status").eqNullSafe("Resolved").alias("resolved"))
    moments = rows.groupBy("container_id", "ts").agg(
        F.first("trade_lane").alias("trade_lane"), F.first("unrated").alias("unrated"), F.max("burn").alias("burn"),
        F.max("exposure").alias("exposure"), F.bool_or("resolved").alias("resolved"))
    days = moments.groupBy("container_id", F.to_date("ts").alias("date")).agg(
        F.max_by(F.struct("trade_lane", "unrated", "burn", "exposure", "resolved"), "ts").alias("last")).select("date", "last.*")
    return days.where(~F.col("resolved")).groupBy("date", "trade_lane").agg(
        F.count(F.lit(1)).alias("containers"), F.count_if("unrated").alias("unrated"),
        F.sum("exposure").alias("exposure_7d_usd"), F.sum("burn").alias("burn_usd"))


def owner_workload(snapshots: DataFrame, terms: DataFrame, owner_routes: DataFrame) -> DataFrame:
    """Overdue containers per run and owner desk and what they burn, by today's routes."""
    overdue = snapshots.where((F.col("dtl") <= 0) & ~F.col("status").eqNullSafe("Resolved"))
    boxes = overdue.groupBy("run", "container_id").agg(F.coalesce(F.max("burn"), F.lit(0.0)).alias("burn"))
    routed = route_owners(boxes.join(terms.select("container_id", "trade_lane"), "container_id", "left"), owner_routes)
    return routed.groupBy("run", "owner_name").agg(
        F.count(F.lit(1)).alias("overdue_containers"), F.sum("burn").alias("burn_usd"))
