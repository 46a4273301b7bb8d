"""Escalation alerts: clear resolved state, find due containers, route, digest, record.

Owner routing is a fixed-size business table, so its three levels are broadcast.
Digests are grouped by owner email with partial aggregation for counts and
exact decimal totals; the detail lines per owner are capped with a per-owner
top-k window (planned with a partial group limit) before being collected.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quaysight.config import SETTINGS
from quaysight.functions.times import as_of_literal, iso_timestamp, micros_between, utc_iso_text, MICROS_PER_DAY

DUE_COLUMNS = (
    "container_id", "trade_lane", "trade_lane_label", "vessel_name", "dest_label", "days_to_lfd", "burn_rate_usd",
    "projected_exposure_7d_usd", "repo_strategy",
)
STATE_COLUMNS = ("container_id", "first_alert_at", "escalation_count", "last_alert_at", "owner_email")


def overdue(gold: DataFrame) -> DataFrame:
    """Containers past their last free day for so long that an owner has to act."""
    return gold.where(F.col("days_to_lfd") <= -SETTINGS.alerts.overdue_days)


def clear_resolved_alerts(gold: DataFrame, alert_state: DataFrame) -> DataFrame:
    """Keep state only for containers still in Gold and still escalation-overdue."""
    keep = overdue(gold).select(F.col("container_id").alias("_keep_id"))
    return alert_state.join(keep, alert_state["container_id"] == keep["_keep_id"], "left_semi")


def escalations_due(gold: DataFrame, state: DataFrame, as_of: datetime) -> DataFrame:
    """Overdue containers never alerted, or last alerted at least the cooldown ago (bad times count as never)."""
    clock = as_of_literal(as_of)
    s = state.select(
        F.col("container_id").alias("_s_id"), F.col("escalation_count").alias("_s_count"),
        iso_timestamp(F.col("last_alert_at")).alias("_s_last"),
    )
    g = overdue(gold)
    joined = g.join(s, g["container_id"] == s["_s_id"], "left")
    cooldown = F.lit(int(SETTINGS.alerts.cooldown_days * MICROS_PER_DAY))
    due = F.col("_s_id").isNull() | F.col("_s_last").isNull() | (micros_between(clock, F.col("_s_last")) >= cooldown)
    return joined.where(due).select(
        *DUE_COLUMNS, F.coalesce(F.col("_s_count"), F.lit(0)).cast("int").alias("previous_alerts")
    )


def _level(routes: DataFrame, scope: str, prefix: str) -> DataFrame:
    """One owner record per key at a routing level: the smallest owner_name wins."""
    rows = routes.where(F.col("scope") == scope)
    best = rows.groupBy("route_key").agg(
        F.min_by(F.struct("owner_name", "owner_email"), F.col("owner_name")).alias("o")
    )
    return F.broadcast(best.select(
        F.col("route_key").alias(f"{prefix}_key"), F.col("o.owner_name").alias(f"{prefix}_name"),
        F.col("o.owner_email").alias(f"{prefix}_email"), F.lit(True).alias(f"{prefix}_hit"),
    ))


def route_owners(due: DataFrame, owner_routes: DataFrame) -> DataFrame:
    """Container override, else lane desk, else the default owner; the whole record is taken."""
    c = _level(owner_routes, "container", "_c")
    lane = _level(owner_routes, "lane", "_l")
    default = _level(owner_routes.withColumn("route_key", F.lit("*")), "default", "_d")
    joined = (
        due.join(c, due["container_id"] == c["_c_key"], "left")
        .join(lane, due["trade_lane"] == lane["_l_key"], "left")
        .withColumn("_any", F.lit("*"))
    )
    joined = joined.join(default, joined["_any"] == default["_d_key"], "left")
    level = F.when(F.col("_c_hit"), "c").when(F.col("_l_hit"), "l").when(F.col("_d_hit"), "d")

    def pick(field: str):
        return (F.when(level == "c", F.col(f"_c_{field}")).when(level == "l", F.col(f"_l_{field}"))
                .when(level == "d", F.col(f"_d_{field}")))

    return joined.select(
        *due.columns,
        F.when(level == "c", "container").when(level == "l", "lane").when(level == "d", "default").alias("owner_scope"),
        pick("name").alias("owner_name"),
        pick("email").alias("owner_email"),
    )


def detail_line(container_id, days_to_lfd, burn):
    """'<id> — <n.n>d overdue — $<burn> accrued' with thousands separators."""
    return F.concat(
        container_id, F.lit(" — "), F.format_number(-days_to_lfd, 1), F.lit("d overdue — $"),
        F.format_number(burn.cast("double"), 2), F.lit(" accrued"),
    )


def owner_digests(routed: DataFrame, max_lines: int | None = None) -> DataFrame:
    """One digest per owner email (null email as UNROUTED): count, exact total burn, subject, capped lines."""
    cap = max_lines if max_lines is not None else SETTINGS.alerts.max_detail_lines
    keyed = routed.withColumn("_email", F.coalesce(F.col("owner_email"), F.lit(SETTINGS.alerts.unrouted)))
    totals = keyed.groupBy("_email").agg(
        F.min("owner_name").alias("owner_name"),
        F.count(F.lit(1)).alias("container_count"),
        F.coalesce(F.sum("burn_rate_usd"), F.lit(0)).cast("decimal(18,2)").alias("total_burn_usd"),
    )
    order = Window.partitionBy("_email").orderBy(F.col("days_to_lfd").asc_nulls_last(), F.col("container_id"))
    lines = (
        keyed.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= cap)
        .groupBy("_email").agg(
            F.transform(
                F.array_sort(F.collect_list(F.struct(
                    F.col("_n"), detail_line(F.col("container_id"), F.col("days_to_lfd"), F.col("burn_rate_usd")).alias("line")
                ))),
                lambda x: x["line"],
            ).alias("detail_lines")
        )
    )
    return totals.join(lines, "_email").select(
        F.col("_email").alias("owner_email"), "owner_name", "container_count", "total_burn_usd",
        F.concat(F.col("container_count").cast("string"), F.lit(" container(s) 14+ days overdue — action needed")).alias("subject"),
        "detail_lines",
    )


def update_alert_state(state: DataFrame, routed: DataFrame, as_of: datetime) -> DataFrame:
    """Record this run's escalations: first alert kept, last alert and owner set, count + 1."""
    clock = as_of_literal(as_of)
    u = routed.select(F.col("container_id").alias("_u_id"), F.col("owner_email").alias("_u_email"))
    joined = state.join(u, state["container_id"] == u["_u_id"], "full_outer")
    due = F.col("_u_id").isNotNull()
    return joined.select(
        F.coalesce(F.col("container_id"), F.col("_u_id")).alias("container_id"),
        F.when(due, F.coalesce(F.col("first_alert_at"), clock)).otherwise(F.col("first_alert_at")).alias("first_alert_at"),
        F.when(due, F.coalesce(F.col("escalation_count"), F.lit(0)) + 1).otherwise(F.col("escalation_count"))
        .cast("int").alias("escalation_count"),
        F.when(due, utc_iso_text(clock)).otherwise(F.col("last_alert_at")).alias("last_alert_at"),
        F.when(due, F.col("_u_email")).otherwise(F.col("owner_email")).alias("owner_email"),
    )
