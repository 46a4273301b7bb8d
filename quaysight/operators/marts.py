"""Reports, marts and worklists over Gold.

Every aggregate here is a grouped aggregation with partial (map-side)
aggregation, so a lane or owner holding a third of the fleet costs one partial
row per map task. Lists are built only from already-aggregated rows (a handful
of lanes or lease types) or from bounded top-k selections.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaysight import config
from quaysight.functions.numbers import mean_half_up, ratio_half_up, unscaled
from quaysight.functions.times import as_of_literal
from quaysight.operators.risk import priority_order

MONEY = "decimal(18,2)"


def _money_sum(col: Column) -> Column:
    return F.coalesce(F.sum(col), F.lit(0)).cast(MONEY)


def _count_if(cond: Column) -> Column:
    return F.count_if(cond).cast("long")


def fleet_kpis(gold: DataFrame) -> DataFrame:
    status = F.col("action_status")
    agg = gold.agg(
        F.count(F.lit(1)).alias("total_containers"),
        _count_if(status == "Critical").alias("critical"),
        _count_if(status == "Warning").alias("warning"),
        _count_if(status == "Safe").alias("safe"),
        _money_sum(F.when(status == "Critical", F.col("burn_rate_usd"))).alias("critical_penalty_usd"),
        F.sum(unscaled(F.col("days_to_lfd"), 2)).alias("_dtl_units"),
        F.count("days_to_lfd").alias("_dtl_n"),
    )
    return agg.select(
        "total_containers", "critical", "warning", "safe", "critical_penalty_usd",
        mean_half_up("_dtl_units", "_dtl_n", 2, 1).alias("avg_days_to_lfd"),
    )


def lane_summary(gold: DataFrame) -> DataFrame:
    critical = F.col("action_status") == "Critical"
    return gold.groupBy("trade_lane").agg(
        F.count(F.lit(1)).alias("count"),
        _count_if(critical).alias("critical"),
        _money_sum(F.when(critical, F.col("burn_rate_usd"))).alias("critical_burn_usd"),
    )


def lease_summary(gold: DataFrame) -> DataFrame:
    return gold.groupBy("lease_type").agg(
        F.count(F.lit(1)).alias("count"),
        _count_if(F.col("action_status") == "Critical").alias("critical"),
    )


TOP_COLUMNS = ("container_id", "lease_type", "trade_lane_label", "days_to_lfd", "burn_rate_usd", "action_status")


def top_priority(gold: DataFrame, k: int = 5) -> DataFrame:
    """The k most urgent containers (a top-k: partial sorts per partition, then a merge)."""
    top = gold.orderBy(*priority_order()).limit(k).select(*TOP_COLUMNS, "priority_score")
    rank = F.row_number().over(Window.orderBy(*priority_order())).cast("int")
    return top.select(rank.alias("rank"), *TOP_COLUMNS).orderBy("rank")


def summary_document(gold: DataFrame, as_of: datetime, run: int) -> DataFrame:
    """One nested row: run, time, KPIs, sorted lane and lease breakdowns and the top five."""
    kpis = fleet_kpis(gold).select(F.lit(1).alias("_one"), F.struct("*").alias("kpis"))
    lanes = lane_summary(gold).agg(F.sort_array(F.collect_list(F.struct("*"))).alias("by_lane"))
    leases = lease_summary(gold).agg(F.sort_array(F.collect_list(F.struct("*"))).alias("by_lease"))
    top = top_priority(gold).agg(
        F.transform(
            F.sort_array(F.collect_list(F.struct("rank", F.struct(*TOP_COLUMNS).alias("row")))),
            lambda x: x["row"],
        ).alias("top5")
    )
    doc = (
        kpis.join(lanes.withColumn("_one", F.lit(1)), "_one")
        .join(leases.withColumn("_one", F.lit(1)), "_one")
        .join(top.withColumn("_one", F.lit(1)), "_one")
    )
    return doc.select(
        F.lit(run).cast("int").alias("run"), as_of_literal(as_of).alias("generated_at"), "kpis", "by_lane", "by_lease",
        "top5",
    )


def lane_pivot(gold: DataFrame) -> DataFrame:
    status, lease = F.col("action_status"), F.col("lease_type")
    agg = gold.groupBy("trade_lane").agg(
        F.count(F.lit(1)).alias("total"),
        _count_if(status == "Critical").alias("critical"),
        _count_if(status == "Warning").alias("warning"),
        _count_if(status == "Safe").alias("safe"),
        _count_if(lease == "One-Way").alias("one_way"),
        _count_if(lease == "Master Lease").alias("master_lease"),
        _count_if(lease == "Long-Term").alias("long_term"),
        _money_sum(F.when(F.col("days_to_lfd") <= 0, F.col("burn_rate_usd"))).alias("overdue_burn_usd"),
        F.sum(unscaled(F.col("days_to_lfd"), 2)).alias("_u"),
        F.count("days_to_lfd").alias("_n"),
    )
    return agg.select(
        "trade_lane", "total", "critical", "warning", "safe", "one_way", "master_lease", "long_term",
        "overdue_burn_usd", mean_half_up("_u", "_n", 2, 1).alias("avg_days_to_lfd"),
    ).orderBy(F.col("overdue_burn_usd").desc(), F.col("trade_lane").asc())


def lease_pivot(gold: DataFrame) -> DataFrame:
    status = F.col("action_status")
    agg = gold.groupBy("lease_type").agg(
        F.count(F.lit(1)).alias("total"),
        _count_if(status == "Critical").alias("critical"),
        _count_if(status == "Warning").alias("warning"),
        _count_if(status == "Safe").alias("safe"),
        _money_sum(F.when(F.col("days_to_lfd") <= 0, F.col("burn_rate_usd"))).alias("overdue_burn_usd"),
        F.sum(unscaled(F.col("per_diem_rate"), 2)).alias("_rate_u"),
        F.count("per_diem_rate").alias("_rate_n"),
        F.sum(F.col("agreed_free_days").cast("long")).alias("_free_u"),
        F.count("agreed_free_days").alias("_free_n"),
    )
    return agg.select(
        "lease_type", "total", "critical", "warning", "safe", "overdue_burn_usd",
        mean_half_up("_rate_u", "_rate_n", 2, 2).alias("avg_per_diem"),
        mean_half_up("_free_u", "_free_n", 0, 1).alias("avg_free_days"),
    )


def priority_segments(gold: DataFrame) -> DataFrame:
    lease = F.col("lease_type")
    counts = gold.agg(
        _count_if((F.col("action_status") == "Critical") & (lease == "One-Way")).alias("HIGH"),
        _count_if(lease == "Master Lease").alias("MEDIUM"),
        _count_if(lease == "Long-Term").alias("LOW"),
    )
    return counts.unpivot([], ["HIGH", "MEDIUM", "LOW"], "segment", "containers")


def status_tally(gold: DataFrame) -> DataFrame:
    """Count, share and overdue exposure per status; all three statuses always appear."""
    status, overdue = F.col("action_status"), F.col("days_to_lfd") <= 0
    parts = []
    for s in config.ACTION_STATUSES:
        parts += [
            _count_if(status == s).alias(f"n_{s}"),
            _money_sum(F.when((status == s) & overdue, F.col("burn_rate_usd"))).alias(f"x_{s}"),
        ]
    agg = gold.agg(F.count(F.lit(1)).alias("_total"), *parts)
    stacked = agg.select(
        "_total",
        F.explode(
            F.array(*[
                F.struct(F.lit(s).alias("action_status"), F.col(f"n_{s}").alias("containers"),
                         F.col(f"x_{s}").alias("overdue_exposure_usd"))
                for s in config.ACTION_STATUSES
            ])
        ).alias("t"),
    )
    return stacked.select(
        "t.action_status", "t.containers",
        F.when(F.col("_total") > 0, F.col("t.containers") / F.col("_total")).alias("share"),
        "t.overdue_exposure_usd",
    )


# ---------------------------------------------------------------- staging view and marts
def stage_containers(gold: DataFrame) -> DataFrame:
    """Gold cast and renamed to the 24-column mart contract."""
    return gold.select(
        "container_id", "contract_id", "lease_type", "trade_lane", "trade_lane_label", "vessel_name", "imo_number",
        "origin_locode", "origin_label", "dest_locode", "dest_label",
        F.col("eta_parsed").alias("eta_ts"),
        F.col("lfd_parsed").alias("last_free_day_ts"),
        F.col("days_to_lfd").alias("days_to_last_free_day"),
        "agreed_free_days",
        F.col("per_diem_rate").cast("double").alias("per_diem_rate_usd"),
        F.col("burn_rate_usd").cast("double").alias("accrued_penalty_usd"),
        "action_status", "priority_score", "lifecycle_stage",
        F.col("voyage_pct").cast("double").alias("voyage_pct"),
        F.col("projected_exposure_7d_usd").cast("double").alias("projected_exposure_7d_usd"),
        "repo_strategy", "run_ts",
    )


def lane_performance(staged: DataFrame) -> DataFrame:
    status = F.col("action_status")
    agg = staged.groupBy("trade_lane", "trade_lane_label").agg(
        F.count(F.lit(1)).alias("container_count"),
        _count_if(status == "Critical").alias("critical_count"),
        _count_if(status == "Warning").alias("warning_count"),
        _count_if(status == "Safe").alias("safe_count"),
        F.sum(unscaled(F.col("days_to_last_free_day"), 2)).alias("_dtl_u"),
        F.count("days_to_last_free_day").alias("_dtl_n"),
        F.sum(unscaled(F.col("accrued_penalty_usd"), 2)).alias("_burn_u"),
        F.count("accrued_penalty_usd").alias("_burn_n"),
        F.sum(unscaled(F.col("projected_exposure_7d_usd"), 2)).alias("_exp_u"),
        F.max("run_ts").alias("as_of"),
    )
    return agg.select(
        "trade_lane", "trade_lane_label", "container_count", "critical_count", "warning_count", "safe_count",
        mean_half_up("_dtl_u", "_dtl_n", 2, 2).alias("avg_buffer_days"),
        (F.col("_burn_u") / 100.0).alias("total_burn_usd"),
        mean_half_up("_burn_u", "_burn_n", 2, 2).alias("avg_burn_usd"),
        (F.col("_exp_u") / 100.0).alias("total_projected_7d_exposure_usd"),
        "as_of",
        ratio_half_up("critical_count", "container_count", 1, 100).alias("pct_critical"),
    ).orderBy(F.col("pct_critical").desc(), F.col("trade_lane").asc_nulls_first(), F.col("trade_lane_label"))


def recommend(pct_critical: Column) -> Column:
    return F.when(pct_critical >= 60, "pull boxes").when(pct_critical >= 30, "review").otherwise("monitor")


def lane_recommendation(gold: DataFrame) -> DataFrame:
    agg = gold.groupBy("trade_lane_label").agg(
        F.count(F.lit(1)).alias("containers"),
        _count_if(F.col("action_status") == "Critical").alias("_crit"),
        F.sum(unscaled(F.col("days_to_lfd"), 2)).alias("_dtl_u"),
        F.count("days_to_lfd").alias("_dtl_n"),
        F.sum(unscaled(F.col("burn_rate_usd"), 2)).alias("_burn_u"),
        F.count("burn_rate_usd").alias("_burn_n"),
    )
    out = agg.select(
        "trade_lane_label", "containers",
        mean_half_up("_dtl_u", "_dtl_n", 2, 1).alias("avg_dtl"),
        ratio_half_up("_crit", "containers", 1, 100).alias("pct_critical"),
        mean_half_up("_burn_u", "_burn_n", 2, 0).alias("avg_burn"),
    )
    return out.withColumn("recommendation", recommend(F.col("pct_critical"))).orderBy(
        F.col("pct_critical").desc(), F.col("avg_dtl").asc(), F.col("trade_lane_label")
    )


TRIAGE_COLUMNS = (
    "container_id", "contract_id", "lease_type", "trade_lane", "trade_lane_label", "vessel_name", "origin_label",
    "dest_label", "days_to_last_free_day", "per_diem_rate_usd", "accrued_penalty_usd", "projected_exposure_7d_usd",
    "action_status", "priority_score", "lifecycle_stage", "repo_strategy", "run_ts",
)


def triage_worklist(staged: DataFrame) -> DataFrame:
    return staged.select(*TRIAGE_COLUMNS).orderBy(
        F.col("priority_score").desc(), F.col("days_to_last_free_day").asc_nulls_last(), F.col("container_id")
    )


SEARCH_COLUMNS = (
    "container_id", "vessel_name", "current_loc", "origin_locode", "dest_locode", "trade_lane", "action_status",
    "days_to_lfd", "burn_rate_usd", "priority_score",
)


def search_fleet(gold: DataFrame, status: str | None = None, lane: str | None = None, q: str | None = None) -> DataFrame:
    """Dashboard search: optional exact status and lane, case-blind substring over five fields."""
    out = gold
    if status is not None:
        out = out.where(F.col("action_status") == status)
    if lane is not None:
        out = out.where(F.col("trade_lane") == lane)
    if q:
        hay = F.lower(F.concat_ws(" ", *[F.coalesce(F.col(c), F.lit("")) for c in
                                        ("container_id", "vessel_name", "current_loc", "origin_locode", "dest_locode")]))
        out = out.where(F.instr(hay, q.lower()) > 0)
    return out.select(*SEARCH_COLUMNS).orderBy(*priority_order())


REPORT_COLUMNS = (
    "container_id", "lease_type", "trade_lane_label", "vessel_name", "current_loc", "origin_locode", "dest_locode",
    "days_to_lfd", "per_diem_rate", "burn_rate_usd", "action_status", "priority_score", "agreed_free_days", "run_ts",
)


def status_report(gold: DataFrame, status: str | None = None) -> DataFrame:
    out = gold if status is None else gold.where(F.col("action_status") == status)
    return out.select(*REPORT_COLUMNS).orderBy(*priority_order())
