"""Container history: compact snapshots, retention, journeys and calendar views.

Per-container "latest N" selections use `row_number() <= N` windows. Spark
plans these with a partial window group limit before the shuffle, so even a
container holding a third of all snapshots ships at most N rows per map task.
Journey lists are bounded by the retention cap.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaysight.config import SETTINGS
from quaysight.functions.times import add_days, as_of_literal
from quaysight.operators.voyage import HISTORY_COLUMNS


def append_snapshots(gold: DataFrame, as_of: datetime, run: int) -> DataFrame:
    """One compact history row per Gold container for this run; blank ids skipped."""
    cid = F.col("container_id")
    return gold.where(cid.isNotNull() & (F.trim(cid) != "")).select(
        "container_id",
        F.date_trunc("second", as_of_literal(as_of)).alias("ts"),
        F.lit(run).cast("int").alias("run"),
        F.col("lifecycle_stage").alias("stage"),
        F.round(F.col("current_lat"), 3).alias("lat"),
        F.round(F.col("current_lon"), 3).alias("lon"),
        F.round(F.col("days_to_lfd"), 2).alias("dtl"),
        F.col("action_status").alias("status"),
        F.round(F.col("burn_rate_usd"), 1).cast("double").alias("burn"),
        F.round(F.col("voyage_pct"), 1).alias("pct"),
        F.substring(F.col("vessel_name"), 1, 30).alias("vessel"),
        F.substring(F.col("current_loc"), 1, 40).alias("loc"),
    )


def retain_history(history: DataFrame, as_of: datetime, retention_days: int | None = None,
                   max_snapshots: int | None = None) -> DataFrame:
    """Keep the last `retention_days` and at most `max_snapshots` most recently appended rows per container."""
    days = retention_days if retention_days is not None else SETTINGS.history.retention_days
    cap = max_snapshots if max_snapshots is not None else SETTINGS.history.max_snapshots
    recent = history.where(F.col("ts") >= add_days(as_of_literal(as_of), -days))
    order = Window.partitionBy("container_id").orderBy(F.col("run").desc(), F.col("ts").desc())
    return recent.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= cap).drop("_n")


def retention_cuts(recent: DataFrame, max_snapshots: int) -> DataFrame:
    """Where the history of containers with more than `max_snapshots` rows is cut: container_id, cut (run, ts, equal).

    Rows older than the cut go, and of those at the cut itself `equal` stay.
    """
    over = recent.groupBy("container_id").count().where(F.col("count") > max_snapshots)
    newest = Window.partitionBy("container_id").orderBy(F.col("run").desc(), F.col("ts").desc())
    top = recent.join(over, "container_id", "left_semi").select("container_id", "run", "ts", F.row_number().over(newest).alias("n"))
    return (top.where(F.col("n") <= max_snapshots).groupBy("container_id", "run", "ts").agg(F.count("*").alias("equal"))
            .groupBy("container_id").agg(F.min(F.struct("run", "ts", "equal")).alias("cut")))


def within_cuts(rows: DataFrame, cuts: DataFrame) -> DataFrame:
    """The rows that `retention_cuts` keeps; only rows at a cut are counted."""
    at, cut = F.struct("run", "ts"), F.struct("cut.run", "cut.ts")
    joined = rows.join(cuts, "container_id", "left")
    equal = Window.partitionBy("container_id").orderBy("run")
    return joined.where(F.col("cut").isNull() | (at > cut)).select(*rows.columns).unionByName(
        joined.where(at == cut).withColumn("n", F.row_number().over(equal)).where(F.col("n") <= F.col("cut.equal")).select(*rows.columns))


def retained_by_day(rows: DataFrame, cuts: DataFrame, in_time: Column) -> tuple[dict[str, int], dict[str, int]]:
    """How many rows each day has, and how many of them are in time and kept by `within_cuts`."""
    newer = F.col("cut").isNull() | (F.struct("run", "ts") > F.struct("cut.run", "cut.ts"))
    days = rows.join(cuts, "container_id", "left").groupBy(F.to_date("ts").alias("day")).agg(
        F.count("*").alias("rows"), F.count_if(in_time & newer).alias("newer")).collect()
    equal = {r["day"]: r["equal"] for r in cuts.groupBy(F.to_date("cut.ts").alias("day")).agg(F.sum("cut.equal").alias("equal")).collect()}
    return {str(r["day"]): r["rows"] for r in days}, {str(r["day"]): r["newer"] + equal.get(r["day"], 0) for r in days}


SNAPSHOT_FIELDS = ("ts", "run", "stage", "dtl", "status", "burn", "pct")


def active_journeys(gold: DataFrame, retained: DataFrame) -> DataFrame:
    """Gold header plus the retained snapshots of every Gold container that has history."""
    per = retained.groupBy("container_id").agg(
        F.count(F.lit(1)).alias("snapshot_count"),
        F.min("ts").alias("first_ts"),
        F.array_sort(F.collect_list(F.struct(*SNAPSHOT_FIELDS))).alias("snapshots"),
    )
    header = gold.select("container_id", "trade_lane", "lease_type", "action_status", "lifecycle_stage", "dest_locode")
    return header.join(per, "container_id", "inner").select(
        "container_id", "trade_lane", "lease_type", "action_status", "lifecycle_stage", "dest_locode",
        "snapshot_count", "first_ts", "snapshots",
    )


RECENT_FIELDS = ("ts", "run", "stage", "lat", "lon", "dtl", "status", "burn", "pct")


def container_journey(retained: DataFrame, recent: int | None = None) -> DataFrame:
    k = recent if recent is not None else SETTINGS.history.journey_recent
    stats = retained.groupBy("container_id").agg(
        F.count(F.lit(1)).alias("snapshot_count"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
    )
    order = Window.partitionBy("container_id").orderBy(F.col("ts").desc(), F.col("run").desc())
    latest = (
        retained.withColumn("_n", F.row_number().over(order)).where(F.col("_n") <= k)
        .groupBy("container_id").agg(F.array_sort(F.collect_list(F.struct(*RECENT_FIELDS))).alias("recent"))
    )
    return stats.join(latest, "container_id").select("container_id", "snapshot_count", "first_ts", "last_ts", "recent")


def date_dimension(history: DataFrame) -> DataFrame:
    """Every UTC date from the first to the last snapshot, with no gaps."""
    bounds = history.agg(F.to_date(F.min("ts")).alias("lo"), F.to_date(F.max("ts")).alias("hi"))
    days = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("date"))
    return days.select(
        "date", F.year("date").alias("year"), F.month("date").alias("month"), F.dayofmonth("date").alias("day"),
        F.weekday("date").alias("weekday"),
    )


def buffer_trend(history: DataFrame) -> DataFrame:
    """Daily mean dtl and its trailing seven-calendar-day mean of daily means."""
    daily = history.where(F.col("dtl").isNotNull()).groupBy(F.to_date("ts").alias("date")).agg(
        F.avg("dtl").alias("daily_avg_dtl")
    )
    # one row per calendar day: the window runs over days, not snapshots
    trailing = Window.orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    return daily.withColumn("trend_7d", F.avg("daily_avg_dtl").over(trailing))


def history_rows(df: DataFrame) -> DataFrame:
    return df.select(*HISTORY_COLUMNS)
