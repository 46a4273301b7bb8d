"""Data tests on the staging view and marts, and the raw feed contract.

Required columns are counted in one pass per model, other checks in a grouped pass
each. At most ten failing ids per check are collected, never all of them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quaysight import config

# (model, column) pairs of the required-column checks, in report order.
NOT_NULL_CHECKS = (
    ("stg", "container_id"), ("stg", "trade_lane"), ("stg", "lease_type"), ("stg", "action_status"),
    ("stg", "per_diem_rate_usd"), ("stg", "run_ts"), ("stg", "last_free_day_ts"),
    ("lane", "trade_lane"), ("lane", "container_count"), ("lane", "pct_critical"),
    ("status", "container_id"), ("status", "action_status"),
    ("lane_dim", "trade_lane"),
)
UNIQUE_CHECKS = (("stg", "container_id"), ("lane", "trade_lane"), ("status", "container_id"), ("lane_dim", "trade_lane"))
ACCEPTED_CHECKS = (
    ("stg", "lease_type", config.LEASE_TYPES),
    ("stg", "action_status", config.ACTION_STATUSES),
    ("status", "action_status", config.ACTION_STATUSES),
)
RELATIONSHIP_CHECKS = (("stg", "trade_lane"), ("lane", "trade_lane"), ("status", "trade_lane"))


def lane_dimension(spark) -> DataFrame:
    """The four trade lanes with labels and region pairs (a fixed business dimension)."""
    return spark.createDataFrame(list(config.LANES), "trade_lane STRING, trade_lane_label STRING, region_pair STRING")


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def check_not_null(models: dict[str, DataFrame], checks=NOT_NULL_CHECKS) -> DataFrame:
    """Rows with a null per required column, and up to ten of their container ids: one pass per model."""
    rows = []
    for model in dict.fromkeys(m for m, _ in checks):
        df, columns = models[model], [c for m, c in checks if m == model]
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        listed = counts.select(F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("failing_rows")) for c in columns])))
        if "container_id" in df.columns:
            empty = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
            ids = df.select(F.explode(F.array_compact(empty)).alias("column_name"), "container_id").where(F.col("container_id").isNotNull())
            first = Window.partitionBy("column_name").orderBy("container_id")
            samples = ids.withColumn("n", F.row_number().over(first)).where(F.col("n") <= 10).groupBy("column_name").agg(
                F.collect_list("container_id").alias("sample_ids"))
            listed = listed.join(samples, "column_name", "left")
        else:
            listed = listed.withColumn("sample_ids", F.lit(None).cast("array<string>"))
        rows.append(listed.select(F.lit(model).alias("model"), "column_name", "failing_rows",
                                  F.coalesce("sample_ids", F.array().cast("array<string>")).alias("sample_ids")))
    return _union(rows)


def check_unique(models: dict[str, DataFrame], checks=UNIQUE_CHECKS) -> DataFrame:
    rows = []
    for model, column in checks:
        dup = (
            models[model].where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
        )
        rows.append(dup.select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                               F.col(column).cast("string").alias("value"), "rows"))
    return _union(rows)


def check_accepted_values(models: dict[str, DataFrame], checks=ACCEPTED_CHECKS) -> DataFrame:
    rows = []
    for model, column, accepted in checks:
        bad = (
            models[model].where(F.col(column).isNotNull() & ~F.col(column).isin(*accepted))
            .groupBy(column).agg(F.count(F.lit(1)).alias("rows"))
        )
        rows.append(bad.select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                               F.col(column).alias("value"), "rows"))
    return _union(rows)


def check_relationships(models: dict[str, DataFrame], lanes: DataFrame, checks=RELATIONSHIP_CHECKS) -> DataFrame:
    rows = []
    dim = F.broadcast(lanes.select(F.col("trade_lane").alias("_dim_lane")))
    for model, column in checks:
        df = models[model].where(F.col(column).isNotNull())
        orphan = df.join(dim, df[column] == dim["_dim_lane"], "left_anti").groupBy(column).agg(
            F.count(F.lit(1)).alias("rows")
        )
        rows.append(orphan.select(F.lit(model).alias("model"), F.lit(column).alias("column_name"),
                                  F.col(column).alias("value"), "rows"))
    return _union(rows)


#: The tests of the written marts, in report order.
MART_TESTS = (
    ("stg", "container_id", "not_null"), ("stg", "container_id", "unique"),
    ("stg", "trade_lane", "not_null"), ("stg", "trade_lane", "relationships"),
    ("stg", "lease_type", "not_null"), ("stg", "lease_type", "accepted_values"),
    ("stg", "action_status", "not_null"), ("stg", "action_status", "accepted_values"),
    ("stg", "per_diem_rate_usd", "not_null"), ("stg", "run_ts", "not_null"),
    ("lane", "trade_lane", "not_null"), ("lane", "trade_lane", "unique"), ("lane", "trade_lane", "relationships"),
    ("lane", "container_count", "not_null"), ("lane", "pct_critical", "not_null"),
    ("status", "container_id", "not_null"), ("status", "container_id", "unique"),
    ("status", "trade_lane", "relationships"),
    ("status", "action_status", "not_null"), ("status", "action_status", "accepted_values"),
)


def mart_test_results(models: dict[str, DataFrame], tests=MART_TESTS) -> DataFrame:
    """Failing rows of every test, 0 where it passes: one pass per table, and one more for each of its unique keys."""
    accepted = {(m, c): vals for m, c, vals in ACCEPTED_CHECKS} | {(m, c): config.LANE_CODES for m, c in RELATIONSHIP_CHECKS}

    def failing(model: str, column: str, check: str):
        value = F.col(column)
        return F.count_if(value.isNull() if check == "not_null" else ~value.isin(*accepted[model, column]))

    def results(model: str, columns: DataFrame, of: list[tuple[str, str]]) -> DataFrame:
        rows = [F.struct(F.lit(c).alias("column_name"), F.lit(k).alias("check_name"), F.col(f"{c} {k}").alias("failing_rows")) for c, k in of]
        return columns.select(F.lit(model).alias("model"), F.inline(F.array(*rows)))

    found = []
    for model in dict.fromkeys(m for m, _, _ in tests):
        own = [(c, k) for m, c, k in tests if m == model]
        by_row = [(c, k) for c, k in own if k != "unique"]
        found.append(results(model, models[model].agg(*(failing(model, c, k).alias(f"{c} {k}") for c, k in by_row)), by_row))
        for column in (c for c, k in own if k == "unique"):
            sizes = models[model].where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("n"))
            total = sizes.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).alias(f"{column} unique"))
            found.append(results(model, total, [(column, "unique")]))
    return _union(found)


# ---------------------------------------------------------------- raw feed contract
REQUIRED_FEED_COLUMNS = {
    "events": ("ingest_seq", "container_id"),
    "contracts": ("ingest_seq", "container_id"),
    "ais": ("ingest_seq", "speed_knots", "current_lat", "current_lon"),
}


class FeedContractError(ValueError):
    """A feed lacks a column that the contract requires."""


def require_columns(feed: str, df: DataFrame) -> None:
    missing = [c for c in REQUIRED_FEED_COLUMNS[feed] if c not in df.columns]
    if missing:
        raise FeedContractError(f"feed {feed} lacks required columns {missing}")


def _bad_id(col):
    return col.isNull() | (F.length(col) != 11) | ~F.substring(col, 1, 4).rlike("^[A-Za-z]{4}$")


def check_feed_contract(events: DataFrame, contracts: DataFrame, pings: DataFrame) -> DataFrame:
    """Every (feed row, broken rule) pair; a missing required column fails the job."""
    for feed, df in (("events", events), ("contracts", contracts), ("ais", pings)):
        require_columns(feed, df)
    speed = F.col("speed_knots")
    parts = [
        events.where(_bad_id(F.col("container_id"))).select(F.lit("events").alias("feed"), "ingest_seq",
                                                              F.lit("events_id").alias("rule")),
        contracts.where(_bad_id(F.col("container_id"))).select(F.lit("contracts").alias("feed"), "ingest_seq",
                                                                 F.lit("contracts_id").alias("rule")),
        pings.where(speed.isNull() | (speed < 0) | (speed > 25)).select(F.lit("ais").alias("feed"), "ingest_seq",
                                                                        F.lit("ais_speed").alias("rule")),
        pings.where(F.col("current_lat").isNull() | F.col("current_lon").isNull()).select(
            F.lit("ais").alias("feed"), "ingest_seq", F.lit("ais_position").alias("rule")),
    ]
    return _union(parts)
