"""Cleaning of the three feeds: time parsing, deduplication and current records.

All reductions are grouped aggregations with `min_by`/`max_by`, which Spark
pre-aggregates on the map side. A container or vessel that owns a large share of
the feed therefore never lands whole in one task: each map partition sends one
partial row per key, not its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaysight.functions.ports import standardize_ports
from quaysight.functions.times import iso_timestamp

BUCKET_SECONDS = 300

# (source table, time column) pairs parsed by the ISO rule.
FEED_TIME_COLUMNS = (
    ("terminal_events", "event_time"),
    ("ais_pings", "next_port_eta"),
    ("ais_pings", "ingested_at"),
    ("lease_contracts", "contract_lfd"),
)


def parse_feed_timestamps(feeds: dict[str, DataFrame]) -> DataFrame:
    """One row per feed row and time column: the raw text and its parsed UTC time."""
    parts = []
    for table, column in FEED_TIME_COLUMNS:
        parts.append(
            feeds[table].select(
                F.lit(table).alias("source_table"),
                F.lit(column).alias("column_name"),
                F.col("ingest_seq"),
                F.col(column).alias("raw"),
                iso_timestamp(F.col(column)).alias("parsed"),
            )
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def null_imo(col):
    """IMO 0 is the feeds' 'unknown vessel' sentinel."""
    return F.when(col != 0, col)


def clean_ais(pings: DataFrame, port_codes: DataFrame) -> DataFrame:
    """First ping per (IMO, raw ETA text), then drop those without position or IMO.

    The requirement check runs after the reduction on purpose: a group whose
    first ping lacks a position disappears even if later pings have one.
    """
    keyed = pings.select(
        "ingest_seq", null_imo(F.col("imo_number")).alias("imo_number"), "next_port_eta",
        "vessel_name", "current_lat", "current_lon", "next_port", "speed_knots",
    )
    first = (
        keyed.groupBy("imo_number", "next_port_eta")
        .agg(F.min_by(F.struct(*[c for c in keyed.columns]), F.col("ingest_seq")).alias("p"))
        .select("p.*")
        .where(F.col("current_lat").isNotNull() & F.col("current_lon").isNotNull() & F.col("imo_number").isNotNull())
    )
    std = standardize_ports(first, port_codes, {"next_port": "next_port_locode"})
    return std.select(
        "ingest_seq", "imo_number", "vessel_name", "current_lat", "current_lon", "next_port_locode",
        iso_timestamp(F.col("next_port_eta")).alias("eta_parsed"), "speed_knots",
    )


def first_ping_per_vessel(clean_pings: DataFrame) -> DataFrame:
    """The surviving ping with the smallest ingest_seq per IMO."""
    return (
        clean_pings.groupBy("imo_number")
        .agg(F.min_by(F.struct(*clean_pings.columns), F.col("ingest_seq")).alias("p"))
        .select("p.*")
    )


DEDUP_CARRIED = ("port_congestion", "terminal_code")


def dedup_events(events: DataFrame, port_codes: DataFrame, carried: tuple = DEDUP_CARRIED) -> DataFrame:
    """Earliest message per (container, type, fixed five-minute bucket).

    Ports are standardized after the reduction, so the port lookup touches only
    the surviving rows. `carried` names the payload columns kept besides those
    that Silver needs; Silver passes none, so the shuffle carries only what it uses.
    """
    parsed = events.select(
        "ingest_seq", "container_id", "event_type", iso_timestamp(F.col("event_time")).alias("event_ts"),
        "port_id", null_imo(F.col("imo_number")).alias("imo_number"), "trade_lane", *carried,
    ).where(F.col("container_id").isNotNull() & F.col("event_type").isNotNull() & F.col("event_ts").isNotNull())
    bucket = F.floor(F.unix_micros("event_ts") / F.lit(BUCKET_SECONDS * 1_000_000))
    # time and number lead the value, so they order it too, and what the group knows isn't repeated in it
    value = F.struct("event_ts", "ingest_seq", "port_id", "imo_number", "trade_lane", *carried)
    kept = (
        parsed.groupBy("container_id", "event_type", bucket.alias("_bucket"))
        .agg(F.min(value).alias("e"))
        .select("container_id", "event_type", "e.*")
    )
    std = standardize_ports(kept, port_codes, {"port_id": "port_locode"})
    return std.select(
        "ingest_seq", "container_id", "event_type", "event_ts", "port_locode", "imo_number", "trade_lane", *carried,
    )


LATEST_EVENT_FIELDS = ("event_type", "event_ts", "port_locode", "imo_number", "trade_lane")


def latest_event(deduped: DataFrame) -> DataFrame:
    """One row per container; each field is its latest non-null value by (event_ts, ingest_seq)."""
    order = F.struct("event_ts", "ingest_seq")
    aggs = [F.max(c).alias(c) if c == "event_ts" else F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(c)
            for c in LATEST_EVENT_FIELDS]
    return deduped.groupBy("container_id").agg(*aggs)


def clean_contracts(contracts: DataFrame, port_codes: DataFrame) -> DataFrame:
    """Newest usable revision per container, with standardized ports and parsed LFD."""
    usable = contracts.where(
        F.col("container_id").isNotNull() & F.col("lease_type").isNotNull() & F.col("contract_lfd").isNotNull()
    )
    cols = [
        "ingest_seq", "contract_id", "container_id", "lease_type", "origin_port", "destination_port",
        "trade_lane", "agreed_free_days", "per_diem_rate", "contract_lfd",
    ]
    newest = (
        usable.groupBy("container_id")
        .agg(F.max_by(F.struct(*cols), F.col("ingest_seq")).alias("c"))
        .select("c.*")
    )
    std = standardize_ports(newest, port_codes, {"origin_port": "origin_locode", "destination_port": "dest_locode"})
    return std.select(
        "contract_id", "container_id", "lease_type", "origin_locode", "dest_locode", "trade_lane",
        "agreed_free_days", "per_diem_rate", iso_timestamp(F.col("contract_lfd")).alias("lfd_parsed"),
    )


def raw_port_frequencies(sources: list[DataFrame], port_codes: DataFrame) -> DataFrame:
    """Every distinct raw port text (null included) with its standard code and count."""
    texts = sources[0]
    for s in sources[1:]:
        texts = texts.unionByName(s)
    counts = texts.groupBy("raw_port").agg(F.count(F.lit(1)).alias("occurrences"))
    std = standardize_ports(counts, port_codes, {"raw_port": "locode"})
    return std.select("raw_port", "locode", "occurrences")
