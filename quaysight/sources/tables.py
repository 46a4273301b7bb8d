"""Declared schemas of the input tables and a typed reader.

Every input is read with its declared schema, which spares a look at the files.
A column that the files lack reads as null; `check_feed_contract` looks for that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quaysight.sources.lake import Lake

SCHEMAS = {
    "terminal_events": (
        "ingest_seq BIGINT, container_id STRING, event_type STRING, event_time STRING, "
        "port_id STRING, terminal_code STRING, imo_number BIGINT, trade_lane STRING, "
        "port_congestion DOUBLE, _raw_source STRING"
    ),
    "ais_pings": (
        "ingest_seq BIGINT, vessel_name STRING, imo_number BIGINT, mmsi STRING, operator STRING, "
        "current_lat DOUBLE, current_lon DOUBLE, next_port STRING, next_port_eta STRING, "
        "speed_knots DOUBLE, course DOUBLE, nav_status STRING, ingested_at STRING, _ais_source STRING"
    ),
    "lease_contracts": (
        "ingest_seq BIGINT, contract_id STRING, container_id STRING, lease_type STRING, "
        "origin_port STRING, destination_port STRING, trade_lane STRING, agreed_free_days INT, "
        "per_diem_rate DECIMAL(18,2), contract_lfd STRING, market_sentiment STRING, fx_eur DOUBLE, "
        "fx_gbp DOUBLE, fx_cny DOUBLE, _raw_source STRING"
    ),
    "voyage_state": (
        "container_id STRING, contract_id STRING, lease_type STRING, trade_lane STRING, "
        "vessel_name STRING, imo_number BIGINT, operator STRING, origin_locode STRING, "
        "dest_locode STRING, free_days INT, per_diem_rate DECIMAL(18,2), transit_hours INT, "
        "gate_in_hours INT, lfd_iso TIMESTAMP, lifecycle_stage STRING, stage_hours_elapsed DOUBLE, "
        "total_hours_elapsed DOUBLE, penalty_accrued_usd DECIMAL(18,2), spawned_at TIMESTAMP, "
        "completed_at TIMESTAMP, current_lat DOUBLE, current_lon DOUBLE, current_loc STRING, "
        "speed_knots DOUBLE, vessel_locked BOOLEAN, spawn_run INT, berthed_vessel STRING, "
        "last_updated TIMESTAMP, closure_reason STRING"
    ),
    "container_history": (
        "container_id STRING, ts TIMESTAMP, run INT, stage STRING, lat DOUBLE, lon DOUBLE, "
        "dtl DOUBLE, status STRING, burn DOUBLE, pct DOUBLE, vessel STRING, loc STRING"
    ),
    "alert_log": (
        "container_id STRING, first_alert_at TIMESTAMP, escalation_count INT, "
        "last_alert_at STRING, owner_email STRING"
    ),
    "completed_voyages": (
        "container_id STRING, trade_lane STRING, lease_type STRING, vessel_class STRING, "
        "scheduled_departure TIMESTAMP, departure_month INT, departure_dow INT, "
        "scheduled_transit_hours DOUBLE, origin_congestion DOUBLE, dest_congestion DOUBLE, "
        "seasonal_delay_factor DOUBLE, per_diem_rate_usd DECIMAL(18,2), eta_deviation_hours DOUBLE"
    ),
    "api_payloads": (
        "payload_id BIGINT, source STRING, fetched_at TIMESTAMP, port_code STRING, body STRING"
    ),
    "port_reports": (
        "report_id BIGINT, port_code STRING, observed_at TIMESTAMP, congestion DOUBLE, wait_hours DOUBLE"
    ),
    "port_codes": (
        "code STRING, label STRING, surplus BOOLEAN, lat DOUBLE, lon DOUBLE, avg_wait_h DOUBLE, "
        "aliases ARRAY<STRING>"
    ),
    "rate_card": "lease_type STRING, trade_lane STRING, min_rate INT, max_rate INT, base_rate INT",
    "owner_routes": "scope STRING, route_key STRING, owner_name STRING, owner_email STRING",
}

# Tables whose size is fixed by the business (ports, rate card, owner routing);
# they are safe to broadcast at any data volume.
DIMENSIONS = ("port_codes", "rate_card", "owner_routes")


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema: `<name>.parquet`, or the JSON Lines of `<name>.json` if that is absent."""
    path, text = table_path(base_dir, name), f"{base_dir.rstrip('/')}/{name}.json"
    files = Lake(spark, base_dir)
    if not files.path_exists(path) and files.path_exists(text):
        return spark.read.schema(SCHEMAS[name]).json(text)
    return spark.read.schema(SCHEMAS[name]).parquet(path)


class Tables:
    """Lazy access to the input tables of one data folder, by attribute name."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self.read: list[str] = []

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self.read:
            self.read.append(name)
        return read_table(self.spark, self.base_dir, name)
