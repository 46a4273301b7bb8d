"""Vessel registry, assignment and feed enrichment jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from quaysight import config
from quaysight.operators import clean, market, vessels
from quaysight.plans.common import Job

AS_OF = config.DEFAULT_AS_OF


def flatten_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    return vessels.flatten_positions(Job(spark, base_dir).tables.api_payloads)


def _normalized(t) -> DataFrame:
    return vessels.normalize_vessels(t.api_payloads, clean.clean_ais(t.ais_pings, t.port_codes))


def normalize_vessels(spark: SparkSession, base_dir: str) -> DataFrame:
    return _normalized(Job(spark, base_dir).tables).select(
        "payload_id", "imo_number", "mmsi", "vessel_name", "ship_type", "operator", "dwt", "lat", "lon", "position_source")


def merge_vessel_registry(spark: SparkSession, base_dir: str) -> DataFrame:
    t = Job(spark, base_dir).tables
    return vessels.merge_vessel_registry(_normalized(t), t.ais_pings)


def assign_vessels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vessel per tracked container: kept in port, locked when named, else assigned from the lane pool."""
    t = Job(spark, base_dir).tables
    registry = vessels.merge_vessel_registry(_normalized(t), t.ais_pings)
    return vessels.assign_vessels(t.voyage_state, registry)


def enrich_feeds(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    """Per tracked container: assigned vessel, repriced per diem, FX in force and port congestion."""
    t = Job(spark, base_dir).tables
    registry = vessels.merge_vessel_registry(_normalized(t), t.ais_pings)
    assigned = vessels.assign_vessels(t.voyage_state, registry)
    contracts = clean.clean_contracts(t.lease_contracts, t.port_codes)
    priced = market.price_per_diem(contracts, t.rate_card, t.api_payloads, as_of).select(
        "container_id", "multiplier", "priced_per_diem")
    fx = market.attach_fx(contracts, t.api_payloads, as_of)
    ports = market.port_congestion_context(t.voyage_state, t.port_reports, t.port_codes, as_of)
    return (assigned.join(ports, "container_id", "left")
            .join(priced, "container_id", "left")
            .join(fx, "container_id", "left"))
