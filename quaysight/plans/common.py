"""Shared building blocks of the jobs: input tables, Silver and Gold frames."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaysight.operators.clean import clean_ais, clean_contracts, dedup_events, first_ping_per_vessel, latest_event
from quaysight.operators.joins import join_vessel_position, join_voyage_state, label_dimensions, merge_silver
from quaysight.operators.risk import score_containers
from quaysight.sources.lake import Lake
from quaysight.sources.tables import Tables

log = logging.getLogger("quaysight")


class Job:
    """Inputs and storage of one job run over one data folder."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self.tables = Tables(spark, base_dir)
        self._lake: Lake | None = None

    @property
    def lake(self) -> Lake:
        if self._lake is None:
            self._lake = Lake.for_inputs(self.spark, self.base_dir)
        return self._lake


def fingerprint(table: DataFrame) -> str:
    """Tells whether a table's rows have changed, in one pass and whatever their order."""
    return str(tuple(table.agg(F.count("*"), F.sum(F.xxhash64(*table.columns).cast("decimal(38,0)"))).first()))


def silver_frame(t: Tables) -> DataFrame:
    """Silver: latest event per container, its vessel's first clean ping, its current contract."""
    ports = t.port_codes
    latest = latest_event(dedup_events(t.terminal_events, ports, carried=()))
    pings = first_ping_per_vessel(clean_ais(t.ais_pings, ports))
    contracts = clean_contracts(t.lease_contracts, ports)
    return merge_silver(join_vessel_position(latest, pings), contracts)


def enriched_silver(t: Tables, silver: DataFrame | None = None) -> DataFrame:
    silver = silver if silver is not None else silver_frame(t)
    return label_dimensions(join_voyage_state(silver, t.voyage_state), t.port_codes)


def gold_frame(t: Tables, as_of: datetime, run: int, silver: DataFrame | None = None) -> DataFrame:
    """Gold rows (unordered) computed from the inputs."""
    return score_containers(enriched_silver(t, silver), as_of, run)
