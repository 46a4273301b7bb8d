"""Business constants and run parameters shared by every job.

Thresholds, lane tables and defaults live here in one place so that a data team
can review them together. Lookup tables that a user may replace (ports, rate
card, owners) are input tables, not constants.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime, timedelta, timezone


def utc(text: str) -> datetime:
    """Parse 'YYYY-MM-DD[ HH:MM:SS]' as an aware UTC datetime."""
    fmt = "%Y-%m-%d %H:%M:%S" if " " in text else "%Y-%m-%d"
    return datetime.strptime(text, fmt).replace(tzinfo=timezone.utc)


# Default run clock and run number for the hourly jobs.
DEFAULT_AS_OF = utc("2026-08-13 00:00:00")
DEFAULT_RUN = 1441
DEFAULT_ENVIRONMENT = "prod"


def run_number(at: datetime) -> int:
    """Number of the hourly run at a time."""
    return DEFAULT_RUN + (at - DEFAULT_AS_OF) // timedelta(hours=1)


# Trade lanes: code, display label and the region pair used by BI tools.
LANES = (
    ("TRANS_PAC", "Trans-Pacific", "Asia-North America"),
    ("TRANS_ATL", "Trans-Atlantic", "Europe-North America"),
    ("ASIA_EUR", "Asia-Europe", "Asia-Europe"),
    ("INTRA_ASIA", "Intra-Asia", "Asia-Asia"),
)
LANE_CODES = tuple(code for code, _, _ in LANES)

# Lease types accepted by the data tests.
LEASE_TYPES = ("One-Way", "Master Lease", "Long-Term")
ACTION_STATUSES = ("Critical", "Warning", "Safe")

# Days added to the run clock when a container has no ETA, per lane.
IMPUTED_ETA_DAYS = {"TRANS_PAC": 14, "TRANS_ATL": 10, "ASIA_EUR": 22, "INTRA_ASIA": 5}
IMPUTED_ETA_DAYS_OTHER = 10

# Voyage progress per stage; AT_SEA is computed from hours at sea.
STAGE_PROGRESS = {
    "GATE_IN": 5.0,
    "ARRIVED": 82.0,
    "IN_FREE_DAYS": 91.0,
    "OVERDUE": 96.0,
    "COMPLETE": 100.0,
}
STAGE_PROGRESS_OTHER = 50.0

# Stages that still carry demurrage exposure before the box is overdue.
EXPOSED_STAGES = ("GATE_IN", "AT_SEA", "ARRIVED", "DISCHARGING", "IN_FREE_DAYS")

# Reposition strategy labels (em dash with one space each side).
STRATEGY_IN_TRANSIT = "N/A — In Transit"
STRATEGY_URGENT = "URGENT — Clear Terminal"
STRATEGY_ONE_WAY = "One-Way Lease Match"
STRATEGY_REPOSITION = "Reposition Empty"
STRATEGY_AWAIT = "Await Local Demand"

# Freight index codes, the lane they price and their baseline value, in fold order.
FREIGHT_BASELINES = (
    ("FBX11", "TRANS_PAC", 3000.0),
    ("FBX13", "TRANS_PAC", 3200.0),
    ("FBX21", "TRANS_ATL", 2500.0),
    ("FBX31", "ASIA_EUR", 2800.0),
    ("FBX33", "ASIA_EUR", 2600.0),
    ("FBX51", "INTRA_ASIA", 1200.0),
)
MULTIPLIER_FLOOR = 0.5
MULTIPLIER_CAP = 2.5
SENTIMENT_HOT_ABOVE = 1.35
SENTIMENT_SOFT_BELOW = 0.80

# Exchange-rate defaults when no FX payload is in force.
FX_DEFAULTS = {"EUR": 0.92, "GBP": 0.79, "CNY": 7.24}

# Seasonal disruptions: name, active months, lanes, delay factor (in listed order).
DISRUPTIONS = (
    ("Typhoon Season", (7, 8, 9, 10), ("TRANS_PAC", "INTRA_ASIA"), 1.3),
    ("North Atlantic Winter", (11, 12, 1, 2), ("TRANS_ATL",), 1.2),
    ("Suez Congestion", tuple(range(1, 13)), ("ASIA_EUR",), 1.15),
    ("Us West Coast Labour", (6, 7, 8), ("TRANS_PAC",), 1.25),
)

# Port congestion and berth wait defaults.
DEFAULT_CONGESTION = 0.3
DEFAULT_WAIT_HOURS = 12.0
MIN_WAIT_HOURS = 4.0
WAIT_CONGESTION_WEIGHT = 0.8

# Rule-based delay model: weight per vessel class.
VESSEL_CLASS_WEIGHTS = {"Feeder": 0.6, "Panamax": 0.85, "Neopanamax": 1.0, "ULCV": 1.3}

# Vessel registry defaults and pool thresholds (minimum dwt per lane).
DEFAULT_DWT = 80000
CONTAINER_SHIP_TYPES = (70, 79)
MIN_VALID_IMO = 1_000_000
LANE_POOL_MIN_DWT = {"TRANS_PAC": 60000, "TRANS_ATL": 40000, "ASIA_EUR": 80000}


@dataclass(frozen=True)
class RiskRules:
    """Thresholds of the container risk rules."""

    warning_days: float = 2.0
    horizon_days: int = 7
    critical_late_days: float = 3.0
    severe_late_days: float = 7.0
    free_days_bands: tuple = (1.0, 3.0, 7.0)
    arriving_soon_days: float = 3.0


@dataclass(frozen=True)
class LifecycleRules:
    """Voyage state machine parameters."""

    arrival_dwell_hours: float = 12.0
    escalation_days: int = 14
    grace_days: int = 7

    @property
    def closure_days(self) -> int:
        return self.escalation_days + self.grace_days


@dataclass(frozen=True)
class AlertRules:
    """Escalation alert parameters."""

    overdue_days: float = 14.0
    cooldown_days: float = 7.0
    max_detail_lines: int = 50
    episode_gap_hours: float = 48.0
    unrouted: str = "UNROUTED"


@dataclass(frozen=True)
class HistoryRules:
    """Snapshot history retention."""

    retention_days: int = 30
    max_snapshots: int = 720
    journey_recent: int = 12
    warehouse_expiry_days: int = 180


@dataclass(frozen=True)
class ModelParams:
    """Boosted ETA-deviation model parameters."""

    rounds: int = 400
    max_depth: int = 5
    learning_rate: float = 0.05
    subsample: float = 0.8
    feature_subset: float = 0.8
    seed: int = 42
    train_fraction: float = 0.85
    numeric_features: tuple = (
        "departure_month",
        "departure_dow",
        "scheduled_transit_hours",
        "origin_congestion",
        "dest_congestion",
        "seasonal_delay_factor",
    )
    categorical_features: tuple = ("trade_lane", "lease_type", "vessel_class")


@dataclass(frozen=True)
class Settings:
    risk: RiskRules = field(default_factory=RiskRules)
    lifecycle: LifecycleRules = field(default_factory=LifecycleRules)
    alerts: AlertRules = field(default_factory=AlertRules)
    history: HistoryRules = field(default_factory=HistoryRules)
    model: ModelParams = field(default_factory=ModelParams)


SETTINGS = Settings()
