"""Container risk rules as Column expressions.

Each rule is a pure function of columns so that Catalyst folds the whole risk
projection into one whole-stage-codegen span. Days are exact DECIMAL values
(rounded half away from zero) so that status thresholds do not depend on binary
floating point; money stays DECIMAL(18,2) until it is reported.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quaysight import config
from quaysight.config import SETTINGS
from quaysight.functions.times import days_between

DAYS = "decimal(12,2)"
MONEY = "decimal(18,2)"


def days_to_lfd(lfd: Column, clock: Column) -> Column:
    """(LFD - clock) in days to 2 places, exact; negative when overdue."""
    return days_between(lfd, clock, 2).cast(DAYS)


def action_status(dtl: Column, warning_days: float = SETTINGS.risk.warning_days) -> Column:
    """<= 0 Critical, <= warning_days Warning, else Safe (null is Safe)."""
    return (
        F.when(dtl <= 0, F.lit("Critical"))
        .when(dtl <= F.lit(warning_days).cast(DAYS), F.lit("Warning"))
        .otherwise(F.lit("Safe"))
    )


def burn_rate(dtl: Column, stage: Column, penalty: Column, rate: Column) -> Column:
    """Dollars accrued when late (penalty, else overdue days x rate), else the daily rate."""
    late = (dtl <= 0) | (stage == "OVERDUE")
    overdue_days = F.greatest(-F.coalesce(dtl, F.lit(0).cast(DAYS)), F.lit(0).cast(DAYS))
    amount = F.when(late, F.when(penalty > 0, penalty).otherwise(rate * overdue_days)).otherwise(rate)
    return F.round(amount, 2).cast(MONEY)


def priority_score(status: Column, stage: Column, dtl: Column, eta_days: Column) -> Column:
    """Urgency from 1 to 10; the first rule that holds wins."""
    r = SETTINGS.risk
    low, mid, high = r.free_days_bands
    return (
        F.when(
            (status == "Critical") | (stage == "OVERDUE"),
            F.when(dtl < -r.severe_late_days, 10).when(dtl < -r.critical_late_days, 9).otherwise(8),
        )
        .when(stage == "IN_FREE_DAYS", F.when(dtl <= low, 7).when(dtl <= mid, 6).when(dtl <= high, 5).otherwise(4))
        .when(stage.isin("ARRIVED", "DISCHARGING"), 3)
        .when(stage == "AT_SEA", F.when(eta_days <= r.arriving_soon_days, 2).otherwise(1))
        .when(status == "Warning", 4)
        .otherwise(1)
        .cast("int")
    )


def exposure_amount(stage: Column, dtl: Column, burn: Column, rate: Column, horizon: int) -> Column:
    """Demurrage exposure over the next `horizon` days, unrounded."""
    h = F.lit(horizon).cast(DAYS)
    zero = F.lit(0).cast(DAYS)
    chargeable_days = F.greatest(h - F.greatest(zero, dtl), zero)
    return (
        F.when(stage == "OVERDUE", burn + h * rate)
        .when(stage.isin(*config.EXPOSED_STAGES), F.when(dtl.isNull(), zero).otherwise(chargeable_days * rate))
        .otherwise(zero)
    )


def projected_exposure(stage: Column, dtl: Column, burn: Column, rate: Column, horizon: int | None = None) -> Column:
    """Demurrage exposure over the next `horizon` days in dollars and cents."""
    days = horizon if horizon is not None else SETTINGS.risk.horizon_days
    return F.round(exposure_amount(stage, dtl, burn, rate, days), 2).cast(MONEY)


def imputed_eta(eta: Column, lane: Column, clock: Column) -> Column:
    """The ETA, or the clock plus the lane's typical sailing days when missing."""
    days = F.lit(config.IMPUTED_ETA_DAYS_OTHER)
    for lane_code, n in reversed(list(config.IMPUTED_ETA_DAYS.items())):
        days = F.when(lane == lane_code, F.lit(n)).otherwise(days)
    return F.coalesce(eta, F.timestamp_micros(F.unix_micros(clock) + days.cast("long") * F.lit(86_400_000_000)))


def eta_days_remaining(eta: Column, clock: Column) -> Column:
    """max(0, ETA - clock) in days to 1 place; 99.0 without an ETA."""
    return F.when(eta.isNull(), F.lit(99.0)).otherwise(
        F.greatest(days_between(eta, clock, 1), F.lit(0).cast("decimal(2,1)")).cast("double")
    )


def reposition_strategy(stage: Column, status: Column, dest_surplus: Column, lease_type: Column) -> Column:
    return (
        F.when(stage.isin("GATE_IN", "AT_SEA"), F.lit(config.STRATEGY_IN_TRANSIT))
        .when((stage == "OVERDUE") | (status == "Critical"), F.lit(config.STRATEGY_URGENT))
        .when(
            F.coalesce(dest_surplus, F.lit(False)),
            F.when(lease_type == "One-Way", F.lit(config.STRATEGY_ONE_WAY)).otherwise(F.lit(config.STRATEGY_REPOSITION)),
        )
        .otherwise(F.lit(config.STRATEGY_AWAIT))
    )


def location_label(vessel_name: Column, port_label: Column, port_locode: Column) -> Column:
    """'At Sea (<vessel>)' for any named vessel, else the port's label or code."""
    named = vessel_name.isNotNull() & (F.trim(vessel_name) != "")
    return F.when(named, F.concat(F.lit("At Sea ("), vessel_name, F.lit(")"))).otherwise(
        F.coalesce(port_label, port_locode)
    )


def voyage_progress(stage: Column, stage_hours: Column, transit_hours: Column) -> Column:
    """Percent of the voyage done: hours at sea over transit time, else a stage constant."""
    at_sea = F.least(
        F.lit(100.0), F.lit(100.0) * stage_hours / F.greatest(transit_hours.cast("double"), F.lit(1.0))
    )
    expr = F.when(stage == "AT_SEA", F.when(stage_hours.isNotNull(), F.round(at_sea, 1)))
    for name, pct in config.STAGE_PROGRESS.items():
        expr = expr.when(stage == name, F.lit(pct))
    return expr.otherwise(F.lit(config.STAGE_PROGRESS_OTHER))


def lane_label(lane: Column) -> Column:
    expr = F.when(lane.isNull(), F.lit(None).cast("string"))
    for code, label, _ in config.LANES:
        expr = expr.when(lane == code, F.lit(label))
    return expr.otherwise(lane)


def lane_region(lane: Column) -> Column:
    expr = F.when(lane.isNull(), F.lit(None).cast("string"))
    for code, _, region in config.LANES:
        expr = expr.when(lane == code, F.lit(region))
    return expr
