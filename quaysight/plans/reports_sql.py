"""Reference SQL (DuckDB dialect) for reports over Gold and for rules over voyage state.

Means and percentages are rounded half away from zero from integer sums, the
same way the Spark jobs round them, so ties agree exactly.
"""

from __future__ import annotations

from quaysight.plans.scoring_sql import AS_OF_SQL, GOLD_CTES


def half_up(num: str, den: str, places: int) -> str:
    """num / den rounded half away from zero to `places` decimals (num, den integers)."""
    n = f"(CAST({num} AS HUGEINT) * {10 ** places})"
    return (f"CASE WHEN {den} IS NULL OR {den} = 0 OR {num} IS NULL THEN NULL ELSE "
            f"sign({num}) * ((2 * abs({n}) + {den}) // (2 * {den})) / {10 ** places} END")


def cents(col: str) -> str:
    return f"CAST(round({col} * 100) AS BIGINT)"


FLEET_KPIS_SQL = f"""WITH {GOLD_CTES},
a AS (
  SELECT count(*) AS total_containers,
         count(*) FILTER (WHERE action_status = 'Critical') AS critical,
         count(*) FILTER (WHERE action_status = 'Warning') AS warning,
         count(*) FILTER (WHERE action_status = 'Safe') AS safe,
         coalesce(sum(burn_rate_usd) FILTER (WHERE action_status = 'Critical'), 0) AS critical_penalty_usd,
         sum({cents('days_to_lfd')}) AS s, count(days_to_lfd) AS n
  FROM gold)
SELECT total_containers, critical, warning, safe, CAST(critical_penalty_usd AS DECIMAL(18,2)) AS critical_penalty_usd,
       {half_up('s', '(n * 100)', 1)} AS avg_days_to_lfd
FROM a"""

LANE_SUMMARY_SQL = f"""WITH {GOLD_CTES}
SELECT trade_lane, count(*) AS count, count(*) FILTER (WHERE action_status = 'Critical') AS critical,
       CAST(coalesce(sum(burn_rate_usd) FILTER (WHERE action_status = 'Critical'), 0) AS DECIMAL(18,2)) AS critical_burn_usd
FROM gold GROUP BY trade_lane"""

LEASE_SUMMARY_SQL = f"""WITH {GOLD_CTES}
SELECT lease_type, count(*) AS count, count(*) FILTER (WHERE action_status = 'Critical') AS critical
FROM gold GROUP BY lease_type"""

LANE_PIVOT_SQL = f"""WITH {GOLD_CTES},
a AS (
  SELECT trade_lane, count(*) AS total,
         count(*) FILTER (WHERE action_status = 'Critical') AS critical,
         count(*) FILTER (WHERE action_status = 'Warning') AS warning,
         count(*) FILTER (WHERE action_status = 'Safe') AS safe,
         count(*) FILTER (WHERE lease_type = 'One-Way') AS one_way,
         count(*) FILTER (WHERE lease_type = 'Master Lease') AS master_lease,
         count(*) FILTER (WHERE lease_type = 'Long-Term') AS long_term,
         CAST(coalesce(sum(burn_rate_usd) FILTER (WHERE days_to_lfd <= 0), 0) AS DECIMAL(18,2)) AS overdue_burn_usd,
         sum({cents('days_to_lfd')}) AS s, count(days_to_lfd) AS n
  FROM gold GROUP BY trade_lane)
SELECT trade_lane, total, critical, warning, safe, one_way, master_lease, long_term, overdue_burn_usd,
       {half_up('s', '(n * 100)', 1)} AS avg_days_to_lfd
FROM a ORDER BY overdue_burn_usd DESC, trade_lane"""

LEASE_PIVOT_SQL = f"""WITH {GOLD_CTES},
a AS (
  SELECT lease_type, count(*) AS total,
         count(*) FILTER (WHERE action_status = 'Critical') AS critical,
         count(*) FILTER (WHERE action_status = 'Warning') AS warning,
         count(*) FILTER (WHERE action_status = 'Safe') AS safe,
         CAST(coalesce(sum(burn_rate_usd) FILTER (WHERE days_to_lfd <= 0), 0) AS DECIMAL(18,2)) AS overdue_burn_usd,
         sum({cents('per_diem_rate')}) AS rs, count(per_diem_rate) AS rn,
         sum(agreed_free_days) AS fs, count(agreed_free_days) AS fn
  FROM gold GROUP BY lease_type)
SELECT lease_type, total, critical, warning, safe, overdue_burn_usd,
       {half_up('rs', '(rn * 100)', 2)} AS avg_per_diem, {half_up('fs', 'fn', 1)} AS avg_free_days
FROM a"""

PRIORITY_SEGMENTS_SQL = f"""WITH {GOLD_CTES}
SELECT 'HIGH' AS segment, count(*) FILTER (WHERE action_status = 'Critical' AND lease_type = 'One-Way') AS containers FROM gold
UNION ALL SELECT 'MEDIUM', count(*) FILTER (WHERE lease_type = 'Master Lease') FROM gold
UNION ALL SELECT 'LOW', count(*) FILTER (WHERE lease_type = 'Long-Term') FROM gold"""

STATUS_TALLY_SQL = f"""WITH {GOLD_CTES},
s(action_status) AS (VALUES ('Critical'), ('Warning'), ('Safe')),
t AS (SELECT count(*) AS total FROM gold)
SELECT s.action_status, count(g.container_id) AS containers,
       CASE WHEN t.total > 0 THEN count(g.container_id) / t.total END AS share,
       CAST(coalesce(sum(g.burn_rate_usd) FILTER (WHERE g.days_to_lfd <= 0), 0) AS DECIMAL(18,2)) AS overdue_exposure_usd
FROM s CROSS JOIN t LEFT JOIN gold g ON g.action_status = s.action_status
GROUP BY s.action_status, t.total"""

LANE_RECOMMENDATION_SQL = f"""WITH {GOLD_CTES},
a AS (
  SELECT trade_lane_label, count(*) AS containers, count(*) FILTER (WHERE action_status = 'Critical') AS crit,
         sum({cents('days_to_lfd')}) AS ds, count(days_to_lfd) AS dn,
         sum({cents('burn_rate_usd')}) AS bs, count(burn_rate_usd) AS bn
  FROM gold GROUP BY trade_lane_label),
b AS (
  SELECT trade_lane_label, containers, {half_up('ds', '(dn * 100)', 1)} AS avg_dtl,
         {half_up('crit * 100', 'containers', 1)} AS pct_critical, {half_up('bs', '(bn * 100)', 0)} AS avg_burn
  FROM a)
SELECT *, CASE WHEN pct_critical >= 60 THEN 'pull boxes' WHEN pct_critical >= 30 THEN 'review' ELSE 'monitor' END
       AS recommendation
FROM b ORDER BY pct_critical DESC, avg_dtl ASC"""

TOP_PRIORITY_SQL = f"""WITH {GOLD_CTES}
SELECT CAST(row_number() OVER (ORDER BY priority_score DESC, days_to_lfd ASC NULLS LAST, container_id) AS INTEGER) AS rank,
       container_id, lease_type, trade_lane_label, days_to_lfd, burn_rate_usd, action_status
FROM gold ORDER BY rank LIMIT 5"""

STATE_DTL = f"round(CAST(epoch_us(lfd_iso) - epoch_us({AS_OF_SQL}) AS DECIMAL(20,0)) / 86400000000, 2)"

DAYS_TO_LFD_STATUS_SQL = f"""
SELECT container_id, CAST({STATE_DTL} AS DOUBLE) AS days_to_lfd,
       CASE WHEN {STATE_DTL} <= 0 THEN 'Critical' WHEN {STATE_DTL} <= 2 THEN 'Warning' ELSE 'Safe' END AS action_status
FROM voyage_state"""

BURN_RATE_SQL = f"""
SELECT container_id, CAST(round(CASE WHEN {STATE_DTL} <= 0 OR lifecycle_stage = 'OVERDUE' THEN
    CASE WHEN penalty_accrued_usd > 0 THEN penalty_accrued_usd
         ELSE per_diem_rate * greatest(-coalesce({STATE_DTL}, 0), 0) END
  ELSE per_diem_rate END, 2) AS DECIMAL(18,2)) AS burn_rate_usd
FROM voyage_state"""

VOYAGE_PROGRESS_SQL = """
SELECT container_id, CASE
  WHEN lifecycle_stage = 'AT_SEA' THEN CASE WHEN stage_hours_elapsed IS NULL THEN NULL ELSE
    CAST(round(CAST(least(100.0, 100.0 * stage_hours_elapsed / greatest(coalesce(CAST(transit_hours AS DOUBLE), 1.0), 1.0))
         AS DECIMAL(38,10)), 1) AS DOUBLE) END
  WHEN lifecycle_stage = 'GATE_IN' THEN 5.0 WHEN lifecycle_stage = 'ARRIVED' THEN 82.0
  WHEN lifecycle_stage = 'IN_FREE_DAYS' THEN 91.0 WHEN lifecycle_stage = 'OVERDUE' THEN 96.0
  WHEN lifecycle_stage = 'COMPLETE' THEN 100.0 ELSE 50.0 END AS voyage_pct
FROM voyage_state"""

RULE_BASED_DELAY_SQL = """
WITH w AS (
  SELECT *, CASE vessel_class WHEN 'Feeder' THEN 0.6 WHEN 'Panamax' THEN 0.85 WHEN 'Neopanamax' THEN 1.0
                               WHEN 'ULCV' THEN 1.3 END AS weight
  FROM completed_voyages),
r AS (
  SELECT container_id, eta_deviation_hours,
    CASE WHEN (14 * origin_congestion + 22 * dest_congestion) * weight
              + (seasonal_delay_factor - 1) * scheduled_transit_hours / 2 IS NULL
           OR scheduled_transit_hours IS NULL THEN NULL
         ELSE greatest(-0.15 * scheduled_transit_hours, (14 * origin_congestion + 22 * dest_congestion) * weight
              + (seasonal_delay_factor - 1) * scheduled_transit_hours / 2) END AS rule_hours
  FROM w)
SELECT container_id, rule_hours, eta_deviation_hours - rule_hours AS residual FROM r"""

DATE_DIMENSION_SQL = """
WITH b AS (SELECT CAST(min(ts) AS DATE) AS lo, CAST(max(ts) AS DATE) AS hi FROM container_history),
d AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b)
SELECT date, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day, CAST(isodow(date) - 1 AS INTEGER) AS weekday
FROM d"""

BUFFER_TREND_SQL = """
WITH d AS (SELECT CAST(ts AS DATE) AS date, avg(dtl) AS daily_avg_dtl FROM container_history
           WHERE dtl IS NOT NULL GROUP BY 1)
SELECT date, daily_avg_dtl,
       avg(daily_avg_dtl) OVER (ORDER BY date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW) AS trend_7d
FROM d"""
