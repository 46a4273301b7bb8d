"""Reference SQL (DuckDB dialect) for the cleaning and scoring jobs.

These statements state the same results as the Spark jobs in plain SQL over
the input tables registered as views under their own names. The test-suite
runs them in DuckDB and compares them with the Spark output.
"""

from __future__ import annotations

from quaysight.functions.ports import STRIP_PATTERN

ISO_RE = r"^(\d{4}-\d{2}-\d{2})(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d(?:\.\d{1,6})?)(Z|[+-]\d{2}:\d{2})?)?$"


def iso_sql(col: str) -> str:
    """ISO text to TIMESTAMPTZ, null when invalid."""
    s = f"trim({col}, ' ')"
    return (
        f"CASE WHEN regexp_full_match({s}, '{ISO_RE}') THEN TRY_CAST("
        f"regexp_extract({s}, '{ISO_RE}', 1) || 'T' || "
        f"coalesce(nullif(regexp_extract({s}, '{ISO_RE}', 2), ''), '00:00:00') || "
        f"coalesce(nullif(regexp_extract({s}, '{ISO_RE}', 3), ''), 'Z') AS TIMESTAMPTZ) END"
    )


def strip_sql(col: str) -> str:
    return f"regexp_replace({col}, '{STRIP_PATTERN}', '', 'g')"


PORT_LOOKUPS = """
port_code_lk AS (SELECT code AS lk_code FROM port_codes WHERE code IS NOT NULL),
port_alias_lk AS (
  SELECT a AS lk_alias, min(code) AS lk_alias_code
  FROM (SELECT unnest(aliases) AS a, code FROM port_codes) WHERE a IS NOT NULL GROUP BY a
)"""


def std_port_sql(col: str, code_alias: str, alias_alias: str) -> str:
    """Standardized LOCODE given the two joined lookups' aliases."""
    return (
        f"CASE WHEN {col} IS NULL OR {col} = '' THEN 'UNKNOWN' ELSE "
        f"coalesce({code_alias}.lk_code, {alias_alias}.lk_alias_code, upper({strip_sql(col)})) END"
    )


def std_port_joins(col: str, code_alias: str, alias_alias: str) -> str:
    return (
        f" LEFT JOIN port_code_lk {code_alias} ON {code_alias}.lk_code = upper({strip_sql(col)})"
        f" LEFT JOIN port_alias_lk {alias_alias} ON {alias_alias}.lk_alias = lower({strip_sql(col)})"
    )


AS_OF_SQL = "TIMESTAMPTZ '2026-08-13 00:00:00+00'"
RUN_SQL = "1441"

# Silver: deduplicated events reduced per container, first clean ping per
# vessel, newest contract per container.
SILVER_CTES = f"""
{PORT_LOOKUPS},
ev AS (
  SELECT ingest_seq, container_id, event_type, {iso_sql('event_time')} AS event_ts, port_id,
         nullif(imo_number, 0) AS imo_number, trade_lane, port_congestion, terminal_code
  FROM terminal_events
),
ev_dedup AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY container_id, event_type, floor(epoch_us(event_ts) / 300000000)
      ORDER BY event_ts, ingest_seq) AS rn
    FROM ev WHERE container_id IS NOT NULL AND event_type IS NOT NULL AND event_ts IS NOT NULL
  ) WHERE rn = 1
),
ev_clean AS (
  SELECT d.ingest_seq, d.container_id, d.event_type, d.event_ts,
         {std_port_sql('d.port_id', 'pc', 'pa')} AS port_locode,
         d.imo_number, d.trade_lane, d.port_congestion, d.terminal_code
  FROM ev_dedup d {std_port_joins('d.port_id', 'pc', 'pa')}
),
ev_latest AS (
  SELECT container_id,
    last(event_type ORDER BY event_ts, ingest_seq) FILTER (WHERE event_type IS NOT NULL) AS event_type,
    last(event_ts ORDER BY event_ts, ingest_seq) FILTER (WHERE event_ts IS NOT NULL) AS event_ts,
    last(port_locode ORDER BY event_ts, ingest_seq) FILTER (WHERE port_locode IS NOT NULL) AS port_locode,
    last(imo_number ORDER BY event_ts, ingest_seq) FILTER (WHERE imo_number IS NOT NULL) AS imo_number,
    last(trade_lane ORDER BY event_ts, ingest_seq) FILTER (WHERE trade_lane IS NOT NULL) AS trade_lane
  FROM ev_clean GROUP BY container_id
),
ais_first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT ingest_seq, nullif(imo_number, 0) AS imo_number, next_port_eta, vessel_name, current_lat, current_lon,
           next_port, speed_knots,
           row_number() OVER (PARTITION BY nullif(imo_number, 0), next_port_eta ORDER BY ingest_seq) AS rn
    FROM ais_pings
  ) WHERE rn = 1 AND current_lat IS NOT NULL AND current_lon IS NOT NULL AND imo_number IS NOT NULL
),
ais_clean AS (
  SELECT a.ingest_seq, a.imo_number, a.vessel_name, a.current_lat, a.current_lon,
         {std_port_sql('a.next_port', 'pc', 'pa')} AS next_port_locode,
         {iso_sql('a.next_port_eta')} AS eta_parsed, a.speed_knots
  FROM ais_first a {std_port_joins('a.next_port', 'pc', 'pa')}
),
ais_vessel AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY imo_number ORDER BY ingest_seq) AS rn FROM ais_clean
  ) WHERE rn = 1
),
lc_new AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY container_id ORDER BY ingest_seq DESC) AS rn
    FROM lease_contracts
    WHERE container_id IS NOT NULL AND lease_type IS NOT NULL AND contract_lfd IS NOT NULL
  ) WHERE rn = 1
),
lc_clean AS (
  SELECT c.contract_id, c.container_id, c.lease_type,
         {std_port_sql('c.origin_port', 'pc', 'pa')} AS origin_locode,
         {std_port_sql('c.destination_port', 'qc', 'qa')} AS dest_locode,
         c.trade_lane, c.agreed_free_days, c.per_diem_rate, {iso_sql('c.contract_lfd')} AS lfd_parsed
  FROM lc_new c {std_port_joins('c.origin_port', 'pc', 'pa')} {std_port_joins('c.destination_port', 'qc', 'qa')}
),
silver AS (
  SELECT e.container_id, e.event_type, e.event_ts AS event_time, e.port_locode, e.imo_number,
         coalesce(c.trade_lane, e.trade_lane) AS trade_lane,
         v.vessel_name, v.current_lat, v.current_lon, v.next_port_locode, v.eta_parsed, v.speed_knots,
         c.contract_id, c.lease_type, c.origin_locode, c.dest_locode, c.agreed_free_days, c.per_diem_rate,
         c.lfd_parsed
  FROM ev_latest e
  LEFT JOIN ais_vessel v ON v.imo_number = e.imo_number
  JOIN lc_clean c ON c.container_id = e.container_id
)"""

GOLD_CTES = f"""{SILVER_CTES},
enriched AS (
  SELECT s.*, vs.lifecycle_stage AS state_stage, coalesce(vs.lifecycle_stage, 'AT_SEA') AS stage,
         vs.penalty_accrued_usd AS penalty,
         CASE WHEN vs.container_id IS NULL THEN 0.0 ELSE vs.current_lat END AS st_lat,
         CASE WHEN vs.container_id IS NULL THEN 0.0 ELSE vs.current_lon END AS st_lon,
         vs.stage_hours_elapsed AS st_hours, vs.transit_hours AS st_transit,
         CASE s.trade_lane WHEN 'TRANS_PAC' THEN 'Trans-Pacific' WHEN 'TRANS_ATL' THEN 'Trans-Atlantic'
           WHEN 'ASIA_EUR' THEN 'Asia-Europe' WHEN 'INTRA_ASIA' THEN 'Intra-Asia' ELSE s.trade_lane END AS lane_label,
         coalesce(po.label, s.origin_locode) AS origin_label,
         coalesce(pd.label, s.dest_locode) AS dest_label, pd.surplus AS dest_surplus,
         pe.label AS event_port_label,
         coalesce(s.eta_parsed, {AS_OF_SQL} + to_days(CASE s.trade_lane WHEN 'TRANS_PAC' THEN 14 WHEN 'TRANS_ATL' THEN 10
           WHEN 'ASIA_EUR' THEN 22 WHEN 'INTRA_ASIA' THEN 5 ELSE 10 END)) AS eta,
         round(CAST(epoch_us(s.lfd_parsed) - epoch_us({AS_OF_SQL}) AS DECIMAL(20,0)) / 86400000000, 2) AS dtl
  FROM silver s
  LEFT JOIN voyage_state vs ON vs.container_id = s.container_id
  LEFT JOIN port_codes po ON po.code = s.origin_locode
  LEFT JOIN port_codes pd ON pd.code = s.dest_locode
  LEFT JOIN port_codes pe ON pe.code = s.port_locode
),
scored1 AS (
  SELECT *,
    CASE WHEN dtl <= 0 THEN 'Critical' WHEN dtl <= 2 THEN 'Warning' ELSE 'Safe' END AS status,
    greatest(round(CAST(epoch_us(eta) - epoch_us({AS_OF_SQL}) AS DECIMAL(20,0)) / 86400000000, 1), 0) AS eta_days,
    CAST(round(CASE WHEN dtl <= 0 OR stage = 'OVERDUE' THEN
        CASE WHEN penalty > 0 THEN penalty ELSE per_diem_rate * greatest(-coalesce(dtl, 0), 0) END
      ELSE per_diem_rate END, 2) AS DECIMAL(18,2)) AS burn
  FROM enriched
),
gold AS (
  SELECT container_id, contract_id, lease_type, trade_lane, lane_label AS trade_lane_label, vessel_name, imo_number,
    CASE WHEN vessel_name IS NOT NULL AND trim(vessel_name, ' ') <> '' THEN 'At Sea (' || vessel_name || ')'
         ELSE coalesce(event_port_label, port_locode) END AS current_loc,
    origin_locode, origin_label, dest_locode, dest_label, eta AS eta_parsed, lfd_parsed,
    CAST(dtl AS DOUBLE) AS days_to_lfd, agreed_free_days, per_diem_rate, burn AS burn_rate_usd,
    status AS action_status,
    CAST(CASE
      WHEN status = 'Critical' OR stage = 'OVERDUE' THEN CASE WHEN dtl < -7 THEN 10 WHEN dtl < -3 THEN 9 ELSE 8 END
      WHEN stage = 'IN_FREE_DAYS' THEN CASE WHEN dtl <= 1 THEN 7 WHEN dtl <= 3 THEN 6 WHEN dtl <= 7 THEN 5 ELSE 4 END
      WHEN stage IN ('ARRIVED', 'DISCHARGING') THEN 3
      WHEN stage = 'AT_SEA' THEN CASE WHEN eta_days <= 3 THEN 2 ELSE 1 END
      WHEN status = 'Warning' THEN 4 ELSE 1 END AS INTEGER) AS priority_score,
    stage AS lifecycle_stage, CAST({RUN_SQL} AS INTEGER) AS sim_run_count,
    st_lat AS current_lat, st_lon AS current_lon,
    CASE WHEN state_stage IS NULL THEN 50.0
         WHEN state_stage = 'AT_SEA' THEN CASE WHEN st_hours IS NULL THEN NULL ELSE
           CAST(round(CAST(least(100.0, 100.0 * st_hours / greatest(coalesce(CAST(st_transit AS DOUBLE), 1.0), 1.0)) AS DECIMAL(38,10)), 1) AS DOUBLE) END
         WHEN state_stage = 'GATE_IN' THEN 5.0 WHEN state_stage = 'ARRIVED' THEN 82.0
         WHEN state_stage = 'IN_FREE_DAYS' THEN 91.0 WHEN state_stage = 'OVERDUE' THEN 96.0
         WHEN state_stage = 'COMPLETE' THEN 100.0 ELSE 50.0 END AS voyage_pct,
    CAST(round(CASE WHEN stage = 'OVERDUE' THEN burn + 7 * per_diem_rate
      WHEN stage IN ('GATE_IN', 'AT_SEA', 'ARRIVED', 'DISCHARGING', 'IN_FREE_DAYS') THEN
        CASE WHEN dtl IS NULL THEN 0 ELSE greatest(7 - greatest(0, dtl), 0) * per_diem_rate END
      ELSE 0 END, 2) AS DECIMAL(18,2)) AS projected_exposure_7d_usd,
    CASE WHEN stage IN ('GATE_IN', 'AT_SEA') THEN 'N/A — In Transit'
         WHEN stage = 'OVERDUE' OR status = 'Critical' THEN 'URGENT — Clear Terminal'
         WHEN coalesce(dest_surplus, false) THEN CASE WHEN lease_type = 'One-Way' THEN 'One-Way Lease Match' ELSE 'Reposition Empty' END
         ELSE 'Await Local Demand' END AS repo_strategy,
    {AS_OF_SQL} AS run_ts
  FROM scored1
)"""

CONTAINER_RISK_SQL = f"WITH {GOLD_CTES}\nSELECT * FROM gold ORDER BY priority_score DESC, days_to_lfd ASC NULLS LAST, container_id"

SILVER_CLEAN_RUN_SQL = f"WITH {SILVER_CTES}\nSELECT * FROM silver"

DEDUP_EVENTS_SQL = f"WITH {SILVER_CTES}\nSELECT * FROM ev_clean"

LATEST_EVENT_SQL = f"WITH {SILVER_CTES}\nSELECT * FROM ev_latest"

CLEAN_AIS_SQL = f"WITH {SILVER_CTES}\nSELECT * FROM ais_clean"

CLEAN_CONTRACTS_SQL = f"WITH {SILVER_CTES}\nSELECT * FROM lc_clean"

STANDARDIZE_PORT_SQL = f"""WITH {PORT_LOOKUPS},
texts AS (
  SELECT port_id AS raw_port FROM terminal_events
  UNION ALL SELECT origin_port FROM lease_contracts
  UNION ALL SELECT destination_port FROM lease_contracts
  UNION ALL SELECT next_port FROM ais_pings
  UNION ALL SELECT port_code FROM port_reports
),
counts AS (SELECT raw_port, count(*) AS occurrences FROM texts GROUP BY raw_port)
SELECT t.raw_port, {std_port_sql('t.raw_port', 'pc', 'pa')} AS locode, t.occurrences
FROM counts t {std_port_joins('t.raw_port', 'pc', 'pa')}"""

PARSE_FEED_TIMESTAMPS_SQL = f"""
SELECT 'terminal_events' AS source_table, 'event_time' AS column_name, ingest_seq, event_time AS raw,
       {iso_sql('event_time')} AS parsed FROM terminal_events
UNION ALL
SELECT 'ais_pings', 'next_port_eta', ingest_seq, next_port_eta, {iso_sql('next_port_eta')} FROM ais_pings
UNION ALL
SELECT 'ais_pings', 'ingested_at', ingest_seq, ingested_at, {iso_sql('ingested_at')} FROM ais_pings
UNION ALL
SELECT 'lease_contracts', 'contract_lfd', ingest_seq, contract_lfd, {iso_sql('contract_lfd')} FROM lease_contracts"""
