"""Mart tests count failing rows right, and named tables are replaced only by tables with rows."""

from decimal import Decimal

from quaysight.operators import quality
from quaysight.plans import publish, reports, scoring, state


def test_failing_rows_are_counted_per_test(spark):
    stg = spark.createDataFrame(
        [("A", "TRANS_PAC", "One-Way", "Safe", Decimal(1), 1), ("A", "NOWHERE", "Hire", "Safe", None, 1), ("B", None, None, "Late", Decimal(2), None),
         (None, "ASIA_EUR", "One-Way", None, Decimal(2), 1), (None, "ASIA_EUR", "Hire", "Critical", Decimal(2), 1)],
        "container_id string, trade_lane string, lease_type string, action_status string, per_diem_rate_usd decimal(18,2), run_ts int")
    lane = spark.createDataFrame([("TRANS_PAC", 1, 0.5), ("TRANS_PAC", 2, None), ("TRANS_PAC", None, 1.0), ("X", 1, 1.0)],
                                 "trade_lane string, container_count long, pct_critical double")
    found = {(r.model, r.column_name, r.check_name): r.failing_rows for r in quality.mart_test_results({"stg": stg, "lane": lane, "status": stg.limit(0)}).collect()}
    assert list(found) and set(found) == set(quality.MART_TESTS) and len(found) == 20
    assert {k: v for k, v in found.items() if v} == {
        ("stg", "container_id", "not_null"): 2, ("stg", "container_id", "unique"): 2, ("stg", "trade_lane", "not_null"): 1,
        ("stg", "trade_lane", "relationships"): 1, ("stg", "lease_type", "not_null"): 1, ("stg", "lease_type", "accepted_values"): 2,
        ("stg", "action_status", "not_null"): 1, ("stg", "action_status", "accepted_values"): 1, ("stg", "per_diem_rate_usd", "not_null"): 1,
        ("stg", "run_ts", "not_null"): 1, ("lane", "trade_lane", "unique"): 3, ("lane", "trade_lane", "relationships"): 1,
        ("lane", "container_count", "not_null"): 1, ("lane", "pct_critical", "not_null"): 1}


def test_published_tables_keep_their_rows_when_an_input_is_empty(spark, own_copy):
    names = ("terminal_events", "ais_pings", "lease_contracts", "voyage_state", "port_codes")
    for name in names:
        rows = spark.read.parquet(f"{own_copy}/{name}.parquet")
        (rows.limit(0) if name == "ais_pings" else rows).write.parquet(f"{own_copy}/cut/{name}.parquet")
    first = {f"{r.namespace}.{r.table_name}": r for r in publish.warehouse_publish(spark, own_copy).collect()}
    assert len(first) == 8 and not any(r.skipped for r in first.values())
    assert all(spark.table(t).count() == r.rows for t, r in first.items() if t != publish.GOLD_HISTORY)
    second = {f"{r.namespace}.{r.table_name}": r for r in publish.warehouse_publish(spark, f"{own_copy}/cut").collect()}
    assert {t for t, r in second.items() if r.skipped} == {"bronze.ais_feed", "gold.market"}
    assert spark.table("bronze.ais_feed").count() == first["bronze.ais_feed"].rows
    assert spark.table("silver.merged_containers").where("vessel_name is not null").count() == 0


def test_manifest_and_stages_count_what_the_run_wrote(spark, own_copy):
    gold = scoring.container_risk(spark, own_copy)
    manifest = reports.run_manifest(spark, own_copy).first()
    status = {r.action_status: r["count"] for r in gold.groupBy("action_status").count().collect()}
    assert (manifest.gold_rows, manifest.critical, manifest.warning, manifest.safe) == (gold.count(), status["Critical"], status["Warning"], status["Safe"])
    assert manifest.inputs == ["ais_pings", "lease_contracts", "port_codes", "terminal_events", "voyage_state"] and manifest.duration_s >= 0
    tick = state.fleet_state_tick(spark, own_copy).where("lifecycle_stage <> 'COMPLETE'")
    stages = {r.lifecycle_stage: r.containers for r in state.stage_distribution(spark, own_copy).collect()}
    assert stages == {r.lifecycle_stage: r["count"] for r in tick.groupBy("lifecycle_stage").count().collect()}
