"""Landing, publishing and the hourly Gold run.

Bronze keeps every feed row as read with its declared schema. The warehouse
publish registers each layer as a named table in its namespace; Gold history
is appended partitioned by run date and run id with dynamic partition
overwrite, so retrying a run replaces exactly its own partition.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quaysight import config
from quaysight.functions.times import iso_timestamp
from quaysight.operators import history, marts, market, star
from quaysight.operators.joins import SILVER_COLUMNS
from quaysight.operators.risk import GOLD_COLUMNS, priority_order, score_containers
from quaysight.plans.common import Job, enriched_silver, gold_frame, silver_frame
from quaysight.session import storage_root
from quaysight.sources.lake import Lake
from quaysight.sources.tables import table_path

AS_OF = config.DEFAULT_AS_OF
RUN = config.DEFAULT_RUN
GOLD_HISTORY = "gold.containers_history"
RESCORED = tuple(config.utc("2026-08-06 03:00:00") + timedelta(days=d) for d in range(7))

# feed name, input table, main time column, warehouse table name
FEEDS = (
    ("events", "terminal_events", "event_time", "container_events"),
    ("ais", "ais_pings", "next_port_eta", "ais_feed"),
    ("contracts", "lease_contracts", "contract_lfd", "contracts"),
)


def bronze_feed_load(spark: SparkSession, base_dir: str, run: int = RUN) -> DataFrame:
    """Land the three feeds unchanged as Bronze Parquet and JSON Lines for the run; count rows and bad times."""
    job = Job(spark, base_dir)
    rows = []
    for feed, table, time_col, _ in FEEDS:
        df = getattr(job.tables, table)
        read_obs, write_obs = Observation(f"{feed}_read"), Observation(f"{feed}_written")
        observed = df.observe(read_obs, F.count(F.lit(1)).alias("n")).observe(
            write_obs, F.count(F.lit(1)).alias("n"), F.count_if(iso_timestamp(F.col(time_col)).isNull()).alias("bad"))
        path = job.lake.write(observed, f"bronze/{feed}/run={run}")
        job.lake.write(spark.read.parquet(path), f"bronze/{feed}_json/run={run}", fmt="json")
        rows.append((feed, read_obs.get["n"], write_obs.get["n"], write_obs.get["bad"]))
    return spark.createDataFrame(rows, "feed STRING, rows_read BIGINT, rows_written BIGINT, bad_time_rows BIGINT")


def gold_scoring_run(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF, run: int = RUN) -> DataFrame:
    """Score Silver into Gold, write Gold, the run summary and this run's history snapshots."""
    job = Job(spark, base_dir)
    gold_path = job.lake.write(gold_frame(job.tables, as_of, run), "gold/containers")
    gold = spark.read.parquet(gold_path)
    job.lake.write(marts.summary_document(gold, as_of, run).coalesce(1), f"gold/summary/run={run}", fmt="json")
    snaps = history.append_snapshots(gold, as_of, run)
    job.lake.append_partitions(snaps.withColumn("snap_date", F.to_date("ts")).withColumn("run_id", F.col("run")),
                               "history/container_history", ("snap_date", "run_id"))
    return gold.select(*GOLD_COLUMNS).orderBy(*priority_order())


def star_schema(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF, run: int = RUN) -> DataFrame:
    """Write the fact and its five dimensions; return the fact."""
    job = Job(spark, base_dir)
    gold = spark.read.parquet(job.lake.write(gold_frame(job.tables, as_of, run), "gold/containers"))
    fact_path = job.lake.write(star.fact_container_status(gold, as_of, run), "star/fact_container_status")
    fact = spark.read.parquet(fact_path)
    for name, dim in star.dimensions(gold, fact).items():
        job.lake.write(dim, f"star/{name}")
    return fact


def fleet_measures(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF) -> DataFrame:
    return star.fleet_measures(gold_frame(Job(spark, base_dir).tables, as_of, RUN))


def _publish(job: Job, df: DataFrame | None, namespace: str, name: str) -> tuple:
    """Write a new version of a named table, then point the name at it; an input without rows leaves the table as it is."""
    if df is None:
        return (namespace, name, None, True)
    obs, table = Observation(f"{namespace}_{name}"), f"{namespace}.{name}"
    path = job.lake.write(df.observe(obs, F.count(F.lit(1)).alias("n")), f"warehouse/{namespace}/{name}")
    if not obs.get["n"]:
        return (namespace, name, None, True)
    written = job.spark.read.parquet(path)
    if job.spark.catalog.tableExists(table) and job.spark.table(table).schema == written.schema:
        job.spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    else:
        job.spark.sql(f"DROP TABLE IF EXISTS {table}")
        job.spark.catalog.createTable(table, path=path, source="parquet")
    job.spark.catalog.refreshTable(table)
    return (namespace, name, obs.get["n"], False)


def _of_run(gold: DataFrame, at: datetime, run: int) -> DataFrame:
    return gold.select(*GOLD_COLUMNS, F.lit(at.date()).alias("run_date"), F.lit(run).alias("run_id"))


def keep_in_history(spark: SparkSession, rows: DataFrame, runs: list[tuple[datetime, int]], as_of: datetime) -> None:
    """Put the rows of `runs` in place of what the named history table holds of them; other runs stay.

    Columns that are new to the table are added. Runs past the expiry leave the table; as it is an external
    one, their files stay in storage.
    """
    warehouse = Lake(spark, f"{storage_root(spark)}/quaysight/warehouse")
    spark.sql("CREATE DATABASE IF NOT EXISTS gold")
    path = warehouse.append_partitions(rows, "containers_history", ("run_date", "run_id"))
    typed = {f.name: f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema}
    if not spark.catalog.tableExists(GOLD_HISTORY):
        spark.sql(f"CREATE TABLE {GOLD_HISTORY} ({', '.join(typed.values())}) USING parquet "
                  f"PARTITIONED BY (run_date, run_id) LOCATION '{path}'")
        spark.sql(f"ALTER TABLE {GOLD_HISTORY} RECOVER PARTITIONS")
    added = [typed[c] for c in typed if c not in spark.table(GOLD_HISTORY).columns]
    if added:
        spark.sql(f"ALTER TABLE {GOLD_HISTORY} ADD COLUMNS ({', '.join(added)})")
    partition = "PARTITION (run_date = DATE'{}', run_id = {})".format
    for at, run in runs:
        spark.sql(f"ALTER TABLE {GOLD_HISTORY} ADD IF NOT EXISTS {partition(at.date(), run)}")
    keep_from = str((as_of - timedelta(days=config.SETTINGS.history.warehouse_expiry_days)).date())
    for row in spark.sql(f"SHOW PARTITIONS {GOLD_HISTORY}").collect():
        day, run = (part.split("=")[1] for part in row["partition"].split("/"))
        if day < keep_from:
            spark.sql(f"ALTER TABLE {GOLD_HISTORY} DROP IF EXISTS {partition(day, run)}")
    spark.catalog.refreshTable(GOLD_HISTORY)


def rescore_history(spark: SparkSession, base_dir: str, runs: tuple[datetime, ...] = RESCORED) -> DataFrame:
    """Score past runs again with today's contracts, rules and state, and replace them in the Gold history.

    The feeds are cleaned and joined once; each run is then a projection at its own time. Returns totals per
    run, read from the history table.
    """
    job = Job(spark, base_dir)
    silver = spark.read.parquet(job.lake.write(enriched_silver(job.tables), "silver/enriched"))
    numbered = [(at, config.run_number(at)) for at in runs]
    scored = reduce(DataFrame.unionByName, (_of_run(score_containers(silver, at, run), at, run) for at, run in numbered))
    keep_in_history(spark, scored, numbered, max(runs))
    money = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(18,2)")
    return (spark.table(GOLD_HISTORY)
            .where(F.col("run_date").isin([at.date() for at in runs]) & F.col("run_id").isin([run for _, run in numbered]))
            .groupBy("run_ts").agg(
                F.count("*").alias("containers"), F.count_if(F.col("action_status") == "Critical").alias("critical"),
                F.avg("days_to_lfd").alias("avg_dtl"), money("burn_rate_usd").alias("burn_usd"),
                money("projected_exposure_7d_usd").alias("exposure_usd")))


def warehouse_publish(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF, run: int = RUN) -> DataFrame:
    """Publish Bronze, Silver and Gold as named tables and append Gold to its partitioned history."""
    job = Job(spark, base_dir)
    t = job.tables
    for ns in ("bronze", "silver", "gold"):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {ns}")

    def present(*names: str) -> bool:
        return all(job.lake.path_exists(table_path(base_dir, name)) for name in names)

    results = [_publish(job, getattr(t, table) if present(table) else None, "bronze", target) for _, table, _, target in FEEDS]
    feeds_present = present("terminal_events", "ais_pings", "lease_contracts", "port_codes")
    results.append(_publish(job, silver_frame(t).select(*SILVER_COLUMNS) if feeds_present else None, "silver", "merged_containers"))
    gold = summary = snapshot = None
    if feeds_present and present("voyage_state"):
        silver = job.lake.read("warehouse/silver/merged_containers")
        gold = spark.read.parquet(job.lake.write(gold_frame(t, as_of, run, silver), "gold/containers"))
        summary = marts.summary_document(gold, as_of, run)
    if present("api_payloads", "port_reports"):
        snapshot = market.market_snapshot(t.api_payloads, t.port_reports, t.port_codes, as_of)
    results += [_publish(job, gold, "gold", "containers"), _publish(job, summary, "gold", "summary"), _publish(job, snapshot, "gold", "market")]
    if gold is not None:
        keep_in_history(spark, _of_run(gold, as_of, run), [(as_of, run)], as_of)
    results.append(("gold", "containers_history", gold.count() if gold is not None else None, gold is None))
    return spark.createDataFrame(results, "namespace STRING, table_name STRING, rows BIGINT, skipped BOOLEAN")
