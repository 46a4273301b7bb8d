"""Structured Streaming versions of deduplication, latest event and refresh.

Every query keeps a checkpoint in the shared storage folder and writes each
micro-batch to its own output partition with dynamic overwrite, so a replayed
batch after a restart replaces its own rows instead of adding them again.
"""

from __future__ import annotations

from datetime import datetime
from types import SimpleNamespace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaysight import config
from quaysight.functions.ports import standardize_ports
from quaysight.functions.times import iso_timestamp
from quaysight.operators import alerts, clean, history, voyage
from quaysight.operators.joins import join_vessel_position, merge_silver
from quaysight.operators.risk import GOLD_COLUMNS, priority_order
from quaysight.plans.common import Job, fingerprint, gold_frame, silver_frame
from quaysight.sources.book import Book
from quaysight.sources.tables import SCHEMAS
from quaysight.streaming.files import new_files, partition_sink, run_available

AS_OF = config.DEFAULT_AS_OF
RUN = config.DEFAULT_RUN
GROUPS = 16  # of containers or vessels, each written as a whole; a large fleet needs thousands
DEDUP_TABLE = "stream/dedup_events"
DEDUP_COLUMNS = ("ingest_seq", "container_id", "event_type", "event_ts", "port_locode", "imo_number", "trade_lane",
                 "port_congestion", "terminal_code")


# ---------------------------------------------------------------- deduplicated events
def _parsed_events(events: DataFrame) -> DataFrame:
    return events.select(
        "ingest_seq", "container_id", "event_type", iso_timestamp(F.col("event_time")).alias("event_ts"), "port_id",
        clean.null_imo(F.col("imo_number")).alias("imo_number"), "trade_lane", "port_congestion", "terminal_code",
    ).where(F.col("container_id").isNotNull() & F.col("event_type").isNotNull() & F.col("event_ts").isNotNull())


def _dedup_parts(job: Job, lateness: str) -> tuple[DataFrame, DataFrame]:
    """Windows that are final, from the stored table, and those still open, as the stream's state has them."""
    ports = job.tables.port_codes
    parsed = _parsed_events(new_files(job.spark, job.base_dir, "terminal_events"))
    cols = parsed.columns
    windows = (
        parsed.withWatermark("event_ts", lateness)
        .groupBy("container_id", "event_type", F.window("event_ts", "5 minutes"))
        .agg(F.min_by(F.struct(*cols), F.struct("event_ts", "ingest_seq")).alias("e"))
        .select("e.*")
    )

    def finish(df: DataFrame) -> DataFrame:
        return standardize_ports(df, ports, {"port_id": "port_locode"}).select(*DEDUP_COLUMNS)

    checkpoint = f"{job.lake.root}/stream/_checkpoints/dedup_events"
    run_available(windows.writeStream.outputMode("append").foreachBatch(partition_sink(job, DEDUP_TABLE, finish)), checkpoint)
    nothing = finish(_parsed_events(job.tables.terminal_events).limit(0))
    still_open = nothing
    if job.lake.path_exists(f"{checkpoint}/state/0"):
        state = job.spark.read.format("statestore").load(checkpoint)
        still_open = finish(state.select("value.valueWithExtremumOrdering.*"))
    final = job.lake.read_partitioned(DEDUP_TABLE).select(*DEDUP_COLUMNS) if job.lake.has_partitioned(DEDUP_TABLE) else nothing
    return final, still_open


def stream_dedup_events(spark: SparkSession, base_dir: str, lateness: str = "7 days") -> DataFrame:
    """Earliest message per (container, type, 5-minute window).

    Windows are epoch-aligned tumbling windows, the same buckets as the batch job. A window is stored once,
    when the lateness bound has passed it, and never revised. The result also shows the windows that are
    still open as they stand, so on timely data it equals the batch deduplication.
    """
    final, still_open = _dedup_parts(Job(spark, base_dir), lateness)
    return final.unionByName(still_open)


# ---------------------------------------------------------------- latest event per container
LATEST_FIELDS = clean.LATEST_EVENT_FIELDS


def _merge_latest(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """Per container and field, keep the value whose own event time (then ingest_seq) is latest."""
    order = F.struct("event_ts", "ingest_seq")
    fresh = batch.groupBy("container_id").agg(*[
        F.max_by(F.struct(F.col(c).alias("v"), order.alias("o")), F.when(F.col(c).isNotNull(), order)).alias(c)
        for c in LATEST_FIELDS
    ])
    if current is None:
        return fresh
    both = current.unionByName(fresh)
    return both.groupBy("container_id").agg(*[
        F.max_by(F.col(c), F.when(F.col(c).isNotNull() & F.col(c).getField("v").isNotNull(), F.col(c).getField("o"))).alias(c)
        for c in LATEST_FIELDS
    ])


def stream_latest_event(spark: SparkSession, base_dir: str, lateness: str = "7 days", groups: int = GROUPS) -> DataFrame:
    """Merge final deduplicated messages into a keyed current-event table; open windows are merged on reading.

    The table is kept in groups of containers, and a batch writes only the groups again that it has messages for.
    """
    job = Job(spark, base_dir)
    final, still_open = _dedup_parts(job, lateness)
    book = Book(job.lake, "latest")

    def merge(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= book.facts.get("batch", -1):
            return
        current = book.read_parts("events", _values(_grouped(batch, book, groups), "group")) if book.parts("events") else None
        book.write_parts(_grouped(_merge_latest(current, batch), book, groups), "events", "group")
        book.commit(batch=batch_id)

    if job.lake.has_partitioned(DEDUP_TABLE):
        stream = spark.readStream.schema(final.schema).parquet(f"{job.lake.root}/{DEDUP_TABLE}")
        run_available(stream.writeStream.foreachBatch(merge), f"{job.lake.root}/stream/_checkpoints/latest_event")
    state = _merge_latest(book.read_parts("events"), still_open)
    return state.select("container_id", *[F.col(c).getField("v").alias(c) for c in LATEST_FIELDS])


# ---------------------------------------------------------------- incremental refresh
FEED_TABLES = ("terminal_events", "ais_pings", "lease_contracts")
TASK_MESSAGES = 50_000  # that one task sorts, so its memory stays the same as the feed grows


def _land(job: Job, book: Book, table: str, groups: int) -> None:
    """Take new files of a feed into its groups, and note which groups of containers or vessels they touch."""
    key = "imo_number" if table == "ais_pings" else "container_id"

    def write(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= book.facts.get(table, -1):
            return
        written = book.write_parts(_grouped(batch, book, groups, key), table, "group", add=True)
        waiting = set(book.facts.get(f"new {key}", [])) | set(written)
        book.commit(**{table: batch_id, f"new {key}": sorted(waiting)})

    run_available(new_files(job.spark, job.base_dir, table).writeStream.foreachBatch(write), f"{job.lake.root}/stream/_checkpoints/bronze_{table}")


def _current_silver(job: Job, groups: int) -> tuple[DataFrame, Book]:
    """Land new feed files, then clean and join again only the groups of containers that they touch.

    A group has the containers whose ids have the same hash. New pings touch the groups whose containers are
    on their vessels by Silver. What is touched is committed with the files, so a run that stops is made up for by the next one.
    """
    book = Book(job.lake, "refresh")
    for table in FEED_TABLES:
        _land(job, book, table, groups)
    ports, facts = job.tables.port_codes, book.facts
    rules = fingerprint(ports)
    containers, vessels = set(facts.get("new container_id", [])), facts.get("new imo_number", [])
    if facts.get("ports") != rules:
        containers, vessels = set(book.parts("terminal_events")), book.parts("ais_pings")
    elif vessels and book.parts("silver"):
        new = book.read_parts("ais_pings", vessels).select("imo_number").distinct()
        containers |= set(_values(_grouped(book.read_parts("silver").join(new, "imo_number", "left_semi"), book, groups), "group"))
    of = lambda table, parts: _typed(job, table, book.read_parts(table, parts))
    if vessels:
        first = clean.first_ping_per_vessel(clean.clean_ais(of("ais_pings", vessels), ports))
        book.write_parts(_grouped(first, book, groups, "imo_number"), "positions", "group")
    if containers:
        parts = sorted(containers)
        latest = _latest_events(of("terminal_events", parts), ports)
        pings = book.read_parts("positions")  # one row a vessel
        if pings is None:
            pings = clean.first_ping_per_vessel(clean.clean_ais(of("ais_pings", []), ports))
        silver = merge_silver(join_vessel_position(latest, pings), clean.clean_contracts(of("lease_contracts", parts), ports))
        for part in parts:
            book.tables.pop(f"silver/{part}", None)
        book.write_parts(_grouped(silver, book, groups), "silver", "group")
    if containers or vessels:
        book.commit(**{"new container_id": [], "new imo_number": [], "ports": rules, "rewritten": sorted(containers)})
    silver = book.read_parts("silver")
    return silver if silver is not None else silver_frame(SimpleNamespace(**{t: of(t, []) for t in FEED_TABLES}, port_codes=ports)), book


def _latest_events(events: DataFrame, ports: DataFrame) -> DataFrame:
    """The latest event of each container, from messages that are shuffled once, by container.

    A container with more messages than one task should take would hold that task up. Its messages are deduplicated
    wherever they fall, and each task reduces them before they meet.
    """
    def latest(rows: DataFrame) -> DataFrame:
        return clean.latest_event(clean.dedup_events(rows, ports, carried=()))

    sent = events.where("container_id is not null")
    many = F.when(F.col("count") > TASK_MESSAGES, F.col("container_id"))
    found = sent.groupBy("container_id").count().agg(F.sum("count").alias("rows"), F.collect_list(many).alias("busy")).first()
    busy, tasks = F.col("container_id").isin(found["busy"]), 1 + (found["rows"] or 0) // TASK_MESSAGES
    return latest(sent.where(~busy).repartition(tasks, "container_id")).unionByName(latest(sent.where(busy)))


def _typed(job: Job, table: str, rows: DataFrame | None) -> DataFrame:
    return rows if rows is not None else job.spark.createDataFrame([], SCHEMAS[table])


def _grouped(rows: DataFrame, book: Book, groups: int, key: str = "container_id") -> DataFrame:
    """Add the group of each row's key. The first run on a book sets the number of groups."""
    return rows.withColumn("group", F.pmod(F.xxhash64(key), F.lit(book.facts.setdefault("groups", groups))))


def _values(rows: DataFrame, column: str) -> list[str]:
    """The different values of a column of groups."""
    return sorted(str(r[0]) for r in rows.select(column).distinct().collect())


def _refreshed(job: Job, as_of: datetime, run: int, groups: int) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Gold, case ledger and alert state after all files that have arrived; also writes the run's history.

    Ledger and alerts start from the state before the run, not from an earlier batch of it, so a container
    that is due in several batches counts once, and one that a later file clears was never due.
    """
    t, lake, read = job.tables, job.lake, job.spark.read.parquet
    silver, book = _current_silver(job, groups)
    gold = _current_gold(job, book, silver, as_of, run)
    snaps = history.append_snapshots(gold, as_of, run)
    lake.append_partitions(snaps.withColumn("run_id", F.col("run")), "stream/history", ("run_id",))
    ticked = voyage.tick_snapshot(voyage.tick(t.voyage_state, t.port_codes, as_of))
    ledger = voyage.upsert_ledger(voyage.ledger_from_state(t.voyage_state), ticked, as_of)
    cleared = alerts.clear_resolved_alerts(gold, t.alert_log)
    routed = alerts.route_owners(alerts.escalations_due(gold, cleared, as_of), t.owner_routes)
    return (gold, read(lake.write(ledger, "stream/case_ledger")),
            read(lake.write(alerts.update_alert_state(cleared, routed, as_of), "stream/alert_state")))


def _current_gold(job: Job, book: Book, silver: DataFrame, as_of: datetime, run: int) -> DataFrame:
    """Score Silver. At a time that was scored before, only the groups whose Silver or voyage state has changed are scored again."""
    source = [as_of.isoformat(), run, fingerprint(job.tables.voyage_state), book.facts.get("ports")]
    parts = book.parts("silver")
    if book.facts.get("scored") == source:
        parts = [p for p in parts if book.tables[f"silver/{p}"] != book.facts["scored silver"].get(p)]
    if parts:
        gold = gold_frame(job.tables, as_of, run, book.read_parts("silver", parts))
        for part in parts:
            book.tables.pop(f"gold/{part}", None)
        book.write_parts(_grouped(gold, book, GROUPS), "gold", "group")
        book.commit(**{"scored": source, "scored silver": {p: book.tables[f"silver/{p}"] for p in book.parts("silver")}})
    gold = book.read_parts("gold")
    return gold if gold is not None else gold_frame(job.tables, as_of, run, silver)


def incremental_refresh(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF, run: int = RUN, groups: int = GROUPS) -> DataFrame:
    """Take in new feed files and bring Gold, history, case ledger and alert state up to date; returns Gold."""
    gold, _, _ = _refreshed(Job(spark, base_dir), as_of, run, groups)
    return gold.select(*GOLD_COLUMNS).orderBy(*priority_order())


def incremental_case_state(spark: SparkSession, base_dir: str, as_of: datetime = AS_OF, run: int = RUN, groups: int = GROUPS) -> DataFrame:
    """Take in new feed files; returns each container's case and alert state side by side."""
    _, ledger, alerted = _refreshed(Job(spark, base_dir), as_of, run, groups)
    cases = ledger.select("container_id", "status", "lifecycle_stage", "penalty_accrued_usd", "first_seen", "completed_at")
    return cases.join(alerted, "container_id", "full_outer")
