"""The stream's alerts equal a plain walk through each container's history, however its rows arrive."""

import os
import uuid
from datetime import timedelta
from itertools import groupby
from unittest.mock import MagicMock

import pandas
import pytest
from pyspark.sql import functions as F

from quaysight.plans.common import Job
from quaysight.session import storage_root
from quaysight.sources.tables import SCHEMAS
from quaysight.streaming.escalations import RAISED, episode_rules, escalation_watch, stream_escalations

COLUMNS = ("container_id", "ts", "run", "dtl", "status")


def plain(rows):
    """Alerts by the written rules: 14 days overdue, again after 7 days, a new episode after recovery or 48 silent hours."""
    found = []
    rows = sorted({tuple(r) for r in rows}, key=lambda r: (r[0], r[1], r[2], r[3] is not None, r[3] or 0, r[4] or ""))
    for container, own in groupby(rows, key=lambda r: r[0]):
        episode, before = [], None
        for _, ts, run, dtl, status in own:
            if before and ts - before > timedelta(hours=48):
                episode = []
            before = ts
            if dtl is None or dtl > -14 or status == "Resolved":
                episode = []
            elif not episode or ts - episode[-1] >= timedelta(days=7):
                episode.append(ts)
                found.append((container, ts, run, len(episode), episode[0], dtl))
    return sorted(found)


@pytest.mark.parametrize("table", ["odd", "sf0.001"])
def test_equals_a_plain_walk(spark, data_root, table):
    rows = spark.read.parquet(os.path.join(data_root, table, "container_history.parquet")).select(*COLUMNS)
    expected = plain(rows.collect())
    assert expected
    orders = {"one file": [F.lit(True)], "old rows last": [F.col("ts") >= "2026-07-20", F.col("ts") < "2026-07-20"],
              "mixed": [F.pmod(F.xxhash64("ts"), F.lit(2)) == i for i in range(2)]}
    for parts in orders.values() if table == "odd" else [orders["one file"]]:
        folder = f"{storage_root(spark)}/escalations-{uuid.uuid4().hex}"
        for part in parts:
            rows.where(part).repartition(2).write.mode("append").parquet(f"{folder}/container_history.parquet")
            found = stream_escalations(spark, folder)
        assert sorted(map(tuple, found.collect())) == expected


def test_settled_snapshots_leave_the_state_and_new_files_touch_their_containers_only(spark):
    folder = f"{storage_root(spark)}/escalations-{uuid.uuid4().hex}"
    made = lambda containers, hours: [(c, h) for c in containers for h in hours]
    history, known = spark.createDataFrame([], SCHEMAS["container_history"]), []
    for containers, hours in (("AB", range(0, 400, 10)), ("A", range(400, 800, 10)), ("A", range(800, 1200, 10)), ("A", range(795, 1150, 50))):
        new = spark.createDataFrame(made(containers, hours), "container_id string, h int").select(
            "container_id", F.timestamp_seconds(F.col("h") * 3600 + 1_700_000_000).alias("ts"), F.col("h").alias("run"),
            F.when(F.col("h") % 100 == 95, 3.0).otherwise(-20.0).alias("dtl"))
        known += [(*r, None) for r in new.collect()]
        history.unionByName(new, allowMissingColumns=True).coalesce(1).write.mode("append").parquet(f"{folder}/container_history.parquet")
        found = stream_escalations(spark, folder, "20 days")
    assert sorted(map(tuple, found.collect())) == plain(known)
    raised = Job(spark, folder).lake.read_partitioned(RAISED)
    assert {r.container_id for r in raised.where("batch_id > 1 and alert_us is not null").collect()} == {"A"}
    state = spark.read.format("statestore").option("stateVarName", "unsettled").load(f"{Job(spark, folder).lake.root}/stream/_checkpoints/escalations")
    assert 0 < state.count() < len(known)


def test_only_containers_with_alerts_give_output():
    watch, handle = escalation_watch(episode_rules(14, 7, 48)), MagicMock()
    handle.getValueState.return_value.get.return_value = None
    watch.init(handle)
    rows = lambda dtl: pandas.DataFrame({"us": [1, 2], "run": [1, 2], "dtl": dtl, "status": [None, None]})
    assert list(watch.handleInputRows(("A",), iter([rows([3.0, 2.0])]), None)) == []
    assert [len(f) for f in watch.handleInputRows(("B",), iter([rows([3.0, -20.0])]), None)] == [1]
