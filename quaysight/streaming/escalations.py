"""Escalation alerts from the stream of history snapshots, with each container's episode in keyed state.

A container's state holds where its walk through time stands. New snapshots go on from there. A late one starts
the container's walk again from the last settled point, and its alerts since then replace the earlier ones.
An event-time timer settles snapshots that no late row can precede any more and drops them from the state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaysight import config
from quaysight.plans.common import Job
from quaysight.streaming.files import new_files, partition_sink, run_available

RAISED = "stream/escalations"
OUT = "container_id STRING, alert_us LONG, run INT, escalation_count INT, first_alert_us LONG, dtl DOUBLE, replaced_from LONG"
ROW = "us LONG, run INT, dtl DOUBLE, status STRING"
WALK = f"{ROW}, is_open BOOLEAN, last_alert LONG, count INT, first_alert LONG"


def episode_rules(overdue_days: float, cooldown_days: float, gap_hours: float):
    """A function that takes snapshots in order of time on from a walk and returns its alerts and where it ends."""
    gap_us, cooldown_us = int(gap_hours * 3_600_000_000), int(cooldown_days * 86_400_000_000)

    def go_on(walk: tuple | None, rows: list[tuple]) -> tuple[list[tuple], tuple | None]:
        """Rows are (us, run, dtl, status); a walk is its last row, then open, last alert, count and first alert."""
        alerts = []
        last, is_open, last_alert, count, first_alert = (walk[0], *walk[4:]) if walk else (0, False, None, 0, None)
        for us, run, dtl, status in rows:
            is_open = is_open and us - last <= gap_us
            overdue = dtl is not None and dtl <= -overdue_days and status != "Resolved"
            if overdue and (not is_open or us - last_alert >= cooldown_us):
                count, first_alert = (count + 1, first_alert) if is_open else (1, us)
                last_alert = us
                alerts.append((us, run, count, first_alert, dtl))
            is_open, last = overdue, us
            walk = (us, run, dtl, status, is_open, last_alert, count, first_alert)
        return alerts, walk

    return go_on


def escalation_watch(go_on):
    """The keyed processor; made here so that executors need only pandas."""
    import pandas
    from pyspark.sql.streaming import StatefulProcessor

    def in_order(rows) -> list[tuple]:
        """Different rows by time and run, nulls first."""
        return sorted(set(rows), key=lambda r: (*r[:2], r[2] is not None, r[2] or 0, r[3] is not None, r[3] or ""))

    class Watch(StatefulProcessor):
        def init(self, handle) -> None:
            self.handle = handle
            self.unsettled = handle.getListState("unsettled", ROW)
            self.settled, self.latest = handle.getValueState("settled", WALK), handle.getValueState("latest", WALK)

        def handleInputRows(self, key, rows, timerValues):
            new = in_order((int(us), int(run), None if pandas.isna(dtl) else float(dtl), None if pandas.isna(status) else status)
                           for frame in rows for us, run, dtl, status in zip(frame["us"], frame["run"], frame["dtl"], frame["status"]))
            latest, replaced = self.latest.get(), []
            if latest is None or not self.unsettled.exists():
                self.settle_after(new[0])
            self.unsettled.appendList(new)
            if latest is None or in_order([tuple(latest[:4]), new[0]])[0] != new[0]:
                alerts, walk = go_on(latest and tuple(latest), new)
            else:
                start = self.settled.get()
                replaced = [(None, None, None, None, None, start[0] + 1 if start else -(1 << 62))]
                alerts, walk = go_on(start and tuple(start), in_order(tuple(r) for r in self.unsettled.get()))
            self.latest.update(walk)
            if replaced or alerts:  # most containers have nothing to tell, and a frame costs more than their walk
                yield self.out(key, replaced + [(*a, None) for a in alerts])

        def handleExpiredTimer(self, key, timerValues, expiredTimerInfo):
            until = timerValues.getCurrentWatermarkInMs() * 1000
            rows = in_order(tuple(r) for r in self.unsettled.get())
            old, rest = [r for r in rows if r[0] <= until], [r for r in rows if r[0] > until]
            if old:
                start = self.settled.get()
                self.settled.update(go_on(start and tuple(start), old)[1])
                self.unsettled.clear()
                if rest:
                    self.unsettled.put(rest)
            if rest:
                self.settle_after(rest[0])
            return iter(())

        def settle_after(self, row: tuple) -> None:
            self.handle.registerTimer(row[0] // 1000 + 86_400_000)  # once a day at most

        def out(self, key, rows: list[tuple]):
            columns = ["alert_us", "run", "escalation_count", "first_alert_us", "dtl", "replaced_from"]
            frame = pandas.DataFrame(rows, columns=columns).astype({c: "Float64" if c == "dtl" else "Int64" for c in columns})
            frame.insert(0, "container_id", key[0])
            return frame

        def close(self) -> None:
            pass

    return Watch()


def stream_escalations(spark, base_dir: str, lateness: str = "90 days") -> DataFrame:
    """Alerts from all snapshots that have arrived, one every cooldown while a container stays overdue.

    An episode ends on recovery, on a gap between snapshots, or when the case is resolved. The result doesn't
    depend on how snapshots are spread over files or runs, as long as they are no later than `lateness` behind the newest
    one of an earlier run; later ones are left out. A run reads new files only and touches their containers only.
    """
    job, rules = Job(spark, base_dir), config.SETTINGS.alerts
    snaps = new_files(spark, base_dir, "container_history").where("ts is not null").withWatermark("ts", lateness)
    watch = escalation_watch(episode_rules(rules.overdue_days, rules.cooldown_days, rules.episode_gap_hours))
    raised = snaps.select("container_id", "ts", F.unix_micros("ts").alias("us"), F.coalesce("run", F.lit(0)).alias("run"), "dtl", "status").groupBy(
        "container_id").transformWithStateInPandas(watch, OUT, "Append", "EventTime")
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    spark.conf.set(provider, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    try:
        run_available(raised.writeStream.foreachBatch(partition_sink(job, RAISED)), f"{job.lake.root}/stream/_checkpoints/escalations")
    finally:
        spark.conf.set(provider, before)
    found = job.lake.read_partitioned(RAISED) if job.lake.has_partitioned(RAISED) else spark.createDataFrame([], f"{OUT}, batch_id LONG")
    again = found.where("replaced_from is not null").select(F.col("container_id").alias("id"), F.col("batch_id").alias("by"), F.col("replaced_from").alias("since"))
    replaced = found["container_id"].eqNullSafe(again["id"]) & (again["by"] > found["batch_id"]) & (again["since"] <= found["alert_us"])
    return found.where("alert_us is not null").join(again, replaced, "left_anti").select(
        "container_id", F.timestamp_micros("alert_us").alias("alert_ts"), "run", "escalation_count", F.timestamp_micros("first_alert_us").alias("first_alert_ts"), "dtl")
