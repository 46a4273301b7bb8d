"""Trips of containers as the terminals saw them, and what follows from their times.

A trip runs from gate-in to gate-out. Its milestones come from deduplicated terminal
messages: at most one per container, type and five-minute bucket, so one container's rows
stay few enough to order in one task even when it fills a large part of the feed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quaysight.functions.times import MICROS_PER_DAY, as_of_literal, hours_between

# Milestones of a trip in the order in which a container passes them.
MILESTONES = ("Gate-In", "Loaded", "Discharged", "Gate-Out")


def voyage_actuals(deduped: DataFrame, state: DataFrame) -> DataFrame:
    """One row per trip with actual times, ports, sailing hours and the deviation from schedule.

    `deduped` is the result of `dedup_events`. A milestone lower than the one before it starts a
    new trip; an equal one is a repeat. Only a container's last trip has a schedule to compare with.
    """
    step = F.array_position(F.array(*map(F.lit, MILESTONES)), F.col("event_type"))
    rows = deduped.where(F.col("event_type").isin(*MILESTONES)).select(
        "container_id", "event_ts", "port_locode", step.alias("step"))
    order = Window.partitionBy("container_id").orderBy("event_ts", "step")
    rows = rows.withColumn("_starts", F.coalesce(F.col("step") < F.lag("step").over(order), F.lit(True)).cast("int"))
    rows = rows.withColumn("trip_no", F.sum("_starts").over(order.rowsBetween(Window.unboundedPreceding, 0)).cast("int"))

    def first(milestone: str, value: str) -> Column:
        return F.min_by(value, F.when(F.col("step") == MILESTONES.index(milestone) + 1, F.col("event_ts")))

    trips = rows.groupBy("container_id", "trip_no").agg(
        first("Gate-In", "event_ts").alias("gate_in_ts"), first("Loaded", "event_ts").alias("loaded_ts"),
        first("Discharged", "event_ts").alias("discharged_ts"), first("Gate-Out", "event_ts").alias("gate_out_ts"),
        first("Loaded", "port_locode").alias("load_port"), first("Discharged", "port_locode").alias("discharge_port"),
    )
    trips = trips.withColumns({
        "_last": F.col("trip_no") == F.max("trip_no").over(Window.partitionBy("container_id")),
        "actual_hours": hours_between(F.col("discharged_ts"), F.col("loaded_ts")),
    })
    return trips.join(state.select("container_id", "transit_hours"), "container_id", "left").select(
        "container_id", "trip_no", "gate_in_ts", "loaded_ts", "discharged_ts", "gate_out_ts", "load_port", "discharge_port",
        "actual_hours", F.when(F.col("_last"), F.col("actual_hours") - F.col("transit_hours")).alias("deviation_hours"))


def port_stays(trips: DataFrame) -> DataFrame:
    """Finished stays in port: before loading ('export') and after discharge ('import'), in microseconds."""
    def stay(kind: str, port: str, start: str, end: str) -> Column:
        length = F.unix_micros(end) - F.unix_micros(start)
        return F.struct(F.col(port).alias("port"), F.lit(kind).alias("stay"), length.alias("micros"))

    both = F.array(stay("export", "load_port", "gate_in_ts", "loaded_ts"),
                   stay("import", "discharge_port", "discharged_ts", "gate_out_ts"))
    return trips.select(F.inline(both)).where(F.col("micros").isNotNull())


def port_dwell_report(trips: DataFrame, port_codes: DataFrame) -> DataFrame:
    """Number, mean, median and 90th percentile of the stays per port and kind, exact at any size.

    Stays are counted per minute first. Running totals over those counts tell which minutes hold the
    wanted ranks, and only the stays of these minutes are put in order.
    """
    stays = port_stays(trips).withColumn("minute", F.floor(F.col("micros") / 60_000_000))
    group = ["port", "stay"]
    minutes = stays.groupBy(*group, "minute").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("micros").cast("decimal(38,0)")).alias("total"))
    before = Window.partitionBy(*group).orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*group)
    minutes = minutes.withColumns({
        "offset": F.coalesce(F.sum("n").over(before), F.lit(0)),
        "stays": F.sum("n").over(whole), "total": F.sum("total").over(whole),
    })
    places = {"median_hours": 5, "p90_hours": 9}  # tenths of the way from the shortest to the longest
    low = {name: F.expr(f"({tenths} * (stays - 1)) div 10") for name, tenths in places.items()}
    ranks = F.array(*[r + k for r in low.values() for k in (0, 1)])
    wanted = minutes.where(F.exists(ranks, lambda r: (r >= F.col("offset")) & (r < F.col("offset") + F.col("n"))))
    inside = Window.partitionBy(*group, "minute").orderBy("micros")
    ranked = stays.join(wanted, [*group, "minute"]).withColumn("rank", F.col("offset") + F.row_number().over(inside) - 1)

    def between(name: str) -> Column:
        """The value at a place between two ranks, on the line that joins them."""
        at = lambda k: F.max(F.when(F.col("rank") == low[name] + k, F.col("micros")))
        share = F.max((F.lit(places[name]) * (F.col("stays") - 1)) % 10) / 10
        return ((at(0) + F.coalesce(at(1) - at(0), F.lit(0)) * share) / 3.6e9).alias(name)

    labels = F.broadcast(port_codes.select(F.col("code").alias("port"), F.col("label").alias("port_label")))
    return (ranked.groupBy(*group)
            .agg(F.max("stays").alias("stays"), (F.max("total").cast("double") / F.max("stays") / 3.6e9).alias("mean_hours"),
                 *map(between, places))
            .join(labels, "port", "left")
            .select("port", "stay", "port_label", "stays", "mean_hours", *places))


def demurrage_statement(trips: DataFrame, contracts: DataFrame, as_of: datetime) -> DataFrame:
    """Chargeable days and amount per container and calendar month, for each container's last trip.

    Charging starts at the last free day or at discharge, whichever is later, and ends when the box
    leaves the terminal or at as_of. Amounts are computed from whole microseconds and cents.
    """
    clock = as_of_literal(as_of)
    last = trips.groupBy("container_id").agg(F.max_by(F.struct("discharged_ts", "gate_out_ts"), "trip_no").alias("trip"))
    charged = (
        contracts.where(F.col("lfd_parsed").isNotNull())
        .join(last.where(F.col("trip.discharged_ts").isNotNull()), "container_id")
        .select("container_id", "contract_id", "per_diem_rate", F.greatest("lfd_parsed", "trip.discharged_ts").alias("start"),
                F.least(F.col("trip.gate_out_ts"), clock).alias("end"))
        .where(F.col("end") > F.col("start"))
    )
    months = F.sequence(F.trunc("start", "month"), F.trunc(F.col("end") - F.expr("INTERVAL 1 MICROSECOND"), "month"),
                        F.expr("INTERVAL 1 MONTH"))
    by_month = charged.withColumn("month", F.explode(months)).withColumn(
        "micros", F.unix_micros(F.least("end", F.add_months("month", 1).cast("timestamp")))
        - F.unix_micros(F.greatest("start", F.col("month").cast("timestamp"))))
    cents = F.expr(f"""sign(per_diem_rate) * ((2 * CAST(micros AS DECIMAL(16,0)) * CAST(abs(per_diem_rate) * 100 AS DECIMAL(18,0))
                       + {MICROS_PER_DAY}) div {2 * MICROS_PER_DAY})""")
    return by_month.select(
        "container_id", "month", "contract_id", (F.col("micros") / float(MICROS_PER_DAY)).alias("chargeable_days"),
        "per_diem_rate", (cents.cast("decimal(20,0)") / 100).cast("decimal(18,2)").alias("amount_usd"))
