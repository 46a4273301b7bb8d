"""Vessel registry from landed payloads, and vessel assignment for containers.

Position and vessel payloads are flattened with `from_json` + `posexplode`;
"latest per key" choices are `max_by`/`min_by` aggregates (partial on the map
side). The registry is vessel-sized; assignment joins containers to per-lane
pools by a stable hash bucket, an equi-join with no per-row Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quaysight import config

POSITIONS_SCHEMA = (
    "struct<features: array<struct<mmsi: string, geometry: struct<coordinates: array<double>>, "
    "properties: struct<mmsi: string, sog: double, cog: double>>>>"
)
VESSELS_SCHEMA = "array<map<string, string>>"


def flatten_positions(payloads: DataFrame) -> DataFrame:
    """Latest position per MMSI over all position payloads (latest payload, then last feature)."""
    parsed = payloads.where(F.col("source") == "positions").select(
        "payload_id", "fetched_at", F.from_json(F.col("body"), POSITIONS_SCHEMA).alias("p"))
    feats = parsed.where(F.col("p").isNotNull()).select(
        "payload_id", "fetched_at", F.posexplode("p.features").alias("pos", "f"))
    coords = F.col("f.geometry.coordinates")
    cand = feats.select(
        "payload_id", "fetched_at", "pos",
        F.coalesce(F.col("f.mmsi"), F.col("f.properties.mmsi")).alias("mmsi"),
        F.try_element_at(coords, F.lit(2)).alias("lat"),
        F.try_element_at(coords, F.lit(1)).alias("lon"),
        F.coalesce(F.col("f.properties.sog"), F.lit(0.0)).alias("sog"),
        F.coalesce(F.col("f.properties.cog"), F.lit(0.0)).alias("cog"),
        F.size(coords).alias("_n"),
    ).where(F.col("mmsi").isNotNull() & (F.col("_n") >= 2))
    best = cand.groupBy("mmsi").agg(
        F.max_by(F.struct("lat", "lon", "sog", "cog", "fetched_at"), F.struct("fetched_at", "payload_id", "pos")).alias("b"))
    return best.select("mmsi", "b.lat", "b.lon", "b.sog", "b.cog", "b.fetched_at")


def _field(*spellings: str):
    return F.coalesce(*[F.try_element_at(F.col("o"), F.lit(s)) for s in spellings])


def vessel_objects(payloads: DataFrame) -> DataFrame:
    """Clean container-ship records from vessel payloads, one per (payload, object)."""
    parsed = payloads.where(F.col("source") == "vessels").select(
        "payload_id", "fetched_at", F.from_json(F.col("body"), VESSELS_SCHEMA).alias("arr"))
    objs = parsed.where(F.col("arr").isNotNull()).select("payload_id", "fetched_at", F.posexplode("arr").alias("pos", "o"))
    lo, hi = config.CONTAINER_SHIP_TYPES
    rows = objs.select(
        "payload_id", "fetched_at", "pos",
        _field("imo", "IMO").try_cast("bigint").alias("imo_number"),
        _field("mmsi", "MMSI").alias("mmsi"),
        F.upper(F.trim(_field("vessel_name", "name", "NAME"))).alias("vessel_name"),
        _field("shipType", "SHIPTYPE").try_cast("int").alias("ship_type"),
        F.coalesce(_field("operator"), F.lit("Unknown")).alias("operator"),
        F.coalesce(_field("dwt").try_cast("bigint"), F.lit(config.DEFAULT_DWT).cast("bigint")).alias("dwt"),
    )
    return rows.where(
        F.col("ship_type").between(lo, hi) & (F.col("imo_number") > config.MIN_VALID_IMO)
        & F.col("vessel_name").isNotNull() & (F.col("vessel_name") != "")
        & F.col("mmsi").isNotNull() & (F.col("mmsi") != "")
    )


def normalize_vessels(payloads: DataFrame, clean_pings: DataFrame) -> DataFrame:
    """Vessel records with a live position by MMSI, else the latest clean ping of the IMO."""
    vessels = vessel_objects(payloads)
    live = flatten_positions(payloads).select(F.col("mmsi").alias("_l_mmsi"), F.col("lat").alias("_l_lat"),
                                              F.col("lon").alias("_l_lon"))
    est = clean_pings.groupBy("imo_number").agg(
        F.max_by(F.struct("current_lat", "current_lon"), F.col("ingest_seq")).alias("e")
    ).select(F.col("imo_number").alias("_e_imo"), F.col("e.current_lat").alias("_e_lat"), F.col("e.current_lon").alias("_e_lon"))
    j = vessels.join(live, vessels["mmsi"] == live["_l_mmsi"], "left").join(est, vessels["imo_number"] == est["_e_imo"], "left")
    is_live = F.col("_l_mmsi").isNotNull()
    return j.select(
        "payload_id", "fetched_at", "pos", "imo_number", "mmsi", "vessel_name", "ship_type", "operator", "dwt",
        F.when(is_live, F.col("_l_lat")).otherwise(F.col("_e_lat")).alias("lat"),
        F.when(is_live, F.col("_l_lon")).otherwise(F.col("_e_lon")).alias("lon"),
        F.when(is_live, F.lit("live_ais")).otherwise(F.lit("estimated")).alias("position_source"),
    )


REGISTRY_COLUMNS = ("imo_number", "mmsi", "vessel_name", "dwt", "lat", "lon", "position_source")


def merge_vessel_registry(normalized: DataFrame, pings: DataFrame) -> DataFrame:
    """One record per IMO: the latest live record, else the earliest candidate (known vessels last)."""
    feed = normalized.select(*REGISTRY_COLUMNS, F.lit(0).alias("_known"), "fetched_at", "payload_id",
                             F.col("pos").cast("bigint").alias("_seq"))
    mmsis = normalized.select(F.col("mmsi").alias("_seen_mmsi")).distinct()
    imo = F.when(F.col("imo_number") != 0, F.col("imo_number"))
    latest_ping = pings.where(imo.isNotNull()).groupBy(imo.alias("imo_number")).agg(
        F.max_by(F.struct("ingest_seq", "mmsi", "vessel_name", "current_lat", "current_lon"), F.col("ingest_seq")).alias("p"))
    known = latest_ping.select("imo_number", F.col("p.mmsi").alias("mmsi"), F.col("p.vessel_name").alias("vessel_name"),
                               F.lit(config.DEFAULT_DWT).cast("bigint").alias("dwt"), F.col("p.current_lat").alias("lat"),
                               F.col("p.current_lon").alias("lon"), F.lit("estimated").alias("position_source"),
                               F.lit(1).alias("_known"), F.lit(None).cast("timestamp").alias("fetched_at"),
                               F.lit(None).cast("bigint").alias("payload_id"), F.col("p.ingest_seq").alias("_seq"))
    known = known.join(mmsis, known["mmsi"] == mmsis["_seen_mmsi"], "left_anti")
    cand = feed.unionByName(known)
    rec = F.struct(*REGISTRY_COLUMNS)
    live_order = F.when(F.col("position_source") == "live_ais", F.struct("fetched_at", "payload_id", "_seq"))
    first_order = F.struct("_known", "fetched_at", "payload_id", "_seq")
    best = cand.groupBy("imo_number").agg(
        F.max_by(rec, live_order).alias("live"), F.min_by(rec, first_order).alias("first"))
    return best.select(F.coalesce(F.col("live"), F.col("first")).alias("r")).select("r.*")


DELIVERED_STAGES = ("ARRIVED", "DISCHARGING", "IN_FREE_DAYS", "OVERDUE", "COMPLETE")


def vessel_pools(registry: DataFrame) -> DataFrame:
    """Per lane, the IMO-sorted pool of vessels above the lane's dwt floor; 'ALL' holds every vessel."""
    pools = [registry.select(F.lit("ALL").alias("pool"), *REGISTRY_COLUMNS)]
    for lane, floor in config.LANE_POOL_MIN_DWT.items():
        pools.append(registry.where(F.col("dwt") > floor).select(F.lit(lane).alias("pool"), *REGISTRY_COLUMNS))
    union = pools[0]
    for p in pools[1:]:
        union = union.unionByName(p)
    ranged = (union.repartitionByRange(registry.sparkSession.sparkContext.defaultParallelism, "pool", "imo_number")
              .sortWithinPartitions("pool", "imo_number")
              .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row"))
              .checkpoint(eager=True))
    # The windows run over one row per range and pool, not over vessels.
    by_pool = Window.partitionBy("pool")
    before = F.sum("_n").over(by_pool.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = ranged.groupBy("pool", "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first")).select(
        "pool", "_part", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_n").over(by_pool).alias("pool_size"))
    return ranged.join(F.broadcast(starts), ["pool", "_part"]).select(
        "pool", *REGISTRY_COLUMNS, (F.col("_row") + F.col("_shift")).cast("int").alias("slot"), "pool_size")


def assign_vessels(state: DataFrame, registry: DataFrame) -> DataFrame:
    """Keep delivering vessels in port, lock named vessels, hash-assign the rest from the lane pool."""
    pools = vessel_pools(registry)
    sizes = pools.select("pool", "pool_size").distinct()
    stage = F.col("lifecycle_stage")
    named = F.trim(F.coalesce(F.col("vessel_name"), F.lit(""))) != ""
    s = state.withColumn("_pool_lane", F.when(F.col("trade_lane").isin(*config.LANE_POOL_MIN_DWT), F.col("trade_lane"))
                         .otherwise(F.lit("ALL")))
    s = s.join(F.broadcast(sizes.withColumnRenamed("pool", "_pool_lane")), "_pool_lane", "left").withColumn(
        "_pool", F.when(F.col("pool_size") > 0, F.col("_pool_lane")).otherwise(F.lit("ALL"))).drop("pool_size")
    s = s.join(F.broadcast(sizes.withColumnRenamed("pool", "_pool")), "_pool", "left")
    digest = F.conv(F.substring(F.md5(F.concat_ws("|", "container_id", "origin_locode", "dest_locode")), 1, 8), 16, 10)
    s = s.withColumn("_slot", F.when(F.col("pool_size") > 0, F.pmod(digest.cast("bigint"), F.col("pool_size"))))
    pick = pools.select(F.col("pool").alias("_p_pool"), F.col("slot").alias("_p_slot"), F.col("imo_number").alias("_p_imo"),
                        F.col("vessel_name").alias("_p_name"))
    s = s.join(pick, (s["_pool"] == pick["_p_pool"]) & (s["_slot"] == pick["_p_slot"]), "left")
    live = registry.where(F.col("position_source") == "live_ais").select(
        F.col("imo_number").alias("_r_imo"), F.col("lat").alias("_r_lat"), F.col("lon").alias("_r_lon"))
    mode = F.when(stage.isin(*DELIVERED_STAGES), "kept").when(named, "locked").otherwise("assigned")
    s = s.withColumn("assignment", mode)
    delivered_by = F.when(named, F.col("vessel_name")).otherwise(F.coalesce("berthed_vessel", "vessel_name"))
    s = s.withColumn("vessel_name", F.when(F.col("assignment") == "assigned", F.col("_p_name"))
                     .when(F.col("assignment") == "kept", delivered_by).otherwise(F.col("vessel_name")))
    s = s.withColumn("imo_number", F.when(F.col("assignment") == "assigned", F.col("_p_imo")).otherwise(F.col("imo_number")))
    s = s.join(live, s["imo_number"] == live["_r_imo"], "left")
    at_sea_live = (stage == "AT_SEA") & F.col("_r_imo").isNotNull() & (F.col("assignment") != "kept")
    return s.select(
        "container_id", "lifecycle_stage", "trade_lane", "vessel_name", "imo_number",
        F.when(F.col("assignment") == "kept", F.col("vessel_locked")).otherwise(F.lit(True)).alias("vessel_locked"),
        F.when(at_sea_live, F.col("_r_lat")).otherwise(F.col("current_lat")).alias("current_lat"),
        F.when(at_sea_live, F.col("_r_lon")).otherwise(F.col("current_lon")).alias("current_lon"),
        "assignment",
    )
