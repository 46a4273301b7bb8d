"""A uniform shuffle of any table into shards of exact sizes, without a global sort.

How many rows of each input partition go to each shard follows a multivariate hypergeometric law
once the shard sizes are fixed. That matrix is drawn first, from counts alone: the partitions form a
binary tree, and each node's share of every shard is divided between its halves by hypergeometric
draws. Then each partition permutes its rows and deals them out by its line of the matrix, the whole
rows are exchanged once, and every shard permutes what it received. Only DataFrame functions are used; draws
depend on the seed alone, so a task that runs again deals the same rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from quaysight.llm.store import landed, small

SLICE_ROWS = 20_000  # rows of a shard that one task puts in order


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 42) -> DataFrame:
    """Add shard (0 to shards - 1) and slot (the row's place in its shard, gapless from 0).

    Shard sizes differ by one row at most. All columns are kept and nothing about them matters: nulls,
    repeated rows and long texts are dealt like any others; an empty table gives no rows. Where the table has a
    column of such a name already, the new one gets an underscore more (`shard_`). The result reads the written
    shards, each a folder of its own; rows lie in their files by slot.
    """
    taken = {c.lower() for c in rows.columns}

    def free(name: str) -> str:
        return name if name not in taken else free(name + "_")

    own, inner = rows.columns, [f"column_{i}" for i in range(len(rows.columns))]
    if taken & {"shard", "slot", "_key", "_part", "_place", "_slice", "_row", "_ends", "_n", "_first", "_shift"}:
        done = shuffle_into_shards(rows.toDF(*inner), shards, seed)
        return done.toDF(*own, free("shard"), free("slot"))
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))  # place in the partition
    random = lambda step: F.xxhash64(F.lit(seed), F.lit(step), "_key")
    numbered = (rows.withColumn("_key", F.monotonically_increasing_id()).sortWithinPartitions(random("local"), "_key")
                .withColumn("_part", F.shiftright("_key", 33)).withColumn("_place", row + 1))
    numbered = landed(numbered, "numbered", codec="zstd")
    counts = landed(numbered.groupBy(F.col("_part").alias("part")).agg(F.count("*").alias("n")), "partition-counts")
    total, last = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.coalesce(F.max("part"), F.lit(0))).first()
    matrix = communication_matrix(counts, [total // shards + (s < total % shards) for s in range(shards)], int(last), seed)

    ends = matrix.select(F.col("part").alias("_part"), F.transform("share", lambda x, i: F.aggregate(
        F.slice("share", F.lit(1), i + 1), F.lit(0).cast("long"), lambda a, b: a + b)).alias("_ends"))
    ends = small(landed(ends, "shard-ends"), entries="_ends")
    # Slices of a shard's random order are put in order apart, so a shard may outgrow one task.
    slices = max(8, math.ceil(total / shards / SLICE_ROWS))
    dealt = (numbered.join(ends, "_part").withColumn("shard", F.size(F.filter("_ends", lambda e: e < F.col("_place"))))
             .withColumn("_slice", F.pmod(random("slice"), F.lit(slices)))
             .repartition("shard", "_slice").sortWithinPartitions("shard", "_slice", random("shard"), "_key")
             .select(*rows.columns, "shard", "_slice", row.alias("_row")))
    written = landed(dealt, "shards", by="shard", codec="zstd")

    before = W.partitionBy("shard").orderBy("_slice").rowsBetween(W.unboundedPreceding, -1)
    starts = written.groupBy("shard", "_slice").agg(F.count("*").alias("_n"), F.min("_row").alias("_first")).select(
        "shard", "_slice", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return (written.join(small(landed(starts, "slice-starts")), ["shard", "_slice"])
            .select(*rows.columns, "shard", (F.col("_row") + F.col("_shift")).alias("slot")))


def communication_matrix(counts: DataFrame, sizes: list[int], last: int, seed: int) -> DataFrame:
    """Rows of each partition that go to each shard: part, share ARRAY<BIGINT>.

    `counts` has part (0 to `last`) and n; the sum of n is that of `sizes`.
    """
    levels = last.bit_length()
    node = counts.limit(1).select(F.lit(0).cast("long").alias("part"), F.array(*[F.lit(s).cast("long") for s in sizes]).alias("share"))
    for level in range(levels - 1, -1, -1):
        half = counts.groupBy(F.shiftright("part", level).alias("half")).agg(F.sum("n").alias("n")).where("half % 2 = 0")
        left = _draw(F.col("share"), F.coalesce("n", F.lit(0)), F.concat_ws(":", F.lit(seed), F.lit(level), "part"))
        node = node.join(half, F.col("part") * 2 == half.half, "left").select("part", "share", left.alias("left"))
        right = F.zip_with("share", "left", lambda a, b: a - b)
        node = node.select(F.explode(F.array(
            F.struct((F.col("part") * 2).alias("part"), F.col("left").alias("share")),
            F.struct((F.col("part") * 2 + 1).alias("part"), right.alias("share")))).alias("c")).select("c.*")
        node = node.where(F.aggregate("share", F.lit(0).cast("long"), lambda a, b: a + b) > 0)
    return node


def _draw(share: Column, n: Column, name: Column) -> Column:
    """How many of n rows, taken without regard to shards, fall to each shard: one draw per shard, each given the former."""
    def step(done: Column, k: Column, i: Column) -> Column:
        drawn = _hypergeometric(done.pool, k, done.left, F.concat_ws(":", name, i))
        return F.struct((done.pool - k).alias("pool"), (done.left - drawn).alias("left"),
                        F.concat(done.out, F.array(drawn)).alias("out"))
    zero = F.lit(0).cast("long")
    pool = F.aggregate(share, zero, lambda a, b: a + b)
    start = F.struct(pool.alias("pool"), n.cast("long").alias("left"), F.array().cast("array<bigint>").alias("out"))
    indexed = F.transform(share, lambda k, i: F.struct(k.alias("k"), i.alias("i")))
    return F.aggregate(indexed, start, lambda done, x: step(done, x.k, x.i), lambda done: done.out)


def _hypergeometric(pool: Column, marked: Column, drawn: Column, name: Column) -> Column:
    """Marked rows among `drawn` of `pool` rows, by inversion; `name` seeds the random number.

    Probabilities are built up from neighbouring ones over all counts within 12 standard deviations,
    beyond which double precision holds nothing.
    """
    d = lambda c: c.cast("double")
    mean = d(drawn) * marked / F.greatest(pool, F.lit(1))
    spread = F.sqrt(F.greatest(mean * (1 - d(marked) / F.greatest(pool, F.lit(1))), F.lit(0.0))) * 12 + 12
    low = F.greatest(F.lit(0).cast("long"), drawn + marked - pool, F.floor(mean - spread))
    high = F.least(drawn, marked, F.ceil(mean + spread))
    ratio = lambda k: d(marked - k) * (drawn - k) / (d(k + 1) * (pool - marked - drawn + k + 1))
    steps = F.when(high > low, F.sequence(low, high - 1)).otherwise(F.array().cast("array<bigint>"))
    total = F.aggregate(steps, F.struct(F.lit(1.0).alias("p"), F.lit(1.0).alias("sum")), lambda s, k: F.struct(
        (s.p * ratio(k)).alias("p"), (s["sum"] + s.p * ratio(k)).alias("sum")), lambda s: s["sum"])
    uniform = (F.shiftrightunsigned(F.xxhash64(name), 11) + 0.5) / float(1 << 53)
    start = F.struct(F.lit(1.0).alias("p"), (uniform * total - 1).alias("rest"), low.alias("k"))
    # Walk up from the lowest count until the random share of the total is used up.
    return F.aggregate(steps, start, lambda s, k: F.when(s.rest <= 0, s).otherwise(F.struct(
        (s.p * ratio(k)).alias("p"), (s.rest - s.p * ratio(k)).alias("rest"), (k + 1).alias("k"))), lambda s: s.k)
