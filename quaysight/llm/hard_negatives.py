"""Mine hard negatives: for every anchor and each of its positives, the best rows of other labels within a band of scores.

Anchors meet all rows in blocks. Anchors of like direction form a cluster. For each cluster, the candidates
of a block are sorted once by an upper bound of their score with any member: members lie within a known angle
of the cluster's centre, so a candidate keeps at least the rest of its own angle to each of them. All members
walk this one list from the top. A member stops as soon as the bound of what is left, times its own length,
can't reach the lowest score that would still count, which certifies its result. Results carry over from one
block of candidates to the next, so later walks are shorter.

Positives are found by a first walk, which asks for the same label, and the negatives by a second.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from quaysight.llm.store import landed
from quaysight.llm.vectors import gathered, matrix, usable

CLUSTER_ROWS = 256  # anchors that share a list
BLOCK_ROWS = 8192  # candidates of a list
STEP = 512  # candidates that a walk takes at once
MOST_CENTRES = 1024  # centres that anchors are sorted by; they only decide who shares a list
SLICE_BLOCKS = 64  # blocks of candidates that one task walks
GROUP_CLUSTERS = 4096  # clusters whose results one task holds at once
FAR = 1 << 62

FOUND = "anchor long, positive long, positive_score long, id long, score long"


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95,
         scale: int = 256, vector: str = "embedding", key: str = "vec_id", label: str = "label") -> DataFrame:
    """Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.

    A score is the inner product of two vectors whose components are floored to units of 1 / scale. Higher scores
    come first, ties go to the smaller key. The positives of an anchor are its best `positives` other rows of its
    label; the negatives of a positive are the best `negatives` rows of other labels that score from `low` to
    `high` percent of the positive. A positive without any gives no row. Keys and labels are integers, and keys
    are unique. Left out are rows without a key or label and vectors that are null, empty, of another length than
    the first, or hold null, non-finite or huge components. Other columns are not read.
    """
    kept, length = usable(rows.where(F.col(key).isNotNull() & F.col(label).isNotNull()), vector, key)
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("int"))
    plain = landed(kept.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"), whole.alias("vector"),
                               F.coalesce(is_anchor, F.lit(False)).alias("is_anchor")), "integer-vectors")
    anchors = plain.where("is_anchor").drop("is_anchor")
    candidates = landed(plain.mapInArrow(_candidate_blocks(length), "ids binary, labels binary, points binary"), "candidate-blocks")

    none = F.lit(0).cast("long")
    ask = lambda positive, score: F.struct(F.col(positive).alias("positive") if positive else none.alias("positive"),
                                           F.col(score).alias("score") if score else none.alias("score"))
    best = _search(anchors.withColumn("wanted", F.array(ask(None, None))), candidates, length, positives, None)
    wanted = best.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(ask("id", "score")).alias("wanted"))  # `positives` at most
    found = _search(anchors.join(wanted, "id"), candidates, length, negatives, (low, high))
    return found.select(F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
                        F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


def _search(anchors: DataFrame, candidates: DataFrame, length: int, most: int, band: tuple[int, int] | None) -> DataFrame:
    """The best `most` candidates of each wish of each anchor, with their rank from 1.

    Without a band an anchor looks for others of its own label, else for other labels within that share of its
    positive's score.
    """
    anchors = landed(anchors, "anchors")
    clusters = landed(_clusters(anchors, length), "anchor-clusters")
    slices = -(-candidates.count() // SLICE_BLOCKS) or 1
    groups = -(-clusters.count() // GROUP_CLUSTERS) or 1
    meet = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    of = lambda column, n: F.pmod(F.xxhash64(column), F.lit(n)).cast("int")
    left = clusters.withColumn("group", of("members", groups)).withColumn("slice", meet(slices))
    right = candidates.withColumn("slice", of("ids", slices)).withColumn("group", meet(groups))
    found = left.join(right, ["slice", "group"]).mapInArrow(_walks(length, most, band), FOUND)
    order = W.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id")  # a few rows from each task
    return landed(found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most), "best-candidates")


def _candidate_blocks(length: int):
    def run(batches):
        for table in gathered(batches, BLOCK_ROWS):
            values = (table["id"].to_numpy(), table["label"].to_numpy(), matrix(table["vector"], length).astype(np.int32))
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in values], ["ids", "labels", "points"])
    return run


def _clusters(anchors: DataFrame, length: int) -> DataFrame:
    """Anchors of like direction, up to CLUSTER_ROWS in a row: members, labels, points, wishes."""
    centres = min(MOST_CENTRES, -(-anchors.count() // CLUSTER_ROWS))
    seeds = [r[0] for r in anchors.orderBy("id").limit(centres).select("vector").collect()]
    seeds = _directions(np.array(seeds, np.float64).reshape(len(seeds), length))

    def nearest(batches):
        for batch in batches:
            if batch.num_rows:
                best = (matrix(batch.column("vector"), length) @ seeds.T).argmax(1)
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(best)], [*batch.schema.names, "centre"])

    def pack(batches):
        for table in gathered(batches, CLUSTER_ROWS):
            edges = np.flatnonzero(np.diff(table["centre"].to_numpy())) + 1
            for start, end in zip([0, *edges], [*edges, len(table)]):
                part = table.slice(start, end - start).combine_chunks()
                wanted = part["wanted"].combine_chunks()
                wishes = np.column_stack([np.repeat(np.arange(len(part)), wanted.value_lengths()),
                                          *(wanted.flatten().field(f) for f in ("positive", "score"))]).astype(np.int64)
                values = (part["id"].to_numpy(), part["label"].to_numpy(), matrix(part["vector"], length).astype(np.int32), wishes)
                yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in values], ["members", "own", "places", "wishes"])

    near = anchors.mapInArrow(nearest, anchors.withColumn("centre", F.lit(0).cast("long")).schema)
    near = near.repartitionByRange("centre", "id").sortWithinPartitions("centre", "id")
    return near.mapInArrow(pack, "members binary, own binary, places binary, wishes binary")


def _directions(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)


@dataclass
class Cluster:
    """Anchors around one centre, what each wish of theirs may score, and the best candidates of each so far."""

    ids: np.ndarray
    labels: np.ndarray
    points: np.ndarray
    wishes: np.ndarray  # member, positive, score
    low: np.ndarray
    high: np.ndarray
    best_score: np.ndarray
    best_id: np.ndarray


def _walks(length: int, most: int, band: tuple[int, int] | None):
    def run(batches):
        clusters: dict[bytes, Cluster] = {}
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("members", "own", "places", "wishes", "ids", "labels", "points"))):
                name = row[0].as_py()
                if name not in clusters:
                    clusters[name] = _cluster(*(np.frombuffer(x.as_buffer(), t) for x, t in zip(row, (np.int64, np.int64, np.int32, np.int64))), length, most, band)
                ids, labels, points = (np.frombuffer(x.as_buffer(), t) for x, t in zip(row[4:], (np.int64, np.int64, np.int32)))
                walk(clusters[name], ids, labels, points.reshape(-1, length).astype(np.float64), band is None)
        for c in clusters.values():
            wish, place = np.nonzero(c.best_score > -FAR)
            member, positive, score = c.wishes[wish].T
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (c.ids[member], positive, score, c.best_id[wish, place], c.best_score[wish, place])],
                                             ["anchor", "positive", "positive_score", "id", "score"])
    return run


def _cluster(ids, labels, points, wishes, length: int, most: int, band: tuple[int, int] | None) -> Cluster:
    wishes = wishes.reshape(-1, 3)
    low, high = np.full(len(wishes), 1 - FAR), np.full(len(wishes), FAR)
    if band:
        low, high = -(-band[0] * wishes[:, 2] // 100), band[1] * wishes[:, 2] // 100
    nothing = np.full((len(wishes), most), -FAR)
    return Cluster(ids, labels, points.reshape(-1, length).astype(np.float64), wishes, low, high, nothing, np.zeros_like(nothing))


def walk(c: Cluster, ids: np.ndarray, labels: np.ndarray, points: np.ndarray, same_label: bool) -> int:
    """Take one block of candidates into the cluster's results; returns how many candidates were scored."""
    centre = _directions(c.points).sum(0)
    centre /= max(np.linalg.norm(centre), 1e-300)
    angle = lambda vectors: np.arccos(np.clip(_directions(vectors) @ centre, -1, 1))
    size, far = np.linalg.norm(points, axis=1), np.linalg.norm(c.points, axis=1)
    bound = size * np.cos(np.clip(angle(points) - angle(c.points).max(), 0, np.pi))
    order = np.argsort(-bound, kind="stable")
    slack = 1e-6 * far * size.max() + 1e-6  # angles are rounded
    member = c.wishes[:, 0]
    for at in range(0, len(order), STEP):
        reach = (far * bound[order[at]] + slack)[member]
        live = np.flatnonzero(reach >= np.maximum(c.low, c.best_score[:, -1]))
        if not len(live):
            return at
        step = order[at:at + STEP]
        rows, back = np.unique(member[live], return_inverse=True)
        scores = (c.points[rows] @ points[step].T).astype(np.int64)
        right = labels[step] == c.labels[rows, None] if same_label else labels[step] != c.labels[rows, None]
        scores = np.where(right & (ids[step] != c.ids[rows, None]), scores, -FAR)[back]
        scores[(scores < c.low[live, None]) | (scores > c.high[live, None])] = -FAR
        _keep_best(c, live, scores, ids[step])
    return len(order)


def _keep_best(c: Cluster, wish: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
    """Merge the scores of some wishes (one a line) with their best so far; ties go to the smaller id."""
    most = c.best_score.shape[1]
    enough = np.maximum(c.best_score[wish, -1], 1 - FAR)
    if scores.shape[1] > most:
        enough = np.maximum(enough, np.partition(scores, -most, axis=1)[:, -most])
    line, place = np.nonzero(scores >= enough[:, None])
    if not len(line):
        return
    hit = np.unique(line)
    line = np.concatenate([line, np.repeat(hit, most)])
    score = np.concatenate([scores[line[:len(place)], place], c.best_score[wish[hit]].ravel()])
    own = np.concatenate([ids[place], c.best_id[wish[hit]].ravel()])
    order = np.lexsort((own, -score, line))
    line, score, own = line[order], score[order], own[order]
    rank = np.arange(len(line)) - np.searchsorted(line, line)
    top = rank < most
    c.best_score[wish[line[top]], rank[top]] = score[top]
    c.best_id[wish[line[top]], rank[top]] = own[top]
