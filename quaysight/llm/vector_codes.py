"""Compress vectors to short codes: each part of a vector becomes the index of its nearest codebook entry.

Codebooks come from Lloyd's rounds, exact to the last bit, over all vectors. The vectors are first put
into cover trees, one for each block of rows and part of the vector: a node holds points within a known
radius of its centre, and its children cover them with half that radius. Points lie in the tree's order,
so the sum of a node's points is the difference of two cumulative sums. In each round a node whose centre is
nearer to one entry than to any other by more than twice the radius goes to that entry as a whole, by the
triangle inequality. Only the nodes in doubt open their children, and only points in leaves in doubt are
compared one by one. A round sends a few sums per task to the driver, however many vectors there are.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructField, StructType

from quaysight.llm.store import landed
from quaysight.llm.vectors import gathered, matrix, usable

BLOCK_ROWS = 4096  # vectors of one tree
LEAF_POINTS = 12


@dataclass
class Tree:
    """Points (one a line, in the tree's order), which row each is, and nodes with their ranges of points and children."""

    points: np.ndarray
    row: np.ndarray
    nodes: np.ndarray  # first point (the centre), end of the points, first child, end of the children
    radius: np.ndarray


def grow(points: np.ndarray, leaf: int = LEAF_POINTS) -> Tree:
    order, nodes, radii = np.arange(len(points)), [[0, len(points), 0, 0]], []
    for node in nodes:  # grows while it is walked
        start, end = node[:2]
        inside = order[start:end]
        away = np.sqrt(((points[inside] - points[inside[0]]) ** 2).sum(1, dtype=np.float64))
        radii.append(away.max())
        if end - start <= leaf or not radii[-1]:
            continue
        node[2], at = len(nodes), start
        while len(inside):
            near = away <= radii[-1] / 2
            child, inside = inside[near], inside[~near]
            order[at:at + len(child)] = child
            nodes.append([at, at + len(child), 0, 0])
            at += len(child)
            if len(inside):
                away = np.sqrt(((points[inside] - points[inside[0]]) ** 2).sum(1, dtype=np.float64))
        node[3] = len(nodes)
    return Tree(points[order], order, np.array(nodes, np.int64), np.array(radii))


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return (points * points).sum(1)[:, None] - 2 * (points @ entries.T) + (entries * entries).sum(1)


def assign(tree: Tree, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges of the tree's points and the nearest entry of each range; ties go to the lower index."""
    found, level = [], np.zeros(1, np.int64)
    while len(level):
        start, end, child, last = tree.nodes[level].T
        squared = squared_distances(tree.points[start], entries)
        best = squared.argmin(1)
        away = np.sqrt(squared.astype(np.float64))
        nearest = away[np.arange(len(level)), best]
        away[np.arange(len(level)), best] = np.inf
        margin = 2 * tree.radius[level] + 1e-6 + 1e-9 * nearest  # the roots are rounded
        sure = away.min(1) - nearest > margin
        found.append((start[sure], end[sure], best[sure]))
        leaves = ~sure & (last == child)
        single = _expand(start[leaves], end[leaves])
        found.append((single, single + 1, squared_distances(tree.points[single], entries).argmin(1)))
        level = _expand(child[~sure], last[~sure])
    return tuple(np.concatenate(x) for x in zip(*found))


def _expand(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """All numbers of the ranges, one after another."""
    n = end - start
    return np.repeat(start - (np.cumsum(n) - n), n) + np.arange(n.sum())


def compress(rows: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
             vector: str = "embedding", key: str = "vec_id") -> tuple[DataFrame, np.ndarray]:
    """Code every vector. Returns (row, code, error) and the codebooks as (parts, entries, components).

    `row` holds the input row as a struct, so its columns may have any names. `code` has one byte a part and
    `error` is the squared distance to the coded vector, in units of 1 / scale. Components are floored to such
    units; where their number is no multiple of `parts`, zeros fill the last part. The first codebooks are the
    vectors of the smallest keys; fewer vectors than entries give smaller codebooks. Left out are vectors that
    are null, empty, of another length than the first, or hold null, non-finite or huge components.
    """
    if not 0 < entries <= 256:
        raise ValueError("an entry's index must fit one byte")
    kept, length = usable(rows, vector, key)
    width = -(-length // parts)

    def cut(vectors: np.ndarray) -> np.ndarray:
        """Integer parts of vectors: (parts, vectors, components)."""
        filled = np.zeros((len(vectors), parts * width), np.int64)
        filled[:, :length] = np.floor(vectors * scale)
        return np.ascontiguousarray(filled.reshape(len(vectors), parts, width).transpose(1, 0, 2))

    seeds = [r[0] for r in kept.orderBy(key, vector).limit(entries).select(vector).collect()]
    books = cut(np.array(seeds, np.float64).reshape(len(seeds), length))

    def plant(batches):
        for table in gathered(batches, BLOCK_ROWS):
            trees = [grow(part) for part in cut(matrix(table["vector"], length))]
            yield _packed(table["row"].combine_chunks(), trees)

    block = StructType([StructField("rows", ArrayType(rows.schema)), *(StructField(x, ArrayType(BinaryType())) for x in FIELDS)])
    forest = landed(kept.select(F.struct(*rows.columns).alias("row"), F.col(vector).alias("vector")).mapInArrow(plant, block), "cover-trees")
    for _ in range(rounds if seeds else 0):
        books = _moved(forest, books)

    def encode(batches):
        for batch in batches:
            for i, trees in enumerate(_unpacked(batch, width)):
                own = batch.column("rows")[i].values
                code, error = np.zeros((len(own), parts), np.uint8), np.zeros(len(own), np.int64)
                for k, tree in enumerate(trees):
                    start, end, best = assign(tree, books[k])
                    at = _expand(start, end)
                    best = np.repeat(best, end - start)
                    code[tree.row[at], k] = best
                    error[tree.row[at]] += ((tree.points[at] - books[k][best]) ** 2).sum(1)
                code = pa.FixedSizeBinaryArray.from_buffers(pa.binary(parts), len(own), [None, pa.py_buffer(code.tobytes())])
                yield pa.RecordBatch.from_arrays([own, code.cast(pa.binary()), pa.array(error)], ["row", "code", "error"])

    coded = StructType([StructField("row", rows.schema)]).add("code", "binary").add("error", "long")
    return forest.mapInArrow(encode, coded), books


def _moved(forest: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after one round: each entry becomes the floored mean of its points; entries without any stay."""
    parts, entries, width = books.shape

    def add_up(batches):
        total = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for trees in _unpacked(batch, width):
                for k, tree in enumerate(trees):
                    start, end, best = assign(tree, books[k])
                    before = np.zeros((len(tree.points) + 1, width + 1), np.int64)
                    np.cumsum(np.column_stack([tree.points, np.ones(len(tree.points), np.int64)]), 0, out=before[1:])
                    np.add.at(total[k], best, before[end] - before[start])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])

    sums = forest.drop("rows").mapInArrow(add_up, "place long, value long").groupBy("place").agg(F.sum("value").alias("value"))
    total = np.zeros(parts * entries * (width + 1), np.int64)
    for r in sums.collect():  # one number for each component of each entry
        total[r["place"]] = r["value"]
    total = total.reshape(parts, entries, width + 1)
    count = total[..., width:]
    return np.where(count > 0, total[..., :width] // np.maximum(count, 1), books)


FIELDS = ("points", "row", "nodes", "radius")
TYPES = (np.int32, np.int32, np.int32, np.float64)


def _packed(rows: pa.Array, trees: list[Tree]) -> pa.RecordBatch:
    """One row for a block: its input rows, and each field of its trees as a list of bytes."""
    one = lambda values: pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)
    fields = [pa.array([getattr(t, f).astype(k).tobytes() for t in trees], pa.binary()) for f, k in zip(FIELDS, TYPES)]
    return pa.RecordBatch.from_arrays([one(rows), *map(one, fields)], ["rows", *FIELDS])


def _unpacked(batch: pa.RecordBatch, width: int):
    """The trees of each block."""
    for i in range(batch.num_rows):
        points, row, nodes, radius = ([np.frombuffer(b.as_buffer(), k) for b in batch.column(f)[i].values] for f, k in zip(FIELDS, TYPES))
        yield [Tree(p.reshape(-1, width).astype(np.int64), r, n.reshape(-1, 4).astype(np.int64), d)
               for p, r, n, d in zip(points, row, nodes, radius)]
