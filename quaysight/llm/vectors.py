"""Which vectors take part in a job, and how they reach numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LARGEST = 1 << 15  # components at or beyond this size would overflow exact integer sums


def whole(vector: str = "embedding") -> Column:
    """Whether a vector has components, all of them finite numbers below LARGEST in size."""
    fine = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < LARGEST))  # NaN is above every number
    return F.coalesce(fine & (F.size(vector) > 0), F.lit(False))


def usable(rows: DataFrame, vector: str = "embedding", key: str = "vec_id") -> tuple[DataFrame, int]:
    """Rows with a whole vector, and its length.

    The row with the smallest key sets the length; rows whose vectors are shorter or longer are left out
    too. Without any row the length is 0.
    """
    rows = rows.where(whole(vector))
    first = rows.select(key, F.size(vector).alias("n")).orderBy(key, "n").limit(1).collect()
    length = first[0]["n"] if first else 0
    return rows.where(F.size(vector) == length), length


def matrix(column: pa.Array, length: int) -> np.ndarray:
    """Vectors of one batch as lines of a double-precision matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), length)


def gathered(batches, rows: int):
    """Join record batches to tables of `rows` rows each; the last may have fewer."""
    waiting, n = [], 0
    for batch in batches:
        while n + batch.num_rows >= rows:
            part = batch.slice(0, rows - n)
            yield pa.Table.from_batches([*waiting, part]).combine_chunks()
            batch, waiting, n = batch.slice(rows - n), [], 0
        if batch.num_rows:
            waiting.append(batch)
            n += batch.num_rows
    if waiting:
        yield pa.Table.from_batches(waiting).combine_chunks()
