"""Intermediate tables of a corpus job, written once to the cluster's shared folder.

A written table cuts the lineage: when an executor is lost, its tasks read the files again
instead of computing the steps before them, and every later read sees the same rows.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaysight.session import storage_root

BROADCAST_ROWS = 400_000


def text_batches(spark: SparkSession, rows: int = 1_000) -> None:
    """Pass fewer rows at once to Python: texts are far longer than the values that Spark's default is meant for."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= rows:
        spark.conf.set(setting, rows)


def landed(df: DataFrame, name: str, by: str | None = None, codec: str | None = None) -> DataFrame:
    """Write `df` to a new folder under the shared storage and return the written table.

    `by` names a column whose values get a folder each; `codec` is the files' compression, by default the session's.
    """
    spark = df.sparkSession
    text_batches(spark)
    path = f"{storage_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path, partitionBy=by, compression=codec)
    return spark.read.schema(df.schema).parquet(path)


def small(table: DataFrame, rows: int = BROADCAST_ROWS, entries: str | None = None) -> DataFrame:
    """Mark a written table for broadcast if it has at most `rows` rows of a few values each.

    For a table with an array column, `entries` names it and its elements are counted instead of rows. A
    larger table is left to a shuffled join, with the same result.
    """
    size = table.count() if entries is None else table.agg(F.sum(F.size(entries))).first()[0] or 0
    return F.broadcast(table) if size <= rows else table


def no_rows(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)
