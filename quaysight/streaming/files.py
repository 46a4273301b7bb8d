"""What the streaming jobs share: new files of an input table, one run over all that wait, and repeatable writes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaysight.plans.common import Job
from quaysight.sources.lake import Lake
from quaysight.sources.tables import SCHEMAS, table_path


def new_files(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """New files of one input table: those of its folder, or single files that follow its name.

    All files that wait are taken in one batch, so rows are never late because of how a table was cut into files.
    """
    path = table_path(base_dir, table)
    reader = spark.readStream.schema(SCHEMAS[table])
    if Lake(spark, base_dir).is_folder(path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}*.parquet").parquet(base_dir)


def run_available(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()


def partition_sink(job: Job, name: str, transform=None):
    def write(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        job.lake.append_partitions(out.withColumn("batch_id", F.lit(batch_id)), name, ("batch_id",))
    return write
