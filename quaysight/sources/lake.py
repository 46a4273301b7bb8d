"""Versioned table storage with a commit marker.

Each write goes to a new version folder; a small `_CURRENT` marker naming the
version is written last. Readers resolve the marker first, so a table is never
overwritten while it is being read and a failed write leaves the previous
version in force. Append-only tables (history, outbox) use dynamic partition
overwrite instead, so a retried run replaces its own partition.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from quaysight.session import dataset_root

MARKER = "_CURRENT"


class Lake:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def for_inputs(cls, spark: SparkSession, base_dir: str) -> "Lake":
        return cls(spark, dataset_root(spark, base_dir))

    # -- file-system helpers (Hadoop API, so the same code works on HDFS or object stores)
    def _path(self, path: str):
        jvm = self.spark.sparkContext._jvm
        return jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, jpath):
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return jpath.getFileSystem(conf)

    def _write_text(self, path: str, text: str) -> None:
        jpath = self._path(path)
        out = self._fs(jpath).create(jpath, True)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()

    def _read_text(self, path: str) -> str | None:
        jpath = self._path(path)
        fs = self._fs(jpath)
        if not fs.exists(jpath):
            return None
        stream = fs.open(jpath)
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
            )
            return reader.readLine()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Write a file whole or not at all; fails if it exists already."""
        jvm, jpath = self.spark.sparkContext._jvm, self._path(path)
        draft = f"{path}.{uuid.uuid4().hex}.draft"
        self._write_text(draft, text)
        files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(jpath.toUri(), self.spark.sparkContext._jsc.hadoopConfiguration())
        options = self.spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
        try:
            files.rename(self._path(draft), jpath, options)
        except Exception:
            files.delete(self._path(draft), False)
            raise

    def names(self, path: str) -> list[str]:
        """Names of what a folder holds; none if it doesn't exist."""
        jpath = self._path(path)
        fs = self._fs(jpath)
        return sorted(f.getPath().getName() for f in fs.listStatus(jpath)) if fs.exists(jpath) else []

    def path_exists(self, path: str) -> bool:
        jpath = self._path(path)
        return bool(self._fs(jpath).exists(jpath))

    def is_folder(self, path: str) -> bool:
        jpath = self._path(path)
        fs = self._fs(jpath)
        return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())

    def exists(self, name: str) -> bool:
        return self._read_text(f"{self.root}/{name}/{MARKER}") is not None

    # -- versioned tables
    def write(self, df: DataFrame, name: str, fmt: str = "parquet", partition_by: tuple = ()) -> str:
        """Write `df` as a new version of table `name` and publish it; returns its folder."""
        version = f"version-{uuid.uuid4().hex}"
        path = f"{self.root}/{name}/{version}"
        writer = df.write.format(fmt).mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(path)
        self._write_text(f"{self.root}/{name}/{MARKER}", version)
        return path

    def current_path(self, name: str) -> str:
        version = self._read_text(f"{self.root}/{name}/{MARKER}")
        if version is None:
            raise FileNotFoundError(f"table {name} has no committed version under {self.root}")
        return f"{self.root}/{name}/{version}"

    def read(self, name: str, fmt: str = "parquet", schema=None) -> DataFrame:
        reader = self.spark.read.format(fmt)
        if schema is not None:
            reader = reader.schema(schema)
        return reader.load(self.current_path(name))

    # -- partitioned append tables
    def append_partitions(self, df: DataFrame, name: str, partition_by: tuple, merge_schema: bool = True) -> str:
        """Replace the partitions present in `df` (dynamic overwrite); others stay."""
        path = f"{self.root}/{name}"
        (
            df.write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .option("mergeSchema", str(merge_schema).lower())
            .partitionBy(*partition_by)
            .parquet(path)
        )
        return path

    def read_partitioned(self, name: str) -> DataFrame:
        return self.spark.read.option("mergeSchema", "true").parquet(f"{self.root}/{name}")

    def has_partitioned(self, name: str) -> bool:
        """Whether the table has a partition; writing no rows leaves a folder without any."""
        jpath = self._path(f"{self.root}/{name}")
        fs = self._fs(jpath)
        return bool(fs.exists(jpath)) and any("=" in f.getPath().getName() for f in fs.listStatus(jpath))
