"""Feeds that arrive as JSON Lines, JSON arrays or CSV with a header, loaded into typed tables.

A record that can't be read as the table's columns is quarantined with its text and the name of its
file, and the rest of the file is loaded. A file that lacks a required column stops the load. Null and
empty text stay distinct, and values keep outer spaces, line breaks, quotes and precision.

JSON Lines files are split among tasks. A JSON array or a CSV file is read by one task, so large feeds
should come as many such files.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaysight.sources.lake import Lake
from quaysight.sources.tables import SCHEMAS

BROKEN = "_broken_record"
# A text that stands for null within the reader, so that a quoted empty value isn't taken for null.
NO_VALUE = "\u0001null\u0001"
READERS = {
    "json_lines": ("json", {}),
    "json_array": ("json", {"multiLine": "true"}),
    "csv": ("csv", {"header": "true", "enforceSchema": "false", "multiLine": "true", "quote": '"', "escape": '"',
                    "nullValue": NO_VALUE, "emptyValue": ""}),
}


class MissingColumnError(ValueError):
    """A feed file lacks a column that its table can't do without."""


def load_feed_files(lake: Lake, path: str, table: str, form: str, required: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Load the files under `path` as `table`; `form` is a key of READERS.

    Returns the written rows with the table's declared columns, and the quarantined records: file, record.
    A CSV file must have all columns in their declared order; a JSON file must name the `required` ones.
    """
    kind, options = READERS[form]
    source = (lake.spark.read.format(kind).options(**options).option("columnNameOfCorruptRecord", BROKEN)
              .schema(f"{SCHEMAS[table]}, {BROKEN} STRING").load(path))
    rows = source.withColumns({"_file": F.col("_metadata.file_path"), "loaded": F.col(BROKEN).isNull()})
    written = lake.write(rows, f"imported/{table}_{form}", partition_by=("loaded",))
    stored = lake.spark.read.schema(rows.schema).parquet(written)
    if kind == "json" and required:
        _require(lake, path, stored, required)
    columns = [c for c in source.columns if c != BROKEN]
    return (stored.where("loaded").select(*columns),
            stored.where("not loaded").select(F.col("_file").alias("file"), F.col(BROKEN).alias("record")))


def _require(lake: Lake, path: str, stored: DataFrame, required: tuple[str, ...]) -> None:
    """Look for the names of required columns in the text of those files that have no value for one."""
    filled = stored.groupBy("_file").agg(*(F.count(c).alias(c) for c in required))
    empty = filled.where(reduce(lambda a, b: a | b, (F.col(c) == 0 for c in required))).select("_file")
    if empty.isEmpty():
        return
    text = lake.spark.read.text(path).select("value", F.col("_metadata.file_path").alias("_file"))
    named = text.join(empty, "_file", "left_semi").groupBy("_file").agg(
        *(F.max(F.col("value").rlike(rf'"{c}"\s*:')).alias(c) for c in required))
    lacking = F.array_compact(F.array(*(F.when(~F.col(c), F.lit(c)) for c in required)))
    first = named.select("_file", lacking.alias("lacking")).where(F.size("lacking") > 0).first()
    if first:
        raise MissingColumnError(f"{first['_file']} lacks required columns {first['lacking']}")
