"""Tables of a book kept in parts."""

import uuid

from pyspark.sql import functions as F

from quaysight.session import storage_root
from quaysight.sources.book import Book
from quaysight.sources.lake import Lake


def test_a_large_part_is_written_by_several_tasks(spark):
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    book = Book(Lake(spark, f"{storage_root(spark)}/book-{uuid.uuid4().hex}"), "parts")
    rows = spark.range(0, 100_000, 1, 4).select("id", F.sha2(F.col("id").cast("string"), 256).alias("text"), F.when(F.col("id") < 9, "few").otherwise("many").alias("part"))
    spark.conf.set(size, "1m")
    try:
        book.write_parts(rows, "made", "part")
    finally:
        spark.conf.set(size, before)
    files = {p: len([f for f in book.lake.names(book.tables[f"made/{p}"][0]) if f.endswith(".parquet")]) for p in ("few", "many")}
    assert files["few"] == 1 and files["many"] > 1
    assert book.read_parts("made").select("id", "text").exceptAll(rows.select("id", "text")).isEmpty()
    assert book.read_parts("made").count() == 100_000
