"""Token totals by source, language and tokenizer version, kept up to date by deltas.

A batch of changes holds signed rows: +1 for an inserted text, -1 for a deleted one, and both for a
revised count (the old count taken away, the new one added). Only the batch is read and summed; totals
are the sum of all committed batches' small tables. A batch is committed under its name by a marker
that is written last: committing the same name again changes nothing, and a batch that failed halfway
counts for nothing until it is committed anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quaysight.llm.store import no_rows
from quaysight.sources.lake import Lake

KEYS = ("source", "lang", "tokenizer")
DELTA = "source STRING, lang STRING, tokenizer STRING, texts BIGINT, tokens BIGINT"


def inserted(counts: DataFrame) -> DataFrame:
    """Changes that add the texts of `counts` (source, lang, tokenizer, n_tokens)."""
    return counts.select(*KEYS, "n_tokens", F.lit(1).alias("sign"))


def deleted(counts: DataFrame) -> DataFrame:
    """Changes that take the texts of `counts` away again."""
    return counts.select(*KEYS, "n_tokens", F.lit(-1).alias("sign"))


def revised(before: DataFrame, after: DataFrame) -> DataFrame:
    """Changes that replace the counts of some texts, under the same keys or others."""
    return deleted(before).unionByName(inserted(after))


class Rollup:
    """Committed batches of one rollup, each a table `<name>/<batch>` of a lake."""

    def __init__(self, lake: Lake, name: str):
        self.lake, self.name = lake, name

    def commit(self, batch: str, changes: DataFrame) -> bool:
        """Add the changes (KEYS, n_tokens, sign) once; False if a batch of this name is committed already.

        Null keys form groups of their own and null counts are 0 tokens.
        """
        table = f"{self.name}/{batch}"
        if self.lake.exists(table):
            return False
        sign = F.col("sign").cast("long")
        self.lake.write(changes.groupBy(*KEYS).agg(
            F.sum(sign).alias("texts"), F.sum(sign * F.coalesce("n_tokens", F.lit(0))).alias("tokens")), table)
        return True

    def batches(self) -> list[str]:
        root = self.lake._path(f"{self.lake.root}/{self.name}")
        files = self.lake._fs(root)
        names = [f.getPath().getName() for f in files.listStatus(root)] if files.exists(root) else []
        return sorted(n for n in names if self.lake.exists(f"{self.name}/{n}"))

    def totals(self) -> DataFrame:
        """texts and tokens per source, lang and tokenizer; groups without texts or tokens are left out."""
        paths = [self.lake.current_path(f"{self.name}/{b}") for b in self.batches()]
        deltas = self.lake.spark.read.schema(DELTA).parquet(*paths) if paths else no_rows(self.lake.spark, DELTA)
        return deltas.groupBy(*KEYS).agg(F.sum("texts").alias("texts"), F.sum("tokens").alias("tokens")).where("texts <> 0 or tokens <> 0")
