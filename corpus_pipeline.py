"""Prepare a text corpus for training, stage by stage.

Each stage takes (spark, docs, folder), where docs has the columns of `documents` and the folder holds
the labels and the benchmark, and returns what the next stage reads. `run` writes every stage's result
to the shared storage before the next one starts, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaysight.llm import bpe, decontaminate, ngram_join, pii, toxicity
from quaysight.llm.queries import TOXIC_AT, table, vocabulary
from quaysight.llm.store import landed


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that the toxicity model rejects."""
    field = toxicity.train(docs, table(spark, folder, "labels"))
    scored = toxicity.score(docs, field, to="_toxicity")
    return scored.where(F.col("_toxicity.score") < TOXIC_AT).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return ngram_join.without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leave out documents that hold benchmark passages."""
    return decontaminate.without_leaks(docs, table(spark, folder, "benchmark"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data and the terms that give it away."""
    return pii.mask(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add token_ids, the texts as a model reads them."""
    return bpe.encode(docs, vocabulary())


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's `documents`."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = landed(stage(spark, docs, folder), f"stage-{name}")
    return docs
