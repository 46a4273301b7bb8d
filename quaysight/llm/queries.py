"""Corpus jobs over the tables of one folder: each takes (spark, folder) and returns a table."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quaysight.llm import (
    bpe, decontaminate, language_model, ngram_join, pii, quality, repeats, sharding, token_rollup, toxicity, url_filter,
    vector_codes,
)
from quaysight.llm.store import landed
from quaysight.sources.lake import Lake
from quaysight.sources.tables import table_path

SHARDS = 8
TOKENIZER = "byte_bpe_50k"
TOXIC_AT = 0.7
URL_RULES = (
    ("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"), ("com", "/de/", "block"),
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def vocabulary(name: str = TOKENIZER, folder: str | None = None) -> bpe.Vocabulary:
    """A vocabulary file of the folder, by default the one named by TOKENIZER_DIR."""
    return bpe.load_vocabulary(os.path.join(folder or os.environ["TOKENIZER_DIR"], f"{name}.json"))


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Deal all documents, whole, into shards whose row counts differ by one at most, in random order.

    size is the UTF-8 length and a separator; text_crc32 lets a reader check a shard's texts. Both are
    taken from the written shards.
    """
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")
    return sharding.shuffle_into_shards(table(spark, folder, "documents"), SHARDS).select(
        "doc_id", size.alias("size"), F.crc32("text").alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens per source and language after exact copies left the corpus.

    The first batch adds every document; the second takes away all but the smallest doc_id of each text.
    """
    docs = table(spark, folder, "documents").select("doc_id", "source", "lang", "text", F.xxhash64("text").alias("text_key"))
    counts = landed(bpe.encode(docs, vocabulary()).select(
        "doc_id", "source", "lang", "text_key", F.lit(TOKENIZER).alias("tokenizer"),
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens")), "token-counts")
    rollup = token_rollup.Rollup(Lake.for_inputs(spark, folder), f"token-totals-{uuid.uuid4().hex}")
    rollup.commit("load", token_rollup.inserted(counts))
    first = counts.groupBy("text_key").agg(F.min("doc_id").alias("first_id"))
    copies = counts.join(first, "text_key").where("doc_id > first_id")
    rollup.commit("exact-copies", token_rollup.deleted(copies))
    return rollup.totals()


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where personal data and the terms that give it away lie in each document."""
    found = pii.find_spans(table(spark, folder, "documents").select("doc_id", "text"))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    of = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s.kind.isin(*pii.KINDS))
    return found.select("doc_id", *map(of, pii.KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents whose five-word shingles agree to 80 percent, directly or through others."""
    found = ngram_join.near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.col("n_grams").alias("n_shingles"), "component_id")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of each document and whether it is worth keeping."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    judge = quality.train(docs, table(spark, folder, "labels"))
    found = quality.verdicts(quality.assess(docs, judge))
    return found.select("doc_id", *(f"quality.{m}" for m in quality.MEASURES), "base_failed", "kept", "quality.score")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every page's URL by the host and path rules."""
    rules = spark.createDataFrame(URL_RULES, "host STRING, path STRING, verdict STRING")
    return url_filter.apply_rules(table(spark, folder, "pages"), rules)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document is left once passages seen earlier are removed."""
    found = repeats.remove_repeats(table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a model that never saw the labels of the held-out third."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    labels = table(spark, folder, "labels").where(~toxicity.held_out(F.col("doc_id")))
    found = toxicity.score(docs, toxicity.train(docs, labels))
    return found.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "toxicity.score",
                        (F.col("toxicity.score") >= TOXIC_AT).cast("int").alias("predicted"), "toxicity.spans")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item or an edited copy of one, and where."""
    return decontaminate.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark")).drop("text_key")


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document and decode it again; digests show both sides."""
    vocab = vocabulary()
    encoded = bpe.encode(table(spark, folder, "documents").select("doc_id", "text"), vocab).select("doc_id", "token_ids")
    return bpe.decode(encoded, vocab).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def vector_compression(spark: SparkSession, folder: str) -> DataFrame:
    """Eight-byte codes of all embeddings, with their error alone and per label, and a digest of the codebooks."""
    coded, books = vector_codes.compress(table(spark, folder, "embeddings"))
    coded = landed(coded.select("row.vec_id", "row.label", F.lower(F.hex("code")).alias("code"), "error"), "vector-codes")
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is by word counts and by a language model; a seventh of them is held out from both."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    held_out = lambda doc_id: F.pmod(F.crc32(doc_id.cast("string")), F.lit(7)) == 2
    model = language_model.train(docs.where(~held_out(F.col("doc_id"))))
    return language_model.score(docs, model).select(
        "row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "n_tokens", "n_known",
        F.lit(model.known.tokens).cast("long").alias("train_tokens"), "base_score", "score")
