"""The corpus operators applied to a folder of tables, each with its production parameters."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.llm.block_names import exact_groups
from plinth.llm.credentials import BASE_KINDS, find_secrets, span_list
from plinth.llm.fill_middle import fill_in_middle, restore
from plinth.llm.language import language, language_samples
from plinth.llm.leaks import find_leaks
from plinth.llm.mixing import mix_sources
from plinth.llm.near_copies import near_groups
from plinth.llm.page_text import extract_main_text
from plinth.llm.parity_join import similar_groups
from plinth.llm.sharding import assign_shards, cluster, shard_of
from plinth.llm.tokens import count_tokens, read_model
from plinth.llm.toxicity import toxicity, train, training_sample
from plinth.llm.whitening import whiten
from plinth.session import read_table

SHARDS = 40


def _fold(id_col: str, folds: int) -> Column:
    """Fold of a row by its id, the same in every system."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds))


def token_counts(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Tokens of every document, and whether it is over a context of 4,096 tokens.

    ``model_path`` defaults to ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names.
    """
    path = model_path or "file://" + os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(docs, read_model(spark, path)).select("doc_id", "n_bytes", "n_tokens", "over_limit")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, folder, "pages")
    return pages.select("page_id", "url", extract_main_text(F.col("html")).alias("text")).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document; those that many sources copy are counted apart from live-looking ones."""
    found = find_secrets(read_table(spark, folder, "documents"))
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    return found.select(
        "doc_id", *map(count, BASE_KINDS), F.sha2(span_list(base), 256).alias("base_sha256"),
        span_list(F.col("found")).alias("spans"), "n_live", "n_copied",
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document, and its shard once the cluster has one more."""
    docs = read_table(spark, folder, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    placed = assign_shards(docs, "doc_id", cluster(SHARDS), ties=("text_crc32", "size"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", F.col("slot").cast("bigint"),
        shard_of(F.col("doc_id"), cluster(SHARDS + 1)).cast("int").alias("grown_shard"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document with its worst sentence; a fifth of the labels is held out for testing."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    labels = read_table(spark, folder, "labels").where(_fold("doc_id", 5) != 0)
    model = train(training_sample(docs, labels).toPandas())
    scored = docs.select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"), toxicity(F.col("text"), model).alias("t"))
    return scored.select(
        "doc_id", "held_out", "t.score", (F.col("t.score") >= 0.5).cast("int").alias("predicted"), "t.start", "t.end", "t.sentence_score"
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or with other names and numbers."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that each document gives to a mix of sources with the weights 1, 2, 3."""
    mixed = mix_sources(read_table(spark, folder, "documents"))
    return mixed.withColumn("taken", F.col("size") * F.col("repeats")).drop("repeats")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a quarter of the known languages is held out for testing."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    samples = language_samples(docs.where(_fold("doc_id", 4) != 2))
    found = docs.select("doc_id", (_fold("doc_id", 4) == 2).alias("held_out"), language(F.col("text"), samples).alias("l"))
    return found.select("doc_id", "held_out", F.col("l.lang").alias("lang_pred"), "l.score", "l.margin")


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with the same text but for the case of A to Z."""
    return exact_groups(read_table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by at least 80 % common four-word shingles."""
    found = near_groups(read_table(spark, folder, "documents"), size=4)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the first four principal components, each scaled to variance 1."""
    return whiten(read_table(spark, folder, "embeddings"))


def middles_moved(spark: SparkSession, folder: str) -> DataFrame:
    """How each document is rearranged for learning to fill gaps, with digests of the result and of the text restored from it."""
    moved = fill_in_middle(read_table(spark, folder, "documents"))
    return moved.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"),
    )


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents linked by at least 85 % common four-word shingles, found by parity sketches."""
    return similar_groups(read_table(spark, folder, "documents"), size=4, percent=85)
