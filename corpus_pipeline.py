"""From raw documents to sharded training data in five stages.

Documents of unclear language go, then all but one of each group of near
copies, then those that hold benchmark items; the rest is mixed to source
weights and dealt to shards.

    from corpus_pipeline import run
    run(spark, "s3://bucket/tables").write.partitionBy("shard").parquet("s3://bucket/train")
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.llm.language import drop_unclear, language_samples
from plinth.llm.leaks import drop_leaked, find_leaks
from plinth.llm.mixing import mix_sources
from plinth.llm.near_copies import near_groups
from plinth.llm.sharding import cluster, shard_of
from plinth.llm.tables import stored
from plinth.session import read_table

SHARDS = 40


def keep_clear_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without text or letters, and those that fit two languages alike."""
    return drop_unclear(docs, language_samples(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies.  Rows that repeat an id stay together."""
    copies = near_groups(docs).where("component_id <> doc_id").select("doc_id").distinct()
    # The list of copies grows with the corpus, so it is never sent to every executor.
    return docs.join(copies.hint("merge"), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item or a variant of it."""
    return drop_leaked(docs, find_leaks(docs, read_table(spark, folder, "benchmark")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat each document as often as the mix takes it, which may be never."""
    taken = mix_sources(docs).where("repeats > 0").groupBy("doc_id").agg(F.max("repeats").alias("_repeats"))
    # Rows without an id have one draw together, so the join matches NULL.
    taken = taken.withColumnRenamed("doc_id", "_taken_id")
    return (
        docs.join(taken, F.col("doc_id").eqNullSafe(F.col("_taken_id")))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_repeats"))))
        .select(*docs.columns)
    )


def deal_to_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the shard of each document; repeats of a document share a shard."""
    return docs.withColumn("shard", shard_of(F.col("doc_id"), cluster(SHARDS)))


STAGES = [
    ("language", keep_clear_language),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("source mix", mix_to_weights),
    ("shards", deal_to_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``; each stage's result is written before the next reads it."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
