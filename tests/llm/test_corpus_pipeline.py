"""The corpus pipeline on the given tables and on odd rows made up for the test."""

from __future__ import annotations

import corpus_pipeline
from plinth.llm.queries import read_table
from support import folder
from test_corpus_operators import documents, odd_rows


def test_every_stage_keeps_the_columns_of_documents(spark):
    docs = documents(spark, odd_rows())
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder("sf0.01"))
        assert after.columns == docs.columns
        assert stage(spark, docs.limit(0), folder("sf0.01")).count() == 0


def test_the_pipeline_gives_every_copy_a_shard(spark):
    result = corpus_pipeline.run(spark, folder("sf0.01"))
    docs = read_table(spark, folder("sf0.01"), "documents")
    assert result.columns == [*docs.columns, "shard"]
    assert result.where("shard IS NULL OR shard NOT BETWEEN 0 AND 39").count() == 0
    assert 0.3 * docs.count() < result.select("doc_id").distinct().count() < docs.count()
    assert result.groupBy("doc_id").count().where("count > 3").count() == 0
