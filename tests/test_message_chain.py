"""The chain of message jobs: restarts and topics that deliver a message again."""

from __future__ import annotations

from support import folder
from plinth.plans.streams import run_passenger_chain
from plinth.streaming import jobs
from plinth.streaming.tables import table_stream


def test_redelivered_messages_land_once(spark, tmp_path):
    base, source = str(tmp_path), lambda: table_stream(spark, folder("sf0.001"), "passenger_messages")
    run_passenger_chain(source(), base)
    landed = spark.read.parquet(f"{base}/table").drop("batch_id").count()
    assert landed > 0
    # A failed job may write its last batch again under new file names.
    for topic, schema in (("distinct", jobs.MESSAGE_OUT_SCHEMA), ("avro", jobs.AVRO_OUT_SCHEMA)):
        spark.read.schema(schema).parquet(f"{base}/{topic}/*").write.parquet(f"{base}/{topic}/batch_id=again")
    run_passenger_chain(source(), base)
    assert spark.read.parquet(f"{base}/table").count() == landed
