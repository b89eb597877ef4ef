"""Physical plans: no cartesian products, Python only where intended, no shuffle in stateless transforms."""

from __future__ import annotations

import pytest

from support import folder
from plinth.plans import accounts, feeds, graph, messages, text
from plinth.streaming import jobs
from plinth.streaming.tables import table_stream

BATCH = {
    **{n: getattr(accounts, n) for n in [
        "multi_account_logins", "login_users", "shared_ips", "people_duplicates", "shared_passwords",
        "top_ips_by_persons", "login_daily_counts", "login_ip_switches", "shared_ip_account_pairs",
        "approx_distinct_ips", "approx_persons_per_ip", "approx_top_ips", "orphan_logins"]},
    **{n: getattr(messages, n) for n in [
        "message_fingerprints", "decode_passenger_json", "encode_passenger_json", "encode_passenger_avro",
        "unseen_records", "duplicate_values_report", "line_passenger_totals", "late_passenger_events",
        "key_line_mismatch", "approx_distinct_events_per_line", "approx_boarding_quantiles"]},
    **{n: getattr(graph, n) for n in [
        "vertices_from_edges", "index_graph", "build_graph", "party_degrees", "reciprocal_links",
        "missing_parties", "hub_parties", "graph_summary"]},
    **{n: getattr(feeds, n) for n in [
        "ingest_json_feed", "ingest_csv_feed", "ingest_xml_feed", "ingest_counts", "book_catalog_upsert"]},
    "concat_null_comparison": text.concat_null_comparison,
}


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(BATCH))
def test_plan_shape(spark, name):
    plan = _plan(BATCH[name](spark, folder()))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan and "MapInPandas" not in plan


@pytest.mark.parametrize("make", [jobs.hash_values, lambda s: s.select("key", "value", "partition", "offset")])
def test_stateless_stream_transforms_do_not_shuffle(spark, make):
    stream = make(table_stream(spark, folder(), "passenger_messages"))
    plan = stream._jdf.queryExecution().logical().toString()
    assert "Repartition" not in plan and "Aggregate" not in plan and "Join" not in plan


def test_parquet_scans_are_pruned(spark):
    plan = _plan(accounts.login_users(spark, folder()))
    assert "ReadSchema: struct<person_id:bigint,ip:string>" in plan
    assert "ReadSchema: struct<id:bigint,user_name:string>" in plan
