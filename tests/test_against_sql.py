"""Every query that SQL can state, against that SQL run by DuckDB on the same tables.

Both the sf0.01 tables and a small copy full of NULLs, repeated rows and
repeated keys are checked.
"""

from __future__ import annotations

import os

import pytest

from support import DATA_ROOT, assert_same, duck_for, folder
from plinth.plans import accounts, feeds, graph, messages, streams, text

CASES = {
    "multi_account_logins": (accounts.multi_account_logins, accounts.MULTI_ACCOUNT_LOGINS_SQL),
    "login_users": (accounts.login_users, accounts.LOGIN_USERS_SQL),
    "distinct_ip_persons": (accounts.distinct_ip_persons, accounts.DISTINCT_IP_PERSONS_SQL),
    "shared_ips": (accounts.shared_ips, accounts.SHARED_IPS_SQL),
    "conform_people": (accounts.conform_people, accounts.CONFORM_PEOPLE_SQL),
    "conform_logins": (accounts.conform_logins, accounts.CONFORM_LOGINS_SQL),
    "people_with_street_number": (accounts.people_with_street_number, accounts.PEOPLE_WITH_STREET_NUMBER_SQL),
    "count_by_gender": (accounts.count_by_gender, accounts.COUNT_BY_GENDER_SQL),
    "count_by_city_gender": (accounts.count_by_city_gender, accounts.COUNT_BY_CITY_GENDER_SQL),
    "people_sorted_by_name": (accounts.people_sorted_by_name, accounts.PEOPLE_SORTED_BY_NAME_SQL),
    "people_matching_pattern": (accounts.people_matching_pattern, accounts.PEOPLE_MATCHING_PATTERN_SQL),
    "people_address_line": (accounts.people_address_line, accounts.PEOPLE_ADDRESS_LINE_SQL),
    "logins_per_person": (accounts.logins_per_person, accounts.LOGINS_PER_PERSON_SQL),
    "orphan_logins": (accounts.orphan_logins, accounts.ORPHAN_LOGINS_SQL),
    "people_duplicates": (accounts.people_duplicates, accounts.PEOPLE_DUPLICATES_SQL),
    "shared_passwords": (accounts.shared_passwords, accounts.SHARED_PASSWORDS_SQL),
    "top_ips_by_persons": (accounts.top_ips_by_persons, accounts.TOP_IPS_BY_PERSONS_SQL),
    "login_daily_counts": (accounts.login_daily_counts, accounts.LOGIN_DAILY_COUNTS_SQL),
    "login_ip_switches": (accounts.login_ip_switches, accounts.LOGIN_IP_SWITCHES_SQL),
    "shared_ip_account_pairs": (accounts.shared_ip_account_pairs, accounts.SHARED_IP_ACCOUNT_PAIRS_SQL),
    "approx_persons_per_ip": (accounts.approx_persons_per_ip, accounts.APPROX_PERSONS_PER_IP_SQL),
    "ingest_json_feed": (feeds.ingest_json_feed, feeds.INGEST_JSON_FEED_SQL),
    "ingest_csv_feed": (feeds.ingest_csv_feed, feeds.INGEST_CSV_FEED_SQL),
    "concat_strict": (text.concat_strict_parts, text.CONCAT_STRICT_SQL),
    "concat_skip_nulls": (text.concat_skip_nulls_parts, text.CONCAT_SKIP_NULLS_SQL),
    "concat_null_comparison": (text.concat_null_comparison, text.CONCAT_NULL_COMPARISON_SQL),
    "message_fingerprints": (messages.message_fingerprints, messages.MESSAGE_FINGERPRINTS_SQL),
    "drop_null_messages": (messages.drop_null_messages, messages.DROP_NULL_MESSAGES_SQL),
    "decode_passenger_json": (messages.decode_passenger_json, messages.DECODE_PASSENGER_JSON_SQL),
    "encode_passenger_json": (messages.encode_passenger_json, messages.ENCODE_PASSENGER_JSON_SQL),
    "unseen_records": (messages.unseen_records, messages.UNSEEN_RECORDS_SQL),
    "duplicate_values_report": (messages.duplicate_values_report, messages.DUPLICATE_VALUES_REPORT_SQL),
    "line_passenger_totals": (messages.line_passenger_totals, messages.LINE_PASSENGER_TOTALS_SQL),
    "late_passenger_events": (messages.late_passenger_events, messages.LATE_PASSENGER_EVENTS_SQL),
    "key_line_mismatch": (messages.key_line_mismatch, messages.KEY_LINE_MISMATCH_SQL),
    "vertices_from_edges": (graph.vertices_from_edges, graph.VERTICES_FROM_EDGES_SQL),
    "build_graph": (graph.build_graph, graph.BUILD_GRAPH_SQL),
    "party_components": (graph.party_components, graph.PARTY_COMPONENTS_SQL),
    "label_vertices": (graph.label_vertices, graph.LABEL_VERTICES_SQL),
    "party_graph_components": (graph.party_graph_components, graph.PARTY_GRAPH_COMPONENTS_SQL),
    "components_by_link_type": (graph.components_by_link_type, graph.COMPONENTS_BY_LINK_TYPE_SQL),
    "component_sizes": (graph.component_sizes, graph.COMPONENT_SIZES_SQL),
    "largest_components": (graph.largest_components, graph.LARGEST_COMPONENTS_SQL),
    "graph_summary": (graph.graph_summary, graph.GRAPH_SUMMARY_SQL),
    "party_degrees": (graph.party_degrees, graph.PARTY_DEGREES_SQL),
    "reciprocal_links": (graph.reciprocal_links, graph.RECIPROCAL_LINKS_SQL),
    "missing_parties": (graph.missing_parties, graph.MISSING_PARTIES_SQL),
    "hub_parties": (graph.hub_parties, graph.HUB_PARTIES_SQL),
    "message_relay": (streams.message_relay, streams.MESSAGE_RELAY_SQL),
    "stream_hash": (streams.stream_hash, streams.STREAM_HASH_SQL),
    "stream_dedup": (streams.stream_dedup, streams.STREAM_DEDUP_SQL),
    "stream_dedup_with_ledger": (streams.stream_dedup_with_ledger, streams.STREAM_DEDUP_WITH_LEDGER_SQL),
    "stream_decode_to_table": (streams.stream_decode_to_table, streams.STREAM_DECODE_TO_TABLE_SQL),
    "stream_line_load_windows": (streams.stream_line_load_windows, streams.STREAM_LINE_LOAD_WINDOWS_SQL),
    "stream_shared_ip_alerts": (streams.stream_shared_ip_alerts, streams.STREAM_SHARED_IP_ALERTS_SQL),
    "login_ip_switch_rates": (accounts.login_ip_switch_rates, accounts.LOGIN_IP_SWITCH_RATES_SQL),
    "multi_account_evidence": (accounts.multi_account_evidence, accounts.MULTI_ACCOUNT_EVIDENCE_SQL),
    "party_components_by_country": (graph.party_components_by_country, graph.PARTY_COMPONENTS_BY_COUNTRY_SQL),
    "party_triangles": (graph.party_triangles, graph.PARTY_TRIANGLES_SQL),
    "account_switches": (accounts.account_switches, accounts.ACCOUNT_SWITCHES_SQL),
    "party_communities": (graph.party_communities, graph.PARTY_COMMUNITIES_SQL),
    "repair_party_links": (graph.repair_party_links, graph.REPAIR_PARTY_LINKS_SQL),
    "train_load": (messages.train_load, messages.TRAIN_LOAD_SQL),
    "stream_passenger_chain": (streams.stream_passenger_chain, streams.STREAM_PASSENGER_CHAIN_SQL),
    "stream_party_components": (streams.stream_party_components, streams.STREAM_PARTY_COMPONENTS_SQL),
}

FOLDERS = ["sf0.01", "odd"]
_DUCKS: dict = {}


def _duck(name: str):
    if name not in _DUCKS:
        path = folder(name) if name != "odd" else os.path.join(DATA_ROOT, "odd")
        _DUCKS[name] = duck_for(path)
    return _DUCKS[name]


@pytest.mark.parametrize("where", FOLDERS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, name, where):
    fn, sql = CASES[name]
    path = folder(where) if where != "odd" else os.path.join(DATA_ROOT, "odd")
    assert_same(fn(spark, path), _duck(where), sql)


def test_sorted_outputs_are_sorted(spark):
    rows = accounts.multi_account_logins(spark, folder()).collect()
    ips = [r.ip for r in rows]
    assert ips == sorted(ips)
    names = [(r.last_name, r.first_name) for r in accounts.people_sorted_by_name(spark, folder()).collect()]
    key = lambda t: tuple((x is not None, x or "") for x in t)
    assert names == sorted(names, key=key)


def test_propagation_matches_star(spark, duck):
    assert_same(graph.party_components_propagation(spark, folder()), duck, graph.PARTY_COMPONENTS_SQL)


def test_decode_errors_are_the_undecodable_values(spark, duck):
    got = sorted(r.value for r in messages.passenger_decode_errors(spark, folder()).collect())
    want = sorted(r[0] for r in duck.execute(messages.PASSENGER_DECODE_ERRORS_VALUES_SQL).fetchall())
    assert got == want


def test_name_ids_are_distinct_and_cover_all_names(spark, duck):
    ids = graph.party_name_ids(spark, folder())
    names = duck.execute(
        "SELECT count(*) FROM (SELECT name FROM parties UNION SELECT source FROM party_links WHERE source IS NOT NULL "
        "UNION SELECT target FROM party_links WHERE target IS NOT NULL)"
    ).fetchall()[0][0]
    assert ids.count() == names == ids.select("id").distinct().count()


def test_parse_json_lines_schema_and_rows(spark, duck):
    df = messages.parse_json_lines(spark, folder())
    assert df.dtypes == [
        ("event", "string"), ("line", "string"), ("passengerOn", "bigint"), ("passengersOff", "bigint"),
        ("platform", "string"), ("stopTime", "string"), ("trainId", "string"),
    ]
    want = duck.execute(
        "SELECT count(*) FROM passenger_messages WHERE value IS NOT NULL AND json_valid(value) "
        "AND json_type(value) = 'OBJECT'"
    ).fetchall()[0][0]
    assert df.count() == want
    quoted = df.where("trainId IS NOT NULL AND trainId NOT RLIKE '^-?[0-9]+$'").count()
    assert quoted == 0 or df.where("trainId RLIKE '^-?[0-9]+$'").count() > 0
