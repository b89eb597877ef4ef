"""Stream jobs: batch splitting, stop and restart, and replay of a batch.

The topic and link tables are cut into several files that land one at a
time; results must equal the one-shot answer however they are split.
"""

from __future__ import annotations

import glob
import os

import pytest
import shutil
import tempfile

import pyarrow.parquet as pq

from support import assert_same, folder
from plinth.plans import streams
from plinth.streaming import jobs
from plinth.streaming.tables import BatchTable, file_stream, latest_per_key

ONCE = {"availableNow": True}


def _pieces(table: str, n: int) -> tuple[str, list[str]]:
    """Cut a table into n files in table order; return a landing folder and the pieces."""
    base = tempfile.mkdtemp(prefix="plinth-stream-")
    t = pq.read_table(f"{folder()}/{table}.parquet")
    step = -(-t.num_rows // n)
    pieces = []
    for i in range(n):
        p = os.path.join(base, "pieces", f"part-{i:03d}.parquet")
        os.makedirs(os.path.dirname(p), exist_ok=True)
        pq.write_table(t.slice(i * step, step), p)
        pieces.append(p)
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    return base, pieces


def _land(base: str, pieces: list[str]) -> None:
    """Copy pieces into the landing folder with strictly increasing file times.

    The file source takes files in modification-time order, so equal times
    would let pieces arrive out of table order.
    """
    for p in pieces:
        dst = os.path.join(base, "landing", os.path.basename(p))
        shutil.copy(p, dst)
        stamp = 1_700_000_000 + int(os.path.basename(p)[5:8]) * 10
        os.utime(dst, (stamp, stamp))


def _run(q) -> None:
    q.awaitTermination()
    assert q.exception() is None


def _source(spark, base, table):
    schema = spark.read.parquet(f"{folder()}/{table}.parquet").schema
    return file_stream(spark, os.path.join(base, "landing"), schema, max_files_per_trigger=1)


def _forget_last_commit(checkpoint: str) -> None:
    commits = sorted(glob.glob(os.path.join(checkpoint, "commits", "[0-9]*")), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_dedup_split_restart_and_replay(spark, duck):
    base, pieces = _pieces("passenger_messages", 5)
    out, ledger, ck = (os.path.join(base, x) for x in ("out", "ledger", "ck"))
    _land(base, pieces[:2])
    _run(jobs.dedup(_source(spark, base, "passenger_messages"), out, ledger, ck, ONCE))
    _land(base, pieces[2:])
    _run(jobs.dedup(_source(spark, base, "passenger_messages"), out, ledger, ck, ONCE))
    _forget_last_commit(ck)
    _run(jobs.dedup(_source(spark, base, "passenger_messages"), out, ledger, ck, ONCE))
    result = BatchTable(spark, out, jobs.MESSAGE_OUT_SCHEMA).all().drop("batch_id")
    assert_same(result, duck, streams.STREAM_DEDUP_SQL)
    assert spark.read.parquet(ledger).select("digest").distinct().count() == result.count()


def test_dedup_from_a_new_checkpoint_repeats_and_replaces_nothing(spark, duck):
    base, pieces = _pieces("passenger_messages", 3)
    out, ledger = os.path.join(base, "out"), os.path.join(base, "ledger")
    _land(base, pieces[:2])
    _run(jobs.dedup(_source(spark, base, "passenger_messages"), out, ledger, os.path.join(base, "first"), ONCE))
    _land(base, pieces[2:])
    _run(jobs.dedup(_source(spark, base, "passenger_messages"), out, ledger, os.path.join(base, "second"), ONCE))
    assert_same(BatchTable(spark, out, jobs.MESSAGE_OUT_SCHEMA).all().drop("batch_id"), duck, streams.STREAM_DEDUP_SQL)


def test_dedup_knows_earlier_messages_from_its_state(spark):
    base, pieces = _pieces("passenger_messages", 3)
    out, ledger, ck = (os.path.join(base, x) for x in ("out", "ledger", "ck"))
    _land(base, pieces[:2])
    _run(jobs.dedup(_source(spark, base, "passenger_messages"), out, ledger, ck, ONCE))
    assert BatchTable(spark, ledger, jobs.LEDGER_SCHEMA, ck).others().isEmpty()
    # Without its state the job would pass these again; the ledger's own rows would not stop it.
    _land(base, [p.replace("part-000", "part-007") for p in pieces[:1] if shutil.copy(p, p.replace("part-000", "part-007"))])
    before = BatchTable(spark, out, jobs.MESSAGE_OUT_SCHEMA).all().count()
    _run(jobs.dedup(_source(spark, base, "passenger_messages"), out, ledger, ck, ONCE))
    assert BatchTable(spark, out, jobs.MESSAGE_OUT_SCHEMA).all().count() == before
    assert glob.glob(os.path.join(ck, "state", "0", "0", "*.changelog"))


def test_relay_and_hash_survive_restart(spark, duck):
    base, pieces = _pieces("passenger_messages", 3)
    sink, ck = os.path.join(base, "sink"), os.path.join(base, "ck")
    _land(base, pieces[:1])
    _run(jobs.relay(_source(spark, base, "passenger_messages"), sink, ck, ONCE))
    _land(base, pieces[1:])
    _run(jobs.relay(_source(spark, base, "passenger_messages"), sink, ck, ONCE))
    assert_same(spark.read.parquet(sink).select("key", "value", "topic", "partition", "offset", "timestamp"),
                duck, streams.MESSAGE_RELAY_SQL)


def test_party_components_any_batching(spark, duck):
    base, pieces = _pieces("party_links", 4)
    labels, ck = os.path.join(base, "labels"), os.path.join(base, "ck")
    _land(base, pieces[:3])
    _run(jobs.party_components(_source(spark, base, "party_links"), labels, ck, ONCE))
    _land(base, pieces[3:])
    _forget_last_commit(ck)
    _run(jobs.party_components(_source(spark, base, "party_links"), labels, ck, ONCE))
    table = BatchTable(spark, labels, jobs.LABELS_SCHEMA)
    assert_same(jobs.current_labels(table.all()), duck, streams.STREAM_PARTY_COMPONENTS_SQL)


def test_new_links_relabel_only_the_components_they_join(spark):
    links = "source string, target string"
    labels = spark.createDataFrame(
        [(n, "a") for n in "abc"] + [(n, "k") for n in "klm"] + [(n, "x") for n in "xyz"], jobs.LABELS_SCHEMA
    )

    def changes(*rows):
        return sorted(tuple(r) for r in jobs.relabelled(labels, spark.createDataFrame(list(rows), links)).collect())

    assert changes(("a", "c"), ("b", "b"), ("c", None)) == []
    assert changes(("m", "y"), ("y", "m")) == [("x", "k"), ("y", "k"), ("z", "k")]
    assert changes(("p", None), (None, None), ("q", "q"), ("n", "l")) == [("n", "k"), ("p", "p"), ("q", "q")]
    # A new name smaller than the component's becomes its label.
    assert changes(("B", "z")) == [("B", "B"), ("x", "B"), ("y", "B"), ("z", "B")]


def test_chained_merges_keep_labels_current(spark):
    import random

    rng, labels, seen = random.Random(5), spark.createDataFrame([], jobs.LABELS_SCHEMA), []
    for _ in range(4):
        batch = [(f"n{rng.randrange(60)}", f"n{rng.randrange(60)}") for _ in range(12)]
        seen += batch
        new = jobs.relabelled(labels, spark.createDataFrame(batch, "source string, target string")).collect()
        labels = spark.createDataFrame([*labels.collect(), *new], jobs.LABELS_SCHEMA)
        want = {n: n for pair in seen for n in pair}
        for _ in want:
            for a, b in seen:
                want[a] = want[b] = min(want[a], want[b])
        assert dict(map(tuple, jobs.current_labels(labels).collect())) == want


def test_shared_ip_alerts_any_batching(spark, duck):
    base, pieces = _pieces("logins", 4)
    alerts, uses, ck = (os.path.join(base, x) for x in ("alerts", "uses", "ck"))
    _land(base, pieces[:2])
    _run(jobs.shared_ip_alerts(_source(spark, base, "logins"), alerts, uses, ck, ONCE))
    _land(base, pieces[2:])
    _run(jobs.shared_ip_alerts(_source(spark, base, "logins"), alerts, uses, ck, ONCE))
    result = latest_per_key(spark.read.parquet(alerts), ["ip"]).select("ip", "shared_at", "person_id")
    assert_same(result, duck, streams.STREAM_SHARED_IP_ALERTS_SQL)


def test_line_load_windows_any_batching(spark, duck):
    base, pieces = _pieces("passenger_messages", 3)
    table, ck = os.path.join(base, "table"), os.path.join(base, "ck")
    _land(base, pieces[:1])
    _run(jobs.line_load_windows(_source(spark, base, "passenger_messages"), table, ck, ONCE))
    _land(base, pieces[1:])
    _run(jobs.line_load_windows(_source(spark, base, "passenger_messages"), table, ck, ONCE))
    result = latest_per_key(spark.read.parquet(table), ["window_start", "line"]).select(*jobs.LOAD_COLUMNS)
    assert_same(result, duck, streams.STREAM_LINE_LOAD_WINDOWS_SQL)


def test_bloom_dedup_is_a_near_complete_subset(spark):
    exact = {(r.value, r.partition, r.offset) for r in streams.stream_dedup(spark, folder()).collect()}
    approx = [(r.value, r.partition, r.offset) for r in streams.bloom_dedup_stream(spark, folder()).collect()]
    assert len(approx) == len(set(approx))
    assert set(approx) <= exact
    assert len(approx) >= 0.99 * len(exact)


def test_bloom_sizing():
    bits, hashes = jobs.bloom_size(1_000_000, 0.01)
    assert 9_500_000 < bits < 9_700_000 and hashes == 7


def test_stream_ingest_feeds_keeps_every_record_as_text(spark):
    import json
    from collections import Counter

    from plinth.plans import feeds

    got = streams.stream_ingest_feeds(spark, folder()).collect()
    counts = Counter(r.format for r in got)
    assert counts == {
        "json": feeds.ingest_json_feed(spark, folder()).count(),
        "csv": feeds.ingest_csv_feed(spark, folder()).count(),
        "xml": feeds.ingest_xml_feed(spark, folder()).count(),
    }
    # Numbers keep their spelling when they are read as text.
    read = lambda line: json.loads(line, parse_int=str, parse_float=str)
    wanted = Counter()
    for f in feeds.feed_files(spark, folder(), "json").collect():
        for line in f.body.splitlines():
            try:
                wanted[(f.path, *map(read(line).get, jobs.FEED_TEXT))] += 1
            except (ValueError, AttributeError):
                pass
    found = Counter((r.path, *(r[c] for c in jobs.FEED_TEXT)) for r in got if r.format == "json")
    assert not found - wanted


def test_json_to_avro_keeps_every_decodable_message(spark, duck):
    from plinth.plans import messages

    got = streams.stream_json_to_avro(spark, folder())
    want = messages.encode_passenger_avro(spark, folder()).select("key", "value", "partition", "offset")
    by_position = lambda t: (t[2], t[3])
    assert sorted(map(tuple, got.collect()), key=by_position) == sorted(map(tuple, want.collect()), key=by_position)


def test_ledger_law_and_transcoder_errors(spark, duck):
    from pyspark.sql import functions as F

    from plinth.plans.messages import DECODED_CTE
    from plinth.session import read_table

    base, pieces = _pieces("passenger_messages", 3)
    out, ledger, ck = (os.path.join(base, x) for x in ("out", "ledger", "ck"))
    _land(base, pieces)
    prior = read_table(spark, folder(), "seen_ledger")
    _run(jobs.dedup(_source(spark, base, "passenger_messages"), out, ledger, ck, ONCE, prior))
    emitted = spark.read.parquet(out)
    new = spark.read.parquet(ledger).select("digest")
    assert new.count() == emitted.count() == new.distinct().count()
    assert new.join(prior.select("digest"), "digest", "left_semi").count() == 0

    sink, errors, ck2 = (os.path.join(base, x) for x in ("avro", "errors", "ck2"))
    _run(jobs.json_to_avro(_source(spark, base, "passenger_messages"), sink, errors, ck2, ONCE))
    bad = duck.execute(
        f"WITH {DECODED_CTE} SELECT count(*) FROM passenger_messages p WHERE value IS NOT NULL "
        "AND NOT EXISTS (SELECT 1 FROM decoded d WHERE d.partition = p.partition AND d.\"offset\" = p.\"offset\")"
    ).fetchall()[0][0]
    assert spark.read.parquet(errors).count() == bad
    assert spark.read.parquet(sink).where(F.col("value").isNull()).count() == 0


def test_message_sink_to_files(spark, duck):
    from plinth.streaming.tables import message_sink

    base, pieces = _pieces("passenger_messages", 2)
    _land(base, pieces)
    q = message_sink(_source(spark, base, "passenger_messages").select("key", "value"),
                     os.path.join(base, "ck"), fmt="parquet", path=os.path.join(base, "sink"), trigger=ONCE)
    _run(q)
    assert spark.read.parquet(os.path.join(base, "sink")).count() == duck.execute(
        "SELECT count(*) FROM passenger_messages").fetchall()[0][0]


def test_bloom_dedup_restart_and_replay(spark):
    base, pieces = _pieces("passenger_messages", 4)
    out, bits, ck = (os.path.join(base, x) for x in ("out", "bits", "ck"))
    _land(base, pieces[:2])
    _run(jobs.bloom_dedup(_source(spark, base, "passenger_messages"), out, bits, ck, 100_000, ONCE))
    _land(base, pieces[2:])
    _run(jobs.bloom_dedup(_source(spark, base, "passenger_messages"), out, bits, ck, 100_000, ONCE))
    _forget_last_commit(ck)
    _run(jobs.bloom_dedup(_source(spark, base, "passenger_messages"), out, bits, ck, 100_000, ONCE))
    emitted = [r.value for r in BatchTable(spark, out, jobs.MESSAGE_OUT_SCHEMA).all().collect()]
    assert len(emitted) == len(set(emitted))
    exact = {r.value for r in streams.stream_dedup(spark, folder()).collect()}
    assert set(emitted) <= exact and len(emitted) >= 0.99 * len(exact)
    stored = spark.read.parquet(bits)
    assert stored.count() == stored.select("batch_id", "word").distinct().count()


def test_watermarked_windows_drop_messages_past_the_allowance(spark):
    import datetime as dt
    import json

    import pyarrow as pa

    # Made-up passenger messages, landed in three files one after another.
    def value(event, stop):
        return json.dumps({"event": event, "trainId": 1, "line": "A1", "stopTime": stop,
                           "passengerOn": 10, "passengersOff": 1})

    def at(hh, mm):
        return dt.datetime(2024, 1, 1, hh, mm, tzinfo=dt.timezone.utc)

    # (value, broker time): the message stopped at 07:10 reaches the topic
    # more than an hour later and must be dropped; the 09:35 one is in time.
    batches = [
        [(value("e1", "2024-01-01T10:05:00Z"), at(10, 6)), (value("e2", "2024-01-01T10:20:00Z"), at(10, 21))],
        [(value("late", "2024-01-01T07:10:00Z"), at(10, 30)), (value("ok-late", "2024-01-01T09:35:00Z"), at(10, 31))],
        [(value("e3", "2024-01-01T14:00:00Z"), at(14, 1))],
    ]
    base = tempfile.mkdtemp(prefix="plinth-wm-")
    landing = os.path.join(base, "landing")
    os.makedirs(landing)
    schema = spark.read.parquet(f"{folder()}/passenger_messages.parquet").schema
    for i, rows in enumerate(batches):
        table = pa.table({
            "key": pa.array([b"A1"] * len(rows), pa.binary()),
            "value": pa.array([v for v, _ in rows], pa.string()),
            "topic": pa.array(["t"] * len(rows), pa.string()),
            "partition": pa.array([0] * len(rows), pa.int32()),
            "offset": pa.array(range(i * 10, i * 10 + len(rows)), pa.int64()),
            "timestamp": pa.array([t for _, t in rows], pa.timestamp("us", tz="UTC")),
        })
        path = os.path.join(landing, f"part-{i:03d}.parquet")
        pq.write_table(table, path)
        os.utime(path, (1_700_000_000 + i * 10, 1_700_000_000 + i * 10))
    src = file_stream(spark, landing, schema, max_files_per_trigger=1)
    sink = os.path.join(base, "sink")
    _run(jobs.line_load_watermarked(src, sink, os.path.join(base, "ck"), ONCE, lateness="1 hour"))
    rows = {(r.window_start.hour, r.window_start.minute): r.messages
            for r in spark.read.parquet(sink).collect()}
    assert (7, 0) not in rows and (14, 0) not in rows
    assert rows == {(9, 30): 1, (10, 0): 1, (10, 15): 1}


def test_a_full_bloom_filter_stops_the_job(spark):
    base, pieces = _pieces("passenger_messages", 1)
    _land(base, pieces)
    paths = [os.path.join(base, x) for x in ("out", "bits", "ck")]
    with pytest.raises(Exception, match="sized for 50 values"):
        _run(jobs.bloom_dedup(_source(spark, base, "passenger_messages"), *paths, 50, ONCE))
    assert not os.path.exists(paths[0])
