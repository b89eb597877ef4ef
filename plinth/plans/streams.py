"""Stream queries: each runs its stream job over a table until the table is exhausted.

The table is read as a stream source (``availableNow``), the job writes its
sinks and checkpoint in a fresh folder under ``spark.checkpoint.dir``, and
the query returns the sink's final content.  In production the same jobs
run on an unbounded source such as Kafka with a processing-time trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plinth.plans.graph import LINK_LABELS_CTE
from plinth.plans.messages import DECODED_CTE, DECODE_PASSENGER_JSON_SQL
from plinth.session import read_table, scratch_path
from plinth.streaming import jobs
from plinth.streaming.tables import BatchTable, file_stream, latest_per_key, table_stream

ONCE = {"availableNow": True}


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _messages(spark: SparkSession, folder: str) -> DataFrame:
    return table_stream(spark, folder, "passenger_messages")


def _without_batch(df: DataFrame) -> DataFrame:
    return df.drop("batch_id")


def message_relay(spark: SparkSession, folder: str) -> DataFrame:
    """Every message copied once to a durable sink."""
    base = scratch_path(spark, "message_relay")
    _run(jobs.relay(_messages(spark, folder), f"{base}/sink", f"{base}/checkpoint", ONCE))
    return spark.read.parquet(f"{base}/sink").select("key", "value", "topic", "partition", "offset", "timestamp")


MESSAGE_RELAY_SQL = 'SELECT key, value, topic, partition, "offset", timestamp FROM passenger_messages'


def stream_hash(spark: SparkSession, folder: str) -> DataFrame:
    """Non-NULL messages with their value replaced by its hex SHA-256."""
    base = scratch_path(spark, "stream_hash")
    _run(jobs.stream_hash(_messages(spark, folder), f"{base}/sink", f"{base}/checkpoint", ONCE))
    return spark.read.parquet(f"{base}/sink").select(*jobs.MESSAGE_OUT)


STREAM_HASH_SQL = """
SELECT key, sha256(value) AS value, partition, "offset" FROM passenger_messages WHERE value IS NOT NULL
"""


def stream_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """The first delivery of every distinct value, across keys."""
    base = scratch_path(spark, "stream_dedup")
    _run(jobs.dedup(_messages(spark, folder), f"{base}/sink", f"{base}/ledger", f"{base}/checkpoint", ONCE))
    return _without_batch(BatchTable(spark, f"{base}/sink", jobs.MESSAGE_OUT_SCHEMA).all())


STREAM_DEDUP_SQL = """
SELECT key, value, partition, "offset" FROM (
  SELECT *, row_number() OVER (PARTITION BY value ORDER BY timestamp, partition, "offset") AS rn
  FROM passenger_messages WHERE value IS NOT NULL) WHERE rn = 1
"""


def stream_dedup_with_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """First deliveries of values whose digest an earlier run had not recorded."""
    base = scratch_path(spark, "stream_dedup_with_ledger")
    prior = read_table(spark, folder, "seen_ledger")
    _run(jobs.dedup(_messages(spark, folder), f"{base}/sink", f"{base}/ledger", f"{base}/checkpoint", ONCE, prior))
    return _without_batch(BatchTable(spark, f"{base}/sink", jobs.MESSAGE_OUT_SCHEMA).all())


STREAM_DEDUP_WITH_LEDGER_SQL = """
SELECT key, value, partition, "offset" FROM (
  SELECT *, row_number() OVER (PARTITION BY value ORDER BY timestamp, partition, "offset") AS rn
  FROM passenger_messages WHERE value IS NOT NULL)
WHERE rn = 1 AND unhex(sha256(value)) NOT IN (SELECT digest FROM seen_ledger)
"""


def bloom_dedup_stream(spark: SparkSession, folder: str) -> DataFrame:
    """First deliveries, deduplicated against a Bloom filter sized from the number of messages."""
    base = scratch_path(spark, "bloom_dedup_stream")
    items = max(1, read_table(spark, folder, "passenger_messages").count())
    _run(jobs.bloom_dedup(_messages(spark, folder), f"{base}/sink", f"{base}/bits", f"{base}/checkpoint", items, ONCE))
    return _without_batch(BatchTable(spark, f"{base}/sink", jobs.MESSAGE_OUT_SCHEMA).all())


def stream_json_to_avro(spark: SparkSession, folder: str) -> DataFrame:
    """Decodable JSON messages transcoded to bare Avro datums, keys kept."""
    base = scratch_path(spark, "stream_json_to_avro")
    _run(jobs.json_to_avro(_messages(spark, folder), f"{base}/sink", f"{base}/errors", f"{base}/checkpoint", ONCE))
    return spark.read.parquet(f"{base}/sink").select("key", "value", "partition", "offset")


def stream_decode_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """The typed table landed from JSON messages."""
    base = scratch_path(spark, "stream_decode_to_table")
    _run(jobs.decode_to_table(_messages(spark, folder), f"{base}/table", f"{base}/quarantine", f"{base}/checkpoint", ONCE))
    cols = ["partition", "offset", "key", "event", "trainId", "line", "stopTime", "passengerOn", "passengersOff"]
    return spark.read.parquet(f"{base}/table").select(*cols)


STREAM_DECODE_TO_TABLE_SQL = DECODE_PASSENGER_JSON_SQL


def stream_passenger_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct passenger values, transcoded to Avro and landed as typed rows by three jobs linked by topics."""
    base = scratch_path(spark, "stream_passenger_chain")
    run_passenger_chain(_messages(spark, folder), base)
    return spark.read.parquet(f"{base}/table").select("key", *jobs.RECORD.fieldNames())


def run_passenger_chain(messages: DataFrame, base: str) -> None:
    """Run the three jobs until their input is exhausted; topics, tables and checkpoints lie under ``base``."""
    spark = messages.sparkSession
    _run(jobs.dedup(messages, f"{base}/distinct", f"{base}/ledger", f"{base}/dedup", ONCE))
    distinct = file_stream(spark, f"{base}/distinct/*", jobs.MESSAGE_OUT_SCHEMA)
    _run(jobs.json_to_avro(distinct, f"{base}/avro", f"{base}/errors", f"{base}/encode", ONCE, redelivers=True))
    datums = file_stream(spark, f"{base}/avro/*", jobs.AVRO_OUT_SCHEMA)
    _run(jobs.avro_to_table(datums, f"{base}/table", f"{base}/quarantine", f"{base}/decode", ONCE))


STREAM_PASSENGER_CHAIN_SQL = f"""
WITH {DECODED_CTE},
f AS (SELECT *, row_number() OVER (PARTITION BY value ORDER BY timestamp, partition, "offset") AS rn FROM decoded)
SELECT key, event, trainId, line, stopTime, passengerOn, passengersOff FROM f WHERE rn = 1
"""


def stream_line_load_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Per-line boarding totals per fifteen-minute window, late messages included."""
    base = scratch_path(spark, "stream_line_load_windows")
    _run(jobs.line_load_windows(_messages(spark, folder), f"{base}/table", f"{base}/checkpoint", ONCE))
    table = spark.read.parquet(f"{base}/table")
    return latest_per_key(table, ["window_start", "line"]).select(*jobs.LOAD_COLUMNS)


STREAM_LINE_LOAD_WINDOWS_SQL = f"""
WITH {DECODED_CTE},
v AS (SELECT DISTINCT value, line, stopTime, passengerOn, passengersOff FROM decoded)
SELECT time_bucket(INTERVAL 15 MINUTE, stopTime) AS window_start,
       time_bucket(INTERVAL 15 MINUTE, stopTime) + INTERVAL 15 MINUTE AS window_end,
       line, count(*) AS messages, sum(passengerOn)::BIGINT AS passengers_on,
       sum(passengersOff)::BIGINT AS passengers_off
FROM v GROUP BY 1, 2, 3
"""


def stream_line_load_watermarked(spark: SparkSession, folder: str) -> DataFrame:
    """Per-line window totals closed one hour after the newest stopTime seen."""
    base = scratch_path(spark, "stream_line_load_watermarked")
    _run(jobs.line_load_watermarked(_messages(spark, folder), f"{base}/sink", f"{base}/checkpoint", ONCE))
    return spark.read.parquet(f"{base}/sink").select(*jobs.LOAD_COLUMNS)


def stream_shared_ip_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """One alert per IP: when, by event time, a second person first used it."""
    base = scratch_path(spark, "stream_shared_ip_alerts")
    logins = table_stream(spark, folder, "logins")
    _run(jobs.shared_ip_alerts(logins, f"{base}/alerts", f"{base}/uses", f"{base}/checkpoint", ONCE))
    alerts = spark.read.parquet(f"{base}/alerts")
    return latest_per_key(alerts, ["ip"]).select("ip", "shared_at", "person_id")


STREAM_SHARED_IP_ALERTS_SQL = """
WITH f AS (SELECT ip, person_id, min(timestamp) AS fu FROM logins
           WHERE ip IS NOT NULL AND timestamp IS NOT NULL GROUP BY ip, person_id),
r AS (SELECT *, row_number() OVER (PARTITION BY ip ORDER BY fu, person_id NULLS FIRST) AS rn FROM f),
s AS (SELECT ip, fu AS shared_at FROM r WHERE rn = 2)
SELECT s.ip, s.shared_at,
       (SELECT list(person_id ORDER BY person_id NULLS FIRST)[1] FROM f
        WHERE f.ip = s.ip AND f.fu = s.shared_at) AS person_id
FROM s
"""


def stream_ingest_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Every good record of every landed feed file, as text, tagged with path and format."""
    base = scratch_path(spark, "stream_ingest_feeds")
    source = table_stream(spark, folder, "feed_files")
    _run(jobs.ingest_feeds(source, f"{base}/table", f"{base}/quarantine", f"{base}/checkpoint", ONCE))
    return spark.read.parquet(f"{base}/table").select("path", "format", *jobs.FEED_TEXT)


def stream_party_components(spark: SparkSession, folder: str) -> DataFrame:
    """Component labels of the link graph, kept current as links stream in."""
    base = scratch_path(spark, "stream_party_components")
    source = table_stream(spark, folder, "party_links")
    _run(jobs.party_components(source, f"{base}/labels", f"{base}/checkpoint", ONCE))
    return jobs.current_labels(BatchTable(spark, f"{base}/labels", jobs.LABELS_SCHEMA).all())


STREAM_PARTY_COMPONENTS_SQL = f"""
WITH RECURSIVE {LINK_LABELS_CTE}
SELECT name, component FROM lab
"""
