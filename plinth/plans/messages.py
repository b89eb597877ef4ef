"""Message queries over the ``passenger_messages`` and ``seen_ledger`` tables.

The topic table holds ``key BINARY, value STRING, topic, partition, offset,
timestamp``; values are JSON passenger-count records, some broken, some
redelivered.  Each query takes ``(spark, folder)`` and returns a DataFrame.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plinth.functions.hashing import sha256_bytes, sha256_hex
from plinth.functions.parsing import json_columns
from plinth.operators import messages as ops
from plinth.session import read_table, scratch_path

KEEP = ["partition", "offset", "key"]


def topic(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "passenger_messages")


def ledger(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "seen_ledger")


# Decodable values, stated in DuckDB: one JSON object with the six fields
# of the right JSON types and an ISO-8601 UTC stopTime.
DECODED_CTE = r"""
decoded AS (
  SELECT partition, "offset", key, value, timestamp,
         json_extract_string(value, '$.event') AS event,
         CAST(json_extract(value, '$.trainId') AS INTEGER) AS trainId,
         json_extract_string(value, '$.line') AS line,
         CAST(json_extract_string(value, '$.stopTime') AS TIMESTAMPTZ) AS stopTime,
         CAST(json_extract(value, '$.passengerOn') AS INTEGER) AS passengerOn,
         CAST(json_extract(value, '$.passengersOff') AS INTEGER) AS passengersOff
  FROM passenger_messages
  WHERE value IS NOT NULL AND json_valid(value) AND json_type(value) = 'OBJECT'
    AND json_type(value, '$.event') = 'VARCHAR'
    AND json_type(value, '$.trainId') IN ('BIGINT', 'UBIGINT')
    AND json_type(value, '$.line') = 'VARCHAR'
    AND json_type(value, '$.stopTime') = 'VARCHAR'
    AND regexp_full_match(json_extract_string(value, '$.stopTime'),
                          '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{3})?Z')
    AND json_type(value, '$.passengerOn') IN ('BIGINT', 'UBIGINT')
    AND json_type(value, '$.passengersOff') IN ('BIGINT', 'UBIGINT')
)"""


def message_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """SHA-256 of every non-NULL message value, as hex text and as 32 bytes."""
    m = ops.drop_null_values(topic(spark, folder))
    return m.select("partition", "offset", sha256_hex("value").alias("digest_hex"), sha256_bytes("value").alias("digest"))


MESSAGE_FINGERPRINTS_SQL = """
SELECT partition, "offset", sha256(value) AS digest_hex, unhex(sha256(value)) AS digest
FROM passenger_messages WHERE value IS NOT NULL
"""


def drop_null_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose value is not NULL; empty values and NULL keys stay."""
    return ops.drop_null_values(topic(spark, folder)).select("key", "value", "partition", "offset")


DROP_NULL_MESSAGES_SQL = """
SELECT key, value, partition, "offset" FROM passenger_messages WHERE value IS NOT NULL
"""


def decode_passenger_json(spark: SparkSession, folder: str) -> DataFrame:
    """Typed passenger-count records of every decodable message, redeliveries included.

    Values that do not decode are written as error records beside the records.
    """
    base = scratch_path(spark, "decode_passenger_json")
    run_decode(spark, folder, f"{base}/records", f"{base}/errors")
    return spark.read.parquet(f"{base}/records")


DECODE_PASSENGER_JSON_SQL = f"""
WITH {DECODED_CTE}
SELECT partition, "offset", key, event, trainId, line, stopTime, passengerOn, passengersOff FROM decoded
"""


def passenger_decode_errors(spark: SparkSession, folder: str) -> DataFrame:
    """The error records of JSON decoding: one per undecodable non-NULL value, raw text kept."""
    from plinth.sources.feeds import error_records

    _, rejected = ops.decode_passengers(topic(spark, folder))
    return error_records(spark, rejected)


PASSENGER_DECODE_ERRORS_VALUES_SQL = f"""
WITH {DECODED_CTE}
SELECT value FROM passenger_messages
WHERE value IS NOT NULL AND ("partition", "offset") NOT IN (SELECT ("partition", "offset") FROM decoded)
"""


def encode_passenger_json(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded records re-encoded as compact JSON messages keyed by their line, as a producer publishes them."""
    records, _ = ops.decode_passengers(topic(spark, folder))
    return ops.encode_json(records, ["partition", "offset"]).select("partition", "offset", "key", "value")


ENCODE_PASSENGER_JSON_SQL = f"""
WITH {DECODED_CTE}
SELECT partition, "offset", encode(line) AS key,
       '{{"event":' || to_json(event) || ',"trainId":' || trainId || ',"line":' || to_json(line)
       || ',"stopTime":"' || strftime(timezone('UTC', stopTime), '%Y-%m-%dT%H:%M:%S.%g')
       || 'Z","passengerOn":' || passengerOn || ',"passengersOff":' || passengersOff || '}}' AS value
FROM decoded
"""


def encode_passenger_avro(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded records encoded as bare Avro datums (no container header, no schema id)."""
    records, _ = ops.decode_passengers(topic(spark, folder))
    return ops.encode_avro(records, KEEP)


def unseen_records(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose value digest an earlier run's ledger does not hold; redeliveries all stay."""
    return ops.unseen(topic(spark, folder), ledger(spark, folder)).select("key", "value", "partition", "offset")


UNSEEN_RECORDS_SQL = """
SELECT key, value, partition, "offset" FROM passenger_messages
WHERE value IS NOT NULL AND unhex(sha256(value)) NOT IN (SELECT digest FROM seen_ledger)
"""


def duplicate_values_report(spark: SparkSession, folder: str) -> DataFrame:
    """Values delivered more than once: deliveries, distinct keys, first and last broker time."""
    return ops.duplicate_values(topic(spark, folder))


DUPLICATE_VALUES_REPORT_SQL = """
SELECT sha256(value) AS digest_hex, count(*) AS deliveries,
       count(DISTINCT coalesce(hex(key), '<null>')) AS keys,
       min(timestamp) AS first_delivery, max(timestamp) AS last_delivery
FROM passenger_messages WHERE value IS NOT NULL GROUP BY value HAVING count(*) > 1
"""


def line_passenger_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Boarding, alighting and net passengers per line, each distinct value counted once."""
    return ops.line_totals(ops.distinct_decoded(topic(spark, folder)))


LINE_PASSENGER_TOTALS_SQL = f"""
WITH {DECODED_CTE},
v AS (SELECT DISTINCT value, line, passengerOn, passengersOff FROM decoded)
SELECT line, count(*) AS messages, sum(passengerOn)::BIGINT AS passengers_on,
       sum(passengersOff)::BIGINT AS passengers_off,
       (sum(passengerOn) - sum(passengersOff))::BIGINT AS net
FROM v GROUP BY line
"""


def train_load(spark: SparkSession, folder: str) -> DataFrame:
    """Passengers on board each train after every stop, from the distinct boarding and alighting counts."""
    return ops.on_board(ops.distinct_decoded(topic(spark, folder)))


TRAIN_LOAD_SQL = f"""
WITH {DECODED_CTE},
v AS (SELECT DISTINCT value, line, trainId, stopTime, passengerOn - passengersOff AS n FROM decoded),
s AS (SELECT line, trainId, stopTime, sum(n)::BIGINT AS change FROM v GROUP BY line, trainId, stopTime)
SELECT *, sum(change) OVER (PARTITION BY line, trainId ORDER BY stopTime)::BIGINT AS on_board FROM s
"""


def late_passenger_events(spark: SparkSession, folder: str) -> DataFrame:
    """Decoded stop events that reached the topic more than an hour after they happened."""
    records, _ = ops.decode_passengers(topic(spark, folder), ["partition", "offset", "timestamp"])
    return (
        ops.lag_millis(records)
        .where(F.col("lag_ms") > 3_600_000)
        .select("partition", "offset", "line", "stopTime", "timestamp", "lag_ms")
    )


LATE_PASSENGER_EVENTS_SQL = f"""
WITH {DECODED_CTE},
l AS (SELECT *, (epoch_us(timestamp) // 1000 - epoch_ms(stopTime)) AS lag_ms FROM decoded)
SELECT partition, "offset", line, stopTime, timestamp, lag_ms FROM l WHERE lag_ms > 3600000
"""


def key_line_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Quality check: decoded messages whose key is NULL or differs from the line inside the value."""
    records, _ = ops.decode_passengers(topic(spark, folder))
    # A key that is not UTF-8 is shown with replacement characters and so differs from the line.
    key_text = F.make_valid_utf8(F.col("key").cast("string"))
    return records.select("partition", "offset", key_text.alias("key_text"), "line").where(
        F.col("key_text").isNull() | (F.col("key_text") != F.col("line"))
    )


KEY_LINE_MISMATCH_SQL = f"""
WITH {DECODED_CTE}
SELECT partition, "offset", decode(key) AS key_text, line FROM decoded
WHERE key IS NULL OR decode(key) <> line
"""


def parse_json_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Columns from the JSON of every message value, the schema found from all values.

    Fields that hold integers only become BIGINT and all others STRING.
    Values that are NULL, empty or not one whole JSON object are left out.
    """
    return json_columns(topic(spark, folder), "value")


def approx_distinct_events_per_line(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct events per decoded line by a HyperLogLog sketch of 65,536 registers per line."""
    records, _ = ops.decode_passengers(topic(spark, folder), [])
    sketch = F.hll_sketch_agg("event", F.lit(16))
    return records.groupBy("line").agg(F.hll_sketch_estimate(sketch).cast("double").alias("events"))


def approx_boarding_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 90th percentile of passengerOn per line over distinct decodable values.

    ``percentile_approx`` with accuracy 10,000 keeps a bounded summary per
    line whose rank error is at most n/10,000.
    """
    records = ops.distinct_decoded(topic(spark, folder))
    q = F.percentile_approx("passengerOn", [0.5, 0.9], 10_000)
    return (
        records.groupBy("line")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("line", "n", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"))
    )


def run_decode(spark: SparkSession, folder: str, records_path: str, errors_path: str) -> dict[str, int]:
    """Write the decoded records and one error record per undecodable non-NULL value; return both counts."""
    from plinth.sources.feeds import error_records

    records, rejected = ops.decode_passengers(topic(spark, folder))
    records.write.mode("overwrite").parquet(records_path)
    error_records(spark, rejected).write.mode("overwrite").parquet(errors_path)
    return {
        "records": spark.read.parquet(records_path).count(),
        "errors": spark.read.parquet(errors_path).count(),
    }


def run_decode_avro(datums: DataFrame, records_path: str, rejected_path: str) -> None:
    """Write the decoded records, and the datums that do not decode as they came."""
    records, rejected = ops.decode_avro(datums, KEEP)
    records.write.mode("overwrite").parquet(records_path)
    rejected.write.mode("overwrite").parquet(rejected_path)


def run_decode_avro_versions(
    datums: DataFrame, schemas: Mapping[int, str], record: T.StructType, records_path: str, errors_path: str
) -> None:
    """Write the records of a topic with several schema versions, and one error record, with the bytes in hex, per other message."""
    from plinth.sources.feeds import error_records

    decoded = ops.decode_avro_versions(datums, KEEP, schemas, record).persist()
    decoded.where("error IS NULL").select(*KEEP, *record.fieldNames()).write.mode("overwrite").parquet(records_path)
    rejected = decoded.where("error IS NOT NULL").select(F.hex("value").alias("value"))
    error_records(datums.sparkSession, rejected).write.mode("overwrite").parquet(errors_path)
    decoded.unpersist()
