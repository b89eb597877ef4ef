"""Operators over keyed message tables ``(key BINARY, value STRING, ...)``.

They work on batch and streaming DataFrames alike where the semantics are
per message (fingerprints, decoding, transcoding); aggregations over values
are batch reports.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plinth.functions import avro
from plinth.functions.hashing import sha256_bytes, sha256_hex
from plinth.functions.passenger import FIELDS, decode_json, to_json_value
from plinth.operators.ordering import running_sum

MESSAGE_ID = ["partition", "offset"]

# Wire layout of a passenger-count datum: field name and Avro kind, in order.
PASSENGER_AVRO = [
    ("event", avro.STRING),
    ("trainId", avro.INT),
    ("line", avro.STRING),
    ("stopTime", avro.LONG),
    ("passengerOn", avro.INT),
    ("passengersOff", avro.INT),
]


def drop_null_values(messages: DataFrame) -> DataFrame:
    """Messages whose value is not NULL; empty values and NULL keys stay."""
    return messages.where(F.col("value").isNotNull())


def fingerprint(messages: DataFrame) -> DataFrame:
    """Adds ``digest_hex`` and ``digest`` (SHA-256 of the value's UTF-8 bytes)."""
    return messages.withColumn("digest_hex", sha256_hex("value")).withColumn("digest", sha256_bytes("value"))


def unseen(messages: DataFrame, ledger: DataFrame) -> DataFrame:
    """Non-NULL messages whose value digest is absent from ``ledger(digest)``.

    Digests are uniformly spread, so the anti-join shuffles evenly.
    """
    m = drop_null_values(messages).withColumn("_digest", sha256_bytes("value"))
    return m.join(ledger.select(F.col("digest").alias("_digest")), "_digest", "left_anti").drop("_digest")


def duplicate_values(messages: DataFrame) -> DataFrame:
    """Values delivered more than once: deliveries, distinct keys, first and last broker time.

    Grouping first by (value, key) and then by value keeps a hot value from
    being gathered in one place: both levels combine partially before the
    shuffle.  A NULL key is one key.
    """
    per_key = (
        drop_null_values(messages)
        .groupBy("value", "key")
        .agg(F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi"))
    )
    return (
        per_key.groupBy("value")
        .agg(
            F.sum("n").alias("deliveries"),
            F.count(F.lit(1)).alias("keys"),
            F.min("lo").alias("first_delivery"),
            F.max("hi").alias("last_delivery"),
        )
        .where(F.col("deliveries") > 1)
        .select(sha256_hex("value").alias("digest_hex"), "deliveries", "keys", "first_delivery", "last_delivery")
    )


def decode_passengers(messages: DataFrame, keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """(records, rejected) from JSON passenger-count values; see :mod:`plinth.functions.passenger`."""
    return decode_json(messages, "value", keep if keep is not None else ["partition", "offset", "key"])


def distinct_decoded(messages: DataFrame) -> DataFrame:
    """Records of the distinct decodable values: a redelivery counts once."""
    values = messages.where(F.col("value").isNotNull()).select("value").distinct()
    records, _ = decode_json(values, "value", [])
    return records


def encode_json(records: DataFrame, keep: list[str]) -> DataFrame:
    """Records to JSON messages keyed by the UTF-8 bytes of their line."""
    return records.select(*keep, F.encode("line", "UTF-8").alias("key"), to_json_value(records).alias("value"))


def encode_avro(records: DataFrame, keep: list[str]) -> DataFrame:
    """Records to bare Avro datums (stopTime as epoch milliseconds)."""
    fields = [
        (F.unix_millis("stopTime") if name == "stopTime" else F.col(name), kind)
        for name, kind in PASSENGER_AVRO
    ]
    return records.select(*keep, avro.encode_record(fields).alias("value"))


def decode_avro(datums: DataFrame, keep: list[str]) -> tuple[DataFrame, DataFrame]:
    """(records, rejected) from bare Avro datums in ``value``.

    Rejected rows carry ``keep``, the raw datum and the reason in ``error``.
    """
    staged = avro.decode_frame(
        datums.select(*keep, "value", F.col("value").alias("_raw")), "value", PASSENGER_AVRO
    )
    records = staged.where(F.col("_error").isNull()).select(
        *keep,
        *[(F.timestamp_millis(F.col(f)) if f == "stopTime" else F.col(f)).alias(f) for f in FIELDS],
    )
    rejected = staged.where(F.col("_error").isNotNull()).select(
        *keep, F.col("_raw").alias("value"), F.col("_error").alias("error")
    )
    return records, rejected


def decode_avro_versions(datums: DataFrame, keep: list[str], schemas: Mapping[int, str], record: T.StructType) -> DataFrame:
    """Framed Avro datums of several schema versions as ``keep``, the raw ``value``, the fields of ``record``, and ``error``.

    ``schemas`` holds the known Avro schemas in JSON by id.  Times are epoch
    milliseconds in the datum.  A datum has an error when its schema is unknown,
    when it does not decode, or when it leaves a required field of ``record`` without a
    fitting value.
    """
    staged = avro.decode_versions(datums.select(*keep, "value", F.col("value").alias("_raw")), "value", schemas)

    def typed(f: T.StructField) -> Column:
        if f.name not in staged.columns:
            return F.lit(None).cast(f.dataType)
        return F.timestamp_millis(f.name) if isinstance(f.dataType, T.TimestampType) else F.col(f.name).try_cast(f.dataType)

    rows = staged.select(*keep, F.col("_raw").alias("value"), *[typed(f).alias(f.name) for f in record.fields], "_error")
    lacking = F.lit(False)
    for f in record.fields:
        lacking = lacking | F.lit(not f.nullable) & F.col(f.name).isNull()
    error = F.coalesce("_error", F.when(lacking, "a required field has no fitting value"))
    return rows.withColumn("error", error).drop("_error")


def line_totals(records: DataFrame) -> DataFrame:
    return records.groupBy("line").agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("passengerOn").cast("long").alias("passengers_on"),
        F.sum("passengersOff").cast("long").alias("passengers_off"),
        (F.sum("passengerOn") - F.sum("passengersOff")).cast("long").alias("net"),
    )


def lag_millis(records: DataFrame) -> DataFrame:
    """Adds lag_ms: broker timestamp cut to whole milliseconds minus stopTime."""
    return records.withColumn("lag_ms", F.unix_millis("timestamp") - F.unix_millis("stopTime"))


def on_board(records: DataFrame) -> DataFrame:
    """Per train and stop time: the change in passengers, and how many are on board after it.

    A train is a line and a trainId, and starts empty.  Each train's stops are
    summed by day, so a busy train is spread over many tasks.
    """
    change = F.sum(F.col("passengerOn") - F.col("passengersOff")).alias("change")
    stops = records.groupBy("line", "trainId", "stopTime").agg(change)
    day = F.floor(F.unix_micros("stopTime") / F.lit(86_400_000_000))
    return running_sum(stops, ["line", "trainId"], "stopTime", "change", "on_board", day)
