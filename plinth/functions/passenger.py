"""The passenger-count record and its JSON form.

A record holds, in this order: event (string), trainId (int), line
(string), stopTime (timestamp, millisecond precision), passengerOn and
passengersOff (int).  Every field is required.  On the wire stopTime is
ISO-8601 UTC text ending in ``Z``, with or without milliseconds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plinth.functions.parsing import fits_schema, parse_once, strict_json

FIELDS = ["event", "trainId", "line", "stopTime", "passengerOn", "passengersOff"]

RECORD = T.StructType(
    [
        T.StructField("event", T.StringType(), False),
        T.StructField("trainId", T.IntegerType(), False),
        T.StructField("line", T.StringType(), False),
        T.StructField("stopTime", T.TimestampType(), False),
        T.StructField("passengerOn", T.IntegerType(), False),
        T.StructField("passengersOff", T.IntegerType(), False),
    ]
)

_WIRE = (
    "event STRING, trainId INT, line STRING, stopTime STRING, passengerOn INT, "
    "passengersOff INT, _corrupt STRING"
)
# stopTime is text on the wire.
_WIRE_TYPES = T.StructType([T.StructField(f.name, T.StringType() if f.name == "stopTime" else f.dataType) for f in RECORD.fields])
_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "_corrupt"}
_ISO_UTC = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{3})?Z$"
_ISO_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSS]X"


def _checked(p: Column, strict: str) -> tuple[Column, Column]:
    """Record and outcome from a value's permissive parse ``p`` and its strict object.

    A value decodes when it is one JSON object and nothing else, with all six
    fields of the right JSON types (a quoted number does not count) and an
    ISO-8601 UTC stopTime.  Extra fields and white space between tokens are
    ignored.
    """
    stop = p["stopTime"]
    ts = F.try_to_timestamp(stop, F.lit(_ISO_PATTERN))
    ok = (
        fits_schema(strict, _WIRE_TYPES)
        & p.isNotNull()
        & p["_corrupt"].isNull()
        & p["event"].isNotNull()
        & p["trainId"].isNotNull()
        & p["line"].isNotNull()
        & stop.rlike(_ISO_UTC)
        & ts.isNotNull()
        & p["passengerOn"].isNotNull()
        & p["passengersOff"].isNotNull()
    )
    rec = F.struct(
        p["event"].alias("event"),
        p["trainId"].alias("trainId"),
        p["line"].alias("line"),
        ts.alias("stopTime"),
        p["passengerOn"].alias("passengerOn"),
        p["passengersOff"].alias("passengersOff"),
    )
    return rec, F.coalesce(ok, F.lit(False))


def decode_json(messages: DataFrame, value: str = "value", keep: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Split messages into decoded records and undecodable non-NULL values.

    Returns ``(records, rejected)``: records carry ``keep`` columns followed
    by the six record fields; rejected rows carry ``keep`` and the raw value.
    NULL values are dropped silently.
    """
    keep = keep or []
    raw = messages.where(F.col(value).isNotNull()).select(*keep, F.col(value).alias("_raw"))
    parsed = parse_once(raw, F.from_json(F.col("_raw"), _WIRE, _JSON_OPTIONS), "_p")
    parsed = strict_json(parsed, F.col("_raw"), "_json")
    rec, ok = _checked(F.col("_p"), "_json")
    staged = parsed.select(*keep, "_raw", rec.alias("_rec"), ok.alias("_ok"))
    records = staged.where("_ok").select(*keep, *[F.col("_rec")[f].alias(f) for f in FIELDS])
    rejected = staged.where(~F.col("_ok")).select(*keep, F.col("_raw").alias(value))
    return records, rejected


def to_json_value(df: DataFrame) -> Column:
    """Compact JSON of the record fields in wire order, stopTime as yyyy-MM-ddTHH:mm:ss.SSSZ (UTC)."""
    return F.to_json(
        F.struct(*[F.col(f) for f in FIELDS]),
        {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'", "timeZone": "UTC"},
    )
