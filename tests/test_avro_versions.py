"""Avro datums of several schema versions in one table.  All messages are made up for the test."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plinth.functions import avro
from plinth.operators import messages as ops


def _schema(**fields):
    return json.dumps({"type": "record", "name": "Stop", "fields": [{"name": n, "type": t} for n, t in fields.items()]})


SCHEMAS = {1: _schema(n="int", line="string"), 70_000: _schema(n="long", line="string", platform=["null", "string"])}
RECORD = T.StructType([
    T.StructField("n", T.IntegerType(), False), T.StructField("line", T.StringType(), False),
    T.StructField("platform", T.StringType()), T.StructField("added_later", T.DoubleType()),
])


def test_each_datum_is_read_by_its_own_schema(spark):
    # The bytes are written out by hand: zig-zag numbers, and text behind its length.
    old, new = b"\x00\x00\x00\x00\x01", b"\x00\x00\x01\x11\x70"
    rows = [
        (1, old + b"\x05\x04A1"),
        (2, new + b"\x05\x04A1\x00"),
        (3, new + b"\x05\x04A1\x02\x06\xc3\xa9b"),
        (4, new + b"\x05\x04A1\x02\x00"),
        (5, new + b"\x05\x04A1\x04\x00"),  # a union has two branches only
        (6, new + b"\x80\x80\x80\x80\x20\x04A1\x00"),  # 2^32 does not fit the column
        (7, b"\x00\x00\x00\x00\x02\x05\x04A1"),
        (8, b"\x01\x00\x00\x00\x01\x05\x04A1"),
        (9, b"\x00\x00"), (10, b""), (11, None),
        (12, old + b"\x05\x04A"),
        (13, old + b"\x05\x04A1\x00"),
        (14, new + b"\x05\x04A1"),
    ]
    found = ops.decode_avro_versions(spark.createDataFrame(rows, "id int, value binary"), ["id"], SCHEMAS, RECORD)
    got = {r.id: r for r in found.collect()}
    assert {i: tuple(got[i])[2:] for i in (1, 2, 3, 4)} == {
        1: (-3, "A1", None, None, None), 2: (-3, "A1", None, None, None), 3: (-3, "A1", "éb", None, None), 4: (-3, "A1", "", None, None),
    }
    errors = {i: r.error for i, r in got.items() if r.error}
    assert errors == {
        5: "invalid value in datum", 6: "a required field has no fitting value",
        **{i: "unknown schema id" for i in (7, 8, 9, 10, 11)},
        12: "datum cut short", 13: "bytes left over after datum", 14: "datum cut short",
    }


def test_optional_text_comes_back(spark):
    rows = spark.createDataFrame([(1, "x"), (2, None), (3, ""), (4, "é" * 5000)], "n int, platform string")
    datum = avro.encode_record([(F.col("n"), avro.LONG), (F.lit("l"), avro.STRING), (F.col("platform"), avro.OPTIONAL_STRING)])
    framed = rows.select("n", "platform", avro.framed(F.lit(70_000), datum).alias("value"))
    back = avro.decode_versions(framed.withColumnRenamed("n", "m").withColumnRenamed("platform", "p"), "value", SCHEMAS)
    assert back.where("m = n AND p <=> platform AND _error IS NULL").count() == 4


def test_schemas_that_cannot_be_read(spark):
    rows = spark.createDataFrame([], "value binary")
    with pytest.raises(ValueError, match="unsupported type"):
        avro.decode_versions(rows, "value", {1: _schema(n="double")})
    with pytest.raises(ValueError, match="text in one schema"):
        avro.decode_versions(rows, "value", {1: _schema(n="int"), 2: _schema(n="string")})
