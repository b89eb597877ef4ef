"""Avro and JSON codecs, fingerprints and concatenation on small hand-made rows."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plinth.functions import avro
from plinth.functions.text import concat_skip_nulls, concat_strict
from plinth.operators import messages as ops

RECORD_DDL = "event string, trainId int, line string, stopTime timestamp, passengerOn int, passengersOff int"


def test_avro_vector(spark):
    rec = spark.createDataFrame(
        [("e1", 3, "Zé", dt.datetime(2024, 1, 1, 0, 0, 7, 179000, tzinfo=dt.timezone.utc), 64, 0)], RECORD_DDL
    )
    assert ops.encode_avro(rec, []).select(F.lower(F.hex("value"))).first()[0] == "04653106065ac3a996c090a59863800100"


def test_varints(spark):
    cases = {0: "00", -1: "01", 63: "7E", 64: "8001", -65: "8101", -(2**63): "FFFFFFFFFFFFFFFFFF01", 2**63 - 1: "FEFFFFFFFFFFFFFFFF01"}
    df = spark.createDataFrame([(k,) for k in cases], "n long")
    got = {r.n: r.h for r in df.select("n", F.hex(avro.varint(avro.zigzag(F.col("n")))).alias("h")).collect()}
    assert got == cases


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.text(max_size=8), st.integers(-(2**31), 2**31 - 1), st.text(max_size=4),
                          st.integers(-(2**40), 2**40), st.integers(0, 99), st.integers(0, 99)), min_size=1, max_size=20))
def test_avro_round_trip(spark, rows):
    data = [(e, t, l, dt.datetime.fromtimestamp(ms / 1000, dt.timezone.utc), a, b) for e, t, l, ms, a, b in rows]
    rec = spark.createDataFrame(data, RECORD_DDL).withColumn("i", F.monotonically_increasing_id())
    back, bad = ops.decode_avro(ops.encode_avro(rec, ["i"]), ["i"])
    assert bad.count() == 0
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, rec.select("i", *rec.columns[:-1]).collect()))


def test_avro_rejects_short_and_long_datums(spark):
    good = bytes.fromhex("04653106065ac3a996c090a59863800100")
    df = spark.createDataFrame([(1, good[:-2]), (2, good + b"\x00"), (3, good)], "i int, value binary")
    recs, bad = ops.decode_avro(df, ["i"])
    assert [r.i for r in recs.collect()] == [3]
    assert sorted((r.i, r.error) for r in bad.collect()) == [(1, "datum cut short"), (2, "bytes left over after datum")]


def test_json_round_trip_and_strict_decoding(spark):
    # Made-up message values for this test.
    values = [
        '{"event":"a","trainId":1,"line":"A1","stopTime":"2024-01-01T00:00:00Z","passengerOn":1,"passengersOff":2}',
        '{ "event" : "b", "trainId" : 2, "line" : "É5", "stopTime" : "2024-01-01T00:00:00.123Z", "passengerOn" : 3, "passengersOff" : 4, "extra": 1 }',
        '{"event":"c","trainId":"3","line":"A1","stopTime":"2024-01-01T00:00:00Z","passengerOn":1,"passengersOff":2}',
        '{"event":"d","line":"A1","stopTime":"2024-01-01T00:00:00Z","passengerOn":1,"passengersOff":2}',
        '{"event":"e","trainId":1,"line":"A1","stopTime":"2024-01-01T00:00:00Z","passengerOn":1,"passeng',
        "",
        None,
    ]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "offset long, value string")
    recs, bad = ops.decode_passengers(df, ["offset"])
    assert sorted(r.offset for r in recs.collect()) == [0, 1]
    assert sorted(r.offset for r in bad.collect()) == [2, 3, 4, 5]
    enc = ops.encode_json(recs, ["offset"])
    assert enc.where("offset = 1").first().value == (
        '{"event":"b","trainId":2,"line":"É5","stopTime":"2024-01-01T00:00:00.123Z","passengerOn":3,"passengersOff":4}'
    )
    again, _ = ops.decode_passengers(enc, ["offset"])
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, recs.collect()))


def test_empty_string_fingerprint(spark):
    df = spark.createDataFrame([("",)], "value string")
    assert ops.fingerprint(df).first().digest_hex == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"


def test_concat_vectors(spark):
    df = spark.sql(
        "SELECT * FROM VALUES (1, 'p', 'q', CAST(12.5 AS DECIMAL(38,18))), (2, NULL, 'r', NULL), "
        "(NULL, NULL, NULL, CAST(NULL AS DECIMAL(38,18))), (4, '', ' ', CAST(-0.5 AS DECIMAL(38,18))) AS t(id, s1, s2, d)"
    )
    got = df.select(concat_strict("id", "s1", "s2", "d").alias("a"), concat_skip_nulls("id", "s1", "s2", "d").alias("b"),
                    concat_skip_nulls("id", "s1", "s2", "d", sep="|").alias("c")).collect()
    assert [tuple(r) for r in got] == [
        ("1pq12.500000000000000000", "1pq12.500000000000000000", "1|p|q|12.500000000000000000"),
        (None, "2r", "2|r"),
        (None, "", ""),
        ("4 -0.500000000000000000", "4 -0.500000000000000000", "4|| |-0.500000000000000000"),
    ]


def test_avro_rejects_invalid_utf8_but_keeps_the_rest(spark):
    good = bytes.fromhex("04653106065ac3a996c090a59863800100")
    bad_text = bytes.fromhex("04ff3106065ac3a996c090a59863800100")  # made-up: 0xff is not UTF-8
    df = spark.createDataFrame([(1, good), (2, bad_text), (3, good)], "i int, value binary")
    recs, bad = ops.decode_avro(df, ["i"])
    assert sorted((r.i, r.event, r.line) for r in recs.collect()) == [(1, "e1", "Zé"), (3, "e1", "Zé")]
    assert [(r.i, r.error) for r in bad.collect()] == [(2, "invalid value in datum")]


def test_json_columns_come_from_all_values(spark):
    from plinth.functions.parsing import json_columns

    # Made-up values: names that differ by case, mixed types, and texts that are not one object.
    values = ['{"Event": 1, "event": "a", "n": null}', ' {"event": 2, "odd ?.name": {"x": [1]}}\n', "{}", '{"n": 1} {"n": 2}',
              "{'n': 1}", "[1]", "", None, '{"n": 7', '{"n": 3, "price": 1.5}']
    got = json_columns(spark.createDataFrame([(v,) for v in values], "value string"), "value")
    assert got.dtypes == [("Event", "bigint"), ("event", "string"), ("n", "bigint"), ("odd ?.name", "string"), ("price", "string")]
    assert sorted(map(tuple, got.collect()), key=str) == sorted([
        (1, "a", None, None, None), (None, "2", None, '{"x":[1]}', None), (None,) * 5, (None, None, 3, None, "1.5"),
    ], key=str)
