"""Record binding refuses missing and lossy columns, naming them."""

from __future__ import annotations

import pytest

from plinth.operators.records import LOGIN, PERSON, SchemaMismatch, conform


def test_missing_column_is_named(spark):
    df = spark.createDataFrame([(1, "1.2.3.4")], "person_id long, ip string")
    with pytest.raises(SchemaMismatch, match="timestamp"):
        conform(df, LOGIN)


def test_lossy_type_is_named(spark):
    df = spark.createDataFrame([("x", "1.2.3.4", None)], "person_id string, ip string, timestamp timestamp")
    with pytest.raises(SchemaMismatch, match="person_id"):
        conform(df, LOGIN)


def test_widening_and_projection(spark):
    df = spark.createDataFrame([("1.2.3.4", 7, None, "extra")], "ip string, person_id int, timestamp timestamp, other string")
    out = conform(df, LOGIN)
    assert out.columns == ["person_id", "ip", "timestamp"]
    assert out.schema["person_id"].dataType.simpleString() == "bigint"
    assert out.first().person_id == 7


def test_person_record_order(spark):
    cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in reversed(PERSON.fields))
    df = spark.createDataFrame([], cols)
    assert conform(df, PERSON).columns == PERSON.fieldNames()
