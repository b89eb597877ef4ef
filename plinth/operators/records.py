"""Binding untyped tables to fixed record types.

A record type is a ``StructType``.  Binding matches columns by exact name,
drops extra columns, orders the rest as the record does, and refuses any
column that is missing or whose type cannot hold the values without loss.
The check is on the schema only, so it costs no scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import types as T

PERSON = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("user_name", T.StringType()),
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("password", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("street", T.StringType()),
        T.StructField("street_number", T.IntegerType()),
        T.StructField("first_ip", T.StringType()),
    ]
)

LOGIN = T.StructType(
    [
        T.StructField("person_id", T.LongType()),
        T.StructField("ip", T.StringType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# Integral types ordered by width: a narrower one widens to a wider one.
_INTEGRAL_WIDTH = {
    T.ByteType: 1,
    T.ShortType: 2,
    T.IntegerType: 4,
    T.LongType: 8,
}


class SchemaMismatch(ValueError):
    """A table does not fit a record type."""


def _lossless(src: T.DataType, dst: T.DataType) -> bool:
    if src == dst:
        return True
    sw = _INTEGRAL_WIDTH.get(type(src))
    dw = _INTEGRAL_WIDTH.get(type(dst))
    if sw is not None and dw is not None:
        return sw <= dw
    if isinstance(dst, T.DecimalType) and sw is not None:
        return dst.precision - dst.scale >= {1: 3, 2: 5, 4: 10, 8: 19}[sw]
    if isinstance(src, T.DecimalType) and isinstance(dst, T.DecimalType):
        return (
            dst.scale >= src.scale
            and dst.precision - dst.scale >= src.precision - src.scale
        )
    if isinstance(dst, T.DoubleType) and isinstance(src, (T.FloatType, T.ByteType, T.ShortType, T.IntegerType)):
        return True
    if isinstance(dst, T.TimestampType) and isinstance(src, (T.DateType, T.TimestampNTZType)):
        return True
    return False


def conform(df: DataFrame, record: T.StructType) -> DataFrame:
    """Bind ``df`` to ``record`` by column name, failing on a missing or mistyped column.

    Raises :class:`SchemaMismatch` naming the offending column.  Values are
    not changed; a widening cast (``int`` to ``bigint``) is applied where the
    input is narrower than the record.
    """
    fields = {f.name: f for f in df.schema.fields}
    missing = [f.name for f in record.fields if f.name not in fields]
    if missing:
        raise SchemaMismatch(f"missing column(s) for record: {', '.join(missing)}")
    for f in record.fields:
        have = fields[f.name].dataType
        if not _lossless(have, f.dataType):
            raise SchemaMismatch(
                f"column {f.name} has type {have.simpleString()}, "
                f"which {f.dataType.simpleString()} cannot hold without loss"
            )
    return df.select(
        *[
            df[f.name] if fields[f.name].dataType == f.dataType else df[f.name].cast(f.dataType).alias(f.name)
            for f in record.fields
        ]
    )
