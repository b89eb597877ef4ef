"""Bare Avro binary datums for flat records of int, long, string and optional string fields.

A datum is the Avro binary encoding of one record with no container header
and no schema id: ints and longs as zig-zag variable-length integers,
strings as their UTF-8 byte length in that form followed by the bytes.

Encoding is a pure column expression, so it runs inside whole-stage codegen
on any Spark build, with or without the spark-avro module.  Decoding needs
running byte offsets, so it is one Arrow-batched ``mapInPandas`` pass that
reads each field for the whole batch at once with numpy; every datum is
checked to be neither cut short nor followed by extra bytes.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field kinds understood by the codec.
INT, LONG, STRING = "int", "long", "string"
#: A union of null and string, in this order.
OPTIONAL_STRING = "null|string"


def zigzag(n: Column) -> Column:
    """Zig-zag map of a signed 64-bit value: 0, -1, 1, -2 ... to 0, 1, 2, 3 ..."""
    n = n.cast("long")
    return F.shiftleft(n, 1).bitwiseXOR(F.shiftright(n, 63))


def varint(z: Column, max_bytes: int = 10) -> Column:
    """Unsigned LEB128 bytes of a 64-bit value (7 bits per byte, low group first).

    Unrolled into one plain expression per byte, so it compiles into
    whole-stage code; ``max_bytes`` is 5 for 32-bit fields, 10 for 64-bit.
    """
    parts = []
    for i in range(max_bytes):
        group = F.shiftrightunsigned(z, 7 * i)
        more = F.shiftrightunsigned(z, 7 * (i + 1)) != 0 if i < 9 else F.lit(False)
        byte = group.bitwiseAND(F.lit(0x7F)).bitwiseOR(F.when(more, F.lit(0x80)).otherwise(F.lit(0)))
        present = F.lit(True) if i == 0 else (group != 0)
        parts.append(F.when(present, F.lpad(F.hex(byte), 2, "0")).otherwise(F.lit("")))
    return F.unhex(F.concat(*parts))


def encode_field(c: Column, kind: str) -> Column:
    if kind == INT:
        return varint(zigzag(c), 5)
    if kind == LONG:
        return varint(zigzag(c))
    if kind == STRING:
        return F.concat(varint(zigzag(F.octet_length(c)), 5), F.encode(c, "UTF-8"))
    if kind == OPTIONAL_STRING:
        return F.when(c.isNull(), varint(F.lit(0), 1)).otherwise(F.concat(varint(zigzag(F.lit(1)), 1), encode_field(c, STRING)))
    raise ValueError(f"unsupported field kind {kind!r}")


def encode_record(fields: list[tuple[Column, str]]) -> Column:
    """Concatenated field encodings, in schema order.  Only optional fields may be NULL."""
    return F.concat(*[encode_field(c, kind) for c, kind in fields])


def _read_varints(
    buf: np.ndarray, pos: np.ndarray, ends: np.ndarray, bad: np.ndarray, wanted: np.ndarray | None = None
) -> np.ndarray:
    """Read one zig-zag varint per datum at ``pos`` (advanced in place); flag overruns in ``bad``.

    Datums that are not ``wanted`` give 0 and stay where they are.
    """
    result = np.zeros(len(pos), dtype=np.uint64)
    done = np.zeros(len(pos), dtype=bool) if wanted is None else ~wanted
    for k in range(10):
        live = ~done
        if not live.any():
            break
        at = np.minimum(pos, len(buf) - 1)
        b = buf[at].astype(np.uint64)
        bad |= live & (pos >= ends)
        result[live] |= (b[live] & np.uint64(0x7F)) << np.uint64(7 * k)
        pos[live] += 1
        done |= live & ((b & np.uint64(0x80)) == 0)
    bad |= ~done
    return (result >> np.uint64(1)).astype(np.int64) ^ -((result & np.uint64(1)).astype(np.int64))


def _gather_texts(buf: np.ndarray, starts: np.ndarray, lengths: np.ndarray, usable: np.ndarray):
    """UTF-8 strings at (start, length) for the whole batch, decoded by Arrow at once.

    The slices are gathered into one contiguous buffer with numpy, so no
    Python runs per row.  Returns None when some slice is not valid UTF-8,
    and the caller then decodes row by row to find it.
    """
    import pyarrow as pa

    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    index = np.repeat(starts - (ends - lengths), lengths) + np.arange(total)
    data = buf[index].tobytes()
    offsets = np.concatenate([[0], ends]).astype(np.int64)
    binary = pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
    try:
        strings = binary.cast(pa.large_string())
    except pa.ArrowInvalid:
        return None
    return [s if ok else None for s, ok in zip(strings.to_pylist(), usable.tolist())]


def decode_datums(values: list, kinds: list[str]) -> tuple[list[list], list]:
    """Decode a batch of datums field by field, vectorised across the batch.

    Returns one value list per field and one error (or None) per datum.
    """
    n = len(values)
    present = np.array([v is not None for v in values], dtype=bool)
    raw = [bytes(v) if v is not None else b"" for v in values]
    lens = np.fromiter((len(v) for v in raw), dtype=np.int64, count=n)
    data = b"".join(raw)
    buf = np.frombuffer(data + b"\x00" * 16, dtype=np.uint8)
    ends = np.cumsum(lens)
    pos = ends - lens
    short = np.zeros(n, dtype=bool)
    invalid = np.zeros(n, dtype=bool)
    out: list[list] = []
    for kind in kinds:
        v = _read_varints(buf, pos, ends, short)
        if kind in (STRING, OPTIONAL_STRING):
            held = present
            if kind == OPTIONAL_STRING:
                invalid |= (v < 0) | (v > 1)
                held = present & (v == 1)
                v = _read_varints(buf, pos, ends, short, held)
            invalid |= v < 0
            short |= pos + np.maximum(v, 0) > ends
            usable = ~(short | invalid) & held
            texts = _gather_texts(buf, pos, np.where(usable, np.maximum(v, 0), 0), usable)
            if texts is None:
                texts = []
                for i in range(n):
                    if not usable[i]:
                        texts.append(None)
                        continue
                    try:
                        texts.append(data[pos[i] : pos[i] + v[i]].decode("utf-8"))
                    except UnicodeDecodeError:
                        invalid[i] = True
                        texts.append(None)
            pos += np.where(short | invalid, 0, np.maximum(v, 0))
            out.append(texts)
        else:
            if kind == INT:
                invalid |= (v < -(2**31)) | (v >= 2**31)
            out.append(v)
    leftover = pos != ends
    errors: list = [None] * n
    for i in np.flatnonzero(~present | short | invalid | leftover):
        if not present[i]:
            errors[i] = "NULL datum"
        elif short[i]:
            errors[i] = "datum cut short"
        elif invalid[i]:
            errors[i] = "invalid value in datum"
        else:
            errors[i] = "bytes left over after datum"
    return out, errors


_SPARK_KIND = {INT: T.IntegerType(), LONG: T.LongType(), STRING: T.StringType(), OPTIONAL_STRING: T.StringType()}


def decode_frame(df: DataFrame, value: str, fields: list[tuple[str, str]]) -> DataFrame:
    """Decode the datums in column ``value`` into the record fields plus ``_error``.

    One Arrow-batched pass over the rows (``mapInPandas``); the other
    columns pass through.  A malformed datum gives NULL fields and its
    reason in ``_error``, so the caller can quarantine it or fail.
    """
    keep = [f for f in df.schema.fields if f.name != value]
    schema = T.StructType(
        keep + [T.StructField(n, _SPARK_KIND[k]) for n, k in fields] + [T.StructField("_error", T.StringType())]
    )
    names = [n for n, _ in fields]
    kinds = [k for _, k in fields]
    keep_names = [f.name for f in keep]

    def decode(batches):
        for pdf in batches:
            cols, errors = decode_datums(list(pdf[value]), kinds)
            out = pdf[keep_names].copy()
            ok = np.array([e is None for e in errors], dtype=bool)
            for name, kind, vals in zip(names, kinds, cols):
                if kind in (STRING, OPTIONAL_STRING):
                    out[name] = pd.Series(vals, dtype="object", index=pdf.index)
                else:
                    clean = np.where(ok, np.asarray(vals, dtype=np.int64), 0)
                    arr = pd.array(clean, dtype="Int32" if kind == INT else "Int64")
                    arr[~ok] = pd.NA
                    out[name] = pd.Series(arr, index=pdf.index)
            out["_error"] = pd.Series(errors, dtype="object", index=pdf.index)
            yield out

    return df.mapInPandas(decode, schema)


# -- several schema versions in one topic --------------------------------------

def schema_fields(schema: str) -> list[tuple[str, str]]:
    """Names and kinds of the fields of an Avro record schema in JSON; ValueError for a field this codec cannot read."""
    fields = []
    for f in json.loads(schema)["fields"]:
        kind = f["type"]["type"] if isinstance(f["type"], dict) else f["type"]
        kind = OPTIONAL_STRING if kind == ["null", "string"] else kind
        if kind not in (INT, LONG, STRING, OPTIONAL_STRING):
            raise ValueError(f"unsupported type {f['type']!r} of field {f['name']!r}")
        fields.append((f["name"], kind))
    return fields


def framed(schema_id: Column, datum: Column) -> Column:
    """A datum behind a zero byte and its schema's id as four bytes, highest first."""
    return F.concat(F.unhex(F.lpad(F.hex(schema_id), 10, "0")), datum)


def decode_versions(df: DataFrame, value: str, schemas: Mapping[int, str]) -> DataFrame:
    """Decode framed datums written under any of ``schemas``, Avro record schemas in JSON by their id.

    Adds every field found in any schema, numbers as BIGINT, and ``_error``; a
    field that a datum's own schema lacks is NULL.  A datum without a known
    id, or one that does not decode, has NULL fields and a reason in ``_error``.
    The rows are read in one pass, whatever the number of schemas.
    """
    known = {i: schema_fields(s) for i, s in schemas.items()}
    is_text: dict[str, bool] = {}
    for name, kind in (f for fields in known.values() for f in fields):
        if is_text.setdefault(name, kind in (STRING, OPTIONAL_STRING)) != (kind in (STRING, OPTIONAL_STRING)):
            raise ValueError(f"field {name!r} is text in one schema and a number in another")
    keep = [f for f in df.schema.fields if f.name != value]
    added = [T.StructField(n, T.StringType() if text else T.LongType()) for n, text in is_text.items()]
    keep_names = [f.name for f in keep]

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            values = [b"" if v is None else bytes(v) for v in pdf[value]]
            ids = np.array([int.from_bytes(v[1:5], "big") if len(v) >= 5 and v[0] == 0 else -1 for v in values])
            found = {name: np.full(len(values), None, dtype=object) for name in is_text}
            errors = np.full(len(values), "unknown schema id", dtype=object)
            for schema_id, fields in known.items():
                at = np.flatnonzero(ids == schema_id)
                if not len(at):
                    continue
                columns, errors[at] = decode_datums([values[i][5:] for i in at], [kind for _, kind in fields])
                good = np.array([e is None for e in errors[at]])
                for (name, _), column in zip(fields, columns):
                    found[name][at[good]] = np.array(column, dtype=object)[good]
            out = pdf[keep_names].copy()
            for name, column in found.items():
                out[name] = pd.Series(column, index=pdf.index, dtype="object" if is_text[name] else "Int64")
            out["_error"] = pd.Series(errors, index=pdf.index, dtype="object")
            yield out

    return df.mapInPandas(decode, T.StructType([*keep, *added, T.StructField("_error", T.StringType())]))
