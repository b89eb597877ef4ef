"""CSV records that span lines, read by many tasks.  All texts are made up for the test."""

from __future__ import annotations

import csv
import io
import random

from pyspark.sql import types as T

from plinth.sources.feeds import read_csv_multiline

SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("text", T.StringType()), T.StructField("note", T.StringType())])


def _read(spark, path, split="64k"):
    small = {"spark.sql.files.maxPartitionBytes": split, "spark.sql.files.openCostInBytes": "0"}
    before = {name: spark.conf.get(name) for name in small}
    try:
        for name, value in small.items():
            spark.conf.set(name, value)
        found = read_csv_multiline(spark, str(path), SCHEMA)
        return sorted((tuple(r)[1:] for r in found.good.collect()), key=lambda r: (r[0] is None, r[0])), sorted(r.value for r in found.rejected.collect())
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_records_that_span_lines_and_splits(spark, tmp_path):
    rng = random.Random(5)
    parts = ["word", '"', '""', ",", "\n", "\r\n", "\n\n", "\\", " ", "é", "id,text,note"]
    rows = [(i, "".join(rng.choices(parts, k=rng.choice([0, 1, 5, 40]))), rng.choice(["", " x ", 'a "b"\n'])) for i in range(400)]
    rows[200] = (200, "long\n" * 3000, "over many splits")
    out = io.StringIO()
    writer = csv.writer(out, lineterminator="\n")
    writer.writerow(["id", "text", "note"])
    bad = []
    for row in rows:
        at = out.tell()
        writer.writerow([*row, "surplus"] if row[0] % 20 == 7 else row)
        if row[0] % 20 == 7:
            bad.append(out.getvalue()[at:-1])
    (tmp_path / "a.csv").write_bytes(out.getvalue().encode())
    good, rejected = _read(spark, tmp_path, "2k")
    assert good == [(i, text or None, note or None) for i, text, note in rows if i % 20 != 7]
    assert rejected == sorted(bad)


def test_headers_returns_and_empty_files(spark, tmp_path):
    (tmp_path / "returns.csv").write_bytes(b'id,text,note\r\n1,"a\r\nb",c\r\n\r\n2,d\r\nx,,"e"\r\n')
    (tmp_path / "other.csv").write_bytes(b'note,id\nf,3')
    (tmp_path / "header.csv").write_bytes(b"id,text,note\n")
    (tmp_path / "empty.csv").write_bytes(b"")
    good, rejected = _read(spark, tmp_path)
    key = lambda r: str(r)
    assert sorted(good, key=key) == sorted([(1, "a\r\nb", "c"), (None, None, "e"), (3, None, "f")], key=key)
    assert rejected == ["2,d"]
