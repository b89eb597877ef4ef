"""Quarantining readers over files on disk, and the jobs that write tables.

All files are written by the tests themselves; their contents are made up.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from plinth.plans import feeds
from plinth.sources import feeds as fd

from support import folder


def _write(base: str, name: str, text: str) -> str:
    path = os.path.join(base, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_json_directory_and_path_list(spark):
    base = tempfile.mkdtemp(prefix="plinth-json-")
    good = _write(base, "json/good.json", '{"id": 1, "title": "Año"}')
    bad = _write(base, "json/malformed.json", '{"id": 2, "title: "x"}\n{"id": 3, "title": "y"\n')
    for paths in (os.path.join(base, "json"), [good, bad]):
        q = fd.read_json_quarantine(spark, paths)
        assert q.good.count() == 1 and q.rejected.count() == 2
        assert q.good.first().title == "Año"


def test_json_clean_file_has_no_errors(spark):
    base = tempfile.mkdtemp(prefix="plinth-json-")
    path = _write(base, "clean.json", '{"id": 1}\n\n{"id": 2, "price": 3}\n')
    q = fd.read_json_quarantine(spark, path)
    assert q.good.count() == 2 and q.rejected.count() == 0
    errors = fd.error_records(spark, q.rejected)
    assert errors.columns == ["application_name", "application_id", "time", "error_message", "value"]


def test_xml_keeps_reading_after_malformed_elements(spark):
    base = tempfile.mkdtemp(prefix="plinth-xml-")
    book = '<book id="bk{i}"><author>A{i}</author><price>{i}.5</price><publish_date>2001-02-0{i}</publish_date></book>'
    _write(base, "xml/books.xml", "<catalog>\n" + "\n".join(book.format(i=i) for i in range(1, 4)) + "\n</catalog>")
    _write(base, "xml/broken.xml",
           '<catalog>\n<book id="bk8"x"><author>B</author></book>\n<book id="bk9"y"><author>C</author></book>\n'
           + book.format(i=4) + book.format(i=5) + "\n</catalog>")
    q = fd.read_xml_quarantine(spark, os.path.join(base, "xml"))
    assert q.good.count() == 5 and q.rejected.count() == 2
    assert sorted(r._id for r in q.good.collect()) == ["bk1", "bk2", "bk3", "bk4", "bk5"]


def test_csv_aligns_reordered_and_extra_columns(spark):
    base = tempfile.mkdtemp(prefix="plinth-csv-")
    _write(base, "csv/books.csv", 'id,title,description\n1,T1,"first, with comma"\n2,"T2\n')
    _write(base, "csv/reordered.csv", "id,description,title\n3,third,T3\n")
    _write(base, "csv/extra.csv", "id,title,author,description\n4,T4,Someone,fourth\n")
    q = fd.read_csv_quarantine(spark, os.path.join(base, "csv"))
    rows = {r.id: r for r in q.good.collect()}
    assert set(rows) == {"1", "3", "4"}
    assert rows["3"].title == "T3" and rows["3"].description == "third"
    assert rows["4"].author == "Someone" and rows["1"].author is None
    assert [r.value for r in q.rejected.collect()] == ['2,"T2']
    assert q.good.where(F.col("description").like("thi%")).count() == 1


def _landed(spark, fmt):
    """The feed files of one format as files in a folder of their own, and as rows."""
    base = tempfile.mkdtemp(prefix="plinth-landed-")
    files = feeds.feed_files(spark, folder(), fmt)
    for r in files.collect():
        _write(base, f"{r.file_id}.{fmt}", r.body)
    return base, files


def test_large_files_are_shared_by_tasks_and_lose_no_record(spark):
    from collections import Counter

    small = {"spark.sql.files.maxPartitionBytes": "20k", "spark.sql.files.openCostInBytes": "0"}
    for fmt, by_path, by_row in [("csv", fd.read_csv_quarantine, fd.read_csv_feed), ("xml", fd.read_xml_quarantine, fd.read_xml_feed)]:
        base, files = _landed(spark, fmt)
        largest = max(os.path.getsize(os.path.join(base, f)) for f in os.listdir(base))
        before = {name: spark.conf.get(name) for name in small}
        try:
            for name, value in small.items():
                spark.conf.set(name, value)
            assert largest > 40_000 and spark.read.text(base).rdd.getNumPartitions() > len(os.listdir(base)) / 4
            found, wanted = by_path(spark, base), by_row(files)
            for got, want in [(found.good, wanted.good), (found.rejected, wanted.rejected)]:
                columns = [c for c in got.columns if c != "path"]
                assert Counter(map(tuple, got.select(columns).collect())) == Counter(map(tuple, want.select(columns).collect()))
        finally:
            for name, value in before.items():
                spark.conf.set(name, value)


def test_catalog_upsert_merges_and_is_idempotent(spark):
    files = feeds.feed_files(spark, folder())
    ordered = [r.file_id for r in files.orderBy("received_at", "file_id").select("file_id").collect()]
    half = ordered[: len(ordered) // 2]
    base = tempfile.mkdtemp(prefix="plinth-catalog-")
    feeds.upsert_catalog(spark, files.where(F.col("file_id").isin(half)), base)
    feeds.upsert_catalog(spark, files.where(~F.col("file_id").isin(half)), base)
    merged = feeds.upsert_catalog(spark, files.where(~F.col("file_id").isin(half)), base)
    want = feeds.book_catalog_upsert(spark, folder())
    cols = feeds.CATALOG_COLUMNS
    key = lambda r: r.book_id
    assert sorted(merged.select(*cols).collect(), key=key) == sorted(want.collect(), key=key)


def test_run_ingest_writes_tables_and_counts(spark):
    base = tempfile.mkdtemp(prefix="plinth-ingest-")
    at = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
    counts = feeds.run_ingest(spark, folder(), "json", f"{base}/good", f"{base}/errors", at)
    assert counts["accepted"] == feeds.ingest_json_feed(spark, folder()).count()
    errors = spark.read.parquet(f"{base}/errors")
    assert counts["rejected"] == errors.count()
    assert errors.select("time").distinct().count() == 1


def test_index_graph_job_writes_both_tables(spark):
    from plinth.plans import graph

    base = tempfile.mkdtemp(prefix="plinth-index-")
    graph.run_index_graph(spark, folder(), f"{base}/ids", f"{base}/links")
    ids = spark.read.parquet(f"{base}/ids")
    links = spark.read.parquet(f"{base}/links")
    assert ids.select("id").distinct().count() == ids.count()
    assert links.join(ids.withColumnRenamed("id", "src_id"), "src_id", "left_anti").count() == 0


def test_decode_job_counts_every_non_null_value(spark, duck):
    from plinth.plans import messages

    base = tempfile.mkdtemp(prefix="plinth-decode-")
    counts = messages.run_decode(spark, folder(), f"{base}/records", f"{base}/errors")
    non_null = duck.execute("SELECT count(*) FROM passenger_messages WHERE value IS NOT NULL").fetchall()[0][0]
    assert counts["records"] + counts["errors"] == non_null


def test_csv_grouped_by_header_with_sparks_reader(spark):
    base = tempfile.mkdtemp(prefix="plinth-csvg-")
    _write(base, "csv/a.csv", "id,title,description\n1,T1,one\n2,T2\n5,T5,five,extra\n")
    _write(base, "csv/b.csv", "id,description,title\n3,third,T3\n")
    _write(base, "csv/c.csv", "id,title,author,description\n4,T4,Someone,fourth\n")
    q = fd.read_csv_grouped(spark, os.path.join(base, "csv"))
    rows = {r.id: r for r in q.good.collect()}
    assert set(rows) == {"1", "3", "4"}
    assert rows["3"].title == "T3" and rows["3"].description == "third"
    assert rows["4"].author == "Someone" and rows["1"].author is None
    assert sorted(r.value for r in q.rejected.collect()) == ["2,T2", "5,T5,five,extra"]
    headers = {os.path.basename(r.path): r.header for r in fd.csv_headers(spark, os.path.join(base, "csv")).collect()}
    assert headers == {"a.csv": "id,title,description", "b.csv": "id,description,title", "c.csv": "id,title,author,description"}


def test_command_line_runs_a_query(spark, capsys):
    from plinth.__main__ import available, main
    from plinth.plans import accounts

    assert {"shared_ips", "party_components", "stream_dedup", "ingest_xml_feed"} <= set(available())
    assert main(["--list"]) == 0
    assert "shared_ips:" in capsys.readouterr().out
    out = os.path.join(tempfile.mkdtemp(prefix="plinth-cli-"), "shared_ips")
    assert main(["shared_ips", folder(), out]) == 0
    assert spark.read.parquet(out).count() == accounts.shared_ips(spark, folder()).count()
