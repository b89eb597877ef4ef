"""Feed readers against a plain-Python statement of the record rules."""

from __future__ import annotations

import datetime as dt
import json
import re
import xml.etree.ElementTree as ET

import pandas as pd
from pyspark.sql import functions as F
import pytest

from support import folder
from plinth.plans import feeds
from plinth.sources import feeds as fd

DATE = re.compile(r"^\d{4}-\d{2}-\d{2}$")


def _date(v):
    if v is None:
        return None
    if not isinstance(v, str) or not DATE.match(v):
        raise ValueError
    return dt.date.fromisoformat(v)


def json_record(line: str):
    """The typed book of a JSON line, or None when the line is bad."""
    try:
        obj = json.loads(line)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = {}
    try:
        for k in ("title", "author", "genre", "description"):
            v = obj.get(k)
            if v is not None and not isinstance(v, str):
                raise ValueError
            out[k] = v
        i = obj.get("id")
        if i is not None and (isinstance(i, bool) or not isinstance(i, int)):
            raise ValueError
        out["id"] = i
        p = obj.get("price")
        if p is not None and (isinstance(p, bool) or not isinstance(p, (int, float))):
            raise ValueError
        out["price"] = None if p is None else float(p)
        out["publish_date"] = _date(obj.get("publish_date"))
    except ValueError:
        return None
    return out


def csv_split(line: str) -> list:
    fields, cur, quoted = [], [], False
    for ch in line:
        if ch == '"':
            quoted = not quoted
            cur.append(ch)
        elif ch == "," and not quoted:
            fields.append("".join(cur))
            cur = []
        else:
            cur.append(ch)
    fields.append("".join(cur))
    out = []
    for f in fields:
        if f.startswith('"'):
            f = f[1:]
            if f.endswith('"'):
                f = f[:-1]
        out.append(f or None)
    return out


def xml_ok(element: str) -> bool:
    try:
        ET.fromstring(element)
        return True
    except ET.ParseError:
        return False


@pytest.fixture(scope="module")
def files():
    return pd.read_parquet(f"{folder()}/feed_files.parquet")


def _bodies(files, fmt):
    return [b for b in files[files.format == fmt].body]


def test_json_feed_matches_rules(spark, files):
    good, bad = [], []
    for body in _bodies(files, "json"):
        for line in re.split(r"\r?\n", body):
            if not line.strip():
                continue
            rec = json_record(line)
            (good if rec is not None else bad).append(rec if rec is not None else line)
    q = feeds.json_feed(spark, folder())
    got = q.good.select(*feeds.BOOK_COLUMNS).collect()
    assert len(got) == len(good)
    key = lambda r: (r["id"] is None, r["id"] or 0, r["title"] or "", str(r["publish_date"]))
    want = sorted(good, key=key)
    have = sorted([r.asDict() for r in got], key=key)
    assert have == want
    assert sorted(r.value for r in q.rejected.collect()) == sorted(bad)


def test_csv_feed_matches_rules(spark, files):
    good, bad = [], []
    for body in _bodies(files, "csv"):
        lines = re.split(r"\r?\n", body)
        names = csv_split(lines[0])
        for line in lines[1:]:
            if line == "":
                continue
            f = csv_split(line)
            if len(f) == len(names):
                row = {c: None for c in feeds.CSV_COLUMNS}
                for n, v in reversed(list(zip(names, f))):
                    if n in row:
                        row[n] = v
                good.append(tuple(row[c] for c in feeds.CSV_COLUMNS))
            else:
                bad.append(line)
    q = feeds.csv_feed(spark, folder())
    have = [tuple(r) for r in q.good.select(*feeds.CSV_COLUMNS).collect()]
    key = lambda t: tuple("" if x is None else x for x in t)
    assert sorted(have, key=key) == sorted(good, key=key)
    assert sorted(r.value for r in q.rejected.collect()) == sorted(bad)


def test_xml_feed_matches_rules(spark, files):
    ok, bad = 0, []
    for body in _bodies(files, "xml"):
        for el in re.findall(r"(?s)<book\b[^>]*/>|<book\b.*?</book>", body):
            if xml_ok(el):
                ok += 1
            else:
                bad.append(el)
    q = feeds.xml_feed(spark, folder())
    assert q.good.count() == ok
    assert sorted(r.value for r in q.rejected.collect()) == sorted(bad)


def test_ingest_counts_law(spark):
    counts = {r.format: (r.accepted, r.rejected) for r in feeds.ingest_counts(spark, folder()).collect()}
    assert counts["json"] == (feeds.ingest_json_feed(spark, folder()).count(), feeds.json_feed(spark, folder()).rejected.count())
    assert counts["csv"] == (feeds.ingest_csv_feed(spark, folder()).count(), feeds.csv_feed(spark, folder()).rejected.count())
    assert counts["xml"] == (feeds.ingest_xml_feed(spark, folder()).count(), feeds.xml_feed(spark, folder()).rejected.count())
    errors = feeds.feed_error_records(spark, folder())
    assert errors.count() == sum(r for _, r in counts.values())
    assert errors.select("time").distinct().count() == 1
    assert {r.error_message for r in errors.select("error_message").distinct().collect()} == {"Corrupt record"}


def test_small_feed_shapes(spark):
    # Invented feed bodies, made up for this test.
    rows = [
        (1, "a.json", "json", dt.datetime(2024, 1, 1), '{"id": 1, "title": "A"}\n\n   \n{"id": 2, "ti\n{"id": 3, "price": "x"}\n{"id": 4, "meta": {"k": 1}}'),
        (2, "b.csv", "csv", dt.datetime(2024, 1, 2), 'id,title,description\n1,"x, y",""\n2,"open,quote\n3,a,b,c\n'),
        (3, "c.csv", "csv", dt.datetime(2024, 1, 3), 'title,isbn,id\nT,978,9'),
        (4, "d.csv", "csv", dt.datetime(2024, 1, 4), "id,title"),
        (5, "e.xml", "xml", dt.datetime(2024, 1, 5), '<catalog><book id="bk1" x="a"b"><title>A</title></book><book id="bk2"><title> B &amp; C </title><price>2.5</price></book></catalog>'),
    ]
    files = spark.createDataFrame(rows, "file_id long, path string, format string, received_at timestamp, body string")
    j = fd.read_json_feed(files.where("format = 'json'"))
    assert sorted(r.id for r in j.good.collect()) == [1, 4]
    assert j.rejected.count() == 2
    c = fd.read_csv_feed(files.where("format = 'csv'"), feeds.CSV_COLUMNS)
    got = sorted((r.id, r.title, r.description, r.isbn) for r in c.good.collect())
    assert got == [("1", "x, y", None, None), ("9", "T", None, "978")]
    # An open quote swallows the rest of the line, leaving too few fields.
    assert sorted(r.value for r in c.rejected.collect()) == ['2,"open,quote', "3,a,b,c"]
    x = fd.read_xml_feed(files.where("format = 'xml'"))
    assert [(r._id, r.title, r.price) for r in x.good.collect()] == [("bk2", "B & C", 2.5)]
    assert x.rejected.count() == 1


def test_file_counts_add_up_to_format_counts(spark):
    per_file = feeds.feed_file_counts(spark, folder())
    assert per_file.count() == spark.read.parquet(f"{folder()}/feed_files.parquet").count()
    summed = {r.format: (r.a, r.r) for r in per_file.groupBy("format").agg(
        F.sum("accepted").alias("a"), F.sum("rejected").alias("r")).collect()}
    counts = {r.format: (r.accepted, r.rejected) for r in feeds.ingest_counts(spark, folder()).collect()}
    assert summed == counts


from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

_LINE = st.text(alphabet=st.sampled_from(list('ab ,"{}:1é\\t')), max_size=30)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(_LINE, min_size=1, max_size=25))
def test_good_plus_rejected_is_every_record(spark, lines):
    # Random made-up file bodies: every record is either good or rejected, never lost.
    body = "\n".join(lines)
    csv_body = "a,b\n" + body
    files = spark.createDataFrame(
        [(1, "r.json", "json", dt.datetime(2024, 1, 1), body), (2, "r.csv", "csv", dt.datetime(2024, 1, 1), csv_body)],
        "file_id long, path string, format string, received_at timestamp, body string",
    )
    j = fd.read_json_feed(files.where("format = 'json'"))
    assert j.good.count() + j.rejected.count() == sum(1 for l in lines if l.strip())
    c = fd.read_csv_feed(files.where("format = 'csv'"), ["a", "b"])
    assert c.good.count() + c.rejected.count() == sum(1 for l in lines if l != "")
    want_good = sum(1 for l in lines if l != "" and len(csv_split(l)) == 2)
    assert c.good.count() == want_good


def _xml_book(element: str):
    root = ET.fromstring(element)

    def text(tag):
        node = root.find(tag)
        return None if node is None or node.text is None else node.text.strip()

    try:
        price = float(text("price")) if text("price") is not None else None
    except ValueError:
        price = None
    try:
        date = dt.date.fromisoformat(text("publish_date")) if text("publish_date") else None
    except ValueError:
        date = None
    return (root.get("id"), text("author"), text("title"), text("genre"), price, date, text("description"))


def test_xml_values_match_element_tree(spark, files):
    want = []
    for body in _bodies(files, "xml"):
        for el in re.findall(r"(?s)<book\b[^>]*/>|<book\b.*?</book>", body):
            if xml_ok(el):
                want.append(_xml_book(el))
    got = [tuple(r) for r in feeds.ingest_xml_feed(spark, folder()).collect()]
    key = lambda t: tuple("" if x is None else str(x) for x in t)
    assert sorted(got, key=key) == sorted(want, key=key)


@pytest.mark.parametrize("line, good", [
    ('{"id": 1, "title": "a", "price": 5}', True), ('\t{"id": 1}\r', True), ('{"id": 1, "title": null}', True),
    ('{"id": 1} {"id": 2}', False), ('{"id": 3}x}', False), ("{'id': 1}", False), ('{"id": 1, "title": 7}', False),
    ('{"price": "NaN"}', False), ('{"id": "1"}', False), ('[{"id": 1}]', False), ('{"id": 1, "id": 2}', False), ('{"id": 1},{"id": 2}', False),
    ('{"id": 3}]', False), ('{"id": 4}] junk', False), ('{"id": 5},0]', False), ('{"id": 6},6]', False), (' {"id": 7} ', True),
])
def test_a_json_record_is_one_object_of_fitting_types(spark, line, good):
    files = spark.createDataFrame([(1, "a.json", "json", None, f" \t \n{line}")], "file_id bigint, path string, format string, received_at timestamp, body string")
    read = fd.read_json_feed(files)
    assert (read.good.count(), read.rejected.count()) == (int(good), int(not good))


def test_unclosed_xml_elements_take_no_good_book_with_them(spark):
    body = """<catalog><book id="bk1"><title>A</title></book><book id="bk2"><title>B</title>
    <book id="bk3"><title>C</title></book><book id="bk4"/><book id="bk5"><title>cut"""
    files = spark.createDataFrame([(1, "a.xml", "xml", None, body)], "file_id bigint, path string, format string, received_at timestamp, body string")
    read = fd.read_xml_feed(files)
    assert sorted(r["_id"] for r in read.good.collect()) == ["bk1", "bk3", "bk4"]
    assert read.rejected.count() == 2


def test_xml_records_of_any_tag(spark, tmp_path):
    (tmp_path / "a.xml").write_text('<list><item no="1"><n>2</n></item><item no="x"><n>3</n><item no="4"><n>5</n></item></list>')
    read = fd.read_xml_quarantine(spark, str(tmp_path), row_tag="item", root_tag="list")
    assert sorted((str(r["_no"]), r["n"]) for r in read.good.collect()) == [("1", 2), ("4", 5)]
    assert read.rejected.count() == 1
