"""Book histories, PageRank and inferred JSON columns on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import numpy as np
import pytest

from plinth.operators.graph import ScoresDidNotSettle, pagerank
from plinth.plans import feeds
from plinth.sources.feeds import read_json_inferred
from support import folder


def test_history_keeps_returns_to_earlier_values(spark):
    day = lambda d: dt.datetime(2024, 1, d)
    # Made-up records: file 2 repeats file 1, file 3 changes the price twice, file 4 goes back, file 5 has no title.
    rows = [
        (1, day(1), 1, 0, "A", 1.0), (1, day(1), 2, 0, "A", 1.0), (1, day(3), 3, 0, "A", 9.0), (1, day(3), 3, 1, "A", 2.0),
        (1, day(4), 4, 0, "A", 1.0), (1, day(4), 5, 0, None, 1.0), (1, day(9), 6, 0, None, 1.0), (2, day(2), 7, 0, None, None),
    ]
    records = spark.createDataFrame(rows, "book_id long, received_at timestamp, file_id long, pos int, title string, price double")
    records = records.selectExpr(
        "*", "'x' AS author", "'x' AS genre", "CAST(NULL AS DATE) AS publish_date", "'x' AS description", "concat('f', file_id) AS path"
    )
    got = feeds.book_history(records).orderBy("book_id", "version").collect()
    assert [(r.book_id, r.version, r.valid_from, r.valid_to, r.title, r.price, r.path) for r in got] == [
        (1, 1, day(1), day(3), "A", 1.0, "f1"), (1, 2, day(3), day(4), "A", 2.0, "f3"), (1, 3, day(4), day(4), "A", 1.0, "f4"),
        (1, 4, day(4), None, None, 1.0, "f5"), (2, 1, day(2), None, None, None, "f7"),
    ]


def test_last_versions_are_the_catalog(spark):
    values = ["book_id", "title", "author", "genre", "price", "publish_date", "description"]
    last = feeds.book_catalog_history(spark, folder()).where("valid_to IS NULL").select(*values)
    catalog = feeds.book_catalog_upsert(spark, folder()).select(*values)
    assert last.exceptAll(catalog).count() == catalog.exceptAll(last).count() == 0


def test_pagerank_solves_its_equation(spark):
    links = [("a", "b"), ("a", "b"), ("b", "a"), ("c", "a"), ("d", "a"), ("d", "c"), ("e", "e"), ("a", "f"), (None, "g"), ("h", None)]
    got = {r.name: r.score for r in pagerank(spark.createDataFrame(links, "source string, target string")).collect()}
    names = sorted(got)
    assert names == list("abcdefgh")
    flow = np.zeros((8, 8))
    for s, t in {(s, t) for s, t in links if s and t and s != t}:
        flow[names.index(t), names.index(s)] = 1
    starts = flow.sum(axis=0)
    flow = np.where(starts > 0, flow / np.maximum(starts, 1), 1 / 8)
    want = np.linalg.solve(np.eye(8) - 0.85 * flow, np.full(8, 0.15 / 8))
    assert np.allclose([got[n] for n in names], want, rtol=1e-3, atol=0)


def test_pagerank_rounds_do_not_store_names_again(spark):
    from plinth.session import checkpoint_root

    def stored():
        return sum(f.stat().st_size for f in Path(checkpoint_root(spark).removeprefix("file:")).rglob("*") if f.is_file())

    a, b, c = (letter * 50_000 for letter in "abc")
    before = stored()
    assert pagerank(spark.createDataFrame([(a, b), (b, c)], "source string, target string")).count() == 3
    assert stored() - before < 2 * len(a + b + c)


def test_pagerank_refuses_unsettled_scores(spark):
    links = spark.createDataFrame([("a", "b"), ("b", "a"), ("c", "a")], "source string, target string")
    with pytest.raises(ScoresDidNotSettle):
        pagerank(links, max_rounds=2)


def test_inferred_json_columns(spark):
    body = "\n".join([
        '{"id": 1, "price": 5.950, "x": 1, "Tag": "7", "n": [1.50, -2]}', '{"id": 2, "price": "a \\"5.10\\" b", "x": 2.5, "tag": true}',
        "\t", '{"id": 3} {"id": 4}', "[1]", '{"id": 5, "price": -1e3, "x": null}',
    ])
    found = read_json_inferred(spark.createDataFrame([(1, body)], "file_id long, body string"))
    assert found.good.dtypes == [
        ("id", "bigint"), ("price", "string"), ("Tag", "string"), ("n", "array<double>"), ("tag", "boolean"), ("x", "double"),
    ]
    assert sorted(map(tuple, found.good.collect()), key=lambda r: r[0]) == [
        (1, "5.950", "7", [1.5, -2.0], None, 1.0), (2, 'a "5.10" b', None, None, True, 2.5), (5, "-1e3", None, None, None, None),
    ]
    assert sorted(r.value for r in found.rejected.collect()) == ["[1]", '{"id": 3} {"id": 4}']


def test_inferred_json_without_objects(spark):
    found = read_json_inferred(spark.createDataFrame([(1, "x\n\n")], "file_id long, body string"))
    assert found.good.count() == 0 and [r.value for r in found.rejected.collect()] == ["x"]
