"""Repair of company names in links.  All names are made up for the test."""

from __future__ import annotations

from plinth.operators import graph as ops

from support import normalise


def _repaired(parties, links):
    return ops.repaired_links(links, ops.name_repairs(parties, links))


def test_only_clear_variants_are_replaced(spark):
    parties = spark.createDataFrame([("Acme Ltd",), ("Bolt",), ("bolt",), ("Émile",)], "name string")
    links = spark.createDataFrame(
        [
            (" acme \t LTD\n", "Bolt", " Suit\n"),  # one registered name is like it
            ("BOLT", "bolt", None),  # two are like it; exact names stay
            ("emile", "ÉMILE ", "suit"),  # accents count
            ("Unknown", None, "suit"),
            ("Unknown", None, "suit"),
        ],
        "source string, target string, type string",
    )
    once = _repaired(parties, links)
    want = [
        ("Acme Ltd", "Bolt", "suit"), ("BOLT", "bolt", None), ("emile", "Émile", "suit"),
        ("Unknown", None, "suit"), ("Unknown", None, "suit"),
    ]
    assert normalise(once.collect()) == normalise(want)
    assert normalise(_repaired(parties, once).collect()) == normalise(want)
    replaced = ops.name_repairs(parties, links).collect()
    assert sorted(map(tuple, replaced)) == [(" acme \t LTD\n", "Acme Ltd"), ("ÉMILE ", "Émile")]


def test_empty_tables(spark):
    parties = spark.createDataFrame([], "name string")
    links = spark.createDataFrame([], "source string, target string, type string")
    assert _repaired(parties, links).count() == 0
    assert ops.communities(links).count() == 0
