"""Rearranged documents against a plain version of the same rules, on small rows made up for the test."""

from __future__ import annotations

import hashlib
import re

from plinth.llm.fill_middle import fill_in_middle, restore
from plinth.llm.queries import middles_moved
from plinth.session import read_table
from support import folder

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def expected(doc_id, text):
    """(n, form, prefix_chars, middle_chars, output), cut by a search for one unit after the other."""
    text = text or ""
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    units = UNIT.findall(text)
    n = len(units)
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50:
        return n, "plain", None, None, text
    p, m, s = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 80:
        return n, "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}"
    return n, "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}"


def test_agrees_with_plain_version(spark):
    texts = [
        None, "", " ", "one", "  two words \n", "É 😀 ß x  end", "has <M> inside", "< P> <S <P", "a\x0bb\x0cc\x1cd",
        "word " * 50_000, "w" * 100_000, " " * 10_000,
    ]
    rows = [(i if i % 37 else None, texts[i % len(texts)], "x", "x") for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, n string, form string")
    moved = fill_in_middle(docs)
    found = moved.select("*", restore(moved["output"], moved["form"]).alias("back")).collect()
    key = lambda r: (r[0] is None, r[0] or 0, r[-1])
    wanted = sorted(((i, *expected(i, t), t or "") for i, t, _, _ in rows), key=key)
    assert sorted(map(tuple, found), key=key) == wanted
    assert {r["form"] for r in found} == {"plain", "psm", "spm"}


def test_query_over_documents(spark):
    docs = {r["doc_id"]: r["text"] for r in read_table(spark, folder("sf0.001"), "documents").collect()}
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    for r in middles_moved(spark, folder("sf0.001")).collect():
        *head, output = expected(r["doc_id"], docs[r["doc_id"]])
        assert tuple(r) == (r["doc_id"], *head, sha(output), sha(docs[r["doc_id"]] or ""))


def test_empty_table(spark):
    assert fill_in_middle(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
