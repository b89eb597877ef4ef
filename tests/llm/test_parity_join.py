"""Similarity join by parity sketches against all pairs, on small texts made up for the test."""

from __future__ import annotations

import itertools
import random

import numpy as np

from plinth.llm.linking import may_link, parity_level, parity_words
from plinth.llm.parity_join import band_starts, most_apart, similar_groups
from plinth.llm.queries import similar_documents
from plinth.session import read_table
from support import folder


def shingle_set(text, size=4):
    for c in "\t\n\x0b\x0c\r":
        text = text.replace(c, " ")
    found = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text).split(" ") if w]
    return {tuple(found[i : i + size]) for i in range(max(1, len(found) - size + 1))} if found else set()


def expected(texts, percent):
    """Smallest id reachable over links between all pairs of texts."""
    sets = {i: shingle_set(t or "") for i, t in texts.items()}
    label = {i: i for i in texts}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    for a, b in itertools.combinations(sorted(sets), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= percent * len(sets[a] | sets[b]):
            low, high = sorted((root(a), root(b)))
            label[high] = low
    return {i: (len(sets[i]), root(i)) for i in texts}


def edited(words, changes, draw):
    words = list(words)
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"new{draw.randrange(10**6)}"
    return " ".join(words)


def test_groups_equal_all_pairs(spark):
    draw = random.Random(4)
    texts, length = {}, [3, 6, 9, 12, 16, 30, 45, 90, 200, 700, 2500]
    for n in length:
        base = [f"w{draw.randrange(5000)}" for _ in range(n)]
        # From equal to far apart, on both sides of the threshold; members of a group may be linked over others only.
        for changes in range(12 if n < 700 else 5):
            texts[len(texts) + 10] = edited(base, changes * max(1, n // 150), draw)
            texts[len(texts) + 10] = " ".join(base + [f"more{i}" for i in range(changes * n // 60)]).upper()
    passage = " ".join(f"p{i}" for i in range(40))
    for i in range(40):
        texts[2000 + i] = passage + " " + " ".join(f"own{i}x{j}" for j in range(8 + i))
    texts |= {1: None, 2: "", 3: " \n ", 4: "one", 5: "ONE ", 6: "İ x y", 7: "a\x0bb\x1cc d e"}
    rows = [(i, t, "x", "x", "x") for i, t in texts.items()]
    rows += [rows[0], rows[30], (None, "no id", "x", "x", "x")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, id string, key string, bits string")
    found = similar_groups(docs, size=4, percent=85).collect()
    assert len(found) == len(rows)
    wanted = expected(texts, 85) | {None: (1, None)}
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == wanted


def test_sketches_allow_every_link_and_few_others(spark):
    draw, rows = np.random.default_rng(5), []
    for n in [*range(6, 60), 100, 400, 500, 530, 1000, 1030, 9000, 60_000] * 3:
        for both in (-(-n * 170 // 185), n // 2):
            own = n - both
            a, b = (np.sort(np.concatenate([common, draw.integers(0, 2**64, k, dtype=np.uint64)]))
                    for common in [draw.integers(0, 2**64, both, dtype=np.uint64)] for k in (own, own))
            rows.append((100 * both >= 85 * (both + 2 * own), *[(len(s), parity_level(len(s)), parity_words(s).tolist()) for s in (a, b)]))
    # A set on either side of a level.
    common = np.sort(draw.integers(0, 2**64, 511, dtype=np.uint64))
    more = np.sort(np.append(common, draw.integers(0, 2**64, 20, dtype=np.uint64)))
    rows.append((True, *[(len(s), parity_level(len(s)), parity_words(s).tolist()) for s in (common, more)]))
    common = np.sort(draw.integers(0, 2**64, 2047, dtype=np.uint64))
    more = np.sort(np.append(common, draw.integers(0, 2**64, 20, dtype=np.uint64)))
    rows.append((True, *[(len(s), parity_level(len(s)), parity_words(s).tolist()) for s in (common, more)]))
    one = "struct<n_shingles:bigint,level:int,words:array<bigint>>"
    found = spark.createDataFrame(rows, f"linked boolean, a {one}, b {one}").select("linked", may_link("a", "b", 85).alias("may")).collect()
    assert all(r["may"] for r in found if r["linked"])
    assert sum(r["may"] for r in found if not r["linked"]) < 0.1 * len(found)


def test_sketches_tell_sets_just_below_the_threshold_apart(spark):
    draw, rows = np.random.default_rng(6), []
    for n in [520, 600, 800, 1000] * 5:
        # Four fifths of all shingles are common: too few for a link at 85 %.
        both = n * 8 // 9
        common = draw.integers(0, 2**64, both, dtype=np.uint64)
        a, b = (np.sort(np.concatenate([common, draw.integers(0, 2**64, n - both, dtype=np.uint64)])) for _ in range(2))
        rows.append(tuple((n, parity_level(n), parity_words(s).tolist()) for s in (a, b)))
    one = "struct<n_shingles:bigint,level:int,words:array<bigint>>"
    found = spark.createDataFrame(rows, f"a {one}, b {one}").select(may_link("a", "b", 85).alias("may")).collect()
    assert sum(r["may"] for r in found) <= 2


def test_linked_sizes_are_in_neighbouring_bands():
    starts = band_starts(85)
    band = lambda n: max(i for i, s in enumerate(starts) if s <= n)
    assert all(band(n * 100 // 85) - band(n) <= 1 for n in range(1, 3000))
    # A set of 100 and the same with 17 more have a likeness just over 85 %.
    assert most_apart(100 + 117, 85) == 17


def test_query_over_documents(spark):
    texts = {r["doc_id"]: r["text"] for r in read_table(spark, folder("sf0.001"), "documents").collect()}
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_documents(spark, folder("sf0.001")).collect()}
    assert found == expected(texts, 85)


def test_empty_table(spark):
    assert similar_groups(spark.createDataFrame([], "doc_id bigint, text string")).collect() == []
