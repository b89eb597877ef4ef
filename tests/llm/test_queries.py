"""The corpus queries compared with plain Python over the small tables, column by column."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest

from plinth.llm import queries
from support import folder

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def fold(doc_id, folds):
    return zlib.crc32(str(doc_id).encode()) % folds


@pytest.fixture(scope="module")
def docs(spark):
    return {r.doc_id: r for r in spark.read.parquet(f"{folder('sf0.001')}/documents.parquet").collect()}


def rows(spark, query):
    found = query(spark, folder("sf0.001")).collect()
    assert found
    return found


def test_base_secrets(spark, docs):
    kinds = [
        ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
        ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile(r"[0-9a-f]+"), 0, 24),
    ]
    found = rows(spark, queries.secret_spans)
    assert {r.doc_id for r in found} == set(docs) and len(found) == len(docs)
    for r in found:
        text = docs[r.doc_id].text or ""
        spans = [
            (m.start(), rank, f"{kind}:{m.start()}:{m.end()}")
            for rank, (kind, pattern, group, least) in enumerate(kinds) for m in pattern.finditer(text) if len(m[group]) >= least
        ]
        counts = Counter(rank for _, rank, _ in spans)
        assert (r.n_assign, r.n_access, r.n_hex) == (counts[0], counts[1], counts[2])
        assert r.base_sha256 == sha256(",".join(s for _, _, s in sorted(spans)))
        assert {s for _, _, s in spans} <= set(r.spans.split(","))


def test_shards_and_slots(spark, docs):
    found = rows(spark, queries.document_shards)
    assert sorted(r.doc_id for r in found) == sorted(docs)
    slots = defaultdict(list)
    for r in found:
        text = (docs[r.doc_id].text or "").encode()
        assert (r.size, r.text_crc32, r.law) == (len(text) + 16, zlib.crc32(text), "key")
        assert 0 <= r.shard < 40 and r.grown_shard in (r.shard, 40)
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_mix_targets(spark, docs):
    found = rows(spark, queries.source_mix)
    sizes = {i: len(WORDS.findall(d.text or "")) for i, d in docs.items()}
    held = Counter()
    for i, d in docs.items():
        held[d.source] += sizes[i]
    weight = {s: n % 3 + 1 for n, s in enumerate(sorted(held, key=lambda s: (s is None, s or "")))}
    # Sources at their limit leave; the rest is shared again by weight.
    target, free = {}, set(held)
    while free:
        left = sum(held.values()) - sum(target.values())
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = {s for s in free if share[s] > 3 * held[s]}
        target |= {s: 3 * held[s] for s in over} if over else share
        free = free - over if over else set()
    taken = Counter()
    for r in found:
        source = docs[r.doc_id].source
        assert (r.size, r.source_size) == (sizes[r.doc_id], held[source])
        assert r.target == pytest.approx(target[source]) and 0 <= r.taken <= 3 * r.size
        taken[source] += r.taken
    assert len(found) == len(docs)
    # A source of few documents cannot meet its target to the word, so it is held against its best sum.
    for source, size in held.items():
        whole = int(target[source] // size)
        budget, sums = round(target[source] - whole * size), 1
        for i, d in docs.items():
            if d.source == source:
                sums |= sums << sizes[i]
        assert taken[source] == whole * size + (sums & (1 << budget + 1) - 1).bit_length() - 1


def test_exact_groups(spark, docs):
    groups = defaultdict(list)
    for i, d in docs.items():
        groups[(d.text or "").translate(UPPER)].append(i)
    want = {(i, max(ids), len(ids), i == max(ids), sha256(text)) for text, ids in groups.items() for i in ids}
    found = rows(spark, queries.exact_duplicates)
    assert len(found) == len(docs)
    assert {(r.doc_id, r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found} == want


def shingle_groups(docs, percent):
    """Shingle count and smallest linked id of every document, by comparing all pairs."""
    sets = {}
    for i, d in docs.items():
        words = WORDS.findall((d.text or "").translate(UPPER))
        sets[i] = {tuple(words[k:k + 4]) for k in range(max(1, len(words) - 3))} if words else set()
    label = {i: i for i in docs}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    ids = sorted(docs)
    for n, a in enumerate(ids):
        for b in ids[n + 1:]:
            small, large = sorted((len(sets[a]), len(sets[b])))
            if small and 100 * small >= percent * large:
                both = len(sets[a] & sets[b])
                if 100 * both >= percent * (small + large - both):
                    low, high = sorted((root(a), root(b)))
                    label[high] = low
    return {(i, len(sets[i]), root(i)) for i in ids}


@pytest.mark.parametrize("query, percent", [(queries.near_duplicates, 80), (queries.similar_documents, 85)])
def test_groups_of_similar_documents(spark, docs, query, percent):
    found = rows(spark, query)
    assert len(found) == len(docs)
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == shingle_groups(docs, percent)
    if percent == 80:
        assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_learnt_labels_name_their_held_out_rows(spark, docs):
    toxic = rows(spark, queries.toxicity_scores)
    assert sorted(r.doc_id for r in toxic) == sorted(docs)
    for r in toxic:
        assert r.held_out == (fold(r.doc_id, 5) == 0)
        assert 0 <= r.score <= 1 and r.predicted == int(r.score >= 0.5)
    langs = {d.lang for i, d in docs.items() if d.lang is not None and fold(i, 4) != 2}
    spoken = rows(spark, queries.document_languages)
    assert sorted(r.doc_id for r in spoken) == sorted(docs)
    for r in spoken:
        letters = any(c.isalpha() for c in docs[r.doc_id].text or "")
        assert r.held_out == (fold(r.doc_id, 4) == 2) and 0 <= r.score <= 1
        assert r.lang_pred in langs if letters else r.lang_pred == "und"
