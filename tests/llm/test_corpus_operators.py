"""Corpus operators against plain brute force on small rows made up for the tests, odd rows included."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
import re
import time

import numpy as np
import pandas as pd
import pytest
from pyspark import cloudpickle
from pyspark.sql import functions as F

from plinth.llm import near_copies, parity_join, queries, shingles
from plinth.llm.block_names import exact_groups, name_texts
from plinth.llm.credentials import BASE_KINDS, find_secrets, span_list
from plinth.llm.language import drop_unclear, language, language_samples
from plinth.llm.leaks import _window_hashes, find_leaks, template_windows
from plinth.llm.mixing import fit_lengths, mix_sources, source_targets
from plinth.llm.near_copies import near_groups
from plinth.llm.page_text import extract_main_text, main_text
from plinth.llm.sharding import Node, assign_shards, cluster, shard_of
from plinth.llm.tokens import count_tokens, read_model
from plinth.llm.toxicity import toxicity, train
from support import folder

# Columns whose names clash with those that the operators make.
CLASHING = ("id", "row", "key", "name", "shard", "slot", "size", "text_sha256", "n_tokens", "component_id", "found", "item")
SCHEMA = "doc_id bigint, text string, lang string, source string, " + ", ".join(f"`{c}` string" for c in CLASHING)


def documents(spark, rows):
    """Rows of (doc_id, text, lang, source) with clashing extra columns."""
    return spark.createDataFrame([(*r, *("x" for _ in CLASHING)) for r in rows], SCHEMA)


def words(n, seed):
    pick = random.Random(seed)
    return [f"{pick.choice('bcdfgklmnprst')}{pick.choice('aeiou')}{pick.randrange(99)}x" for _ in range(n)]


def odd_rows():
    long = " ".join(words(30_000, 5))
    return [
        (1, None, None, None), (2, "", "en", "a"), (3, " \n\t ", "en", "a"), (4, "Same text here now ok", "en", None),
        (5, "same TEXT here now ok", None, "b"), (5, "same TEXT here now ok", None, "b"), (None, "no id", "fr", "b"),
        (7, long, "en", "c"), (8, long + " end", "en", "c"), (9, "É é ß 😀 İ", "de", "c"),
    ]


def by_id(frame):
    return {r["doc_id"]: r for r in frame.collect()}


# --- tokens

@pytest.fixture(scope="module")
def model(spark):
    return read_model(spark, "file://" + os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_token_counts_equal_those_of_whole_texts(spark, model):
    from sentencepiece import SentencePieceProcessor

    encoder = SentencePieceProcessor(model_proto=model)
    texts = ["a  b", " lead", "trail ", "▁ ▁a b", "<s> x </s>", "tab\t x", "a \n b", "wörter über 東京 x", "x" * 5000]
    rows = odd_rows() + [(100 + i, t, None, None) for i, t in enumerate(texts)]
    got = count_tokens(documents(spark, rows), model).select("text", "n_bytes", "n_tokens", "over_limit").collect()
    assert len(got) == len(rows)
    for r in got:
        n = len(encoder.encode(r["text"] or ""))
        assert (r["n_tokens"], r["n_bytes"], r["over_limit"]) == (n, len((r["text"] or "").encode()), n > 4096)
    assert count_tokens(documents(spark, []), model).count() == 0


# --- pages

def test_main_text_keeps_the_article_only():
    page = """<!DOCTYPE html><html><head><title>T</title><script>var t="</p>";</script></head><body class="has-sidebar">
    <header><h1>Site</h1></header><nav><ul><li><a href=/a>Menu</a></li></ul></nav><div class="cookie-notice"><p>We use, many, cookies, here.</p></div>
    <div class="content"><h1>Title &amp; more</h1><p>First   part, with commas, and a <b>bold<br>word</b>.<p>Second &eacute; part, also long enough, really.</p>
    <form><p>Your name</p></form><!-- <p>hidden</p> --></div>
    <div id="comments"><p>I disagree, strongly, with all, of this, friends.</p></div><aside><p>Other, things</p></aside><footer>(c)</footer></body></html>"""
    assert main_text(page) == "Title & more\n\nFirst part, with commas, and a bold word.\n\nSecond é part, also long enough, really."


def test_layout_words_do_not_hide_the_article():
    text = "A long first part, with commas, and words.</p><p>And a second part, also long, to read."
    for around in ('<div class="content-sidebar-wrap">', '<div id="page" class="has-sidebar">'):
        page = f"""<body>{around}<div class="post"><h2 class="section-header">Heading</h2><p>{text}</p></div></div>
        <div class="sidebar"><p>Other, short, things</p></div></body>"""
        assert main_text(page) == "Heading\n\nA long first part, with commas, and words.\n\nAnd a second part, also long, to read."


def test_main_text_keeps_references_and_leaves_out_menus():
    text = "<p>A long first part, with commas, and words.</p><p>And a second part, also long, to read.</p>"
    read = "A long first part, with commas, and words.\n\nAnd a second part, also long, to read."
    short = '<ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul>'
    cited = '<ol><li><a href="/c">Writer, A. (2001): A study of many things</a></li></ol>'
    assert main_text(f"<article>{text}{cited}{short}</article>") == f"{read}\n\nWriter, A. (2001): A study of many things\n\nHome\n\nNews"
    assert main_text(f"<div>{short}{text}{cited}</div>") == f"{read}\n\nWriter, A. (2001): A study of many things"


def test_main_text_of_deeply_nested_pages_takes_seconds():
    started = time.monotonic()
    assert main_text("<div>" * 50_000 + "deep" + "</section>" * 50_000) == "deep"
    assert main_text("<div><p>a, b</p>" * 50_000) == "\n\n".join(["a, b"] * 50_000)
    assert main_text("<b>" * 20_000 + "<p>x</p>" * 20_000) == "\n\n".join(["x"] * 20_000)
    assert time.monotonic() - started < 30


def test_main_text_of_odd_pages(spark):
    pages = [None, "", "plain text", "<p>cut <b", "<div>" * 3000 + "deep", "<p title='a > b'>x</p>", "<nav>only menu</nav>"]
    got = spark.createDataFrame([(i, p) for i, p in enumerate(pages)], "i int, html string").select("i", extract_main_text(F.col("html")).alias("t"))
    assert [r["t"] for r in got.orderBy("i").collect()] == ["", "", "plain text", "cut", "deep", "x", ""]


# --- secrets (all keys below are made up)

def test_secret_spans_equal_a_scan_in_python(spark):
    key, other = "AKIA" + "B7" * 8, "0f" * 14
    rows = odd_rows() + [
        (20, f'é😀 password: "hunter22" {key}', None, "a"), (21, f"token=token:abcdefgh {other}{other} AKIASHORT", None, "a"),
        (22, f"{key} x {key}", None, "b"), (23, f"API_KEY = {key}", None, "c"), (24, "secret=abc passwd=abcdef", None, "a"),
    ]
    patterns = [
        (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
        (re.compile("AKIA[A-Z0-9]+"), 0, 20), (re.compile("[0-9a-f]+"), 0, 24),
    ]
    found = find_secrets(documents(spark, rows)).select(
        "doc_id", "found", "n_live", "n_copied", span_list(F.filter("found", lambda s: s["kind"].isin(*BASE_KINDS))).alias("spans")
    )
    assert found.count() == len(rows)
    got = by_id(found)
    for doc_id, text, *_ in rows:
        spans = sorted(
            (m.start(), k, f"{BASE_KINDS[k]}:{m.start()}:{m.end()}")
            for k, (p, group, least) in enumerate(patterns) for m in p.finditer(text or "") if len(m[group]) >= least
        )
        assert got[doc_id]["spans"] == ",".join(s for *_, s in spans), doc_id
    # The key is held by three owners, so it is an example wherever it stands.
    assert got[22]["n_copied"] == 2 and got[24]["n_live"] == 1
    assert {s["owners"] for s in got[20]["found"] if s["kind"] == "access"} == {3}


def test_live_opaque_keys_are_listed_wherever_they_stand(spark):
    key, example = "aB3" * 12, "xY7" * 12
    rows = [(1, f"use {key}", None, "a"), (2, f"use {key}", None, "b")] + [(10 + i, f"see {example}", None, "a") for i in range(12)]
    got = by_id(find_secrets(documents(spark, rows)))
    assert [(s["kind"], s["live"]) for i in (1, 2) for s in got[i]["found"]] == [("opaque", True)] * 2
    # One owner copies the example into many repositories.
    assert all((r["n_live"], r["n_copied"]) == (0, 1) for i, r in got.items() if i >= 10)


# --- shards

def test_a_new_shard_takes_rows_only_into_itself(spark):
    keys = spark.range(20_000).select("id", *[shard_of(F.col("id"), cluster(n)).alias(f"s{n}") for n in (40, 41, 42)])
    moved = keys.where("s40 <> s41").select("s41").distinct().collect()
    assert [r[0] for r in moved] == [40]
    assert [r[0] for r in keys.where("s41 <> s42").select("s42").distinct().collect()] == [41]
    sizes = [r["count"] for r in keys.groupBy("s40").count().collect()]
    assert len(sizes) == 40 and min(sizes) > 400 and max(sizes) < 600


def test_weight_changes_move_rows_only_into_or_out_of_the_subtree(spark):
    def tree(weight):
        racks = tuple(Node(f"r{i}", tuple(Node(f"s{i}{j}", shard=2 * i + j, own_weight=weight if (i, j) == (1, 0) else 1.0) for j in range(2))) for i in range(3))
        return Node("root", racks)

    rows = spark.range(5000).select(shard_of(F.col("id"), tree(1.0)).alias("a"), shard_of(F.col("id"), tree(3.0)).alias("b")).where("a <> b")
    assert {r["b"] // 2 for r in rows.collect()} == {1}


def test_slots_have_no_gaps(spark):
    rows = odd_rows() + [(1, "again", None, None)] * 50
    placed = assign_shards(documents(spark, rows).select("doc_id", "text"), "doc_id", cluster(3), ties=("text",)).toPandas()
    assert len(placed) == len(rows)
    for _, slots in placed.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    assert assign_shards(documents(spark, []).select("doc_id"), "doc_id", cluster(3)).count() == 0


# --- toxicity

def test_toxic_sentences_are_learnt_from_document_labels(spark):
    pick = random.Random(3)
    common = words(300, 1)

    def text(bad):
        sentences = [" ".join(pick.choices(common, k=8)) + "." for _ in range(6)]
        if bad:
            sentences[pick.randrange(6)] = " ".join([*pick.choices(common, k=4), pick.choice(["zorgle", "vexnut"]), "x."])
        return " ".join(sentences)

    labels = [int(i % 5 == 0) for i in range(900)]
    frame = pd.DataFrame({"text": [text(b) for b in labels], "label": labels})
    model = train(frame[:600])
    scored = spark.createDataFrame(frame[600:]).select("text", "label", toxicity(F.col("text"), model).alias("t")).collect()
    assert np.mean([(r["t"]["score"] >= 0.5) == bool(r["label"]) for r in scored]) > 0.97
    for r in scored:
        if r["label"]:
            assert re.search("zorgle|vexnut", r["text"][r["t"]["start"] : r["t"]["end"]])
    odd = documents(spark, odd_rows()).select(toxicity(F.col("text"), model).alias("t")).collect()
    assert len(odd) == len(odd_rows()) and all(0 <= r["t"]["score"] <= 1 for r in odd)


def test_a_model_without_both_labels_gives_the_share():
    assert train(pd.DataFrame({"text": [], "label": []})).weights == {}
    assert train(pd.DataFrame({"text": ["a"], "label": [1]})).bias > 5


# --- benchmark leaks

def test_leaks_and_changed_questions_are_found(spark):
    item = "If Anna drives 120 km in 2 hours how far does Anna drive in 7 hours at the same speed as before today"
    changed = item.replace("Anna", "Boris").replace("120", "95").replace("km", "miles").replace("7", "9")
    uneven = item.replace("does Anna", "does Carla").replace("Anna", "Boris")
    filler = " ".join(words(60, 9))
    rows = odd_rows() + [
        (30, f"{filler} we ask: {item} {filler}", None, None), (31, f"{filler}\n{changed}\n{filler}", None, None),
        (32, uneven, None, None), (33, filler, None, None), (34, " ".join(item.split()[:9]), None, None),
    ]
    bench = spark.createDataFrame([(1, item), (2, None), (3, "too short"), (4, "")], "item_id bigint, text string")
    got = {(r["doc_id"], r["item_id"]): r["changed"] for r in find_leaks(documents(spark, rows), bench).collect()}
    assert got == {(30, 1): False, (31, 1): True}
    assert find_leaks(documents(spark, []), bench).count() == 0
    assert find_leaks(documents(spark, rows), bench.limit(0)).count() == 0


def leaked(spark, item, *texts):
    """Which of ``texts`` hold ``item``."""
    bench = spark.createDataFrame([(1, item)], "item_id bigint, text string")
    found = find_leaks(documents(spark, [(i, t, None, None) for i, t in enumerate(texts)]), bench)
    return {r["doc_id"] for r in found.collect()}


def test_equal_numbers_of_a_question_may_change_apart(spark):
    item = "a farmer keeps 3 goats and 3 sheep in a field and buys as many hens as there are animals so how many legs are there"
    assert leaked(spark, item, item.replace("3 goats", "4 goats").replace("3 sheep", "7 sheep"), item.replace("3 sheep", "5 sheep")) == {0, 1}


def test_names_may_start_sentences_and_copies_may_be_in_any_case(spark):
    item = "Tom has 3 apples. Anna gives him 4 more apples. Tom eats 2 of them. How many apples does Tom have left now?"
    other = item.replace("Tom", "Ben").replace("Anna", "Clara")
    assert leaked(spark, item, other, item.lower(), item.upper(), " ".join(words(40, 3))) == {0, 1, 2}


def test_a_long_part_of_a_question_is_a_leak(spark):
    item = words(59, 31)
    assert leaked(spark, " ".join(item), " ".join(item[10:50]), " ".join(item[20:33]), " ".join(item[20:32])) == {0, 1}


def test_questions_of_numbers_and_names_are_found_word_for_word(spark):
    around = " ".join(words(20, 8))
    assert leaked(spark, "2 4 8 16 32 64 128", f"{around} 2 4 8 16 32 64 128 {around}", f"{around} 3 9 27 81 243 729 2187") == {0}
    assert leaked(spark, "Anna Berta Carla Dora Emil Fritz", "x Anna Berta Carla Dora Emil Fritz", "Jan Kurt Lena Mia Nora Otto") == {0}


def test_first_search_knows_every_window(spark):
    texts = [
        "Tom has 3 apples and 4.50 kg of Pears. Anna 5 km, 12 h 7 9 11 13 km 15", "1 2 3 4 5 6 7 8", "a b", None, "",
        "Ünal's 5% (or 7 %) über «Ärger» 10:30 11:45 12/2 3 4", " ".join(words(60, 9)),
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    full = template_windows(rows, ["id"], "text", 5, False).unionByName(template_windows(rows, ["id"], "text", 5, True))
    assert full.count() > 60
    assert full.join(_window_hashes(rows, "id", "text", 5), ["id", "window"], "left_anti").count() == 0


# --- mix

def brute_fit(lengths, counts, budget):
    sums = {0}
    for length, n in zip(lengths, counts):
        sums = {s + k * length for s in sums for k in range(n + 1) if s + k * length <= budget}
    return max(sums)


def test_fitted_lengths_reach_the_best_sum():
    pick = random.Random(11)
    for _ in range(200):
        lengths = sorted(pick.sample(range(1, 40), 5))
        counts = [pick.randrange(4) for _ in lengths]
        budget = pick.randrange(0, 200)
        taken = fit_lengths(np.array(lengths), np.array(counts), budget)
        assert all(0 <= t <= n for t, n in zip(taken, counts))
        total = int((taken * np.array(lengths)).sum())
        # The proportional share comes first, so the rest is solved exactly given that share.
        assert total <= budget and budget - total <= max(lengths, default=0) or total == brute_fit(lengths, counts, budget)


def test_targets_share_the_corpus_and_respect_limits(spark):
    sizes = [("a", 1, 1000), ("b", 2, 10), ("c", 3, 0), (None, 1, 500)]
    rows = source_targets(spark.createDataFrame(sizes, "name string, weight int, source_size bigint")).collect()
    target = {r["name"]: r["target"] for r in rows}
    assert target == {"a": 740.0, "b": 30.0, "c": 0.0, None: 740.0}


def test_mix_takes_near_its_targets(spark):
    pick = random.Random(2)
    rows = [(i, " ".join("w" * (1 + i % 3) for _ in range(pick.randrange(60))), None, pick.choice(["a", "b", "c", None])) for i in range(800)]
    rows += odd_rows()[:6]
    first, second = (mix_sources(documents(spark, rows)).toPandas() for _ in range(2))
    assert len(first) == len(rows)
    assert sorted(first.itertuples(index=False, name=None), key=str) == sorted(second.itertuples(index=False, name=None), key=str)
    assert first["repeats"].between(0, 3).all()
    taken = (first["size"] * first["repeats"]).groupby([first["source_size"], first["target"]]).sum()
    assert all(abs(n - target) <= 1 for (_, target), n in taken.items())
    assert mix_sources(documents(spark, [])).count() == 0


# --- language

def test_languages_of_held_out_documents(spark):
    docs = queries.read_table(spark, folder("sf0.01"), "documents").select("doc_id", "text", "lang", "source")
    learnt = language_samples(docs.where("doc_id % 4 <> 2"))
    held = docs.where("doc_id % 4 = 2").select("lang", language(F.col("text"), learnt).alias("l")).toPandas()
    assert np.mean([lang == l["lang"] for lang, l in zip(held["lang"], held["l"])]) > 0.95
    odd = by_id(documents(spark, odd_rows()).select("doc_id", language(F.col("text"), learnt).alias("l")))
    assert [odd[i]["l"]["lang"] for i in (1, 2, 3)] == ["und"] * 3
    kept = drop_unclear(documents(spark, odd_rows()), learnt)
    assert kept.columns == documents(spark, []).columns
    assert {1, 2, 3}.isdisjoint(r["doc_id"] for r in kept.collect())
    assert language_samples(documents(spark, [])) == {}


def test_copies_leave_no_language_without_a_sample(spark):
    texts = {f"l{i}": " ".join(words(80, i)) for i in range(12)}
    docs = documents(spark, [(i, text, lang, None) for lang, text in texts.items() for i in range(600)])
    learnt = language_samples(docs)
    assert learnt.keys() == texts.keys()
    found = docs.select("lang", language(F.col("text"), learnt)["lang"].alias("found")).distinct().collect()
    assert all(r["lang"] == r["found"] for r in found) and len(found) == 12


# --- exact copies

@pytest.mark.parametrize("block_chars", [3, 8192])
def test_exact_groups_equal_a_dictionary(spark, block_chars):
    rows = odd_rows()[:7] + [(100 + i, t, None, None) for i, t in enumerate(["".join(p) for p in itertools.product("aA b", repeat=4)] + ["ab" * 50, "ab" * 50 + "a"])]
    lower = lambda t: re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")
    got = exact_groups(documents(spark, rows), block_chars=block_chars).collect()
    assert len(got) == len(rows)
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(hashlib.sha256(lower(text).encode()).hexdigest(), []).append(doc_id)
    for r in got:
        ids = groups[r["text_sha256"]]
        assert (r["keep_id"], r["group_size"]) == (max((i for i in ids if i is not None), default=None), len(ids))
    assert sum(r["kept"] for r in got) == len(groups)
    assert exact_groups(documents(spark, [])).count() == 0


def test_exact_groups_of_an_input_whose_order_changes_with_each_read(spark):
    def shuffled(batches):
        for batch in batches:
            yield batch.sample(frac=1, random_state=random.SystemRandom().randrange(1 << 31))

    docs = spark.range(0, 60, 1, 1).selectExpr("id AS doc_id", "concat('text ', id DIV 2) AS text")
    got = exact_groups(docs.mapInPandas(shuffled, docs.schema)).collect()
    assert {(r["doc_id"], r["keep_id"], r["group_size"]) for r in got} == {(i, i | 1, 2) for i in range(60)}


def test_equal_hashes_of_different_blocks_are_refused(spark, monkeypatch):
    from plinth.llm import block_names

    real = F.xxhash64
    monkeypatch.setattr(block_names.F, "xxhash64", lambda *c: F.length("block").cast("bigint") if c[-1] == "block" else real(*c))
    with pytest.raises(ValueError, match="same hashes"):
        name_texts(spark.createDataFrame([(1, "ab"), (2, "cd")], "row bigint, text string"))


# --- near copies

def test_functions_sent_to_workers_leave_their_tables_behind():
    text = " ".join(words(300, 3))
    found = shingles.shingles(text, 4)
    for function, args in (
        (shingles.shingles, (text, 4)), (near_copies.band_keys, (found,)), (parity_join._segment_keys, (found, 50, 3)),
    ):
        expected = function(*args)  # the tables are made by now
        sent = cloudpickle.dumps(function)
        assert len(sent) < 50_000
        assert np.array_equal(cloudpickle.loads(sent)(*args), expected)


def test_near_groups_equal_all_pairs(spark):
    pick = random.Random(4)
    rows, next_id = odd_rows()[:6], 1000
    for seed in range(25):
        text = words(pick.choice([6, 30, 200]), seed)
        for _ in range(pick.choice([1, 2, 6])):
            copy = list(text)
            for _ in range(pick.randrange(1 + len(text) // 60)):
                copy[pick.randrange(len(copy))] = "changed"
            rows.append((next_id, pick.choice([" ", "\n"]).join(copy), None, None))
            next_id += 1
    sets = {}
    for doc_id, text, *_ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[doc_id] = {tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set()
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a, b in itertools.combinations(sets, 2):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]) and root[a] != root[b]:
                root[a] = root[b] = min(root[a], root[b])
                changed = True
    got = near_groups(documents(spark, rows), size=4).collect()
    assert len(got) == len(rows)
    assert {r["doc_id"]: r["component_id"] for r in got} == root
    assert {r["doc_id"]: r["n_shingles"] for r in got} == {i: len(s) for i, s in sets.items()}
    assert near_groups(documents(spark, [])).count() == 0


def test_copies_that_are_linked_only_through_their_original_are_grouped(spark):
    # Each copy changes eight other words of the original, whose id is not the smallest.
    original = words(400, 21)
    rows = [(500, " ".join(original), None, None)]
    for doc_id in [*range(470, 500), *range(501, 531)]:
        copy = list(original)
        for at in random.Random(doc_id).sample(range(8, 392), 8):
            copy[at] = f"edit{doc_id}"
        rows.append((doc_id, " ".join(copy), None, None))
    sets = [{tuple(t.split()[i : i + 5]) for i in range(396)} for _, t, *_ in rows]
    like = lambda a, b: len(a & b) / len(a | b)
    assert min(like(sets[0], s) for s in sets[1:]) >= 0.8 > max(like(a, b) for a, b in itertools.combinations(sets[1:], 2))
    assert {r["component_id"] for r in near_groups(documents(spark, rows)).collect()} == {470}
