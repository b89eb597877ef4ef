"""Benchmark questions found in documents, also after their numbers, names and units were changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plinth.llm.tables import stored

# Units that may follow a number.
UNITS = (
    "km m cm mm mi ft in yd kg g mg lb lbs oz t l ml s sec min h hr hrs hours days weeks months years minutes seconds "
    "miles metres meters feet inches litres liters grams kilograms pounds tons dollars euros cents percent degrees"
).split()
NAME = r"(?<![\p{L}\p{N}])\p{Lu}\p{Ll}+"
NUMBER = r"(?<![\p{L}\p{N}])[$€£]?\p{Nd}[\p{Nd}.,:/]*"
UNIT = r"<num>(\s?)(?:%|°c|°f|(?:" + "|".join(UNITS) + r")(?![\p{L}\p{N}]))"
_EDGES = ".,;:!?()[]{}\"'«»“”‘’…"
#: A window of placeholders alone says nothing.
_LEAST_WORDS = 2
#: So many running words of an item are a leak, however long the item is.
_RUN_WORDS = 13
#: Item windows up to this number, about 50 MB, are sent to every executor; beyond it both sides are shuffled.
_BROADCAST_WINDOWS = 1_000_000
#: A text without this has no window that is almost all numbers.
_NUMBERS = r"\p{Nd}\S*\s+\S*\p{Nd}"


def template(text: Column, names: bool) -> Column:
    """Lower-case text with typed placeholders for numbers, units and, with ``names``, capitalised words.

    The first word of a sentence may be a name too, so it is a placeholder like any other.  The word count stays.
    """
    lower = F.lower(F.regexp_replace(text, NAME, "<name>") if names else text)
    return F.regexp_replace(F.regexp_replace(lower, NUMBER, "<num>"), UNIT, "<num>$1<unit>")


def _held(value: Column) -> Column:
    """Compute an array once for a row: functions over its elements would otherwise repeat it for each."""
    return F.explode(F.array(value))


def template_windows(rows: DataFrame, key_cols: list[str], text_col: str, size: int, names: bool) -> DataFrame:
    """Each run of ``size`` template words: its place, its hash, and its slots with the original words, in lower case.

    With ``names``, only windows that hold a name are returned; the others are the same without.
    ``n_slots`` counts the slots.  A window that has almost nothing else is hashed by its
    original words instead and comes without slots; with ``names`` it is left out.
    """
    words = rows.where(F.col(text_col).rlike(NAME) if names else F.col(text_col).isNotNull()).select(
        *key_cols, F.split(template(F.col(text_col), names), r"\s+").alias("_words"), F.lower(text_col).alias("_text")
    )
    has_slots = F.exists("_words", lambda w: w.contains("<n"))
    held = (
        words.select(*key_cols, "_text", _held(F.col("_words")).alias("_words"))
        .where(F.size("_words") >= size)
        .select(*key_cols, "_words", _held(F.when(has_slots, F.split("_text", r"\s+"))).alias("_raw"))
        .select(*key_cols, "_words", "_raw", _held(F.transform("_words", lambda w: F.xxhash64(F.btrim(w, F.lit(_EDGES))))).alias("_hashes"))
    )
    starts = F.sequence(F.lit(1), F.size("_hashes") - (size - 1))
    no_slots = F.array().cast("array<struct<name:boolean,word:string>>")

    def slots(i: Column) -> Column:
        inside = F.arrays_zip(F.slice("_words", i, size).alias("w"), F.slice("_raw", i, size).alias("raw"))
        return F.transform(
            F.filter(inside, lambda x: x["w"].contains("<n")),
            lambda x: F.struct(x["w"].contains("<name>").alias("name"), F.btrim(x["raw"], F.lit(_EDGES)).alias("word")),
        )

    def window(i: Column, found: Column) -> Column:
        return F.struct(F.xxhash64(F.slice("_hashes", i, size)).alias("window"), found.alias("slots"))

    def literal(i: Column) -> Column:
        words = F.transform(F.slice("_raw", i, size), lambda w: F.xxhash64(F.btrim(w, F.lit(_EDGES))))
        return F.xxhash64(words, F.lit("literal"))

    plain = F.transform(starts, lambda i: window(i, no_slots))
    slotted = F.transform(starts, lambda i: window(i, slots(i)).withField("literal", literal(i)))
    plain = F.transform(plain, lambda w: w.withField("literal", F.lit(0).cast("bigint")))
    found = held.select(*key_cols, F.posexplode(F.when(F.col("_raw").isNull(), plain).otherwise(slotted)).alias("at", "w"))
    n_slots = F.size("w.slots")
    bare = n_slots > size - _LEAST_WORDS
    if names:
        found = found.where(F.exists("w.slots", lambda s: s["name"]) & ~bare)
    return found.select(
        *key_cols, "at", F.when(bare, F.col("w.literal")).otherwise(F.col("w.window")).alias("window"),
        F.when(bare, no_slots).otherwise(F.col("w.slots")).alias("slots"), n_slots.alias("n_slots"),
    )


def _window_hashes(rows: DataFrame, key: str, text_col: str, size: int) -> DataFrame:
    """``(key, window)`` of all windows that :func:`template_windows` can give for either template, without their slots."""
    text = F.col(text_col)
    kinds = [
        (rows.where(text.isNotNull()), template(text, False), []),
        (rows.where(text.rlike(NAME)), template(text, True), []),
        (rows.where(text.rlike(_NUMBERS)), F.lower(text), [F.lit("literal")]),
    ]
    found = []
    for some, shaped, salt in kinds:
        words = some.select(key, _held(F.split(shaped, r"\s+")).alias("_words")).where(F.size("_words") >= size)
        hashes = words.select(key, _held(F.transform("_words", lambda w: F.xxhash64(F.btrim(w, F.lit(_EDGES))))).alias("_hashes"))
        each = hashes.select(key, "_hashes", F.explode(F.sequence(F.lit(0), F.size("_hashes") - size)).alias("_at"))
        # Hashing the elements one after the other gives the hash of their array.
        found.append(each.select(key, F.xxhash64(*[F.get("_hashes", F.col("_at") + i) for i in range(size)], *salt).alias("window")))
    return found[0].unionByName(found[1]).unionByName(found[2])


def _both_templates(rows: DataFrame, key: str, text_col: str, size: int) -> DataFrame:
    return template_windows(rows, [key], text_col, size, False).unionByName(template_windows(rows, [key], text_col, size, True))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    size: int = 5,
    least_share: float = 0.8,
) -> DataFrame:
    """Pairs of document and benchmark item where the document holds the item's text or a variant of it.

    Both sides are turned into templates and cut into windows of ``size``
    words, which are joined by hash.  One template keeps names, so that copies
    in any case match; the other has slots for them.  Within one copy, a name
    of the item must always become the same name: windows with a name that
    does not are left out, unless all their words are the item's.  Numbers and
    units may change in each place on their own.

    A pair is returned when at least ``least_share`` of the item's windows are
    in the document, or 13 running words of the item: the two ids, ``share``,
    and ``changed``, whether slot values differ from the item's.

    NULL texts and items with fewer than ``size`` words match nothing.  Rows
    that repeat an id count as one document.  Other columns are ignored.
    """
    items = _both_templates(
        benchmark.select(F.col(item_col).alias("item"), F.col(item_text_col).alias("item_text")), "item", "item_text", size
    )
    # Changed copies cannot match windows that are almost all slots, so the share leaves those out, unless most are.
    full = F.max("n_slots").over(Window.partitionBy("item", "at"))
    items = items.withColumn("counts", full <= size - _LEAST_WORDS).drop("n_slots")
    items = stored(items.withColumnsRenamed({"at": "item_at", "slots": "item_slots"}), "benchmark-windows")
    total = items.groupBy("item").agg(
        F.countDistinct("item_at").alias("all"), F.countDistinct(F.when(F.col("counts"), F.col("item_at"))).alias("some")
    ).select("item", F.when(2 * F.col("some") < F.col("all"), F.col("all")).alias("all"), "some")
    sides = items.join(total, "item").select(
        "item", "item_at", "window", "item_slots", F.coalesce("all", "some").alias("windows"),
        (F.col("counts") | F.col("all").isNotNull()).alias("counts"),
    )
    wanted = items.select("window").distinct()
    if items.count() <= _BROADCAST_WINDOWS:
        sides, wanted = F.broadcast(sides), F.broadcast(wanted)
    docs = docs.select(F.col(id_col).alias("doc"), F.col(text_col).alias("doc_text"))
    # Slots are only looked at in documents that share a window with an item.
    sharing = stored(_window_hashes(docs, "doc", "doc_text", size).join(wanted, "window", "left_semi").select("doc").distinct(), "sharing")
    found = stored(
        _both_templates(docs.join(sharing.hint("merge"), "doc", "left_semi"), "doc", "doc_text", size)
        .drop("n_slots")
        .join(sides, "window")
        .select(
            "doc", "item", "item_at", "windows", "counts", (F.col("at") - F.col("item_at")).alias("shift"), "slots", "item_slots",
            (F.col("slots") != F.col("item_slots")).alias("changed"),
        ),
        "benchmark-matches",
    )
    copy = ["doc", "item", "shift"]
    uneven = (
        found.where(F.exists("slots", lambda s: s["name"]))
        .select(*copy, F.explode(F.arrays_zip("item_slots", "slots")).alias("s"))
        .where("s.item_slots.name")
        .groupBy(*copy, F.col("s.item_slots.word").alias("name"))
        .agg(F.min("s.slots.word").alias("low"), F.max("s.slots.word").alias("high"))
        .where("low <> high")
        .groupBy(*copy)
        .agg(F.collect_list("name").alias("uneven"))
    )
    names = F.transform(F.filter("item_slots", lambda s: s["name"]), lambda s: s["word"])
    held = (
        found.join(uneven, copy, "left")
        .where(~F.col("changed") | F.col("uneven").isNull() | ~F.arrays_overlap(names, "uneven"))
        .groupBy(*copy, "windows", "counts", "item_at")
        .agg(F.min("changed").alias("changed"))
    )
    # Neighbouring windows of one copy have the same difference of place and rank.
    rank = F.row_number().over(Window.partitionBy(*copy).orderBy("item_at"))
    runs = (
        held.withColumn("run", F.col("item_at") - rank)
        .groupBy(*copy, "run").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("doc", "item").agg((F.max("n") + (size - 1)).alias("words"))
    )
    return (
        held.groupBy("doc", "item", "windows", "counts", "item_at")
        .agg(F.min("changed").alias("changed"))
        .groupBy("doc", "item", "windows")
        .agg(F.count_if("counts").alias("n"), F.max("changed").alias("changed"))
        .join(runs, ["doc", "item"])
        .where((F.col("n") >= least_share * F.col("windows")) | (F.col("words") >= _RUN_WORDS))
        .select(F.col("doc").alias(id_col), F.col("item").alias(item_col), (F.col("n") / F.col("windows")).alias("share"), "changed")
    )


def drop_leaked(docs: DataFrame, leaks: DataFrame, *, id_col: str = "doc_id") -> DataFrame:
    """The documents that are in no row of ``leaks``.  Rows without an id stay."""
    return docs.join(leaks.select(id_col).distinct(), id_col, "left_anti").select(*docs.columns)
