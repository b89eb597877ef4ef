"""Groups of linked texts from buckets of candidates, without comparing all texts of a bucket.

Candidates are held against each other by parity sketches first.  A parity
sketch is a row of bits in which every shingle flips one.  What two sets share
cancels out, so their sketches differ in no more bits than the sets do in
shingles.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plinth.llm.shingles import alike
from plinth.llm.tables import stored
from plinth.operators.components import connected_components
from plinth.operators.skew import join_spread

#: 64-bit words of a parity sketch.
WORDS = 16
#: Sets of fewer shingles are sketched whole; each level above halves the share of the hashes that is.
#: Only shingles that two sets do not share show in their sketches, so a set may well have more than there are bits.
_WHOLE = 2048
_U = np.uint64


def parity_level(n: int) -> int:
    """How often the share of the hashes that a set of ``n`` shingles is sketched by is halved."""
    return max(0, int(n).bit_length() - (_WHOLE - 1).bit_length())


def parity_words(hashes: np.ndarray) -> np.ndarray:
    """The parity sketch of sorted shingle hashes; each word covers a run of hashes."""
    level, words = _U(parity_level(len(hashes))), np.zeros(WORDS, np.uint64)
    used = hashes[: np.searchsorted(hashes >> (_U(63) - level), _U(2))]
    np.bitwise_xor.at(words, ((used << level) >> _U(60)).astype(np.int64), _U(1) << (used & _U(63)))
    return words.view(np.int64)


def may_link(a: str, b: str, percent: int) -> Column:
    """Whether the sketches of two sets, structs of ``n_shingles``, ``level`` and ``words``, allow a likeness of ``percent``.

    No link is lost between sets that are sketched whole.  Of larger ones a part is seen; the
    bound leaves room for chance, so that fewer than one in a hundred million links is lost.
    """
    get = lambda s, i: F.get(f"{s}.words", F.lit(i))
    total = lambda parts: sum((F.bit_count(p) for p in parts[1:]), F.bit_count(parts[0]))
    same = total([get(a, i).bitwiseXOR(get(b, i)) for i in range(WORDS)])
    # The set with the lower level has two words of the other in each of its own.
    halves = lambda s, t: total([get(s, i).bitwiseXOR(get(t, 2 * i)).bitwiseXOR(get(t, 2 * i + 1)) for i in range(WORDS // 2)])
    low, high = F.col(f"{a}.level"), F.col(f"{b}.level")
    apart = F.when(low == high, same).when(low < high, halves(a, b)).otherwise(halves(b, a))
    sizes = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    level = F.greatest(low, high)
    expected = (sizes[0] + sizes[1]) * ((100 - percent) / (100 + percent)) / F.pow(F.lit(2.0), level)
    # Shingles that fall on one bit cancel out in twos, so fewer bits than shingles differ.
    bits = F.when(low == high, 64.0 * WORDS).otherwise(32.0 * WORDS)
    odd = (1 - F.exp(-2 * expected / bits)) / 2
    most = F.when(level == 0, expected + 1e-6).otherwise(bits * odd + 6.5 * F.sqrt(bits * odd * (1 - odd)) + 8)
    return (100 * F.least(*sizes) >= percent * F.greatest(*sizes)) & (apart <= most)


def equal_sets(sketched: DataFrame) -> DataFrame:
    """``(id, set_id)``: the smallest id with the same ``digest``, for rows that have shingles."""
    filled = sketched.where("n_shingles > 0").select("id", "digest")
    firsts = filled.groupBy("digest").agg(F.min("id").alias("set_id"))
    return stored(join_spread(filled, firsts, ["digest"], spread_by=F.col("id"), parts=8).select("id", "set_id"), "equal-sets")


def linked_groups(sketched: DataFrame, texts: DataFrame, *, size: int, percent: int) -> DataFrame:
    """``(id, n_shingles, component_id)`` for every row of the stored table ``sketched``.

    ``sketched`` has ``id``, ``n_shingles``, ``digest`` of the shingle set, parity sketch ``words`` and
    bucket ``keys``; ``texts`` has ``id`` and ``text``.  Two texts that share a
    bucket are linked when they share ``percent`` percent of their
    ``size``-word shingles, counted on whole sets.  Equal sets are reduced to one first.

    Every member of a bucket is compared with its hub, the one that shares most
    buckets with others: of an original and its edited copies, that is the
    original.  Members that are still apart from the largest group of their
    bucket are then compared with all others in it.  Only pairs that their
    sketches allow leave these joins.
    """
    members = equal_sets(sketched)
    firsts = members.where("id = set_id").select("id").distinct()
    keys = sketched.join(firsts.hint("merge"), "id", "left_semi").select("id", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("id").alias("low"), F.max("id").alias("high"), F.count(F.lit(1)).alias("n"))
    buckets = join_spread(keys, shared.where("low <> high").select("key", "n"), ["key"], spread_by=F.col("id"), parts=4)
    buckets = stored(buckets, "shared-buckets")
    shares = buckets.groupBy("id").agg(F.sum("n").alias("shares"))
    # The ids grow with the corpus, so they are never sent to every executor.
    chosen = stored(sketched.join(shares.hint("merge"), "id").select(
        "id", "shares", F.struct("n_shingles", F.lit(0).alias("level"), "words").alias("set")
    ).withColumn("set", F.col("set").withField("level", _level(F.col("set.n_shingles")))).dropDuplicates(["id"]), "candidate-sets")
    texts = stored(texts.join(shares.select("id").hint("merge"), "id", "left_semi").dropDuplicates(["id"]), "candidate-texts")

    def linked(pairs: DataFrame) -> DataFrame:
        for end in ("src", "dst"):
            pairs = pairs.join(texts.withColumnsRenamed({"id": end, "text": f"{end}_text"}).hint("merge"), end)
        return stored(pairs.where(alike(F.col("src_text"), F.col("dst_text"), size, percent)).select("src", "dst"), "links")

    ranked = buckets.select("id", "key").join(chosen.select("id", "shares").hint("merge"), "id")
    hubs = ranked.groupBy("key").agg(F.max_by("id", "shares").alias("dst"))
    pairs = join_spread(buckets, hubs, ["key"], spread_by=F.col("id"), parts=4).where("id <> dst").select(F.col("id").alias("src"), "dst").distinct()
    for end in ("src", "dst"):
        pairs = pairs.join(chosen.select(F.col("id").alias(end), F.col("set").alias(f"{end}_set")).hint("merge"), end)
    links = linked(pairs.where(may_link("src_set", "dst_set", percent)).select("src", "dst"))
    groups = stored(connected_components(links.select(F.col("src").alias("id")), links), "groups")

    found = linked(_apart(buckets.select("id", "key"), groups, chosen.select("id", "set"), percent))
    known = groups.where("id <> component").select(F.col("id").alias("src"), F.col("component").alias("dst"))
    groups = connected_components(groups.select("id"), known.unionByName(found)).where("id <> component")
    placed = join_spread(members, groups.withColumnRenamed("id", "set_id"), ["set_id"], spread_by=F.col("id"), how="left", parts=8)
    placed = placed.select("id", F.coalesce("component", "set_id").alias("component_id")).dropDuplicates(["id"])
    return sketched.select("id", "n_shingles").join(placed, "id", "left").select(
        "id", "n_shingles", F.coalesce("component_id", "id").alias("component_id")
    )


def _level(n: Column) -> Column:
    """:func:`parity_level` as a column."""
    return F.greatest(F.lit(0), F.length(F.bin(n)) - (_WHOLE - 1).bit_length())


def _apart(buckets: DataFrame, groups: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs from one bucket but different groups that may be linked.

    Of two members in different groups, at least one is outside the bucket's
    largest group, so only those outside it are held against all.
    """
    placed = buckets.join(groups.hint("merge"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    counts = placed.groupBy("key", "component").count()
    mixed = counts.groupBy("key").agg(F.max_by("component", "count").alias("largest"), F.count(F.lit(1)).alias("groups"))
    open_ = join_spread(placed, mixed.where("groups > 1").drop("groups"), ["key"], spread_by=F.col("id"), parts=4)
    open_ = stored(open_.join(sets.hint("merge"), "id"), "mixed-buckets")
    others = open_.where("component <> largest").select(
        "key", F.col("id").alias("other"), F.col("component").alias("other_component"), F.col("set").alias("other_set")
    )
    return (
        join_spread(open_, others, ["key"], spread_by=F.col("id"), parts=2)
        .where((F.col("component") != F.col("other_component")) & may_link("set", "other_set", percent))
        .select(F.greatest("id", "other").alias("src"), F.least("id", "other").alias("dst"))
        .distinct()
    )
