"""A mix of sources at target weights, filled to the word by fitting document lengths to budgets."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plinth.llm.tables import rank_in_groups, stored
from plinth.operators.skew import join_spread

MAX_REPEATS = 3
#: Words of a source's budget that are left to the exact search; its table of sums has as many bits.
_EXACT_WORDS = 32_768


def word_count(text: Column) -> Column:
    """Runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, *, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to one row per source with ``name``, ``weight`` and ``source_size``.

    The targets share the size of the whole corpus by weight.  None is above
    ``max_repeats`` times its source's size; what is over goes to the other
    sources by weight.  So all sources below their limit get the same words
    per unit of weight.  With the sources in the order in which they reach their
    limit, this level rises with every source that is set to its limit rightly
    and falls after, so it is the highest one.
    """
    limit = F.lit(max_repeats) * F.col("source_size")
    by_level = Window.orderBy(limit / F.col("weight"), F.col("name").isNull(), "name")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    every = Window.partitionBy()
    level = (F.sum("source_size").over(every) - F.coalesce(F.sum(limit).over(before), F.lit(0))) / F.sum("weight").over(onward)
    return (
        sizes.withColumn("_level", level)
        .withColumn("_open", F.max("_level").over(every))
        .withColumn("target", F.least(limit.cast("double"), F.col("_open") * F.col("weight")))
        .drop("_level", "_open")
    )


def fit_lengths(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many documents of each length to take so that their words come as near below ``budget`` as can be.

    Every length first gives its share, rounded down, so that the mix keeps
    the source's lengths.  Longer documents then fill what is left but for the
    last words, for which a bounded knapsack over the remaining documents is
    solved exactly.
    """
    lengths, counts = np.asarray(lengths, np.int64), np.asarray(counts, np.int64)
    total = int((lengths * counts).sum())
    if budget <= 0 or total == 0:
        return np.zeros(len(lengths), np.int64)
    if budget >= total:
        return counts.copy()
    taken = np.array([int(c) * budget // total for c in counts], np.int64)
    left = budget - int((lengths * taken).sum())
    for i in np.argsort(-lengths, kind="stable"):
        if left <= _EXACT_WORDS:
            break
        if lengths[i] > 0:
            more = min(int(counts[i] - taken[i]), (left - _EXACT_WORDS // 2) // int(lengths[i]))
            taken[i] += max(more, 0)
            left -= max(more, 0) * int(lengths[i])
    # Bit s of ``reached`` is set when some documents add up to s words.
    reached, limit, steps = 1, (1 << (left + 1)) - 1, []
    for i in np.argsort(-lengths, kind="stable"):
        length, free, bundle = int(lengths[i]), int(counts[i] - taken[i]), 1
        if not 0 < length <= left:
            continue
        free = min(free, left // length)
        while free > 0 and not reached >> left & 1:
            bundle = min(bundle, free)
            steps.append((i, bundle, reached))
            reached |= reached << bundle * length & limit
            free, bundle = free - bundle, bundle * 2
    at = reached.bit_length() - 1
    for i, bundle, before in reversed(steps):
        if not before >> at & 1:
            taken[i] += bundle
            at -= bundle * int(lengths[i])
    return taken


def mix_sources(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[int, ...] = (1, 2, 3),
    max_repeats: int = MAX_REPEATS,
    seed: int = 7,
) -> DataFrame:
    """How often each document enters the mix, so that every source gets its share of the words.

    Sources in code point order, NULL last, take the weights in turn.  Returns
    per row: the id, ``size`` in words, ``source_size``, ``target`` (words of
    its source in the mix) and ``repeats`` (0 to ``max_repeats``).  A source
    is repeated whole as often as its target allows; for the rest, documents
    are counted by exact length, the counts are fitted to the budget, and that
    many of each length are drawn by a seeded hash of the id.  The draw is the
    same in every run.  NULL and empty texts have no words, and are drawn only
    with a source that is repeated whole.
    """
    name = F.col(source_col).cast("string")
    sized = stored(
        docs.select(
            F.col(id_col).alias("id"), word_count(F.col(text_col)).alias("size"),
            # Joins do not match NULL, so the key marks it.
            F.when(name.isNull(), "-").otherwise(F.concat(F.lit("="), name)).alias("key"),
            F.xxhash64(F.col(id_col), F.lit(seed)).alias("order"),
        ),
        "mix-sizes",
    )
    lengths = stored(sized.groupBy("key", "size").agg(F.count(F.lit(1)).alias("n")), "mix-lengths")
    sources = lengths.groupBy("key").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")).withColumn(
        "name", F.when(F.col("key") != "-", F.substring("key", 2, 2**31 - 1))
    )
    place = F.row_number().over(Window.orderBy(F.col("name").isNull(), "name")) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    targets = source_targets(sources.withColumn("weight", weight), max_repeats=max_repeats)

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        size, target = int(rows["source_size"].iloc[0]), float(rows["target"].iloc[0])
        whole = min(max_repeats, int(target // size)) if size else 0
        extra = fit_lengths(rows["size"], rows["n"], round(target - whole * size) if whole < max_repeats else 0)
        return rows[["key", "size", "source_size", "target"]].assign(whole=whole, extra=extra)

    plan = stored(
        lengths.join(targets, "key").groupBy("key").applyInPandas(
            fit, "key string, size bigint, source_size bigint, target double, whole int, extra bigint"
        ),
        "mix-plan",
    )
    ranked = rank_in_groups(sized, ["key", "size"], "order", ["id"], "place")
    return join_spread(ranked, plan, ["key", "size"], spread_by=F.col("order"), parts=8).select(
        F.col("id").alias(id_col), "size", "source_size", "target",
        (F.col("whole") + (F.col("place") < F.col("extra")).cast("int")).alias("repeats"),
    )
