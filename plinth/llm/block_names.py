"""Exact duplicates by naming text blocks with integers, then pairs of names, up to one name a document."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plinth.llm.tables import rank_in_groups, stored
from plinth.operators.skew import join_spread

BLOCK_CHARS = 8192
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and nothing else."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _UPPER.lower()))


def _named(parts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace ``keys`` by ``name``, the place of their values among all distinct values in sorted order.

    Names are integers from 0 without gaps; equal values have equal names and
    different values different ones.
    """
    distinct = stored(parts.select(*keys).distinct().withColumn("_order", F.xxhash64(*keys)), "names")
    names = rank_in_groups(distinct, [], "_order", keys, "name").drop("_order")
    return join_spread(parts, names, keys, spread_by=F.col("row"), parts=8).drop(*keys)


def name_texts(texts: DataFrame, *, block_chars: int = BLOCK_CHARS, digests: tuple[int, int] = (42, 4711)) -> DataFrame:
    """Give every row of ``texts`` (``row``, ``text``) an identity that it shares with equal texts only.

    Texts are cut into blocks of ``block_chars`` characters, and the distinct
    blocks are sorted and numbered.  Neighbouring numbers are then paired and
    the distinct pairs numbered in turn, until each text has one number.
    Returns ``row``, ``blocks`` and ``name``: the last two together are the
    identity.  NULL counts as the empty text.

    To keep texts out of the joins, a block travels as two 64-bit hashes with
    the seeds ``digests``.  All distinct blocks are compared first: if two of
    them had the same hashes, an error names the remedy instead of joining them.
    """
    text = F.coalesce("text", F.lit(""))
    blocks = F.when(text == "", F.array(F.lit(""))).otherwise(
        F.regexp_extract_all(text, F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    )
    hashes = [F.xxhash64(F.lit(seed), "block").alias(f"h{i}") for i, seed in enumerate(digests)]
    cut = texts.select("row", F.posexplode(blocks).alias("at", "block"))
    clash = cut.select(*hashes, "block").distinct().groupBy("h0", "h1").count().where("count > 1")
    if not clash.isEmpty():
        raise ValueError("two different blocks have the same hashes; pass other seeds in digests")
    parts = stored(cut.select("row", "at", *hashes), "blocks")
    counts = parts.groupBy("row").agg(F.count(F.lit(1)).alias("blocks"))
    named = stored(_named(parts, ["h0", "h1"]).join(counts, "row"), "named-blocks")
    done = named.where("blocks = 1").select("row", "blocks", "name")
    left = named.where("blocks > 1").withColumn("width", F.col("blocks"))
    while not left.isEmpty():
        # A name without a neighbour is paired with -1.
        pairs = left.groupBy("row", F.floor(F.col("at") / 2).alias("at"), "blocks", F.ceil(F.col("width") / 2).alias("width")).agg(
            F.max(F.when(F.col("at") % 2 == 0, F.col("name"))).alias("first"),
            F.coalesce(F.max(F.when(F.col("at") % 2 == 1, F.col("name"))), F.lit(-1)).alias("second"),
        )
        named = stored(_named(stored(pairs, "pairs"), ["first", "second"]), "named-pairs")
        done = done.unionByName(named.where("width = 1").select("row", "blocks", "name"))
        left = named.where("width > 1")
    return done


def exact_groups(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The group of equal texts of every document, and which document of the group stays.

    Texts are equal when they are identical after lower-casing A to Z.  NULL
    counts as empty.  Returns one row per row of ``docs``: the id, ``keep_id``
    (largest id of the group), ``group_size``, ``kept`` and ``text_sha256`` of
    the lower-cased text.  Of rows that repeat the largest id, one stays.
    """
    # Row ids may differ when the input is read again, so ids and texts are written together.
    rows = stored(
        docs.select(
            F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"),
            lower_ascii(F.coalesce(text_col, F.lit(""))).alias("text"),
        ),
        "lower-texts",
    )
    heads = rows.select("row", "id", F.sha2("text", 256).alias("text_sha256"))
    members = stored(name_texts(rows.select("row", "text"), block_chars=block_chars).join(heads, "row"), "text-names")
    groups = members.groupBy("blocks", "name").agg(
        F.count(F.lit(1)).alias("group_size"), F.max(F.struct("id", "row")).alias("last")
    )
    return join_spread(members, groups, ["blocks", "name"], spread_by=F.col("row"), parts=8).select(
        F.col("id").alias(id_col), F.col("last.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("last.row")).alias("kept"), "text_sha256",
    )
