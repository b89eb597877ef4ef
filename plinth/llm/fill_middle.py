"""Fill-in-the-middle documents: the middle goes to the end, so that a model learns to fill gaps."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
_SPACE = r"\x20\x09-\x0D"
#: A unit is a word with the white space before it, or white space at the end of the text.  The group keeps every repetition.
_UNITS = regex.compile(rf"((?>[{_SPACE}]*+[^{_SPACE}]++|[{_SPACE}]++))*+")


def _cuts(text: Column, first: Column, second: Column) -> Column:
    """Number of units, and the two places, in code points, that the draws cut a text at."""

    @F.pandas_udf("n bigint, start int, stop int")
    def cuts(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        for texts, firsts, seconds in batches:
            rows = []
            for one, a, b in zip(texts, firsts, seconds):
                ends = _UNITS.fullmatch(one).ends(1)
                n = len(ends)
                rows.append((n, *(ends[k - 1] if k else 0 for k in sorted((a % (n + 1), b % (n + 1))))))
            yield pd.DataFrame(rows, columns=["n", "start", "stop"])

    return cuts(text, first, second)


def _draw(id_col: str, seed: int, i: int) -> Column:
    """The ``i``-th random number below 2^32 of a row, from its id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))).cast("binary"), 256)
    return F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("bigint")


def fill_in_middle(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", seed: int = 42, percent: int = 50, suffix_first: int = 80
) -> DataFrame:
    """Move the middle of about ``percent`` percent of the documents behind their ends.

    Two draws from the id cut a text into prefix, middle and suffix between
    words, each of which may be empty.  The ``form`` is ``psm`` (prefix,
    suffix, middle), ``spm`` (suffix, prefix, middle; ``suffix_first`` percent
    of the moved ones), or ``plain`` for a text that stays as it is: one that
    was not drawn, is NULL or empty, or holds one of the marks itself.
    Returns for every row its id, ``n`` (units), ``form``, ``prefix_chars`` and
    ``middle_chars`` (NULL if plain) and ``output``.  Rows that repeat an id
    draw the same numbers.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    cut = docs.select(
        F.col(id_col), text.alias("_text"), _cuts(text, _draw(id_col, seed, 0), _draw(id_col, seed, 1)).alias("_cut")
    ).select(id_col, "_text", "_cut.*")
    plain = (F.col("_text") == "") | (_draw(id_col, seed, 2) % 100 >= percent)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        plain = plain | F.contains("_text", F.lit(mark))
    form = F.when(plain, "plain").when(_draw(id_col, seed, 3) % 100 < suffix_first, "spm").otherwise("psm")
    prefix = F.concat(F.lit(PREFIX), F.substr("_text", F.lit(1), F.col("start")))
    middle = F.concat(F.lit(MIDDLE), F.substr("_text", F.col("start") + 1, F.col("stop") - F.col("start")))
    suffix = F.concat(F.lit(SUFFIX), F.substr("_text", F.col("stop") + 1))
    moved = F.col("form") != "plain"
    return cut.withColumn("form", form).select(
        id_col, "n", "form",
        F.when(moved, F.col("start")).cast("bigint").alias("prefix_chars"),
        F.when(moved, F.col("stop") - F.col("start")).cast("bigint").alias("middle_chars"),
        F.when(F.col("form") == "psm", F.concat(prefix, suffix, middle))
        .when(F.col("form") == "spm", F.concat(suffix, prefix, middle))
        .otherwise(F.col("_text")).alias("output"),
    )


def restore(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")
    at = lambda i: F.get(parts, F.lit(i))
    return F.when(form == "psm", F.concat(at(1), at(3), at(2))).when(form == "spm", F.concat(at(2), at(3), at(1))).otherwise(output)
