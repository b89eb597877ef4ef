"""Joins that stay balanced when one key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def join_spread(
    many: DataFrame, few: DataFrame, keys: Sequence[str], *, spread_by: Column, how: str = "inner", parts: int = 16
) -> DataFrame:
    """Join ``many`` to ``few`` with the rows of each key dealt over ``parts`` tasks.

    ``few`` holds narrow rows, one per key, and is repeated once per part, so a
    key that holds a large share of ``many`` is never gathered in one task.
    ``spread_by`` tells rows of a key apart, such as a row id.  ``how`` is an
    inner, left or left semi join.  The repeated rows are never broadcast: they
    can be far larger than the estimate for ``few`` lets expect.
    """
    left = many.withColumn("_part", F.pmod(F.xxhash64(spread_by), F.lit(parts)).cast("int"))
    right = few.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return left.join(right.hint("merge"), [*keys, "_part"], how).drop("_part")
