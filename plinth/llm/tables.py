"""Shared steps: durable intermediate tables and distributed ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plinth.session import scratch_path


def stored(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` under ``spark.checkpoint.dir`` and read them back.

    The table cuts the lineage: a lost executor costs a re-read, not a
    recomputation, and values such as generated row ids stay what they were.
    Each call makes a fresh folder, which can be removed once the results that
    depend on it are saved.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, label)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def rank_in_groups(rows: DataFrame, groups: Sequence[str], order: str, ties: Sequence[str], name: str) -> DataFrame:
    """Number the rows of every group from 0 by the hash column ``order``, without gaps.

    A group is cut into slices of its hash range, ranked within each slice and
    shifted by the number of rows in the slices before, so that no task holds
    a whole group.  NULL is a group key like any other.  ``rows`` is read
    twice and should be a stored table.
    """
    cut = rows.withColumn("_slice", F.shiftrightunsigned(F.col(order), 52))
    keys = [*groups, "_slice"]
    within = Window.partitionBy(*keys).orderBy(order, *ties)
    before = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        cut.groupBy(*keys)
        .count()
        .select(*[F.col(k).alias(f"_of_{k}") for k in keys], F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start"))
    )
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in keys]
    return (
        cut.withColumn("_at", F.row_number().over(within) - 1)
        .join(starts, same)
        .withColumn(name, F.col("_start") + F.col("_at"))
        .select(*rows.columns, name)
    )
