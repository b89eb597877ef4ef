"""Row-to-row operators over a per-key order that stay balanced under key skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def previous_in_key(
    df: DataFrame, key: str, order: list[str], value: str, out: str, slice_by: Column
) -> DataFrame:
    """Add ``out``: ``value`` of the previous row with the same ``key`` in ``order``.

    Each key's rows are cut into slices by ``slice_by`` (a value that grows
    with ``order``, such as the hour of a timestamp): the previous value is
    taken inside each (key, slice), and the first row of a slice is
    completed from the last row of the key's previous non-empty slice.  That
    repair works on one aggregated row per (key, slice), so no step holds
    more than one slice of a key.  Slices are computed from the data alone,
    so every branch of the plan sees the same ones.
    """
    sliced = df.withColumn("_slice", slice_by)
    within = Window.partitionBy(key, "_slice").orderBy(*order)
    local = sliced.select(
        "*",
        F.lag(value).over(within).alias("_pval"),
        F.row_number().over(within).alias("_rn"),
    )
    lasts = sliced.groupBy(key, "_slice").agg(F.max_by(F.col(value), F.struct(*order)).alias("_last"))
    boundary = lasts.select(
        F.col(key).alias("_bkey"),
        F.col("_slice").alias("_bslice"),
        F.lag("_last").over(Window.partitionBy(key).orderBy("_slice")).alias("_bval"),
    )
    firsts = local.where(F.col("_rn") == 1)
    joined = firsts.join(
        boundary, F.col(key).eqNullSafe(F.col("_bkey")) & (F.col("_slice") == F.col("_bslice")), "left"
    ).withColumn(out, F.col("_bval"))
    rest = local.where(F.col("_rn") > 1).withColumn(out, F.col("_pval"))
    cols = [*df.columns, out]
    return joined.select(*cols).unionByName(rest.select(*cols))


def running_sum(df: DataFrame, keys: list[str], order: str, value: str, out: str, slice_by: Column) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows up to and including this one.

    ``order`` tells the rows of a key apart.  As in :func:`previous_in_key`,
    rows are summed within slices; the sum of all slices before comes from one
    aggregated row per (key, slice).
    """
    sliced = df.withColumn("_slice", slice_by)
    so_far = Window.partitionBy(*keys, "_slice").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sliced.groupBy(*keys, "_slice").agg(F.sum(value).alias("_sum")).select(
        *[F.col(k).alias(f"_of_{k}") for k in [*keys, "_slice"]], F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_start")
    )
    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in [*keys, "_slice"]]
    return (
        sliced.withColumn("_within", F.sum(value).over(so_far))
        .join(starts, same)
        .select(*df.columns, (F.col("_start") + F.col("_within")).alias(out))
    )
