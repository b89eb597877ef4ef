"""Whitened embeddings: uncorrelated components of equal variance, from exact integer sums."""

from __future__ import annotations

from collections.abc import Iterator
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plinth.llm.tables import stored

#: An entry of this size can be squared and summed over an Arrow batch in 64 bits.
_SMALL = 1 << 23


def grid(vector: Column, scale: int) -> Column:
    """The vector in whole steps of 1 / ``scale``; NULL if it or one of its entries is NULL or not finite."""
    entries = F.transform(vector, lambda v: v.cast("double"))
    bad = F.exists(entries, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return F.when(~bad, F.transform(entries, lambda v: F.floor(v * scale).cast("bigint")))


def _totals(points: DataFrame, centre: list[int], pairs: bool) -> list[int]:
    """Exact sums over all points, less ``centre``.

    Without ``pairs`` the sum of each dimension; with them the sum of squares
    of each dimension i and of each sum of two dimensions i and j > i, in the
    order (0, 0), (0, 1), ...  A task sends one row for each sum.
    """
    d = len(centre)

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(d * (d + 1) // 2 if pairs else d, dtype=object)
        for batch in batches:
            if len(batch) == 0:
                continue
            x = np.stack(batch["x"].to_numpy())
            if np.abs(x).max() >= _SMALL or max(map(abs, centre)) >= _SMALL:
                x = x.astype(object)  # Python's integers, of any size
            x = x - np.array(centre, dtype=x.dtype)
            if pairs:
                found = []
                for i in range(d):
                    both = x[:, i:] + x[:, i : i + 1]
                    both[:, 0] = x[:, i]
                    found.append((both * both).sum(axis=0))
                total += np.concatenate(found).astype(object)
            else:
                total += x.sum(axis=0).astype(object)
        yield pd.DataFrame({"place": np.arange(len(total)), "total": [Decimal(int(t)) for t in total]})

    rows = points.mapInPandas(sums, "place int, total decimal(38,0)").groupBy("place").agg(F.sum("total").alias("total"))
    return [int(r["total"]) for r in rows.orderBy("place").collect()]


def covariance(points: DataFrame, n: int, dimensions: int) -> tuple[list[int], np.ndarray]:
    """Sums and covariance matrix (divisor ``n``) of the integer vectors ``x``.

    Points are centred on the whole part of their mean.  The variances of x_i,
    x_j and x_i + x_j give the covariance of x_i and x_j; all are exact until
    the last division.
    """
    sums = _totals(points, [0] * dimensions, pairs=False)
    centre = [s // n for s in sums]
    rest = [s - n * c for s, c in zip(sums, centre)]
    squares = iter(_totals(points, centre, pairs=True))
    # n^2 times each variance; the rest of the mean is taken off here.
    spread = {
        (i, j): n * next(squares) - (rest[i] if i == j else rest[i] + rest[j]) ** 2
        for i in range(dimensions) for j in range(i, dimensions)
    }
    found = np.empty((dimensions, dimensions))
    for (i, j), both in spread.items():
        found[i, j] = found[j, i] = both / n**2 if i == j else (both - spread[i, i] - spread[j, j]) / (2 * n**2)
    return sums, found


def whiten(
    rows: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding", scale: int = 256, components: int = 4
) -> DataFrame:
    """Project vectors on their first principal components, each scaled to variance 1.

    Entries are taken in whole steps of 1 / ``scale``.  Mean and covariance
    are those of the distinct vectors, so copies don't weigh more.  Left out are
    NULL vectors, those with NULL, NaN or infinite entries, and those of another
    length than most.  Returns for every other row and each component, from 1
    by falling variance: the id, ``n`` (distinct vectors), ``deviation`` (squared distance from the
    mean, times n², NULL beyond 64 bits), ``whitened`` (NULL if the vectors don't vary in that component),
    ``explained`` (share of the whole variance) and ``identity_error``, by which the
    covariance of the results differs from the identity at most.
    """
    names = "component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    usable = rows.select(F.col(id_col), grid(F.col(vector_col), scale).alias("x")).where(F.size("x") > 0)
    points = stored(usable.select("x").distinct(), "distinct-vectors")
    lengths = points.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    if lengths is None:
        return usable.select(id_col, F.from_json(F.lit("{}"), names).alias("w")).select(id_col, "w.*")
    d, n = lengths
    points, usable = points.where(F.size("x") == d), usable.where(F.size("x") == d)
    sums, matrix = covariance(points, n, d)
    values, vectors = np.linalg.eigh(matrix)
    values, vectors = values[::-1][:components], vectors[:, ::-1][:, :components]
    whole = float(np.trace(matrix))
    varies = values > whole * 1e-12
    weights = vectors / np.sqrt(np.where(varies, values, np.inf))

    @F.pandas_udf("deviation bigint, whitened array<double>")
    def project(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            off = np.stack(batch.to_numpy()).astype(object if max(map(abs, sums)) > 1 << 62 else np.int64) * n - np.array(sums)
            centred = off.astype(float)
            fits = (centred**2).sum(axis=1) < 2.0**63 - 2.0**12
            deviation = pd.array((off * off).sum(axis=1).astype(np.int64, copy=False), dtype="Int64")
            deviation[~fits] = pd.NA
            yield pd.DataFrame({"deviation": deviation, "whitened": list(centred / n @ weights)})

    done = points.select(project("x").alias("p")).select(*[F.get("p.whitened", F.lit(i)).alias(f"c{i}") for i in range(len(values))])
    live = np.flatnonzero(varies).tolist()
    error = F.greatest(F.lit(0.0), F.lit(0.0), *[
        F.abs(F.covar_pop(f"c{i}", f"c{j}") - float(i == j)) for i in live for j in live if i <= j
    ])
    identity_error = done.agg(error).first()[0]
    explained = (values / whole).tolist() if whole else [0.0] * len(values)
    return (
        usable.select(id_col, project("x").alias("p"))
        .select(id_col, "p.deviation", F.posexplode("p.whitened").alias("at", "value"))
        .select(
            id_col, (F.col("at") + 1).alias("component"), F.lit(n).cast("bigint").alias("n"), "deviation",
            F.when(F.array_contains(F.array(*map(F.lit, live)).cast("array<int>"), F.col("at")), F.col("value")).alias("whitened"),
            F.get(F.array(*map(F.lit, explained)), "at").alias("explained"), F.lit(identity_error).alias("identity_error"),
        )
    )
