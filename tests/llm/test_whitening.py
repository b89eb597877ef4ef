"""Whitened vectors against exact fractions and numpy, on small rows made up for the test."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest

from plinth.llm.queries import whitened_embeddings
from plinth.llm.whitening import covariance, whiten
from plinth.session import read_table
from support import folder


def check(found, rows, components=4, scale=256):
    """Compare with a covariance that is built entry by entry from exact fractions."""
    usable = {i: tuple(math.floor(scale * float(v)) for v in x) for i, x in rows
              if x is not None and all(v is not None and math.isfinite(v) for v in x)}
    points = sorted(set(usable.values()))
    n, d = len(points), len(points[0])
    sums = [sum(p[k] for p in points) for k in range(d)]
    off = [[Fraction(p[k]) - Fraction(sums[k], n) for k in range(d)] for p in points]
    matrix = np.array([[float(sum(o[i] * o[j] for o in off) / n) for j in range(d)] for i in range(d)])
    values = np.linalg.eigvalsh(matrix)[::-1]
    assert len(found) == components * len(usable)
    done = {}
    for r in found:
        x = usable[r["vec_id"]]
        assert r["n"] == n and r["deviation"] == sum((n * a - s) ** 2 for a, s in zip(x, sums))
        assert r["explained"] == pytest.approx(values[r["component"] - 1] / values.sum(), rel=1e-9)
        assert r["identity_error"] < 1e-9
        done.setdefault(x, {})[r["component"]] = r["whitened"]
    white = np.array([[done[p][c + 1] for c in range(components)] for p in points])
    assert np.abs(white.T @ white / n - np.eye(components)).max() < 1e-9
    # Back on the axes of the vectors, the components are eigenvectors of the covariance.
    axes = np.linalg.lstsq(np.array(off, dtype=float), white, rcond=None)[0] * np.sqrt(values[:components])
    assert np.abs(matrix @ axes - axes * values[:components]).max() < 1e-6 * values[0]


def test_small_vectors_with_copies_and_unusable_rows(spark):
    draw = np.random.default_rng(3)
    base = draw.normal(size=(40, 6)) @ np.diag([5, 3, 2, 1, 0.5, 0.2]) + 7
    rows = [(i, [float(v) for v in base[i % 40]]) for i in range(90)]
    rows += [(100, None), (101, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (102, [float("nan")] * 6), (103, [float("-inf")] * 6)]
    vectors = spark.createDataFrame([(*r, "x", "x") for r in rows], "vec_id bigint, embedding array<double>, x string, component string")
    check(whiten(vectors).collect(), rows)


def test_query_over_embeddings(spark):
    rows = [(r["vec_id"], r["embedding"]) for r in read_table(spark, folder("sf0.001"), "embeddings").collect()]
    check(whitened_embeddings(spark, folder("sf0.001")).collect(), rows)


def test_covariance_of_large_entries_is_exact(spark):
    rows = [(10**14 + a, -(10**14) + b) for a, b in [(0, 0), (1, 1), (2, 5), (3, 3)]]
    points = spark.createDataFrame([(list(r),) for r in rows], "x array<bigint>")
    sums, found = covariance(points, 4, 2)
    assert sums == [sum(c) for c in zip(*rows)]
    assert found.tolist() == [[1.25, 1.625], [1.625, 3.6875]]


def test_rows_that_do_not_vary_and_empty_tables(spark):
    schema = "vec_id bigint, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).collect() == []
    assert whiten(spark.createDataFrame([(1, None), (2, [])], schema)).collect() == []
    same = whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [1.0])], schema)).collect()
    assert {(r["vec_id"], r["component"], r["n"], r["deviation"], r["whitened"], r["explained"]) for r in same} == {
        (i, c, 1, 0, None, 0.0) for i in (1, 2) for c in (1, 2)
    }
