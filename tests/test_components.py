"""Connected components against a union-find, on shapes that stress convergence."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from plinth.operators.components import ComponentsDidNotConverge, connected_components


def union_find(vertices, edges):
    parent = {v: v for v in vertices}
    for a, b in edges:
        parent.setdefault(a, a)
        parent.setdefault(b, b)

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in parent}


def run(spark, vertices, edges, algorithm="star", max_rounds=64):
    v = spark.createDataFrame([(x,) for x in vertices], "id string")
    e = spark.createDataFrame(edges, "src string, dst string")
    got = connected_components(v, e, algorithm=algorithm, max_rounds=max_rounds).collect()
    return {r.id: r.component for r in got}


def names(n):
    return [f"v{i:05d}" for i in range(n)]


@pytest.mark.parametrize("algorithm", ["star", "propagation"])
def test_shapes(spark, algorithm):
    vs = names(60)
    chain = [(vs[i], vs[i + 1]) for i in range(29)]
    hub = [(vs[40], vs[i]) for i in range(30, 40)] + [(vs[i], vs[40]) for i in range(41, 50)]
    extra = [(vs[55], vs[55]), ("Aa", "BB"), ("z-missing", vs[0]), (vs[50], None)]
    edges = chain + hub + extra
    want = union_find(vs, [e for e in edges if e[1] is not None])
    assert run(spark, vs, edges, algorithm) == want


def test_long_chain_in_reverse_order(spark):
    vs = names(200)
    edges = [(vs[i + 1], vs[i]) for i in range(199)][::-1]
    assert set(run(spark, vs, edges).values()) == {vs[0]}


def test_iteration_cap_raises(spark):
    vs = names(64)
    edges = [(vs[i], vs[i + 1]) for i in range(63)]
    with pytest.raises(ComponentsDidNotConverge):
        run(spark, vs, edges, algorithm="propagation", max_rounds=3)


def test_empty_graph(spark):
    assert run(spark, ["a", "b"], []) == {"a": "a", "b": "b"}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 30), st.integers(0, 30)), max_size=40))
def test_random_graphs_match_union_find(spark, pairs):
    vs = names(31)
    edges = [(vs[a], vs[b]) for a, b in pairs]
    assert run(spark, vs, edges) == union_find(vs, edges)


def test_account_clusters_match_union_find(spark):
    import pandas as pd

    from support import folder
    from plinth.plans import accounts

    lg = pd.read_parquet(f"{folder()}/logins.parquet").dropna(subset=["ip", "person_id"])
    pairs = lg[["ip", "person_id"]].drop_duplicates()
    sizes = pairs.groupby("ip")["person_id"].nunique()
    kept = pairs[pairs.ip.isin(sizes[sizes <= 50].index)]
    persons = sorted(int(p) for p in kept.person_id.unique())
    edges = []
    for _, group in kept.groupby("ip"):
        ids = sorted(int(p) for p in group.person_id)
        edges += [(ids[0], other) for other in ids[1:]]
    roots = union_find(persons, edges)
    want_size = pd.Series(roots).value_counts()
    got = {r.person_id: (r.cluster_id, r.cluster_size) for r in accounts.multi_account_clusters(spark, folder()).collect()}
    assert set(got) == set(persons)
    assert all(got[p] == (roots[p], int(want_size[roots[p]])) for p in persons)
