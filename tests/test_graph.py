"""Co-production components and rank agree with brute-force versions."""

from __future__ import annotations

import numpy as np

from cinelake import jobs
from cinelake.operators.components import connected_components


def _graph(spark, folder):
    silver = jobs.silver_of(spark, folder)
    nodes, edges = set(), {}
    for r in silver.select("production_countries").collect():
        names = sorted({c for c in (r.production_countries or []) if c})
        nodes.update(names)
        for i, a in enumerate(names):
            for b in names[i + 1:]:
                edges[(a, b)] = edges.get((a, b), 0) + 1
    return sorted(nodes), edges


def test_components_match_union_find(spark, sf001):
    nodes, edges = _graph(spark, sf001)
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups: dict[str, list[str]] = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    expected = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = {r.country: (r.component, r.size)
           for r in jobs.coproduction_components(spark, sf001).collect()}
    assert got == expected


def test_rank_solves_the_random_walk(spark, sf001):
    nodes, edges = _graph(spark, sf001)
    idx = {n: i for i, n in enumerate(nodes)}
    n, d = len(nodes), 0.85
    w = np.zeros((n, n))
    for (a, b), c in edges.items():
        w[idx[a], idx[b]] += c
        w[idx[b], idx[a]] += c
    out = w.sum(axis=1)
    m = np.zeros((n, n))
    for j in range(n):
        m[:, j] = w[j] / out[j] if out[j] > 0 else 1.0 / n
    r = np.linalg.solve(np.eye(n) - d * m, np.full(n, (1 - d) / n))
    r = r / r.sum()
    got = {x.country: x.rank for x in jobs.coproduction_country_rank(spark, sf001).collect()}
    assert set(got) == set(nodes)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for name, i in idx.items():
        assert abs(got[name] - r[i]) < 1e-9


def test_long_chains_rings_and_lone_nodes_get_whole_components(spark):
    chain = [(i, i + 1) for i in range(300)]
    shuffled = [(1000 + (i * 7) % 53, 1000 + ((i + 1) * 7) % 53) for i in range(53)]
    edges = spark.createDataFrame([*chain, *shuffled, (5, 5), (4, 5), (None, 2)], "a long, b long")
    nodes = spark.createDataFrame([(i,) for i in [*range(301), *range(1000, 1053), 9999]],
                                  "node long")
    got = {r.node: r.label for r in connected_components(nodes, edges).collect()}
    assert got == ({i: 0 for i in range(301)} | {i: 1000 for i in range(1000, 1053)}
                   | {9999: 9999})
    assert connected_components(nodes, edges.limit(0)).filter("node != label").count() == 0
