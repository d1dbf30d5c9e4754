from collections import Counter, defaultdict

import duckdb
import numpy as np
import pytest

from cinescope.operators import graph


def adjacency(source):
    rows = duckdb.sql(f"SELECT DISTINCT tconst, nconst FROM read_parquet('{source}/title_principals.parquet') "
                      f"WHERE category IN ('actor', 'actress')").fetchall()
    casts = defaultdict(set)
    for t, n in rows:
        casts[t].add(n)
    adj = defaultdict(set)
    actors = set()
    for members in casts.values():
        actors |= members
        for a in members:
            for b in members:
                if a != b:
                    adj[a].add(b)
    return adj, actors


@pytest.fixture(scope="module")
def graph_sf001(sf001):
    return adjacency(sf001)


def test_pagerank_of_loosely_joined_groups_takes_few_rounds(spark, monkeypatch):
    from cinescope.operators import graph
    # Made-up graph: two groups of twelve with a single link between them, where ranks even out slowly.
    groups = [[f"{name}{i:02d}" for i in range(12)] for name in "ab"]
    edges = [(x, y) for group in groups for x in group for y in group if x < y] + [("a00", "b00")]
    rounds, stored = [], graph._stored

    def counted(df, folder, name):
        rounds.append(name)
        return stored(df, folder, name)
    monkeypatch.setattr(graph, "_stored", counted)
    got = {r.vertex: r.rank for r in graph.pagerank(spark.createDataFrame(edges, "src string, dst string")).collect()}
    near = defaultdict(set)
    for x, y in edges:
        near[x].add(y)
        near[y].add(x)
    for v, around in near.items():
        assert got[v] == pytest.approx(0.15 / 24 + 0.85 * sum(got[u] / len(near[u]) for u in around), rel=1e-5)
    assert 1 <= sum(name.startswith("round-") for name in rounds) <= 12


def test_codes_by_degree_point_edges_at_the_busier_end(spark):
    edges = [("a", "b"), ("a", "c"), ("a", "d"), ("a", "e"), ("b", "c"), ("b", "d"), ("c", "d")]
    coded, index = graph.index_vertices(spark.createDataFrame(edges, "src string, dst string"), by_degree=True)
    names = {r.id: r.vertex for r in index.collect()}
    assert [names[i] for i in sorted(names)] == ["e", "b", "c", "d", "a"]
    assert sorted((names[r.src], names[r.dst]) for r in coded.collect()) == \
        [("b", "a"), ("b", "c"), ("b", "d"), ("c", "a"), ("c", "d"), ("d", "a"), ("e", "a")]


def brute_force_suggestions(adj, k=10):
    want = {}
    for p, np_ in adj.items():
        if not np_:
            continue
        common = Counter()
        for m in np_:
            for q in adj[m]:
                if q != p and q not in np_:
                    common[q] += 1
        best = sorted(common.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
        for rank, (q, c) in enumerate(best, 1):
            want[(p, rank)] = (q, c)
    return want


@pytest.mark.parametrize("hub_degree", [None, 4])
def test_suggestions_through_hubs(spark, hub_degree):
    import random

    from cinescope.operators import graph
    # Made-up graph: two hubs joined to most vertices, plus sparse random edges.
    rng = random.Random(3)
    names = [f"v{i:04d}" for i in range(400)]
    edges = set()
    for hub in ("h0", "h1"):
        for v in names:
            if rng.random() < 0.7:
                edges.add(tuple(sorted((hub, v))))
    for _ in range(600):
        a, b = rng.sample(names, 2)
        edges.add(tuple(sorted((a, b))))
    df = spark.createDataFrame(sorted(edges), "src string, dst string")
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
        adj[b].add(a)
    # With the lower limit far more than 64 vertices count as hubs.
    assert sum(len(near) > 4 for near in adj.values()) > 64
    want = brute_force_suggestions(adj)
    got = {(r.vertex, r.rank): (r.suggestion, r.common)
           for r in graph.common_neighbour_suggestions(df, 10, first_prefix=2, hub_degree=hub_degree).collect()}
    assert got == want
