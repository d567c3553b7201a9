"""Graph jobs against plain-Python versions of the same algorithms."""

from __future__ import annotations

from collections import defaultdict, deque

import numpy as np
import pandas as pd
import pytest

from qalens.operators.graph import connected_components, vertices_of
from qalens.plans import links
from tests.conftest import data_dir


def _links(folder: str) -> pd.DataFrame:
    return pd.read_parquet(data_dir(folder) + "/post_links.parquet")


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for v in list(parent):
        groups[find(v)].append(v)
    return {v: (min(g), len(g)) for g in groups.values() for v in g}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_duplicate_clusters_match_union_find(spark, folder):
    pl = _links(folder)
    dup = pl[pl.link_type_id == 3]
    expected = _components(zip(dup.post_id, dup.related_post_id))
    got = {r.post_id: (r.cluster_id, r.cluster_size)
           for r in links.run_duplicate_clusters(spark, data_dir(folder)).collect()}
    assert got == expected


def test_duplicate_clusters_on_chains_and_self_links(spark):
    # Made-up links: a chain 1-2-3-4-5, a self link on 9, a repeated pair 7-8.
    rows = [(1, 3, 2, 1), (2, 3, 3, 2), (3, 3, 4, 3), (4, 3, 5, 4), (5, 3, 9, 9),
            (6, 3, 7, 8), (6, 3, 7, 8), (7, 1, 10, 11)]
    df = spark.createDataFrame(rows, "id long, link_type_id long, post_id long, related_post_id long")
    got = {r.post_id: (r.cluster_id, r.cluster_size) for r in links.duplicate_clusters(df).collect()}
    assert got == {1: (1, 5), 2: (1, 5), 3: (1, 5), 4: (1, 5), 5: (1, 5), 9: (9, 1),
                   7: (7, 2), 8: (7, 2)}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_link_hops_match_breadth_first_search(spark, folder):
    pl = _links(folder)
    linkers = pl.groupby("related_post_id").post_id.nunique()
    source = min(v for v, n in linkers.items() if n == linkers.max())
    adj = defaultdict(set)
    for a, b in zip(pl.post_id, pl.related_post_id):
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    dist = {source: 0}
    todo = deque([source])
    while todo:
        v = todo.popleft()
        for w in adj[v]:
            if w not in dist:
                dist[w] = dist[v] + 1
                todo.append(w)
    got = {r.post_id: r.hops for r in links.run_link_hops_from_hot(spark, data_dir(folder)).collect()}
    assert got == dist


def test_pagerank_matches_dense_power_iteration(spark):
    pl = _links("sf0.01")
    e = pl[pl.post_id != pl.related_post_id][["post_id", "related_post_id"]].drop_duplicates()
    verts = sorted(set(e.post_id) | set(e.related_post_id))
    idx = {v: i for i, v in enumerate(verts)}
    n = len(verts)
    m = np.zeros((n, n))
    out = e.groupby("post_id").size()
    for a, b in zip(e.post_id, e.related_post_id):
        m[idx[b], idx[a]] += 1.0 / out[a]
    dangling = np.array([v not in out.index for v in verts], dtype=float)
    r = np.full(n, 1.0 / n)
    for _ in range(2000):
        r = 0.15 / n + 0.85 * (m @ r + (dangling @ r) / n)
    got = {row.post_id: row for row in links.run_linked_post_rank(spark, data_dir("sf0.01")).collect()}
    assert set(got) == set(verts)
    assert abs(sum(x.rank for x in got.values()) - 1.0) < 1e-9
    for v in verts:
        assert abs(got[v].rank - r[idx[v]]) <= 1e-6 * r[idx[v]]
    inl = e.groupby("related_post_id").post_id.nunique()
    assert all(got[v].in_links == int(inl.get(v, 0)) for v in verts)


def test_components_of_a_long_chain_in_awkward_order(spark):
    # Made-up chain 1-400-399-...-2: the smallest vertex sits at one end.
    order = [1, *range(400, 1, -1)]
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")
    labels = connected_components(vertices_of(edges), edges).collect()
    assert len(labels) == 400 and {r.label for r in labels} == {1}
