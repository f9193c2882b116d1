"""Graph queries against reference SQL or a plain in-memory computation."""

from __future__ import annotations

from collections import defaultdict, deque

import pytest
from friendlens.plans import catalog
from friendlens.sources.tables import read_table
from tests.oracle import assert_same


def _adjacency(spark, base_dir):
    rows = read_table(spark, base_dir, "associates").select("person_a", "person_b").collect()
    adj = defaultdict(set)
    nodes = set()
    for a, b in rows:
        nodes.update((a, b))
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    return nodes, adj


def test_connected_components(spark, small_dir):
    nodes, adj = _adjacency(spark, small_dir)
    expected = {}
    for start in sorted(nodes):
        if start in expected:
            continue
        comp, todo = {start}, [start]
        while todo:
            for nb in adj[todo.pop()]:
                if nb not in comp:
                    comp.add(nb)
                    todo.append(nb)
        for v in comp:
            expected[v] = (min(comp), len(comp))
    got = {r.page_id: (r.component_id, r.component_size)
           for r in catalog.connected_components(spark, small_dir).collect()}
    assert got == expected


def test_hop_distances(spark, small_dir):
    nodes, adj = _adjacency(spark, small_dir)
    source = catalog.DEFAULT_HOP_SOURCE
    dist, todo = {source: 0}, deque([source])
    while todo:
        v = todo.popleft()
        for nb in adj[v]:
            if nb not in dist:
                dist[nb] = dist[v] + 1
                todo.append(nb)
    got = {r.page_id: r.hops for r in catalog.hop_distances(spark, small_dir).collect()}
    assert got == dist


def test_k_core_numbers(spark, small_dir):
    nodes, adj = _adjacency(spark, small_dir)
    deg = {v: len(n) for v, n in adj.items() if n}
    core, alive = {}, dict(deg)
    k = 0
    while alive:
        k = max(k, min(alive.values()))
        peel = [v for v, d in alive.items() if d <= k]
        while peel:
            v = peel.pop()
            if v not in alive:
                continue
            core[v] = k
            del alive[v]
            for nb in adj[v]:
                if nb in alive:
                    alive[nb] -= 1
                    if alive[nb] <= k:
                        peel.append(nb)
    got = {r.page_id: r.core for r in catalog.k_core_numbers(spark, small_dir).collect()}
    assert got == core


def _power_iteration(nodes, out_edges, rounds=400):
    n = len(nodes)
    rank = {v: 1.0 / n for v in nodes}
    for _ in range(rounds):
        dangling = sum(rank[v] for v in nodes if not out_edges.get(v))
        new = {v: 0.15 / n + 0.85 * dangling / n for v in nodes}
        for v, outs in out_edges.items():
            share = 0.85 * rank[v] / len(outs)
            for w in outs:
                new[w] += share
        rank = new
    return rank


def _assert_close(got, expected):
    assert set(got) == set(expected)
    worst = max(abs(got[v] - expected[v]) / expected[v] for v in expected)
    assert worst < 1e-4, worst
    assert abs(sum(got.values()) - 1.0) < 1e-6


def test_friend_pagerank(spark, small_dir):
    _, adj = _adjacency(spark, small_dir)
    nodes = [v for v, nbs in adj.items() if nbs]
    expected = _power_iteration(nodes, {v: sorted(adj[v]) for v in nodes})
    got = {r.page_id: r.rank for r in catalog.friend_pagerank(spark, small_dir).collect()}
    _assert_close(got, expected)


def test_visit_pagerank(spark, small_dir):
    rows = read_table(spark, small_dir, "access_logs").select("accessor", "accessed").collect()
    nodes, outs = set(), defaultdict(set)
    for a, b in rows:
        nodes.update((a, b))
        if a != b:
            outs[a].add(b)
    expected = _power_iteration(sorted(nodes), {v: sorted(o) for v, o in outs.items()})
    got = {r.page_id: r.rank for r in catalog.visit_pagerank(spark, small_dir).collect()}
    _assert_close(got, expected)


@pytest.mark.parametrize("name,sql", [
    ("hop_distances", catalog.HOP_DISTANCES_SQL),
])
def test_traversals_match_sql(spark, small_dir, odd_dir, name, sql):
    assert_same(getattr(catalog, name)(spark, small_dir), small_dir, sql)
    assert_same(getattr(catalog, name)(spark, odd_dir), odd_dir, sql)
