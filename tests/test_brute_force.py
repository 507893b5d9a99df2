"""Analyses without a SQL statement, checked against plain-Python computations."""

import math

import numpy as np
import pandas as pd

from compare import duckdb_rows
from tessera.operators import distances as sp
from tessera.plans import queries
from tessera.plans.expected_sql import ADJACENCY_ARCS_SQL, SEED_LABELS_SQL
from tessera.plans.iterate import SavedRounds
from tessera.operators import labels as lp
from tessera.plans.datasets import Tables
from tessera.session import fresh_dir


def _links(small):
    rows = duckdb_rows(small, "SELECT src, weight, dst FROM links")
    return [(int(s), None if pd.isna(w) else int(w), int(d)) for s, w, d in rows.itertuples(index=False)]


def _union_find(pairs, vertices):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in vertices}


def test_undirected_components_match_union_find(spark, small):
    arcs = [(int(a), int(b)) for a, b in duckdb_rows(small, ADJACENCY_ARCS_SQL).itertuples(index=False)]
    declared = [int(v) for v in duckdb_rows(small, SEED_LABELS_SQL)["id"]]
    vertices = set(declared) | {a for a, _ in arcs} | {b for _, b in arcs}
    expected = _union_find(arcs, vertices)
    got = {r.id: r.label for r in queries.components_undirected(spark, small).collect()}
    assert got == expected
    sizes = {}
    for label in expected.values():
        sizes[label] = sizes.get(label, 0) + 1
    top = sorted(sizes.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got_top = [(r.label, r.size) for r in queries.largest_components(spark, small).orderBy("rank").collect()]
    assert got_top == top


def _bellman_ford(edges, source, rounds):
    dist = {source: 0}
    last = 0
    r = 0
    while rounds is None or r < rounds:
        r += 1
        new = dict(dist)
        for s, w, d in edges:
            if s in dist and (d not in new or dist[s] + w < new[d]):
                new[d] = dist[s] + w
        if new == dist:
            break
        dist, last = new, r
    return dist, last


def test_fixed_point_distances_match_bellman_ford(spark, small):
    edges = [(s, w, d) for s, w, d in _links(small) if w is not None]
    dist, last = _bellman_ford(edges, 0, None)
    got = queries.shortest_distances_fixed_point(spark, small).collect()
    assert {r.id: r.dist for r in got} == {d: dist.get(d) for _, _, d in edges}
    assert {r.rounds for r in got} == {last}


def test_requests_per_source(spark, small):
    edges = [(s, w, d) for s, w, d in _links(small) if w is not None]
    heads = {d for _, _, d in edges}
    sources = duckdb_rows(small, "SELECT query_id, source, max_rounds FROM sources")
    got = {(r.query_id, r.id): r.dist for r in queries.distances_per_source(spark, small).collect()}
    for q, s, m in sources.itertuples(index=False):
        limit = None if pd.isna(m) else int(m)
        dist, _ = _bellman_ford(edges, int(s), limit)
        for h in heads:
            assert got[(int(q), h)] == dist.get(h)
    flags = queries.negative_cycle_check(spark, small).collect()
    assert len(flags) == len(sources) and not any(r.negative_cycle for r in flags)


def test_hop_distances_match_breadth_first_search(spark, small):
    edges = [(s, 1, d) for s, _, d in _links(small)]
    dist, _ = _bellman_ford(edges, 0, None)
    got = {r.id: r.hops for r in queries.hop_distances(spark, small).collect()}
    assert got == dist


def test_pagerank_matches_power_iteration(spark, small):
    links = _links(small)
    vertices = sorted({s for s, _, _ in links} | {d for _, _, d in links})
    index = {v: k for k, v in enumerate(vertices)}
    arcs = {(s, d) for s, _, d in links if s != d}
    n = len(vertices)
    out = np.zeros(n)
    for s, _ in arcs:
        out[index[s]] += 1
    rank = np.full(n, 1.0 / n)
    for _ in range(20):
        nxt = np.zeros(n)
        for s, d in arcs:
            nxt[index[d]] += rank[index[s]] / out[index[s]]
        dangling = rank[out == 0].sum()
        rank = 0.15 / n + 0.85 * (nxt + dangling / n)
    got = {r.id: r.rank for r in queries.pagerank_links(spark, small).collect()}
    assert math.isclose(sum(got.values()), 1.0, rel_tol=1e-9)
    for v in vertices:
        assert math.isclose(got[v], rank[index[v]], rel_tol=1e-9, abs_tol=1e-15)


def test_estimates_within_tolerance(spark, small):
    links = _links(small)
    exact = len({s for s, _, _ in links} | {d for _, _, d in links})
    est = queries.approx_distinct_vertices(spark, small).collect()[0].vertices
    assert abs(est - exact) <= 0.05 * exact
    n = len(links)
    counts = {}
    for s, _, _ in links:
        counts[s] = counts.get(s, 0) + 1
    hubs = {r.id: r.share_estimate for r in queries.approx_hub_vertices(spark, small).collect()}
    assert {v for v, c in counts.items() if c > 0.01 * n} <= set(hubs)
    assert all(counts[v] >= 0.009 * n and abs(hubs[v] - counts[v] / n) <= 0.001 for v in hubs)
    cells = duckdb_rows(small, "WITH m AS (SELECT * FROM coo_entries WHERE matrix='M'), n AS (SELECT * FROM coo_entries WHERE matrix='N') SELECT count(*) AS c FROM (SELECT DISTINCT m.i, n.j FROM m JOIN n ON m.j = n.i)")["c"][0]
    est_cells = queries.approx_product_cells(spark, small).collect()[0].cells
    assert abs(est_cells - cells) <= 0.05 * cells


def test_out_degree_quantiles_are_ranks(spark, small):
    links = _links(small)
    degree = {}
    for s, d in {(s, d) for s, _, d in links}:
        degree[s] = degree.get(s, 0) + 1
    values = sorted(degree.values())
    n = len(values)
    row = queries.approx_out_degree_quantiles(spark, small).collect()[0]
    for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
        target = math.ceil(q * n)
        ranks = [k + 1 for k, v in enumerate(values) if v == got]
        assert any(abs(r - target) <= 0.01 * n + 1 for r in ranks)


def test_positions_are_gap_free(spark, small):
    rows = queries.sort_cells(spark, small).orderBy("pos").collect()
    assert [r.pos for r in rows] == list(range(1, len(rows) + 1))
    keys = [(-1 if r.i is None else r.i, -1 if r.j is None else r.j) for r in rows]
    assert keys == sorted(keys)


def test_restart_resumes_from_last_saved_round(spark, small):
    adjacency = Tables(spark, small).adjacency()
    folder = fresh_dir(spark, "restart-test")
    lp.propagate_labels(adjacency, 5, store=SavedRounds(spark, folder), stop_after=2)
    resumed = lp.propagate_labels(adjacency, 5, store=SavedRounds(spark, folder))
    straight = lp.propagate_labels(adjacency, 5)
    assert sorted(resumed.collect()) == sorted(straight.collect())
    folder = fresh_dir(spark, "restart-test")
    edges = Tables(spark, small).weighted_links()
    sp.shortest_distances(edges, 0, 4, store=SavedRounds(spark, folder), stop_after=3)
    again = sp.shortest_distances(edges, 0, 4, store=SavedRounds(spark, folder))
    assert sorted(again.collect()) == sorted(sp.shortest_distances(edges, 0, 4).collect())


def test_snapshot_keeps_negative_zero(spark, small):
    back = queries.snapshot_roundtrip(spark, small)
    original = Tables(spark, small).coo_entries()
    assert back.schema == original.schema
    assert back.exceptAll(original).count() == 0 and original.exceptAll(back).count() == 0
    signs = back.where("v = 0").selectExpr("count_if(CAST(v AS STRING) = '-0.0') AS neg").collect()[0].neg
    expected = original.where("v = 0").selectExpr("count_if(CAST(v AS STRING) = '-0.0') AS neg").collect()[0].neg
    assert signs == expected
