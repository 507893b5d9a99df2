"""Spanning forests, core numbers, triangles and merged deliveries, by plain Python."""

import itertools
import random

import pytest

from compare import duckdb_rows
from tessera.operators import components
from tessera.plans import queries


class Parts(dict):
    """Least member of each vertex's part, by joining two parts at a time."""

    def find(self, vertex):
        self.setdefault(vertex, vertex)
        while self[vertex] != vertex:
            vertex = self[vertex]
        return vertex

    def join(self, a, b):
        a, b = sorted((self.find(a), self.find(b)))
        self[b] = a
        return a != b


def plain_forest(links):
    least, parts = {}, Parts()
    for s, w, d in links:
        if w is not None and s != d:
            pair = min(s, d), max(s, d)
            least[pair] = min(w, least.get(pair, w))
    return {(a, b, w) for w, a, b in sorted((w, a, b) for (a, b), w in least.items()) if parts.join(a, b)}


def neighbors_of(links):
    found = {}
    for s, _, d in links:
        found.setdefault(s, set()).add(d)
        found.setdefault(d, set()).add(s)
    return {v: others - {v} for v, others in found.items()}


def plain_cores(links):
    """Vertices leave one by one, the least linked first."""
    left, cores, core = neighbors_of(links), {}, 0
    while left:
        vertex = min(left, key=lambda v: len(left[v]))
        core = max(core, len(left[vertex]))
        cores[vertex] = core
        for other in left.pop(vertex):
            left[other].discard(vertex)
    return cores


def plain_triangles(links):
    near = neighbors_of(links)
    return {v: (len(o), sum(b in near[a] for a, b in itertools.combinations(o, 2))) for v, o in near.items()}


def random_links():
    chance = random.Random(8)
    links = [(chance.randrange(60), chance.choice([None, *range(-3, 9)]), chance.randrange(60)) for _ in range(260)]
    links += [(0, 5, v) for v in range(60, 90)] + [(200 + i, 1, 201 + i) for i in range(9)] + [(300, 1, 300), (0, -9, 0)]
    return links + links[:20]


def check(links, trees, cores, triangles):
    assert sorted(map(tuple, trees.collect())) == sorted(plain_forest(links))
    assert {row.id: row.core for row in cores.collect()} == plain_cores(links)
    rows = triangles.collect()
    assert {row.id: (row.neighbors, row.triangles) for row in rows} == plain_triangles(links)
    for row in rows:
        pairs = row.neighbors * (row.neighbors - 1) / 2
        assert row.clustering == (pytest.approx(row.triangles / pairs) if pairs else None)


def test_a_delivery_joins_and_extends_components(spark):
    labels = spark.createDataFrame([(1, 1), (2, 1), (3, 3), (4, 4), (5, 4), (9, 9)], "id long, label long")
    added = spark.createDataFrame([(3, [2, 2]), (5, [0]), (7, [8]), (9, []), (6, [])], "id long, neighbors array<long>")
    merged = components.merge_delivery(labels, added).checkpoint()
    assert {row.id: row.label for row in merged.collect()} == {1: 1, 2: 1, 3: 1, 4: 0, 5: 0, 0: 0, 7: 7, 8: 7, 9: 9, 6: 6}
    assert sorted(map(tuple, components.grown_components(merged).collect())) == [(1, 2, 1, 3), (3, 1, 1, 3), (4, 2, 0, 3)]
    again = components.merge_delivery(merged.select("id", "label"), added)
    assert components.grown_components(again).collect() == []


def test_stored_graph_with_its_delivery(spark, small, tmp_path):
    parts, old = Parts(), {}
    for table, where in (("adj_lines", "true"), ("batch_lines", "path LIKE 'graph/%'")):
        lines = duckdb_rows(small, f"SELECT line FROM read_parquet('{small}/{table}.parquet') WHERE {where}")
        for (line,) in lines.itertuples(index=False):
            fields = [field.strip(" ") for field in line.strip().removesuffix(",").split(",")]
            if all(field.isascii() and field.removeprefix("-").isdigit() for field in fields):
                for field in fields:
                    parts.join(int(fields[0]), int(field))
        sizes = {}
        for vertex in list(parts):
            sizes.setdefault(parts.find(vertex), []).append(vertex)
        old = old or {label: len(members) for label, members in sizes.items()}
    expected = {(label, n, parts.find(label), len(sizes[parts.find(label)])) for label, n in old.items()}
    got = queries.merge_graph_delivery(spark, small, str(tmp_path / "labels"), str(tmp_path / "bad"))
    assert set(map(tuple, got.collect())) == {row for row in expected if row[3] > row[1]}
    assert spark.read.parquet(str(tmp_path / "labels")).count() == len(parts)
