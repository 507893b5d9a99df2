"""Critical links by plain Python, on stored lines and on small made-up graphs."""

import random

from tessera.operators.bridges import critical_links
from tessera.plans import queries
from tessera.plans.datasets import Tables
from tessera.sources.adjacency import explode_adjacency


def expected_links(arcs):
    """Edges of a breadth-first tree that lie on no circle closed by another edge."""
    near = {}
    for s, d in arcs:
        if s is not None and d is not None and s != d:
            near.setdefault(s, set()).add(d)
            near.setdefault(d, set()).add(s)
    parent, depth, root, order = {}, {}, {}, []
    for start in near:
        if start in parent:
            continue
        parent[start], depth[start], queue = None, 0, [start]
        for vertex in queue:
            root[vertex] = start
            for other in near[vertex] - parent.keys():
                parent[other], depth[other] = vertex, depth[vertex] + 1
                queue.append(other)
        order += queue
    harmless = set()
    for a, b in ((a, b) for a in near for b in near[a] if parent[a] != b and parent[b] != a):
        while a != b:
            if depth[a] < depth[b]:
                a, b = b, a
            harmless.add(a)
            a = parent[a]
    below = dict.fromkeys(order, 1)
    for vertex in reversed(order):
        if parent[vertex] is not None:
            below[parent[vertex]] += below[vertex]
    critical = [v for v in order if parent[v] is not None and v not in harmless]
    return {(min(v, parent[v]), max(v, parent[v]), min(below[v], below[root[v]] - below[v])) for v in critical}


def same(frame, expected):
    got = [tuple(row) for row in frame.collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_critical_links_of_stored_lines(spark, small):
    arcs = explode_adjacency(Tables(spark, small).adjacency()).select("src", "dst").collect()
    same(queries.critical_links(spark, small), expected_links(arcs))


def test_critical_links_of_a_sparse_graph(spark):
    chance = random.Random(4)
    chain = [1000 + i for i in range(150)]
    chance.shuffle(chain)
    arcs = [(chance.randrange(200), chance.randrange(200)) for _ in range(210)]
    arcs += [*zip(chain, chain[1:]), (chain[0], chain[9]), (chain[70], 3)]  # a chain with a circle at one end
    arcs += [(500, 501 + i) for i in range(80)] + [(501, 502), (502, 501), (500, 503)]  # a star
    arcs += [(7, 7), (None, 4), (4, None), (900, 900), (-5, 2**62)]
    expected = expected_links(arcs)
    assert (500, 510, 1) in expected and (500, 501, 1) not in expected and (-5, 2**62, 1) in expected
    same(critical_links(spark.createDataFrame(arcs, "src long, dst long"), target_rows=20), expected)


def test_no_links(spark):
    assert critical_links(spark.createDataFrame([(3, 3)], "src long, dst long")).collect() == []
