"""Golden results of the original sample inputs and hand-made edge cases."""

import pytest
from pyspark.sql import functions as F

from tessera.operators import components as cc
from tessera.operators import distances as sp
from tessera.operators import labels as lp
from tessera.plans.iterate import RoundLimitExceeded
from tessera.sources import adjacency as adj

# The 4x3 and 3x3 sample operands as i,j,v lines (indexes from 0).
M_LINES = ["0,0,5", "0,1,-3", "0,2,-1", "1,0,3", "1,1,-2", "1,2,4", "2,0,1", "2,2,6", "3,0,-4", "3,1,2", "3,2,7"]
N_LINES = ["0,0,5", "0,1,-3", "0,2,-1", "1,0,3", "1,1,8", "1,2,-2", "2,0,9", "2,1,4"]
PRODUCT = {
    (0, 0): 7, (0, 1): -43, (0, 2): 1, (1, 0): 45, (1, 1): -9, (1, 2): 1,
    (2, 0): 59, (2, 1): 21, (2, 2): -1, (3, 0): 49, (3, 1): 56, (3, 2): 0,
}
# The ten-vertex sample adjacency list, each undirected edge listed from both ends.
GRAPH_LINES = ["0,8,9", "1,3,4,6", "2,3,4", "3,1,2", "4,1,2", "5,6", "6,1,5,7", "7,6", "8,0", "9,0"]
# The weighted sample graph as src,weight,dst lines.
EDGE_LINES = ["0,2,1", "0,5,2", "0,6,3", "1,3,0", "1,1,2", "2,2,3", "3,3,2", "4,1,3"]


def lines(spark, rows, prefix="f/"):
    return spark.createDataFrame(
        [(prefix + "part-0", n + 1, r) for n, r in enumerate(rows)], "path string, line_no bigint, line string"
    )


def adjacency(spark, rows):
    return adj.read_adjacency(lines(spark, rows))


def edges(spark, rows):
    df = spark.createDataFrame([tuple(int(x) for x in r.split(",")) for r in rows], "src long, weight long, dst long")
    return df


def as_dict(df, key, value):
    return {tuple(r[k] for k in key) if len(key) > 1 else r[key[0]]: r[value] for r in df.collect()}


def test_sample_components(spark):
    sizes = lp.component_sizes(adjacency(spark, GRAPH_LINES), 5)
    assert as_dict(sizes, ["label"], "size") == {0: 3, 1: 7}


def test_lone_vertex(spark):
    assert as_dict(lp.component_sizes(adjacency(spark, ["7"]), 5), ["label"], "size") == {7: 1}


def test_round_limit_on_a_path(spark):
    path = [f"{v}," + ",".join(str(u) for u in (v - 1, v + 1) if 0 <= u <= 7) for v in range(8)]
    a = adjacency(spark, path)
    assert as_dict(lp.component_sizes(a, 5), ["label"], "size") == {0: 6, 1: 1, 2: 1}
    assert as_dict(lp.component_sizes(a, None), ["label"], "size") == {0: 8}


def test_direction_and_undeclared_vertices(spark):
    assert as_dict(lp.component_sizes(adjacency(spark, ["2,1", "1"]), 5), ["label"], "size") == {1: 1, 2: 1}
    assert as_dict(lp.component_sizes(adjacency(spark, ["5,1"]), 5), ["label"], "size") == {5: 2}
    a = adjacency(spark, ["5,1"])
    undirected = cc.connected_components(adj.explode_adjacency(a), a.select("id"))
    assert as_dict(undirected, ["id"], "label") == {1: 1, 5: 1}


def test_repeated_vertex_lines_merge(spark):
    sizes = lp.component_sizes(adjacency(spark, ["0,5", "5,6", "5,7"]), 5)
    assert as_dict(sizes, ["label"], "size") == {0: 4}


def test_adjacency_line_forms(spark):
    # Made-up lines: ", " separators, a trailing comma, a trailing carriage return, bad tokens.
    got = adjacency(spark, ["1, 2, 3,", " 4,5\r", "6,null", "7,8a", "9"])
    assert sorted((r.id, list(r.neighbors)) for r in got.collect()) == [(1, [2, 3]), (4, [5]), (9, [])]


def test_distance_round_limit_on_a_ring(spark):
    ring = edges(spark, [f"{v},1,{(v + 1) % 6}" for v in range(6)])
    assert as_dict(sp.shortest_distances(ring, 0, 4), ["id"], "dist")[5] is None
    assert as_dict(sp.shortest_distances(ring, 0, None), ["id"], "dist")[5] == 5


def test_source_without_in_edges(spark):
    e = edges(spark, ["0,2,1"])
    assert as_dict(sp.shortest_distances(e, 0, 4), ["id"], "dist") == {1: 2}
    assert as_dict(sp.shortest_distances(e, 0, 4, all_vertices=True), ["id"], "dist") == {0: 0, 1: 2}


def test_parallel_and_negative_edges(spark):
    assert as_dict(sp.shortest_distances(edges(spark, ["0,5,1", "0,2,1", "1,1,0"]), 0, 4), ["id"], "dist") == {0: 0, 1: 2}
    neg = edges(spark, ["0,4,1", "0,5,2", "2,-3,1", "1,1,0"])
    assert as_dict(sp.shortest_distances(neg, 0, 4), ["id"], "dist") == {0: 0, 1: 2, 2: 5}


def test_negative_cycle_fails_at_fixed_point(spark):
    cyc = edges(spark, ["0,1,1", "1,-2,0"])
    with pytest.raises(Exception, match="negative"):
        sp.shortest_distances(cyc, 0, None).collect()
    sources = spark.createDataFrame([(1, 0), (2, 5)], "query_id long, source long")
    flags = as_dict(sp.negative_cycle_check(cyc.unionByName(edges(spark, ["5,1,6"])), sources), ["query_id"], "negative_cycle")
    assert flags == {1: True, 2: False}


def test_overflow_fails(spark):
    big = edges(spark, ["0,9223372036854775000,1", "1,9223372036854775000,2"])
    with pytest.raises(Exception, match="overflow"):
        sp.shortest_distances(big, 0, 4).collect()
