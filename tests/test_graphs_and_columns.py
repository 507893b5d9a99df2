"""Components of directed graphs, routes, similar columns and jobs on text files, by plain Python."""

import itertools
import math
import os
import random

import pytest
from pyspark.errors import PySparkException

from compare import duckdb_rows
from tessera.operators import matrix, similarity
from tessera.operators.routes import shortest_routes
from tessera.operators.strong import strongly_connected_components
from tessera.plans import jobs, queries
from tessera.plans.iterate import RoundLimitExceeded


def reachable(arcs, start):
    found, waiting = {start}, [start]
    while waiting:
        for head in arcs.get(waiting.pop(), ()):
            if head not in found:
                found.add(head)
                waiting.append(head)
    return found


def strong_labels(links):
    """The least vertex that reaches and is reached; each component is searched once."""
    forward, backward = {}, {}
    for s, d in links:
        forward.setdefault(s, set()).add(d)
        backward.setdefault(d, set()).add(s)
    labels = {}
    for vertex in sorted({v for link in links for v in link}):
        if vertex not in labels:
            labels |= dict.fromkeys(reachable(forward, vertex) & reachable(backward, vertex), vertex)
    return labels


def test_strong_components_in_both_directions(spark):
    chance = random.Random(6)
    links = [(chance.randrange(300), chance.randrange(300)) for _ in range(330)]
    links += [(400 + i, 400 + (i + 1) % 15) for i in range(15)] + [(500 + i, 501 + i) for i in range(12)] + [(405, 500), (7, 7), (900, 900)]
    expected = strong_labels(links)
    for arcs in (links, [(d, s) for s, d in links]):
        got = strongly_connected_components(spark.createDataFrame(arcs, "src long, dst long"))
        assert {row.id: row.label for row in got.collect()} == expected


def test_strong_components_of_stored_links(spark, small):
    links = [(int(s), int(d)) for s, d in duckdb_rows(small, "SELECT DISTINCT src, dst FROM links").itertuples(index=False)]
    assert {row.id: row.label for row in queries.strongly_connected_components(spark, small).collect()} == strong_labels(links)


def follow(rows, edges, source):
    """Every row's way back to the source has edges that make up its distance."""
    known = {row.id: row for row in rows}
    assert known[source].dist == 0 and known[source].prev is None
    for row in rows:
        steps = 0
        while row.id != source:
            assert row.dist - known[row.prev].dist in edges[row.prev, row.id]
            row, steps = known[row.prev], steps + 1
            assert steps <= len(rows)


def test_routes_lead_back_to_the_source(spark, small):
    rows = duckdb_rows(small, "SELECT src, weight, dst FROM links WHERE weight IS NOT NULL")
    edges = {}
    for s, w, d in rows.itertuples(index=False):
        edges.setdefault((s, d), set()).add(w)
    got = queries.shortest_routes(spark, small).collect()
    follow(got, edges, 0)
    fixed_point = {r.id: r.dist for r in queries.shortest_distances_fixed_point(spark, small).collect() if r.dist is not None}
    assert {row.id: row.dist for row in got if row.id in fixed_point} == fixed_point


def test_routes_over_edges_that_weigh_nothing(spark):
    edges = [(0, 5, 1), *((i, 0, j) for i, j in itertools.permutations(range(1, 6), 2)), (5, -3, 6), (6, 3, 5)]
    got = shortest_routes(spark.createDataFrame(edges, "src long, weight long, dst long")).collect()
    follow(got, {(s, d): {w} for s, w, d in edges}, 0)
    assert len(got) == 7


def test_a_cycle_that_loses_little_is_found_soon(spark):
    length = 20
    edges = [(0, 10**12, 1)] + [(i, 1000 if i > 1 else -1000 * (length - 1) - 1, i % length + 1) for i in range(1, length + 1)] + [(99, -(10**15), 98)]
    with pytest.raises(RoundLimitExceeded) as failure:
        shortest_routes(spark.createDataFrame(edges, "src long, weight long, dst long"))
    assert int(str(failure.value).split("round ")[1].rstrip(")")) <= 65


def cosines(cells, top=10):
    columns = {}
    for i, j, v in cells:
        columns.setdefault(j, {})[i] = v
    norms = {j: math.sqrt(sum(v * v for v in column.values())) for j, column in columns.items()}
    expected = {}
    for j, column in columns.items():
        found = []
        for other, values in columns.items():
            shared = column.keys() & values.keys()
            if other != j and shared and norms[j] and norms[other]:
                found.append((-round(sum(column[i] * values[i] for i in shared) / norms[j] / norms[other], 9), other))
        expected |= {(j, rank): (other, -cosine) for rank, (cosine, other) in enumerate(sorted(found)[:top], 1)}
    return expected


def same_partners(rows, expected):
    got = {(row.j, row.rank): row for row in rows}
    assert got.keys() == expected.keys()
    for key, (other, cosine) in expected.items():
        assert math.isclose(got[key].cosine, cosine, abs_tol=2e-9)
        assert got[key].other == other


def test_similar_columns_of_stored_scores(spark, small):
    cells = duckdb_rows(small, f"SELECT DISTINCT i, j, v FROM read_parquet('{small}/score_entries.parquet') WHERE v IS NOT NULL")
    same_partners(queries.similar_columns(spark, small).collect(), cosines(cells.itertuples(index=False)))


def test_similar_columns_in_groups(spark):
    chance = random.Random(2)
    shapes = [[chance.gauss(0, 1) for _ in range(60)] for _ in range(4)]
    cells = [(i, j, round(shapes[j % 4][i] + chance.gauss(0, 0.3), 2)) for j in range(48) for i in range(60) if chance.random() < 0.7]
    cells += [(0, 100, 0.0), (1, 101, 5.0), (70, 102, 1.0)]
    table = spark.createDataFrame(cells + cells[:9] + [(3, 103, None)], "i long, j long, v double")
    for target_rows in (None, 30):
        same_partners(similarity.similar_columns(table, target_rows=target_rows).collect(), cosines(cells))


def test_similar_columns_that_meet_in_full_rows(spark):
    chance = random.Random(5)
    shapes = [[chance.gauss(0, 1) for _ in range(80)] for _ in range(3)]
    cells = [(i, j, round(shapes[j % 3][i] + chance.gauss(0, 0.3), 2)) for j in range(45) for i in range(80) if i % 9 == 0 or chance.random() < 0.25]
    cells += [(0, 100, 2.0), (1, 101, -1.5), (90, 101, 4.0), (90, 102, 1.0)]
    table = spark.createDataFrame(cells, "i long, j long, v double")
    for full_row in (2, 30):
        same_partners(similarity.similar_columns(table, full_row=full_row).collect(), cosines(cells))


def test_estimated_cells_of_a_product(spark, small):
    [estimate] = queries.approx_product_cells(spark, small).collect()
    exact = queries.matmul(spark, small).count()
    assert abs(estimate.cells - exact) <= 0.05 * exact
    empty = spark.createDataFrame([], "i long, j long, v double")
    assert matrix.approx_product_cells(empty, empty).collect()[0].cells == 0


@pytest.mark.parametrize("job, good, bad, lines", [
    (lambda spark, path, out: jobs.multiply_from_paths(spark, path, path, out), "0,1,2.5\n1,0,2\n", "0,x,1", ["0,0,5.0", "1,1,5.0"]),
    (jobs.component_sizes_from_paths, "4,5\n5,4\n\n9\n", "4,five", ["4\t2", "9\t1"]),
    (jobs.distances_from_paths, "0,3,1\n2,1,3\n", "0,3", ["1 3", "3 9223372036854775807"]),
])
def test_jobs_on_text_files_write_all_or_nothing(spark, tmp_path, job, good, bad, lines):
    folder, out = tmp_path / "in", tmp_path / "out"
    folder.mkdir()
    (folder / "a.txt").write_text(good)
    job(spark, str(folder), str(out / "good"))
    parts = sorted((out / "good").glob("part-*"))
    assert "".join(part.read_text() for part in parts).splitlines() == lines
    (folder / "b.txt").write_text(f"\n{bad}\n")
    with pytest.raises(PySparkException, match="b.txt:2"):
        job(spark, str(folder), str(out / "bad"))
    assert not os.path.exists(out / "bad")
