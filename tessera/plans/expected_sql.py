"""Plain SQL statements of what several analyses in :mod:`tessera.plans.queries` return.

They are written for DuckDB over the input tables registered as views under their names,
and serve as independent statements of the results in the tests.  Round-based results are
unrolled as a chain of common table expressions, one per round.
"""

# Adjacency lines: blank lines skipped; surrounding white space and one trailing comma
# dropped; good when every comma field, trimmed of spaces, is a 64-bit decimal integer.
_ADJACENCY = r"""
adj_fields AS (
  SELECT path, line_no,
         string_split(regexp_replace(regexp_replace(line, '^\s+|\s+$', '', 'g'), ',$', ''), ',') AS f
  FROM adj_lines
  WHERE regexp_replace(line, '\s', '', 'g') <> ''
),
adj_good AS (
  SELECT path, line_no, list_transform(f, lambda x: TRY_CAST(trim(x) AS BIGINT)) AS ids
  FROM adj_fields
  WHERE list_aggregate(list_transform(f, lambda x: coalesce(regexp_full_match(trim(x), '[+-]?[0-9]+')
                                                  AND TRY_CAST(trim(x) AS BIGINT) IS NOT NULL, false)),
                       'bool_and')
),
adj_arcs AS (
  SELECT ids[1] AS src, unnest(ids[2:]) AS dst FROM adj_good
),
declared AS (SELECT DISTINCT ids[1] AS id FROM adj_good)
"""


def _label_rounds(rounds: int) -> str:
    """CTEs lab0..labN: least label over own label and in-neighbours' labels, per round."""
    parts = ["lab0 AS (SELECT id, id AS label FROM declared)"]
    for r in range(1, rounds + 1):
        parts.append(
            f"""lab{r} AS (
  SELECT id, min(label) AS label FROM (
    SELECT id, label FROM lab{r - 1}
    UNION ALL
    SELECT a.dst AS id, l.label FROM adj_arcs a JOIN lab{r - 1} l ON a.src = l.id
  ) GROUP BY id
)"""
        )
    return ",\n".join(parts)


# Weighted edges of the link table and Bellman-Ford rounds from vertex 0.
def _distance_rounds(rounds: int, edges: str = "edges") -> str:
    parts = ["d0 AS (SELECT CAST(0 AS BIGINT) AS id, CAST(0 AS BIGINT) AS dist)"]
    for r in range(1, rounds + 1):
        parts.append(
            f"""d{r} AS (
  SELECT id, min(dist) AS dist FROM (
    SELECT id, dist FROM d{r - 1}
    UNION ALL
    SELECT e.dst AS id, d.dist + e.weight AS dist FROM {edges} e JOIN d{r - 1} d ON e.src = d.id
  ) GROUP BY id
)"""
        )
    return ",\n".join(parts)


_EDGES = "edges AS (SELECT src, weight, dst FROM links WHERE weight IS NOT NULL)"

_OPERANDS = """
m AS (SELECT i, j, v FROM coo_entries WHERE matrix = 'M'),
n AS (SELECT i, j, v FROM coo_entries WHERE matrix = 'N')
"""

_COORDINATE_LINES = r"""
coo_split AS (
  SELECT path, line_no, line, string_split(line, ',') AS f,
         CASE WHEN starts_with(path, 'M/') THEN 'M' WHEN starts_with(path, 'N/') THEN 'N' END AS matrix
  FROM coo_lines
  WHERE regexp_replace(line, '\s', '', 'g') <> ''
),
coo_trim AS (
  SELECT path, line_no, line, matrix,
         regexp_replace(f[1], '^[ \t\r]+|[ \t\r]+$', '', 'g') AS a,
         regexp_replace(f[2], '^[ \t\r]+|[ \t\r]+$', '', 'g') AS b,
         regexp_replace(f[3], '^[ \t\r]+|[ \t\r]+$', '', 'g') AS c
  FROM coo_split
),
coo_parsed AS (
  SELECT path, line_no, line, matrix,
         CASE WHEN regexp_full_match(a, '[+-]?[0-9]+') THEN TRY_CAST(a AS BIGINT) END AS i,
         CASE WHEN regexp_full_match(b, '[+-]?[0-9]+') THEN TRY_CAST(b AS BIGINT) END AS j,
         CASE WHEN regexp_full_match(c, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(c AS DOUBLE) END AS v
  FROM coo_trim
)
"""

_EDGE_LINES = r"""
edge_trim AS (
  SELECT path, line_no, line,
         regexp_replace(string_split(line, ',')[1], '^[ \t\r]+|[ \t\r]+$', '', 'g') AS a,
         regexp_replace(string_split(line, ',')[2], '^[ \t\r]+|[ \t\r]+$', '', 'g') AS b,
         regexp_replace(string_split(line, ',')[3], '^[ \t\r]+|[ \t\r]+$', '', 'g') AS c
  FROM link_lines
  WHERE regexp_replace(line, '\s', '', 'g') <> ''
),
edge_parsed AS (
  SELECT path, line_no,
         CASE WHEN regexp_full_match(a, '[+-]?[0-9]+') THEN TRY_CAST(a AS BIGINT) END AS src,
         CASE WHEN regexp_full_match(b, '[+-]?[0-9]+') THEN TRY_CAST(b AS BIGINT) END AS weight,
         CASE WHEN regexp_full_match(c, '[+-]?[0-9]+') THEN TRY_CAST(c AS BIGINT) END AS dst
  FROM edge_trim
)
"""

SPARSE_PRODUCT_SQL = f"""
WITH {_OPERANDS}
SELECT m.i AS i, n.j AS j, sum(m.v * n.v) + 0.0 AS v
FROM m JOIN n ON m.j = n.i
GROUP BY m.i, n.j
"""

PARTIAL_PRODUCTS_SQL = f"""
WITH {_OPERANDS}
SELECT m.i AS i, n.j AS j, m.v * n.v + 0.0 AS v FROM m JOIN n ON m.j = n.i
"""

JOINED_ENTRIES_SQL = f"""
WITH {_OPERANDS}
SELECT m.i AS i, m.j AS k, n.j AS j, m.v AS mv, n.v AS nv FROM m JOIN n ON m.j = n.i
"""

CELL_SUMS_SQL = """
SELECT matrix, i, j, sum(v) + 0.0 AS v, CAST(count(*) AS BIGINT) AS entries
FROM coo_entries GROUP BY matrix, i, j
"""

PRODUCT_SUMMARY_SQL = f"""
WITH {_OPERANDS},
cells AS (SELECT m.i, n.j, sum(m.v * n.v) AS v FROM m JOIN n ON m.j = n.i GROUP BY m.i, n.j)
SELECT CAST(count(*) AS BIGINT) AS cells, avg(v) AS mean FROM cells
"""

SINGLE_PRECISION_PRODUCT_SQL = f"""
WITH {_OPERANDS}
SELECT m.i AS i, n.j AS j,
       sum(CAST(CAST(m.v AS FLOAT) AS DOUBLE) * CAST(CAST(n.v AS FLOAT) AS DOUBLE)) + 0.0 AS v
FROM m JOIN n ON m.j = n.i
GROUP BY m.i, n.j
"""

TAGGED_OPERANDS_SQL = f"""
WITH {_OPERANDS}
SELECT j AS k, CAST(0 AS SMALLINT) AS side, i AS idx, v FROM m
UNION ALL
SELECT i AS k, CAST(1 AS SMALLINT) AS side, j AS idx, v FROM n
"""

INNER_INDEX_WORK_SQL = f"""
WITH {_OPERANDS},
a AS (SELECT j AS k, count(*) AS m_entries FROM m WHERE j IS NOT NULL GROUP BY j),
b AS (SELECT i AS k, count(*) AS n_entries FROM n WHERE i IS NOT NULL GROUP BY i)
SELECT a.k, CAST(m_entries AS BIGINT) AS m_entries, CAST(n_entries AS BIGINT) AS n_entries,
       CAST(m_entries * n_entries AS BIGINT) AS products
FROM a JOIN b ON a.k = b.k
"""

PRODUCT_CHECKSUM_SQL = f"""
WITH {_OPERANDS}
SELECT CAST(count(*) AS BIGINT) AS partial_products, sum(m.v * n.v) + 0.0 AS total
FROM m JOIN n ON m.j = n.i
"""

GRAM_MATRIX_SQL = """
WITH m AS (SELECT i, j, v FROM coo_entries WHERE matrix = 'M')
SELECT a.j AS a, b.j AS b, sum(a.v * b.v) + 0.0 AS v
FROM m a JOIN m b ON a.i = b.i
GROUP BY a.j, b.j
"""

MATRIX_PROFILE_SQL = """
WITH c AS (
  SELECT matrix, count(*) AS cells, count(*) FILTER (WHERE n > 1) AS repeated_cells
  FROM (SELECT matrix, i, j, count(*) AS n FROM coo_entries
        WHERE i IS NOT NULL AND j IS NOT NULL GROUP BY matrix, i, j)
  GROUP BY matrix
)
SELECT e.matrix,
       CAST(count(*) AS BIGINT) AS entries,
       CAST(count(*) FILTER (WHERE i IS NULL OR j IS NULL OR v IS NULL) AS BIGINT) AS null_entries,
       CAST(coalesce(any_value(c.cells), 0) AS BIGINT) AS cells,
       CAST(coalesce(any_value(c.repeated_cells), 0) AS BIGINT) AS repeated_cells,
       CAST(count(DISTINCT i) AS BIGINT) AS row_count,
       CAST(count(DISTINCT j) AS BIGINT) AS col_count,
       max(i) AS max_i, max(j) AS max_j
FROM coo_entries e LEFT JOIN c ON e.matrix = c.matrix
GROUP BY e.matrix
"""

LINK_MIN_WEIGHTS_SQL = """
SELECT src, dst, min(weight) AS weight, CAST(count(*) AS BIGINT) AS edges
FROM links WHERE weight IS NOT NULL GROUP BY src, dst
"""

LINK_DEGREES_SQL = """
WITH o AS (SELECT src AS id, count(DISTINCT dst) AS out_degree, count(*) AS out_rows FROM links GROUP BY src),
     i AS (SELECT dst AS id, count(DISTINCT src) AS in_degree FROM links GROUP BY dst)
SELECT coalesce(o.id, i.id) AS id,
       CAST(coalesce(out_degree, 0) AS BIGINT) AS out_degree,
       CAST(coalesce(in_degree, 0) AS BIGINT) AS in_degree,
       CAST(coalesce(out_rows, 0) AS BIGINT) AS out_rows
FROM o FULL OUTER JOIN i ON o.id = i.id
"""

DISTINCT_TAILS_SQL = f"""
WITH {_EDGES}
SELECT DISTINCT src AS id, CASE WHEN src = 0 THEN CAST(0 AS BIGINT) END AS dist FROM edges
"""

INITIAL_DISTANCES_SQL = f"""
WITH {_EDGES},
v AS (SELECT src AS id FROM edges UNION SELECT dst FROM edges UNION SELECT CAST(0 AS BIGINT))
SELECT id, CASE WHEN id = 0 THEN CAST(0 AS BIGINT) END AS dist FROM v
"""

FOUR_ROUND_DISTANCES_SQL = f"""
WITH {_EDGES},
{_distance_rounds(4)}
SELECT h.id, d4.dist FROM (SELECT DISTINCT dst AS id FROM edges) h LEFT JOIN d4 ON h.id = d4.id
"""

FOUR_ROUND_DISTANCES_ALL_VERTICES_SQL = f"""
WITH {_EDGES},
{_distance_rounds(4)}
SELECT v.id, d4.dist
FROM (SELECT src AS id FROM edges UNION SELECT dst FROM edges UNION SELECT CAST(0 AS BIGINT)) v
LEFT JOIN d4 ON v.id = d4.id
"""

ONE_ROUND_DISTANCES_SQL = f"""
WITH {_EDGES},
{_distance_rounds(1)}
SELECT v.id, d1.dist
FROM (SELECT src AS id FROM edges UNION SELECT dst FROM edges UNION SELECT CAST(0 AS BIGINT)) v
LEFT JOIN d1 ON v.id = d1.id
"""

EDGE_ENDPOINT_DISTANCES_SQL = f"""
WITH {_EDGES},
{_distance_rounds(1)}
SELECT e.src, e.weight, e.dst, s.dist AS src_dist, t.dist AS dst_dist
FROM edges e LEFT JOIN d1 s ON e.src = s.id LEFT JOIN d1 t ON e.dst = t.id
"""

IMPROVING_EDGES_SQL = f"""
WITH {_EDGES},
{_distance_rounds(1)}
SELECT e.src, e.weight, e.dst
FROM edges e LEFT JOIN d1 s ON e.src = s.id LEFT JOIN d1 t ON e.dst = t.id
WHERE s.dist IS NOT NULL AND (t.dist IS NULL OR t.dist > s.dist + e.weight)
"""

DEDUPED_EVENTS_SQL = """
SELECT event_id, any_value(src) AS src, any_value(dst) AS dst, any_value(weight) AS weight,
       any_value(op) AS op, any_value(event_time) AS event_time, any_value(ingest_time) AS ingest_time
FROM link_events GROUP BY event_id
"""

LATE_EVENTS_BY_DAY_SQL = """
WITH e AS (SELECT DISTINCT event_id, event_time, ingest_time FROM link_events),
l AS (SELECT CAST(timezone('UTC', event_time) AS DATE) AS day,
             epoch_us(ingest_time) - epoch_us(event_time) AS lag_us FROM e)
SELECT day, CAST(count(*) AS BIGINT) AS events,
       CAST(count(*) FILTER (WHERE lag_us > 3600000000) AS BIGINT) AS late,
       CAST(max(floor(lag_us / 1000000.0)) AS BIGINT) AS max_lag_seconds
FROM l GROUP BY day
"""

MERGED_LINKS_SQL = """
WITH e AS (
  SELECT DISTINCT event_id, src, dst, weight, lower(trim(op)) AS op, event_time
  FROM link_events WHERE lower(trim(op)) IN ('upsert', 'delete')
),
d AS (
  SELECT src, dst, op, weight FROM (
    SELECT *, row_number() OVER (PARTITION BY src, dst ORDER BY event_time DESC, event_id DESC) AS r FROM e
  ) WHERE r = 1
)
SELECT l.src, l.weight, l.dst FROM links l ANTI JOIN d ON l.src = d.src AND l.dst = d.dst
UNION ALL
SELECT src, weight, dst FROM d WHERE op = 'upsert'
"""

SEED_LABELS_SQL = f"WITH {_ADJACENCY} SELECT id, id AS label FROM declared"

ADJACENCY_ARCS_SQL = f"WITH {_ADJACENCY} SELECT src, dst FROM adj_arcs"

LABEL_MESSAGES_SQL = f"WITH {_ADJACENCY} SELECT a.dst AS id, d.id AS label FROM adj_arcs a JOIN declared d ON a.src = d.id"

ONE_LABEL_ROUND_SQL = f"""
WITH {_ADJACENCY},
{_label_rounds(1)}
SELECT id, label FROM lab1
"""

FIVE_LABEL_ROUNDS_SQL = f"""
WITH {_ADJACENCY},
{_label_rounds(5)}
SELECT id, label FROM lab5
"""

FIVE_ROUND_LABEL_SIZES_SQL = f"""
WITH {_ADJACENCY},
{_label_rounds(5)}
SELECT label, CAST(count(*) AS BIGINT) AS size FROM lab5 GROUP BY label
"""

ONE_SIDED_ARCS_SQL = f"""
WITH {_ADJACENCY},
a AS (SELECT DISTINCT src, dst FROM adj_arcs WHERE src <> dst)
SELECT a.src, a.dst FROM a ANTI JOIN a r ON r.src = a.dst AND r.dst = a.src
"""

ADJACENCY_ISSUES_SQL = f"""
WITH {_ADJACENCY},
lines AS (SELECT ids[1] AS id, count(*) AS n FROM adj_good GROUP BY ids[1]),
listed AS (SELECT DISTINCT dst AS id FROM adj_arcs)
SELECT l.id, true AS undeclared, CAST(0 AS BIGINT) AS lines FROM listed l ANTI JOIN lines d ON l.id = d.id
UNION ALL
SELECT id, false, CAST(n AS BIGINT) FROM lines WHERE n >= 2
"""

GOOD_EDGE_LINES_SQL = f"""
WITH {_EDGE_LINES}
SELECT path, line_no, src, weight, dst FROM edge_parsed
WHERE src IS NOT NULL AND weight IS NOT NULL AND dst IS NOT NULL
"""

LENIENT_MATRIX_LINES_SQL = f"""
WITH {_COORDINATE_LINES}
SELECT path, line_no, matrix, i, j, v FROM coo_parsed
"""

GOOD_MATRIX_LINES_SQL = f"""
WITH {_COORDINATE_LINES}
SELECT path, line_no, matrix, i, j, v FROM coo_parsed
WHERE i IS NOT NULL AND j IS NOT NULL AND v IS NOT NULL
"""

# Analysis name -> the statement of its result.
_UNDIRECTED_ROUNDS = ",\n".join(
    f"""u{r} AS (
  SELECT id, min(label) AS label FROM (
    SELECT id, label FROM u{r - 1} UNION ALL SELECT b.dst, u.label FROM both_ways b JOIN u{r - 1} u ON b.src = u.id
  ) GROUP BY id
)"""
    for r in range(1, 6)
)

UNDIRECTED_ROUND_SIZES_SQL = f"""
WITH {_ADJACENCY},
both_ways AS (SELECT src, dst FROM adj_arcs UNION SELECT dst, src FROM adj_arcs),
u0 AS (SELECT id, id AS label FROM (SELECT id FROM declared UNION SELECT dst FROM adj_arcs)),
{_UNDIRECTED_ROUNDS}
SELECT label, count(*) AS size FROM u5 GROUP BY label
"""

LINK_HISTORY_SQL = """
WITH counting AS (
  SELECT src, dst, event_time, arg_max(lower(trim(op)), event_id) AS op, arg_max(ROW(weight), event_id) AS w
  FROM link_events WHERE lower(trim(op)) IN ('upsert', 'delete') GROUP BY src, dst, event_time
),
following AS (SELECT *, lead(event_time) OVER (PARTITION BY src, dst ORDER BY event_time) AS valid_to FROM counting)
SELECT src, dst, w[1] AS weight, event_time AS valid_from, valid_to FROM following WHERE op = 'upsert'
UNION ALL
SELECT l.src, l.dst, l.weight, NULL, f.valid_to
FROM links l LEFT JOIN (SELECT src, dst, min(event_time) AS valid_to FROM counting GROUP BY src, dst) f USING (src, dst)
"""

EXPECTED = {
    "matmul": SPARSE_PRODUCT_SQL,
    "partial_products": PARTIAL_PRODUCTS_SQL,
    "join_entries": JOINED_ENTRIES_SQL,
    "join_entries_broadcast": JOINED_ENTRIES_SQL,
    "sum_cells": CELL_SUMS_SQL,
    "product_summary": PRODUCT_SUMMARY_SQL,
    "narrow_float32_product": SINGLE_PRECISION_PRODUCT_SQL,
    "union_operands": TAGGED_OPERANDS_SQL,
    "inner_index_skew": INNER_INDEX_WORK_SQL,
    "product_checksum": PRODUCT_CHECKSUM_SQL,
    "gram_matrix": GRAM_MATRIX_SQL,
    "matrix_profile": MATRIX_PROFILE_SQL,
    "link_min_weights": LINK_MIN_WEIGHTS_SQL,
    "link_degrees": LINK_DEGREES_SQL,
    "distinct_sources": DISTINCT_TAILS_SQL,
    "seed_distances": INITIAL_DISTANCES_SQL,
    "shortest_distances": FOUR_ROUND_DISTANCES_SQL,
    "shortest_distances_all_vertices": FOUR_ROUND_DISTANCES_ALL_VERTICES_SQL,
    "relax_once": ONE_ROUND_DISTANCES_SQL,
    "lookup_distances": EDGE_ENDPOINT_DISTANCES_SQL,
    "improving_edges": IMPROVING_EDGES_SQL,
    "distance_rounds_restart": FOUR_ROUND_DISTANCES_SQL,
    "seed_labels": SEED_LABELS_SQL,
    "explode_adjacency": ADJACENCY_ARCS_SQL,
    "label_messages": LABEL_MESSAGES_SQL,
    "label_round_one": ONE_LABEL_ROUND_SQL,
    "propagate_labels": FIVE_LABEL_ROUNDS_SQL,
    "label_rounds_restart": FIVE_LABEL_ROUNDS_SQL,
    "component_sizes": FIVE_ROUND_LABEL_SIZES_SQL,
    "component_sizes_undirected_rounds": UNDIRECTED_ROUND_SIZES_SQL,
    "component_sizes_validated": FIVE_ROUND_LABEL_SIZES_SQL,
    "asymmetric_arcs": ONE_SIDED_ARCS_SQL,
    "adjacency_vertex_issues": ADJACENCY_ISSUES_SQL,
    "read_edges": GOOD_EDGE_LINES_SQL,
    "multiply_text_lenient_sorted": f"""
WITH {_COORDINATE_LINES},
m AS (SELECT i, j, v FROM coo_parsed WHERE matrix = 'M'),
n AS (SELECT i, j, v FROM coo_parsed WHERE matrix = 'N')
SELECT m.i AS i, n.j AS j, sum(m.v * n.v) + 0.0 AS v FROM m JOIN n ON m.j = n.i GROUP BY m.i, n.j
""",
}
