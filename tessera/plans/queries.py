"""Ready-made analyses over a data folder, one function ``(spark, folder) -> DataFrame`` each.

``folder`` holds the input tables as ``<name>.parquet`` (see :class:`Tables`).  Jobs that
write files put them in a new folder under ``spark.checkpoint.dir`` and return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import bridges as br
from tessera.operators import components as cc
from tessera.operators import distances as sp
from tessera.operators import labels as lp
from tessera.operators import links as lk
from tessera.operators import matrix as mx
from tessera.operators import routes as rt
from tessera.operators import similarity as sm
from tessera.operators import strong as sc
from tessera.plans import jobs
from tessera.plans.datasets import Tables
from tessera.plans.iterate import SavedRounds
from tessera.session import fresh_dir
from tessera.sources import adjacency as adj
from tessera.sources import edges as ed
from tessera.sources import tables
from tessera.sources.snapshot import snapshot


# ---- adjacency text and label rounds -------------------------------------------------

def seed_labels(spark: SparkSession, folder: str) -> DataFrame:
    return lp.seed_labels(Tables(spark, folder).adjacency())


def explode_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    return adj.explode_adjacency(Tables(spark, folder).adjacency())


def label_messages(spark: SparkSession, folder: str) -> DataFrame:
    a = Tables(spark, folder).adjacency()
    return lp.label_messages(adj.explode_adjacency(a), lp.seed_labels(a))


def label_round_one(spark: SparkSession, folder: str) -> DataFrame:
    return lp.propagate_labels(Tables(spark, folder).adjacency(), 1)


def propagate_labels(spark: SparkSession, folder: str) -> DataFrame:
    return lp.propagate_labels(Tables(spark, folder).adjacency(), 5)


def component_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return lp.component_sizes(Tables(spark, folder).adjacency(), 5)


def component_sizes_undirected_rounds(spark: SparkSession, folder: str) -> DataFrame:
    a = Tables(spark, folder).adjacency()
    return lp.count_by_label(lp.undirected_rounds(adj.explode_adjacency(a), a, 5))


def components_fixed_point(spark: SparkSession, folder: str) -> DataFrame:
    return lp.propagate_labels(Tables(spark, folder).adjacency(), None, with_rounds=True)


def _undirected(spark: SparkSession, folder: str) -> DataFrame:
    a = Tables(spark, folder).adjacency()
    return cc.connected_components(adj.explode_adjacency(a), a.select("id"))


def components_undirected(spark: SparkSession, folder: str) -> DataFrame:
    return _undirected(spark, folder)


def component_size_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return cc.component_size_histogram(_undirected(spark, folder))


def largest_components(spark: SparkSession, folder: str) -> DataFrame:
    return cc.largest_components(_undirected(spark, folder))


def asymmetric_arcs(spark: SparkSession, folder: str) -> DataFrame:
    return adj.asymmetric_arcs(Tables(spark, folder).adjacency())


def adjacency_vertex_issues(spark: SparkSession, folder: str) -> DataFrame:
    return adj.adjacency_vertex_issues(Tables(spark, folder).adjacency())


def adjacency_by_vertex(spark: SparkSession, folder: str) -> DataFrame:
    return adj.adjacency_by_vertex(Tables(spark, folder).adjacency())


def read_adjacency(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    lines = Tables(spark, folder).lines("adj_lines")
    return jobs.quarantined(adj.split_adjacency_lines(lines), quarantine or fresh_dir(spark, "adjacency_quarantine"))


def merge_graph_delivery(
    spark: SparkSession, folder: str, labels: str | None = None, quarantine: str | None = None
) -> DataFrame:
    """Components of the stored graph that grow by a delivery of adjacency files.

    The new label of every vertex is saved in the new folder ``labels`` for the next delivery, and
    bad lines of both inputs under ``quarantine``.
    """
    quarantine = quarantine or fresh_dir(spark, "delivery_quarantine")
    tables = Tables(spark, folder)
    delivery = tables.lines("batch_lines").where(F.col("path").startswith("graph/"))
    stored = jobs.quarantined(adj.split_adjacency_lines(tables.lines("adj_lines")), f"{quarantine}/stored")
    added = jobs.quarantined(adj.split_adjacency_lines(delivery), f"{quarantine}/delivered")
    before = cc.connected_components(adj.explode_adjacency(stored), stored.select("id")).checkpoint()
    return cc.grown_components(snapshot(cc.merge_delivery(before, added), labels or fresh_dir(spark, "component_labels")))


# ---- weighted links and distances ----------------------------------------------------

def seed_distances(spark: SparkSession, folder: str) -> DataFrame:
    return sp.seed_distances(sp.edge_vertices(Tables(spark, folder).weighted_links()), 0)


def distinct_sources(spark: SparkSession, folder: str) -> DataFrame:
    return sp.distinct_sources(Tables(spark, folder).weighted_links(), 0)


def group_in_edges(spark: SparkSession, folder: str) -> DataFrame:
    return sp.group_in_edges(Tables(spark, folder).weighted_links())


def _after_round_one(edges: DataFrame) -> DataFrame:
    return sp.shortest_distances(edges, 0, 1, all_vertices=True)


def lookup_distances(spark: SparkSession, folder: str) -> DataFrame:
    edges = Tables(spark, folder).weighted_links()
    return sp.lookup_distances(edges, _after_round_one(edges))


def improving_edges(spark: SparkSession, folder: str) -> DataFrame:
    edges = Tables(spark, folder).weighted_links()
    return sp.improving_edges(edges, _after_round_one(edges))


def relax_once(spark: SparkSession, folder: str) -> DataFrame:
    return _after_round_one(Tables(spark, folder).weighted_links())


def shortest_distances(spark: SparkSession, folder: str) -> DataFrame:
    return sp.shortest_distances(Tables(spark, folder).weighted_links(), 0, 4)


def shortest_distances_fixed_point(spark: SparkSession, folder: str) -> DataFrame:
    return sp.shortest_distances(Tables(spark, folder).weighted_links(), 0, None, with_rounds=True)


def shortest_distances_all_vertices(spark: SparkSession, folder: str) -> DataFrame:
    return sp.shortest_distances(Tables(spark, folder).weighted_links(), 0, 4, all_vertices=True)


def distances_per_source(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sp.distances_per_source(t.weighted_links(), t.sources())


def negative_cycle_check(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return sp.negative_cycle_check(t.weighted_links(), t.sources())


def shortest_routes(spark: SparkSession, folder: str) -> DataFrame:
    return rt.shortest_routes(Tables(spark, folder).weighted_links(), 0)


def strongly_connected_components(spark: SparkSession, folder: str) -> DataFrame:
    return sc.strongly_connected_components(Tables(spark, folder).links())


def hop_distances(spark: SparkSession, folder: str) -> DataFrame:
    return sp.hop_distances(Tables(spark, folder).links(), 0)


# ---- sparse matrices -----------------------------------------------------------------

def matmul(spark: SparkSession, folder: str) -> DataFrame:
    return mx.matmul(*Tables(spark, folder).operands())


def partial_products(spark: SparkSession, folder: str) -> DataFrame:
    return mx.partial_products(*Tables(spark, folder).operands())


def join_entries(spark: SparkSession, folder: str) -> DataFrame:
    return mx.join_entries(*Tables(spark, folder).operands())


def join_entries_broadcast(spark: SparkSession, folder: str) -> DataFrame:
    return mx.join_entries_broadcast(*Tables(spark, folder).operands(), side="n")


def cogroup_entries(spark: SparkSession, folder: str) -> DataFrame:
    return mx.cogroup_entries(*Tables(spark, folder).operands())


def sum_cells(spark: SparkSession, folder: str) -> DataFrame:
    return mx.sum_cells(Tables(spark, folder).coo_entries(), ("matrix", "i", "j"))


def product_summary(spark: SparkSession, folder: str) -> DataFrame:
    return mx.matrix_summary(mx.matmul(*Tables(spark, folder).operands()))


def sort_cells(spark: SparkSession, folder: str) -> DataFrame:
    return mx.sort_cells(mx.matmul(*Tables(spark, folder).operands()))


def narrow_float32_product(spark: SparkSession, folder: str) -> DataFrame:
    m, n = Tables(spark, folder).operands()
    return mx.matmul(mx.narrow_values(m), mx.narrow_values(n))


def union_operands(spark: SparkSession, folder: str) -> DataFrame:
    return mx.union_operands(*Tables(spark, folder).operands())


def matrix_profile(spark: SparkSession, folder: str) -> DataFrame:
    return mx.matrix_profile(Tables(spark, folder).coo_entries())


def inner_index_skew(spark: SparkSession, folder: str) -> DataFrame:
    return mx.inner_index_skew(*Tables(spark, folder).operands())


def product_checksum(spark: SparkSession, folder: str) -> DataFrame:
    return mx.product_checksum(*Tables(spark, folder).operands())


def gram_matrix(spark: SparkSession, folder: str) -> DataFrame:
    m, _ = Tables(spark, folder).operands()
    return mx.gram_matrix(m)


def approx_product_cells(spark: SparkSession, folder: str) -> DataFrame:
    return mx.approx_product_cells(*Tables(spark, folder).operands())


def similar_columns(spark: SparkSession, folder: str) -> DataFrame:
    return sm.similar_columns(Tables(spark, folder).read("score_entries"))


def snapshot_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    entries = Tables(spark, folder).coo_entries()
    return snapshot(entries, fresh_dir(spark, "snapshot"))


# ---- link table profiles -------------------------------------------------------------

def link_min_weights(spark: SparkSession, folder: str) -> DataFrame:
    return lk.link_min_weights(Tables(spark, folder).links())


def link_degrees(spark: SparkSession, folder: str) -> DataFrame:
    return lk.link_degrees(Tables(spark, folder).links())


def approx_distinct_vertices(spark: SparkSession, folder: str) -> DataFrame:
    return lk.approx_distinct_vertices(Tables(spark, folder).links())


def approx_out_degree_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return lk.approx_out_degree_quantiles(Tables(spark, folder).links())


def approx_hub_vertices(spark: SparkSession, folder: str) -> DataFrame:
    return lk.approx_hub_vertices(Tables(spark, folder).links())


def pagerank_links(spark: SparkSession, folder: str) -> DataFrame:
    return lk.pagerank(Tables(spark, folder).links(), 20)


# ---- text readers --------------------------------------------------------------------


def read_edges(spark: SparkSession, folder: str, quarantine: str | None = None) -> DataFrame:
    lines = Tables(spark, folder).lines("link_lines")
    return jobs.quarantined(ed.split_edge_lines(lines), quarantine or fresh_dir(spark, "edge_quarantine"))


# ---- change events -------------------------------------------------------------------


# ---- file-writing jobs ---------------------------------------------------------------

def write_matrix_lines(spark: SparkSession, folder: str) -> DataFrame:
    product = mx.matmul(*Tables(spark, folder).operands())
    return jobs.write_matrix(product, fresh_dir(spark, "matrix_lines"))


def write_sizes_lines(spark: SparkSession, folder: str) -> DataFrame:
    sizes = lp.component_sizes(Tables(spark, folder).adjacency(), 5)
    return jobs.write_sizes(sizes, fresh_dir(spark, "sizes_lines"))


def write_distances_lines(spark: SparkSession, folder: str) -> DataFrame:
    d = sp.shortest_distances(Tables(spark, folder).weighted_links(), 0, 4)
    return jobs.write_distances(d, fresh_dir(spark, "distance_lines"))


def multiply_text_files(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.multiply_text_files(
        Tables(spark, folder).lines("coo_lines"), fresh_dir(spark, "multiply_text")
    )


def multiply_text_lenient_sorted(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.multiply_text_lenient(
        Tables(spark, folder).lines("coo_lines"), fresh_dir(spark, "multiply_lenient")
    )


def component_sizes_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.component_sizes_job(
        Tables(spark, folder).lines("adj_lines"), fresh_dir(spark, "component_sizes_job")
    )


def component_sizes_validated(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.component_sizes_validated(
        Tables(spark, folder).lines("adj_lines"), fresh_dir(spark, "component_sizes_validated")
    )


def shortest_distances_job(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.shortest_distances_job(
        Tables(spark, folder).lines("link_lines"), fresh_dir(spark, "shortest_distances_job")
    )


def shortest_distances_validated(spark: SparkSession, folder: str) -> DataFrame:
    return jobs.shortest_distances_validated(
        Tables(spark, folder).lines("link_lines"), fresh_dir(spark, "shortest_distances_validated")
    )


def label_rounds_restart(spark: SparkSession, folder: str) -> DataFrame:
    store = SavedRounds(spark, fresh_dir(spark, "label_rounds"))
    return lp.propagate_labels(Tables(spark, folder).adjacency(), 5, store=store)


def distance_rounds_restart(spark: SparkSession, folder: str) -> DataFrame:
    store = SavedRounds(spark, fresh_dir(spark, "distance_rounds"))
    return sp.shortest_distances(Tables(spark, folder).weighted_links(), 0, 4, store=store)


# ---- catalog tables ------------------------------------------------------------------

def load_table(spark: SparkSession, folder: str) -> DataFrame:
    lines = Tables(spark, folder).lines("coo_lines").where(F.col("path").startswith("M/"))
    root = fresh_dir(spark, "tables")
    tables.load_table(spark, "m_matrix", lines, root, matrix="M")
    return tables.load_table(spark, "m_matrix", lines, root, matrix="M").select("i", "j", "v")


def multiply_tables_summary(spark: SparkSession, folder: str) -> DataFrame:
    lines = Tables(spark, folder).lines("coo_lines")
    m, n = (lines.where(F.col("path").startswith(folder)) for folder in ("M/", "N/"))
    root = fresh_dir(spark, "tables")
    tables.multiply_tables(spark, m, n, root)
    return tables.multiply_tables(spark, m, n, root)


# ---- structure of the link graph -------------------------------------------------------


def critical_links(spark: SparkSession, folder: str) -> DataFrame:
    return br.critical_links(adj.explode_adjacency(Tables(spark, folder).adjacency()))
