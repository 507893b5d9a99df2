"""Undirected connected components by alternating star steps.

Every edge is kept once, from its higher to its lower end.  A round has two steps:

* the large star links each vertex to the least neighbour of its lower neighbour;
* the small star links a vertex and all its lower neighbours to the least of them.

Both keep what is connected connected and never add edges.  When nothing moves any more, each
vertex hangs directly on the least id of its component.  Long chains settle in a number of
rounds that grows with the logarithm of their length: 11 for 4,096 vertices in random order.

Centres with a large share of all edges are found by counting and looked up apart from the
rest (:func:`tessera.operators.joins.lookup_join`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.joins import KEY_ROWS, lookup_join
from tessera.operators.labels import count_by_label
from tessera.plans.iterate import CheckpointRounds, SavedRounds, run_rounds


def symmetric_arcs(arcs: DataFrame) -> DataFrame:
    """Each arc in both directions (src, dst)."""
    both = arcs.select("src", "dst").unionByName(
        arcs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    )
    return both.where(F.col("src").isNotNull() & F.col("dst").isNotNull())


def endpoint_vertices(arcs: DataFrame, extra: DataFrame | None = None) -> DataFrame:
    """Distinct vertices of the arcs, plus the ``id`` column of ``extra`` when given."""
    ids = arcs.select(F.col("src").alias("id")).unionByName(arcs.select(F.col("dst").alias("id")))
    if extra is not None:
        ids = ids.unionByName(extra.select("id"))
    return ids.where(F.col("id").isNotNull()).distinct()


def downward_edges(arcs: DataFrame) -> DataFrame:
    """Distinct edges between different vertices, from the higher to the lower: (hi, lo)."""
    between = arcs.where(F.col("src") != F.col("dst"))
    return between.select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")).distinct()


def _least(edges: DataFrame, key: str) -> DataFrame:
    return edges.groupBy(F.col("hi").alias(key)).agg(F.min("lo").alias("least"))


def large_star(edges: DataFrame, target_rows: int | None = None) -> DataFrame:
    """Each edge moved to the least neighbour of its lower end: (hi, lo, changed)."""
    looked = _lookup(edges.select("hi", "lo"), _least(edges, "lo"), "lo", target_rows)
    moved = looked.select("hi", F.coalesce("least", "lo").alias("lo"), F.col("least").isNotNull().alias("changed"))
    return moved.groupBy("hi", "lo").agg(F.max("changed").alias("changed"))


def small_star(edges: DataFrame, target_rows: int | None = None) -> DataFrame:
    """Each vertex and its lower neighbours moved to the least of them: (hi, lo, changed)."""
    looked = _lookup(edges, _least(edges, "hi"), "hi", target_rows)
    own = F.struct("hi", F.col("least").alias("lo"), "changed")
    other = F.struct(F.col("lo").alias("hi"), F.col("least").alias("lo"), F.lit(True).alias("changed"))
    moved = looked.select(F.explode(F.when(F.col("lo") == F.col("least"), F.array(own)).otherwise(F.array(own, other))).alias("e"))
    return moved.select("e.*").groupBy("hi", "lo").agg(F.max("changed").alias("changed"))


def _lookup(edges: DataFrame, table: DataFrame, key: str, target_rows: int | None) -> DataFrame:
    return edges.join(table, key, "left") if target_rows is None else lookup_join(edges, table, key, target_rows=target_rows)


def connected_components(
    arcs: DataFrame,
    vertices: DataFrame | None = None,
    *,
    store: CheckpointRounds | SavedRounds | None = None,
    target_rows: int | None = None,
) -> DataFrame:
    """(id, label = least id in the component) for every vertex of ``arcs`` and ``vertices``.

    A centre with more than ``target_rows`` edges is looked up apart; by default that is a
    task's share of all edges, and a million at least.
    """
    spark = arcs.sparkSession
    store = store or CheckpointRounds(spark)
    edges = downward_edges(arcs).withColumn("changed", F.lit(True)).checkpoint()
    total = edges.count()
    if target_rows is None:
        target_rows = max(KEY_ROWS, total // spark.sparkContext.defaultParallelism)
    hot = target_rows if total > target_rows else None

    def step(state: DataFrame, round_no: int) -> DataFrame:
        moved = large_star(state, hot)
        # Hot centres are counted before they are looked up, so the rows are stored first.
        return small_star(moved if hot is None else moved.checkpoint(), hot)

    stars = run_rounds(lambda: edges, step, max_rounds=None, store=store).state
    labels = stars.select(F.explode(F.array(F.struct(F.col("hi").alias("id"), F.col("lo").alias("label")), F.struct(F.col("lo").alias("id"), F.col("lo").alias("label")))).alias("v")).select("v.*")
    alone = arcs.where(F.col("src") == F.col("dst")).select(F.col("src").alias("id"))
    if vertices is not None:
        alone = alone.unionByName(vertices.select("id").where(F.col("id").isNotNull()))
    return labels.unionByName(alone.select("id", F.col("id").alias("label"))).groupBy("id").agg(F.min("label").alias("label"))


def component_size_histogram(components: DataFrame) -> DataFrame:
    """How many components have each size: (size, components)."""
    return count_by_label(components).groupBy("size").agg(F.count("*").alias("components"))


def largest_components(components: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` largest components, ties to the smaller label: (rank, label, size).

    ``orderBy(...).limit(top)`` plans as a per-task top-k followed by one small merge.
    """
    sizes = count_by_label(components)
    best = sizes.orderBy(F.desc("size"), F.asc("label")).limit(top)
    ranked = best.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.desc("size"), F.asc("label"))).cast("int")
    )
    return ranked.select("rank", "label", "size")


def merge_delivery(labels: DataFrame, adjacency: DataFrame) -> DataFrame:
    """(id, label, old_label) after new adjacency lines have joined a graph of known components.

    Only the delivered arcs are followed, between the components of their ends.  ``old_label`` is
    NULL for new vertices.
    """
    arcs = adjacency.select(F.col("id").alias("src"), F.explode(F.concat(F.array("id"), "neighbors")).alias("dst")).distinct().checkpoint()
    for end in ("src", "dst"):
        known = labels.select(F.col("id").alias(end), "label")
        arcs = lookup_join(arcs, known, end).withColumn(end, F.coalesce("label", end)).drop("label").checkpoint()
    joined = connected_components(arcs).select(F.col("id").alias("old_label"), F.col("label").alias("joined")).checkpoint()
    before = labels.select("id", F.col("label").alias("old_label")).checkpoint()
    kept = lookup_join(before, joined, "old_label").select("id", F.coalesce("joined", "old_label").alias("label"), "old_label")
    added = joined.join(labels, F.col("old_label") == F.col("id"), "left_anti")
    return kept.unionByName(added.select(F.col("old_label").alias("id"), F.col("joined").alias("label"), F.lit(None).cast("long").alias("old_label")))


def grown_components(merged: DataFrame) -> DataFrame:
    """(old_label, old_size, new_label, new_size) of the components that :func:`merge_delivery` made larger."""
    old = merged.where("old_label IS NOT NULL").groupBy("old_label", F.col("label").alias("new_label")).agg(F.count("*").alias("old_size"))
    new = merged.groupBy(F.col("label").alias("new_label")).agg(F.count("*").alias("new_size"))
    return old.join(new, "new_label").where("new_size > old_size").select("old_label", "old_size", "new_label", "new_size")
