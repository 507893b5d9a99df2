"""Least-label propagation along listed arcs (the components job).

Each declared vertex (first field of a good adjacency line) starts with its own id as its
label.  In each synchronous round every vertex takes the least of its label and the labels
its in-neighbours held at the start of the round.  Vertices only listed as neighbours get
labels from in-neighbours only; they have no out-arcs, so they send nothing.

With a round limit (five, as the components job runs it) a label is the least declared id
within that many hops upstream, so one long component can show several labels.  Without a
limit the rounds run to the fixed point, where a label is the least declared id that
reaches the vertex.

Only vertices whose label changed in the last round send messages: labels only fall, so a
vertex that did not change has nothing new to tell its neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.graph import PreparedArcs
from tessera.plans.iterate import CheckpointRounds, RoundResult, SavedRounds, run_rounds
from tessera.sources.adjacency import explode_adjacency


def seed_labels(adjacency: DataFrame) -> DataFrame:
    """Every declared vertex labelled with its own id: (id, label)."""
    return adjacency.select("id").distinct().select("id", F.col("id").alias("label"))


def label_messages(arcs: DataFrame, labels: DataFrame) -> DataFrame:
    """Each labelled vertex's label delivered along its out-arcs: (id = head, label)."""
    return arcs.join(labels.withColumnRenamed("id", "src"), "src").select(
        F.col("dst").alias("id"), "label"
    )


def min_label(labels: DataFrame) -> DataFrame:
    """Least label per vertex over its state and its messages."""
    return labels.groupBy("id").agg(F.min("label").alias("label"))


def label_round(labels: DataFrame, arcs: DataFrame) -> DataFrame:
    """One synchronous round without frontier bookkeeping: state plus messages, then min."""
    return min_label(labels.unionByName(label_messages(arcs, labels)))


def message_arcs(arcs: DataFrame) -> DataFrame:
    """Distinct arcs between different vertices; repeats and self loops never lower a label."""
    return arcs.where(F.col("src") != F.col("dst")).select("src", "dst").distinct()


def _round_step(prepared: PreparedArcs):
    def step(state: DataFrame, round_no: int) -> DataFrame:
        frontier = state.where("changed").select("id", "label")
        candidates = (
            prepared.expand(frontier)
            .groupBy(F.col("dst").alias("id"))
            .agg(F.min("label").alias("candidate"))
        )
        merged = state.select("id", F.col("label").alias("old")).join(candidates, "id", "full_outer")
        new = merged.select("id", F.least("old", "candidate").alias("label"), "old")
        return new.select(
            "id",
            "label",
            (F.col("old").isNull() | (F.col("label") < F.col("old"))).alias("changed"),
        )

    return step


def propagate(
    seeds: DataFrame,
    arcs: DataFrame,
    *,
    max_rounds: int | None,
    store: CheckpointRounds | SavedRounds | None = None,
    target_rows: int | None = None,
    stop_after: int | None = None,
) -> RoundResult:
    """Run label rounds from ``seeds`` (id, label) along ``arcs`` (src, dst)."""
    spark = seeds.sparkSession
    store = store or CheckpointRounds(spark)
    prepared = PreparedArcs(message_arcs(arcs), ["dst"], target_rows=target_rows)
    return run_rounds(
        lambda: seeds.select("id", "label", F.lit(True).alias("changed")),
        _round_step(prepared),
        max_rounds=max_rounds,
        store=store,
        stop_after=stop_after,
        release=prepared.release,
    )


def propagate_labels(
    adjacency: DataFrame,
    max_rounds: int | None = 5,
    *,
    store: CheckpointRounds | SavedRounds | None = None,
    stop_after: int | None = None,
    with_rounds: bool = False,
    target_rows: int | None = None,
) -> DataFrame:
    """Labels after ``max_rounds`` rounds (or at the fixed point when None): (id, label).

    ``with_rounds`` adds ``rounds``, the last round that changed a label.
    """
    result = propagate(
        seed_labels(adjacency),
        explode_adjacency(adjacency),
        max_rounds=max_rounds,
        store=store,
        stop_after=stop_after,
        target_rows=target_rows,
    )
    out = result.state.select("id", "label")
    if with_rounds:
        out = out.withColumn("rounds", F.lit(result.last_change).cast("int"))
    return out


def count_by_label(labels: DataFrame) -> DataFrame:
    """Vertices per label: (label, size)."""
    return labels.groupBy("label").agg(F.count("*").alias("size"))


def component_sizes(adjacency: DataFrame, max_rounds: int | None = 5, **kw) -> DataFrame:
    """Number of vertices holding each label after the label rounds: (label, size)."""
    return count_by_label(propagate_labels(adjacency, max_rounds, **kw))


def undirected_rounds(arcs: DataFrame, vertices: DataFrame, max_rounds: int | None = 5, **kw) -> DataFrame:
    """Labels after rounds in which every vertex of either table speaks, in both directions."""
    both = arcs.select("src", "dst").unionByName(arcs.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    ids = both.select(F.col("src").alias("id")).unionByName(vertices.select("id")).distinct()
    return propagate(ids.select("id", F.col("id").alias("label")), both, max_rounds=max_rounds, **kw).state.select("id", "label")
