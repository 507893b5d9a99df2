"""Single- and multi-source shortest distances by synchronous Bellman-Ford rounds.

Edges are directed ``src -> dst`` with a 64-bit ``weight``; parallel edges and repeats all
count.  Before round 1 the source has distance 0 and every other vertex is unreached
(NULL).  Round r sets ``d(v) = min(d(v), min over u -> v of d(u) + w)`` using the distances
held at the start of the round, so after r rounds ``d(v)`` is the least weight of a path
of at most r edges.  Sums beyond 64 bits fail the job.

The state holds reached vertices only, keyed by ``(query_id, id)`` so that many sources
run in the same jobs.  Only vertices whose distance fell in the last round send: the
others' offers were already taken.  Edges are prepared once
(:class:`tessera.operators.graph.PreparedArcs`), with hub tails split over tasks.

Requests for one source that run to the fixed point go through
:mod:`tessera.operators.routes`, which finds negative cycles early.  With many sources, any simple path
weighs at least the sum of the negative per-pair minimum weights, so a distance below that
bound proves a negative cycle; as a last resort a run still changing in round |V| fails.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.numeric import checked_add
from tessera.operators.cycles import negative_cycle_check
from tessera.operators.graph import PreparedArcs
from tessera.operators.routes import NEGATIVE_CYCLE, route_rounds
from tessera.plans.iterate import CheckpointRounds, SavedRounds, run_rounds

# Sources tables at most this long are broadcast to the round joins.
MAX_BROADCAST_SOURCES = 100_000


def edge_vertices(edges: DataFrame) -> DataFrame:
    """Distinct src and dst of the edges: (id)."""
    return (
        edges.select(F.col("src").alias("id"))
        .unionByName(edges.select(F.col("dst").alias("id")))
        .distinct()
    )


def seed_distances(vertices: DataFrame, source: int = 0) -> DataFrame:
    """Distance 0 for the source, NULL for every other vertex; the source is always present."""
    ids = vertices.select("id").unionByName(
        vertices.sparkSession.range(1).select(F.lit(source).cast("bigint").alias("id"))
    ).distinct()
    return ids.select(
        "id", F.when(F.col("id") == source, F.lit(0).cast("bigint")).alias("dist")
    )


def distinct_sources(edges: DataFrame, source: int = 0) -> DataFrame:
    """Distinct edge tails with their initial distance (0 at the source, else NULL)."""
    tails = edges.select(F.col("src").alias("id")).distinct()
    return tails.select("id", F.when(F.col("id") == source, F.lit(0).cast("bigint")).alias("dist"))


def group_in_edges(edges: DataFrame) -> DataFrame:
    """Each vertex's incoming edges as a sorted (src, weight) list, repeats kept."""
    return edges.groupBy(F.col("dst").alias("id")).agg(
        F.sort_array(F.collect_list(F.struct("src", "weight"))).alias("in_edges")
    )


def lookup_distances(edges: DataFrame, distances: DataFrame) -> DataFrame:
    """Both endpoints' distances attached to every edge; unknown vertices give NULL."""
    d = distances.select("id", "dist")
    with_src = edges.join(
        d.select(F.col("id").alias("src"), F.col("dist").alias("src_dist")), "src", "left"
    )
    return with_src.join(
        d.select(F.col("id").alias("dst"), F.col("dist").alias("dst_dist")), "dst", "left"
    ).select("src", "weight", "dst", "src_dist", "dst_dist")


def improving_edges(edges: DataFrame, distances: DataFrame) -> DataFrame:
    """Edges from a reached tail that would strictly shorten the head's distance."""
    looked = lookup_distances(edges, distances)
    offer = checked_add(F.col("src_dist"), F.col("weight"), "a distance and an edge weight")
    return looked.where(
        F.col("src_dist").isNotNull() & (F.col("dst_dist").isNull() | (F.col("dst_dist") > offer))
    ).select("src", "weight", "dst")


def relax(edges: DataFrame, distances: DataFrame) -> DataFrame:
    """One min-plus step over all edges: (id, dist) for every vertex of ``distances``."""
    offers = (
        edges.join(distances.select(F.col("id").alias("src"), F.col("dist").alias("d")), "src")
        .where(F.col("d").isNotNull())
        .groupBy(F.col("dst").alias("id"))
        .agg(F.min(checked_add(F.col("d"), F.col("weight"), "a distance and an edge weight")).alias("offer"))
    )
    return distances.join(offers, "id", "full_outer").select(
        "id", F.least("dist", "offer").alias("dist")
    )


def negative_bound(edges: DataFrame) -> int:
    """Least possible weight of a simple path: the sum of negative per-pair minimum weights."""
    row = (
        edges.groupBy("src", "dst")
        .agg(F.min("weight").alias("w"))
        .where(F.col("w") < 0)
        .agg(F.sum("w"))
        .collect()[0][0]
    )
    return int(row or 0)


def _step(prepared: PreparedArcs, limits: DataFrame | None, bound: int | None, fail: bool):
    def step(state: DataFrame, round_no: int) -> DataFrame:
        frontier = state.where(F.col("changed") & F.col("dist").isNotNull()).select(
            "query_id", "id", "dist"
        )
        if limits is not None:
            frontier = frontier.join(limits, "query_id").where(
                F.col("max_rounds").isNull() | (F.col("max_rounds") >= round_no)
            ).drop("max_rounds")
        offers = (
            prepared.expand(frontier)
            .groupBy("query_id", F.col("dst").alias("id"))
            .agg(
                F.min(checked_add(F.col("dist"), F.col("weight"), "a distance and an edge weight")).alias(
                    "offer"
                )
            )
        )
        merged = state.select("query_id", "id", F.col("dist").alias("old")).join(
            offers, ["query_id", "id"], "full_outer"
        )
        dist = F.least("old", "offer")
        if bound is not None and fail:
            dist = F.when(dist < F.lit(bound), F.raise_error(F.lit(NEGATIVE_CYCLE))).otherwise(dist)
        out = merged.select(
            "query_id",
            "id",
            dist.cast("bigint").alias("dist"),
            (F.col("offer").isNotNull() & (F.col("old").isNull() | (F.col("offer") < F.col("old")))).alias(
                "changed"
            ),
        )
        if bound is not None and not fail:
            # Queries proven to reach a negative cycle stop sending.
            out = out.withColumn(
                "changed", F.col("changed") & ~F.coalesce(F.col("dist") < F.lit(bound), F.lit(False))
            )
        return out

    return step


def multi_source_distances(
    edges: DataFrame,
    sources: DataFrame,
    *,
    max_rounds: int | None = None,
    store: CheckpointRounds | SavedRounds | None = None,
    fail_on_cycle: bool = True,
    target_rows: int | None = None,
    stop_after: int | None = None,
):
    """Run Bellman-Ford rounds for every ``sources`` row (query_id, source[, max_rounds]).

    Returns the round result whose state is (query_id, id, dist, changed) over reached
    vertices.  A per-row ``max_rounds`` column overrides ``max_rounds``; NULL there means
    the fixed point.
    """
    spark = edges.sparkSession
    store = store or CheckpointRounds(spark)
    edges = edges.select("src", "weight", "dst").where(
        F.col("src").isNotNull() & F.col("dst").isNotNull() & F.col("weight").isNotNull()
    )
    limits = None
    has_limits = "max_rounds" in sources.columns
    per_query_fixed = False
    if has_limits:
        limits = sources.select("query_id", F.col("max_rounds").cast("int").alias("max_rounds"))
        if limits.count() <= MAX_BROADCAST_SOURCES:
            limits = F.broadcast(limits)
        per_query_fixed = limits.where(F.col("max_rounds").isNull()).limit(1).count() > 0
        loop_limit = None if per_query_fixed else limits.agg(F.max("max_rounds")).collect()[0][0]
    else:
        loop_limit = max_rounds
        per_query_fixed = max_rounds is None
    bound = negative_bound(edges) if per_query_fixed else None
    if bound is not None and bound >= 0:
        bound = None
    prepared = PreparedArcs(edges, ["dst", "weight"], target_rows=target_rows)
    seeds = sources.select(
        "query_id", F.col("source").cast("bigint").alias("id"), F.lit(0).cast("bigint").alias("dist"),
        F.lit(True).alias("changed"),
    )
    vertex_count = {}

    def guard() -> int:
        if "n" not in vertex_count:
            vertex_count["n"] = edge_vertices(edges).count()
        return vertex_count["n"]

    return run_rounds(
        lambda: seeds,
        _step(prepared, limits, bound, fail_on_cycle),
        max_rounds=loop_limit,
        store=store,
        guard=guard,
        guard_message=NEGATIVE_CYCLE,
        stop_after=stop_after,
        guard_raises=fail_on_cycle,
        release=prepared.release,
    )


def single_source(spark, source: int) -> DataFrame:
    """A one-row request table for ``source``."""
    return spark.range(1).select(
        F.lit(0).cast("bigint").alias("query_id"), F.lit(source).cast("bigint").alias("source")
    )


def shortest_distances(
    edges: DataFrame,
    source: int = 0,
    max_rounds: int | None = 4,
    *,
    all_vertices: bool = False,
    with_rounds: bool = False,
    store: CheckpointRounds | SavedRounds | None = None,
    target_rows: int | None = None,
    stop_after: int | None = None,
) -> DataFrame:
    """Distances from ``source``: (id, dist[, rounds]).

    Rows are the distinct heads of edges (every endpoint plus the source with
    ``all_vertices``); unreached vertices have NULL.  ``max_rounds=None`` runs to the fixed
    point and fails on a reachable negative cycle.
    """
    edges = edges.select("src", "weight", "dst").where(F.col("weight").isNotNull())
    options = {"store": store, "target_rows": target_rows, "stop_after": stop_after}
    if max_rounds is None:
        result = route_rounds(edges, source, **options)
    else:
        result = multi_source_distances(edges, single_source(edges.sparkSession, source), max_rounds=max_rounds, **options)
    reached = result.state.select("id", "dist")
    if all_vertices:
        ids = edge_vertices(edges).unionByName(
            edges.sparkSession.range(1).select(F.lit(source).cast("bigint").alias("id"))
        ).distinct()
    else:
        ids = edges.select(F.col("dst").alias("id")).distinct()
    out = ids.join(reached, "id", "left")
    if with_rounds:
        out = out.withColumn("rounds", F.lit(result.last_change).cast("int"))
    return out


def distances_per_source(
    edges: DataFrame, sources: DataFrame, *, target_rows: int | None = None
) -> DataFrame:
    """Distances for every request (query_id, source, max_rounds): (query_id, id, dist)."""
    edges = edges.select("src", "weight", "dst").where(F.col("weight").isNotNull())
    result = multi_source_distances(edges, sources, target_rows=target_rows)
    heads = edges.select(F.col("dst").alias("id")).distinct()
    # One output row per request and head, as the result promises.
    grid = heads.join(sources.select("query_id"))
    return grid.join(result.state.select("query_id", "id", "dist"), ["query_id", "id"], "left").select(
        "query_id", "id", "dist"
    )


def hop_distances(edges: DataFrame, source: int = 0, *, target_rows: int | None = None) -> DataFrame:
    """Fewest edges from ``source`` to every vertex it reaches (source included): (id, hops)."""
    unit = edges.select("src", F.lit(1).cast("bigint").alias("weight"), "dst").where(
        F.col("src") != F.col("dst")
    ).distinct()
    result = multi_source_distances(
        unit, single_source(edges.sparkSession, source), max_rounds=None, target_rows=target_rows
    )
    return result.state.select("id", F.col("dist").cast("int").alias("hops"))
