"""Shortest routes: distances together with the vertex before each on a shortest route.

Rounds compare routes by weight and then by number of edges.  The vertex before another one
thus has fewer edges behind it wherever edges weigh nothing, so following these vertices always
ends at the source.

Where edges weigh less than zero, a cycle may make routes ever shorter.  Its vertices then
follow each other in a circle, which is looked for after 16, 32, 64, ... rounds.  That finds a
cycle soon after the rounds have gone around it, however little it loses each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.numeric import checked_add
from tessera.operators.graph import PreparedArcs
from tessera.plans.iterate import CheckpointRounds, RoundLimitExceeded, RoundResult, SavedRounds, run_rounds

NEGATIVE_CYCLE = "negative-weight cycle reachable from the source"
FIRST_LOOK = 16


def circles(routes: DataFrame) -> DataFrame | None:
    """(id) of the vertices from which following ``prev`` leads back to them; None if there are none.

    Every step doubles how far each vertex looks ahead and leaves out those that see the end.
    """
    ahead = routes.where(F.col("prev").isNotNull()).select("id", "prev").checkpoint()
    for _ in range(ahead.count().bit_length()):
        further = ahead.select(F.col("id").alias("prev"), F.col("prev").alias("next"))
        ahead = ahead.join(further, "prev").select("id", F.col("next").alias("prev")).checkpoint()
        if ahead.isEmpty():
            return None
    # Whoever looks further than there are vertices sees one on a circle.
    return None if ahead.isEmpty() else ahead.select(F.col("prev").alias("id")).distinct()


def route_rounds(
    edges: DataFrame,
    source: int = 0,
    *,
    store: CheckpointRounds | SavedRounds | None = None,
    target_rows: int | None = None,
    stop_after: int | None = None,
) -> RoundResult:
    """Rounds to the fixed point; the state is (id, dist, hops, prev, changed) of reached vertices.

    Fails on a negative cycle that the source reaches, and on a sum beyond 64 bits.
    """
    spark = edges.sparkSession
    edges = edges.select("src", "weight", "dst").dropna()
    may_circle = not edges.where(F.col("weight") < 0).isEmpty()
    prepared = PreparedArcs(edges, ["dst", "weight"], target_rows=target_rows)

    def step(state: DataFrame, round_no: int) -> DataFrame:
        if may_circle and round_no > FIRST_LOOK and (round_no - 1).bit_count() == 1 and circles(state) is not None:
            raise RoundLimitExceeded(f"{NEGATIVE_CYCLE} (round {round_no})")
        total = checked_add(F.col("dist"), F.col("weight"), "a distance and an edge weight")
        route = F.struct(total.alias("dist"), (F.col("hops") + 1).alias("hops"), F.col("src").alias("prev"))
        offers = prepared.expand(state.where("changed").select("id", "dist", "hops"))
        offers = offers.groupBy(F.col("dst").alias("id")).agg(F.min(route).alias("offer"))
        known = state.select("id", F.struct("dist", "hops", "prev").alias("known"))
        length = lambda route: F.struct(F.col(f"{route}.dist").alias("dist"), F.col(f"{route}.hops").alias("hops"))
        better = F.col("offer").isNotNull() & (F.col("known").isNull() | (length("offer") < length("known")))
        best = known.join(offers, "id", "full_outer").select("id", F.when(better, F.col("offer")).otherwise(F.col("known")).alias("best"), better.alias("changed"))
        return best.select("id", "best.*", "changed")

    first = spark.range(1).select(
        F.lit(source).cast("long").alias("id"), F.lit(0).cast("long").alias("dist"), F.lit(0).cast("long").alias("hops"),
        F.lit(None).cast("long").alias("prev"), F.lit(True).alias("changed"),
    )
    return run_rounds(lambda: first, step, max_rounds=None, store=store or CheckpointRounds(spark), stop_after=stop_after, release=prepared.release)


def shortest_routes(edges: DataFrame, source: int = 0, **options) -> DataFrame:
    """(id, dist, prev) for every vertex that ``source`` reaches; ``prev`` is NULL at the source."""
    return route_rounds(edges, source, **options).state.select("id", "dist", "prev")
