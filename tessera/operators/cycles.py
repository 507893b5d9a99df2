"""Cycles of negative weight, and who can reach them.

Every vertex starts at 0, and rounds look for routes that end in it and weigh less than that.  Only
heads of negative edges and what follows them ever fall, so a graph without negative cycles settles
after a few rounds over few vertices, however many sources are asked for.

With a negative cycle the rounds never settle, but the vertices before each on its route soon
follow each other in a circle.  Whatever can reach it is then marked and left out, and the rest of
the graph is searched again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.numeric import checked_add
from tessera.operators.graph import PreparedArcs
from tessera.operators.routes import circles
from tessera.plans.iterate import CheckpointRounds, run_rounds
from tessera.session import checkpoint_root

#: Circles are looked for after this many rounds, and whenever their number has doubled.
FIRST_LOOK = 8


def negative_cycles(edges: DataFrame, *, target_rows: int | None = None) -> DataFrame | None:
    """(id) of vertices on cycles that weigh less than zero, some of every graph that has any; else None."""
    checkpoint_root(edges.sparkSession)
    least = F.min(F.struct(F.col("weight").alias("dist"), F.col("src").alias("prev"))).alias("best")
    first = edges.where(F.col("weight") < 0).groupBy(F.col("dst").alias("id")).agg(least)
    state = first.select("id", "best.*", F.lit(True).alias("changed")).checkpoint()
    if state.isEmpty():
        return None
    prepared = PreparedArcs(edges, ["dst", "weight"], target_rows=target_rows)
    done = 1
    while not state.where("changed").isEmpty():
        if done >= FIRST_LOOK and done.bit_count() == 1:
            found = circles(state)
            if found is not None:
                prepared.release()
                return found
        total = checked_add(F.col("dist"), F.col("weight"), "a distance and an edge weight")
        offers = prepared.expand(state.where("changed").select("id", "dist"))
        offers = offers.select(F.col("dst").alias("id"), F.struct(total.alias("dist"), F.col("src").alias("prev")).alias("offer"))
        offers = offers.where("offer.dist < 0").groupBy("id").agg(F.min("offer").alias("offer"))
        known = state.select("id", F.struct("dist", "prev").alias("known"))
        better = F.col("offer").isNotNull() & (F.col("known").isNull() | (F.col("offer.dist") < F.col("known.dist")))
        best = F.when(better, F.col("offer")).otherwise(F.col("known")).alias("best")
        state = known.join(offers, "id", "full_outer").select("id", best, better.alias("changed")).select("id", "best.*", "changed").checkpoint()
        done += 1
    prepared.release()
    return None


def upstream(edges: DataFrame, targets: DataFrame, *, target_rows: int | None = None) -> DataFrame:
    """(id) of ``targets`` and of every vertex that can reach one of them."""
    prepared = PreparedArcs(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")).distinct(), target_rows=target_rows)

    def step(state: DataFrame, round_no: int) -> DataFrame:
        met = prepared.expand(state.where("changed").select("id")).select(F.col("dst").alias("id"), F.lit(True).alias("changed"))
        return state.select("id", F.lit(False).alias("changed")).unionByName(met).groupBy("id").agg(F.min("changed").alias("changed"))

    first = targets.select("id", F.lit(True).alias("changed"))
    return run_rounds(lambda: first, step, max_rounds=None, store=CheckpointRounds(edges.sparkSession), release=prepared.release).state.select("id")


def negative_cycle_check(edges: DataFrame, sources: DataFrame, *, target_rows: int | None = None) -> DataFrame:
    """Per request (query_id, source): whether a negative-weight cycle is reachable from its source."""
    edges = edges.select("src", "weight", "dst").dropna()
    asked = sources.select("query_id", "source", F.lit(False).alias("negative_cycle"))
    while (found := negative_cycles(edges, target_rows=target_rows)) is not None:
        reaching = upstream(edges, found, target_rows=target_rows).select(F.col("id").alias("source"), F.lit(True).alias("found"))
        reached = F.col("negative_cycle") | F.coalesce("found", F.lit(False))
        asked = asked.join(reaching, "source", "left").select("query_id", "source", reached.alias("negative_cycle")).checkpoint()
        if asked.where(~F.col("negative_cycle")).isEmpty():
            break
        # What cannot reach these cycles has no edge to what can.
        edges = edges.join(reaching.select(F.col("source").alias("src")), "src", "left_anti").select("src", "weight", "dst").checkpoint()
    return asked
