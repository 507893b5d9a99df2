"""Strongly connected components: vertices that can all reach each other along arcs.

Each pass works on the arcs that may still lie inside a component:

1. Arcs from a vertex that none enters, or into one that none leaves, are trimmed.
2. Forward, every vertex takes the least id that reaches it as its colour.  Components never
   spread over two colours, so arcs between colours go.
3. Backward from the vertex that gave its id to a colour, all vertices that reach it are one
   component.  Its arcs go, too, and the next pass takes the rest.

A vertex that no pass finds is a component of its own.  Only counts pass through the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.components import endpoint_vertices
from tessera.operators.labels import message_arcs, propagate
from tessera.session import checkpoint_root

#: Trimming goes on in a pass while it removes at least this share of the arcs.
WORTHWHILE = 0.05


def trimmed(arcs: DataFrame) -> DataFrame:
    """Arcs whose tail has an arc into it and whose head has one out of it."""
    entered = arcs.select(F.col("dst").alias("src")).distinct()
    left = arcs.select(F.col("src").alias("dst")).distinct()
    return arcs.join(entered, "src", "left_semi").join(left, "dst", "left_semi").select("src", "dst")


def same_value(arcs: DataFrame, values: DataFrame) -> DataFrame:
    """Arcs whose ends have an equal ``label``, with it."""
    at_src = arcs.join(values.select(F.col("id").alias("src"), "label"), "src")
    return at_src.join(values.select(F.col("id").alias("dst"), "label"), ["dst", "label"]).select("src", "dst", "label")


def strongly_connected_components(arcs: DataFrame, *, target_rows: int | None = None) -> DataFrame:
    """(id, label = least id in the component) for every vertex of ``arcs`` (src, dst)."""
    checkpoint_root(arcs.sparkSession)
    vertices, found = endpoint_vertices(arcs), []
    left = message_arcs(arcs).checkpoint()
    number = left.count()
    while number:
        before = number
        left = trimmed(left).checkpoint()
        number = left.count()
        if before - number > WORTHWHILE * before or not number:
            continue
        seeds = endpoint_vertices(left).select("id", F.col("id").alias("label"))
        colours = propagate(seeds, left, max_rounds=None, target_rows=target_rows).state.select("id", "label")
        inside = same_value(left, colours).checkpoint()
        roots = colours.where("id = label")
        backward = inside.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
        component = propagate(roots, backward, max_rounds=None, target_rows=target_rows).state.select("id", "label")
        found.append(component)
        ids = component.select("id")
        rest = inside.join(ids, F.col("src") == F.col("id"), "left_anti").join(ids, F.col("dst") == F.col("id"), "left_anti")
        left = rest.select("src", "dst").checkpoint()
        number = left.count()
    alone = vertices.select("id", F.col("id").alias("label"))
    if not found:
        return alone
    known = reduce(DataFrame.unionByName, found)
    return vertices.join(known, "id", "left").select("id", F.coalesce("label", "id").alias("label"))
