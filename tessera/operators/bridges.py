"""Critical links: edges whose loss splits what an undirected graph connects.

A spanning forest keeps everything connected, so only its edges can be critical.  Every other
edge closes a circle and makes the forest's edges on that circle harmless.  To find those
without walking any circle, each other edge gives the same random-looking mark to both of its
ends.  Cut the forest at one of its edges: the exclusive-or of all marks on one side is that of
the edges that cross the cut, and zero if there are none.

The sums on either side of every forest edge come from :func:`cut_sums`, which takes leaves and
vertices in the middle of chains out of the trees until nothing is left.  The number of rounds
grows with the logarithm of the trees' size, also for long chains and for large stars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.components import connected_components
from tessera.operators.forest import least_edges, minimum_spanning_forest
from tessera.operators.joins import lookup_join
from tessera.session import checkpoint_root


def _added(rows: DataFrame, *more) -> DataFrame:
    return rows.groupBy("id").agg(F.sum("size").alias("size"), F.bit_xor("mark").alias("mark"), F.bit_xor("check").alias("check"), *more)


def removable(edges: DataFrame, round_no: int) -> DataFrame:
    """Vertices with one or two edges, no two of them neighbours: (id, degree, first, last).

    ``edges`` are (a, b, x, y): the names of an edge and its present ends.  Where neighbours
    could both go, leaves do, and otherwise chance decides.
    """
    end = lambda own, side, other: F.struct(F.col(own).alias("id"), F.struct("a", "b", F.lit(side).alias("side"), F.col(other).alias("other")).alias("edge"))
    ends = edges.select(F.explode(F.array(end("x", 1, "y"), end("y", -1, "x"))).alias("end")).select("end.*")
    first_last = F.min("edge").alias("first"), F.max("edge").alias("last")
    few = ends.groupBy("id").agg(F.count("*").alias("degree"), *first_last).where("degree <= 2")
    claim = F.struct((F.col("degree") == 1).alias("leaf"), F.xxhash64(F.lit(round_no), "id").alias("chance"), "id", "degree", "edge")
    claims = few.select("id", "degree", F.explode(F.array_distinct(F.array("first", "last"))).alias("edge")).select("edge.a", "edge.b", claim.alias("claim"))
    won = claims.groupBy("a", "b").agg(F.max("claim").alias("claim")).select("claim.*")
    return won.groupBy("id", "degree").agg(F.count("*").alias("won"), *first_last).where("won = degree").drop("won")


def cut_sums(edges: DataFrame, weights: DataFrame) -> DataFrame:
    """(a, b, size, mark, check) of each edge (a, b) of some trees: sums over the vertices on the side of a.

    ``weights`` has (id, size, mark, check) of every vertex.  ``size`` is added up, modulo the
    sum of the whole tree; ``mark`` and ``check`` are combined by exclusive-or and must cancel
    out over each tree.
    """
    edges = edges.select("a", "b", F.col("a").alias("x"), F.col("b").alias("y")).checkpoint()
    weights, steps = weights.checkpoint(), []
    while not edges.isEmpty():
        gone = removable(edges, len(steps)).join(weights, "id").checkpoint()
        chain = F.col("degree") == 2
        # A vertex joins the one beyond its last edge.  In a chain its first edge then leads there,
        # and the cut at the last edge differs from that at the first by this vertex alone.
        steps.append(gone.select(
            "last.a", "last.b", (F.col("last.side") * F.col("size")).alias("size"), "mark", "check",
            F.when(chain, F.col("first.a")).alias("like_a"), F.when(chain, F.col("first.b")).alias("like_b"), (-F.col("first.side") * F.col("last.side")).alias("sign"),
        ))
        moved = gone.where(chain).select("first.a", "first.b", "first.side", F.col("last.other").alias("end"))
        changes = moved.unionByName(gone.select("last.a", "last.b", F.lit(0).alias("side"), F.lit(None).cast("long").alias("end")))
        kept = edges.join(changes, ["a", "b"], "left").where("side IS NULL OR side <> 0")
        edges = kept.select("a", "b", F.when(F.col("side") == 1, F.col("end")).otherwise(F.col("x")).alias("x"), F.when(F.col("side") == -1, F.col("end")).otherwise(F.col("y")).alias("y")).checkpoint()
        passed_on = gone.select(F.col("last.other").alias("id"), "size", "mark", "check", F.lit(False).alias("gone"))
        rows = weights.withColumn("gone", F.lit(False)).unionByName(passed_on).unionByName(gone.select("id", "size", "mark", "check", F.lit(True).alias("gone")))
        weights = _added(rows, F.max("gone").alias("gone")).where("NOT gone").drop("gone").checkpoint()
    found = weights.sparkSession.createDataFrame([], "a long, b long, size long, mark long, check long")
    for step in reversed(steps):
        like = found.select(F.col("a").alias("like_a"), F.col("b").alias("like_b"), F.col("size").alias("l_size"), F.col("mark").alias("l_mark"), F.col("check").alias("l_check"))
        known = step.join(like, ["like_a", "like_b"], "left")
        mixed = lambda name: F.col(name).bitwiseXOR(F.coalesce(f"l_{name}", F.lit(0))).alias(name)
        size = F.col("size") + F.coalesce(F.col("sign") * F.col("l_size"), F.lit(0))
        found = found.unionByName(known.select("a", "b", size.alias("size"), mixed("mark"), mixed("check"))).checkpoint()
    return found


def critical_links(arcs: DataFrame, *, target_rows: int | None = None) -> DataFrame:
    """(a, b, cut_off) with a < b: edges without which no path connects their ends.

    ``cut_off`` is the number of vertices in the smaller of the two parts.  Direction and
    repeats of ``arcs`` (src, dst) don't matter; arcs with a NULL end and loops are left out.
    Marks have 128 bits, so a harmless edge passes for a critical one with a chance of about
    2**-128.  Vertices with more than ``target_rows`` critical links are looked up apart.
    """
    checkpoint_root(arcs.sparkSession)
    edges = least_edges(arcs.select("src", "dst", F.lit(0).alias("weight"))).checkpoint()
    tree = minimum_spanning_forest(edges.select(F.col("a").alias("src"), "weight", F.col("b").alias("dst")), target_rows=target_rows).select("a", "b").checkpoint()
    mark = lambda seed: F.xxhash64(F.lit(seed), "a", "b")
    both = F.explode(F.array("a", "b")).alias("id")
    marks = edges.join(tree, ["a", "b"], "left_anti").select(both, F.lit(0).alias("size"), mark(1).alias("mark"), mark(2).alias("check"))
    vertices = tree.select(both).distinct().select("id", F.lit(1).alias("size"), F.lit(0).alias("mark"), F.lit(0).alias("check"))
    cuts = cut_sums(tree, _added(vertices.unionByName(marks)))
    critical = cuts.where("mark = 0 AND check = 0").select("a", "b", "size").checkpoint()

    labels = connected_components(tree.select(F.col("a").alias("src"), F.col("b").alias("dst")), target_rows=target_rows).checkpoint()
    totals = labels.groupBy("label").agg(F.count("*").alias("total"))
    named = lookup_join(critical, labels.withColumnRenamed("id", "a"), "a", target_rows=target_rows).checkpoint()
    side = F.pmod("size", "total")
    return lookup_join(named, totals, "label", target_rows=target_rows).select("a", "b", F.least(side, F.col("total") - side).alias("cut_off"))
