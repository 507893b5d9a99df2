"""Profiles and rankings of a weighted link table ``(src, weight, dst)``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.distances import edge_vertices
from tessera.operators.graph import PreparedArcs, placed
from tessera.plans.iterate import CheckpointRounds


def link_min_weights(links: DataFrame) -> DataFrame:
    """One edge per (src, dst) with its least weight and how many rows it had."""
    return (
        links.where(F.col("weight").isNotNull())
        .groupBy("src", "dst")
        .agg(F.min("weight").alias("weight"), F.count("*").alias("edges"))
    )


def link_degrees(links: DataFrame) -> DataFrame:
    """In- and out-degree (distinct neighbours) and out-rows of every vertex."""
    pairs = links.groupBy("src", "dst").agg(F.count("*").alias("rows"))
    out = pairs.groupBy(F.col("src").alias("id")).agg(
        F.count("*").alias("out_degree"), F.sum("rows").alias("out_rows")
    )
    inc = pairs.groupBy(F.col("dst").alias("id")).agg(F.count("*").alias("in_degree"))
    return out.join(inc, "id", "full_outer").select(
        "id",
        F.coalesce("out_degree", F.lit(0)).cast("bigint").alias("out_degree"),
        F.coalesce("in_degree", F.lit(0)).cast("bigint").alias("in_degree"),
        F.coalesce("out_rows", F.lit(0)).cast("bigint").alias("out_rows"),
    )


def approx_distinct_vertices(links: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of the distinct src and dst ids."""
    ids = links.select(F.explode(F.array("src", "dst")).alias("id"))
    return ids.agg(F.approx_count_distinct("id", rsd).cast("double").alias("vertices"))


def approx_out_degree_quantiles(links: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p90 and p99 of distinct out-degree over tails."""
    degrees = links.select("src", "dst").distinct().groupBy("src").agg(F.count("*").alias("d"))
    q = F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy)
    return degrees.agg(q.alias("q")).select(
        F.col("q")[0].cast("bigint").alias("p50"),
        F.col("q")[1].cast("bigint").alias("p90"),
        F.col("q")[2].cast("bigint").alias("p99"),
    )


def approx_hub_vertices(links: DataFrame, share: float = 0.01) -> DataFrame:
    """Tails holding more than ``share`` of all rows, with their estimated share.

    Per-tail counts are reduced by partial aggregation before the shuffle and filtered
    against ``share * n``; at most ``1 / share`` tails pass, so the result stays small.
    The counts are exact, which is within any estimate tolerance.
    """
    total = links.count()
    counts = links.groupBy(F.col("src").alias("id")).agg(F.count("*").alias("c"))
    return counts.where(F.col("c") > F.lit(share * total)).select(
        "id", (F.col("c") / F.lit(float(max(total, 1)))).alias("share_estimate")
    )


def pagerank(
    links: DataFrame,
    rounds: int = 20,
    damping: float = 0.85,
    *,
    target_rows: int | None = None,
) -> DataFrame:
    """PageRank over distinct (src, dst) arcs without self loops, ignoring weights.

    Dangling vertices (no out-arcs) spread their rank evenly over all vertices.  Each
    round is one expansion over the prepared arcs plus one join with the vertex table;
    the only value the driver sees per round is the dangling rank total.
    """
    spark = links.sparkSession
    store = CheckpointRounds(spark)
    arcs = links.select("src", "dst").where(F.col("src") != F.col("dst")).distinct()
    out = arcs.groupBy("src").agg(F.count("*").alias("out"))
    vertices = placed(
        edge_vertices(links.select("src", "dst"))
        .join(out.withColumnRenamed("src", "id"), "id", "left")
        .select("id", F.coalesce("out", F.lit(0)).alias("out")),
        ["id"],
    )
    n = vertices.count()
    prepared = PreparedArcs(arcs, ["dst"], target_rows=target_rows)
    ranks = vertices.select("id", "out", F.lit(1.0 / n).alias("rank"))
    ranks = store.save(0, ranks, 0)
    for round_no in range(1, rounds + 1):
        dangling = ranks.where(F.col("out") == 0).agg(F.sum("rank")).collect()[0][0] or 0.0
        senders = ranks.where(F.col("out") > 0).select(
            "id", (F.col("rank") / F.col("out")).alias("share")
        )
        incoming = prepared.expand(senders).groupBy(F.col("dst").alias("id")).agg(
            F.sum("share").alias("incoming")
        )
        base = (1.0 - damping) / n + damping * dangling / n
        ranks = store.save(
            round_no,
            vertices.join(incoming, "id", "left").select(
                "id",
                "out",
                (F.lit(base) + F.lit(damping) * F.coalesce("incoming", F.lit(0.0))).alias("rank"),
            ),
            0,
        )
    prepared.release()
    vertices.unpersist()
    return ranks.select("id", "rank")
