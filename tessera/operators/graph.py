"""Arcs prepared once for many rounds of message passing.

The arcs are the loop invariant of every iterative graph job, so they are shuffled once:
hot tails (one vertex holding a large share of all arcs, such as a hub) are spread over
several salt values by a hash of the head, the arcs are hash-partitioned on
``(src, salt)`` and persisted with a reliable checkpoint.  Each round then only shuffles
its frontier (the vertices whose value changed in the last round, copied once per salt
value of a hot vertex) to meet the arcs where they already are.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.skew import HotKeys, find_hot_keys, salt_few, salt_many
from tessera.session import checkpoint_root


def placed(table: DataFrame, keys: list[str], partitions: int | None = None) -> DataFrame:
    """``table`` checkpointed by ``keys`` and in their order, so that joins on them neither move nor sort it.

    It is also cached, since reading a checkpoint takes longer than most joins; unpersist it when done.
    """
    spark = table.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Adaptive execution would forget how the checkpoint is partitioned and sorted.
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        return table.repartition(partitions, *keys).sortWithinPartitions(*keys).checkpoint(eager=True).persist(StorageLevel.MEMORY_AND_DISK)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


class PreparedArcs:
    """Arcs ``(src, dst[, extra...])`` partitioned for repeated frontier expansion."""

    def __init__(
        self,
        arcs: DataFrame,
        spread: list[str] | None = None,
        *,
        target_rows: int | None = None,
        partitions: int | None = None,
    ):
        spark = arcs.sparkSession
        checkpoint_root(spark)
        self.columns = [c for c in arcs.columns if c != "src"]
        spread = spread or self.columns
        # The input is read three times below (two counting passes and the checkpoint);
        # keeping it for the preparation avoids parsing it again each time.
        arcs = arcs.persist(StorageLevel.MEMORY_AND_DISK)
        self.hot: HotKeys = find_hot_keys(arcs, "src", target_rows=target_rows)
        self.keys = ["src", "salt"] if self.hot else ["src"]
        salted = salt_many(arcs, "src", self.hot, spread) if self.hot else arcs
        self.arcs = placed(salted, self.keys, partitions)
        arcs.unpersist()

    def release(self) -> None:
        """Give up the cached arcs; the checkpoint stays."""
        self.arcs.unpersist()

    def expand(self, frontier: DataFrame, key: str = "id") -> DataFrame:
        """Join frontier rows (``key`` plus values) with their out-arcs.

        Returns the frontier's columns (``key`` renamed to ``src``) plus the arc columns.
        """
        frontier = frontier.withColumnRenamed(key, "src")
        if self.hot:
            frontier = salt_few(frontier, "src", self.hot)
        return frontier.join(self.arcs, self.keys).drop("salt")
