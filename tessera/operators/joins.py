"""Equi-joins that stay balanced when a few keys hold a large share of the rows or the work.

:func:`skew_join` counts the rows of every key on both sides once and joins the counts, so
that a key's work (rows x rows) is known before any row is moved.  A key with more than a
task's share of the work becomes a grid: the left rows are spread over its rows and copied to
every column, the right rows the other way round, and each pair of rows meets in exactly one
cell.  All other keys join as usual.

:func:`lookup_join` finds the single match of many rows.  Matches of keys that many rows look
for are sent to every task, so those rows stay where they are.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.skew import find_hot_keys

#: Rows of one key, and pairs of rows, that a task takes without help.
KEY_ROWS = 1_000_000
KEY_PAIRS = 20_000_000


def grid_of(left_rows: int, right_rows: int, cells: int, cell_rows: int) -> tuple[int, int]:
    """How many parts each side of a key is split into, for about ``cells`` cells.

    The longer side is split first: that copies the fewest rows.
    """
    left = math.sqrt(cells * left_rows / max(right_rows, 1))
    left = min(max(left, 1, left_rows / cell_rows), cells, left_rows or 1)
    right = min(max(cells / left, 1, right_rows / cell_rows), right_rows or 1)
    return math.ceil(left), math.ceil(right)


def work_grid(
    left: DataFrame, right: DataFrame, left_key: str, right_key: str, target_rows: int | None = None
) -> list[tuple[int, int, int]]:
    """(key, left parts, right parts) of each key that is too much for one task.

    ``target_rows`` replaces the rows of a key that count as many; a cell then takes that
    many squared pairs.  Otherwise a key must also exceed a task's fair share, so that there
    are at most three such keys for each task that can run at once.
    """
    counts = (
        left.where(F.col(left_key).isNotNull()).groupBy(F.col(left_key).alias("key")).agg(F.count("*").alias("l"))
        .join(right.where(F.col(right_key).isNotNull()).groupBy(F.col(right_key).alias("key")).agg(F.count("*").alias("r")), "key", "full_outer")
        .select("key", F.coalesce("l", F.lit(0)).alias("l"), F.coalesce("r", F.lit(0)).alias("r"))
        .withColumn("pairs", F.col("l").cast("double") * F.col("r"))
    ).persist()
    rows, pairs = target_rows, (target_rows or 0) ** 2
    if target_rows is None:
        tasks = left.sparkSession.sparkContext.defaultParallelism
        total = counts.agg(F.sum("l"), F.sum("r"), F.sum("pairs")).collect()[0]
        rows = max(KEY_ROWS, max(total[0] or 0, total[1] or 0) / tasks)
        pairs = max(KEY_PAIRS, (total[2] or 0) / tasks)
    heavy = counts.where((F.col("pairs") > pairs) | (F.greatest("l", "r") > rows)).collect()
    counts.unpersist()
    return [(row["key"], *grid_of(row["l"], row["r"], max(1, math.ceil(row["pairs"] / pairs)), rows)) for row in heavy]


def skew_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_spread: list[str],
    right_spread: list[str],
    *,
    target_rows: int | None = None,
) -> DataFrame:
    """Inner join ``left[left_key] == right[right_key]`` with heavy keys split over tasks.

    ``left_spread`` and ``right_spread`` name columns whose hash spreads the rows of a key, so
    that a repeated task makes the same split.  Both inputs keep all their columns, whose
    names must differ.
    """
    grid = work_grid(left, right, left_key, right_key, target_rows)
    if not grid:
        return left.join(right, F.col(left_key) == F.col(right_key))
    grid = F.broadcast(left.sparkSession.createDataFrame(grid, "__key long, __own int, __other int"))

    def cells(side: DataFrame, key: str, spread: list[str], own: str, other: str) -> DataFrame:
        part = F.coalesce(F.pmod(F.xxhash64(*spread), F.col(own)).cast("int"), F.lit(0))
        return (
            side.join(grid, F.col(key) == F.col("__key"), "left")
            .withColumn("__part", part)
            .withColumn("__copy", F.explode(F.sequence(F.lit(0), F.coalesce(F.col(other), F.lit(1)) - 1)))
            .drop("__key", "__own", "__other")
        )

    lhs = cells(left, left_key, left_spread, "__own", "__other").withColumnsRenamed({"__part": "__l", "__copy": "__r"})
    rhs = cells(right, right_key, right_spread, "__other", "__own").withColumnsRenamed({"__part": "__r2", "__copy": "__l2"})
    met = (F.col(left_key) == F.col(right_key)) & (F.col("__l") == F.col("__l2")) & (F.col("__r") == F.col("__r2"))
    return lhs.join(rhs, met).drop("__l", "__r", "__l2", "__r2")


def lookup_join(rows: DataFrame, table: DataFrame, key: str, *, target_rows: int | None = None) -> DataFrame:
    """Left join of ``rows`` with ``table``, which holds each value of ``key`` once.

    ``target_rows`` are the rows above which a key counts as hot.  ``rows`` is read up to three times, so pass a stored table.
    """
    hot = sorted(find_hot_keys(rows, key, target_rows=target_rows).buckets)
    if not hot:
        return rows.join(table, key, "left")
    is_hot = F.coalesce(F.col(key).isin(hot), F.lit(False))
    met = rows.where(is_hot).join(F.broadcast(table.where(is_hot)), key, "left")
    return met.unionByName(rows.where(~is_hot).join(table.where(~is_hot), key, "left"))
