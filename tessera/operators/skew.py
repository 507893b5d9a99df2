"""Skew handling for expansion joins: split hot keys over several tasks.

A hot key is one that alone holds more than a task's fair share of the rows
(``rows / parallelism``).  At most ``parallelism`` keys can exceed that share, so the
list of hot keys has a proven size bound and is safe to collect and broadcast.

For each hot key the many-row side is spread over ``buckets`` salt values by a hash of
other columns of the row (deterministic, so a recomputed task after an executor loss
produces the same split), and the few-row side is copied once per salt value.  Keys that
are not hot keep salt 0 and join exactly as before.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class HotKeys:
    """Hot keys of one join column and how many salt buckets each one gets."""

    buckets: dict[int, int]

    def __bool__(self) -> bool:
        return bool(self.buckets)

    def table(self, spark: SparkSession, key: str = "key") -> DataFrame:
        schema = T.StructType(
            [
                T.StructField(key, T.LongType(), False),
                T.StructField("buckets", T.IntegerType(), False),
            ]
        )
        return spark.createDataFrame(sorted(self.buckets.items()), schema)


def find_hot_keys(
    df: DataFrame,
    key: str,
    *,
    target_rows: int | None = None,
    parallelism: int | None = None,
) -> HotKeys:
    """Keys of ``df[key]`` whose row count exceeds one task's share.

    ``target_rows`` defaults to ``rows / parallelism``, where parallelism defaults to the
    session's default parallelism; no more than ``parallelism`` keys can qualify.
    """
    spark = df.sparkSession
    parallelism = parallelism or max(1, spark.sparkContext.defaultParallelism)
    counts = df.where(F.col(key).isNotNull()).groupBy(key).count()
    if target_rows is None:
        total = counts.agg(F.sum("count")).collect()[0][0] or 0
        target_rows = max(1, math.ceil(total / parallelism))
    hot = counts.where(F.col("count") > target_rows).collect()
    return HotKeys({int(r[key]): int(math.ceil(r["count"] / target_rows)) for r in hot})


def spread_salt(buckets: Column, *spread: Column) -> Column:
    """Salt for a row of the many-row side: 0 unless its key is hot."""
    return F.when(buckets.isNull(), F.lit(0)).otherwise(
        F.pmod(F.xxhash64(*spread), buckets.cast("long")).cast("int")
    )


def salt_many(df: DataFrame, key: str, hot: HotKeys, spread: list[str]) -> DataFrame:
    """Add a ``salt`` column to the side with many rows per hot key."""
    if not hot:
        return df.withColumn("salt", F.lit(0))
    table = F.broadcast(hot.table(df.sparkSession, "__hot_key"))
    joined = df.join(table, F.col(key) == F.col("__hot_key"), "left")
    return joined.withColumn(
        "salt", spread_salt(F.col("buckets"), *[F.col(c) for c in spread])
    ).drop("__hot_key", "buckets")


def salt_few(df: DataFrame, key: str, hot: HotKeys) -> DataFrame:
    """Copy each row of the few-row side once per salt value of its key."""
    if not hot:
        return df.withColumn("salt", F.lit(0))
    table = F.broadcast(hot.table(df.sparkSession, "__hot_key"))
    joined = df.join(table, F.col(key) == F.col("__hot_key"), "left")
    return joined.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("buckets"), F.lit(1)) - 1))
    ).drop("__hot_key", "buckets")
