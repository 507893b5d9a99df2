"""Snapshots: save an intermediate result to Parquet and read it back.

Parquet keeps column types, NULLs, repeats and the sign of zero exactly, so a snapshot is a
lossless hand-over between rounds or between jobs.  The folder is readable by any later
job; the write's commit protocol leaves a ``_SUCCESS`` marker only after every task
finished, so a half-written snapshot is never mistaken for a complete one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.session import path_exists


def save_snapshot(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


def load_snapshot(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def snapshot_complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


def snapshot(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder and return the rows read back from it."""
    save_snapshot(df, path)
    return load_snapshot(df.sparkSession, path)
