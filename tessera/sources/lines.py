"""Line sources: raw text files, or tables that already hold one row per text line.

Every text reader in the library works on a *lines* DataFrame with the columns
``path STRING, line_no BIGINT, line STRING`` so that bad lines can be reported by their
location.  :func:`read_text_lines` builds one from text files without pulling any file
through one task: line numbers come from per-split row counts, a table with one row per
file split.  The file scan is deterministic (same splits, same order), so the row ids of
its two uses agree.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.session import qualified

LINES_SCHEMA = "path string, line_no bigint, line string"


def line_table(spark: SparkSession, path: str) -> DataFrame:
    """A stored table of text lines (``path``, ``line_no``, ``line``)."""
    return spark.read.parquet(path).select("path", "line_no", "line")


def read_text_lines(spark: SparkSession, path: str, base: str | None = None) -> DataFrame:
    """Read text files as (path, line_no, line), numbering lines from 1 within each file.

    ``base`` is stripped from the front of each file path, so operands stored as
    ``<base>/M/...`` and ``<base>/N/...`` can be told apart by their relative path.
    """
    raw = (
        spark.read.text(path)
        .select(
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("block"),
            F.monotonically_increasing_id().alias("row_id"),
            F.col("value").alias("line"),
        )
    )
    blocks = raw.groupBy("path", "block").agg(
        F.min("row_id").alias("first_id"), F.count("*").alias("rows")
    )
    per_file = Window.partitionBy("path").orderBy("block")
    blocks = blocks.withColumn(
        "offset", F.coalesce(F.sum("rows").over(per_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    numbered = raw.join(blocks, ["path", "block"]).select(
        "path",
        (F.col("offset") + F.col("row_id") - F.col("first_id") + 1).alias("line_no"),
        "line",
    )
    if base is not None:
        # File paths come with their scheme, local ones with one or three slashes.
        prefix = re.sub("^file:/+", "file:/", qualified(spark, base)).rstrip("/") + "/"
        numbered = numbered.withColumn("path", F.regexp_replace("path", "^file:/+", "file:/")).withColumn(
            "path",
            F.when(
                F.col("path").startswith(prefix), F.expr(f"substring(path, {len(prefix) + 1})")
            ).otherwise(F.col("path")),
        )
    return numbered
