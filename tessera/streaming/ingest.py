"""Streaming ingest of coordinate text lines into typed matrix entries.

Line files (``path, line_no, line`` rows in Parquet) arriving in a folder are parsed with
the same rule as the batch readers (:mod:`tessera.sources.coordinate`).  Good entries and
bad lines go to two file sinks, each its own streaming query with its own checkpoint; the
file sink's commit log makes both exactly-once, so a restart neither loses nor repeats a
line and readers of the sink folders never see an uncommitted file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.sources.coordinate import split_matrix_lines
from tessera.sources.lines import LINES_SCHEMA


def line_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    return spark.readStream.schema(LINES_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(folder)


def stream_matrix_lines_ingest(
    spark: SparkSession,
    lines_folder: str,
    entries_out: str,
    quarantine_out: str,
    checkpoint: str,
    *,
    files_per_trigger: int = 1,
) -> DataFrame:
    """Ingest every line file in ``lines_folder``; returns the good entries written so far."""
    good, bad = split_matrix_lines(line_stream(spark, lines_folder, files_per_trigger))
    queries = [
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", f"{checkpoint}/{name}")
        .trigger(availableNow=True)
        .start()
        for df, path, name in ((good, entries_out, "entries"), (bad, quarantine_out, "quarantine"))
    ]
    for q in queries:
        q.awaitTermination()
    return spark.read.parquet(entries_out)
