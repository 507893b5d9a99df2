"""Weighted-edge sources: ``src,weight,dst`` lines into typed directed edges.

The weight is the middle field.  A good line splits on commas into at least three fields,
each trimmed of spaces, tabs and carriage returns, that are decimal integers within 64 bits;
further fields are ignored and blank lines are not records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.parsing import is_blank, parse_long, strip_pad

EDGE_COLUMNS = ["path", "line_no", "src", "weight", "dst"]


def _parsed(lines: DataFrame) -> DataFrame:
    fields = F.split(F.col("line"), ",")
    f = [strip_pad(F.get(fields, k)) for k in range(3)]
    return (
        lines.where(~is_blank(F.col("line")))
        .select(
            "path",
            "line_no",
            "line",
            parse_long(f[0]).alias("src"),
            parse_long(f[1]).alias("weight"),
            parse_long(f[2]).alias("dst"),
        )
        .withColumn(
            "good",
            F.col("src").isNotNull() & F.col("weight").isNotNull() & F.col("dst").isNotNull(),
        )
    )


def split_edge_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(good edges with their location, bad lines with their text)."""
    parsed = _parsed(lines)
    good = parsed.where("good").select(*EDGE_COLUMNS)
    bad = parsed.where(~F.col("good")).select("path", "line_no", "line")
    return good, bad


def read_edges(lines: DataFrame) -> DataFrame:
    """Good edges; bad lines are ignored."""
    return split_edge_lines(lines)[0]


def read_edges_strict(lines: DataFrame) -> DataFrame:
    """Good edges; evaluating the result fails on the first bad line."""
    parsed = _parsed(lines)
    failure = F.raise_error(
        F.concat(
            F.lit("bad edge line "),
            F.col("path"),
            F.lit(":"),
            F.col("line_no").cast("string"),
            F.lit(": "),
            F.col("line"),
        )
    )
    # A filter, not a projection, so no later column pruning can skip the check.
    checked = parsed.where(F.when(F.col("good"), F.lit(True)).otherwise(failure.cast("boolean")))
    return checked.select(*EDGE_COLUMNS)


def weighted_edges(links: DataFrame) -> DataFrame:
    """Edges usable for distances: rows with a weight (src, weight, dst)."""
    return links.where(F.col("weight").isNotNull()).select("src", "weight", "dst")
