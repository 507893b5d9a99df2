"""Adjacency-list sources: ragged ``id,n1,n2,...`` lines into vertices and arcs.

Blank lines are skipped.  After dropping surrounding white space and one trailing comma,
a line splits on commas; it is good when every field, trimmed of spaces, is a decimal
integer within 64 bits.  A lone id is a vertex with no neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.parsing import adjacency_body, all_long, is_blank, longs


def _parsed(lines: DataFrame) -> DataFrame:
    fields = F.split(adjacency_body(F.col("line")), ",")
    return (
        lines.where(~is_blank(F.col("line")))
        .select("path", "line_no", "line", fields.alias("fields"))
        .withColumn("good", all_long(F.col("fields")))
        .withColumn("ids", F.when(F.col("good"), longs(F.col("fields"))))
    )


def split_adjacency_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(one row per good line: path, line_no, id, neighbors; bad lines with their text)."""
    parsed = _parsed(lines)
    good = parsed.where("good").select(
        "path",
        "line_no",
        F.get(F.col("ids"), 0).alias("id"),
        F.slice(F.col("ids"), 2, F.size(F.col("ids")) - 1).alias("neighbors"),
    )
    bad = parsed.where(~F.col("good")).select("path", "line_no", "line")
    return good, bad


def read_adjacency(lines: DataFrame) -> DataFrame:
    """Good adjacency lines; bad lines are ignored."""
    return split_adjacency_lines(lines)[0]


def read_adjacency_strict(lines: DataFrame) -> DataFrame:
    """Good adjacency lines; evaluating the result fails on the first bad line."""
    parsed = _parsed(lines)
    failure = F.raise_error(
        F.concat(
            F.lit("bad adjacency line "),
            F.col("path"),
            F.lit(":"),
            F.col("line_no").cast("string"),
            F.lit(": "),
            F.col("line"),
        )
    )
    # A filter, not a projection, so no later column pruning can skip the check.
    checked = parsed.where(F.when(F.col("good"), F.lit(True)).otherwise(failure.cast("boolean")))
    return checked.select(
        "path",
        "line_no",
        F.get(F.col("ids"), 0).alias("id"),
        F.slice(F.col("ids"), 2, F.size(F.col("ids")) - 1).alias("neighbors"),
    )


def explode_adjacency(adjacency: DataFrame) -> DataFrame:
    """One arc (src, dst) per listed neighbour; repeats and self loops kept."""
    return adjacency.select(
        F.col("id").alias("src"), F.explode(F.col("neighbors")).alias("dst")
    )


def declared_vertices(adjacency: DataFrame) -> DataFrame:
    """Distinct first fields of good lines."""
    return adjacency.select("id").distinct()


def adjacency_by_vertex(adjacency: DataFrame) -> DataFrame:
    """Merge every line of a vertex into one neighbour list, in (path, line_no, position) order.

    Neighbours are exploded and regrouped instead of collecting whole lines, so one
    vertex spread over many long lines is merged by a sort on its key, never by
    concatenating arrays in a single row builder.
    """
    arcs = adjacency.select(
        "id", "path", "line_no", F.posexplode_outer(F.col("neighbors")).alias("pos", "dst")
    )
    ordered = arcs.groupBy("id").agg(
        F.sort_array(
            F.collect_list(
                F.when(F.col("dst").isNotNull(), F.struct("path", "line_no", "pos", "dst"))
            )
        ).alias("items")
    )
    return ordered.select("id", F.transform(F.col("items"), lambda x: x["dst"]).alias("neighbors"))


def adjacency_vertex_issues(adjacency: DataFrame) -> DataFrame:
    """Vertices only ever listed as neighbours, or declared on two or more lines."""
    declared = adjacency.groupBy("id").agg(F.count("*").alias("lines"))
    listed = explode_adjacency(adjacency).select(F.col("dst").alias("id")).distinct()
    undeclared = listed.join(declared, "id", "left_anti").select(
        "id", F.lit(True).alias("undeclared"), F.lit(0).cast("bigint").alias("lines")
    )
    repeated = declared.where(F.col("lines") >= 2).select(
        "id", F.lit(False).alias("undeclared"), "lines"
    )
    return undeclared.unionByName(repeated)


def asymmetric_arcs(adjacency: DataFrame) -> DataFrame:
    """Distinct arcs (src, dst), src != dst, whose reverse arc is never listed."""
    arcs = explode_adjacency(adjacency).where(F.col("src") != F.col("dst")).distinct()
    reverse = arcs.select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return arcs.join(reverse, ["src", "dst"], "left_anti")
