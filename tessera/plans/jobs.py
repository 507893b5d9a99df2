"""End-to-end batch jobs: text in, iterative or matrix work, text out.

Each job takes its input lines and an output folder of its own.  Strict jobs fail on the
first bad line before anything is committed: parsing raises inside the first Spark job
that touches the data, and the output committer only publishes a folder after every task
of the write succeeded.  Validated jobs set bad lines aside with their location instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numeric import UNREACHED
from tessera.operators import distances as sp
from tessera.operators import labels as lp
from tessera.operators import matrix as mx
from tessera.plans.iterate import SavedRounds
from tessera.sources import adjacency as adj
from tessera.sources import coordinate as coo
from tessera.sources import edges as ed
from tessera.sources import tables
from tessera.sources.lines import read_text_lines
from tessera.sources.sinks import distance_lines, matrix_lines, sizes_lines, write_lines


def quarantined(split: tuple[DataFrame, DataFrame], folder: str) -> DataFrame:
    """Write the bad half of ``split`` to the new ``folder``; return the good half."""
    good, bad = split
    bad.write.parquet(folder)
    return good


def write_matrix(matrix: DataFrame, out: str) -> DataFrame:
    """Write ``i,j,v`` lines in (i, j) order; return (pos, line)."""
    lines = matrix_lines(matrix)
    write_lines(lines, out)
    return lines


def write_sizes(sizes: DataFrame, out: str) -> DataFrame:
    lines = sizes_lines(sizes)
    write_lines(lines, out)
    return lines


def write_distances(distances: DataFrame, out: str) -> DataFrame:
    lines = distance_lines(distances)
    write_lines(lines, out)
    return lines


def read_matrix_text(spark: SparkSession, path: str) -> DataFrame:
    """Read back ``i,j,v`` lines written by :func:`write_matrix`."""
    f = F.split(F.col("value"), ",")
    return spark.read.text(path).select(
        F.get(f, 0).try_cast("bigint").alias("i"),
        F.get(f, 1).try_cast("bigint").alias("j"),
        F.get(f, 2).try_cast("double").alias("v"),
    )


def read_sizes_text(spark: SparkSession, path: str) -> DataFrame:
    f = F.split(F.col("value"), "\t")
    return spark.read.text(path).select(
        F.get(f, 0).try_cast("bigint").alias("label"), F.get(f, 1).try_cast("bigint").alias("size")
    )


def read_distances_text(spark: SparkSession, path: str) -> DataFrame:
    """Read back ``id dist`` lines; the unreached marker becomes NULL again."""
    f = F.split(F.col("value"), " ")
    dist = F.get(f, 1).try_cast("bigint")
    return spark.read.text(path).select(
        F.get(f, 0).try_cast("bigint").alias("id"),
        F.when(dist != F.lit(UNREACHED), dist).alias("dist"),
    )


def _operands(entries: DataFrame) -> tuple[DataFrame, DataFrame]:
    return (
        entries.where(F.col("matrix") == "M").select("i", "j", "v"),
        entries.where(F.col("matrix") == "N").select("i", "j", "v"),
    )


def multiply_text_files(lines: DataFrame, out: str) -> DataFrame:
    """Strictly parse operand lines (M under ``M/``, N under ``N/``), multiply, write lines."""
    spark = lines.sparkSession
    product = mx.matmul(*_operands(coo.read_matrix_strict(lines)))
    write_matrix(product, f"{out}/product")
    return read_matrix_text(spark, f"{out}/product")


def multiply_text_lenient(lines: DataFrame, out: str) -> DataFrame:
    """Leniently load operand lines (bad fields NULL), multiply, write sorted lines."""
    spark = lines.sparkSession
    product = mx.matmul(*_operands(coo.read_matrix_lenient(lines)))
    write_matrix(product, f"{out}/product")
    return read_matrix_text(spark, f"{out}/product")


def component_sizes_job(lines: DataFrame, out: str, max_rounds: int = 5) -> DataFrame:
    """Strict adjacency text -> label rounds saved per round -> ``label<TAB>size`` lines."""
    spark = lines.sparkSession
    adjacency = adj.read_adjacency_strict(lines)
    labels = lp.propagate_labels(adjacency, max_rounds, store=SavedRounds(spark, f"{out}/rounds"))
    write_sizes(lp.count_by_label(labels), f"{out}/sizes")
    return read_sizes_text(spark, f"{out}/sizes")


def component_sizes_validated(lines: DataFrame, out: str, max_rounds: int = 5) -> DataFrame:
    """Adjacency text with bad lines quarantined -> label rounds -> sizes lines."""
    spark = lines.sparkSession
    adjacency = quarantined(adj.split_adjacency_lines(lines), f"{out}/quarantine")
    labels = lp.propagate_labels(adjacency, max_rounds, store=SavedRounds(spark, f"{out}/rounds"))
    write_sizes(lp.count_by_label(labels), f"{out}/sizes")
    return read_sizes_text(spark, f"{out}/sizes")


def shortest_distances_job(lines: DataFrame, out: str, source: int = 0, max_rounds: int = 4) -> DataFrame:
    """Strict weighted-edge text -> Bellman-Ford rounds -> ``id dist`` lines."""
    spark = lines.sparkSession
    edges = ed.read_edges_strict(lines).select("src", "weight", "dst")
    d = sp.shortest_distances(edges, source, max_rounds, store=SavedRounds(spark, f"{out}/rounds"))
    write_distances(d, f"{out}/distances")
    return read_distances_text(spark, f"{out}/distances")


def shortest_distances_validated(
    lines: DataFrame, out: str, source: int = 0, max_rounds: int = 4
) -> DataFrame:
    """Weighted-edge text with bad lines quarantined -> rounds -> ``id dist`` lines."""
    spark = lines.sparkSession
    good = quarantined(ed.split_edge_lines(lines), f"{out}/quarantine")
    d = sp.shortest_distances(good.select("src", "weight", "dst"), source, max_rounds)
    write_distances(d, f"{out}/distances")
    return read_distances_text(spark, f"{out}/distances")


# ---- jobs that are given only the paths of text files --------------------------------
#
# Files may have any size: Spark splits them, and lines keep their numbers within each file.
# A bad line fails the job before its output folder exists.

def multiply_from_paths(spark: SparkSession, m_path: str, n_path: str, out: str) -> DataFrame:
    """Text files of two operands -> their product as ``i,j,v`` lines in ``out``, read back."""
    operands = [
        coo.read_matrix_strict(read_text_lines(spark, path), name).select("i", "j", "v")
        for path, name in ((m_path, "M"), (n_path, "N"))
    ]
    write_matrix(mx.matmul(*operands), out)
    return read_matrix_text(spark, out)


def component_sizes_from_paths(spark: SparkSession, path: str, out: str, max_rounds: int | None = 5) -> DataFrame:
    """Adjacency text files -> label rounds -> ``label<TAB>size`` lines in ``out``, read back."""
    adjacency = adj.read_adjacency_strict(read_text_lines(spark, path))
    write_sizes(lp.component_sizes(adjacency, max_rounds), out)
    return read_sizes_text(spark, out)


def distances_from_paths(
    spark: SparkSession, path: str, out: str, source: int = 0, max_rounds: int | None = 4
) -> DataFrame:
    """Weighted-edge text files -> distance rounds -> ``id dist`` lines in ``out``, read back."""
    edges = ed.read_edges_strict(read_text_lines(spark, path)).select("src", "weight", "dst")
    write_distances(sp.shortest_distances(edges, source, max_rounds), out)
    return read_distances_text(spark, out)


def tables_summary_from_paths(spark: SparkSession, m_path: str, n_path: str, root: str, **names: str) -> DataFrame:
    """Text files of two operands -> two tables -> their product in a third -> (cells, mean)."""
    return tables.multiply_tables(spark, read_text_lines(spark, m_path), read_text_lines(spark, n_path), root, **names)
