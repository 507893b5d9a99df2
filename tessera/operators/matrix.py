"""Sparse matrix operators over coordinate DataFrames ``(i BIGINT, j BIGINT, v DOUBLE)``.

The product ``C[i, j] = sum_k M[i, k] * N[k, j]`` is one equi-join of M's column index with
N's row index followed by a grouped sum.  Spark plans it as scan -> join -> project ->
partial sum -> exchange -> final sum, so partial products are combined inside the join's
tasks before any shuffle.  Hot inner indexes are split over several tasks
(:func:`tessera.operators.joins.skew_join`).

Semantics kept throughout: a cell exists exactly when some inner index matches; cells that
sum to zero are kept; repeated coordinates add up; NULL inner indexes never match; NULL
values give NULL partial products, which sums skip; -0.0 is normalised to 0.0 in sums.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.numeric import narrow_float32, positive_zero
from tessera.operators.joins import skew_join
from tessera.operators.ordering import with_positions

# Rows assumed per broadcast entry when checking a broadcast side's size
# (five 8-byte fields plus row overhead in the hash relation).
BROADCAST_ROW_BYTES = 64
DEFAULT_BROADCAST_BYTES = 256 * 1024 * 1024


def operand(entries: DataFrame, name: str) -> DataFrame:
    """One operand (i, j, v) of a table of entries tagged by ``matrix``."""
    return entries.where(F.col("matrix") == name).select("i", "j", "v")


def _sides(m: DataFrame, n: DataFrame) -> tuple[DataFrame, DataFrame]:
    left = m.select(F.col("i").alias("m_i"), F.col("j").alias("m_j"), F.col("v").alias("m_v"))
    right = n.select(F.col("i").alias("n_i"), F.col("j").alias("n_j"), F.col("v").alias("n_v"))
    return left, right


def join_entries(m: DataFrame, n: DataFrame, *, skew_target_rows: int | None = None) -> DataFrame:
    """Every pair of an M entry and an N entry with ``M.j == N.i``: (i, k, j, mv, nv)."""
    left, right = _sides(m, n)
    joined = skew_join(
        left, right, "m_j", "n_i", ["m_i", "m_v"], ["n_j", "n_v"], target_rows=skew_target_rows
    )
    return joined.select(
        F.col("m_i").alias("i"),
        F.col("m_j").alias("k"),
        F.col("n_j").alias("j"),
        F.col("m_v").alias("mv"),
        F.col("n_v").alias("nv"),
    )


def join_entries_broadcast(
    m: DataFrame, n: DataFrame, *, side: str = "n", max_bytes: int = DEFAULT_BROADCAST_BYTES
) -> DataFrame:
    """The entry join with one operand sent to every task, so that the other isn't moved.

    The smaller operand is split by a hash of its key into pieces of at most ``max_bytes``
    (row count times a per-row bound).  Each is broadcast in turn and meets the other
    operand where it is read.
    """
    left, right = _sides(m, n)
    small, key = (right, "n_i") if side == "n" else (left, "m_j")
    rows = small.where(F.col(key).isNotNull()).count()
    pieces = max(1, math.ceil(rows * BROADCAST_ROW_BYTES / max_bytes))
    parts = []
    for piece in range(pieces):
        part = F.broadcast(small.where(F.pmod(F.xxhash64(key), F.lit(pieces)) == piece) if pieces > 1 else small)
        pair = (left, part) if side == "n" else (part, right)
        parts.append(pair[0].join(pair[1], F.col("m_j") == F.col("n_i")))
    joined = reduce(DataFrame.unionAll, parts)
    return joined.select(
        F.col("m_i").alias("i"),
        F.col("m_j").alias("k"),
        F.col("n_j").alias("j"),
        F.col("m_v").alias("mv"),
        F.col("n_v").alias("nv"),
    )


def partial_products(m: DataFrame, n: DataFrame, **kw) -> DataFrame:
    """One unsummed product (i, j, v) per matched pair of entries."""
    pairs = join_entries(m, n, **kw)
    return pairs.select("i", "j", positive_zero(F.col("mv") * F.col("nv")).alias("v"))


def sum_cells(entries: DataFrame, keys: tuple[str, ...] = ("i", "j")) -> DataFrame:
    """One row per cell with the sum of its values and how many rows it had."""
    return entries.groupBy(*keys).agg(
        positive_zero(F.sum("v")).alias("v"), F.count("*").alias("entries")
    )


def matmul(m: DataFrame, n: DataFrame, **kw) -> DataFrame:
    """Sparse product M x N: one row (i, j, v) per cell with at least one partial product."""
    products = partial_products(m, n, **kw)
    return products.groupBy("i", "j").agg(positive_zero(F.sum("v")).alias("v"))


def narrow_values(matrix: DataFrame) -> DataFrame:
    """Round every value to single precision and widen it back."""
    return matrix.withColumn("v", narrow_float32(F.col("v")))


def matrix_summary(matrix: DataFrame) -> DataFrame:
    """Number of stored cells and the mean of their non-NULL values (zeros included)."""
    return matrix.agg(F.count("*").alias("cells"), F.avg("v").alias("mean"))


def sort_cells(matrix: DataFrame) -> DataFrame:
    """Cells in ascending (i, j) order, NULLs first, with a 1-based ``pos``."""
    return with_positions(matrix, F.asc_nulls_first("i"), F.asc_nulls_first("j"))


def union_operands(m: DataFrame, n: DataFrame) -> DataFrame:
    """Both operands keyed by the inner index and tagged by side: (k, side, idx, v)."""
    left = m.select(
        F.col("j").alias("k"), F.lit(0).cast("smallint").alias("side"), F.col("i").alias("idx"), "v"
    )
    right = n.select(
        F.col("i").alias("k"), F.lit(1).cast("smallint").alias("side"), F.col("j").alias("idx"), "v"
    )
    return left.unionByName(right)


def cogroup_entries(m: DataFrame, n: DataFrame) -> DataFrame:
    """Per inner index, M's column and N's row as two sorted lists (empty, never NULL)."""
    tagged = union_operands(m, n).where(F.col("k").isNotNull())
    entry = F.struct(F.col("idx"), F.col("v"))
    return tagged.groupBy("k").agg(
        F.sort_array(F.collect_list(F.when(F.col("side") == 0, entry))).alias("m_entries"),
        F.sort_array(F.collect_list(F.when(F.col("side") == 1, entry))).alias("n_entries"),
    )


def inner_index_skew(m: DataFrame, n: DataFrame) -> DataFrame:
    """Per shared inner index: entries on each side and the partial products they make."""
    left = m.where(F.col("j").isNotNull()).groupBy(F.col("j").alias("k")).agg(
        F.count("*").alias("m_entries")
    )
    right = n.where(F.col("i").isNotNull()).groupBy(F.col("i").alias("k")).agg(
        F.count("*").alias("n_entries")
    )
    return left.join(right, "k").withColumn(
        "products", F.col("m_entries") * F.col("n_entries")
    )


def product_checksum(m: DataFrame, n: DataFrame) -> DataFrame:
    """Number of partial products and their total, from per-index sums only.

    ``sum over pairs of mv*nv`` factorises per inner index into
    ``(sum of M's values) * (sum of N's values)``, so the check needs two grouped
    aggregates and a join of one row per index, never the partial products themselves.
    """
    left = m.where(F.col("j").isNotNull()).groupBy(F.col("j").alias("k")).agg(
        F.count("*").alias("m_rows"),
        F.count("v").alias("m_vals"),
        F.sum("v").alias("m_sum"),
    )
    right = n.where(F.col("i").isNotNull()).groupBy(F.col("i").alias("k")).agg(
        F.count("*").alias("n_rows"),
        F.count("v").alias("n_vals"),
        F.sum("v").alias("n_sum"),
    )
    per_k = left.join(right, "k")
    return per_k.agg(
        F.coalesce(F.sum(F.col("m_rows") * F.col("n_rows")), F.lit(0)).cast("bigint").alias("partial_products"),
        F.sum(
            F.when((F.col("m_vals") > 0) & (F.col("n_vals") > 0), F.col("m_sum") * F.col("n_sum"))
        ).alias("total"),
    ).select("partial_products", positive_zero(F.col("total")).alias("total"))


def gram_matrix(m: DataFrame, **kw) -> DataFrame:
    """Mᵀ·M: every ordered pair of M entries sharing a row i gives v1*v2 at (j1, j2)."""
    left = m.select(F.col("i").alias("a_i"), F.col("j").alias("a_j"), F.col("v").alias("a_v"))
    right = m.select(F.col("i").alias("b_i"), F.col("j").alias("b_j"), F.col("v").alias("b_v"))
    pairs = skew_join(left, right, "a_i", "b_i", ["a_j", "a_v"], ["b_j", "b_v"], **kw)
    return pairs.groupBy(F.col("a_j").alias("a"), F.col("b_j").alias("b")).agg(
        positive_zero(F.sum(F.col("a_v") * F.col("b_v"))).alias("v")
    )


def matrix_profile(entries: DataFrame) -> DataFrame:
    """Shape and quality figures per stored matrix."""
    cells = (
        entries.where(F.col("i").isNotNull() & F.col("j").isNotNull())
        .groupBy("matrix", "i", "j")
        .count()
        .groupBy("matrix")
        .agg(
            F.count("*").alias("cells"),
            F.count(F.when(F.col("count") > 1, True)).alias("repeated_cells"),
        )
    )
    overall = entries.groupBy("matrix").agg(
        F.count("*").alias("entries"),
        F.count(F.when(F.col("i").isNull() | F.col("j").isNull() | F.col("v").isNull(), True)).alias(
            "null_entries"
        ),
        F.count_distinct("i").alias("row_count"),
        F.count_distinct("j").alias("col_count"),
        F.max("i").alias("max_i"),
        F.max("j").alias("max_j"),
    )
    return overall.join(cells, "matrix", "left").select(
        "matrix",
        "entries",
        "null_entries",
        F.coalesce("cells", F.lit(0)).cast("bigint").alias("cells"),
        F.coalesce("repeated_cells", F.lit(0)).cast("bigint").alias("repeated_cells"),
        "row_count",
        "col_count",
        "max_i",
        "max_j",
    )


def approx_product_cells(m: DataFrame, n: DataFrame, log_size: int = 12) -> DataFrame:
    """Estimated number of product cells, from sketches instead of pairs of entries.

    Row i of the product has the columns of all rows k of N for which M has an entry (i, k).
    Each row of N is sketched once, and M's entries merge these sketches per row i.  So the
    work grows with the entries of both operands, not with their partial products, and the
    errors of the rows even out in the sum.
    """
    column = F.when(F.col("j").isNotNull(), F.xxhash64("j")).otherwise(F.lit(0).cast("bigint"))
    rows = n.where(F.col("i").isNotNull()).groupBy(F.col("i").alias("k")).agg(F.hll_sketch_agg(column, F.lit(log_size)).alias("columns"))
    entries = m.where(F.col("j").isNotNull()).select("i", F.col("j").alias("k")).distinct()
    merged = entries.join(rows, "k").groupBy("i").agg(F.hll_union_agg("columns", F.lit(False)).alias("columns"))
    return merged.agg(F.coalesce(F.sum(F.hll_sketch_estimate("columns")), F.lit(0)).cast("double").alias("cells"))
