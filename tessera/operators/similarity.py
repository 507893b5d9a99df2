"""The most similar columns of a sparse matrix by cosine, exact and without comparing them all.

Values are divided by their column's norm, so a cosine is a sum over the rows that two columns
share.  Columns that share no row are never compared.  Most rows of a sparse matrix hold few
cells: the products of their cells are summed once for each pair of columns, which takes work
in proportion to the cells.

Only full rows, in which many columns meet, would cost the square of their length.  If there are any:

1. A floor: what the full rows could take from the other rows' sums at most gives a cosine that
   every one of a column's best partners must reach.
2. Candidates: a column leaves out cells of full rows whose joint norm stays below its floor, those
   in the fullest rows first for their weight.  A partner that meets it only there cannot reach the
   floor.  Of the others, what the left-out cells could add at most decides who stays.
3. Full rows are then added to the sums of the pairs that stay, once for both of its columns.

How much this saves in full rows depends on the matrix: the higher the best cosines, the fewer pairs remain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.joins import skew_join
from tessera.session import checkpoint_root

#: Cells above which a row is full.
FULL_ROW = 1_000
#: Room for rounding when a bound is compared with a floor.
SLACK = 1e-8


def unit_columns(matrix: DataFrame) -> DataFrame:
    """(i, j, w): each stored cell once, divided by the norm of its column."""
    cells = matrix.where("v IS NOT NULL AND i IS NOT NULL AND j IS NOT NULL").groupBy("i", "j").agg(F.min("v").alias("v"))
    norms = cells.groupBy("j").agg(F.sqrt(F.sum(F.col("v") * F.col("v"))).alias("norm")).where("norm > 0")
    return cells.join(norms, "j").select("i", "j", (F.col("v") / F.col("norm")).alias("w"))


def shared_sums(cells: DataFrame) -> DataFrame:
    """(a, b, part): the summed products of all column pairs with a < b that share a row of ``cells``."""
    left = cells.select("i", F.col("j").alias("a"), F.col("w").alias("wa"))
    right = cells.select("i", F.col("j").alias("b"), F.col("w").alias("wb"))
    return left.join(right, "i").where("a < b").groupBy("a", "b").agg(F.sum(F.col("wa") * F.col("wb")).alias("part"))


def both_sides(pairs: DataFrame, value: str) -> DataFrame:
    """(j, other, value): each pair (a, b) as seen from either column."""
    sides = F.array(F.struct(F.col("a").alias("j"), F.col("b").alias("other")), F.struct(F.col("b").alias("j"), F.col("a").alias("other")))
    return pairs.select(F.explode(sides).alias("pair"), value).select("pair.*", value)


def best_partners(cosines: DataFrame, top: int) -> DataFrame:
    """(j, rank, other, cosine): the ``top`` best of each column, ties to the smaller one."""
    both = both_sides(cosines.withColumn("cosine", F.col("cosine") + 0.0), "cosine")
    # Spark keeps only the first rows of each column before it shuffles them.
    order = Window.partitionBy("j").orderBy(F.desc("cosine"), F.asc("other"))
    return both.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).select("j", "rank", "other", "cosine")


def floors(sums: DataFrame, full: DataFrame, top: int) -> DataFrame:
    """(j, floor) of the columns that meet ``top`` partners outside of the full rows."""
    norms = full.groupBy("j").agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("norm"))
    for end in ("a", "b"):
        sums = sums.join(norms.select(F.col("j").alias(end), F.col("norm").alias(f"norm_{end}")), end, "left")
    least = F.col("part") - F.coalesce(F.col("norm_a") * F.col("norm_b"), F.lit(0.0))
    found = best_partners(sums.select("a", "b", least.alias("cosine")), top)
    return found.where(F.col("rank") == top).select("j", F.col("cosine").alias("floor"))


def with_full_rows(sums: DataFrame, full: DataFrame, top: int, target_rows: int | None) -> DataFrame:
    """(a, b, part) over all rows, of the pairs that can be among the ``top`` of either column.

    ``sums`` are those of the other rows, ``full`` the cells (i, j, w, cells_in_row) of full rows.
    """
    floor = floors(sums, full, top).checkpoint()
    cheapest = Window.partitionBy("j").orderBy(F.col("w") * F.col("w") / F.col("cells_in_row"), "i")
    weighed = full.withColumn("rest", F.sum(F.col("w") * F.col("w")).over(cheapest.rowsBetween(Window.unboundedPreceding, 0)))
    weighed = weighed.join(floor, "j", "left").withColumn("left_out", F.coalesce(F.sqrt("rest") < F.col("floor") - SLACK, F.lit(False))).checkpoint()
    # What the cells left out could add to a cosine, whoever the partner is.
    more = weighed.where("left_out").groupBy("j").agg(F.sqrt(F.max("rest")).alias("more"))
    sought = weighed.where(~F.col("left_out")).select("j", F.col("i").alias("row"), F.col("w").alias("own"))
    others = full.select("i", F.col("j").alias("other"), "w")
    met = skew_join(sought, others, "row", "i", ["j"], ["other"], target_rows=target_rows).where("j <> other")
    met = met.groupBy("j", "other").agg(F.sum(F.col("own") * F.col("w")).alias("part"))
    known = both_sides(sums, "part").unionByName(met).groupBy("j", "other").agg(F.sum("part").alias("part"))
    reach = F.col("part") + F.coalesce("more", F.lit(0.0)) >= F.col("floor") - SLACK
    likely = known.join(floor, "j", "left").join(more, "j", "left").where(F.col("floor").isNull() | reach)
    pairs = likely.select(F.least("j", "other").alias("a"), F.greatest("j", "other").alias("b")).distinct().checkpoint()
    left = pairs.join(full.select(F.col("j").alias("a"), "i", F.col("w").alias("wa")), "a")
    added = left.join(full.select(F.col("j").alias("b"), "i", F.col("w").alias("wb")), ["b", "i"])
    added = added.select("a", "b", (F.col("wa") * F.col("wb")).alias("part"))
    return sums.join(pairs, ["a", "b"], "left_semi").unionByName(added).groupBy("a", "b").agg(F.sum("part").alias("part"))


def similar_columns(matrix: DataFrame, top: int = 10, *, full_row: int = FULL_ROW, target_rows: int | None = None) -> DataFrame:
    """(j, rank, other, cosine): for each column its ``top`` most similar other columns.

    Only columns that share a row count.  Repeated cells are copies and count once.  Rows of more
    than ``full_row`` cells are compared only as far as the best partners need it.
    """
    checkpoint_root(matrix.sparkSession)
    cells = unit_columns(matrix).checkpoint()
    full_rows = cells.groupBy("i").agg(F.count("*").alias("cells_in_row")).where(F.col("cells_in_row") > full_row).checkpoint()
    if full_rows.isEmpty():
        sums = shared_sums(cells)
    else:
        full = cells.join(full_rows, "i").checkpoint()
        sums = with_full_rows(shared_sums(cells.join(full_rows, "i", "left_anti")).checkpoint(), full, top, target_rows)
    return best_partners(sums.select("a", "b", F.round("part", 9).alias("cosine")), top)
