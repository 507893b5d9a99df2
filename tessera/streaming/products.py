"""A stored matrix product kept current while entries of both operands stream in.

With new entries dM and dN the product grows by ``dM x N + M x dN + dM x dN``, so a micro-batch
costs what its own entries meet, not the whole product.  Each batch stores its entries, the
cells they add and its bad lines; the current product is the sum of all stored cells.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.numeric import positive_zero
from tessera.operators.matrix import matmul, operand
from tessera.sources.coordinate import split_matrix_lines
from tessera.streaming.ingest import line_stream
from tessera.streaming.log import BatchLog, run_batches

#: The batch that holds what the operands start with.
START = 0


def start_product(entries: DataFrame, store: str) -> None:
    """Store the operands' first entries (matrix, i, j, v) and their product."""
    log = BatchLog(entries.sparkSession, store)
    log.add(START, entries=entries.select("matrix", "i", "j", "v"), cells=matmul(operand(entries, "M"), operand(entries, "N")))


def current_product(spark: SparkSession, store: str) -> DataFrame:
    """The product of all entries so far: (i, j, v)."""
    return BatchLog(spark, store).read("cells").groupBy("i", "j").agg(positive_zero(F.sum("v")).alias("v"))


def add_lines(lines: DataFrame, store: str, batch: int) -> None:
    """Add the entries of one batch of text lines; those of other folders than M and N are ignored."""
    log = BatchLog(lines.sparkSession, store)
    lines = lines.where(F.col("path").startswith("M/") | F.col("path").startswith("N/"))
    good, bad = split_matrix_lines(lines)
    new = good.select("matrix", "i", "j", "v").persist()
    old = log.read("entries", without=batch)
    m, n, old_m, old_n = (operand(entries, name) for entries in (new, old) for name in ("M", "N"))
    cells = matmul(m, old_n.unionByName(n)).unionByName(matmul(old_m, n))
    log.add(batch, entries=new, cells=cells, quarantine=bad)
    new.unpersist()


def stream_product(
    spark: SparkSession, lines_folder: str, store: str, checkpoint: str, *, files_per_trigger: int = 1, stop_after: int | None = None
) -> DataFrame:
    """Add all line files that have arrived and return the current product.

    A later call with the same ``store`` and ``checkpoint`` goes on where this one ended, also
    if it was stopped within a batch.  ``stop_after`` ends the run after so many batches.
    """
    stream = line_stream(spark, lines_folder, files_per_trigger)
    run_batches(stream.writeStream, lambda batch, number: add_lines(batch, store, number + 1), checkpoint, stop_after)
    return current_product(spark, store)
