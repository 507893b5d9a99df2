"""Catalog-table workflows: load delimited text into a table, overwrite a table with a query
over itself, and the load -> multiply -> summarise job built from them.

Tables are external data-source tables whose data lives in a new folder for every load or
overwrite.  Replacing a table's contents therefore never deletes files another reader may
be scanning: a new folder is written completely first, then the table is pointed at it in
one catalog operation, so readers see the old rows or the new rows, never a mix.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tessera.operators.matrix import matmul, matrix_summary
from tessera.sources.coordinate import read_matrix_lenient

MATRIX_DDL = "i BIGINT, j BIGINT, v DOUBLE"


def _new_location(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}/{uuid.uuid4().hex}"


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def _text_options(sep: str) -> dict[str, str]:
    return {"sep": sep, "nullValue": "\\N"}


def save_as_table(
    spark: SparkSession, name: str, df: DataFrame, root: str, *, fmt: str = "parquet", sep: str = ",", ddl: str = MATRIX_DDL
) -> DataFrame:
    """Replace table ``name`` with the rows of ``df``, which may read the table itself.

    The rows are written completely before the catalog is touched, so if that fails the
    table keeps its old ones.
    """
    location = _new_location(root, name)
    df.write.format(fmt).options(**_text_options(sep) if fmt == "csv" else {}).save(location)
    options = f"OPTIONS (sep '{sep}', nullValue '\\\\N')" if fmt == "csv" else ""
    spark.sql(f"DROP TABLE IF EXISTS {_quote(name)}")
    spark.sql(f"CREATE TABLE {_quote(name)} ({ddl}) USING {fmt} {options} LOCATION '{location}'")
    return spark.table(name)


def load_table(
    spark: SparkSession, name: str, lines: DataFrame, root: str, *, sep: str = ",", matrix: str | None = None
) -> DataFrame:
    """Replace table ``name`` with matrix entries loaded leniently from text lines.

    The table is stored as ``sep``-delimited text; bad or missing fields become NULL.
    Loading the same lines again leaves one copy of them, never two.
    """
    entries = read_matrix_lenient(lines, matrix).select("i", "j", "v")
    return save_as_table(spark, name, entries, root, fmt="csv", sep=sep)


def overwrite_table(spark: SparkSession, name: str, query, root: str, *, fmt: str = "parquet") -> DataFrame:
    """Replace table ``name`` with ``query(current rows)``, even though the query reads it.

    The result is staged completely in a new folder before the table is repointed, so a
    failure while computing it leaves the table with its old rows.
    """
    staged = _new_location(root, name)
    query(spark.table(name)).write.format(fmt).save(staged)
    spark.sql(f"ALTER TABLE {_quote(name)} SET LOCATION '{staged}'")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def multiply_tables(
    spark: SparkSession,
    m_lines: DataFrame,
    n_lines: DataFrame,
    root: str,
    *,
    m_table: str = "m_matrix",
    n_table: str = "n_matrix",
    product_table: str = "mn_product",
) -> DataFrame:
    """Load operand lines into tables, store their product in a third, report (cells, mean).

    Running the job twice gives the same tables and the same summary row.
    """
    load_table(spark, m_table, m_lines, root, matrix="M")
    load_table(spark, n_table, n_lines, root, matrix="N")
    product = matmul(spark.table(m_table), spark.table(n_table))
    save_as_table(spark, product_table, product, root, fmt="csv", sep="\t")
    return matrix_summary(spark.table(product_table))
