"""Exact duplicates: texts that are equal up to runs of white space.

Texts are grouped by a 128-bit hash together with their bytes, so that two texts with
the same hash but different bytes stay apart.  Tasks merge the copies they hold before
anything is shuffled, so one group may hold any share of the rows.

A NULL text counts as empty.  The row with the smallest id of a group stays; a NULL id is
larger than any other.  In the report, rows that repeat both id and text share their verdict;
:func:`keep_first` leaves one of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.blocks import staged
from tessera.llm.texts import free_name

#: Runs of ASCII white space other than one single space.
LONG_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def normalised(text: str = "text"):
    """The text with every run of ASCII white space as one space."""
    return F.regexp_replace(F.coalesce(F.col(text).cast("string"), F.lit("")), LONG_SPACE, " ")


def exact_duplicates(docs: DataFrame, *also: str) -> DataFrame:
    """One row per document: ``keep_id``, ``group_size``, ``kept`` and the text's SHA-256.

    ``also`` names further columns to hand on.
    """
    texts = docs.select(F.col("doc_id").cast("long"), normalised().alias("text"), *also)
    groups = (
        texts.groupBy(F.md5("text").alias("hash"), "text")
        .agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size")
    )
    rows = texts.select("doc_id", F.md5("text").alias("hash"), F.sha2("text", 256).alias("text_sha256"), *also)
    return rows.join(groups, ["hash", "text_sha256"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
        *also,
    )


def keep_first(docs: DataFrame) -> DataFrame:
    """One row of each group of equal texts, with all its columns.

    Of rows that repeat the smallest id too, one stays.  Rows get a key for this and are
    staged with it, since ids may be NULL or shared by different texts.
    """
    row = free_name(docs, "_row")
    docs = staged(docs.withColumn(row, F.monotonically_increasing_id()), "rows")
    stays = exact_duplicates(docs, row).where("kept").groupBy("text_sha256").agg(F.min(row).alias(row))
    return docs.join(stays, row, "left_semi").drop(row)
