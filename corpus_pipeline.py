"""From raw documents to training sequences.

Each stage works on all that the one before kept.  ``run`` applies them to the documents
table of a data folder; between stages the documents are written as Parquet in the shared
checkpoint folder, so that a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import bpe, exact, packing, quality, repeats, similar
from tessera.llm.blocks import staged
from tessera.llm.queries import documents
from tessera.llm.texts import free_name


def good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that no quality rule rejects."""
    return quality.keep_good(docs)


def distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact.keep_first(docs)


def dissimilar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares at least 80 % of its five-word shingles."""
    return similar.keep_first_of_group(docs)


def new_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents without the passages that earlier ones have."""
    report = free_name(docs, repeats.REPORT)
    left = repeats.without_repeats(docs, report).drop(report)
    return left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else left


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents with their ids, packed into sequences.

    :func:`tessera.llm.packing.sequences` joins the pieces of each sequence.
    """
    ranks = bpe.read_ranks(bpe.vocabulary_file(None, "byte_bpe_50k.json"))
    return packing.pack(packing.token_pieces(docs, ranks), with_ids=True)


STAGES = [
    ("quality rules", good_texts),
    ("exact duplicates", distinct_texts),
    ("near duplicates", dissimilar_texts),
    ("repeated passages", new_passages),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = documents(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
