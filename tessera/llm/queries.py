"""Each operator applied to the whole documents table of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import (
    bpe, centroids, exact, fingerprints, language, language_model, licenses, packing, periodic, quality, repeats, sharding, similar
)
from tessera.plans.datasets import Tables


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return Tables(spark, folder).read("documents")


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices of every text."""
    return licenses.scan(documents(spark, folder)).drop("blocks")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of every text and whether the quality rules keep it."""
    return quality.judge(documents(spark, folder))


def packed_pieces(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Sequence and offset of every piece of every document."""
    ranks = bpe.read_ranks(bpe.vocabulary_file(tokenizers, "byte_bpe_50k.json"))
    return packing.pack(packing.token_pieces(documents(spark, folder), ranks, with_ids=False))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of equal texts and the row of each that stays."""
    return exact.exact_duplicates(documents(spark, folder))


def shuffled_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of every document after a full shuffle."""
    rows = sharding.shuffled_shards(documents(spark, folder).select("doc_id", "text"))
    return rows.select(
        "record.doc_id",
        sharding.text_size("record.text").alias("size"),
        F.crc32(F.coalesce(F.col("record.text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        "grown_shard",
    )


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is removed from every text because an earlier document has it too."""
    found = repeats.without_repeats(documents(spark, folder).select("doc_id", "text"))
    return found.select("doc_id", f"{repeats.REPORT}.*")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of texts that share at least 90 % of their three-word shingles."""
    return similar.near_duplicates(documents(spark, folder), words=3, percent=90)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every text, learned from four of five labelled documents."""
    docs = documents(spark, folder)
    held_out = language.fold(5) == 0
    predicted = language.identify(docs, docs.select("doc_id", "text", "lang").where(~held_out))
    return predicted.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")


def text_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """Log10-likelihood of every text, learned from four of five documents."""
    held_out = language.fold(5) == 1
    return language_model.score(documents(spark, folder), ~held_out).select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def encoded_texts(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of every text's token ids and of the text decoded from them."""
    ranks = bpe.read_ranks(bpe.vocabulary_file(tokenizers, "byte_bpe_50k.tiktoken"))
    return bpe.digests(documents(spark, folder), ranks)


def repeated_runs(docs: DataFrame) -> DataFrame:
    """Number of periodic runs, the longest, and digests of all runs and of the text without them."""
    found = periodic.collapse_runs(docs)
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"], -r["start"], -r["period"])))
    line = lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))
    found = found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.col2")).alias("start"),
        F.col("longest.length").alias("length"),
        (-F.col("longest.col3")).alias("period"),
        F.sha2(F.array_join(F.transform("runs", line), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"),
    )
    exponent = F.floor(1000 * F.col("length") / F.col("period"))
    return found.select("doc_id", "n_runs", "start", "length", "period", exponent.alias("exponent_milli"), "runs_sha256", "collapsed_sha256")


def clustered_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster of every embedding, with a digest of its centroid."""
    found = centroids.cluster(Tables(spark, folder).read("embeddings"))
    digest = F.sha2(F.array_join(F.col("centroid").cast("array<string>"), ",").cast("binary"), 256)
    return found.select("*", digest.alias("centroid_sha256")).drop("centroid")


def similar_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every text and its group of nearly equal fingerprints."""
    return fingerprints.near_duplicates(documents(spark, folder))
