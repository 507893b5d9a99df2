"""Odd columns, odd texts and written shards.  All texts are made up for the tests."""

import random
import re

import pytest

import corpus_pipeline
from tessera.llm import exact, language, licenses, repeats, sharding, similar


def test_columns_named_like_those_of_operators_stay(spark):
    passage = " ".join(f"word{i}" for i in range(60))
    texts = [passage, passage, passage.replace("word30 ", ""), f"before {passage} after", None]
    names = ["_row", "_dropped_id", "_repeats", "set", "hash", "label", "block", "component_id"]
    schema = "doc_id long, text string, " + ", ".join(f"{name} string" for name in names)
    docs = spark.createDataFrame([(i, text, *names) for i, text in enumerate(texts)], schema)
    for stage, ids in (
        (exact.keep_first, {0, 2, 3, 4}),
        (similar.keep_first_of_group, {0, 4}),
        (lambda d: corpus_pipeline.new_passages(spark, d, ""), {0, 1, 2, 3, 4}),
    ):
        left = stage(docs)
        assert left.columns == docs.columns
        rows = left.collect()
        assert {row["doc_id"] for row in rows} == ids and len(rows) == len(ids)
        assert all(list(row)[2:] == names for row in rows)
    assert repeats.without_repeats(docs, "told").columns == [*docs.columns, "told"]


def test_phrases_equal_plain_search(spark):
    chance = random.Random(8)
    pieces = ["under", "the", "MIT", "license", "under the mit license", "Apache License,\nVersion 2", "cc-by-nc", "cc by", "nc", "é", "\x7f", "2.0", "_"]
    texts = ["".join(chance.choice(pieces) + chance.choice([" ", "  ", "-", "\t"]) for _ in range(chance.randrange(60))) for _ in range(150)]
    got = {row["doc_id"]: row for row in licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for doc_id, text in enumerate(texts):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
        found = sorted((at, label) for phrase, label in licenses.PHRASES.items() for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split())
        places = [at for at, _ in found]
        row = got[doc_id]
        assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"]) == (len(words), len(found), min(places, default=None), max(places, default=None))
        assert row["base_labels"] == ",".join(sorted({label for _, label in found}))


def test_languages_of_odd_texts(spark):
    known = [(1, "le chat dort sur la chaise pendant que la pluie tombe", "fr"), (2, "the cat sleeps on the chair while the rain falls", "en"), (3, None, "en"), (4, "no label", None)]
    long = "the rain falls on the chair while the cat sleeps " * 20_000
    odd = [None, "", " \n", "12 34 !?", "–…", long, "x", "é"]
    docs = spark.createDataFrame([*enumerate(odd), (5, long)], "doc_id long, text string")
    rows = language.identify(docs, spark.createDataFrame(known, "doc_id long, text string, lang string")).collect()
    assert len(rows) == 9 and all(0 <= row["score"] <= 1 for row in rows)
    predicted = {row["doc_id"]: row["lang_pred"] for row in rows}
    assert [predicted[i] for i in range(6)] == ["und"] * 5 + ["en"]
    assert {predicted[6], predicted[7]} <= {"en", "fr"}
    same = [(1, known[0][1], "aa"), (2, known[0][1], "bb")]
    tied = language.identify(docs, spark.createDataFrame(same, "doc_id long, text string, lang string")).where("doc_id = 5").collect()
    assert [(row["lang_pred"], row["score"], row["rejected"]) for row in tied] == [("aa", 0.0, True)] * 2


@pytest.fixture(scope="module")
def records(spark):
    return spark.range(300).selectExpr("id AS doc_id", "IF(id % 7 = 0, NULL, repeat('text ', CAST(id % 50 AS int))) AS text", "'x' AS record").repartition(5).checkpoint()


def test_one_more_shard_takes_the_rows_foretold(records):
    rows = sharding.shuffled_shards(records, shards=4, bucket_bytes=500).select("record.doc_id", "grown_shard").collect()
    grown = sharding.shuffled_shards(records, shards=5, bucket_bytes=500).select("record.doc_id", "shard").collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, grown))


def test_written_shards_hold_every_record_in_its_order(spark, records, tmp_path):
    path = str(tmp_path / "shards")
    sharding.write_shards(records, path, shards=3, bucket_bytes=500)
    written = spark.read.parquet(path)
    assert sorted(map(tuple, written.select("doc_id", "shard", "slot").collect())) == sorted(
        map(tuple, sharding.shuffled_shards(records, shards=3, bucket_bytes=500).select("record.doc_id", "shard", "slot").collect())
    )
    assert written.select("doc_id", "text", "record").exceptAll(records).isEmpty()
    ids = [row["doc_id"] for row in written.where("shard = 0").orderBy("slot").collect()]
    assert ids != sorted(ids)
