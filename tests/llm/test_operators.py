"""Every corpus operator on small made-up documents, against plain Python.

The rows include NULLs, empty and long texts, copies, near copies, a repeated row and a
column whose name an operator also uses.
"""

import collections
import hashlib
import math
import os
import random

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import bpe, exact, gru, language, language_model, licenses, packing, quality, repeats, sharding, similar
from tessera.llm.blocks import Block, text_blocks

SCHEMA = "doc_id long, text string, lang string, kept string, n_chars long"


def made_up_texts():
    chance = random.Random(4)
    vocabulary = ["".join(chance.choice("abcdefghijklmnoé") for _ in range(chance.randint(1, 9))) for _ in range(400)]
    say = lambda n: " ".join(chance.choice(vocabulary) for _ in range(n))
    base, passage = say(200), say(30)
    near = []
    for _ in range(12):
        words = base.split()
        for _ in range(3):
            words[chance.randrange(len(words))] = "changed"
        near.append(" ".join(words))
    texts = [say(chance.randint(1, 120)) for _ in range(30)] + [base, base.replace(" ", "\n ", 3), base, *near]
    texts += [f"{say(20)} {passage} {say(20)}" for _ in range(4)]
    texts += [None, "", " \t\n", "a", "ab " * 4000, "é" * 200, "x" * 5000, "Released under the MIT License.", "12 34 !?", say(6000)]
    return texts


@pytest.fixture(scope="module")
def rows():
    found = [(i * 7 % 101, text, "xx", "clash", len(text or "")) for i, text in enumerate(made_up_texts())]
    return found + [found[3]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {row["doc_id"]: row for row in df.collect()}


def words_of(text):
    return (text or "").encode().lower().split()


def test_quality_measures(docs, rows):
    got = by_id(quality.judge(docs))
    for doc_id, text, *_ in rows:
        words = (text or "").encode().split()
        windows = list(zip(words, words[1:], words[2:]))
        times = collections.Counter(windows)
        repeated = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(3)}
        row = got[doc_id]
        assert (row["n_words"], row["n_repeat_words"]) == (len(words), len(repeated))
        assert row["base_failed"] == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert not (row["kept"] and row["base_failed"])
    kept = {row["doc_id"] for row in quality.keep_good(docs).collect()}
    assert kept == {doc_id for doc_id, row in got.items() if row["kept"]}


def test_exact_duplicates(docs, rows):
    groups = collections.defaultdict(list)
    for doc_id, text, *_ in rows:
        parts = (text or "").replace("\t", " ").replace("\n", " ")
        while "  " in parts:
            parts = parts.replace("  ", " ")
        groups[parts].append(doc_id)
    got = by_id(exact.exact_duplicates(docs))
    for text, ids in groups.items():
        for doc_id in ids:
            row = got[doc_id]
            assert (row["keep_id"], row["group_size"], row["kept"]) == (min(ids), len(ids), doc_id == min(ids))
            assert row["text_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert exact.keep_first(docs).columns == docs.columns


def test_one_row_of_equal_texts_stays(spark):
    # Made up: repeated rows, NULL ids and an id that two texts share.
    rows = [(1, "a b"), (1, "a b"), (2, "a  b"), (None, "a b"), (None, "c"), (None, "c"), (3, "d"), (4, "e"), (4, "d"), (None, None), (5, "")]
    kept = exact.keep_first(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert collections.Counter(map(tuple, kept)) == collections.Counter([(1, "a b"), (None, "c"), (3, "d"), (4, "e"), (5, "")])


def test_near_duplicates(docs, rows):
    sets, root = {}, {}
    for doc_id, text, *_ in rows:
        words = words_of(text)
        sets[doc_id] = set(zip(words, words[1:], words[2:])) if len(words) > 2 else {tuple(words)} - {()}
        root[doc_id] = doc_id

    def top(i):
        return i if root[i] == i else top(root[i])

    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                root[high] = low
    got = by_id(similar.near_duplicates(docs, words=3, percent=90))
    assert {i: (row["n_shingles"], row["component_id"]) for i, row in got.items()} == {i: (len(sets[i]), top(i)) for i in sets}


def test_repeated_passages(docs, rows):
    seen, expected = set(), {}
    for doc_id, text in sorted({(i, t or "") for i, t, *_ in rows}):
        data = text.encode()
        strings = [data[i : i + 50] for i in range(len(data) - 49)]
        gone = {i + k for i, string in enumerate(strings) if string in seen for k in range(50)}
        seen.update(strings)
        kept = bytes(b for i, b in enumerate(data) if i not in gone)
        expected[doc_id] = len(data), len(gone), sum(i - 1 not in gone for i in gone), hashlib.sha256(kept).hexdigest()
    got = repeats.without_repeats(docs)
    assert got.columns == [*docs.columns, repeats.REPORT]
    assert {i: tuple(row[repeats.REPORT]) for i, row in by_id(got).items()} == expected


def test_repeated_passages_of_many_small_blocks(spark, docs, monkeypatch):
    expected = {i: tuple(row[repeats.REPORT]) for i, row in by_id(repeats.without_repeats(docs)).items()}
    bucketed = []
    held_hashes = repeats.held_hashes
    monkeypatch.setattr(repeats, "text_blocks", lambda docs: text_blocks(docs, 200))
    monkeypatch.setattr(repeats, "held_hashes", lambda blocks, buckets: bucketed.append((blocks, buckets)) or held_hashes(blocks, buckets))
    got = repeats.without_repeats(docs)
    assert {i: tuple(row[repeats.REPORT]) for i, row in by_id(got).items()} == expected
    (blocks, buckets), = bucketed
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert buckets >= blocks.count() // repeats.BUCKET_BLOCKS > partitions  # more text, more buckets
    told = held_hashes(blocks, buckets).selectExpr("sum(length(hashes))").first()[0]
    distinct = sum(len(repeats.HeldHashes(Block(row.asDict()), buckets).distinct) for row in blocks.collect())
    assert told == 4 * distinct


def test_encoding_equals_the_reference_tokeniser(docs, rows):
    ranks = bpe.read_ranks(bpe.vocabulary_file(None, "byte_bpe_50k.tiktoken"))
    known = tiktoken.Encoding("known", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = by_id(bpe.decode(bpe.encode(docs, ranks), ranks))
    for doc_id, text, *_ in rows:
        assert got[doc_id]["ids"] == known.encode_ordinary(text or "")
        assert got[doc_id]["text"] == (text or "")
    digests = by_id(bpe.digests(docs, ranks, part=7))
    for doc_id, text, *_ in rows:
        ids = known.encode_ordinary(text or "")
        assert digests[doc_id]["n_tokens"] == len(ids)
        assert digests[doc_id]["ids_sha256"] == hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest()
        assert digests[doc_id]["decoded_sha256"] == hashlib.sha256((text or "").encode()).hexdigest()
    decoder = bpe.StreamingDecoder({0: b"\xc3", 1: b"\xa9"})
    assert [decoder.feed([0]), decoder.feed([1])] == ["", "é"]


def test_long_pieces_are_emitted_before_their_end():
    ranks = bpe.read_ranks(bpe.vocabulary_file(None, "byte_bpe_50k.tiktoken"))
    piece = "abcab" * (bpe.LOOK_EVERY // 2)
    known = tiktoken.Encoding("known", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert bpe.Transducer(ranks).encode(piece).tolist() == known.encode_ordinary(piece)


def test_packing_is_gapless_and_tight(docs, rows):
    ranks = bpe.read_ranks(bpe.vocabulary_file(None, "byte_bpe_50k.json"))
    pieces = packing.token_pieces(docs, ranks)
    packed = packing.pack(pieces).collect()
    sequences = collections.defaultdict(list)
    for row in packed:
        sequences[row["sequence_id"]].append((row["offset"], row["length"]))
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE
    assert len(packed) == pieces.count()
    assert len(sequences) <= math.ceil(sum(row["length"] for row in packed) / packing.SEQUENCE) + 1


def test_training_sequences_hold_the_tokens_of_all_texts(spark, docs, rows):
    ranks = bpe.read_ranks(bpe.vocabulary_file(None, "byte_bpe_50k.json"))
    known = tiktoken.Encoding("known", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    packed = corpus_pipeline.training_sequences(spark, docs, "").persist()
    whole = {row["sequence_id"]: np.frombuffer(row["ids"], "<u4") for row in packing.sequences(packed).collect()}
    texts = collections.defaultdict(list)
    for row in packed.collect():
        ids = whole[row["sequence_id"]][row["offset"] :][: row["length"]].tolist()
        assert ids == np.frombuffer(row["ids"], "<u4").tolist()
        texts[row["doc_id"]].append((row["start"], ids))
    repeated = rows[-1][0]
    for doc_id, text, *_ in rows:
        parts = sorted(texts[doc_id])[:: 2 if doc_id == repeated else 1]
        assert [i for _, ids in parts for i in ids] == [*known.encode_ordinary(text or ""), packing.END]


def test_shards(docs, rows):
    got = sharding.shuffled_shards(docs, shards=4, bucket_bytes=4000).select("record.*", "shard", "slot", "grown_shard").collect()
    assert collections.Counter(row["doc_id"] for row in got) == collections.Counter(row[0] for row in rows)
    for shard in range(4):
        slots = sorted(row["slot"] for row in got if row["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert all(row["grown_shard"] in (row["shard"], 4) for row in got)


def test_licenses(spark):
    notice = next(iter(licenses.NOTICES))
    texts = ["Released under the MIT License. Again: under the\nmit license!", f"so {notice.lower()} then", notice[: len(notice) // 2], "under the license mit", None]
    got = by_id(licenses.scan(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")))
    assert [got[0][c] for c in ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")] == [10, 2, 1, 6, "mit", "mit", 1.0]
    assert (got[1]["n_base"], got[1]["labels"], got[1]["blocks"][0]["first"]) == (0, "mit", 1)
    assert [got[i]["labels"] for i in (2, 3, 4)] == ["", "", ""]


def test_languages_of_held_out_documents(spark, data_dir):
    docs = spark.read.parquet(os.path.join(data_dir, "sf0.01", "documents.parquet"))
    held_out = language.fold(5) == 0
    got = language.identify(docs.where(held_out), docs.where(~held_out)).join(docs, "doc_id")
    right = got.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95


def test_likelihoods(docs, rows):
    training = F.col("doc_id") % 3 > 0
    tokens = [(i, [*words_of(text), None]) for i, text, *_ in rows]
    counts = collections.Counter(token for i, found in tokens if i % 3 for token in found)
    total = sum(counts.values())
    got = by_id(language_model.score(docs, training))
    for doc_id, found in tokens:
        row = got[doc_id]
        base = sum(math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1))) for token in found)
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(found), sum(counts[t] > 0 for t in found), total)
        assert row["base_score"] == pytest.approx(base) and -math.inf < row["score"] < 0


def test_rounds_share_out_all_training_documents(docs, rows):
    learned = []
    for row in language_model.words_of_blocks(text_blocks(docs.withColumn("_training", F.col("doc_id") % 3 > 0))).collect():
        words = language_model.Words(row.asDict())
        for nth in range(language_model.ROUNDS):
            learned += words.ids.take(language_model.lesson(words, nth)).to_pylist()
    assert sorted(learned) == sorted(doc_id for doc_id, *_ in rows if doc_id % 3)


def test_every_training_symbol_is_learned_once():
    sizes = [1, 700, 3, 40, 1, 5000, 64]
    starts, seen = np.cumsum([0, *sizes]), []
    symbols = np.arange(starts[-1]) % 64
    network = gru.Network(gru.new_weights(np.ones((2, 32)), np.ones(3)))
    learn = network.gradients
    network.gradients = lambda state, window, fresh: seen.append(window[1:].ravel()) or learn(state, window, fresh)
    network.train(symbols, starts, 0)
    seen = np.concatenate(seen)
    assert np.bincount(seen[seen >= 0]).tolist() == np.bincount(symbols).tolist()


def small_network():
    """Random weights: 3 classes of 4 words, and 2 more classes."""
    chance = np.random.default_rng(3)
    weights = gru.new_weights(np.ones((3, 4)), np.ones(5))
    return gru.Network({name: chance.normal(0, 0.4, values.shape).astype("f4") for name, values in weights.items()})


def plain_scores(weights, texts, end):
    """The same network, one symbol after the other."""
    softmax = lambda x: np.exp(x) / np.exp(x).sum()
    sigmoid = lambda x: 1 / (1 + np.exp(-x))
    for text in texts:
        state, before, size = np.zeros(gru.HIDDEN), end, gru.HIDDEN
        for symbol in text:
            x, part = weights["input"][before].astype("f8"), state @ weights["state"]
            keep, reset = sigmoid(x[:size] + part[:size]), sigmoid(x[size : 2 * size] + part[size : 2 * size])
            state = keep * state + (1 - keep) * np.tanh(x[2 * size :] + reset * part[2 * size :])
            group = symbol // 4 if symbol < 12 else symbol - 9
            chance = softmax(state @ weights["class"] + weights["class_bias"])[group]
            if symbol < 12:
                chance *= softmax(state @ weights["word"][group] + weights["word_bias"][group])[symbol % 4]
            yield math.log(chance)
            before = symbol


def test_network_equals_a_plain_one():
    sizes, network = [1, 90, 3, 1, 40, 700], small_network()
    symbols, starts = np.random.default_rng(4).integers(0, 14, sum(sizes)), np.cumsum([0, *sizes])
    expected = list(plain_scores(network.weights, np.split(symbols, starts[1:-1]), 13))
    assert network.score(symbols, starts, 13) == pytest.approx(expected, abs=1e-4)


def test_gradients_are_slopes_of_the_likelihood():
    network, texts = small_network(), [[3, 13, 0, 7], [11, 2, 2, 5, 12, 13]]
    lanes = np.full((7, 2), gru.NOTHING)
    lanes[0] = 13
    for lane, text in enumerate(texts):
        lanes[1 : len(text) + 1, lane] = text
    _, grads = network.gradients(np.zeros((gru.HIDDEN, 2), "f4"), lanes, np.zeros((6, 2), bool))
    for name, (rows, grad) in grads.items():
        full = np.zeros(network.weights[name].shape)
        full[rows] = grad
        for at in np.argsort(-np.abs(full), axis=None)[[0, 1, 4]]:
            at, sums = np.unravel_index(at, full.shape), []
            for step in (1e-3, -1e-3):
                weights = {key: values.astype("f8") for key, values in network.weights.items()}
                weights[name][at] += step
                sums.append(sum(plain_scores(weights, texts, 13)))
            assert full[at] == pytest.approx((sums[1] - sums[0]) / 2e-3, rel=1e-2)


def test_empty_tables(empty):
    ranks = bpe.read_ranks(bpe.vocabulary_file(None, "byte_bpe_50k.json"))
    results = [
        quality.judge(empty), exact.exact_duplicates(empty), similar.near_duplicates(empty), repeats.without_repeats(empty),
        bpe.encode(empty, ranks), packing.pack(packing.token_pieces(empty, ranks)), sharding.shuffled_shards(empty),
        licenses.scan(empty), language.identify(empty, empty), language_model.score(empty, F.lit(True)),
    ]
    assert [result.count() for result in results] == [0] * len(results)
