"""Periodic runs, centroid clusters and similar fingerprints on made-up rows, by brute force."""

import hashlib
import math
import random

import numpy as np
import pytest
import xxhash

from tessera.llm import centroids, fingerprints, periodic, queries

SCHEMA = "doc_id long, text string, runs string, task long"


def texts_with_runs():
    chance, texts = random.Random(5), [None, "", " \n\t", "one", "a a a a a", "a a a a a a", "ab " * 3000, "x y " * 4 + "x"]
    for _ in range(40):
        words = []
        while len(words) < chance.choice([20, 200, 900]):
            unit = [chance.choice("abcdefgh") for _ in range(chance.choice([1, 2, 3, 8, 9, 16, 17, 40]))]
            words += (unit * 7)[: chance.randint(3 * len(unit), 7 * len(unit))] + [str(chance.random())] * chance.randint(0, 2)
        texts.append(chance.choice([" ", "\n ", "\t"]).join(words))
    return texts


def runs_of(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(6, 4 * period):
                    found.setdefault((start, end), period)
                start = end - period + 1
    return sorted((start, end - start, period) for (start, end), period in found.items())


def test_periodic_runs(spark):
    rows = [(i, text, "clash", 1) for i, text in enumerate(texts_with_runs())] + [(6, "ab " * 3000, "copy", 1), (None, "b " * 9, "", 2)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(2)
    got = periodic.collapse_runs(docs).collect()
    assert len(got) == len(rows)
    texts = {doc_id: text for doc_id, text, *_ in rows}
    digests = {row["doc_id"]: row for row in queries.repeated_runs(docs).collect()}
    for row in got:
        words = (texts[row["doc_id"]] or "").split()
        runs = runs_of(words)
        assert [tuple(run) for run in row["runs"]] == runs and row["n_words"] == len(words)
        dropped = {place for start, length, period in runs for place in range(start + period, start + length)}
        assert row["text"] == " ".join(word for place, word in enumerate(words) if place not in dropped)
        longest = max(runs, key=lambda run: (run[1], -run[0], -run[2]), default=(None,) * 3)
        digest = digests[row["doc_id"]]
        assert (digest["n_runs"], digest["start"], digest["length"], digest["period"]) == (len(runs), *longest)
    assert periodic.collapse_runs(docs.limit(0)).count() == 0


def test_clusters_equal_plain_rounds(spark):
    chance = np.random.default_rng(2)
    vectors = [(i, chance.normal(i % 3, 0.4, 5).tolist(), i) for i in range(200)]
    odd = [(300, None, 0), (301, [1.0] * 4, 0), (302, [1.0, None, 1.0, 1.0, 1.0], 0), (303, [math.nan] * 5, 0), (304, [math.inf] * 5, 0)]
    rows = vectors + [vectors[7], (None, [0.5] * 5, 1)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, cluster long").repartition(3)
    got = centroids.cluster(table, clusters=6, rounds=3, dimensions=5, scale=10).collect()

    whole = np.array([[math.floor(10 * x) for x in vector] for _, vector, _ in rows])
    order = sorted(range(len(rows)), key=lambda i: (rows[i][0] is None, hashlib.sha256(f"1:{rows[i][0]}".encode()).hexdigest()))
    centres = whole[order[:6]]
    for last in (False, False, False, True):
        squares = ((whole[:, None] - centres) ** 2).sum(axis=2)
        nearest, distance = squares.argmin(axis=1), squares.min(axis=1)
        if not last:
            centres = np.array([whole[nearest == c].sum(axis=0) // (nearest == c).sum() if (nearest == c).any() else centres[c] for c in range(6)])
    expected = [(row[0], c, d, distance[nearest == c].sum(), distance.sum(), centres[c].tolist()) for row, c, d in zip(rows, nearest, distance)]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert centroids.cluster(table.limit(0)).count() == 0


def test_fingerprint_of_every_shingle():
    for text, shingles in ((b"One two", [b"one two"]), (b"a  B\nc d e", [b"a b c d", b"b c d e"]), (b"a b c d " * 2, [b"a b c d", b"b c d a", b"c d a b", b"d a b c", b"a b c d"])):
        hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
        expected = sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes))
        assert fingerprints.fingerprint(text) % 2**64 == expected
    assert fingerprints.fingerprint(None) == fingerprints.fingerprint(b" \n") == 0


def groups_of(ends, links):
    group = {value: value for value in ends}

    def top(value):
        while group[value] != value:
            value = group[value]
        return value

    for a, b in links:
        a, b = top(a), top(b)
        group[max(a, b)] = min(a, b)
    return {value: top(value) for value in ends}


@pytest.mark.parametrize("limits", [{}, {"many": 10}, {"at_home": 3, "bucket_rows": 5000}])
def test_no_similar_fingerprints_are_missed(spark, limits):
    chance, values = random.Random(8), {0, -1, 1}
    flipped = lambda value, n: value ^ sum(1 << bit for bit in chance.sample(range(64), n))
    for _ in range(60):
        base = chance.getrandbits(64)
        values |= {flipped(base, n) for n in (0, 4, 4, 5)}
    crowd = chance.getrandbits(64)
    values |= {flipped(crowd, 2) for _ in range(150)}
    signed = sorted({value - (value >> 63 << 64) if value >= 0 else value for value in values})
    links = [(a, b) for i, a in enumerate(signed) for b in signed[:i] if ((a ^ b) % 2**64).bit_count() <= 4]
    found = fingerprints.similar_prints(spark.createDataFrame([(v,) for v in signed], "print long"), **limits).collect()
    assert {(max(x), min(x)) for x in map(tuple, found)} <= set(links)
    assert groups_of(signed, map(tuple, found)) == groups_of(signed, links)


def test_documents_with_similar_fingerprints(spark):
    text = " ".join(map(str, range(3000)))
    rows = [(5, text), (3, text + " end"), (4, text), (4, text), (9, None), (8, " "), (None, "alone in this"), (1, "quite another text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS print", "1 AS component_id")
    got = [(row["doc_id"], row["component_id"]) for row in fingerprints.near_duplicates(docs).collect()]
    assert sorted(got, key=str) == sorted([(5, 3), (3, 3), (4, 3), (4, 3), (9, 8), (8, 8), (None, None), (1, 1)], key=str)
    assert fingerprints.near_duplicates(docs.limit(0)).count() == 0
