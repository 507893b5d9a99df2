"""Log-likelihood of whole documents under a language model of the corpus.

Tokens are words, in ASCII lower case, and one end for each document.  Their counts come
from all training documents:

1. Blocks of documents are split into words once and stored as numbers.  They send each distinct
   word once, with its count.
2. Buckets of words add the counts up and answer each block for the words it has, so that
   no task needs the vocabulary of the corpus.
3. A gated recurrent network (:mod:`tessera.llm.gru`) learns every training document once, a
   part of each block in each of a few rounds.  Tasks train on their own, and their weights
   are averaged after a round.
4. Blocks are scored with the network and the counts of their words.

The network knows the most frequent words, more of them the larger the corpus is.

A NULL or empty text has only its end.  A word not seen in training counts as one more
word of its class.  Without any training document, all words are such words.
"""

from __future__ import annotations

import itertools
import math

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.blocks import Block, staged, text_blocks, to_ipc
from tessera.llm.gru import Network, new_weights
from tessera.llm.texts import arrow_schema

#: Classes of the frequent words of a single block; each class has as many words as there are classes.
CLASSES = 32
#: A word with a symbol makes up at least one in this many tokens, times the number of such words.
RAREST = 16
#: All other words go by their last byte.
ENDINGS = 32
ROUNDS = 3
#: Weights that are averaged in one group.
CHUNK = 1 << 14
#: Tokens that go through the network together, so that a long text is seldom left alone.
TOGETHER = 1 << 20
END = np.uint64(1)  # no word has this key


class WordKeys(dict):
    """Words as 64-bit keys: five bits of the last byte, then a hash."""

    def __missing__(self, word: bytes) -> int:
        key = self[word] = (word[-1] % ENDINGS) << 59 | xxhash.xxh3_64_intdigest(word) >> 5
        return key


def tokens_of(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all tokens of a block, and where each document begins, with the end."""
    keys, known, sizes = [], WordKeys(), []
    for text in block.texts():
        words = (text or b"").lower().split()
        keys.append(np.fromiter(map(known.__getitem__, words), "<u8", len(words)))
        keys.append([END])
        sizes.append(len(words) + 1)
    return np.concatenate(keys).astype("<u8"), np.cumsum([0, *sizes])


def rows_of(batches):
    for batch in batches:
        for at in range(batch.num_rows):
            yield batch.slice(at, 1).to_pylist()[0]


WORDS = "block long, learned long, ids binary, training binary, sizes binary, keys binary, places binary"


class Words:
    """A block's texts as places in its sorted distinct ``keys``; ``sizes`` are in tokens."""

    def __init__(self, row: dict):
        self.block = row["block"]
        self.ids = pa.ipc.open_stream(row["ids"]).read_next_batch()["doc_id"]
        self.training, self.sizes = np.frombuffer(row["training"], "?"), np.frombuffer(row["sizes"], "<u4").astype("i8")
        self.keys, self.places = np.frombuffer(row["keys"], "<u8"), np.frombuffer(row["places"], "<u4")

    def bucket(self, buckets: int) -> np.ndarray:
        return (self.keys % np.uint64(buckets)).astype("i8")

    def only(self, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places and sizes of some of the texts."""
        ends = np.cumsum(self.sizes)
        parts = [self.places[ends[at] - self.sizes[at] : ends[at]] for at in texts.tolist()]
        return np.concatenate(parts), self.sizes[texts]


def words_of_blocks(blocks: DataFrame) -> DataFrame:
    """Every block's texts as :class:`Words`, staged."""

    def run(batches):
        for row in rows_of(batches):
            block = Block(row)
            keys, starts = tokens_of(block)
            keys, places = np.unique(keys, return_inverse=True)
            training = block.rows["_training"].to_numpy(zero_copy_only=False).astype("?")
            values = row["block"], int(np.diff(starts)[training].sum()), to_ipc(block.rows.select(["doc_id"])), *(v.tobytes() for v in (training, np.diff(starts).astype("<u4"), keys, places.astype("<u4")))
            yield pa.record_batch([pa.array([v], f.type) for v, f in zip(values, schema)], schema=schema)

    schema = arrow_schema(WORDS)
    return staged(blocks.mapInArrow(run, WORDS), "words")


def block_counts(words: DataFrame, buckets: int) -> DataFrame:
    """Distinct words of each block and how often its training documents have them."""
    columns = "bucket int, block long, keys binary, counts binary"

    def run(batches):
        for row in rows_of(batches):
            words = Words(row)
            counts = np.bincount(words.places, np.repeat(words.training, words.sizes), len(words.keys)).astype("<u4")
            bucket = words.bucket(buckets)
            for part in np.unique(bucket).tolist():
                own = bucket == part
                values = part, words.block, words.keys[own].tobytes(), counts[own].tobytes()
                yield pa.record_batch([pa.array([v], f.type) for v, f in zip(values, schema)], schema=schema)

    schema = arrow_schema(columns)
    return words.mapInArrow(run, columns)


ADDED = "block long, bucket int, counts binary, ending int, words long, tokens long, top array<struct<n:long,key:long>>"


def classes_for(blocks: int) -> int:
    """How many classes of frequent words a corpus gets.

    Their words grow with the fourth root of the corpus, and so does the room for weights;
    the time for each token grows with the eighth root only.
    """
    return round(CLASSES * max(1, blocks) ** 0.125)


def added_counts(table: pa.Table, fewest: int) -> pa.Table:
    """Counts of a bucket's words over all blocks.

    The answer to each block comes in the order of its keys.  Further rows have the
    totals of each ending and the words that occur ``fewest`` times or more.
    """
    parts = [np.frombuffer(keys, "<u8") for keys in table["keys"].to_pylist()]
    counts = np.concatenate([np.frombuffer(c, "<u4") for c in table["counts"].to_pylist()])
    keys, place = np.unique(np.concatenate(parts), return_inverse=True)
    total = np.bincount(place, weights=counts).astype("<i8")
    answers = np.split(total[place], np.cumsum([*map(len, parts)])[:-1])
    ending = (keys >> np.uint64(59)).astype("i8")
    words, tokens = np.bincount(ending, weights=total > 0, minlength=ENDINGS), np.bincount(ending, weights=total, minlength=ENDINGS)
    top = np.flatnonzero(total >= fewest)
    top = [{"n": int(total[i]), "key": int(keys[i].astype("i8"))} for i in top.tolist()]
    n, none = len(parts), [None]
    columns = [
        table["block"].to_pylist() + none * ENDINGS,
        table["bucket"].to_pylist() + none * ENDINGS,
        [answer.tobytes() for answer in answers] + none * ENDINGS,
        none * n + list(range(ENDINGS)),
        none * n + words.astype("i8").tolist(),
        none * n + tokens.astype("i8").tolist(),
        none * n + [top] + none * (ENDINGS - 1),
    ]
    kinds = [pa.int64(), pa.int32(), pa.binary(), pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.struct([("n", pa.int64()), ("key", pa.int64())]))]
    return pa.table([pa.array(v, t) for v, t in zip(columns, kinds)], names=[c.split()[0] for c in ADDED.split(", ")])


class Vocabulary:
    """What the model knows of all words: its frequent ones and the totals of each ending."""

    def __init__(self, added: DataFrame, classes: int):
        totals = added.where("ending IS NOT NULL").groupBy("ending").agg(F.sum("words").alias("words"), F.sum("tokens").alias("tokens")).collect()
        self.words, self.tokens = np.zeros(ENDINGS), np.zeros(ENDINGS)
        for row in totals:
            self.words[row["ending"]], self.tokens[row["ending"]] = row["words"], row["tokens"]
        self.all_words, self.all_tokens = int(self.words.sum()), int(self.tokens.sum())
        classes = max(1, min(classes, math.isqrt(self.all_words)))
        self.frequent = classes * classes
        top = added.select(F.explode("top").alias("word")).select("word.*").orderBy(F.desc("n"), "key").limit(self.frequent).collect()
        self.keys = np.array([row["key"] for row in top], "<i8").view("<u8")
        counts = np.array([row["n"] for row in top], "f8")
        ending = (self.keys >> np.uint64(59)).astype("i8")
        self.words -= np.bincount(ending, minlength=ENDINGS)
        self.tokens -= np.bincount(ending, weights=counts, minlength=ENDINGS)
        self.order = np.argsort(self.keys)
        self.counts = np.r_[counts, np.zeros(self.frequent - len(counts))].reshape(classes, classes)

    def new_weights(self) -> dict[str, np.ndarray]:
        return new_weights(self.counts, np.r_[self.counts.sum(axis=1), self.tokens])

    def symbols(self, keys: np.ndarray) -> np.ndarray:
        """The symbols of distinct words."""
        others = self.frequent + (keys >> np.uint64(59)).astype("i8")
        if not len(self.keys):
            return others
        at = self.order[np.minimum(np.searchsorted(self.keys, keys, sorter=self.order), len(self.keys) - 1)]
        return np.where(self.keys[at] == keys, at, others)

    def share(self, counts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Log-probability of words within their ending; frequent words have none."""
        ending = np.maximum(symbols - self.frequent, 0)
        return np.where(symbols < self.frequent, 0, np.log((counts + 0.5) / (self.tokens + 0.5 * (self.words + 1))[ending]))


def lesson(words: Words, nth: int) -> np.ndarray:
    """Places of the training documents that the ``nth`` round learns from a block.

    Each is in one round, whole.  The rounds get about as many tokens, from documents in an
    order by chance; the block's number decides which round comes first, so that blocks of one
    long document are spread too.
    """
    training = np.random.default_rng(words.block).permutation(np.flatnonzero(words.training))
    sizes = words.sizes[training]
    part = (np.cumsum(sizes) - sizes) * ROUNDS // max(1, sizes.sum())
    return training[(part + words.block) % ROUNDS == nth]


def together(parts):
    """Lists of (symbols, sizes, ...) with about :data:`TOGETHER` symbols, each after its joined symbols and starts."""
    group, size = [], 0
    for part in itertools.chain(parts, [None]):
        if part is not None:
            group.append(part)
            size += len(part[0])
        if group and (part is None or size >= TOGETHER):
            yield np.concatenate([p[0] for p in group]), np.cumsum(np.concatenate([[0], *(p[1] for p in group)])), group
            group, size = [], 0


def joined(weights: dict[str, np.ndarray]) -> np.ndarray:
    return np.concatenate([values.ravel() for values in weights.values()])


def trained(words: DataFrame, vocabulary: Vocabulary) -> dict[str, np.ndarray]:
    """Weights after all rounds, in each of which every task trains on its own blocks.

    Tasks send how far they moved the weights, in chunks, so that no task adds up all of them.
    """
    weights = vocabulary.new_weights()
    end = int(vocabulary.symbols(np.array([END]))[0])
    columns = "chunk int, moved binary, tokens long"
    schema = arrow_schema(columns)

    def add(table: pa.Table) -> pa.Table:
        moved = sum(np.frombuffer(part, "f4") for part in table["moved"].to_pylist())
        return pa.table([table["chunk"][:1].combine_chunks(), pa.array([moved.tobytes()], pa.binary()), pa.array([sum(table["tokens"].to_pylist())])], schema=schema)

    def one_round(nth: int, weights: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        shared = words.sparkSession.sparkContext.broadcast((vocabulary, weights))

        def run(batches):
            vocabulary, weights = shared.value
            network, tokens = Network(weights), 0

            def lessons():
                for words in map(Words, rows_of(batches)):
                    texts = lesson(words, nth)
                    if len(texts):
                        places, sizes = words.only(texts)
                        yield vocabulary.symbols(words.keys)[places], sizes

            for symbols, starts, _ in together(lessons()):
                network.train(symbols, starts, end)
                tokens += len(symbols)
            if tokens:
                moved = (joined(network.weights) - joined(weights)) * np.float32(tokens)
                chunks = [moved[at : at + CHUNK].tobytes() for at in range(0, len(moved), CHUNK)]
                yield pa.record_batch([pa.array(range(len(chunks)), pa.int32()), pa.array(chunks, pa.binary()), pa.array([tokens] * len(chunks))], schema=schema)

        sums = words.mapInArrow(run, columns)
        part = F.pmod(F.xxhash64("moved"), F.lit(16))  # tasks are added up in two steps
        for keys in (["chunk", "part"], ["chunk"]):
            sums = sums.withColumn("part", part).groupBy(*keys).applyInArrow(add, columns)
        moved = [np.frombuffer(row["moved"], "f4") / np.float32(row["tokens"]) for row in sums.orderBy("chunk").collect()]
        if not moved:
            return weights
        ends = np.cumsum([values.size for values in weights.values()])[:-1]
        parts = np.split(joined(weights) + np.concatenate(moved), ends)
        return {name: part.reshape(values.shape) for (name, values), part in zip(weights.items(), parts)}

    for nth in range(ROUNDS):
        weights = one_round(nth, weights)
    return weights


def score(docs: DataFrame, training: Column) -> DataFrame:
    """One row per document: its tokens and their log10-likelihood.

    ``training`` says which documents to learn from.  ``base_score`` only uses the counts
    of words, ``score`` is that of the model.
    """
    spark = docs.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = text_blocks(docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(training, F.lit(False)).alias("_training")))
    words = words_of_blocks(blocks)
    size = words.agg(F.count("*").alias("blocks"), F.sum("learned").alias("tokens")).first()
    classes = classes_for(size["blocks"])
    # Rarer words get no symbol.  So all buckets together have a bounded number of candidates.
    fewest = max(1, (size["tokens"] or 0) // (RAREST * classes * classes))
    counts = block_counts(words, buckets).groupBy("bucket")
    added = staged(counts.applyInArrow(lambda table: added_counts(table, fewest), ADDED), "word-counts")
    vocabulary = Vocabulary(added, classes)
    shared = spark.sparkContext.broadcast((vocabulary, trained(words, vocabulary)))
    answers = added.where("block IS NOT NULL").groupBy("block").agg(F.array_sort(F.collect_list(F.struct("bucket", "counts")))["counts"].alias("counts"))
    columns = "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"

    def run(batches):
        vocabulary, weights = shared.value
        network = Network(weights)
        everything = math.log10(vocabulary.all_tokens + 0.5 * (vocabulary.all_words + 1))
        end = int(vocabulary.symbols(np.array([END]))[0])

        def texts():
            for row in rows_of(batches):
                words = Words(row)
                counts = np.zeros(len(words.keys), "i8")
                counts[np.argsort(words.bucket(buckets), kind="stable")] = np.frombuffer(b"".join(row["counts"]), "<i8")
                symbols = vocabulary.symbols(words.keys)
                share, base = vocabulary.share(counts, symbols), np.log10(counts + 0.5) - everything
                yield symbols[words.places], words.sizes, words, counts > 0, share, base

        for symbols, starts, group in together(texts()):
            scores = np.split(network.score(symbols, starts, end), np.cumsum([len(part[0]) for part in group])[:-1])
            for found, (_, sizes, words, known, share, base) in zip(scores, group):
                per_text = lambda values: np.add.reduceat(values, np.cumsum(sizes) - sizes)
                found = (found + share[words.places]) / math.log(10)
                values = words.ids, sizes, per_text(known[words.places].astype("i8")), [vocabulary.all_tokens] * len(sizes), per_text(base[words.places]), per_text(found)
                yield pa.record_batch([v if isinstance(v, pa.Array) else pa.array(v, f.type) for v, f in zip(values, schema)], schema=schema)

    schema = arrow_schema(columns)
    return words.join(answers, "block").mapInArrow(run, columns)
