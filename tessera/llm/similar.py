"""Near duplicates: an exact join of documents on the Jaccard similarity of word n-grams.

Documents link if their sets of n-grams share at least ``percent`` of their union; a group
is all that links connect.

Equal sets are joined first and go on as one.  For the rest, two similar sets must share
some of their rarest n-grams.  How the join looks for them depends on the size of a set:

* small sets enumerate all pairs among a few of their rarest n-grams as keys, which hardly
  any other set shares;
* large sets, for which that is too many, scan the lists of single rare n-grams.

The boundary is where one costs as much as the other, and sets just above it do both, so
that no pair of sizes is missed.  Rarity comes from a sketch of fixed size that counts the
n-grams of all documents; an inexact count may cost time but never a link.

Similar large sets share several keys, at least half of them either with up to two other
sets or with more.  Two sets that share enough keys of the first kind are compared.  Of the
second kind, all sets under a key get the same leader, the one with the smallest id, unless
they have too few such keys for any similar set.  Sets with a common leader are compared exactly in one task, or in several if
they are many, by walking from set to similar set.  A large group of near copies is thus
never written out as pairs.

A text without words, or a NULL one, has an empty set and links with nothing; one with
fewer words than an n-gram is a set of one.  A row without an id joins the group of equal
texts but isn't compared further.  Rows with the same id count as one document.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.blocks import staged
from tessera.llm.texts import free_name, id_and_text, slices
from tessera.operators.components import connected_components

WORDS, PERCENT = 5, 80

#: Counters of the sketch, sent in parts.
COUNTERS, PARTS = 1 << 20, 16
#: Documents on which the cost of the two ways is estimated.
SAMPLE_DOCUMENTS = 500
#: N-grams that one task compares at once.
TASK_GRAMS = 2_000_000
MAX_WORDS = 1_000_000
#: Bits of a filter (4 MB) and of each part in which it is built.
FILTER_BITS, PART_BITS = 1 << 25, 1 << 15


class WordHashes(dict):
    """64-bit hashes of the words met so far."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


class Shingler:
    """Sets of word n-grams as sorted 64-bit hashes."""

    def __init__(self, words: int):
        self.words = words
        self.hashes = WordHashes()

    def __call__(self, text: bytes | None) -> np.ndarray:
        words = (text or b"").lower().split()
        if len(words) < self.words:
            return np.array([xxhash.xxh3_64_intdigest(b" ".join(words))] if words else [], "<u8")
        if len(self.hashes) > MAX_WORDS:
            self.hashes.clear()
        hashes = np.fromiter(map(self.hashes.__getitem__, words), "<u8", len(words))
        grams = np.zeros(len(words) - self.words + 1, "<u8")
        for nth in range(self.words):
            grams = (grams ^ (grams >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[nth : nth + len(grams)]
        return np.unique(grams ^ (grams >> np.uint64(32)))


def filter_of(values: DataFrame) -> DataFrame:
    """A filter of the values of a one-column table: 4 MB at most, however many there are."""
    bit = F.pmod(F.xxhash64(values.columns[0]), F.lit(FILTER_BITS))
    parts = values.select(bit.alias("bit")).groupBy(F.floor(F.col("bit") / PART_BITS).alias("part"))
    return staged(parts.agg(F.bitmap_construct_agg(F.col("bit") % PART_BITS).alias("bits")), "filter")


def filtered(rows: DataFrame, column: str, values: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows with a value that may be in a filter, or with ``left_anti`` those that surely have none."""
    bit = F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))
    byte = F.conv(F.hex(F.substring("bits", (bit % PART_BITS / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    is_set = F.floor(byte / F.pow(F.lit(2), bit % 8)) % 2 == 1
    return rows.join(F.broadcast(values), (F.floor(bit / PART_BITS) == F.col("part")) & is_set, how)


def described_sets(docs: DataFrame, words: int) -> DataFrame:
    """Size and 128-bit hash of each set, and counts of all n-grams in rows of their own."""

    def run(batches):
        shingle, counts = Shingler(words), np.zeros(COUNTERS, "<u4")
        for ids, texts in slices(batches):
            sizes, hashes = [], []
            for text in texts:
                grams = shingle(text)
                sizes.append(len(grams))
                hashes.append(hashlib.md5(grams.tobytes()).digest())
                np.add.at(counts, (grams % np.uint64(COUNTERS)).astype("i8"), np.uint32(1))
            nothing = [None] * len(ids)
            yield pa.record_batch([pa.array(v, t) for v, t in zip((ids, sizes, hashes, nothing, nothing), types)], names=names)
        parts = [zstandard.compress(part.tobytes(), 1) for part in np.split(counts, PARTS)]
        nothing = [None] * PARTS
        yield pa.record_batch([pa.array(v, t) for v, t in zip((nothing, nothing, nothing, range(PARTS), parts), types)], names=names)

    names, types = ["doc_id", "size", "set", "part", "counts"], [pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.binary()]
    return staged(id_and_text(docs).mapInArrow(run, "doc_id long, size long, set binary, part int, counts binary"), "sets")


def gram_counts(described: DataFrame) -> np.ndarray:
    """The sketch of all documents: 4 MB, however many there are."""

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(zstandard.decompress(part), "<u4").astype("<u8") for part in table["counts"].to_pylist())
        return pa.table({"part": table["part"][:1], "counts": pa.array([np.minimum(total, 2**32 - 1).astype("<u4").tobytes()], pa.binary())})

    rows = described.where("part IS NOT NULL").select("part", "counts").groupBy("part").applyInArrow(add, "part int, counts binary").collect()
    return np.concatenate([np.frombuffer(r["counts"], "<u4") for r in sorted(rows)]) if rows else np.zeros(COUNTERS, "<u4")


class Keys:
    """The keys under which similar sets meet."""

    def __init__(self, counts: np.ndarray, percent: int, boundary: int = 0):
        self.counts, self.percent, self.boundary = counts, percent, boundary
        #: A smaller set is only similar to an equal one.
        self.smallest = -(-percent // (100 - percent))

    def shared(self, size: int) -> int:
        """How many single n-grams a set of this size looks up beyond the first that must match."""
        return 1 + size // 20

    def needed(self, size: int) -> int:
        """How many keys a set has in common with any similar one."""
        least = -(-self.percent * size // 100)
        return 1 if least <= self.boundary else self.shared(least)

    def rarest(self, grams: np.ndarray, shared: int) -> np.ndarray:
        """N-grams of which any similar set has at least ``shared`` among its own."""
        number = len(grams) - -(-self.percent * len(grams) // 100) + shared
        counts = self.counts[(grams % np.uint64(COUNTERS)).astype("i8")]
        if number < len(grams) // 2:  # leave out what can't be among them
            few = counts <= np.partition(counts, number)[number]
            grams, counts = grams[few], counts[few]
        return grams[np.lexsort((grams, counts))[:number]]

    def __call__(self, grams: np.ndarray) -> np.ndarray:
        if len(grams) < self.smallest:
            return grams[:0]
        keys = []
        if -(-self.percent * len(grams) // 100) <= self.boundary:
            rare = np.sort(self.rarest(grams, 2))
            a, b = np.triu_indices(len(rare), 1)
            keys.append((rare[a] * np.uint64(0xC2B2AE3D27D4EB4F)) ^ rare[b])
        if len(grams) > self.boundary:
            keys.append(self.rarest(grams, self.shared(len(grams))))
        return np.unique(np.concatenate(keys))

    def with_boundary(self, sample: list[np.ndarray]) -> Keys:
        """Chooses up to which size pairs cost no more than lists.

        ``p`` rare n-grams make about ``p * p / 2`` pairs, or lead to ``p`` lists that are
        as long as the sketch says, beyond what chance puts into each counter.
        """
        chance = np.median(self.counts)
        rare = [self.counts[(self.rarest(grams, 1) % np.uint64(COUNTERS)).astype("i8")] for grams in sample if len(grams) >= self.smallest]
        length = 1 + np.maximum(np.concatenate(rare) - chance, 0).mean() if rare else 1.0
        return Keys(self.counts, self.percent, int(2 * min(length, 8) * 100 / (100 - self.percent)))


def without_copies(docs: DataFrame, sets: DataFrame, equal: DataFrame) -> DataFrame:
    """Id and text of the first document of each set; only rows that may be copies are moved."""
    copies = sets.join(equal, "set").where("doc_id <> first").select("doc_id")
    texts, copied = id_and_text(docs).where("doc_id IS NOT NULL"), filter_of(copies)
    first = filtered(texts, "doc_id", copied).join(equal.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    return filtered(texts, "doc_id", copied, "left_anti").unionByName(first)


def near_in_size(pairs: DataFrame, sizes: DataFrame, percent: int) -> DataFrame:
    """Pairs (leader, doc_id) of which the smaller set is large enough to be similar to the other."""
    ends = [sizes.select(F.col("doc_id").alias(end), F.col("size").alias(f"{end}_size")) for end in ("leader", "doc_id")]
    sized = pairs.join(ends[0], "leader").join(ends[1], "doc_id")
    a, b = F.col("leader_size"), F.col("doc_id_size")
    return sized.where(100 * F.least(a, b) >= percent * F.greatest(a, b)).select("leader", "doc_id")


def led_sets(docs: DataFrame, keys: Keys, words: int) -> DataFrame:
    """(leader, doc_id, size) of all sets that may have a similar one, the leader included."""
    shared = docs.sparkSession.sparkContext.broadcast(keys)

    def run(batches):
        shingle, keys = Shingler(words), shared.value
        for ids, texts in slices(batches):
            sets = [shingle(text) for text in texts]
            found = [keys(grams) for grams in sets]
            offsets = np.cumsum([0, *map(len, found)], dtype="<i4")
            values = pa.ListArray.from_arrays(offsets, np.concatenate(found).view("<i8"))
            sizes = [*map(len, sets)]
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()), pa.array([*map(keys.needed, sizes)], pa.int64()), values], names=["doc_id", "size", "needed", "keys"])

    keyed = docs.mapInArrow(run, "doc_id long, size long, needed long, keys array<long>")
    keyed = staged(keyed.where("size(keys) > 0"), "keys")
    rows = keyed.select("doc_id", F.col("needed").cast("int").alias("needed"), F.explode("keys").alias("key"))
    met = rows.groupBy("key").agg(
        F.count("*").alias("n"), F.min("doc_id").alias("a"), F.max("doc_id").alias("c"), F.bit_xor("doc_id").alias("all"), F.min("needed").alias("needed")
    )
    met = staged(met.where("n > 1"), "met")
    # The exclusive or of three ids with the least and the largest is the one between.
    between = F.col("all").bitwiseXOR(F.col("a")).bitwiseXOR(F.col("c"))
    pair = lambda x, y: F.struct(x.alias("leader"), y.alias("doc_id"))
    a, c = F.col("a"), F.col("c")
    few = met.where("n <= 3").select(
        "needed", F.explode(F.when(F.col("n") == 2, F.array(pair(a, c))).otherwise(F.array(pair(a, c), pair(a, between), pair(between, c)))).alias("pair")
    )
    few = few.groupBy("pair").agg(F.count("*").alias("n"), F.max("needed").alias("needed")).where("2 * n >= needed").select("pair.*")
    few = near_in_size(few, keyed.select("doc_id", "size"), keys.percent)
    few = few.unionByName(few.select("leader", F.col("leader").alias("doc_id")))
    common = met.where("n > 3").select("key", F.col("a").alias("leader"))
    many = filtered(rows, "key", filter_of(common.select("key"))).join(common, "key").groupBy("doc_id", "needed")
    many = many.agg(F.count("*").alias("n"), F.collect_set("leader").alias("leaders")).where("2 * n >= needed").select(F.explode("leaders").alias("leader"), "doc_id")
    return staged(few.unionByName(many).distinct().join(keyed.select("doc_id", "size"), "doc_id"), "led-sets")


def links_within(table: pa.Table, percent: int, shingle: Shingler) -> pa.Table:
    """Links that connect all similar texts of a table, found by walking from set to set."""
    ids = table["doc_id"].to_numpy()
    sets = [shingle(zstandard.decompress(text)) for text in table["text"].to_pylist()]
    sizes = np.array([*map(len, sets)])
    values, grams = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    parts = [grams[start : start + size] for start, size in zip(starts.tolist(), sizes.tolist())]
    left, held = np.arange(len(ids)), np.zeros(len(values), bool)
    all_left, all_starts, all_sizes = grams, starts, sizes
    waiting, links = [], []
    while len(left) > (0 if waiting else 1):
        if not waiting:
            at, waiting = int(left[0]), [int(left[0])]
            keep = np.arange(len(left)) > 0
        else:
            at = waiting.pop()
            held[parts[at]] = True
            common = np.add.reduceat(held[all_left], all_starts, dtype="i8")
            held[parts[at]] = False
            similar = 100 * common >= percent * (all_sizes + sizes[at] - common)
            links += [(ids[at], ids[other]) for other in left[similar].tolist()]
            waiting += left[similar].tolist()
            keep = ~similar
        if not keep.all():
            all_left = all_left[np.repeat(keep, all_sizes)]
            left, all_sizes = left[keep], all_sizes[keep]
            all_starts = np.cumsum(all_sizes) - all_sizes
    src, dst = zip(*links) if links else ((), ())
    return pa.table({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})


def links(docs: DataFrame, led: DataFrame, words: int, percent: int) -> DataFrame:
    """Links that connect all similar sets with a common leader."""
    parts = led.groupBy("leader").agg(F.ceil(F.sum("size") / TASK_GRAMS).cast("int").alias("parts"), F.count("*").alias("n")).where("n > 1")
    # Every two parts of a large group meet in a task.
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    tasks = led.join(parts, "leader").select("doc_id", "leader", own.alias("own"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    tasks = tasks.groupBy("doc_id").agg(F.collect_list(F.struct("leader", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"))).alias("tasks"))

    def run(batches):
        for ids, texts in slices(batches):
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array([*map(zstandard.compress, texts)], pa.binary())], names=["doc_id", "text"])

    # Texts are moved, as they take less room than their sets.
    texts = filtered(docs, "doc_id", filter_of(led.select("doc_id"))).mapInArrow(run, "doc_id long, text binary").join(tasks, "doc_id")
    shingle = Shingler(words)
    return (
        texts.select("doc_id", "text", F.explode("tasks").alias("task"))
        .select("doc_id", "text", "task.*")
        .groupBy("leader", "a", "b")
        .applyInArrow(lambda table: links_within(table, percent, shingle), "src long, dst long")
    )


def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """One row per document: ``n_shingles`` and ``component_id``, the smallest id of its group."""
    described = described_sets(docs, words)
    rows = described.where("part IS NULL").select("doc_id", "size", "set")
    equal = rows.where("size > 0").groupBy("set").agg(F.min("doc_id").alias("first"))
    shingle = Shingler(words)
    sample = [shingle(row["text"]) for row in id_and_text(docs).limit(SAMPLE_DOCUMENTS).collect()]
    keys = Keys(gram_counts(described), percent).with_boundary(sample)
    led = led_sets(without_copies(docs, rows, equal), keys, words)
    led_texts = id_and_text(docs).where("text IS NOT NULL")
    groups = connected_components(staged(links(led_texts, led, words, percent), "links"))
    labelled = equal.join(groups, F.col("first") == F.col("id"), "left").select("set", F.coalesce("label", "first").alias("component_id"))
    full = rows.where("size > 0").join(labelled, "set").select("doc_id", F.col("size").alias("n_shingles"), "component_id")
    return full.unionByName(rows.where("size = 0").select("doc_id", F.col("size").alias("n_shingles"), F.col("doc_id").alias("component_id")))


def keep_first_of_group(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """The rows of ``docs`` with the smallest id of their group, with all their columns."""
    other = free_name(docs, "_dropped_id")
    dropped = near_duplicates(docs, words, percent).where("doc_id <> component_id").select(F.col("doc_id").alias(other))
    return docs.join(dropped, F.col("doc_id").cast("long") == F.col(other), "left_anti")
