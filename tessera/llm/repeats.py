"""Passages that repeat across documents, found by sorting suffixes.

A byte is removed if a string of fifty bytes covers it that also starts in a document with
a smaller id.  Strings are judged on the texts as they came.

No task can sort the suffixes of a whole corpus, so they are dealt out by content: each
string belongs to the least hash among its grams of twenty bytes.  Neighbouring strings
mostly share it, and equal strings always do.

1. Blocks of documents tell which hashes they hold, in a few bytes each, and learn by a bit for
   each which ones others hold.  Those of a single document need no look.
2. For the others, each block sends its distinct segments (runs of strings with one hash)
   with the smallest id that has them.  A copy counts once per block, so that passages in
   very many documents stay small.
3. Where segments of one hash differ, their suffixes are sorted (:mod:`tessera.llm.suffixes`),
   and each group of equal strings gets its smallest id.
4. Blocks remove what a smaller id has.

A NULL text counts as empty and stays NULL.  A NULL id is larger than all others.  Rows
with the same id don't take anything from each other.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.blocks import BLOCK_BYTES, Block, staged, text_blocks
from tessera.llm.suffixes import groups_of, sort_suffixes
from tessera.llm.texts import arrow_schema

LENGTH = 50
GRAM = 20
#: Strings of a segment, as many as a mask has bits.
MOST_STRINGS = 64
ALL_STRINGS = np.uint64(2**64 - 1)
#: Blocks for each bucket of hashes, so that a bucket doesn't grow with the corpus.
BUCKET_BLOCKS = 4
MOST_BUCKETS = 1 << 15
#: Blocks that a task takes at once.
TASK_BLOCKS = 8
#: Strings hashed at once, so that the arrays stay in the processor's cache.
SLICE = 1 << 15
REPORT = "_repeats"


def least_hashes(text: np.ndarray) -> np.ndarray:
    """The least hash of a gram for each string of fifty bytes in ``text``."""
    grams = len(text) - GRAM + 1
    eight = np.ndarray((len(text) - 7,), "<u8", text, 0, (1,))
    value = eight[:grams] * np.uint64(0x9E3779B97F4A7C15)
    for offset, factor in ((8, 0xC2B2AE3D27D4EB4F), (12, 0x165667B19E3779F9)):
        value ^= value >> np.uint64(31)
        value += eight[offset : offset + grams]
        value *= np.uint64(factor)
    value ^= value >> np.uint64(32)
    width = 1
    while 2 * width <= LENGTH - GRAM + 1:
        value = np.minimum(value[:-width], value[width:])
        width *= 2
    rest = LENGTH - GRAM + 1 - width
    return np.minimum(value[: len(value) - rest], value[rest:]) >> np.uint64(16)


def segments(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of strings with the same least hash: hash, document, first string, number."""
    found = []
    ends = starts + sizes - LENGTH + 1  # of each document's strings
    for begin in range(0, len(text) - LENGTH + 1, SLICE):
        hashes = least_hashes(text[begin : begin + SLICE + LENGTH - 1])
        new = np.r_[True, hashes[1:] != hashes[:-1]]
        inside = starts[np.searchsorted(starts, begin) : np.searchsorted(starts, begin + len(hashes))]
        new[inside - begin] = True
        first = np.flatnonzero(new)
        number = np.diff(np.r_[first, len(hashes)])
        parts = -(-number // MOST_STRINGS)
        if parts.max() > 1:  # very repetitive text
            nth = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            first, number = np.repeat(first, parts) + nth * MOST_STRINGS, np.minimum(np.repeat(number, parts) - nth * MOST_STRINGS, MOST_STRINGS)
        doc = np.searchsorted(starts, first + begin, "right") - 1
        number = np.minimum(number, ends[doc] - first - begin)
        kept = number > 0
        found.append((hashes[first[kept]], doc[kept], first[kept] + begin, number[kept]))
    return tuple(map(np.concatenate, zip(*found))) if found else tuple(np.zeros(0, t) for t in ("u8", "i8", "i8", "i8"))


class HeldHashes:
    """The segments of a block by the bucket of their hash, then by hash."""

    def __init__(self, block: Block, buckets: int):
        self.hashes, self.doc, self.first, self.number = segments(np.frombuffer(block.text, "u1"), block.starts, block.sizes)
        keys = (self.hashes % np.uint64(buckets)) << np.uint64(48) | self.hashes
        self.order = np.argsort(keys, kind="stable")
        self.bounds = groups_of(keys[self.order])
        self.distinct = keys[self.order][self.bounds[:-1]]
        bucket = self.distinct >> np.uint64(48)
        #: Where each bucket with a hash begins among the distinct ones, with the end.
        self.parts = groups_of(bucket)
        self.buckets = bucket[self.parts[:-1]].astype("i4")
        self.ids = block.ids[self.doc]

    def values(self, buckets: int) -> np.ndarray:
        """The distinct hashes in four bytes.  Where two get the same, segments are compared in vain."""
        return ((self.distinct & np.uint64(2**48 - 1)) // np.uint64(buckets)).astype("<u4")

    def shared(self, masks: list[bytes] | None) -> np.ndarray:
        """Places of the segments whose hash another document has, by the answers of all buckets."""
        if not len(self.order):
            return self.order
        ids = self.ids[self.order]
        found = np.minimum.reduceat(ids, self.bounds[:-1]) < np.maximum.reduceat(ids, self.bounds[:-1])
        for mask, begin, end in zip(masks, self.parts[:-1].tolist(), self.parts[1:].tolist(), strict=True):
            found[begin:end] |= np.unpackbits(np.frombuffer(mask, "u1"), count=end - begin).astype(bool)
        kept = np.zeros(len(self.order), bool)
        kept[self.order] = np.repeat(found, np.diff(self.bounds))
        return np.flatnonzero(kept)


def shared_segments(block: Block, masks: list[bytes] | None, buckets: int):
    """The segments whose hash another document has.

    Returns each one's document, first string, number and place among the distinct ones, and
    of these the bytes, bucket and smallest id.
    """
    held = HeldHashes(block, buckets)
    kept = held.shared(masks)
    doc, first, number = held.doc[kept], held.first[kept], held.number[kept]
    distinct: dict[bytes, int] = {}
    text = block.text
    place = np.fromiter(
        (distinct.setdefault(text[a:b], len(distinct)) for a, b in zip(first.tolist(), (first + number + LENGTH - 1).tolist())), "i8", len(kept)
    )
    least = np.full(len(distinct), np.iinfo("i8").max)
    np.minimum.at(least, place, held.ids[kept])
    bucket = np.zeros(len(distinct), "i8")
    bucket[place] = held.hashes[kept] % np.uint64(buckets)
    return doc, first, number, place, list(distinct), bucket, least


def held_hashes(blocks: DataFrame, buckets: int) -> DataFrame:
    """The distinct hashes of each block."""

    def run(batches):
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                held = HeldHashes(Block(row), buckets)
                values = held.values(buckets)
                packed = [values[a:b].tobytes() for a, b in zip(held.parts[:-1].tolist(), held.parts[1:].tolist())]
                yield pa.record_batch([pa.array(held.buckets), pa.array([row["block"]] * len(packed), pa.int64()), pa.array(packed, pa.binary())], names=["bucket", "block", "hashes"])

    return blocks.mapInArrow(run, "bucket int, block long, hashes binary")


def shared_hashes(table: pa.Table) -> pa.Table:
    """For each block a bit for each of its hashes in one bucket: whether another block has it."""
    parts = [np.frombuffer(packed, "<u4") for packed in table["hashes"].to_pylist()]
    values = np.concatenate(parts)
    order = np.argsort(values, kind="stable")
    times = np.diff(groups_of(values[order]))
    shared = np.zeros(len(values), bool)
    shared[order] = np.repeat(times > 1, times)
    masks = [np.packbits(part).tobytes() for part in np.split(shared, np.cumsum([*map(len, parts)])[:-1])]
    return pa.table({"bucket": table["bucket"], "block": table["block"], "shared": pa.array(masks, pa.binary())})


def by_bucket(answers: DataFrame, column: str) -> DataFrame:
    """What all buckets answered each block, in the order of the buckets."""
    return answers.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("bucket", column)))[column].alias(column))


def sent_segments(blocks: DataFrame, buckets: int) -> DataFrame:
    """Distinct segments of each block with the smallest id that has them."""
    columns = "bucket int, block long, texts binary, sizes binary, least binary"
    schema = arrow_schema(columns)

    def packed_rows(rows):
        return pa.record_batch([pa.array(values, kind) for values, kind in zip(zip(*rows), schema.types)], schema=schema)

    def run(batches):
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                _, _, _, _, texts, bucket, least = shared_segments(Block(row), row["shared"], buckets)
                order = np.argsort(bucket, kind="stable")
                rows, size = [], 0
                for part in np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(order) else ():
                    found = [texts[i] for i in part.tolist()]
                    packed = zstandard.compress(b"".join(found), 1)
                    rows.append((int(bucket[part[0]]), row["block"], packed, np.array([*map(len, found)], "u1").tobytes(), least[part].tobytes()))
                    size += len(packed)
                    if size > BLOCK_BYTES:
                        yield packed_rows(rows)
                        rows, size = [], 0
                if rows:
                    yield packed_rows(rows)

    return blocks.mapInArrow(run, columns)


def smallest_ids(segments: list[bytes], least: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each string of those distinct segments that share their hash, the smallest id that has it.

    Returns the places of these segments, and a row of ids for each.
    """
    text = np.frombuffer(b"".join(segments), "u1")
    sizes = np.array([*map(len, segments)])
    starts = np.cumsum(sizes) - sizes
    number = sizes - LENGTH + 1
    hashes = first_hashes(text, starts)
    order = np.argsort(hashes, kind="stable")
    bounds = groups_of(hashes[order])
    several = order[np.repeat(np.diff(bounds) > 1, np.diff(bounds))]
    of = np.repeat(several, number[several])
    nth = np.arange(len(of)) - np.repeat(np.cumsum(number[several]) - number[several], number[several])
    ids = least[of]
    order, begins = sort_suffixes(text.tobytes(), starts[of] + nth, LENGTH)
    if len(order):
        ids[order] = np.repeat(np.minimum.reduceat(ids[order], begins[:-1]), np.diff(begins))
    smallest = np.full((len(several), MOST_STRINGS), np.iinfo("i8").max)
    smallest[np.arange(MOST_STRINGS) < number[several][:, None]] = ids
    return several, smallest


def first_hashes(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The least hash of the string at each of ``starts``."""
    found = [least_hashes(text[at : at + SLICE + LENGTH - 1]) for at in range(0, len(text) - LENGTH + 1, SLICE)]
    return np.concatenate(found)[starts]


def known_elsewhere(table: pa.Table) -> pa.Table:
    """For each block, a mask for each segment it sent: the strings that a smaller id has."""
    distinct: dict[bytes, int] = {}
    places, ids = [], []
    for texts, sizes, own in zip(table["texts"], table["sizes"], table["least"]):
        ends = np.cumsum(np.frombuffer(sizes.as_py(), "u1"), dtype="i8").tolist()
        texts = zstandard.decompress(texts.as_py())
        places.append(np.array([distinct.setdefault(texts[a:b], len(distinct)) for a, b in zip([0, *ends], ends)]))
        ids.append(np.frombuffer(own.as_py(), "<i8"))
    least = np.full(len(distinct), np.iinfo("i8").max)
    for place, own in zip(places, ids):
        np.minimum.at(least, place, own)
    several, smallest = smallest_ids(list(distinct), least)
    row_of = np.full(len(distinct), -1)
    row_of[several] = np.arange(len(several))
    bits = np.uint64(1) << np.arange(MOST_STRINGS, dtype="u8")
    masks = []
    for place, own in zip(places, ids):
        mask = np.where(least[place] < own, ALL_STRINGS, np.uint64(0))
        some = np.flatnonzero(row_of[place] >= 0)
        mask[some] = ((smallest[row_of[place[some]]] < own[some, None]) * bits).sum(axis=1, dtype="u8")
        masks.append(mask.tobytes())
    return pa.table({"bucket": table["bucket"], "block": table["block"], "masks": pa.array(masks, pa.binary())})


def without_repeats(docs: DataFrame, report: str = REPORT) -> DataFrame:
    """``docs`` without the passages that documents with smaller ids have.

    ``text`` holds what is left, without characters of which only a part is left.  The
    column ``report`` tells ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    the SHA-256 of the bytes left; it replaces a column of that name.
    """
    spark = docs.sparkSession
    docs = docs.select(*[c for c in docs.columns if c != report])
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = text_blocks(docs)
    number = blocks.count()
    buckets = min(max(partitions, number // BUCKET_BLOCKS), MOST_BUCKETS)
    shared = held_hashes(blocks, buckets).groupBy("bucket").applyInArrow(shared_hashes, "bucket int, block long, shared binary")
    shared = staged(by_bucket(shared, "shared"), "shared-hashes")
    if number > partitions * TASK_BLOCKS:
        blocks = blocks.repartition(number // TASK_BLOCKS, "block")
    blocks = blocks.join(shared, "block", "left")
    masks = sent_segments(blocks, buckets).groupBy("bucket").applyInArrow(known_elsewhere, "bucket int, block long, masks binary")
    masks = by_bucket(masks, "masks")

    columns = "n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    told, told_type = T.StructType.fromDDL(columns), pa.struct(arrow_schema(columns))
    names = docs.columns
    fields = [T.StructField(f.name, T.StringType() if f.name == "text" else f.dataType) for f in docs.schema]

    def run(batches):
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                block = Block(row)
                doc, first, number, place, _, bucket, least = shared_segments(block, row["shared"], buckets)
                order = np.argsort(bucket, kind="stable")
                mask = np.zeros(len(order), "u8")
                mask[order] = np.frombuffer(b"".join(row["masks"] or ()), "<u8")
                mask = np.where(block.ids[doc] > least[place], ALL_STRINGS, mask[place])
                texts, reports = removed(block, first, number, mask)
                columns = {**dict(zip(block.rows.schema.names, block.rows.columns)), "text": pa.array(texts, pa.string())}
                yield pa.record_batch([*(columns[name] for name in names), pa.array(reports, told_type)], names=[*names, report])

    return blocks.join(masks, "block", "left").mapInArrow(run, T.StructType([*fields, T.StructField(report, told)]))


def removed(block: Block, first: np.ndarray, number: np.ndarray, mask: np.ndarray) -> tuple[list, list]:
    """The texts left and their reports."""
    begins = np.zeros(len(block.text) + 1, bool)  # of strings to remove
    for nth in range(MOST_STRINGS):
        begins[first[(number > nth) & (mask >> np.uint64(nth) & np.uint64(1) > 0)] + nth] = True
    so_far = np.cumsum(begins[:-1], dtype="i4" if len(begins) < 2**31 else "i8")
    gone = so_far > 0
    gone[LENGTH:] = so_far[LENGTH:] > so_far[:-LENGTH]
    texts, reports = [], []
    for text, start, size in zip(block.texts(), block.starts.tolist(), block.sizes.tolist()):
        out = gone[start : start + size]
        n_removed = int(out.sum())
        kept = np.frombuffer(text, "u1")[~out].tobytes() if n_removed else text or b""
        spans = int(out[:1].sum() + (out[1:] & ~out[:-1]).sum()) if n_removed else 0
        texts.append(None if text is None else kept.decode("utf-8", "ignore"))
        reports.append({"n_bytes": size, "n_removed": n_removed, "n_spans": spans, "kept_sha256": hashlib.sha256(kept).hexdigest()})
    return texts, reports
