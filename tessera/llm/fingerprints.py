"""Near duplicates by SimHash: fingerprints that differ in few bits, met at anchor points.

A fingerprint has 64 bits.  If two differ in at most four, they differ in at most one bit of
some part of them: one of three parts of 21 or 22 bits, or, for very many fingerprints, one of
seven parts of 27 or 28 bits (the lines of a plane of seven points, each point nine or ten bits).

The anchors of a part are the words of a Hamming code, which covers all values: each value is at
most one bit from an anchor, its home.  So of two values that differ in one bit, the second is
at most two bits from the first one's home.  Every fingerprint goes to all anchors within the
covering radius plus that one bit, and those at home there are compared with all that came.

Equal fingerprints go on as one.  At an anchor, what is compared is walked from fingerprint to
similar fingerprint, so that links never become all pairs of a group.  Anchors with very many
fingerprints share out those at home among several tasks.

Words are what ASCII white space separates, with A-Z in lower case.  A text with fewer words
than a shingle is one shingle; one without words, or NULL, has fingerprint zero, which links like
any other.  Rows with the same id keep a row each.  A group's id is its smallest ``doc_id``, or
NULL if none of its rows has one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.blocks import staged
from tessera.llm.texts import map_texts
from tessera.operators.components import connected_components
from tessera.operators.joins import lookup_join

BITS, DIFFERING, SEED = 64, 4, 42
#: Shingles whose bits are counted at once.
COUNTED = 1 << 16
#: Distinct fingerprints above which the seven larger parts are used.
MANY = 200_000_000
#: Fingerprints at home at one anchor that a task compares with all that visit it.
AT_HOME = 5_000
#: Anchors that may have more, at most.
BUSY_ANCHORS = 100_000
#: Rows of anchors that one call handles, and fingerprints at an anchor up to which all are compared.
BUCKET_ROWS, SMALL = 250_000, 32


def fingerprint(text: bytes | None, words: int = 4) -> int:
    """As a signed number: a bit is one if it is set in the hashes of more than half of all shingles."""
    found = (text or b"").lower().split()
    if not found:
        return 0
    line, ends = b" ".join(found), np.cumsum([len(word) + 1 for word in found])
    starts = [0, *ends[: len(found) - words].tolist()] if len(found) > words else [0]
    ends = (ends[min(words, len(found)) - 1 :] - 1).tolist()
    ones = np.zeros(BITS, "i8")
    for at in range(0, len(starts), COUNTED):
        hashes = b"".join([xxhash.xxh64_digest(line[a:b], SEED) for a, b in zip(starts[at : at + COUNTED], ends[at : at + COUNTED])])
        ones += np.unpackbits(np.frombuffer(hashes, "u1").reshape(-1, 8), axis=1).sum(axis=0, dtype="i8")
    return int.from_bytes(np.packbits(2 * ones > len(starts)).tobytes(), "big", signed=True)


def parts(many: bool) -> list[list[int]]:
    """Places of bits: in one of these parts, four changed bits leave at most one changed."""
    if not many:
        return [list(range(i, BITS, 3)) for i in range(3)]
    # The lines of a plane of seven points are the shifts of {0, 1, 3}.
    return [[b for b in range(BITS) if b % 7 in {(i + d) % 7 for d in (0, 1, 3)}] for i in range(7)]


class Anchors:
    """The anchors of one part: words of a Hamming code, in which the numbers of the places that
    are set cancel out.

    The code has a place for each number up to 31.  A part has fewer; bits outside it stand for
    the other places, which no fingerprint sets.
    """

    def __init__(self, places: list[int]):
        self.places = len(places)
        self.mask = np.uint64(sum(1 << b for b in places))
        numbers = (1 << len(places).bit_length()) - 1
        others = [b for b in range(BITS) if b not in places][: numbers - len(places)]
        self.bit = np.array([0, *(1 << b for b in [*places, *others])], "<u8")
        #: For each byte of a fingerprint and its value, the numbers of its set places together.
        self.left = np.zeros((8, 256), "i8")
        for number, place in enumerate(places, 1):
            self.left[place // 8][(np.arange(256) >> place % 8) & 1 == 1] ^= number

    def __call__(self, prints: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        """(which fingerprints, their anchors, whether at home) for all anchors to visit.

        Changing the places ``a`` and ``b`` leads to an anchor if their numbers cancel out what
        the set places leave; number zero changes nothing, so with it the anchor is the home.
        """
        left = np.zeros(len(prints), "i8")
        for byte in range(8):
            left ^= self.left[byte][(prints >> np.uint64(8 * byte)).astype("u1")]
        prints = prints & self.mask
        yield np.arange(len(prints)), prints ^ self.bit[left], True
        for a in range(1, self.places + 1):
            b = left ^ a
            which = np.flatnonzero(a < b)
            yield which, prints[which] ^ self.bit[a] ^ self.bit[b[which]], False


def at_anchors(prints: DataFrame, many: bool, homes_only: bool = False) -> DataFrame:
    """(part, anchor, print, home): every fingerprint at its home and all anchors it visits."""

    def run(batches):
        anchors = [*map(Anchors, parts(many))]
        for batch in batches:
            values = batch.column(0).to_numpy().view("<u8")
            for part, visited in enumerate(anchors):
                for which, anchor, home in visited(values):
                    columns = np.full(len(which), part, "i4"), anchor.view("<i8"), values[which].view("<i8"), np.full(len(which), home)
                    yield pa.record_batch([*map(pa.array, columns)], names=["part", "anchor", "print", "home"])
                    if homes_only:
                        break

    return prints.mapInArrow(run, "part int, anchor long, print long, home boolean")


def walk(values: np.ndarray, home: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Links that connect all similar fingerprints of which one is at home: one and its others."""
    waiting: list[tuple[int, bool]] = []
    while waiting or home.any():
        if waiting:
            value, at_home = waiting.pop()
        else:
            at, at_home = int(home.argmax()), True
            value = values[at]
            values, home = np.delete(values, at), np.delete(home, at)
        near = np.bitwise_count(values ^ value) <= DIFFERING
        if not at_home:
            near &= home
        if near.any():
            yield value, values[near]
            waiting += zip(values[near], home[near].tolist())
            values, home = values[~near], home[~near]


def links_in_bucket(table: pa.Table) -> pa.Table:
    """Links found at all anchors of a bucket."""
    keys = [table[name].to_numpy() for name in ("anchor", "part", "task")]
    order = np.lexsort(keys)
    values, home = table["print"].to_numpy().view("<u8")[order], table["home"].to_numpy()[order]
    new = np.any([np.diff(key[order]) != 0 for key in keys], axis=0)
    starts = np.flatnonzero(np.append(True, new))
    sizes = np.diff(np.append(starts, len(values)))
    src, dst = [np.zeros(0, "<u8")], [np.zeros(0, "<u8")]
    # Small groups side by side: each fingerprint with the next one, the one after it, and so on.
    small = starts[sizes <= SMALL], sizes[sizes <= SMALL]
    left = np.repeat(small[1], small[1]) - (np.arange(small[1].sum()) - np.repeat(np.cumsum(small[1]) - small[1], small[1]))
    at = np.repeat(small[0] + small[1], small[1]) - left
    for distance in range(1, SMALL):
        at, left = at[left > distance], left[left > distance]
        a, b = values[at], values[at + distance]
        near = (np.bitwise_count(a ^ b) <= DIFFERING) & (home[at] | home[at + distance])
        src.append(a[near])
        dst.append(b[near])
    for start, size in zip(starts[sizes > SMALL].tolist(), sizes[sizes > SMALL].tolist()):
        for value, others in walk(values[start : start + size], home[start : start + size]):
            src.append(np.full(len(others), value))
            dst.append(others)
    links = np.unique(np.stack([np.concatenate(src), np.concatenate(dst)]), axis=1)
    return pa.table([pa.array(end.view("<i8")) for end in np.ascontiguousarray(links)], names=["src", "dst"])


def similar_prints(prints: DataFrame, many: int = MANY, at_home: int = AT_HOME, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Links that connect all fingerprints of a one-column table that differ in few bits."""
    number = prints.count()
    rows = number * len(parts(number > many))
    keys = ["part", "anchor"]
    # The limit grows with the data, so that the list of busy anchors stays short enough to send.
    homes = at_anchors(prints, number > many, homes_only=True).groupBy(*keys).count()
    busy = staged(homes.where(F.col("count") > max(at_home, rows // BUSY_ANCHORS)), "busy-anchors")
    met = at_anchors(prints, number > many).join(F.broadcast(busy), keys, "left")
    # Those at home at a busy anchor are so in one task each; all others meet them there.
    tasks = F.coalesce(F.ceil(F.col("count") / at_home).cast("int"), F.lit(1))
    met = met.withColumn("task", F.explode(F.sequence(F.lit(0), tasks - 1)))
    home = F.col("home") & (F.pmod(F.xxhash64("print"), tasks) == F.col("task"))
    bucket = F.pmod(F.xxhash64(*keys, "task"), F.lit(1 + 16 * rows // bucket_rows))
    met = met.select(bucket.alias("bucket"), *keys, "task", "print", home.alias("home"))
    return met.groupBy("bucket").applyInArrow(links_in_bucket, "src long, dst long")


def hexadecimal(value: Column) -> Column:
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def near_duplicates(docs: DataFrame, words: int = 4) -> DataFrame:
    """One row per document: its ``fingerprint`` and ``component_id``, the smallest id of its group."""

    printed = staged(map_texts(docs, "print long", lambda: lambda text: (fingerprint(text, words),)), "fingerprints")
    alike = staged(printed.groupBy("print").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    groups = connected_components(staged(similar_prints(alike.select("print")), "links"))
    linked = alike.join(groups, F.col("print") == F.col("id")).select("print", "first", "label")
    linked = linked.join(linked.groupBy("label").agg(F.min("first").alias("least")), "label").select("print", "least")
    named = alike.join(linked, "print", "left").select("print", F.coalesce("least", "first").alias("component_id"))
    return lookup_join(printed, named, "print").select("doc_id", hexadecimal(F.col("print")).alias("fingerprint"), "component_id")
