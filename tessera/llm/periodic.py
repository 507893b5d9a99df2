"""Periodic runs: stretches of a text that repeat the same few words again and again.

A run is a stretch of words in which each word equals the one a period before it, for at
least four periods and six words.  It is as long as it can be, and its period as short.

Periods of up to eight words are found by comparing the text with itself that far on.  For
longer ones there is a scale for every power of two.  Scale ``K`` takes periods above ``K/2``
and up to ``K``.  It hashes every ``K`` words and marks the smallest hash of each window of
``K/2`` places.  Inside a run, marks repeat exactly one period apart, and no mark between them
is equal, since ``K`` words cover a whole period.  So neighbouring equal marks at such a
distance are where a run may be; comparing words from there on in both directions gives its
exact ends.  Work grows with the words times the number of scales, not with the periods.

Words are what ASCII white space separates, compared byte by byte.  A NULL text, or one
without words, has no runs and stays empty.  Rows with the same id are handled on their own.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import id_and_text, slices

#: How many periods and words a run has at least.
PERIODS, WORDS = 4, 6
#: The longest period that is looked for directly.
DIRECT = 8
#: Words compared at once when a run is followed to its end.
STEP = 1 << 12

COLUMNS = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, text binary"
SCHEMA = pa.schema([
    ("doc_id", pa.int64()),
    ("n_words", pa.int64()),
    ("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
    ("text", pa.binary()),
])


def stretches(words: np.ndarray, period: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all stretches long enough to be a run with this period."""
    equal = np.zeros(len(words) - period + 2, "i1")
    equal[1:-1] = words[period:] == words[:-period]
    change = np.diff(equal)
    starts, ends = np.flatnonzero(change == 1), np.flatnonzero(change == -1) + period
    long = ends - starts >= max(WORDS, PERIODS * period)
    return starts[long], ends[long]


def reach(words: np.ndarray, at: int, period: int, forward: bool) -> int:
    """How many words from ``at`` on (or before it) equal those one period later."""
    found, end = 0, len(words) - period
    while True:
        if forward:
            low, high = at + found, min(at + found + STEP, end)
        else:
            low, high = max(at - found - STEP, 0), at - found
        if low >= high:
            return found
        differ = np.flatnonzero(words[low:high] != words[low + period : high + period])
        if len(differ):
            return found + int(differ[0] if forward else high - low - 1 - differ[-1])
        found += high - low


def mixed(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    value = (first ^ (first >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15) + second
    value = (value ^ (value >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return value ^ (value >> np.uint64(32))


def marks(hashes: np.ndarray, window: int) -> np.ndarray:
    """Places of the smallest hash in each window of places; of equal ones, the first."""
    place = np.uint64((1 << int(len(hashes)).bit_length()) - 1)
    least, width = (hashes & ~place) | np.arange(len(hashes), dtype="<u8"), 1
    while width < window:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    least = (least & place).astype("i8")
    return np.unique(least[np.diff(least, prepend=-1) != 0])


def seeds(hashes: np.ndarray, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of neighbouring equal marks and their distances, if these are of this scale."""
    marked = marks(hashes, scale // 2)
    order = marked[np.argsort(hashes[marked], kind="stable")]
    gap = np.diff(order)
    good = (hashes[order[1:]] == hashes[order[:-1]]) & (gap > scale // 2) & (gap <= scale)
    return order[:-1][good], gap[good]


def find_runs(words: np.ndarray, longest: int | None = None) -> list[tuple[int, int, int]]:
    """(start, length, period) of every run among word numbers, by start and period.

    ``longest`` is a length that no run exceeds.
    """
    longest = len(words) if longest is None else longest
    found: dict[tuple[int, int], int] = {}
    for period in range(1, min(DIRECT, longest // PERIODS) + 1):
        for start, end in zip(*(x.tolist() for x in stretches(words, period))):
            # The same stretch with a shorter period is the same run.
            found.setdefault((start, end), period)
    hashes, scale = words.astype("<u8") * np.uint64(0xD6E8FEB86659FD93), 1
    while PERIODS * (scale + 1) <= longest:
        # Now the hashes cover twice as many words.
        hashes, scale = mixed(hashes[:-scale], hashes[scale:]), 2 * scale
        if scale <= DIRECT:
            continue
        places, periods = seeds(hashes, scale)
        order = np.lexsort((places, periods))
        known = (0, 0)
        for place, period in zip(places[order].tolist(), periods[order].tolist()):
            if known[0] == period and place < known[1]:
                continue
            start = place - reach(words, place, period, False)
            end = place + reach(words, place, period, True) + period
            known = period, end - period
            if end - start >= PERIODS * period:
                found.setdefault((start, end), period)
    return sorted((start, end - start, period) for (start, end), period in found.items())


class Numbers(dict):
    """A number for every word, in the order in which they are met."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


def runs_of_texts(texts: list[list[bytes]]) -> list[list[tuple[int, int, int]]]:
    """The runs of each list of words; lists of similar length are searched at once."""
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    numbers, alike = Numbers(), defaultdict(list)
    for i, words in enumerate(texts):
        if len(words) >= WORDS:
            alike[len(words).bit_length() // 2].append(i)
    for places in alike.values():
        # A number that no word has ends each text, so that no run crosses it.
        line = np.concatenate([[*map(numbers.__getitem__, texts[i]), -1 - i] for i in places])
        ends = np.cumsum([len(texts[i]) + 1 for i in places])
        for start, length, period in find_runs(line, max(len(texts[i]) for i in places)):
            at = int(np.searchsorted(ends, start, "right"))
            begun = int(ends[at]) - len(texts[places[at]]) - 1
            runs[places[at]].append((start - begun, length, period))
    return runs


def without_runs(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The text with one period left of every run."""
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return b" ".join(words)


def collapse_runs(docs: DataFrame) -> DataFrame:
    """One row per document: ``n_words``, its ``runs`` and the ``text`` that is left."""

    def run(batches):
        for ids, texts in slices(batches):
            words = [(text or b"").split() for text in texts]
            runs = runs_of_texts(words)
            columns = ids, [*map(len, words)], runs, [*map(without_runs, words, runs)]
            yield pa.record_batch([pa.array(c, field.type) for c, field in zip(columns, SCHEMA)], schema=SCHEMA)

    return id_and_text(docs).mapInArrow(run, COLUMNS).withColumn("text", F.col("text").cast("string"))
