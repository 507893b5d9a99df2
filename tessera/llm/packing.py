"""Packing documents into training sequences of a fixed length.

Each document becomes its token ids and one end id.  Only documents longer than a sequence
are cut: into full pieces, after a first piece with what is left over.  Full pieces are
sequences of their own.  A grouping genetic algorithm packs the others into as few
sequences as it can:

* Pieces are dealt at random into blocks that one task holds, and each block has several
  islands, small populations of packings that evolve on their own.
* Crossover puts well-filled sequences of one packing whole into another, removes those that
  held the same pieces, and gives the displaced pieces the fullest sequence with room.
* Between epochs each island sends its best packing to the next.

A NULL or empty text is one piece with the end id alone.  Rows that repeat a document are
packed each.  The packing depends on how the input is partitioned; the pieces don't.
"""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.blocks import staged
from tessera.llm.bpe import PATTERN
from tessera.llm.texts import arrow_schema, id_and_text, slices
from tessera.session import checkpoint_root

SEQUENCE = 2048
END = 0

#: Pieces of a block, and the effort spent on it.
BLOCK_PIECES = 4096
ISLANDS, EPOCHS, GENERATIONS, POPULATION = 3, 3, 4, 4
#: Share of a packing's sequences that crossover hands on, the fullest first.
HANDED_ON = 0.4


def cut(length: int, size: int = SEQUENCE) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document."""
    first = length % size or size
    return [(0, first), *((start, size) for start in range(first, length, size))]


def token_pieces(docs: DataFrame, ranks: dict[bytes, int], with_ids: bool = True) -> DataFrame:
    """All pieces with their place in the document, the CRC-32 of their ids, and the ids."""
    columns = "doc_id long, piece int, start long, length long, ids_crc32 long, ids binary"

    def run(batches):
        encoding = tiktoken.Encoding("bytes", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        for doc_ids, texts in slices(batches):
            rows = []
            for doc_id, text in zip(doc_ids, texts):
                ids = np.array([*encoding.encode_ordinary((text or b"").decode("utf-8", "replace")), END], "<u4")
                for piece, (start, length) in enumerate(cut(len(ids))):
                    part = ids[start : start + length].tobytes()
                    rows.append((doc_id, piece, start, length, zlib.crc32(part), part if with_ids else None))
            yield pa.record_batch([pa.array(v, f.type) for v, f in zip(zip(*rows), schema)], schema=schema)

    schema = arrow_schema(columns)
    return id_and_text(docs).mapInArrow(run, columns)


class Packing:
    """Sequences as lists of pieces, with the room left in each."""

    def __init__(self, lengths: list[int], sequences: list[list[int]] = ()):
        self.lengths = lengths
        self.sequences = [list(s) for s in sequences]
        self.room = [SEQUENCE - sum(map(lengths.__getitem__, s)) for s in self.sequences]

    def fitness(self) -> tuple[int, int]:
        """Fewer sequences are better; of as many, those that leave room in few."""
        return -len(self.sequences), sum(room * room for room in self.room)

    def best_fit(self, pieces: list[int]) -> Packing:
        """Puts each piece into the fullest sequence with room, or into a new one."""
        with_room, rooms = [[] for _ in range(SEQUENCE + 1)], 0
        for at, room in enumerate(self.room):
            with_room[room].append(at)
            rooms |= 1 << room
        for piece in pieces:
            length = self.lengths[piece]
            if enough := rooms >> length:
                room = length + (enough & -enough).bit_length() - 1
                at = with_room[room].pop()
                if not with_room[room]:
                    rooms ^= 1 << room
            else:
                at, room = len(self.sequences), SEQUENCE
                self.sequences.append([])
                self.room.append(room)
            self.sequences[at].append(piece)
            self.room[at] = room = room - length
            with_room[room].append(at)
            rooms |= 1 << room
        return self

    def fullest(self, chance: random.Random) -> list[list[int]]:
        """Well-filled sequences to hand on, with some chance in their choice."""
        order = sorted(range(len(self.room)), key=lambda at: self.room[at] + chance.random() * 16)
        return [self.sequences[at] for at in order[: int(HANDED_ON * len(order))]]

    def crossed(self, other: Packing, chance: random.Random) -> Packing:
        """This packing with well-filled sequences of the other one."""
        injected = other.fullest(chance)
        taken = {piece for sequence in injected for piece in sequence}
        kept, displaced = [], []
        for sequence, room in zip(self.sequences, self.room):
            if taken.isdisjoint(sequence) and (room < 64 or chance.random() < 0.5):
                kept.append(sequence)
            else:
                displaced += [piece for piece in sequence if piece not in taken]
        displaced.sort(key=self.lengths.__getitem__, reverse=True)
        return Packing(self.lengths, injected + kept).best_fit(displaced)


def evolve(lengths: list[int], settlers: list[list[list[int]]], chance: random.Random) -> Packing:
    """The best packing after some generations of an island, settled by packings from before."""
    population = [Packing(lengths, sequences) for sequences in settlers]
    while len(population) < POPULATION:
        blur = 0 if not population else 64
        order = sorted(range(len(lengths)), key=lambda i: lengths[i] + chance.random() * blur, reverse=True)
        population.append(Packing(lengths).best_fit(order))
    for _ in range(GENERATIONS):
        children = [a.crossed(b, chance) for a, b in (chance.sample(population, 2) for _ in range(POPULATION))]
        population = sorted(population + children, key=Packing.fitness, reverse=True)[:POPULATION]
    return population[0]


def places(sequences: list[list[int]], n: int) -> bytes:
    """The sequence of each of ``n`` pieces."""
    found = np.zeros(n, "<i4")
    for at, sequence in enumerate(sequences):
        found[sequence] = at
    return found.tobytes()


def sequences_of(packed: bytes) -> list[list[int]]:
    of = np.frombuffer(packed, "<i4")
    order = np.argsort(of, kind="stable")
    return [part.tolist() for part in np.split(order, np.flatnonzero(np.diff(of[order])) + 1)]


STATE = "block long, island int, pieces binary, packed binary, full long, left long"


def epoch(islands: DataFrame) -> DataFrame:
    """Evolves every island from its own packing and the one that came from its neighbour."""

    def run(batches):
        for batch in batches:
            for row in batch.to_pylist():
                pieces = np.frombuffer(row["pieces"], "<i8").reshape(-1, 2)
                settlers = [sequences_of(row[name]) for name in ("packed", "migrant") if row[name]]
                best = evolve(pieces[:, 1].tolist(), settlers, random.Random(f"{row['block']} {row['island']} {row['full']}"))
                fewer, room = best.fitness()
                values = row["block"], row["island"], row["pieces"], places(best.sequences, len(pieces)), fewer, room
                yield pa.record_batch([pa.array([v], f.type) for v, f in zip(values, schema)], schema=schema)

    schema = arrow_schema(STATE)
    migrants = islands.select("block", ((F.col("island") + 1) % ISLANDS).alias("island"), F.col("packed").alias("migrant"))
    return islands.join(migrants, ["block", "island"]).mapInArrow(run, STATE).checkpoint()


def pack(pieces: DataFrame, with_ids: bool = False) -> DataFrame:
    """The rows of :func:`token_pieces` with ``sequence_id`` and ``offset``.

    ``with_ids`` keeps their token ids too.  Texts are then encoded once: the pieces are
    staged, and only the last step reads the ids.
    """
    checkpoint_root(pieces.sparkSession)
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * with_ids]
    pieces = pieces.select(*columns).withColumn("nth", F.monotonically_increasing_id())
    pieces = staged(pieces, "pieces") if with_ids else pieces.checkpoint()
    short = pieces.where(F.col("length") < SEQUENCE)
    blocks = short.count() // BLOCK_PIECES + 1

    def settle(table: pa.Table) -> pa.Table:
        rows = np.stack([table[name].to_numpy().astype("<i8") for name in ("nth", "length")], axis=1)
        values = [[table["block"][0].as_py()] * ISLANDS, range(ISLANDS), [rows.tobytes()] * ISLANDS, *[[None] * ISLANDS] * 3]
        return pa.table([pa.array(v, f.type) for v, f in zip(values, arrow_schema(STATE))], schema=arrow_schema(STATE))

    islands = short.select("nth", "length").withColumn("block", F.pmod(F.xxhash64("nth"), F.lit(blocks))).groupBy("block").applyInArrow(settle, STATE).checkpoint()
    for _ in range(EPOCHS):
        islands = epoch(islands)

    def placed(batches):
        for batch in batches:
            for row in batch.to_pylist():
                rows = np.frombuffer(row["pieces"], "<i8").reshape(-1, 2)
                of = np.frombuffer(row["packed"], "<i4")
                order = np.argsort(of, kind="stable")
                before = np.cumsum(rows[order, 1]) - rows[order, 1]
                first = np.r_[True, np.diff(of[order]) > 0]
                offset = before - np.maximum.accumulate(np.where(first, before, 0))
                yield pa.record_batch([rows[order, 0], (row["block"] << 32) + of[order].astype("<i8"), offset], names=["nth", "sequence_id", "offset"])

    best = islands.groupBy("block").agg(F.max_by(F.struct("pieces", "packed"), F.struct("full", "left")).alias("best"))
    found = best.select("block", "best.*").mapInArrow(placed, "nth long, sequence_id long, offset long")
    full = pieces.where(F.col("length") == SEQUENCE).select(*columns, (-1 - F.col("nth")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return short.join(found, "nth").select(*columns, "sequence_id", "offset").unionByName(full)


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of every sequence, from packed pieces with ids.

    ``ids`` holds them as 32-bit little-endian integers, like those of the pieces.
    """
    ordered = F.array_sort(F.collect_list(F.struct("offset", F.hex("ids").alias("ids"))))
    return packed.groupBy("sequence_id").agg(F.unhex(F.array_join(ordered["ids"], "")).alias("ids"))
