"""Byte-level BPE encoding with a lazily determinised transducer, and streaming decoding.

BPE applies its merges by rank over a whole piece of text.  The same result can be read
from left to right: a row of tokens is the encoding of its bytes exactly if the merges
leave every two neighbours as they are.  So each prefix of a piece has one possible last
token, and a finite-state transducer finds it.  A state holds all tokens that may still be
under way, each with the token before it.  :class:`Transducer` builds states and steps
when a text first needs them and starts afresh when it holds too many.

A token is certain once every token that may be under way comes after it.  Long pieces
are therefore emitted as they are read, and memory doesn't grow with their length.

:func:`encode` gives a NULL or empty text no tokens.
"""

from __future__ import annotations

import base64
import codecs
import functools
import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import id_and_text, map_texts, slices

#: How the tokenisers of this vocabulary split a text before applying merges.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The same classes among the characters below U+0100, which the faster module re can search.
LATIN = {r"\p{L}": "A-Za-zªµºÀ-ÖØ-öø-ÿ", r"\p{N}": "0-9²³¹¼-¾", r"\s": r"\t-\r \x85\xa0"}

#: States, encoded pieces (twice as many) and ends of tokens that a worker keeps before it starts
#: afresh: about 350 MB together.
MAX_STATES = 250_000
MAX_PIECES = 300_000
MAX_EDGES = 20_000
#: Bytes of a piece between two looks for tokens that are certain.
LOOK_EVERY = 1 << 16
#: Characters of a text up to which its pieces are listed at once.
LISTED = 1 << 20


@functools.cache
def splitters() -> tuple[re.Pattern, regex.Pattern]:
    letter, number, space = LATIN.values()
    # Letters come first as most pieces are words; no contraction begins with one.
    latin = rf" ?[{letter}]+|'s|'t|'re|'ve|'m|'ll|'d| ?[{number}]+| ?[^{space}{letter}{number}]+|[{space}]+(?![^{space}])|[{space}]+"
    return re.compile(latin), regex.compile(PATTERN)


def pieces(text: str) -> Iterable[str]:
    """The parts of a text that are encoded separately."""
    latin, full = splitters()
    try:
        text.encode("latin-1")
        splitter = latin
    except UnicodeEncodeError:
        splitter = full
    return splitter.findall(text) if len(text) <= LISTED else (m[0] for m in splitter.finditer(text))


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file of base64 tokens, or from a tokeniser's JSON."""
    with open(path, "rb") as file:
        content = file.read()
    if not path.endswith(".json"):
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}
    # Such files write each byte as a printable character: its own, or one from U+0100 on.
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    model = json.loads(content)
    special = {token["content"] for token in model["added_tokens"]}
    return {bytes(map(byte_of.__getitem__, t)): i for t, i in model["model"]["vocab"].items() if t not in special}


class State(dict):
    """Steps from one state: byte -> (next state, last token of the bytes read so far)."""

    __slots__ = ("machine", "under_way")

    def __missing__(self, byte: int) -> tuple[State, int]:
        step = self[byte] = self.machine.step(self.under_way, byte)
        return step


class Pieces(dict):
    """Pieces met before and their ids as 32-bit integers.

    When there are too many, those not met since the last time that happened are forgotten.
    """

    __slots__ = ("machine", "before")

    def __missing__(self, piece: str) -> bytes:
        ids = self.before.get(piece)
        if ids is None:
            ids = np.fromiter(self.machine.encode_piece(piece.encode()), "<i4").tobytes()
        if len(piece) < 40:
            self[piece] = ids
        return ids

    def forget(self) -> None:
        self.before = dict(self)
        self.clear()


class Transducer:
    """Encodes pieces of text with the merges of ``ranks``, as read from a vocabulary file."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.lengths = {rank: len(token) for token, rank in ranks.items()}
        # The tokens as a tree of bytes: place and byte -> place, and the tokens that end at places.
        self.longer: dict[tuple[int, int], int] = {}
        self.ending: dict[int, int] = {}
        for token, rank in ranks.items():
            place = 0
            for byte in token:
                place = self.longer.setdefault((place, byte), len(self.longer) + 1)
            self.ending[place] = rank
        self.edges: dict[tuple[int, bool], list[tuple[bytes, int, int]]] = {}
        self.known_pieces = Pieces()
        self.known_pieces.machine, self.known_pieces.before = self, {}
        self.clear()

    def clear(self) -> None:
        self.states: dict[tuple, State] = {}
        self.neighbours: dict[tuple[int, int], bool] = {}
        self.start = self.state(((-1, 0, 0),))

    def state(self, under_way: tuple) -> State:
        """``under_way``: for each possible token its left neighbour, place in the tree and length."""
        found = self.states.get(under_way)
        if found is None:
            found = self.states[under_way] = State()
            found.machine, found.under_way = self, under_way
        return found

    def step(self, under_way: tuple, byte: int) -> tuple[State, int]:
        last, alive = None, []
        for before, place, length in under_way:
            place = self.longer.get((place, byte))
            if place is None:
                continue
            alive.append((before, place, length + 1))
            if last is None and place in self.ending and self.stay(before, self.ending[place]):
                last = self.ending[place]
        return self.state((*alive, (last, 0, 0))), last

    def stay(self, left: int, right: int) -> bool:
        """Whether the merges leave these two tokens as they are, side by side.

        While the merges build both tokens, the parts that touch must never be merged
        with each other before they are merged inside their own token.
        """
        if left < 0:
            return True
        known = self.neighbours.get((left, right))
        if known is None:
            known = self.neighbours[left, right] = not any(
                (rank := self.ranks.get(a + b)) is not None and rank < a_until and rank <= b_until
                for a, a_from, a_until in self.edge(left, True)
                for b, b_from, b_until in self.edge(right, False)
                if a_from < b_until and b_from < a_until
            )
        return known

    def edge(self, token: int, at_end: bool) -> list[tuple[bytes, int, int]]:
        """The parts that stand at one end of a token while it is built, each with the
        ranks of the merges that make it and use it up."""
        found = self.edges.get((token, at_end))
        if found is None:
            found, until, data = [], len(self.ranks) + 1, self.tokens[token]
            while True:
                made = self.ranks[data] if len(data) > 1 else -1
                found.append((data, made, until))
                if len(data) == 1:
                    break
                until, data = made, self.halves(data)[at_end]
            self.edges[token, at_end] = found
        return found

    def halves(self, token: bytes) -> list[bytes]:
        """The two parts that the last merge of a token joins."""
        parts = [token[i : i + 1] for i in range(len(token))]
        while len(parts) > 2:
            _, at = min((self.ranks.get(a + b, len(self.ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def encode_piece(self, data: bytes) -> Iterator[int]:
        """The tokens of one piece, emitted as soon as they are certain."""
        state, last = self.start, []
        for at in range(0, len(data), LOOK_EVERY):
            for byte in data[at : at + LOOK_EVERY]:
                state, token = state[byte]
                last.append(token)
            if len(data) > at + LOOK_EVERY:
                certain = self.certain(last, {len(last) - length for _, _, length in state.under_way})
                yield from self.back(last, certain)
                del last[:certain]
        yield from self.back(last, len(last))

    def back(self, last: list[int], end: int) -> list[int]:
        """The tokens up to ``end``, found from the last one backwards."""
        found = []
        while end > 0:
            found.append(last[end - 1])
            end -= self.lengths[found[-1]]
        return found[::-1]

    def certain(self, last: list[int], ends: set[int]) -> int:
        """The last place that every way to one of ``ends`` passes."""
        while len(ends) > 1:
            end = max(ends)
            ends = ends - {end} | {end - self.lengths[last[end - 1]]}
        return ends.pop()

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a text as 32-bit integers."""
        if len(self.states) > MAX_STATES:
            self.clear()
        if len(self.known_pieces) > MAX_PIECES:
            self.known_pieces.forget()
        if len(self.edges) > MAX_EDGES:
            self.edges.clear()
        return np.frombuffer(b"".join(map(self.known_pieces.__getitem__, pieces(text))), "<i4")


class StreamingDecoder:
    """Text of token ids that arrive in parts.

    A character whose bytes are split between tokens appears with its last byte.  Bytes
    that are no UTF-8 become U+FFFD.
    """

    def __init__(self, tokens: dict[int, bytes]):
        self.tokens = tokens
        self.characters = codecs.getincrementaldecoder("utf-8")("replace")

    def feed(self, ids: Iterable[int], final: bool = False) -> str:
        return self.characters.decode(b"".join(map(self.tokens.__getitem__, ids)), final)


@functools.lru_cache(maxsize=2)
def machine(vocabulary: tuple[tuple[bytes, int], ...]) -> Transducer:
    """The transducer of a vocabulary, kept by a worker from task to task."""
    return Transducer(dict(vocabulary))


def vocabulary_file(folder: str | None, name: str) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """One row per document: ``doc_id`` and its token ``ids``."""
    vocabulary = tuple(ranks.items())

    def run(batches):
        transducer = machine(vocabulary)
        for doc_ids, texts in slices(batches):
            ids = [transducer.encode((text or b"").decode("utf-8", "replace")) for text in texts]
            offsets = np.cumsum([0, *map(len, ids)], dtype="<i4")
            yield pa.record_batch({"doc_id": pa.array(doc_ids, pa.int64()), "ids": pa.ListArray.from_arrays(offsets, np.concatenate(ids))})

    return id_and_text(docs).mapInArrow(run, "doc_id long, ids array<int>")


def digests(docs: DataFrame, ranks: dict[bytes, int], part: int = 1 << 16) -> DataFrame:
    """One row per document: ``n_tokens``, the SHA-256 of its ids in decimal with spaces between
    them, and that of the text decoded from them.

    A text is encoded and decoded in one step, and neither ids nor decoded texts are handed on.
    """
    vocabulary = tuple(ranks.items())

    def start():
        transducer = machine(vocabulary)
        decimals = {rank: b" %d" % rank for rank in transducer.tokens}

        def digest(text: bytes | None) -> tuple[int, str, str]:
            ids = transducer.encode((text or b"").decode("utf-8", "replace"))
            decoder, written, decoded = StreamingDecoder(transducer.tokens), hashlib.sha256(), hashlib.sha256()
            for at in range(0, len(ids), part):
                some = ids[at : at + part].tolist()
                written.update(b"".join(map(decimals.__getitem__, some))[at == 0 :])
                decoded.update(decoder.feed(some).encode())
            decoded.update(decoder.feed((), final=True).encode())
            return len(ids), written.hexdigest(), decoded.hexdigest()

        return digest

    return map_texts(docs, "n_tokens long, ids_sha256 string, decoded_sha256 string", start)


def decode(encoded: DataFrame, ranks: dict[bytes, int], part: int = 1 << 16) -> DataFrame:
    """The rows of :func:`encode` with the ``text`` of their ids."""
    tokens = {rank: token for token, rank in ranks.items()}

    def text_of(ids) -> str:
        decoder = StreamingDecoder(tokens)
        ids = ids.to_numpy()
        return "".join([decoder.feed(ids[i : i + part].tolist()) for i in range(0, len(ids), part)]) + decoder.feed((), final=True)

    def run(batches):
        for batch in batches:
            for row in range(0, batch.num_rows, 500):
                rows = batch.slice(row, 500)
                texts = pa.array([text_of(ids.values) for ids in rows.column(1)], pa.string())
                yield pa.record_batch([*rows.columns, texts], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", F.col("ids")).mapInArrow(run, "doc_id long, ids array<int>, text string")
