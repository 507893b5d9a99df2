"""License notices in texts, found by an exact set-similarity join.

Texts are joined with a small table of templates.  A text block, a run of as many words as
the template has, matches if it holds at least the template's threshold of its distinct
words.  All words of templates are ordered by how many documents hold them, rarest first.
A block that misses the first ``n - needed + 1`` words of a template in that order can't
match it, so only places of these prefix words are looked at.  A length filter drops texts
with fewer words than a match needs, and a positional filter drops places around which too
few words of the template are left.

Phrases are templates of which every word must be there, in order.

Words are runs of ASCII letters and digits and of characters beyond ASCII, in ASCII lower
case.  A NULL or empty text has none and no label.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import arrow_schema, id_and_text, map_texts, slices

#: Phrases that name a license.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
#: Opening sentences of public licenses and of the notices that refer to them.
NOTICES = {
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files": "mit",
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met": "bsd",
    "This work is licensed under the GNU General Public License, version 3": "gpl-3",
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License": "gpl",
    "This Source Code Form is subject to the terms of the Mozilla Public License": "mpl",
    "You may not use this file except in compliance with the License. You may obtain a copy of the License at": "apache-2",
    "This work is licensed under a Creative Commons Attribution ShareAlike International License": "cc-by-sa",
}
#: Share of a notice's distinct words that a block must hold.
CONTAINMENT = 0.8

SEPARATORS = bytes(b if chr(b).isalnum() or b > 127 else 32 for b in range(256)).lower()


def words_of(text: bytes | None) -> list[bytes]:
    return (text or b"").translate(SEPARATORS).split()


@dataclass(frozen=True)
class Template:
    label: str
    words: tuple[bytes, ...]
    phrase: bool

    @property
    def needed(self) -> int:
        distinct = len(set(self.words))
        return distinct if self.phrase else math.ceil(CONTAINMENT * distinct)


def templates() -> list[Template]:
    return [
        Template(label, tuple(words_of(text.encode())), kind is PHRASES) for kind in (PHRASES, NOTICES) for text, label in kind.items()
    ]


def word_frequencies(docs: DataFrame, table: list[Template]) -> dict[bytes, int]:
    """In how many documents each word of the templates occurs."""
    vocabulary = frozenset(word for template in table for word in template.words)

    def run(batches):
        import pyarrow as pa

        found = Counter()
        for _, texts in slices(batches):
            for text in texts:
                found.update(vocabulary.intersection(words_of(text)))
        yield pa.record_batch([list(found), list(found.values())], schema=arrow_schema("word binary, n long"))

    counts = id_and_text(docs).mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return dict.fromkeys(vocabulary, 0) | {bytes(row["word"]): row["n"] for row in counts.collect()}


class TemplateIndex:
    """The templates by the words of their prefixes."""

    def __init__(self, table: list[Template], frequencies: dict[bytes, int]):
        self.by_word: dict[bytes, list[Template]] = defaultdict(list)
        for template in table:
            ordered = sorted(set(template.words), key=lambda word: (frequencies[word], word))
            for word in ordered[: len(ordered) - template.needed + 1]:
                self.by_word[word].append(template)
        self.prefixes = frozenset(self.by_word)

    def matches(self, words: list[bytes]) -> list[tuple[Template, int, float]]:
        """All matches in a text: template, first word and containment."""
        present = self.prefixes.intersection(words)
        if not present:
            return []
        places = defaultdict(set)
        for at, word in enumerate(words):
            if word in present:
                for template in self.by_word[word]:
                    places[template].add(at)
        return [
            match
            for template, at in places.items()
            if len(words) >= template.needed
            for match in (self.phrases if template.phrase else self.blocks)(template, words, sorted(at))
        ]

    @staticmethod
    def phrases(template: Template, words: list[bytes], places: list[int]):
        phrase = list(template.words)
        starts = {at - i for at in places for i, word in enumerate(phrase) if word == words[at] and at >= i}
        return [(template, start, 1.0) for start in sorted(starts) if words[start : start + len(phrase)] == phrase]

    @staticmethod
    def blocks(template: Template, words: list[bytes], places: list[int]):
        """The best of overlapping blocks around each place."""
        wanted, size, found, seen = frozenset(template.words), len(template.words), [], 0
        for at in places:
            first = max(0, at - size + 1, seen)
            if len(wanted.intersection(words[first : at + size])) < template.needed:
                continue
            for start in range(first, at + 1):
                held = len(wanted.intersection(words[start : start + size]))
                if held >= template.needed:
                    if found and start < found[-1][1] + size:
                        if held > found[-1][2]:
                            found[-1] = (template, start, held)
                    else:
                        found.append((template, start, held))
            seen = at + 1
        return [(template, start, held / len(wanted)) for template, start, held in found]


def scan(docs: DataFrame) -> DataFrame:
    """One row per document with its words, phrases, labels and text blocks.

    ``n_base``, ``first_word`` and ``last_word`` count and place the phrases; ``labels``
    adds those of the notices.  ``score`` is the largest containment of any template.
    """
    table = templates()
    frequencies = word_frequencies(docs, table)

    def start():
        index = TemplateIndex(table, frequencies)

        def scanned(text):
            words = words_of(text)
            found = index.matches(words)
            phrases = [at for template, at, _ in found if template.phrase]
            labels = lambda only: ",".join(sorted({t.label for t, _, _ in found if t.phrase or not only}))
            return (
                len(words),
                len(phrases),
                min(phrases, default=None),
                max(phrases, default=None),
                labels(True),
                labels(False),
                max((share for _, _, share in found), default=0.0),
                [{"label": t.label, "first": at, "words": len(t.words), "share": share} for t, at, share in found],
            )

        return scanned

    blocks = "array<struct<label:string,first:long,words:long,share:double>>"
    columns = f"n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double, blocks {blocks}"
    return map_texts(docs, columns, start)
