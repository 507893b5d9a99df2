"""The language of texts, by how well they compress with samples of each language.

For every language a zstandard dictionary of raw text is taken from labelled documents.
A text is compressed with each of them, in blocks so that a long text doesn't just learn
from itself, and belongs to the language with the smallest result.  If the second smallest
is nearly as small, the prediction is marked as rejected.

Texts that are NULL or hold no letter are ``und``, as are all if nothing is labelled.
Labels that are NULL are not learned.  Equal sizes go to the language first in order.
"""

from __future__ import annotations

import re
from collections import defaultdict

import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.texts import map_texts

#: Labelled documents that a language's dictionary is taken from, and bytes of each.
SAMPLE_DOCUMENTS = 64
SAMPLE_BYTES = 2048
BLOCK_BYTES = 8192
LEVEL = 9
#: Smallest lead over the second language, as a share of its size.
MARGIN = 0.02

UNKNOWN = "und"
ASCII_LETTER = re.compile(rb"[A-Za-z]")
#: Compressed are ASCII letters in lower case and all bytes beyond ASCII; others count as spaces.
LETTERS = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()


def samples(labelled: DataFrame) -> dict[str, bytes]:
    """Raw text of each language: pieces of documents chosen by a hash of their ids."""
    texts = labelled.where("lang IS NOT NULL AND trim(text) <> ''")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = texts.select("lang", "doc_id").withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= SAMPLE_DOCUMENTS)
    rows = texts.join(F.broadcast(chosen.select("lang", "doc_id")), ["lang", "doc_id"]).select(
        "lang", "doc_id", F.substring(F.col("text").cast("binary"), 1, SAMPLE_BYTES).alias("sample")
    )
    parts = defaultdict(list)
    for row in sorted(rows.collect(), key=lambda r: (r["lang"], r["doc_id"])):
        parts[row["lang"]].append(bytes(row["sample"]).translate(LETTERS))
    return {lang: b" ".join(found) for lang, found in parts.items()}


def has_letter(text: bytes) -> bool:
    return bool(ASCII_LETTER.search(text)) or not text.isascii() and any(map(str.isalpha, text.decode("utf-8", "replace")))


class Compressors:
    def __init__(self, samples: dict[str, bytes]):
        self.by_language = {}
        for lang, sample in sorted(samples.items()):
            dictionary = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            dictionary.precompute_compress(level=LEVEL)
            self.by_language[lang] = zstandard.ZstdCompressor(
                level=LEVEL, dict_data=dictionary, write_checksum=False, write_content_size=False, write_dict_id=False
            )

    def predict(self, text: bytes | None) -> tuple[str, float, bool]:
        """Language, lead over the second one from 0 to 1, and whether it is too narrow."""
        if not text or not self.by_language or not has_letter(text):
            return UNKNOWN, 0.0, True
        text = text.translate(LETTERS)
        blocks = [text[i : i + BLOCK_BYTES] for i in range(0, len(text), BLOCK_BYTES)]
        sizes = {lang: sum(len(c.compress(block)) for block in blocks) for lang, c in self.by_language.items()}
        best, *others = sorted(sizes, key=sizes.get)
        lead = 1 - sizes[best] / sizes[others[0]] if others else 1.0
        return best, lead, lead < MARGIN


def identify(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """One row of ``docs`` each: ``lang_pred``, ``score`` and ``rejected``.

    ``labelled`` has the columns ``doc_id``, ``text`` and ``lang``.
    """
    known = samples(labelled)
    return map_texts(docs, "lang_pred string, score double, rejected boolean", lambda: Compressors(known).predict)


def fold(folds: int) -> Column:
    """The fold of a document, from 0, by the CRC-32 of its id; 0 for a NULL id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds
