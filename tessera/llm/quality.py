"""Quality rules for documents, run as a short-circuit cascade.

Each rule rejects a text by a few measures of it.  A text is kept if no rule rejects it,
so the order of the rules changes the cost and never the verdict.  :func:`ordered_rules`
times every rule on a sample and puts those first that reject most per second;
:class:`Measures` computes a measure when the first rule asks for it, so that a text
rejected early costs little.

A NULL text has no words.  Texts without words, or with fewer than fifty, are rejected.
Rows that repeat an id or a text are judged one by one, each the same way.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable
from functools import cached_property

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.texts import arrow_schema, id_and_text, map_texts, slices

SYMBOLS = b"#*$%&|<>"
#: Documents on which costs and rejections are estimated.
SAMPLE_DOCUMENTS = 2000


class Measures:
    """Measures of one text, each computed when it is first used.

    Words are runs of bytes other than ASCII white space.
    """

    def __init__(self, text: bytes | None):
        self.text = text or b""

    @cached_property
    def words(self) -> list[bytes]:
        return self.text.split()

    @cached_property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return len(b"".join(self.words).decode("utf-8", "replace"))

    @cached_property
    def n_symbols(self) -> int:
        return len(self.text) - len(self.text.translate(None, SYMBOLS))

    @cached_property
    def n_lines(self) -> int:
        return len(self._lines)

    @cached_property
    def _lines(self) -> list[bytes]:
        return [line for line in self.text.split(b"\n") if line and not line.isspace()]

    @cached_property
    def n_dup_lines(self) -> int:
        return len(self._lines) - len(set(self._lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Words inside three-word windows that occur at least twice in the text."""
        words = self.words
        windows = list(zip(words, words[1:], words[2:]))
        if len(set(windows)) == len(windows):
            return 0
        times = Counter(windows)
        covered, end = 0, 0
        for i, window in enumerate(windows):
            if times[window] > 1:
                covered += i + 3 - max(i, end)
                end = i + 3
        return covered

    @cached_property
    def n_shouted(self) -> int:
        """Exclamation marks and ASCII capital letters."""
        return len(self.text) - len(self.text.translate(None, b"!ABCDEFGHIJKLMNOPQRSTUVWXYZ"))


#: A rule is true for a text to reject.
RULES: dict[str, Callable[[Measures], bool]] = {
    "few words": lambda m: m.n_words < 50,
    "repeated passages": lambda m: 100 * m.n_repeat_words > 50 * m.n_words,
    "repeated lines": lambda m: 100 * m.n_dup_lines > 50 * m.n_lines,
    "symbols": lambda m: 100 * m.n_symbols > 25 * m.n_words,
    "shouting": lambda m: 100 * m.n_shouted > 30 * len(m.text),
    "word length": lambda m: not 2 * m.n_words <= m.word_chars <= 25 * m.n_words,
}
BASE_RULES = ("few words", "repeated passages")


def ordered_rules(docs: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> list[str]:
    """Names of the rules by falling rejections per second, as measured on a sample.

    A rule's cost includes the measures it needs.  Rules without any rejection come last,
    the cheaper ones first.
    """

    schema = arrow_schema("rule string, cost double, rejected long")

    def run(batches):
        spent, rejected = dict.fromkeys(RULES, 0.0), dict.fromkeys(RULES, 0)
        for _, texts in slices(batches):
            for name, rule in RULES.items():
                began = time.perf_counter()
                rejected[name] += sum(rule(Measures(text)) for text in texts)
                spent[name] += time.perf_counter() - began
        yield pa.record_batch([pa.array(v, f.type) for v, f in zip((RULES, spent.values(), rejected.values()), schema)], schema=schema)

    # Documents from all over the corpus, which no task has to gather.
    every = docs.count() // sample + 1
    sampled = id_and_text(docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0))
    measured = sampled.mapInArrow(run, "rule string, cost double, rejected long")
    totals = {r["rule"]: r for r in measured.groupBy("rule").agg(F.sum("cost").alias("cost"), F.sum("rejected").alias("rejected")).collect()}
    value = lambda name: (totals[name]["rejected"] / max(totals[name]["cost"], 1e-9), -totals[name]["cost"])
    return sorted(RULES, key=lambda name: value(name) if name in totals else (0, 0), reverse=True)


def passes(measures: Measures, order: list[str]) -> bool:
    """Whether no rule rejects the text; stops at the first that does."""
    return not any(RULES[name](measures) for name in order)


def judge(docs: DataFrame, order: list[str] | None = None) -> DataFrame:
    """One row per document with its measures, ``base_failed`` and ``kept``."""
    order = order or ordered_rules(docs)

    def measured(text):
        m = Measures(text)
        kept = passes(m, order)
        base_failed = not kept and any(RULES[name](m) for name in BASE_RULES)
        return m.n_words, m.word_chars, m.n_symbols, m.n_dup_lines, m.n_repeat_words, base_failed, kept

    columns = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean"
    return map_texts(docs, columns, lambda: measured)


def keep_good(docs: DataFrame, order: list[str] | None = None) -> DataFrame:
    """The rows of ``docs`` that no rule rejects, with all their columns."""
    order = order or ordered_rules(docs)

    @F.pandas_udf("boolean")
    def good(texts: pd.Series) -> pd.Series:
        return pd.Series([passes(Measures(text), order) for text in texts], dtype=bool)

    return docs.where(good(F.col("text").cast("binary")))
