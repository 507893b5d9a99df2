"""Running a function over every text of a corpus, in bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARROW_TYPES = {
    "long": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<struct<label:string,first:long,words:long,share:double>>": pa.list_(
        pa.struct([("label", pa.string()), ("first", pa.int64()), ("words", pa.int64()), ("share", pa.float64())])
    ),
}
#: Text bytes handed on at once; a longer text is a batch of its own.
BATCH_BYTES = 4 << 20


def arrow_schema(columns: str) -> pa.Schema:
    """``"doc_id long, score double"`` as an Arrow schema."""
    return pa.schema([(name, ARROW_TYPES[kind]) for name, kind in (c.split() for c in columns.split(", "))])


def free_name(docs: DataFrame, name: str) -> str:
    """``name``, with as many underscores before it as it takes to differ from all columns."""
    taken = {column.lower() for column in docs.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def id_and_text(docs: DataFrame) -> DataFrame:
    """Only the two columns that operators read, the text as its UTF-8 bytes."""
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))


def slices(batches: Iterator[pa.RecordBatch], limit: int = BATCH_BYTES) -> Iterator[tuple[list, list]]:
    """(ids, texts) of at most ``limit`` text bytes each, or of one longer text."""
    for batch in batches:
        ids, texts, size = [], [], 0
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if ids and size + len(text or b"") > limit:
                yield ids, texts
                ids, texts, size = [], [], 0
            ids.append(doc_id)
            texts.append(text)
            size += len(text or b"")
        if ids:
            yield ids, texts


def map_texts(docs: DataFrame, columns: str, start: Callable[[], Callable[[bytes | None], tuple]]) -> DataFrame:
    """One row per document: ``doc_id`` and the values that a function makes of its text.

    ``start`` is called once per task and returns the function, so that a task can build
    tables or caches it needs.  ``columns`` names the values and their types.
    """
    columns = f"doc_id long, {columns}"
    schema = arrow_schema(columns)

    def run(batches):
        measure = start()
        for ids, texts in slices(batches):
            values = zip(*map(measure, texts))
            yield pa.record_batch([pa.array(v, f.type) for v, f in zip([ids, *values], schema)], schema=schema)

    return id_and_text(docs).mapInArrow(run, columns)
