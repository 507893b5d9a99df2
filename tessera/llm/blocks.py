"""Documents in blocks: a few MB of texts and their other columns in one row.

Jobs that compare every part of every text run on blocks.  Tasks handle a block with
array operations, and what blocks tell each other is small and counted once per block,
however many documents of a block share it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import fresh_dir

BLOCK_BYTES = 4 << 20
NO_ID = np.iinfo("<i8").max


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the shared checkpoint folder, which also cuts its lineage.

    Spark deletes the new folder when it ends.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, purpose)
    df.write.parquet(path, compression="zstd")
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(jvm_path)
    return spark.read.parquet(path)


def to_ipc(batch: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, batch.schema) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def text_blocks(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Staged blocks of whole documents; a longer text is a block of its own.

    ``rows`` holds the other columns, ``sizes`` the bytes of each text (-1 for NULL) and
    ``texts`` the texts one after the other.
    """
    docs = docs.select(F.col("text").cast("binary").alias("text"), *[docs[c] for c in docs.columns if c != "text"])

    def run(batches):
        for batch in batches:
            sizes = np.array([-1 if text is None else len(text) for text in batch.column(0).to_pylist()], "<i8")
            begun = np.cumsum(np.maximum(sizes, 0)) - np.maximum(sizes, 0)
            start = 0
            while start < len(sizes):
                end = max(start + 1, int(np.searchsorted(begun, begun[start] + block_bytes)))
                part = batch.slice(start, end - start)
                texts = b"".join(text or b"" for text in part.column(0).to_pylist())
                rows = pa.RecordBatch.from_arrays(part.columns[1:], names=part.schema.names[1:])
                packed = to_ipc(rows), sizes[start:end].tobytes(), zstandard.compress(texts, 1)
                yield pa.record_batch([pa.array([value], pa.binary()) for value in packed], names=["rows", "sizes", "texts"])
                start = end

    found = docs.mapInArrow(run, "rows binary, sizes binary, texts binary")
    return staged(found.select(F.monotonically_increasing_id().alias("block"), "*"), "blocks")


class Block:
    """The documents of one row of :func:`text_blocks`."""

    def __init__(self, row: dict):
        self.rows = pa.ipc.open_stream(row["rows"]).read_next_batch()
        sizes = np.frombuffer(row["sizes"], "<i8")
        self.missing = sizes < 0
        self.sizes = np.maximum(sizes, 0)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.text = zstandard.decompress(row["texts"]) if self.sizes.any() else b""
        #: NULL ids are larger than all others.
        self.ids = self.rows["doc_id"].cast(pa.int64()).fill_null(NO_ID).to_numpy()

    def only(self, places: np.ndarray) -> Block:
        """A block of some of the documents."""
        part = object.__new__(Block)
        part.rows, part.ids, part.missing = self.rows.take(pa.array(places)), self.ids[places], self.missing[places]
        part.sizes, part.starts, part.text = self.sizes[places], self.starts[places], self.text
        return part

    def texts(self):
        """Each document's bytes, or None."""
        for start, size, missing in zip(self.starts.tolist(), self.sizes.tolist(), self.missing.tolist()):
            yield None if missing else self.text[start : start + size]
