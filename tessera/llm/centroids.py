"""Clustering of vectors around centroids, with distances read from tables of squares.

Components are rounded down to integers, so few different values occur in a dimension.
Vectors are stored once in blocks that number the values of each dimension.  In every round
a task tabulates the squared difference of each dimension, occurring value and centroid; the
distances of a block are then sums of gathered table rows.  All arithmetic is exact.

Only centroids and one total for each centroid and dimension pass through the driver, however
many vectors there are.

Vectors that are NULL, of another length, or hold a NULL or non-finite component are left out.
Components beyond 2**20 in size count as 2**20.  Equal vectors get equal results; one without an
id is clustered, too, but is the last to become a first centroid.  Of equally near centroids the
smaller number counts.  With fewer vectors than centroids each of them is one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.blocks import staged, to_ipc

LARGEST = 1 << 20


def integer_vectors(vectors: DataFrame, dimensions: int, scale: int) -> DataFrame:
    """``vec_id`` and the integer components of each usable vector."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.greatest(F.least(F.floor(x.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("int"))
    usable = vectors.where((F.size("embedding") == dimensions) & finite)
    return usable.select(F.col("vec_id").cast("long"), whole.alias("vector"))


def coded_blocks(vectors: DataFrame, dimensions: int) -> DataFrame:
    """Staged blocks: ids, the values of each dimension, and which of them each vector has."""

    def run(batches):
        for batch in filter(len, batches):
            whole = batch.column(1).flatten().to_numpy().reshape(-1, dimensions)
            values, codes = zip(*(np.unique(column, return_inverse=True) for column in whole.T))
            most = max(map(len, values))
            codes = np.stack(codes).astype("<u1" if most <= 1 << 8 else "<u2" if most <= 1 << 16 else "<u4")
            sizes = np.array([*map(len, values)], "<i4")
            packed = to_ipc(batch.select([0])), codes.tobytes(), np.concatenate(values).astype("<i4").tobytes(), sizes.tobytes()
            yield pa.record_batch([pa.array([part], pa.binary()) for part in packed], names=["ids", "codes", "values", "sizes"])

    return staged(vectors.mapInArrow(run, "ids binary, codes binary, values binary, sizes binary"), "vectors")


def measured(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple]:
    """Per block: ids, whole vectors by dimension, nearest centroids and squared distances."""
    for batch in batches:
        for row in batch.to_pylist():
            ids = pa.ipc.open_stream(row["ids"]).read_next_batch().column(0)
            sizes = np.frombuffer(row["sizes"], "<i4")
            values = np.split(np.frombuffer(row["values"], "<i4").astype("i8"), np.cumsum(sizes)[:-1])
            codes = np.frombuffer(row["codes"], f"<u{len(row['codes']) // len(ids) // len(sizes)}").reshape(len(sizes), -1)
            squares = np.zeros((len(ids), len(centroids)), "i8")
            for occurring, code, components in zip(values, codes, centroids.T):
                table = (occurring[:, None] - components) ** 2
                squares += table[code]
            nearest = squares.argmin(axis=1)
            whole = np.stack([occurring[code] for occurring, code in zip(values, codes)])
            yield ids, whole, nearest, squares[np.arange(len(ids)), nearest]


def totals(blocks: DataFrame, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Vectors, summed distances and summed components of each centroid's cluster."""
    clusters, dimensions = centroids.shape

    def run(batches):
        found = np.zeros((dimensions + 2, clusters), "i8")
        for _, whole, nearest, distances in measured(batches, centroids):
            order = np.argsort(nearest, kind="stable")
            present, starts = np.unique(nearest[order], return_index=True)
            rows = np.concatenate([np.ones((1, len(order)), "i8"), distances[None], whole])[:, order]
            found[:, present] += np.add.reduceat(rows, starts, axis=1)
        places = np.flatnonzero(found)
        yield pa.record_batch([pa.array(places, pa.int32()), pa.array(found.ravel()[places], pa.int64())], names=["place", "total"])

    result = np.zeros((dimensions + 2) * clusters, "i8")
    for row in blocks.mapInArrow(run, "place int, total long").groupBy("place").agg(F.sum("total").alias("total")).collect():
        result[row["place"]] = row["total"]
    result = result.reshape(dimensions + 2, clusters)
    return result[0], result[1], result[2:].T


def cluster(vectors: DataFrame, clusters: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64, seed: int = 1) -> DataFrame:
    """One row per usable vector: ``vec_id``, ``cluster``, squared ``distance``, the summed
    distances of its cluster and of all, and its ``centroid``.

    The first centroids are the vectors whose ids hash lowest with ``seed``.
    """
    spark = vectors.sparkSession
    whole = integer_vectors(vectors, dimensions, scale)
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(drawn.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = np.array([row["vector"] for row in first], "i8").reshape(-1, dimensions)
    blocks = coded_blocks(whole, dimensions)
    for _ in range(rounds):
        counts, _, sums = totals(blocks, centroids)
        centroids = np.where(counts[:, None] > 0, sums // np.maximum(counts, 1)[:, None], centroids)
    _, inertias, _ = totals(blocks, centroids)

    def run(batches):
        for ids, _, nearest, distances in measured(batches, centroids):
            yield pa.record_batch([ids, pa.array(nearest, pa.int32()), pa.array(distances, pa.int64())], names=["vec_id", "cluster", "distance"])

    described = [(i, int(inertia), centroid) for i, (inertia, centroid) in enumerate(zip(inertias, centroids.tolist()))]
    described = spark.createDataFrame(described, "cluster int, cluster_inertia long, centroid array<long>")
    found = blocks.mapInArrow(run, "vec_id long, cluster int, distance long").join(F.broadcast(described), "cluster")
    return found.select("vec_id", "cluster", "distance", "cluster_inertia", F.lit(int(inertias.sum())).cast("long").alias("inertia"), "centroid")
