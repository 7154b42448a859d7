"""Cluster vectors around centroids with a vector approximation file.

Components are scaled to whole numbers. Each is stored twice: in full, and as
the number of one of ``2 ** CELL_BITS`` cells of its dimension. Tables of the
least and greatest distance from each centroid to each cell give an interval
for the distance of a vector; only vectors whose nearest interval overlaps
another are compared in full. Cells hold about equally many values of a normal
distribution, and their outer ends are the least and greatest value of all
vectors, so the intervals, and with them the clusters, are exact.

Vectors that are null, of another size or have a null or non-finite component
are left out. Of centroids at equal distance the one with the smaller number
wins. Scaled components end at ``LIMIT`` either way, so a distance fits 64 bits.
Without any vector the result is empty.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from genowatch.session import checkpoint_root, fresh_subdir, read_table

VECTOR_SIZE = 64
SCALE = 64
CENTROIDS = 16
ROUNDS = 3
CELL_BITS = 4
LIMIT = 1 << 27


def whole_vectors(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers of the complete vectors of a list column, and their scaled components."""
    values = np.asarray(column.values.cast(pa.float64()).to_numpy(zero_copy_only=False))
    offsets = np.asarray(column.offsets)
    rows = np.flatnonzero((np.diff(offsets) == size) & column.is_valid().to_numpy(zero_copy_only=False))
    vectors = values[offsets[rows][:, None] + np.arange(size)]
    complete = np.isfinite(vectors).all(axis=1)
    return rows[complete], np.clip(np.floor(SCALE * vectors[complete]), -LIMIT, LIMIT).astype(np.int32)


class CellGrid:
    """Borders of the cells of every dimension, as least values of all cells but the first."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, least: np.ndarray, greatest: np.ndarray):
        self.least, self.greatest = least, greatest
        places = np.array([NormalDist().inv_cdf(k / (1 << CELL_BITS)) for k in range(1, 1 << CELL_BITS)])
        self.borders = np.clip(np.round(mean[:, None] + spread[:, None] * places), least[:, None], greatest[:, None] + 1).astype(np.int64)

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Two cells a byte."""
        found = np.stack([np.searchsorted(b, v, "right") for b, v in zip(self.borders, vectors.T, strict=True)] + [np.zeros(len(vectors), np.int64)] * (vectors.shape[1] % 2), axis=1)
        return (found[:, ::2] << CELL_BITS | found[:, 1::2]).astype(np.uint8)

    def tables(self, centroids: np.ndarray) -> np.ndarray:
        """For each pair of dimensions and byte: the least squared distances to all centroids, then the greatest."""
        low = np.column_stack((self.least, self.borders))[:, :, None]
        high = np.column_stack((self.borders - 1, self.greatest))[:, :, None]
        at = centroids.T[:, None, :]
        near = np.maximum(np.maximum(low - at, at - high), 0)
        far = np.maximum(np.abs(at - low), np.abs(at - high))
        single = np.concatenate((near ** 2, far ** 2), axis=2)
        if len(single) % 2:
            single = np.concatenate((single, np.zeros_like(single[:1])))
        return (single[::2, :, None, :] + single[1::2, None, :, :]).reshape(len(single) // 2, 1 << 2 * CELL_BITS, -1)


def _distances(vectors: np.ndarray, centroid: np.ndarray) -> np.ndarray:
    apart = vectors - centroid
    return np.einsum("ij,ij->i", apart, apart)


def nearest(cells: np.ndarray, vectors: np.ndarray, tables: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The number of the nearest centroid of each vector."""
    bounds = np.zeros((len(cells), 2 * len(centroids)), np.int64)
    for table, byte in zip(tables, cells.T, strict=True):
        bounds += table[byte]
    possible = bounds[:, :len(centroids)] <= bounds[:, len(centroids):].min(axis=1)[:, None]
    found = possible.argmax(axis=1)
    unclear = np.flatnonzero(possible.sum(axis=1) > 1)
    if len(unclear):
        full = vectors[unclear]
        exact = np.full((len(unclear), len(centroids)), np.iinfo(np.int64).max)
        for k, centroid in enumerate(centroids):
            here = possible[unclear, k]
            exact[here, k] = _distances(full[here], centroid)
        found[unclear] = exact.argmin(axis=1)
    return found


def _grid(vectors: DataFrame, size: int) -> CellGrid | None:
    """The grid for all complete vectors of a one-column table; None without any."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, v = whole_vectors(batch.column(0), size)
            if len(v):
                wide = v.astype(np.float64)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (np.arange(size), np.full(size, len(v)), wide.sum(0), (wide ** 2).sum(0), v.min(0).astype(np.int64), v.max(0).astype(np.int64))],
                                                 ["at", "n", "total", "squares", "least", "greatest"])

    parts = vectors.mapInArrow(measure, "at bigint, n bigint, total double, squares double, least bigint, greatest bigint")
    found = parts.groupBy("at").agg(F.sum("n"), F.sum("total"), F.sum("squares"), F.min("least"), F.max("greatest")).orderBy("at").toArrow()
    if not found.num_rows:
        return None
    _, n, total, squares, least, greatest = (c.to_numpy() for c in found.columns)
    return CellGrid(total / n, np.sqrt(np.maximum(squares / n - (total / n) ** 2, 0)), least, greatest)


def _stored_arrays(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The cells and the full vectors of a stored batch; neither is copied."""
    def matrix(column: pa.Array, kind: type) -> np.ndarray:
        offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:column.offset + len(column) + 1]
        return np.frombuffer(column.buffers()[2], np.uint8)[offsets[0]:offsets[-1]].view(kind).reshape(len(column), -1)

    return matrix(batch["cells"], np.uint8), matrix(batch["vector"], np.int32)


def _moved(stored: DataFrame, grid: CellGrid, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the rounded-down means of their vectors; those without any stay."""
    count, size = centroids.shape

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, total, members = grid.tables(centroids), np.zeros((count, size), np.int64), np.zeros(count, np.int64)
        for batch in batches:
            if batch.num_rows:
                cells, vectors = _stored_arrays(batch, size)
                found = nearest(cells, vectors, tables, centroids)
                for k in np.unique(found):
                    total[k] += vectors[found == k].sum(axis=0, dtype=np.int64)
                members += np.bincount(found, minlength=count)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (np.repeat(np.arange(count), size), np.tile(np.arange(size), count), np.repeat(members, size), total.ravel())],
                                         ["cluster", "at", "n", "total"])

    parts = stored.select("cells", "vector").mapInArrow(sums, "cluster bigint, at bigint, n bigint, total bigint")
    found = parts.groupBy("cluster", "at").agg(F.sum("n"), F.sum("total")).orderBy("cluster", "at").toArrow()
    members, total = found.column(2).to_numpy().reshape(count, size), found.column(3).to_numpy().reshape(count, size)
    return np.where(members > 0, total // np.maximum(members, 1), centroids)


def cluster_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", size: int = VECTOR_SIZE, centroids: int = CENTROIDS, rounds: int = ROUNDS) -> DataFrame:
    """Per complete vector: its key, ``cluster``, squared ``distance``, ``cluster_inertia``, ``inertia`` and ``centroid_sha256``.

    The first centroids are the vectors whose keys have the least hashes.
    Inertia is the sum of distances, null beyond 64 bits.
    """
    spark = vectors.sparkSession
    key_field = StructField(key, vectors.schema[key].dataType)
    grid = _grid(vectors.select(vector), size)
    if grid is None:
        empty = "cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
        return spark.createDataFrame([], StructType([key_field, *StructType.fromDDL(empty)]))

    def approximate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, found = whole_vectors(batch.column(1), size)
            cells = grid.cells(found)
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), pa.array([c.tobytes() for c in cells], pa.binary()), pa.array([v.tobytes() for v in found], pa.binary())],
                                             [key, "cells", "vector"])

    folder = fresh_subdir(checkpoint_root(spark), "vector-cells")
    vectors.select(key, vector).mapInArrow(approximate, StructType([key_field, StructField("cells", BinaryType()), StructField("vector", BinaryType())])).write.parquet(folder)
    stored = spark.read.parquet(folder)
    order = F.sha2(F.concat(F.lit("1:"), F.col(key).cast("string")), 256)
    first = stored.orderBy(order, "vector").limit(centroids).select("vector").toArrow()["vector"]
    middle = np.stack([np.frombuffer(v.as_buffer(), np.int32) for v in first]).astype(np.int64)
    for _ in range(rounds):
        middle = _moved(stored, grid, middle)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = grid.tables(middle)
        for batch in batches:
            if batch.num_rows:
                cells, full = _stored_arrays(batch, size)
                found = nearest(cells, full, tables, middle)
                yield pa.RecordBatch.from_arrays([batch[key], pa.array(found.astype(np.int32)), pa.array(_distances(full, middle[found]))], [key, "cluster", "distance"])

    assigned = stored.mapInArrow(assign, StructType([key_field, *StructType.fromDDL("cluster int, distance bigint")])).checkpoint()
    sums = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in middle.tolist()]
    total = sum(int(r.inertia) for r in sums)
    fits = [(r.cluster, *(x if x < 1 << 63 else None for x in (int(r.inertia), total)), digests[r.cluster]) for r in sums]
    clusters = spark.createDataFrame(fits, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(clusters), "cluster").select(key, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def vector_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of all complete embeddings."""
    return cluster_vectors(read_table(spark, folder, "embeddings"))
