"""Lloyd's clustering of vectors by scalar lookup tables.

Components are whole numbers, and few different ones occur in a dimension. Vectors
are stored in blocks: for each dimension the values that occur, and for each vector
their places. Each round tabulates, for every dimension, occurring value and
centroid, the squared difference. The distances of all vectors are then sums of
table rows, and the new centroids follow from how often each value occurs in a
cluster.

A block returns one row of sums for each cluster. Spark adds them up, so the
session's driver sees as many rows as there are clusters.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.whole_vectors import as_list, measurable, on_grid
from salesmart.session import shared_dir


@dataclass(frozen=True)
class Clusters:
    """``members`` has vec_id, cluster and distance (squared); ``centroids`` and
    ``inertia`` (the sum of a cluster's distances) are in order of cluster."""

    members: DataFrame
    centroids: list[list[int]]
    inertia: list[int]


def tabulated(vectors: DataFrame, width: int) -> DataFrame:
    """Blocks of vectors: their ids, the values that occur in each dimension, where
    each dimension's values end, and every vector's places among them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values, ends, places = [], [0], []
            for column in on_grid(batch.column(1), width).T:
                occurring, place = np.unique(column, return_inverse=True)
                places.append(place + ends[-1])
                values.append(occurring)
                ends.append(ends[-1] + len(occurring))
            yield pa.RecordBatch.from_arrays(
                [as_list(batch.column(0)),
                 pa.array([np.concatenate(values)], pa.list_(pa.int64())),
                 pa.array([ends], pa.list_(pa.int64())),
                 pa.array([np.array(places, np.int32).tobytes()], pa.binary())],
                ["vec_ids", "levels", "ends", "places"])

    return vectors.select("vec_id", "embedding").mapInArrow(
        run, "vec_ids array<long>, levels array<long>, ends array<long>, places binary")


def nearest(levels: np.ndarray, ends: np.ndarray, places: np.ndarray,
            centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's nearest centroid, the first of equally near ones, and its squared
    distance."""
    of_level = np.repeat(centroids.T, np.diff(ends), axis=0)
    table = (levels[:, None] - of_level) ** 2
    far = np.zeros((places.shape[1], len(centroids)), np.int64)
    for place in places:
        far += table[place]
    cluster = far.argmin(1)
    return cluster, far[np.arange(len(far)), cluster]


def _unpacked(blocks: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]]:
    for batch in blocks:
        for row in range(batch.num_rows):
            ids = batch.column(0)[row].values
            levels, ends = (batch.column(k)[row].values.to_numpy() for k in (1, 2))
            places = np.frombuffer(batch.column(3)[row].as_buffer(), np.int32)
            yield ids, levels, ends, places.reshape(len(ends) - 1, -1)


def totals(blocks: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, int, list[int]]]:
    """For each cluster that has vectors: their number, inertia and sum."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = len(centroids)
        for _, levels, ends, places in _unpacked(batches):
            cluster, far = nearest(levels, ends, places, centroids)
            often = np.bincount((places + cluster * len(levels)).ravel(), minlength=count * len(levels))
            sums = np.add.reduceat(often.reshape(count, -1) * levels, ends[:-1], axis=1)
            inertia = np.zeros(count, np.int64)
            np.add.at(inertia, cluster, far)
            yield pa.RecordBatch.from_arrays(
                [pa.array(range(count), pa.int32()), pa.array(np.bincount(cluster, minlength=count)),
                 pa.array(inertia), pa.array(list(sums), pa.list_(pa.int64()))],
                ["cluster", "n", "inertia", "sums"])

    found = blocks.mapInArrow(run, "cluster int, n long, inertia long, sums array<long>")
    sums = F.array(*[F.sum(F.col("sums")[k]) for k in range(centroids.shape[1])])
    rows = found.groupBy("cluster").agg(F.sum("n"), F.sum("inertia"), sums).collect()
    return {cluster: (n, inertia, list(total)) for cluster, n, inertia, total in rows if n}


def clusters(vectors: DataFrame, count: int = 8, rounds: int = 10, width: int = 64,
             seed: int = 3) -> Clusters:
    """Cluster the vectors of ``vectors`` (vec_id, embedding; other columns are not
    read) around ``count`` centroids.

    Components are rounded down to multiples of 1/1024 and counted in these steps. The
    first centroids are the vectors with the least SHA-256 of ``seed:vec_id``. A round
    assigns every vector to its nearest centroid, the first of equally near ones, and
    moves each centroid to the mean of its vectors, rounded down; one without vectors
    stays. After the last round vectors are assigned once more.

    Vectors of another length than ``width`` take no part, nor do those that are null
    or hold a null, a value that is not finite, or one too large to measure. Rows that
    repeat a vec_id count each. With fewer vectors than ``count`` there are as many
    clusters as vectors, without any there are none.
    """
    shared_dir(vectors.sparkSession)
    vectors = measurable(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding"), width)
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    drawn = vectors.orderBy(digest.asc_nulls_last(), "embedding").limit(count).select(
        "embedding").toArrow()
    centroids = on_grid(drawn["embedding"], width)
    blocks = tabulated(vectors, width).checkpoint()
    for _ in range(rounds if len(centroids) else 0):
        for cluster, (n, _, total) in totals(blocks, centroids).items():
            centroids[cluster] = [value // n for value in total]
    last = totals(blocks, centroids) if len(centroids) else {}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, levels, ends, places in _unpacked(batches):
            cluster, far = nearest(levels, ends, places, centroids)
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array(cluster, pa.int32()), pa.array(far)],
                ["vec_id", "cluster", "distance"])

    return Clusters(blocks.mapInArrow(run, "vec_id long, cluster int, distance long"),
                    centroids.tolist(), [last.get(k, (0, 0))[1] for k in range(len(centroids))])
