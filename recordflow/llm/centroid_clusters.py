"""Exact k-means over whole numbers; the nearest centroid is found with the threshold algorithm.

Every dimension has its own list of the centroids, sorted by their value there.  From a vector's
value each list is walked outward, so it gives the centroids in order of their distance in that
dimension alone.  A centroid that no list has given yet is at least as far away as the sum over
the dimensions of the last squared distances.  Once that sum strictly exceeds the distance of the
best centroid found, no other can win or tie.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.components import stored
from recordflow.session import new_work_dir, ship_package

# Larger values could give squared distances that don't fit 64 bits.
MAX_VALUE = 1 << 27
# Vectors that are searched at a time.
ROWS = 4096


class SortedCentroids:
    """Centroids with their values in each dimension in sorted order."""

    def __init__(self, centroids: np.ndarray):
        self.centroids = centroids
        self.order = np.argsort(centroids, axis=0, kind="stable")
        self.values = np.take_along_axis(centroids, self.order, axis=0)

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number and the squared distance of each vector's nearest centroid (ties: smaller number)."""
        k, dims = self.centroids.shape
        column = np.arange(dims)
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        number = np.full(len(vectors), k)
        going = np.arange(len(vectors))
        above = np.stack([np.searchsorted(self.values[:, d], vectors[:, d]) for d in column], axis=1)
        below = above - 1
        seen = np.zeros((len(vectors), k), bool)
        while len(going):
            x = vectors[going]
            far = np.iinfo(np.int64).max
            down = np.where(below >= 0, x - self.values[below, column], far)
            up = np.where(above < k, self.values[np.minimum(above, k - 1), column] - x, far)
            lower = down <= up
            given = self.order[np.where(lower, below, np.minimum(above, k - 1)), column]
            below, above = below - lower, above + ~lower
            new = np.zeros_like(seen)
            np.put_along_axis(new, given, True, axis=1)
            new &= ~seen
            seen |= new
            for c in np.flatnonzero(new.any(axis=0)):
                rows = new[:, c]
                distance = np.square(x[rows] - self.centroids[c]).sum(axis=1)
                at = going[rows]
                better = (distance < best[at]) | (distance == best[at]) & (c < number[at])
                best[at[better]], number[at[better]] = distance[better], c
            frontier = np.square(np.minimum(down, up)).sum(axis=1)
            open_ = (frontier <= best[going]) & ~seen.all(axis=1)
            going, above, below, seen = going[open_], above[open_], below[open_], seen[open_]
        return number, best


def _matrices(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, ROWS):
            part = batch.slice(start, ROWS)
            values = part.column(1).flatten().to_numpy().astype(np.int64).reshape(-1, dims)
            if np.abs(values).max() > MAX_VALUE:
                raise ValueError(f"a scaled component exceeds {MAX_VALUE}: distances would not fit 64 bits")
            yield part.column(0), values


def _cluster_sums(vectors: DataFrame, centroids: np.ndarray) -> dict[int, tuple[int, list[int]]]:
    """Per cluster, how many vectors are nearest to its centroid and their exact componentwise sums.

    A task sends one row per cluster, however many vectors it reads.
    """
    k, dims = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = SortedCentroids(centroids)
        counts, sums = np.zeros(k, np.int64), np.zeros((k, dims), np.int64)
        for _, values in _matrices(batches, dims):
            number, _ = lists.nearest(values)
            order = np.argsort(number, kind="stable")
            found, first = np.unique(number[order], return_index=True)
            sums[found] += np.add.reduceat(values[order], first, axis=0)
            counts += np.bincount(number, minlength=k)
        used = np.flatnonzero(counts)
        yield pa.record_batch(
            [pa.array(used, pa.int32()), pa.array(counts[used]), pa.array(list(sums[used]), pa.list_(pa.int64()))],
            ["cluster", "n", "sums"],
        )

    parts = vectors.mapInArrow(add_up, "cluster int, n long, sums array<long>")
    total = [F.sum(F.col("sums")[d].cast("decimal(38,0)")) for d in range(dims)]
    rows = parts.groupBy("cluster").agg(F.sum("n").alias("n"), F.array(*total).alias("sums")).collect()
    return {r.cluster: (r.n, [int(s) for s in r.sums]) for r in rows}


def cluster_vectors(
    table: DataFrame, k: int = 8, rounds: int = 10, dims: int = 64, scale: int = 1024, seed: int = 3,
    id_col: str = "vec_id", vector_col: str = "embedding",
) -> tuple[DataFrame, DataFrame]:
    """Cluster the vectors; returns one row per vector, and one row per cluster that has any.

    The first table holds vec_id, cluster and distance (squared, to the final centroid), the second
    cluster, cluster_inertia (the sum of its distances), inertia (of all) and centroid.  Components
    become floor(scale * component).  Vectors of another length than dims, and those that are NULL
    or hold a NULL or non-finite component, are left out.  The k vectors whose ids have the smallest
    salted hashes are the first centroids; with fewer vectors there are fewer clusters.  Equal
    vectors, and rows that repeat an id or lack one, each count.  An empty table gives two empty ones.
    """
    spark = table.sparkSession
    ship_package(spark)
    folder = new_work_dir(spark, "clusters")
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = table.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    vectors = vectors.where((F.size("vector") == dims) & ~odd)
    vectors = stored(vectors.select("vec_id", F.transform("vector", lambda x: F.floor(x * scale).cast("int")).alias("vector")), f"{folder}/vectors")

    salted = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    first = vectors.orderBy(F.asc_nulls_last(salted), "vector").limit(k).collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(-1, dims)
    for _ in range(rounds if first else 0):
        moved = centroids.copy()
        for cluster, (n, sums) in _cluster_sums(vectors, centroids).items():
            moved[cluster] = [s // n for s in sums]
        if (moved == centroids).all():  # every later round would repeat this one
            break
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lists = SortedCentroids(centroids)
        for ids, values in _matrices(batches, dims):
            number, distance = lists.nearest(values)
            yield pa.record_batch([ids, pa.array(number, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"])

    assigned = stored(vectors.mapInArrow(assign, "vec_id long, cluster int, distance long"), f"{folder}/assigned")
    inertia = {r[0]: r[1] for r in assigned.groupBy("cluster").agg(F.sum("distance")).collect()}
    rows = [(c, own, sum(inertia.values()), centroids[c].tolist()) for c, own in inertia.items()]
    clusters = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return assigned, clusters
