"""Nearest neighbours by inner product, found with randomly rotated one-bit codes.

A fixed random rotation turns every vector into more dimensions, and only the signs are kept, packed
into bits.  With two correction scalars per vector the signs give an estimate of its inner product
with any query, and a bound on the error that few estimates break.  Only vectors whose
estimate plus bound reaches the k-th best exact product found so far are compared exactly.

Candidates and queries are cut into blocks of bounded size.  Each pair of blocks is searched by
one task, which returns at most k rows per query; these are then merged per query.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm.components import stored
from recordflow.session import new_work_dir, ship_package

BITS = 256
# How many standard deviations the error bound holds: 1.9 misses about 3 % of the borderline cases.
CONFIDENCE = 1.9
CANDIDATES_PER_BLOCK = 1 << 16
QUERIES_PER_BLOCK = 1 << 15
# Estimates held at a time while a pair of blocks is searched.
ESTIMATES = 1 << 22

FOUND_SCHEMA = "query_id long, vec_id long, score double"


@functools.lru_cache(maxsize=4)
def rotation(dims: int, bits: int) -> np.ndarray:
    """Random orthonormal directions that take dims dimensions to at least bits, the same everywhere."""
    normal = np.random.default_rng(dims).standard_normal((max(bits, dims), dims))
    return np.linalg.qr(normal)[0].astype(np.float32)


def encode(vectors: np.ndarray, bits: int = BITS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs of the rotated unit vectors, and the scalars that turn sign sums into estimates.

    The second scalar is the standard deviation of the estimate for a query of length 1.
    """
    length = np.linalg.norm(vectors, axis=1)
    turned = (vectors / length[:, None]).astype(np.float32) @ rotation(vectors.shape[1], bits).T
    n = turned.shape[1]
    fit = np.abs(turned).sum(axis=1, dtype=np.float64) / np.sqrt(n)  # inner product with the sign vector
    error = np.sqrt(np.maximum(1 - fit**2, 0) / max(n - 1, 1)) / fit
    return np.packbits(turned > 0, axis=1), length / fit / np.sqrt(n), length * error


def _without_extra_copies(ids: np.ndarray, vectors: np.ndarray, k: int) -> np.ndarray:
    """Rows to search: of equal vectors only the k + 1 with the smallest ids can be among the k nearest."""
    order = np.argsort(ids, kind="stable")
    rows = np.ascontiguousarray(vectors[order]).view(np.dtype((np.void, vectors.itemsize * vectors.shape[1]))).ravel()
    _, group = np.unique(rows, return_inverse=True)
    by_group = np.argsort(group, kind="stable")
    starts = np.flatnonzero(np.diff(group[by_group], prepend=-1))
    rank = np.arange(len(ids)) - np.repeat(starts, np.diff(np.append(starts, len(ids))))
    return order[by_group[rank <= k]]


def search_block(
    query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int,
    bits: int = BITS, confidence: float = CONFIDENCE,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each query the k vectors of another id with the largest inner products, as (query row, vector row, score)."""
    codes, scale, error = encode(vectors, bits)
    unit = max(float(scale.max()), 1e-300)  # keeps the estimates within single precision
    signs = np.unpackbits(codes, axis=1, count=rotation(vectors.shape[1], bits).shape[0]).astype(np.float32) * 2 - 1
    upper = np.concatenate([signs * (scale / unit)[:, None], (confidence * error / unit)[:, None]], axis=1, dtype=np.float32)
    lengths = np.linalg.norm(queries, axis=1)
    turned = (queries / lengths[:, None]).astype(np.float32) @ rotation(queries.shape[1], bits).T
    turned = np.concatenate([turned, np.ones((len(queries), 1), np.float32)], axis=1)
    found = []
    at_once = max(1, ESTIMATES // len(ids))
    for start in range(0, len(queries), at_once):
        part = slice(start, start + at_once)
        bound = turned[part] @ upper.T
        bound[query_ids[part, None] == ids] = -np.inf
        q = np.arange(len(bound))[:, None]
        if len(ids) > k:  # exact products of the most promising vectors give the mark to reach
            likely = np.argpartition(bound, len(ids) - k, axis=1)[:, -k:]
            exact = np.einsum("qkd,qd->qk", vectors[likely], queries[part])
            exact[bound[q, likely] == -np.inf] = -np.inf
            mark = exact.min(axis=1) / lengths[part] / unit
            rows, near = np.nonzero(bound >= (mark - 1e-6 * np.abs(mark))[:, None])
        else:
            rows, near = np.nonzero(bound > -np.inf)
        keep = bound[rows, near] > -np.inf
        rows, near = rows[keep], near[keep]
        score = np.concatenate([
            np.einsum("pd,pd->p", vectors[near[i : i + 65536]], queries[part][rows[i : i + 65536]])
            for i in range(0, len(rows), 65536)
        ] or [np.empty(0)])
        order = np.lexsort((ids[near], -score, rows))
        rows, near, score = rows[order], near[order], score[order]
        first = np.searchsorted(rows, rows)
        best = np.arange(len(rows)) - first < k
        found.append((rows[best] + start, near[best], score[best]))
    return tuple(np.concatenate(parts) for parts in zip(*found, strict=True))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def nearest_vectors(
    table: DataFrame, k: int = 20, every: int = 20, id_col: str = "vec_id", vector_col: str = "embedding",
    bits: int = BITS, confidence: float = CONFIDENCE,
) -> DataFrame:
    """For each vector whose id is divisible by every, the k others found with the largest inner products.

    Returns query_id, rank (from 1), vec_id and score, the product of the original vectors in double
    precision; ties go to the smaller id, and with fewer candidates all are returned.  Vectors that
    are NULL, zero or hold a NULL or non-finite component take no part, nor do rows without an id.
    Vectors are compared with those of their own length.  Rows that repeat an id are a candidate
    each, but never for their own id, and are asked for once, with the smallest of their vectors.
    """
    spark = table.sparkSession
    ship_package(spark)
    folder = new_work_dir(spark, "neighbours")
    vectors = table.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = stored(vectors.where(~odd & F.exists("vector", lambda x: x != 0) & F.col("vec_id").isNotNull()), f"{folder}/vectors")
    asked = vectors.where(F.col("vec_id") % every == 0).groupBy("vec_id", F.size("vector").alias("dims")).agg(F.min("vector").alias("vector"))

    n = vectors.count()
    slots = spark.sparkContext.defaultParallelism
    candidate_blocks = max(-(-n // CANDIDATES_PER_BLOCK), slots)
    query_blocks = -(-max(n, 1) // (every * QUERIES_PER_BLOCK))
    own = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    all_ = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    block = ["dims", "candidate_block", "query_block"]
    left = vectors.select(
        "vec_id", "vector", F.size("vector").alias("dims"), own(candidate_blocks).alias("candidate_block"), all_(query_blocks).alias("query_block")
    )
    right = asked.select("vec_id", "vector", "dims", all_(candidate_blocks).alias("candidate_block"), own(query_blocks).alias("query_block"))

    def search(candidates: pa.Table, queries: pa.Table) -> pa.Table:
        if not len(candidates) or not len(queries):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())})
        ids, matrix = candidates["vec_id"].to_numpy(), _matrix(candidates["vector"])
        rows = _without_extra_copies(ids, matrix, k)
        ids, query_ids = ids[rows], queries["vec_id"].to_numpy()
        row, near, score = search_block(query_ids, _matrix(queries["vector"]), ids, matrix[rows], k, bits, confidence)
        return pa.table({"query_id": query_ids[row], "vec_id": ids[near], "score": score})

    found = left.groupBy(*block).cogroup(right.groupBy(*block)).applyInArrow(search, FOUND_SCHEMA)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")
