"""Exact Jaccard self-join of documents on word shingles, by partitioning the universe.

Hashing deals the universe of shingles into segments.  Two similar sets differ in few shingles,
so with more segments than differences some segment holds the same subset in both.  How many
segments there are depends on the size band, since larger sets may differ in more shingles.  A
set is keyed in its own band and in the lower bands that partners of its size can lie in.

Subsets of no or one shingle are equal in many unrelated sets, so they make no keys.  A band has
some segments to spare for them.  A set with more such segments than that also keys the
one-deletion neighbourhood of some larger subsets: then a pair that shares no larger subset has
two differences in each of those, too many to be similar.  How many spare segments a band has
is what makes the expected number of keys smallest.

Documents with equal keys are candidates.  Instead of all pairs of such a group, each member is
compared with a pivot; members that are linked by then need no comparison, and the others go on
with further pivots.  Every pair that could join two groups is thus counted exactly.
"""

from __future__ import annotations

import hashlib
import itertools
import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm.components import connected, sized, stored
from recordflow.llm.piecewise_hash import _by_size
from recordflow.llm.shingle_sets import mixed, shingle_sets
from recordflow.session import new_work_dir, ship_package

PERCENT = 80
BROADCAST_IDS = 2_000_000  # 16 MB
LARGE_RUN = 1 << 20


@lru_cache(maxsize=None)
def band_edges() -> np.ndarray:
    """The smallest set size of every band; sizes in a band differ by a quarter at most."""
    edges = [1]
    while edges[-1] < 1 << 40:
        edges.append(edges[-1] * 5 // 4 + 1)
    return np.array(edges)


@lru_cache(maxsize=None)
def band_plan(band: int, percent: int = PERCENT) -> tuple[int, int, int]:
    """(segments, spare segments, size up to which a subset makes no key) for a band."""
    low, high = int(band_edges()[band]), int(band_edges()[band + 1]) - 1
    differences = (high + high * 100 // percent) * (100 - percent) // (100 + percent)
    small = 1 if high >= 16 else 0
    if not differences:
        return 1, 0, 0

    def keys(spare: int) -> float:
        m = differences + 1 + spare
        mean = (low + high) / 2 / m
        p = math.exp(-mean) * (1 + mean * small)
        short, spread = m * p - spare, math.sqrt(m * p * (1 - p)) + 1e-9
        z = short / spread
        lacking = short * 0.5 * (1 + math.erf(z / math.sqrt(2))) + spread * math.exp(-z * z / 2) / math.sqrt(2 * math.pi)
        return m * (1 - p) + lacking * (mean + 2)

    # The cost falls, then rises with the number of spare segments.
    spare, step = 0, max(1, differences // 16)
    while keys(spare + step) < keys(spare):
        spare += step
    return differences + 1 + spare, spare, small


def _keys_in_band(values: np.ndarray, owner: np.ndarray, band: int, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and their owners, for sets given as sorted values with the number of their set."""
    m, spare, small = band_plan(band, percent)
    segment = ((values >> np.uint64(32)) * np.uint64(m) >> np.uint64(32)).astype(np.int64)
    first = np.ones(len(values), bool)
    first[1:] = (segment[1:] != segment[:-1]) | (owner[1:] != owner[:-1])
    starts = np.flatnonzero(first)
    sizes = np.diff(np.append(starts, len(values)))
    parts = mixed(values ^ np.uint64(0xD1B54A32D192ED03))
    sums = np.add.reduceat(parts, starts)
    owners, tags = owner[starts], mixed((np.uint64(band) << np.uint64(40)) + segment[starts].astype(np.uint64))
    keyed = sizes > small
    # Sets with more small subsets than the band has to spare also key neighbourhoods.
    n = int(owner[-1]) + 1
    lacking = m - np.bincount(owners[keyed], minlength=n) - spare
    rich = sizes >= small + 2
    rank = np.cumsum(rich)
    before = np.concatenate([[0], rank])[np.searchsorted(owners, np.arange(n))]
    near = rich & (rank - before[owners] <= lacking[owners])
    at = np.repeat(np.arange(len(starts)), sizes)
    chosen = near[at]
    keys = [sums[keyed] + tags[keyed], (sums[at] - parts + tags[at])[chosen]]
    whose = [owners[keyed], owners[at][chosen]]
    # Where even all neighbourhoods are too few, the small subsets are keys too, empty ones included.
    poor = np.bincount(owners[rich], minlength=n) < lacking
    present = np.bincount(owner, minlength=n) > 0
    for i in np.flatnonzero(poor & present).tolist():
        mine = (owners == i) & ~keyed
        empty = np.setdiff1d(np.arange(m), segment[starts[owners == i]]).astype(np.uint64)
        keys += [sums[mine] + tags[mine], mixed((np.uint64(band) << np.uint64(40)) + empty)]
        whose += [owners[mine], np.full(len(empty), i)]
    return mixed(np.concatenate(keys)), np.concatenate(whose)


def set_keys(values: np.ndarray, bounds: np.ndarray, percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """The keys of sets and the number of the set each belongs to.

    Any two sets whose similarity reaches percent have a key in common.
    """
    sizes = np.diff(bounds)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    own = np.searchsorted(band_edges(), sizes, side="right") - 1
    lowest = np.searchsorted(band_edges(), -(-sizes * percent // 100), side="right") - 1
    keys, whose = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for band in range(int(lowest.min(initial=0)), int(own.max(initial=-1)) + 1):
        mine = ((lowest <= band) & (band <= own) & (sizes > 0))[owner]
        if mine.any():
            k, w = _keys_in_band(values[mine], owner[mine], band, percent)
            keys.append(k)
            whose.append(w)
    return np.concatenate(keys), np.concatenate(whose)


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, np.ndarray, np.ndarray]]:
    for batch in batches:
        ids, texts = (c.to_pylist() for c in batch.columns)
        raw = [(t or "").encode() for t in texts]
        for a, b in _by_size(raw):
            yield ids[a:b], *shingle_sets(raw[a:b])


def _digest(values: np.ndarray) -> bytes | None:
    return hashlib.blake2b(values.tobytes(), digest_size=16).digest() if len(values) else None


def measure_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (doc_id, text) become (doc_id, n_shingles, digest of the set)."""
    for ids, values, bounds in _sets(batches):
        digests = [_digest(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        yield pa.record_batch(
            [pa.array(ids, pa.int64()), pa.array(np.diff(bounds)), pa.array(digests, pa.binary())],
            ["doc_id", "n_shingles", "digest"],
        )


def key_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (doc_id, text) become keys; a set already keyed by this task is left out."""
    seen: set[bytes] = set()
    for ids, values, bounds in _sets(batches):
        digests = [_digest(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
        new = []
        for d in digests:
            new.append(d is not None and d not in seen)
            seen.add(d)
        if len(seen) > LARGE_RUN:
            seen = set()
        sizes = np.diff(bounds) * np.array(new)
        keys, whose = set_keys(values[np.repeat(new, np.diff(bounds))], np.concatenate([[0], np.cumsum(sizes)]))
        yield pa.record_batch([pa.array(keys.view(np.int64)), pa.array(np.array(ids, np.int64)[whose])], ["key", "doc_id"])


def list_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (doc_id, text) become (doc_id, shingles)."""
    for ids, values, bounds in _sets(batches):
        lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(values.view(np.int64)))
        yield pa.record_batch([pa.array(ids, pa.int64()), lists], ["doc_id", "shingles"])


def find_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by key become the groups of documents with a key in common.

    Similar documents share many keys, so a task gives each group of the same members once.  A
    group too large to hold is named after its key and passed on as it comes.
    """
    seen: set[int] = set()
    giant = None
    keys, nodes = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def runs(keys: np.ndarray, nodes: np.ndarray) -> pa.RecordBatch:
        first = np.ones(len(keys), bool)
        first[1:] = keys[1:] != keys[:-1]
        starts = np.flatnonzero(first)
        sizes = np.diff(np.append(starts, len(keys)))
        members = np.repeat(sizes > 1, sizes)
        nodes, sizes = nodes[members], sizes[sizes > 1]
        starts = np.cumsum(sizes) - sizes
        names = np.add.reduceat(mixed(nodes.view(np.uint64)), starts).view(np.int64) if len(nodes) else nodes
        _, once = np.unique(names, return_index=True)
        fresh = np.zeros(len(names), bool)
        fresh[[i for i in once.tolist() if int(names[i]) not in seen]] = True
        if len(seen) > LARGE_RUN:
            seen.clear()
        seen.update(names[fresh].tolist())
        take = np.repeat(fresh, sizes)
        return pa.record_batch([pa.array(np.repeat(names, sizes)[take]), pa.array(nodes[take])], ["run", "doc_id"])

    for batch in batches:
        keys = np.concatenate([keys, batch.column(0).to_numpy()])
        nodes = np.concatenate([nodes, batch.column(1).to_numpy()])
        if giant is not None:
            rest = int(np.searchsorted(keys, giant, side="right"))
            yield pa.record_batch([pa.array(keys[:rest]), pa.array(nodes[:rest])], ["run", "doc_id"])
            keys, nodes = keys[rest:], nodes[rest:]
            giant = None if len(keys) else giant
        last = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
        if last:
            yield runs(keys[:last], nodes[:last])
            keys, nodes = keys[last:], nodes[last:]
        if len(keys) > LARGE_RUN:
            giant = keys[0]
            yield pa.record_batch([pa.array(keys), pa.array(nodes)], ["run", "doc_id"])
            keys, nodes = keys[:0], nodes[:0]
    if len(keys):
        yield runs(keys, nodes)


def _sets_of(ids: DataFrame, docs: DataFrame, folder: str) -> DataFrame:
    """The shingle sets of the documents with these ids (column doc_id)."""
    ids = stored(ids.distinct(), f"{folder}/ids")
    sets = docs.join(sized(ids, BROADCAST_IDS), "doc_id", "left_semi").mapInArrow(list_sets, "doc_id long, shingles array<long>")
    return stored(sets, f"{folder}/sets")


def _common_shingles(nodes: DataFrame, docs: DataFrame, folder: str) -> DataFrame:
    """Per node its set size and how many of its shingles any other of the nodes has too."""
    sets = _sets_of(nodes.select(F.col("node").alias("doc_id")), docs, folder)
    own = (
        sets.select("doc_id", F.explode("shingles").alias("shingle")).groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last")).where("doc_id = last")
        .groupBy("doc_id").agg(F.count("*").alias("own"))
    )
    sizes = sets.groupBy("doc_id").agg(F.max(F.size("shingles")).alias("size"))
    return sizes.join(own, "doc_id", "left").select(
        F.col("doc_id").alias("node"), "size", (F.col("size") - F.coalesce("own", F.lit(0))).alias("common")
    )


def _similar(pairs: DataFrame, docs: DataFrame, folder: str, percent: int) -> DataFrame:
    """Of the pairs (a, b), those whose sets are similar, counted exactly."""
    pairs = stored(pairs, f"{folder}/pairs")
    sets = _sets_of(pairs.select("a").union(pairs.select("b")).toDF("doc_id"), docs, folder)
    side = lambda name: sets.select(F.col("doc_id").alias(name), F.col("shingles").alias(f"set_{name}"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    counted = pairs.join(side("a"), "a").join(side("b"), "b").select(
        "a", "b", shared.alias("shared"), (F.size("set_a") + F.size("set_b")).alias("sizes")
    )
    return counted.where(100 * F.col("shared") >= percent * (F.col("sizes") - F.col("shared"))).select("a", "b")


def _link_runs(runs: DataFrame, docs: DataFrame, folder: str, percent: int) -> DataFrame:
    """The components (node, component) of the links between members of the same run.

    From the second step on, members are weighed by the shingles that others still in question
    have too.  Only those can be shared, so members with too few of them for any partner in the
    run leave it, and members with fewest of their own, the most central ones, are pivots first.
    Large runs with the same most central member have most others in common too.  They become one
    run, which keeps every pair of theirs but gives it once.
    """
    label = runs.sparkSession.createDataFrame([], "node long, component long")
    tested, links = None, None
    for step in itertools.count():
        at, n_pivots = f"{folder}/step-{step}", 8**step
        labelled = runs.join(label, "node", "left").select("run", "node", F.coalesce("component", "node").alias("part"))
        apart = labelled.groupBy("run").agg(F.min("part").alias("low"), F.max("part").alias("high")).where("low < high")
        members = labelled.join(apart.select("run"), "run")
        if step:
            members = stored(members, f"{at}/members")
            weights = stored(_common_shingles(members.select("node"), docs, f"{at}/weights"), f"{at}/weighed")
            members = members.join(weights, "node")
            central = F.min_by("node", F.struct(F.col("size") - F.col("common"), F.xxhash64("node"), "node"))
            about = members.groupBy("run").agg(
                F.min("size").alias("smallest"), F.count("*").alias("n"), central.alias("central")
            )
            merged = F.when(F.col("n") > n_pivots, F.xxhash64("central")).otherwise(F.col("run"))
            members = members.join(about, "run").where(
                (100 + percent) * F.col("common") >= percent * (F.col("size") + F.col("smallest"))
            ).select(merged.alias("run"), "node", "part", "size", "common").distinct()
        else:
            members = members.withColumns({"size": F.lit(0), "common": F.lit(0)})
        # The same pivots in every run they are in, so that runs with like members give the same pairs.
        order = Window.partitionBy("run").orderBy(F.col("size") - F.col("common"), F.xxhash64("node"), "node")
        ranked = stored(members.withColumn("rank", F.row_number().over(order)), f"{at}/ranked")
        if ranked.isEmpty():
            return label
        pivots = ranked.where(F.col("rank") <= n_pivots).select("run", *[F.col(c).alias(f"pivot_{c}") for c in ("node", "part", "rank", "size", "common")])
        enough = (100 + percent) * F.least("common", "pivot_common") >= percent * (F.col("size") + F.col("pivot_size"))
        pairs = (
            ranked.join(pivots, "run").where("part != pivot_part and rank > pivot_rank").where(enough)
            .select(F.least("node", "pivot_node").alias("a"), F.greatest("node", "pivot_node").alias("b")).distinct()
        )
        if tested is not None:
            pairs = pairs.join(tested, ["a", "b"], "left_anti")
        new = stored(_similar(pairs, docs, at, percent), f"{at}/links")
        done = runs.sparkSession.read.parquet(f"{at}/pairs")
        tested = done if tested is None else tested.unionAll(done)
        links = new if links is None else links.unionAll(new)
        if not new.isEmpty():
            label = connected(links, f"{at}/components")
        # A pivot has been compared with all its run, so it needs no further place there.
        runs = ranked.where(F.col("rank") > n_pivots).select("run", "node")


def link_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles and component_id, the smallest id it is linked to.

    Two documents are linked when the intersection of their shingle sets is at least percent of
    the union.  A document without words, or with a NULL text, has no shingles and is linked with
    nothing.  Rows that share an id are one node, linked wherever any of their texts is.  A row
    without an id keeps its place, without a component.  Other columns are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = new_work_dir(spark, "similar")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    known = rows.where("doc_id is not null")
    sets = stored(rows.mapInArrow(measure_sets, "doc_id long, n_shingles long, digest binary"), f"{folder}/measured")
    equal = sets.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("class_id"), F.count("*").alias("n"))
    repeated = stored(equal.where("n > 1").select("digest", "class_id"), f"{folder}/equal")
    classes = sets.join(repeated, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("class_id")
    )
    classes = stored(classes, f"{folder}/classes")
    keyed = known.mapInArrow(key_sets, "key long, doc_id long").repartition("key").sortWithinPartitions("key", "doc_id")
    found = keyed.mapInArrow(find_runs, "run long, doc_id long").distinct()
    runs = found.join(classes.select("doc_id", "class_id"), "doc_id").select("run", F.col("class_id").alias("node")).distinct()
    runs = stored(runs, f"{folder}/runs")
    label = _link_runs(runs, known, folder, percent)
    joined = classes.join(label, F.col("class_id") == F.col("node"), "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "class_id"))
    return joined.select("doc_id", "n_shingles", component.alias("component_id"))
