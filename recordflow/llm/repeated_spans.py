"""Removal of passages that the corpus repeats: every byte inside a long string found twice.

Whether a string of the given length occurs elsewhere is decided where all its occurrences meet.
Each such string, or window, is sent by its anchor: the smallest hash of the shorter strings in
it.  Equal windows have equal anchors, and neighbouring windows mostly share theirs, so a run of
windows travels as one fragment, and at first only as hashes.

- A fragment that occurs twice is repeated as a whole.
- An anchor with a single fragment repeats nothing.
- Only fragments that share an anchor but differ are fetched as text.  They are compared together
  by expanding intervals on their Burrows-Wheeler transform (see suffix_intervals).

An anchor with more such text than one task should hold has its windows hashed one by one instead
and counted by Spark, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm.components import spread_join, stored
from recordflow.llm.native import carried
from recordflow.llm.piecewise_hash import _by_size
from recordflow.llm.shingle_sets import mixed
from recordflow.llm.suffix_intervals import repeated_starts
from recordflow.session import new_work_dir, ship_package

LENGTH = 200
ANCHOR_BYTES = 64
TASK_BYTES = 1 << 20
CROWDED_BYTES = 8 << 20
_BYTES = np.random.default_rng(5).integers(1, 1 << 63, 256, np.uint64)
_BASE = 0x5851F42D4C957F2D


def window_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """The hash of every string of width bytes, built up from strings of half the length."""
    out, done, size, start = None, 0, 1, _BYTES[data]
    while True:
        if width & size:
            if out is None:
                out = start
            else:
                n = len(start) - done
                out = out[:n] * np.uint64(pow(_BASE, size, 1 << 64)) + start[done : done + n]
            done += size
        if done == width:
            return mixed(out)
        start = start[:-size] * np.uint64(pow(_BASE, size, 1 << 64)) + start[size:]
        size *= 2


def sliding(values: np.ndarray, width: int, of: np.ufunc) -> np.ndarray:
    """The minimum or maximum of every width neighbouring values."""
    size = 1
    while size * 2 <= width:
        values = of(values[:-size], values[size:])
        size *= 2
    rest = width - size
    return of(values[: len(values) - rest], values[rest:]) if rest else values


def fragments(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: text number, anchor, content hash, start, size, loops.

    loops marks fragments that hold their anchor more than once, and so may repeat within.
    """
    short = min(ANCHOR_BYTES, length)
    per_window = length - short + 1
    sizes = np.array([len(t) for t in texts])
    data = np.frombuffer(b"".join(texts), np.uint8)
    if len(data) < length or not (sizes >= length).any():
        return (np.zeros(0, np.int64),) * 6
    ends = np.cumsum(sizes)
    grams = window_hashes(data, short)
    least = sliding(grams, per_window, np.minimum)
    owner = np.repeat(np.arange(len(texts)), sizes)[: len(least)]
    inside = np.arange(len(least)) + length <= ends[owner]
    first = inside.copy()
    first[1:] &= (least[1:] != least[:-1]) | (owner[1:] != owner[:-1])
    starts = np.flatnonzero(first)
    last = np.append(starts[1:], len(least)) - 1
    last = np.minimum(last, ends[owner[starts]] - length)
    # Which strings are anchors: those that are the smallest of some window they lie in.
    edge = np.zeros(per_window - 1, np.uint64)
    most = sliding(np.concatenate([edge, np.where(inside, least, 0), edge]), per_window, np.maximum)
    anchors = np.flatnonzero(grams == most)
    low = np.searchsorted(anchors, starts)
    high = np.searchsorted(anchors, last + per_window)
    found = np.zeros(len(starts), np.int64)
    for i in range(8):
        at = np.minimum(low + i, len(anchors) - 1)
        found += (low + i < high) & (grams[anchors[at]] == least[starts])
    loops = (found > 1) | (high - low > 8)
    stops = last + length
    powers = np.full(len(data) + 1, _BASE, np.uint64)
    powers[0] = 1
    powers = np.cumprod(powers, dtype=np.uint64)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTES[data] * powers[:-1], dtype=np.uint64)])
    # Shifted to one common power, so that equal strings agree wherever they stand.
    back = np.cumprod(np.r_[np.uint64(1), np.full(len(data), pow(_BASE, -1, 1 << 64), np.uint64)], dtype=np.uint64)
    content = mixed((sums[stops] - sums[starts]) * back[starts] + (stops - starts).astype(np.uint64))
    who = owner[starts]
    return who, least[starts].view(np.int64), content.view(np.int64), starts - (ends - sizes)[who], stops - starts, loops


def _fragment_rows(length: int):
    names = ["anchor", "content", "doc_id", "start", "size", "loops"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            raw = [t or b"" for t in batch.column(1).to_pylist()]
            for a, b in _by_size(raw):
                texts = raw[a:b]
                # Each text is a fragment too, so a copy that this task has met needs no others.
                whole = np.array([hash_of(t) for t in texts], np.int64)
                long = np.array([len(t) >= length for t in texts])
                new = [long[i] and not (h in seen or seen.add(h)) for i, h in enumerate(whole.tolist())]
                who, *found = fragments([t if n else b"" for t, n in zip(texts, new)], length)
                sizes = np.array([len(t) for t in texts])[long]
                none = np.zeros(len(sizes), np.int64)
                entire = [whole[long], none, ids[a:b][long], none, sizes, none]
                parts = [found[0], found[1], ids[a:b][who], *found[2:]]
                columns = [np.concatenate([x, y]).astype(np.int64) for x, y in zip(entire, parts)]
                yield pa.record_batch([*map(pa.array, columns[:5]), pa.array(columns[5].astype(bool))], names)

    return rows


def hash_of(text: bytes) -> int:
    import hashlib

    return int.from_bytes(hashlib.blake2b(text, digest_size=8).digest(), "little", signed=True)


def _compare(length: int):
    """Rows (anchor, doc_id, start, text) sorted by anchor become the repeated spans in them."""

    def spans(held: list[tuple]) -> pa.RecordBatch:
        rows = []
        for (_, doc, start, _), found in zip(held, repeated_starts([h[3] for h in held], length)):
            if len(found):
                cut = np.flatnonzero(np.diff(found) > 1)
                for a, b in zip(found[np.r_[0, cut + 1]].tolist(), found[np.r_[cut, len(found) - 1]].tolist()):
                    rows.append((doc, start + a, b - a + length))
        columns = list(zip(*rows)) or [()] * 3
        return pa.record_batch([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "size"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= TASK_BYTES and row[0] != held[-1][0]:
                    yield spans(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[3])
        if held:
            yield spans(held)

    return run


def _window_rows(length: int):
    """Rows (anchor, doc_id, start, text) become one row per window with its hash."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, doc, start, text in zip(*(c.to_pylist() for c in batch.columns)):
                hashes = window_hashes(np.frombuffer(text, np.uint8), length).view(np.int64)
                n = len(hashes)
                columns = [hashes, np.full(n, doc), start + np.arange(n), np.full(n, length)]
                yield pa.record_batch([*map(pa.array, columns)], ["content", "doc_id", "start", "size"])

    return run


def repeated_spans(docs: DataFrame, folder: str, length: int = LENGTH) -> DataFrame:
    """Spans (doc_id, start, size) in bytes that together are all that the corpus repeats."""
    rows = docs.select("doc_id", F.encode("text", "utf-8").alias("text"))
    found = rows.mapInArrow(
        _fragment_rows(length), "anchor long, content long, doc_id long, start long, size long, loops boolean"
    )
    same = Window.partitionBy("anchor").orderBy("content")
    sides = found.withColumns({"before": F.lag("content").over(same), "after": F.lead("content").over(same)})
    shared = stored(
        sides.where("before is not null or after is not null or loops").select(
            "anchor", "doc_id", "start", "size", "loops",
            F.coalesce(F.expr("content = before or content = after"), F.lit(False)).alias("twice"),
            F.coalesce(F.expr("content != before"), F.lit(True)).alias("first"),
        ),
        f"{folder}/shared",
    )
    differing = shared.where("first").groupBy("anchor").agg(
        F.count("*").alias("n"), F.sum("size").alias("bytes"), F.max("loops").alias("loops")
    ).where("n > 1 or loops").select("anchor", "n", (F.col("bytes") > CROWDED_BYTES).alias("crowded"))
    differing = stored(differing, f"{folder}/differing")
    once = shared.where("first").select("anchor", "doc_id", "start", "size")
    wanted = spread_join(once, differing, ["anchor"], "doc_id").groupBy("doc_id").agg(
        F.collect_list(F.struct("anchor", "crowded", "start", "size")).alias("parts")
    )
    cut = F.transform(
        "parts",
        lambda p: F.struct(
            p["crowded"].alias("crowded"), p["anchor"].alias("anchor"), p["start"].alias("start"),
            F.substring(F.col("text"), p["start"].cast("int") + 1, p["size"].cast("int")).alias("text"),
        ),
    )
    texts = stored(
        rows.dropDuplicates(["doc_id"]).join(wanted, "doc_id").select("doc_id", F.explode(cut).alias("part"))
        .select("part.crowded", "part.anchor", "doc_id", "part.start", "part.text"),
        f"{folder}/texts",
    )
    columns, spans = ["anchor", "doc_id", "start", "text"], "doc_id long, start long, size long"
    compared = (
        texts.where("not crowded").select(columns).repartition("anchor").sortWithinPartitions("anchor")
        .mapInArrow(_compare(length), spans)
    )
    windows = texts.where("crowded").select(columns).mapInArrow(_window_rows(length), "content long, " + spans)
    windows = stored(windows, f"{folder}/windows")
    alike = stored(windows.groupBy("content").agg(F.count("*").alias("n")).where("n > 1"), f"{folder}/alike")
    counted = spread_join(windows, alike, ["content"], "start").select("doc_id", "start", "size")
    whole = shared.where("twice").select("doc_id", "start", "size")
    return whole.unionAll(compared).unionAll(counted)


def _keeper(as_text: bool):
    run = pa.struct([("start", pa.int64()), ("size", pa.int64())])
    types = [pa.int64(), pa.list_(run), pa.string() if as_text else pa.binary()]

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows (doc_id, carried, text, spans) become (doc_id, carried, n_bytes, removed, kept)."""
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
                runs, kept, at = [], [], 0
                for span in sorted(spans or [], key=lambda s: s["start"]):
                    start, end = span["start"], span["start"] + span["size"]
                    if runs and start <= runs[-1][1]:
                        runs[-1][1] = max(end, runs[-1][1])
                    else:
                        runs.append([start, end])
                for start, end in runs:
                    kept.append(text[at:start])
                    at = end
                left = b"".join([*kept, text[at:]])
                removed = [{"start": a, "size": b - a} for a, b in runs]
                rows.append((len(text), removed, left.decode("utf-8", "ignore") if as_text else left))
            columns = list(zip(*rows)) or [()] * 3
            made = [pa.array(c, t) for c, t in zip(columns, types)]
            yield pa.record_batch([*batch.columns[:2], *made], ["doc_id", "carried", "n_bytes", "removed", "kept"])

    return keep


def remove_repeated(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH,
    as_text: bool = False, carry: Sequence[str] = (),
) -> DataFrame:
    """One row per input row: doc_id, n_bytes, removed (maximal runs of bytes) and kept (bytes).

    A byte goes when a string of length bytes around it also starts anywhere else, in the same
    text or another; all occurrences go, the first included.  A NULL text is empty.  Rows that
    share an id must share their text, and then count as copies of it.  A row without an id is
    left as it is and compared with nothing.  as_text gives kept as a string, without characters
    of which only a part is left.  Columns named in carry come along in the struct carried; others
    are not read.
    """
    spark = docs.sparkSession
    ship_package(spark)
    folder = new_work_dir(spark, "repeated")
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"), carried(carry))
    spans = repeated_spans(rows.where("doc_id is not null"), folder, length)
    by_doc = stored(
        spans.distinct().groupBy("doc_id").agg(F.collect_list(F.struct("start", "size")).alias("spans")),
        f"{folder}/spans",
    )
    joined = rows.join(by_doc, "doc_id", "left").select("doc_id", "carried", F.encode("text", "utf-8"), "spans")
    kept = F.lit("") if as_text else F.lit(b"")
    runs = F.lit(None).cast("array<struct<start:long,size:long>>")
    schema = joined.select("doc_id", "carried", F.lit(0).cast("long").alias("n_bytes"), runs.alias("removed"), kept.alias("kept")).schema
    found = joined.mapInArrow(_keeper(as_text), schema)
    return found if carry else found.drop("carried")
