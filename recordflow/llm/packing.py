"""Best-fit-decreasing packing of documents into token sequences of a fixed length.

Documents are encoded and cut where they are; only the number of pieces of each length goes to
the driver, at most one row per length.  There, best-fit decreasing runs over those numbers:
pieces of equal length are alike, so a whole run of them is placed at once.  A segment tree over
the remaining capacities finds the tightest open sequence.  The plan says which ranks of a length
go to which sequences, and every piece looks its place up by its rank.  The result is the same
as packing all pieces one by one on one machine.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm.word_encoder import default_tokenizer, encoder_for, small_batches
from recordflow.session import new_work_dir, ship_package

CAPACITY = 2048
END_ID = 0


class CapacityTree:
    """A segment tree over remaining capacities: which is the smallest one in use that fits?"""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.used = [False] * (2 * self.leaves)

    def mark(self, capacity: int, used: bool) -> None:
        at = capacity + self.leaves
        self.used[at] = used
        while at > 1:
            at //= 2
            self.used[at] = self.used[2 * at] or self.used[2 * at + 1]

    def tightest(self, length: int) -> int | None:
        """The smallest capacity in use that is at least length."""
        at = length + self.leaves
        while not self.used[at]:
            while at & 1:  # a right child: what lies further right hangs under a parent
                at //= 2
            if at == 0:
                return None
            at += 1
        while at < self.leaves:
            at = 2 * at if self.used[2 * at] else 2 * at + 1
        return at - self.leaves


def plan_sequences(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Best-fit decreasing over counts[length] pieces.

    Each row of the plan places a run of equal pieces: (length, first rank, first sequence,
    pieces per sequence, offset of the first piece in each).
    """
    tree, open_runs, plan, next_sequence = CapacityTree(capacity), {}, [], 0

    def put(room: int, first: int, n: int) -> None:
        if n and room:
            open_runs.setdefault(room, []).append((first, n))
            tree.mark(room, True)

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            room = tree.tightest(length)
            if room is None:
                n = -(-left // (capacity // length))
                put(capacity, next_sequence, n)
                next_sequence += n
                continue
            first, n = open_runs[room].pop()
            if not open_runs[room]:
                tree.mark(room, False)
            each = room // length
            full = min(n, left // each)
            if full:
                plan.append((length, rank, first, each, capacity - room))
                put(room - each * length, first, full)
                rank, left = rank + full * each, left - full * each
            if full < n and 0 < left < each:
                plan.append((length, rank, first + full, each, capacity - room))
                put(room - left * length, first + full, 1)
                full, left = full + 1, 0
            put(room, first + full, n - full)
    return np.array(plan, np.int64).reshape(-1, 5)


def cut_documents(
    docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID,
    id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False,
) -> DataFrame:
    """The pieces of every document: at most capacity ids each, the end id included.

    task and task_rank number the pieces of one length within the task that made them.
    with_ids adds the ids themselves.
    """
    ship_package(docs.sparkSession)
    fields = [
        ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
        ("ids_crc32", pa.int64()), ("task", pa.int32()), ("task_rank", pa.int64()),
    ] + [("ids", pa.list_(pa.int32()))] * with_ids
    schema = pa.schema(fields)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, seen, task = encoder_for(tokenizer), {}, TaskContext.get().partitionId()
        for batch in small_batches(batches):
            ids, bounds = encoder.encode(batch.column(1))
            rows, wholes = [], []
            for doc, a, b in zip(batch.column(0).to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                whole = np.append(ids[a:b], np.uint32(end_id)).astype("<u4")
                if with_ids:
                    wholes.append(whole)
                for piece, start in enumerate(range(0, len(whole), capacity)):
                    own = whole[start : start + capacity]
                    rank = seen[len(own)] = seen.get(len(own), -1) + 1
                    rows.append((doc, piece, start, len(own), zlib.crc32(own.tobytes()), task, rank))
            columns = list(zip(*rows, strict=True)) or [()] * 7
            arrays = [pa.array(c, f.type) for c, f in zip(columns, list(schema)[:7], strict=True)]
            if with_ids:
                ends = np.cumsum([0, *columns[3]], dtype=np.int32)
                values = np.concatenate(wholes or [np.empty(0, "<u4")]).view(np.int32)
                arrays.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(values)))
            yield pa.record_batch(arrays, schema=schema)

    ddl = "doc_id long, piece int, start long, length long, ids_crc32 long, task int, task_rank long"
    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(
        cut, ddl + ", ids array<int>" * with_ids
    )


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add sequence_id and offset to a stored table of pieces made by cut_documents."""
    per_task = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
    # One row per length: at most as many as a sequence has places.
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_sequences(counts, capacity)
    # Lengths and ranks in one sortable number, so that a binary search finds a piece's run.
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    keys = plan[:, 0] << 48 | plan[:, 1]
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = per_task.select("length", "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first_rank"))
    ranked = pieces.join(firsts, ["length", "task"]).withColumn("rank", F.col("first_rank") + F.col("task_rank"))
    kept = [c for c in pieces.columns if c not in ("task", "task_rank")]
    out = ranked.select(*kept, F.col("rank").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("sequence_id").to_numpy()
            run = plan[np.searchsorted(keys, length << 48 | rank, side="right") - 1] if len(rank) else plan[:0]
            nth = rank - run[:, 1]
            batch = batch.set_column(batch.num_columns - 2, "sequence_id", pa.array(run[:, 2] + nth // run[:, 3]))
            yield batch.set_column(batch.num_columns - 1, "offset", pa.array(run[:, 4] + nth % run[:, 3] * length))

    return out.mapInArrow(place, out.schema)


def pack_documents(
    docs: DataFrame, tokenizer: str | None = None, capacity: int = CAPACITY, end_id: int = END_ID,
    id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False,
) -> DataFrame:
    """Pack every document into sequences of at most capacity ids; one row per piece.

    A NULL or empty text is the end id alone.  Repeated rows and repeated or NULL ids are packed
    as documents of their own.  An empty table gives no rows.  Other columns are not read.
    """
    spark = docs.sparkSession
    tokenizer = tokenizer or default_tokenizer("word_bpe_49k.json")
    path = f"{new_work_dir(spark, 'packing')}/pieces"
    # Written once, so that ranks stay the same if a lost task runs again.
    cut_documents(docs, tokenizer, capacity, end_id, id_col, text_col, with_ids).write.parquet(path)
    return pack_pieces(spark.read.parquet(path), capacity)
