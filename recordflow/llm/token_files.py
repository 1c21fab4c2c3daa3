"""Token ids in Arrow files of equal-length sequences, and reading them back.

Documents are put in ascending order of their id and written as shards, one per task.  A shard
holds the ids of its documents one after the other, cut into sequences of equal length.  Its
record batches have two fixed-size-list columns, ``ids`` and ``mask``, so that a reader can map
the file and take any sequence without copying.  The mask is false only behind the last id of a
shard.  Beside each shard lies a small index file with every document's place in it.

A task that runs again writes files under a new name, and only the names that the finished job
returned count.  So lost executors neither damage nor double a shard.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.llm.word_encoder import default_tokenizer, encoder_for, small_batches
from recordflow.session import new_work_dir, ship_package

SEQUENCE = 2048
END_ID = 2
BATCH_SEQUENCES = 128


class ShardWriter:
    """Writes one shard; holds at most one record batch of ids."""

    def __init__(self, folder: str, name: str, n_ids: int, sequence: int):
        self.files, base = fs.FileSystem.from_uri(folder)
        self.files.create_dir(base, recursive=True)
        self.path, self.sequence = f"{base}/{name}", sequence
        self.kind = np.uint16 if n_ids <= 1 << 16 else np.uint32
        self.type = pa.from_numpy_dtype(self.kind)
        self.schema = pa.schema([("ids", pa.list_(self.type, sequence)), ("mask", pa.list_(pa.bool_(), sequence))])
        self.sink = self.files.open_output_stream(f"{self.path}.arrow")
        self.out = pa.ipc.new_file(self.sink, self.schema)
        self.rest, self.held, self.total, self.index = [], 0, 0, []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.index.append((doc_id, self.total, len(ids)))
        self.rest.append(ids.astype(self.kind))
        self.held, self.total = self.held + len(ids), self.total + len(ids)
        if self.held >= BATCH_SEQUENCES * self.sequence:
            self._write(self.held // self.sequence * self.sequence)

    def _write(self, n: int) -> None:
        ids = np.concatenate(self.rest)
        self.rest, self.held = [ids[n:]], max(0, len(ids) - n)
        room = -(-n // self.sequence) * self.sequence
        padded = np.zeros(room, self.kind)
        padded[: len(ids[:n])] = ids[:n]
        mask = pa.array(np.arange(room) < len(ids[:n]))
        lists = [pa.FixedSizeListArray.from_arrays(x, self.sequence) for x in (pa.array(padded), mask)]
        self.out.write_batch(pa.record_batch(lists, schema=self.schema))

    def close(self) -> None:
        if self.held:
            self._write(self.held)
        self.out.close()
        self.sink.close()
        columns = list(zip(*self.index, strict=True)) or [(), (), ()]
        table = pa.table([pa.array(c, pa.int64()) for c in columns], ["doc_id", "start", "n_tokens"])
        with self.files.open_output_stream(f"{self.path}.index.arrow") as sink:
            with pa.ipc.new_file(sink, table.schema) as out:
                out.write_table(table, max_chunksize=100_000)


def read_shard(folder: str, name: str) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """The documents of a shard in order: id, place in the shard and ids."""
    files, base = fs.FileSystem.from_uri(folder)
    local = isinstance(files, fs.LocalFileSystem)
    opened = pa.memory_map if local else files.open_input_file
    with opened(f"{base}/{name}.arrow") as source, opened(f"{base}/{name}.index.arrow") as index_source:
        shard, index = pa.ipc.open_file(source), pa.ipc.open_file(index_source)
        held, at, batch = np.zeros(0, np.uint16), 0, 0
        for i in range(index.num_record_batches):
            places = index.get_batch(i)
            for doc_id, start, n in zip(*(c.to_pylist() for c in places.columns), strict=True):
                while at + len(held) < start + n:
                    more = shard.get_batch(batch).column("ids").flatten().to_numpy()
                    held, at, batch = np.concatenate([held[start - at :], more]), start, batch + 1
                yield doc_id, start, held[start - at : start - at + n]


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = END_ID,
    sequence: int = SEQUENCE, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Write all documents; returns the shards in order: shard, name, n_docs, n_tokens, start.

    Every text is encoded whole and followed by end_id; a NULL text counts as empty.  Rows with
    a NULL id come first, and rows with equal ids follow each other.  Other columns are not read.
    An empty table gives shards without documents, or none.
    """
    spark = docs.sparkSession
    ship_package(spark)
    tokenizer = tokenizer or default_tokenizer("word_bpe_49k.json")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, encoder = TaskContext.get(), encoder_for(tokenizer)
        name = f"shard-{task.partitionId():06d}-{task.taskAttemptId()}"
        writer = ShardWriter(folder, name, encoder.n_ids, sequence)
        for batch in small_batches(batches):
            ids, bounds = encoder.encode(batch.column(1))
            for i, doc_id in enumerate(batch.column(0).to_pylist()):
                writer.add(doc_id, np.append(ids[bounds[i] : bounds[i + 1]], np.uint32(end_id)))
        writer.close()
        row = {"shard": task.partitionId(), "name": name, "n_docs": len(writer.index), "n_tokens": writer.total}
        yield pa.RecordBatch.from_pylist([row])

    ordered = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    written = ordered.repartitionByRange("doc_id").sortWithinPartitions("doc_id").mapInArrow(
        write, "shard long, name string, n_docs long, n_tokens long"
    )
    written.write.parquet(f"{folder}/shards")
    return shards_of(spark, folder)


def shards_of(spark: SparkSession, folder: str) -> DataFrame:
    """The shards of a folder that write_token_files has filled, one row each, with their start."""
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = spark.read.parquet(f"{folder}/shards")
    return shards.withColumn("start", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per document, read from the files: doc_id, start, n_tokens and ids_crc32.

    start counts the ids of all documents before it, over all shards.
    """
    ship_package(spark)
    schema = pa.schema([(n, pa.int64()) for n in ("doc_id", "start", "n_tokens", "ids_crc32")])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows = []
                for doc_id, start, ids in read_shard(folder, name):
                    rows.append((doc_id, first + start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())))
                    if len(rows) == 50_000:
                        yield _batch(rows, schema)
                        rows = []
                yield _batch(rows, schema)

    shards = shards_of(spark, folder).select("name", "start").repartition(spark.sparkContext.defaultParallelism * 4)
    return shards.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(schema)
    return pa.record_batch([pa.array(c, pa.int64()) for c in columns], schema=schema)


def new_token_folder(spark: SparkSession) -> str:
    """A new folder under the cluster's shared one, as a URI."""
    folder = new_work_dir(spark, "tokens")
    return folder if "://" in folder or folder.startswith("/") else f"file://{folder.removeprefix('file:')}"
