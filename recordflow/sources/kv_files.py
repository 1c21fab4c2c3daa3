"""Song text files read in parts, so that many tasks share one large file.

A file is cut at fixed byte positions.  The part that belongs to a position runs from the first
separator that begins at or after it to the first one at or after the next position, and the first
part from the start of the file.  A separator counts from the first of its ``=`` signs, so a run
of any length stays in one part, and the parts' records are those of the whole file.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.session import ship_package
from recordflow.sources.files import list_files, open_location
from recordflow.sources.kv_text import RECORD_SEPARATOR, parse_kv_text

SPLIT_BYTES = 4 << 20
_BLOCK = 1 << 18
_SEPARATOR = re.compile(rb"(?<!=)" + re.escape(RECORD_SEPARATOR).encode())
PART_SCHEMA = "part struct<path string, start bigint>, content string, error string"


def next_separator(source: pa.NativeFile, at: int, before: int) -> int | None:
    """Where the first separator that begins at or after byte at begins, or None if not before before."""
    seen = source.read_at(1, at - 1) if at else b"\n"
    search = 1
    while at - 1 + search < before:
        block = source.read_at(_BLOCK, at - 1 + len(seen))
        seen += block
        found = _SEPARATOR.search(seen, search)
        if found:
            return at - 1 + found.start() if at - 1 + found.start() < before else None
        if not block:
            return None
        kept = len(seen) - len(RECORD_SEPARATOR)  # a separator may run on into the next block
        if kept > 0:
            at, seen = at + kept, seen[kept:]
    return None


def _read_parts(split_bytes: int):
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, size, start in zip(*(batch.column(c).to_pylist() for c in ("path", "size", "start"))):
                files, base = open_location(path)
                with files.open_input_file(base) as source:
                    first = next_separator(source, start, start + split_bytes) if start else 0
                    if first is None:
                        continue
                    last = next_separator(source, start + split_bytes, size) if start + split_bytes < size else None
                    raw = source.read_at((size if last is None else last) - first, first)
                try:
                    text, error = raw.decode(), None
                except UnicodeDecodeError as exc:
                    text, error = None, f"not UTF-8 at byte {first + exc.start}"
                part = pa.array([{"path": path, "start": start}])
                yield pa.record_batch([part, pa.array([text], pa.string()), pa.array([error], pa.string())], ["part", "content", "error"])

    return read


def read_kv_files(
    spark: SparkSession, locations: str | Sequence[str], work_dir: str, glob: str = "*.text", split_bytes: int = SPLIT_BYTES
) -> tuple[DataFrame, DataFrame]:
    """The records of every text file under locations, and the files that can't be used.

    Records have path, rec (their place in the file, from 0) and fields, as parse_kv_text gives them for
    whole files.  A file that is not UTF-8 throughout gives no record, but one row of path and reason.
    Both tables are stored under work_dir, so the files are read once.
    """
    ship_package(spark)
    splits = list_files(spark, locations, glob).where("size > 0").select(
        "path", "size", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("size") - 1, F.lit(split_bytes).cast("bigint"))).alias("start")
    )
    parts = splits.repartition(4 * spark.sparkContext.defaultParallelism).mapInArrow(_read_parts(split_bytes), PART_SCHEMA)
    # A part that can't be decoded counts as one without records, so one reading finds both.
    parsed = parse_kv_text(parts.select(F.struct("part.*", "error").alias("path"), F.coalesce("content", F.lit("error::")).alias("content")))
    parsed.select("path.*", "rec", "fields").write.parquet(f"{work_dir}/text_records")
    stored = spark.read.parquet(f"{work_dir}/text_records")
    unusable = stored.where("error is not null").groupBy("path").agg(F.min(F.struct("start", "error"))["error"].alias("reason"))
    unusable.write.parquet(f"{work_dir}/unusable_texts")
    unusable = spark.read.parquet(f"{work_dir}/unusable_texts")

    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    before = stored.groupBy("path", "start").count().withColumn("before", F.sum("count").over(earlier))
    numbered = stored.join(before.where("before is not null").select("path", "start", "before"), ["path", "start"], "left")
    rec = (F.col("rec") + F.coalesce("before", F.lit(0))).cast("bigint").alias("rec")
    return numbered.select("path", rec, "fields").join(unusable, "path", "left_anti"), unusable
