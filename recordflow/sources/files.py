"""Whole-file inputs: rows of (path, content) read as one row per file."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from fnmatch import fnmatch

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import BinaryType, StructField, StructType

from recordflow.session import ship_package


def spread(files: DataFrame) -> DataFrame:
    """Spread file rows over the cluster's task slots when the scan gives fewer splits.

    A table of whole files often sits in a few large Parquet row groups, which the
    scan turns into as few tasks; parsing a file is CPU work, so a round-robin
    spread pays for itself.  A scan that already has enough splits is left alone
    and costs no shuffle.  A streaming input is left as its micro-batches come.
    """
    if files.isStreaming:
        return files
    slots = files.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() < slots:
        return files.repartition(slots)
    return files


def open_location(location: str) -> tuple[fs.FileSystem, str]:
    """The file system of a URI or an absolute path, and the path in it."""
    if location.startswith("file:") and not location.startswith("file://"):
        location = location.removeprefix("file:")
    return fs.FileSystem.from_uri(location)


def list_files(spark: SparkSession, locations: str | Sequence[str], glob: str = "*") -> DataFrame:
    """(path, size) of every file under one or more folders, searched recursively, whose name matches glob.

    Spark's own file readers skip names that start with an underscore or a dot without a word;
    record files may have such names, so they are listed here like any other.  The driver
    sees names and sizes only.
    """
    found = []
    for location in [locations] if isinstance(locations, str) else locations:
        location = location.rstrip("/")
        files, base = open_location(location)
        for f in files.get_file_info(fs.FileSelector(base, recursive=True)):
            if f.type == fs.FileType.File and fnmatch(f.base_name, glob):
                found.append((location + f.path.removeprefix(base.rstrip("/")), f.size))
    slots = max(1, min(len(found), 4 * spark.sparkContext.defaultParallelism))
    return spark.createDataFrame(sorted(found), "path string, size bigint").repartition(slots)


def _add_content(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, path in enumerate(batch.column("path").to_pylist()):
            files, base = open_location(path)
            with files.open_input_stream(base, compression=None) as source:
                content = pa.array([source.read()], pa.binary())
            yield pa.record_batch([*batch.slice(i, 1).columns, content], [*batch.schema.names, "content"])


def with_content(files: DataFrame) -> DataFrame:
    """The rows of files, which have a path, with the whole content of each file added.

    A file is read by the task that goes on to decode it, one at a time.
    """
    ship_package(files.sparkSession)
    return files.mapInArrow(_add_content, StructType([*files.schema.fields, StructField("content", BinaryType())]))


def read_whole_files(spark: SparkSession, location: str | Sequence[str], glob: str = "*") -> DataFrame:
    """(path, content) of every file under location whose name matches glob, whatever it starts with."""
    return with_content(list_files(spark, location, glob).select("path"))
