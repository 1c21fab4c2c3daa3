"""A streaming source of review pack files that reads every file of a folder once.

Spark's own file stream passes over names that start with an underscore or a dot.  This source
lists the folder itself and keeps a log of what it found: entry N names the files that offset N
adds.  The entry is stored before Spark learns of its offset, so after a stop or a crash the same
offsets stand for the same files.  A file's name decides whether it is new, not its time, so one
that arrives late is read like any other.  Files must appear in the folder whole.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass
from fnmatch import fnmatch

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from recordflow.session import ship_package
from recordflow.sources.files import open_location
from recordflow.sources.msgpack import PACK_ROW_SCHEMA, decode_packs, open_packs


@dataclass
class PackFiles(InputPartition):
    """The pack files that one task reads, one after the other."""

    paths: list[str]


class PackStreamReader(DataSourceStreamReader):
    def __init__(self, folder: str, log: str, glob: str, tasks: int):
        self.folder, self.log, self.glob, self.tasks = folder.rstrip("/"), log.rstrip("/"), glob, tasks
        self.known: set[str] | None = None
        self.last = 0

    def _entry(self, number: int) -> list[str]:
        files, base = open_location(f"{self.log}/{number}.json")
        with files.open_input_stream(base, compression=None) as source:
            return json.loads(source.read())

    def _recall(self) -> None:
        """Read the log once after a start; from then on this reader knows what it has found."""
        files, base = open_location(self.log)
        files.create_dir(base, recursive=True)
        names = [f.base_name for f in files.get_file_info(fs.FileSelector(base))]
        self.last = max([int(n.removesuffix(".json")) for n in names if n.endswith(".json")], default=0)
        self.known = {path for n in range(1, self.last + 1) for path in self._entry(n)}

    def initialOffset(self) -> dict:
        return {"entry": 0}

    def latestOffset(self) -> dict:
        if self.known is None:
            self._recall()
        files, base = open_location(self.folder)
        listed = files.get_file_info(fs.FileSelector(base, recursive=True, allow_not_found=True))
        names = [f.path.removeprefix(base) for f in listed if f.type == fs.FileType.File and fnmatch(f.base_name, self.glob)]
        new = sorted(set(names) - self.known)
        if new:
            target, path = open_location(f"{self.log}/{self.last + 1}")
            with target.open_output_stream(f"{path}.part") as out:
                out.write(json.dumps(new).encode())
            target.move(f"{path}.part", f"{path}.json")
            self.known.update(new)
            self.last += 1
        return {"entry": self.last}

    def partitions(self, start: dict, end: dict) -> list[PackFiles]:
        """The files between two offsets, dealt over a bounded number of tasks: each task costs a start and an output file."""
        paths = [self.folder + name for n in range(start["entry"] + 1, end["entry"] + 1) for name in self._entry(n)]
        return [PackFiles(paths[i::self.tasks]) for i in range(min(self.tasks, len(paths)))]

    def read(self, partition: PackFiles) -> Iterator[pa.RecordBatch]:
        return decode_packs(open_packs(partition.paths))


class PackFileSource(DataSource):
    """Format review_packs; options path (the folder), log (where it keeps what it found), glob and tasks (the most per batch)."""

    @classmethod
    def name(cls) -> str:
        return "review_packs"

    def schema(self) -> str:
        return PACK_ROW_SCHEMA

    def streamReader(self, schema) -> PackStreamReader:
        glob, tasks = self.options.get("glob", "*.msgpack"), int(self.options.get("tasks", 64))
        return PackStreamReader(self.options["path"], self.options["log"], glob, tasks)


def arriving_packs(spark: SparkSession, folder: str, log: str, glob: str = "*.msgpack") -> DataFrame:
    """A stream of the records of the pack files that arrive in folder, whatever their names start with."""
    ship_package(spark)
    spark.dataSource.register(PackFileSource)
    tasks = 4 * spark.sparkContext.defaultParallelism
    return spark.readStream.format("review_packs").options(log=log, glob=glob, tasks=tasks).load(folder)
