"""WARC archives of web pages, and a normaliser that makes their records addressable.

Some writers compress a whole archive as one gzip stream, which can only be read from its start.
The normaliser inflates such a stream once, writes every record again as a gzip member of its
own, and puts a sidecar index beside the archive with each member's offset and length.  A reader
can then take single records.

Of pages with equal payloads of some size, one is stored in full and the others as revisit
records that refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from collections.abc import Iterator
from typing import IO

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.session import new_work_dir, ship_package

REVISIT_BYTES = 1000
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
LEVEL = 6


def _id(page_id: int | None) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}>"


def _page(record_id: str) -> int | None:
    name = record_id.strip("<>").removeprefix("urn:page:")
    return None if name == "none" else int(name)


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str) -> bytes:
    """One WARC record; a revisit keeps the HTTP header, with the payload's length, but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    uri = "".join(c if " " < c != "\x7f" else f"%{ord(c):02X}" for c in url or _id(page_id).strip("<>"))
    block = http if revisit else http + payload
    fields = [
        ("WARC-Type", "revisit" if revisit else "response"),
        ("WARC-Record-ID", _id(page_id)),
        ("WARC-Date", date),
        ("WARC-Target-URI", uri),
        *[("WARC-Profile", PROFILE), ("WARC-Refers-To", _id(refers_to))] * revisit,
        ("WARC-Payload-Digest", "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def read_records(stream: IO[bytes]) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """The records of an inflated archive: header fields, block, and the record's own bytes."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"expected a WARC record, found {line[:40]!r}")
        head, fields = [line], {}
        while (line := stream.readline()).strip():
            head.append(line)
            name, _, value = line.decode().partition(":")
            fields[name.strip().lower()] = value.strip()
        size = int(fields["content-length"])
        block = stream.read(size)
        if len(block) < size:
            raise ValueError(f"record {fields.get('warc-record-id')} is cut short")
        yield fields, block, b"".join([*head, b"\r\n", block, b"\r\n\r\n"])


def _name(kind: str) -> str:
    task = TaskContext.get()
    return f"{kind}-{task.partitionId():06d}-{task.taskAttemptId()}.warc.gz"


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z", revisit_bytes: int = REVISIT_BYTES) -> DataFrame:
    """Write pages (page_id, url, html) as archives of one gzip stream each; returns their names.

    Of rows with equal payloads of at least revisit_bytes bytes, the one with the largest page_id
    is stored in full.  Rows that share that id too, or have none while no row has one, are all
    stored in full.  A NULL html is an empty payload.
    """
    spark = pages.sparkSession
    ship_package(spark)
    rows = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").alias("url"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.when(F.octet_length("payload") >= revisit_bytes, F.sha1("payload")))
    repeated = (
        rows.where("digest is not null").groupBy("digest")
        .agg(F.max("page_id").alias("first_page"), F.count("*").alias("n")).where("n > 1").drop("n")
    )
    # Stored first: Spark then knows its size, and moves the payloads only if it is large.
    repeated.write.parquet(f"{folder}/repeated")
    joined = rows.join(spark.read.parquet(f"{folder}/repeated"), "digest", "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = fs.FileSystem.from_uri(folder)
        files.create_dir(base, recursive=True)
        name = _name("whole")
        with files.open_output_stream(f"{base}/{name}", compression=None) as sink:
            with gzip.GzipFile(fileobj=sink, mode="wb", compresslevel=LEVEL, filename="", mtime=0) as out:
                for batch in batches:
                    for page, url, payload, first in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                        revisit = first is not None and first != page
                        out.write(record_bytes(page, url, payload, first, revisit, date))
        yield pa.RecordBatch.from_pydict({"name": [name]})

    joined.select("page_id", "url", "payload", "first_page").mapInArrow(write, "name string").write.parquet(f"{folder}/whole")
    return spark.read.parquet(f"{folder}/whole")


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives (column name) with one gzip member per record; returns the new names.

    Beside each new archive, ``<name>.index`` has a line ``offset length record-id`` per record.
    """
    spark = archives.sparkSession
    ship_package(spark)

    def normalise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            names = []
            for at, whole in enumerate(batch.column(0).to_pylist()):
                name, offset = _name(f"{whole.removesuffix('.warc.gz')}-records-{at}"), 0
                with (
                    files.open_input_stream(f"{base}/{whole}", compression=None) as source,
                    files.open_output_stream(f"{base}/{name}", compression=None) as out,
                    files.open_output_stream(f"{base}/{name}.index", compression=None) as index,
                ):
                    for fields, _, raw in read_records(gzip.GzipFile(fileobj=source)):
                        packer = zlib.compressobj(LEVEL, zlib.DEFLATED, 31)
                        member = packer.compress(raw) + packer.flush()
                        out.write(member)
                        index.write(f"{offset} {len(member)} {fields['warc-record-id']}\n".encode())
                        offset += len(member)
                names.append(name)
            yield pa.RecordBatch.from_pydict({"name": pa.array(names, pa.string())})

    spread = archives.repartition(spark.sparkContext.defaultParallelism * 4)
    spread.mapInArrow(normalise, "name string").write.parquet(f"{folder}/records")
    return spark.read.parquet(f"{folder}/records")


def read_member(archive: IO[bytes], offset: int, length: int) -> tuple[dict[str, str], bytes]:
    """Header fields and block of the one record at a place that the index names."""
    archive.seek(offset)
    fields, block, _ = next(read_records(gzip.GzipFile(fileobj=pa.BufferReader(archive.read(length)))))
    return fields, block


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """One row per record of normalised archives, taken member by member through the index.

    A response's length and digest are counted from its payload, a revisit's are those that its
    headers give for the payload it stands for.
    """
    spark = archives.sparkSession
    ship_package(spark)
    schema = pa.schema([
        ("page_id", pa.int64()), ("url", pa.string()), ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
    ])

    def row(fields: dict[str, str], block: bytes) -> dict:
        http, _, payload = block.partition(b"\r\n\r\n")
        out = {"page_id": _page(fields["warc-record-id"]), "url": fields["warc-target-uri"], "record_type": fields["warc-type"]}
        if fields["warc-type"] != "revisit":
            return out | {"payload_bytes": len(payload), "payload_digest": hashlib.sha1(payload).hexdigest(), "refers_to": None}
        size = next(x.split(b":")[1] for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
        digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
        return out | {"payload_bytes": int(size), "payload_digest": digest, "refers_to": _page(fields["warc-refers-to"])}

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, base = fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                with files.open_input_stream(f"{base}/{name}.index", compression=None) as index:
                    places = [line.split(b" ")[:2] for line in index.read().splitlines()]
                with files.open_input_file(f"{base}/{name}") as archive:
                    for i in range(0, len(places), 5000):
                        rows = [row(*read_member(archive, int(o), int(n))) for o, n in places[i : i + 5000]]
                        yield pa.RecordBatch.from_pylist(rows, schema=schema)

    return archives.repartition(spark.sparkContext.defaultParallelism * 4).mapInArrow(
        read,
        "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long",
    )


def new_archive_folder(spark: SparkSession) -> str:
    """A new folder for archives under the cluster's shared one."""
    return new_work_dir(spark, "warc")
