"""Context-triggered piecewise hashes: fingerprints that stay alike when part of a text changes.

A rolling hash over the last eight bytes marks where a piece ends, so an edit moves only the
pieces around it.  Each piece gives one character.  The block level says how many zero bits mark
an end; a text takes the lowest level with fewer than 64 ends.  A fingerprint is
``level:pieces:pieces of the next level``, so texts whose levels differ by one can still be
compared.  Likeness is one less the edit distance's share of the longer signature.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.llm.native import let
from recordflow.session import ship_package

MAX_PIECES = 64
ALPHABET = np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", np.uint8)
CHUNK_BYTES = 1 << 21
_GEAR = np.random.default_rng(11).integers(0, 1 << 32, 256, np.uint32)
_APART = b"\0" * 8


def fingerprints(texts: list[bytes]) -> list[str]:
    """The fingerprint of every text; an empty one has no pieces."""
    sizes = np.array([len(t) + len(_APART) for t in texts])
    ends = np.cumsum(sizes)
    rolling = _GEAR[np.frombuffer(_APART.join([b"", *texts]), np.uint8)]
    for step in (1, 2, 4):  # the window doubles up to eight bytes
        rolling[step:] = rolling[step:] + (rolling[:-step] << np.uint32(step * 3))
    rolling = (rolling ^ (rolling >> np.uint32(15))) * np.uint32(0x85EBCA6B)
    rolling ^= rolling >> np.uint32(13)
    # Zero bits at the end of each value: the lowest set bit is a power of two.
    lowest = (rolling & (~rolling + np.uint32(1))).astype(np.float32)
    zeros = np.where(rolling == 0, 32, np.frexp(lowest)[1] - 1).astype(np.uint8)
    sums = np.cumsum(rolling * np.uint32(0xC2B2AE35), dtype=np.uint64)

    def signature(start: int, end: int, level: int) -> str:
        last = np.flatnonzero(zeros[start:end] >= level) + start
        if not len(last) or last[-1] != end - 1:
            last = np.append(last, end - 1)
        pieces = np.diff(sums[last], prepend=sums[start - 1])
        return ALPHABET[(pieces * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(58)).astype(np.int64)].tobytes().decode()

    out = []
    for text, end in zip(texts, ends.tolist(), strict=True):
        if not text:
            out.append("0::")
            continue
        start = end - len(text)
        at_least = np.bincount(zeros[start:end], minlength=34)[::-1].cumsum()[::-1]
        level = int(np.argmax(at_least < MAX_PIECES))
        out.append(f"{level}:{signature(start, end, level)}:{signature(start, end, level + 1)}")
    return out


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 to 1; equal ones are 1, levels too far apart 0."""

    def alike(x: Column, y: Column) -> Column:
        longer = F.greatest(F.length(x), F.length(y), F.lit(1))
        return 1 - F.levenshtein(x, y) / longer

    def compare(p: Column) -> Column:
        x, y = F.get(p, F.lit(0)), F.get(p, F.lit(1))
        part = lambda z, i: F.get(z, F.lit(i))
        apart = part(x, 0).cast("int") - part(y, 0).cast("int")
        return (
            F.when(apart == 0, F.greatest(alike(part(x, 1), part(y, 1)), alike(part(x, 2), part(y, 2))))
            .when(apart == 1, alike(part(x, 1), part(y, 2)))
            .when(apart == -1, alike(part(x, 2), part(y, 1)))
            .otherwise(F.lit(0.0))
        )

    return F.when(a == b, F.lit(1.0)).otherwise(let(F.array(F.split(a, ":"), F.split(b, ":")), compare))


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id and the fingerprint of its whole text (NULL: empty)."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts = (c.to_pylist() for c in batch.columns)
            raw = [(t or "").encode() for t in texts]
            found = [f for a, b in _by_size(raw) for f in fingerprints(raw[a:b])]
            yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(found, pa.string())], ["doc_id", "fingerprint"])

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(run, "doc_id long, fingerprint string")


def _by_size(texts: list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of texts of about CHUNK_BYTES together, so that memory stays bounded."""
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text)
        if held >= CHUNK_BYTES:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def with_next_document(docs: DataFrame) -> DataFrame:
    """Rows (doc_id, text, guest) in descending order of id, in one partition per range of ids.

    Each partition ends with a guest: the row that follows its last one, which is the first row
    of the next range, or of the first range after the last.  So every row's successor is in its
    own partition.  Only one bound and one id per partition pass through the driver.
    """
    spark = docs.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = sorted(set(docs.approxQuantile("doc_id", [i / n for i in range(1, n)], 0.1 / n)), reverse=True)
    width = max(1, int(len(bounds) ** 0.5))
    groups = [bounds[i : i + width] for i in range(0, len(bounds), width)] or [[]]
    above = lambda values: F.size(F.filter(values, lambda b: b > F.coalesce("doc_id", F.lit(-(1 << 63)))))
    # Two short searches, first for the group of bounds, then inside it.
    group = above(F.lit([float(g[-1]) for g in groups if g]).cast("array<double>"))
    inside = F.coalesce(above(F.get(F.lit([[float(b) for b in g] for g in groups]).cast("array<array<double>>"), group)), F.lit(0))
    placed = docs.withColumn("part", (group * width + F.greatest(inside, F.lit(0))).cast("int"))
    heads = {r["part"]: r["head"] for r in placed.groupBy("part").agg(F.max("doc_id").alias("head")).collect()}
    parts = sorted(heads)
    before = dict(zip(parts, [parts[-1], *parts[:-1]], strict=True)) if parts else {}
    guests = spark.createDataFrame(
        [(p, heads[p], before[p]) for p in parts], "part int, head long, guest_of int"
    )
    first = placed.join(F.broadcast(guests), "part").where(F.col("doc_id").eqNullSafe(F.col("head")))
    everyone = placed.select("part", F.lit(False).alias("guest"), "doc_id", "text").unionAll(
        first.select(F.col("guest_of").alias("part"), F.lit(True), "doc_id", "text")
    )
    return everyone.repartitionById(len(groups) * width + 1, "part").sortWithinPartitions(
        "guest", F.desc_nulls_last("doc_id"), "text"
    ).select("doc_id", "text", "guest")


def compare_with_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every document and its edited text, and compare both and the next document.

    The edited text has the last half of its characters replaced by the first as many of the next
    document in descending order of id; the first document follows the last.  NULL texts count as
    empty.  Rows with equal ids follow each other in order of text, rows without an id come last.
    A table of one row is its own next document; an empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text"))
    names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "next_fingerprint"]
    types = [pa.int64(), pa.int64()] + [pa.string()] * 4

    def compare(own: list[tuple], after: tuple) -> pa.RecordBatch:
        texts = [t for _, t, _ in own] + [after[1]]
        edited = [(t[: len(t) - len(t) // 2] + n[: len(t) // 2]).encode() for t, n in zip(texts, texts[1:])]
        plain, changed = fingerprints([t.encode() for t in texts]), fingerprints(edited)
        columns = [
            [d for d, _, _ in own], [len(t) for t in texts[:-1]],
            [hashlib.sha256(e).hexdigest() for e in edited], plain[:-1], changed, plain[1:],
        ]
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, held = [], 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if waiting and (row[2] or held >= CHUNK_BYTES):
                    yield compare(waiting, row)
                    waiting, held = [], 0
                if row[2]:
                    break  # the guest closes the partition; rows equal to it may follow
                waiting.append(row)
                held += len(row[1])
            else:
                continue
            for _ in batches:  # Spark sends the rest of the partition in any case
                pass

    found = with_next_document(rows).mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, next_fingerprint string"
    )
    return found.select(
        "doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
