"""Files that hold one JSON array of records each."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

from recordflow.session import ship_package

# The Python values that fit a column of each type; True and False only fit boolean.
_KINDS = {"string": str, "double": (int, float), "bigint": int, "boolean": bool}
_ARROW = {"string": pa.string(), "double": pa.float64(), "bigint": pa.int64(), "boolean": pa.bool_()}
SLICE_ROWS = 10_000


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is no JSON value")


def _value(record: dict, name: str, kind: str):
    value = record.get(name)
    if not isinstance(value, _KINDS[kind]) or isinstance(value, bool) != (kind == "boolean"):
        return None
    return float(value) if kind == "double" else value


def parse_json_array(content: bytes, columns: list[tuple[str, str]]) -> pa.Table:
    """The objects of a JSON array as rows; raises ValueError or OverflowError if the file can't be used."""
    records = json.loads(content.decode("utf-8"), parse_constant=_refuse)
    if not isinstance(records, list):
        raise ValueError("not an array")
    for i, record in enumerate(records):
        if not isinstance(record, dict):
            raise ValueError(f"element {i} is no object")
    return pa.table({n: pa.array([_value(r, n, k) for r in records], _ARROW[k]) for n, k in columns})


def decode_json_arrays(files: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """path, the given columns and error for every object in files, which has path and content.

    columns are pairs of a key and its type: string, double, bigint or boolean.  A missing key, null, or
    a value of another kind gives NULL; other keys are dropped.  A file that is no UTF-8 JSON array of
    objects gives one row, with the reason in error.  Files are decoded one at a time.
    """
    names = ["path", *[n for n, _ in columns], "error"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, path in enumerate(batch.column("path").to_pylist()):
                try:
                    rows, error = parse_json_array(batch.column("content")[i].as_py(), columns), None
                except (ValueError, OverflowError, RecursionError) as e:
                    rows, error = pa.table({n: pa.nulls(1, _ARROW[k]) for n, k in columns}), f"{type(e).__name__}: {e}"
                for part in rows.to_batches(max_chunksize=SLICE_ROWS):
                    ends = [pa.array([text] * len(part), pa.string()) for text in (path, error)]
                    yield pa.record_batch([ends[0], *part.columns, ends[1]], names)

    ship_package(files.sparkSession)
    fields = StructType.fromDDL(", ".join(f"{n} {k}" for n, k in columns)).fields
    schema = StructType([StructField("path", StringType()), *fields, StructField("error", StringType())])
    return files.select("path", "content").mapInArrow(decode, schema)
