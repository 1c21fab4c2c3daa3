"""Pickle files of records, decoded on the executors without running any code.

A payload must decode to a dict (one record) or a list (one record per element).
Decoding uses an unpickler that refuses every class and global lookup, so a
payload that names one (a date, a function, anything importable) is rejected as
a whole file and nothing in it runs.  Truncated or malformed payloads, and text
that is not valid Unicode, are rejected the same way.

Each record comes out as two maps keyed by the record's own keys: ``fields``
holds every value as text and ``kinds`` its original kind (bool, int, float,
str, null or other), which the typing step needs to tell ``True`` from ``"True"``.
"""

from __future__ import annotations

import io
import pickle
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.session import ship_package
from recordflow.sources.files import spread

DECODED_SCHEMA = (
    "path string, rec bigint, fields map<string,string>, kinds map<string,string>, error string"
)


# Records sent back to Spark at a time; the files of a batch are decoded one by one.
CHUNK_RECORDS = 5000


class _NoGlobals(pickle.Unpickler):
    """An unpickler for plain data only: every class or global lookup fails."""

    def find_class(self, module, name):
        raise pickle.UnpicklingError(f"refers to global {module}.{name}")


def _kind_and_text(value) -> tuple[str, str | None]:
    if value is None:
        return "null", None
    if isinstance(value, bool):
        return "bool", "True" if value else "False"
    if isinstance(value, int):
        return "int", str(value)
    if isinstance(value, float):
        return "float", repr(value)
    if isinstance(value, str):
        return "str", value
    return "other", str(value)


def _record_maps(record) -> tuple[dict | None, dict | None]:
    if not isinstance(record, dict):
        return None, None
    fields, kinds = {}, {}
    for key, value in record.items():
        kind, text = _kind_and_text(value)
        name = key if isinstance(key, str) else str(key)
        fields[name] = text
        kinds[name] = kind
    return fields, kinds


def _check_text(fields: dict | None) -> None:
    """Raise UnicodeEncodeError for text that no table can store, such as a lone surrogate."""
    for name, text in (fields or {}).items():
        name.encode("utf-8")
        if text is not None:
            text.encode("utf-8")


def decode_payload(payload: bytes) -> tuple[list, str | None]:
    """The (fields, kinds) of each record of one payload, or no records and why it is unusable."""
    digits = sys.get_int_max_str_digits()
    sys.set_int_max_str_digits(0)  # an integer of any length is a value like any other
    try:
        obj = _NoGlobals(io.BytesIO(payload)).load()
        if not isinstance(obj, (dict, list)):
            return [], f"decodes to {type(obj).__name__}, not a dict or list"
        records = [_record_maps(record) for record in (obj if isinstance(obj, list) else [obj])]
        for fields, _ in records:
            _check_text(fields)
        return records, None
    except UnicodeEncodeError as exc:
        return [], f"text that is not valid Unicode: {exc.object!a}"
    except Exception as exc:
        return [], f"{type(exc).__name__}: {exc}".encode("utf-8", "backslashreplace").decode()
    finally:
        sys.set_int_max_str_digits(digits)


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["path", "rec", "fields", "kinds", "error"]

    def frame(rows: list[tuple]) -> pd.DataFrame:
        out = pd.DataFrame(rows, columns=columns, dtype=object)
        out["rec"] = out["rec"].astype("Int64")
        return out

    rows = []
    for pdf in batches:
        for path, payload in zip(pdf["path"], pdf["payload"]):
            records, error = decode_payload(bytes(payload))
            if error is not None:
                rows.append((path, None, None, None, error))
            for rec, (fields, kinds) in enumerate(records):
                rows.append((path, rec, fields, kinds, None))
                if len(rows) >= CHUNK_RECORDS:
                    yield frame(rows)
                    rows = []
    yield frame(rows)


def decode_pickle_files(files: DataFrame, path_col: str = "path", payload_col: str = "payload") -> DataFrame:
    """Decode every file: record rows (error NULL) and one row per unusable file (rec NULL).

    Only the path and payload travel to the Python workers; a file is decoded in
    the task that read it.
    """
    ship_package(files.sparkSession)
    pairs = spread(files.select(F.col(path_col).alias("path"), F.col(payload_col).alias("payload")))
    return pairs.mapInPandas(_decode_batches, DECODED_SCHEMA)


def rejected_pickle_files(decoded: DataFrame) -> DataFrame:
    """The unusable files of a decode_pickle_files result, with the reason."""
    return decoded.where(F.col("error").isNotNull()).select("path", F.col("error").alias("reason"))
