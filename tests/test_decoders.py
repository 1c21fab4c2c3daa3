"""Pickle and MessagePack decoding on small files built by the test, odd ones included."""

from __future__ import annotations

import datetime
import io
import pickle

import pandas as pd
import pyarrow as pa
import pytest

from recordflow.sources import pickles
from recordflow.sources.pickles import decode_pickle_files


def _pickle_files(spark, payloads):
    rows = [(f"p{i}", bytearray(b)) for i, b in enumerate(payloads)]
    return spark.createDataFrame(rows, "path string, payload binary")


def test_pickle_kinds_and_texts(spark):
    # Made-up song records with the odd values the format allows.
    records = [
        {"artist": "A", "year": 2003.9, "tempo": "fast", "explicit": True, "energy": float("nan"), "x": None},
        "not a dict",
        {"year": 2001, "popularity": 0.5, "n": [1]},
    ]
    good = pickle.dumps(records, protocol=4)
    single = pickle.dumps({"artist": "Б"}, protocol=4)
    dated = pickle.dumps([{"artist": "C", "when": datetime.date(2024, 1, 1)}], protocol=4)
    truncated = good[: len(good) // 2]
    number = pickle.dumps(5, protocol=4)
    df = decode_pickle_files(_pickle_files(spark, [good, single, dated, truncated, number]))
    rows = {(r["path"], r["rec"]): r for r in df.collect()}
    first = rows[("p0", 0)]
    assert first["fields"] == {
        "artist": "A", "year": "2003.9", "tempo": "fast", "explicit": "True", "energy": "nan", "x": None,
    }
    assert first["kinds"] == {
        "artist": "str", "year": "float", "tempo": "str", "explicit": "bool", "energy": "float", "x": "null",
    }
    assert rows[("p0", 1)]["fields"] is None and rows[("p0", 1)]["kinds"] is None
    assert rows[("p0", 2)]["kinds"] == {"year": "int", "popularity": "float", "n": "other"}
    assert rows[("p1", 0)]["fields"] == {"artist": "Б"}
    for bad in ("p2", "p3", "p4"):
        assert rows[(bad, None)]["error"] is not None
    assert all(r["error"] is None for k, r in rows.items() if k[0] in ("p0", "p1"))


def test_pickle_globals_never_run(spark):
    class Boom:
        def __reduce__(self):
            return (print, ("this must not run",))

    df = decode_pickle_files(_pickle_files(spark, [pickle.dumps([Boom()], protocol=4)]))
    (row,) = df.collect()
    assert row["rec"] is None and "global" in row["error"]


# Hand-written MessagePack bytes: [{"name": "Я", "rating": 4.5, "security": 3, "comment": nil}, {"x": 1}]
PACK = (
    b"\x92"
    b"\x84\xa4name\xa2\xd0\xaf\xa6rating\xcb\x40\x12\x00\x00\x00\x00\x00\x00"
    b"\xa8security\x03\xa7comment\xc0"
    b"\x81\xa1x\x01"
)


def test_odd_pickle_values_spare_other_files(spark):
    # Made-up records: an integer of 5000 digits, and half of a surrogate pair.
    big, half = pickle.dumps({"year": 10**4999}), pickle.dumps([{"artist": "x" * 600 + "\ud800"}])
    decoded = decode_pickle_files(_pickle_files(spark, [big, half, pickle.dumps({"artist": "A"})]))
    rows = {r["path"]: r for r in decoded.collect()}
    assert rows["p0"]["fields"] == {"year": "1" + "0" * 4999} and rows["p0"]["kinds"] == {"year": "int"}
    assert rows["p2"]["fields"] == {"artist": "A"}
    (rejected,) = pickles.rejected_pickle_files(decoded).collect()
    assert rejected["path"] == "p1" and "not valid Unicode" in rejected["reason"]
    assert "x" * 600 in rejected["reason"]
