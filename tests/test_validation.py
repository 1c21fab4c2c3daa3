"""Song record typing and checks equal a plain-Python reading of the same rules.

The parsed and decoded records come from Spark; the expected accepted rows and
rejects are computed here record by record, with Python's own int() and float().
"""

from __future__ import annotations

import math
import os

import pytest

from recordflow.operators.conform import PICKLE_SONG_SPEC, TEXT_SONG_SPEC, accepted, rejected
from recordflow.plans import songs as S
from recordflow.schemas import SONG_FIELDS

INT64 = (-(2**63), 2**63 - 1)


def py_int(text: str):
    if not text.isascii() or text != text.strip():
        return None
    try:
        value = int(text, 10)
    except ValueError:
        return None
    return value if INT64[0] <= value <= INT64[1] else None


def py_float(text: str):
    """(ok, value): NaN is accepted and stored as NULL."""
    if not text.isascii() or text != text.strip() or text.lower().lstrip("+-").startswith(("0x", "_")):
        return False, None
    try:
        value = float(text)
    except ValueError:
        return False, None
    return True, (None if math.isnan(value) else value)


def check_text(fields: dict):
    """(row, failure) for one text record."""
    row = {}
    for f in TEXT_SONG_SPEC:
        if f.name not in fields:
            if f.required:
                return None, (f.name, "missing")
            row[f.name] = f.default
            continue
        raw = fields[f.name]
        if f.kind == "text":
            row[f.name] = raw
        elif f.kind == "flag":
            row[f.name] = 1 if raw == "True" else 0
        elif f.kind == "int":
            row[f.name] = py_int(raw)
            if row[f.name] is None:
                return None, (f.name, "invalid")
        else:
            ok, row[f.name] = py_float(raw)
            if not ok:
                return None, (f.name, "invalid")
    return row, None


def check_pickle(fields: dict, kinds: dict):
    row = {}
    for f in PICKLE_SONG_SPEC:
        if f.name not in fields:
            return None, (f.name, "missing")
        raw, kind = fields[f.name], kinds[f.name]
        if f.kind == "text":
            row[f.name] = "None" if raw is None else raw
            continue
        value, ok = None, False
        if kind == "bool":
            value, ok = (1 if raw == "True" else 0), True
            if f.kind == "float":
                value = float(value)
        elif f.kind == "int" and kind == "int":
            value = py_int(raw)
            ok = value is not None
        elif f.kind == "int" and kind == "float":
            number = float(raw)
            if math.isfinite(number):
                value = int(number)
                ok = INT64[0] <= value <= INT64[1]
        elif f.kind == "int" and kind == "str":
            value = py_int(raw.strip())
            ok = value is not None
        elif f.kind == "float" and kind in ("int", "float"):
            ok, value = py_float(raw)
        elif f.kind == "float" and kind == "str":
            ok, value = py_float(raw.strip())
        if not ok:
            return None, (f.name, "invalid")
        row[f.name] = value
    return row, None


def _norm(v):
    if isinstance(v, float):
        return round(v, 9)
    return v


def _song_tuple(path, rec, row):
    return (path, rec, *[_norm(row.get(c)) for c in SONG_FIELDS])


def _compare(checked, inputs, checker, source):
    want_ok, want_bad = set(), set()
    for path, rec, args in inputs:
        row, failure = checker(*args)
        if failure is None:
            want_ok.add(_song_tuple(path, rec, row))
        else:
            want_bad.add((source, path, rec, *failure))
    got_ok = {(r["path"], r["rec"], *[_norm(r[c]) for c in SONG_FIELDS]) for r in accepted(checked).collect()}
    got_bad = {tuple(r) for r in rejected(checked, source).collect()}
    assert got_ok == want_ok
    assert got_bad == want_bad


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_text_validation(spark, folder):
    texts = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, "song_texts.parquet"))
    records = [(r["path"], r["rec"], (dict(r["fields"]),)) for r in S.text_records(texts).collect()]
    _compare(S.checked_text(texts), records, check_text, "text")


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pickle_validation(spark, folder):
    pickles = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, "song_pickles.parquet"))
    decoded = S.decoded_pickles(pickles)
    records = [
        (r["path"], r["rec"], (dict(r["fields"] or {}), dict(r["kinds"] or {})))
        for r in S.pickle_records(decoded).collect()
    ]
    _compare(S.checked_pickles(decoded), records, check_pickle, "pickle")
