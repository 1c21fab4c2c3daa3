"""Streaming loads resume after a stop, and after a crash between writing and committing a batch.

A crash is staged by removing the commit record of the last micro-batch from
the checkpoint: on restart Spark runs that micro-batch again with the same
files, as after a driver lost mid-batch.  The stored rows must not change.
"""

from __future__ import annotations

import datetime
import os
from collections import Counter

from recordflow.plans import buildings as B
from recordflow.schemas import BUILDING_SCHEMA, RAW_BUILDING_SCHEMA, REVIEW_SCHEMA
from recordflow.session import ship_package
from recordflow.streaming import loads as L

T0 = datetime.datetime(2024, 3, 1, tzinfo=datetime.timezone.utc)

REVIEW_RAW = (
    "name string, rating double, convenience bigint, security bigint, functionality bigint, comment string, "
    "batch string, pos bigint, received_at timestamp"
)


def _reviews(spark, wave: int):
    # Made-up review records; the first two rows are an exact repeat.
    at = T0 + datetime.timedelta(days=wave)
    rows = [
        ("Дом 1", 4.5, 5, 4, 3, "ок", f"b{wave}", 0, at),
        ("Дом 1", 4.5, 5, 4, 3, "ок", f"b{wave}", 0, at),
        (None, None, None, None, None, None, f"b{wave}", 1, at),
        ("Дом 2 ", 1.0, 1, 1, 1, " плохо\n", f"b{wave}", 2, at),
    ]
    return spark.createDataFrame(rows, REVIEW_RAW)


def _run(start):
    query = start()
    query.awaitTermination()
    assert query.exception() is None


def _uncommit_last(checkpoint: str) -> None:
    commits = os.path.join(checkpoint, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))


def _rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def test_reviews_append_exactly_once(spark, scratch_dir):
    source, table, ck = (os.path.join(scratch_dir, n) for n in ("in", "reviews", "ck"))
    schema = _reviews(spark, 0).schema

    def start():
        return L.start_reviews_append(spark, source, schema, table, ck)

    for wave in range(2):
        _reviews(spark, wave).write.parquet(f"{source}/wave-{wave}")
        _run(start)
    after_two = _rows(L.read_stream_table(spark, table, REVIEW_SCHEMA))
    assert sum(after_two.values()) == 8
    _uncommit_last(ck)
    _run(start)
    assert _rows(L.read_stream_table(spark, table, REVIEW_SCHEMA)) == after_two
    _run(start)
    assert _rows(L.read_stream_table(spark, table, REVIEW_SCHEMA)) == after_two


def _buildings(spark, rows):
    return spark.createDataFrame(rows, RAW_BUILDING_SCHEMA)


def _building(id_, price, batch, pos, day):
    # A made-up building record; only the key, price and arrival fields vary.
    at = T0 + datetime.timedelta(days=day)
    return (id_, "Дом", "ул", "Город", 123456, 5, 2000, True, price, 10, batch, pos, at)


def test_buildings_load_first_wins_across_restarts(spark, scratch_dir):
    source, table, rejects, ck = (os.path.join(scratch_dir, n) for n in ("in", "t", "rej", "ck"))
    waves = [
        [_building(1, 100, "b0", 0, 0), _building(2, 200, "b0", 1, 0), _building(None, 5, "b0", 2, 0)],
        # A re-send of id 1 and a record of id 2 that sorts later; id 3 is new.
        [_building(1, 999, "b1", 0, 1), _building(3, 300, "b1", 1, 1), _building(3, 301, "b1", 2, 1)],
    ]

    def start():
        return L.start_buildings_load(spark, source, RAW_BUILDING_SCHEMA, table, rejects, ck)

    for i, rows in enumerate(waves):
        _buildings(spark, rows).write.parquet(f"{source}/wave-{i}")
        _run(start)
    _uncommit_last(ck)
    _run(start)
    got = {r["id"]: r["prob_price"] for r in L.read_stream_table(spark, table, BUILDING_SCHEMA).collect()}
    assert got == {1: 100, 2: 200, 3: 300}
    batch_table = os.path.join(scratch_dir, "batch")
    B.load_buildings(spark, _buildings(spark, waves[0] + waves[1]), batch_table, os.path.join(scratch_dir, "br"))
    assert _rows(B.read_buildings(spark, batch_table)) == _rows(L.read_stream_table(spark, table, BUILDING_SCHEMA))
    assert spark.read.parquet(rejects).count() == 1


def test_orphan_audit_restart(spark, scratch_dir):
    source, audit, ck = (os.path.join(scratch_dir, n) for n in ("in", "audit", "ck"))
    buildings = spark.createDataFrame([(1, "Дом 1")], "id bigint, name string")
    schema = _reviews(spark, 0).schema

    def start():
        return L.start_orphan_audit(spark, source, schema, buildings, audit, ck)

    for wave in range(2):
        _reviews(spark, wave).write.parquet(f"{source}/wave-{wave}")
        _run(start)
    _uncommit_last(ck)
    _run(start)
    names = [r["name"] for r in spark.read.schema(REVIEW_SCHEMA).parquet(audit).collect()]
    assert names == ["Дом 2 ", "Дом 2 "]


def test_sessions_of_an_application_ship_the_package_once(spark):
    # Every stream runs in a session of its own.
    for session in (spark.newSession(), spark.newSession(), spark):
        ship_package(session)
    assert sum(path.endswith("/recordflow.zip") for path in spark.sparkContext.listFiles) == 1
