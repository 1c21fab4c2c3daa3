"""Loads that start from record files on disk, compared with the same records loaded from tables."""

from __future__ import annotations

import datetime
import os
import pickle
import struct
from collections import Counter

import pytest
from pyspark.sql import functions as F

from recordflow.operators import tables as T
from recordflow.plans import buildings as B
from recordflow.plans import catalog as C
from recordflow.plans import file_loads as L
from recordflow.plans import reviews as R
from recordflow.plans.inputs import read_input
from recordflow.schemas import BUILDING_SCHEMA, REVIEW_SCHEMA, SONG_SCHEMA
from recordflow.sources.kv_files import read_kv_files
from recordflow.sources.kv_text import parse_kv_text
from recordflow.sources.pack_stream import PackFileSource
from recordflow.streaming import loads as S
from tests.test_streaming import _run, _uncommit_last

T0 = datetime.datetime(2024, 5, 1, tzinfo=datetime.timezone.utc)


def _rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def _write(path: str, content: bytes) -> str:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as f:
        f.write(content)
    return path


# ---- text files read in parts ----

# Made-up song text files: long separators, CRLF, stray text, and a record longer than many parts.
TEXTS = {
    "_plain.text": "artist::A\nsong::S1\n=====\nartist::B\nsong::S2::x\n=====\n",
    "b/_runs.text": "artist::A=====artist::B======\nartist::C\n" + "=" * 43 + "\nartist::D\n====\nsong::x",
    "_crlf.text": "artist::Ё\r\nsong::é\r\n=====\r\n\r\n=====\r\nartist::🏠\rsong::y\r=====\r\n",
    "_long.text": "=====\nartist::" + "Ж" * 900 + "\n=====\n=====\nstray\n=====\nsong::" + "= " * 50 + "\n=====\nartist::last",
    "_empty.text": "",
    "_separators.text": "=" * 300,
}


@pytest.mark.parametrize("split_bytes", [1, 7, 64, 1 << 20])
def test_parts_give_the_records_of_whole_files(spark, scratch_dir, split_bytes):
    for name, text in TEXTS.items():
        _write(f"{scratch_dir}/in/{name}", text.encode())
    _write(f"{scratch_dir}/in/_broken.text", b"artist::ok\n=====\nartist::\xff\xfe\n=====\nartist::more")
    _write(f"{scratch_dir}/in/_other.pkl", b"artist::no")
    records, unusable = read_kv_files(spark, f"{scratch_dir}/in", f"{scratch_dir}/work", split_bytes=split_bytes)
    found = {(r.path.removeprefix(f"{scratch_dir}/in/"), r.rec): r.fields for r in records.collect()}
    whole = parse_kv_text(spark.createDataFrame(list(TEXTS.items()), "path string, content string"))
    assert found == {(r.path, r.rec): r.fields for r in whole.collect()}
    assert [(os.path.basename(r.path), r.reason) for r in unusable.collect()] == [("_broken.text", "not UTF-8 at byte 25")]


# ---- songs ----


def test_song_files_give_the_songs_of_the_tables(spark, scratch_dir):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    texts, pickles = read_input(spark, data, "song_texts").collect(), read_input(spark, data, "song_pickles").collect()
    for i, r in enumerate(texts):
        _write(f"{scratch_dir}/{'ab'[i % 2]}/_{i}.text", r.content.encode())
    for i, r in enumerate(pickles):
        _write(f"{scratch_dir}/{'bc'[i % 2]}/deep/_{i}.pkl", bytes(r.payload))
    folders = [f"{scratch_dir}/{f}" for f in "abc"]
    expected = _rows(C.job_songs(spark, data))
    for _ in range(2):
        result = L.load_song_files(spark, folders, f"{scratch_dir}/work", split_bytes=1 << 12)
        songs = T.read_table(spark, result["table"], SONG_SCHEMA)
        assert _rows(songs) == expected
    rejects = spark.read.parquet(result["rejects"])
    by_error = C.rejects_by_error(spark, data)
    assert _rows(rejects.groupBy("source", "field", "error").count()) == _rows(by_error)
    unusable = spark.read.parquet(result["rejected_files"])
    assert unusable.count() == rejects.where("error = 'file'").count() > 0
    assert unusable.where("reason is null").isEmpty()


# ---- buildings ----


def _deliveries(spark, scratch_dir, batches):
    listed = []
    for name, day, content in batches:
        path = _write(f"{scratch_dir}/in/_{name}.pkl", content if isinstance(content, bytes) else pickle.dumps(content))
        listed.append((path, name, T0 + datetime.timedelta(days=day)))
    return spark.createDataFrame(listed, "path string, batch string, received_at timestamp")


def test_building_files(spark, scratch_dir):
    # Made-up records: a re-send that arrives first, a repeat, missing and extra keys, wrong kinds, unusable files.
    first = {"id": 1, "name": " Дом 1", "parking": True, "prob_price": 10, "colour": "red"}
    batches = [
        ("b0", 2, [first, {"id": 2, "name": "Дом 2", "parking": False, "views": None}, {"name": "no id"}]),
        ("b1", 1, [first | {"prob_price": 99}, first | {"prob_price": 98}]),
        ("b2", 3, [{"id": 3, "prob_price": "cheap"}, {"id": "4"}, {"id": 5, "floors": 2.5}, "text", {"id": 6}]),
        ("cut", 0, pickle.dumps([first] * 50)[:-30]),
        ("date", 0, pickle.dumps([first | {"year": T0}])),
    ]
    deliveries = _deliveries(spark, scratch_dir, batches)
    for _ in range(2):
        result = L.load_building_files(spark, deliveries, f"{scratch_dir}/work")
        table = {r.id: r for r in B.read_buildings(spark, result["table"]).collect()}
        assert {i: r.prob_price for i, r in table.items()} == {1: 99, 2: None, 6: None}
        assert (table[1].name, table[1].parking, table[2].parking, table[6].parking) == (" Дом 1", 1, 0, None)
    files = {os.path.basename(r.path): r.reason for r in spark.read.parquet(result["rejected_files"]).collect()}
    assert set(files) == {"_cut.pkl", "_date.pkl"} and "datetime" in files["_date.pkl"]
    bad = {(r.batch, r.pos): r.reason for r in spark.read.parquet(result["rejected_records"]).collect()}
    assert bad == {("b2", 0): "invalid prob_price", ("b2", 1): "invalid id", ("b2", 2): "invalid floors", ("b2", 3): "not a record"}
    aside = spark.read.parquet(f"{scratch_dir}/work/building_rejects").collect()
    assert [(r.batch, r.pos, r.reason) for r in aside] == [("b0", 2, "null_id")]


# ---- reviews ----


def _pack(*names: str) -> bytes:
    """A pack of made-up reviews that hold a name only."""
    maps = [b"\x81\xa4name" + bytes([0xA0 | len(n.encode())]) + n.encode() for n in names]
    return b"\xdd" + struct.pack(">I", len(maps)) + b"".join(maps)


def test_a_broken_pack_leaves_the_table_as_it_was(spark, scratch_dir):
    work = f"{scratch_dir}/work"
    T.replace_table(spark.createDataFrame([(1, "Дом 1")], "id bigint, name string").select(
        *[F.col(f.name) if f.name in ("id", "name") else F.lit(None).alias(f.name) for f in BUILDING_SCHEMA.fields]
    ), f"{work}/buildings", BUILDING_SCHEMA)
    _write(f"{scratch_dir}/in/_a.msgpack", _pack("Дом 1", "Дом 1"))
    _write(f"{scratch_dir}/in/b/c.msgpack", _pack("x "))
    table = L.load_review_packs(spark, f"{scratch_dir}/in", work)["table"]
    before = _rows(R.read_reviews(spark, table))
    assert {r[0]: n for r, n in before.items()} == {"Дом 1": 2, "x ": 1}
    _write(f"{scratch_dir}/next/_good.msgpack", _pack("y"))
    _write(f"{scratch_dir}/next/_cut.msgpack", _pack("Дом 1", "Дом 1")[:-3])
    with pytest.raises(Exception, match="_cut.msgpack"):
        L.load_review_packs(spark, f"{scratch_dir}/next", work)
    assert _rows(R.read_reviews(spark, table)) == before


def test_arriving_packs_load_once_across_restarts(spark, scratch_dir):
    source, table, checkpoint = (f"{scratch_dir}/{n}" for n in ("in", "reviews", "ck"))
    stored = lambda: {r[0]: n for r, n in _rows(S.read_stream_table(spark, table, REVIEW_SCHEMA)).items()}
    start = lambda: S.start_packs_append(spark, source, table, checkpoint)
    _run(start)  # nothing has arrived yet
    _write(f"{source}/_1.msgpack", _pack("a", "a"))
    _run(start)
    assert stored() == {"a": 2}
    late = _write(f"{source}/sub/_0.msgpack", _pack("b"))  # sorts first and has an old time
    os.utime(late, (0, 0))
    _write(f"{source}/2.msgpack", _pack("a"))
    _run(start)
    assert stored() == {"a": 3, "b": 1}
    _uncommit_last(checkpoint)
    for _ in range(2):
        _run(start)
        assert stored() == {"a": 3, "b": 1}


def test_arriving_packs_share_a_bounded_number_of_tasks(scratch_dir):
    paths = {_write(f"{scratch_dir}/in/_{i}.msgpack", _pack(f"{i}")) for i in range(7)}
    reader = PackFileSource({"path": f"{scratch_dir}/in", "log": f"{scratch_dir}/log", "tasks": "3"}).streamReader(None)
    tasks = reader.partitions(reader.initialOffset(), reader.latestOffset())
    assert len(tasks) == 3 and Counter(p for t in tasks for p in t.paths) == Counter(paths)
    names = [n for t in tasks for batch in reader.read(t) for n in batch.column("name").to_pylist()]
    assert sorted(names) == [f"{i}" for i in range(7)]
