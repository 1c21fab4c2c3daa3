"""Jobs that revise loaded tables: the same result whatever the order and number of their runs."""

from __future__ import annotations

import datetime
import json
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from recordflow.operators.running import with_running
from recordflow.plans import building_changes as BC
from recordflow.plans import buildings as B
from recordflow.plans import comparisons as V
from recordflow.plans import file_loads as L
from recordflow.plans import reviews_once as RO
from recordflow.plans import songs as S
from recordflow.schemas import RAW_BUILDING_SCHEMA, SONG_SCHEMA

T0 = datetime.datetime(2024, 5, 1, tzinfo=datetime.timezone.utc)


def _rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def _buildings(spark, records):
    """Made-up building records: batch, pos, day of arrival, and the values given."""
    empty = dict.fromkeys(RAW_BUILDING_SCHEMA.names)
    rows = [empty | {"batch": b, "pos": p, "received_at": T0 + datetime.timedelta(days=d)} | v for b, p, d, v in records]
    return spark.createDataFrame([tuple(r.values()) for r in rows], RAW_BUILDING_SCHEMA)


RECORDS = [
    ("a", 0, 1, {"id": 1, "name": "Дом", "prob_price": 10, "parking": True}),
    ("a", 1, 1, {"id": 2, "name": "only in a"}),
    ("a", 2, 1, {"name": "no id"}),
    ("b", 0, 2, {"id": 1, "prob_price": 20, "city": "X"}),
    ("b", 1, 2, {"id": 3, "prob_price": 5, "name": ""}),
    ("b", 2, 2, {"name": "no id"}),
    ("c", 0, 3, {"id": 1, "name": "Дом 1", "parking": False}),
    ("c", 1, 3, {"id": 3, "prob_price": 0}),
]


def test_updates_in_any_order(spark, scratch_dir):
    raw = _buildings(spark, RECORDS)
    path = None
    for batches in (["c"], ["a"], ["c", "b"], ["a"]):
        path = BC.run_updates_job(spark, raw.where(F.col("batch").isin(batches)), scratch_dir)
    table = {r.id: r for r in B.read_buildings(spark, path).collect()}
    assert set(table) == {1, 2, 3}
    assert (table[1].name, table[1].city, table[1].parking, table[1].prob_price) == ("Дом 1", "X", 0, 20)
    assert (table[3].name, table[3].prob_price, table[3].views) == ("", 0, None)
    assert spark.read.parquet(f"{scratch_dir}/building_rejects").count() == 2
    assert not os.path.exists(f"{scratch_dir}/buildings")
    with open(f"{scratch_dir}/updated/items_cheapest.json", encoding="utf-8") as report:
        assert [r["id"] for r in json.load(report)] == [2, 3, 1]


@pytest.mark.parametrize("withdrawn", [["b", "a", "b"], ["a", "b"], ["c", "never sent"]])
def test_withdrawn_batches_leave_no_trace(spark, scratch_dir, withdrawn):
    raw = _buildings(spark, RECORDS)
    B.load_buildings(spark, raw, f"{scratch_dir}/buildings", f"{scratch_dir}/building_rejects")
    for batch in withdrawn:
        BC.withdraw_batch(spark, raw, scratch_dir, batch)
    others = raw.where(~F.col("batch").isin(withdrawn))
    assert _rows(B.read_buildings(spark, f"{scratch_dir}/buildings")) == _rows(B.loaded_buildings(others))
    assert _rows(spark.read.parquet(f"{scratch_dir}/building_rejects")) == _rows(B.null_id_records(others))
    assert _rows(BC.not_withdrawn(spark, raw, scratch_dir)) == _rows(others)
    with open(f"{scratch_dir}/items_cheapest.json", encoding="utf-8") as report:
        assert len(json.load(report)) == B.loaded_buildings(others).count()


def test_reviews_sent_again_count_once_in_any_order(spark, scratch_dir):
    # Made-up reviews: one sent three times, one that differs in a NULL, and two without a comment.
    same, other, bare = ("Дом", 4.5, 1, None, 3, "ok "), ("Дом", 4.5, 1, 2, 3, "ok "), ("Дом", 4.5, 1, 2, 3, None)
    sent = [("p", 0, 3, same), ("p", 1, 3, same), ("q", 0, 1, same), ("q", 1, 1, other), ("q", 2, 1, bare), ("q", 3, 1, bare)]
    fields = "batch string, pos bigint, received_at timestamp, name string, rating double, convenience bigint, security bigint, functionality bigint, comment string"
    raw = spark.createDataFrame([(b, p, T0 + datetime.timedelta(days=d), *r) for b, p, d, r in [*sent, sent[0]]], fields)
    B.load_buildings(spark, _buildings(spark, RECORDS), f"{scratch_dir}/buildings", f"{scratch_dir}/rejects")
    for batches in ("p", "q", "pq"):
        path = RO.run_reviews_once_job(spark, raw.where(F.col("batch").isin(*batches)), scratch_dir)
    day = F.datediff("first_received", F.lit(T0.date())).alias("day")
    assert _rows(spark.read.parquet(path).select("security", "comment", day, "times_sent")) == Counter(
        {(None, "ok ", 1, 3): 1, (2, "ok ", 1, 1): 1, (2, None, 1, 1): 2}
    )
    assert not os.path.exists(f"{scratch_dir}/reviews")


def test_product_files(spark, scratch_dir):
    # Made-up products: a repeat, missing and extra keys, values of the wrong kind, and unusable files.
    house = {"name": " Дом\n", "price": 5, "quantity": 2, "isAvailable": False, "colour": "red"}
    files = {
        "_a": json.dumps([house, house, {"price": 0.07, "views": True, "name": 7, "quantity": 1.5}, {}]).encode(),
        "none": b" [] ", "object": b"{}", "cut": b'[{"name": "x"}, {"na', "two": b"[{}] [{}]", "number": b"[{}, 1]",
        "bytes": b'[{"name": "\xff"}]', "big": b'[{"views": 99999999999999999999}]', "half": b'[{"name": "\\ud800"}]', "empty": b"",
    }
    os.mkdir(f"{scratch_dir}/in")
    for name, content in files.items():
        with open(f"{scratch_dir}/in/{name}.json", "wb") as file:
            file.write(content)
    for _ in range(2):
        result = L.load_product_files(spark, f"{scratch_dir}/in", f"{scratch_dir}/work")
        assert _rows(spark.read.parquet(result["table"])) == Counter({
            (" Дом\n", 5.0, 2, None, None, 0, None): 2, (None, 0.07, None, None, None, None, None): 1, (None,) * 7: 1,
        })
    bad = {os.path.basename(r.path).removesuffix(".json"): r.reason for r in spark.read.parquet(result["rejected_files"]).collect()}
    assert set(bad) == set(files) - {"_a", "none"} and all(bad.values())


def test_running_values_of_a_key_in_several_ranges(spark):
    rows = spark.range(3000).selectExpr("if(id % 3 = 0, null, if(id % 30 = 1, id, 7)) as k", "id as at", "(id * 37) % 1000 as v", "v as top")
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        found = with_running(rows, "k", "at", {"v": "sum", "top": "max"}).collect()
    finally:
        spark.conf.unset(setting)
    assert len(found) == 3000
    keys = {}
    for r in sorted(found, key=lambda r: r["at"]):
        earlier = keys.setdefault(r["k"], [])
        assert (r["v_before"], r["top_before"]) == ((sum(earlier), max(earlier)) if earlier else (None, None))
        earlier.append(r["v"])
    assert all((r["v_all"], r["top_all"]) == (sum(keys[r["k"]]), max(keys[r["k"]])) for r in found)


def test_names_always_rated_alike_change_as_early_as_possible(spark):
    rated = [("same", d, 3.1) for d in range(5)] + [("drop", d, 5.0 if d < 3 else 1.0) for d in range(5)] + [("once", 1, 2.0)] * 2
    reviews = spark.createDataFrame([(n, T0 + datetime.timedelta(days=d), r) for n, d, r in rated], "name string, received_at timestamp, rating double")
    shifts = V.building_rating_shifts(reviews).select("name", F.datediff("changed_at", F.lit(T0.date())), "reviews_before", "reviews_after")
    assert _rows(shifts) == Counter([("same", 1, 1, 4), ("drop", 3, 3, 2)])


def test_guest_credits(spark):
    # Made-up titles: both brackets, any case, several credits, a repeat, empty parts, and no credit at all.
    titles = [
        ("A", "x (feat. B & C, A)"), ("A & B", "y [FEATURING\tB,, B ] (With D"), ("A", "with B"), ("B", "z (feat.B) (within E)"),
        ("B", None), ("C", "(live (feat. D (with E) F)"),
    ]
    songs = spark.createDataFrame([(a, t, 1, 2000, 1.0, "pop", None, None, None, 0, None, 1) for a, t in titles], SONG_SCHEMA)
    counts = {r[0]: (r[1], r[2]) for r in S.artist_guest_songs(songs).collect()}
    assert counts == {"A": (2, 1), "A & B": (1, 0), "B": (2, 2), "C": (1, 1), "D": (0, 2), "E": (0, 1)}
