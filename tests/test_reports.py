"""What reports promise beyond their rows: order, fallback, bounds of estimates, sums that must agree."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from recordflow.operators import tables as T
from recordflow.plans import buildings as B
from recordflow.plans import catalog as C
from recordflow.plans import reviews as R
from recordflow.plans import songs as S
from recordflow.plans.inputs import read_input
from recordflow.schemas import BUILDING_SCHEMA, SONG_SCHEMA


def _odd() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


def _null_last_desc(value):
    return (value is None, -(value or 0))


def test_reports_come_in_their_order(spark):
    cheapest = [(r["prob_price"] is not None, r["prob_price"] or 0, r["id"]) for r in C.items_cheapest(spark, _odd()).collect()]
    assert cheapest and cheapest == sorted(cheapest)
    rated = [_null_last_desc(r["rating"]) for r in C.reviews_top_rated(spark, _odd()).collect()]
    assert rated and rated == sorted(rated)
    cities = [_null_last_desc(r["avg_rating"]) for r in C.reviews_by_city(spark, _odd()).collect()]
    assert cities and cities == sorted(cities)
    scores = [_null_last_desc(r["total_score"]) for r in C.reviews_top_score(spark, _odd()).collect()]
    assert scores == sorted(scores)
    counts = [(-r["count"], r["city"] is not None, r["city"] or "") for r in C.items_city_frequency(spark, _odd()).collect()]
    assert counts and counts == sorted(counts)


def test_dearest_buildings_stand_in_when_none_is_above_the_mean(spark, scratch_dir, caplog):
    # Made-up buildings that all cost the same, and one without a price.
    rows = [(i, f"b{i}", None, "c", None, None, None, None, 5 if i else None, None) for i in (2, 0, 1, 3)]
    table = spark.createDataFrame(rows, BUILDING_SCHEMA)
    path = os.path.join(scratch_dir, "above.json")
    assert [r["id"] for r in B.export_items_above_mean(table, path, 3).collect()] == [1, 2, 3]
    assert [r["id"] for r in B.items_above_mean(table, 3).collect()] == [1, 2, 3]
    with open(path, encoding="utf-8") as file:
        written = json.load(file)
    assert [r["id"] for r in written] == [1, 2, 3] and list(written[0]) == BUILDING_SCHEMA.names
    assert "no building is priced above the mean" in caplog.text


def test_records_set_aside_once(spark, scratch_dir):
    raw = read_input(spark, _odd(), "buildings")
    paths = f"{scratch_dir}/buildings", f"{scratch_dir}/rejects"
    B.load_buildings(spark, raw, *paths)
    first = spark.read.parquet(paths[1]).count()
    B.load_buildings(spark, raw, *paths)
    assert first == raw.where("id is null").count() == spark.read.parquet(paths[1]).count()


def test_replaced_table_keeps_nothing_older(spark, scratch_dir):
    path = f"{scratch_dir}/songs"
    spark.createDataFrame([("old", "x")], "artist string, note string").write.parquet(path)
    new = spark.createDataFrame([("A", "s", 1, 2000, 1.0, "pop", None, None, None, 0, None, 1)] * 2, SONG_SCHEMA)
    for _ in range(2):
        T.replace_table(new, path, SONG_SCHEMA)
        assert spark.read.parquet(path).columns == SONG_SCHEMA.names
        assert T.read_table(spark, path, SONG_SCHEMA).collect() == new.collect()


def test_price_quantiles_are_within_their_rank_error(spark, sf001):
    prices = sorted(r[0] for r in C._buildings(spark, sf001, ["prob_price"]).where("prob_price is not null").collect())
    for q, price in C.approx_price_quantiles(spark, sf001).collect():
        low, high = prices.index(price), len(prices) - prices[::-1].index(price)
        assert low - 1 <= q * len(prices) + len(prices) / 1000 and high + 1 >= q * len(prices) - len(prices) / 1000


@pytest.mark.parametrize("n", [0, 3, 20000])
def test_distinct_names_within_two_percent(spark, n):
    rows = spark.range(3 * n).select(F.when(F.col("id") % 3 > 0, F.concat(F.lit("n"), F.col("id") % n if n else "id")).alias("name"))
    exact = rows.select(F.count_distinct("name")).first()[0]
    assert abs(R.approx_distinct_review_names(rows).first()[0] - exact) <= 0.02 * exact


def test_song_counts_agree(spark):
    summary = {r["source"]: r for r in C.song_load_summary(spark, _odd()).collect()}
    rejects = C.rejected_records(spark, _odd()).collect()
    by_error = C.rejects_by_error(spark, _odd()).collect()
    assert sum(r["rejects"] for r in by_error) == len(rejects) > 0
    assert len({(r["source"], r["field"], r["error"]) for r in by_error}) == len(by_error)
    for source, table in (("text", "song_texts"), ("pickle", "song_pickles")):
        r = summary[source]
        assert r["files"] == read_input(spark, _odd(), table).count()
        assert r["records"] == r["accepted"] + r["rejected"]
        assert r["rejected"] + r["bad_files"] == sum(x["source"] == source for x in rejects)
    songs = C._songs(spark, _odd())
    assert songs.count() == sum(r["accepted"] for r in summary.values())
    bad = C.rejected_pickle_files(spark, _odd())
    assert bad.count() == summary["pickle"]["bad_files"] and bad.where("reason is null").isEmpty()


def _songs_with(spark, genres: list):
    return spark.createDataFrame([("A", "s", 1, 2000, 1.0, g, None, None, None, 0, None, 1) for g in genres], SONG_SCHEMA)


def test_frequent_genres(spark):
    songs = _songs_with(spark, ["pop"] * 6 + [None] * 3 + ["rock"])
    assert [tuple(r) for r in S.approx_genre_frequency(songs, 0.3).collect()] == [("pop", 6), (None, 3)]


def test_genre_pairs(spark):
    # Made-up genre strings: repeats within a song, blanks, the empty set, and case that matters.
    songs = _songs_with(spark, ["pop, rock", "rock,pop,pop", "rock", "set()", " ,pop,set()", None, "Pop,pop, jazz"])
    assert sorted(map(tuple, S.genre_pairs(songs).collect())) == [
        ("Pop", "jazz", 1, 1, 1), ("Pop", "pop", 1, 1, 4), ("jazz", "pop", 1, 1, 4), ("pop", "rock", 2, 4, 3),
    ]


def test_infinite_tempo_prints_as_text(spark):
    stats = spark.createDataFrame([(float("inf"), float("-inf"), float("nan"), 1.5)], "a double, b double, c double, d double")
    assert tuple(S.songs_tempo_stats_text(stats).first()) == ("inf", "-inf", "nan", "1.50")


def test_price_history_shares_an_id_with_many_records_among_tasks(spark):
    raw = spark.range(6000).selectExpr(
        "if(id % 3 = 0, id, 7) as id", "timestamp_seconds(id div 5000) as received_at",
        "concat('b', id % 2) as batch", "id as pos", "id as prob_price", "id as views",
    )
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        rows = B.building_price_history(raw.unionAll(raw)).where("id = 7").withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset(setting)
    rows.sort(key=lambda r: (r["received_at"], r["batch"], r["pos"]))
    assert [r["seq"] for r in rows] == list(range(1, 4001))
    assert len({r["task"] for r in rows}) > 1
