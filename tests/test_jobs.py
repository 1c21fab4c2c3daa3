"""End-to-end jobs: what they store, what a rerun changes, and the JSON files they write."""

from __future__ import annotations

import json
import os
from collections import Counter

from recordflow.plans import buildings as B
from recordflow.plans import reviews as R
from recordflow.plans import songs as S
from recordflow.plans.inputs import read_input
from recordflow.schemas import SONG_SCHEMA
from recordflow.operators import tables as T
from recordflow.sources.json_report import export_json


def _rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def _odd(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def test_buildings_job_rerun_changes_nothing(spark, scratch_dir):
    raw = read_input(spark, _odd("odd"), "buildings")
    first = B.run_buildings_job(spark, raw, scratch_dir)
    stored = _rows(B.read_buildings(spark, first["table"]))
    assert stored == _rows(B.loaded_buildings(raw))
    B.run_buildings_job(spark, raw, scratch_dir)
    assert _rows(B.read_buildings(spark, first["table"])) == stored
    with open(os.path.join(scratch_dir, "items_above_mean.json"), encoding="utf-8") as fh:
        assert len(json.load(fh)) == first["items_above_mean_rows"]


def test_reviews_job_keeps_repeats(spark, scratch_dir):
    data = _odd("odd")
    B.load_buildings(spark, read_input(spark, data, "buildings"), f"{scratch_dir}/buildings", f"{scratch_dir}/rej")
    raw = read_input(spark, data, "reviews")
    result = R.run_reviews_job(spark, raw, scratch_dir)
    assert _rows(R.read_reviews(spark, result["table"])) == _rows(R.review_rows(raw))
    for name in ("reviews_top_rated", "reviews_by_city", "reviews_top_score"):
        assert os.path.exists(os.path.join(scratch_dir, f"{name}.json"))


def test_songs_job_tables(spark, scratch_dir):
    data = _odd("odd")
    texts, pickles = read_input(spark, data, "song_texts"), read_input(spark, data, "song_pickles")
    result = S.run_songs_job(spark, texts, pickles, scratch_dir)
    decoded = S.decoded_pickles(pickles)
    text_checked, pickle_checked = S.checked_text(texts), S.checked_pickles(decoded)
    assert _rows(T.read_table(spark, result["table"], SONG_SCHEMA)) == _rows(
        S.merged_songs(text_checked, pickle_checked)
    )
    assert _rows(spark.read.parquet(result["rejects"])) == _rows(
        S.rejected_records(text_checked, pickle_checked, decoded)
    )


def test_json_array_file(spark, scratch_dir):
    # A made-up report with non-ASCII text, NULLs and a column order that is not alphabetical.
    report = spark.createDataFrame(
        [(2, "Дом «Б» 🏠", None), (1, 'a "quoted" name', 1.5)], "z_id bigint, name string, price double"
    )
    path = os.path.join(scratch_dir, "report.json")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("an older file")
    export_json(report, path, [report["z_id"].asc()])
    raw = open(path, encoding="utf-8").read()
    assert "Дом «Б» 🏠" in raw
    rows = json.loads(raw)
    assert rows == [
        {"z_id": 1, "name": 'a "quoted" name', "price": 1.5},
        {"z_id": 2, "name": "Дом «Б» 🏠", "price": None},
    ]
    assert [list(r) for r in rows] == [["z_id", "name", "price"]] * 2
    assert [n for n in os.listdir(scratch_dir) if not n.startswith(".")] == ["report.json"]
