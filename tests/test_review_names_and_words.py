"""Repaired review names, words of comments, and the merged song catalog."""

from __future__ import annotations

import os
import unicodedata
from collections import Counter, defaultdict

import regex
from pyspark.sql import functions as F

from recordflow.plans import catalog as C
from recordflow.plans import reviews as R
from recordflow.plans import songs as S
from recordflow.schemas import REVIEW_FIELDS, SONG_FIELDS, SONG_SCHEMA


def _rows(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def _reviews(spark, rows):
    """Made-up reviews: a name or comment, and a rating."""
    df = spark.createDataFrame(rows, "name string, comment string, rating double")
    return df.select(*[F.col(c) if c in df.columns else F.lit(1).cast("bigint").alias(c) for c in REVIEW_FIELDS])


def test_repaired_names(spark):
    nfd = unicodedata.normalize("NFD", "Дом Й")
    buildings = spark.createDataFrame(
        [(1, "Дом Й"), (2, "Дом Й"), (3, " Дом 2"), (4, "Дом 2 "), (5, None), (6, "дом 3")], "id bigint, name string"
    ).withColumns({"city": F.lit("Город"), "prob_price": F.lit(1)})
    names = [None, "Дом Й", "Дом Й", nfd, f"\t{nfd}　", "Дом 2", " Дом 2", "Дом 3", "дом 3\n", ""]
    reviews = _reviews(spark, [(n, "x", 4.0) for n in names])
    repaired = R.repair_names(reviews, buildings)
    assert repaired.columns == ["name", "given_name", "status", *REVIEW_FIELDS[1:]]
    found = Counter((r.given_name, r.status, r.name) for r in repaired.collect())
    assert found == Counter({
        (None, "none", None): 1, ("Дом Й", "exact", "Дом Й"): 2, (nfd, "repaired", "Дом Й"): 1,
        (f"\t{nfd}　", "repaired", "Дом Й"): 1, ("Дом 2", "ambiguous", "Дом 2"): 1, (" Дом 2", "exact", " Дом 2"): 1,
        ("Дом 3", "orphan", "Дом 3"): 1, ("дом 3\n", "repaired", "дом 3"): 1, ("", "orphan", ""): 1,
    })
    again = R.repair_names(repaired.select(*REVIEW_FIELDS), buildings)
    assert _rows(again.select("name")) == _rows(repaired.select("name"))
    assert not _rows(R.join_inner(buildings, reviews)) - _rows(R.join_inner(buildings, repaired))


def test_repair_job_keeps_every_review(spark, sf001):
    repaired = C.job_review_repair(spark, sf001)
    given = repaired.select(F.col("given_name").alias("name"), *REVIEW_FIELDS[1:])
    assert _rows(given) == _rows(C.job_reviews(spark, sf001))
    statuses = {r.status: r["count"] for r in repaired.groupBy("status").count().collect()}
    assert set(statuses) >= {"none", "exact", "repaired", "orphan"}
    missed = C.name_mismatch_audit(spark, sf001).groupBy("review_name").agg(F.first("reviews").alias("n"), F.count("*").alias("b"))
    assert statuses["repaired"] == missed.where("b = 1").agg(F.sum("n")).first()[0]


def _words(comment: str) -> set[str]:
    return set(regex.findall(r"\p{L}[\p{L}\p{M}]*", unicodedata.normalize("NFC", comment).lower()))


def test_comment_words(spark, sf001):
    made_up = [("Дом дом ДОМ", 5.0), ("дом2дом, кв.", None), ("Café café 🏠!", 2.0), ("नमस्ते 123", 1.0), (None, 3.0), ("", 3.0), ("́x", 4.0)]
    reviews = _reviews(spark, [("n", c, r) for c, r in made_up * 2])
    for df in (reviews, R.review_rows(spark.read.parquet(os.path.join(sf001, "reviews.parquet")))):
        expected = defaultdict(list)
        for r in df.where("comment is not null").collect():
            for word in _words(r.comment):
                expected[word].append(r.rating)
        found = {r.word: (r.reviews, r.avg_rating) for r in R.comment_word_ratings(df).collect()}
        assert {w: n for w, (n, _) in found.items()} == {w: len(rs) for w, rs in expected.items()}
        for word, ratings in expected.items():
            given = [r for r in ratings if r is not None]
            mean = found[word][1]
            assert mean is None if not given else abs(mean - sum(given) / len(given)) < 1e-9


def test_song_catalog(spark, sf001):
    blank = dict.fromkeys(SONG_FIELDS)
    rows = [
        blank | {"artist": "A", "song": "S", "year": 2001, "loudness": -3.5, "explicit": 0},
        blank | {"artist": "A", "song": "S", "year": 1999, "energy": 0.5, "popularity": 7},
        blank | {"artist": "A", "song": "s", "tempo": 100.0},
        blank | {"artist": "A", "song": None, "tempo": 1.0}, blank | {"artist": "A", "song": None, "tempo": None},
    ]
    songs = spark.createDataFrame([tuple(r[f] for f in SONG_FIELDS) for r in rows], SONG_SCHEMA)
    catalog = _rows(S.song_catalog(songs))
    assert catalog == _rows(S.song_catalog(songs.orderBy(F.desc("year"))))
    found = {r.song: r for r in S.song_catalog(songs).collect()}
    both = found["S"]
    assert (both.loudness, both.explicit, both.energy, both.popularity, both.copies) == (-3.5, 0, 0.5, 7, 2)
    assert both.year in (1999, 2001) and both.tempo is None
    assert (found["s"].copies, found[None].copies, found[None].tempo) == (1, 2, 1.0)
    stored = C.song_catalog(spark, sf001)
    assert stored.agg(F.sum("copies")).first()[0] == C.job_songs(spark, sf001).count()
    assert stored.groupBy("artist", "song").count().where("count > 1").isEmpty()
