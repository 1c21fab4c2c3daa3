"""Song reports on a small songs table made up for the test, against DuckDB SQL on the same rows.

The rows hold the cases the reports must order and group right: NULLs in every
sort key, ties broken only by later columns, exact repeats, a comma-joined
genre, the literal set(), and durations at the threshold.
"""

from __future__ import annotations

import duckdb
import pandas as pd
import pytest

from recordflow.plans import songs as S
from recordflow.schemas import SONG_FIELDS, SONG_SCHEMA
from tests.compare import normalise

ROWS = [
    ("A", "s1", 300000, 2001, 120.5, "pop", 0.0, None, None, 0, -5.0, None),
    ("A", "s1", 300000, 2001, 120.5, "pop", 0.0, None, None, 0, -5.0, None),
    ("A", "s2", 300000, 2001, 99.0, "hip hop, pop", 0.1, None, None, 1, -4.0, None),
    ("B", "s1", 200000, None, 130.0, "set()", 0.0, None, None, 0, 0.0, None),
    ("B", None, None, 1999, None, None, None, 0.3, 0.5, None, None, 40),
    (None, "x", 250000, 1999, 130.0, "pop", None, 0.2, 0.1, None, None, 10),
    ("None", "x", 250001, 2020, 131.0, "Pop", None, 0.2, 0.1, None, None, 10),
    ("C", "s3", 200001, 2020, float("inf"), "set()", None, 0.9, 0.9, None, None, 99),
    ("C", "s3", 200001, 2020, 98.0, "set()", None, 0.9, 0.9, None, None, 98),
]

ORDER_REST = ", ".join(f"{c} ASC NULLS FIRST" for c in SONG_FIELDS if c not in ("duration_ms", "artist", "song"))
FAST_REST = ", ".join(f"{c} ASC NULLS FIRST" for c in SONG_FIELDS if c not in ("tempo", "artist", "song"))

ORDERED = {
    "songs_longest": (
        lambda df: S.songs_longest(df, limit=5),
        f"SELECT * FROM songs ORDER BY duration_ms DESC NULLS LAST, artist ASC NULLS FIRST, "
        f"song ASC NULLS FIRST, {ORDER_REST} LIMIT 5",
    ),
    "songs_long_fastest": (
        lambda df: S.songs_long_fastest(df, threshold=200000, limit=4),
        f"SELECT * FROM songs WHERE duration_ms > 200000 ORDER BY tempo DESC NULLS LAST, "
        f"artist ASC NULLS FIRST, song ASC NULLS FIRST, {FAST_REST} LIMIT 4",
    ),
    "songs_genre_frequency": (
        S.songs_genre_frequency,
        "SELECT genre, COUNT(*) AS count FROM songs GROUP BY genre ORDER BY count DESC, genre ASC NULLS FIRST",
    ),
    "songs_by_year": (
        S.songs_by_year,
        "SELECT year, COUNT(*) AS songs, AVG(duration_ms) AS avg_duration_ms FROM songs "
        "GROUP BY year ORDER BY year NULLS FIRST",
    ),
}

UNORDERED = {
    "filter_greater": (S.filter_greater, "SELECT * FROM songs WHERE duration_ms > 200000"),
    "songs_tempo_stats": (
        S.songs_tempo_stats,
        "SELECT SUM(tempo) AS sum_tempo, MIN(tempo) AS min_tempo, MAX(tempo) AS max_tempo, "
        "AVG(tempo) AS avg_tempo FROM songs",
    ),
    "genre_tempo_summary": (
        S.genre_tempo_summary,
        "SELECT genre, COUNT(*) AS songs, AVG(tempo) AS avg_tempo, MIN(tempo) AS min_tempo, "
        "MAX(tempo) AS max_tempo, AVG(duration_ms) AS avg_duration_ms FROM songs GROUP BY genre",
    ),
    "artist_song_counts": (
        S.artist_song_counts,
        "SELECT artist, COUNT(*) AS songs, COUNT(DISTINCT song) AS titles FROM songs GROUP BY artist",
    ),
    "song_duplicates": (
        S.song_duplicates,
        f"SELECT {', '.join(SONG_FIELDS)}, COUNT(*) AS copies FROM songs "
        f"GROUP BY ALL HAVING COUNT(*) > 1",
    ),
}


@pytest.fixture(scope="module")
def songs(spark):
    return spark.createDataFrame(ROWS, SONG_SCHEMA)


def _duckdb(sql: str):
    con = duckdb.connect()
    frame = pd.DataFrame(ROWS, columns=SONG_FIELDS)
    for c in ("duration_ms", "year", "explicit", "popularity"):
        frame[c] = frame[c].astype("Int64")
    con.register("songs", frame)
    cur = con.execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_ordered_reports(songs, name):
    build, sql = ORDERED[name]
    names, want = _duckdb(sql)
    got = build(songs)
    assert got.columns == names
    assert [tuple(normalise([tuple(r)])) for r in got.collect()] == [tuple(normalise([w])) for w in want]


@pytest.mark.parametrize("name", sorted(UNORDERED))
def test_grouped_reports(songs, name):
    build, sql = UNORDERED[name]
    names, want = _duckdb(sql)
    got = build(songs)
    assert got.columns == names
    assert normalise(tuple(r) for r in got.collect()) == normalise(want)


def test_two_decimals_half_even(spark):
    stats = spark.createDataFrame([(0.125, 2.675, 1.005, None)], "sum_tempo double, min_tempo double, "
                                  "max_tempo double, avg_tempo double")
    (row,) = S.songs_tempo_stats_text(stats).collect()
    assert tuple(row) == ("0.12", "2.67", "1.00", None)


def test_song_source_overlap(spark):
    import pickle

    # Made-up song files: one title in both sources (twice in the text file), one in text only,
    # one in pickle only, and one pickle record rejected for a bad tempo.
    text = (
        "artist::A\nsong::s1\nduration_ms::1\nyear::2000\ntempo::1.0\ngenre::pop\n=====\n"
        "artist::A\nsong::s1\nduration_ms::1\nyear::2000\ntempo::1.0\ngenre::pop\n=====\n"
        "artist::B\nsong::only text\nduration_ms::1\nyear::2000\ntempo::1.0\ngenre::pop\n=====\n"
    )
    base = {"duration_ms": 1, "year": 2000, "tempo": 1.0, "genre": "pop", "acousticness": 0.1,
            "energy": 0.1, "popularity": 1}
    records = [
        {"artist": "A", "song": "s1", **base},
        {"artist": "C", "song": "only pickle", **base},
        {**base, "artist": "B", "song": "only text", "tempo": "fast"},
    ]
    texts = spark.createDataFrame([("t", text)], "path string, content string")
    pickles = spark.createDataFrame(
        [("p", bytearray(pickle.dumps(records, protocol=4)))], "path string, payload binary"
    )
    got = S.song_source_overlap(S.checked_text(texts), S.checked_pickles(S.decoded_pickles(pickles)))
    assert got.columns == ["artist", "song", "text_rows", "pickle_rows"]
    assert [tuple(r) for r in got.collect()] == [("A", "s1", 2, 1)]
