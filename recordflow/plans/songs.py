"""Songs: two raw sources parsed, validated and merged into one replaced table.

Text files hold ``key::value`` records; pickle files hold dicts.  Each parsed
record is typed by its source's field spec; a record that fails is set aside
with the first failing field, and a pickle file that cannot be decoded safely
is set aside as a whole.  Accepted rows of both sources are merged by column
name into the 12-column songs table, which each run replaces.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions.text import PY_SPACE_CLASS, strip_space, two_decimals
from recordflow.operators import analytics as A
from recordflow.operators import conform as C
from recordflow.operators import tables as T
from recordflow.schemas import SONG_FIELDS, SONG_SCHEMA
from recordflow.sources.kv_text import parse_kv_text
from recordflow.sources.pickles import decode_pickle_files, rejected_pickle_files

REJECT_SCHEMA = "source string, path string, rec bigint, field string, error string"


def text_records(song_texts: DataFrame) -> DataFrame:
    """path, rec, fields of every record of every song text file."""
    return parse_kv_text(song_texts, "path", "content")


def decoded_pickles(song_pickles: DataFrame) -> DataFrame:
    """path, rec, fields, kinds, error: record rows, and one row per unusable file."""
    return decode_pickle_files(song_pickles, "path", "payload")


def pickle_records(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("error").isNull()).drop("error")


def checked_text(song_texts: DataFrame) -> DataFrame:
    """Typed text records with field and error (NULL error: accepted)."""
    return C.validate_with_defaults(text_records(song_texts))


def checked_pickles(decoded: DataFrame) -> DataFrame:
    """Typed pickle records with field and error (NULL error: accepted)."""
    return C.validate_required(pickle_records(decoded))


def conform_fields(song_texts: DataFrame) -> DataFrame:
    """Each text record projected onto the nine text-source fields, as text."""
    return C.conform_fields(text_records(song_texts), C.TEXT_SONG_FIELDS)


def merged_songs(text_checked: DataFrame, pickle_checked: DataFrame) -> DataFrame:
    """The accepted rows of both sources, by column name, in table order."""
    rows = C.accepted(text_checked).unionByName(C.accepted(pickle_checked))
    return rows.select(*SONG_FIELDS)


def file_rejects(decoded: DataFrame) -> DataFrame:
    """One reject row per pickle file that gives no record."""
    return decoded.where(F.col("error").isNotNull()).select(
        F.lit("pickle").alias("source"),
        "path",
        F.lit(None).cast("bigint").alias("rec"),
        F.lit(None).cast("string").alias("field"),
        F.lit("file").alias("error"),
    )


def rejected_records(text_checked: DataFrame, pickle_checked: DataFrame, decoded: DataFrame) -> DataFrame:
    """Every rejected record of either source and every unusable pickle file."""
    return (
        C.rejected(text_checked, "text")
        .unionByName(C.rejected(pickle_checked, "pickle"))
        .unionByName(file_rejects(decoded))
    )


def rejects_by_error(rejects: DataFrame) -> DataFrame:
    """Reject rows per (source, field, error); NULL field is its own group."""
    return rejects.groupBy("source", "field", "error").agg(F.count(F.lit(1)).alias("rejects"))


def song_load_summary(
    song_texts: DataFrame, song_pickles: DataFrame, text_checked: DataFrame, decoded: DataFrame,
    pickle_checked: DataFrame,
) -> DataFrame:
    """Per source: files, unusable files, records, accepted and rejected records.

    Every input contributes one tally row (a file, an unusable file or a
    record) and one grouped sum adds them up, so the count is one shuffle of
    partial sums.  A zero row per source keeps both sources in the result.
    """
    cols = ["files", "bad_files", "records", "accepted", "rejected"]

    def tally(df: DataFrame, source: str, **flags) -> DataFrame:
        return df.select(
            F.lit(source).alias("source"),
            *[(flags[c] if c in flags else F.lit(0)).cast("bigint").alias(c) for c in cols],
        )

    def records(checked: DataFrame, source: str) -> DataFrame:
        ok = F.col("error").isNull()
        return tally(checked, source, records=F.lit(1), accepted=ok.cast("int"), rejected=(~ok).cast("int"))

    spark = song_texts.sparkSession
    zeros = spark.createDataFrame([(s, 0, 0, 0, 0, 0) for s in ("text", "pickle")], ["source", *cols])
    tallies = (
        zeros.select("source", *[F.col(c).cast("bigint").alias(c) for c in cols])
        .unionByName(tally(song_texts, "text", files=F.lit(1)))
        .unionByName(records(text_checked, "text"))
        .unionByName(tally(song_pickles, "pickle", files=F.lit(1)))
        .unionByName(tally(decoded.where(F.col("error").isNotNull()), "pickle", bad_files=F.lit(1)))
        .unionByName(records(pickle_checked, "pickle"))
    )
    return tallies.groupBy("source").agg(*[F.sum(c).alias(c) for c in cols]).orderBy(F.desc("source"))


# ---- reports on the songs table ----


def _full_order(lead: list[Column], named: list[str]) -> list[Column]:
    return A.full_row_order(SONG_FIELDS, lead, named)


def songs_longest_order() -> list[Column]:
    lead = [F.desc_nulls_last("duration_ms"), F.asc_nulls_first("artist"), F.asc_nulls_first("song")]
    return _full_order(lead, ["duration_ms", "artist", "song"])


def songs_longest(songs: DataFrame, limit: int = 110) -> DataFrame:
    """The limit longest songs; only fully equal rows tie."""
    return A.top_k(songs, songs_longest_order(), limit)


def filter_greater(songs: DataFrame, threshold: int = 200000) -> DataFrame:
    """Songs whose duration_ms is strictly greater than threshold."""
    return A.greater_than(songs, "duration_ms", threshold)


def songs_long_fastest_order() -> list[Column]:
    lead = [F.desc_nulls_last("tempo"), F.asc_nulls_first("artist"), F.asc_nulls_first("song")]
    return _full_order(lead, ["tempo", "artist", "song"])


def songs_long_fastest(songs: DataFrame, threshold: int = 200000, limit: int = 115) -> DataFrame:
    """The limit fastest songs among those longer than threshold."""
    return A.top_k(filter_greater(songs, threshold), songs_long_fastest_order(), limit)


def songs_tempo_stats(songs: DataFrame) -> DataFrame:
    """One row: sum, min, max and mean of the non-NULL tempos."""
    return A.summary(songs, "tempo", ("sum_tempo", "min_tempo", "max_tempo", "avg_tempo"))


def songs_tempo_stats_text(stats: DataFrame) -> DataFrame:
    """The tempo summary printed with two decimals, half to even on the exact binary value."""
    return stats.select(*[two_decimals(c).alias(c) for c in stats.columns])


def print_tempo_stats(stats: DataFrame) -> None:
    print("songs_tempo_stats:", songs_tempo_stats_text(stats).first().asDict())


def songs_genre_frequency(songs: DataFrame) -> DataFrame:
    """Songs per whole genre string, most first, then by genre."""
    return A.frequency(songs, "genre")


def genre_tempo_summary(songs: DataFrame) -> DataFrame:
    """Per genre: rows, mean, min and max tempo, and mean duration."""
    return songs.groupBy("genre").agg(
        F.count(F.lit(1)).alias("songs"),
        F.avg("tempo").alias("avg_tempo"),
        F.min("tempo").alias("min_tempo"),
        F.max("tempo").alias("max_tempo"),
        F.avg("duration_ms").alias("avg_duration_ms"),
    )


def songs_by_year(songs: DataFrame) -> DataFrame:
    """Per release year (NULL its own group): rows and mean duration."""
    return songs.groupBy("year").agg(
        F.count(F.lit(1)).alias("songs"), F.avg("duration_ms").alias("avg_duration_ms")
    ).orderBy(F.asc_nulls_first("year"))


def artist_song_counts(songs: DataFrame) -> DataFrame:
    """Per artist: song rows and distinct song titles.

    Titles are made distinct per (artist, song) first, so an artist with many
    rows is reduced in the map tasks before its titles are counted.
    """
    per_title = songs.groupBy("artist", "song").agg(F.count(F.lit(1)).alias("rows"))
    return per_title.groupBy("artist").agg(
        F.sum("rows").cast("bigint").alias("songs"),
        F.count("song").alias("titles"),
    )


def song_duplicates(songs: DataFrame) -> DataFrame:
    """Groups of rows equal in all 12 columns (NULL equal to NULL) that occur more than once."""
    return (
        songs.groupBy(*SONG_FIELDS)
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def song_catalog(songs: DataFrame) -> DataFrame:
    """One row per (artist, song), each other column filled from whichever of its rows has a value.

    The two sources lack each other's columns, so the record of one completes that of the other.
    Where rows differ the smallest value is taken, so their order doesn't matter.  copies counts
    the rows merged.  Tasks merge their own rows before the shuffle, so a song with many is no burden.
    """
    others = [c for c in SONG_FIELDS if c not in ("artist", "song")]
    merged = songs.groupBy("artist", "song").agg(*[F.min(c).alias(c) for c in others], F.count(F.lit(1)).alias("copies"))
    return merged.select(*SONG_FIELDS, "copies")


def song_source_overlap(text_checked: DataFrame, pickle_checked: DataFrame) -> DataFrame:
    """Songs accepted from both sources: per (artist, song) present in each, the rows from each.

    The merged table keeps both copies of such a song, so this shows where the two
    sources overlap.  Artist and title compare byte for byte; a NULL title never
    matches.  Each side is reduced to one row per (artist, song) before the join,
    so a much-repeated song costs one row per side.
    """

    def per_title(checked: DataFrame, name: str) -> DataFrame:
        rows = C.accepted(checked).where(F.col("artist").isNotNull() & F.col("song").isNotNull())
        return rows.groupBy("artist", "song").agg(F.count(F.lit(1)).alias(name))

    return per_title(text_checked, "text_rows").join(
        per_title(pickle_checked, "pickle_rows"), ["artist", "song"], "inner"
    )


def genre_pairs(songs: DataFrame) -> DataFrame:
    """Per pair of single genres found in one song: songs with both, and songs with each.

    Songs are first counted per genre string, so a common string is taken apart once.
    """
    single = F.filter(
        F.transform(F.split("genre", ","), strip_space), lambda g: (g != "") & (g != "set()")
    )
    counted = songs.groupBy("genre").agg(F.count(F.lit(1)).alias("n"))
    parts = counted.select("n", F.array_sort(F.array_distinct(single)).alias("genres"))
    each = parts.select("n", F.explode("genres").alias("genre")).groupBy("genre").agg(F.sum("n").alias("songs"))
    both = F.flatten(F.transform("genres", lambda a, i: F.transform(
        F.slice("genres", i + 2, F.size("genres")), lambda b: F.struct(a.alias("genre_a"), b.alias("genre_b"))
    )))
    pairs = parts.select("n", F.explode(both).alias("pair")).groupBy("pair").agg(F.sum("n").alias("songs"))
    side = lambda x: each.select(F.col("genre").alias(f"genre_{x}"), F.col("songs").alias(f"songs_{x}"))
    return pairs.select("pair.*", "songs").join(side("a"), "genre_a").join(side("b"), "genre_b").select(
        "genre_a", "genre_b", "songs", "songs_a", "songs_b"
    )


# A guest credit in a title, such as "(feat. A & B)" or "[with C]"; the group holds the names.
GUEST_CREDIT = rf"(?i)[(\[](?:feat\.|featuring|with){PY_SPACE_CLASS}([^()\[\]]*)"


def artist_guest_songs(songs: DataFrame) -> DataFrame:
    """Per performer: the song rows of their own, and those whose title credits them as a guest.

    Guests are separated by commas and & signs.  An artist value is one name, whatever it holds.  Each task
    counts its names before they meet, so a performer with very many songs is no burden.
    """
    credits = F.regexp_extract_all("song", F.lit(GUEST_CREDIT), F.lit(1))
    guests = F.flatten(F.transform(credits, lambda c: F.transform(F.split(c, "[,&]"), strip_space)))
    named = F.coalesce(F.array_distinct(F.filter(guests, lambda g: g != "")), F.array().cast("array<string>"))
    credit = lambda name, own: F.struct(name.alias("name"), F.lit(own).alias("own"), F.lit(1 - own).alias("guest"))
    every = F.concat(F.array(credit(F.col("artist"), 1)), F.transform(named, lambda g: credit(g, 0)))
    return songs.select(F.inline(every)).groupBy("name").agg(
        F.sum("own").alias("own_songs"), F.sum("guest").alias("guest_songs")
    )


def approx_genre_frequency(songs: DataFrame, support: float = 0.001) -> DataFrame:
    """Genres whose share of rows reaches support, with their counts.

    The counts come from a partial-then-final aggregate, so they are exact and
    within any stated error; genres below support·N rows are left out, which
    lists every genre above 2·support and none below support / 2.
    """
    counted = songs.groupBy("genre").agg(F.count(F.lit(1)).alias("count"))
    total = songs.agg(F.count(F.lit(1))).scalar()
    return counted.where(F.col("count") >= total * F.lit(support)).orderBy(
        F.desc("count"), F.asc_nulls_first("genre")
    )


def run_songs_job(
    spark: SparkSession, song_texts: DataFrame, song_pickles: DataFrame, work_dir: str,
    longest_limit: int = 110, fastest_limit: int = 115, threshold: int = 200000,
) -> dict:
    """Parse, decode, validate and merge both sources into work_dir/songs, replacing it.

    See load_songs for what it stores and reports.
    """
    return load_songs(
        spark, text_records(song_texts), decoded_pickles(song_pickles), work_dir, longest_limit, fastest_limit, threshold
    )


def load_songs(
    spark: SparkSession, records: DataFrame, decoded: DataFrame, work_dir: str,
    longest_limit: int = 110, fastest_limit: int = 115, threshold: int = 200000,
) -> dict:
    """Validate and merge parsed text records and decoded pickles into work_dir/songs, replacing it.

    Pickle files are decoded once (the only Python step) into
    work_dir/decoded_pickles and text records are parsed and typed once into
    work_dir/checked_text; each then feeds both the accepted rows and the
    rejects.  Rejects go to the
    quarantine table work_dir/song_rejects.  Writes the JSON reports
    songs_longest.json and songs_long_fastest.json and prints the tempo summary
    and the genre frequencies.
    """
    from recordflow.sources.json_report import export_json

    decoded_path = f"{work_dir}/decoded_pickles"
    decoded.write.mode("overwrite").parquet(decoded_path)
    decoded = spark.read.parquet(decoded_path)
    checked_path = f"{work_dir}/checked_text"
    C.validate_with_defaults(records).write.mode("overwrite").parquet(checked_path)
    text_checked = spark.read.parquet(checked_path)
    pickle_checked = checked_pickles(decoded)
    songs_path = f"{work_dir}/songs"
    T.replace_table(merged_songs(text_checked, pickle_checked), songs_path, SONG_SCHEMA)
    rejects_path = f"{work_dir}/song_rejects"
    rejected_records(text_checked, pickle_checked, decoded).write.mode("overwrite").parquet(rejects_path)
    songs = T.read_table(spark, songs_path, SONG_SCHEMA)
    export_json(songs_longest(songs, longest_limit), f"{work_dir}/songs_longest.json", songs_longest_order())
    export_json(
        songs_long_fastest(songs, threshold, fastest_limit),
        f"{work_dir}/songs_long_fastest.json",
        songs_long_fastest_order(),
    )
    print_tempo_stats(songs_tempo_stats(songs))
    A.print_frequency("songs_genre_frequency", songs_genre_frequency(songs))
    return {"table": songs_path, "rejects": rejects_path, "decoded": decoded_path}
