"""Every job and report of the package, started from the folder of raw input tables.

Each function takes a SparkSession and data_dir, the folder holding
buildings.parquet, reviews.parquet, song_texts.parquet and song_pickles.parquet,
and returns a DataFrame.  Reports are lazy plans over the raw inputs (the
loaded tables they read are themselves plans, so Spark prunes and pushes
filters through the whole chain).  Reports that are delivered as a JSON file or
printed are computed once, delivered, and returned.  Jobs write their tables and report files
to a fresh folder under the session's shared checkpoint folder and return
the stored table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators import analytics as A
from recordflow.operators import tables as T
from recordflow.plans import building_changes as BC
from recordflow.plans import buildings as B
from recordflow.plans import comparisons as V
from recordflow.plans import price_periods as P
from recordflow.plans import reviews as R
from recordflow.plans import reviews_once as RO
from recordflow.plans import songs as S
from recordflow.plans.inputs import read_input
from recordflow.schemas import BUILDING_SCHEMA, SONG_SCHEMA
from recordflow.session import new_work_dir
from recordflow.sources.json_report import export_json as write_json_report
from recordflow.sources.json_report import read_json_report

# The cut between the two loads of the two-step load reports.
DEFAULT_CUTOFF = "2024-07-01 00:00:00"


def _buildings(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The keyed buildings table as a plan, limited to columns when a report needs only those."""
    return B.loaded_buildings(read_input(spark, data_dir, "buildings"), columns)


# The building columns the pair reports use.
PAIR_BUILDING_COLUMNS = ["id", "name", "city", "prob_price"]


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.review_rows(read_input(spark, data_dir, "reviews"))


def _song_parts(spark: SparkSession, data_dir: str, work: str | None = None):
    """Both song inputs and their checked records; with work, pickles are decoded once and kept there."""
    texts = read_input(spark, data_dir, "song_texts")
    pickles = read_input(spark, data_dir, "song_pickles")
    decoded = S.decoded_pickles(pickles)
    if work:
        decoded.write.parquet(f"{work}/decoded_pickles")
        decoded = spark.read.parquet(f"{work}/decoded_pickles")
    return texts, pickles, decoded, S.checked_text(texts), S.checked_pickles(decoded)


def _songs(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    _, _, _, text_checked, pickle_checked = _song_parts(spark, data_dir, work)
    return S.merged_songs(text_checked, pickle_checked)


def _kept(report: DataFrame, name: str) -> tuple[DataFrame, str]:
    """A bounded report written to a folder of its own, so that delivering it computes it once."""
    work = new_work_dir(report.sparkSession, name)
    report.write.parquet(f"{work}/rows")
    return report.sparkSession.read.parquet(f"{work}/rows"), work


def _exported(report: DataFrame, name: str, order: list[Column]) -> DataFrame:
    """Write a report as a JSON array file and return its rows in the same order."""
    rows, work = _kept(report, name)
    write_json_report(rows, f"{work}/{name}.json", order)
    return rows.orderBy(*order)


# ---- buildings ----


def job_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "job_buildings")
    result = B.run_buildings_job(spark, read_input(spark, data_dir, "buildings"), work)
    return B.read_buildings(spark, result["table"])


def insert_or_ignore(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    work = new_work_dir(spark, "insert_or_ignore")
    raw = read_input(spark, data_dir, "buildings")
    B.load_in_two_steps(spark, raw, f"{work}/buildings", f"{work}/building_rejects", cutoff)
    return B.read_buildings(spark, f"{work}/buildings")


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "table_scan")
    B.load_buildings(spark, read_input(spark, data_dir, "buildings"), f"{work}/buildings", f"{work}/rejects")
    return B.read_buildings(spark.newSession(), f"{work}/buildings")


def infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.infer_schema(read_input(spark, data_dir, "buildings"))


def ignored_building_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.ignored_building_records(read_input(spark, data_dir, "buildings"))


def building_resend_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.building_resend_changes(read_input(spark, data_dir, "buildings"))


def building_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.building_price_history(read_input(spark, data_dir, "buildings"))


def building_price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.building_price_periods(read_input(spark, data_dir, "buildings"), read_input(spark, data_dir, "reviews"))


def job_building_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "job_building_updates")
    return B.read_buildings(spark, BC.run_updates_job(spark, read_input(spark, data_dir, "buildings"), work))


def job_batch_withdrawal(spark: SparkSession, data_dir: str, batch: str | None = None) -> DataFrame:
    """Loads every batch, then withdraws one: by default the one that arrived first."""
    work = new_work_dir(spark, "job_batch_withdrawal")
    raw = read_input(spark, data_dir, "buildings")
    B.load_buildings(spark, raw, f"{work}/buildings", f"{work}/building_rejects")
    batch = BC.first_batch(raw) if batch is None else batch
    if batch is not None:
        BC.withdraw_batch(spark, raw, work, batch)
    return B.read_buildings(spark, f"{work}/buildings")


def items_cheapest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _exported(B.items_cheapest(_buildings(spark, data_dir)), "items_cheapest", B.by_price_then_id(True))


def items_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    stats, _ = _kept(B.items_price_stats(_buildings(spark, data_dir, ["prob_price"])), "items_price_stats")
    B.print_price_stats(stats)
    return stats


def items_city_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    counts, _ = _kept(B.items_city_frequency(_buildings(spark, data_dir, ["city"])), "items_city_frequency")
    counts = counts.orderBy(*A.frequency_order("city"))
    A.print_frequency("items_city_frequency", counts)
    return counts


def items_above_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    path = f"{new_work_dir(spark, 'items_above_mean')}/items_above_mean.json"
    return B.export_items_above_mean(_buildings(spark, data_dir), path)


def filter_above_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.filter_above_mean(_buildings(spark, data_dir))


def city_price_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.city_price_summary(_buildings(spark, data_dir, ["city", "prob_price"]))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return B.approx_price_quantiles(_buildings(spark, data_dir, ["prob_price"]))


def export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """items_cheapest written to a JSON file and read back."""
    work = new_work_dir(spark, "export_json")
    report = B.items_cheapest(_buildings(spark, data_dir))
    order = [F.asc_nulls_first("prob_price"), F.asc("id")]
    path = f"{work}/items_cheapest.json"
    write_json_report(report, path, order)
    return read_json_report(spark, path, BUILDING_SCHEMA)


# ---- reviews ----


def job_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "job_reviews")
    B.load_buildings(spark, read_input(spark, data_dir, "buildings"), f"{work}/buildings", f"{work}/rejects")
    result = R.run_reviews_job(spark, read_input(spark, data_dir, "reviews"), work)
    return R.read_reviews(spark, result["table"])


def append_rows(spark: SparkSession, data_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    work = new_work_dir(spark, "append_rows")
    R.append_in_two_steps(spark, read_input(spark, data_dir, "reviews"), f"{work}/reviews", cutoff)
    return R.read_reviews(spark, f"{work}/reviews")


def join_inner(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.join_inner(_buildings(spark, data_dir, PAIR_BUILDING_COLUMNS), _reviews(spark, data_dir))


def orphan_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.orphan_audit(_reviews(spark, data_dir), _buildings(spark, data_dir, ["name"]))


def reviews_top_rated(spark: SparkSession, data_dir: str) -> DataFrame:
    report = R.reviews_top_rated(join_inner(spark, data_dir))
    return _exported(report, "reviews_top_rated", R.reviews_top_rated_order())


def reviews_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    report = R.reviews_by_city(_buildings(spark, data_dir, PAIR_BUILDING_COLUMNS), _reviews(spark, data_dir))
    return _exported(report, "reviews_by_city", R.reviews_by_city_order())


def filter_scalar_subquery(spark: SparkSession, data_dir: str) -> DataFrame:
    buildings = _buildings(spark, data_dir, PAIR_BUILDING_COLUMNS)
    return R.filter_scalar_subquery(R.join_inner(buildings, _reviews(spark, data_dir)), buildings)


def filter_and(spark: SparkSession, data_dir: str) -> DataFrame:
    buildings = _buildings(spark, data_dir, PAIR_BUILDING_COLUMNS)
    return R.filter_and(R.join_inner(buildings, _reviews(spark, data_dir)), buildings)


def reviews_top_score(spark: SparkSession, data_dir: str) -> DataFrame:
    report = R.reviews_top_score(filter_and(spark, data_dir))
    return _exported(report, "reviews_top_score", R.reviews_top_score_order())


def building_review_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.building_review_stats(_buildings(spark, data_dir, ["id", "name"]), _reviews(spark, data_dir))


def city_best_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.city_best_buildings(_buildings(spark, data_dir, PAIR_BUILDING_COLUMNS), _reviews(spark, data_dir))


def city_best_value(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.city_best_value(_buildings(spark, data_dir, PAIR_BUILDING_COLUMNS), _reviews(spark, data_dir))


def building_rating_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return V.building_rating_shifts(read_input(spark, data_dir, "reviews"))


def job_reviews_once(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "job_reviews_once")
    B.load_buildings(spark, read_input(spark, data_dir, "buildings"), f"{work}/buildings", f"{work}/rejects")
    return spark.read.parquet(RO.run_reviews_once_job(spark, read_input(spark, data_dir, "reviews"), work))


def review_rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.review_rating_distribution(_reviews(spark, data_dir))


def reviews_per_name(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.reviews_per_name(_reviews(spark, data_dir), _buildings(spark, data_dir, ["name"]))


def name_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.name_mismatch_audit(_reviews(spark, data_dir), _buildings(spark, data_dir, ["name"]))


def comment_word_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.comment_word_ratings(_reviews(spark, data_dir))


def job_review_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads both tables, then repairs the stored reviews' names in a table of their own."""
    work = new_work_dir(spark, "job_review_repair")
    B.load_buildings(spark, read_input(spark, data_dir, "buildings"), f"{work}/buildings", f"{work}/rejects")
    R.append_reviews(spark, read_input(spark, data_dir, "reviews"), f"{work}/reviews")
    return spark.read.parquet(R.run_repair_job(spark, work))


def review_comment_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.review_comment_repeats(_reviews(spark, data_dir))


def approx_distinct_review_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.approx_distinct_review_names(_reviews(spark, data_dir))


# ---- songs ----


def job_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "job_songs")
    texts = read_input(spark, data_dir, "song_texts")
    pickles = read_input(spark, data_dir, "song_pickles")
    result = S.run_songs_job(spark, texts, pickles, work)
    return T.read_table(spark, result["table"], SONG_SCHEMA)


def replace_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The songs of both sources written as the whole content of their table."""
    path = f"{new_work_dir(spark, 'replace_table')}/songs"
    T.replace_table(_songs(spark, data_dir), path, SONG_SCHEMA)
    return T.read_table(spark, path, SONG_SCHEMA)


def ingest_kv_text(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.text_records(read_input(spark, data_dir, "song_texts"))


def ingest_pickle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decodes every pickle file once, lists the unusable ones with their reason, and returns the records."""
    work = new_work_dir(spark, "ingest_pickle")
    _, _, decoded, _, _ = _song_parts(spark, data_dir, work)
    S.rejected_pickle_files(decoded).write.parquet(f"{work}/rejected_files")
    return S.pickle_records(decoded)


def conform_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.conform_fields(read_input(spark, data_dir, "song_texts"))


def validate_with_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    from recordflow.operators.conform import accepted

    return accepted(S.checked_text(read_input(spark, data_dir, "song_texts")))


def validate_required(spark: SparkSession, data_dir: str) -> DataFrame:
    from recordflow.operators.conform import accepted

    decoded = S.decoded_pickles(read_input(spark, data_dir, "song_pickles"))
    return accepted(S.checked_pickles(decoded))


def rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the rejects of both sources to a quarantine table and reads it."""
    work = new_work_dir(spark, "rejected_records")
    _, _, decoded, text_checked, pickle_checked = _song_parts(spark, data_dir, work)
    S.rejected_records(text_checked, pickle_checked, decoded).write.parquet(f"{work}/song_rejects")
    return spark.read.schema(S.REJECT_SCHEMA).parquet(f"{work}/song_rejects")


def rejected_pickle_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The song pickle files that could not be used, with the full reason."""
    return S.rejected_pickle_files(S.decoded_pickles(read_input(spark, data_dir, "song_pickles")))


def rejects_by_error(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.rejects_by_error(rejected_records(spark, data_dir))


def song_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    work = new_work_dir(spark, "song_load_summary")
    texts, pickles, decoded, text_checked, pickle_checked = _song_parts(spark, data_dir, work)
    return S.song_load_summary(texts, pickles, text_checked, decoded, pickle_checked)


def songs_longest(spark: SparkSession, data_dir: str) -> DataFrame:
    return _exported(S.songs_longest(_songs(spark, data_dir)), "songs_longest", S.songs_longest_order())


def songs_tempo_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    stats, _ = _kept(S.songs_tempo_stats(_songs(spark, data_dir)), "songs_tempo_stats")
    S.print_tempo_stats(stats)
    return stats


def songs_genre_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    counts, _ = _kept(S.songs_genre_frequency(_songs(spark, data_dir)), "songs_genre_frequency")
    counts = counts.orderBy(*A.frequency_order("genre"))
    A.print_frequency("songs_genre_frequency", counts)
    return counts


def songs_long_fastest(spark: SparkSession, data_dir: str) -> DataFrame:
    report = S.songs_long_fastest(_songs(spark, data_dir))
    return _exported(report, "songs_long_fastest", S.songs_long_fastest_order())


def filter_greater(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.filter_greater(_songs(spark, data_dir))


def genre_tempo_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.genre_tempo_summary(_songs(spark, data_dir))


def songs_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.songs_by_year(_songs(spark, data_dir))


def artist_song_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.artist_song_counts(_songs(spark, data_dir))


def song_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.song_duplicates(replace_table(spark, data_dir))


def song_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.song_catalog(replace_table(spark, data_dir))


def artist_guest_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.artist_guest_songs(replace_table(spark, data_dir))


def song_source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, _, text_checked, pickle_checked = _song_parts(spark, data_dir)
    return S.song_source_overlap(text_checked, pickle_checked)


def approx_genre_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.approx_genre_frequency(_songs(spark, data_dir, new_work_dir(spark, "approx_genre_frequency")))


def genre_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.genre_pairs(_songs(spark, data_dir, new_work_dir(spark, "genre_pairs")))
