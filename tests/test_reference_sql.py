"""Each building and review report equals its reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from recordflow.plans import building_changes as BC
from recordflow.plans import buildings as B
from recordflow.plans import catalog as C
from recordflow.plans import comparisons as V
from recordflow.plans import price_periods as P
from recordflow.plans import reviews as R
from recordflow.plans import reviews_once as RO
from tests.compare import assert_same_rows, duckdb_rows

CASES = {
    "job_buildings": B.LOADED_TABLE_SQL,
    "insert_or_ignore": B.LOADED_TABLE_SQL,
    "table_scan": B.LOADED_TABLE_SQL,
    "items_cheapest": B.ITEMS_CHEAPEST_SQL,
    "items_price_stats": B.ITEMS_PRICE_STATS_SQL,
    "items_city_frequency": B.ITEMS_CITY_FREQUENCY_SQL,
    "items_above_mean": B.ITEMS_ABOVE_MEAN_SQL,
    "filter_above_mean": B.ABOVE_MEAN_SQL,
    "city_price_summary": B.CITY_PRICE_SUMMARY_SQL,
    "ignored_building_records": B.IGNORED_BUILDING_RECORDS_SQL,
    "infer_schema": B.INFER_SCHEMA_SQL,
    "export_json": B.EXPORT_JSON_SQL,
    "job_reviews": R.CHILD_TABLE_SQL,
    "append_rows": R.CHILD_TABLE_SQL,
    "join_inner": R.JOIN_INNER_SQL,
    "orphan_audit": R.ORPHAN_AUDIT_SQL,
    "reviews_top_rated": R.REVIEWS_TOP_RATED_SQL,
    "reviews_by_city": R.REVIEWS_BY_CITY_SQL,
    "filter_scalar_subquery": R.FILTER_SCALAR_SUBQUERY_SQL,
    "filter_and": R.FILTER_AND_SQL,
    "reviews_top_score": R.REVIEWS_TOP_SCORE_SQL,
    "building_review_stats": R.BUILDING_REVIEW_STATS_SQL,
    "review_rating_distribution": R.REVIEW_RATING_DISTRIBUTION_SQL,
    "reviews_per_name": R.REVIEWS_PER_NAME_SQL,
    "name_mismatch_audit": R.NAME_MISMATCH_AUDIT_SQL,
    "building_resend_changes": B.BUILDING_RESEND_CHANGES_SQL,
    "review_comment_repeats": R.REVIEW_COMMENT_REPEATS_SQL,
    "building_price_history": B.BUILDING_PRICE_HISTORY_SQL,
    "building_price_periods": P.BUILDING_PRICE_PERIODS_SQL,
    "city_best_buildings": R.CITY_BEST_BUILDINGS_SQL,
    "job_building_updates": BC.UPDATED_BUILDINGS_SQL,
    "job_batch_withdrawal": BC.WITHOUT_FIRST_BATCH_SQL,
    "job_reviews_once": RO.REVIEWS_ONCE_SQL,
    "city_best_value": V.CITY_BEST_VALUE_SQL,
    "building_rating_shifts": V.BUILDING_RATING_SHIFTS_SQL,
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_reference_sql(spark, name, folder):
    import os

    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    names, rows = duckdb_rows(CASES[name], data_dir)
    assert_same_rows(getattr(C, name)(spark, data_dir), rows, names)
