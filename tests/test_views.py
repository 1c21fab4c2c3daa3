"""SQL text with bound parameters over the stored tables gives the same rows as the report functions."""

from __future__ import annotations

import os

from recordflow.plans import buildings as B
from recordflow.plans import reviews as R
from recordflow.plans.inputs import read_input
from recordflow.plans.views import register_stored, run_sql


def test_parameterized_sql_matches_reports(spark, scratch_dir):
    data = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    B.load_buildings(spark, read_input(spark, data, "buildings"), f"{scratch_dir}/buildings", f"{scratch_dir}/rej")
    R.append_reviews(spark, read_input(spark, data, "reviews"), f"{scratch_dir}/reviews")
    assert register_stored(spark, scratch_dir) == ["items", "subitems"]

    cheapest = run_sql(
        spark, "SELECT * FROM items ORDER BY prob_price ASC NULLS FIRST, id LIMIT :k", k=110
    )
    table = B.read_buildings(spark, f"{scratch_dir}/buildings")
    assert [tuple(r) for r in cheapest.collect()] == [tuple(r) for r in B.items_cheapest(table, 110).collect()]

    busy = run_sql(
        spark,
        "WITH counted AS (SELECT name, COUNT(*) AS n FROM subitems GROUP BY name HAVING COUNT(*) >= :least) "
        "SELECT name, n FROM counted WHERE name IS NOT NULL",
        least=3,
    )
    reviews = R.read_reviews(spark, f"{scratch_dir}/reviews")
    per_name = R.reviews_per_name(reviews, table).where("name is not null and reviews >= 3")
    assert sorted(map(tuple, busy.collect())) == sorted(map(tuple, per_name.select("name", "reviews").collect()))
