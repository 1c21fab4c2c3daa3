"""Reports that compare buildings with their neighbours, and a building with its own past."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.operators.running import with_running
from recordflow.plans.buildings import LOADED_BUILDINGS_SQL
from recordflow.plans.reviews import BUILDING_REVIEW_STATS_SQL, building_review_stats
from recordflow.session import new_work_dir


def city_best_value(buildings: DataFrame, reviews: DataFrame) -> DataFrame:
    """The buildings of each city that no other one there beats on price and mean rating together.

    One building beats another if it costs no more, is rated no lower, and is better in one of the two.
    Means that agree to nine decimals are equal.  Buildings without a price or a rating are left
    out.  A building is unbeaten if it is the best rated at its price and better than all
    cheaper ones, so a running maximum over the prices of a city finds them without comparing pairs.
    """
    spark = buildings.sparkSession
    path = f"{new_work_dir(spark, 'best_value')}/rated"
    stats = building_review_stats(buildings, reviews).where("avg_rating is not null").select("id", "reviews", "avg_rating")
    priced = buildings.where("prob_price is not null").select("city", "id", "name", "prob_price")
    priced.join(stats, "id").withColumn("rated", F.round("avg_rating", 9)).write.parquet(path)
    rated = spark.read.parquet(path)
    best = rated.groupBy("city", "prob_price").agg(F.max("rated").alias("best"))
    unbeaten = with_running(best, "city", "prob_price", {"best": "max"}).where("best_before is null or best > best_before")
    unbeaten = unbeaten.select(F.col("city").alias("_city"), F.col("prob_price").alias("_price"), "best")
    same = F.col("city").eqNullSafe(F.col("_city")) & (F.col("prob_price") == F.col("_price")) & (F.col("rated") == F.col("best"))
    return rated.join(unbeaten, same, "left_semi").select("city", "id", "name", "prob_price", "reviews", "avg_rating")


def building_rating_shifts(reviews: DataFrame) -> DataFrame:
    """Per reviewed name, the moment since which it has been rated most differently from before.

    reviews holds raw review records; those without a name or a rating don't count.  Every moment at
    which a name was reviewed, but its first, splits its reviews into earlier ones and the rest.  With b
    and a reviews on the two sides and means that differ by d, a split has the strength
    b * a * d² / (b + a)², which is the part of the ratings' variance that it explains.  The
    strongest split is listed; of those that agree to nine decimals, the earliest.
    """
    moments = reviews.where("name is not null and rating is not null").groupBy("name", "received_at").agg(
        F.count("*").alias("n"), F.sum("rating").alias("total")
    )
    splits = with_running(moments, "name", "received_at", {"n": "sum", "total": "sum"}).where("n_before is not null")
    before, after = F.col("n_before"), F.col("n_all") - F.col("n_before")
    avg_before, avg_after = F.col("total_before") / before, (F.col("total_all") - F.col("total_before")) / after
    strength = (before / F.col("n_all")) * (after / F.col("n_all")) * (avg_after - avg_before) ** 2
    split = F.struct(
        F.round(strength, 9).alias("strength"), (-F.unix_micros("received_at")).alias("earliest"),
        F.col("received_at").alias("changed_at"), before.alias("reviews_before"), avg_before.alias("avg_before"),
        after.alias("reviews_after"), avg_after.alias("avg_after"),
    )
    return splits.groupBy("name").agg(F.max(split).alias("split")).select(
        "name", "split.changed_at", "split.reviews_before", "split.avg_before", "split.reviews_after", "split.avg_after"
    )


# ---- reference SQL (DuckDB dialect) over the raw tables `buildings` and `reviews` ----

CITY_BEST_VALUE_SQL = f"""
WITH stats AS ({BUILDING_REVIEW_STATS_SQL}),
{LOADED_BUILDINGS_SQL},
rated AS (
  SELECT b.city, b.id, b.name, b.prob_price, s.reviews, s.avg_rating
  FROM loaded b JOIN stats s ON b.id = s.id WHERE b.prob_price IS NOT NULL AND s.avg_rating IS NOT NULL
)
SELECT * FROM rated r WHERE NOT EXISTS (
  SELECT 1 FROM rated o
  WHERE o.city IS NOT DISTINCT FROM r.city
    AND o.prob_price <= r.prob_price AND round(o.avg_rating, 9) >= round(r.avg_rating, 9)
    AND (o.prob_price < r.prob_price OR round(o.avg_rating, 9) > round(r.avg_rating, 9)))
"""

BUILDING_RATING_SHIFTS_SQL = """
WITH rated AS (SELECT name, received_at, rating FROM reviews WHERE name IS NOT NULL AND rating IS NOT NULL),
moments AS (SELECT name, received_at, COUNT(*) AS n, SUM(rating) AS total FROM rated GROUP BY ALL),
sides AS (
  SELECT name, received_at AS changed_at,
         SUM(n) OVER before AS b, SUM(total) OVER before AS sb, SUM(n) OVER since AS a, SUM(total) OVER since AS sa
  FROM moments
  WINDOW before AS (PARTITION BY name ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
         since AS (PARTITION BY name ORDER BY received_at ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY name ORDER BY round(b * a * (sb / b - sa / a) ** 2 / ((a + b) * (a + b)), 9) DESC, changed_at) AS place
  FROM sides WHERE b IS NOT NULL
)
SELECT name, changed_at, CAST(b AS BIGINT) AS reviews_before, sb / b AS avg_before,
       CAST(a AS BIGINT) AS reviews_after, sa / a AS avg_after
FROM ranked WHERE place = 1
"""
