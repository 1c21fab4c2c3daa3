"""Reviews: the unkeyed child table of review records and the join reports.

A review names the building it is about; the reference from review name to
building name is declared but never enforced, so orphans load like any other
row and are only reported.  Names match byte for byte: no trimming, case
folding or Unicode normalization.

One building name can draw a large share of all reviews.  The joins below let
Spark pick the strategy (a broadcast only when the runtime size of the
buildings side is known to be small, else a sort-merge join whose hot
partitions adaptive execution splits), and the per-city and per-building
statistics aggregate reviews per name before the join, so the fan-out of a hot
name is never materialised for them.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from recordflow.operators import analytics as A
from recordflow.operators import tables as T
from recordflow.plans.buildings import LOADED_BUILDINGS_SQL
from recordflow.schemas import REVIEW_COLUMNS, REVIEW_FIELDS, REVIEW_SCHEMA
from recordflow.session import ship_package

# Columns of a building-review pair: the building's id, name, city and price,
# then the review's four scores.
PAIR_COLUMNS = ["id", "name", "city", "prob_price", "rating", "convenience", "security", "functionality"]


def review_rows(raw: DataFrame) -> DataFrame:
    """The six review fields of every raw record, unchanged."""
    return raw.select(*[F.col(n).cast(t).alias(n) for n, t in REVIEW_COLUMNS])


def append_reviews(spark: SparkSession, raw: DataFrame, table_path: str) -> None:
    """Append every review record, repeats kept, creating the child table if absent."""
    T.append_rows(spark, review_rows(raw), table_path, REVIEW_SCHEMA)


def append_in_two_steps(spark: SparkSession, raw: DataFrame, table_path: str, cutoff: str) -> None:
    """Append the records received before cutoff, then the rest."""
    before = F.col("received_at") < F.lit(f"{cutoff}Z").cast("timestamp")
    append_reviews(spark, raw.where(before), table_path)
    append_reviews(spark, raw.where(~before), table_path)


def read_reviews(spark: SparkSession, table_path: str) -> DataFrame:
    return T.read_table(spark, table_path, REVIEW_SCHEMA)


def join_inner(buildings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Every (building, review) pair with byte-equal non-NULL names; many-to-many."""
    b = buildings.select("id", "name", "city", "prob_price")
    r = reviews.select("name", "rating", "convenience", "security", "functionality")
    return b.join(r, "name", "inner").select(*PAIR_COLUMNS)


def orphan_audit(reviews: DataFrame, buildings: DataFrame) -> DataFrame:
    """Review rows whose non-NULL name equals no building name; repeats kept."""
    names = buildings.select("name").where(F.col("name").isNotNull())
    return reviews.where(F.col("name").isNotNull()).join(names, "name", "left_anti").select(*REVIEW_FIELDS)


def mean_price(buildings: DataFrame) -> Column:
    """Mean of the buildings' non-NULL prices, each building once, as a scalar subquery."""
    return A.mean_of(buildings, "prob_price")


def filter_scalar_subquery(pairs: DataFrame, buildings: DataFrame) -> DataFrame:
    """Pairs whose price is strictly above the buildings table's own mean price."""
    return pairs.where(F.col("prob_price") > mean_price(buildings))


def filter_and(pairs: DataFrame, buildings: DataFrame, rating: float = 4.0) -> DataFrame:
    """Pairs with rating above rating and price above the buildings' mean price."""
    return pairs.where((F.col("rating") > F.lit(rating)) & (F.col("prob_price") > mean_price(buildings)))


def reviews_top_rated_order() -> list[Column]:
    return [
        F.desc_nulls_last("rating"),
        F.asc_nulls_first("id"),
        F.asc_nulls_first("convenience"),
        F.asc_nulls_first("security"),
        F.asc_nulls_first("name"),
        F.asc_nulls_first("city"),
        F.asc_nulls_first("prob_price"),
    ]


def reviews_top_rated(pairs: DataFrame, limit: int = 100) -> DataFrame:
    """The limit best-rated pairs: id, name, city, prob_price, rating, convenience, security."""
    cols = ["id", "name", "city", "prob_price", "rating", "convenience", "security"]
    return A.top_k(pairs.select(*cols), reviews_top_rated_order(), limit)


def _score(c: str = "") -> Column:
    return F.col(f"{c}convenience") + F.col(f"{c}security") + F.col(f"{c}functionality")


def reviews_top_score_order() -> list[Column]:
    return [
        F.desc_nulls_last("total_score"),
        F.asc_nulls_first("name"),
        F.asc_nulls_first("city"),
        F.asc_nulls_first("prob_price"),
        F.asc_nulls_first("rating"),
    ]


def reviews_top_score(selected: DataFrame, limit: int = 100) -> DataFrame:
    """The limit pairs of highest convenience + security + functionality (NULL if any is NULL)."""
    scored = selected.select("name", "city", "prob_price", "rating", _score().alias("total_score"))
    return A.top_k(scored, reviews_top_score_order(), limit)


def _per_name(reviews: DataFrame) -> DataFrame:
    """Per review name: counts and sums needed by the pair statistics.

    This runs as a partial aggregate in every map task, so a hot name leaves
    each task as one row.
    """
    score = _score()
    return reviews.where(F.col("name").isNotNull()).groupBy("name").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("rating").alias("rating_sum"),
        F.count("rating").alias("rating_n"),
        F.sum("security").alias("security_sum"),
        F.count("security").alias("security_n"),
        F.sum(score).alias("score_sum"),
        F.count(score).alias("score_n"),
    )


def reviews_by_city_order() -> list[Column]:
    return [F.desc_nulls_last("avg_rating"), F.asc_nulls_first("city")]


def reviews_by_city(buildings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per building city over the pairs: total_items and mean rating, price and security.

    Equal to grouping join_inner by city, but computed from per-name partial
    sums: each building contributes its name's sums, and its price weighted by
    the review count of its name.
    """
    per_name = _per_name(reviews)
    b = buildings.select("name", "city", "prob_price").where(F.col("name").isNotNull())
    joined = b.join(per_name, "name", "inner")
    priced = F.col("prob_price").isNotNull()
    grouped = joined.groupBy("city").agg(
        F.sum("n").alias("total_items"),
        F.sum("rating_sum").alias("rating_sum"),
        F.sum("rating_n").alias("rating_n"),
        F.sum(F.when(priced, F.col("prob_price").cast("decimal(38,0)") * F.col("n"))).alias("price_sum"),
        F.sum(F.when(priced, F.col("n"))).alias("price_n"),
        F.sum("security_sum").alias("security_sum"),
        F.sum("security_n").alias("security_n"),
    )

    def ratio(s, n):
        return F.when(F.col(n) > 0, F.col(s).cast("double") / F.col(n))

    return grouped.select(
        "city",
        F.col("total_items").cast("bigint").alias("total_items"),
        ratio("rating_sum", "rating_n").alias("avg_rating"),
        ratio("price_sum", "price_n").alias("avg_price"),
        ratio("security_sum", "security_n").alias("avg_security"),
    ).orderBy(F.desc_nulls_last("avg_rating"), F.asc_nulls_first("city"))


def building_review_stats(buildings: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per building: matching reviews (0 if none), mean rating and mean combined score."""
    per_name = _per_name(reviews)
    joined = buildings.select("id", "name").join(per_name, "name", "left")
    return joined.select(
        "id",
        "name",
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("reviews"),
        F.when(F.col("rating_n") > 0, F.col("rating_sum") / F.col("rating_n")).alias("avg_rating"),
        F.when(F.col("score_n") > 0, F.col("score_sum").cast("double") / F.col("score_n")).alias("avg_total_score"),
    )


def city_best_buildings(buildings: DataFrame, reviews: DataFrame, limit: int = 3) -> DataFrame:
    """The best-rated buildings of each city: by mean rating, then number of reviews, then id.

    Means that agree to nine decimals tie.  Buildings without a rating have no rank.
    """
    rated = building_review_stats(buildings, reviews).where("avg_rating is not null")
    known = rated.select("id", "reviews", "avg_rating").join(buildings.select("id", "city", "name", "prob_price"), "id")
    best = Window.partitionBy("city").orderBy(F.desc(F.round("avg_rating", 9)), F.desc("reviews"), "id")
    ranked = known.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= limit)
    return ranked.select("city", "rank", "id", "name", "prob_price", "reviews", "avg_rating")


def review_rating_distribution(reviews: DataFrame) -> DataFrame:
    """Review rows per rating value; NULL is its own group."""
    return reviews.groupBy("rating").agg(F.count(F.lit(1)).alias("reviews")).orderBy(F.asc_nulls_first("rating"))


def reviews_per_name(reviews: DataFrame, buildings: DataFrame) -> DataFrame:
    """Per review name: review rows and buildings with exactly that name (0 for NULL and orphans)."""
    per_review = reviews.groupBy("name").agg(F.count(F.lit(1)).alias("reviews"))
    per_building = (
        buildings.where(F.col("name").isNotNull()).groupBy("name").agg(F.count(F.lit(1)).alias("buildings"))
    )
    return per_review.join(per_building, "name", "left").select(
        "name", "reviews", F.coalesce(F.col("buildings"), F.lit(0)).cast("bigint").alias("buildings")
    )


@pandas_udf(StringType())
def near_key(names: pd.Series) -> pd.Series:
    """A name stripped of white space at both ends (as str.strip(), U+001C..U+001F included), in NFC form."""
    return names.map(lambda s: None if s is None else unicodedata.normalize("NFC", s.strip()))


def name_mismatch_audit(reviews: DataFrame, buildings: DataFrame) -> DataFrame:
    """Orphan review names that equal a building name after stripping and NFC normalization.

    Reviews are first counted per name, and building names are made distinct, so
    the joins and the Python helper see names, not reviews.
    """
    ship_package(reviews.sparkSession)
    known = buildings.select("name").where(F.col("name").isNotNull())
    counted = reviews.where(F.col("name").isNotNull()).groupBy("name").agg(F.count(F.lit(1)).alias("reviews"))
    orphans = counted.join(known, "name", "left_anti")
    orphan_keys = orphans.select(F.col("name").alias("review_name"), "reviews", near_key("name").alias("k"))
    names = buildings.where(F.col("name").isNotNull()).select("name").distinct()
    building_keys = names.select(F.col("name").alias("building_name"), near_key("name").alias("k"))
    return orphan_keys.join(building_keys, "k", "inner").select(
        "review_name", "building_name", F.col("reviews").cast("bigint").alias("reviews")
    )


def repair_names(reviews: DataFrame, buildings: DataFrame) -> DataFrame:
    """Every review row with the building name it means, how that was found, and the name as given.

    status is none (no name), exact, or, for names equal to no building's until stripped and in NFC
    form: repaired (one such building name), ambiguous (several) or orphan (none).  Each distinct
    name is resolved once, and only names that miss their building are joined back to the reviews.
    """
    ship_package(reviews.sparkSession)
    known = buildings.select("name").where("name is not null").distinct()
    by_key = known.groupBy(near_key("name").alias("k")).agg(F.min("name").alias("near"), F.count("*").alias("names"))
    given = reviews.select("name").where("name is not null").distinct()
    missed = given.join(known, "name", "left_anti").select(F.col("name").alias("given_name"), near_key("name").alias("k"))
    status = F.when(F.col("names") == 1, "repaired").when(F.col("names") > 1, "ambiguous").otherwise("orphan")
    found = missed.join(by_key, "k", "left").select("given_name", F.when(F.col("names") == 1, F.col("near")).alias("near"), status.alias("found"))
    joined = reviews.withColumnRenamed("name", "given_name").join(found, "given_name", "left")
    others = [c for c in REVIEW_FIELDS if c != "name"]
    status = F.when(F.col("given_name").isNull(), "none").otherwise(F.coalesce("found", F.lit("exact")))
    return joined.select(F.coalesce("near", "given_name").alias("name"), "given_name", status.alias("status"), *others)


def review_comment_repeats(reviews: DataFrame) -> DataFrame:
    """Comment texts that occur in more than one review row, with how often and for how many names.

    Comments compare byte for byte (leading spaces and a trailing newline
    included).  reviews counts rows, repeats included; names counts distinct
    non-NULL building names.  Both are partial aggregates per comment, so a
    comment repeated across many tasks reaches the shuffle once per task.
    """
    return (
        reviews.where(F.col("comment").isNotNull())
        .groupBy("comment")
        .agg(F.count(F.lit(1)).alias("reviews"), F.count_distinct("name").alias("names"))
        .where(F.col("reviews") > 1)
    )


@pandas_udf(StringType())
def lower_nfc(texts: pd.Series) -> pd.Series:
    """A text in NFC form and lower case."""
    return texts.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).lower())


def comment_word_ratings(reviews: DataFrame) -> DataFrame:
    """Per word of the review comments: the reviews that use it, and their mean rating.

    A word is a letter with the letters and combining marks that follow it, in NFC form and lower
    case.  Words are added up in every task before they meet, so common words are no burden.
    """
    ship_package(reviews.sparkSession)
    texts = reviews.where("comment is not null").select("rating", lower_nfc("comment").alias("text"))
    words = F.array_distinct(F.regexp_extract_all("text", F.lit(r"\p{L}[\p{L}\p{M}]*"), F.lit(0)))
    return texts.select("rating", F.explode(words).alias("word")).groupBy("word").agg(
        F.count("*").alias("reviews"), F.avg("rating").alias("avg_rating")
    )


def approx_distinct_review_names(reviews: DataFrame, buckets_log2: int = 16) -> DataFrame:
    """Estimated number of distinct non-NULL review names, within 0.4 % in most cases.

    Every task fills a HyperLogLog sketch of at most 64 kB, and the sketches are merged.  They hold
    hashes of the names, because a sketch of texts passes over the empty one.
    """
    sketch = F.hll_sketch_agg(F.when(F.col("name").isNotNull(), F.xxhash64("name")), buckets_log2)
    return reviews.agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).alias("distinct_names"))


def export_join_reports(buildings: DataFrame, reviews: DataFrame, folder: str, limit: int = 100) -> None:
    """Write reviews_top_rated.json, reviews_by_city.json and reviews_top_score.json to folder."""
    from recordflow.sources.json_report import export_json

    pairs = join_inner(buildings, reviews)
    export_json(reviews_top_rated(pairs, limit), f"{folder}/reviews_top_rated.json", reviews_top_rated_order())
    by_city = reviews_by_city(buildings, reviews)
    export_json(by_city, f"{folder}/reviews_by_city.json", reviews_by_city_order())
    top_score = reviews_top_score(filter_and(pairs, buildings), limit)
    export_json(top_score, f"{folder}/reviews_top_score.json", reviews_top_score_order())


def run_repair_job(spark: SparkSession, work_dir: str, limit: int = 100) -> str:
    """Repair the names of the stored reviews in a table of their own and rerun the join reports on it.

    Reads work_dir/reviews and work_dir/buildings, which stay as they are, replaces
    work_dir/repaired_reviews and writes the reports to work_dir/repaired.  Returns the table's place.
    """
    from recordflow.plans.buildings import read_buildings

    buildings = read_buildings(spark, f"{work_dir}/buildings")
    path = f"{work_dir}/repaired_reviews"
    repair_names(read_reviews(spark, f"{work_dir}/reviews"), buildings).write.mode("overwrite").parquet(path)
    export_join_reports(buildings, spark.read.parquet(path), f"{work_dir}/repaired", limit)
    return path


def run_reviews_job(spark: SparkSession, raw: DataFrame, work_dir: str, limit: int = 100) -> dict:
    """Append raw to the child table under work_dir and produce the three join reports.

    The buildings table must already be stored at work_dir/buildings; it is only
    read.  Orphan reviews are counted and reported, never refused.
    """
    from recordflow.plans.buildings import read_buildings

    table_path = f"{work_dir}/reviews"
    buildings = read_buildings(spark, f"{work_dir}/buildings")
    append_reviews(spark, raw, table_path)
    reviews = read_reviews(spark, table_path)
    export_join_reports(buildings, reviews, work_dir, limit)
    orphan_path = f"{work_dir}/orphan_reviews"
    orphan_audit(reviews, buildings).write.mode("overwrite").parquet(orphan_path)
    orphans = spark.read.parquet(orphan_path).count()
    print(f"orphan_audit: {orphans} review rows name no building")
    return {"table": table_path, "orphans": orphan_path, "orphan_rows": orphans}


# ---- reference SQL (DuckDB dialect) over the raw tables `buildings` and `reviews` ----

_PAIRS_SQL = f"""{LOADED_BUILDINGS_SQL},
pairs AS (
  SELECT b.id, b.name, b.city, b.prob_price, r.rating, r.convenience, r.security, r.functionality
  FROM loaded b JOIN reviews r ON b.name = r.name
)"""

CHILD_TABLE_SQL = "SELECT name, rating, convenience, security, functionality, comment FROM reviews"

JOIN_INNER_SQL = f"WITH {_PAIRS_SQL} SELECT * FROM pairs"

ORPHAN_AUDIT_SQL = f"""WITH {LOADED_BUILDINGS_SQL}
SELECT r.name, r.rating, r.convenience, r.security, r.functionality, r.comment
FROM reviews r
WHERE r.name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM loaded b WHERE b.name = r.name)"""

REVIEWS_TOP_RATED_SQL = f"""WITH {_PAIRS_SQL}
SELECT id, name, city, prob_price, rating, convenience, security FROM pairs
ORDER BY rating DESC NULLS LAST, id NULLS FIRST, convenience NULLS FIRST, security NULLS FIRST
LIMIT 100"""

REVIEWS_BY_CITY_SQL = f"""WITH {_PAIRS_SQL}
SELECT city, COUNT(*) AS total_items, AVG(rating) AS avg_rating, AVG(prob_price) AS avg_price,
       AVG(security) AS avg_security
FROM pairs GROUP BY city ORDER BY avg_rating DESC NULLS LAST, city NULLS FIRST"""

# The running count per city once every review has arrived.
CITY_REVIEW_COUNTS_SQL = f"""WITH {_PAIRS_SQL}
SELECT city, COUNT(*) AS total_items FROM pairs GROUP BY city"""

FILTER_SCALAR_SUBQUERY_SQL = f"""WITH {_PAIRS_SQL}
SELECT * FROM pairs WHERE prob_price > (SELECT AVG(prob_price) FROM loaded)"""

FILTER_AND_SQL = f"""WITH {_PAIRS_SQL}
SELECT * FROM pairs WHERE rating > 4 AND prob_price > (SELECT AVG(prob_price) FROM loaded)"""

REVIEWS_TOP_SCORE_SQL = f"""WITH {_PAIRS_SQL}
SELECT name, city, prob_price, rating, convenience + security + functionality AS total_score
FROM pairs WHERE rating > 4 AND prob_price > (SELECT AVG(prob_price) FROM loaded)
ORDER BY total_score DESC NULLS LAST, name NULLS FIRST, city NULLS FIRST,
         prob_price NULLS FIRST, rating NULLS FIRST
LIMIT 100"""

BUILDING_REVIEW_STATS_SQL = f"""WITH {LOADED_BUILDINGS_SQL}
SELECT b.id, b.name, COUNT(r.name) AS reviews, AVG(r.rating) AS avg_rating,
       AVG(r.convenience + r.security + r.functionality) AS avg_total_score
FROM loaded b LEFT JOIN reviews r ON b.name = r.name
GROUP BY b.id, b.name"""

REVIEW_RATING_DISTRIBUTION_SQL = "SELECT rating, COUNT(*) AS reviews FROM reviews GROUP BY rating"

REVIEWS_PER_NAME_SQL = f"""WITH {LOADED_BUILDINGS_SQL},
per_building AS (SELECT name, COUNT(*) AS buildings FROM loaded WHERE name IS NOT NULL GROUP BY name)
SELECT r.name, COUNT(*) AS reviews, COALESCE(MAX(p.buildings), 0) AS buildings
FROM reviews r LEFT JOIN per_building p ON r.name = p.name
GROUP BY r.name"""

# The white space characters Python's str.strip() removes, as DuckDB code points.
_STRIP_CHARS = " || ".join(
    f"chr({c})"
    for c in [9, 10, 11, 12, 13, 28, 29, 30, 31, 32, 133, 160, 5760, *range(8192, 8203), 8232, 8233, 8239, 8287, 12288]
)

NAME_MISMATCH_AUDIT_SQL = f"""WITH {LOADED_BUILDINGS_SQL},
orphans AS (
  SELECT r.name, COUNT(*) AS reviews FROM reviews r
  WHERE r.name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM loaded b WHERE b.name = r.name)
  GROUP BY r.name
),
names AS (SELECT DISTINCT name FROM loaded WHERE name IS NOT NULL)
SELECT o.name AS review_name, n.name AS building_name, o.reviews
FROM orphans o JOIN names n
  ON nfc_normalize(trim(o.name, {_STRIP_CHARS})) = nfc_normalize(trim(n.name, {_STRIP_CHARS}))"""

# Comments that occur in more than one review row.
REVIEW_COMMENT_REPEATS_SQL = """
SELECT comment, COUNT(*) AS reviews, COUNT(DISTINCT name) AS names
FROM reviews WHERE comment IS NOT NULL GROUP BY comment HAVING COUNT(*) > 1
"""

CITY_BEST_BUILDINGS_SQL = f"""
WITH stats AS ({BUILDING_REVIEW_STATS_SQL}),
{LOADED_BUILDINGS_SQL},
ranked AS (
  SELECT b.city, row_number() OVER (
           PARTITION BY b.city ORDER BY round(s.avg_rating, 9) DESC, s.reviews DESC, b.id) AS rank,
         b.id, b.name, b.prob_price, s.reviews, s.avg_rating
  FROM stats s JOIN loaded b ON s.id = b.id WHERE s.avg_rating IS NOT NULL
)
SELECT city, CAST(rank AS INTEGER) AS rank, id, name, prob_price, reviews, avg_rating FROM ranked WHERE rank <= 3
"""
