"""Reviews without those sent again.

A record is known by its batch and its place in it.  Records with a comment that agree in all six
fields are one review, sent several times.  Records without a comment are too alike to be told
apart, so each of them is a review of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators import tables as T
from recordflow.plans import reviews as R
from recordflow.plans.buildings import RECORD_IDENT, read_buildings
from recordflow.schemas import REVIEW_FIELDS

ONCE_COLUMNS = [*REVIEW_FIELDS, "first_received", "times_sent"]


def add_records(spark: SparkSession, raw: DataFrame, path: str) -> None:
    """Add the records of raw to those stored at path, leaving out the ones that are there already."""
    records = raw.select(*RECORD_IDENT, "received_at", *REVIEW_FIELDS).dropDuplicates(RECORD_IDENT)
    T.create_if_absent(spark, path, records.schema)
    known = spark.read.schema(records.schema).parquet(path).select(*RECORD_IDENT)
    records.join(known, RECORD_IDENT, "left_anti").write.mode("append").parquet(path)


def reviews_once(records: DataFrame) -> DataFrame:
    """One row per review, with when it was first received and how many records sent it.

    records holds each record once.  Every task first reduces the records of a review to one row.
    """
    commented = records.where("comment is not null").groupBy(*REVIEW_FIELDS).agg(
        F.min("received_at").alias("first_received"), F.count("*").alias("times_sent")
    )
    others = records.where("comment is null").select(
        *REVIEW_FIELDS, F.col("received_at").alias("first_received"), F.lit(1).cast("bigint").alias("times_sent")
    )
    return commented.select(*ONCE_COLUMNS).unionAll(others)


def run_reviews_once_job(spark: SparkSession, raw: DataFrame, work_dir: str, limit: int = 100) -> str:
    """Load raw into work_dir/reviews_once and make the three join reports on it in work_dir/once.

    Loading records again, in any order, changes nothing, because they are kept in
    work_dir/review_records and counted once.  work_dir must hold the buildings table.  That table and the
    child table in work_dir/reviews stay as they are.  Returns the place of the table.
    """
    path = f"{work_dir}/reviews_once"
    add_records(spark, raw, f"{work_dir}/review_records")
    reviews_once(spark.read.parquet(f"{work_dir}/review_records")).write.mode("overwrite").parquet(path)
    R.export_join_reports(read_buildings(spark, f"{work_dir}/buildings"), spark.read.parquet(path), f"{work_dir}/once", limit)
    return path


# Reference SQL (DuckDB dialect) over the raw table `reviews`.
REVIEWS_ONCE_SQL = f"""
WITH records AS (SELECT DISTINCT batch, pos, received_at, {', '.join(REVIEW_FIELDS)} FROM reviews)
SELECT {', '.join(REVIEW_FIELDS)}, MIN(received_at) AS first_received, COUNT(*) AS times_sent
FROM records GROUP BY {', '.join(REVIEW_FIELDS)}, CASE WHEN comment IS NULL THEN (batch, pos) END
"""
