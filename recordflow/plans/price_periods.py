"""How long each price of a building stood, and how it was reviewed meanwhile.

The reviews of a period are those received before its end less those received before its start.
So each price record only needs to know how many reviews its building had had when it arrived.
Reviews are added up per name and moment, running sums are taken within one day of one name, and
the sums of earlier days are added.  A name with very many reviews is thus spread over its days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.plans.buildings import building_price_history, loaded_buildings
from recordflow.session import new_work_dir

# Per name and moment: reviews, ratings given, and their sum.
SUMS = ["reviews", "ratings", "rating_sum"]


def _running(over, names: list[str] = SUMS) -> list[Column]:
    return [F.sum(c).over(over).alias(f"{c}_before") for c in names]


def reviews_before(moments: DataFrame, reviews: DataFrame) -> DataFrame:
    """The distinct (name, at) of moments with the sums of the reviews received before at."""
    day = F.to_date("at").alias("day")
    events = reviews.where("name is not null").groupBy("name", F.col("received_at").alias("at")).agg(
        F.count("*").alias("reviews"), F.count("rating").alias("ratings"), F.coalesce(F.sum("rating"), F.lit(0.0)).alias("rating_sum")
    )
    asked = moments.select("name", "at").where("name is not null").distinct()
    asked = asked.select("name", "at", *[F.lit(0).cast(events.schema[c].dataType).alias(c) for c in SUMS], F.lit(0).alias("event"))
    # A moment comes before the events of the same time, which count as received later.
    rows = events.select("name", "at", *SUMS, F.lit(1).alias("event")).unionByName(asked).withColumn("day", day)
    within = Window.partitionBy("name", "day").orderBy("at", "event").rowsBetween(Window.unboundedPreceding, 0)
    today = rows.select("name", "day", "at", "event", *_running(within)).where("event = 0").drop("event")
    days = rows.groupBy("name", "day").agg(*[F.sum(c).alias(c) for c in SUMS])
    earlier = Window.partitionBy("name").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("name", "day", *[c.alias(f"{n}_days") for c, n in zip(_running(earlier), SUMS)])
    return today.join(days, ["name", "day"]).select(
        "name", "at", *[(F.col(f"{c}_before") + F.coalesce(f"{c}_days", F.lit(0))).alias(f"{c}_before") for c in SUMS]
    )


def building_price_periods(raw: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per id and price record: from when to when it was the latest, and the reviews received meanwhile.

    raw holds building records, reviews the raw review records.  A period includes its start but not its
    end; the last one of an id has no end.  Reviews belong to a building by its name in the
    keyed table, so buildings that share a name each count them all, and one without a name has none.
    """
    spark = raw.sparkSession
    path = f"{new_work_dir(spark, 'price_periods')}/history"
    history = building_price_history(raw).select("id", "seq", F.col("received_at").alias("at"), "prob_price")
    history.join(loaded_buildings(raw, ["id", "name"]), "id").write.parquet(path)
    history = spark.read.parquet(path)
    known = history.join(reviews_before(history, reviews), ["name", "at"], "left").select(history["*"], *[f"{c}_before" for c in SUMS])
    known.write.parquet(f"{path}-sums")
    known = spark.read.parquet(f"{path}-sums")
    # An id's next record is found by its number, so one with many records is shared by many tasks.
    following = known.select("id", (F.col("seq") - 1).alias("seq"), F.col("at").alias("valid_to"), *[F.col(f"{c}_before").alias(f"{c}_end") for c in SUMS])
    total = reviews.where("name is not null").groupBy("name").agg(
        F.count("*").alias("reviews_all"), F.count("rating").alias("ratings_all"), F.sum("rating").alias("rating_sum_all")
    )
    both = known.join(following, ["id", "seq"], "left").join(total, "name", "left")

    def meanwhile(c: str) -> Column:
        end = F.when(F.col("valid_to").isNull(), F.col(f"{c}_all")).otherwise(F.col(f"{c}_end"))
        return F.coalesce(end - F.col(f"{c}_before"), F.lit(0))

    mean = F.when(meanwhile("ratings") > 0, meanwhile("rating_sum") / meanwhile("ratings"))
    return both.select(
        "id", "seq", F.col("at").alias("valid_from"), "valid_to", "prob_price",
        meanwhile("reviews").cast("bigint").alias("reviews"), mean.alias("avg_rating"),
    )


# Reference SQL (DuckDB dialect) over the raw tables `buildings` and `reviews`.
BUILDING_PRICE_PERIODS_SQL = """
WITH history AS (
  SELECT id, received_at, batch, pos, prob_price, name,
         row_number() OVER w AS seq, lead(received_at) OVER w AS valid_to, first_value(name) OVER w AS known_name
  FROM (SELECT DISTINCT id, received_at, batch, pos, prob_price, name FROM buildings WHERE id IS NOT NULL)
  WINDOW w AS (PARTITION BY id ORDER BY received_at, batch, pos ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT h.id, CAST(h.seq AS INTEGER) AS seq, h.received_at AS valid_from, h.valid_to, h.prob_price,
       COUNT(r.name) AS reviews, AVG(r.rating) AS avg_rating
FROM history h LEFT JOIN reviews r
  ON r.name = h.known_name AND r.received_at >= h.received_at AND (h.valid_to IS NULL OR r.received_at < h.valid_to)
GROUP BY ALL
"""
