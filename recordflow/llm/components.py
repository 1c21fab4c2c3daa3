"""Connected components of a graph that is too large for one machine, and joins on uneven keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PART_ROWS = 1000
CROWDED_KEYS = 1_000_000  # some 30 MB


def stored(df: DataFrame, path: str) -> DataFrame:
    """df written to the shared folder and read back, which cuts its lineage."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def sized(df: DataFrame, most: int) -> DataFrame:
    """df marked for broadcast if it has at most so many rows; else Spark joins it by shuffling."""
    return F.broadcast(df) if df.count() <= most else df


def spread_join(many: DataFrame, few: DataFrame, on: list[str], by: str) -> DataFrame:
    """many joined with few, where few tells in its column n how many rows of many its key has.

    The rows of a key with more than its share are dealt over several tasks by the column by, and
    the rows of few are copied to each of them.  Only those keys are broadcast: fewer than
    CROWDED_KEYS can have more than that part of all rows.
    """
    sizes = few.select(*on, "n").distinct()
    share = max(PART_ROWS, (sizes.agg(F.sum("n")).first()[0] or 0) // CROWDED_KEYS)
    parts = F.ceil(F.col("n") / share).cast("int")
    crowded = sizes.where(F.col("n") > share).select(*on, parts.alias("parts"))
    part = F.coalesce(F.pmod(F.xxhash64(by), F.col("parts")), F.lit(0)).cast("int")
    dealt = many.join(F.broadcast(crowded), on, "left").withColumn("dealt", part).drop("parts")
    copied = few.withColumn("dealt", F.explode(F.sequence(F.lit(0), parts - 1)))
    return dealt.join(copied, [*on, "dealt"]).drop("dealt")


def connected(edges: DataFrame, folder: str) -> DataFrame:
    """Edges (a, b) between ids become rows (node, component), the smallest id each node reaches.

    Each step links the larger neighbours of every node to its smallest one, then the smaller
    neighbours.  Both keep the components, and the steps end when every node hangs directly on
    its smallest.  Their number grows with the logarithm of the longest path.
    """
    now = stored(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct(), f"{folder}/0")
    before, step = None, 0
    while True:
        state = tuple(now.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if state == before:
            return now.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(
                now.select("v", "v").distinct()
            )
        before, step = state, step + 1
        both = now.unionAll(now.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        now = stored(small.unionAll(least.select("u", F.col("m").alias("v"))).distinct(), f"{folder}/{step}")
