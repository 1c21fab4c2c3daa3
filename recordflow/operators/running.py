"""Running sums and maxima that a key with very many rows doesn't bring to one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.session import new_work_dir


def _sum(a: Column, b: Column) -> Column:
    return F.coalesce(a + b, a, b)


# Per kind: the aggregate, and how two of its results are combined.
KINDS = {"sum": (F.sum, _sum), "max": (F.max, F.greatest)}


def with_running(rows: DataFrame, key: str, order: str, kinds: dict[str, str]) -> DataFrame:
    """rows with, per column of kinds, its sum or maximum over the earlier rows of the key, and over all.

    The new columns end in _before (NULL for the first row) and _all.  rows must hold each (key, order)
    once.  NULL is a key of its own.  Rows are stored in ranges of (key, order).  A task adds
    up the part of a key in its range; what the key's other ranges hold is added from one row per range.
    Only keys that run over the end of a range need that, and a range has two of them at most.
    """
    spark = rows.sparkSession
    path = f"{new_work_dir(spark, 'running')}/ranges"
    rows.repartitionByRange(key, order).withColumn("_range", F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.parquet(path)
    parts = ranged.groupBy(key, "_range").agg(*[KINDS[k][0](c).alias(c) for c, k in kinds.items()])
    whole = Window.partitionBy(key)
    earlier = whole.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    shared = parts.select(
        F.col(key).alias("_key"), F.col("_range").alias("_part"), F.count("*").over(whole).alias("_parts"),
        *[KINDS[k][0](c).over(earlier).alias(f"_{c}_before") for c, k in kinds.items()],
        *[KINDS[k][0](c).over(whole).alias(f"_{c}_all") for c, k in kinds.items()],
    ).where("_parts > 1")
    here = Window.partitionBy(key, "_range")
    before = here.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.select(
        "*",
        *[KINDS[k][0](c).over(before).alias(f"{c}_here") for c, k in kinds.items()],
        *[KINDS[k][0](c).over(here).alias(f"{c}_part") for c, k in kinds.items()],
    )
    same = F.col(key).eqNullSafe(F.col("_key")) & (F.col("_range") == F.col("_part"))
    return local.join(F.broadcast(shared), same, "left").select(
        *rows.columns,
        *[KINDS[k][1](F.col(f"_{c}_before"), F.col(f"{c}_here")).alias(f"{c}_before") for c, k in kinds.items()],
        *[F.coalesce(f"_{c}_all", f"{c}_part").alias(f"{c}_all") for c in kinds],
    )
