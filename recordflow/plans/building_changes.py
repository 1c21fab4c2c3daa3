"""Changes to loaded buildings: newer values sent later, and batches found to be faulty.

The keyed load keeps the first record per id for good.  An updated table stands beside it, in which
every column follows the newest record that had a value for it.  A withdrawal takes one batch out of
the keyed table again, so that the next record of each id it had filled takes its place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators import tables as T
from recordflow.plans import buildings as B
from recordflow.schemas import BUILDING_FIELDS, BUILDING_KEY, BUILDING_SCHEMA
from recordflow.session import new_work_dir

VALUES = [c for c in BUILDING_FIELDS if c != BUILDING_KEY]


def newest_values(records: DataFrame) -> DataFrame:
    """Per id and column, the last value that is not NULL, with the place of its record in arrival order.

    The result can be merged with that of other records, in any order and more than once: taking the
    greatest (place, value) again gives what all records together would have given.
    """
    placed = [
        F.max(F.when(F.col(c).isNotNull(), F.struct(*B.RECORD_ORDER, F.col(c).alias("value")))).alias(c) for c in VALUES
    ]
    return records.where(F.col(BUILDING_KEY).isNotNull()).groupBy(BUILDING_KEY).agg(*placed)


def updated_buildings(newest: DataFrame) -> DataFrame:
    """The buildings with their newest values, from the results of newest_values for any number of loads."""
    merged = newest.groupBy(BUILDING_KEY).agg(*[F.max(c).alias(c) for c in VALUES])
    return merged.select(BUILDING_KEY, *[F.col(c)["value"].alias(c) for c in VALUES])


def run_updates_job(spark: SparkSession, raw: DataFrame, work_dir: str, limit: int = 110) -> str:
    """Bring work_dir/updated_buildings up to date with raw and make the four reports in work_dir/updated.

    A NULL is a value that the record lacked, so it wipes nothing.  An older record that is loaded late
    only fills columns that had no value.  Each load adds one row per id it touches to
    work_dir/newest_values.  If a run fails, running it again mends the table.  Records without an
    id go to work_dir/building_rejects.  The keyed table in work_dir/buildings is neither read nor changed.
    """
    log, path = f"{work_dir}/newest_values", f"{work_dir}/updated_buildings"
    B.set_aside_null_ids(spark, raw, f"{work_dir}/building_rejects")
    newest_values(B.building_records(raw)).write.mode("append").parquet(log)
    T.replace_table(updated_buildings(spark.read.parquet(log)), path, BUILDING_SCHEMA)
    B.write_building_reports(B.read_buildings(spark, path), f"{work_dir}/updated", limit)
    return path


def first_batch(raw: DataFrame) -> str | None:
    """The batch that arrived first, and of several the first in byte order; None without records."""
    return raw.agg(F.min(F.struct("received_at", "batch"))["batch"]).first()[0]


def not_withdrawn(spark: SparkSession, raw: DataFrame, work_dir: str) -> DataFrame:
    """The records of raw whose batch has not been withdrawn from the tables in work_dir."""
    path = f"{work_dir}/withdrawn_batches"
    T.create_if_absent(spark, path, raw.select("batch").schema)
    return raw.join(spark.read.schema("batch string").parquet(path), "batch", "left_anti").select(*raw.columns)


def withdraw_batch(spark: SparkSession, raw: DataFrame, work_dir: str, batch: str, limit: int = 110) -> str:
    """Take a batch out of the keyed table in work_dir, as if it had never arrived, and renew the reports.

    raw holds the records of all batches loaded.  Only ids that the batch sent are worked out anew;
    the rows of all others are kept as stored.  Records that the batch had set aside go too.  Withdrawn
    batches are remembered in work_dir/withdrawn_batches, so several can be withdrawn in any order; to
    keep them out of later loads, pass those through not_withdrawn.  The tables replaced are moved
    to a folder of this run, not deleted.
    """
    run = new_work_dir(spark, "withdrawal")
    not_withdrawn(spark, raw, work_dir)  # makes sure that the list exists
    withdrawn = spark.createDataFrame([(batch,)], "batch string")
    withdrawn.write.mode("append").parquet(f"{work_dir}/withdrawn_batches")
    table_path, rejects_path = f"{work_dir}/buildings", f"{work_dir}/building_rejects"
    touched = raw.where(F.col("batch") == batch).where(F.col(BUILDING_KEY).isNotNull()).select(BUILDING_KEY).distinct()
    remaining = not_withdrawn(spark, raw, work_dir).join(touched, BUILDING_KEY, "left_semi")
    stored = B.read_buildings(spark, table_path).join(touched, BUILDING_KEY, "left_anti")
    T.replace_table(stored.unionByName(B.loaded_buildings(remaining)), f"{run}/buildings", BUILDING_SCHEMA)
    rejects = spark.read.parquet(rejects_path)
    T.replace_table(rejects.where(F.col("batch") != batch), f"{run}/building_rejects", rejects.schema)
    T.swap_in(spark, f"{run}/buildings", table_path, f"{run}/old_buildings")
    T.swap_in(spark, f"{run}/building_rejects", rejects_path, f"{run}/old_building_rejects")
    B.write_building_reports(B.read_buildings(spark, table_path), work_dir, limit)
    return table_path


# ---- reference SQL (DuckDB dialect) over the raw table `buildings` ----

# Per id, each column's last value that is not NULL, by (received_at, batch, pos).
UPDATED_BUILDINGS_SQL = "SELECT id, {} FROM buildings WHERE id IS NOT NULL GROUP BY id".format(
    ", ".join(
        f"last({'CAST(parking AS BIGINT)' if c == 'parking' else c} ORDER BY received_at, batch, pos)"
        f" FILTER ({c} IS NOT NULL) AS {c}"
        for c in VALUES
    )
)

# The keyed table of all batches but the first one that arrived.
WITHOUT_FIRST_BATCH_SQL = B.LOADED_TABLE_SQL.replace(
    "WHERE id IS NOT NULL",
    "WHERE id IS NOT NULL AND batch <> (SELECT batch FROM buildings ORDER BY received_at, batch LIMIT 1)",
)
