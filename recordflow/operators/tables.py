"""Stored tables addressed by location: create, keyed load, append, full refresh, scan.

Tables are Parquet folders, so a new session (or a job in another process) finds
them by path; nothing depends on an in-memory catalog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether a completed table is stored at path."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def create_if_absent(spark: SparkSession, path: str, schema: StructType) -> None:
    """Create an empty table with schema at path, leaving an existing table alone."""
    if table_exists(spark, path):
        return
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Every row and column of the table at path, columns in declared order."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    if schema is not None:
        df = df.select(*[F.col(f.name) for f in schema.fields])
    return df


def first_per_key(records: DataFrame, key: str, order: list[str], columns: list[str]) -> DataFrame:
    """For each non-NULL key, the values of its first record in order.

    The minimum of a struct led by the order columns picks the first record; it is an
    aggregate, so each map task first reduces its rows per key (a hot key costs one row
    per task in the shuffle, not all of its records).
    """
    first = F.min(F.struct(*[F.col(o) for o in order], *[F.col(c) for c in columns])).alias("_first")
    picked = records.where(F.col(key).isNotNull()).groupBy(key).agg(first)
    return picked.select(*[F.col("_first")[c].alias(c) for c in columns])


def insert_or_ignore(
    spark: SparkSession,
    records: DataFrame,
    path: str,
    schema: StructType,
    key: str,
    order: list[str],
) -> None:
    """Load records into the keyed table at path: first record per key wins, stored rows win.

    records must hold the schema's columns (already converted) plus the order columns.
    Records with a NULL key are not loaded; callers set them aside first.
    """
    create_if_absent(spark, path, schema)
    stored_keys = spark.read.schema(schema).parquet(path).select(key)
    winners = first_per_key(records, key, order, [f.name for f in schema.fields])
    fresh = winners.join(stored_keys, key, "left_anti")
    fresh.select(*[f.name for f in schema.fields]).write.mode("append").parquet(path)


def append_rows(spark: SparkSession, rows: DataFrame, path: str, schema: StructType) -> None:
    """Append every row, repeats kept, to the table at path, creating it if absent."""
    create_if_absent(spark, path, schema)
    rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.mode("append").parquet(path)


def replace_table(rows: DataFrame, path: str, schema: StructType) -> None:
    """Discard whatever is stored at path and write rows under schema."""
    rows.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields]).write.mode("overwrite").parquet(path)


def ignored_records(
    records: DataFrame, key: str, order: list[str], ident: list[str]
) -> DataFrame:
    """Every record a keyed load does not keep: reason null_id or duplicate, and the winner.

    ident names the columns that identify a record (such as batch and pos); the
    output holds them, the key, reason, and the winner's ident columns prefixed
    with kept_.  Records are first counted per key and ident, so equal copies and
    the winners both come from one reading of the records.  One copy of the winner
    is kept; its other copies are duplicates of it.
    """
    counted = records.groupBy(key, *ident).agg(
        F.count(F.lit(1)).alias("_copies"), F.min(F.struct(*[F.col(o) for o in order])).alias("_order")
    )
    winners = counted.where(F.col(key).isNotNull()).groupBy(key).agg(
        F.min(F.struct("_order", *ident)).alias("_kept")
    )
    kept = [F.col("_kept")[c].alias(f"kept_{c}") for c in ident]
    paired = counted.join(winners, key, "left").select(key, *ident, "_copies", *kept)
    is_winner = F.col(key).isNotNull()
    for c in ident:
        is_winner = is_winner & F.col(c).eqNullSafe(F.col(f"kept_{c}"))
    reason = F.when(F.col(key).isNull(), "null_id").otherwise("duplicate")
    ignored = (F.col("_copies") - F.when(is_winner, 1).otherwise(0)).cast("int")
    return paired.select(
        *ident, key, F.explode(F.array_repeat(reason, ignored)).alias("reason"), *[f"kept_{c}" for c in ident]
    )


def swap_in(spark: SparkSession, new: str, path: str, old: str) -> None:
    """Put the finished table at new in the place of the one at path, which is moved to old.

    Readers never meet a half-written table.  If the new one can't be moved, the old one is put back.
    """
    jvm = spark.sparkContext._jvm
    new_path, table, old_path = (jvm.org.apache.hadoop.fs.Path(p) for p in (new, path, old))
    fs = table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.rename(table, old_path):
        raise OSError(f"could not move {path} to {old}")
    if not fs.rename(new_path, table):
        fs.rename(old_path, table)
        raise OSError(f"could not move {new} to {path}")
    spark.catalog.refreshByPath(path)
