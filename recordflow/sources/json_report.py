"""Reports written as one UTF-8 JSON array file, and read back.

A report here is a bounded result (a top-k or a per-group summary), so it is
gathered into one task to be written as a single file: objects keyed by column
name in column order, NULL written as null, non-ASCII text left unescaped, and
the array in report order.  Report order is carried by an explicit position
column, so the file is right however Spark partitions the rows on the way.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructType

_JSON_OPTIONS = {"ignoreNullFields": "false"}


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def numbered(report: DataFrame, order: list[Column]) -> DataFrame:
    """report with idx, the 0-based position of each row in order.

    The report is bounded, so its rows are ranked in one window; order must be
    total (callers end it with their tie-breakers).
    """
    from pyspark.sql import Window

    return report.withColumn("idx", F.row_number().over(Window.orderBy(*order)) - F.lit(1))


def json_array_text(numbered_report: DataFrame, columns: list[str]) -> DataFrame:
    """One row, one string: the JSON array of the rows in idx order."""
    item = F.struct(F.col("idx"), F.to_json(F.struct(*[F.col(c) for c in columns]), _JSON_OPTIONS).alias("j"))
    ordered = F.array_sort(F.collect_list(item))
    body = F.array_join(F.transform(ordered, lambda x: x["j"]), ",\n")
    text = F.when(F.size(ordered) == 0, F.lit("[]")).otherwise(F.concat(F.lit("[\n"), body, F.lit("\n]")))
    return numbered_report.agg(text.alias("value"))


def export_json(report: DataFrame, path: str, order: list[Column], columns: list[str] | None = None) -> str:
    """Write report, sorted by order, as one JSON array file at path, replacing any older file.

    With columns, only those are written; others can still take part in the order.  Returns path.  The file is first written under a fresh sibling folder, then
    moved into place; only that folder, made by this call, is removed.
    """
    spark = report.sparkSession
    columns = columns or list(report.columns)
    text = json_array_text(numbered(report, order), columns)
    staging = f"{path}.{uuid.uuid4().hex[:12]}.tmp"
    text.coalesce(1).write.mode("overwrite").text(staging)
    staged, fs = _fs(spark, staging)
    part = [s.getPath() for s in fs.listStatus(staged) if s.getPath().getName().startswith("part-")][0]
    target, _ = _fs(spark, path)
    if fs.exists(target):
        fs.delete(target, False)
    if not fs.rename(part, target):
        raise OSError(f"could not move the report into {path}")
    fs.delete(staged, True)
    return path


def read_json_report(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of a JSON array file with idx, each element's 0-based position."""
    whole = spark.read.text(path, wholetext=True)
    rows = F.from_json(F.col("value"), ArrayType(schema))
    exploded = whole.select(F.posexplode(rows).alias("idx", "row"))
    return exploded.select(
        F.col("idx").cast(LongType()).alias("idx"),
        *[F.col("row")[f.name].alias(f.name) for f in schema.fields],
    )

