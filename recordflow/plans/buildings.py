"""Buildings: the keyed load of building records and the reports on the loaded table.

Building records arrive in batch files; a record is identified by (batch, pos)
and ordered by (received_at, batch, pos).  The keyed table keeps, per non-NULL
id, the first record in that order, and a row already stored always beats a new
one.  Records with a NULL id are set aside.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.operators import analytics as A
from recordflow.operators import tables as T
from recordflow.schemas import BUILDING_COLUMNS, BUILDING_FIELDS, BUILDING_KEY, BUILDING_SCHEMA
from recordflow.session import new_work_dir
from recordflow.sources.json_report import export_json

log = logging.getLogger(__name__)

# Arrival order of building records.
RECORD_ORDER = ["received_at", "batch", "pos"]
# Columns that identify one building record.
RECORD_IDENT = ["batch", "pos"]

NULL_ID_SCHEMA = "batch string, pos bigint, received_at timestamp, reason string"


def building_records(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Raw records typed as the table's columns (parking 1, 0 or NULL) plus the order columns.

    columns limits the table columns to those listed (the key is always kept).
    """
    wanted = set(BUILDING_FIELDS if columns is None else [BUILDING_KEY, *columns])
    typed = [F.col(n).cast(t).alias(n) for n, t in BUILDING_COLUMNS if n in wanted]
    return raw.select(*typed, *[F.col(c) for c in RECORD_ORDER])


def loaded_buildings(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The keyed table one load of raw into an empty table gives, as a plan (nothing written).

    With columns, only those columns of the table, in table order: the first
    record per id is still picked among all records, but the scan reads only
    the listed columns, the key and the order columns.
    """
    kept = [n for n in BUILDING_FIELDS if columns is None or n in columns]
    return T.first_per_key(building_records(raw, kept), BUILDING_KEY, RECORD_ORDER, kept)


def null_id_records(raw: DataFrame) -> DataFrame:
    """The records set aside because their id is NULL."""
    return raw.where(F.col(BUILDING_KEY).isNull()).select(
        "batch", "pos", "received_at", F.lit("null_id").alias("reason")
    )


def typed_building_records(decoded: DataFrame) -> DataFrame:
    """Decoded record maps as raw building records, with error naming the first field that can't be typed.

    decoded has batch, rec, received_at, fields and kinds.  Whole numbers and true or false fit the number
    columns, text the text columns.  Missing keys and None give NULL, and other keys are dropped.
    """
    columns, errors = [], []
    for name, kind in BUILDING_COLUMNS:
        value, given = (F.try_element_at(m, F.lit(name)) for m in ("fields", "kinds"))
        if kind == "string":
            typed = F.when(given == "str", value)
        else:
            typed = F.when(given == "int", value.try_cast("bigint")).when(given == "bool", (value == "True").cast("bigint"))
        columns.append(typed.alias(name))
        errors.append(F.when(value.isNotNull() & typed.isNull(), F.lit(f"invalid {name}")))
    not_a_record = F.when(F.col("fields").isNull(), F.lit("not a record"))
    return decoded.select(
        *columns, "batch", F.col("rec").alias("pos"), "received_at", F.coalesce(not_a_record, *errors).alias("error")
    )


def load_buildings(spark: SparkSession, raw: DataFrame, table_path: str, rejects_path: str) -> None:
    """Insert-or-ignore raw into the keyed table at table_path; NULL ids go to rejects_path.

    The table is created only if absent.  Loading the same records again
    changes nothing, because stored ids are never replaced and records already
    set aside are not set aside again.
    """
    T.create_if_absent(spark, table_path, BUILDING_SCHEMA)
    set_aside_null_ids(spark, raw, rejects_path)
    T.insert_or_ignore(spark, building_records(raw), table_path, BUILDING_SCHEMA, BUILDING_KEY, RECORD_ORDER)


def set_aside_null_ids(spark: SparkSession, raw: DataFrame, rejects_path: str) -> None:
    """Add the records with a NULL id to the table at rejects_path, each record once."""
    aside = null_id_records(raw)
    T.create_if_absent(spark, rejects_path, aside.schema)
    known = spark.read.schema(aside.schema).parquet(rejects_path).select(*[F.col(c).alias(f"_{c}") for c in RECORD_IDENT])
    again = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in RECORD_IDENT]
    aside.join(known, again, "left_anti").write.mode("append").parquet(rejects_path)


def load_in_two_steps(spark: SparkSession, raw: DataFrame, table_path: str, rejects_path: str, cutoff: str) -> None:
    """Load the records received before cutoff, then the rest, into the same table."""
    before = F.col("received_at") < F.lit(f"{cutoff}Z").cast("timestamp")
    load_buildings(spark, raw.where(before), table_path, rejects_path)
    load_buildings(spark, raw.where(~before), table_path, rejects_path)


def read_buildings(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored keyed table, every column in declared order."""
    return T.read_table(spark, table_path, BUILDING_SCHEMA)


def ignored_building_records(raw: DataFrame) -> DataFrame:
    """Every record the keyed load does not keep, with the reason and the winning record."""
    return T.ignored_records(building_records(raw), BUILDING_KEY, RECORD_ORDER, RECORD_IDENT).select(
        "batch", "pos", "id", "reason", "kept_batch", "kept_pos"
    )


def building_price_history(raw: DataFrame) -> DataFrame:
    """Per building id, the price and views of each record sent for it, numbered in arrival order.

    A record delivered twice counts once.  The records are stored in ranges of (id, arrival order)
    and numbered within each range, so an id with many records is shared by many tasks.  What
    its earlier ranges hold is added; only ids that run over the end of a range need that.
    """
    spark = raw.sparkSession
    path = f"{new_work_dir(spark, 'price_history')}/ranges"
    records = raw.where("id is not null").dropDuplicates(RECORD_IDENT)
    records = records.select("id", *RECORD_ORDER, "prob_price", "views").repartitionByRange("id", *RECORD_ORDER)
    records.withColumn("_range", F.spark_partition_id()).write.parquet(path)
    ranged = spark.read.parquet(path)
    earlier = Window.partitionBy("id").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = ranged.groupBy("id", "_range").count()
    before = counts.select("id", "_range", F.sum("count").over(earlier).alias("_before")).where("_before is not null")
    arrival = Window.partitionBy("id", "_range").orderBy(*RECORD_ORDER)
    numbered = ranged.withColumn("_seq", F.row_number().over(arrival))
    seq = (F.col("_seq") + F.coalesce("_before", F.lit(0))).cast("int").alias("seq")
    return numbered.join(F.broadcast(before), ["id", "_range"], "left").select(
        "id", seq, "received_at", "batch", "pos", "prob_price", "views"
    )


BUILDING_PRICE_HISTORY_SQL = """
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY received_at, batch, pos) AS INTEGER) AS seq,
       received_at, batch, pos, prob_price, views
FROM (SELECT DISTINCT id, received_at, batch, pos, prob_price, views FROM buildings WHERE id IS NOT NULL)
"""


# How Spark and the record format name the type of a field, from the kind of its value.
_KIND_TYPES = {
    "int": ("INTEGER", "bigint"),
    "float": ("REAL", "double"),
    "text": ("TEXT", "string"),
}


def infer_schema(raw: DataFrame) -> DataFrame:
    """Column types derived from the first record by (received_at, batch, pos).

    A boolean or integer value types its field INTEGER, a floating one REAL, and
    text, NULL or anything else TEXT.  The first record is found by a global
    minimum, which every task reduces to one row before the final step.
    """
    first = raw.agg(
        F.min(F.struct(*[F.col(c) for c in RECORD_ORDER], *[F.col(f) for f in BUILDING_FIELDS])).alias("r")
    )
    rows = []
    for position, name in enumerate(BUILDING_FIELDS, start=1):
        dtype = raw.schema[name].dataType.typeName()
        if dtype in ("boolean", "long", "integer", "short", "byte"):
            kind = "int"
        elif dtype in ("double", "float"):
            kind = "float"
        else:
            kind = "text"
        value = F.col("r")[name]
        sql_type = F.when(value.isNull(), F.lit("TEXT")).otherwise(F.lit(_KIND_TYPES[kind][0]))
        spark_type = F.when(value.isNull(), F.lit("string")).otherwise(F.lit(_KIND_TYPES[kind][1]))
        rows.append(
            F.struct(
                F.lit(position).alias("position"),
                F.lit(name).alias("field"),
                sql_type.alias("sql_type"),
                spark_type.alias("spark_type"),
            )
        )
    return first.select(F.inline(F.array(*rows)))


def building_resend_changes(raw: DataFrame) -> DataFrame:
    """Per id sent in more than one record: the price the keyed load kept and the latest one.

    The keyed load keeps the first record per id, so a re-send with a new
    price or view count never reaches the table.  This lists, per re-sent id,
    the number of distinct records (copies of one record counted once), the
    kept and the latest price by (received_at, batch, pos), the latest views,
    and whether the price changed.  One aggregate per id: each task reduces its
    records per id before the shuffle.
    """
    order = [F.col(c) for c in RECORD_ORDER]
    picked = F.struct(*order, F.col("prob_price"), F.col("views"))
    per_id = (
        raw.where(F.col(BUILDING_KEY).isNotNull())
        .groupBy(BUILDING_KEY)
        .agg(
            F.count_distinct("batch", "pos").alias("sends"),
            F.min(picked).alias("_first"),
            F.max(picked).alias("_last"),
        )
        .where(F.col("sends") > 1)
    )
    return per_id.select(
        BUILDING_KEY,
        "sends",
        F.col("_first")["prob_price"].alias("kept_price"),
        F.col("_last")["prob_price"].alias("latest_price"),
        F.col("_last")["views"].alias("latest_views"),
        (~F.col("_first")["prob_price"].eqNullSafe(F.col("_last")["prob_price"])).alias("price_changed"),
    )


# ---- reports on the loaded table ----


def by_price_then_id(ascending: bool) -> list[Column]:
    price = F.asc_nulls_first("prob_price") if ascending else F.desc_nulls_last("prob_price")
    return [price, F.asc("id")]


def items_cheapest(table: DataFrame, limit: int = 110) -> DataFrame:
    """The limit cheapest buildings, NULL prices first, then by id."""
    return A.top_k(table, by_price_then_id(True), limit)


def items_price_stats(table: DataFrame) -> DataFrame:
    """One row: exact sum, min, max and mean of the non-NULL prices."""
    return A.summary(table, "prob_price")


def print_price_stats(stats: DataFrame) -> None:
    print("items_price_stats:", stats.first().asDict())


def items_city_frequency(table: DataFrame) -> DataFrame:
    """Buildings per city, most first, then by city; NULL is its own group."""
    return A.frequency(table, "city")


def filter_above_mean(table: DataFrame) -> DataFrame:
    """Buildings priced strictly above the mean of the table's non-NULL prices."""
    return A.above_mean(table, "prob_price")


def _above_mean_or_dearest(table: DataFrame, limit: int) -> tuple[DataFrame, list[Column]]:
    """The rows of items_above_mean with the _branch each came from, and their order."""
    primary = A.top_k(filter_above_mean(table), by_price_then_id(True), limit)
    fallback = A.top_k(table, by_price_then_id(False), limit)
    branch = F.col("_branch")
    order = [
        branch.asc(),
        F.when(branch == 0, F.col("prob_price")).asc_nulls_first(),
        F.when(branch == 1, F.col("prob_price")).desc_nulls_last(),
        F.asc("id"),
    ]
    return A.first_or_fallback(primary, fallback), order


def items_above_mean(table: DataFrame, limit: int = 110) -> DataFrame:
    """The limit cheapest buildings above the mean price; if there is none, the limit dearest.

    Both branches stay in one plan: the fallback is guarded by NOT EXISTS over
    the primary, so only one of them yields rows.  The rows come sorted in the
    order of the branch that produced them.
    """
    rows, order = _above_mean_or_dearest(table, limit)
    return rows.orderBy(*order).drop("_branch")


def export_items_above_mean(table: DataFrame, path: str, limit: int = 110) -> DataFrame:
    """Write items_above_mean as a JSON file at path, report its row count, and return its rows.

    A warning tells when no building is above the mean, so that the dearest are listed.
    """
    spark = table.sparkSession
    rows, order = _above_mean_or_dearest(table, limit)
    stored = f"{new_work_dir(spark, 'items_above_mean')}/rows"
    rows.write.parquet(stored)
    rows = spark.read.parquet(stored)
    export_json(rows, path, order, BUILDING_FIELDS)
    if not rows.where("_branch = 1").isEmpty():
        log.warning("no building is priced above the mean; reporting the %d most expensive", limit)
    print(f"items_above_mean: {rows.count()} rows written")
    return rows.orderBy(*order).drop("_branch")


def city_price_summary(table: DataFrame) -> DataFrame:
    """Per city (NULL its own group): building count and sum, min, max, mean of prices."""
    price = F.col("prob_price")
    return table.groupBy("city").agg(
        F.count(F.lit(1)).alias("buildings"),
        F.sum(price).alias("sum"),
        F.min(price).alias("min"),
        F.max(price).alias("max"),
        F.avg(price).alias("avg"),
    )


# Probabilities of the price quantile report.
PRICE_QUANTILES = [0.01, 0.1, 0.25, 0.5, 0.75, 0.9, 0.99]


def approx_price_quantiles(table: DataFrame, quantiles=PRICE_QUANTILES, accuracy: int = 10000) -> DataFrame:
    """Approximate price quantiles: each a present price within rank error 1/accuracy of q·n.

    Spark's percentile sketch is merged across tasks, so no task sees all prices.
    """
    sketch = F.percentile_approx("prob_price", F.array(*[F.lit(q) for q in quantiles]), accuracy)
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    return table.agg(sketch.alias("p")).select(
        F.posexplode(qs).alias("i", "q"), F.col("p")
    ).select(F.col("q"), F.try_element_at(F.col("p"), F.col("i") + 1).cast("bigint").alias("price"))


def run_buildings_job(
    spark: SparkSession, raw: DataFrame, work_dir: str, limit: int = 110
) -> dict:
    """Load raw into the keyed table under work_dir and produce the four reports.

    Writes work_dir/buildings (the table, created only if absent),
    work_dir/building_rejects (records with a NULL id) and the JSON reports
    items_cheapest.json and items_above_mean.json; prints the price summary and
    the city frequencies.  Returns the locations and the report row counts.
    """
    table_path = f"{work_dir}/buildings"
    load_buildings(spark, raw, table_path, f"{work_dir}/building_rejects")
    above_rows = write_building_reports(read_buildings(spark, table_path), work_dir, limit)
    return {"table": table_path, "items_above_mean_rows": above_rows}


def write_building_reports(table: DataFrame, folder: str, limit: int = 110) -> int:
    """Write items_cheapest.json and items_above_mean.json to folder and print the other two reports.

    Older files are replaced.  Returns the number of rows in items_above_mean.
    """
    export_json(items_cheapest(table, limit), f"{folder}/items_cheapest.json", by_price_then_id(True))
    above_rows = export_items_above_mean(table, f"{folder}/items_above_mean.json", limit).count()
    print_price_stats(items_price_stats(table))
    A.print_frequency("items_city_frequency", items_city_frequency(table))
    return above_rows


# ---- reference SQL (DuckDB dialect) over the raw table `buildings`, used by the tests ----

# The keyed table: per non-NULL id, the first record by (received_at, batch, pos).
LOADED_BUILDINGS_SQL = """
loaded AS (
  SELECT id, name, street, city, zipcode, floors, year, CAST(parking AS BIGINT) AS parking,
         prob_price, views
  FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY received_at, batch, pos) AS rn
    FROM buildings WHERE id IS NOT NULL
  ) WHERE rn = 1
)"""

LOADED_TABLE_SQL = f"WITH {LOADED_BUILDINGS_SQL} SELECT * FROM loaded"

ITEMS_CHEAPEST_SQL = (
    f"WITH {LOADED_BUILDINGS_SQL} SELECT * FROM loaded ORDER BY prob_price ASC NULLS FIRST, id LIMIT 110"
)

ITEMS_PRICE_STATS_SQL = f"""WITH {LOADED_BUILDINGS_SQL}
SELECT CAST(SUM(prob_price) AS BIGINT) AS sum, MIN(prob_price) AS min, MAX(prob_price) AS max,
       AVG(prob_price) AS avg
FROM loaded"""

ITEMS_CITY_FREQUENCY_SQL = f"""WITH {LOADED_BUILDINGS_SQL}
SELECT city, COUNT(*) AS count FROM loaded GROUP BY city ORDER BY count DESC, city NULLS FIRST"""

ABOVE_MEAN_SQL = f"""WITH {LOADED_BUILDINGS_SQL}
SELECT * FROM loaded WHERE prob_price > (SELECT AVG(prob_price) FROM loaded)"""

ITEMS_ABOVE_MEAN_SQL = f"""WITH {LOADED_BUILDINGS_SQL},
primary_rows AS (
  SELECT * FROM loaded WHERE prob_price > (SELECT AVG(prob_price) FROM loaded)
  ORDER BY prob_price, id LIMIT 110
)
SELECT * FROM primary_rows
UNION ALL
SELECT * FROM (SELECT * FROM loaded ORDER BY prob_price DESC NULLS LAST, id LIMIT 110)
WHERE NOT EXISTS (SELECT 1 FROM primary_rows)"""

CITY_PRICE_SUMMARY_SQL = f"""WITH {LOADED_BUILDINGS_SQL}
SELECT city, COUNT(*) AS buildings, CAST(SUM(prob_price) AS BIGINT) AS sum, MIN(prob_price) AS min,
       MAX(prob_price) AS max, AVG(prob_price) AS avg
FROM loaded GROUP BY city"""

IGNORED_BUILDING_RECORDS_SQL = """
WITH ranked AS (
  SELECT batch, pos, id,
         row_number() OVER w AS rn,
         first_value(batch) OVER w AS kept_batch,
         first_value(pos) OVER w AS kept_pos
  FROM buildings WHERE id IS NOT NULL
  WINDOW w AS (PARTITION BY id ORDER BY received_at, batch, pos
               ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT batch, pos, id, 'duplicate' AS reason, kept_batch, kept_pos FROM ranked WHERE rn > 1
UNION ALL
SELECT batch, pos, id, 'null_id', CAST(NULL AS VARCHAR), CAST(NULL AS BIGINT) FROM buildings WHERE id IS NULL"""

INFER_SCHEMA_SQL = """
WITH first_record AS (
  SELECT * FROM buildings ORDER BY received_at, batch, pos LIMIT 1
), kinds AS (
  SELECT * FROM (VALUES
    (1, 'id', 'int'), (2, 'name', 'text'), (3, 'street', 'text'), (4, 'city', 'text'),
    (5, 'zipcode', 'int'), (6, 'floors', 'int'), (7, 'year', 'int'), (8, 'parking', 'int'),
    (9, 'prob_price', 'int'), (10, 'views', 'int')) AS k(position, field, kind)
), nulls AS (
  SELECT unnest(['id', 'name', 'street', 'city', 'zipcode', 'floors', 'year', 'parking',
                 'prob_price', 'views']) AS field,
         unnest([id IS NULL, name IS NULL, street IS NULL, city IS NULL, zipcode IS NULL,
                 floors IS NULL, year IS NULL, parking IS NULL, prob_price IS NULL,
                 views IS NULL]) AS is_null
  FROM first_record
)
SELECT CAST(position AS INTEGER) AS position, k.field,
       CASE WHEN is_null OR kind = 'text' THEN 'TEXT' ELSE 'INTEGER' END AS sql_type,
       CASE WHEN is_null OR kind = 'text' THEN 'string' ELSE 'bigint' END AS spark_type
FROM kinds k JOIN nulls n ON k.field = n.field"""

EXPORT_JSON_SQL = f"""WITH {LOADED_BUILDINGS_SQL}
SELECT CAST(row_number() OVER (ORDER BY prob_price ASC NULLS FIRST, id) - 1 AS BIGINT) AS idx, *
FROM (SELECT * FROM loaded ORDER BY prob_price ASC NULLS FIRST, id LIMIT 110)"""

# Per re-sent id: distinct records, the first and the latest price, and whether they differ.
BUILDING_RESEND_CHANGES_SQL = """
WITH r AS (
  SELECT DISTINCT id, batch, pos, received_at, prob_price, views FROM buildings WHERE id IS NOT NULL
), ranked AS (
  SELECT *,
         row_number() OVER (PARTITION BY id ORDER BY received_at, batch, pos) AS first_rank,
         row_number() OVER (PARTITION BY id ORDER BY received_at DESC, batch DESC, pos DESC) AS last_rank,
         COUNT(*) OVER (PARTITION BY id) AS sends
  FROM r
)
SELECT id, sends,
       MAX(CASE WHEN first_rank = 1 THEN prob_price END) AS kept_price,
       MAX(CASE WHEN last_rank = 1 THEN prob_price END) AS latest_price,
       MAX(CASE WHEN last_rank = 1 THEN views END) AS latest_views,
       MAX(CASE WHEN first_rank = 1 THEN prob_price END)
         IS DISTINCT FROM MAX(CASE WHEN last_rank = 1 THEN prob_price END) AS price_changed
FROM ranked WHERE sends > 1
GROUP BY id, sends
"""
