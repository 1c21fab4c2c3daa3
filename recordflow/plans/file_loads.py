"""The load jobs started from record files on disk: building pickles, review packs, song files, products.

File names may start with anything, an underscore included.  Files are read by the tasks that
decode them; what they hold is stored once and then loaded by the same rules as stored records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators import tables as T
from recordflow.plans import buildings as B
from recordflow.plans import reviews as R
from recordflow.plans import songs as S
from recordflow.schemas import PRODUCT_FIELDS, PRODUCT_SCHEMA
from recordflow.sources.files import read_whole_files, with_content
from recordflow.sources.json_files import decode_json_arrays
from recordflow.sources.kv_files import SPLIT_BYTES, read_kv_files
from recordflow.sources.msgpack import read_pack_files
from recordflow.sources.pickles import decode_pickle_files, rejected_pickle_files


def load_building_files(spark: SparkSession, deliveries: DataFrame, work_dir: str, limit: int = 110) -> dict:
    """Load delivered pickle files of building records into the keyed table and make its reports.

    deliveries lists the files: path, batch (the name it was sent under) and received_at.  Records
    are ordered by received_at, then batch, then their place in the file; the first per id wins, and stored rows
    stay.  Unusable files, and single records with a value of the wrong kind, stop nothing:
    they are listed with their reason in work_dir/rejected_files and work_dir/rejected_records.
    Loading files again changes nothing.  Returns what run_buildings_job does, with those two places.
    """
    paths = {name: f"{work_dir}/{name}" for name in ("decoded_buildings", "rejected_files", "rejected_records")}
    files = with_content(deliveries.select("path").distinct())
    decoded = decode_pickle_files(files, payload_col="content").join(deliveries, "path")
    decoded.write.mode("overwrite").parquet(paths["decoded_buildings"])
    decoded = spark.read.parquet(paths["decoded_buildings"])
    rejected_pickle_files(decoded).write.mode("overwrite").parquet(paths["rejected_files"])
    typed = B.typed_building_records(decoded.where("error is null"))
    typed.where("error is not null").select("batch", "pos", F.col("error").alias("reason")).write.mode("overwrite").parquet(
        paths["rejected_records"]
    )
    print(f"building files: {spark.read.parquet(paths['rejected_files']).count()} can't be used")
    return B.run_buildings_job(spark, typed.where("error is null").drop("error"), work_dir, limit) | paths


def load_review_packs(spark: SparkSession, location: str | Sequence[str], work_dir: str, limit: int = 100) -> dict:
    """Append the records of all pack files under location to the child table and make the join reports.

    All packs are decoded before anything is appended.  One that is truncated or malformed ends the
    job with an error that names it, and the child table stays as it was.  work_dir must hold the
    buildings table, which is only read.
    """
    staged = f"{work_dir}/staged_packs"
    read_pack_files(spark, location).write.mode("overwrite").parquet(staged)
    return R.run_reviews_job(spark, spark.read.parquet(staged), work_dir, limit)


def load_song_files(
    spark: SparkSession, locations: str | Sequence[str], work_dir: str, text_glob: str = "*.text", pickle_glob: str = "*.pkl",
    split_bytes: int = SPLIT_BYTES,
) -> dict:
    """Load the song text and pickle files under locations into work_dir/songs, replacing it.

    Text files are read in parts of split_bytes, so a large one is shared by many tasks.  Rejected
    records go to work_dir/song_rejects, and unusable files of both kinds are listed with their reason
    in work_dir/rejected_files.  How the files are spread over folders makes no difference.
    """
    from recordflow.session import new_work_dir

    records, unusable = read_kv_files(spark, locations, new_work_dir(spark, "song_texts"), text_glob, split_bytes)
    files = read_whole_files(spark, locations, pickle_glob)
    result = S.load_songs(spark, records, decode_pickle_files(files, payload_col="content"), work_dir)
    rejected = f"{work_dir}/rejected_files"
    bad_pickles = rejected_pickle_files(spark.read.parquet(result["decoded"]))
    bad_pickles.unionByName(unusable).write.mode("overwrite").parquet(rejected)
    print(f"song files: {spark.read.parquet(rejected).count()} can't be used")
    return result | {"rejected_files": rejected}


def load_product_files(spark: SparkSession, locations: str | Sequence[str], work_dir: str, glob: str = "*.json") -> dict:
    """Load the product records of the JSON array files under locations into work_dir/products, replacing it.

    Every object gives a row, repeats included.  isAvailable is stored as 1 or 0.  A file that is no JSON array
    of objects stops no other: it is listed with its reason in work_dir/rejected_files.
    """
    decoded, table, rejected = (f"{work_dir}/{name}" for name in ("decoded_products", "products", "rejected_files"))
    decode_json_arrays(read_whole_files(spark, locations, glob), PRODUCT_FIELDS).write.mode("overwrite").parquet(decoded)
    rows = spark.read.parquet(decoded)
    rows.where("error is not null").select("path", F.col("error").alias("reason")).write.mode("overwrite").parquet(rejected)
    T.replace_table(rows.where("error is null"), table, PRODUCT_SCHEMA)
    print(f"product files: {spark.read.parquet(rejected).count()} can't be used")
    return {"table": table, "rejected_files": rejected}


# The products (DuckDB dialect) that describe the raw table `buildings`, one per record.
PRODUCTS_SQL = """
SELECT name, prob_price / 100 AS price, floors AS quantity, street AS category, city AS "fromCity",
       CAST(parking AS BIGINT) AS "isAvailable", views
FROM buildings
"""
