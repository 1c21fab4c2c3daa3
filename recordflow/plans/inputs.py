"""The raw input tables, read by name from the folder that holds them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The raw inputs: decoded building batches, decoded review packs, song text files
# and song pickle files.
INPUT_TABLES = ("buildings", "reviews", "song_texts", "song_pickles")


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The raw table name stored as name.parquet in data_dir."""
    if name not in INPUT_TABLES:
        raise ValueError(f"unknown input table {name}; expected one of {INPUT_TABLES}")
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
