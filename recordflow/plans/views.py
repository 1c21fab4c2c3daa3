"""The tables as temporary views, for queries written as SQL text with bound parameters.

A team that keeps its reports as SQL can run them unchanged against the same
tables the jobs use: items (the keyed buildings table), subitems (the review
child table) and songs.  Thresholds and limits are bound as named parameters
(``:name``) through ``spark.sql(text, args=...)``, never spliced into the text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from recordflow.operators import tables as T
from recordflow.plans import buildings as B
from recordflow.plans import reviews as R
from recordflow.schemas import SONG_SCHEMA


def register_stored(spark: SparkSession, work_dir: str) -> list[str]:
    """Views over the tables the jobs stored under work_dir; returns the names registered."""
    found = {
        "items": f"{work_dir}/buildings",
        "subitems": f"{work_dir}/reviews",
        "songs": f"{work_dir}/songs",
    }
    readers = {
        "items": lambda p: B.read_buildings(spark, p),
        "subitems": lambda p: R.read_reviews(spark, p),
        "songs": lambda p: T.read_table(spark, p, SONG_SCHEMA),
    }
    names = []
    for name, path in found.items():
        if T.table_exists(spark, path):
            readers[name](path).createOrReplaceTempView(name)
            names.append(name)
    return names


def run_sql(spark: SparkSession, text: str, **params) -> DataFrame:
    """Run SQL text against the registered views with named parameters bound."""
    return spark.sql(text, args=params)
