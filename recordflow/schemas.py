"""Declared schemas of the three stored tables and their source records."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Columns of the keyed buildings table, in declared order, with their stored types.
BUILDING_COLUMNS = [
    ("id", "bigint"),
    ("name", "string"),
    ("street", "string"),
    ("city", "string"),
    ("zipcode", "bigint"),
    ("floors", "bigint"),
    ("year", "bigint"),
    ("parking", "bigint"),
    ("prob_price", "bigint"),
    ("views", "bigint"),
]
BUILDING_FIELDS = [name for name, _ in BUILDING_COLUMNS]
BUILDING_KEY = "id"

# Columns of the child reviews table; name refers to a building name, never enforced.
REVIEW_COLUMNS = [
    ("name", "string"),
    ("rating", "double"),
    ("convenience", "bigint"),
    ("security", "bigint"),
    ("functionality", "bigint"),
    ("comment", "string"),
]
REVIEW_FIELDS = [name for name, _ in REVIEW_COLUMNS]

# Columns of the songs table: the union of the text source's and the pickle source's fields.
SONG_COLUMNS = [
    ("artist", "string"),
    ("song", "string"),
    ("duration_ms", "bigint"),
    ("year", "bigint"),
    ("tempo", "double"),
    ("genre", "string"),
    ("instrumentalness", "double"),
    ("acousticness", "double"),
    ("energy", "double"),
    ("explicit", "bigint"),
    ("loudness", "double"),
    ("popularity", "bigint"),
]
SONG_FIELDS = [name for name, _ in SONG_COLUMNS]

# Keys of a product record with the kind of their values.
PRODUCT_FIELDS = [
    ("name", "string"),
    ("price", "double"),
    ("quantity", "bigint"),
    ("category", "string"),
    ("fromCity", "string"),
    ("isAvailable", "boolean"),
    ("views", "bigint"),
]

_TYPES = {"bigint": LongType(), "string": StringType(), "double": DoubleType()}


def struct_of(columns) -> StructType:
    """StructType for a list of (name, type name) pairs, every field nullable."""
    return StructType([StructField(n, _TYPES[t], True) for n, t in columns])


BUILDING_SCHEMA = struct_of(BUILDING_COLUMNS)
REVIEW_SCHEMA = struct_of(REVIEW_COLUMNS)
SONG_SCHEMA = struct_of(SONG_COLUMNS)
# The products table stores isAvailable as 1 or 0.
PRODUCT_SCHEMA = struct_of([(n, "bigint" if t == "boolean" else t) for n, t in PRODUCT_FIELDS])

# Raw building records as decoded from batch files: parking is still a boolean.
RAW_BUILDING_SCHEMA = StructType(
    [
        StructField("id", LongType()),
        StructField("name", StringType()),
        StructField("street", StringType()),
        StructField("city", StringType()),
        StructField("zipcode", LongType()),
        StructField("floors", LongType()),
        StructField("year", LongType()),
        StructField("parking", BooleanType()),
        StructField("prob_price", LongType()),
        StructField("views", LongType()),
        StructField("batch", StringType()),
        StructField("pos", LongType()),
        StructField("received_at", TimestampType()),
    ]
)


def select_columns(df, columns):
    """Project df onto columns in order, casting each to its declared type."""
    from pyspark.sql import functions as F

    return df.select(*[F.col(n).cast(t).alias(n) for n, t in columns])
