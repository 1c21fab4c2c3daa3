"""Filters, summaries, frequencies and rankings used by the reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def mean_of(df: DataFrame, column: str) -> Column:
    """The mean of a column's non-NULL values as an uncorrelated scalar subquery."""
    return df.agg(F.avg(column)).scalar()


def above_mean(df: DataFrame, column: str, base: DataFrame | None = None) -> DataFrame:
    """Rows whose column is strictly above the mean of base (df itself by default)."""
    base = df if base is None else base
    return df.where(F.col(column) > mean_of(base, column))


def greater_than(df: DataFrame, column: str, value) -> DataFrame:
    """Rows whose column is strictly greater than a constant; NULL fails."""
    return df.where(F.col(column) > F.lit(value))


def summary(df: DataFrame, column: str, names=("sum", "min", "max", "avg")) -> DataFrame:
    """One row: sum, minimum, maximum and mean of a column's non-NULL values."""
    c = F.col(column)
    return df.agg(
        F.sum(c).alias(names[0]),
        F.min(c).alias(names[1]),
        F.max(c).alias(names[2]),
        F.avg(c).alias(names[3]),
    )


def frequency_order(column: str, count_name: str = "count") -> list[Column]:
    return [F.desc(count_name), F.asc_nulls_first(column)]


def frequency(df: DataFrame, column: str, count_name: str = "count") -> DataFrame:
    """Rows per distinct value (NULL its own group), most first, then by value."""
    return (
        df.groupBy(column)
        .agg(F.count(F.lit(1)).alias(count_name))
        .orderBy(*frequency_order(column, count_name))
    )


def print_frequency(title: str, counts: DataFrame) -> None:
    """Print one line per value; the rows pass through the driver a partition at a time."""
    for value, count in counts.toLocalIterator():
        print(f"{title}:", value, count)


def top_k(df: DataFrame, order: list[Column], k: int) -> DataFrame:
    """The first k rows in order: a bounded top-k, never a full sort of the input."""
    return df.orderBy(*order).limit(k)


def full_row_order(columns: list[str], lead: list[Column], named: list[str]) -> list[Column]:
    """lead (which sorts by the columns in named), then every other column ascending, NULL first.

    Only rows equal in every column then tie, so a top-k cut is the same on every run.
    """
    return lead + [F.asc_nulls_first(n) for n in columns if n not in set(named)]


def first_or_fallback(primary: DataFrame, fallback: DataFrame) -> DataFrame:
    """primary's rows; only when primary has no row at all, fallback's rows instead.

    Both branches stay in one lazy plan: the fallback is guarded by NOT EXISTS over
    primary.  The column _branch (0 or 1) tells which branch a row came from, so the
    caller can sort each branch in its own direction.
    """
    first = primary.withColumn("_branch", F.lit(0))
    second = fallback.where(~primary.exists()).withColumn("_branch", F.lit(1))
    return first.unionByName(second)
