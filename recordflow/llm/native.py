"""Small helpers shared by the operators that use only native column expressions."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as the text rules see it: space, tab, line feed, vertical tab, form feed, return.
SPACE_CLASS = r"[\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with value computed once however often body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def words_of(text: Column) -> Column:
    """The words of a text: maximal runs without white space; none for NULL."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), SPACE_CLASS), lambda w: w != "")


def count_char(text: Column, char: str) -> Column:
    """How often a single-byte character occurs."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(char), F.lit("")))


def carried(columns: Sequence[str]) -> Column:
    """Columns to take along unread, in one struct so that their names can't clash with others."""
    return F.struct(*columns).alias("carried") if columns else F.struct(F.lit(None).alias("none")).alias("carried")
