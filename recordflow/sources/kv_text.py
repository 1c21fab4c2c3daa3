"""Song text files: ``key::value`` lines grouped into records by ``=====`` separators.

The whole parse is one projection of native column expressions over the file
rows (split, transform, filter, posexplode), so Spark runs it inside generated
code on every executor and never shuffles: each file is parsed where it is read.

Rules:

* CRLF and a lone CR count as LF.
* The text is cut at every ``=====``, even inside a line, so a run of six ``=``
  leaves a stray ``=`` line behind.
* A piece that is empty after trimming white space is skipped.
* In a piece, a line that contains ``::`` is cut at its first ``::`` into key and
  value, each stripped of white space as Python's ``str.strip()`` does; other
  lines are ignored.  A repeated key keeps its last value.
* A piece with no pair gives no record.  ``rec`` is the 0-based ordinal of a
  record among the records of its file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.text import strip_space
from recordflow.sources.files import spread

# The record separator of the text format.
RECORD_SEPARATOR = "====="
# The key-value separator inside a line.
PAIR_SEPARATOR = "::"


def _pairs_of(piece: Column) -> Column:
    """The (k, v) pairs of one record piece, in line order."""
    lines = F.split(piece, "\n", -1)
    with_pair = F.filter(lines, lambda line: F.instr(line, PAIR_SEPARATOR) > 0)
    return F.transform(
        with_pair,
        lambda line: F.struct(
            strip_space(F.substring_index(line, PAIR_SEPARATOR, 1)).alias("k"),
            strip_space(F.substr(line, F.instr(line, PAIR_SEPARATOR) + F.lit(2))).alias("v"),
        ),
    )


def _last_wins(pairs: Column) -> Column:
    """The map of the pairs where a repeated key keeps its last value.

    Keys are taken once each in first-seen order; the value of a key is read at
    its last position, found in the reversed key list.
    """
    keys = F.transform(pairs, lambda p: p["k"])
    values = F.transform(pairs, lambda p: p["v"])
    last_first = F.reverse(keys)
    n = F.size(keys)
    unique = F.array_distinct(keys)
    return F.map_from_arrays(
        unique, F.transform(unique, lambda k: F.element_at(values, (n + F.lit(1) - F.array_position(last_first, k)).cast("int")))
    )


def parse_kv_text(files: DataFrame, path_col: str = "path", content_col: str = "content") -> DataFrame:
    """One row per record of every file: path, rec and fields (map of key to value).

    A piece without any key-value line (blank, or only stray text) gives no
    record, so blank pieces need no separate check.
    """
    files = spread(files)
    text = F.regexp_replace(F.col(content_col), "\r\n?", "\n")
    pieces = F.split(text, RECORD_SEPARATOR, -1)
    pair_lists = F.filter(F.transform(pieces, _pairs_of), lambda ps: F.size(ps) > 0)
    return files.select(
        F.col(path_col).alias("path"),
        F.posexplode(F.transform(pair_lists, _last_wins)).alias("rec", "fields"),
    ).select("path", F.col("rec").cast("bigint").alias("rec"), "fields")
