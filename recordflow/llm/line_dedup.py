"""Removal of lines that repeat an earlier line, exactly or with one word changed.

Two lines are alike when their edit distance in words (replaced, added or left out) is at most one
and at most an eighth of the words of the shorter line.  Lines of fewer than eight words must
therefore be equal: a changed word would give them another meaning.  Each longer line stands for its
deletion neighbourhood, the line without its first word, without its second, and so on:

- lines of equal length that agree without the word at one place differ there at most;
- a line that equals a longer one without one word is that line with a word left out.

Variants are joined by their hashes with the earliest line under the same key, and the words of
both lines are then compared.  Only lines that have half of their words in common with another
line can be within the bound, and only those make neighbourhoods, and only of the other half.

Everything is native Spark: lines travel as 64-bit hashes with their place, and the texts are
moved once, to drop the lines found.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm.components import sized, stored
from recordflow.llm.native import carried, let, words_of
from recordflow.session import new_work_dir

# A line must have so many words for each that differs.
WORDS_PER_EDIT = 8
# A line's place in the order of all lines.  Texts that share an id are told apart by their hash.
PLACE = ["doc_id", "version", "line_no"]
BROADCAST_LINES = 1_000_000  # some 40 MB


def _half_keys(words: Column) -> Column:
    """Hashes of the first and of the last words of a line, about a quarter to a half of them.

    How many is a power of two, so that lines whose lengths differ by one agree on it; at a length
    where it doubles, the smaller number is used as well.
    """

    def keys(w: Column) -> Column:
        half = lambda n: F.pow(F.lit(2), F.floor(F.log2(n / 2) + 1e-9)).cast("int")
        n = F.size(w)

        def both(size: Column) -> Column:
            first, last = F.slice(w, 1, size), F.slice(w, n - size + 1, size)
            row = lambda side, part: F.struct(
                F.xxhash64(F.lit(side), size, part).alias("half"), F.lit(side).alias("side"), size.alias("same")
            )
            return F.array(row(1, first), row(2, last))

        return F.flatten(F.transform(F.array_distinct(F.array(half(n), half(n - 1))), both))

    return let(words, keys)


def _within_one_word(a: Column, b: Column) -> Column:
    """Whether two lists of words differ by at most one word replaced, added or left out."""

    def one_more(short: Column, long: Column) -> Column:
        n = F.size(short)
        differs = F.zip_with(short, F.slice(long, F.lit(1), n), lambda x, y: x != y)
        at = F.array_position(differs, True).cast("int")  # 0: the last word of long is the one more
        rest = F.slice(short, F.greatest(at, F.lit(1)), n - at + 1) == F.slice(long, at + 1, n - at + 1)
        return (F.size(long) == n + 1) & ((at == 0) | rest)

    replaced = F.size(F.filter(F.zip_with(a, b, lambda x, y: x != y), lambda x: x)) <= 1
    return F.when(F.size(a) == F.size(b), replaced).otherwise(one_more(a, b) | one_more(b, a))


def _edited(lines: DataFrame) -> DataFrame:
    """Of rows (no, words, low, high), the no of every line near an earlier one, which has a smaller no.

    The words at places low to high are those that may differ.
    """
    spread = lines.dropDuplicates(["no"]).select(
        "no", F.size("words").alias("n"), "low", "high", F.posexplode("words").alias("at", "word")
    ).select("no", "n", "low", "high", "at", F.xxhash64("word", "at").alias("here"), F.xxhash64("word", F.col("at") - 1).alias("moved"))
    by_place = Window.partitionBy("no").orderBy("at")
    so_far = by_place.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    all_words = by_place.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    sums = spread.select(
        "*",
        F.bit_xor("here").over(all_words).alias("whole"),
        F.bit_xor("here").over(so_far).bitwiseXOR(F.col("here")).alias("left"),
        F.bit_xor("moved").over(all_words).bitwiseXOR(F.bit_xor("moved").over(so_far)).alias("right_moved"),
    )
    row = lambda role, *key: F.struct(F.lit(role).cast("byte").alias("role"), F.xxhash64(*key).alias("key"))
    whole_line, one_replaced, one_left_out = 0, 1, 2
    replaced = row(one_replaced, F.lit("replaced"), "n", "at", F.col("whole").bitwiseXOR(F.col("here")))
    left_out = row(one_left_out, F.lit("line"), F.col("n") - 1, F.col("left").bitwiseXOR(F.col("right_moved")))
    itself = row(whole_line, F.lit("line"), "n", "whole")
    may_differ = F.col("at").between(F.col("low"), F.col("high"))
    keys = sums.select(
        "no",
        F.explode(F.array_compact(F.array(
            F.when(may_differ, replaced), F.when(may_differ, left_out), F.when(F.col("at") == 0, itself)
        ))).alias("k"),
    ).select("no", "k.*")
    # There are as many keys as words, so they are moved once and hold nothing but numbers.
    earliest = lambda role: F.min(F.when(F.col("role") == role, F.col("no"))).over(Window.partitionBy("key"))
    partner = (
        F.when(F.col("role") == one_replaced, earliest(one_replaced))
        .when(F.col("role") == one_left_out, earliest(whole_line))
        .otherwise(earliest(one_left_out))
    )
    pairs = keys.select("no", partner.alias("other")).where("other < no").distinct()
    words = lines.select("no", "words")
    compared = pairs.join(words.alias("own"), "no").join(words.alias("others"), F.col("other") == F.col("others.no"))
    return compared.where(_within_one_word(F.col("own.words"), F.col("others.words"))).select(pairs["no"]).distinct()


def drop_repeated_lines(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: Sequence[str] = ()
) -> DataFrame:
    """One row per input row: doc_id, n_lines, n_removed and the text without its repeated lines.

    A line goes when an earlier one, by id and place, is equal or alike.
    Lines without a word stay.  A NULL text has no lines and stays NULL.  Repeated rows are one
    document and stay alike; of different texts that share an id, one counts as earlier.  A
    row without an id is left as it is.  Columns named in carry come along in the
    struct carried; others are not read.
    """
    spark = docs.sparkSession
    folder = new_work_dir(spark, "lines")
    rows = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("version"), F.col(text_col).alias("text"), carried(carry)
    )
    split = F.split("text", "\n")
    lines = (
        rows.where("doc_id is not null and text is not null")
        .select("doc_id", "version", F.posexplode(split).alias("line_no", "value")).withColumn("line", F.xxhash64("value"))
    )
    worded = lines.withColumn("words", words_of(F.col("value")))
    places = stored(
        worded.select(
            *PLACE, "line", (F.size("words") > 0).alias("counts"),
            F.when(F.size("words") >= WORDS_PER_EDIT, _half_keys(F.col("words"))).alias("halves"),
        ),
        f"{folder}/places",
    )
    place = F.struct(*PLACE)
    first = places.where("counts").groupBy("line").agg(
        F.min(place).alias("place"), F.count("*").alias("n"), F.first("halves").alias("halves")
    )
    first = stored(first, f"{folder}/first")
    halves = first.select("line", "place", F.inline("halves"))
    common = halves.groupBy("half").agg(F.min("line").alias("a"), F.max("line").alias("b")).where("a != b").select("half")
    near = halves.join(common, "half").groupBy("line", "place").agg(
        # A common beginning leaves the rest to differ, a common end what stands before it.
        F.min(F.when(F.col("side") == 1, F.col("same")).otherwise(0)).alias("low"),
        F.min(F.when(F.col("side") == 2, F.col("same")).otherwise(0)).alias("tail"),
    )
    # One number stands for a line and for its place among the others.
    numbered = near.select("line", "place.*", "low", "tail").orderBy(*PLACE).withColumn("no", F.monotonically_increasing_id())
    near = stored(numbered, f"{folder}/near")
    met = lines.join(sized(near, BROADCAST_LINES), ["line", *PLACE]).withColumn("words", words_of(F.col("value")))
    candidates = met.select("no", "words", "low", (F.size("words") - 1 - F.col("tail")).alias("high"))
    candidates = stored(candidates, f"{folder}/candidates")
    edited = stored(_edited(candidates), f"{folder}/edited")
    edited = near.join(edited, "no").select("line", F.lit(True).alias("edited"))
    repeated = first.where("n > 1").select("line", F.col("place").alias("first_place"))
    gone = F.col("counts") & (
        F.coalesce("edited", F.lit(False)) | F.coalesce(F.col("first_place") != place, F.lit(False))
    )
    marks = (
        places.select(*PLACE, "line", "counts").join(repeated, "line", "left").join(edited, "line", "left")
        .groupBy("doc_id", "version").agg(F.sort_array(F.collect_set(F.struct("line_no", gone.alias("gone")))).alias("marks"))
    )
    kept = F.filter(F.arrays_zip(split.alias("value"), F.col("marks").alias("mark")), lambda x: ~x["mark"]["gone"])
    text = F.when(F.col("marks").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(kept, lambda x: x["value"]), "\n")
    )
    removed = F.size(F.filter("marks", lambda m: m["gone"]))
    found = rows.join(marks, ["doc_id", "version"], "left").select(
        "doc_id",
        F.coalesce(F.size(split), F.lit(0)).cast("long").alias("n_lines"),
        F.when(F.col("marks").isNull(), F.lit(0)).otherwise(removed).cast("long").alias("n_removed"),
        text.alias("text"),
        "carried",
    )
    return found if carry else found.drop("carried")
