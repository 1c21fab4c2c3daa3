"""License scan: named phrases, and an exact set-similarity join of texts with known notices.

A notice is found where a window somewhat longer than itself holds at least the threshold share
of its distinct words, and the words that name its license.  Texts are cut into overlapping
blocks that hold every such window whole, so line ends inside a notice don't matter.  Blocks and
notices are joined as sets of words in one global order, rarest in the corpus first:

* Prefix: a notice that may miss m words shares one of its m + 1 rarest with every block that
  holds it, so the two meet on those words only.
* Length: a block needs as many words known from notices as the notice must share.
* Position: after the first shared word, both must still have enough words left.

What passes is compared window by window.  Everything is native expressions and joins.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.llm.components import stored
from recordflow.llm.license_notices import NOTICES, Notice
from recordflow.llm.native import count_char, let
from recordflow.session import new_work_dir

THRESHOLD = 0.8

# Phrases that name a license, with the label each stands for.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

NOT_A_WORD = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _spaced(text: Column) -> Column:
    """The lower-case words of a text with one space before, between and after them.

    lower() also folds letters outside ASCII; that changes no word of the phrases, because no
    such letter folds to one of theirs alone.
    """
    return F.concat(F.lit(" "), F.trim(F.regexp_replace(F.lower(text), NOT_A_WORD, " ")), F.lit(" "))


def _phrase_places(spaced: Column, phrase: str) -> Column:
    """The pieces of a text around a phrase, or NULL where it does not occur."""
    return F.when(
        F.contains(spaced, F.lit(f" {phrase} ")), F.split(spaced, f" {phrase}(?= )", -1)
    )


def span_of(notice: Notice, threshold: float) -> int:
    """The most words among which the words of a notice may be spread."""
    return math.ceil(len(notice.text.split()) / threshold - 1e-9)


def _order_by_rarity(texts: DataFrame, notices: Sequence[Notice]) -> list[str]:
    """The words of all notices, those that fewest texts hold first."""
    known = sorted({w for n in notices for w in n.text.split()})
    held = texts.select(F.explode(F.array_intersect("words", F.lit(known))).alias("word"))
    counts = {r.word: r["count"] for r in held.groupBy("word").count().collect()}
    return sorted(known, key=lambda w: (counts.get(w, 0), w))


def _index(spark: SparkSession, notices: Sequence[Notice], order: list[str], threshold: float) -> DataFrame:
    """One row per notice and word of its prefix, with the word's place among the notice's own."""
    rows = []
    for n in notices:
        own = [w for w in order if w in set(n.text.split())]
        need = math.ceil(threshold * len(own) - 1e-9)
        for place, word in enumerate(own[: len(own) - need + 1]):
            rows.append((word, place, n.label, own, need, span_of(n, threshold), f" {n.name} " if n.name else ""))
    return spark.createDataFrame(
        rows, "word string, place int, label string, own array<string>, need int, span int, name string"
    )


def _window_share() -> Column:
    """The largest share of a notice's words that one window of a block holds, or NULL if below its need."""

    def share(start: Column) -> Column:
        window = F.slice("block", start + 1, F.col("span"))
        shared = F.size(F.array_intersect("own", window))
        named = F.regexp_like(F.concat(F.lit(" "), F.array_join(window, " "), F.lit(" ")), F.col("name"))
        return F.when((shared >= F.col("need")) & named, shared / F.size("own"))

    starts = F.filter(F.sequence(F.lit(0), F.size("block") - 1), lambda i: F.array_contains("own", F.get("block", i)))
    return F.array_max(F.transform(starts, share))


def _join_notices(texts: DataFrame, index: DataFrame, order: list[str]) -> DataFrame:
    """Per text with a notice: its row, the labels, and the largest share."""
    blocks = texts.select("row", F.explode("blocks").alias("block"))
    blocks = blocks.select("row", "block", F.array_intersect(F.lit(order), "block").alias("known"))
    words = blocks.select("row", "block", "known", F.posexplode("known").alias("at", "word"))
    left = F.least(F.size("own") - F.col("place"), F.size("known") - F.col("at"))
    met = words.join(F.broadcast(index), "word").where((F.size("known") >= F.col("need")) & (left >= F.col("need")))
    shared = F.array_intersect("own", "known")
    met = met.where((F.size(shared) >= F.col("need")) & (F.get(shared, F.lit(0)) == F.col("word")))  # once per pair
    found = met.select("row", "label", _window_share().alias("share")).where("share is not null")
    return found.groupBy("row").agg(F.collect_set("label").alias("notices"), F.max("share").alias("score"))


def scan_licenses(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = THRESHOLD,
    notices: Sequence[Notice] = NOTICES,
) -> DataFrame:
    """One row per input row: phrase places, labels from phrases and notices, and a score.

    The score is the largest share of a notice that one window holds, 0 without a match.  A NULL
    text counts as empty: no words, no labels.  Rows are scanned one by one, also those that share
    an id.  Other columns of the input are not read.
    """
    spark = docs.sparkSession
    spaced = _spaced(F.coalesce(F.col(text_col), F.lit("")))
    rows = docs.select(F.col(id_col).alias("doc_id"), spaced.alias("spaced"))
    order = _order_by_rarity(rows.select(F.split("spaced", " ").alias("words")), notices)
    index = _index(spark, notices, order, threshold)
    prefixes = sorted({r.word for r in index.select("word").collect()})
    step = max(span_of(n, threshold) for n in notices)

    def blocks(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - 1, F.lit(step))
        cut = F.transform(starts, lambda start: F.slice(words, start + 1, 2 * step))
        return F.filter(cut, lambda block: F.arrays_overlap(block, F.lit(prefixes)))

    names = [f"at_{i}" for i in range(len(PHRASES))]
    pieces = rows.select(
        "doc_id",
        F.when(F.trim("spaced") == "", F.lit(0)).otherwise(count_char(F.col("spaced"), " ") - 1).alias("n_words"),
        let(F.split(F.trim("spaced"), " "), blocks).alias("blocks"),
        *[_phrase_places(F.col("spaced"), phrase).alias(n) for n, phrase in zip(names, PHRASES, strict=True)],
    )
    firsts, lasts, counts, labels = [], [], [], []
    for name, (phrase, label) in zip(names, PHRASES.items(), strict=True):
        at = F.col(name)
        firsts.append(count_char(F.get(at, F.lit(0)), " "))
        after = count_char(F.element_at(at, -1), " ") - 1
        lasts.append(F.col("n_words") - after - len(phrase.split()))
        counts.append(F.coalesce(F.size(at) - 1, F.lit(0)))
        labels.append(F.when(at.isNotNull(), F.lit(label)))
    base = F.array_compact(F.array(*labels))
    found = pieces.select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        sum(counts[1:], counts[0]).cast("long").alias("n_base"),
        F.least(*firsts).cast("long").alias("first_word"),
        F.greatest(*lasts).cast("long").alias("last_word"),
        base.alias("base"),
        "blocks",
        F.monotonically_increasing_id().alias("row"),
    )
    found = stored(found, f"{new_work_dir(spark, 'licenses')}/texts")
    matched = found.drop("blocks").join(_join_notices(found, index, order), "row", "left")
    both = F.array_union("base", F.coalesce("notices", F.array().cast("array<string>")))
    return matched.select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join(F.array_sort("base"), ",").alias("base_labels"),
        F.array_join(F.array_sort(both), ",").alias("labels"),
        F.coalesce("score", F.lit(0.0)).alias("score"),
    )
