"""What each of several document filters removes, in every order in which they can be applied.

Every document is reduced to the set of filters that it fails.  Per part of the corpus a decision
diagram holds how many documents have each set: a level tests one filter, a node has a branch for
documents that fail it and one for those that pass, equal branches are shared, and every node
knows the counts below it.  Swapping two neighbouring levels gives the diagram of another order.
In each diagram the path of documents that pass everything tells what every step removes and keeps.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm.native import let, words_of
from recordflow.session import ship_package

AUDIT_SCHEMA = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)
# The filters by letter; E is the one that compares documents.
FILTERS = "ABCDE"


def text_failures(text: Column) -> list[Column]:
    """Whether a text fails each filter that looks at it alone, in the order of FILTERS.

    A: under 200 words.  B: under half of its words are distinct.  C: over 3 % of its characters
    are capital letters A to Z.  D: it holds one of the signs # $ % & * |.
    """
    counts = let(words_of(text), lambda words: F.struct(
        F.size(words).alias("n_words"), F.size(F.array_distinct(words)).alias("n_distinct")
    ))
    capitals = F.octet_length(text) - F.octet_length(F.regexp_replace(text, "[A-Z]+", ""))
    few = let(counts, lambda c: F.struct(
        (c["n_words"] < 200).alias("a"), (100 * c["n_distinct"] < 50 * c["n_words"]).alias("b")
    ))
    return [few["a"], few["b"], 100 * capitals > 3 * F.length(text), text.rlike("[#$%&*|]")]


def count_failures(
    docs: DataFrame, labels: DataFrame, part_col: str = "lang", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per part and set of failed filters (a bit mask, A lowest): documents, and those labelled good or toxic.

    Filter E fails a document whose text equals that of a document with a smaller id, in any part.
    Rows of one text are counted together before they meet, so a text with many copies is no
    burden, and only hashes of texts are shuffled.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    fails = sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(text_failures(text))), F.lit(0))
    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"),
        fails.alias("fails"), F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"),
    )
    good, toxic = (F.max(F.col(c).eqNullSafe(1)) for c in ("quality", "toxic"))
    marks = labels.where("quality = 1 or toxic = 1").groupBy(F.col("doc_id").alias("id")).agg(good.alias("good"), toxic.alias("toxic"))
    kind = ["part", "fails", "good", "toxic"]
    alike = rows.join(marks, "id", "left").na.fill(False, ["good", "toxic"]).groupBy("digest", *kind).agg(
        F.count("*").alias("n"), F.min("id").alias("least")
    )
    earliest = Window.partitionBy("digest").orderBy(F.asc_nulls_last("least"), *kind)
    first = F.when(F.row_number().over(earliest) == 1, 1).otherwise(0)
    split = alike.withColumn("first", first).groupBy(*kind).agg(F.sum("first").alias("first"), F.sum("n").alias("n"))
    copies = 1 << (len(FILTERS) - 1)
    each = F.explode(F.array(
        F.struct(F.col("fails").alias("mask"), F.col("first").alias("docs")),
        F.struct((F.col("fails") + copies).alias("mask"), (F.col("n") - F.col("first")).alias("docs")),
    ))
    total = lambda flag: F.sum(F.when(F.col(flag), F.col("docs")).otherwise(0)).alias(flag)
    return split.select("part", "good", "toxic", each.alias("e")).select("part", "good", "toxic", "e.*").groupBy(
        "part", "mask"
    ).agg(F.sum("docs").alias("docs"), total("good"), total("toxic"))


class CountDiagram:
    """A decision diagram over sets of failed filters whose nodes carry the counts below them.

    counts[mask] is a tuple of counts; level i of the first order tests bit i.
    """

    def __init__(self, n_filters: int, counts: dict[int, tuple[int, ...]]):
        self.order = list(range(n_filters))
        self.children: list[tuple[int, int] | None] = []
        self.counts: list[tuple[int, ...]] = []
        self.known: dict[tuple, int] = {}
        none = (0,) * len(next(iter(counts.values())))
        nodes = [self._add(("leaf", counts.get(mask, none)), None, counts.get(mask, none)) for mask in range(1 << n_filters)]
        for level in reversed(range(n_filters)):
            half = 1 << level
            nodes = [self._node(nodes[mask + half], nodes[mask]) for mask in range(half)]
        self.root = nodes[0]

    def _add(self, key: tuple, children: tuple[int, int] | None, counts: tuple[int, ...]) -> int:
        if key not in self.known:
            self.known[key] = len(self.counts)
            self.children.append(children)
            self.counts.append(counts)
        return self.known[key]

    def _node(self, fail: int, good: int) -> int:
        both = tuple(a + b for a, b in zip(self.counts[fail], self.counts[good]))
        return self._add((fail, good), (fail, good), both)

    def swap(self, level: int) -> None:
        """Exchange the filters of a level and the next one."""
        done: dict[int, int] = {}

        def rebuilt(node: int, depth: int) -> int:
            if node not in done:
                fail, good = self.children[node]
                if depth < level:
                    done[node] = self._node(rebuilt(fail, depth + 1), rebuilt(good, depth + 1))
                else:
                    (ff, fg), (gf, gg) = self.children[fail], self.children[good]
                    done[node] = self._node(self._node(ff, gf), self._node(fg, gg))
            return done[node]

        self.root = rebuilt(self.root, 0)
        self.order[level], self.order[level + 1] = self.order[level + 1], self.order[level]

    def steps(self) -> Iterator[tuple[int, tuple[int, ...], tuple[int, ...]]]:
        """For each filter in the present order: its bit, the counts it removes and those it keeps."""
        node = self.root
        for bit in self.order:
            fail, node = self.children[node]
            yield bit, self.counts[fail], self.counts[node]


def level_swaps(n: int) -> Iterator[int]:
    """Levels to swap with the next, one after another, so that n filters pass through every order once."""
    if n < 2:
        return
    inner = level_swaps(n - 1)
    while True:
        yield from range(n - 2, -1, -1)  # the last filter moves to the front
        if (at := next(inner, None)) is None:
            return
        yield at + 1
        yield from range(n - 1)  # and back
        if (at := next(inner, None)) is None:
            return
        yield at


def _audit(masks: pd.DataFrame) -> pd.DataFrame:
    """All steps of all orders for the failure counts of one part."""
    counts = {int(r.mask): (int(r.docs), int(r.good), int(r.toxic)) for r in masks.itertuples()}
    n = len(FILTERS)
    fails = [sum(c[0] for mask, c in counts.items() if mask >> bit & 1) for bit in range(n)]
    only = [counts.get(1 << bit, (0,))[0] for bit in range(n)]
    shapley = [0] * n
    diagram = CountDiagram(n, counts)
    rows = []
    for swap in [None, *level_swaps(n)]:
        if swap is not None:
            diagram.swap(swap)
        name = "".join(FILTERS[bit] for bit in diagram.order)
        for step, (bit, (removed, good, toxic), (kept, _, _)) in enumerate(diagram.steps(), 1):
            shapley[bit] += removed
            rows.append((name, step, kept, removed, fails[bit] - removed, only[bit], good, toxic, bit))
    out = pd.DataFrame(rows, columns=[
        "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "bit"
    ])
    out["shapley"] = out.pop("bit").map(dict(enumerate(shapley)))
    out.insert(0, "part", masks["part"].iloc[0])
    return out


def audit_filters(
    docs: DataFrame, labels: DataFrame, part_col: str = "lang", id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """What each step of each order of the filters keeps and removes, per part of the corpus.

    labels holds doc_id, quality and toxic; documents without a label count as neither good nor
    toxic, and of repeated labels any 1 counts.  A NULL text counts as empty, a NULL part as the
    empty name.  Rows with equal text are copies of the one with the smallest id, also where they
    repeat that id; a row without an id comes after those that have one.  No documents give no rows.
    """
    ship_package(docs.sparkSession)
    counted = count_failures(docs, labels, part_col, id_col, text_col)
    return counted.groupBy("part").applyInPandas(_audit, AUDIT_SCHEMA)
