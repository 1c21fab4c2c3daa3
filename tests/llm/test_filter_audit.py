"""The filter audit against filters that are really applied one after another."""

from __future__ import annotations

import itertools
import re
from collections import defaultdict

import pytest

from recordflow.llm.filter_audit import audit_filters

SCHEMA = "doc_id long, text string, lang string, part string, good string, digest int"


@pytest.fixture(scope="module")
def rows(texts):
    """Made-up documents in three languages and without one, with copies that cross languages."""
    langs = ["en", "de", None, ""]
    rows = [(i, t, langs[i % 4]) for i, t in texts.items()]
    rows += [(1000 + i, " ".join(f"word{i}x{j}" for j in range(150 + 20 * i)), langs[i % 3]) for i in range(8)]
    rows += [(2000 + i, rows[-3][1], langs[i % 4]) for i in range(9)]
    rows += [(3000 + i, "A B$ " * 150, "en") for i in range(3)] + [(3, "Ünï ÀÉ " * 120, "fr")]
    return [r for r in rows if r[0] != 3 or r[2] == "fr"]


LABELS = [(i, i % 3 == 0, i % 5 == 0) for i in range(0, 3003, 2)]


def plain_audit(rows):
    first = {}
    for i, text, _ in sorted(rows):
        first.setdefault(text or "", i)
    good, toxic = {i for i, g, _ in LABELS if g}, {i for i, _, t in LABELS if t}
    parts = defaultdict(list)
    for i, text, lang in rows:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search("[#$%&*|]", text)),
            "E": first[text] < i,
        }
        parts[lang or ""].append((i, {f for f, failed in fails.items() if failed}))
    out, shapley = [], defaultdict(int)
    for part, docs in parts.items():
        for order in itertools.permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [i for i, fails in left if f in fails]
                redundant = sum(f in fails for _, fails in docs) - len(gone)
                left = [d for d in left if f not in d[1]]
                shapley[part, f] += len(gone)
                only = sum(fails == {f} for _, fails in docs)
                lost = len(good.intersection(gone)), len(toxic.intersection(gone))
                out.append((part, "".join(order), step, len(left), len(gone), redundant, only, *lost))
    return sorted((*r, shapley[r[0], r[1][r[2] - 1]]) for r in out)


def test_audit_equals_applied_filters(spark, rows):
    docs = spark.createDataFrame([(*r, "p", "g", 1) for r in rows], SCHEMA).repartition(3)
    labels = spark.createDataFrame([(i, int(g), int(t), "en") for i, g, t in LABELS], "doc_id long, quality int, toxic int, lang string")
    found = sorted(tuple(r) for r in audit_filters(docs, labels).collect())
    assert found == plain_audit(rows)
    assert len(found) == 600 * len({r[2] or "" for r in rows})


def test_no_documents_no_labels_and_repeated_rows(spark, no_documents, repeated_rows):
    labels = spark.createDataFrame([(1, 1, None), (1, 0, 1), (None, 1, 1)], "doc_id long, quality int, toxic int")
    assert audit_filters(no_documents.withColumn("lang", no_documents.text), labels).collect() == []
    found = audit_filters(repeated_rows.selectExpr("*", "'en' as lang"), labels).where("filter_order = 'EABCD'")
    steps = [tuple(r)[2:8] for r in found.orderBy("step").collect()]
    assert steps[0] == (1, 3, 1, 0, 0, 1)  # the second copy, which is labelled good
    assert steps[1][:3] == (2, 0, 3)
    assert audit_filters(repeated_rows.selectExpr("*", "'en' as lang"), labels.limit(0)).count() == 600
