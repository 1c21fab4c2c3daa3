"""Similarity join, repeated passages and fingerprints against brute force."""

from __future__ import annotations

import random
import re
import string
from collections import Counter

import numpy as np

from recordflow.llm.components import connected, spread_join
from recordflow.llm.piecewise_hash import compare_with_edits, fingerprint_documents
from recordflow.llm.repeated_spans import remove_repeated
from recordflow.llm.shingle_join import link_similar, set_keys
from recordflow.llm.suffix_intervals import repeated_starts

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups_of(sets: dict[int, set], percent: int = 80) -> dict[int, int]:
    smallest = {d: d for d in sets}
    changed = True
    pairs = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])
    ]
    while changed:
        changed = False
        for a, b in pairs:
            low = min(smallest[a], smallest[b])
            changed |= smallest[a] != low or smallest[b] != low
            smallest[a] = smallest[b] = low
    return smallest


def test_similar_documents(documents, texts):
    sets = {d: shingles(t) for d, t in texts.items()}
    expected = {d: (len(sets[d]), c) for d, c in groups_of(sets).items()}
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in link_similar(documents).collect()} == expected


def test_many_near_copies_of_one_text(spark):
    """Copies that differ from the original in one to six places: only some are linked to others."""
    rng = random.Random(2)
    base = [f"w{i}" for i in range(90)]
    rows = [(0, " ".join(base))]
    for i in range(1, 150):
        words = list(base)
        for at in rng.sample(range(90), rng.randint(1, 6)):
            words[at] = f"x{i}_{at}"
        rows.append((i, " ".join(words)))
    expected = groups_of({d: shingles(t) for d, t in rows})
    found = link_similar(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in found.collect()} == expected


def test_similar_sets_share_a_key():
    rng = np.random.default_rng(1)
    for size in [1, 3, 4, 5, 7, 9, 12, 15, 20, 40, 100, 400]:
        for _ in range(60):
            a = rng.integers(0, 1 << 63, size, np.uint64) * np.uint64(2)
            gone = rng.integers(0, size // 5 + 1)
            new = rng.integers(0, 1 << 63, max(0, (size - gone) * 5 // 4 - size), np.uint64)
            b = np.concatenate([a[gone:], new])
            a, b = np.sort(a), np.sort(b)
            keys, whose = set_keys(np.concatenate([a, b]), np.array([0, len(a), len(a) + len(b)]))
            assert set(keys[whose == 0]) & set(keys[whose == 1]), (size, gone)


def test_components_of_a_path(spark, scratch_dir):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(90, 91), (91, 90)], "a long, b long")
    found = {r.node: r.component for r in connected(edges, scratch_dir + "/c").collect()}
    assert found == {i: 0 for i in range(41)} | {90: 90, 91: 90}


def test_join_on_crowded_keys(spark, monkeypatch):
    """Splitting the rows of a common key changes nothing, whether few has one row for it or more."""
    monkeypatch.setattr("recordflow.llm.components.PART_ROWS", 7)
    many = spark.range(500).selectExpr("if(id % 3 = 0, 1, id % 50) as key", "id")
    few = many.groupBy("key").count().where("key < 20").withColumnRenamed("count", "n")
    few = few.crossJoin(spark.createDataFrame([("a",), ("b",)], "side string"))
    found = spread_join(many, few, ["key"], "id").select("key", "id", "n", "side")
    assert sorted(found.collect()) == sorted(many.join(few, "key").select("key", "id", "n", "side").collect())


def test_split_groups_give_the_same(documents, texts, monkeypatch):
    monkeypatch.setattr("recordflow.llm.components.PART_ROWS", 2)
    kept = {r.doc_id: bytes(r.kept) for r in remove_repeated(documents, length=50).collect()}
    assert kept == kept_without(texts, 50)


def test_repeated_starts():
    rng = random.Random(3)
    for round_ in range(400):
        length = rng.choice([1, 2, 5, 8, 9, 20])
        letters = b"ab" if round_ % 2 else b"abcdef"
        texts = [bytes(rng.choice(letters) for _ in range(rng.randint(0, 60))) for _ in range(rng.randint(1, 6))]
        count = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
        expected = [[i for i in range(len(t) - length + 1) if count[t[i : i + length]] > 1] for t in texts]
        assert [x.tolist() for x in repeated_starts(texts, length)] == expected


def kept_without(texts: dict[int, str | None], length: int) -> dict[int, bytes]:
    raw = {d: (t or "").encode() for d, t in texts.items()}
    count = Counter(t[i : i + length] for t in raw.values() for i in range(len(t) - length + 1))
    out = {}
    for doc, text in raw.items():
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if count[text[i : i + length]] > 1:
                gone[i : i + length] = True
        out[doc] = bytes(np.frombuffer(text, np.uint8)[~gone])
    return out


def test_repeated_passages(documents, texts):
    for length in (200, 50):
        found = remove_repeated(documents, length=length).collect()
        assert {r.doc_id: bytes(r.kept) for r in found} == kept_without(texts, length)
        assert all(r.n_bytes == len(r.kept) + sum(x["size"] for x in r.removed) for r in found)


def test_crowded_anchors_give_the_same(documents, texts, monkeypatch):
    monkeypatch.setattr("recordflow.llm.repeated_spans.CROWDED_BYTES", 600)
    found = remove_repeated(documents).collect()
    assert {r.doc_id: bytes(r.kept) for r in found} == kept_without(texts, 200)


def test_fingerprints(documents, texts):
    rows = {r.doc_id: r for r in compare_with_edits(documents).collect()}
    assert len(rows) == len(texts)
    order = sorted(texts, reverse=True)
    for doc, after in zip(order, order[1:] + order[:1]):
        text, other = texts[doc] or "", texts[after] or ""
        half = len(text) // 2
        import hashlib

        edited = text[: len(text) - half] + other[:half]
        assert rows[doc].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert 0 <= rows[doc].near_edited <= 1 and 0 <= rows[doc].near_next <= 1
    alone = {r.doc_id: r.fingerprint for r in fingerprint_documents(documents).collect()}
    assert alone == {d: r.fingerprint for d, r in rows.items()}
    assert alone[0] == alone[30] and alone[100] == alone[101]
    # Half of a long text is unchanged, and its next document is another text.
    assert 0.3 < rows[113].near_edited < 0.8 and rows[113].near_next < 0.3


def test_empty_tables_and_repeated_rows(no_documents, repeated_rows):
    for run in (link_similar, remove_repeated, compare_with_edits, fingerprint_documents):
        assert run(no_documents).collect() == []
        assert run(repeated_rows).count() == 4
