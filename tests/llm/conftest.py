"""Small made-up documents with every odd case the operators must handle."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, line string, carried string, n_words int"


def made_up_texts() -> dict[int, str | None]:
    """Texts with copies, near copies, shared passages, noise, and odd or missing content."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("aeinorst") for _ in range(rng.randint(2, 7)))
    passage = " ".join(word() for _ in range(60)) + "."
    texts: dict[int, str | None] = {}
    for i in range(30):
        lines = [" ".join(word() for _ in range(rng.randint(1, 40))) + "." for _ in range(rng.randint(1, 8))]
        if i % 3 == 0:
            lines.insert(rng.randint(0, len(lines)), passage)
        texts[i] = "\n".join(lines)
    for i in range(30, 45):  # copies, some with a word changed
        words = (texts[i - 30] or "").split(" ")
        if i % 3:
            words[rng.randrange(len(words))] = word()
        texts[i] = " ".join(words)
    texts |= {
        100: None, 101: "", 102: "  \n\t ", 103: "One", 104: "one two  Three\nfour", 105: "ONE two three\tfour",
        106: "a " * 3000, 107: "é" * 500, 108: "été où ça " * 40, 109: "Released under the MIT License. CC BY",
        110: "home | about | news | contact | login\n" * 3, 111: "x<|endoftext|>y   z 東京 !", 112: "b#& " * 50,
        113: " ".join(word() for _ in range(20000)),
    }
    return texts


@pytest.fixture(scope="session")
def texts() -> dict[int, str | None]:
    return made_up_texts()


@pytest.fixture(scope="session")
def documents(spark, texts):
    """The texts as a table whose further columns have names that the operators use inside."""
    return spark.createDataFrame([(i, t, "l", None, 1) for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def repeated_rows(spark):
    """A row given twice, and rows without an id."""
    rows = [(1, "one two three four five six seven"), (1, "one two three four five six seven"), (None, "one two"), (None, None)]
    return spark.createDataFrame(rows, "doc_id long, text string")
