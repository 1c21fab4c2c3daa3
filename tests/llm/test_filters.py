"""Quality rules, license scan and line dedup against plain Python over whole texts."""

from __future__ import annotations

import math
import random
import re
import string
from collections import Counter

import regex
from pyspark.sql import functions as F

from recordflow.llm import components, line_dedup
from recordflow.llm.license_notices import NOTICES
from recordflow.llm.license_scan import PHRASES, scan_licenses
from recordflow.llm.line_dedup import drop_repeated_lines
from recordflow.llm.quality_rules import BOILERPLATE, NOISE_RUN, SENTENCE_END, SENTENCE_MARK, SEPARATOR, apply_quality_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def test_quality_counts(documents, texts):
    found = {r.doc_id: r for r in apply_quality_rules(documents).collect()}
    assert len(found) == len(texts)
    for doc, text in texts.items():
        words = WORD.findall(text or "")
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        count = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(8)}
        lines = [x for x in (text or "").split("\n") if WORD.search(x)]
        row = found[doc]
        assert row.n_words == len(words)
        assert row.word_chars == sum(map(len, words))
        assert row.n_symbols == len(re.findall(r"[#*$%&|<>]", text or ""))
        assert row.n_dup_lines == len(lines) - len(set(lines))
        assert row.n_repeat_words == len(repeated)
        assert row.base_failed == (len(words) < 20 or 100 * len(repeated) > 30 * len(words))
        assert not (row.base_failed and row.kept)


def test_quality_drops_noise_and_keeps_prose(spark):
    prose = "The committee met again on Monday, and it agreed on a new plan for the old harbour."
    more = "Work will start in spring, when the ice has gone; nobody expects it to end this year."
    menu = "Home | About | News | Sport | Contact"
    rows = [(1, f"{menu}\n{prose}\n{more}"), (2, f"{menu}\n" * 9 + prose), (3, "BUY!! NOW!! CHEAP!! " * 2 + "one two three " * 5)]
    found = {r.doc_id: r for r in apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].kept and found[1].clean_text == f"{prose}\n{more}"
    assert not found[2].kept and not found[3].kept


def plain_verdict(text: str) -> tuple[str, bool]:
    """The cleaned text and whether it is kept, one line after another."""
    lines, marks = text.split("\n"), []
    for line in lines:
        n = len(WORD.findall(line))
        furniture = " ".join(m.group() for m in regex.finditer(BOILERPLATE.replace("(?iU)", "(?i)"), line))
        fails = (
            5 * len(re.findall(NOISE_RUN, line)) > n or 3 * len(re.findall(SEPARATOR, line)) > n
            or n >= 40 and not re.search(SENTENCE_MARK, line) or 5 * len(WORD.findall(furniture)) > n
        )
        marks.append("_" if not n else "x" if fails else "m" if n <= 4 and not re.search(SENTENCE_END, line) else "k")
    good = [m != "x" for m in marks]
    for run in re.finditer("[mx](?:_{0,2}[mx]){4,}", "".join(marks)):
        good[run.start() : run.end()] = [m == "_" for m in marks[run.start() : run.end()]]
    clean = "\n".join(line for line, ok in zip(lines, good) if ok)
    words, left = WORD.findall(text), WORD.findall(clean)
    return clean, 100 * (len(words) - len(left)) <= 50 * len(words)


def test_quality_verdict_equals_brute_force(spark, documents, texts):
    rng = random.Random(6)
    parts = [
        "Home", "About us", "", "Contact", "The end of it all.", "Log in | Register", "!!! ??? ###", "Wir verwenden Cookies.", "One two three",
        "A man who had seen the privacy policy of the town told us on Monday that it was good.", "word " * 45, "#1 a", "Все права защищены",
    ]
    rows = list(texts.items()) + [(9000 + i, "\n".join(rng.choice(parts) for _ in range(rng.randint(1, 25)))) for i in range(300)]
    found = apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    for r, (doc, text) in zip(sorted(found, key=lambda r: r.doc_id), sorted(rows)):
        clean, enough = plain_verdict(text or "")
        assert (r.doc_id, r.clean_text, r.kept) == (doc, clean, enough and not r.base_failed)


def test_quality_drops_menus_and_notices_in_several_languages(spark):
    prose = "The committee met again on Monday, and it agreed on a new plan for the old harbour, which had been closed for years."
    noise = [
        "\n".join(["Home", "News", "Sport", "Weather", "Local events", "Contact", "Log in", "Help", "Jobs", "About us"]),
        "This site uses cookies. By continuing to browse you agree to our use of cookies.",
        "Diese Website verwendet Cookies. Weitere Informationen finden Sie in unserer Datenschutzerklärung.",
        "Ce site utilise des cookies. Politique de confidentialité", "Este sitio web utiliza cookies. Política de privacidad",
        "© 2020 Все права защищены.",
    ]
    heading = "Harbour plan\n\nA first step"  # few short lines are no menu
    rows = [(i, f"{n}\n{prose}\n{heading}\n{prose}") for i, n in enumerate(noise)]
    found = apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [r.clean_text for r in found] == [f"{prose}\n{heading}\n{prose}"] * len(rows)


def test_quality_judges_boilerplate_by_its_share_of_the_line(spark):
    article = (
        "The council voted on Monday to publish a new privacy policy for the harbour, which had none before, and asked "
        "three experts to explain it to the public in plain words."
    )
    notice = "Read our privacy policy and terms of use."
    rows = [(1, article), (2, f"{notice}\n{article}")]
    found = apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert [(r.kept, r.clean_text) for r in found] == [(True, article)] * 2


def test_quality_knows_hindi_and_arabic_sentence_marks(spark):
    words = {"\u0964": "\u0928\u0926\u0940", "\u061F": "\u0646\u0647\u0631", "\u060C": "\u0628\u062D\u0631"}
    texts = [" ".join(f"{word}{i}" for i in range(45)) + mark for mark, word in words.items()]
    found = apply_quality_rules(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert all(r.kept for r in found)


def test_license_phrases(documents, texts):
    found = {r.doc_id: r for r in scan_licenses(documents).collect()}
    assert len(found) == len(texts)
    for doc, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        places = [
            (i, label) for phrase, label in PHRASES.items() for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        ]
        row = found[doc]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert row.first_word == min((i for i, _ in places), default=None)
        assert row.last_word == max((i for i, _ in places), default=None)
        assert row.base_labels == ",".join(sorted({label for _, label in places}))


def test_license_notices_equal_brute_force(spark, texts):
    """Every window of every text against every notice; the made-up texts hold damaged and scattered notices."""
    rng = random.Random(8)
    rows = [(i, t) for i, t in texts.items() if len(t or "") < 9000]
    for i in range(200):
        words = rng.choice(NOTICES).text.split()
        for _ in range(rng.randint(0, len(words) // 3)):
            at = rng.randrange(len(words))
            words[at : at + rng.randint(0, 1)] = [rng.choice(["the", "License", "2.0", "x", "version 3", "of"])]
        around = [rng.choice(["of", "the", "license", "software", "public", "y"]) for _ in range(rng.choice([0, 30, 400]))]
        at = rng.randint(0, len(around))
        rows.append((5000 + i, " ".join(around[:at] + words + around[at:])))
    found = {r.doc_id: (r.labels, r.score) for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for doc, text in rows:
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
        labels, score = {label for phrase, label in PHRASES.items() if f" {phrase} " in f" {' '.join(words)} "}, 0.0
        for n in NOTICES:
            own = set(n.text.split())
            span = math.ceil(len(n.text.split()) / 0.8 - 1e-9)
            for start in range(len(words)):
                window = words[start : start + span]
                share = len(own.intersection(window)) / len(own)
                if share >= 0.8 - 1e-9 and re.search(f" {n.name} " if n.name else "", f" {' '.join(window)} "):
                    labels.add(n.label)
                    score = max(score, share)
        assert found[doc] == (",".join(sorted(labels)), score), text


def test_license_notices_of_common_licenses(spark):
    texts = {
        "isc": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
               "granted, provided that the above copyright notice and this permission notice appear in all copies.",
        "epl-2.0": "This program and the accompanying materials are made\navailable under the terms of the Eclipse Public License 2.0",
        "agpl-3.0": "it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, "
                    "either version 3 of the License",
        "lgpl-2.1": "modify it under the terms of the GNU Lesser General Public License as published by the Free Software "
                    "Foundation; either version 2.1 of the License",
        "cc-by-nc-sa-4.0": "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.",
        "": "The software of the museum is free for any person with a ticket, and the public may use it without fee.",
    }
    found = scan_licenses(spark.createDataFrame([(t, t) for t in texts.values()], "doc_id string, text string"))
    assert {r.doc_id: r.labels for r in found.collect()} == {t: labels for labels, t in texts.items()}


def test_license_notice_takes_the_most_specific(spark):
    rows = [
        (1, "x\nThis file is licensed under the GNU General Public License, version 3."),
        (2, "Licensed under CC BY-NC 4.0"), (3, "The license of the public is general."),
    ]
    found = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1].labels == "gpl,gpl-3.0" and found[1].score == 1.0
    assert found[2].labels == "cc-by,cc-by-nc-4.0"
    assert found[3].labels == "" and found[3].score == 0.0


def test_license_notices_wrapped_over_lines(spark):
    texts = {
        "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy\n"
                     'of this software and associated documentation files (the "Software"), to deal',
        "bsd": "# Redistribution and use in source and binary forms, with or without\n"
               "# modification, are permitted provided that the following conditions are met:",
        "mpl-2.0": "This Source Code Form is subject to the terms of the Mozilla Public\n"
                   "License, v. 2.0. If a copy of the MPL was not distributed with this file",
        "gpl,gpl-3.0": "it under the terms of the GNU General Public License as published by\n"
                       "the Free Software Foundation, either version 3 of the License, or",
    }
    found = scan_licenses(spark.createDataFrame([(t, t) for t in texts.values()], "doc_id string, text string"))
    assert {r.doc_id: r.labels for r in found.collect()} == {t: labels for labels, t in texts.items()}


def test_license_notice_needs_the_name_of_its_license(spark):
    far = "It was released in May under a new name, and the people of MIT, who had asked for it, later got a driving license."
    rows = [(1, "Released under the Apache License 2.0"), (2, far), (3, "Released under the terms of the MIT License.")]
    found = {r.doc_id: r.labels for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert "mit-notice" not in found[1] and found[2] == "" and found[3] == "mit,mit-notice"


def alike(a: list[str], b: list[str]) -> bool:
    """One word changed, added or left out, if that is at most an eighth of the shorter line."""
    short, long = sorted((a, b), key=len)
    if 8 > len(short) or len(long) > len(short) + 1:
        return a == b
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) <= 1
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def plain_line_dedup(rows: list[tuple[int, str | None]]) -> list[tuple]:
    earlier: list[tuple[str, list[str]]] = []
    expected = []
    for doc, text in rows:
        kept, lines = [], [] if text is None else text.split("\n")
        for line in lines:
            words = WORD.findall(line)
            if not words or not any(line == other or len(words) >= 8 and alike(words, w) for other, w in earlier):
                kept.append(line)
            if words:
                earlier.append((line, words))
        expected.append((doc, len(lines), len(lines) - len(kept), None if text is None else "\n".join(kept)))
    return expected


def test_line_dedup_keeps_the_earliest(documents, texts):
    found = [(r.doc_id, r.n_lines, r.n_removed, r.text) for r in drop_repeated_lines(documents).orderBy("doc_id").collect()]
    assert found == plain_line_dedup(sorted(texts.items()))


def test_line_dedup_follows_one_rule_at_every_length(spark):
    """Made-up lines of 2 to 20 words in which one word is changed, added or left out."""
    rng = random.Random(2)
    rows = []
    for n in [*range(2, 21)] * 3:
        words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(3, 9))) for _ in range(n)]
        at = rng.randrange(n)
        changed = [words[:at] + ["z"] + words[at + 1 :], words[:at] + words[at + 1 :], words[:at] + ["y"] + words[at:]]
        rows += [(len(rows) + i, " ".join(line)) for i, line in enumerate([words, *rng.sample(changed, 2)])]
    found = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == plain_line_dedup(rows)
    removed = {len(text.split()) for (_, text), r in zip(rows, found) if r.n_removed}
    assert min(removed) == 8 and removed >= set(range(8, 20))


def test_line_dedup_makes_and_moves_the_variants_of_lines_once(spark, monkeypatch, capsys):
    plans = {}

    def stored(df, path):
        df.explain()
        plans[path.rpartition("/")[2]] = capsys.readouterr().out
        return components.stored(df, path)

    monkeypatch.setattr(line_dedup, "stored", stored)
    drop_repeated_lines(spark.createDataFrame([(1, "a b c d e f g h"), (2, "a b c d e f g x")], "doc_id long, text string"))
    assert plans["edited"].count("Generate posexplode") == 1


def test_line_dedup_of_texts_that_share_an_id(spark):
    rows = [(1, "alpha beta\ngamma"), (1, "delta\nalpha beta"), (1, "delta\nalpha beta"), (2, "gamma\nepsilon")]
    found = [r.text.split("\n") for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()]
    assert found[3] == ["epsilon"]
    assert sorted(line for text in found[:3] for line in set(text) if line) in (
        ["alpha beta", "delta", "delta", "gamma"], ["alpha beta", "alpha beta", "delta", "delta", "gamma"]
    )


def test_line_dedup_drops_short_copies_and_keeps_blank_lines(spark):
    chinese = "委员会星期一再次开会并就旧港口的新计划达成一致。"
    rows = [(1, f"Read more\n\n{chinese}\nHome"), (2, f"{chinese}\n\nRead more\nRead less\nHome\n ")]
    found = {r.doc_id: r for r in drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[1].n_removed, found[1].text) == (0, rows[0][1])
    assert (found[2].n_removed, found[2].text) == (3, "\nRead less\n ")


def test_empty_tables_and_repeated_rows(no_documents, repeated_rows):
    for run in (apply_quality_rules, scan_licenses, drop_repeated_lines):
        assert run(no_documents).collect() == []
        assert run(repeated_rows).count() == 4
    kept = drop_repeated_lines(repeated_rows).where(F.col("doc_id") == 1).select("text").distinct().collect()
    assert [r.text for r in kept] == ["one two three four five six seven"]
