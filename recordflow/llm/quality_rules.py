"""Line-first quality rules: clean a document line by line, then judge what is left.

A line fails when it is noise rather than prose:

- punctuation: many of its words carry runs of symbols or of exclamation marks, or it is
  long and has no sentence punctuation at all;
- navigation: it is a list of short items between separators such as ``|``, or one of many short
  lines in a row that don't end like a sentence, as in a menu with one item per line;
- boilerplate: over a fifth of its words belong to phrases of site furniture, such as a cookie
  notice, in one of the larger European languages.

Failing lines are removed.  A document is rejected when the lines that failed held more
than the allowed share of its words, when it is too short, or when too many of its words
stand in passages it repeats.  Everything is a native expression over one row, so the
rules need neither a shuffle nor Python.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.llm.native import carried, let, words_of

WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MAX_LOST_PERCENT = 50

SYMBOLS = r"[#*$%&|<>]"
# Two or more symbols, or two or more exclamation or question marks, in a row.
NOISE_RUN = r"[#*$%&<>~^=]{2,}|[!?]{2,}"
SEPARATOR = r" [|>»•·] "
# Latin and East Asian marks, then those of Arabic and Urdu, Hindi, Armenian, Ethiopic, Burmese and Khmer.
SENTENCE_MARK = (
    r"[.!?;:,…。！？，、；：｡､\u060C\u061B\u061F\u06D4\u0964\u0965\u0589\u1362-\u1368\u104A\u104B\u17D4\u17D5]"
)
UNPUNCTUATED_WORDS = 40
# A menu has at least so many items, each of at most so many words, with at most two blank lines between.
MENU_LINES = 5
MENU_ITEM_WORDS = 4
SENTENCE_END = r"[.!?:;,…。！？\u061F\u06D4\u0964\u0965\u0589][\"'”’»)\]]*\s*$"

# Phrases of site furniture: cookie notices, legal lines, calls to subscribe or share.
FURNITURE = [
    # English
    "all rights reserved", "accept (?:all )?cookies", "(?:(?:we|(?:this|our) (?:web)?site) )?uses? cookies", "cookie (?:policy|settings)",
    "by continuing to (?:browse|use)(?: (?:this|the|our) (?:web)?site)?", "you agree to (?:our|the) use of cookies", "enable javascript",
    "terms (?:of (?:use|service)|and conditions)", "privacy policy", "(?:subscribe to|sign up for) our newsletter", "click here to",
    "share (?:this )?on (?:facebook|twitter|linkedin|whatsapp)", "skip to (?:main )?content",
    # German
    "alle rechte vorbehalten", "(?:diese (?:web)?(?:site|seite) |wir )?(?:verwendet|verwenden|nutzt|nutzen) cookies", "(?:alle )?cookies (?:akzeptieren|zulassen)",
    "datenschutz(?:erklärung|bestimmungen|hinweise)", "nutzungsbedingungen", "allgemeine geschäftsbedingungen", "newsletter abonnieren",
    "durch die weitere nutzung", "stimmen sie der verwendung von cookies zu",
    # French
    "tous droits réservés", "(?:ce site |nous )?(?:utilise|utilisons) des cookies", "accepter (?:tous )?les cookies", "politique de confidentialité",
    "mentions légales", "conditions (?:générales )?d['’]utilisation", "en poursuivant votre navigation", "abonnez-vous à notre newsletter",
    # Spanish and Portuguese
    "todos los derechos reservados", "todos os direitos reservados", "(?:este sitio(?: web)? |este site )?(?:utiliza|usa) cookies", "aceptar (?:todas )?las cookies",
    "política de (?:privacidad|privacidade|cookies)", "aviso legal", "(?:términos y condiciones|termos de uso)", "si continúa navegando",
    # Italian, Dutch and Polish
    "tutti i diritti riservati", "questo sito (?:utilizza|usa) (?:i )?cookie", "informativa sulla privacy", "alle rechten voorbehouden",
    "deze (?:web)?site gebruikt cookies", "privacybeleid", "wszelkie prawa zastrzeżone", "ta strona używa (?:plików )?cookies?", "polityka prywatności",
    # Russian and Ukrainian
    "все права защищены", "(?:этот|наш) сайт использует (?:файлы )?cookie", "политика конфиденциальности", "усі права захищені",
]
BOILERPLATE = r"(?iU)\b(?:" + "|".join(FURNITURE) + r")\b"


def _line_mark(line: Column) -> Column:
    """A letter per line: x where it fails by itself, m for a possible menu item, _ if blank, else k."""

    def mark(n_words: Column) -> Column:
        noisy = F.regexp_count(line, F.lit(NOISE_RUN)) * 5 > n_words
        menu = F.regexp_count(line, F.lit(SEPARATOR)) * 3 > n_words
        unpunctuated = (n_words >= UNPUNCTUATED_WORDS) & ~line.rlike(SENTENCE_MARK)
        phrases = F.array_join(F.regexp_extract_all(line, F.lit(BOILERPLATE), F.lit(0)), " ")
        boilerplate = F.size(words_of(phrases)) * 5 > n_words
        return (
            F.when(n_words == 0, "_").when(noisy | menu | unpunctuated | boilerplate, "x")
            .when((n_words <= MENU_ITEM_WORDS) & ~line.rlike(SENTENCE_END), "m").otherwise("k")
        )

    return let(F.size(words_of(line)), mark)


# An item with enough others before and after it.
_IN_MENU = "|".join(
    f"(?<={'[mx]_{0,2}' * before})m(?={'_{0,2}[mx]' * (MENU_LINES - 1 - before)})" for before in range(MENU_LINES)
)


def good_lines(lines: Column) -> Column:
    """The lines of a text that break no rule."""
    marks = F.array_join(F.transform(lines, _line_mark), "")
    return let(F.split(F.regexp_replace(marks, _IN_MENU, "x"), ""), lambda m: F.filter(lines, lambda line, i: F.get(m, i) != "x"))


def _covered(positions: Column) -> Column:
    """How many words the windows that start at these ascending positions cover together."""
    gaps = F.transform(
        positions,
        lambda p, i: F.least(F.lit(WINDOW), F.coalesce(F.get(positions, i + 1) - p, F.lit(WINDOW))),
    )
    return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)


def _repeated_starts(hashes: Column) -> Column:
    """Ascending positions of the hashes that occur more than once."""
    ranked = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def starts(pairs: Column) -> Column:
        twice = F.filter(
            pairs,
            lambda x, i: F.coalesce(
                (i > 0) & (F.get(pairs, i - 1)["h"] == x["h"]), F.lit(False)
            ) | F.coalesce(F.get(pairs, i + 1)["h"] == x["h"], F.lit(False)),
        )
        return F.sort_array(F.transform(twice, lambda x: x["i"]))

    return let(ranked, starts)


def repeated_words(words: Column) -> Column:
    """Words that stand in a window of eight words found twice or more in the text."""
    hashed = F.transform(words, lambda w: F.xxhash64(w))
    windows = let(
        hashed,
        lambda h: F.transform(
            F.sequence(F.lit(1), F.size(h) - (WINDOW - 1)), lambda i: F.xxhash64(F.slice(h, i, WINDOW))
        ),
    )
    count = let(
        windows,
        lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0)).otherwise(
            let(_repeated_starts(w), _covered)
        ),
    )
    return F.when(F.size(words) >= WINDOW, count).otherwise(F.lit(0))


def apply_quality_rules(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", carry: Sequence[str] = ()
) -> DataFrame:
    """One row per input row: its counts, its verdict and its text without the failing lines.

    A NULL or empty text has no words, so it is rejected; its cleaned text is empty.  Rows are
    judged one by one: repeated rows and repeated or NULL ids each keep their own result.
    Columns named in carry come along in the struct carried; others are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.col(id_col).alias("doc_id"), text.alias("text"), carried(carry))
    lines = F.split("text", "\n")
    measured = rows.select(
        "doc_id",
        "text",
        "carried",
        words_of(F.col("text")).alias("words"),
        F.filter(lines, lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("worded_lines"),
        good_lines(lines).alias("good_lines"),
    )
    counted = measured.select(
        "doc_id",
        "carried",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("worded_lines") - F.size(F.array_distinct("worded_lines"))).cast("long").alias("n_dup_lines"),
        repeated_words(F.col("words")).cast("long").alias("n_repeat_words"),
        F.array_join("good_lines", "\n").alias("clean_text"),
    )
    judged = counted.withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
    )
    left = F.size(words_of(F.col("clean_text"))).cast("long")
    found = judged.withColumn("n_words_left", left).withColumn(
        "kept",
        ~F.col("base_failed")
        & (100 * (F.col("n_words") - F.col("n_words_left")) <= MAX_LOST_PERCENT * F.col("n_words")),
    )
    return found if carry else found.drop("carried")
