"""Text cleaning and number parsing as native Spark column expressions.

The rules follow Python's own: ``str.strip()`` removes the characters Python
counts as white space, and ``int()`` / ``float()`` accept a sign, ASCII digits
with single underscores between them, and for floats the decimal, exponent and
special (nan, inf, infinity) forms.  Spark's casts differ (they refuse
underscores and accept a trailing ``d`` or ``f``), so the text is checked with a
regular expression before it is cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() accepts: ASCII tab to carriage return,
# the four information separators U+001C..U+001F, space, NEL, no-break space,
# ogham space mark, the spaces U+2000..U+200A, line and paragraph separators,
# narrow no-break space, medium mathematical space and ideographic space.
PY_SPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
_STRIP_PATTERN = f"^{PY_SPACE_CLASS}+|{PY_SPACE_CLASS}+$"

_DIGITS = "[0-9](?:_?[0-9])*"
# Integer text: optional sign, ASCII digits, single underscores between digits.
INT_TEXT_PATTERN = f"^[+-]?{_DIGITS}$"
# Float text: decimal or exponent form with the same digit rule, or a special value.
FLOAT_TEXT_PATTERN = (
    f"^[+-]?(?:(?:{_DIGITS}(?:\\.(?:{_DIGITS})?)?|\\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?"
    "|(?i:nan|inf|infinity))$"
)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c) -> Column:
    """Remove leading and trailing white space as Python's str.strip() does."""
    return F.regexp_replace(_col(c), _STRIP_PATTERN, "")


def is_int_text(c) -> Column:
    return _col(c).rlike(INT_TEXT_PATTERN)


def is_float_text(c) -> Column:
    return _col(c).rlike(FLOAT_TEXT_PATTERN)


def int_from_text(c) -> Column:
    """The 64-bit integer a text spells under the integer rule, else NULL."""
    c = _col(c)
    return F.when(is_int_text(c), F.regexp_replace(c, "_", "").try_cast("bigint"))


def float_from_text(c) -> Column:
    """The double a text spells under the float rule, else NULL.  nan gives NaN."""
    c = _col(c)
    plain = F.regexp_replace(c, "_", "")
    low = F.lower(plain)
    special = (
        F.when(low.rlike("^[+-]?nan$"), F.lit(float("nan")))
        .when(low.rlike("^[+]?inf(inity)?$"), F.lit(float("inf")))
        .when(low.rlike("^-inf(inity)?$"), F.lit(float("-inf")))
    )
    return F.when(is_float_text(c), F.coalesce(special, plain.try_cast("double")))


def nan_to_null(c) -> Column:
    """NaN becomes NULL, as a SQL store keeps it; infinities stay."""
    c = _col(c)
    return F.when(~F.isnan(c), c)


def exact_true(c) -> Column:
    """1 only for the exact text True, else 0 (NULL included)."""
    return F.when(_col(c) == F.lit("True"), F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def two_decimals(c) -> Column:
    """Format a double with two decimals, rounding its exact binary value half to even.

    Infinities and NaN print as inf, -inf and nan.
    """
    value = _col(c).cast("double")
    special = F.when(F.isnan(value), "nan").when(value == float("inf"), "inf").when(value == float("-inf"), "-inf")
    return special.otherwise(F.call_function("format_number", value, F.lit("0.00")))
