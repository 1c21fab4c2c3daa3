"""Typing and validation of parsed records, driven by a field spec.

A record is a map of key to text (plus, for decoded binary records, a map of key
to the value's original kind).  A spec lists the table's fields in check order,
each with its type and either "required" or a default used only when the key is
absent.  Every check is a native column expression; the first failing field of a
record, in spec order, names the reason it is rejected, so accepted and rejected
rows come from the same projection and always partition the input.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordflow.functions.text import (
    exact_true,
    float_from_text,
    int_from_text,
    nan_to_null,
    strip_space,
)
from recordflow.schemas import SONG_COLUMNS

MISSING = "missing"
INVALID = "invalid"


@dataclass(frozen=True)
class Field:
    """One field of a spec: name, kind (text, int, float or flag) and default.

    required=True means an absent key rejects the record; otherwise default is
    used when the key is absent.
    """

    name: str
    kind: str
    required: bool = True
    default: object = None


# Song text records: six required fields, then three defaulted ones.
TEXT_SONG_SPEC = [
    Field("artist", "text"),
    Field("song", "text"),
    Field("duration_ms", "int"),
    Field("year", "int"),
    Field("tempo", "float"),
    Field("genre", "text"),
    Field("instrumentalness", "float", False, 0.0),
    Field("explicit", "flag", False, 0),
    Field("loudness", "float", False, 0.0),
]

# Song pickle records: nine required fields.
PICKLE_SONG_SPEC = [
    Field("artist", "text"),
    Field("song", "text"),
    Field("duration_ms", "int"),
    Field("year", "int"),
    Field("tempo", "float"),
    Field("genre", "text"),
    Field("acousticness", "float"),
    Field("energy", "float"),
    Field("popularity", "int"),
]

# The nine fields a song text record may carry, in table order.
TEXT_SONG_FIELDS = [f.name for f in TEXT_SONG_SPEC]


def conform_fields(records: DataFrame, names: list[str], fields_col: str = "fields") -> DataFrame:
    """path, rec, then each listed key's text (NULL when absent); other keys are dropped."""
    m = F.col(fields_col)
    return records.select(
        "path", "rec", *[F.try_element_at(m, F.lit(n)).alias(n) for n in names]
    )


def _present(m: Column, name: str) -> Column:
    return F.coalesce(F.map_contains_key(m, F.lit(name)), F.lit(False))


def _from_text(kind: str, raw: Column) -> Column:
    """Value of a text field; NULL means the text does not convert."""
    if kind == "text":
        return raw
    if kind == "int":
        return int_from_text(raw)
    if kind == "float":
        return float_from_text(raw)
    if kind == "flag":
        return exact_true(raw)
    raise ValueError(f"unknown field kind {kind}")


def _from_kinded(kind: str, raw: Column, vkind: Column) -> Column:
    """Value of a decoded field, given its text and original kind; NULL means invalid."""
    is_bool = vkind == F.lit("bool")
    as_bool = F.when(raw == F.lit("True"), F.lit(1)).otherwise(F.lit(0))
    if kind == "text":
        return F.coalesce(raw, F.lit("None"))
    if kind == "int":
        as_double = raw.try_cast("double")
        return (
            F.when(vkind == F.lit("int"), raw.try_cast("bigint"))
            .when(is_bool, as_bool.cast("bigint"))
            .when(
                (vkind == F.lit("float")) & ~F.isnan(as_double) & (F.abs(as_double) != F.lit(float("inf"))),
                as_double.try_cast("bigint"),
            )
            .when(vkind == F.lit("str"), int_from_text(strip_space(raw)))
        )
    if kind == "float":
        return (
            F.when(vkind.isin("int", "float"), float_from_text(raw))
            .when(is_bool, as_bool.cast("double"))
            .when(vkind == F.lit("str"), float_from_text(strip_space(raw)))
        )
    raise ValueError(f"unknown field kind {kind}")


def _typed_by_kind(f: Field, fields: Column, kinds: Column) -> Column:
    """A field's value by its original kind.

    Text and kind are looked up once and bound to the element of a one-item array; repeating the
    lookups for every case would make the generated code too large to compile.
    """
    found = F.struct(
        F.try_element_at(fields, F.lit(f.name)).alias("raw"), F.try_element_at(kinds, F.lit(f.name)).alias("kind")
    )
    return F.get(F.transform(F.array(found), lambda x: _from_kinded(f.kind, x["raw"], x["kind"])), F.lit(0))


_SPARK_TYPES = {"text": "string", "int": "bigint", "float": "double", "flag": "bigint"}


def type_records(records: DataFrame, spec: list[Field], kinds_col: str | None = None) -> DataFrame:
    """path, rec, each spec field typed, then field and error of the first failure.

    Without kinds_col every value is text (the text source).  With it, each value
    converts according to its original kind.  NaN becomes NULL after the checks;
    infinities stay.

    Conversion, checks and the first failure are computed in separate
    projections: each converted value is then evaluated once per record and the
    generated code of every step stays small.
    """
    m = F.col("fields")
    converted = []
    for i, f in enumerate(spec):
        if kinds_col is None:
            value = _from_text(f.kind, F.try_element_at(m, F.lit(f.name)))
        else:
            value = _typed_by_kind(f, m, F.col(kinds_col))
        converted += [_present(m, f.name).alias(f"_p{i}"), value.alias(f"_c{i}")]
    staged = records.select("path", "rec", *converted)

    values, failures = [], []
    for i, f in enumerate(spec):
        present, conv = F.col(f"_p{i}"), F.col(f"_c{i}")
        if f.required:
            value = F.when(present, conv)
            error = F.when(~present, F.lit(MISSING)).when(conv.isNull(), F.lit(INVALID))
        else:
            value = F.when(present, conv).otherwise(F.lit(f.default))
            error = F.when(present & conv.isNull(), F.lit(INVALID))
        value = value.cast(_SPARK_TYPES[f.kind])
        if f.kind == "float":
            value = nan_to_null(value)
        values.append(value.alias(f.name))
        failures.append(F.when(error.isNotNull(), F.struct(F.lit(f.name).alias("field"), error.alias("error"))))
    checked = staged.select("path", "rec", *values, F.coalesce(*failures).alias("_failure"))
    return checked.select(
        "path",
        "rec",
        *[f.name for f in spec],
        F.col("_failure")["field"].alias("field"),
        F.col("_failure")["error"].alias("error"),
    )


def validate_with_defaults(records: DataFrame) -> DataFrame:
    """Typed song text records with field and error; error NULL means accepted."""
    return _song_rows_with_error(type_records(records, TEXT_SONG_SPEC))


def validate_required(records: DataFrame) -> DataFrame:
    """Typed song pickle records with field and error; error NULL means accepted."""
    return _song_rows_with_error(type_records(records, PICKLE_SONG_SPEC, kinds_col="kinds"))


def _song_rows_with_error(typed: DataFrame) -> DataFrame:
    """path, rec, the 12 song columns in table order (NULL where the source lacks one), field, error."""
    present = set(typed.columns)
    cols = [
        (F.col(n) if n in present else F.lit(None)).cast(t).alias(n) for n, t in SONG_COLUMNS
    ]
    return typed.select("path", "rec", *cols, "field", "error")


def accepted(checked: DataFrame) -> DataFrame:
    """The accepted rows of a validation: path, rec and the song columns."""
    return checked.where(F.col("error").isNull()).drop("field", "error")


def rejected(checked: DataFrame, source: str) -> DataFrame:
    """The rejected rows of a validation: source, path, rec, field and error."""
    return checked.where(F.col("error").isNotNull()).select(
        F.lit(source).alias("source"), "path", "rec", "field", "error"
    )
