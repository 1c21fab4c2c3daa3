"""Column expressions shared by the operators; all run inside Spark's generated code."""

from recordflow.functions.text import (
    exact_true,
    float_from_text,
    int_from_text,
    is_float_text,
    is_int_text,
    nan_to_null,
    strip_space,
    two_decimals,
)
