"""Column expressions for hand-typed text: trimming, number parsing and previews."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F



# Whitespace removed by ``strip``: space, tab, line feed, carriage return, form feed, vertical tab.
WHITESPACE = " \t\n\r\f\u000b"
# Characters a decimal number can hold; any other character rules a text out before casting.
NUMBER_CHARS = "0123456789+-.eE"


def strip(col: Column) -> Column:
    """Remove leading and trailing whitespace, tabs and line breaks included."""
    return F.btrim(col, F.lit(WHITESPACE))


def to_number(col: Column) -> Column:
    """Trimmed text read as a double when it is a decimal number, else NULL.

    Texts with any character other than digits, signs, a point or an exponent mark are
    ruled out first, which keeps out what a bare cast would accept but a person would not call
    a number (``1d``, ``NaN``, ``Infinity``); the cast then rejects malformed arrangements.
    """
    text = strip(col)
    return F.when(F.translate(text, NUMBER_CHARS, "") == "", text.try_cast("double"))


def is_number(col: Column) -> Column:
    """The trimmed text is a decimal number."""
    return to_number(col).isNotNull()


def to_int(col: Column) -> Column:
    """Trimmed text read as an integer, else NULL."""
    text = strip(col)
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))


def to_bool(col: Column) -> Column:
    """Trimmed text read as a boolean (true/false, t/f, yes/no, 1/0 in any case), else NULL."""
    return strip(col).try_cast("boolean")


def preview(col: Column, limit: int = 100) -> Column:
    """The text itself up to ``limit`` characters, else its first ``limit`` characters and ``...``."""
    return F.when(F.length(col) > limit, F.concat(F.substring(col, 1, limit), F.lit("..."))).otherwise(col)


def cast_text(col: Column, kind: str) -> Column:
    """Convert raw CSV text to one of the field types used by the file schemas."""
    if kind == "string":
        return col
    if kind == "int":
        return to_int(col)
    if kind == "double":
        return to_number(col)
    if kind == "boolean":
        return to_bool(col)
    raise ValueError(f"unknown field type {kind!r}")
