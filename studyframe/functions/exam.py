"""Column expressions that parse hand-typed eye-exam values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from studyframe import config
from studyframe.functions.text import is_number, strip


def mean_of_list(col: Column) -> Column:
    """Mean of a comma-separated list such as ``10,11.,9``.

    Blank parts are skipped, then each part is trimmed and its trailing dots stripped; any part
    that is then not a number (a lone ``.`` included), or a list with no parts, gives NULL.
    """
    parts = F.filter(F.transform(F.split(col, ","), lambda p: strip(p)), lambda p: p != "")
    kept = F.transform(parts, lambda p: F.regexp_replace(p, r"\.+$", ""))
    all_numeric = F.forall(kept, is_number)
    values = F.transform(kept, lambda p: p.try_cast("double"))
    total = F.aggregate(values, F.lit(0.0), lambda acc, v: acc + v)
    return F.when(all_numeric & (F.size(kept) > 0), total / F.size(kept)).cast("string")


def fraction_denominator(col: Column) -> Column:
    """Denominator of the first ``digits/digits`` in the text (``20/25-1`` gives ``25``), else NULL."""
    return F.nullif(F.regexp_extract(col, r"[0-9]+/([0-9]+)", 1), F.lit(""))


def rewrite(col: Column, parser: str) -> Column:
    """Text of a metric after its parser has rewritten it."""
    if parser == "number":
        return col
    if parser == "fraction":
        return fraction_denominator(col)
    if parser == "list":
        return mean_of_list(col)
    raise ValueError(f"unknown parser {parser!r}")


def is_failure(col: Column, tokens: Sequence[str] = config.FAILURE_TOKENS) -> Column:
    """The trimmed, lower-cased text is a failure token; NULL and empty cells are not failures."""
    text = F.lower(strip(col))
    return F.coalesce((col != "") & text.isin(*tokens), F.lit(False))


def parse_date(col: Column, repairs: Mapping[str, str] = config.DATE_REPAIRS,
               formats: Sequence[str] = config.DATE_FORMATS) -> Column:
    """Date from mixed hand-typed formats, after whole-value repairs; NULL when nothing fits.

    Two-digit years are read as 20yy. Each format must match the whole text.
    """
    text = col
    for wrong, right in repairs.items():
        text = F.when(text == wrong, F.lit(right)).otherwise(text)
    shapes = {
        "M/d/yyyy": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$",
        "yyyy-M-d": r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$",
        "M/d/yy": r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}$",
        "yyyy-M-d H:mm:ss": r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{2}:[0-9]{2}$",
    }
    candidates = []
    for fmt in formats:
        # Spark reads `yy` as 20yy; the shape test keeps each format to whole-text matches.
        parsed = F.try_to_timestamp(text, F.lit(fmt))
        shape = shapes.get(fmt)
        if shape is not None:
            parsed = F.when(text.rlike(shape), parsed)
        candidates.append(parsed)
    return F.coalesce(*candidates).cast("timestamp_ntz")
