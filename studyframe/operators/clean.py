"""Row filters and typed conversions that clean survey-response rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyframe import config
from studyframe.functions.text import to_number


def conform_columns(df: DataFrame, mapping: Mapping[str, str], keep: Sequence[str] | None = None) -> DataFrame:
    """Rename columns, then keep the requested columns that exist (all when ``keep`` is None)."""
    renamed = df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})
    if keep is None:
        return renamed
    return renamed.select(*[c for c in keep if c in renamed.columns])


def coerce_numeric(df: DataFrame, cols: Iterable[str], suffix: str = "") -> DataFrame:
    """Read text columns as doubles; text that is not a decimal number becomes NULL."""
    return df.withColumns({f"{c}{suffix}": to_number(F.col(c)) for c in cols})


def drop_missed(df: DataFrame, col: str = "missed") -> DataFrame:
    """Drop prompts marked missed; a NULL mark is kept, and so is every row without the column."""
    if col not in df.columns:
        return df
    return df.filter(~F.col(col).eqNullSafe(True))


def drop_missing(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Drop rows with a NULL in any of the columns."""
    return df.dropna(subset=list(cols))


def filter_survey(df: DataFrame, types: str | Sequence[str], col: str = "survey_type") -> DataFrame:
    """Keep one survey type or a list of them (exact text)."""
    wanted = [types] if isinstance(types, str) else list(types)
    return df.filter(F.col(col).isin(*wanted))


def filter_participants(df: DataFrame, ids: Sequence[str] | None, col: str = "participant_id") -> DataFrame:
    """Keep the selected participant IDs, compared as exact text; no selection keeps everyone."""
    if not ids:
        return df
    return df.filter(F.col(col).isin(*list(ids)))


def exclude_ceiling(df: DataFrame, col: str = "response", limit: float = config.CEILING) -> DataFrame:
    """Keep rows whose value is below the ceiling; this removes rows, not participants."""
    return df.filter(F.col(col) < limit)


def filter_keys(df: DataFrame, **equals) -> DataFrame:
    """Select one session or facet cell by a conjunction of equalities."""
    cond: Column = F.lit(True)
    for name, value in equals.items():
        cond = cond & F.col(name).eqNullSafe(F.lit(value))
    return df.filter(cond)


def normalize_id(col: Column) -> Column:
    """All-digit IDs without leading zeros (``0123`` and ``123`` agree); other IDs unchanged.

    The study's queries match IDs as exact text; this is for callers that want numeric IDs.
    """
    digits = (col != "") & (F.translate(col, "0123456789", "") == "")
    return F.when(digits, F.regexp_replace(col, r"^0+(?=.)", "")).otherwise(col)


def union_by_name(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack tables by column name, keeping duplicates and filling absent columns with NULL."""
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame, allowMissingColumns=True)
    return out


def elapsed_minutes(has_target: Column, target_s: Column, global_s: Column) -> Column:
    """Scheduled minutes when the file has a target column (a blank target stays NULL), else actual."""
    return F.when(has_target, target_s).otherwise(global_s) / 60.0
