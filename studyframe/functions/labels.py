"""Column expressions that turn values into study labels and fixed category positions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from studyframe import config


def threshold_bin(col: Column, threshold: float = config.INTAKE_THRESHOLD) -> Column:
    """``High`` at or above the threshold, ``Low`` below it, NULL when the value is missing."""
    return F.when(col >= threshold, F.lit("High")).when(col < threshold, F.lit("Low"))


def age_bin(col: Column) -> Column:
    """``Young (20-35)`` up to 35 (no lower bound), ``Older (50+)`` from 50, NULL in between."""
    return F.when(col <= config.YOUNG_MAX, F.lit(config.YOUNG_LABEL)).when(
        col >= config.OLDER_MIN, F.lit(config.OLDER_LABEL)
    )


def session_label(session_type: Column, location: Column) -> Column:
    """``<type> (<location>)``, or the type alone when there is no location."""
    return F.when(location.isNull(), session_type).otherwise(
        F.concat(session_type, F.lit(" ("), location, F.lit(")"))
    )


def day_session_label(study_day: Column, daily_session: Column) -> Column:
    """``D<day>S<session>``; NULL when either part is missing."""
    return F.concat(F.lit("D"), study_day.cast("string"), F.lit("S"), daily_session.cast("string"))


def recode(col: Column, mapping: Mapping, keep_unmapped: bool = False) -> Column:
    """Look a value up in a literal map; unmapped values become NULL unless kept."""
    pairs = []
    for key, value in mapping.items():
        pairs += [F.lit(key), F.lit(value)]
    looked_up = F.try_element_at(F.create_map(*pairs), col)
    return F.coalesce(looked_up, col) if keep_unmapped else looked_up


def session_number(session_name: Column) -> Column:
    """Daily session number of a study-sheet session name (exact text), else NULL."""
    return recode(session_name, config.SESSION_NAMES).cast("int")


def level_position(col: Column, levels: Sequence[str]) -> Column:
    """Zero-based position of the value in a fixed list of levels; NULL for other values."""
    position = F.array_position(F.array(*[F.lit(v) for v in levels]), col)
    return (F.nullif(position, F.lit(0)) - 1).cast("int")
