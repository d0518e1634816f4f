"""Lookups built from the study sheet and joins that attach them to fact rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyframe.functions.labels import session_number


def null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition on equal keys where NULL matches NULL."""
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(right[k])
        cond = term if cond is None else cond & term
    return cond


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "left") -> DataFrame:
    """Join on keys where NULL matches NULL, keeping one copy of each key column."""
    if how in ("left_semi", "left_anti", "semi", "anti"):
        return left.join(right, null_safe_on(left, right, keys), how)
    renamed = right.withColumnsRenamed({k: f"__r_{k}" for k in keys})
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(renamed[f"__r_{k}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    return joined.drop(*[f"__r_{k}" for k in keys])


def first_row_per_key(df: DataFrame, key: str, order: str, cols: Sequence[str]) -> DataFrame:
    """The values of each key's first row by ``order``, NULLs included; NULL keys form no row.

    ``min_by`` is a partial aggregate, so a key holding a large share of the rows still
    collapses map-side before the shuffle.
    """
    first = F.min_by(F.struct(F.col(order).alias(order), *[F.col(c) for c in cols]), F.col(order))
    return (df.filter(F.col(key).isNotNull()).groupBy(key).agg(first.alias("__first"))
            .select(key, *[F.col(f"__first.{c}").alias(c) for c in [order, *cols]]))


def first_non_null(df: DataFrame, key: str, order: str, cols: Sequence[str]) -> DataFrame:
    """Per key and per column, the value on the earliest row where that column is not NULL."""
    aggs = [F.min_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(c) for c in cols]
    return df.filter(F.col(key).isNotNull()).groupBy(key).agg(*aggs)


def session_locations(master: DataFrame) -> DataFrame:
    """Every distinct non-NULL location of each participant, study day and daily session.

    Session names other than the exact ``Morning`` and ``Afternoon`` give a NULL session, which
    then matches nothing.
    """
    return (master.filter(F.col("location").isNotNull())
            .select("participant_id", "study_day", session_number(F.col("session_name")).alias("daily_session"),
                    "location")
            .distinct())


def join_locations(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Add each location of the row's session; k locations give k rows, none gives NULL."""
    return df.join(locations, ["participant_id", "study_day", "daily_session"], "left")


def distinct_lookup(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct rows over all the given columns; NULLs equal each other."""
    return df.select(*cols).distinct()


def restrict_to(df: DataFrame, allowed: DataFrame, key: str = "participant_id") -> DataFrame:
    """Keep rows whose key occurs in ``allowed`` (exact match)."""
    return df.join(allowed.select(key), key, "left_semi")


def excluded_pids(exclusions: DataFrame) -> DataFrame:
    """PIDs with at least one exclusion-tracker entry marked 1."""
    return exclusions.filter(F.col("exclude") == 1).select("pid").distinct()
