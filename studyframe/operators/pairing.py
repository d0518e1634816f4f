"""Reshaping and pairing of before/after measurements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyframe import config
from studyframe.operators.enrich import null_safe_on

SCORE_COLUMNS = tuple(f"ssq_{s}_{t}" for t in ("pre", "post") for s in config.SUBSCALES)


def unpivot_scores(wide: DataFrame, ids: Sequence[str], score_cols: Sequence[str] = SCORE_COLUMNS) -> DataFrame:
    """Eight questionnaire columns to rows of (subscale, timing, score), keeping NULL scores."""
    long = wide.unpivot(list(ids), list(score_cols), "__score_name", "score")
    letter = F.regexp_extract("__score_name", r"^ssq_([a-z])_", 1)
    timing = F.initcap(F.regexp_extract("__score_name", r"_([a-z]+)$", 1))
    subscales = []
    for k, v in config.SUBSCALES.items():
        subscales += [F.lit(k), F.lit(v)]
    return long.select(*ids, F.try_element_at(F.create_map(*subscales), letter).alias("subscale"),
                       timing.alias("timing"), "score")


def complete_pairs(long: DataFrame, keys: Sequence[str], timing: str = "timing", value: str = "score") -> DataFrame:
    """Keep rows whose pair key has a non-NULL Pre value and a non-NULL Post value.

    NULL key parts match each other. A semi join keeps each row once, however many rows share
    its key.
    """
    def has(t: str):
        return F.max(((F.col(timing) == t) & F.col(value).isNotNull()).cast("int"))

    complete = (long.groupBy(*keys).agg(has("Pre").alias("__pre"), has("Post").alias("__post"))
                .filter((F.col("__pre") == 1) & (F.col("__post") == 1)).select(*keys))
    return long.join(complete, null_safe_on(long, complete, keys), "left_semi")


def pre_post_pairs(long: DataFrame, keys: Sequence[str], carry: Sequence[str] = (), pre_carry: Sequence[str] = (),
                   phase: str = "phase") -> DataFrame:
    """Pair every Pre row with every Post row of the same key (NULL matches NULL).

    ``carry`` columns are taken from both sides with ``pre_`` and ``post_`` prefixes;
    ``pre_carry`` columns are taken from the Pre row only.
    """
    pre = long.filter(F.col(phase) == "Pre").select(
        *keys, *[F.col(c).alias(f"pre_{c}") for c in carry], *pre_carry)
    post = long.filter(F.col(phase) == "Post").select(
        *[F.col(k).alias(f"__post_{k}") for k in keys], *[F.col(c).alias(f"post_{c}") for c in carry])
    cond = None
    for k in keys:
        term = pre[k].eqNullSafe(post[f"__post_{k}"])
        cond = term if cond is None else cond & term
    return pre.join(post, cond, "inner").drop(*[f"__post_{k}" for k in keys])
