"""Ordering operators: positions within groups, date ranks and fixed category orders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sequence_within(df: DataFrame, group: Sequence[str], order: Sequence[Column | str], block: Column,
                    name: str = "seq") -> DataFrame:
    """1-based position of each row within its group, by ``order``.

    A plain ``row_number`` window sends a whole group to one task. Here ``block`` cuts each group into
    parts that follow one another in ``order``: rows of a smaller block come first, and it is never
    NULL. Each part is numbered by itself, and a small table of counts says how many rows of the group
    come before it. Blocks depend on the row alone, so any recomputation cuts alike. ``order`` holds
    column names (ascending, NULLs first) or sort expressions; it should make rows unique, or tied rows
    interchangeable.
    """
    group = list(group)
    order_keys = [F.col(c).asc_nulls_first() if isinstance(c, str) else c for c in order]
    tagged = df.withColumn("__block", block)
    before = Window.partitionBy(*group).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (tagged.groupBy(*group, "__block").agg(F.count("*").alias("__n"))
               .select(*[F.col(g).alias(f"__b_{g}") for g in group], F.col("__block").alias("__b_block"),
                       F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset")))
    cond = F.col("__block") == F.col("__b_block")
    for g in group:
        cond = cond & F.col(g).eqNullSafe(F.col(f"__b_{g}"))
    own = F.row_number().over(Window.partitionBy(*group, "__block").orderBy(*order_keys))
    return (tagged.withColumn("__own", own).join(offsets, cond, "inner")
            .withColumn(name, (F.col("__own") + F.col("__offset")).cast("int"))
            .drop("__block", "__own", "__offset", "__b_block", *[f"__b_{g}" for g in group]))


def dense_rank_within(df: DataFrame, key: str, value: str, name: str) -> DataFrame:
    """Dense rank (from 1) of each row's non-NULL ``value`` among its key's distinct values.

    The ranking runs over the distinct (key, value) pairs, so a key with many rows on the same
    value costs one row per value; NULL values get a NULL rank. The ranks join back by key and
    value.
    """
    distinct = df.filter(F.col(value).isNotNull() & F.col(key).isNotNull()).select(key, value).distinct()
    ranked = distinct.withColumn(name, F.dense_rank().over(Window.partitionBy(key).orderBy(value)).cast("int"))
    return df.join(ranked, [key, value], "left")


def first_seen_positions(df: DataFrame, col: str, order: Sequence[str]) -> DataFrame:
    """Distinct non-NULL values with the smallest ``order`` tuple at which each occurs."""
    first = F.min(F.struct(*[F.col(o) for o in order]))
    return df.filter(F.col(col).isNotNull()).groupBy(col).agg(first.alias("__first"))
