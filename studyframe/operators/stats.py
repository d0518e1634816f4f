"""Grouped summaries: means with standard errors, outcome flags, counts and cross-tabulations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyframe import config


def unique_keys(by: Sequence[str]) -> list[str]:
    """Grouping keys in the order given, each once."""
    return list(dict.fromkeys(by))


def grouped_mean_sem(df: DataFrame, value: str, by: Sequence[str]) -> DataFrame:
    """Mean, standard error and count of ``value`` by keys chosen at run time.

    Groups with a NULL key part are left out. The standard error pools observations: the
    sample standard deviation over the square root of the number of non-NULL values, NULL for
    a single value.
    """
    keys = unique_keys(by)
    v = F.col(value)
    return (df.dropna(subset=keys).groupBy(*keys)
            .agg(F.avg(v).alias("mean"), (F.stddev_samp(v) / F.sqrt(F.count(v))).alias("sem"),
                 F.count(v).alias("n")))


def sem_bounds(summary: DataFrame) -> DataFrame:
    """``upper = mean + sem`` and ``lower = mean - sem``, NULL with the standard error."""
    return summary.withColumns({"upper": F.col("mean") + F.col("sem"), "lower": F.col("mean") - F.col("sem")})


def participant_count(df: DataFrame, selected: Sequence[str] | None = None, col: str = "participant_id"):
    """Headline participant count as a scalar column: the selection's size, else distinct IDs."""
    if selected:
        return F.lit(len(list(selected))).cast("bigint")
    return df.select(F.count_distinct(col)).scalar()


def peak_outcome(df: DataFrame, survey: str = config.MISC_SURVEY,
                 threshold: float = config.OUTCOME_THRESHOLD) -> DataFrame:
    """Peak response per participant over one survey type, with ``Yes`` at or above the threshold."""
    peaks = (df.filter((F.col("survey_type") == survey) & F.col("participant_id").isNotNull())
             .groupBy("participant_id").agg(F.max("response").alias("peak_response")))
    return peaks.withColumn("outcome", F.when(F.col("peak_response") >= threshold, F.lit("Yes"))
                            .when(F.col("peak_response") < threshold, F.lit("No")))


def crosstab_margins(df: DataFrame, row: str, col: str, total: str = "All") -> DataFrame:
    """Counts by two labels with every observed row x column cell (zero when empty) and totals.

    Rows with either label NULL are left out. The grid comes from the observed label sets,
    which are small, exploded per row label; totals come from ``cube``.
    """
    both = df.filter(F.col(row).isNotNull() & F.col(col).isNotNull())
    cubed = both.cube(row, col).agg(F.count("*").alias("count"),
                                    F.grouping(row).alias("__gr"), F.grouping(col).alias("__gc"))
    labels = both.agg(F.collect_set(row).alias("__rows"), F.collect_set(col).alias("__cols"))
    grid = (labels.select(F.explode("__rows").alias(row), "__cols")
            .select(row, F.explode("__cols").alias(col)))
    cells = cubed.filter((F.col("__gr") == 0) & (F.col("__gc") == 0)).select(row, col, "count")
    filled = grid.join(cells, [row, col], "left").select(row, col, F.coalesce("count", F.lit(0)).cast("bigint").alias("count"))
    margins = cubed.filter((F.col("__gr") == 1) | (F.col("__gc") == 1)).select(
        F.when(F.col("__gr") == 1, F.lit(total)).otherwise(F.col(row)).alias(row),
        F.when(F.col("__gc") == 1, F.lit(total)).otherwise(F.col(col)).alias(col),
        F.col("count").cast("bigint").alias("count"))
    return filled.unionByName(margins)
