"""Time courses and session trends: mean ratings with standard errors over time or sessions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyframe import config
from studyframe.functions import labels
from studyframe.operators import clean, stats

# Dimensions computed from other columns when asked for as grouping keys.
DERIVED = {
    "intake_bin": lambda threshold: labels.threshold_bin(F.col("intake_score"), threshold),
    "day_session": lambda threshold: labels.day_session_label(F.col("study_day"), F.col("daily_session")),
}


def with_dimensions(df: DataFrame, by: Sequence[str], threshold: float = config.INTAKE_THRESHOLD) -> DataFrame:
    """Add the derived grouping columns that ``by`` names."""
    extra = {k: DERIVED[k](threshold) for k in by if k in DERIVED and k not in df.columns}
    return df.withColumns(extra) if extra else df


def response_time_course(responses: DataFrame, survey: str | Sequence[str] = config.MISC_SURVEY,
                         by: Sequence[str] = ("device_type",), ids: Sequence[str] | None = None,
                         drop_ceiling: bool = False, threshold: float = config.INTAKE_THRESHOLD,
                         with_participants: bool = True) -> DataFrame:
    """Mean, standard error and count of the response by minute and up to three dimensions.

    ``participants`` is the number of distinct participants after the survey, selection and
    ceiling filters but before groups with NULL keys are dropped; with a selection it is the
    selection's length.
    """
    df = clean.filter_survey(responses, survey)
    df = clean.filter_participants(df, ids)
    if drop_ceiling:
        df = clean.exclude_ceiling(df)
    keys = stats.unique_keys(["time_minutes", *by])
    df = with_dimensions(df, keys, threshold)
    summary = stats.grouped_mean_sem(df, "response", keys)
    if with_participants:
        summary = summary.withColumn("participants", stats.participant_count(df, ids))
    return summary


def cohort_time_courses(cohort: DataFrame, surveys: Sequence[str] = (config.MISC_SURVEY, config.EYESTRAIN_SURVEY),
                        cohorts: Sequence[str] = ("recruit_group", "outcome"),
                        hues: Sequence[str] = ("session_type", "study_day"), drop_ceiling: bool = True) -> DataFrame:
    """Every survey x cohort x hue time course with bounds, stacked in one long table.

    The input is read once: it is unpivoted into (cohort_by, cohort_value) and
    (hue_by, hue_value) pairs, so all combinations come from a single aggregation.
    """
    df = clean.filter_survey(cohort, list(surveys))
    if drop_ceiling:
        df = clean.exclude_ceiling(df)
    pairs = F.array(*[F.struct(F.lit(c).alias("by"), F.col(c).cast("string").alias("value")) for c in cohorts])
    hue_pairs = F.array(*[F.struct(F.lit(h).alias("by"), F.col(h).cast("string").alias("value")) for h in hues])
    long = (df.select("survey_type", "time_minutes", "response", F.explode(pairs).alias("__c"), hue_pairs.alias("__hs"))
            .select("survey_type", "time_minutes", "response", "__c", F.explode("__hs").alias("__h")))
    long = long.select("survey_type", F.col("__c.by").alias("cohort_by"), F.col("__c.value").alias("cohort_value"),
                       F.col("__h.by").alias("hue_by"), F.col("__h.value").alias("hue_value"),
                       "time_minutes", "response")
    keys = ["survey_type", "cohort_by", "cohort_value", "hue_by", "hue_value", "time_minutes"]
    return stats.sem_bounds(stats.grouped_mean_sem(long, "response", keys))


def session_trend(cohort: DataFrame, surveys: Sequence[str] = (config.MISC_SURVEY, config.EYESTRAIN_SURVEY),
                  by: Sequence[str] = ("recruit_group",), drop_ceiling: bool = True) -> DataFrame:
    """Mean rating with bounds over the eight sessions D1S1..D4S2, with each label's position."""
    df = clean.filter_survey(cohort, list(surveys))
    if drop_ceiling:
        df = clean.exclude_ceiling(df)
    df = with_dimensions(df, ["day_session"])
    keys = stats.unique_keys(["survey_type", *by, "day_session"])
    summary = stats.sem_bounds(stats.grouped_mean_sem(df, "response", keys))
    return summary.withColumn("session_order", labels.level_position(F.col("day_session"), config.DAY_SESSION_ORDER))
