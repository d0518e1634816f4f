"""Questionnaire pipelines: the study sheet's eight scores as paired long rows, and their summaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyframe import config
from studyframe.functions import labels
from studyframe.operators import enrich, pairing, stats

SESSION_META = ("device_type", "session_type", "moderator", "location", "session_label", "intake_score", "age",
                "age_bin")
SESSION_KEY = ("participant_id", "study_day", "daily_session")


def with_session_number(master: DataFrame) -> DataFrame:
    return master.withColumn("daily_session", labels.session_number(F.col("session_name")))


def paired_scores(wide: DataFrame, ids: Sequence[str], pair_key: Sequence[str]) -> DataFrame:
    """Unpivot the eight scores (keeping NULLs), then keep pair keys with both a Pre and a Post score."""
    long = pairing.unpivot_scores(wide, ids)
    return pairing.complete_pairs(long, [*pair_key, "subscale"])


def scores_with_meta(master: DataFrame, responses: DataFrame) -> DataFrame:
    """Paired long scores with session metadata from the clean responses (the dashboard's variant).

    Study-sheet rows of participants with responses join the distinct session metadata on
    participant, day and session, NULL matching NULL; several matches give several rows.
    """
    sheet = enrich.restrict_to(with_session_number(master), responses.select("participant_id").distinct())
    meta = enrich.distinct_lookup(responses, [*SESSION_KEY, *SESSION_META])
    joined = enrich.join_null_safe(sheet.select(*SESSION_KEY, *pairing.SCORE_COLUMNS), meta, SESSION_KEY, "left")
    return paired_scores(joined, [*SESSION_KEY, *SESSION_META], SESSION_KEY)


def roster_sheet(master: DataFrame, roster: DataFrame) -> DataFrame:
    """Study-sheet rows of roster participants (exact text match)."""
    return enrich.restrict_to(master, roster)


def scores_for_roster(master: DataFrame, roster: DataFrame) -> DataFrame:
    """Paired long scores of roster participants without session metadata (the notebook's variant)."""
    sheet = roster_sheet(master, roster)
    ids = ["participant_id", "study_day", "session_name"]
    return paired_scores(sheet, ids, ids)


def typed_sessions(master: DataFrame, roster: DataFrame, cohort: DataFrame) -> DataFrame:
    """Roster sheet rows joined to the distinct session types of the cohort responses.

    Session names other than Morning and Afternoon match nothing.
    """
    sheet = with_session_number(roster_sheet(master, roster))
    types = enrich.distinct_lookup(cohort, [*SESSION_KEY, "session_type"])
    return sheet.join(types, list(SESSION_KEY), "left")


def scores_with_type(master: DataFrame, roster: DataFrame, cohort: DataFrame) -> DataFrame:
    """Paired long scores of sessions whose session type is known from the cohort responses."""
    typed = typed_sessions(master, roster, cohort).filter(F.col("session_type").isNotNull())
    return paired_scores(typed, [*SESSION_KEY, "session_type"], SESSION_KEY)


def unmatched_sessions(master: DataFrame, roster: DataFrame, cohort: DataFrame) -> DataFrame:
    """Roster sheet rows that get no non-NULL session type and so drop out of the typed variant."""
    typed = typed_sessions(master, roster, cohort)
    matched = typed.filter(F.col("session_type").isNotNull()).select("row_no").distinct()
    return (roster_sheet(master, roster).join(matched, "row_no", "left_anti")
            .select("row_no", "participant_id", "study_day", "session_name"))


def pre_post_summary(long: DataFrame, by: Sequence[str], ids: Sequence[str] | None = None,
                     threshold: float = config.INTAKE_THRESHOLD, with_participants: bool = True) -> DataFrame:
    """Mean, standard error and count of the score by subscale, timing and up to two dimensions."""
    df = long
    if ids:
        df = df.filter(F.col("participant_id").isin(*ids))
    if "intake_bin" in by and "intake_bin" not in df.columns:
        df = df.withColumn("intake_bin", labels.threshold_bin(F.col("intake_score"), threshold))
    summary = stats.grouped_mean_sem(df, "score", ["subscale", "timing", *by])
    if with_participants:
        summary = summary.withColumn("participants", stats.participant_count(df, ids))
    return summary


def with_orders(summary: DataFrame) -> DataFrame:
    """Fixed display positions of subscale and timing."""
    return summary.withColumns({
        "subscale_order": labels.level_position(F.col("subscale"), config.SUBSCALE_ORDER),
        "timing_order": labels.level_position(F.col("timing"), config.TIMING_ORDER)})


def faceted_pre_post(facets: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Pre/post summaries of several long tables, each faceted by one of its columns, stacked."""
    parts = []
    for facet, long in facets:
        df = long.select(F.lit(facet).alias("facet_by"), F.col(facet).cast("string").alias("facet_value"),
                         "subscale", "timing", "score")
        parts.append(df)
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    return with_orders(stats.grouped_mean_sem(stacked, "score", ["facet_by", "facet_value", "subscale", "timing"]))


def pairing_attrition(sheet: DataFrame, long: DataFrame, values_per_row: int = 8) -> DataFrame:
    """Sheet rows, kept long rows, their participants and the observations the pairing dropped."""
    sheet_rows = sheet.select(F.count("*").alias("sheet_rows"))
    kept = long.agg(F.count("*").alias("long_rows"), F.count_distinct("participant_id").alias("participants"))
    return (kept.select(sheet_rows.scalar().cast("bigint").alias("sheet_rows"),
                        F.col("long_rows").cast("bigint"), F.col("participants").cast("bigint"))
            .withColumn("dropped", (F.col("sheet_rows") * values_per_row - F.col("long_rows")).cast("bigint")))


def intake_cohorts(sheet: DataFrame, threshold: float = config.INTAKE_THRESHOLD) -> DataFrame:
    """(participant, cohort) pairs: Low with any score below the threshold, High with any at or above."""
    binned = sheet.select("participant_id", labels.threshold_bin(F.col("intake_score"), threshold).alias("cohort"))
    return binned.filter(F.col("cohort").isNotNull() & F.col("participant_id").isNotNull()).distinct()
