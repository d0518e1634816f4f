"""The figures notebook end to end: every publication table from one written cohort table.

The cohort responses are written once as Parquet and every figure reads that copy. The
tables are stacked in one long result with a common layout: ``figure`` names the table,
``panel`` and ``series`` hold its two grouping labels, ``x`` its x-axis value as text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyframe.operators import enrich, stats
from studyframe.plans import questionnaire, timecourse

LAYOUT = ("figure", "panel", "series", "x", "mean", "sem", "n", "upper", "lower")


def _layout(df: DataFrame, figure: str, panel, series, x) -> DataFrame:
    cols = {"mean": F.col("mean"), "sem": F.col("sem"), "n": F.col("n").cast("bigint"),
            "upper": F.col("upper"), "lower": F.col("lower")}
    return df.select(F.lit(figure).alias("figure"), panel.cast("string").alias("panel"),
                     series.cast("string").alias("series"), x.cast("string").alias("x"),
                     *[c.alias(k) for k, c in cols.items()])


def figure_tables(cohort: DataFrame, master: DataFrame, roster: DataFrame) -> DataFrame:
    """Cross-tabulation, eight time courses, two session trends and two pre/post tables, stacked."""
    per_participant = enrich.first_non_null(cohort.withColumn("__order", F.struct("source_file", "line_no")),
                                            "participant_id", "__order", ["outcome", "recruit_group"])
    crosstab = stats.crosstab_margins(per_participant, "outcome", "recruit_group").select(
        "outcome", "recruit_group", F.col("count").alias("n"), *[F.lit(None).cast("double").alias(c)
                                                                for c in ("mean", "sem", "upper", "lower")])
    courses = timecourse.cohort_time_courses(cohort)
    trends = timecourse.session_trend(cohort)
    typed = questionnaire.scores_with_type(master, roster, cohort)
    by_day = questionnaire.scores_for_roster(master, roster)
    pre_post = questionnaire.faceted_pre_post([("study_day", by_day), ("session_type", typed)]).withColumns(
        {"upper": F.col("mean") + F.col("sem"), "lower": F.col("mean") - F.col("sem")})
    parts = [
        _layout(crosstab, "outcome_recruit_crosstab", F.col("outcome"), F.col("recruit_group"), F.lit(None)),
        _layout(courses, "time_course",
                F.concat_ws("|", "survey_type", "cohort_by", "hue_by"),
                F.concat_ws("|", "cohort_value", "hue_value"), F.col("time_minutes")),
        _layout(trends, "session_trend", F.col("survey_type"), F.col("recruit_group"), F.col("day_session")),
        _layout(pre_post, "questionnaire_pre_post", F.concat_ws("|", "facet_by", "facet_value"), F.col("subscale"),
                F.col("timing")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
