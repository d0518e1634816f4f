"""Questionnaire and study-sheet jobs over a data folder; each takes (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyframe.jobs.survey import clean_responses, cohort_responses
from studyframe.operators import enrich
from studyframe.plans import files, questionnaire
from studyframe.sources.tables import read_table

SCORES_COLUMNS = ("participant_id", "study_day", "daily_session", "device_type", "session_type", "moderator",
                  "location", "session_label", "intake_score", "age", "age_bin", "subscale", "timing", "score")


def _master(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "master_sheet")


def _roster(spark: SparkSession, root: str) -> DataFrame:
    return files.roster_ids(read_table(spark, root, "source_listing"))


def load_questionnaire_scores(spark: SparkSession, root: str) -> DataFrame:
    """Paired long scores with session metadata from the clean survey responses."""
    long = questionnaire.scores_with_meta(_master(spark, root), clean_responses(spark, root))
    return long.select(*SCORES_COLUMNS)


def load_questionnaire_roster(spark: SparkSession, root: str) -> DataFrame:
    """Paired long scores of roster participants, without session metadata."""
    long = questionnaire.scores_for_roster(_master(spark, root), _roster(spark, root))
    return long.select("participant_id", "study_day", "session_name", "subscale", "timing", "score")


def load_questionnaire_typed(spark: SparkSession, root: str) -> DataFrame:
    """Paired long scores of sessions whose session type is known from the cohort responses."""
    long = questionnaire.scores_with_type(_master(spark, root), _roster(spark, root), cohort_responses(spark, root))
    return long.select("participant_id", "study_day", "daily_session", "session_type", "subscale", "timing", "score")


def unmatched_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Roster sheet rows dropped from the typed variant for want of a session type."""
    return questionnaire.unmatched_sessions(_master(spark, root), _roster(spark, root), cohort_responses(spark, root))


def questionnaire_pre_post(spark: SparkSession, root: str) -> DataFrame:
    """The notebook's two pre/post tables: roster scores by study day, typed scores by session type."""
    out = questionnaire.faceted_pre_post([
        ("study_day", load_questionnaire_roster(spark, root)),
        ("session_type", load_questionnaire_typed(spark, root))])
    return out.select("facet_by", "facet_value", "subscale", "timing", "subscale_order", "timing_order", "mean",
                      "sem", F.col("n").cast("bigint"))


def questionnaire_dashboard_pre_post(spark: SparkSession, root: str) -> DataFrame:
    """The dashboard's questionnaire view: mean pre and post score per subscale and device type."""
    out = questionnaire.pre_post_summary(load_questionnaire_scores(spark, root), ["device_type"])
    return out.select("subscale", "timing", "device_type", "mean", "sem", F.col("n").cast("bigint"),
                      F.col("participants").cast("bigint"))


def questionnaire_intake_bins(spark: SparkSession, root: str) -> DataFrame:
    """Mean pre and post score per subscale by intake bin and age bin."""
    out = questionnaire.pre_post_summary(load_questionnaire_scores(spark, root), ["intake_bin", "age_bin"])
    return out.select("subscale", "timing", "intake_bin", "age_bin", "mean", "sem", F.col("n").cast("bigint"),
                      F.col("participants").cast("bigint"))


def pairing_attrition(spark: SparkSession, root: str) -> DataFrame:
    """How much the pre/post pairing removes from the roster's questionnaire data."""
    sheet = questionnaire.roster_sheet(_master(spark, root), _roster(spark, root))
    return questionnaire.pairing_attrition(sheet, load_questionnaire_roster(spark, root))


def intake_cohorts(spark: SparkSession, root: str) -> DataFrame:
    """Roster participants in the Low and High intake cohorts (either, both or neither)."""
    return questionnaire.intake_cohorts(questionnaire.roster_sheet(_master(spark, root), _roster(spark, root)))


def participant_first_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Age, intake score and recruitment group from each participant's first sheet row."""
    first = enrich.first_row_per_key(_master(spark, root), "participant_id", "row_no",
                                     ["age", "intake_score", "recruit_group"])
    return first.select("participant_id", F.col("row_no").alias("first_row_no"), "age", "intake_score",
                        "recruit_group")


def participant_first_known_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Per column, the earliest non-NULL age, intake score and recruitment group of each participant."""
    return enrich.first_non_null(_master(spark, root), "participant_id", "row_no",
                                 ["age", "intake_score", "recruit_group"])


def session_locations(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct non-NULL location of each participant, day and daily session."""
    return enrich.session_locations(_master(spark, root))
