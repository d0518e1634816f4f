"""Survey-response jobs over a data folder: each takes (spark, root) and returns a DataFrame.

They read the raw prompt table ``survey_prompts`` (the Parquet form of the response CSV
files) and the study sheet ``master_sheet`` from ``root``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyframe import config
from studyframe.operators import enrich, ordering, stats
from studyframe.plans import people, responses, timecourse
from studyframe.sources.tables import new_output_dir, read_table

# Participants picked in the dashboard's selector for the selection view.
SELECTED_PARTICIPANTS = ("1000", "900", "0")
# log2 of the sketch size for approximate distinct counts: about 0.8% relative error, and
# exact counting while a group holds fewer than about 12,000 distinct values.
HLL_LG_K = 14


def clean_responses(spark: SparkSession, root: str) -> DataFrame:
    """The survey dashboard's clean response table."""
    return responses.prepare_responses(read_table(spark, root, "survey_prompts"),
                                       read_table(spark, root, "master_sheet"))


def cohort_responses(spark: SparkSession, root: str) -> DataFrame:
    """The figures notebook's response table with recruitment group and outcome."""
    return responses.prepare_cohort_responses(read_table(spark, root, "survey_prompts"),
                                              read_table(spark, root, "master_sheet"))


def response_time_course(spark: SparkSession, root: str) -> DataFrame:
    """Mean misc rating by minute and device type, with standard error, count and participants."""
    out = timecourse.response_time_course(clean_responses(spark, root))
    return out.select("time_minutes", "device_type", "mean", "sem", F.col("n").cast("bigint"),
                      F.col("participants").cast("bigint"))


def selected_time_course(spark: SparkSession, root: str) -> DataFrame:
    """The device time course for a fixed selection of participants; participants = selection size."""
    out = timecourse.response_time_course(clean_responses(spark, root), ids=SELECTED_PARTICIPANTS)
    return out.select("time_minutes", "device_type", "mean", "sem", F.col("n").cast("bigint"),
                      F.col("participants").cast("bigint"))


def participant_time_curves(spark: SparkSession, root: str) -> DataFrame:
    """Each participant's mean rating per survey type and minute."""
    df = clean_responses(spark, root)
    out = stats.grouped_mean_sem(df, "response", ["participant_id", "survey_type", "time_minutes"])
    return out.withColumn("n", F.col("n").cast("bigint"))


def response_time_course_intake_bins(spark: SparkSession, root: str) -> DataFrame:
    """Misc time course by intake bin and age bin, ratings of 10 excluded."""
    out = timecourse.response_time_course(clean_responses(spark, root), by=("intake_bin", "age_bin"),
                                          drop_ceiling=True, with_participants=False)
    return out.select("time_minutes", "intake_bin", "age_bin", "mean", "sem", F.col("n").cast("bigint"))


def time_course_by_session_label(spark: SparkSession, root: str) -> DataFrame:
    """Eye-strain time course by session type and location label."""
    out = timecourse.response_time_course(clean_responses(spark, root), survey=config.EYESTRAIN_SURVEY,
                                          by=("session_label",), with_participants=False)
    return out.select("time_minutes", "session_label", "mean", "sem", F.col("n").cast("bigint"))


def approx_participant_counts(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based distinct participants and exact rows per survey type, device type and day."""
    keys = ["survey_type", "device_type", "study_day"]
    df = clean_responses(spark, root).dropna(subset=keys)
    return df.groupBy(*keys).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("participant_id", HLL_LG_K)).cast("double").alias("participants"),
        F.count("*").cast("bigint").alias("rows"))


def session_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Distinct device, session type and moderator per session of the clean responses."""
    cols = ["participant_id", "study_day", "daily_session", "device_type", "session_type", "moderator"]
    return enrich.distinct_lookup(clean_responses(spark, root), cols)


def dimension_values(spark: SparkSession, root: str) -> DataFrame:
    """Selectable values per dashboard dimension, in the dashboard's order.

    Survey types keep their first-seen order over (source_file, line_no) and are followed by
    the questionnaire label; the other dimensions sort as text.
    """
    df = clean_responses(spark, root)
    firsts = ordering.first_seen_positions(df, "survey_type", ["source_file", "line_no"])
    parts = [firsts.select(F.lit("survey_type").alias("dimension"), F.col("survey_type").alias("value"),
                           F.lit(0).alias("__appended"), F.col("__first.source_file").alias("__k1"),
                           F.col("__first.line_no").alias("__k2"))]
    parts.append(spark.range(1).select(F.lit("survey_type").alias("dimension"),
                                        F.lit(config.QUESTIONNAIRE_LABEL).alias("value"), F.lit(1).alias("__appended"),
                                        F.lit("").alias("__k1"), F.lit(0).alias("__k2")))
    for dim in ("participant_id", "device_type", "session_type", "moderator"):
        parts.append(df.filter(F.col(dim).isNotNull()).select(
            F.lit(dim).alias("dimension"), F.col(dim).alias("value")).distinct()
            .select("dimension", "value", F.lit(0).alias("__appended"), F.col("value").alias("__k1"),
                    F.lit(0).alias("__k2")))
    values = parts[0]
    for p in parts[1:]:
        values = values.unionByName(p)
    ranked = ordering.sequence_within(values, ["dimension"], ["__appended", "__k1", "__k2"],
                                      F.struct("__appended", F.substring("__k1", 1, 2)), name="position")
    return ranked.select("dimension", "value", "position")


def cohort_time_course(spark: SparkSession, root: str) -> DataFrame:
    """The eight publication time courses with bounds."""
    return (timecourse.cohort_time_courses(cohort_responses(spark, root))
            .withColumn("n", F.col("n").cast("bigint")))


def session_trend(spark: SparkSession, root: str) -> DataFrame:
    """Mean rating per recruitment group across the eight sessions, misc and eyestrain."""
    out = timecourse.session_trend(cohort_responses(spark, root))
    return out.select("survey_type", "recruit_group", "day_session", "session_order", "mean", "sem",
                      F.col("n").cast("bigint"), "upper", "lower")


def participant_outcome(spark: SparkSession, root: str) -> DataFrame:
    """Peak misc rating per participant and whether sickness was induced."""
    return stats.peak_outcome(cohort_responses(spark, root))


def outcome_counts(spark: SparkSession, root: str) -> DataFrame:
    """Participants per sickness outcome, largest first."""
    df = cohort_responses(spark, root).filter(F.col("outcome").isNotNull())
    counts = df.groupBy("outcome").agg(F.count_distinct("participant_id").cast("bigint").alias("participants"))
    return ordering.sequence_within(counts, [], [F.col("participants").desc(), F.col("outcome")], F.lit(0), name="rank")


def outcome_recruit_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Participants by outcome and recruitment group, zero-filled, with All totals."""
    df = cohort_responses(spark, root).withColumn("__order", F.struct("source_file", "line_no"))
    per_participant = enrich.first_non_null(df, "participant_id", "__order", ["outcome", "recruit_group"])
    return (stats.crosstab_margins(per_participant, "outcome", "recruit_group")
            .withColumnRenamed("count", "participants"))


def header_variants(spark: SparkSession, root: str) -> DataFrame:
    """Distinct header lines of eligible response files with file and row counts."""
    return responses.header_variants(read_table(spark, root, "survey_prompts"))


def rejected_response_files(spark: SparkSession, root: str) -> DataFrame:
    """Eligible response files the survey dashboard rejects, with the missing column names."""
    return responses.rejected_files(read_table(spark, root, "survey_prompts"))


def response_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per eligible response file: rows, unparseable, missed, without and with a response.

    The rows that cleaning drops are written to a quarantine table beside the report.
    """
    raw = read_table(spark, root, "survey_prompts")
    responses.quarantine(raw).write.parquet(f"{new_output_dir(spark, 'response-quality')}/quarantine")
    return responses.quality_report(raw)


def response_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Rows of eligible response files dropped for a missed prompt or no numeric response, with the reason."""
    return responses.quarantine(read_table(spark, root, "survey_prompts"))


def device_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Which of two devices makes the same people sicker."""
    return people.device_comparison(cohort_responses(spark, root))


def habituation_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Whether participants get used to it: the trend of sickness over the sessions, by recruitment group."""
    return people.habituation(cohort_responses(spark, root))
