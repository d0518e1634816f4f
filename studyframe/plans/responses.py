"""Survey-response pipelines: eligible files, header checks, cleaning and enrichment.

The input is the raw prompt table: one row per data line of a response CSV file, with the
file's path (``source_file``), its 1-based ``line_no``, the file's exact ``header`` line and
the values bound by header name. It comes from :func:`read_response_files` or from a
Parquet copy of its output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studyframe import config
from studyframe.functions import labels, paths
from studyframe.functions.text import is_number, strip, to_number
from studyframe.operators import clean, enrich, stats
from studyframe.sources.csv_files import CsvRead, read_csv_files

CLEAN_COLUMNS = ("source_file", "line_no", "participant_id", "moderator", "device_type", "session_type",
                 "study_day", "daily_session", "survey_type", "time_minutes", "response", "age",
                 "intake_score", "location", "session_label", "age_bin")
COHORT_COLUMNS = ("source_file", "line_no", "participant_id", "moderator", "device_type", "session_type",
                  "study_day", "daily_session", "survey_type", "time_minutes", "response", "recruit_group",
                  "outcome")


def header_has(name: str, header: str = "header") -> Column:
    """The file's header names ``name`` exactly among its comma-separated names."""
    return F.concat(F.lit(","), F.col(header), F.lit(",")).contains(f",{name},")


def missing_columns(required: Sequence[str], header: str = "header") -> Column:
    """The required names absent from the header, in the given order, joined by ``, ``."""
    return F.concat_ws(", ", *[F.when(~header_has(n, header), F.lit(n)) for n in required])


def read_response_files(spark: SparkSession, root: str) -> CsvRead:
    """Read the eligible survey-response CSV files under ``root`` into the raw prompt table.

    Values are bound by header name; columns a file lacks are NULL. No file is rejected here:
    the required columns depend on the consumer, and the header travels with every row.
    """
    return read_csv_files(spark, root, config.RESPONSE_FIELDS, keep=paths.is_response_file)


def eligible(raw: DataFrame) -> DataFrame:
    """Rows of eligible response files: outside ``DQ`` and ``Dry runs``, in ``<digits>/final/``."""
    return raw.filter(paths.is_response_file(F.col("source_file")))


def accepted(raw: DataFrame, required: Sequence[str]) -> DataFrame:
    """Rows of eligible files whose header has every required column."""
    ok = F.lit(True)
    for name in required:
        ok = ok & header_has(name)
    return eligible(raw).filter(ok)


def rejected_files(raw: DataFrame, required: Sequence[str] = config.DASHBOARD_REQUIRED) -> DataFrame:
    """Eligible files whose header lacks a required column: missing names and row count."""
    return (eligible(raw).groupBy("source_file", "header").agg(F.count("*").alias("rows"))
            .withColumn("missing_columns", missing_columns(required))
            .filter(F.col("missing_columns") != "")
            .select("source_file", "missing_columns", F.col("rows").cast("bigint")))


def clean_rows(raw: DataFrame, required: Sequence[str]) -> DataFrame:
    """Typed responses of accepted files, without missed prompts or non-numeric responses.

    Minutes come from the scheduled time when the file has a target column (a blank target
    stays NULL), else from the actual time.
    """
    rows = accepted(raw, required).select(
        "source_file", "line_no", "participant_id", "moderator", "device_type", "session_type",
        "study_day", "daily_session", "survey_type",
        clean.elapsed_minutes(header_has(config.TARGET_HEADER), F.col("target_s"), F.col("global_s"))
        .alias("time_minutes"),
        to_number(F.col("response_raw")).alias("response"), "missed")
    return clean.drop_missing(clean.drop_missed(rows), ["response"]).drop("missed")


def prepare_responses(raw: DataFrame, master: DataFrame) -> DataFrame:
    """Clean responses with the participant's first-row age and intake score and the session's locations.

    A session with k distinct locations gives each response k rows; nothing is de-duplicated.
    """
    rows = clean_rows(raw, config.DASHBOARD_REQUIRED)
    attrs = enrich.first_row_per_key(master, "participant_id", "row_no", ["age", "intake_score"]).drop("row_no")
    located = enrich.join_locations(rows.join(attrs, "participant_id", "left"), enrich.session_locations(master))
    return located.select(
        *[c for c in CLEAN_COLUMNS if c not in ("session_label", "age_bin")],
        labels.session_label(F.col("session_type"), F.col("location")).alias("session_label"),
        labels.age_bin(F.col("age")).alias("age_bin"))


def prepare_cohort_responses(raw: DataFrame, master: DataFrame,
                             threshold: float = config.OUTCOME_THRESHOLD) -> DataFrame:
    """Clean responses with the participant's first-row recruitment group and sickness outcome.

    The older header without day and session columns is accepted. The outcome is ``Yes`` when
    the participant's largest ``misc`` response reaches the threshold, before any ceiling filter.
    """
    rows = clean_rows(raw, config.COHORT_REQUIRED)
    groups = enrich.first_row_per_key(master, "participant_id", "row_no", ["recruit_group"]).drop("row_no")
    with_group = rows.join(groups, "participant_id", "left")
    outcome = stats.peak_outcome(with_group, threshold=threshold).select("participant_id", "outcome")
    return with_group.join(outcome, "participant_id", "left").select(*COHORT_COLUMNS)


def quality_report(raw: DataFrame) -> DataFrame:
    """Per eligible file: rows, unparseable responses, missed prompts, rows without and with a response."""
    text = strip(F.col("response_raw"))
    numeric = is_number(F.col("response_raw"))
    missed = F.col("missed").eqNullSafe(True)
    return (eligible(raw).groupBy("source_file").agg(
        F.count("*").cast("bigint").alias("rows"),
        F.count_if((text != "") & ~numeric).cast("bigint").alias("unparseable"),
        F.count_if(missed).cast("bigint").alias("missed"),
        F.count_if(~missed & ~numeric).cast("bigint").alias("no_response"),
        F.count_if(~missed & numeric).cast("bigint").alias("kept"),
        F.max(header_has(config.TARGET_HEADER)).alias("has_target")))


def quarantine(raw: DataFrame) -> DataFrame:
    """Rows of eligible files that cleaning drops for want of a numeric response, with the reason."""
    numeric = is_number(F.col("response_raw"))
    missed = F.col("missed").eqNullSafe(True)
    return (eligible(raw).filter(missed | ~numeric)
            .select("source_file", "line_no", "participant_id", "response_raw", "missed",
                    F.when(missed, F.lit("missed")).otherwise(F.lit("no numeric response")).alias("reason")))


def header_variants(raw: DataFrame) -> DataFrame:
    """One row per distinct header text of eligible files: files, rows and optional columns present."""
    return (eligible(raw).groupBy("header").agg(
        F.count_distinct("source_file").alias("files"), F.count("*").alias("rows"))
        .select("header", F.col("files").cast("bigint"), F.col("rows").cast("bigint"),
                header_has(config.TARGET_HEADER).alias("has_target"),
                header_has(config.MISSED_HEADER).alias("has_missed"),
                header_has(config.STUDY_DAY_HEADER).alias("has_study_day")))
