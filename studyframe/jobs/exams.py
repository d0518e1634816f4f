"""Eye-exam jobs over a data folder; each takes (spark, root).

They read the exam sheet ``exam_records`` and the per-session metadata ``session_lookup``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyframe.functions import labels
from studyframe.plans import exams
from studyframe.sources.tables import new_output_dir, read_table, write_parquet

# Participants picked for the selection views.
SELECTED_PARTICIPANTS = ("1000", "900", "0")
# Approximate quartiles round changes to so many steps between the smallest and the largest.
APPROX_ACCURACY = 1_000_000


def typed_exams(spark: SparkSession, root: str) -> DataFrame:
    """Typed exam table with dates, study days, session metadata and 19 parsed metrics."""
    return exams.prepare_exams(read_table(spark, root, "exam_records"), read_table(spark, root, "session_lookup"))


def load_exam_data(spark: SparkSession, root: str) -> DataFrame:
    """The typed exam table, written as Parquet and read back for the exam views."""
    return write_parquet(typed_exams(spark, root), f"{new_output_dir(spark, 'exams')}/typed_exams")


def _observations(spark: SparkSession, root: str) -> DataFrame:
    return exams.observations(read_table(spark, root, "exam_records"), read_table(spark, root, "session_lookup"))


def exam_observations(spark: SparkSession, root: str) -> DataFrame:
    """Every measurement of every metric, labelled valid, failed or missing."""
    obs = _observations(spark, root)
    return obs.select("metric", "row_no", "participant_id", "study_day", "daily_session", "phase", "phase_order",
                      "device_type", "session_type", "moderator", "value", "status")


def _deltas(spark: SparkSession, root: str) -> DataFrame:
    return exams.sheet_deltas(read_table(spark, root, "exam_records"), read_table(spark, root, "session_lookup"))


def exam_deltas(spark: SparkSession, root: str) -> DataFrame:
    """Post minus pre per metric and session pair, with failure marking and Pre-row metadata."""
    return _deltas(spark, root)


def exam_delta_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per metric: mean valid delta, valid, failed and total pairs, and participants."""
    return exams.delta_summary(_deltas(spark, root))


def exam_delta_summary_by_bins(spark: SparkSession, root: str) -> DataFrame:
    """Per metric, intake bin and age bin: mean valid delta and valid and failed pairs."""
    d = _deltas(spark, root).withColumn("intake_bin", labels.threshold_bin(F.col("intake_score")))
    return exams.delta_summary(d, ["metric", "intake_bin", "age_bin"], with_totals=False)


def exam_delta_density(spark: SparkSession, root: str) -> DataFrame:
    """Kernel density of the valid deltas of each metric on a 200-point grid."""
    return exams.delta_density(_deltas(spark, root))


def approx_delta_density(spark: SparkSession, root: str) -> DataFrame:
    """As the exact density, with approximate quartiles for the bandwidth."""
    return exams.delta_density(_deltas(spark, root), approx_accuracy=APPROX_ACCURACY)


def exam_delta_density_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Kernel density of the valid deltas per metric and device type."""
    return exams.delta_density(_deltas(spark, root), ["metric", "device_type"])


def kde_bandwidths(spark: SparkSession, root: str) -> DataFrame:
    """Silverman bandwidth per metric with its inputs and whether a fallback was used."""
    return exams.delta_bandwidths(_deltas(spark, root)).select("metric", "n", "s", "iqr", "bandwidth", "fallback")


def facet_cells(spark: SparkSession, root: str) -> DataFrame:
    """Valid and failed pairs per metric for every device type x session type cell."""
    return exams.facet_cells(_deltas(spark, root))


def exam_phase_means(spark: SparkSession, root: str) -> DataFrame:
    """Mean valid Pre and Post value per metric."""
    return exams.phase_means(_observations(spark, root))


def exam_phase_means_by_group(spark: SparkSession, root: str) -> DataFrame:
    """Mean valid Pre and Post value per metric, device type and session type."""
    return exams.phase_means(_observations(spark, root), ["device_type", "session_type"])


def exam_valid_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of valid Pre and Post values per metric and session."""
    return exams.valid_pairs(exams.sheet_pairs(read_table(spark, root, "exam_records"), read_table(spark, root, "session_lookup")))


def exam_failure_rates(spark: SparkSession, root: str) -> DataFrame:
    """Valid, failed and missing counts per metric and phase."""
    return exams.failure_rates(_observations(spark, root))


def exam_study_days(spark: SparkSession, root: str) -> DataFrame:
    """Study day of each participant's exam dates, by rank."""
    return exams.study_days(read_table(spark, root, "exam_records"))


def exam_dates_parsed(spark: SparkSession, root: str) -> DataFrame:
    """Parsed date of each distinct hand-typed date text."""
    return exams.dates_parsed(read_table(spark, root, "exam_records"))


def exam_metric_labels(spark: SparkSession, root: str) -> DataFrame:
    """Display label and number of filled cells of every exam metric."""
    return exams.metric_labels(read_table(spark, root, "exam_records"))


def exam_typed_failures(spark: SparkSession, root: str) -> DataFrame:
    """Every exam cell typed as a failed test, also where parsing hides it."""
    return exams.typed_failures(read_table(spark, root, "exam_records"))


def exam_views_for_selection(spark: SparkSession, root: str) -> DataFrame:
    """Both exam views for a fixed selection of participants, with readable metric names."""
    return exams.selection_views(read_table(spark, root, "exam_records"), read_table(spark, root, "session_lookup"), SELECTED_PARTICIPANTS)


def exam_detectable_change(spark: SparkSession, root: str) -> DataFrame:
    """Per metric: the change that exceeds a person's usual variation, and how many sessions reach it."""
    return exams.detectable_changes(read_table(spark, root, "exam_records"))
