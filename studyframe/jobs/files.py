"""File-listing jobs over a data folder: discovery, roster, exclusions and the sync plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyframe.plans import audit, files
from studyframe.sources.tables import read_table


def response_file_discovery(spark: SparkSession, root: str) -> DataFrame:
    """Survey-response files the loaders read."""
    return files.response_files(read_table(spark, root, "source_listing"))


def note_file_discovery(spark: SparkSession, root: str) -> DataFrame:
    """Final moderator-note files with the day and session from each name."""
    return files.note_files(read_table(spark, root, "source_listing"))


def participant_roster(spark: SparkSession, root: str) -> DataFrame:
    """All-digit top-level folders in numeric order."""
    return files.roster(read_table(spark, root, "source_listing"))


def excluded_participants(spark: SparkSession, root: str) -> DataFrame:
    """PIDs with an entry marked 1: all their entries and their distinct reasons, sorted."""
    ex = read_table(spark, root, "exclusion_list")
    return (ex.groupBy("pid").agg(F.count("*").cast("bigint").alias("entries"),
                                  F.array_sort(F.collect_set("reason")).alias("reasons"),
                                  F.max((F.col("exclude") == 1).cast("int")).alias("__any"))
            .filter(F.col("__any") == 1).drop("__any"))


def sync_plan(spark: SparkSession, root: str) -> DataFrame:
    """NEW, UPDATED or UNCHANGED per eligible final source file of non-excluded participants."""
    plan = files.sync_plan(read_table(spark, root, "source_listing"), read_table(spark, root, "target_listing"),
                           read_table(spark, root, "exclusion_list"))
    return plan.select("rel_path", "participant_id", "source_modified", "target_modified", "action")


def file_load_audit(spark: SparkSession, root: str) -> DataFrame:
    """What became of every uploaded file: its loader, status, rows and rows kept."""
    return audit.file_loads(*[read_table(spark, root, t) for t in ("source_listing", "survey_prompts", "session_notes")])


def revised_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Ratings that were edited in response files after these were last synced."""
    return audit.revised_ratings(read_table(spark, root, "synced_prompts"), read_table(spark, root, "survey_prompts"))
