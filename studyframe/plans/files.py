"""File-tree pipelines over listings of the upload folder: discovery, roster and sync planning.

A listing has one row per file: ``rel_path`` (relative to the folder's root), ``size_bytes``
and ``modified_at``. Filtering the listing first is how the tree's folders are pruned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyframe.functions import paths
from studyframe.operators import enrich, ordering


def response_files(listing: DataFrame) -> DataFrame:
    """Eligible survey-response files with the participant folder above ``final``."""
    p = F.col("rel_path")
    return listing.filter(paths.is_response_file(p)).select(
        "rel_path", paths.response_participant_folder(p).alias("participant_folder"), "size_bytes", "modified_at")


def note_files(listing: DataFrame) -> DataFrame:
    """Final moderator-note files with the day and session parsed from the name."""
    p = F.col("rel_path")
    day, session = paths.session_from_name(paths.file_name(p))
    return listing.filter(paths.is_note_file(p)).select(
        "rel_path", paths.top_folder(p).alias("participant_folder"), day.alias("study_day"),
        session.alias("daily_session"), "modified_at")


def roster(listing: DataFrame) -> DataFrame:
    """All-digit top-level folders holding a listed file, numbered in numeric order."""
    folders = (listing.select(paths.top_folder(F.col("rel_path")).alias("participant_id"))
               .filter(paths.is_digits(F.col("participant_id"))).distinct())
    order = paths.numeric_text_order(F.col("participant_id"))
    return ordering.sequence_within(folders, [], order, F.struct(order[0].alias("length"), F.substring(order[1], 1, 2).alias("start")),
                                    name="roster_order")


def roster_ids(listing: DataFrame) -> DataFrame:
    """The roster's participant IDs."""
    return (listing.select(paths.top_folder(F.col("rel_path")).alias("participant_id"))
            .filter(paths.is_digits(F.col("participant_id"))).distinct())


def eligible_final_files(listing: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Files directly in a top-level ``<digits>/final/`` folder of a participant who is not excluded."""
    p = F.col("rel_path")
    files = listing.filter(paths.is_top_final_file(p)).withColumn("participant_id", paths.top_folder(p))
    files = files.withColumn("__pid", paths.folder_number(F.col("participant_id")))
    excluded = enrich.excluded_pids(exclusions).withColumnRenamed("pid", "__pid")
    return files.join(excluded, "__pid", "left_anti").drop("__pid")


def sync_plan(source: DataFrame, target: DataFrame, exclusions: DataFrame) -> DataFrame:
    """NEW when absent from the target, UPDATED when strictly newer at the source, else UNCHANGED."""
    src = eligible_final_files(source, exclusions)
    dst = target.select("rel_path", F.col("modified_at").alias("target_modified"),
                        F.col("size_bytes").alias("target_size"))
    planned = src.join(dst, "rel_path", "left")
    action = (F.when(F.col("target_modified").isNull(), F.lit("NEW"))
              .when(F.col("modified_at") > F.col("target_modified"), F.lit("UPDATED"))
              .otherwise(F.lit("UNCHANGED")))
    return planned.select("rel_path", "participant_id", F.col("modified_at").alias("source_modified"),
                          "target_modified", action.alias("action"), F.col("size_bytes").alias("source_size"),
                          "target_size")


def synced_listing(plan: DataFrame, target: DataFrame) -> DataFrame:
    """The target listing after applying a plan: copied files take the source's size and time.

    Nothing is deleted: target files outside the plan keep their row with a NULL action.
    """
    planned = plan.select(
        "rel_path",
        F.when(F.col("action") == "UNCHANGED", F.col("target_size")).otherwise(F.col("source_size")).alias("size_bytes"),
        F.when(F.col("action") == "UNCHANGED", F.col("target_modified")).otherwise(F.col("source_modified"))
        .alias("modified_at"),
        "action")
    others = target.join(plan.select("rel_path"), "rel_path", "left_anti").select(
        "rel_path", "size_bytes", "modified_at", F.lit(None).cast("string").alias("action"))
    return planned.unionByName(others)


def participants_synced(plan: DataFrame) -> DataFrame:
    """Distinct participants with an eligible final file, whether or not a file changed."""
    return plan.select("participant_id").distinct()
