"""Bringing a synced copy up to date from the upload folder, and refreshing tables built from it.

The copy is kept as a file-keyed listing table (rel_path, size_bytes, modified_at). A sync
takes the plan of :func:`studyframe.plans.files.sync_plan`: NEW and UPDATED files of
participants who are not excluded are upserted with the source's size and time (times are
preserved), UNCHANGED files are left alone, and nothing is deleted. A second run over its own
result therefore finds nothing to do and writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyframe import config
from studyframe.functions import paths
from studyframe.plans import files, responses
from studyframe.sources import upsert
from studyframe.sources.csv_files import bind_files

CHANGED = ("NEW", "UPDATED")


def sync_listing(spark: SparkSession, source: DataFrame, exclusions: DataFrame, target_table: str,
                 staging_root: str) -> DataFrame:
    """Apply the sync plan to the target listing table; returns the plan that was applied."""
    target = upsert.read(spark, target_table)
    plan = files.sync_plan(source, target, exclusions)
    if plan.filter(F.col("action").isin(*CHANGED)).isEmpty():
        return plan
    # The plan is written before the target changes, so it still describes this run afterwards.
    plan_path = f"{staging_root}/plan"
    plan.write.mode("overwrite").parquet(plan_path)
    plan = spark.read.parquet(plan_path)
    changed = plan.filter(F.col("action").isin(*CHANGED))
    new_rows = changed.select("rel_path", F.col("source_size").alias("size_bytes"),
                              F.col("source_modified").alias("modified_at"))
    upsert.upsert(spark, target_table, changed.select("rel_path"), new_rows, "rel_path")
    return plan


def refresh_responses(spark: SparkSession, files_root: str, plan: DataFrame, master: DataFrame, table: str) -> bool:
    """Re-read only the NEW and UPDATED response files of a sync plan and upsert their clean rows.

    A changed file's rows replace all of its earlier rows; other files keep theirs. Returns
    False, writing nothing, when no response file changed.
    """
    changed = plan.filter(F.col("action").isin(*CHANGED) & paths.is_response_file(F.col("rel_path"))).select("rel_path").distinct()
    if changed.isEmpty():
        return False
    # Only the changed files are opened; clean rows do not hold a file's size or time.
    files = changed.select("rel_path", F.lit(None).cast("long").alias("size_bytes"), F.lit(None).cast("timestamp").alias("modified_at"))
    read = bind_files(files, files_root, config.RESPONSE_FIELDS)
    rows = responses.prepare_responses(read.rows, master).select(*upsert.read(spark, table).columns)
    return upsert.upsert(spark, table, changed.select(F.col("rel_path").alias("source_file")), rows, "source_file")
