"""Run reports: the load and sync counts the loaders print, as one row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyframe import config
from studyframe.plans import files, notes, responses


def ingest_report(prompts: DataFrame, raw_notes: DataFrame, master: DataFrame, source: DataFrame,
                  target: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Files found, rejected and rows loaded for responses; files and notes loaded; sync counts.

    Each count is a scalar subquery over its own input, so the counts share no shuffle and the
    result is one row.
    """
    eligible = responses.eligible(prompts)
    found = eligible.select(F.count_distinct("source_file"))
    rejected = responses.rejected_files(prompts, config.DASHBOARD_REQUIRED).select(F.count("*"))
    rows = responses.prepare_responses(prompts, master).select(F.count("*"))
    loaded_notes = notes.prepare_notes(raw_notes)
    note_files = loaded_notes.select(F.count_distinct("source_file"))
    note_rows = loaded_notes.select(F.count("*"))
    plan = files.sync_plan(source, target, exclusions)
    synced = plan.select(F.count_distinct("participant_id"))
    new = plan.select(F.count_if(F.col("action") == "NEW"))
    updated = plan.select(F.count_if(F.col("action") == "UPDATED"))
    counts = {"response_files_found": found, "response_files_rejected": rejected, "response_rows": rows,
              "note_files_loaded": note_files, "notes_loaded": note_rows, "participants_synced": synced,
              "files_new": new, "files_updated": updated}
    one = prompts.sparkSession.range(1)
    return one.select(*[df.scalar().cast("bigint").alias(name) for name, df in counts.items()])
