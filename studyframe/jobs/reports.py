"""Report and notebook jobs over a data folder; each takes (spark, root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from studyframe.plans import figures, files, reports, responses
from studyframe.sources.tables import new_output_dir, read_table, write_parquet


def ingest_report(spark: SparkSession, root: str) -> DataFrame:
    """Load and sync counts as one row."""
    t = {name: read_table(spark, root, name) for name in
         ("survey_prompts", "session_notes", "master_sheet", "source_listing", "target_listing", "exclusion_list")}
    return reports.ingest_report(t["survey_prompts"], t["session_notes"], t["master_sheet"], t["source_listing"],
                                 t["target_listing"], t["exclusion_list"])


def publication_figure_tables(spark: SparkSession, root: str) -> DataFrame:
    """Every table behind the notebook's figures, from one written copy of the cohort responses."""
    master = read_table(spark, root, "master_sheet")
    cohort = write_parquet(responses.prepare_cohort_responses(read_table(spark, root, "survey_prompts"), master),
                           f"{new_output_dir(spark, 'cohort-responses')}/cohort_responses")
    roster = files.roster_ids(read_table(spark, root, "source_listing"))
    return figures.figure_tables(cohort, master, roster)
