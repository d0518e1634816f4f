"""Moderator-notes jobs over a data folder; each takes (spark, root) and reads ``session_notes``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from studyframe.plans import notes
from studyframe.sources.tables import read_table


def final_notes(spark: SparkSession, root: str) -> DataFrame:
    """Notes of the final note files, with day, session, file name and minutes."""
    return notes.prepare_notes(read_table(spark, root, "session_notes"))


def notes_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Every session's notes in time order with position and preview."""
    return notes.timeline(final_notes(spark, root))


def session_notes_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per session: note count and first and last minute."""
    return notes.session_summary(final_notes(spark, root))


def notes_drilldown_options(spark: SparkSession, root: str) -> DataFrame:
    """Day choices per participant and session choices per day, with defaults."""
    return notes.drilldown_options(final_notes(spark, root))


def notes_session_view(spark: SparkSession, root: str) -> DataFrame:
    """The default session's notes in time order, with count and minute range."""
    return notes.session_view(final_notes(spark, root))


def notes_for_chosen_session(spark: SparkSession, root: str) -> DataFrame:
    """The notes of participant 1000's second session on day 4, in time order."""
    return notes.chosen_session(final_notes(spark, root), participant=1000, study_day=4, daily_session=2)
