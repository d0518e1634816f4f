"""Accounting for uploaded files: what became of each one, which ratings were edited after a sync, and which IDs are misfiled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyframe import config
from studyframe.functions import paths
from studyframe.functions.text import is_number, strip, to_number
from studyframe.plans import responses

LINE = ("source_file", "line_no")


def file_loads(listing: DataFrame, prompts: DataFrame, notes: DataFrame) -> DataFrame:
    """Every listed or loaded file with the loader that takes it, its status, its rows and those kept.

    ``ignored`` files suit no loader, ``empty`` ones have no rows (zero bytes or only a header), and
    ``rejected`` ones lack a required column. Files that both loaders take have a row for each.
    """
    complete = responses.missing_columns(config.DASHBOARD_REQUIRED) == ""
    usable = complete & ~F.col("missed").eqNullSafe(True) & is_number(F.col("response_raw"))
    parts = [listing.select(F.col("rel_path").alias("path"), "size_bytes"),
             prompts.groupBy(F.col("source_file").alias("path")).agg(
                 F.count("*").alias("prompts"), F.count_if(usable).alias("usable"), F.bool_and(complete).alias("complete")),
             notes.groupBy(F.col("source_file").alias("path")).agg(F.count("*").alias("notes"))]
    merged = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    files = merged.groupBy("path").agg(F.max("size_bytes").alias("size_bytes"), F.bool_and("complete").alias("complete"),
                                       *[F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("prompts", "usable", "notes")])

    def load(loader: str | None, rows: str | None, kept: str | None, accepted: F.Column) -> F.Column:
        count = F.col(rows) if rows else F.lit(0).cast("bigint")
        status = F.when(count == 0, "empty").when(accepted, "loaded").otherwise("rejected") if loader else F.lit("ignored")
        return F.struct(F.lit(loader).cast("string").alias("loader"), status.alias("status"), count.alias("rows"),
                        (F.when(accepted, F.col(kept)).otherwise(0) if kept else count).cast("bigint").alias("kept"))

    path = F.col("path")
    taken = F.array_compact(F.array(
        F.when(F.coalesce(paths.is_response_file(path), F.lit(False)), load("responses", "prompts", "usable", F.coalesce("complete", F.lit(False)))),
        F.when(F.coalesce(paths.is_note_file(path), F.lit(False)), load("notes", "notes", "notes", F.lit(True)))))
    loads = F.when(F.size(taken) > 0, taken).otherwise(F.array(load(None, None, None, F.lit(False))))
    return files.select("path", F.inline(loads), "size_bytes")


def revised_ratings(synced: DataFrame, present: DataFrame) -> DataFrame:
    """Lines whose rating was added, removed or changed since the file was last synced.

    Only files known to both sides are compared. A missed prompt, a text that is no number and a line that
    one side lacks have no rating.
    """
    def lines(rows: DataFrame, other: DataFrame, side: str) -> DataFrame:
        rating = F.when(~F.col("missed").eqNullSafe(True), to_number(F.col("response_raw")))
        return rows.join(other.select("source_file").distinct(), "source_file", "left_semi").select(
            *LINE, rating.alias(f"{side}_rating"), F.struct("participant_id", "survey_type").alias(f"{side}_line"))

    both = lines(synced, present, "old").unionByName(lines(present, synced, "new"), allowMissingColumns=True)
    merged = both.groupBy(*LINE).agg(*[F.max(c).alias(c) for c in ("old_rating", "new_rating", "old_line", "new_line")])
    old, new, line = F.col("old_rating"), F.col("new_rating"), F.coalesce("new_line", "old_line")
    change = F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    return merged.where(~old.eqNullSafe(new)).select(
        *LINE, line["participant_id"].alias("participant_id"), line["survey_type"].alias("survey_type"), old, new, change.alias("change"))


def misfiled_ids(ratings: DataFrame, notes: DataFrame, master: DataFrame) -> DataFrame:
    """Participant IDs of ratings and notes that differ from the folder their file lies in, and how they differ.

    Rows are counted by file and ID before anything is joined. ``folder_known`` tells whether the folder's
    own ID would find the participant's attributes.
    """
    own, folder = F.col("participant_id"), F.col("folder_id")
    rows = (ratings.select(F.lit("responses").alias("kind"), "source_file", "participant_id")
            .unionByName(notes.select(F.lit("notes").alias("kind"), "source_file", "participant_id")))
    misfiled = (rows.groupBy("kind", "source_file", "participant_id").agg(F.count("*").alias("rows"))
                .withColumn("folder_id", paths.response_participant_folder(F.col("source_file"))).where(~own.eqNullSafe(folder)))
    people = master.select("participant_id").distinct()
    known = (misfiled.join(people.withColumn("own_known", F.lit(True)), "participant_id", "left")
             .join(people.select(F.col("participant_id").alias("folder_id"), F.lit(True).alias("known")), "folder_id", "left"))
    same_number = paths.is_digits(own) & (F.ltrim(own, F.lit("0")) == F.ltrim(folder, F.lit("0")))
    problem = (F.when(F.coalesce(strip(own), F.lit("")) == "", "missing").when(same_number, "zeros")
               .when(F.col("own_known"), "other person").otherwise("unknown"))
    return known.select("kind", "source_file", "participant_id", "folder_id", "rows", problem.alias("problem"),
                        F.coalesce("known", F.lit(False)).alias("folder_known"))
