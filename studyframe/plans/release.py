"""Ratings for publication: no participant IDs, clock times or free text, and nobody who stands out."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyframe.functions import labels, paths
from studyframe.operators import enrich

#: People who share their age bin and recruitment group with fewer people than this, themselves included, are left out.
LEAST_PEOPLE = 5
TRAITS = ["age_bin", "recruit_group"]


def publishable_ratings(ratings: DataFrame, attributes: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Ratings of participants who are not excluded, under codes that cannot be traced back to IDs.

    A code is a hash of the ID under a secret key drawn for this call and kept nowhere, so trying all IDs
    reveals nothing, while a repeated task still gives each person the same code. The key is part of the
    query's plan: do not publish plans or event logs with the result.
    """
    folder = paths.folder_number(paths.response_participant_folder(F.col("source_file")))
    rows = (ratings.where("participant_id is not null").withColumn("pid", folder)
            .join(enrich.excluded_pids(exclusions), "pid", "left_anti"))
    people = (rows.select("participant_id").distinct().join(attributes, "participant_id", "left")
              .select("participant_id", labels.age_bin(F.col("age")).alias("age_bin"), "recruit_group"))
    common = people.groupBy(*TRAITS).agg(F.count("*").alias("people")).where(F.col("people") >= LEAST_PEOPLE).select(*TRAITS)
    code = F.sha2(F.concat(F.lit(secrets.token_hex(32)), F.sha2("participant_id", 256)), 256)
    kept = enrich.join_null_safe(people, common, TRAITS, "left_semi").withColumn("person", code)
    return rows.drop("recruit_group").join(kept, "participant_id").select(
        "person", *TRAITS, "device_type", "session_type", "study_day", "daily_session", "survey_type", "time_minutes", "response")
