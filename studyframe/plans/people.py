"""Comparisons within people: each participant is set against themselves before anything is averaged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyframe import config
from studyframe.functions import labels
from studyframe.operators import clean


def device_comparison(cohort: DataFrame) -> DataFrame:
    """For every two devices: how the same people rate their sickness on each.

    Each participant's ratings on a device are averaged first, so everyone who used both counts once.
    """
    own = (clean.filter_survey(cohort, config.MISC_SURVEY).dropna(subset=["participant_id", "device_type"])
           .groupBy("participant_id", "device_type").agg(F.avg("response").alias("mean")))
    # a participant has one mean per device, so the pairs are made within one short list
    means = own.groupBy("participant_id").agg(F.sort_array(F.collect_list(F.struct("device_type", "mean"))).alias("means"))
    pairs = (means.select("means", F.posexplode("means").alias("at", "a"))
             .select("a", F.explode(F.slice("means", F.col("at") + 2, F.size("means"))).alias("b")))
    difference = F.col("a.mean") - F.col("b.mean")
    return pairs.groupBy(F.col("a.device_type").alias("device_a"), F.col("b.device_type").alias("device_b")).agg(
        F.count("*").alias("participants"), F.avg("a.mean").alias("mean_a"), F.avg("b.mean").alias("mean_b"),
        F.avg(difference).alias("mean_difference"), (F.stddev_samp(difference) / F.sqrt(F.count("*"))).alias("sem"))


def habituation(cohort: DataFrame) -> DataFrame:
    """Per recruitment group: the mean trend of its participants' sickness over the study's sessions.

    A participant's trend is the least-squares slope of their session means; it needs two sessions.
    """
    place = labels.level_position(labels.day_session_label(F.col("study_day"), F.col("daily_session")), config.DAY_SESSION_ORDER)
    rows = clean.exclude_ceiling(clean.filter_survey(cohort, config.MISC_SURVEY)).withColumn("place", place)
    means = (rows.dropna(subset=["participant_id", "recruit_group", "place"])
             .groupBy("recruit_group", "participant_id", "place").agg(F.avg("response").alias("mean")))
    slopes = means.groupBy("recruit_group", "participant_id").agg(F.regr_slope("mean", "place").alias("slope")).dropna(subset=["slope"])
    return slopes.groupBy("recruit_group").agg(
        F.count("*").alias("participants"), F.avg("slope").alias("mean_slope"), (F.stddev_samp("slope") / F.sqrt(F.count("*"))).alias("sem"))
