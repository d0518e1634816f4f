"""Live summaries kept up to date as files arrive, each ingested batch counted exactly once.

A summary follows the list of batches that :mod:`studyframe.streaming.ingest` has written whole. Each run
takes the batches listed since the last one, sums up their rows alone and writes these parts to a folder of
its own; the query's checkpoint records which batches were taken. A run that is repeated after a failure writes
the same folder again, and a batch that is replayed is not listed twice, so neither changes a result. Reading
a summary adds its parts up: one row per group and run, whatever the number of ratings. Runs use ``availableNow``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from studyframe import config
from studyframe.operators import enrich, stats
from studyframe.plans import notes, responses
from studyframe.streaming import commits

COURSE_KEYS = ("time_minutes", "device_type")


def _follow(spark: SparkSession, table: str, checkpoint: str, write_parts: Callable[[DataFrame, int], None]) -> None:
    """Hand the rows of newly listed batches to ``write_parts``, with the number of this step."""

    def take(listed: DataFrame, step: int) -> None:
        # One number per batch; each batch stands for all files that arrived between two runs.
        taken = sorted({row["batch_id"] for row in listed.collect()})
        if taken:
            write_parts(spark.read.parquet(*[f"{table}/batch_id={batch}" for batch in taken]), step)

    query = (commits.stream(spark, table).writeStream.foreachBatch(take)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def _write(parts: DataFrame, output: str, step: int) -> None:
    parts.write.mode("overwrite").parquet(f"{output}/step={step}")


def live_time_course(spark: SparkSession, raw_table: str, master: DataFrame, output: str, checkpoint: str,
                     survey: str = config.MISC_SURVEY) -> None:
    """Bring the device time course up to date; read it with :func:`read_live_time_course`.

    Its parts are the moments of each (minute, device) and the distinct participants, not their product.
    Participants are counted before groups with NULL keys are left out.
    """

    def write_parts(raw: DataFrame, step: int) -> None:
        rows = responses.clean_rows(raw, config.DASHBOARD_REQUIRED).filter(F.col("survey_type") == survey)
        rows = enrich.join_locations(rows, enrich.session_locations(master))
        groups = rows.dropna(subset=list(COURSE_KEYS)).groupBy(*COURSE_KEYS).agg(
            F.count("response").alias("n"), F.avg("response").alias("mean"), F.var_pop("response").alias("variance"))
        _write(groups, f"{output}/groups", step)
        _write(rows.select("participant_id").dropna().distinct(), f"{output}/participants", step)

    _follow(spark, raw_table, checkpoint, write_parts)


def read_live_time_course(spark: SparkSession, output: str) -> DataFrame:
    """The live time course: mean, standard error, count and participants per minute and device."""
    parts = spark.read.parquet(f"{output}/groups")
    people = spark.read.parquet(f"{output}/participants").select("participant_id").distinct()
    n, group = F.col("n"), Window.partitionBy(*COURSE_KEYS)
    parts = parts.withColumn("whole", F.sum(n * F.col("mean")).over(group) / F.sum(n).over(group))
    squares = F.sum(n * (F.col("variance") + F.pow(F.col("mean") - F.col("whole"), F.lit(2))))
    merged = parts.groupBy(*COURSE_KEYS).agg(F.first("whole").alias("mean"), F.sum(n).alias("n"), squares.alias("squares"))
    sem = F.when(n > 1, F.sqrt(F.col("squares") / (n - 1) / n))
    return merged.select(*COURSE_KEYS, "mean", sem.alias("sem"), n.cast("bigint").alias("n"),
                         stats.participant_count(people).cast("bigint").alias("participants"))


def live_outcome_flags(spark: SparkSession, raw_table: str, output: str, checkpoint: str) -> None:
    """Bring each participant's peak misc rating up to date; read it with :func:`read_live_outcome_flags`."""

    def write_parts(raw: DataFrame, step: int) -> None:
        rows = responses.clean_rows(raw, config.COHORT_REQUIRED)
        rows = rows.filter((F.col("survey_type") == config.MISC_SURVEY) & F.col("participant_id").isNotNull())
        _write(rows.groupBy("participant_id").agg(F.max("response").alias("peak_response")), output, step)

    _follow(spark, raw_table, checkpoint, write_parts)


def read_live_outcome_flags(spark: SparkSession, output: str, threshold: float = config.OUTCOME_THRESHOLD) -> DataFrame:
    """Peak rating and sickness flag per participant; a later, higher rating only raises the peak."""
    peaks = spark.read.parquet(output).groupBy("participant_id").agg(F.max("peak_response").alias("peak_response"))
    return peaks.withColumn("outcome", F.when(F.col("peak_response") >= threshold, F.lit("Yes")).otherwise(F.lit("No")))


def live_notes_summary(spark: SparkSession, raw_notes: str, output: str, checkpoint: str) -> None:
    """Bring the note counts of all sessions up to date; read them with :func:`read_live_notes_summary`."""
    _follow(spark, raw_notes, checkpoint,
            lambda raw, step: _write(notes.session_summary(notes.prepare_notes(raw)), output, step))


def read_live_notes_summary(spark: SparkSession, output: str) -> DataFrame:
    """Note count and first and last minute of every session, over the notes ingested so far."""
    return spark.read.parquet(output).groupBy(*notes.SESSION).agg(
        F.sum("notes").alias("notes"), F.min("first_minute").alias("first_minute"), F.max("last_minute").alias("last_minute"))
