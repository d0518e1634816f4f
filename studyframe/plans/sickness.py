"""What sickness ratings foretell and look like: risk after five minutes, typical courses, and the words of notes."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyframe import config
from studyframe.sources.tables import new_output_dir, write_parquet

RUN = ["source_file", "participant_id"]
#: A run's risk is told from its ratings before this minute.
EARLY_MINUTES = 5
#: Last digits of the participants whose runs the risk model never learns from.
HELD_OUT_DIGITS = ("3", "7")
_ATTRIBUTES = ["age", "intake_score", "recruit_group"]
_RATED = ["early_mean", "early_peak", "early_last"]

#: The quarters of a run's first twenty minutes whose means make its course.
COURSE = {f"m{start}": start for start in (0, 5, 10, 15)}
COURSE_TYPES = 4
#: k-means finds a local best from each start, so the best of several starts is taken.
STARTS = 8

#: A letter with all letters and combining marks directly after it.
WORD = r"(\p{L}[\p{L}\p{M}]*)"


def _misc_runs(ratings: DataFrame) -> DataFrame:
    return ratings.where((F.col("survey_type") == config.MISC_SURVEY) & F.col("participant_id").isNotNull()
                         & F.col("time_minutes").isNotNull())


def early_runs(ratings: DataFrame, threshold: float = config.OUTCOME_THRESHOLD) -> DataFrame:
    """Runs that are still well after the first minutes, what was rated until then, and whether sickness follows."""
    early = F.col("time_minutes") < EARLY_MINUTES
    before, after = F.when(early, F.col("response")), F.when(~early, F.col("response"))
    latest = F.max(F.when(early, F.struct("time_minutes", "response")))
    runs = _misc_runs(ratings).groupBy(*RUN).agg(
        F.avg(before).alias("early_mean"), F.max(before).alias("early_peak"), latest["response"].alias("early_last"),
        (F.max(after) >= threshold).alias("sick_later"))
    return runs.where((F.col("early_peak") < threshold) & F.col("sick_later").isNotNull())


def early_risk(ratings: DataFrame, attributes: DataFrame) -> DataFrame:
    """Risk of later sickness for the runs of held-out participants, learned from everyone else's runs.

    A logistic regression on the first minutes' ratings and the participant's attributes; an unknown
    attribute has a weight of its own. Without runs to learn from the risk is NULL; if these all ended
    alike, it is their share of sick ones.
    """
    spark = ratings.sparkSession
    unknown = [F.col(a).isNull().alias(f"{a}_unknown") for a in _ATTRIBUTES]
    runs = early_runs(ratings).join(attributes.select("participant_id", *_ATTRIBUTES, *unknown), "participant_id", "left")
    inputs = [*_RATED, *_ATTRIBUTES, *[f"{a}_unknown" for a in _ATTRIBUTES]]
    hasher = FeatureHasher(inputCols=inputs, outputCol="features", numFeatures=4096)
    runs = write_parquet(runs.withColumn("held_out", F.substring("participant_id", -1, 1).isin(*HELD_OUT_DIGITS))
                         .withColumn("label", F.col("sick_later").cast("double")), new_output_dir(spark, "early-runs"))
    known, wanted = runs.where("not held_out"), runs.where("held_out")
    share = known.agg(F.avg("label")).first()[0]
    if share is None or share in (0.0, 1.0):
        return wanted.select(*RUN, "sick_later", F.lit(share).cast("double").alias("risk"))
    model = LogisticRegression(regParam=0.001).fit(hasher.transform(known))
    return model.transform(hasher.transform(wanted)).select(*RUN, "sick_later", vector_to_array("probability")[1].alias("risk"))


def course_types(ratings: DataFrame) -> DataFrame:
    """Every run's course over its first twenty minutes and which of four typical courses it follows.

    Types are k-means clusters, numbered by rising average. Equal courses count as one weighted point, so
    copied files change no run's type. With fewer different courses than types, each one is a type.
    """
    spark = ratings.sparkSession
    names, minute = list(COURSE), F.col("time_minutes")
    means = [F.avg(F.when((minute >= start) & (minute < start + 5), F.col("response"))).alias(name) for name, start in COURSE.items()]
    runs = write_parquet(_misc_runs(ratings).groupBy(*RUN).agg(*means).dropna(subset=names), new_output_dir(spark, "courses"))
    courses = runs.groupBy(*names).agg(F.count("*").cast("double").alias("runs"))
    few = courses.select(*names).limit(COURSE_TYPES).collect()
    if len(few) < COURSE_TYPES:
        centres = [list(row) for row in few]
    else:
        # Every task of every step reports to the driver, so there is one part per core, however large the input.
        points = VectorAssembler(inputCols=names, outputCol="features").transform(courses)
        points = points.coalesce(max(1, spark.sparkContext.defaultParallelism)).persist()
        models = [KMeans(k=COURSE_TYPES, seed=seed, maxIter=200, tol=1e-6, weightCol="runs").fit(points) for seed in range(STARTS)]
        best = min(models, key=lambda model: model.summary.trainingCost)
        centres = [[float(x) for x in centre] for centre in best.clusterCenters()]
        points.unpersist()
    if not centres:
        return runs.select(*RUN, *names, F.lit(None).cast("int").alias("type"), F.lit(None).cast("double").alias("distance"))

    def distance(centre: list[float]) -> F.Column:
        return F.sqrt(sum((F.col(name) - F.lit(x)) ** 2 for name, x in zip(names, centre)))

    centres.sort(key=lambda centre: (math.fsum(centre), centre))
    nearest = F.array_min(F.array(*[F.struct(distance(c).alias("distance"), F.lit(i + 1).alias("type")) for i, c in enumerate(centres)]))
    return runs.withColumn("nearest", nearest).select(*RUN, *names, "nearest.type", "nearest.distance")


def note_words(rated_notes: DataFrame, threshold: float = config.OUTCOME_THRESHOLD) -> DataFrame:
    """Every word of the notes, with how much likelier a note holds it when the participant feels sick.

    Notes without a rating do not count. A half is added to every count, so words of only one kind of note
    have finite log odds.
    """
    notes = rated_notes.where("rating is not null").select("note", (F.col("rating") >= threshold).alias("sick"))
    totals = notes.agg(F.struct(F.count_if("sick").alias("sick"), F.count_if(~F.col("sick")).alias("well")).alias("totals")).scalar()
    words = F.array_distinct(F.transform(F.regexp_extract_all("note", F.lit(WORD), 1), F.lower))
    counts = (notes.select("sick", F.explode(words).alias("word")).groupBy("word")
              .agg(F.count_if("sick").alias("sick_notes"), F.count_if(~F.col("sick")).alias("well_notes")).withColumn("totals", totals))

    def log_odds(kind: str) -> F.Column:
        holding = F.col(f"{kind}_notes")
        return F.log((holding + 0.5) / (F.col(f"totals.{kind}") - holding + 0.5))

    return counts.select("word", "sick_notes", "well_notes", (log_odds("sick") - log_odds("well")).alias("log_odds"))
