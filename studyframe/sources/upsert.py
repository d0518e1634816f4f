"""A Parquet table upserted by file: the rows of each changed file replace that file's rows.

Nothing written is ever changed. An upsert appends the new rows as a run of their own, lists the
files they replace in the table's manifest, and last adds the run to the list of commits, in one
small file. Readers take each file's rows from its latest committed run, so a run that fails at any
step leaves the table as it was, and running again gives the right table. An upsert writes only the
changed files' rows, whatever the table's size. One writer at a time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RUN = "upsert_run"
FIRST_RUN = "run-first"


def create(df: DataFrame, table: str, key: str) -> None:
    """Write a new file-keyed table."""
    spark = df.sparkSession
    df.withColumn(RUN, F.lit(FIRST_RUN)).write.mode("errorifexists").partitionBy(RUN).parquet(table)
    keys = df.select(key).schema.simpleString()[len("struct<"):-1]
    spark.createDataFrame([], f"{keys}, run string").write.parquet(f"{table}_manifest")
    spark.createDataFrame([], "run string, version long").write.parquet(f"{table}_commits")


def read(spark: SparkSession, table: str) -> DataFrame:
    """The table's current rows."""
    manifest = spark.read.parquet(f"{table}_manifest")
    key = manifest.columns[0]
    latest = (manifest.join(spark.read.parquet(f"{table}_commits"), "run").groupBy(F.col(key).alias("__key"))
              .agg(F.max_by("run", "version").alias("__latest")))
    rows = spark.read.parquet(table)
    return (rows.join(latest, F.col(key) == F.col("__key"), "left")
            .where(F.col(RUN) == F.coalesce("__latest", F.lit(FIRST_RUN))).drop(RUN, "__key", "__latest"))


def commit(spark: SparkSession, table: str, run: str) -> None:
    """Make a run's rows and manifest entries count, as the latest."""
    latest = spark.read.parquet(f"{table}_commits").agg(F.coalesce(F.max("version"), F.lit(0)).alias("version"))
    latest.select(F.lit(run).alias("run"), (F.col("version") + 1).alias("version")).write.mode("append").parquet(f"{table}_commits")


def upsert(spark: SparkSession, table: str, changed_keys: DataFrame, rows: DataFrame, key: str) -> bool:
    """Replace the rows of the files in ``changed_keys`` (one ``key`` column) with ``rows``.

    ``rows`` holds rows of changed files only. Returns False, writing nothing, when no file changed.
    """
    changed = changed_keys.select(key).distinct()
    if changed.isEmpty():
        return False
    run = f"run-{uuid.uuid4().hex}"
    rows.withColumn(RUN, F.lit(run)).write.mode("append").partitionBy(RUN).parquet(table)
    changed.withColumn("run", F.lit(run)).write.mode("append").parquet(f"{table}_manifest")
    commit(spark, table, run)
    return True
