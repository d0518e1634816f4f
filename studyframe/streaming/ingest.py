"""Incremental ingestion of newly arrived CSV files into Parquet tables.

Each run lists the upload folder and appends the files that are new to ``<table>_arrivals``. A stream
over these lists picks up each file once; its checkpoint records which lists were taken, so a
stopped job resumes without loss or repeats. Each micro-batch holds the paths of whole files, so the header
binding of the batch reader applies unchanged inside ``foreachBatch``. Batch ``N`` is written to ``<table>/batch_id=N`` and then listed as complete
(:mod:`studyframe.streaming.commits`). A batch replayed after a failure is written anew if it was
not listed yet, and left alone if it was, so what others have read of it stays true. A table and its
checkpoint belong together: a new checkpoint needs a new table. Runs use
``availableNow``: take everything that has arrived, then stop.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from studyframe import config
from studyframe.functions import paths
from studyframe.operators.enrich import excluded_pids
from studyframe.sources import schemas
from studyframe.sources.csv_files import CSV_FILES, bind_files
from studyframe.sources.listing import list_files
from studyframe.streaming import commits

# A list that waits long for its turn is still new: the stream's age limit is set far out.
MAX_FILE_AGE = "36500d"


def without_excluded(rows: DataFrame, folder: Column, exclusions: DataFrame) -> DataFrame:
    """Drop rows whose participant folder number is a PID marked excluded."""
    pid = paths.folder_number(folder)
    tagged = rows.withColumn("__pid", pid)
    excluded = excluded_pids(exclusions).withColumnRenamed("pid", "__pid")
    return tagged.join(excluded, "__pid", "left_anti").drop("__pid")


def list_arrivals(spark: SparkSession, source_root: str, arrivals: str, keep: Callable[[Column], Column]) -> None:
    """Append the files that no earlier run has listed to the ``arrivals``; a file that changes later is not new."""
    spark.createDataFrame([], schemas.LISTING).write.mode("ignore").parquet(arrivals)
    known = spark.read.schema(schemas.LISTING).parquet(arrivals).select("rel_path")
    files = list_files(spark, source_root, CSV_FILES, missing_ok=True).where(keep(F.col("rel_path")))
    files.join(known, "rel_path", "left_anti").write.mode("append").parquet(arrivals)


def ingest_new_files(spark: SparkSession, source_root: str, table: str, checkpoint: str,
                     fields: Sequence[tuple[str, str, str]], keep: Callable[[Column], Column],
                     folder: Callable[[Column], Column], exclusions: DataFrame | None = None,
                     required: Sequence[str] = (), columns: Sequence[str] | None = None,
                     prepare: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Take every file that arrived since the last run and append its rows to ``table``.

    Files that cannot be bound to their header are listed with the reason in ``<table>_rejected``.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty() or commits.holds(spark, table, batch_id):
            return
        read = bind_files(batch.where("size_bytes > 0"), source_root, fields, required)
        # A file is taken once, so what keeps its rows out is written down beside the table.
        (read.files.filter("rejected").select("source_file", "rows", "reason").write.mode("overwrite")
         .parquet(f"{table}_rejected/batch_id={batch_id}"))
        rows = read.rows
        if exclusions is not None:
            rows = without_excluded(rows, folder(F.col("source_file")), exclusions)
        if prepare is not None:
            rows = prepare(rows)
        if columns is not None:
            rows = rows.select(*columns)
        rows.write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")
        commits.add(spark, table, batch_id)

    commits.start(spark, table)
    list_arrivals(spark, source_root, f"{table}_arrivals", keep)
    arrivals = spark.readStream.schema(schemas.LISTING).option("maxFileAge", MAX_FILE_AGE).parquet(f"{table}_arrivals")
    query = (arrivals.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


RAW_RESPONSE_COLUMNS = ("source_file", "line_no", "file_modified", "header", "participant_id", "moderator",
                        "device_type", "session_type", "study_day", "daily_session", "survey_type", "timestamp_raw",
                        "global_s", "target_s", "deviation_s", "response_raw", "focus", "missed")
RAW_NOTE_COLUMNS = ("source_file", "line_no", "file_modified", "participant_id", "timestamp_raw", "global_s", "note")


def ingest_response_files(spark: SparkSession, source_root: str, table: str, checkpoint: str,
                          exclusions: DataFrame | None = None) -> None:
    """Append the rows of new eligible response files, bound by header name, to a raw Parquet table."""
    ingest_new_files(spark, source_root, table, checkpoint, config.RESPONSE_FIELDS, paths.is_response_file,
                     paths.response_participant_folder, exclusions, columns=RAW_RESPONSE_COLUMNS)


def ingest_note_files(spark: SparkSession, source_root: str, table: str, checkpoint: str,
                      exclusions: DataFrame | None = None) -> None:
    """Append the notes of new final note files to a raw notes table; empty or ID-less files give nothing."""
    ingest_new_files(spark, source_root, table, checkpoint, config.NOTE_FIELDS, paths.is_note_file,
                     paths.top_folder, exclusions, required=config.NOTES_REQUIRED, columns=RAW_NOTE_COLUMNS)


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    """The rows ingested so far, without the batch column."""
    return spark.read.parquet(table).drop("batch_id")
