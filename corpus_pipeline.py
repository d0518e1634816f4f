"""Prepare the ``documents`` of a data folder for training: filter, deduplicate, decontaminate and encode them.

Each stage takes the documents that the one before kept, as written to Parquet and read again, so a
stage that fails can be repeated alone and no stage repeats another's work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyframe.llm import batches, byte_language, containment, jobs, minmax_dedup
from studyframe.sources.tables import new_output_dir, read_table, write_parquet

#: A document goes if it is toxic at least this likely.
TOXIC = 0.5
#: A document goes if no language is at least this likely over its bytes; texts in two languages stay.
LEAST_LANGUAGE = 0.35


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without toxic language; empty texts stay."""
    batches.keep_small(spark)
    return jobs.score_toxicity(spark, docs, sf_dir).where(F.col("score") < TOXIC).select(*docs.columns)


def drop_unknown_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a known language: those with letters that the language model can place."""
    batches.keep_small(spark)
    model = byte_language.fit(docs)
    return byte_language.identify(docs, model).where(F.col("score") >= LEAST_LANGUAGE).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, by runs of five words."""
    batches.keep_small(spark)
    return minmax_dedup.keep_one_of_each(docs).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    batches.keep_small(spark)
    return containment.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark")).select(*docs.columns)


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents' token counts, with digests of their ids and of the decoded texts."""
    batches.keep_small(spark)
    return jobs.encoded_documents(spark, docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("language", drop_unknown_language),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("byte_bpe", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_parquet(stage(spark, docs, sf_dir), new_output_dir(spark, name))
    return docs
