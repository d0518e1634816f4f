"""Quality rules with many trusted documents."""

from __future__ import annotations

from pyspark.sql import functions as F

from studyframe.llm import importance


def test_every_trusted_document_counts(spark):
    docs = spark.range(10_500).select(F.col("id").alias("doc_id"), F.concat(F.lit("word"), "id").alias("text"))
    got = importance.with_quality(docs, docs.select("doc_id"))
    assert got.where("log_ratio != 0").count() == 0  # all are trusted, so trusted texts are like the corpus
