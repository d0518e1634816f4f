"""Languages that few documents have."""

from __future__ import annotations

from pyspark.sql import functions as F

from studyframe.llm import byte_language


def test_rare_languages_are_learned(spark, monkeypatch):
    monkeypatch.setattr(byte_language, "DOCUMENTS", 400)
    # Made-up texts; 30 of 100,000 documents are in the third language.
    docs = spark.range(100_000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3333 == 5, "fi").when(
        F.col("id") % 2 == 0, "de").otherwise("en").alias("lang"))
    texts = {"fi": "ja sekä myös että ", "de": "der und nicht ", "en": "the and with "}
    text = F.coalesce(*(F.when(F.col("lang") == lang, F.lit(words * 9)) for lang, words in texts.items()))
    docs = docs.withColumn("text", text)
    model = byte_language.fit(docs)
    assert model[0] == ["de", "en", "fi"]
    got = byte_language.identify(docs.where("doc_id < 10"), model).collect()
    assert all(r.lang_pred == r.lang for r in got) and "fi" in {r.lang for r in got}
