"""The unlabelled sample where texts are copied often."""

from __future__ import annotations

from studyframe.llm import positive_unlabelled


def test_copies_take_one_place_in_the_sample(spark, monkeypatch):
    monkeypatch.setattr(positive_unlabelled, "UNLABELLED", 20)
    monkeypatch.setattr(positive_unlabelled, "fit", lambda good, mixed: len(mixed))
    docs = spark.createDataFrame([(i, f"Text number {i % 40}.") for i in range(1200)], "id long, text string")
    assert positive_unlabelled.learn(docs.limit(5), docs) == 20
