"""Very short items in documents."""

from __future__ import annotations

from studyframe.llm import containment


def test_items_of_one_or_two_shingles_are_always_found(spark):
    items = [(i, " ".join(f"w{i}x{k}" for k in range(5 + i % 2))) for i in range(400)]
    docs = [(i, text + " " + " ".join(f"d{i}x{k}" for k in range(40))) for i, text in items]
    got = containment.contamination(spark.createDataFrame(docs, "doc_id long, text string"),
                                    spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(i, i) for i in range(400)]
