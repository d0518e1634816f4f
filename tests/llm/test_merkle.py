"""Merkle proofs against a tree built in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from studyframe.llm import merkle


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root, and each leaf's siblings from the lowest level up."""
    under, proofs = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        for k, own in enumerate(under):
            if (k ^ 1) < len(nodes):
                for i in own:
                    proofs[i].append(nodes[k ^ 1])
        nodes = [digest(*nodes[k:k + 2]) for k in range(0, len(nodes), 2)]
        under = [sum(under[k:k + 2], []) for k in range(0, len(under), 2)]
    return nodes[0], proofs


@pytest.mark.parametrize("levels", [1, 2, 8])
def test_proofs_match_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    sizes = {None: 1, "": 2, "de": 5, "en": 37, "Fr": 8, "é": 3}
    rows = [(lang, i if i else None, digest(f"{lang}{i // 2}")) for lang, n in sizes.items() for i in range(n)]
    groups = {lang: sorted((r for r in rows if r[0] == lang), key=lambda r: (r[1] is not None, r[1] or 0, r[2])) for lang in sizes}
    order = sorted(sizes, key=lambda lang: (lang is not None, (lang or "").encode()))
    inner = {lang: tree([r[2] for r in groups[lang]]) for lang in order}
    root, outer = tree([inner[lang][0] for lang in order])
    want = sorted((str(lang), str(r[1]), r[2], inner[lang][0], root, digest(*inner[lang][1][i], *outer[k]), True)
                  for k, lang in enumerate(order) for i, r in enumerate(groups[lang]))
    # extra columns bear names that the operator uses itself
    records = spark.createDataFrame([(*r, "x", "y", 3) for r in rows], "lang string, doc_id long, leaf string, position string, group string, size int")
    got = merkle.with_proofs(records).select("lang", "doc_id", "leaf", "subroot", "root", merkle.proof_digest("proof"),
                                             merkle.folded("leaf", "proof") == F.col("root"), "position", "group", "size").collect()
    assert sorted((str(r[0]), str(r[1]), *r[2:7]) for r in got) == want
    assert {tuple(r[7:]) for r in got} == {("x", "y", 3)}


def test_changed_records_and_empty_tables(spark):
    records = spark.range(20).select(F.col("id").alias("doc_id"), F.lit("en").alias("lang"), F.sha2(F.col("id").cast("string"), 256).alias("leaf"))
    changed = F.when(F.col("doc_id") == 3, F.sha2(F.lit("other"), 256)).otherwise(F.col("leaf"))
    bad = merkle.with_proofs(records).where(merkle.folded(changed, "proof") != F.col("root")).collect()
    assert [r.doc_id for r in bad] == [3]
    assert merkle.with_proofs(records.limit(0)).count() == 0


def test_record_digest_tells_null_from_text(spark):
    got = spark.createDataFrame([(1, None, "é"), (1, "-", "é"), (1, "", "é")], "a long, b string, c string").select(merkle.record_digest("a", "b", "c"))
    assert [r[0] for r in got.collect()] == [digest("1:1-2:é"), digest("1:11:-2:é"), digest("1:10:2:é")]
