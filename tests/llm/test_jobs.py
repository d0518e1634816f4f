"""All corpus jobs and the pipeline on small made-up tables with nulls, copies, repeated rows and clashing columns."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from studyframe.llm import jobs

#: Extra columns that bear names which the operators use themselves.
CLASHES = ["key", "__key", "__id", "__text", "id", "group", "position", "row", "size", "rank", "words", "lang_key", "text_key", "slot", "score", "label"]
EXTRA = ", ".join(f"`{name}` string" for name in CLASHES)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng, root = random.Random(1), str(tmp_path_factory.mktemp("corpus"))
    vocabulary = {lang: ["".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(300)] for lang, letters in (("en", "aehorst"), ("de", "bdgiuwz"))}

    def text(lang, n=60):
        return " ".join(rng.choices(vocabulary[lang], k=n)) + "."

    docs = [(i, text(lang := rng.choice(["en", "de"])), lang, f"src{i % 3}", 9) for i in range(120)]
    docs += [(200, docs[3][1], "en", None, None), (201, None, None, None, 0), (202, "", "en", "src0", 0), docs[5], docs[5]]
    item = text("en", 30)
    docs.append((203, f"{text('en')} {item} {text('en')}", "en", "src1", 3))
    extra = ["x"] * len(CLASHES)
    spark.createDataFrame([(*d, *extra) for d in docs], f"doc_id long, text string, lang string, source string, n_chars long, {EXTRA}").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 > 0), 0, "x") for i in range(100)] + [(None, 1, None, "x")], "doc_id long, quality int, toxic int, id string").write.parquet(f"{root}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


@pytest.mark.parametrize("job", [jobs.toxicity_scores, jobs.near_duplicate_groups, jobs.quality_scores, jobs.quality_rules, jobs.languages,
                                 jobs.record_proofs, jobs.source_mix])
def test_jobs_return_every_row(spark, folder, job):
    assert job(spark, folder).count() == 126


def test_pipeline_drops_what_each_stage_rejects(spark, folder):
    kept = [r.doc_id for r in corpus_pipeline.run(spark, folder).collect()]
    assert len(kept) == len(set(kept))
    # gone are a copy, texts without letters, and one with a benchmark item
    assert set(kept) == set(range(120))
