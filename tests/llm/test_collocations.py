"""Phrase mining against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from studyframe.llm import collocations

DOCS = "doc_id long, text string, lang string, phrase string, f string, lang_key string"


def plain(rows, least, most=2000):
    times, total = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            found = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(found)
            for m in range(1, 6):
                times[lang or "und"].update(tuple(found[i:i + m]) for i in range(len(found) - m + 1))
    out = []
    for lang, f in times.items():
        candidates = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inside = {p[i:i + m] for p, a in candidates.items() for m in range(2, len(p)) for i in range(len(p) - m + 1) if a >= f[p[i:i + m]]}
        best = []
        for p, a in candidates.items():
            if p not in inside:
                score, k = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        out += [(lang, i + 1, p.decode(), -a, left, right, total[lang], -score) for i, (score, a, p, left, right) in enumerate(sorted(best)[:most])]
    return sorted(out)


def made_up_rows():
    """Made-up texts of few words, so that many phrases are frequent, with nulls, odd white space and repeated rows."""
    rng, rows = random.Random(3), [(0, None, "en"), (1, "", None), (2, " \t, ;\n", "en")]
    for i in range(3, 260):
        found = [rng.choice(["the", "The", "é", "of", "a-b", "x", "y", "zz"]) for _ in range(rng.randrange(40))]
        text = "".join(w + rng.choice([" ", " ", " ", "\t ", ", ", "\n", "\xa0"]) for w in found)
        rows.append((i, text + rng.choice(["", "once upon a time"]), rng.choice(["en", "de", None])))
    return rows + rows[-3:]


def test_phrases_match_a_plain_count(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], DOCS)
    got = collocations.collocations(docs, least=12, most=50)
    assert sorted(tuple(r) for r in got.collect()) == plain([r[1:] for r in rows], 12, 50)


def test_frequent_phrases_that_the_sample_misses_are_found(spark, monkeypatch):
    monkeypatch.setattr(collocations, "PROPOSED", 12)  # far more than a sample of an eighth has of most phrases
    rows = made_up_rows()
    docs = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], DOCS)
    assert sorted(tuple(r) for r in collocations.collocations(docs, least=12).collect()) == plain([r[1:] for r in rows], 12)


def test_large_counts_and_empty_tables(spark):
    docs = spark.createDataFrame([], DOCS)
    assert collocations.collocations(docs).count() == 0
    docs = spark.range(3).select(F.col("id").alias("doc_id"), F.repeat(F.lit("a b c d e f, "), 20_000).alias("text"), F.lit("en").alias("lang"))
    got = collocations.collocations(docs).select("phrase", "a", "l", "r", "n", "score").collect()
    assert [tuple(r) for r in got] == [(p, 60_000, 60_000, 60_000, 360_000, 6000) for p in ("a b c d e", "b c d e f")]
