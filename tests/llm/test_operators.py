"""Corpus operators on small made-up tables with odd rows, against brute force, round trips and expected texts."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from studyframe.llm import (bpe_tree, byte_language, containment, importance, minmax_dedup, positive_unlabelled, site_tree, token_counts,
                            toxicity, warc)
from studyframe.sources.tables import new_output_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, bands string, score string"


def made_up_text(rng, n):
    return " ".join(rng.choice("abcdefghij") * rng.randint(1, 2) + rng.choice("klmnop") for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: nulls, empty and very long texts, copies, near copies, repeated rows and ids."""
    rng = random.Random(5)
    base = made_up_text(rng, 120).split()
    out = [(0, None), (1, ""), (2, " \n\t "), (3, "One"), (4, "one"), (5, "a b"), (None, "no id here at all"), (7, made_up_text(rng, 30_000))]
    for i in range(10, 40):
        copy = [w if rng.random() > 0.01 * (i % 8) else f"new{rng.random()}" for w in base]
        out.append((i, " ".join(copy)))
    return [(*r, "x", "y") for r in out + [(10, out[8][1]), (12, "another text under a used id"), (5, "a b")]]


def shingles(text, n):
    words = WORD.findall((text or "").lower())
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


@pytest.mark.parametrize("n", [2, 5])
def test_near_duplicates_match_brute_force(spark, rows, n):
    sets = [shingles(r[1], n) for r in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    ids = {g: min((r[0] for r, h in zip(rows, group) if h == g and r[0] is not None), default=None) for g in group}
    got = minmax_dedup.near_duplicates(spark.createDataFrame(rows, DOCS), n).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in got) == sorted(
        (str(r[0]), len(s), str(ids[g])) for r, s, g in zip(rows, sets, group))


def test_one_of_each_stays_and_empty_tables_work(spark, rows):
    docs = spark.createDataFrame(rows, DOCS)
    kept = minmax_dedup.keep_one_of_each(docs)
    assert kept.columns == docs.columns
    assert {0, 1, 2, 3, 5, 7, 10}.issubset({r.doc_id for r in kept.collect()}) and kept.where("doc_id = 10").count() == 1
    none = docs.limit(0)
    assert minmax_dedup.near_duplicates(none).count() == 0
    assert containment.contamination(none, none.withColumnRenamed("doc_id", "item_id")).count() == 0


def test_contained_items_match_brute_force(spark, rows):
    rng = random.Random(9)
    long = rows[7][1].split()
    items = [(1, " ".join(long[20_000:20_040])), (2, " ".join(long[5:17])), (3, None), (4, "one"), (5, made_up_text(rng, 50)), (6, "")]
    want = {(r[0], i) for r in rows for i, t in items if shingles(t, 5) and
            100 * len(shingles(t, 5) & shingles(r[1], 5)) >= 80 * len(shingles(t, 5))}
    docs = spark.createDataFrame(rows, DOCS)
    table = spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in containment.contamination(docs, table).collect()} == want
    assert 7 not in {r.doc_id for r in containment.drop_contaminated(docs, table).collect()}


def test_quality_rules_count_as_stated(spark, rows):
    docs = spark.createDataFrame(rows + [(50, "a b c d e f g h\nx $$\nx $$\na b c d e f g h", "", "")], DOCS)
    got = {r.text: r for r in importance.with_quality(docs, docs.where("doc_id > 9").select("doc_id")).collect()}
    for text, row in got.items():
        words = WORD.findall(text or "")
        windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
        seen = {w: windows.count(w) for w in set(windows)} if len(windows) < 1000 else {}
        covered = {j for i, w in enumerate(windows) if seen.get(w, 1) > 1 for j in range(i, i + 8)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
    assert got["a b c d e f g h\nx $$\nx $$\na b c d e f g h"].n_dup_lines == 2
    assert not got[None].kept and got[None].base_failed


def test_disguised_words_are_restored_and_scored(spark):
    # Made-up texts with mild insults, plain and disguised.
    rng = random.Random(1)
    clean = [made_up_text(rng, 40) for _ in range(200)]
    docs = [(i, t + (" you idiot" if i % 4 == 0 else ""), "", "") for i, t in enumerate(clean)]
    table = spark.createDataFrame(docs, DOCS)
    model = toxicity.count_trigrams(table)
    for word in ("1d10t", "i.d.i.o.t", "idiiiiot", "i d i o t", "IDIOT!!"):
        assert toxicity.plain_word(word, model) == "idiot"
    sample = table.select(F.col("doc_id").alias("id"), "text", (F.col("doc_id") % 4 == 0).cast("int").alias("label"))
    lexicon, rest = toxicity.learn_lexicon(sample, model)
    odd = spark.createDataFrame([(1, None, "", ""), (2, "", "", ""), (3, "an 1d10t", "", ""), (4, "fine", "", "")], DOCS)
    scores = {r.doc_id: r.score for r in toxicity.with_toxicity(odd, model, lexicon, rest).collect()}
    assert scores[3] > 0.9 and max(scores[1], scores[2], scores[4]) < 0.1


def test_disguises_reach_the_score(spark):
    # Made-up texts with mild insults, plain and disguised; "boot" is a word of its own.
    rng = random.Random(3)
    insults = ("moron", "worthless", "idiot", "bot")
    docs = [(i, made_up_text(rng, 40) + (f" you {insults[i // 4 % 4]} there" if i % 4 == 0 else " a boot there"), "", "") for i in range(400)]
    table = spark.createDataFrame(docs, DOCS)
    model = toxicity.count_trigrams(table)
    sample = table.select(F.col("doc_id").alias("id"), "text", (F.col("doc_id") % 4 == 0).cast("int").alias("label"))
    lexicon, rest = toxicity.learn_lexicon(sample, model)
    toxic = ["a moroon", "a mmoronn", "worthle$$", "so worthle$$!", "a m o r o n", "u r a m o r o n", "i d i o t.", "an 'i d i o t', he", "a bot"]
    clean = ["a boot", "fine!", "a b c d e", "so $$ (fine)", "!!"]
    odd = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(toxic + clean)], DOCS)
    scores = {r.text: r.score for r in toxicity.with_toxicity(odd, model, lexicon, rest).collect()}
    assert [t for t in toxic if scores[t] < 0.8] == [] and [t for t in clean if scores[t] > 0.2] == []


def test_language_gradients_and_prediction(spark):
    rng = np.random.default_rng(0)
    weights = {k: v.astype(np.float64) for k, v in byte_language.start(2).items()}
    codes, labels = rng.integers(97, 103, (6, 4)), np.array([0, 1, 0, 1])
    _, found = byte_language.gradients(codes, labels, weights)
    for name, at in (("ahead_state", (1, 2)), ("back_in", (codes[2, 1], 5)), ("back_out", (3, 1))):
        step = {k: v.copy() for k, v in weights.items()}
        step[name][at] += 1e-2
        up = byte_language.gradients(codes, labels, step)[0]
        step[name][at] -= 2e-2
        assert found[name][at] == pytest.approx((up - byte_language.gradients(codes, labels, step)[0]) / 2e-2, abs=2e-3)
    known = [(i, ("der und nicht " if i % 2 else "the and with ") * 9, "de" if i % 2 else "en") for i in range(60)]
    model = byte_language.fit(spark.createDataFrame(known, "doc_id long, text string, lang string"))
    odd = spark.createDataFrame([(1, "und der nicht"), (2, "with the and"), (3, None), (4, "12 34"), (5, "")], "doc_id long, text string")
    assert [r.lang_pred for r in byte_language.identify(odd, model).orderBy("doc_id").collect()] == ["de", "en", "und", "und", "und"]


def test_positive_unlabelled_learning_finds_bad_texts_and_the_prior():
    rng = np.random.default_rng(2)
    good, bad = (rng.normal(m, 1, (3000, positive_unlabelled.FEATURES)) for m in (0, 2))
    model = positive_unlabelled.fit(good[:1500], np.concatenate([good[1500:], bad[:500]]))
    assert model["prior"] == pytest.approx(0.75, abs=0.1)
    assert (positive_unlabelled.probabilities(good, model) >= 0.3).mean() > 0.97
    assert (positive_unlabelled.probabilities(bad, model) >= 0.3).mean() < 0.05


def test_main_text_leaves_furniture_out(spark):
    # Made-up pages of one host; the notice has no telling name, but reads the same on each page.
    def page(i):
        return (f"<html><head><title>t</title></head><body><nav><a href=/>Home {i}</a></nav><div><p>Open from nine to five.</p></div>"
                f"<div id=x><h1>Title  {i}</h1><p>Body &amp; text<br>of {i}<p>More</div><div class='comments'>Nice {i}</div>"
                f"<script>var a='<p>';</script><footer>&copy; {i}</footer></body></html>")
    pages = [(i, "http://a.example/" + str(i), page(i)) for i in range(20)] + [(90, None, None), (91, "x", ""), (92, "y", "a <b")]
    got = {r.page_id: r.text for r in site_tree.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got[3] == "Title 3\n\nBody & text of 3\n\nMore"
    assert got[90] == got[91] == "" and got[92] == "a"


@pytest.mark.parametrize("page", [
    "<main class='has-sidebar'><p>Text</main>", "<div id=page class='no-comments'><p>Open<article><p>Text</article></div>",
    "<article class='post category-social'><p>Text</article>", "<div id=main class=with-sidebar><p>Text</div>",
    "<div class=sidebar><p>More<aside><article>Other</article></aside></div><article><div class=share>Send</div><p>Text</article>"])
def test_names_never_hide_an_article(page):
    assert [text for text, _ in site_tree.shown_text(f"<body>{page}</body>")[1]] == ["Text"]


def test_archives_round_trip(spark):
    html = [(1, "u", "<p>a</p>"), (2, "v", "<p>a</p>"), (3, None, None), (4, "w", ""), (5, "x\r\ny", "é\r\n\r\nWARC/1.1\r\n\r\n" * 500)]
    whole, split = new_output_dir(spark, "whole"), new_output_dir(spark, "split")
    warc.write_archives(spark.createDataFrame(html, "page_id long, url string, html string"), whole)
    warc.normalise_archives(spark, whole, split)
    got = {r.page_id: r for r in warc.read_archives(spark, split).collect()}
    assert {i: r.refers_to for i, r in got.items()} == {1: None, 2: 1, 3: None, 4: 3, 5: None}
    for i, _, text in html:
        data = (text or "").encode()
        assert got[i].payload_bytes == len(data)
        assert got[i].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
    assert got[5].payload.decode() == html[4][2]


@pytest.mark.skipif(not os.environ.get("TOKENIZER_DIR"), reason="TOKENIZER_DIR is not set")
def test_tokens_match_the_tokenizers(spark, rows):
    folder = os.environ["TOKENIZER_DIR"]
    odd = rows + [(60, "  two  spaces\n\n and\ttabs  ▁ <s> 漢字" * 30, "", ""), (61, "x" * 50_000, "", ""), (62, " " * 40_000, "", "")]
    docs = spark.createDataFrame(odd, DOCS)
    pieces = token_counts.load_pieces(f"{folder}/piece_bpe_32k.model")
    got = token_counts.with_token_counts(docs, f"{folder}/piece_bpe_32k.model").select("text", "n_tokens").collect()
    assert all(r.n_tokens == len(pieces.encode(r.text or "")) for r in got)
    encoding, widths = bpe_tree.load_ranks(f"{folder}/byte_bpe_50k.tiktoken")
    coded = bpe_tree.decode(bpe_tree.encode(docs, f"{folder}/byte_bpe_50k.tiktoken"), f"{folder}/byte_bpe_50k.tiktoken")
    for r in coded.collect():
        assert r.token_ids == encoding.encode_ordinary(r.text or "") and r.decoded == (r.text or "").encode()
    text = odd[-3][1]
    once = lambda part: np.array(encoding.encode_ordinary(part), np.int32)
    assert bpe_tree.encode_tree(text, once, widths, leaf=5).tolist() == encoding.encode_ordinary(text)
