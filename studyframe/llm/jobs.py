"""The corpus operators applied to whole tables: ``job(spark, data_folder) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from studyframe.llm import (batches, bpe_tree, byte_language, collocations, containment, importance, merkle, minmax_dedup, mixture,
                            positive_unlabelled, site_tree, token_counts, toxicity, warc)
from studyframe.llm.samples import held_out, labelled
from studyframe.sources.tables import new_output_dir, read_table

PIECES, RANKS = "piece_bpe_32k.model", "byte_bpe_50k.tiktoken"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer's file in ``folder``, or else in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every page, without menus, adverts and other furniture."""
    pages = site_tree.extract_text(read_table(spark, root, "pages"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def score_toxicity(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` with the toxicity ``score`` of each text, learned from the folder's labelled documents that are not held out."""
    model = toxicity.count_trigrams(docs)
    sample = labelled(read_table(spark, root, "documents"), read_table(spark, root, "labels"), "toxic", toxicity.LABELLED)
    return toxicity.with_toxicity(docs, model, *toxicity.learn_lexicon(sample, model))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is to be toxic, disguised insults included."""
    scored = score_toxicity(spark, read_table(spark, root, "documents"), root)
    return (scored.select("doc_id", held_out().alias("held_out"), "score")
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of each document, by distinct word pairs of at least 0.8 similarity."""
    return (minmax_dedup.near_duplicates(read_table(spark, root, "documents"), shingle=2, percent=80)
            .select("doc_id", "n_shingles", "component_id", "kept"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that a document holds at least four fifths of."""
    return containment.contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """How likely each document is to be of good quality, learned from good and unlabelled documents alone."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    trusted = labelled(docs, labels.where("quality = 1"), "quality", positive_unlabelled.TRUSTED)
    model = positive_unlabelled.learn(trusted, docs.where(~held_out()))
    return (positive_unlabelled.with_scores(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "score")
            .withColumn("predicted", (F.col("score") >= 0.3).cast("int")))


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics of each document, and whether the quality rules keep it."""
    trusted = read_table(spark, root, "labels").where("quality = 1")
    return importance.with_quality(read_table(spark, root, "documents").select("doc_id", "text"), trusted).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "log_ratio")


def languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of each document, learned from documents that are not held out."""
    docs = read_table(spark, root, "documents")
    model = byte_language.fit(docs.where(~held_out()))
    return byte_language.identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The bytes and tokens of each document, and which are too long for a context of 4,096 tokens."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    return token_counts.with_token_counts(docs, tokenizer_file(PIECES)).select("doc_id", "n_bytes", "n_tokens", "over_limit")


def page_archives(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC archives, make these seekable, and list the records read back."""
    whole, split = new_output_dir(spark, "warc-whole"), new_output_dir(spark, "warc")
    warc.write_archives(read_table(spark, root, "pages"), whole)
    warc.normalise_archives(spark, whole, split)
    return warc.read_archives(spark, split).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def encoded_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Each document's token count and digests of its ids and of the text they decode to."""
    encoded = bpe_tree.encode(docs.select("doc_id", "text"), tokenizer_file(RANKS)).select("doc_id", "token_ids")
    decoded = bpe_tree.decode(encoded, tokenizer_file(RANKS))
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def byte_bpe_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Encode and decode every document, as digests to compare with other tools."""
    return encoded_documents(spark, read_table(spark, root, "documents"))


def record_proofs(spark: SparkSession, root: str) -> DataFrame:
    """A Merkle tree over all documents by language, and whether each one's proof holds for the record at hand.

    To show that proofs find changes, a seventh of the records, by the checksum of their id, claim one character too many.
    """
    docs = read_table(spark, root, "documents")
    changed = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 7 == 0
    leaf = merkle.record_digest("doc_id", "source", "lang", "n_chars", "text")
    claimed = F.when(changed, merkle.record_digest("doc_id", "source", "lang", F.col("n_chars") + 1, "text"))
    proofs = merkle.with_proofs(docs.select("doc_id", "lang", leaf.alias("leaf"), claimed.alias("claimed")))
    return proofs.select("doc_id", "leaf", "subroot", "root", merkle.proof_digest("proof").alias("proof_sha256"),
                         merkle.folded(F.coalesce("claimed", "leaf"), "proof").alias("folded_root")
                         ).withColumn("verified", F.col("folded_root") == F.col("root"))


def phrase_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words occur together most above chance."""
    batches.keep_small(spark)
    return collocations.collocations(read_table(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of all sources takes, by the sources' weights."""
    taken = F.col("words") * F.size("places")
    return mixture.mix(read_table(spark, root, "documents")).select(
        "doc_id", F.col("words").alias("size"), F.col("source_words").alias("source_size"), "target", taken.alias("taken"))
