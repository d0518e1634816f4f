"""Phrases whose words occur together more often than by chance, mined from a whole corpus in few passes.

A phrase can be frequent only if all phrases within it are. So a sample of the documents first proposes the
phrases that are likely to be frequent. One pass over all documents then counts these exactly, and with
them their negative border: the phrases that are not proposed although all phrases within them are. If some of
the border are frequent after all, longer phrases may have been missed, but only such as hold one of them. A
further pass counts these, of any length at once, which closes the search.

Phrases are counted by 64-bit hashes. The proposal goes to the tasks as a filter of fixed size. What the
filter lets through by mistake is counted too, so mistakes cost time and change no result.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studyframe.llm import sieve, words
from studyframe.sources.tables import new_output_dir, write_parquet

#: The longest phrases, and how often a phrase must occur.
LONGEST, LEAST = 5, 100
#: The sample has one in so many documents. A phrase is proposed if it occurs there this often (of LEAST / SAMPLED expected).
SAMPLED, PROPOSED = 8, 4
#: The proposal's filter has 2**26 bits.
BITS = 26
#: Phrases that a task counts together before it hands the counts on, and phrases that it remembers having named.
TOGETHER = 1_500_000
#: Phrases are named by the documents of a small sample, those not found there by a larger one, and the rest by all.
NAMED_BY = (64, 8, 1)

_PIECE_ENDS = np.isin(np.arange(256), np.frombuffer(b".,;:!?\n\x0b\x0c\r", np.uint8))
_BETWEEN = _PIECE_ENDS | np.isin(np.arange(256), np.frombuffer(b" \t", np.uint8))
_BLANKS = re.compile(rb"[ \t]+")
_UNKNOWN = "und"


class Phrases:
    """All phrases of a run of texts: ``hashes[m]`` has one for each place where ``m`` words stand in one piece.

    ``places[m]`` has the first word of each, as an index into ``begins`` and ``ends``.
    """

    def __init__(self, data: np.ndarray, at: np.ndarray, langs: np.ndarray):
        word = ~_BETWEEN[data]
        first, last = word.copy(), word.copy()
        first[1:] &= ~word[:-1]
        last[:-1] &= ~word[1:]
        inner = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < data.size)]
        first[inner], last[inner - 1] = word[inner], word[inner - 1]
        self.data, self.begins, self.ends = data, np.flatnonzero(first), np.flatnonzero(last) + 1
        self.langs = langs
        self.text = np.searchsorted(at, self.begins, side="right") - 1
        ends = _PIECE_ENDS[data].astype(np.int64)
        piece = np.cumsum(ends)[self.begins] + self.text  # grows from piece to piece and from text to text
        self.word = words.mix(words.span_hashes(data, self.begins, self.ends) + langs[self.text])
        here = np.arange(self.word.size)
        self.hashes, self.places = [self.word[:0], self.word], [here[:0], here]
        #: For each place of m - 1 words, whether the phrase can be continued by a word.
        self.longer = [np.zeros(0, bool), np.zeros(0, bool)]
        for m in range(2, LONGEST + 1):
            last_word = np.minimum(here + m - 1, self.word.size - 1)
            longer = (here + m - 1 < self.word.size) & (piece[last_word] == piece[here])
            here = here[longer]
            self.longer.append(longer)
            self.places.append(here)
            self.hashes.append(words.mix(words.mix(self.hashes[m - 1][longer]) + self.word[here + m - 1]))

    def within(self, proposal: np.ndarray | None, lengths: int, added: np.ndarray | None = None) -> list[np.ndarray]:
        """For each length and place, whether all shorter phrases in the phrase are proposed.

        The proposal knows phrases of up to ``lengths`` words; longer ones count as proposed if all within them are.
        Phrases that hold one of ``added`` count as proposed too.
        """
        allowed, holds = [np.zeros(0, bool), np.ones(self.word.size, bool)], np.zeros(self.word.size, bool)
        for m in range(1, LONGEST):
            known = allowed[m]
            if added is not None:
                holds = holds | sieve.may_contain(added, self.hashes[m])
            if m <= lengths:
                known = known.copy()
                known[known] = sieve.may_contain(proposal, self.hashes[m][known])
                known |= allowed[m] & holds
            first = np.flatnonzero(self.longer[m + 1])
            allowed.append(known[first] & known[first + 1])
            holds = holds[first] | holds[first + 1]
        return allowed

    def written(self, m: int, i: int) -> str:
        """The ``i``-th phrase of ``m`` words, in lower case, with single spaces."""
        first = self.places[m][i]
        return _BLANKS.sub(b" ", self.data[self.begins[first]:self.ends[first + m - 1]].tobytes().lower()).decode()


def _of_batch(batch: pa.RecordBatch) -> Iterator[Phrases]:
    """The phrases of a batch of texts and hashes of their languages."""
    data, at = words.utf8(batch.column("text"))
    langs = batch.column("lang_key").to_numpy(zero_copy_only=False).view(np.uint64)
    for i, j in words.runs(at):
        yield Phrases(data[at[i]:at[j]], at[i:j + 1] - at[i], langs[i:j])


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    hashes, at = np.unique(np.concatenate([h for h, _ in parts]), return_inverse=True)
    return hashes, np.bincount(at, np.concatenate([n for _, n in parts]), hashes.size).astype(np.int64)


def _counted(texts: DataFrame, lengths: range, proposal: np.ndarray | None = None, known: int = 0,
             added: np.ndarray | None = None) -> DataFrame:
    """How often each phrase occurs (``phrase``, ``f``), of those whose inner phrases are all in ``proposal``.

    With ``added``, only the phrases that these add to the ones counted without them. Else the key of each
    language counts its words.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for found in _of_batch(batch):
                chosen = found.within(proposal, known)
                if added is not None:
                    chosen = [now & ~then for now, then in zip(found.within(proposal, known, added), chosen)]
                new = np.concatenate([found.hashes[m][chosen[m]] for m in lengths] + [found.langs[found.text]] * (added is None))
                parts.append(np.unique(new, return_counts=True))
                size += parts[-1][0].size
            if size > TOGETHER:
                parts = [_summed(parts)]
                size = parts[0][0].size
                if size > TOGETHER // 2:
                    yield pa.RecordBatch.from_pydict({"phrase": parts[0][0].view(np.int64), "f": parts[0][1]})
                    parts, size = [], 0
        if parts:
            hashes, n = _summed(parts)
            yield pa.RecordBatch.from_pydict({"phrase": hashes.view(np.int64), "f": n})

    return texts.select("text", "lang_key").mapInArrow(counted, "phrase long, f long").groupBy("phrase").agg(F.sum("f").alias("f"))


def _outside(phrases: DataFrame, proposal: np.ndarray) -> DataFrame:
    """The phrases that the proposal's filter does not hold."""

    @F.arrow_udf("boolean")
    def missing(hashes: pa.Array) -> pa.Array:
        return pa.array(~sieve.may_contain(proposal, hashes.to_numpy(zero_copy_only=False)))

    return phrases.where(missing("phrase"))


def frequent_phrases(texts: DataFrame, least: int = LEAST) -> DataFrame:
    """Every phrase of up to five words that occurs ``least`` times or more (``phrase``: its hash, ``f``), with exact counts.

    The number of a language's words stands under its key. ``texts`` has ``id``, ``text`` and ``lang_key``, a hash of the language.
    """

    def stored(df: DataFrame) -> DataFrame:
        return write_parquet(df, new_output_dir(texts.sparkSession, "phrases"))

    enough = f"f >= {max(1, min(PROPOSED, least))}"
    sample = texts.where(F.pmod(F.xxhash64(F.lit(3), "id"), F.lit(SAMPLED)) == 0)
    proposed = stored(_counted(sample, range(1, 3)).where(enough))
    pairs = sieve.build(proposed, "phrase", BITS)
    proposed = proposed.unionByName(stored(_counted(sample, range(3, LONGEST + 1), pairs, 2).where(enough)))

    proposal = sieve.build(proposed, "phrase", BITS)
    frequent = stored(_counted(texts, range(1, LONGEST + 1), proposal, LONGEST).where(f"f >= {least}"))
    missed = stored(_outside(frequent.join(texts.select(F.col("lang_key").alias("phrase")).distinct(), "phrase", "left_anti"), proposal))
    if missed.isEmpty():
        return frequent
    added = _counted(texts, range(2, LONGEST + 1), proposal, LONGEST, sieve.build(missed, "phrase", BITS))
    return frequent.unionByName(stored(added.where(f"f >= {least}")))


def _written(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """The language and words (``phrase``, ``lang``, ``text``) of those ``phrases`` that occur in ``texts``."""
    members = sieve.build(phrases, "phrase", BITS)

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done = np.zeros(0, np.uint64)
        for batch in batches:
            langs, first = batch.column("lang"), 0
            for found in _of_batch(batch):
                rows = []
                for m in range(1, LONGEST + 1):
                    hashes, at = np.unique(found.hashes[m], return_index=True)
                    new = sieve.may_contain(members, hashes) & ~np.isin(hashes, done, assume_unique=True)
                    done = np.concatenate([done, hashes[new]])
                    rows += [(h, langs[first + int(found.text[found.places[m][i]])].as_py(), found.written(m, i))
                             for h, i in zip(hashes[new].view(np.int64).tolist(), at[new].tolist())]
                first += found.langs.size
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*rows)], ["phrase", "lang", "text"])
            if done.size > TOGETHER:
                done = done[:0]

    found = texts.select("text", "lang_key", "lang").mapInArrow(named, "phrase long, lang string, text string")
    return write_parquet(found.dropDuplicates(["phrase"]).join(phrases, "phrase"), new_output_dir(texts.sparkSession, "named"))


def _named(texts: DataFrame, phrases: DataFrame) -> DataFrame:
    """``phrases`` with their language (``lang``) and words (``text``)."""
    named = None
    for share in NAMED_BY:
        some = _written(texts.where(F.pmod(F.xxhash64(F.lit(5), "id"), F.lit(share)) == 0), phrases)
        named = some if named is None else named.unionByName(some)
        phrases = write_parquet(phrases.join(some.select("phrase"), "phrase", "left_anti"), new_output_dir(texts.sparkSession, "unnamed"))
        if phrases.isEmpty():
            break
    return named


def collocations(docs: DataFrame, least: int = LEAST, most: int = 2000, doc_id: str = "doc_id", lang: str = "lang", text: str = "text") -> DataFrame:
    """The ``most`` phrases of each language whose words occur together most above chance, best first.

    Texts, with A-Z in lower case, are split into pieces at punctuation and line ends, and these into words at
    spaces and tabs. Phrases have two to five words of one piece and occur ``least`` times or more. ``l`` and
    ``r`` count the two parts of a phrase at its weakest cut, and ``score`` is a thousand times how much more
    often the phrase occurs than these would meet by chance, among the language's ``n`` words. A phrase that
    always stands inside one longer phrase is left out. Null languages are ``und``; null and empty texts have
    no words. Repeated rows count each time.
    """
    known = F.coalesce(F.col(lang), F.lit(_UNKNOWN))
    texts = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"), known.alias("lang"),
                        F.xxhash64(known).alias("lang_key"))
    counted = frequent_phrases(texts, least)
    langs = texts.select("lang", F.col("lang_key").alias("phrase")).distinct()
    totals = write_parquet(langs.join(counted, "phrase").select("lang", "phrase", F.col("f").alias("n")), new_output_dir(docs.sparkSession, "totals"))
    named = (_named(texts, counted.join(totals, "phrase", "left_anti"))
             .select("lang", F.col("text").alias("phrase"), F.split("text", " ").alias("words"), "f"))
    totals = totals.drop("phrase")
    longer = named.where(F.size("words") > 1)

    def part(first: int | F.Column, size) -> F.Column:
        return F.array_join(F.slice("words", first, size), " ")

    size = F.size("words")
    within = (longer.where(size > 2).select("lang", "f", F.explode(F.array(part(1, size - 1), part(2, size - 1))).alias("phrase")).distinct())
    kept = longer.join(within, ["lang", "phrase", "f"], "left_anti")

    counts = named.select("lang", F.col("phrase").alias("part"), F.col("f").alias("times"))
    cuts = kept.select("lang", "phrase", F.col("f").alias("a"), F.explode(F.sequence(F.lit(1), size - 1)).alias("k"), "words")
    sides = cuts.select("lang", "phrase", "a", "k", F.explode(F.array(
        F.struct(F.lit(True).alias("left"), part(1, F.col("k")).alias("part")),
        F.struct(F.lit(False).alias("left"), part(F.col("k") + 1, size).alias("part")))).alias("side")).select("*", "side.*").drop("side")
    cuts = (sides.join(counts, ["lang", "part"]).groupBy("lang", "phrase", "a", "k")
            .agg(F.max(F.when(F.col("left"), F.col("times"))).alias("l"), F.max(F.when(~F.col("left"), F.col("times"))).alias("r"))
            .join(totals, "lang"))
    wide = {c: F.col(c).cast("decimal(19,0)") for c in ("a", "n", "l", "r")}
    cuts = cuts.withColumn("score", F.call_function("div", wide["a"] * wide["n"] * F.lit(1000).cast("decimal(4,0)"), wide["l"] * wide["r"]))
    weakest = cuts.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.row_number().over(best))
            .where(F.col("rank") <= most).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
