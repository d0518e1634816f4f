"""Quality rules from built-in functions alone: text statistics and a hashed n-gram likelihood ratio.

Every document's words and word pairs are hashed into a fixed number of slots. Two multinomials over
the slots, one of trusted documents and one of the whole corpus, give each slot a log-likelihood
ratio. A document's mean ratio says how much more it looks like trusted text than like the corpus
at large; documents under a fixed threshold are dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from studyframe.sources.tables import new_output_dir, write_parquet

SLOTS = 1 << 15
#: Bits of the filter that finds most documents that are not trusted before their texts are shuffled.
MARKS = 1 << 20
#: Least mean log-likelihood ratio of a kept document.
THRESHOLD = -0.1
_WHITE = "[\\x20\\x09-\\x0D]+"
_SYMBOLS = "#*$%&|<>"
_WINDOW = 8


def _bind(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, also where ``use`` repeats it for each element."""
    return F.transform(F.array(value), use)[0]


def word_codes(text: Column) -> Column:
    """The 64-bit hashes of a text's words in order; null has none."""
    words = F.filter(F.split(F.coalesce(text, F.lit("")), _WHITE), lambda w: w != "")
    return F.transform(words, lambda w: F.xxhash64(w))


def _slots(codes: Column) -> Column:
    """The slots of all words and word pairs."""
    pairs = F.transform(F.slice(codes, 2, F.greatest(F.size(codes) - 1, F.lit(0))),
                        lambda c, i: F.pmod(F.xxhash64(c, F.get(codes, i)), F.lit(SLOTS)).cast("int"))
    return F.concat(F.transform(codes, lambda c: F.pmod(c, F.lit(SLOTS)).cast("int")), pairs)


def _covered(positions: Column) -> Column:
    """How many words the windows at these ascending positions cover together."""
    start = F.struct(F.lit(0).alias("words"), F.lit(-_WINDOW).alias("last"))
    return F.aggregate(positions, start,
                       lambda s, p: F.struct((s["words"] + F.least(F.lit(_WINDOW), p - s["last"])).alias("words"), p.alias("last")),
                       lambda s: s["words"])


def repeated_words(codes: Column) -> Column:
    """Words inside windows of eight words that occur twice or more in the text, the first one included."""

    def of(windows: Column) -> Column:
        def positions(ordered: Column) -> Column:
            return F.filter(ordered, lambda w, i: (F.get(ordered, i - 1)["code"] == w["code"]) | (F.get(ordered, i + 1)["code"] == w["code"]))

        ordered = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("code"), i.alias("at"))))
        repeated = _bind(ordered, lambda o: F.sort_array(F.transform(
            F.filter(positions(o), lambda w: w["at"].isNotNull()), lambda w: w["at"])))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(_covered(repeated))

    windows = F.transform(F.sequence(F.lit(1), F.size(codes) - _WINDOW + 1), lambda i: F.xxhash64(F.slice(codes, i, _WINDOW)))
    return F.when(F.size(codes) <= _WINDOW, F.lit(0)).otherwise(_bind(windows, of))


def _may_be_among(ids: DataFrame, value: Column) -> Column:
    """Whether a value may be one of the ``id``; true for all that are.

    It tests one of ``MARKS`` bits, which travel with the plan as constants, so its size is fixed.
    """
    def mark(of: Column) -> Column:
        return F.pmod(F.xxhash64(of), F.lit(MARKS)).cast("int")

    words = ids.select(mark(F.col("id")).alias("mark")).groupBy(F.shiftright("mark", 5).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, mark % 32)")).alias("bits"))
    found = dict(words.collect())
    bits = F.split(F.lit(" ".join(str(found.get(word, 0)) for word in range(MARKS // 32))), " ").cast("array<long>")
    return _bind(mark(value), lambda m: F.call_function("shiftright", F.get(bits, F.shiftright(m, 5)), m % 32).bitwiseAND(F.lit(1)) == 1)


def slot_ratios(docs: DataFrame, trusted: DataFrame, doc_id: str = "doc_id", text: str = "text") -> Column:
    """The log-likelihood ratio of every slot, as one constant array of ``SLOTS`` numbers.

    ``trusted`` has the ids of trusted documents. Counts start at one, so a slot seen in neither is neutral.
    """
    ids = trusted.select(F.col(doc_id).alias("id")).where("id is not null").distinct()
    docs = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text"))
    slots = _bind(word_codes(F.col("text")), _slots)
    everything = docs.select(F.explode(slots).alias("slot")).groupBy("slot").agg(F.count("*").alias("all"))
    # a merge join at every size: the trusted ids may be too many to send to all tasks
    chosen = (docs.where(_may_be_among(ids, F.col("id"))).join(ids.hint("merge"), "id", "left_semi").select(F.explode(slots).alias("slot"))
              .groupBy("slot").agg(F.count("*").alias("target")))
    counts = (docs.sparkSession.range(SLOTS).select(F.col("id").cast("int").alias("slot"))
              .join(everything, "slot", "left").join(chosen, "slot", "left").fillna(0, ["all", "target"]))
    counts = write_parquet(counts, new_output_dir(docs.sparkSession, "slots"))
    totals = counts.agg(F.sum("all"), F.sum("target")).first()
    ratio = F.log((F.col("target") + 1) / (totals[1] + SLOTS)) - F.log((F.col("all") + 1) / (totals[0] + SLOTS))
    found = dict(counts.select("slot", F.round(ratio, 6)).collect())
    return F.split(F.lit(" ".join(str(found[slot]) for slot in range(SLOTS))), " ").cast("array<double>")


def with_quality(docs: DataFrame, trusted: DataFrame, threshold: float = THRESHOLD,
                 doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with text statistics, ``base_failed``, ``log_ratio`` and ``kept``, which replace columns of these names.

    ``n_words`` and ``word_chars`` count words and their characters, ``n_symbols`` the characters
    ``#*$%&|<>``, ``n_dup_lines`` lines with a word that equal an earlier line, and ``n_repeat_words``
    words in repeated windows of eight. A document fails the base rules with under 20 words or more than
    30 percent repeated words. Any other is kept if its mean ratio per word and word pair reaches
    ``threshold``. Null and empty texts have zeros and fail. Repeated rows have equal results.
    """
    ratios = slot_ratios(docs, trusted, doc_id, text)
    value = F.coalesce(F.col(text), F.lit(""))

    def measured(codes: Column) -> Column:
        score = _bind(_slots(codes), lambda s: F.aggregate(s, F.lit(0.0), lambda total, slot: total + F.get(ratios, slot)) / F.size(s))
        return F.struct(F.size(codes).cast("long").alias("n_words"), repeated_words(codes).cast("long").alias("n_repeat_words"),
                        F.when(F.size(codes) > 0, score).otherwise(F.lit(0.0)).alias("log_ratio"))

    lines = F.filter(F.split(value, "\n"), lambda line: F.translate(line, " \t\n\x0b\f\r", "") != "")
    rows = docs.withColumns({
        "__m": _bind(word_codes(F.col(text)), measured),
        "word_chars": F.char_length(F.translate(value, " \t\n\x0b\f\r", "")).cast("long"),
        "n_symbols": (F.char_length(value) - F.char_length(F.translate(value, _SYMBOLS, ""))).cast("long"),
        "n_dup_lines": _bind(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long")})
    rows = rows.withColumns({name: F.col("__m")[name] for name in ("n_words", "n_repeat_words", "log_ratio")}).drop("__m")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return rows.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= threshold))
