"""Mixing the documents of several sources to target weights, dealt out to shards, from built-in functions alone.

Every source's documents stand in a random order, which is cut into blocks of about equal word count. A
source gives as many blocks as its target needs, going through its documents a second time if they are
fewer. These exact quotas are divided among the output shards by a splitting tree: a node halves its
shards, and a draw from the multivariate hypergeometric distribution says how many blocks of each source go
to the left. So every shard holds a random share of the mix, and the quotas are met to the block. Each
shard then takes its number of blocks from every source's permuted blocks and shuffles their documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from studyframe.llm.numbering import numbered
from studyframe.sources.tables import new_output_dir, write_parquet

#: The sources' weights, in the order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Words of the mix for each word of all documents, and how often a document may be taken.
SHARE, MOST = 1.5, 2
#: Words in a block and in a shard.
BLOCK_WORDS, SHARD_WORDS = 50_000, 5_000_000


def word_count(text: Column | str) -> Column:
    """The number of words of a text, as runs of anything but white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST) -> DataFrame:
    """``sizes`` (``source``, ``source_size``) with ``rank``, the source's place by name (null last), and its ``target``.

    The targets share ``share`` times all sizes by weight. None exceeds ``most`` times its source's size; the
    excess goes to the others by weight. So there is one level at which every source has either its full
    allowance or its weight times the level, found by filling the sources up in the order in which they are full.
    """
    by_name = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    filling = Window.partitionBy(F.lit(0)).orderBy("full_at", "rank")
    everything = Window.partitionBy(F.lit(0))
    full = filling.rowsBetween(Window.unboundedPreceding, -1)
    open_ = filling.rowsBetween(0, Window.unboundedFollowing)
    ranked = sizes.withColumn("rank", F.row_number().over(by_name) - 1)
    ranked = ranked.withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.col("rank") % len(weights)))
    ranked = ranked.withColumn("full_at", most * F.col("source_size") / F.col("weight"))
    level = (share * F.sum("source_size").over(everything) - F.coalesce(most * F.sum("source_size").over(full), F.lit(0))) / F.sum("weight").over(open_)
    ranked = ranked.withColumn("level", level)
    # the first source that is not full at the level that it shares with those behind it sets the level of all
    level = F.min(F.when(F.col("full_at") >= F.col("level"), F.struct("full_at", "rank", "level"))).over(everything)["level"]
    return ranked.select("source", "source_size", "rank", F.least(
        (most * F.col("source_size")).cast("double"), F.coalesce(F.col("weight") * level, F.lit(float("inf")))).alias("target"))


def _with(value: Column, use) -> Column:
    """``use(value)`` with the value computed once."""
    return F.transform(F.array(value), use)[0]


def hypergeometric(own: Column, rest: Column, draws: Column, share: Column) -> Column:
    """How many of ``draws`` blocks are of one source, which has ``own`` of the ``rest`` to draw from.

    This is the count at which the distribution function passes ``share``, a number between 0 and 1. Counts
    further than nine standard deviations from the mean are never drawn.
    """
    part = own / F.greatest(rest, F.lit(1.0))
    reach = 9 * F.sqrt(draws * part * (1 - part)) + 3
    lowest = F.greatest(F.lit(0.0), draws - (rest - own), F.floor(draws * part - reach)).cast("long")
    highest = F.least(own, draws, F.ceil(draws * part + reach)).cast("long")

    def drawn(counts: Column) -> Column:
        def later(likely: Column, k: Column) -> Column:  # the likelihood of k + 1, from that of k
            return likely * ((own - k) * (draws - k)) / ((k + 1) * (rest - own - draws + k + 1))

        total = F.aggregate(counts, F.struct(F.lit(1.0).alias("likely"), F.lit(0.0).alias("sum")), lambda s, k: F.struct(
            later(s["likely"], k).alias("likely"), (s["sum"] + s["likely"]).alias("sum")), lambda s: s["sum"])
        return _with(total * share, lambda wanted: F.aggregate(
            counts, F.struct(F.lit(1.0).alias("likely"), F.lit(0.0).alias("sum"), F.lit(0).cast("long").alias("below")),
            lambda s, k: F.struct(later(s["likely"], k).alias("likely"), (s["sum"] + s["likely"]).alias("sum"),
                                  (s["below"] + (s["sum"] + s["likely"] <= wanted).cast("long")).alias("below")),
            lambda s: F.get(counts, F.least(s["below"], F.size(counts) - 1).cast("int"))))

    return _with(F.sequence(lowest, highest), drawn)


def _left_part(node: Column, total: Column, draws: Column, seed: int) -> Column:
    """How many blocks of each source go to a node's left half: a multivariate hypergeometric draw, source by source."""
    start = F.struct(total.cast("double").alias("rest"), draws.cast("double").alias("draws"), F.array().cast("array<long>").alias("left"))

    def next_source(done: Column, own: Column) -> Column:
        share = F.pmod(F.xxhash64(F.lit(seed), node["first"], node["last"], F.size(done["left"])), F.lit(1 << 52)) / float(1 << 52)
        return _with(hypergeometric(own.cast("double"), done["rest"], done["draws"], share), lambda k: F.struct(
            (done["rest"] - own).alias("rest"), (done["draws"] - k).alias("draws"), F.concat(done["left"], F.array(k)).alias("left")))

    return F.aggregate(node["quotas"], start, next_source, lambda done: done["left"])


def split_quotas(quotas: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """How many blocks of each source every shard gets (``shard``, ``quotas``), from one row with all ``quotas``.

    All shards get the same number of blocks, or one more, and all blocks are dealt out.
    """
    total = F.aggregate("quotas", F.lit(0).cast("long"), lambda sum_, n: sum_ + n)
    nodes = quotas.select(F.struct(F.lit(0).cast("long").alias("first"), F.lit(shards).cast("long").alias("last"), F.col("quotas")).alias("node"),
                          total.alias("total"))
    node = F.col("node")

    def blocks_before(shard: Column) -> Column:
        return F.floor(shard * F.col("total") / shards)

    for _ in range((shards - 1).bit_length()):
        middle = F.shiftright(node["first"] + node["last"], 1)
        own = blocks_before(node["last"]) - blocks_before(node["first"])
        halves = _with(_left_part(node, own, blocks_before(middle) - blocks_before(node["first"]), seed), lambda left: F.array(
            F.struct(node["first"].alias("first"), middle.alias("last"), left.alias("quotas")),
            F.struct(middle.alias("first"), node["last"].alias("last"), F.zip_with(node["quotas"], left, lambda a, b: a - b).alias("quotas"))))
        nodes = nodes.select(F.explode(F.when(node["last"] - node["first"] > 1, halves).otherwise(F.array(node))).alias("node"), "total")
    return nodes.select(node["first"].alias("shard"), node["quotas"].alias("quotas"))


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, share: float = SHARE, most: int = MOST, block_words: int = BLOCK_WORDS,
        shard_words: int = SHARD_WORDS, seed: int = 0, doc_id: str = "doc_id", source: str = "source", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``source``, ``words``, ``source_words``, ``target`` and ``places``.

    ``places`` lists where the mix has the document: a ``shard`` and a ``place`` within it for each time it is
    taken, so exploding it gives the mix. Documents are taken whole; a source's taken words differ from its
    target by at most half of its longest document. Null and empty texts have no words and are never taken. A null source is one of
    its own, the last. Repeated rows are documents of their own. Runs with the same rows and seed agree.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(F.col(text)).alias("words"),
                       F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("")).alias("group"),
                       F.xxhash64(F.lit(seed), F.col(doc_id)).alias("shuffled"))
    rows = numbered(rows, "group", ["shuffled", "doc_id", "words"], "words").withColumnRenamed("total", "source_words")
    sizes = rows.groupBy("group", "source").agg(F.max("source_words").alias("source_size"))
    targets = write_parquet(source_targets(sizes, weights, share, most).withColumn(
        "group", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))), new_output_dir(spark, "targets"))
    rows = rows.join(targets.select("group", "rank", "target"), "group")

    # the words of the source's random order that stand before each copy of a document, and the block they lead to
    starts = F.array(*[F.struct(F.lit(k).alias("copy"), (k * F.col("source_words") + F.col("before")).alias("start")) for k in range(most)])
    taken = F.filter(starts, lambda s: (F.col("words") > 0) & (s["start"] + F.col("words") / 2 < F.col("target")))
    copies = rows.select("rank", "position", F.explode(taken).alias("taken")).select(
        "rank", "position", "taken.copy", F.floor(F.col("taken.start") / block_words).alias("block"))

    blocks = copies.select("rank", "block").distinct().withColumn("shuffled", F.xxhash64(F.lit(seed), "rank", "block"))
    blocks = numbered(blocks, "rank", ["shuffled"]).select("rank", "block", F.col("position").alias("drawn"), "size")
    counted = targets.select("rank").join(blocks.groupBy("rank").agg(F.count("*").alias("n")), "rank", "left").fillna(0, ["n"])
    quotas = counted.agg(F.sort_array(F.collect_list(F.struct("rank", "n")))["n"].alias("quotas"))
    shards = max(1, round((targets.agg(F.sum("target")).first()[0] or 0) / shard_words))
    dealt = write_parquet(split_quotas(quotas, shards, seed), new_output_dir(spark, "quotas"))
    dealt = dealt.select("shard", F.posexplode("quotas").alias("rank", "n"))
    until = F.sum("n").over(Window.partitionBy("rank").orderBy("shard"))
    dealt = dealt.withColumn("until", until).where("n > 0").select(
        "rank", "shard", F.explode(F.sequence(F.col("until") - F.col("n"), F.col("until") - 1)).alias("drawn"))

    placed = copies.join(blocks.join(dealt, ["rank", "drawn"]), ["rank", "block"])
    shuffled = Window.partitionBy("shard").orderBy(F.xxhash64(F.lit(seed + 1), "rank", "position", "copy"), "rank", "position", "copy")
    placed = placed.withColumn("place", F.row_number().over(shuffled) - 1)
    places = placed.groupBy("rank", "position").agg(F.sort_array(F.collect_list(F.struct("shard", "place"))).alias("places"))
    return rows.join(places, ["rank", "position"], "left").select(
        "doc_id", "source", "words", "source_words", "target", F.coalesce("places", F.array().cast("array<struct<shard: long, place: int>>")).alias("places"))
