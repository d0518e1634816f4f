"""Near-duplicate documents by min-max hashing, confirmed on their full shingle sets.

Every permutation of the shingles gives two values of a signature, its smallest and its largest hash,
so a signature needs half the hash evaluations. Runs of minima and runs of maxima are the bands;
documents that agree in a band share a bucket.

No bucket is expanded into all its pairs. Documents with equal sets are one node. In each bucket every
node is first compared with the most central one. Nodes that stay apart after that can be linked only
if they differ from the centre in the same shingles, so they are joined on those differences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studyframe.llm import batches as memory
from studyframe.llm import sieve, words
from studyframe.llm.components import connected_components
from studyframe.sources.tables import new_output_dir, write_parquet

#: Six values to a band and 32 bands: two documents of similarity 0.8 share none once in 17,000 times.
ROWS, BANDS = 6, 32
_ODD = words.mix(np.arange(1, ROWS * BANDS // 2 + 1, dtype=np.uint64)) | np.uint64(1)
_SEEDS = words.mix(np.arange(1000, 1000 + BANDS, dtype=np.uint64))


def shingle_sets(texts: pa.Array, n: int) -> Iterator[tuple[list[np.ndarray], np.ndarray, np.ndarray]]:
    """For runs of texts: the sorted distinct shingles of each, all its shingles, and where each text begins."""
    data, at = words.utf8(texts)
    for i, j in words.runs(at):
        found, first = words.shingles(*words.word_hashes(data[at[i]:at[j]], at[i:j + 1] - at[i]), n)
        yield [np.unique(found[a:b]) for a, b in zip(first, first[1:])], found, first


def set_hash(distinct: np.ndarray) -> int:
    """One 64-bit hash of a whole set."""
    return int(words.mix(words.mix(distinct).sum(dtype=np.uint64)[None] + np.uint64(distinct.size)).view(np.int64)[0])


def band_keys(found: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The bucket of each text in each band; texts must have shingles."""
    low, high = (np.empty((first.size - 1, _ODD.size), np.uint64) for _ in range(2))
    for k, odd in enumerate(_ODD):
        hashed = found * odd
        np.minimum.reduceat(hashed, first[:-1], out=low[:, k])
        np.maximum.reduceat(hashed, first[:-1], out=high[:, k])
    values = np.concatenate([low, high], axis=1).reshape(-1, BANDS, ROWS)
    keys = np.broadcast_to(_SEEDS, values.shape[:2])
    for k in range(ROWS):
        keys = words.mix(keys + values[:, :, k])
    return keys.view(np.int64)


def signatures(text: str, n: int):
    """A column with the set size, set hash (``node``) and bucket keys of each text; 0 and null without words."""

    @F.arrow_udf("struct<n_shingles: long, node: long, bands: array<long>>")
    def signed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sizes, nodes, keys = [], [], []
            for sets, found, first in shingle_sets(texts, n):
                sizes += [s.size for s in sets]
                nodes += [set_hash(s) if s.size else None for s in sets]
                keys.append(band_keys(found, np.concatenate([first[:-1][np.diff(first) > 0], first[-1:]])))
            ends = np.concatenate([[0], np.cumsum(np.array(sizes) > 0)]) * BANDS if sizes else np.zeros(1)
            flat = np.concatenate(keys).ravel() if keys else np.zeros(0, np.int64)
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(flat))], ["n_shingles", "node", "bands"])
        memory.give_back()

    return signed(text)


def _sets_of(docs: DataFrame, signed: DataFrame, nodes: DataFrame, n: int) -> DataFrame:
    """The sorted distinct shingles of each of ``nodes``, made again from the texts of one document each."""
    wanted = (signed.join(nodes, "node", "left_semi").groupBy("node").agg(F.min("text_key").alias("text_key")))
    wanted = write_parquet(wanted, new_output_dir(docs.sparkSession, "wanted"))
    members = sieve.build(wanted, "text_key")

    @F.arrow_udf("boolean")
    def may_be_wanted(keys: pa.Array) -> pa.Array:
        return pa.array(sieve.may_contain(members, keys.to_numpy(zero_copy_only=False)))

    @F.arrow_udf("array<long>")
    def distinct_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            sets = [s for found, _, _ in shingle_sets(texts, n) for s in found]
            ends = np.cumsum([0, *map(len, sets)])
            yield pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)),
                                           pa.array(np.concatenate([np.zeros(0, np.uint64), *sets]).view(np.int64)))
        memory.give_back()

    texts = (docs.select("text_key", "text").where(may_be_wanted("text_key"))
             .select("text_key", distinct_shingles("text").alias("shingles")))
    sets = texts.join(wanted, "text_key").dropDuplicates(["node"]).select("node", "shingles")
    return write_parquet(sets, new_output_dir(docs.sparkSession, "sets"))


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (``a``, ``b``) whose full sets are similar enough."""
    both = (pairs.join(sets.select(F.col("node").alias("a"), F.col("shingles").alias("left")), "a")
            .join(sets.select(F.col("node").alias("b"), F.col("shingles").alias("right")), "b")
            .select("a", "b", (F.size("left") + F.size("right")).alias("sum"),
                    F.size(F.array_intersect("left", "right")).alias("shared")))
    return both.where(F.lit(100) * F.col("shared") >= F.lit(percent) * (F.col("sum") - F.col("shared"))).select("a", "b")


def _differences(rows: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The ``shingles`` in which each node differs from its ``centre``, where a link may depend on them.

    ``far`` marks nodes that are not linked with the centre. ``shared`` is the least number of these
    shingles that the node has in common with any far node it is linked with.
    """
    both = (rows.join(sets.select("node", F.col("shingles").alias("own")), "node")
            .join(sets.select(F.col("node").alias("centre"), F.col("shingles").alias("middle")), "centre")
            .select("node", "component", "centre", F.size("own").alias("size"), F.size("middle").alias("centre_size"),
                    F.concat(F.array_except("own", "middle"), F.array_except("middle", "own")).alias("shingles")))
    plus, minus = 100 + percent, 100 - percent
    return (both.withColumn("n", F.size("shingles"))
            .withColumn("far", F.expr(f"{plus}L * n > {minus}L * (size + centre_size)"))
            .withColumn("shared", F.expr(f"""if(far, greatest(1, ceil(n - {minus} * size / {percent})),
                1 + floor(({plus}L * n + {minus}L * (centre_size - size)) / {2 * plus}))""").cast("int"))
            .where("n >= shared").drop("centre_size"))


def _rarest_differences(differences: DataFrame) -> DataFrame:
    """One row per node, centre and difference, with its ``rank`` from 0, the rarest of the centre's first.

    Of two nodes that share ``shared`` differences, the first common one cannot be among the last
    ``shared - 1`` of either; those are left out, and with them nearly all that many nodes have.
    """
    each = differences.withColumn("shingle", F.explode("shingles")).drop("shingles")
    counts = each.groupBy("centre", "shingle").agg(F.count("*").alias("holders"))
    rank = F.row_number().over(Window.partitionBy("centre", "node").orderBy("holders", "shingle")) - 1
    return each.join(counts, ["centre", "shingle"]).withColumn("rank", rank).where("rank <= n - shared").drop("holders", "shared")


def _sharing_differences(differences: DataFrame, percent: int) -> DataFrame:
    """Pairs of nodes of different groups (``a`` in ``x``, ``b`` in ``y``) with enough differences in common to be linked.

    Sets that differ from a centre in ``m`` and ``n`` shingles, ``k`` of them the same, differ from each
    other in ``m + n - 2 k``. A common difference counts only if enough others can follow it.
    """
    one = differences.select("centre", "shingle", *[F.col(c).alias(f"{c}_a") for c in ("node", "component", "size", "n", "far", "rank")])
    two = differences.where("far").select("centre", "shingle", *[F.col(c).alias(f"{c}_b") for c in ("node", "component", "size", "n", "rank")])
    enough = F.expr(f"""{2 * (100 + percent)}L * least(n_a - rank_a, n_b - rank_b)
                        >= {100 + percent}L * (n_a + n_b) - {100 - percent}L * (size_a + size_b)""")
    same = (one["centre"] == two["centre"]) & (one["shingle"] == two["shingle"])
    return (one.join(two, same & (F.col("component_a") != F.col("component_b"))
                     & (~F.col("far_a") | (F.col("node_a") < F.col("node_b"))) & enough)
            .select(F.col("node_a").alias("a"), F.col("node_b").alias("b"),
                    F.col("component_a").alias("x"), F.col("component_b").alias("y")).distinct())


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80,
                    doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``text_key``, ``n_shingles``, ``component_id``, ``kept``.

    Two documents are linked when ``100 * |A n B| >= percent * |A u B|`` for their sets of distinct
    ``shingle``-word runs, with A-Z in lower case; a text of fewer words has its whole sequence as its
    only shingle. ``component_id`` is the smallest id reachable over links, the document's own included.
    ``kept`` marks the documents that bear their component's id. Texts that are null, empty or without
    words are linked with nothing. Repeated rows have equal results; a row without an id can be reached
    like any other, and names a component only if no row of it has an id (then the name is null).
    ``text_key`` is a hash of the text, which tells apart rows that share an id.
    """
    spark = docs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        return write_parquet(df, new_output_dir(spark, name))

    docs = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_key"))
    signed = stored(docs.select("doc_id", "text_key", signatures("text", shingle).alias("s"))
                    .select("doc_id", "text_key", "s.*"), "signatures")
    nodes = signed.where("n_shingles > 0")

    # buckets that at least two nodes share
    rows = (nodes.select("node", "n_shingles", "bands").dropDuplicates(["node"])
            .select("node", "n_shingles", F.explode("bands").alias("bucket")))
    rows = stored(rows.join(rows.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1"), "bucket"), "buckets")

    # every node with the most central node of each of its buckets
    central = rows.groupBy("node").agg(F.sum("size").alias("weight"))
    centres = (rows.join(central, "node").groupBy("bucket")
               .agg(F.max_by(F.struct(F.col("node").alias("centre"), F.col("n_shingles").alias("centre_size")),
                             F.struct("weight", "node")).alias("c")).select("bucket", "c.*"))
    rows = stored(rows.join(centres, "bucket").drop("size"), "centred")
    pairs = (rows.where("node <> centre")
             .where(f"100 * least(n_shingles, centre_size) >= {percent} * greatest(n_shingles, centre_size)")
             .select(F.col("node").alias("a"), F.col("centre").alias("b")).distinct())
    sets = _sets_of(docs, signed, rows.select("node").distinct(), shingle)
    groups = connected_components(_links(pairs, sets, percent))

    # buckets that still hold several groups
    rows = rows.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = rows.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high"))
    rows = rows.join(mixed.where("low < high").select("bucket"), "bucket").where("node <> centre")
    differences = stored(_differences(rows.select("node", "component", "centre").distinct(), sets, percent), "differences")
    across = stored(_sharing_differences(stored(_rarest_differences(differences), "rarest"), percent), "across")
    joined = (_links(across, sets, percent).join(across, ["a", "b"])
              .select(F.col("x").alias("a"), F.col("y").alias("b")).distinct())
    merged = connected_components(joined).select(F.col("node").alias("component"), F.col("component").alias("into"))
    groups = groups.join(merged, "component", "left").select("node", F.coalesce("into", "component").alias("component"))
    groups = groups.unionByName(  # nodes that had no link to a centre but have one across groups
        merged.join(groups, F.col("node") == merged["component"], "left_anti")
        .select(F.col("component").alias("node"), F.col("into").alias("component")))

    # the smallest id of each group, per node
    smallest = (nodes.groupBy("node").agg(F.min("doc_id").alias("smallest")).join(groups, "node", "left")
                .withColumn("component", F.coalesce("component", "node")))
    smallest = smallest.select("node", "component", "smallest")
    named = smallest.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = stored(smallest.join(named, "component").select("node", "component_id"), "named")
    return (signed.select("doc_id", "text_key", "n_shingles", "node").join(named, "node", "left")
            .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
            .select("doc_id", "text_key", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))


def keep_one_of_each(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the smallest id.

    Of repeated rows (same id and text) one stays. Texts without words all stay. Rows without an id
    stay only where no row of their group has one.
    """
    kept = near_duplicates(docs, shingle, percent).where("kept").select("doc_id", "text_key").distinct()
    whole = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    same = whole["doc_id"].eqNullSafe(kept["doc_id"]) & (whole["text_key"] == kept["text_key"])
    return whole.join(kept, same, "left_semi").dropDuplicates(["doc_id", "text_key"]).select("row.*")
