"""Benchmark items inside long documents: size-partitioned MinHash search, verified on exact shingles.

A short item and a long document have almost no similarity as sets, however fully the document holds
the item. So items are partitioned by size, and for each partition every document is seen as a row of
overlapping windows a little larger than the partition's items. An item that lies in a document then
makes up a quarter or more of one window, and shares a minimum with it under one of many permutations.
Pairs found so are kept if the document holds enough of the item's shingles. Items of one or two
shingles are found by the shingles themselves, without permutations.

The items' shingles and minima also pass through a filter of fixed size, so documents that share
nothing with any item leave their task as nothing, and only matching minima are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyframe.llm import sieve, words
from studyframe.llm.minmax_dedup import shingle_sets
from studyframe.sources.tables import new_output_dir, write_parquet

#: One value in 40 is shared by all but 1 in 100,000 windows that hold four fifths of an item.
PERMUTATIONS = 40
#: Items of up to 2 shingles are partition 0, those of up to 2**3 the next; each further one holds items up to twice as large.
TINY, SMALLEST = 2, 3
_ODD = words.mix(np.arange(1, PERMUTATIONS + 1, dtype=np.uint64)) | np.uint64(1)


def partition_of(n_shingles: int) -> int:
    """The size partition of an item: it holds items of up to ``2 ** partition`` shingles."""
    return 0 if n_shingles <= TINY else max(SMALLEST, int(n_shingles - 1).bit_length())


def _key(minima: np.ndarray, partition: int, permutation: int) -> np.ndarray:
    return words.mix(minima + np.uint64(partition * PERMUTATIONS + permutation + 1))


def item_keys(found: np.ndarray) -> np.ndarray:
    """The search keys of an item: its minimum under each permutation, or all its shingles if few, marked with its partition."""
    partition = partition_of(np.unique(found).size)
    if partition == 0:
        return np.unique(_key(found, 0, 0))
    return np.concatenate([_key((found * odd).min()[None], partition, k) for k, odd in enumerate(_ODD)])


def window_keys(found: np.ndarray, partition: int) -> np.ndarray:
    """The search keys of all windows of a document for one partition."""
    if partition == 0:
        return np.unique(_key(found, 0, 0))
    half = 1 << (partition - 1)
    steps = np.arange(0, found.size, half)
    keys = []
    for k, odd in enumerate(_ODD):
        low = np.minimum.reduceat(found * odd, steps)
        if low.size > 2:  # three half steps hold any item, wherever it begins
            low = np.minimum(np.minimum(low[:-2], low[1:-1]), low[2:])
        else:
            low = low.min()[None]
        keys.append(_key(low, partition, k))
    return np.unique(np.concatenate(keys))


def _longs(lists: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, lists)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.uint64), *lists]).view(np.int64)))


_KEYED = "struct<keys: array<long>, shingles: array<long>>"


def _row(doc_id: str, text: str):
    return F.xxhash64(F.col(doc_id), F.lit(1), F.col(text), F.lit(2))


def contained_items(docs: DataFrame, items: DataFrame, shingle: int = 5, percent: int = 80, doc_id: str = "doc_id",
                    text: str = "text", item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """The items each document holds: ``doc_id``, ``item_id``, ``n_shared``, ``n_item``, ``containment``.

    An item is held if ``percent`` of its distinct shingles or more occur in the document. A shingle is a
    run of ``shingle`` words with A-Z in lower case; a text of fewer words is one shingle as a whole, so
    such an item is only found in documents of the same words. Nulls and texts without words hold
    nothing and are held by nothing. A pair is returned once, however often its rows repeat; where ids
    repeat with other texts, it has its highest containment. ``row`` tells apart documents that share an id.
    """
    spark = docs.sparkSession

    @F.arrow_udf("struct<keys: array<long>, shingles: array<long>, partition: int>")
    def keyed_items(texts: pa.Array) -> pa.Array:
        rows = [(found[a:b], own) for sets, found, first in shingle_sets(texts, shingle)
                for a, b, own in zip(first, first[1:], sets)]
        none = np.zeros(0, np.uint64)
        return pa.StructArray.from_arrays([_longs([item_keys(f) if f.size else none for f, _ in rows]),
                                           _longs([own for _, own in rows]),
                                           pa.array([partition_of(np.unique(f).size) for f, _ in rows], pa.int32())],
                                          ["keys", "shingles", "partition"])

    keyed_items = keyed_items.asNondeterministic()  # computed once, not again for filters on it

    listed = write_parquet(items.select(F.col(item_id).alias("item_id"), keyed_items(item_text).alias("k")).select("item_id", "k.*")
                           .where(F.size("shingles") > 0).withColumn("item", F.xxhash64("item_id", "shingles"))
                           .withColumn("n_item", F.size("shingles").cast("long")), new_output_dir(spark, "items"))
    keys = listed.select("item", F.explode("keys").alias("key")).distinct()
    known_keys = sieve.build(keys, "key")
    known_shingles = sieve.build(listed.select(F.explode("shingles").alias("shingle")), "shingle")
    # there are at most as many partitions as bits in a size
    partitions = sorted(row.partition for row in listed.select("partition").distinct().collect())

    @F.arrow_udf(_KEYED)
    def keyed_documents(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            keys, hits = [], []
            data, at = words.utf8(texts)
            for i, j in words.runs(at):
                found, first = words.shingles(*words.word_hashes(data[at[i]:at[j]], at[i:j + 1] - at[i]), shingle)
                shared = sieve.may_contain(known_shingles, found)
                sums = np.concatenate([[0], np.cumsum(shared)])
                for a, b, hit in zip(first, first[1:], sums[first[1:]] > sums[first[:-1]]):
                    own = np.concatenate([window_keys(found[a:b], p) for p in partitions]) if hit else found[:0]
                    keys.append(own[sieve.may_contain(known_keys, own)])
                    hits.append(np.unique(found[a:b][shared[a:b]]) if keys[-1].size else found[:0])
            yield pa.StructArray.from_arrays([_longs(keys), _longs(hits)], ["keys", "shingles"])

    keyed_documents = keyed_documents.asNondeterministic()  # computed once, not again for filters on it

    found = write_parquet(
        docs.select(F.col(doc_id).alias("doc_id"), _row(doc_id, text).alias("row"), keyed_documents(text).alias("k"))
        .select("doc_id", "row", "k.*").where(F.size("keys") > 0), new_output_dir(spark, "windows"))
    found = found.dropDuplicates(["row"])
    pairs = found.select("row", F.explode("keys").alias("key")).join(keys, "key").select("row", "item").distinct()
    both = (pairs.join(found.select("row", "doc_id", "shingles"), "row")
            .join(listed.select("item", "item_id", "n_item", F.col("shingles").alias("own")).dropDuplicates(["item"]), "item")
            .withColumn("n_shared", F.size(F.array_intersect("shingles", "own")).cast("long")))
    return both.where(F.lit(100) * F.col("n_shared") >= F.lit(percent) * F.col("n_item")).select(
        "row", "doc_id", "item_id", "n_shared", "n_item", (F.col("n_shared") / F.col("n_item")).alias("containment"))


def contamination(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """One row for each document and item it holds; see :func:`contained_items`."""
    return (contained_items(docs, items, **options).groupBy("doc_id", "item_id")
            .agg(F.max_by(F.struct("n_shared", "n_item", "containment"), "containment").alias("best"))
            .select("doc_id", "item_id", "best.*"))


def drop_contaminated(docs: DataFrame, items: DataFrame, **options) -> DataFrame:
    """``docs`` without the documents that hold an item."""
    held = contained_items(docs, items, **options).select(F.col("row").alias("__row")).distinct()
    held = write_parquet(held, new_output_dir(docs.sparkSession, "contaminated"))
    return docs.join(held, _row("doc_id", "text") == F.col("__row"), "left_anti")
