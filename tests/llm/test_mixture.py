"""Mixing: targets against repeated resharing, exact quotas, and what is taken from each source."""

from __future__ import annotations

from collections import Counter
from statistics import mean

import pytest
from pyspark.sql import functions as F

from studyframe.llm import mixture


def reshared(sizes, weights=(5, 2, 1), share=1.5, most=2):
    """Targets found by giving the excess to the others again and again."""
    target, left = dict.fromkeys(sizes, 0.0), share * sum(sizes.values())
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    free = set(sizes)
    while left > 1e-9 and free:
        total = sum(weight[s] for s in free)
        for s in free:
            target[s] += left * weight[s] / total
        left = sum(max(0, target[s] - most * sizes[s]) for s in free)
        for s in list(free):
            if target[s] >= most * sizes[s]:
                target[s] = most * sizes[s]
                free.discard(s)
    return target


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 10, "c": 10}, {"a": 1, "b": 900, "c": 20, None: 5, "": 0}, {"x": 7}, {"a": 0}])
def test_targets_match_resharing(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in mixture.source_targets(rows).collect()}
    assert got == pytest.approx(reshared(sizes))


def test_quotas_are_dealt_out_exactly(spark):
    quotas = [1000, 0, 1, 70_000, 33]
    rows = mixture.split_quotas(spark.createDataFrame([(quotas,)], "quotas array<long>"), 13).orderBy("shard").collect()
    assert [r.shard for r in rows] == list(range(13))
    assert [sum(r.quotas[k] for r in rows) for k in range(5)] == quotas
    assert {sum(r.quotas) for r in rows} == {sum(quotas) // 13, sum(quotas) // 13 + 1}


def test_draws_follow_the_distribution(spark):
    own, rest, draws = 30, 100, 40
    shares = spark.range(4000).select(((F.col("id") + 0.5) / 4000).alias("share"))
    got = [r[0] for r in shares.select(mixture.hypergeometric(*(F.lit(float(x)) for x in (own, rest, draws)), F.col("share"))).collect()]
    assert mean(got) == pytest.approx(draws * own / rest, abs=0.01)
    variance = draws * own / rest * (1 - own / rest) * (rest - draws) / (rest - 1)
    assert mean((x - mean(got)) ** 2 for x in got) == pytest.approx(variance, rel=0.01)


def test_sources_come_near_their_targets(spark):
    docs = spark.range(3000).select(
        F.when(F.col("id") % 500 == 1, None).otherwise(F.col("id")).alias("doc_id"),
        F.when(F.col("id") % 3 > 0, F.lit("hot")).when(F.col("id") % 5 > 0, F.concat(F.lit("s"), F.col("id") % 7)).alias("source"),
        F.when(F.col("id") % 11 > 0, F.repeat(F.lit(" a\n"), (F.col("id") % 40).cast("int"))).alias("text"),
        F.lit("x").alias("rank"), F.lit("y").alias("position"), F.lit("z").alias("words"))
    docs = docs.unionByName(docs.where("doc_id < 5"))
    runs = [mixture.mix(docs, block_words=100, shard_words=3000).collect() for _ in range(2)]
    assert sorted(map(str, runs[0])) == sorted(map(str, runs[1]))
    taken, sizes, targets = Counter(), Counter(), {}
    for r in runs[0]:
        assert len(r.places) <= 2
        taken[r.source] += r.words * len(r.places)
        sizes[r.source] += r.words
        targets[r.source] = r.target
    assert targets == pytest.approx(reshared(sizes))
    assert all(abs(taken[s] - targets[s]) <= 20 for s in sizes)
    places = Counter((p.shard, p.place) for r in runs[0] for p in r.places)
    assert set(places.values()) == {1}
    shards = Counter(shard for shard, _ in places)
    assert len(shards) == round(1.5 * sum(sizes.values()) / 3000) and min(shards.values()) > 0.7 * max(shards.values())


def test_empty_tables(spark):
    assert mixture.mix(spark.createDataFrame([], "doc_id long, source string, text string")).count() == 0
