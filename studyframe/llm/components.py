"""Connected components of a graph held in a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from studyframe.sources.tables import new_output_dir, write_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """The component of every node of ``edges`` (``a``, ``b``: longs), as ``node`` and ``component``.

    A component is named by its smallest node. Large-star and small-star steps alternate until the
    graph is a star around each component's smallest node; no step gathers a node's neighbours in
    one place, and each result is written to the shared folder.
    """
    spark = edges.sparkSession

    def stored(df: DataFrame) -> DataFrame:
        return write_parquet(df, new_output_dir(spark, "components"))

    def state(df: DataFrame) -> tuple:
        return tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())

    graph = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, now = None, state(graph)
    while now != before:
        both = graph.unionByName(graph.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = (both.join(least, "a").where("b > a")
                  .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        joined = larger.join(least, "a")
        graph = stored(joined.select("a", F.col("least").alias("b"))
                       .unionByName(joined.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")))
                       .distinct())
        before, now = now, state(graph)
    return graph.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        graph.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
