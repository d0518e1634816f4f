"""The list of batches that were written whole, which readers of a growing table follow.

A batch is written first and listed afterwards, each listing being one small file. So a batch that fails on
the way is never listed, and one that is replayed after it was listed is known to be complete.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "batch_id long"


def location(table: str) -> str:
    return f"{table}_commits"


def start(spark: SparkSession, table: str) -> None:
    """Begin a table's list, unless it has one."""
    spark.createDataFrame([], SCHEMA).write.mode("ignore").parquet(location(table))


def holds(spark: SparkSession, table: str, batch_id: int) -> bool:
    """Whether a batch was written whole."""
    return not spark.read.schema(SCHEMA).parquet(location(table)).where(F.col("batch_id") == batch_id).isEmpty()


def add(spark: SparkSession, table: str, batch_id: int) -> None:
    """List a batch whose rows are all written."""
    spark.range(batch_id, batch_id + 1, 1, 1).select(F.col("id").alias("batch_id")).write.mode("append").parquet(location(table))


def stream(spark: SparkSession, table: str) -> DataFrame:
    """The batches as a stream, each once."""
    return spark.readStream.schema(SCHEMA).parquet(location(table))
