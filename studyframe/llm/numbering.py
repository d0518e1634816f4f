"""Numbering the rows of groups of any size, and summing what comes before each row."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from studyframe.sources.tables import new_output_dir, write_parquet


def numbered(df: DataFrame, group: str, order: list[str], amount: str | None = None) -> DataFrame:
    """``df`` with the 0-based ``position`` of each row in its group and the group's ``size``.

    With ``amount``, also the sum of that column over the rows ``before``, and over the whole group
    (``total``). Rows are dealt out by ranges of group and order, so a large group spreads over many
    tasks; each part is numbered by itself, and a small table says how much of its group lies before it.
    The rows are written once, so that every later read finds the same parts. ``group`` must not be null;
    nulls in ``order`` come first, and rows equal in it have some order among themselves.
    """
    keys = [F.col(c) for c in (group, *order)]
    rows = df.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("__at", F.monotonically_increasing_id())
    rows = write_parquet(rows, new_output_dir(df.sparkSession, "numbered")).withColumn("__part", F.shiftright("__at", 33))
    sums = {"n": F.count("*")} | ({"sum": F.sum(amount)} if amount else {})
    parts = rows.groupBy(F.col(group).alias("__group"), "__part").agg(
        F.min("__at").alias("__first"), *[value.alias(f"__{name}") for name, value in sums.items()])
    own = Window.partitionBy("__group")
    earlier = own.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("__group", F.col("__part").alias("__of"), "__first", *[column for name in sums for column in (
        F.coalesce(F.sum(f"__{name}").over(earlier), F.lit(0)).alias(f"__{name}_before"),
        F.sum(f"__{name}").over(own).alias(f"__{name}_total"))])
    if amount:
        running = Window.partitionBy(group, "__part").orderBy("__at").rowsBetween(Window.unboundedPreceding, -1)
        rows = rows.withColumn("__running", F.coalesce(F.sum(amount).over(running), F.lit(0)))
    rows = rows.join(parts, (F.col(group) == F.col("__group")) & (F.col("__part") == F.col("__of"))).withColumns(
        {"position": F.col("__at") - F.col("__first") + F.col("__n_before"), "size": F.col("__n_total")}
        | ({"before": F.col("__running") + F.col("__sum_before"), "total": F.col("__sum_total")} if amount else {}))
    return rows.drop(*[c for c in rows.columns if c.startswith("__") and c not in df.columns])
