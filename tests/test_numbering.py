"""Positions within groups on the largest data folder, against plain window functions."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from studyframe.jobs import survey


def same(left, right):
    return left.exceptAll(right).isEmpty() and right.exceptAll(left).isEmpty()


def test_dimension_values_are_numbered_as_text(spark, data_root):
    got = survey.dimension_values(spark, str(data_root / "sf0.1")).filter("dimension <> 'survey_type'")
    order = Window.partitionBy("dimension").orderBy("value")
    assert same(got, got.withColumn("position", F.row_number().over(order).cast("int")))
