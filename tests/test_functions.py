"""Edge cases of the column functions, on small invented rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from studyframe.functions import exam, labels, paths, text


def values(spark, col_expr, inputs, schema="v string"):
    df = spark.createDataFrame([(x,) for x in inputs], schema)
    return [r[0] for r in df.select(col_expr).collect()]


def test_to_number(spark):
    got = values(spark, text.to_number(F.col("v")), [" 3 ", "+0.50", "1e2", "skipped", "1d", "NaN", "", None, "\t4.0"])
    assert got == [3.0, 0.5, 100.0, None, None, None, None, None, 4.0]


def test_preview_counts_characters(spark):
    hundred = "é" * 100
    got = values(spark, text.preview(F.col("v")), [hundred, hundred + "x", "short"])
    assert got == [hundred, hundred + "...", "short"]


def test_threshold_and_age_bins(spark):
    assert values(spark, labels.threshold_bin(F.col("v")), [21.9, 22.0, None], "v double") == ["Low", "High", None]
    got = values(spark, labels.age_bin(F.col("v")), [15.0, 35.0, 36.0, 49.0, 50.0, None], "v double")
    assert got == ["Young (20-35)", "Young (20-35)", None, None, "Older (50+)", None]


def test_session_label(spark):
    df = spark.createDataFrame([("Seated", "Indoor"), ("Seated", None), (None, "Lab")], "t string, l string")
    got = [r[0] for r in df.select(labels.session_label(F.col("t"), F.col("l"))).collect()]
    assert got == ["Seated (Indoor)", "Seated", None]


def test_level_position(spark):
    got = values(spark, labels.level_position(F.col("v"), ["D1S1", "D1S2"]), ["D1S2", "D5S1", None])
    assert got == [1, None, None]


def test_session_number_is_exact(spark):
    assert values(spark, labels.session_number(F.col("v")), ["Morning", "Afternoon", "morning ", "Evening"]) == [
        1, 2, None, None]


def test_mean_of_list(spark):
    inputs = ["4,5,9", "4,5.,9", "4,5.5", "4,,8", "4,x", ",", "UTP", "9, 10, 10", "18,17.17", "4,.,5", None]
    got = values(spark, text.to_number(exam.mean_of_list(F.col("v"))), inputs)
    assert got[:7] == [6.0, 6.0, 4.75, 6.0, None, None, None]
    assert got[7] == pytest.approx(29 / 3)
    assert got[8] == pytest.approx(17.585)
    assert got[9:] == [None, None]


def test_fraction_denominator(spark):
    got = values(spark, exam.fraction_denominator(F.col("v")), ["20/25-1", "10/16+2", "25", "20 / 25", None])
    assert got == ["25", "16", None, None, None]


def test_failure_flag(spark):
    got = values(spark, exam.is_failure(F.col("v")), [" UTP ", " ", None, "", "Unable to perform", "3"])
    assert got == [True, True, False, False, True, False]


def test_list_metric_failures_are_never_flagged(spark):
    # The list parser rewrites the text first, so a failure token becomes NULL, not a failure.
    got = values(spark, exam.is_failure(exam.mean_of_list(F.col("v"))), ["utp", "4,5"])
    assert got == [False, False]


def test_parse_date(spark):
    inputs = ["1/28:2026", "1/8/2024", "2024-01-09", "1/10/24", "2024-1-11 9:05:00", "2/30/2024", "1/11:2024",
              "01/02/2024", None]
    got = values(spark, exam.parse_date(F.col("v")), inputs)
    assert got == [dt.datetime(2026, 1, 28), dt.datetime(2024, 1, 8), dt.datetime(2024, 1, 9),
                   dt.datetime(2024, 1, 10), dt.datetime(2024, 1, 11, 9, 5), None, None,
                   dt.datetime(2024, 1, 2), None]


def test_session_from_name(spark):
    df = spark.createDataFrame([("7_D12S2_notes.csv",), ("7_010124_notes.csv",), ("7_D1S2_x_D3S1_n.csv",)], "v string")
    day, session = paths.session_from_name(F.col("v"))
    assert [tuple(r) for r in df.select(day, session).collect()] == [(12, 2), (None, None), (1, 2)]


@pytest.mark.parametrize("path,expected", [
    ("1234/final/1234_D2S1_responses_final_010125_0900_0.csv", True),
    ("site/0042/final/x_responses_final.csv", True),
    ("1234/final/1234_D2S1_responses_final 2.csv", True),
    ("DQ/1234/final/1234_responses_final.csv", False),
    ("Dry runs/1234/final/1234_responses_final.csv", False),
    ("Dry runs/Test/final/Test_responses_final.csv", False),
    ("1234/final/1234_responses_final.CSV", False),
    ("1234/final/1234_Responses_Final.csv", False),
    ("x1234/final/1234_responses_final.csv", False),
    ("1234/notes/1234_responses_final.csv", False),
    ("final/1234_responses_final.csv", False),
    ("1234/final/sub/1234_responses_final.csv", False),
])
def test_response_file_rule(spark, path, expected):
    assert values(spark, paths.is_response_file(F.col("v")), [path]) == [expected]


@pytest.mark.parametrize("path,expected", [
    ("1019/final/1019_D1S2_notes_final_x.csv", True),
    ("1019/final/1019_Notes_final.csv", True),
    ("1019/final/1019_lux_final.csv", False),
    ("1019/notes/1019_D3S2_notes_1.csv", False),
    ("DQ/1019/final/1019_notes_final.csv", False),
    ("a/1019/final/1019_notes_final.csv", False),
    ("1019/final/1019_notes_final.txt", False),
])
def test_note_file_rule(spark, path, expected):
    assert values(spark, paths.is_note_file(F.col("v")), [path]) == [expected]


def test_numeric_text_order(spark):
    df = spark.createDataFrame([("1000",), ("999",), ("0999",), ("12",)], "v string")
    got = [r[0] for r in df.orderBy(*paths.numeric_text_order(F.col("v"))).collect()]
    assert got == ["12", "0999", "999", "1000"]
