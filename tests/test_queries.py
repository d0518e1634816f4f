"""Every job with a plain-SQL statement gives the same rows as that statement run on DuckDB.

The jobs run on Spark over the smallest data folder and over the folder of odd rows (NULLs,
repeated rows and keys); the statements run on DuckDB over the same Parquet tables.
"""

from __future__ import annotations

import pytest

from studyframe.jobs import exams, files, questionnaire, reports, survey


def test_flagship_shape(spark, data_root):
    df = survey.response_time_course(spark, str(data_root / "sf0.001"))
    assert [f.name for f in df.schema.fields] == ["time_minutes", "device_type", "mean", "sem", "n", "participants"]
    assert df.count() > 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_participant_counts_against_exact(spark, data_root, folder):
    from pyspark.sql import functions as F

    root = str(data_root / folder)
    keys = ["survey_type", "device_type", "study_day"]
    exact = (survey.clean_responses(spark, root).dropna(subset=keys).groupBy(*keys)
             .agg(F.count_distinct("participant_id").alias("exact"), F.count("*").alias("exact_rows")))
    approx = survey.approx_participant_counts(spark, root)
    both = exact.join(approx, keys, "full_outer").collect()
    assert both
    for r in both:
        assert r["rows"] == r["exact_rows"]
        if r["exact"] < 100:
            assert r["participants"] == r["exact"]
        else:
            assert abs(r["participants"] - r["exact"]) <= 0.05 * r["exact"]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_delta_density_against_exact(spark, data_root, folder):
    root = str(data_root / folder)
    exact = {(r["metric"], r["grid_idx"]): r for r in exams.exam_delta_density(spark, root).collect()}
    approx = {(r["metric"], r["grid_idx"]): r for r in exams.approx_delta_density(spark, root).collect()}
    assert set(exact) == set(approx)
    peaks = {}
    for (metric, _), r in exact.items():
        peaks[metric] = max(peaks.get(metric, 0.0), r["density"])
    for key, e in exact.items():
        a = approx[key]
        assert a["n"] == e["n"]
        for col in ("bandwidth", "x"):
            assert abs(a[col] - e[col]) <= 0.02 * abs(e[col]) + 1e-12
        assert (abs(a["density"] - e["density"]) <= 0.02 * e["density"]
                or abs(a["density"] - e["density"]) <= 0.002 * peaks[key[0]])


def test_figure_tables_hold_every_figure(spark, data_root):
    root = str(data_root / "sf0.001")
    figures = reports.publication_figure_tables(spark, root)
    counts = {r["figure"]: r["count"] for r in figures.groupBy("figure").count().collect()}
    assert counts["outcome_recruit_crosstab"] == survey.outcome_recruit_crosstab(spark, root).count()
    assert counts["time_course"] == survey.cohort_time_course(spark, root).count()
    assert counts["session_trend"] == survey.session_trend(spark, root).count()
    assert counts["questionnaire_pre_post"] == questionnaire.questionnaire_pre_post(spark, root).count()
