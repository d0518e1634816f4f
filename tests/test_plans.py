"""Physical-plan checks: no Python in the jobs' plans, and scans that read only what they need."""

from __future__ import annotations

import pytest

from studyframe import config
from studyframe.jobs import exams, files, notes, questionnaire, reports, survey
from studyframe.plans import audit
from studyframe.plans.exams import sheet_pairs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")
JOBS = [survey.response_time_course, survey.cohort_time_course, survey.dimension_values, questionnaire.questionnaire_pre_post,
        exams.exam_deltas, exams.exam_delta_density, exams.facet_cells, notes.notes_timeline, files.sync_plan,
        files.participant_roster, reports.ingest_report]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def formatted_plan(spark, df) -> str:
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_in_plans(spark, data_root, job):
    text = plan_text(job(spark, str(data_root / "sf0.001")))
    assert not any(node in text for node in PYTHON_NODES)


def test_flagship_scan_is_pruned_and_filtered(spark, data_root):
    text = formatted_plan(spark, survey.response_time_course(spark, str(data_root / "sf0.001")))
    scans = [block for block in text.split("\n\n") if "Scan parquet" in block and "survey_prompts" in block]
    assert scans
    for scan in scans:
        schema = scan.split("ReadSchema:")[1]
        for unused in ("note", "focus", "timestamp_raw", "deviation_s", "moderator", "line_no"):
            assert f"{unused}:" not in schema
        assert "EqualTo(survey_type,misc)" in scan


def test_every_file_is_accounted_for(spark):
    header = ",".join(config.DASHBOARD_REQUIRED)
    listing = spark.createDataFrame([("1/final/a_responses_final.csv", 9), ("1/final/empty_responses_final.csv", 0), ("1/lux/x.csv", 5)],
                                    "rel_path string, size_bytes long")
    prompts = spark.createDataFrame([("1/final/a_responses_final.csv", header, "3", False), ("1/final/a_responses_final.csv", header, "3", True),
                                     ("1/final/b_responses_final.csv", "Response", "3", False)],
                                    "source_file string, header string, response_raw string, missed boolean")
    notes = spark.createDataFrame([], "source_file string")
    got = {r["path"]: (r["loader"], r["status"], r["rows"], r["kept"], r["size_bytes"]) for r in audit.file_loads(listing, prompts, notes).collect()}
    assert got == {"1/final/a_responses_final.csv": ("responses", "loaded", 2, 1, 9),
                   "1/final/empty_responses_final.csv": ("responses", "empty", 0, 0, 0),
                   "1/final/b_responses_final.csv": ("responses", "rejected", 1, 0, None),
                   "1/lux/x.csv": (None, "ignored", 0, 0, 5)}


def test_exam_rows_are_paired_before_they_are_unpivoted(spark):
    """The join of Pre and Post rows reads whole exam rows: no metric column on either side."""
    columns = ", ".join(f"{m.name} string" for m in config.METRICS)
    sheet = spark.createDataFrame([], f"row_no long, participant_id string, date_raw string, daily_session int, phase string, examiner string, {columns}")
    plan = sheet_pairs(sheet, None)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Generate") < plan.index("Join")
    assert plan.count("Generate inline") == 1
