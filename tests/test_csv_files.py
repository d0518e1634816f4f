"""The header-bound CSV reader and the file-tree loaders on small invented folder trees."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from studyframe import config
from studyframe.plans import  responses
from studyframe.streaming import ingest as streaming_ingest

FULL = ("Participant ID,Moderator Initials,Device Type,Session Type,Study Day,Daily Session,Survey Type,Timestamp,"
        "Global Time (seconds),Target Time (seconds),Deviation (seconds),Response,Focus,Missed")
OLD = ("Participant ID,Moderator Initials,Device Type,Session Type,Survey Type,Timestamp,Global Time (seconds),"
       "Target Time (seconds),Deviation (seconds),Response,Missed")
NO_TARGET = ("Participant ID,Moderator Initials,Device Type,Session Type,Study Day,Daily Session,Survey Type,"
             "Timestamp,Global Time (seconds),Deviation (seconds),Response,Focus,Missed")


def write(root, rel, text, mtime=1_700_000_000):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)
    os.utime(path, (mtime, mtime))


def make_tree(root):
    # Invented survey files: two header variants, one file without Response, decoys and odd names.
    write(root, "101/final/101_D1S1_responses_final_0.csv",
          FULL + "\n101,AB,Dev A,Seated,1,1,misc,t,61.5,60,1.5, 3,f,False\n"
          "101,AB,Dev A,Seated,1,1,misc,t,121.0,,1,skipped,f,\n101,AB,Dev A,Seated,1,1,misc,t,181,180,1,4.0,f,True\n")
    write(root, "101/final/101_D1S1_responses_final_0 2.csv", FULL + "\n101,AB,Dev A,Seated,1,1,misc,t,61.5,60,1.5,5,f,False\n")
    write(root, "0102/final/0102_old_responses_final_1.csv", OLD + "\n102,CD,Dev B,Walking,misc,t,30,,0,2,False\n")
    write(root, "103/final/103_D2S2_responses_final_2.csv", NO_TARGET + "\n103,CD,Dev B,Vehicle,2,2,eyestrain,t,300,0,\"\",f,\n")
    write(root, "104/final/104_responses_final_bad.csv", "Participant ID,Study Day,Daily Session\n104,1,1\n")
    write(root, "DQ/105/final/105_responses_final.csv", FULL + "\n105,AB,Dev A,Seated,1,1,misc,t,60,60,0,9,f,False\n")
    write(root, "Dry runs/106/final/106_responses_final.csv", FULL + "\n106,AB,Dev A,Seated,1,1,misc,t,60,60,0,9,f,False\n")
    write(root, "107/final/107_D1S1_lux_final_1.csv", "Start_End,Location,Iteration,Lux_value\nS,L,1,5\n")
    write(root, "108/final/108+x_responses_final.csv", FULL + "\n108,AB,Dev A,Seated,1,1,misc,t,60,60,0,1,f,False\n")
    write(root, "109/final/109_header_only_responses_final.csv", FULL + "\n")
    write(root, "110/final/110_empty_responses_final.csv", "")


def test_header_drift_binds_by_name(spark, scratch):
    root = str(scratch)
    make_tree(root)
    read = responses.read_response_files(spark, root)
    rows = {(r["source_file"], r["line_no"]): r for r in read.rows.collect()}
    assert ("DQ/105/final/105_responses_final.csv", 1) not in rows
    assert not any(k[0].startswith("Dry runs") or "lux" in k[0] for k in rows)
    old = rows[("0102/final/0102_old_responses_final_1.csv", 1)]
    assert old["study_day"] is None and old["daily_session"] is None and old["response_raw"] == "2"
    assert old["target_s"] is None and old["global_s"] == 30.0 and old["missed"] is False
    first = rows[("101/final/101_D1S1_responses_final_0.csv", 1)]
    assert first["response_raw"] == " 3" and first["target_s"] == 60.0 and first["study_day"] == 1
    assert rows[("101/final/101_D1S1_responses_final_0.csv", 2)]["missed"] is None
    assert rows[("103/final/103_D2S2_responses_final_2.csv", 1)]["response_raw"] == ""
    assert ("108/final/108+x_responses_final.csv", 1) in rows
    assert ("101/final/101_D1S1_responses_final_0 2.csv", 1) in rows
    files = {r["source_file"]: r for r in read.files.collect()}
    assert files["109/final/109_header_only_responses_final.csv"]["rows"] == 0
    assert files["110/final/110_empty_responses_final.csv"]["reason"] == "the file is empty"


def test_clean_rows_from_files(spark, scratch):
    root = str(scratch)
    make_tree(root)
    raw = responses.read_response_files(spark, root).rows
    clean = {(r["source_file"], r["line_no"]): r for r in responses.clean_rows(raw, config.DASHBOARD_REQUIRED).collect()}
    assert set(clean) == {("101/final/101_D1S1_responses_final_0.csv", 1), ("101/final/101_D1S1_responses_final_0 2.csv", 1),
                          ("108/final/108+x_responses_final.csv", 1)}
    assert clean[("101/final/101_D1S1_responses_final_0.csv", 1)]["time_minutes"] == 1.0
    cohort = responses.clean_rows(raw, config.COHORT_REQUIRED)
    old = cohort.filter(F.col("source_file").startswith("0102")).first()
    assert old["time_minutes"] is None and old["response"] == 2.0
    rejected = {r["source_file"]: r["missing_columns"] for r in responses.rejected_files(raw).collect()}
    assert rejected == {"0102/final/0102_old_responses_final_1.csv": "Study Day, Daily Session",
                        "104/final/104_responses_final_bad.csv": "Response"}


def test_union_and_ids(spark):
    from studyframe.operators.clean import normalize_id, union_by_name

    a = spark.createDataFrame([("0123", 1)], "id string, x int")
    b = spark.createDataFrame([("Test",)], "id string")
    out = union_by_name([a, b]).select(normalize_id(F.col("id")).alias("id"), "x").collect()
    assert [tuple(r) for r in out] == [("123", 1), ("Test", None)]


def test_unnamed_cells_keep_their_place_and_rejects_have_a_reason(spark, scratch):
    # Invented files: an unnamed column in the middle, and a row longer than its header.
    root = str(scratch)
    header = FULL.replace("Device Type,", "Device Type,,")
    write(root, "101/final/101_D1S2_responses_final_0.csv", header + "\n101,AB,Dev A,x,Seated,1,2,misc,t,61.5,60,1.5,7,f,False\n")
    write(root, "102/final/102_D1S1_responses_final_0.csv", FULL + "\n102,AB,Dev A,Seated,1,1,misc,t,61.5,60,1.5,7,f,False,more\n")
    read = responses.read_response_files(spark, root)
    row = read.rows.first()
    assert (row["survey_type"], row["daily_session"], row["response_raw"]) == ("misc", 2, "7")
    rejected = read.files.filter("rejected").collect()
    assert [(r["source_file"][:3], r["reason"]) for r in rejected] == [("102", "a row is longer than the header")]


def test_headers_of_any_width_load_whole(spark, scratch):
    # Invented files with 40 and 300 columns, the known ones last.
    root = str(scratch / "tree")
    for pid, extra in ((101, 26), (102, 286)):
        header = "".join(f"Sensor {i}," for i in range(extra)) + FULL
        write(root, f"{pid}/final/{pid}_D1S1_responses_final_0.csv",
              header + "\n" + f"{',' * extra}{pid},AB,Dev A,Seated,1,1,misc,t,61.5,60,1.5,7,f,False\n" * 2)
    read = responses.read_response_files(spark, root)
    want = {(str(pid), line, "7") for pid in (101, 102) for line in (1, 2)}
    assert {(r["participant_id"], r["line_no"], r["response_raw"]) for r in read.rows.collect()} == want
    assert read.files.filter("rejected").count() == 0
    streaming_ingest.ingest_response_files(spark, root, str(scratch / "raw"), str(scratch / "checkpoint"))
    assert {(r["participant_id"], r["line_no"], r["response_raw"]) for r in
            streaming_ingest.read_ingested(spark, str(scratch / "raw")).collect()} == want


def test_rows_and_report_come_from_one_reading(spark, scratch):
    # An invented file that grows after it was read.
    root, name, row = str(scratch), "101/final/101_D1S1_responses_final_0.csv", "\n101,AB,Dev A,Seated,1,1,misc,t,61.5,60,1.5,7,f,False"
    write(root, name, FULL + row)
    read = responses.read_response_files(spark, root)
    write(root, name, FULL + row * 3)
    assert read.rows.count() == 1 and read.files.first()["rows"] == 1


def most_tasks(spark, group):
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(stage) for job in tracker.getJobIdsForGroup(group) for stage in tracker.getJobInfo(job).stageIds]
    return max(stage.numTasks for stage in stages if stage)


def test_many_folders_are_listed_in_few_tasks(spark, scratch):
    # Invented files, one in each folder.
    root, folders = str(scratch / "tree"), 5 * spark.sparkContext.defaultParallelism + 40
    for pid in range(folders):
        write(root, f"{pid}/final/{pid}_D1S1_responses_final_0.csv", FULL + f"\n{pid},AB,Dev A,Seated,1,1,misc,t,61.5,60,1.5,7,f,False\n")
    try:
        spark.sparkContext.setJobGroup("read-folders", "")
        assert responses.read_response_files(spark, root).rows.count() == folders
        spark.sparkContext.setJobGroup("ingest-folders", "")
        streaming_ingest.ingest_response_files(spark, root, str(scratch / "raw"), str(scratch / "checkpoint"))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert streaming_ingest.read_ingested(spark, str(scratch / "raw")).count() == folders
    assert most_tasks(spark, "read-folders") < folders and most_tasks(spark, "ingest-folders") < folders
