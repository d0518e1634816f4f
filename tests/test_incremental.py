"""Upserts, sync reruns, incremental ingestion and live summaries on invented data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from studyframe.plans import files, sync
from studyframe.sources import upsert
from studyframe.streaming import ingest, live
from tests.test_csv_files import FULL, write


def listing(spark, rows):
    return (spark.createDataFrame(rows, "rel_path string, size_bytes long, t long")
            .withColumn("modified_at", F.to_timestamp(F.col("t"))).drop("t"))


def test_upsert_replaces_whole_files_and_keeps_others(spark, scratch):
    table = str(scratch / "t")
    base = spark.createDataFrame([("a", 1, 1.0), ("a", 2, 2.0), ("b", 1, 3.0)], "source_file string, line_no int, v double")
    upsert.create(base, table, "source_file")
    new_rows = spark.createDataFrame([("a", 1, 10.0), ("c", 1, 30.0)], "source_file string, line_no int, v double")
    keys = spark.createDataFrame([("a",), ("c",)], "source_file string")
    assert upsert.upsert(spark, table, keys, new_rows, "source_file")
    got = sorted(tuple(r) for r in upsert.read(spark, table).select("source_file", "line_no", "v").collect())
    assert got == [("a", 1, 10.0), ("b", 1, 3.0), ("c", 1, 30.0)]
    assert spark.read.parquet(table + "_manifest").count() == 2
    nothing = spark.createDataFrame([], "source_file string")
    assert not upsert.upsert(spark, table, nothing, new_rows, "source_file")
    # A file replaced by no rows is gone, also when it was the table's only one.
    one = str(scratch / "one")
    upsert.create(base.filter("source_file = 'b'"), one, "source_file")
    empty = spark.createDataFrame([], "source_file string, line_no int, v double")
    assert upsert.upsert(spark, one, keys.union(spark.createDataFrame([("b",)], "source_file string")), empty,
                         "source_file")
    assert upsert.read(spark, one).count() == 0


@pytest.mark.parametrize("step", ["manifest", "commit"])
def test_failed_upsert_changes_nothing_and_can_be_repeated(spark, scratch, monkeypatch, step):
    table, schema = str(scratch / "t"), "source_file string, v double"
    upsert.create(spark.createDataFrame([("a", 1.0), ("b", 3.0)], schema), table, "source_file")
    new_rows, keys = spark.createDataFrame([("a", 10.0)], schema), spark.createDataFrame([("a",)], "source_file string")

    def values():
        return sorted(tuple(r) for r in upsert.read(spark, table).select("source_file", "v").collect())

    def fail(*_):
        raise OSError("lost")

    with monkeypatch.context() as broken:
        if step == "commit":
            broken.setattr(upsert, "commit", fail)
        else:
            broken.setattr(type(keys), "withColumn", lambda df, name, col, f=type(keys).withColumn: fail() if name == "run" else f(df, name, col))
        with pytest.raises(OSError):
            upsert.upsert(spark, table, keys, new_rows, "source_file")
    assert values() == [("a", 1.0), ("b", 3.0)]
    for value in (10.0, 20.0):
        assert upsert.upsert(spark, table, keys, new_rows.withColumn("v", F.lit(value)), "source_file")
        assert values() == [("a", value), ("b", 3.0)]


def test_sync_is_idempotent(spark, scratch):
    source = listing(spark, [("1/final/a.csv", 5, 20), ("1/final/b.csv", 6, 10), ("1/final/c.csv", 7, 10),
                             ("2/final/d.csv", 1, 1), ("1/lux/e.csv", 1, 1)])
    target_rows = [("1/final/a.csv", 4, 10), ("1/final/b.csv", 6, 10), ("9/final/old.csv", 3, 3)]
    exclusions = spark.createDataFrame([(2, 1, "withdrew")], "pid long, exclude int, reason string")
    table = str(scratch / "target")
    upsert.create(listing(spark, target_rows), table, "rel_path")
    plan = sync.sync_listing(spark, source, exclusions, table, str(scratch / "run1"))
    assert {r["rel_path"]: r["action"] for r in plan.collect()} == {
        "1/final/a.csv": "UPDATED", "1/final/b.csv": "UNCHANGED", "1/final/c.csv": "NEW"}
    after = {r["rel_path"]: (r["size_bytes"], r["modified_at"].timestamp()) for r in upsert.read(spark, table).collect()}
    assert after == {"1/final/a.csv": (5, 20), "1/final/b.csv": (6, 10), "1/final/c.csv": (7, 10),
                     "9/final/old.csv": (3, 3)}
    again = sync.sync_listing(spark, source, exclusions, table, str(scratch / "run2"))
    assert again.filter(F.col("action") != "UNCHANGED").count() == 0
    assert spark.read.parquet(table + "_manifest").count() == 2


def test_ingest_takes_each_file_once_across_runs(spark, scratch):
    src, table, ck = str(scratch / "src"), str(scratch / "raw"), str(scratch / "ck")
    row = "101,AB,Dev A,Seated,1,1,misc,t,60,60,0,{},f,False\n"
    write(src, "101/final/101_a_responses_final.csv", FULL + "\n" + row.format(1) + row.format(2))
    write(src, "DQ/101/final/101_b_responses_final.csv", FULL + "\n" + row.format(3))
    exclusions = spark.createDataFrame([(102, 1, None)], "pid long, exclude int, reason string")
    ingest.ingest_response_files(spark, src, table, ck, exclusions)
    assert ingest.read_ingested(spark, table).count() == 2
    # A file dated long before it arrives, a copy, and a file of an excluded participant.
    write(src, "101/final/101_c_responses_final.csv", FULL + "\n" + row.format(4), mtime=1_000_000)
    write(src, "101/final/101_a_responses_final 2.csv", FULL + "\n" + row.format(1))
    write(src, "102/final/102_responses_final.csv", FULL + "\n" + row.format(5))
    ingest.ingest_response_files(spark, src, table, ck, exclusions)
    ingest.ingest_response_files(spark, src, table, ck, exclusions)
    got = sorted((r["source_file"], r["line_no"], r["response_raw"]) for r in ingest.read_ingested(spark, table).collect())
    assert got == [("101/final/101_a_responses_final 2.csv", 1, "1"), ("101/final/101_a_responses_final.csv", 1, "1"),
                   ("101/final/101_a_responses_final.csv", 2, "2"), ("101/final/101_c_responses_final.csv", 1, "4")]


def test_checkpoint_does_not_grow_with_the_files(spark, scratch):
    # Invented files, many in one run.
    src, checkpoint, count = str(scratch / "src"), scratch / "ck", 200
    for i in range(count):
        write(src, f"101/final/101_{i}_responses_final.csv", FULL + "\n101,AB,Dev A,Seated,1,1,misc,t,60,60,0,1,f,False\n")
    ingest.ingest_response_files(spark, src, str(scratch / "raw"), str(checkpoint))
    assert ingest.read_ingested(spark, str(scratch / "raw")).count() == count
    taken = [line for log in (checkpoint / "sources" / "0").iterdir() if log.name.isdigit() for line in log.read_text().splitlines()]
    assert len(taken) < count / 2


def test_refresh_reads_changed_files_without_collecting_their_paths(spark, scratch, monkeypatch):
    # Invented files: one replaced, one new, one unchanged whose file must not be read.
    row, root, table = "101,AB,Dev A,Seated,1,1,misc,t,60,60,0,{},f,False\n", str(scratch / "src"), str(scratch / "clean")
    names = [f"101/final/101_{i}_responses_final.csv" for i in range(3)]
    master = spark.createDataFrame([], "row_no long, participant_id string, study_day int, session_name string, "
                                       "location string, age double, intake_score double")
    for i, name in enumerate(names):
        write(root, name, FULL + "\n" + row.format(i))
    old = spark.createDataFrame([(names[0], 1, 7.0), (names[0], 2, 7.0), (names[2], 1, 7.0)], "source_file string, line_no int, response double")
    upsert.create(old, table, "source_file")
    plan = spark.createDataFrame(list(zip(names, ("UPDATED", "NEW", "UNCHANGED"))), "rel_path string, action string")
    with monkeypatch.context() as driver:
        driver.setattr(type(plan), "collect", lambda _: 1 / 0)
        assert sync.refresh_responses(spark, root, plan, master, table)
    assert sorted(tuple(r) for r in upsert.read(spark, table).select("source_file", "line_no", "response").collect()) == [
        (names[0], 1, 0.0), (names[1], 1, 1.0), (names[2], 1, 7.0)]


def test_live_time_course_follows_arrivals(spark, scratch):
    src, raw = str(scratch / "src"), str(scratch / "raw")
    master = spark.createDataFrame([(1, "101", 1, "Morning", None)],
                                   "row_no long, participant_id string, study_day int, session_name string, location string")
    row = "{},AB,Dev A,Seated,1,1,misc,t,60,60,0,{},f,False\n"
    write(src, "101/final/101_a_responses_final.csv", FULL + "\n" + row.format(101, 1) + row.format(101, 3))

    def run():
        ingest.ingest_response_files(spark, src, raw, str(scratch / "ck1"))
        live.live_time_course(spark, raw, master, str(scratch / "out"), str(scratch / "ck2"))
        return live.read_live_time_course(spark, str(scratch / "out")).first()

    first = run()
    assert (first["mean"], first["n"], first["participants"]) == (2.0, 2, 1)
    write(src, "102/final/102_a_responses_final.csv", FULL + "\n" + row.format(102, 8))
    second = run()
    assert (second["n"], second["participants"]) == (3, 2)
    assert second["mean"] == 4.0
    assert abs(second["sem"] - (((1 - 4) ** 2 + (3 - 4) ** 2 + (8 - 4) ** 2) / 2) ** 0.5 / 3 ** 0.5) < 1e-12


def test_replayed_batches_change_no_live_result(spark, scratch, monkeypatch):
    src, raw, checkpoint = str(scratch / "src"), str(scratch / "raw"), str(scratch / "ck")
    master = spark.createDataFrame([], "row_no long, participant_id string, study_day int, session_name string, location string")
    row = "{},AB,Dev A,Seated,1,1,misc,t,60,60,0,{},f,False\n"
    outputs = {name: str(scratch / name) for name in ("course", "flags")}

    def follow():
        live.live_time_course(spark, raw, master, outputs["course"], str(scratch / "ck-course"))
        live.live_outcome_flags(spark, raw, outputs["flags"], str(scratch / "ck-flags"))
        course = live.read_live_time_course(spark, outputs["course"]).first()
        flags = live.read_live_outcome_flags(spark, outputs["flags"]).collect()
        return (course["mean"], course["n"], course["participants"]), {r["participant_id"]: r["outcome"] for r in flags}

    def forget_last(log):
        """Lose the record that the last batch was done, as a crash right after its work does."""
        last = max((p for p in (log / "commits").iterdir() if p.name.isdigit()), key=lambda p: int(p.name))
        last.unlink()
        (log / "commits" / f".{last.name}.crc").unlink(missing_ok=True)

    write(src, "101/final/101_a_responses_final.csv", FULL + "\n" + row.format(101, 1) + row.format(101, 2))
    ingest.ingest_response_files(spark, src, raw, checkpoint)
    assert follow() == ((1.5, 2, 1), {"101": "No"})
    forget_last(scratch / "ck")
    forget_last(scratch / "ck-course")
    ingest.ingest_response_files(spark, src, raw, checkpoint)
    assert follow() == ((1.5, 2, 1), {"101": "No"})

    # A batch that is written but not listed is not read, and is read once after its replay.
    write(src, "102/final/102_a_responses_final.csv", FULL + "\n" + row.format(102, 6))
    with monkeypatch.context() as broken:
        broken.setattr(ingest.commits, "add", lambda *_: 1 / 0)
        with pytest.raises(Exception, match="ZeroDivisionError"):
            ingest.ingest_response_files(spark, src, raw, checkpoint)
    assert follow() == ((1.5, 2, 1), {"101": "No"})
    ingest.ingest_response_files(spark, src, raw, checkpoint)
    assert follow() == ((3.0, 3, 2), {"101": "No", "102": "Yes"})


def test_roster_orders_numerically(spark):
    src = listing(spark, [("1000/final/a.csv", 1, 1), ("999/x.csv", 1, 1), ("DQ/5/final/a.csv", 1, 1), ("Test/a.csv", 1, 1)])
    got = [(r["participant_id"], r["roster_order"]) for r in files.roster(src).orderBy("roster_order").collect()]
    assert got == [("999", 1), ("1000", 2)]
