"""Risk after five minutes, course types and ratings for publication, on small made-up runs and the test tables."""

from __future__ import annotations

from collections import Counter, defaultdict
from studyframe.plans import release, sickness

RATING = "source_file string, participant_id string, survey_type string, time_minutes double, response double"
ATTRIBUTES = "participant_id string, age double, intake_score double, recruit_group string"


def ratings(spark, runs):
    """``runs`` maps (file, participant) to the ratings given at each minute."""
    return spark.createDataFrame([(f, p, "misc", float(m), float(r)) for (f, p), course in runs.items() for m, r in course.items()], RATING)


def test_early_risk_ignores_later_ratings_of_held_out_runs(spark):
    learned = {(f"f{i}", f"{i}1"): {0: i % 3, 6: 5 if i % 3 else 0} for i in range(12)} | {("x", "21"): {0: 0, 6: 4}, ("y", "31"): {0: 2, 6: 0}}
    people = spark.createDataFrame([("11", 30.0, None, "High"), ("13", None, 20.0, None)], ATTRIBUTES)

    def risks(later):
        runs = learned | {("a", "13"): {0: 1, 7: later}, ("b", "7"): {1: 0, 8: later}, ("sick early", "3"): {0: 3, 6: 1}, ("short", "3"): {0: 1}}
        return {r["source_file"]: r["risk"] for r in sickness.early_risk(ratings(spark, runs), people).collect()}

    first, second = risks(0), risks(9)
    assert set(first) == {"a", "b"} and all(abs(first[k] - second[k]) < 1e-9 for k in first)
    assert first["a"] > first["b"]


def test_early_risk_without_or_with_uniform_runs_to_learn_from(spark):
    people = spark.createDataFrame([], ATTRIBUTES)
    held_out = {("a", "13"): {0: 1, 7: 5}}
    assert sickness.early_risk(ratings(spark, held_out), people).first()["risk"] is None
    assert sickness.early_risk(ratings(spark, held_out | {("b", "1"): {0: 1, 7: 5}}), people).first()["risk"] == 1.0


def test_courses_find_planted_types(spark):
    planted = [(0, 0, 0, 0), (1, 2, 3, 4), (6, 7, 8, 9), (5, 3, 1, 0)]
    runs = {(f"{t}-{i}", "1"): dict(zip((1, 6, 11, 16), [r + i % 2 * 0.2 for r in course])) for t, course in enumerate(planted) for i in range(6)}
    runs[("short", "1")] = {1: 0, 6: 0}
    got = {r["source_file"]: r for r in sickness.course_types(ratings(spark, runs)).collect()}
    assert len(got) == 24
    by_type = {0: 1, 1: 3, 2: 4, 3: 2}
    assert all(r["type"] == by_type[int(f[0])] and abs(r["distance"] - 0.2) < 1e-6 for f, r in got.items())


def test_courses_are_clustered_in_one_task_per_core(spark, monkeypatch):
    parts, fit, cores = [], sickness.KMeans.fit, spark.sparkContext.defaultParallelism
    monkeypatch.setattr(sickness.KMeans, "fit", lambda kmeans, points: parts.append(points.rdd.getNumPartitions()) or fit(kmeans, points))
    runs = {(str(i), "1"): dict.fromkeys((0, 5, 10, 15), i) for i in range(9)}
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(3 * cores))
    try:
        assert sickness.course_types(ratings(spark, runs)).count() == 9
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert max(parts) <= cores


def test_few_different_courses_are_types_of_their_own(spark):
    runs = {(name, "1"): dict.fromkeys((0, 5, 10, 15), level) for name, level in (("a", 4), ("b", 0), ("copy of b", 0))}
    got = {r["source_file"]: (r["type"], r["distance"]) for r in sickness.course_types(ratings(spark, runs)).collect()}
    assert got == {"a": (2, 0.0), "b": (1, 0.0), "copy of b": (1, 0.0)}
    assert sickness.course_types(ratings(spark, runs).limit(0)).count() == 0


def test_published_people_cannot_be_told_apart_by_traits(spark):
    columns = RATING + ", device_type string, session_type string, study_day int, daily_session int, recruit_group string"
    files = {str(i): f"{i}/final/x_responses_final.csv" for i in range(1, 14)}
    rows = [(files[p], p, "misc", 1.0, float(p), "d", "s", 1, 1, "stale") for p in files for _ in range(int(p))]
    rows.append((files["1"], None, "misc", 1.0, 0.0, "d", "s", 1, 1, None))
    # 1 to 6 share their traits but 6 is excluded, 7 to 10 are one too few, and nothing is known of 11 to 13
    people = spark.createDataFrame([(str(i), 25.0 if i < 7 else 60.0, None, "High") for i in range(1, 11)], ATTRIBUTES)
    excluded = spark.createDataFrame([(6, 1), (1, 0)], "pid long, exclude int")

    def publish():
        return release.publishable_ratings(spark.createDataFrame(rows, columns), people, excluded).collect()

    got = publish()
    codes = defaultdict(set)
    for row in got:
        codes[row["response"]].add(row["person"])
    assert Counter(r["response"] for r in got) == {float(i): i for i in range(1, 6)}
    assert all(len(c) == 1 for c in codes.values()) and len(set.union(*codes.values())) == 5
    assert {(r["age_bin"], r["recruit_group"]) for r in got} == {("Young (20-35)", "High")}
    assert {r["person"] for r in got}.isdisjoint(r["person"] for r in publish())
