"""Planning, review and publishing jobs on the small studio, and forecasts on held-out tasks."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from studio import MONDAY, day, small_studio
from support import data_dir
from reelpulse import jobs
from reelpulse.plans import planning, reviews, timelines
from reelpulse.sources.snapshot import last_commit, latest_snapshot
from reelpulse.sources.schema import DAY_OFF, PREVIEW_FILE, TASK_COMMENT
from reelpulse.sources.tracker import Tracker


@pytest.fixture(scope="module")
def studio(spark):
    return small_studio(spark)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def date(n: int) -> dt.date:
    return day(n).date()


def test_capacity_counts_each_working_day_off_once(spark, studio):
    off = [(1, 1, date(1), date(2), None), (2, 1, date(2), None, None), (3, 1, date(4), date(7), None),
           (4, 1, date(3), date(2), "ends before it starts"), (5, 2, date(5), date(6), "a weekend")]
    t = studio.with_table("day_off", spark.createDataFrame(off, DAY_OFF))
    assert set(rows(planning.department_capacity_gap(t))) == {
        ("Animation", date(0), 1.5, 2, 7, 5.5, False),
        (None, date(0), 0.125, 1, 2, 1.875, False),
        (None, date(7), 0.25, 1, 4, 3.75, False),
    }


def test_burndown_has_every_week(studio):
    later = studio.task.withColumn("due_date", F.when(F.col("id") == 104, F.lit(day(14))).otherwise(F.col("due_date")))
    burndown = planning.project_burndown(studio.with_table("task", later)).orderBy("project_id", "week_end")
    assert [tuple(r) for r in burndown.collect()] == [
        (10, date(6), "Film", 1.75, 0.25, 1.75), (10, date(13), "Film", 1.75, 0.25, 1.75),
        (10, date(20), "Film", 1.75, 0.0, 1.75), (11, date(6), "Short", 0.125, 0.0, 0.0),
    ]


def test_a_task_can_start_when_earlier_work_is_done(studio):
    assert rows(planning.startable_tasks(studio)) == []
    done = F.when(F.col("id") == 100, F.lit(32)).otherwise(F.col("task_status_id")).cast("long")
    t = studio.with_table("task", studio.task.withColumn("task_status_id", done))
    assert rows(planning.startable_tasks(t)) == [(102, "Film", "ep01_sq01_sh010", "Lighting", None, "")]


def test_earliest_finish(spark, studio):
    june = dt.date(2025, 6, 2)
    assert rows(planning.earliest_finish_forecast(studio, dt.datetime(2025, 6, 1))) == [
        (10, 3, "Film", "sh010", 1.0, june, date(4), 87), (10, 4, "Film", "sh020", 0.5, june, date(6), 85),
        (10, 5, "Film", "Lantern", 0.25, june, date(10), 81),
    ]
    friday = dt.date(2025, 6, 6)
    lengths = spark.createDataFrame([(n,) for n in (0.0, 1.0, 1.5, 5.0, 6.0, 7.0)], "n double")
    got = [r[0].day for r in lengths.select(planning.workday(friday, F.col("n"))).collect()]
    assert got == [6, 6, 9, 12, 13, 16]


def test_preview_states_and_missing_previews(spark, studio):
    files = [(7, 2, "png", MONDAY), (9, None, None, MONDAY)]
    t = studio.with_table("preview_file", spark.createDataFrame(files, PREVIEW_FILE))
    shown = reviews.shown_previews(t)
    assert rows(reviews.preview_review_state(t, shown)) == [
        (7, True, 2, 1, MONDAY, "Work In Progress"), (8, False, None, 1, MONDAY, "Work In Progress"),
        (9, True, None, 0, None, None),
    ]
    assert rows(reviews.missing_previews(t, shown).select("comment_id", "preview_file_id")) == [(1, 8)]


def test_status_stays(spark, studio):
    said = [(1, 31, 0), (2, 31, 1), (3, 32, 3), (4, 31, 4), (5, 32, 6), (6, 32, 7)]
    given = [(i, 100, 1, status, None, "{}", None, None, day(n), day(n)) for i, status, n in reversed(said)]
    t = studio.with_table("task_comment", spark.createDataFrame(given, TASK_COMMENT))
    assert rows(reviews.status_bottlenecks(t, reviews.status_history(t))) == [
        (40, 31, "Animation", "Work In Progress", 2, 0, 2.5, 2.5), (40, 32, "Animation", "Done", 2, 1, 1.0, 1.0)]


def test_median_stays_equal_a_plain_median(spark):
    t = Tracker(spark, data_dir("sf0.01"))
    history = reviews.status_history(t)
    lengths: dict = {}
    for r in history.where("until is not null").collect():
        lengths.setdefault((r.task_type_id, r.task_status_id), []).append((r.until - r.since) / dt.timedelta(days=1))
    got = {(r.task_type_id, r.task_status_id): r.median_days for r in reviews.status_bottlenecks(t, history).collect()}
    assert {k for k, v in got.items() if v is not None} == set(lengths)
    for key, values in lengths.items():
        assert got[key] == pytest.approx(statistics.median(values), abs=1e-9)


def test_timelines_follow_the_choices(studio):
    everything = timelines.timelines_for_choices(studio, day(0))
    assert rows(everything.groupBy("timeline").count()) == [("artists", 4), ("comments", 2), ("details", 1)]
    chosen = timelines.timelines_for_choices(studio, day(0), {"artist": ["Bo"], "department": ["Animation"], "episode": []})
    assert rows(chosen.groupBy("timeline").count()) == [("artists", 1), ("comments", 2), ("details", 1)]
    assert timelines.timelines_for_choices(studio, day(0), {"department": ["Lighting"]}).count() == 0


def test_published_runs_agree_and_are_readable(spark):
    root = data_dir("sf0.001")
    before = last_commit(spark, jobs.work_folder(spark, root, "published"))[0]
    first, second = rows(jobs.nightly_publish(spark, root)), rows(jobs.nightly_publish(spark, root))
    assert first == second and len(first) == 14
    newest = latest_snapshot(spark, jobs.work_folder(spark, root, "published"))
    assert newest.endswith(f"/v{before + 2:010d}")
    for name, count in second:
        assert spark.read.parquet(f"{newest}/{name}").count() == count


def test_forecast_beats_the_usual_duration(spark):
    root = data_dir("sf0.1")
    predicted = jobs.task_duration_forecast(spark, root)
    assert predicted.where("predicted_duration is null or isnan(predicted_duration) or predicted_duration < 0").count() == 0
    tasks = Tracker(spark, root).task.select(F.col("id").alias("task_id"), "task_type_id", "duration")
    done = Tracker(spark, root).task_status.where("is_done").select(F.col("id").alias("task_status_id"))
    finished = Tracker(spark, root).task.join(done, "task_status_id").where("duration is not null and id % 5 <> 0")
    usual = finished.groupBy("task_type_id").agg(F.median("duration").alias("usual"))
    held = predicted.where("held_out").join(tasks, "task_id").join(usual, "task_type_id")
    ours, plain = held.agg(F.avg(F.abs(F.col("predicted_duration") - F.col("duration"))), F.avg(F.abs(F.col("usual") - F.col("duration")))).first()
    assert ours < 0.8 * plain
