"""Weekly flow, archivable files, changes between extracts, artists' queues and the odds of projects."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import numpy as np
import pytest

from studio import MONDAY, day, small_studio, task
from support import assert_same_rows, data_dir
from reelpulse import jobs
from reelpulse.plans import files, queues, reviews
from reelpulse.plans.changes import table_changes
from reelpulse.plans.insights import open_scheduled_tasks
from reelpulse.sources.schema import TASK
from reelpulse.sources.tracker import Tracker


@pytest.fixture(scope="module")
def studio(spark):
    return small_studio(spark)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_flow_and_cleanup_equal_their_statements(spark, scale):
    root = data_dir(scale)
    assert_same_rows(jobs.status_flow_weekly(spark, root), reviews.STATUS_FLOW_WEEKLY_SQL, root)
    assert_same_rows(jobs.work_file_cleanup(spark, root), files.SPACE_GAINED_SQL, root)


def test_nothing_is_left_to_archive_afterwards(spark):
    t = Tracker(spark, data_dir("sf0.01"))
    gone = files.file_states(t).where("superseded").select("id")
    assert gone.count() > 0
    kept = t.with_table("working_file", t.working_file.join(gone, "id", "left_anti").select(t.working_file.columns))
    assert files.file_states(kept).where("superseded").count() == 0


def test_changes_between_two_extracts(spark, studio):
    moved = task(100, 10, 3, 40, 32, 480.0, 2.0, 1, 0, 5, 1, 3, [2, 1, None])
    new = task(107, 10, 3, 40, 30, None, None, 0, None, None, None, None, [])
    later = studio.task.where("id not in (100, 106)").union(spark.createDataFrame([moved, new], TASK))
    got = {tuple(r) for r in table_changes(studio.task, later).collect()}
    due = [str(day(n)) for n in (4, 5)]
    assert got == {(100, "changed", "task_status_id", "31", "32"), (100, "changed", "due_date", *due),
                   (106, "removed", None, None, None), (107, "added", None, None, None)}
    turned = {"added": "removed", "removed": "added", "changed": "changed"}
    back = {tuple(r) for r in table_changes(later, studio.task).collect()}
    assert back == {(i, turned[c], f, new, old) for i, c, f, old, new in got}
    assert table_changes(later, later).count() == 0


def plain_finish(tasks, active, days_off, today):
    """Finish day of each task when every artist works minute by minute through a calendar."""
    finish = defaultdict(lambda: None)
    for person in active:
        own = [r for r in tasks if person in (r.assignees or [])]
        day_, left = today - dt.timedelta(days=1), 0.0
        for r in sorted(own, key=lambda r: (r.due_date is None, r.due_date or dt.datetime.min, r.task_id)):
            minutes = max(0.0, r.estimation or 0.0)
            while minutes > left + 1e-6:
                minutes, left = minutes - left, 0.0
                day_ += dt.timedelta(days=1)
                if day_.weekday() < 5 and day_ not in days_off[person]:
                    left = 480.0
            left -= minutes
            finish[r.task_id] = max(finish[r.task_id] or today, day_)
    return finish


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_queues_equal_a_walk_through_the_calendar(spark, scale):
    root, today = data_dir(scale), dt.date(2025, 6, 1)
    t = Tracker(spark, root)
    tasks = open_scheduled_tasks(t).where("not is_done").collect()
    days_off = defaultdict(set)
    for r in t.day_off.collect():
        last = r.end_date or r.start_date
        days_off[r.person_id] |= {r.start_date + dt.timedelta(days=k) for k in range((last - r.start_date).days + 1)}
    want = plain_finish(tasks, [r.id for r in t.person.where("active").collect()], days_off, today)
    got = jobs.artist_queue_forecast(spark, root).collect()
    assert len(got) == len(tasks)
    assert {r.task_id: r.finish_day for r in got} == {r.task_id: want[r.task_id] for r in tasks}
    assert all(r.slip_days == (r.finish_day - r.due_day).days for r in got if r.finish_day and r.due_day)


def test_odds_of_a_steady_and_a_stuck_project():
    assert queues.weeks_needed(10.0, np.full(12, 2.0), (0.5, 0.85), 1) == [5, 5]
    assert queues.weeks_needed(0.0, np.zeros(12), (0.5, 0.85), 1) == [0, 0]
    assert queues.weeks_needed(1.0, np.zeros(12), (0.5, 0.85), 1) == [None, None]
    # One week in twelve delivers: n weeks bring it with odds 1 - (11/12) ** n.
    pace = np.array([1.0] + [0.0] * 11)
    exact = [math.ceil(math.log(1 - p) / math.log(11 / 12)) for p in (0.5, 0.85)]
    assert all(abs(a - b) <= 1 for a, b in zip(queues.weeks_needed(1.0, pace, (0.5, 0.85), 1), exact))


def test_finish_odds_of_projects(spark, studio):
    as_of = MONDAY + dt.timedelta(days=6)
    got = {r.project: r for r in queues.project_finish_odds(studio, as_of).collect()}
    assert got["Film"].remaining_days == 1.75 and got["Film"].weeks_50 is None  # nothing of it was finished
    assert (got["Short"].remaining_days, got["Short"].weeks_50, got["Short"].weeks_85) == (0.0, 0, 0)
    assert [tuple(r) for r in queues.project_finish_odds(studio, as_of).orderBy("project_id").collect()] == [tuple(got[p]) for p in ("Film", "Short")]
