"""What the reports send between tasks and write: names stay out of joins, rows are not dealt out twice."""

from __future__ import annotations

import datetime as dt
import glob

import pytest
from pyspark.sql import functions as F

from studio import small_studio
from support import assert_rows_close, spark_rows
from reelpulse.operators.relations import write_shared_tasks
from reelpulse.plans import comments, insights


@pytest.fixture(scope="module")
def studio(spark):
    return small_studio(spark)


def plan_of(df) -> list[str]:
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def test_shared_tasks_without_a_layout_by_project(studio, scratch_dir):
    laid_out = write_shared_tasks(studio, f"{scratch_dir}/by_project")
    plain = write_shared_tasks(studio, f"{scratch_dir}/plain", by_project=False)
    assert glob.glob(f"{scratch_dir}/by_project/project_id=*") and not glob.glob(f"{scratch_dir}/plain/project_id=*")
    assert_rows_close(spark_rows(plain.select(*laid_out.columns)), spark_rows(laid_out))


def test_daily_load_holds_no_sums_while_it_spreads_tasks(spark, studio):
    plan = plan_of(insights.artist_daily_load(studio))
    spread = next(k for k, line in enumerate(plan) if "Generate explode(sequence(" in line)
    dealt = max(k for k in range(spread) if "Exchange " in plan[k])
    assert not [line for line in plan[dealt:spread] if "Aggregate" in line]


def test_daily_load_adds_up_tasks_of_equal_and_other_spans(studio):
    monday = dt.datetime(2025, 6, 2)
    start = F.expr("timestamp_ntz '2025-06-02 00:00:00'")
    due = start + F.make_dt_interval(F.col("id") % 2)
    t = studio.with_table("task", studio.task.withColumns({"start_date": start, "due_date": due, "estimation": F.lit(960.0)}))
    work = insights.open_scheduled_tasks(t).select("task_id", F.explode(F.array_distinct("assignees")).alias("person_id"))
    want = {}
    people = {r.id for r in studio.person.collect()}
    for task, person in work.collect():
        for k in range(1 + task % 2) if person in people else ():
            tasks, days = want.get((person, k), (0, 0.0))
            want[person, k] = (tasks + 1, days + 2 / (1 + task % 2))
    got = {(r.person_id, (r.day - monday.date()).days): (r.tasks, r.estimate_days) for r in insights.artist_daily_load(t).collect()}
    assert got == want and max(n for n, _ in want.values()) > 1
