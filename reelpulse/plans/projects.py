"""Project progress reports and the project timeline bars.

Task counts are one conditional aggregate per project (partial map-side, so
the hot project costs no more than any other in the shuffle), joined back to
the small project table. Projects without tasks keep a count of 0 and a
null percentage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.columns import days_between, percent
from reelpulse.operators.relations import OPEN_PROJECT_STATUS
from reelpulse.operators.tables import append_rows, default_if_empty
from reelpulse.sources.tracker import Tracker


def task_counts(t: Tracker, project_ids: DataFrame | None = None) -> DataFrame:
    """Per project_id: all task rows and those whose status is done.

    ``project_ids`` (a ``project_id`` column drawn from the fixed-size project
    table) restricts the scan to those projects' tasks.
    """
    done = t.task_status.select(F.col("id").alias("task_status_id"), "is_done")
    tasks = t.task.select("project_id", "task_status_id")
    if project_ids is not None:
        tasks = tasks.join(project_ids, "project_id", "left_semi")
    return (
        tasks.join(done, "task_status_id", "left")
        .groupBy("project_id")
        .agg(F.count(F.lit(1)).alias("total_tasks"), F.count_if(F.col("is_done")).alias("completed_tasks"))
    )


def project_progress(t: Tracker, project_rows: DataFrame | None = None) -> DataFrame:
    """Project rows with their status name (null when missing) and task counts (0 when none).

    All projects by default; with ``project_rows`` (some rows of the project
    table) only those, and only their tasks are counted.
    """
    status = t.project_status.select(F.col("id").alias("project_status_id"), F.col("name").alias("project_status"))
    ids = None if project_rows is None else project_rows.select(F.col("id").alias("project_id"))
    counts = task_counts(t, ids).withColumnRenamed("project_id", "id")
    project = t.project if project_rows is None else project_rows
    return (
        project.select("id", "name", "project_status_id", "start_date", "end_date")
        .join(status, "project_status_id", "left")
        .join(counts, "id", "left")
        .select(
            "id",
            "name",
            "project_status",
            "start_date",
            "end_date",
            F.coalesce("total_tasks", F.lit(0).cast("bigint")).alias("total_tasks"),
            F.coalesce("completed_tasks", F.lit(0).cast("bigint")).alias("completed_tasks"),
        )
    )


def project_scan(t: Tracker) -> DataFrame:
    """Every project with its id, name and dates, unchanged."""
    return t.project.select("id", "name", "start_date", "end_date")


def project_summary(t: Tracker, open_only: bool = True) -> DataFrame:
    """Progress of every open project: task totals, length in days, percent completed.

    With ``open_only`` only the open projects' tasks are read and counted.
    """
    if open_only:
        open_ids = t.project_status.where(F.col("name") == OPEN_PROJECT_STATUS).select(
            F.col("id").alias("project_status_id")
        )
        rows = project_progress(t, t.project.join(open_ids, "project_status_id", "left_semi"))
    else:
        rows = project_progress(t)
    return rows.select(
        F.col("name").alias("project"),
        "project_status",
        "id",
        "start_date",
        "end_date",
        "total_tasks",
        "completed_tasks",
        days_between("start_date", "end_date").alias("duration"),
        F.col("id").alias("index_count"),
        percent("completed_tasks", "total_tasks").alias("perc_completed"),
    )


def project_summary_all(t: Tracker) -> DataFrame:
    """Progress of all projects, whatever their status, with Start/Finish for the timeline."""
    return project_summary(t, open_only=False).withColumns(
        {"Start": F.col("start_date"), "Finish": F.col("end_date")}
    )


def project_percent_done(t: Tracker) -> DataFrame:
    """Unrounded share of done tasks of every project; no project status involved."""
    return project_progress(t).select(
        "name",
        "id",
        "start_date",
        "end_date",
        "total_tasks",
        "completed_tasks",
        percent("completed_tasks", "total_tasks", digits=None).alias("perc_done"),
    )


def _named(df: DataFrame, name: str | DataFrame) -> DataFrame:
    """Rows whose ``name`` equals a bound value, or any name of a one-column frame of names."""
    if isinstance(name, DataFrame):
        return df.join(name.select(F.col(name.columns[0]).alias("name")), "name", "left_semi")
    return df.where(F.col("name") == F.lit(name))


def one_project_summary(t: Tracker, name: str | DataFrame) -> DataFrame:
    """Progress of the projects carrying one exact name (drill-down page).

    Only the named projects' tasks are read and counted.
    """
    return project_progress(t, _named(t.project, name)).select(
        "name",
        "id",
        "start_date",
        "end_date",
        "total_tasks",
        "completed_tasks",
        F.col("id").alias("index_count"),
        percent("completed_tasks", "total_tasks").alias("perc_completed"),
        F.col("start_date").alias("Start"),
        F.col("end_date").alias("Finish"),
        days_between("start_date", "end_date").alias("Duration"),
    )


def project_task_counts(t: Tracker) -> DataFrame:
    """Number of tasks of every project, 0 for projects without tasks."""
    return project_progress(t).select(
        "name", "id", "start_date", "end_date", F.col("total_tasks").alias("task_count")
    )


def project_count_timeline(t: Tracker, name: str | DataFrame) -> DataFrame:
    """Timeline bar(s) of the projects carrying one chosen name, with task counts of those projects only."""
    return project_progress(t, _named(t.project, name)).select(
        "name", "id", "start_date", "end_date", F.col("total_tasks").alias("task_count")
    )


def busiest_project_name(t: Tracker) -> DataFrame:
    """One-row frame: name of the project with the most task rows (ties: smallest id)."""
    per_project = t.task.groupBy("project_id").agg(F.count(F.lit(1)).alias("n"))
    return (
        t.project.join(per_project, t.project["id"] == per_project["project_id"])
        .orderBy(F.col("n").desc(), F.col("id").asc())
        .limit(1)
        .select("name")
    )


def most_common_project_name(t: Tracker) -> DataFrame:
    """One-row frame: the project name that occurs most often (ties: smallest name)."""
    return (
        t.project.groupBy("name")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col("name").asc())
        .limit(1)
        .select("name")
    )


def project_timeline(t: Tracker) -> DataFrame:
    """Bars of the open projects: dates and percent completed."""
    return project_summary(t).select("project", "id", "start_date", "end_date", "perc_completed")


# The row that a project timeline without any other shows.
FIRST_PROJECT = {"name": "", "Start": dt.date(2016, 1, 1), "Finish": dt.date(2016, 1, 1), "Duration": 0}


def project_timeline_all(t: Tracker, added: DataFrame | None = None) -> DataFrame:
    """Bars of all projects with status, dates, length and percent completed.

    ``added`` are rows of the user's own, appended by column name. With neither
    projects nor such rows, one default row is shown.
    """
    bars = project_summary_all(t).select(
        F.col("project").alias("name"),
        "id",
        "project_status",
        "Start",
        "Finish",
        F.col("duration").alias("Duration"),
        "perc_completed",
    )
    if added is not None:
        bars = append_rows(bars, added)
    first = t.spark.createDataFrame([tuple(FIRST_PROJECT.get(c) for c in bars.columns)], bars.schema)
    return default_if_empty(bars, first)


def project_done_timeline(t: Tracker) -> DataFrame:
    """Bars of all projects coloured by the unrounded share of done tasks."""
    return project_percent_done(t).select("name", "id", "start_date", "end_date", "perc_done")


# DuckDB statement of the project progress rows, used by the tests as an
# independent statement of what the reports return.
PROJECT_PROGRESS_SQL = """
with counts as (
  select t.project_id, count(*) as total_tasks, count(*) filter (where s.is_done) as completed_tasks
  from task t left join task_status s on s.id = t.task_status_id
  group by t.project_id
)
select p.id, p.name, ps.name as project_status, p.start_date, p.end_date,
       coalesce(c.total_tasks, 0)::bigint as total_tasks,
       coalesce(c.completed_tasks, 0)::bigint as completed_tasks,
       cast(p.end_date - p.start_date as integer) as duration,
       round_even(c.completed_tasks::double / nullif(c.total_tasks, 0)::double * 100.0 * 100.0, 0) / 100.0
         as perc_completed,
       c.completed_tasks::double / nullif(c.total_tasks, 0)::double * 100.0 as perc_done
from project p
left join project_status ps on ps.id = p.project_status_id
left join counts c on c.project_id = p.id
"""

PROJECT_SUMMARY_SQL = f"""
select name as project, project_status, id, start_date, end_date, total_tasks, completed_tasks,
       duration, id as index_count, perc_completed
from ({PROJECT_PROGRESS_SQL}) where project_status = 'Open'
"""

PROJECT_SUMMARY_ALL_SQL = f"""
select name as project, project_status, id, start_date, end_date, total_tasks, completed_tasks,
       duration, id as index_count, perc_completed, start_date as "Start", end_date as "Finish"
from ({PROJECT_PROGRESS_SQL})
"""

PROJECT_PERCENT_DONE_SQL = f"""
select name, id, start_date, end_date, total_tasks, completed_tasks, perc_done
from ({PROJECT_PROGRESS_SQL})
"""

PROJECT_SCAN_SQL = "select id, name, start_date, end_date from project"

PROJECT_TASK_COUNTS_SQL = f"""
select name, id, start_date, end_date, total_tasks as task_count from ({PROJECT_PROGRESS_SQL})
"""

BUSIEST_PROJECT_NAME_SQL = """
select p.name from project p join task t on t.project_id = p.id
group by p.id, p.name order by count(*) desc, p.id limit 1
"""

ONE_PROJECT_SUMMARY_SQL = f"""
select name, id, start_date, end_date, total_tasks, completed_tasks, id as index_count, perc_completed,
       start_date as "Start", end_date as "Finish", duration as "Duration"
from ({PROJECT_PROGRESS_SQL}) where name = ({BUSIEST_PROJECT_NAME_SQL})
"""

PROJECT_COUNT_TIMELINE_SQL = f"""
select name, id, start_date, end_date, task_count from ({PROJECT_TASK_COUNTS_SQL})
where name = (select name from project group by name order by count(*) desc, name limit 1)
"""

PROJECT_TIMELINE_SQL = f"""
select project, id, start_date, end_date, perc_completed from ({PROJECT_SUMMARY_SQL})
"""

PROJECT_TIMELINE_ALL_SQL = f"""
select name, id, project_status, start_date as "Start", end_date as "Finish", duration as "Duration",
       perc_completed
from ({PROJECT_PROGRESS_SQL})
"""

PROJECT_DONE_TIMELINE_SQL = f"""
select name, id, start_date, end_date, perc_done from ({PROJECT_PROGRESS_SQL})
"""
