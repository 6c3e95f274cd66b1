"""Production analyses built on the shared task relations.

Schedule breakdowns, artist and department load, late tasks, retake
leaders, stale work and a sketch-based staffing count. Each is one or two
aggregations with map-side partial aggregation, so a hot project or a
heavily assigned person costs one row per partition in the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.functions.columns import (
    SCHEDULE_COLUMNS_SQL,
    estimate_days,
    percent,
    schedule_columns,
    schedule_state,
)
from reelpulse.operators.filters import ntz_literal
from reelpulse.operators.joins import left_join_spread_nulls
from reelpulse.operators.relations import (
    OMIT_STATUS,
    OPEN_PROJECT_STATUS,
    SHOT_TYPE,
    assignee_pairs,
    entities,
    in_shot_tree,
    open_work,
    people,
    task_columns,
    task_star,
    task_statuses,
    with_project,
    with_task_status,
    with_task_type,
)
from reelpulse.plans.shots import PLACEHOLDER_SHOT
from reelpulse.sources.tracker import Tracker

# Exact task status name of work in progress.
IN_PROGRESS_STATUS = "Work In Progress"

SCHEDULE_OUTPUT = [
    "calc_duration", "calc_estimate", "status_description", "calc_status_color",
    "calc_task_real_start_date", "calc_task_end_date", "calc_task_start_date", "calc_task_due_date",
]


def task_schedule_status(t: Tracker) -> DataFrame:
    """Per task with an existing status: days, estimate, schedule state, colour and display dates."""
    rows = task_columns(t).join(task_statuses(t), "task_status_id").withColumnsRenamed(
        {
            "start_date": "task_start_date",
            "due_date": "task_due_date",
            "real_start_date": "task_real_start_date",
            "end_date": "task_end_date",
            "estimation": "task_estimation",
        }
    )
    return rows.withColumns(schedule_columns()).select("task_id", "task_status", *SCHEDULE_OUTPUT)


def open_scheduled_tasks(t: Tracker) -> DataFrame:
    """Tasks of open projects, status existing and not 'Omit', entity existing and not canceled.

    Carries the task's schedule state and colour.
    """
    ents = t.entity.select(F.col("id").alias("entity_id"), "canceled")
    rows = (
        with_task_status(with_project(task_columns(t), t), t)
        .where((F.col("project_status") == OPEN_PROJECT_STATUS) & ~F.col("task_status").eqNullSafe(F.lit(OMIT_STATUS)))
        .join(ents.where(F.col("canceled") == F.lit(False)), "entity_id")
    )
    return rows.withColumns(schedule_state("task_status", "real_start_date", "start_date", "due_date", "end_date"))


def project_status_breakdown(t: Tracker) -> DataFrame:
    """Per open project and schedule state: number of tasks and share of the project's tasks."""
    counts = open_scheduled_tasks(t).groupBy("project_id", "project", "status_description").agg(
        F.count(F.lit(1)).alias("tasks")
    )
    per_project = Window.partitionBy("project_id")
    return counts.withColumn(
        "share", F.col("tasks").cast("double") / F.sum("tasks").over(per_project).cast("double") * F.lit(100.0)
    ).select("project_id", "project", "status_description", "tasks", "share")


def artist_workload(t: Tracker) -> DataFrame:
    """Per assigned person: open tasks, estimated days and tasks flagged red."""
    # Sums per person come before the names: a service account costs a row per task of the shuffle.
    assigned = open_scheduled_tasks(t).withColumn("person_id", F.explode(F.array_distinct("assignees")))
    sums = assigned.groupBy("person_id").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.coalesce(F.sum(estimate_days("estimation")), F.lit(0.0)).alias("estimate_days"),
        F.count_if(F.col("calc_status_color") == "red").alias("red_tasks"),
    )
    return sums.join(people(t), "person_id").select("person_id", "artist", "tasks", "estimate_days", "red_tasks")


def department_due_load(t: Tracker) -> DataFrame:
    """Per department and due day: tasks due and estimated days due."""
    rows = with_task_type(open_scheduled_tasks(t).where(F.col("due_date").isNotNull()), t)
    return rows.groupBy("department", F.col("due_date").cast("date").alias("due_day")).agg(
        F.count(F.lit(1)).alias("tasks"),
        F.coalesce(F.sum(estimate_days("estimation")), F.lit(0.0)).alias("estimate_days"),
    )


def late_task_list(t: Tracker) -> DataFrame:
    """Red-flagged open tasks with the sorted list of their assigned artists ('' when none)."""
    red = with_task_type(open_scheduled_tasks(t).where(F.col("calc_status_color") == "red"), t, department=False)
    return with_artist_names(red.select("task_id", "project", "task_type", "status_description", "assignees"), t)


def with_artist_names(tasks: DataFrame, t: Tracker) -> DataFrame:
    """Task rows with ``artists``, the sorted names of their assignees, in place of the ids ('' when none)."""
    listed = tasks.withColumn("person_id", F.explode_outer(F.array_distinct(F.col("assignees"))))
    persons = people(t).withColumnRenamed("person_id", "pid")
    named = left_join_spread_nulls(listed, persons, "person_id", "pid", "task_id")
    return named.groupBy(*[c for c in tasks.columns if c != "assignees"]).agg(
        F.array_join(F.array_sort(F.collect_set("artist")), ", ").alias("artists")
    )


def retake_top_shots(t: Tracker, top: int = 20) -> DataFrame:
    """The ``top`` shots by retakes summed over their tasks (ties: smaller entity id)."""
    shots = entities(t).where(F.col("entity_type") == SHOT_TYPE).select("entity_id", F.col("entity_name").alias("shot"))
    per_entity = t.task.groupBy("entity_id").agg(
        F.sum("retake_count").alias("retakes"), F.count(F.lit(1)).alias("tasks")
    )
    order = [F.col("retakes").desc(), F.col("entity_id").asc()]
    best = per_entity.join(shots, "entity_id").orderBy(*order).limit(top)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).select(
        "rank", "entity_id", "shot", F.col("retakes").cast("bigint").alias("retakes"), "tasks"
    )


def stale_tasks(t: Tracker, as_of: dt.datetime, days: int = 30) -> DataFrame:
    """Tasks in progress whose newest work file is older than ``days`` before ``as_of`` (or missing)."""
    wip = t.task_status.where(F.col("name") == IN_PROGRESS_STATUS).select(F.col("id").alias("task_status_id"))
    tasks = t.task.select(F.col("id").alias("task_id"), "task_status_id").join(wip, "task_status_id")
    files = t.working_file.groupBy("task_id").agg(F.max("updated_at").alias("last_file_at"))
    cutoff = ntz_literal(as_of - dt.timedelta(days=days))
    rows = tasks.join(files, "task_id", "left")
    return rows.where(F.col("last_file_at").isNull() | (F.col("last_file_at") < cutoff)).select(
        "task_id", "last_file_at"
    )


def project_department_progress(t: Tracker) -> DataFrame:
    """Completion percent of each open project per department (null department is one group)."""
    done = t.task_status.select(F.col("id").alias("task_status_id"), "is_done")
    rows = (
        with_task_type(with_project(task_columns(t), t).where(F.col("project_status") == OPEN_PROJECT_STATUS), t)
        .join(done, "task_status_id", "left")
    )
    counts = rows.groupBy("project_id", "department", "project").agg(
        F.count(F.lit(1)).alias("total_tasks"), F.count_if(F.col("is_done")).alias("completed_tasks")
    )
    return counts.withColumn("perc_completed", percent("completed_tasks", "total_tasks"))


# Sketch size of the staffing count: 2^14 registers, about 0.8% standard error;
# below a few hundred distinct values the sketch keeps exact coupons.
STAFFING_SKETCH_LG_K = 14


def approx_distinct_assignees(t: Tracker, lg_k: int = STAFFING_SKETCH_LG_K) -> DataFrame:
    """Approximate number of distinct assigned people per project, from mergeable HLL sketches.

    Sketches merge map-side, so the shuffle carries one fixed-size sketch per
    project and partition whatever the number of tasks.
    """
    listed = t.task.select("project_id", F.explode_outer(F.col("assignees")).alias("person_id"))
    return listed.groupBy("project_id").agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("person_id", lg_k)), F.lit(0)).alias("artists_approx")
    )


# DuckDB statements of the analyses, independent checks of the plans above.
TASK_SCHEDULE_STATUS_SQL = f"""
select task_id, task_status, {SCHEDULE_COLUMNS_SQL}
from (select t.id as task_id, s.name as task_status, t.start_date as task_start_date,
             t.due_date as task_due_date, t.real_start_date as task_real_start_date,
             t.end_date as task_end_date, t.estimation as task_estimation
      from task t join task_status s on s.id = t.task_status_id)
"""

OPEN_SCHEDULED_TASKS_SQL = f"""
select t.*, t.id as task_id, p.name as project, s.name as task_status, sched.status_description,
       sched.calc_status_color
from task t
join project p on p.id = t.project_id
join project_status ps on ps.id = p.project_status_id
join task_status s on s.id = t.task_status_id
join entity e on e.id = t.entity_id
cross join lateral (
  select {SCHEDULE_COLUMNS_SQL}
  from (select s.name as task_status, t.start_date as task_start_date, t.due_date as task_due_date,
               t.real_start_date as task_real_start_date, t.end_date as task_end_date,
               t.estimation as task_estimation)
) sched
where ps.name = 'Open' and s.name <> 'Omit' and e.canceled = false
"""

PROJECT_STATUS_BREAKDOWN_SQL = f"""
select project_id, project, status_description, count(*) as tasks,
       count(*)::double / sum(count(*)) over (partition by project_id)::double * 100.0 as share
from ({OPEN_SCHEDULED_TASKS_SQL})
group by project_id, project, status_description
"""

ARTIST_WORKLOAD_SQL = f"""
select pe.id as person_id,
       concat_ws(' ', pe.first_name, pe.last_name) as artist,
       count(*) as tasks, coalesce(sum(o.estimation / 60.0 / 8.0), 0)::double as estimate_days,
       count(*) filter (where o.calc_status_color = 'red') as red_tasks
from (select *, unnest(list_distinct(assignees)) as pid from ({OPEN_SCHEDULED_TASKS_SQL})) o
join person pe on pe.id = o.pid
group by all
"""

DEPARTMENT_DUE_LOAD_SQL = f"""
select d.name as department, cast(o.due_date as date) as due_day, count(*) as tasks,
       coalesce(sum(o.estimation / 60.0 / 8.0), 0)::double as estimate_days
from ({OPEN_SCHEDULED_TASKS_SQL}) o
join task_type tt on tt.id = o.task_type_id
left join department d on d.id = tt.department_id
where o.due_date is not null
group by all
"""

LATE_TASK_LIST_SQL = f"""
with red as (select o.*, tt.name as task_type from ({OPEN_SCHEDULED_TASKS_SQL}) o
             join task_type tt on tt.id = o.task_type_id where o.calc_status_color = 'red'),
named as (
  select r.task_id, pe.id as pid,
         concat_ws(' ', pe.first_name, pe.last_name) as artist
  from (select task_id, unnest(list_distinct(assignees)) as person_id from red) r
  join person pe on pe.id = r.person_id
)
select red.task_id, red.project, red.task_type, red.status_description,
       coalesce((select array_to_string(list_sort(list(distinct n.artist)), ', ') from named n
                 where n.task_id = red.task_id), '') as artists
from red
"""

RETAKE_TOP_SHOTS_SQL = """
with per as (
  select e.id as entity_id, e.name as shot, sum(t.retake_count)::bigint as retakes, count(*) as tasks
  from task t join entity e on e.id = t.entity_id join entity_type et on et.id = e.entity_type_id
  where et.name = 'Shot' group by e.id, e.name
)
select * from (
  select row_number() over (order by retakes desc, entity_id)::integer as rank, entity_id, shot, retakes, tasks
  from per
) where rank <= 20
"""

STALE_TASKS_SQL = """
with last as (select task_id, max(updated_at) as last_file_at from working_file group by task_id)
select t.id as task_id, l.last_file_at
from task t join task_status s on s.id = t.task_status_id
left join last l on l.task_id = t.id
where s.name = 'Work In Progress'
  and (l.last_file_at is null or l.last_file_at < timestamp '2025-05-02 00:00:00')
"""

PROJECT_DEPARTMENT_PROGRESS_SQL = """
select t.project_id, d.name as department, p.name as project, count(*) as total_tasks,
       count(*) filter (where s.is_done) as completed_tasks,
       round_even(count(*) filter (where s.is_done)::double / count(*)::double * 100.0 * 100.0, 0) / 100.0
         as perc_completed
from task t
join project p on p.id = t.project_id
join project_status ps on ps.id = p.project_status_id
join task_type tt on tt.id = t.task_type_id
left join department d on d.id = tt.department_id
left join task_status s on s.id = t.task_status_id
where ps.name = 'Open'
group by all
"""

TASK_STATUS_COUNTS_SQL = """
select t.project_id, s.name as task_status, count(distinct t.id) as tasks
from task t left join task_status s on s.id = t.task_status_id
group by all
"""


def project_schedule_summary(t: Tracker) -> DataFrame:
    """Per open project and schedule colour: tasks and estimated days (home-page traffic light)."""
    return open_scheduled_tasks(t).groupBy("project_id", "project", "calc_status_color").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.coalesce(F.sum(estimate_days("estimation")), F.lit(0.0)).alias("estimate_days"),
    )


def artist_daily_load(t: Tracker) -> DataFrame:
    """Per artist and calendar day: estimated days of assigned open tasks, spread over their span.

    Each task's estimate is split evenly over the calendar days from its
    start day to its due day (both included); tasks without both dates, or
    due before they start, are left out. Tasks of one person with the same span
    are added up before they are spread, so a heavily assigned person has no more
    rows on a day than there are spans. Hardly any two of the spread rows in one
    task of Spark share person and day, so they are dealt out by these before
    they are added up: sums held before that would take memory for every row.
    """
    rows = (
        open_scheduled_tasks(t)
        .where(F.col("start_date").isNotNull() & F.col("due_date").isNotNull())
        .withColumns({"first_day": F.col("start_date").cast("date"), "last_day": F.col("due_date").cast("date")})
        .where(F.col("last_day") >= F.col("first_day"))
    )
    assigned = rows.withColumn("person_id", F.explode(F.array_distinct("assignees")))
    span = F.datediff("last_day", "first_day") + 1
    spans = assigned.groupBy("person_id", "first_day", "last_day").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.sum(F.coalesce(estimate_days("estimation"), F.lit(0.0)) / span).alias("share"),
    )
    spread = spans.select("person_id", F.explode(F.sequence("first_day", "last_day")).alias("day"), "tasks", "share")
    sums = spread.repartition("person_id", "day").groupBy("person_id", "day").agg(
        F.sum("tasks").alias("tasks"), F.sum("share").alias("estimate_days")
    )
    return sums.join(people(t), "person_id").select("person_id", "artist", "day", "tasks", "estimate_days")


def shot_frame_progress(t: Tracker) -> DataFrame:
    """Per open project and episode: shots and frames, and those whose tasks are all done.

    Shots are non-canceled 'Shot' entities under a scene under an episode
    with at least one task of a known status; 'Omit' tasks are ignored. A
    shot is done when every remaining task's status is done. Frames of the
    'sh000' placeholder count 0.
    """
    rows = in_shot_tree(open_work(task_star(t))).where(F.col("entity_type") == SHOT_TYPE)
    frames = F.when(F.col("entity_name") == PLACEHOLDER_SHOT, F.lit(0)).otherwise(F.coalesce("nb_frames", F.lit(0)))
    shot_keys = ["project_id", "project", "episode_id", F.col("grandparent_name").alias("episode"), "entity_id"]
    per_shot = rows.groupBy(*shot_keys).agg(F.first(frames).alias("frames"), F.bool_and("is_done").alias("done"))
    return per_shot.groupBy("project_id", "project", "episode_id", "episode").agg(
        F.count(F.lit(1)).alias("shots"),
        F.count_if("done").alias("done_shots"),
        F.sum("frames").cast("bigint").alias("frames"),
        F.coalesce(F.sum(F.when(F.col("done"), F.col("frames"))), F.lit(0)).cast("bigint").alias("done_frames"),
    )


PROJECT_SCHEDULE_SUMMARY_SQL = f"""
select project_id, project, calc_status_color, count(*) as tasks,
       coalesce(sum(estimation / 60.0 / 8.0), 0)::double as estimate_days
from ({OPEN_SCHEDULED_TASKS_SQL})
group by all
"""

ARTIST_DAILY_LOAD_SQL = f"""
with pairs as (
  select o.*, pe.id as person_id,
         concat_ws(' ', pe.first_name, pe.last_name) as artist,
         cast(o.start_date as date) as first_day, cast(o.due_date as date) as last_day
  from (select *, unnest(list_distinct(assignees)) as pid from ({OPEN_SCHEDULED_TASKS_SQL})) o
  join person pe on pe.id = o.pid
  where o.start_date is not null and o.due_date is not null and cast(o.due_date as date) >= cast(o.start_date as date)
)
select person_id, artist, cast(d.day as date) as day, count(*) as tasks,
       sum(coalesce(estimation / 60.0 / 8.0, 0) / (date_diff('day', first_day, last_day) + 1)) as estimate_days
from pairs, unnest(generate_series(first_day, last_day, interval 1 day)) as d(day)
group by all
"""


def retake_rate_by_task_type(t: Tracker) -> DataFrame:
    """Per open project and task type: tasks, tasks sent back at least once, their share, mean retakes.

    Tasks as in :func:`open_scheduled_tasks` whose task type exists; the
    share is unrounded, in percent.
    """
    rows = with_task_type(open_scheduled_tasks(t), t, department=False)
    counts = rows.groupBy("project_id", "project", "task_type").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.count_if(F.col("retake_count") > 0).alias("retaken"),
        F.avg("retake_count").alias("mean_retakes"),
    )
    return counts.withColumn("retaken_share", percent("retaken", "tasks", digits=None)).select(
        "project_id", "project", "task_type", "tasks", "retaken", "retaken_share", "mean_retakes"
    )


RETAKE_RATE_BY_TASK_TYPE_SQL = f"""
select o.project_id, o.project, tt.name as task_type, count(*) as tasks,
       count(*) filter (where o.retake_count > 0) as retaken,
       (count(*) filter (where o.retake_count > 0))::double / count(*)::double * 100.0 as retaken_share,
       avg(o.retake_count)::double as mean_retakes
from ({OPEN_SCHEDULED_TASKS_SQL}) o join task_type tt on tt.id = o.task_type_id
group by all
"""
