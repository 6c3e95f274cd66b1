"""Planning ahead: overbooked weeks, burndown, possible finish dates and work that can start.

All build on the tasks of open projects (``open_scheduled_tasks``) and add up
before they shuffle, so the largest project costs a row per group and task of
the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.functions.columns import TODO_STATUS, estimate_days
from reelpulse.operators.relations import with_task_type
from reelpulse.plans.artists import task_paths
from reelpulse.plans.insights import open_scheduled_tasks, with_artist_names
from reelpulse.sources.tracker import Tracker

WORKDAYS = 5  # Monday to Friday


def _monday(day: Column) -> Column:
    return F.trunc(day.cast("date"), "week")


def _days_off(t: Tracker, person_weeks: DataFrame) -> DataFrame:
    """Rows (person_id, week_start, days): working days of the week that the person has off."""
    spans = t.day_off.select("person_id", F.col("start_date").alias("first"), F.coalesce("end_date", "start_date").alias("last"))
    first = F.greatest(F.datediff("first", "week_start"), F.lit(0))
    last = F.least(F.datediff("last", "week_start"), F.lit(WORKDAYS - 1))
    # One bit per working day, so that overlapping spans count a day once.
    bits = F.filter(F.sequence(F.lit(0), F.lit(WORKDAYS - 1)), lambda d: d.between(first, last))
    mask = F.aggregate(bits, F.lit(0), lambda m, d: m.bitwiseOR(F.element_at(F.lit([1 << d for d in range(WORKDAYS)]), d + 1)))
    return (
        person_weeks.select("person_id", "week_start")
        .distinct()
        .join(spans.where("last >= first"), "person_id")
        .where((F.col("first") < F.date_add("week_start", WORKDAYS)) & (F.col("last") >= F.col("week_start")))
        .groupBy("person_id", "week_start")
        .agg(F.bit_count(F.bit_or(mask)).alias("days"))
    )


def department_capacity_gap(t: Tracker) -> DataFrame:
    """Per department and week: estimated days due against the days that its assigned artists can work."""
    due = with_task_type(open_scheduled_tasks(t).where(F.col("due_date").isNotNull()), t).withColumn(
        "week_start", _monday(F.col("due_date"))
    )
    demand = due.groupBy("department", "week_start").agg(
        F.coalesce(F.sum(estimate_days("estimation")), F.lit(0.0)).alias("estimate_days")
    )
    assigned = due.select("department", "week_start", F.explode("assignees").alias("person_id")).distinct()
    active = t.person.where("active").select(F.col("id").alias("person_id"))
    staff = assigned.join(active, "person_id", "left_semi")
    capacity = (
        staff.join(_days_off(t, staff), ["person_id", "week_start"], "left")
        .groupBy(F.col("department").alias("staffed"), F.col("week_start").alias("week"))
        .agg(
            F.count(F.lit(1)).alias("artists"),
            F.sum(WORKDAYS - F.coalesce("days", F.lit(0))).cast("bigint").alias("capacity_days"),
        )
    )
    same = F.col("department").eqNullSafe(F.col("staffed")) & (F.col("week_start") == F.col("week"))
    none = F.lit(0).cast("bigint")
    return (
        demand.join(capacity, same, "left")
        .select("department", "week_start", "estimate_days", F.coalesce("artists", none).alias("artists"),
                F.coalesce("capacity_days", none).alias("capacity_days"))
        .withColumns({
            "gap_days": F.col("capacity_days") - F.col("estimate_days"),
            "overbooked": F.col("estimate_days") > F.col("capacity_days"),
        })
    )


def project_burndown(t: Tracker) -> DataFrame:
    """Estimated days left of each open project at the end of every week, by plan and in fact.

    Each task adds its estimate to the week in which it is due and to the week
    in which it was finished. What is left at the end of a week is the sum of all
    later weeks and of work without a week. Done work without an end date was
    finished before the first week.
    """
    work = F.coalesce(estimate_days("estimation"), F.lit(0.0))
    nothing = F.lit(0.0)
    left = F.when(F.col("is_done") & F.col("end_date").isNull(), nothing).otherwise(work)
    events = F.array(
        F.struct(_monday(F.col("due_date")).alias("week"), work.alias("total"), work.alias("planned"), nothing.alias("actual")),
        F.struct(F.when(F.col("is_done"), _monday(F.col("end_date"))).alias("week"), nothing.alias("total"),
                 nothing.alias("planned"), left.alias("actual")),
    )
    weekly = (
        open_scheduled_tasks(t)
        .select("project_id", "project", F.inline(events))
        .groupBy("project_id", "project", "week")
        .agg(*[F.sum(c).alias(c) for c in ("total", "planned", "actual")])
    )
    project = Window.partitionBy("project_id")
    latest_first = project.orderBy(F.col("week").desc_nulls_first())
    later = latest_first.rowsBetween(Window.unboundedPreceding, -1)
    sums = weekly.select(
        "project_id", "project", "week", F.lag("week").over(latest_first).alias("next_week"),
        F.sum("total").over(project).alias("total_days"),
        F.coalesce(F.sum("planned").over(later), nothing).alias("planned_left"),
        F.coalesce(F.sum("actual").over(later), nothing).alias("actual_left"),
    )
    # Weeks in which nothing was due or finished repeat the week before them.
    until = F.coalesce(F.date_sub("next_week", 7), F.col("week"))
    return sums.where(F.col("week").isNotNull()).select(
        "project_id", F.explode(F.sequence("week", until, F.expr("interval 7 days"))).alias("week"),
        "project", "total_days", "planned_left", "actual_left",
    ).select("project_id", F.date_add("week", 6).alias("week_end"), "project", "total_days", "planned_left", "actual_left")


def startable_tasks(t: Tracker) -> DataFrame:
    """Waiting tasks whose earlier work on the same shot or asset is all done, with path and artists.

    Work is ordered by the priority of its type; equal priorities do not wait for each other.
    """
    tasks = with_task_type(open_scheduled_tasks(t), t, department=False)
    unfinished = tasks.where(~F.col("is_done")).groupBy("project_id", "entity_id").agg(F.min("priority").alias("next_priority"))
    ready = (
        tasks.where(F.col("task_status") == TODO_STATUS)
        .join(unfinished, ["project_id", "entity_id"], "left")
        .where(F.coalesce(F.col("next_priority") >= F.col("priority"), F.lit(True)))
        .select("task_id", "project", "task_type", "due_date", "assignees")
    )
    named = with_artist_names(ready, t)
    return named.join(task_paths(t), "task_id").select("task_id", "project", "task_path", "task_type", "due_date", "artists")


def workday(as_of: dt.date, number: Column) -> Column:
    """The day on which ``number`` working days from ``as_of`` on have run out; ``as_of`` itself for none."""
    weekday = as_of.weekday()
    monday = as_of - dt.timedelta(days=weekday)
    if weekday >= WORKDAYS:
        monday, weekday = monday + dt.timedelta(days=7), 0
    last = F.ceil(number) + (weekday - 1)
    day = F.date_add(F.lit(monday), (F.floor(last / WORKDAYS) * 7 + last % WORKDAYS).cast("int"))
    return F.when(number > 0, day).otherwise(F.lit(as_of))


def earliest_finish_forecast(t: Tracker, as_of: dt.datetime) -> DataFrame:
    """Earliest possible finish of each unfinished shot or asset, and how late that is.

    Tasks whose types have equal priority run side by side; the next priority
    starts when all of them are finished. Minutes are added up and turned into
    days at the end, so that rounding errors cannot cost a day.
    """
    tasks = with_task_type(open_scheduled_tasks(t).where(~F.col("is_done")), t, department=False)
    steps = tasks.groupBy("project_id", "project", "entity_id", "priority").agg(
        F.max(F.coalesce("estimation", F.lit(0.0))).alias("minutes"), F.max("due_date").alias("due_date")
    )
    left = steps.groupBy("project_id", "project", "entity_id").agg(
        estimate_days(F.sum("minutes")).alias("remaining_days"), F.max("due_date").cast("date").alias("due_day")
    )
    names = t.entity.select(F.col("id").alias("entity_id"), F.col("name").alias("entity"))
    finish = left.join(names, "entity_id").withColumn("earliest_finish", workday(as_of.date(), F.col("remaining_days")))
    return finish.select(
        "project_id", "entity_id", "project", "entity", "remaining_days", "earliest_finish", "due_day",
        F.datediff("earliest_finish", "due_day").alias("slip_days"),
    )
