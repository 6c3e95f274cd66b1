"""When work will really be finished: artists' queues, and the pace of whole projects."""

from __future__ import annotations

import datetime as dt
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.functions.columns import estimate_days
from reelpulse.plans.insights import open_scheduled_tasks
from reelpulse.plans.planning import WORKDAYS, workday
from reelpulse.sources.tracker import Tracker

DAY_MINUTES = 480
RUNS = 20_000
PACE_WEEKS, MOST_WEEKS = 12, 1000


def _workday_number(as_of: dt.date, day: Column) -> Column:
    """Which working day from ``as_of`` on a day from Monday to Friday is, from 1."""
    monday = as_of - dt.timedelta(days=as_of.weekday())
    days = F.datediff(day, F.lit(monday))
    return F.floor(days / 7) * WORKDAYS + days % 7 + 1 - min(as_of.weekday(), WORKDAYS)


def _worked_before_days_off(t: Tracker, as_of: dt.date) -> DataFrame:
    """Per person, for each working day off from ``as_of`` on, how many days they work before it."""
    last = F.coalesce("end_date", "start_date")
    first = F.greatest("start_date", F.lit(as_of))
    days = t.day_off.where(last >= first).select("person_id", F.explode(F.sequence(first, last)).alias("day")).distinct()
    numbers = days.where(F.weekday("day") < WORKDAYS).groupBy("person_id").agg(
        F.sort_array(F.collect_list(_workday_number(as_of, F.col("day")))).alias("off")
    )
    return numbers.select("person_id", F.transform("off", lambda number, k: number - k - 1).alias("worked_before"))


def artist_queue_forecast(t: Tracker, as_of: dt.datetime) -> DataFrame:
    """When each open task will be finished if its artists work off their tasks one by one, by due date.

    Minutes are added up per artist and due date first. Within a due date only
    its own tasks are put in order, so an artist with very many tasks is spread over
    as many groups as there are due dates.
    """
    today = as_of.date()
    tasks = open_scheduled_tasks(t).where(~F.col("is_done")).select(
        "task_id", "project", "due_date", "assignees", F.greatest(F.coalesce("estimation", F.lit(0.0)), F.lit(0.0)).alias("minutes")
    )
    active = t.person.where("active").select(F.col("id").alias("person_id"))
    work = tasks.select("task_id", "due_date", "minutes", F.explode(F.array_distinct("assignees")).alias("person_id")).join(active, "person_id")
    by_date = Window.partitionBy("person_id").orderBy(F.col("due_date").asc_nulls_last())
    earlier = work.groupBy("person_id", "due_date").agg(F.sum("minutes").alias("sum")).select(
        F.col("person_id").alias("p"), F.col("due_date").alias("d"),
        F.coalesce(F.sum("sum").over(by_date.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)).alias("earlier"),
    )
    same_date = F.sum("minutes").over(Window.partitionBy("person_id", "due_date").orderBy("task_id"))
    queued = work.withColumn("upto", same_date).join(
        earlier, (F.col("person_id") == F.col("p")) & F.col("due_date").eqNullSafe(F.col("d"))
    )
    # Sums of fractions of minutes must not tip over into another day.
    worked = F.ceil(F.round((F.col("earlier") + F.col("upto")) / DAY_MINUTES, 6))
    off = F.size(F.filter(F.coalesce("worked_before", F.array()), lambda before: before < F.col("days")))
    finished = (
        queued.select("task_id", "person_id", worked.alias("days"))
        .join(_worked_before_days_off(t, today), "person_id", "left")
        .groupBy("task_id")
        .agg(F.max(F.when(F.col("days") > 0, F.col("days") + off).otherwise(0)).alias("days"))
    )
    due_day = F.col("due_date").cast("date")
    return tasks.join(finished, "task_id", "left").select(
        "task_id", "project", F.when(F.col("days").isNotNull(), workday(today, F.col("days"))).alias("finish_day"), due_day.alias("due_day")
    ).withColumn("slip_days", F.datediff("finish_day", "due_day"))


def weeks_needed(remaining: float, pace: np.ndarray, odds: tuple[float, ...], seed: int) -> list[int | None]:
    """Fewest weeks that deliver the remaining work with the given odds, each week drawn from ``pace``.

    None where that takes more than MOST_WEEKS. The same seed gives the same weeks.
    """
    draws, done = np.random.default_rng(seed), np.zeros(RUNS)
    found, weeks = [], 0
    for share in sorted(odds):
        while weeks <= MOST_WEEKS and (done >= remaining - 1e-9).mean() < share:
            done += draws.choice(pace, RUNS)
            weeks += 1
        found.append(weeks if weeks <= MOST_WEEKS else None)
    return found


def project_finish_odds(t: Tracker, as_of: dt.datetime) -> DataFrame:
    """Weeks that each open project still needs, at even odds and on the safe side, at the pace of its last weeks.

    Sums per project and week are made in Spark; the draws see twelve numbers per project.
    """
    today = as_of.date()
    this_week = today - dt.timedelta(days=today.weekday())
    work = F.greatest(F.coalesce(estimate_days("estimation"), F.lit(0.0)), F.lit(0.0))
    ended = F.col("end_date").cast("date")
    finished = F.col("is_done") & F.coalesce(ended <= F.lit(today), F.lit(True))
    age = F.floor(F.datediff(F.lit(this_week), F.trunc(ended, "week")) / 7)
    in_week = [F.sum(F.when(finished & (age == k), work).otherwise(0.0)) for k in range(PACE_WEEKS)]
    sums = open_scheduled_tasks(t).groupBy("project_id", "project").agg(
        F.sum(F.when(finished, 0.0).otherwise(work)).alias("remaining_days"), F.array(*in_week).alias("pace")
    )

    def forecast(projects: pd.DataFrame) -> pd.DataFrame:
        weeks = [weeks_needed(p.remaining_days, np.array(p.pace), (0.5, 0.85), crc32(str(p.project_id).encode())) for p in projects.itertuples()]
        out = projects[["project_id", "project", "remaining_days"]].copy()
        for k, column in enumerate(("weeks_50", "weeks_85")):
            out[column] = pd.array([w[k] for w in weeks], dtype="Int32")
        return out

    return sums.groupBy("project_id").applyInPandas(
        forecast, "project_id long, project string, remaining_days double, weeks_50 int, weeks_85 int"
    )
