"""What review comments tell about previews and about the time that tasks spend in each status."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.functions.columns import MICROS_PER_DAY, wall_clock_micros
from reelpulse.operators.relations import latest_comments
from reelpulse.plans.insights import open_scheduled_tasks
from reelpulse.sources.tracker import Tracker


def shown_previews(t: Tracker) -> DataFrame:
    """Rows (preview_file_id, comment_id, created_at, task_status_id): each preview that a comment shows, once."""
    return (
        latest_comments(t)
        .select(F.explode(F.array_distinct("previews")).alias("preview_file_id"), F.col("id").alias("comment_id"),
                "created_at", "task_status_id")
        .where(F.col("preview_file_id").isNotNull())
    )


def missing_previews(t: Tracker, shown: DataFrame) -> DataFrame:
    """Links (comment_id, preview_file_id) to previews that the tracker does not have."""
    known = t.preview_file.select(F.col("id").alias("preview_file_id"))
    return shown.select("comment_id", "preview_file_id").join(known, "preview_file_id", "left_anti")


def preview_review_state(t: Tracker, shown: DataFrame) -> DataFrame:
    """Per preview: comments that show it and the status that the latest of them gave."""
    reviewed = shown.groupBy("preview_file_id").agg(
        F.count(F.lit(1)).alias("comments"), F.max(F.struct("created_at", "comment_id", "task_status_id")).alias("last")
    )
    files = t.preview_file.select(F.col("id").alias("preview_file_id"), "revision", F.lit(True).alias("in_tracker"))
    status = t.task_status.select(F.col("id").alias("last_status_id"), F.col("name").alias("last_status"))
    return (
        files.join(reviewed, "preview_file_id", "full")
        .withColumn("last_status_id", F.col("last.task_status_id"))
        .join(status, "last_status_id", "left")
        .select(
            "preview_file_id", F.coalesce("in_tracker", F.lit(False)).alias("in_tracker"), "revision",
            F.coalesce("comments", F.lit(0).cast("bigint")).alias("comments"),
            F.col("last.created_at").alias("last_comment_at"), "last_status",
        )
    )


def status_history(t: Tracker) -> DataFrame:
    """Stays of tasks in a status, read from their comments: (task_id, task_type_id, task_status_id, since, until).

    Successive comments of a task with the same status form one stay, which ends
    with the next comment that gives another; the last stay has no end.
    """
    tasks = t.task.select(F.col("id").alias("task_id"), "task_type_id")
    given = latest_comments(t).select(F.col("object_id").alias("task_id"), "id", "task_status_id", F.col("created_at").alias("since"))
    in_order = Window.partitionBy("task_id").orderBy("since", "id")
    starts = given.withColumn("before", F.lag("task_status_id").over(in_order)).where(
        ~F.col("before").eqNullSafe(F.col("task_status_id"))
    )
    stays = starts.withColumn("until", F.lead("since").over(in_order))
    return stays.join(tasks, "task_id").select("task_id", "task_type_id", "task_status_id", "since", "until")


def _medians(ended: DataFrame, keys: list[str]) -> DataFrame:
    """Exact median of ``micros`` per group, without holding a group in one task.

    Lengths are counted by the hour first. Only the hours that hold the middle
    of a group are then looked at value by value.
    """
    hour = F.floor(F.col("micros") / 3_600_000_000)
    by_hour = ended.groupBy(*keys, hour.alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    group = Window.partitionBy(*keys)
    # Ranks from 1; an odd number of values has its middle twice.
    middle = by_hour.select(
        *keys, "hour", (F.sum("n").over(group.orderBy("hour")) - F.col("n")).alias("below"), "n", F.sum("n").over(group).alias("all")
    ).withColumns({"low": F.floor((F.col("all") + 1) / 2), "high": F.floor((F.col("all") + 2) / 2)})
    middle = middle.where("high > below and low <= below + n").drop("n", "all")
    values = ended.withColumn("hour", hour).join(middle, [*keys, "hour"]).groupBy(*keys, "hour", "below", "low", "high", "micros").agg(
        F.count(F.lit(1)).alias("n")
    )
    upto = F.col("below") + F.sum("n").over(Window.partitionBy(*keys, "hour").orderBy("micros"))
    ranked = values.withColumn("upto", upto).withColumn("from", F.col("upto") - F.col("n") + 1)
    hit = lambda rank: F.max(F.when(F.col(rank).between(F.col("from"), F.col("upto")), F.col("micros")))
    return ranked.groupBy(*keys).agg(((hit("low") + hit("high")) / 2 / F.lit(MICROS_PER_DAY)).alias("median_days"))


def status_bottlenecks(t: Tracker, history: DataFrame) -> DataFrame:
    """How many stays each task type has in each status, and how long they last."""
    keys = ["task_type_id", "task_status_id"]
    stays = history.select(*keys, wall_clock_micros("since", "until").alias("micros"))
    lengths = stays.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("stays"),
        F.count_if(F.col("micros").isNull()).alias("open_stays"),
        (F.avg("micros") / F.lit(MICROS_PER_DAY)).alias("mean_days"),
    )
    types = t.task_type.select(F.col("id").alias("task_type_id"), F.col("name").alias("task_type"))
    statuses = t.task_status.select(F.col("id").alias("task_status_id"), F.col("name").alias("task_status"))
    medians = _medians(stays.where(F.col("micros").isNotNull()), keys)
    return (
        lengths.join(medians, keys, "left").join(types, "task_type_id", "left").join(statuses, "task_status_id", "left")
        .select(*keys, "task_type", "task_status", "stays", "open_stays", "mean_days", "median_days")
    )


def status_flow_weekly(t: Tracker) -> DataFrame:
    """How many tasks of each open project stood in each status at the end of every week.

    A task stands in the status of its latest comment. Only its last comment of a
    week counts; it moves the task from its status of before to the new one. The
    moves of a week are added up first, so later steps see a row per project, week
    and status, however many tasks there are.
    """
    tasks = open_scheduled_tasks(t).select(F.col("task_id").alias("object_id"), "project_id", "project")
    week_end = F.date_add(F.trunc(F.col("created_at").cast("date"), "week"), 6)
    last = F.max(F.struct("created_at", "id", "task_status_id"))["task_status_id"]
    weekly = latest_comments(t).groupBy("object_id", week_end.alias("week_end")).agg(last.alias("now"))
    before = F.lag("now").over(Window.partitionBy("object_id").orderBy("week_end"))
    step = lambda status, n: F.struct(status.alias("task_status_id"), F.lit(n).alias("n"))
    moves = (
        weekly.withColumn("before", before)
        .join(tasks, "object_id")
        .select("project_id", "project", "week_end", F.inline(F.array(step(F.col("now"), 1), step(F.col("before"), -1))))
        .where(F.col("task_status_id").isNotNull())
        .groupBy("project_id", "project", "week_end", "task_status_id")
        .agg(F.sum("n").alias("n"))
    )
    status = Window.partitionBy("project_id", "task_status_id").orderBy("week_end")
    stood = moves.select(
        "project_id", "project", "week_end", "task_status_id", F.sum("n").over(status).alias("tasks"),
        F.lead("week_end").over(status).alias("next"), F.max("week_end").over(Window.partitionBy("project_id")).alias("end"),
    ).where("tasks > 0")
    # Weeks without a move repeat the week before them, up to the project's last.
    until = F.coalesce(F.date_sub("next", 7), F.col("end"))
    weeks = stood.withColumn("week_end", F.explode(F.sequence("week_end", until, F.expr("interval 7 days"))))
    names = t.task_status.select(F.col("id").alias("task_status_id"), F.col("name").alias("task_status"))
    return weeks.join(names, "task_status_id", "left").select(
        "project_id", "week_end", "task_status_id", "project", "task_status", "tasks"
    )


# DuckDB statement of the weekly flow: at the end of each week, the latest comment so far of every task.
STATUS_FLOW_WEEKLY_SQL = """
with tasks as (
  select t.id, t.project_id, p.name as project
  from task t join project p on p.id = t.project_id join project_status ps on ps.id = p.project_status_id
  join task_status s on s.id = t.task_status_id join entity e on e.id = t.entity_id
  where ps.name = 'Open' and s.name <> 'Omit' and not e.canceled
), notes as (
  select k.project_id, k.project, c.object_id, c.id, c.created_at, c.task_status_id
  from (select distinct on (id) * from task_comment order by id, updated_at desc) c join tasks k on k.id = c.object_id
), weeks as (
  select project_id, unnest(generate_series(min(date_trunc('week', created_at)), max(date_trunc('week', created_at)),
                                            interval 7 days))::date + 6 as week_end
  from notes group by project_id
), stands as (
  select w.project_id, n.project, w.week_end, n.object_id, arg_max(n.task_status_id, (n.created_at, n.id)) as task_status_id
  from weeks w join notes n on n.project_id = w.project_id and n.created_at::date <= w.week_end
  group by all
)
select s.project_id, s.week_end, s.task_status_id, s.project, x.name as task_status, count(*) as tasks
from stands s left join task_status x on x.id = s.task_status_id group by all
"""
