"""Which work files can leave the fast storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.sources.tracker import Tracker


def file_states(t: Tracker) -> DataFrame:
    """Per work file: (id, project_id, size, superseded).

    A file is superseded when its task is done and the same person has a newer
    file for it. A file without a date is the newest, and of files that tie for
    newest all stay, so the choice of the latest file is not touched.
    """
    done = t.task_status.where("is_done").select(F.col("id").alias("task_status_id"), F.lit(True).alias("done"))
    tasks = t.task.select(F.col("id").alias("task_id"), "project_id", "task_status_id").join(done, "task_status_id", "left")
    age = F.struct(F.col("updated_at").isNull().alias("undated"), "updated_at")
    newest = F.max(age).over(Window.partitionBy("task_id", "person_id"))
    files = t.working_file.select("id", "task_id", "size", (age < newest).alias("older"))
    return files.join(tasks, "task_id", "left").select(
        "id", "project_id", "size", (F.col("older") & F.coalesce("done", F.lit(False))).alias("superseded")
    )


def space_gained(t: Tracker, states: DataFrame) -> DataFrame:
    """Per project the number and bytes of its work files, and of those that can be archived."""
    size, none = F.coalesce("size", F.lit(0)), F.lit(0).cast("long")
    sums = states.groupBy("project_id").agg(
        F.count("*").alias("files"),
        F.sum(size).alias("bytes"),
        F.count_if("superseded").alias("archive_files"),
        F.coalesce(F.sum(F.when(F.col("superseded"), size)), none).alias("archive_bytes"),
    )
    names = t.project.select(F.col("id").alias("project_id"), F.col("name").alias("project"))
    return sums.join(names, "project_id", "left").select(
        "project_id", "project", "files", "bytes", "archive_files", "archive_bytes"
    )


# DuckDB statement of the space gained.
SPACE_GAINED_SQL = """
select t.project_id, p.name as project, count(*) as files, sum(coalesce(f.size, 0))::bigint as bytes,
       count(*) filter (s.is_done and exists (
         select 1 from working_file n where n.task_id = f.task_id and n.person_id = f.person_id
         and coalesce(n.updated_at, timestamp '9999-01-01') > coalesce(f.updated_at, timestamp '9999-01-01'))) as archive_files,
       coalesce(sum(f.size) filter (s.is_done and exists (
         select 1 from working_file n where n.task_id = f.task_id and n.person_id = f.person_id
         and coalesce(n.updated_at, timestamp '9999-01-01') > coalesce(f.updated_at, timestamp '9999-01-01'))), 0)::bigint
         as archive_bytes
from working_file f
left join task t on t.id = f.task_id
left join task_status s on s.id = t.task_status_id
left join project p on p.id = t.project_id
group by all
"""
