"""Relations shared by the reports: the task star, the entity tree, assignees, latest files.

The six lookup tables are small and fixed, so Spark's size-checked automatic
broadcast turns their joins into map-side hash joins (a lookup that outgrows
``spark.sql.autoBroadcastJoinThreshold`` falls back to a shuffle join on its
own). The growing tables (task, entity, person, files, comments) meet in
shuffle joins on high-cardinality ids; adaptive execution splits skewed
partitions at run time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.functions.columns import full_name
from reelpulse.operators.joins import left_join_spread_nulls
from reelpulse.sources.tracker import Tracker

# Exact status name of a project that is in production.
OPEN_PROJECT_STATUS = "Open"
# Exact task status name of work that was dropped.
OMIT_STATUS = "Omit"
# Exact entity type name of a shot, and task-type target of asset work.
SHOT_TYPE = "Shot"
ASSET_TARGET = "Asset"


def with_project(df: DataFrame, t: Tracker) -> DataFrame:
    """Add the project's name, code, dates and status name by ``project_id``.

    Rows whose project or project status is missing are dropped. Project
    and status are joined one after the other, each a single small scan, so
    Spark's size estimate of each broadcast side is the table itself (a
    pre-joined pair would be estimated as the product of both sizes).
    """
    project = t.project.select(
        F.col("id").alias("project_id"),
        F.col("name").alias("project"),
        F.col("code").alias("project_code"),
        "project_status_id",
        F.col("start_date").alias("project_start_date"),
        F.col("end_date").alias("project_end_date"),
    )
    status = t.project_status.select(
        F.col("id").alias("project_status_id"), F.col("name").alias("project_status")
    )
    return df.join(project, "project_id").join(status, "project_status_id")


def task_statuses(t: Tracker) -> DataFrame:
    return t.task_status.select(
        F.col("id").alias("task_status_id"),
        F.col("name").alias("task_status"),
        F.col("short_name").alias("task_status_code"),
        F.col("color").alias("task_status_color"),
        "is_done",
    )


def with_task_status(df: DataFrame, t: Tracker) -> DataFrame:
    """Add the task status's name, code, colour and done flag; unknown statuses are dropped."""
    return df.join(task_statuses(t), "task_status_id")


def with_task_type(df: DataFrame, t: Tracker, department: bool = True) -> DataFrame:
    """Add the task type's name, code, colour, priority and target; unknown types are dropped.

    With ``department`` also its department id and name, both null when the
    type has none or it does not exist.
    """
    types = t.task_type.select(
        F.col("id").alias("task_type_id"),
        F.col("name").alias("task_type"),
        F.col("short_name").alias("task_type_code"),
        F.col("color").alias("task_type_color"),
        "priority",
        "for_entity",
        F.col("department_id").alias("type_department_id"),
    )
    out = df.join(types, "task_type_id")
    if department:
        dept = t.department.select(F.col("id").alias("department_id"), F.col("name").alias("department"))
        out = out.join(dept, out["type_department_id"] == dept["department_id"], "left")
    return out.drop("type_department_id")


def with_names(df: DataFrame, t: Tracker) -> DataFrame:
    """Add all that the project, task status, task type and department lookups tell of a task."""
    return with_task_type(with_task_status(with_project(df, t), t), t)


def entities(t: Tracker, require_type: bool = True) -> DataFrame:
    """Entities with their type name; with ``require_type`` an entity whose type is missing is dropped."""
    etype = t.entity_type.select(F.col("id").alias("entity_type_id"), F.col("name").alias("entity_type"))
    return t.entity.select(
        F.col("id").alias("entity_id"),
        F.col("name").alias("entity_name"),
        "parent_id",
        "entity_type_id",
        F.col("project_id").alias("entity_project_id"),
        "nb_frames",
        "canceled",
    ).join(etype, "entity_type_id", "inner" if require_type else "left")


def entity_tree(t: Tracker, require_type: bool = True) -> DataFrame:
    """Entities (see :func:`entities`) with their parent (scene) and grandparent (episode).

    ``parent_*`` and ``episode_id`` / ``grandparent_name`` are null above the
    three-level tree. Both self-joins are left joins with the null parents
    spread over many partitions (see :func:`left_join_spread_nulls`).
    """
    entity = entities(t, require_type)
    parent = t.entity.select(
        F.col("id").alias("parent_entity_id"),
        F.col("name").alias("parent_name"),
        F.col("parent_id").alias("grandparent_id"),
    )
    grandparent = t.entity.select(
        F.col("id").alias("episode_id"),
        F.col("name").alias("grandparent_name"),
    )
    with_parent = left_join_spread_nulls(entity, parent, "parent_id", "parent_entity_id", "entity_id").drop(
        "parent_entity_id"
    )
    return left_join_spread_nulls(with_parent, grandparent, "grandparent_id", "episode_id", "entity_id").drop(
        "grandparent_id"
    )


def task_columns(t: Tracker) -> DataFrame:
    return t.task.select(
        F.col("id").alias("task_id"),
        "project_id",
        "entity_id",
        "task_type_id",
        "task_status_id",
        "estimation",
        "duration",
        "retake_count",
        "start_date",
        "due_date",
        "real_start_date",
        "end_date",
        "last_comment_date",
        F.col("updated_at").alias("task_updated_at"),
        "assignees",
    )


def task_star(t: Tracker, tasks: DataFrame | None = None, with_tree: bool = True) -> DataFrame:
    """Tasks joined to their project (+status), task status, task type (+department) and entity.

    Inner joins throughout except the department. The small lookups are
    joined first, each a broadcast of one table, so filters on their names
    cut the task rows before the one shuffle join with the entity side, and
    the hot project never decides a shuffle partition. ``with_tree`` adds the parent and
    grandparent names (two more joins on the entity table, skipped when a
    report does not need them).
    """
    if tasks is None and t.shared_tasks is not None:
        return t.shared_tasks
    tasks = task_columns(t) if tasks is None else tasks
    entity_side = entity_tree(t) if with_tree else entities(t)
    return with_names(tasks, t).join(entity_side, "entity_id")


def tasks_of_named_projects(t: Tracker, names: DataFrame) -> Tracker:
    """The tracker with its tasks cut to the projects whose name is in ``names`` (first column).

    The matching project ids come from the fixed-size project table, so they
    enter a semi-join on the task scan: a page that shows one
    project reads and joins only that project's tasks.
    """
    chosen = names.select(F.col(names.columns[0]).alias("name"))
    ids = t.project.join(chosen, "name", "left_semi").select(F.col("id").alias("project_id"))
    cut = t.with_table("task", t.task.join(ids, "project_id", "left_semi"))
    if t.shared_tasks is not None:
        cut.shared_tasks = t.shared_tasks.join(ids, "project_id", "left_semi")
    return cut


def open_work(df: DataFrame) -> DataFrame:
    """Tasks of open projects (status exactly 'Open') on non-canceled entities, status not 'Omit'."""
    return df.where(
        (F.col("project_status") == OPEN_PROJECT_STATUS)
        & (F.col("canceled") == F.lit(False))
        & ~F.col("task_status").eqNullSafe(F.lit(OMIT_STATUS))
    )


def in_shot_tree(df: DataFrame) -> DataFrame:
    """Rows whose entity has a parent and a grandparent."""
    return df.where(F.col("parent_name").isNotNull() & F.col("grandparent_name").isNotNull())


TASK_FACT_COLUMNS = [
    "task_id",
    "project_id",
    "project",
    "project_code",
    "project_status",
    "task_status",
    "is_done",
    "task_type",
    "priority",
    "for_entity",
    "department",
    "entity_id",
    "entity_name",
    "entity_type",
    "canceled",
    "nb_frames",
    "parent_name",
    "grandparent_name",
    "estimation",
    "duration",
    "retake_count",
    "start_date",
    "due_date",
    "real_start_date",
    "end_date",
    "last_comment_date",
]


def task_fact(t: Tracker) -> DataFrame:
    """The shared task table: every fully-referenced task with all names the reports need."""
    return task_star(t).select(*TASK_FACT_COLUMNS)


def write_shared_tasks(t: Tracker, path: str, by_project: bool = True) -> DataFrame:
    """Write the task star once, by default partitioned by project, and return it read back.

    Every report starts from this star; with it written, a report is a scan
    (pruned to the projects it filters on) and its own aggregation, instead
    of four joins over the task and entity tables. Rows are rebalanced on
    the project before the write: few files per project folder, and the hot
    project spread over several writers. No row is filtered by a name here, so
    the lookups are joined last and their names stay out of both shuffles.
    Where only reports on all projects will read the star, ``by_project=False``
    saves the second shuffle.
    """
    rows = task_columns(t).join(entity_tree(t), "entity_id")
    star = with_names(rows.hint("rebalance", "project_id") if by_project else rows, t)
    writer = star.write.mode("overwrite").option("compression", "zstd")
    (writer.partitionBy("project_id") if by_project else writer).parquet(path)
    return t.spark.read.schema(star.schema).parquet(path)


def people(t: Tracker) -> DataFrame:
    """Every person with the display name the reports show."""
    return t.person.select(F.col("id").alias("person_id"), full_name("first_name", "last_name").alias("artist"))


def assignee_pairs(df: DataFrame, t: Tracker) -> DataFrame:
    """One row per task row and distinct assignee that matches a person.

    A person listed twice on one task counts once (``array_distinct`` before
    the explode, so no extra shuffle is needed to de-duplicate pairs).
    """
    pairs = df.withColumn("person_id", F.explode(F.array_distinct(F.col("assignees"))))
    return pairs.join(people(t), "person_id")


def assignee_rows_outer(df: DataFrame, t: Tracker) -> DataFrame:
    """Each task row repeated once per assignees element (once when none), with the person's name.

    An element that matches no person, an empty list and a null list all give
    the name ''. Repeated elements repeat the row.
    """
    rows = df.withColumn("person_id", F.explode_outer(F.col("assignees")))
    named = left_join_spread_nulls(rows, people(t).withColumnRenamed("person_id", "pid"), "person_id", "pid", "task_id")
    return named.drop("pid").withColumn("artist", F.coalesce(F.col("artist"), F.lit("")))


def latest_per_group(df: DataFrame, keys: list[str], order_col: str = "updated_at", tie: str = "name") -> DataFrame:
    """The newest row of each group: largest ``order_col`` with null counting as newest.

    Ties on ``order_col`` go to the largest ``tie`` value so the choice is
    stable across runs. ``row_number() = 1`` lets Spark insert a
    per-partition group limit before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(F.col(order_col).desc_nulls_first(), F.col(tie).desc_nulls_last())
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def latest_working_file(t: Tracker) -> DataFrame:
    """Newest work file of each (task, person)."""
    return latest_per_group(
        t.working_file.select("task_id", "person_id", "name", "updated_at"), ["task_id", "person_id"]
    )


def latest_output_file(t: Tracker) -> DataFrame:
    """Newest published output of each (entity, person, task type)."""
    return latest_per_group(
        t.output_file.select("entity_id", "person_id", "task_type_id", "name", "updated_at"),
        ["entity_id", "person_id", "task_type_id"],
    )


def latest_versions(comments: DataFrame, *keys: str) -> DataFrame:
    """Each comment (by ``keys``, else its id) in its latest version: largest updated_at; exact repeats collapse.

    Rows equal in id and updated_at are copies, so any of them may stand for
    the version. ``row_number() = 1`` lets Spark keep one row per id and
    partition before the shuffle on the id.
    """
    w = Window.partitionBy(*(keys or ["id"])).orderBy(F.col("updated_at").desc())
    return comments.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def latest_comments(t: Tracker) -> DataFrame:
    """The comment extract of a tracker reduced to the latest version of each id."""
    return latest_versions(t.task_comment)


# DuckDB statement of the shared task table's named columns.
TASK_FACT_SQL = """
select t.id as task_id, t.project_id, p.name as project, p.code as project_code, ps.name as project_status,
       ts.name as task_status, ts.is_done, tt.name as task_type, tt.priority, tt.for_entity,
       d.name as department, t.entity_id, e.name as entity_name, et.name as entity_type, e.canceled,
       e.nb_frames, par.name as parent_name, gp.name as grandparent_name, t.estimation, t.duration,
       t.retake_count, t.start_date, t.due_date, t.real_start_date, t.end_date, t.last_comment_date
from task t
join project p on p.id = t.project_id
join project_status ps on ps.id = p.project_status_id
join task_status ts on ts.id = t.task_status_id
join task_type tt on tt.id = t.task_type_id
left join department d on d.id = tt.department_id
join entity e on e.id = t.entity_id
join entity_type et on et.id = e.entity_type_id
left join entity par on par.id = e.parent_id
left join entity gp on gp.id = par.parent_id
"""
