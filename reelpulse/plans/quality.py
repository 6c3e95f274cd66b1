"""Data checks of the tracker extract: broken task references, orphan comments, entity ancestry."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType, LongType, StructField, StructType

from reelpulse.operators.joins import left_join_spread_nulls
from reelpulse.operators.relations import latest_comments
from reelpulse.session import checkpoint_dir
from reelpulse.sources.tracker import Tracker

def task_reference_problems(t: Tracker) -> DataFrame:
    """One row per task and broken reference: (task_id, problem, project_id).

    Lookups are tiny and broadcast; the entity check is one shuffle join; the
    assignee check explodes the lists and anti-joins persons, keeping only the
    ids of tasks with an unknown person.
    """
    tasks = t.task.select(
        F.col("id").alias("task_id"), "project_id", "entity_id", "task_type_id", "task_status_id", "assignees"
    )
    known_people = t.person.select(F.col("id").alias("person_id"))
    unknown_assignee = (
        tasks.select("task_id", F.explode(F.col("assignees")).alias("person_id"))
        .where(F.col("person_id").isNotNull())
        .join(known_people, "person_id", "left_anti")
        .select("task_id")
        .distinct()
        .withColumn("unknown_assignee", F.lit(True))
    )
    projects = t.project.select(F.col("id").alias("project_id"), F.lit(True).alias("has_project"))
    types = t.task_type.select(F.col("id").alias("task_type_id"), F.lit(True).alias("has_type"))
    statuses = t.task_status.select(F.col("id").alias("task_status_id"), F.lit(True).alias("has_status"))
    ents = t.entity.select(F.col("id").alias("entity_id"), F.col("project_id").alias("entity_project_id"))
    checked = (
        tasks.join(projects, "project_id", "left")
        .join(types, "task_type_id", "left")
        .join(statuses, "task_status_id", "left")
        .join(ents, "entity_id", "left")
        .join(unknown_assignee, "task_id", "left")
    )
    flags = [
        F.when(F.col("has_project").isNull(), F.lit("project")),
        F.when(F.col("entity_project_id").isNull(), F.lit("entity")),
        F.when(F.col("has_type").isNull(), F.lit("task_type")),
        F.when(F.col("has_status").isNull(), F.lit("task_status")),
        F.when(F.col("unknown_assignee"), F.lit("assignee")),
        F.when(
            F.col("entity_project_id").isNotNull() & ~F.col("entity_project_id").eqNullSafe(F.col("project_id")),
            F.lit("project_mismatch"),
        ),
    ]
    return checked.select(
        "task_id", F.explode(F.array_compact(F.array(*flags))).alias("problem"), "project_id"
    )


def flagged_tasks(t: Tracker, problems: DataFrame | None = None) -> DataFrame:
    """The task rows, unchanged, that have at least one broken reference."""
    problems = task_reference_problems(t) if problems is None else problems
    return t.task.join(problems.select(F.col("task_id").alias("id")), "id", "left_semi")


def orphan_comments(t: Tracker) -> DataFrame:
    """Latest version of every comment whose task does not exist."""
    tasks = t.task.select(F.col("id").alias("object_id"))
    return (
        latest_comments(t)
        .join(tasks, "object_id", "left_anti")
        .select(F.col("id").alias("comment_id"), "object_id", "person_id", "created_at", "updated_at")
    )


ANCESTRY_SCHEMA = StructType(
    [
        StructField("entity_id", LongType()),
        StructField("root_id", LongType()),
        StructField("depth", IntegerType()),
        StructField("dangling", BooleanType()),
        StructField("cycle", BooleanType()),
    ]
)

def _settle(df: DataFrame) -> DataFrame:
    """One level of an iterative search, computed once and kept in the shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def entity_ancestry(t: Tracker) -> DataFrame:
    """Root ancestor, depth, dangling and cycle flags of every entity.

    Breadth-first from the roots (no parent, or a parent id that matches no
    entity): each level is one join of the parent links with the previous
    level, so the number of jobs grows with the tree depth, not with its
    size. Entities never reached sit on or below a cycle; they are walked
    upwards with their visited path until the next parent repeats.
    """
    links = t.entity.select(F.col("id").alias("entity_id"), "parent_id")
    existing = t.entity.select(F.col("id").alias("parent_key"), F.lit(True).alias("parent_exists"))
    linked = left_join_spread_nulls(links, existing, "parent_id", "parent_key", "entity_id").drop("parent_key")

    level = _settle(
        linked.where(F.col("parent_exists").isNull()).select(
            "entity_id",
            F.col("entity_id").alias("root_id"),
            F.lit(0).alias("depth"),
            F.col("parent_id").isNotNull().alias("dangling"),
            F.lit(False).alias("cycle"),
        )
    )
    # Every level joins on parent_id: shuffle the parent links once and keep them.
    children = linked.where(F.col("parent_exists")).select("entity_id", "parent_id").repartition("parent_id")
    children = _settle(children)
    levels = [level]
    depth = 0
    while not level.isEmpty():
        depth += 1
        parents = level.select(F.col("entity_id").alias("parent_id"), "root_id", "depth", "dangling")
        level = _settle(
            children.join(parents, "parent_id").select(
                "entity_id", "root_id", (F.col("depth") + 1).alias("depth"), "dangling", F.lit(False).alias("cycle")
            )
        )
        levels.append(level)
    reached = levels[0]
    for more in levels[1:]:
        reached = reached.unionByName(more)

    rest = children.join(reached.select("entity_id"), "entity_id", "left_anti")
    return reached.unionByName(_walk_cycles(rest, children))


def _walk_cycles(rest: DataFrame, children: DataFrame) -> DataFrame:
    """Ancestry of entities on or below a parent cycle: walk up until the next parent repeats."""
    state = _settle(
        rest.select("entity_id", F.col("entity_id").alias("cur"), F.array(F.col("entity_id")).alias("path"))
    )
    done_parts: list[DataFrame] = []
    step = 0
    while not state.isEmpty():
        step += 1
        moved = state.join(children.select(F.col("entity_id").alias("cur"), F.col("parent_id").alias("nxt")), "cur")
        repeats = F.array_contains(F.col("path"), F.col("nxt"))
        done_parts.append(
            _settle(
                moved.where(repeats).select(
                    "entity_id",
                    F.col("cur").alias("root_id"),
                    (F.size("path") - 1).alias("depth"),
                    F.lit(False).alias("dangling"),
                    F.lit(True).alias("cycle"),
                )
            )
        )
        state = _settle(
            moved.where(~repeats).select(
                "entity_id", F.col("nxt").alias("cur"), F.concat(F.col("path"), F.array(F.col("nxt"))).alias("path")
            )
        )
    spark = rest.sparkSession
    result = spark.createDataFrame([], ANCESTRY_SCHEMA)
    for part in done_parts:
        result = result.unionByName(part)
    return result


# DuckDB statements of the checks, independent statements of the plans above.
TASK_REFERENCE_CHECK_SQL = """
with bad_assignee as (
  select distinct a.id from (select id, unnest(assignees) as pid from task) a
  where a.pid is not null and a.pid not in (select id from person)
),
checked as (
  select t.id as task_id, t.project_id,
         p.id is null as no_project, e.id is null as no_entity, tt.id is null as no_type,
         s.id is null as no_status, t.id in (select id from bad_assignee) as bad_assignee,
         e.id is not null and e.project_id <> t.project_id as mismatch
  from task t
  left join project p on p.id = t.project_id
  left join entity e on e.id = t.entity_id
  left join task_type tt on tt.id = t.task_type_id
  left join task_status s on s.id = t.task_status_id
)
select task_id, 'project' as problem, project_id from checked where no_project
union all select task_id, 'entity', project_id from checked where no_entity
union all select task_id, 'task_type', project_id from checked where no_type
union all select task_id, 'task_status', project_id from checked where no_status
union all select task_id, 'assignee', project_id from checked where bad_assignee
union all select task_id, 'project_mismatch', project_id from checked where mismatch
"""

COMMENT_ORPHAN_QUARANTINE_SQL = """
select id as comment_id, object_id, person_id, created_at, updated_at
from (select * from task_comment qualify row_number() over (partition by id order by updated_at desc) = 1)
where object_id not in (select id from task)
"""

ENTITY_ANCESTRY_SQL = """
with recursive walk(entity_id, cur, depth, path) as (
  select id, id, 0, [id] from entity
  union all
  select w.entity_id, e.parent_id, w.depth + 1, list_append(w.path, e.parent_id)
  from walk w join entity e on e.id = w.cur
  where e.parent_id is not null and e.parent_id in (select id from entity)
    and not list_contains(w.path, e.parent_id)
),
last as (select * from walk qualify row_number() over (partition by entity_id order by depth desc) = 1)
select l.entity_id, l.cur as root_id, l.depth::integer as depth,
       (e.parent_id is not null and e.parent_id not in (select id from entity)) as dangling,
       (e.parent_id is not null and list_contains(l.path, e.parent_id)) as cycle
from last l join entity e on e.id = l.cur
"""
