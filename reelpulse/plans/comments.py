"""Review-comment reports: the comment log, its timeline, tag positions and activity.

Comments arrive as an extract in which edits repeat an id with a later
``updated_at`` and some rows are exact copies. Every report first reduces
the extract to the latest version of each id (one shuffle on the id, with a
per-partition top-1 before it).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.functions.columns import ARTIST_TAG, artist_tag_position
from reelpulse.operators.filters import Facets, chosen_rows
from reelpulse.operators.relations import (
    OPEN_PROJECT_STATUS,
    in_shot_tree,
    latest_comments,
    latest_versions,
    people,
    task_star,
)
from reelpulse.operators.rollup import daily_rollup
from reelpulse.sources.batched import KeyedBatchTable
from reelpulse.sources.schema import TASK_COMMENT
from reelpulse.sources.tracker import Tracker

TASK_COMMENTS_COLUMNS = [
    "project", "department", "episode", "scene", "shot", "task_type", "task_priority", "task_status",
    "task_start_date", "task_end_date", "comment_text", "comment_data", "comment_checklist", "preview_file_id",
    "task_type_color", "task_status_color", "artpost", "last_comment_date",
]


def commented_shot_tasks(t: Tracker) -> DataFrame:
    """Tasks whose comments the comment log shows, one row per task.

    Open projects, shots under a scene under an episode, a department on the
    task type, and at least one assignee who exists. Canceled shots and
    omitted tasks are kept.
    """
    rows = in_shot_tree(task_star(t)).where(
        (F.col("project_status") == OPEN_PROJECT_STATUS) & F.col("department").isNotNull()
    )
    # Only ids meet the people; a task's names and dates are joined to the outcome once.
    pairs = t.task.select(F.col("id").alias("task_id"), F.explode("assignees").alias("person_id"))
    return rows.join(pairs.join(people(t), "person_id", "left_semi"), "task_id", "left_semi").drop("assignees")


def task_comments(t: Tracker) -> DataFrame:
    """Comment log: one row per latest comment and preview file, identical rows once."""
    written = t.task_comment.select("object_id", "id", "updated_at", "text", "data", "checklist", "previews")
    # An edit leaves a comment on its task, so rows of other tasks go before the versions are compared.
    on_tasks = written.join(commented_shot_tasks(t), F.col("object_id") == F.col("task_id"))
    rows = latest_versions(on_tasks, "task_id", "id").withColumn("preview_file_id", F.explode_outer("previews"))
    return rows.select(
        "project",
        "department",
        F.col("grandparent_name").alias("episode"),
        F.col("parent_name").alias("scene"),
        F.col("entity_name").alias("shot"),
        "task_type",
        F.col("priority").alias("task_priority"),
        "task_status",
        F.col("start_date").alias("task_start_date"),
        F.col("due_date").alias("task_end_date"),
        F.col("text").alias("comment_text"),
        F.col("data").alias("comment_data"),
        F.col("checklist").alias("comment_checklist"),
        "preview_file_id",
        "task_type_color",
        "task_status_color",
        artist_tag_position("text").alias("artpost"),
        "last_comment_date",
    ).distinct()


def task_comment_timeline(t: Tracker, facets: Facets = None, log: DataFrame | None = None) -> DataFrame:
    """Daily rollup of the comment log per project, episode, department, type, status and days.

    ``log`` is the tracker's comment log (see :func:`task_comments`) where it is already written.
    """
    rows = chosen_rows(task_comments(t) if log is None else log, facets).withColumns(
        {"task_priority": F.col("task_priority").cast("bigint"), "artpost": F.col("artpost").cast("bigint")}
    )
    return daily_rollup(
        rows,
        ["project", "episode", "department", "task_type", "task_status"],
        {"start_day": "task_start_date", "end_day": "task_end_date"},
        {"task_priority": "task_priority", "artpost": "artpost"},
        count_as="rows",
    )


def artist_tag_positions(t: Tracker) -> DataFrame:
    """Position of the artist tag in the latest version of every comment."""
    return latest_comments(t).select(
        F.col("id").alias("comment_id"), artist_tag_position("text").alias("artpost")
    )


def comment_activity_daily(t: Tracker) -> DataFrame:
    """Per project and day: comments, distinct authors and artist-tagged comments."""
    tasks = t.task.select(F.col("id").alias("object_id"), "project_id")
    rows = latest_comments(t).join(tasks, "object_id")
    return rows.groupBy("project_id", F.col("created_at").cast("date").alias("day")).agg(
        F.count(F.lit(1)).alias("comments"),
        F.count_distinct("person_id").alias("authors"),
        F.count_if(F.coalesce(F.col("text").contains(ARTIST_TAG), F.lit(False))).alias("tagged"),
    )


def top_commenters(t: Tracker, top: int = 10) -> DataFrame:
    """The ``top`` people with most comments (distinct ids), ties to the smaller person id.

    Counting is a partial aggregate per person (a heavy author costs one row
    per partition in the shuffle); the ranking takes the top rows of each
    partition before the final merge.
    """
    counts = latest_comments(t).groupBy("person_id").agg(F.count(F.lit(1)).alias("comments"))
    best = counts.orderBy(F.col("comments").desc(), F.col("person_id").asc()).limit(top)
    ranked = best.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("comments").desc(), F.col("person_id").asc()))
    )
    return ranked.join(people(t), "person_id", "left").select(
        F.col("rank").cast("int").alias("rank"), "person_id", "artist", "comments"
    )


def approx_comment_length_quantiles(t: Tracker, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of comment length (code points) per task type.

    ``percentile_approx`` keeps a bounded sketch per group (rank error at
    most 1/accuracy of the group's count), so a huge type costs no more
    memory than a small one.
    """
    types = t.task_type.select(F.col("id").alias("task_type_id"), F.col("name").alias("task_type"))
    tasks = t.task.select(F.col("id").alias("object_id"), "task_type_id").join(types, "task_type_id")
    rows = latest_comments(t).where(F.col("text").isNotNull()).join(tasks, "object_id")
    q = F.percentile_approx(F.char_length("text"), [0.5, 0.9], accuracy)
    return (
        rows.groupBy("task_type")
        .agg(q.alias("q"), F.count(F.lit(1)).alias("comments"))
        .select(
            "task_type",
            F.col("q")[0].cast("int").alias("p50"),
            F.col("q")[1].cast("int").alias("p90"),
            "comments",
        )
    )


def comment_table(spark, root: str) -> KeyedBatchTable:
    """The persistent comment table under ``root``: one row per id, its newest version."""
    return KeyedBatchTable(spark, root, TASK_COMMENT, keys=["id"], order=[F.col("updated_at").desc()])


def upsert_comments(table: KeyedBatchTable, batch: DataFrame, batch_number: int) -> None:
    """Merge a batch of comment rows into the comment table.

    New ids are inserted and a stored row is replaced only by a strictly newer
    version; the result does not depend on batch order, and writing the same
    batch number again changes nothing. The batch is reduced to its own
    latest versions first, so repeats are not stored.
    """
    table.write_batch(latest_versions(batch), batch_number)


def upsert_extract(table: KeyedBatchTable, extract: DataFrame) -> None:
    """Merge a whole comment extract; one with the same rows as an earlier one changes nothing."""
    row = extract.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*extract.columns)), F.sum(F.hash(*extract.columns))).first()
    table.write_named_batch(latest_versions(extract), ":".join(map(str, row)))


# DuckDB statement of the latest comment versions.
LATEST_COMMENTS_SQL = """
select * from task_comment
qualify row_number() over (partition by id order by updated_at desc) = 1
"""

ARTIST_TAG_POSITIONS_SQL = f"""
select id as comment_id, strpos(text, 'Artist: ')::integer as artpost from ({LATEST_COMMENTS_SQL})
"""

COMMENT_ACTIVITY_DAILY_SQL = f"""
select t.project_id, cast(c.created_at as date) as day, count(*) as comments,
       count(distinct c.person_id) as authors,
       count(*) filter (where contains(c.text, 'Artist: ')) as tagged
from ({LATEST_COMMENTS_SQL}) c join task t on t.id = c.object_id
group by all
"""

TOP_COMMENTERS_SQL = f"""
with counts as (select person_id, count(*) as comments from ({LATEST_COMMENTS_SQL}) group by person_id),
ranked as (select row_number() over (order by comments desc, person_id)::integer as rank, person_id, comments
           from counts)
select r.rank, r.person_id,
       case when pe.id is not null then concat_ws(' ', pe.first_name, pe.last_name) end as artist,
       r.comments
from ranked r left join person pe on pe.id = r.person_id
where r.rank <= 10
"""

COMMENT_DAILY_COUNTS_SQL = """
with first as (select * from task_comment qualify row_number() over (partition by id order by updated_at) = 1)
select tt.name as task_type, cast(c.created_at as date) as day, count(distinct c.id) as comments,
       count(distinct c.person_id) as authors
from first c join task t on t.id = c.object_id join task_type tt on tt.id = t.task_type_id
group by all
"""
