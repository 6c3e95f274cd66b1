"""Tasks and comments with the lists that reports read, built from the tracker database's link tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _with_list(rows: DataFrame, links: DataFrame, owner: str, linked: str, column: str) -> DataFrame:
    """``rows`` with ``column`` set to the distinct ids linked to each row's id, ascending; empty when none."""
    lists = links.groupBy(F.col(owner).alias("id")).agg(F.array_sort(F.collect_set(linked)).alias(column))
    none = F.array().cast("array<bigint>")
    names = [c for c in rows.columns if c != column] + [column]
    return rows.drop(column).join(lists, "id", "left").withColumn(column, F.coalesce(column, none)).select(*names)


def with_assignees(tasks: DataFrame, assignations: DataFrame) -> DataFrame:
    """Tasks with ``assignees``, from rows (task, person)."""
    return _with_list(tasks, assignations, "task", "person", "assignees")


def with_previews(comments: DataFrame, comment_previews: DataFrame) -> DataFrame:
    """Comments with ``previews``, from rows (comment, preview_file)."""
    return _with_list(comments, comment_previews, "comment", "preview_file", "previews")
