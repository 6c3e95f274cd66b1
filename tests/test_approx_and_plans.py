"""Sketch-based answers against brute force, and the shape of the physical plans."""

from __future__ import annotations

import contextlib
import io
import math
import re

import pytest
from pyspark.sql import functions as F

from support import data_dir
from reelpulse import jobs
from reelpulse.plans import comments, insights
from reelpulse.sources.tracker import Tracker


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_assignees_within_bounds(spark, scale):
    t = Tracker(spark, data_dir(scale))
    got = {r.project_id: r.artists_approx for r in insights.approx_distinct_assignees(t).collect()}
    exact = {
        r.project_id: r.n
        for r in t.task.select("project_id", F.explode_outer("assignees").alias("p"))
        .groupBy("project_id")
        .agg(F.count_distinct("p").alias("n"))
        .collect()
    }
    assert got.keys() == exact.keys()
    for project, n in exact.items():
        if n <= 10:
            assert got[project] == n
        else:
            assert abs(got[project] - n) <= 0.05 * n


def test_approx_comment_length_quantiles_rank_error(spark):
    t = Tracker(spark, data_dir("sf0.01"))
    got = {r.task_type: r for r in comments.approx_comment_length_quantiles(t).collect()}
    types = t.task_type.select(F.col("id").alias("task_type_id"), F.col("name").alias("task_type"))
    rows = (
        comments.latest_comments(t)
        .where(F.col("text").isNotNull())
        .join(t.task.select(F.col("id").alias("object_id"), "task_type_id"), "object_id")
        .join(types, "task_type_id")
        .select("task_type", F.char_length("text").alias("n"))
        .collect()
    )
    lengths: dict[str, list[int]] = {}
    for r in rows:
        lengths.setdefault(r.task_type, []).append(r.n)
    assert got.keys() == lengths.keys()
    for name, values in lengths.items():
        values.sort()
        count = len(values)
        assert got[name].comments == count
        for q, value in ((0.5, got[name].p50), (0.9, got[name].p90)):
            target = math.ceil(q * count)
            lo = sum(v < value for v in values) + 1
            hi = sum(v <= value for v in values)
            assert lo - 0.01 * count - 1 <= target <= hi + 0.01 * count + 1, (name, q)


PLANNED = [
    jobs.project_summary, jobs.shot_data, jobs.asset_data, jobs.artist_data, jobs.task_comments,
    jobs.artist_planned_timeline, jobs.task_comment_timeline, jobs.late_task_list, jobs.top_commenters,
]


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("job", PLANNED, ids=[j.__name__ for j in PLANNED])
def test_no_python_in_plans(spark, job):
    plan = plan_text(job(spark, data_dir("sf0.001")))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_scans_read_only_needed_columns(spark):
    plan = plan_text(jobs.project_summary(spark, data_dir("sf0.001")))
    assert "estimation" not in plan and "assignees" not in plan


def test_null_join_keys_are_spread_over_partitions(spark):
    from reelpulse.operators.joins import left_join_spread_nulls

    left = spark.range(4000).select(
        F.col("id"), F.when(F.col("id") % 4 == 0, F.col("id") % 100).alias("parent_id")
    )
    right = spark.range(100).select(F.col("id").alias("rid"), F.col("id").cast("string").alias("name"))
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        joined = left_join_spread_nulls(left, right, "parent_id", "rid", "id")
        assert "hashpartitioning(_join_key" in plan_text(joined)
        nulls = joined.where(F.col("parent_id").isNull()).select(F.spark_partition_id().alias("p"))
        assert nulls.count() == 3000
        assert nulls.distinct().count() > 4
        assert joined.where(F.col("name").isNotNull()).count() == 1000
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def test_latest_file_choice_limits_each_group_before_the_shuffle(spark):
    plan = plan_text(jobs.latest_working_file(spark, data_dir("sf0.001")))
    assert "WindowGroupLimit" in plan


def test_large_table_plans_keep_the_hot_project_out_of_shuffle_keys(spark):
    """With only the fixed lookups small enough to broadcast (as on a large cluster),
    no report shuffles task rows on project_id, and the entity tree joins hash on the salted key."""
    keys = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    saved = {k: spark.conf.get(k, None) for k in keys}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "5000")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "5000")
    try:
        for job in (jobs.shot_data, jobs.asset_data, jobs.task_comments, jobs.artist_planned_timeline):
            plan = plan_text(job(spark, data_dir("sf0.1")))
            # Aggregates may hash on a key tuple that starts with project_id; a join must not hash on it alone.
            assert not re.search(r"hashpartitioning\(project_id#\d+L?, \d+\)", plan), job.__name__
        plan = plan_text(jobs.task_paths(spark, data_dir("sf0.1")))
        assert "hashpartitioning(_join_key" in plan
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
