"""Data checks on hand-made trackers: broken references, ancestry with cycles, snapshots."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from support import data_dir, tracker_of
from reelpulse.plans import quality
from reelpulse.sources.snapshot import latest_snapshot, write_snapshot
from reelpulse.sources.tracker import SchemaMismatch, Tracker

T = dt.datetime(2025, 1, 1)


def test_task_reference_problems(spark):
    tables = {
        "project": [(1, "P", "P1", 9, dt.date(2024, 1, 1), None, 24), (2, "Q", "Q1", 9, dt.date(2024, 1, 1), None, 24)],
        "task_type": [(5, "Anim", "an", 1, "#fff", "Shot", None)],
        "task_status": [(6, "Todo", "td", "#000", False)],
        "person": [(7, "Ann", None, None, True)],
        "entity": [(3, "sh010", None, 4, 1, 24, False, None, T)],
        "task": [
            (100, 1, 3, 5, 6, None, None, 0, None, None, None, None, None, T, [7]),
            (101, 8, 3, 5, 6, None, None, 0, None, None, None, None, None, T, None),
            (102, 2, 3, 5, 6, None, None, 0, None, None, None, None, None, T, []),
            (103, 1, 99, 55, 66, None, None, 0, None, None, None, None, None, T, [7, 70, 70]),
        ],
    }
    got = sorted((r.task_id, r.problem) for r in quality.task_reference_problems(tracker_of(spark, tables)).collect())
    assert got == [
        (101, "project"),
        (101, "project_mismatch"),
        (102, "project_mismatch"),
        (103, "assignee"),
        (103, "entity"),
        (103, "task_status"),
        (103, "task_type"),
    ]


def test_entity_ancestry_roots_dangling_and_cycles(spark):
    def e(i, parent):
        return (i, f"e{i}", parent, 1, 1, None, False, None, T)

    # 1 <- 2 <- 3 ; 10 -> 999 (missing) ; 20 <-> 21 cycle with tail 22 -> 21 ; 30 -> 30 self loop
    rows = [e(1, None), e(2, 1), e(3, 2), e(10, 999), e(11, 10), e(20, 21), e(21, 20), e(22, 21), e(30, 30)]
    got = {r.entity_id: (r.root_id, r.depth, r.dangling, r.cycle)
           for r in quality.entity_ancestry(tracker_of(spark, {"entity": rows})).collect()}
    assert got == {
        1: (1, 0, False, False),
        2: (1, 1, False, False),
        3: (1, 2, False, False),
        10: (10, 0, True, False),
        11: (10, 1, True, False),
        20: (21, 1, False, True),
        21: (20, 1, False, True),
        22: (20, 2, False, True),
        30: (30, 0, False, True),
    }


def test_orphan_comments_take_latest_version(spark):
    tables = {
        "task": [(100, 1, 3, 5, 6, None, None, 0, None, None, None, None, None, T, None)],
        "task_comment": [
            (1, 100, 7, 6, "ok", "{}", None, None, T, T),
            (2, 555, 7, 6, "a", "{}", None, None, T, T),
            (2, 555, 8, 6, "b", "{}", None, None, T, T + dt.timedelta(hours=1)),
            (2, 555, 8, 6, "b", "{}", None, None, T, T + dt.timedelta(hours=1)),
        ],
    }
    got = [tuple(r) for r in quality.orphan_comments(tracker_of(spark, tables)).collect()]
    assert got == [(2, 555, 8, T, T + dt.timedelta(hours=1))]


def test_snapshot_counts_and_rejects_drifted_schema(spark, scratch_dir):
    src = data_dir("sf0.001")
    def load():
        rows = write_snapshot(spark, src, f"{scratch_dir}/snap").collect()
        return {r.table_name: (r.rows_read, r.rows_kept) for r in rows}

    report = load()
    assert len(report) == 12
    for name, (read, kept) in report.items():
        if name != "task_comment":
            assert read == kept, name
    comments = Tracker(spark, src).task_comment
    assert report["task_comment"] == (comments.count(), comments.select("id").distinct().count())
    assert load() == report
    snap = Tracker(spark, latest_snapshot(spark, f"{scratch_dir}/snap"), strict=True)
    assert snap.task.count() == report["task"][1]

    drifted = f"{scratch_dir}/drifted"
    os.makedirs(drifted)
    for name in os.listdir(src):
        if name != "person.parquet":
            shutil.copy(os.path.join(src, name), drifted)
    person = spark.read.parquet(f"{src}/person.parquet").withColumn("id", F.col("id").cast("string"))
    person.write.parquet(f"{drifted}/person.parquet")
    with pytest.raises(SchemaMismatch):
        write_snapshot(spark, drifted, f"{scratch_dir}/snap2")


def _latest_file_rule(con, table: str, keys: list[str]) -> dict:
    """Per group: the winning updated_at (a null date wins) and the names that tie for it."""
    k = ", ".join(keys)
    rows = con.execute(
        f"""
        with w as (
          select {k}, case when count(*) filter (where updated_at is null) > 0 then null
                           else max(updated_at) end as best,
                 count(*) filter (where updated_at is null) > 0 as null_wins
          from {table} group by {k}
        )
        select {', '.join('f.' + c for c in keys)}, w.best, list(f.name)
        from {table} f join w using ({k})
        where (w.null_wins and f.updated_at is null) or (not w.null_wins and f.updated_at = w.best)
        group by {', '.join('f.' + c for c in keys)}, w.best
        """
    ).fetchall()
    return {tuple(r[: len(keys)]): (r[len(keys)], set(r[len(keys) + 1])) for r in rows}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_latest_files_follow_the_rule(spark, scale):
    from reelpulse import jobs
    from support import duckdb_over

    root = data_dir(scale)
    con = duckdb_over(root)
    for job, table, keys in (
        (jobs.latest_working_file, "working_file", ["task_id", "person_id"]),
        (jobs.latest_output_file, "output_file", ["entity_id", "person_id", "task_type_id"]),
    ):
        rule = _latest_file_rule(con, table, keys)
        got = job(spark, root).collect()
        assert len(got) == len(rule)
        for r in got:
            best, names = rule[tuple(r[c] for c in keys)]
            assert r.updated_at == best and r.name in names


def test_strict_tracker_rejects_a_drifted_table(spark, scratch_dir):
    src = data_dir("sf0.001")
    drifted = f"{scratch_dir}/tracker"
    os.makedirs(drifted)
    for name in os.listdir(src):
        if name != "task_status.parquet":
            shutil.copy(os.path.join(src, name), drifted)
    statuses = spark.read.parquet(f"{src}/task_status.parquet").drop("is_done")
    statuses.write.parquet(f"{drifted}/task_status.parquet")
    assert Tracker(spark, drifted, strict=True).task.count() > 0
    with pytest.raises(SchemaMismatch):
        Tracker(spark, drifted, strict=True).task_status


def test_with_table_replaces_one_table_only(spark):
    t = Tracker(spark, data_dir("sf0.001"))
    few = t.task.limit(3)
    cut = t.with_table("task", few)
    assert cut.task.count() == 3
    assert cut.project.count() == t.project.count()
