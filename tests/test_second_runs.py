"""What a second run leaves behind: exports, upserts, refreshes and snapshots."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from support import data_dir
from reelpulse import jobs
from reelpulse.plans import comments
from reelpulse.sources.schema import TRACKER_SCHEMAS
from reelpulse.sources.snapshot import latest_snapshot, write_snapshot
from reelpulse.sources.tracker import SchemaMismatch, Tracker, check_schema


def test_a_second_comment_extract_is_merged(spark, scratch_dir):
    rows = Tracker(spark, data_dir("sf0.001")).task_comment
    table = comments.comment_table(spark, f"{scratch_dir}/table")
    first, second = rows.where("id % 2 = 0"), rows.where("id % 2 <> 0")
    for extract in (first, second, first):
        comments.upsert_extract(table, extract)
    assert table.read().count() == rows.select("id").distinct().count()


def test_snapshots_get_their_own_version(spark, scratch_dir):
    for _ in range(2):
        write_snapshot(spark, data_dir("sf0.001"), scratch_dir)
    assert latest_snapshot(spark, scratch_dir).endswith("/v0000000002")


def test_a_drifted_file_is_found_wherever_it_stands(spark, scratch_dir):
    schema = TRACKER_SCHEMAS["department"]
    rows = Tracker(spark, data_dir("sf0.001")).table("department").coalesce(1)
    rows.write.mode("append").parquet(f"{scratch_dir}/department")
    check_schema(spark, f"{scratch_dir}/department", schema)
    rows.drop(schema.fieldNames()[-1]).write.mode("append").parquet(f"{scratch_dir}/department")
    with pytest.raises(SchemaMismatch):
        check_schema(spark, f"{scratch_dir}/department", schema)


def test_streams_start_over_when_a_file_was_rewritten(spark, scratch_dir):
    whole = Tracker(spark, data_dir("sf0.001"))
    for name in ("task", "task_type", "task_status"):
        whole.table(name).write.parquet(f"{scratch_dir}/{name}.parquet")
    for part in (whole.task_comment.where("id % 2 = 0"), whole.task_comment):
        part.coalesce(1).write.mode("overwrite").parquet(f"{scratch_dir}/task_comment.parquet")
        ids = part.select("id").distinct().count()
        for _ in range(2):
            assert jobs.comment_stream_upsert(spark, scratch_dir).count() == ids
    more = whole.task_comment.limit(1).withColumn("id", F.lit(-1).cast("long"))
    more.write.mode("append").parquet(f"{scratch_dir}/task_comment.parquet")
    assert jobs.comment_stream_upsert(spark, scratch_dir).count() == ids + 1
