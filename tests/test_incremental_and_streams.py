"""Comment merges in any order, streams stopped and restarted, incremental report refresh, export."""

from __future__ import annotations

import os
import shutil

from pyspark.sql import functions as F

from support import _sort_key, data_dir, duckdb_rows, spark_rows
from reelpulse.plans import comments, export
from reelpulse.sources.schema import TASK, TASK_COMMENT
from reelpulse.sources.tracker import Tracker
from reelpulse.streaming import jobs as streaming


def _sorted(rows):
    return sorted(rows, key=_sort_key)


def test_comment_upsert_in_any_order_and_replays(spark, scratch_dir):
    root = data_dir("sf0.001")
    extract = Tracker(spark, root).task_comment
    parts = extract.randomSplit([1.0, 1.0, 1.0], seed=7)
    forward = comments.comment_table(spark, f"{scratch_dir}/forward")
    backward = comments.comment_table(spark, f"{scratch_dir}/backward")
    for i, part in enumerate(parts):
        comments.upsert_comments(forward, part, i)
    for i, part in enumerate(reversed(parts)):
        comments.upsert_comments(backward, part, i)
    comments.upsert_comments(forward, parts[1], 1)
    want = _sorted(duckdb_rows(comments.LATEST_COMMENTS_SQL, root)[1])
    assert _sorted(spark_rows(forward.read())) == want
    assert _sorted(spark_rows(backward.read())) == want


def _split_files(spark, table_path, schema, out, pieces):
    """Copy an extract as several files, in order, to feed a file stream."""
    os.makedirs(out)
    df = spark.read.schema(schema).parquet(table_path).withColumn("_piece", F.pmod(F.col("id"), F.lit(pieces)))
    for i in range(pieces):
        df.where(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(f"{out}/tmp{i}")
        part = [f for f in os.listdir(f"{out}/tmp{i}") if f.endswith(".parquet")][0]
        shutil.copy(f"{out}/tmp{i}/{part}", f"{out}/part-{i:03d}.parquet")
    return f"{out}/part-*.parquet"


def test_comment_stream_survives_restart(spark, scratch_dir):
    root = data_dir("sf0.001")
    source = _split_files(spark, f"{root}/task_comment.parquet", TASK_COMMENT, f"{scratch_dir}/in", 4)
    table, ck = f"{scratch_dir}/table", f"{scratch_dir}/ck"
    first = streaming.read_stream  # one file per micro-batch, stopped after two batches
    q = (
        first(spark, source, TASK_COMMENT, files_per_batch=1)
        .writeStream.option("checkpointLocation", ck)
        .foreachBatch(lambda df, epoch: comments.upsert_comments(comments.comment_table(spark, table), df, epoch))
        .start()
    )
    q.processAllAvailable()
    q.stop()
    streaming.comment_upsert_stream(spark, source, table, ck, available_now=True).awaitTermination()
    streaming.comment_upsert_stream(spark, source, table, ck, available_now=True).awaitTermination()
    want = _sorted(duckdb_rows(comments.LATEST_COMMENTS_SQL, root)[1])
    assert _sorted(spark_rows(comments.comment_table(spark, table).read())) == want


def test_daily_counts_and_status_counts_streams_equal_batch(spark, scratch_dir):
    root = data_dir("sf0.001")
    t = Tracker(spark, root)
    source = _split_files(spark, f"{root}/task_comment.parquet", TASK_COMMENT, f"{scratch_dir}/c", 3)
    for _ in range(2):
        streaming.daily_comment_counts_stream(
            spark, source, t, f"{scratch_dir}/dc", f"{scratch_dir}/dck", available_now=True
        ).awaitTermination()
    got = _sorted(spark_rows(streaming.daily_comment_counts(spark, f"{scratch_dir}/dc")))
    assert got == _sorted(duckdb_rows(comments.COMMENT_DAILY_COUNTS_SQL, root)[1])

    from reelpulse.plans.insights import TASK_STATUS_COUNTS_SQL

    tasks = _split_files(spark, f"{root}/task.parquet", TASK, f"{scratch_dir}/t", 3)
    streaming.task_status_counts_stream(
        spark, tasks, t, f"{scratch_dir}/sc", f"{scratch_dir}/sck", available_now=True
    ).awaitTermination()
    got = _sorted(spark_rows(streaming.status_counts_table(spark, f"{scratch_dir}/sc").read()))
    assert got == _sorted(duckdb_rows(TASK_STATUS_COUNTS_SQL, root)[1])


def test_comment_stream_replays_a_batch_cut_short(spark, scratch_dir):
    """A batch whose output was written but whose progress was not committed is rewritten, not doubled."""
    root = data_dir("sf0.001")
    source = _split_files(spark, f"{root}/task_comment.parquet", TASK_COMMENT, f"{scratch_dir}/in", 3)
    table_root, ck = f"{scratch_dir}/table", f"{scratch_dir}/ck"
    table = comments.comment_table(spark, table_root)
    q = (
        streaming.read_stream(spark, source, TASK_COMMENT, files_per_batch=1)
        .writeStream.option("checkpointLocation", ck)
        .foreachBatch(lambda df, epoch: comments.upsert_comments(table, df, epoch))
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    last = max(int(name.split("=")[1]) for name in os.listdir(f"{table_root}/batches"))
    # Roll the progress back by one batch, as if the run had stopped before committing it.
    for folder in ("commits", "offsets"):
        for name in (f"{last}", f".{last}.crc"):
            if os.path.exists(f"{ck}/{folder}/{name}"):
                os.remove(f"{ck}/{folder}/{name}")
    streaming.comment_upsert_stream(spark, source, table_root, ck, available_now=True).awaitTermination()
    assert len(os.listdir(f"{table_root}/batches")) == last + 1
    want = _sorted(duckdb_rows(comments.LATEST_COMMENTS_SQL, root)[1])
    assert _sorted(spark_rows(table.read())) == want
