"""Structured Streaming jobs over tracker extracts that keep arriving as files.

Every job keeps its progress and state in a checkpoint folder and writes
each micro-batch with ``foreachBatch`` into a :class:`KeyedBatchTable`
folder named after the batch id. After a stop, Spark replays the batch
that was not committed with the same id, which rewrites the same folder:
nothing is lost and nothing is counted twice.

Comments are de-duplicated by id in the streaming state store (keyed,
spilled by the state store, never gathered in one task); no watermark is
set, because late comments must count like any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType

from reelpulse.plans.comments import comment_table, upsert_comments
from reelpulse.sources.batched import KeyedBatchTable
from reelpulse.sources.schema import TASK, TASK_COMMENT
from reelpulse.sources.snapshot import commit_version, last_commit, new_version
from reelpulse.sources.tracker import Tracker

DAILY_AUTHOR_COUNTS = StructType(
    [
        StructField("task_type", StringType()),
        StructField("day", DateType()),
        StructField("person_id", LongType()),
        StructField("n", LongType()),
    ]
)

STATUS_COUNTS = StructType(
    [
        StructField("project_id", LongType()),
        StructField("task_status", StringType()),
        StructField("tasks", LongType()),
    ]
)


# Micro-batches between two compactions of a result table.
COMPACT_EVERY = 50


def _write_and_compact(table: KeyedBatchTable, rows: DataFrame, epoch: int) -> None:
    table.write_batch(rows, epoch)
    if epoch > 0 and epoch % COMPACT_EVERY == 0:
        table.compact(epoch)


def read_stream(spark: SparkSession, path: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """A file stream of Parquet extracts, taken in file order."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def state_folder(spark: SparkSession, source: str, base: str) -> str:
    """Folder under ``base`` of the stream state that fits the files of ``source``.

    A stream reads each file once. New files continue its state, but once a file
    was rewritten or removed the state no longer follows from the files, and a
    new one is begun that reads them all. Only names, times and sizes are read.
    """
    now = spark.read.format("binaryFile").load(source).select("path", "modificationTime", "length")
    version = last_commit(spark, base)[1]
    if version:
        seen = spark.read.parquet(f"{base}/{version}/files")
        if seen.join(now, now.columns, "left_anti").isEmpty():
            new = now.join(seen, now.columns, "left_anti")
            if not new.isEmpty():
                new.write.mode("append").parquet(f"{base}/{version}/files")
            return f"{base}/{version}"
    version = new_version(spark, base)
    now.write.mode("overwrite").parquet(f"{base}/{version}/files")
    commit_version(spark, base, version)
    return f"{base}/{version}"


def _start(df: DataFrame, checkpoint: str, sink, mode: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(sink)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def comment_upsert_stream(
    spark: SparkSession,
    source: str,
    table_root: str,
    checkpoint: str,
    available_now: bool = False,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Keep the comment table (latest version per id) up to date from a comment file stream."""
    table = comment_table(spark, table_root)
    stream = read_stream(spark, source, TASK_COMMENT, files_per_batch)

    def sink(df: DataFrame, epoch: int) -> None:
        upsert_comments(table, df, epoch)
        if epoch > 0 and epoch % COMPACT_EVERY == 0:
            table.compact(epoch)

    return _start(stream, checkpoint, sink, "append", available_now)


def author_counts_table(spark: SparkSession, root: str) -> KeyedBatchTable:
    return KeyedBatchTable(spark, root, DAILY_AUTHOR_COUNTS, keys=["task_type", "day", "person_id"])


def daily_comment_counts_stream(
    spark: SparkSession,
    source: str,
    tracker: Tracker,
    table_root: str,
    checkpoint: str,
    available_now: bool = False,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Count comments per task type, creation day and author as comments stream in.

    Each comment id counts once (its first arrival); comments whose task or
    task type does not exist are left out (stream-static inner joins with
    the task and task type tables). The per-author counts are the state;
    :func:`daily_comment_counts` folds them into comments and authors.
    """
    types = tracker.task_type.select(F.col("id").alias("task_type_id"), F.col("name").alias("task_type"))
    tasks = tracker.task.select(F.col("id").alias("object_id"), "task_type_id").join(types, "task_type_id")
    stream = (
        read_stream(spark, source, TASK_COMMENT, files_per_batch)
        .dropDuplicates(["id"])
        .join(tasks, "object_id")
        .groupBy("task_type", F.col("created_at").cast("date").alias("day"), "person_id")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    table = author_counts_table(spark, table_root)
    return _start(stream, checkpoint, lambda df, epoch: _write_and_compact(table, df, epoch), "update", available_now)


def daily_comment_counts(spark: SparkSession, table_root: str) -> DataFrame:
    """Current result of :func:`daily_comment_counts_stream`: comments and distinct authors per type and day."""
    counts = author_counts_table(spark, table_root).read()
    return counts.groupBy("task_type", "day").agg(
        F.sum("n").alias("comments"), F.count(F.lit(1)).alias("authors")
    )


def status_counts_table(spark: SparkSession, root: str) -> KeyedBatchTable:
    return KeyedBatchTable(spark, root, STATUS_COUNTS, keys=["project_id", "task_status"])


def task_status_counts_stream(
    spark: SparkSession,
    source: str,
    tracker: Tracker,
    table_root: str,
    checkpoint: str,
    available_now: bool = False,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Count distinct tasks per project and status name as the task extract streams in.

    A task whose status does not exist counts in the null status group.
    """
    statuses = tracker.task_status.select(F.col("id").alias("task_status_id"), F.col("name").alias("task_status"))
    stream = (
        read_stream(spark, source, TASK, files_per_batch)
        .dropDuplicates(["id"])
        .join(statuses, "task_status_id", "left")
        .groupBy("project_id", "task_status")
        .agg(F.count(F.lit(1)).alias("tasks"))
    )
    table = status_counts_table(spark, table_root)
    return _start(stream, checkpoint, lambda df, epoch: _write_and_compact(table, df, epoch), "update", available_now)
