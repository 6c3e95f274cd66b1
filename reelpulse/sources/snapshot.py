"""Clean Parquet snapshots of a tracker extract, and the writers of derived tables.

A snapshot is written as a new version folder ``<root>/<version>/<table>.parquet``
and committed by appending one row to ``<root>/_commits``; readers open the
newest committed version, so a half-written version is never read. Every load
writes a version of its own, so a load that stops, or runs again, leaves the
committed ones as they are.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from reelpulse.operators.relations import latest_versions
from reelpulse.sources.schema import TRACKER_SCHEMAS
from reelpulse.sources.tracker import Tracker, check_schema, table_path

LOAD_REPORT_SCHEMA = StructType(
    [
        StructField("table_name", StringType()),
        StructField("rows_read", LongType()),
        StructField("rows_kept", LongType()),
    ]
)

COMMIT_SCHEMA = StructType([StructField("version", StringType()), StructField("number", LongType())])


def clean_table(name: str, df: DataFrame) -> DataFrame:
    """The rows of a table the snapshot keeps: comments in their latest version, all else unchanged."""
    if name == "task_comment":
        return latest_versions(df)
    return df


def last_commit(spark: SparkSession, snapshot_root: str) -> tuple[int, str | None]:
    """Number and version of the newest commit; 0 before the first."""
    try:
        commits = spark.read.schema(COMMIT_SCHEMA).parquet(f"{snapshot_root.rstrip('/')}/_commits")
        row = commits.agg(F.max(F.struct("number", "version")).alias("last")).first()["last"]
    except AnalysisException as err:
        if "PATH_NOT_FOUND" not in str(err):
            raise
        row = None
    return (row["number"], row["version"]) if row else (0, None)


def new_version(spark: SparkSession, snapshot_root: str) -> str:
    """Name of the version that follows the newest committed one."""
    return f"v{last_commit(spark, snapshot_root)[0] + 1:010d}"


def commit_version(spark: SparkSession, snapshot_root: str, version: str) -> None:
    """Make a fully written version the one that readers open."""
    commit = spark.createDataFrame([(version, int(version[1:]))], COMMIT_SCHEMA)
    commit.write.mode("append").parquet(f"{snapshot_root.rstrip('/')}/_commits")


def write_snapshot(spark: SparkSession, source_root: str, snapshot_root: str) -> DataFrame:
    """Validate every tracker table, write the cleaned snapshot, commit it and report row counts.

    A table whose stored columns or types differ from the declared schema is
    rejected (:class:`reelpulse.sources.tracker.SchemaMismatch`) before
    anything is written.
    """
    for name, schema in TRACKER_SCHEMAS.items():
        check_schema(spark, table_path(source_root, name), schema)
    version = new_version(spark, snapshot_root)
    target = f"{snapshot_root.rstrip('/')}/{version}"
    source = Tracker(spark, source_root)
    counts = []
    for name in TRACKER_SCHEMAS:
        raw = source.table(name)
        clean_table(name, raw).write.mode("overwrite").option("compression", "zstd").parquet(table_path(target, name))
        kept = spark.read.schema(TRACKER_SCHEMAS[name]).parquet(table_path(target, name))
        counts.append((name, raw.count(), kept.count()))
    commit_version(spark, snapshot_root, version)
    return spark.createDataFrame(counts, LOAD_REPORT_SCHEMA)


def latest_snapshot(spark: SparkSession, snapshot_root: str) -> str:
    """Folder of the newest committed snapshot version (a tracker root for :class:`Tracker`)."""
    version = last_commit(spark, snapshot_root)[1]
    if version is None:
        raise FileNotFoundError(f"no committed snapshot under {snapshot_root}")
    return f"{snapshot_root.rstrip('/')}/{version}"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Overwrite a Parquet table (optionally partitioned) and return it read back.

    A partitioned write first rebalances the rows on the partition columns:
    each output task then holds one or few partition values (few files per
    folder), and adaptive execution splits a hot value (the big project)
    over several tasks instead of funnelling it into one.
    """
    if partition_by:
        df = df.hint("rebalance", *partition_by)
    writer = df.write.mode("overwrite").option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_version(df: DataFrame, folder: str) -> DataFrame:
    """Write a table as a new version under ``folder`` and return it read back.

    :func:`latest_snapshot` names the newest version; whoever still reads an
    older one is not disturbed.
    """
    version = new_version(df.sparkSession, folder)
    kept = write_table(df, f"{folder.rstrip('/')}/{version}")
    commit_version(df.sparkSession, folder, version)
    return kept
