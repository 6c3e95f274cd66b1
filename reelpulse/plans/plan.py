"""Plan tables supplied by users (task, start, duration, resource) and their timeline.

A plan arrives as CSV with a header. The timeline adds the finish day
(start plus a whole number of days); an empty plan shows one default row,
and rows a user adds are appended by column name. A large plan may lie in
several files; its rows keep their order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, StringType, StructField, StructType

from reelpulse.functions.columns import finish_from_duration
from reelpulse.operators.positions import ROW, numbered_by_partition, with_positions
from reelpulse.operators.tables import append_rows, default_if_empty

PLAN_SCHEMA = StructType(
    [
        StructField("Task", StringType()),
        StructField("Start", DateType()),
        StructField("Duration", IntegerType()),
        StructField("Resource", StringType()),
    ]
)

# The row an empty plan shows unless the caller gives another.
FIRST_ROW = ("New task", dt.date(2025, 1, 1), 1, None)


def read_plan_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a plan CSV with a header row and the declared plan columns."""
    return spark.read.csv(path, header=True, schema=PLAN_SCHEMA)


def import_plan(spark: SparkSession, path: str, kept: str) -> DataFrame:
    """The rows of a plan's CSV files with their position from 1, in the order of file names and lines.

    Files are read in parts by many tasks and written once to ``kept``. What each
    part holds then places its rows: no task sees the whole plan.
    """
    part = ["_file", "_start"]
    lines = read_plan_csv(spark, path).select(
        "*", F.col("_metadata.file_path").alias(part[0]), F.col("_metadata.file_block_start").alias(part[1])
    )
    numbered = numbered_by_partition(lines).select(*lines.columns, ROW)
    numbered.write.parquet(kept)
    return with_positions(spark.read.schema(numbered.schema).parquet(kept), ranges=part)


# The row that the grid adds when a user asks for a new one.
NEW_ROW = ("", dt.date(2016, 1, 1), 0, "A")


def plan_files_timeline(plan: DataFrame, row: tuple = NEW_ROW) -> DataFrame:
    """Timeline of an imported plan in its own order, with the user's new row at the end."""
    new = plan.sparkSession.createDataFrame([row], PLAN_SCHEMA).withColumn("position", F.lit(plan.count() + 1))
    return plan_timeline(plan.unionByName(new), "position")


def plan_timeline(plan: DataFrame, *more: str) -> DataFrame:
    """Plan rows with Finish = Start + Duration days (dates; Duration as whole days), after ``more`` columns."""
    return plan.select(
        *more,
        "Task",
        F.to_date("Start").alias("Start"),
        F.col("Duration").cast("int").alias("Duration"),
        "Resource",
        finish_from_duration("Start", "Duration").alias("Finish"),
    )


def plan_or_default(plan: DataFrame, row: tuple = FIRST_ROW) -> DataFrame:
    """The plan, or the single given row when the plan has no rows."""
    return default_if_empty(plan.select(*PLAN_SCHEMA.fieldNames()), plan.sparkSession.createDataFrame([row], PLAN_SCHEMA))


def append_plan_rows(plan: DataFrame, rows: DataFrame) -> DataFrame:
    """Append user rows to the plan by column name; a column a row lacks is null."""
    return append_rows(plan.select(*PLAN_SCHEMA.fieldNames()), rows)
