"""Export of report rows as JSON records, one folder per report and project.

Each report is written with ``partitionBy`` on its project name, with
dynamic partition overwrite, so a rerun replaces exactly the project
folders it writes and leaves the others alone. The project column stays in
the records too, so a folder read back gives the rows unchanged (names with
spaces or accents included). The records repeat their field names and most of
their values, so the files are compressed with gzip, to about a tenth; web
servers hand such files out as they are and browsers unpack them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from reelpulse.session import checkpoint_dir

# Folder name of the project partition inside a report folder.
PROJECT_FOLDER = "project_folder"
# The tables hold microseconds; the writer's default format would cut them.
EXACT_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def export_report(df: DataFrame, out_root: str, report: str) -> DataFrame:
    """Write one report's rows under ``<out_root>/report=<report>/project_folder=<project>/``.

    Returns the written rows read back, with ``project_folder`` as the
    partition column.
    """
    path = f"{out_root.rstrip('/')}/report={report}"
    (
        df.withColumn(PROJECT_FOLDER, F.col("project"))
        .hint("rebalance", PROJECT_FOLDER)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PROJECT_FOLDER)
        .option("timestampNTZFormat", EXACT_TIME)
        .option("timestampFormat", EXACT_TIME)
        .option("compression", "gzip")
        .json(path)
    )
    schema = StructType(df.schema.fields + [StructField(PROJECT_FOLDER, StringType())])
    return df.sparkSession.read.schema(schema).option("basePath", path).json(path)


def export_reports(reports: Mapping[str, DataFrame], out_root: str) -> DataFrame:
    """Export several reports; one row per (report, project) with the number of records written.

    Each report is computed once and kept in the checkpoint folder. Both the
    records and the counts come from there, so folders that an earlier run
    left for other projects are not counted.
    """
    counts = None
    for name, df in reports.items():
        checkpoint_dir(df.sparkSession)
        rows = df.checkpoint()
        export_report(rows, out_root, name)
        per_project = rows.groupBy(F.lit(name).alias("report"), "project").agg(F.count(F.lit(1)).alias("rows"))
        counts = per_project if counts is None else counts.unionByName(per_project)
    return counts
