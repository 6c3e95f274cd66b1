"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.session import checkpoint_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a corpus folder."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def durable(df: DataFrame) -> DataFrame:
    """The rows of ``df``, computed once and kept in the cluster's checkpoint folder.

    Later steps read these files, so a lost executor costs one read and not the
    work that led to them.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def new_folder(spark: SparkSession, name: str) -> str:
    """Path of a folder for one run of a job, under the shared checkpoint folder."""
    return f"{checkpoint_dir(spark)}/{name}-{uuid.uuid4().hex}"


def row_key(key: str = "doc_id", text: str = "text") -> Column:
    """A key that is never null and that only rows with the same id and the same text share."""
    named = F.coalesce(F.col(key).cast("string"), F.lit("none"))
    return F.md5(F.concat(named, F.lit(" "), F.coalesce(F.col(text).cast("string"), F.lit(""))))


def shuffle_width(spark: SparkSession) -> int:
    """How many tasks the session deals shuffled rows to."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
