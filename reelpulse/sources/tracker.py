"""Reading the production-tracker tables.

A tracker lives in one folder holding one Parquet dataset per table, named
``<table>.parquet`` (a single file or a folder of part files, as Spark
writes it). :class:`Tracker` hands out lazily-built DataFrames read with the
declared schemas of :mod:`reelpulse.sources.schema`; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelpulse.sources.schema import ALL_SCHEMAS


class SchemaMismatch(ValueError):
    """A stored table does not carry the declared columns and types."""


def table_path(root: str, name: str) -> str:
    """Location of one table inside a tracker folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def stream_path(root: str, name: str) -> str:
    """Path of one table for a file stream source.

    A one-match glob (``[t]ask.parquet``), because the file source wants a
    folder or a pattern and a table may be stored as a single file.
    """
    return f"{root.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def _shape(schema: StructType) -> list[tuple[str, str]]:
    # A stored table is checked on its column names and types; nullability may differ.
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def check_schema(spark: SparkSession, path: str, declared: StructType) -> None:
    """Raise :class:`SchemaMismatch` when the stored schema differs from the declared one.

    Only Parquet footers are read, so the check costs no scan of the data.
    """
    whole = spark.read.parquet(path)
    files = whole.inputFiles()
    # One file's footer stands for the folder unless every file is asked.
    for file in files if len(files) > 1 else [path]:
        stored = spark.read.parquet(file).schema
        if _shape(stored) != _shape(declared):
            missing = sorted(set(_shape(declared)) - set(_shape(stored)))
            extra = sorted(set(_shape(stored)) - set(_shape(declared)))
            raise SchemaMismatch(f"{file}: expected {missing} not found, unexpected {extra}")


def read_table(spark: SparkSession, root: str, name: str, strict: bool = False) -> DataFrame:
    """Read one tracker table with its declared schema.

    With ``strict`` the stored schema must match exactly (see :func:`check_schema`);
    otherwise Spark reads the declared columns and fails on an incompatible type.
    """
    schema = ALL_SCHEMAS[name]
    path = table_path(root, name)
    if strict:
        check_schema(spark, path, schema)
    return spark.read.schema(schema).parquet(path)


class Tracker:
    """The tables of one tracker folder, read on first use.

    Attribute access (``tracker.task``) returns the table's DataFrame; the same
    DataFrame object is returned on every access, so plans that use a table
    twice share one scan definition.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        strict: bool = False,
        overrides: dict[str, DataFrame] | None = None,
        shared_tasks: DataFrame | None = None,
    ):
        """``overrides`` replaces some tables by given DataFrames (e.g. an extract cut at a time).

        ``shared_tasks`` is the task star written once for all reports (see
        :func:`reelpulse.operators.relations.write_shared_tasks`); reports
        then read it instead of joining tasks to their names again.
        """
        self.spark = spark
        self.root = root
        self.strict = strict
        self.shared_tasks = shared_tasks
        self.frames: dict[str, DataFrame] = dict(overrides or {})

    def with_table(self, name: str, df: DataFrame) -> Tracker:
        """The same tracker with one table replaced (e.g. tasks cut to some projects)."""
        frames = {**self.frames, name: df}
        return Tracker(self.spark, self.root, self.strict, overrides=frames)

    def table(self, name: str) -> DataFrame:
        if name not in ALL_SCHEMAS:
            raise KeyError(f"unknown tracker table {name!r}")
        if name not in self.frames:
            self.frames[name] = read_table(self.spark, self.root, name, self.strict)
        return self.frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in ALL_SCHEMAS:
            raise AttributeError(name)
        return self.table(name)
