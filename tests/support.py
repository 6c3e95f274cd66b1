"""Helpers of the tests: data folders, DuckDB views and row comparison."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
from pyspark.sql import DataFrame, SparkSession

from reelpulse.sources.schema import ALL_SCHEMAS


def data_dir(scale: str = "sf0.01") -> str:
    """Folder of one scale of the tracker tables, under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every tracker table of ``root`` as a view."""
    con = duckdb.connect()
    for name in ALL_SCHEMAS:
        con.execute(f"create view {name} as select * from read_parquet('{root}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return int(v) if v.is_integer() else v
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row: tuple) -> tuple:
    return tuple((x is None, str(round(x, 4)) if isinstance(x, float) else str(x)) for x in row)


def _same(a, b) -> bool:
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    cur = duckdb_over(root).execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def assert_rows_close(got: list[tuple], want: list[tuple]) -> None:
    """Same rows as multisets; floats equal up to summation order."""
    got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert _same(a, b), (a, b)


def assert_same_rows(df: DataFrame, sql: str, root: str, ordered: bool = False) -> None:
    """The Spark result and the DuckDB statement hold the same rows (as multisets, or in order)."""
    cols, want = duckdb_rows(sql, root)
    assert df.columns == cols, (df.columns, cols)
    got = spark_rows(df)
    if not ordered:
        got, want = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    assert len(got) == len(want), (len(got), len(want))
    for a, b in zip(got, want):
        assert _same(a, b), (a, b)


def tracker_of(spark: SparkSession, tables: dict[str, list[tuple]]):
    """A Tracker over hand-made rows; tables not given are empty."""
    from reelpulse.sources.tracker import Tracker

    frames = {
        name: spark.createDataFrame(tables.get(name, []), schema)
        for name, schema in ALL_SCHEMAS.items()
    }
    return Tracker(spark, "/nonexistent", overrides=frames)
