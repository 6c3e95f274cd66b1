"""Row positions over a whole table, and pages of it, from the row counts of sorted ranges.

A global ``row_number`` sends every row through one task. Here the rows are
dealt over sorted ranges, numbered within their range and written once. The
position of a row in the whole table is its number plus the rows of all ranges
before its own, so only one count per range comes together in one place, and a
page far down the table reads only the ranges that hold it.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelpulse.session import checkpoint_dir

# Columns of a table in ranges: the range's number and the row's number in it, both from 0.
RANGE, ROW = "_range", "_row"


def numbered_by_partition(df: DataFrame) -> DataFrame:
    """Each row with the number of its partition and its own number there."""
    return df.withColumn("_id", F.monotonically_increasing_id()).select(
        *df.columns, F.shiftright("_id", 33).alias(RANGE), F.col("_id").bitwiseAND(F.lit((1 << 33) - 1)).alias(ROW)
    )


def write_ranges(df: DataFrame, path: str) -> DataFrame:
    """Write rows that carry RANGE and ROW with one folder per range, and return them read back."""
    df.write.partitionBy(RANGE).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_sorted_ranges(df: DataFrame, order: Sequence[Column], path: str | None = None, ranges: int | None = None) -> DataFrame:
    """The rows sorted, dealt over ``ranges`` ranges and written under ``path``.

    By default the session's shuffle partitions and a new folder under the
    shared checkpoint folder. ``order`` should be total: rows equal under it
    stay in one range, in any order.
    """
    path = path or f"{checkpoint_dir(df.sparkSession)}/sorted-{uuid.uuid4().hex}"
    dealt = df.repartitionByRange(ranges, *order) if ranges else df.repartitionByRange(*order)
    return write_ranges(numbered_by_partition(dealt.sortWithinPartitions(*order)), path)


def with_positions(
    ranged: DataFrame, position: str = "position", by: Sequence[str] = (), ranges: Sequence[str] = (RANGE,)
) -> DataFrame:
    """Each row of a table in ranges with its position from 1, in the table or among the rows with equal ``by``.

    The values of ``ranges`` name a range and give its place. Rows with equal
    ``by`` columns must follow each other in that order.
    """
    keys = [*by, *ranges]
    counts = ranged.groupBy(*keys).agg(F.count("*").alias("_rows"), F.min(ROW).alias("_first"))
    before = Window.partitionBy(*by).orderBy(*ranges).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        *[F.col(c).alias(f"_key{k}") for k, c in enumerate(keys)],
        (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first") + 1).alias("_offset"),
    )
    same = reduce(and_, [ranged[c].eqNullSafe(offsets[f"_key{k}"]) for k, c in enumerate(keys)])
    rest = [c for c in ranged.columns if c not in (ROW, *ranges)]
    return ranged.join(offsets, same).select((F.col(ROW) + F.col("_offset")).alias(position), *rest)


def page_of_ranges(ranged: DataFrame, number: int, size: int, position: str = "position") -> DataFrame:
    """Page ``number`` (from 1) of ``size`` rows of a table in sorted ranges, with positions from 1.

    The counts of the ranges tell which of them hold the page; no other is read.
    """
    first, last = (number - 1) * size, number * size
    offset, pieces = 0, []
    for k, rows in sorted(ranged.groupBy(RANGE).count().collect()):
        if offset < last and offset + rows > first:
            pieces.append((k, offset))
        offset += rows
    rest = [c for c in ranged.columns if c not in (RANGE, ROW)]
    page = ranged.where(F.lit(False)).select(F.lit(0).cast("long").alias(position), *rest)
    for k, before in pieces:
        rows = ranged.where((F.col(RANGE) == k) & F.col(ROW).between(first - before, last - before - 1))
        page = page.union(rows.select((F.col(ROW) + before + 1).alias(position), *rest))
    return page
