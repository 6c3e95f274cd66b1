"""Daily rollup behind the Gantt charts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions.columns import floor_day


def daily_rollup(
    df: DataFrame,
    keys: Sequence[str],
    days: Mapping[str, str],
    sums: Mapping[str, str],
    count_as: str | None = None,
) -> DataFrame:
    """Group by ``keys`` plus calendar days of timestamps, summing numeric columns.

    ``days`` maps output day column -> timestamp column; ``sums`` maps output
    column -> input column (or a type to cast to, see below). Rows with a null
    key, or a null timestamp behind a day column, are dropped; nulls inside a
    sum are skipped and an all-null sum is 0. ``count_as`` adds the number of
    input rows of each group. The aggregate is partial map-side, so the
    shuffle carries one row per group and partition.
    """
    required = [F.col(k).isNotNull() for k in keys] + [F.col(ts).isNotNull() for ts in days.values()]
    kept = df
    for pred in required:
        kept = kept.where(pred)
    grouped = kept.groupBy(*keys, *[floor_day(ts).alias(day) for day, ts in days.items()])
    aggs = [F.coalesce(F.sum(src), F.lit(0)).alias(out) for out, src in sums.items()]
    if count_as:
        aggs.insert(0, F.count(F.lit(1)).alias(count_as))
    return grouped.agg(*aggs)
