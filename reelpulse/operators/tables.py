"""Table-level operators: appending rows, a default row for an empty table, paging."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.operators.positions import in_sorted_ranges, page_of_ranges


def append_rows(df: DataFrame, rows: DataFrame) -> DataFrame:
    """Append ``rows`` to ``df``, aligning columns by name; a missing column becomes null."""
    return df.unionByName(rows, allowMissingColumns=True).select(*df.columns)


def default_if_empty(df: DataFrame, default: DataFrame) -> DataFrame:
    """``df`` unchanged when it has rows, else the ``default`` rows.

    Decided inside the plan: the default row survives a left anti join
    against one probe row of ``df``, so no count travels to the driver.
    """
    probe = df.limit(1).select(F.lit(1).alias("_probe"))
    fallback = default.join(probe, how="left_anti")
    return df.unionByName(fallback.select(*df.columns))


def tracker_order(*columns: str | tuple[str, str]) -> list[Column]:
    """Sort columns with the tracker database's null placement.

    Each item is a column name (ascending) or ``(name, "asc" | "desc")``.
    Ascending puts nulls last and descending puts them first, as the
    tracker's database does (Spark's defaults are the other way round).
    """
    order = []
    for item in columns:
        name, direction = (item, "asc") if isinstance(item, str) else item
        col = F.col(name)
        order.append(col.asc_nulls_last() if direction == "asc" else col.desc_nulls_first())
    return order


def multi_sort(df: DataFrame, *columns: str | tuple[str, str]) -> DataFrame:
    """A user-chosen multi-column sort of a report (see :func:`tracker_order`)."""
    return df.orderBy(*tracker_order(*columns))


def page(df: DataFrame, order: Sequence[Column], number: int, size: int, position: str = "position") -> DataFrame:
    """Page ``number`` (1-based) of ``size`` rows under a total order, with 1-based positions.

    ``order`` must be total (end with the key columns) so a page is
    reproducible. To turn many pages of one table, sort it once with
    :func:`reelpulse.operators.positions.in_sorted_ranges` and read each page
    from there.
    """
    return page_of_ranges(in_sorted_ranges(df, order), number, size, position).orderBy(position)
