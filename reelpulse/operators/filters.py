"""Row filters of the report pages: facets, due-date windows and grid filters.

All are plain ``where`` clauses, so Catalyst pushes those on group keys
below the aggregation and those on raw columns into the Parquet scan.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Chosen values of each facet column; an absent or empty choice filters nothing.
Facets = Mapping[str, Iterable[object] | None] | None

# Length of the due-date windows, in days.
WINDOW_DAYS = 14


def ntz_literal(value: dt.datetime) -> Column:
    """A wall-clock timestamp literal without time zone.

    Built from its text, so neither the Python process's zone nor the
    session's zone moves it.
    """
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def choice(column: str, values: Iterable[object] | None) -> Column | None:
    """Predicate for one multi-select facet; None when nothing is chosen.

    ``None`` among the values selects rows where the column is null (a plain
    ``isin`` never matches null).
    """
    if values is None:
        return None
    values = list(values)
    if not values:
        return None
    present = [v for v in values if v is not None]
    pred = F.col(column).isin(present) if present else F.lit(False)
    if len(present) < len(values):
        pred = pred | F.col(column).isNull()
    return pred


def is_chosen(df: DataFrame, facets: Facets) -> Column:
    """Whether a row of one page matches a user's choices, for plans that also need the others."""
    preds = [choice(c, v) for c, v in (facets or {}).items() if c in df.columns]
    return F.coalesce(reduce(and_, [p for p in preds if p is not None], F.lit(True)), F.lit(False))


def facet_filter(df: DataFrame, facets: Mapping[str, Iterable[object] | None]) -> DataFrame:
    """Keep rows matching every chosen facet (AND); an empty or None choice is no filter."""
    preds = [p for p in (choice(c, v) for c, v in facets.items()) if p is not None]
    for p in preds:
        df = df.where(p)
    return df


def chosen_rows(df: DataFrame, facets: Facets) -> DataFrame:
    """A user's facet choices applied to one page's rows; facets that the page lacks filter nothing there."""
    return facet_filter(df, {c: v for c, v in (facets or {}).items() if c in df.columns})


def due_window(
    df: DataFrame,
    window: str,
    as_of: dt.datetime,
    due: str = "task_due_date",
    start: str = "task_start_date",
    keep_last_week_unfiltered: bool = False,
) -> DataFrame:
    """Due-date window of the report pages, relative to ``as_of``.

    - ``now``: due within [as_of, as_of + 14 days], both ends included;
    - ``next_week``: due no later than as_of + 14 days, overdue included;
    - ``last_week``: due on or before as_of - 14 days, or started on or after it;
    - ``reset`` (or any other choice): no filter.

    A comparison with a null date is false, so such rows drop out of the
    first three windows. ``keep_last_week_unfiltered`` reproduces pages that
    showed every row for the last-week button.
    """
    span = dt.timedelta(days=WINDOW_DAYS)
    at = ntz_literal(as_of)
    if window == "now":
        return df.where(F.col(due).between(at, ntz_literal(as_of + span)))
    if window == "next_week":
        return df.where(F.col(due) <= ntz_literal(as_of + span))
    if window == "last_week" and not keep_last_week_unfiltered:
        t = ntz_literal(as_of - span)
        return df.where((F.col(due) <= t) | (F.col(start) >= t))
    return df


def at_least(column: str, bound: float) -> Column:
    """Grid number filter ``column >= bound``; null fails."""
    return F.coalesce(F.col(column) >= F.lit(bound), F.lit(False))


def greater_than(column: str, bound: float) -> Column:
    """Grid number filter ``column > bound``; null fails."""
    return F.coalesce(F.col(column) > F.lit(bound), F.lit(False))


def within(column: str, low: float, high: float) -> Column:
    """Grid number filter ``low <= column <= high``; null fails."""
    return F.coalesce(F.col(column).between(F.lit(low), F.lit(high)), F.lit(False))


def text_contains(df: DataFrame, column: str, text: str, ignore_case: bool = True) -> DataFrame:
    """Grid text filter: keep rows whose column contains ``text``; null fails; no trimming."""
    if ignore_case:
        pred = F.lower(F.col(column)).contains(text.lower())
    else:
        pred = F.col(column).contains(text)
    return df.where(F.coalesce(pred, F.lit(False)))


def facet_options(df: DataFrame, facets: Mapping[str, str]) -> DataFrame:
    """Distinct values of each facet column as one long (facet, value) frame.

    One pass and one shuffle for all facets: every row is unpivoted into
    (facet, value) pairs and de-duplicated with a map-side partial aggregate,
    so the shuffle carries at most the distinct values of each partition.
    """
    pairs = F.array(
        *[
            F.struct(F.lit(name).alias("facet"), F.col(column).cast("string").alias("value"))
            for name, column in facets.items()
        ]
    )
    return df.select(F.inline(pairs)).distinct()
