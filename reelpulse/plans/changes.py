"""What changed between two extracts of one table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType


def _compared(df: DataFrame, column: str) -> Column:
    """A value as it is compared: lists count as sets without nulls, and a missing list as an empty one."""
    value = df[column]
    if isinstance(df.schema[column].dataType, ArrayType):
        return F.coalesce(F.sort_array(F.array_distinct(F.array_compact(value))), F.array())
    return value


def table_changes(earlier: DataFrame, later: DataFrame, key: str = "id", ignored: Sequence[str] = ("updated_at",)) -> DataFrame:
    """Rows (key, change, field, old_value, new_value) between two extracts.

    A row of one extract only is 'added' or 'removed', without a field. For rows
    in both, each column that differs is 'changed', with both values as text.
    Columns that only one extract has are not compared.
    """
    columns = [c for c in earlier.columns if c in later.columns and c not in (key, *ignored)]
    old, new = (df.select(F.col(key), F.struct(*[_compared(df, c).alias(c) for c in columns]).alias(side))
                for df, side in ((earlier, "old"), (later, "new")))
    row = lambda change, field, before, after: F.struct(
        F.lit(change).alias("change"), F.lit(field).cast("string").alias("field"),
        before.cast("string").alias("old_value"), after.cast("string").alias("new_value"))
    differs = [F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), row("changed", c, F.col(f"old.{c}"), F.col(f"new.{c}")))
               for c in columns]
    whole = lambda change: F.array(row(change, None, F.lit(None), F.lit(None)))
    changes = F.when(F.col("old").isNull(), whole("added")).when(F.col("new").isNull(), whole("removed"))
    return old.join(new, key, "full").select(key, F.inline(changes.otherwise(F.array_compact(F.array(*differs)))))
