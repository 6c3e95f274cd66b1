"""Ranges of ids that hold similar numbers of rows, for reading a live database in parallel.

Ids have gaps, so equal steps between the smallest and the largest id would give
some readers most rows and others none. Bounds are quantiles of the ids of the
last extract; as the ranges are open at both ends, rows added since fall into one
of them too.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from reelpulse.sources.schema import ALL_SCHEMAS
from reelpulse.sources.tracker import Tracker

# Bounds are right to a share of 1 / ACCURACY of a table's rows.
ACCURACY = 10_000


def read_ranges(t: Tracker, ranges: int = 16) -> DataFrame:
    """Rows (table_name, range_no, from_id, to_id, rows): ids from ``from_id`` up to, not including, ``to_id``.

    The first range has no start and the last no end. A table has at most
    ``ranges`` of them: an id that fills several is in one, and an empty table has
    one without rows.
    """
    names = t.spark.createDataFrame([(name,) for name in ALL_SCHEMAS], "table_name string")
    ids = reduce(DataFrame.union, [t.table(name).select(F.lit(name).alias("table_name"), "id") for name in ALL_SCHEMAS])
    shares = [k / ranges for k in range(1, ranges)]
    quantiles = F.percentile_approx("id", shares, ACCURACY) if shares else F.expr("cast(array() as array<bigint>)")
    cuts = ids.groupBy("table_name").agg(F.min("id").alias("least"), quantiles.alias("cuts"))
    # A range below the smallest id would be empty.
    starts = F.array_distinct(F.filter("cuts", lambda c: c > F.col("least")))
    bounds = names.join(cuts, "table_name", "left").select("table_name", F.coalesce(starts, F.expr("array()")).alias("starts"))
    number = F.size(F.filter("starts", lambda s: s <= F.col("id"))) + 1
    counts = ids.join(F.broadcast(bounds), "table_name").groupBy("table_name", number.alias("range_no")).agg(F.count("*").alias("rows"))
    edges = F.concat(F.array(F.lit(None).cast("long")), "starts", F.array(F.lit(None).cast("long")))
    places = bounds.withColumn("edges", edges).select(
        "table_name", "edges", F.explode(F.sequence(F.lit(1), F.size("starts") + 1)).alias("range_no")
    )
    return places.join(counts, ["table_name", "range_no"], "left").select(
        "table_name",
        "range_no",
        F.element_at("edges", F.col("range_no")).alias("from_id"),
        F.element_at("edges", F.col("range_no") + 1).alias("to_id"),
        F.coalesce("rows", F.lit(0).cast("long")).alias("rows"),
    )


def range_conditions(ranges: list[Row]) -> list[str]:
    """SQL conditions on the id, one per range of a table, that together select every row once."""
    conditions = []
    for r in sorted(ranges, key=lambda r: r["range_no"]):
        bounds = [f"id >= {r['from_id']}"] if r["from_id"] is not None else []
        bounds += [f"id < {r['to_id']}"] if r["to_id"] is not None else []
        conditions.append(" and ".join(bounds) or "1 = 1")
    return conditions
