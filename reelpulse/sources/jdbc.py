"""Reading the tracker straight from its relational database over JDBC.

Tables are read by several readers at a time, each with a range of ids, and cast
to the declared schema so that reports see the same types as from a Parquet
extract. The ranges come from the last extract (see
:mod:`reelpulse.sources.ranges`), so that they hold similar numbers of rows. The
usual path is to land the tables once with :func:`extract_tracker` and run
reports on the Parquet copy.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.sources.ranges import range_conditions, read_ranges
from reelpulse.sources.schema import ALL_SCHEMAS, TRACKER_SCHEMAS
from reelpulse.sources.tracker import Tracker, table_path


def read_table_jdbc(
    spark: SparkSession, url: str, name: str, properties: dict[str, str], conditions: Sequence[str] = ("1 = 1",)
) -> DataFrame:
    """One tracker table with the declared columns and types, read once per condition at the same time."""
    raw = spark.read.jdbc(url, name, predicates=list(conditions), properties=properties)
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ALL_SCHEMAS[name].fields])


def extract_tracker(
    spark: SparkSession, url: str, properties: dict[str, str], out_root: str, last_extract: str | None = None
) -> None:
    """Land every tracker table as ``<out_root>/<table>.parquet`` for the reports.

    Without a ``last_extract`` to take ranges from, each table has one reader.
    """
    ranges = read_ranges(Tracker(spark, last_extract), 64).collect() if last_extract else []
    for name in TRACKER_SCHEMAS:
        conditions = range_conditions([r for r in ranges if r["table_name"] == name]) or ["1 = 1"]
        read_table_jdbc(spark, url, name, properties, conditions).write.parquet(table_path(out_root, name))
