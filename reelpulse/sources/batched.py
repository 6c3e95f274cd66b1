"""A keyed table kept as one Parquet folder per applied batch, merged when read.

Writing a batch touches only that batch's rows: they go to
``<root>/batches/batch=<number>``, overwritten as a whole, so replaying a
batch after a restart rewrites identical files instead of adding rows.
Reading keeps, per key, the row that wins the table's order (the newest
version of a comment, or the count of the latest batch) over the newest
base and the batches after it; the merge is a single shuffle on the key.

``compact`` writes the merged content through a batch as a new base
(``<root>/bases/base=<number>``) and then records it in ``<root>/_bases``;
reads start from the newest recorded base, so they stay bounded by the
batches since the last compaction however long a stream runs, and a base
whose write was interrupted is never used. Older folders are left in place
for the storage's retention rules.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

BATCH_COLUMN = "batch"
BASE_COLUMN = "base"


class KeyedBatchTable:
    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        keys: Sequence[str],
        order: Sequence[Column] | None = None,
    ):
        """``order`` ranks the rows of one key, best first; the newest batch breaks ties."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema
        self.keys = list(keys)
        self.order = list(order or [])

    def write_batch(self, rows: DataFrame, batch: int) -> None:
        """Store the rows of one batch; writing the same batch again replaces it."""
        rows.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(
            f"{self.root}/batches/{BATCH_COLUMN}={batch:020d}"
        )

    def write_named_batch(self, rows: DataFrame, name: str) -> None:
        """Store rows as the next batch, unless a batch of that name was stored before.

        The name is recorded after the rows, so a write that was stopped is
        done again under the same number.
        """
        log = StructType([StructField(BATCH_COLUMN, LongType()), StructField("name", StringType())])
        try:
            known = self.spark.read.schema(log).parquet(f"{self.root}/_names")
            last = known.agg(F.max(BATCH_COLUMN).alias("last"), F.max(F.col("name") == name).alias("seen")).first()
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err):
                raise
            last = None
        if last and last["seen"]:
            return
        number = 0 if last is None or last["last"] is None else last["last"] + 1
        self.write_batch(rows, number)
        record = self.spark.createDataFrame([(number, name)], log)
        record.coalesce(1).write.mode("append").parquet(f"{self.root}/_names")

    def _folders(self, sub: str, column: str) -> DataFrame:
        schema = StructType(self.schema.fields + [StructField(column, LongType())])
        path = f"{self.root}/{sub}"
        try:
            return self.spark.read.schema(schema).option("basePath", path).parquet(path)
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
            return self.spark.createDataFrame([], schema)

    def _latest_base(self) -> int | None:
        log = StructType([StructField(BASE_COLUMN, LongType())])
        try:
            recorded = self.spark.read.schema(log).parquet(f"{self.root}/_bases")
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
            return None
        row = recorded.agg(F.max(BASE_COLUMN).alias("b")).first()
        return None if row is None else row["b"]

    def read(self) -> DataFrame:
        """The current table: one row per key, the best by the table's order, then the newest batch."""
        base = self._latest_base()
        batches = self._folders("batches", BATCH_COLUMN)
        if base is not None:
            kept = self._folders("bases", BASE_COLUMN).where(F.col(BASE_COLUMN) == base)
            rows = kept.withColumnRenamed(BASE_COLUMN, BATCH_COLUMN).unionByName(
                batches.where(F.col(BATCH_COLUMN) > base)
            )
        else:
            rows = batches
        w = Window.partitionBy(*self.keys).orderBy(*self.order, F.col(BATCH_COLUMN).desc())
        ranked = rows.withColumn("_rank", F.row_number().over(w))
        return ranked.where(F.col("_rank") == 1).select(*self.schema.fieldNames())

    def compact(self, through: int) -> None:
        """Write the content as of batch ``through`` as a new base; later reads start from it.

        Only batches up to ``through`` are folded in; batches written after
        it (or replayed) are still merged on read.
        """
        base = self._latest_base()
        batches = self._folders("batches", BATCH_COLUMN).where(F.col(BATCH_COLUMN) <= through)
        if base is not None:
            if base >= through:
                return
            kept = self._folders("bases", BASE_COLUMN).where(F.col(BASE_COLUMN) == base)
            batches = kept.withColumnRenamed(BASE_COLUMN, BATCH_COLUMN).unionByName(
                batches.where(F.col(BATCH_COLUMN) > base)
            )
        w = Window.partitionBy(*self.keys).orderBy(*self.order, F.col(BATCH_COLUMN).desc())
        merged = batches.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1)
        merged.select(*self.schema.fieldNames()).write.mode("overwrite").parquet(
            f"{self.root}/bases/{BASE_COLUMN}={through:020d}"
        )
        record = self.spark.createDataFrame([(through,)], StructType([StructField(BASE_COLUMN, LongType())]))
        record.coalesce(1).write.mode("append").parquet(f"{self.root}/_bases")
