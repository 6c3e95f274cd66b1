"""A Parquet table that changes by whole versions, committed through an append-only log.

Each change writes the full new content to ``<root>/v<number>`` and then
appends one row (version, batch id, note) to ``<root>/_commits``. Readers
open the newest committed version, so a change stopped half-way is never
visible; a batch id that is already in the log is not applied again, which
makes replays after a restart harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

COMMIT_LOG_SCHEMA = StructType(
    [
        StructField("version", LongType()),
        StructField("batch_id", StringType()),
        StructField("note", StringType()),
    ]
)


class VersionedTable:
    def __init__(self, spark: SparkSession, root: str, schema: StructType | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.schema = schema

    @property
    def _log_path(self) -> str:
        return f"{self.root}/_commits"

    def _version_path(self, version: int) -> str:
        return f"{self.root}/v{version:010d}"

    def log(self) -> DataFrame:
        """The commit log; empty before the first commit."""
        try:
            return self.spark.read.schema(COMMIT_LOG_SCHEMA).parquet(self._log_path)
        except Exception as err:
            if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
                raise
            return self.spark.createDataFrame([], COMMIT_LOG_SCHEMA)

    def last_commit(self) -> tuple[int, str | None, str | None] | None:
        """(version, batch id, note) of the newest commit, or None."""
        row = self.log().orderBy(F.col("version").desc()).limit(1).collect()
        return (row[0]["version"], row[0]["batch_id"], row[0]["note"]) if row else None

    def has_batch(self, batch_id: str) -> bool:
        return not self.log().where(F.col("batch_id") == batch_id).isEmpty()

    def read(self, part: str | None = None) -> DataFrame:
        """Content of the newest committed version, or one of its side ``part`` tables.

        Before any commit the main content is empty when a ``schema`` is known.
        """
        last = self.last_commit()
        if last is None:
            if self.schema is None or part is not None:
                raise FileNotFoundError(f"{self.root} has no committed version")
            return self.spark.createDataFrame([], self.schema)
        if part is not None:
            return self.spark.read.parquet(f"{self._version_path(last[0])}.{part}")
        reader = self.spark.read
        if self.schema is not None:
            reader = reader.schema(self.schema)
        return reader.parquet(self._version_path(last[0]))

    def commit(
        self,
        content: DataFrame,
        batch_id: str,
        note: str | None = None,
        partition_by: list[str] | None = None,
        parts: dict[str, DataFrame] | None = None,
    ) -> bool:
        """Write ``content`` (and side ``parts``) as the next version and log it.

        False when ``batch_id`` was applied before. The side tables are
        written before the log entry, so they become visible together with
        the content.
        """
        if self.has_batch(batch_id):
            return False
        last = self.last_commit()
        version = 1 if last is None else last[0] + 1
        for name, df in (parts or {}).items():
            df.write.mode("overwrite").parquet(f"{self._version_path(version)}.{name}")
        writer = content.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self._version_path(version))
        entry = self.spark.createDataFrame([(version, batch_id, note)], COMMIT_LOG_SCHEMA)
        entry.coalesce(1).write.mode("append").parquet(self._log_path)
        return True
