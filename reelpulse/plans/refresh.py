"""Incremental refresh of the shot report: recompute only projects whose tasks changed.

The stored report is a :class:`VersionedTable`. Each refresh compares a
fingerprint of every project's task rows (row count, newest ``updated_at``
and the XOR of a hash of each row's id and ``updated_at``) with the
fingerprints stored with the last version, recomputes the groups of the
projects that differ (only their tasks enter the joins and the aggregation),
keeps every other project's stored rows, and commits the new
rows, the new fingerprints and the latest ``updated_at`` seen in one
version. Late rows with old timestamps, new projects and removed tasks are
all caught. A refresh stopped before its commit leaves the previous version
in place, and running it again gives the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reelpulse.plans.shots import shot_groups
from reelpulse.sources.tracker import Tracker
from reelpulse.sources.versioned import VersionedTable

FINGERPRINTS = "fingerprints"


def shot_report_store(spark: SparkSession, root: str, schema: StructType | None = None) -> VersionedTable:
    return VersionedTable(spark, root, schema)


def task_fingerprints(t: Tracker) -> DataFrame:
    """Per project: task rows, newest update and an order-free hash of (id, updated_at) of its rows."""
    return t.task.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("tasks"),
        F.max("updated_at").alias("last_update"),
        F.bit_xor(F.xxhash64("id", "updated_at")).alias("digest"),
    )


def changed_projects(current: DataFrame, stored: DataFrame) -> DataFrame:
    """Project ids whose fingerprint is new, gone or different."""
    joined = current.alias("c").join(stored.alias("s"), "project_id", "full_outer")
    differs = (
        ~F.col("c.tasks").eqNullSafe(F.col("s.tasks"))
        | ~F.col("c.last_update").eqNullSafe(F.col("s.last_update"))
        | ~F.col("c.digest").eqNullSafe(F.col("s.digest"))
    )
    return joined.where(differs).select("project_id")


def refresh_shot_report(t: Tracker, store: VersionedTable) -> bool:
    """Bring the stored shot report up to date with the tracker; False when nothing changed."""
    current = task_fingerprints(t).persist()
    total = current.agg(
        F.max("last_update").alias("mark"), F.bit_xor("digest").alias("digest"), F.sum("tasks").alias("tasks")
    ).first()
    mark = total["mark"].isoformat() if total["mark"] is not None else ""
    # Named after the version it follows: the tracker may return to an earlier state.
    last = store.last_commit()
    batch_id = f"after:{last[0] if last else 0}:through:{mark}:{total['tasks']}:{total['digest']}"
    if last is None:
        return store.commit(shot_groups(t), batch_id=batch_id, note=mark, parts={FINGERPRINTS: current})
    changed = changed_projects(current, store.read(FINGERPRINTS)).persist()
    if changed.isEmpty():
        return False
    # Only the changed projects' tasks enter the joins and the aggregation.
    tasks = t.task.join(changed, "project_id", "left_semi")
    fresh = shot_groups(t.with_table("task", tasks))
    kept = store.read().join(changed, "project_id", "left_anti")
    content = kept.unionByName(fresh.select(*kept.columns))
    return store.commit(content, batch_id=batch_id, note=mark, parts={FINGERPRINTS: current})


def stored_report(store: VersionedTable) -> DataFrame:
    """The current stored shot report."""
    return store.read()
