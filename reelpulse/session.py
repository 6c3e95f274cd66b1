"""Spark session settings the library is tuned for."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (coalesces small shuffle
# partitions, splits skewed join partitions, switches to broadcast when a side
# turns out small), ANSI semantics, and no web UI. Python call-site capture
# for error messages is switched off: it inspects the stack on every Column
# built and multiplies the time to define a report.
RECOMMENDED_CONF = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
    # Streaming de-duplication keeps every comment id seen (late rows must
    # count, so no watermark): keep that state in RocksDB, on local disk,
    # rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app_name: str = "reelpulse", **conf: str) -> SparkSession:
    """A session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for durable intermediate tables, stream checkpoints and snapshots.

    It is the folder the cluster names in ``spark.checkpoint.dir``. Where
    that is unset, a ``_reelpulse`` folder under the session's warehouse is used
    and registered as the checkpoint folder, so ``DataFrame.checkpoint`` works
    too. On a cluster a warehouse on a local file system is refused: each
    executor would write to its own disk.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not value:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        on_one_machine = spark.sparkContext.master.startswith("local")
        if not on_one_machine and (warehouse.startswith("file:") or "://" not in warehouse):
            raise ValueError(f"set spark.checkpoint.dir to a folder all executors share; {warehouse} may be local")
        value = f"{warehouse}/_reelpulse"
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(value.rstrip("/") + "/rdd")
    return value.rstrip("/")
