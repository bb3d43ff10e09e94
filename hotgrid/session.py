"""Session helpers: a tuned SparkSession for local runs and a shared scratch area.

Library functions never pick a machine-local temporary folder. Anything they
persist between stages (streaming checkpoints, written tables, CSV output when
the caller names no folder) goes under the shared folder the cluster names in
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
#: Keeps the state of streams on disk instead of in executor memory.
ROCKSDB_STATE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def build_session(app_name: str = "hotgrid", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A SparkSession with the settings these jobs assume.

    AQE re-plans joins and coalesces shuffle partitions at run time, and splits
    skewed join partitions; the session time zone is UTC, so dates of
    timestamps are UTC dates. Stream state is kept in RocksDB.
    """
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    b = (
        b.config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.streaming.stateStore.providerClass", ROCKSDB_STATE)
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
    )
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    if checkpoint_dir:
        b = b.config(CHECKPOINT_CONF, checkpoint_dir)
    spark = b.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate and output tables of these jobs.

    This is ``spark.checkpoint.dir`` when set (it must be shared by all
    executors, e.g. an HDFS or object-store path); otherwise a folder in the
    session's table warehouse, which a cluster keeps on shared storage too.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/hotgrid-scratch"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point RDD/DataFrame checkpoints at the configured shared folder, if any."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if root and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder name under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def ship_by_value(module_name: str) -> None:
    """Pickle the named module's functions by value when Spark sends them to tasks.

    Modules that define code run on executors (pandas UDFs, mapInPandas
    functions) call this, so the jobs work on clusters where this package is
    not installed on the workers.
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[module_name])
