"""Spark session helpers and the shared working folder.

Jobs that cut lineage or stage intermediate tables write under the session's
``spark.checkpoint.dir``: on a cluster that setting names a shared folder every
executor can reach.  Only a local-mode session without that setting gets a
private temporary folder, so tests and single-machine runs work unchanged.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "shopstream",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on.

    UTC session time, adaptive query execution with partition coalescing and
    skew-join splitting, RocksDB streaming state, and no web UI.  ``shuffle_partitions`` should be sized
    so one shuffle partition stays well under executor memory at the target
    data size (roughly input bytes / 128 MiB for the largest shuffle).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        # Streaming state in RocksDB: off the JVM heap, so window and key
        # state may outgrow executor memory; changelog checkpoints upload
        # only each batch's changes.
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    Read from ``spark.checkpoint.dir``.  When it is unset, a local-mode session
    gets a fresh temporary folder (recorded back into the session); a cluster
    session must name a shared folder, so that case raises.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="shopstream-")
    spark.conf.set(CHECKPOINT_CONF, folder)
    spark.sparkContext.setCheckpointDir(os.path.join(folder, "rdd"))
    return folder


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder below :func:`work_dir` for one run."""
    return f"{work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Rows dealt out by ``keys`` over all of the session's shuffle partitions.

    Adaptive execution merges partitions by their packed size.  Sorting and
    grouping narrow rows takes some thirty times that much memory, so steps
    over whole large tables keep their partitions as they are.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make ``shopstream`` importable in executor Python workers.

    Jobs that run Python on executors (the search-index writer, the
    changelog state function) call this once per application: the package
    is zipped on the driver and distributed with ``addPyFile``.  When the
    package is already installed on the cluster this is harmless.
    """
    sc = spark.sparkContext
    app = sc.applicationId
    if app in _SHIPPED:
        return
    import zipfile
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="shopstream-pkg-"), "shopstream.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(root, name)
                    arc = os.path.relpath(full, os.path.dirname(package_dir))
                    zf.write(full, arc)
    sc.addPyFile(target)
    _SHIPPED.add(app)
