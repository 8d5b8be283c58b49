"""Streaming sink helpers: versioned upsert tables and the run loop."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopstream.sinks.tables import publish_once

BATCH_COL = "_batch"

#: Micro-batches after which a table's current rows are written together, so
#: that readers do not go through its whole history.
SNAPSHOT_EVERY = 50

Merge = Callable[[DataFrame], DataFrame]


def write_batch_version(batch: DataFrame, batch_id: int, path: str) -> bool:
    """Publish one micro-batch's rows as the folder ``<path>/_batch=<id>``.

    The rows are staged and renamed into place, so the folder is either
    absent or complete.  A replayed batch (after a failure or restart)
    recomputes the same rows; finding the folder already there it keeps it,
    so nothing is written twice and nothing is overwritten.
    """
    return publish_once(batch.sparkSession, batch, f"{path}/{BATCH_COL}={batch_id}")


def batch_ids(spark: SparkSession, path: str) -> list[int]:
    """Ids of the micro-batches published below ``path``, from the folder listing."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(folder):
        return []
    names = [status.getPath().getName() for status in fs.listStatus(folder)]
    return sorted(int(name.split("=", 1)[1]) for name in names if name.startswith(f"{BATCH_COL}="))


def _snapshots(path: str) -> str:
    return f"{path.rstrip('/')}_snapshots"


def merged_table(spark: SparkSession, path: str, merge: Merge, last: int | None = None) -> DataFrame:
    """``merge`` of all rows published below ``path``, or of those up to the micro-batch ``last``.

    Only the newest snapshot and the batches after it are read.  ``merge`` must
    give the same result over its own result and later rows as over all rows.
    """
    changes = spark.read.parquet(path)
    snapshots = batch_ids(spark, _snapshots(path))
    if last is not None:
        changes = changes.where(F.col(BATCH_COL) <= last)
        snapshots = [n for n in snapshots if n <= last]
    if not snapshots:
        return merge(changes)
    newest = snapshots[-1]
    before = spark.read.parquet(f"{_snapshots(path)}/{BATCH_COL}={newest}").withColumn(BATCH_COL, F.lit(newest))
    return merge(before.unionByName(changes.where(F.col(BATCH_COL) > newest)))


def newest_per_key(keys: list[str], columns: list[str]) -> Merge:
    """Per key, the row of the newest batch that changed it.

    A ``max_by`` partial aggregate; null key values group together as keys.
    """
    rest = [c for c in columns if c not in keys]

    def merge(versions: DataFrame) -> DataFrame:
        newest = F.max_by(F.struct(*rest), F.col(BATCH_COL)).alias("_row")
        return (versions.groupBy(*keys).agg(newest)
                .select(*keys, *[F.col(f"_row.{c}").alias(c) for c in rest])
                .select(*columns))
    return merge


def merging_writer(path: str, merge: Merge, snapshot_every: int = SNAPSHOT_EVERY
                   ) -> Callable[[DataFrame, int], None]:
    """Publish each micro-batch, and the merged table after every ``snapshot_every`` of them."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        write_batch_version(batch, batch_id, path)
        if batch_id % snapshot_every == snapshot_every - 1:
            write_batch_version(merged_table(spark, path, merge), batch_id, _snapshots(path))
    return write


def run_available(query: StreamingQuery) -> StreamingQuery:
    """Wait for an ``availableNow`` run to finish; re-raise its failure."""
    query.awaitTermination()
    exc = query.exception()
    if exc is not None:
        raise RuntimeError(f"streaming query failed: {exc}")
    return query


def print_from_workers(df: DataFrame, label: str | None = None) -> None:
    """Print every row, each on the standard output of the worker that holds it."""
    start = "" if label is None else f"{label}> "

    def show(rows: Iterable[Row]) -> None:
        for row in rows:
            print(start + " | ".join("null" if value is None else str(value) for value in row), flush=True)

    df.foreachPartition(show)


def console_print(df: DataFrame, label: str | None = None, checkpoint: str | None = None) -> StreamingQuery:
    """Print all rows of each micro-batch, after an optional label."""
    writer = df.writeStream.foreachBatch(lambda batch, _: print_from_workers(batch, label)).trigger(availableNow=True)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    return writer.outputMode("update" if _has_aggregate(df) else "append").start()


def _has_aggregate(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().analyzed().toString()
    return "Aggregate" in plan
