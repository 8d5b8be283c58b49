"""Parquet tables: new tables, published folders and versioned day loads.

Nothing here overwrites or deletes data a table already holds.  A new
version of some rows is written to a staging folder first and then moved
into place with one rename, so readers see either the old or the new
version and never half of one (directory renames are atomic on HDFS and
local file systems).
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LOAD_COL = "load_id"
STAGING = "_staging"
DAY_KEY = "day_key"


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write a new table; refuses to overwrite an existing one."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def make_folder(spark: SparkSession, path: str) -> None:
    """Make sure that the folder exists, so that a table without rows can be read."""
    fs, folder = _fs(spark, path)
    fs.mkdirs(folder)


@contextmanager
def written_for_now(df: DataFrame, folder: str) -> Iterator[DataFrame]:
    """``df`` written to a new folder below ``folder``, which is removed when the work with it is done."""
    spark = df.sparkSession
    path = f"{folder}/{STAGING}/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        fs, written = _fs(spark, path)
        fs.delete(written, True)


def publish_once(spark: SparkSession, df: DataFrame, path: str) -> bool:
    """Write ``df`` to the folder ``path`` unless a complete copy is there.

    The rows go to a staging folder beside ``path`` and are renamed into
    place; if ``path`` already exists (an earlier attempt of the same,
    deterministic write got there first) the staging copy made here is
    dropped and the existing folder is kept.  Returns whether this call
    published.
    """
    parent, name = path.rstrip("/").rsplit("/", 1)
    staging = f"{parent}/{STAGING}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(staging)
    fs, target = _fs(spark, path)
    _, staged = _fs(spark, staging)
    if not fs.exists(target) and fs.rename(staged, target):
        return True
    fs.delete(staged, True)
    return False


def new_load_id() -> str:
    """A load id that sorts as text in the order loads were made."""
    return f"L{time.time_ns():020d}"


def append_load(spark: SparkSession, df: DataFrame, path: str, day_col: str,
                load_id: str | None = None, days: tuple[str | None, ...] = ()) -> str:
    """Add ``df`` as a new load of the days it holds.

    Rows land in ``<path>/day_key=<key>/load_id=<id>/``, where the key spells
    the day in hexadecimal digits: any text makes a folder name and stays as
    it is in the rows.  ``days`` are replaced even if ``df`` has no rows of
    them.  Each day's folder is moved into place with one rename, so a day switches from its
    previous load to this one atomically.  Earlier loads stay (a record of
    reruns); :func:`read_latest_loads` reads only the newest per day.
    """
    load_id = load_id or new_load_id()
    staging = f"{path}/{STAGING}/{load_id}-{uuid.uuid4().hex[:8]}"
    day = F.col(day_col).cast("string")
    key = F.coalesce(F.concat(F.lit("d"), F.hex(F.encode(day, "UTF-8"))), F.lit("none"))
    df.withColumn(DAY_KEY, key).write.mode("errorifexists").partitionBy(DAY_KEY).parquet(staging)
    fs, staged_root = _fs(spark, staging)
    for empty in days:
        _, folder = _fs(spark, f"{staging}/{DAY_KEY}={_day_key(empty)}")
        fs.mkdirs(folder)
    for status in fs.listStatus(staged_root):
        name = status.getPath().getName()
        if not status.isDirectory() or not name.startswith(f"{DAY_KEY}="):
            continue
        _, day_dir = _fs(spark, f"{path}/{name}")
        fs.mkdirs(day_dir)
        _, target = _fs(spark, f"{path}/{name}/{LOAD_COL}={load_id}")
        if not fs.rename(status.getPath(), target):
            raise OSError(f"could not publish {name} of load {load_id}")
    fs.delete(staged_root, True)
    return load_id


def _day_key(day: str | None) -> str:
    return "none" if day is None else "d" + day.encode("utf-8").hex().upper()


def newest_loads(spark: SparkSession, path: str) -> dict[str, str]:
    """Newest load id per day key, from the folder listing (no data is read)."""
    fs, root = _fs(spark, path)
    newest: dict[str, str] = {}
    if not fs.exists(root):
        return newest
    for day_status in fs.listStatus(root):
        day_name = day_status.getPath().getName()
        if not day_status.isDirectory() or not day_name.startswith(f"{DAY_KEY}="):
            continue
        loads = [s.getPath().getName().split("=", 1)[1] for s in fs.listStatus(day_status.getPath())
                 if s.getPath().getName().startswith(f"{LOAD_COL}=")]
        if loads:
            newest[day_name.split("=", 1)[1]] = max(loads)
    return newest


def read_latest_loads(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table as of its newest load of every day, with ``schema``'s types.

    Only the newest load folders are scanned: the choice becomes a filter on
    the partition columns, which Spark applies while listing files.
    """
    newest = newest_loads(spark, path)
    full = T.StructType(list(schema.fields) + [
        T.StructField(DAY_KEY, T.StringType()), T.StructField(LOAD_COL, T.StringType())])
    rows = spark.read.schema(full).option("basePath", path).parquet(path)
    keys = [f"{day}/{load}" for day, load in newest.items()]
    chosen = F.concat_ws("/", DAY_KEY, LOAD_COL).isin(keys)
    return rows.where(chosen).select(*[f.name for f in schema.fields])
