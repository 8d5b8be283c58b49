"""Parquet tables in a folder: ``<folder>/<name>.parquet`` (file or directory)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopstream.schemas import ddl_of


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table; later projections and filters reach the parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 fields: list[tuple[str, str]],
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a stream of parquet files with a fixed schema.

    A table may be one file or a directory that keeps receiving files; new
    files are picked up in modification-time order.  A single-file table is
    selected with a glob filter on its folder, because a file source cannot
    watch a single file path.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(ddl_of(fields))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    jvm = spark._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isFile():
        return (reader.option("pathGlobFilter", f"{name}.parquet")
                .parquet(tables_dir))
    return reader.parquet(path)
