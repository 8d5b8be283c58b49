"""Text-folder sink: one rendered line per row."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_lines(df: DataFrame, line_col: str, path: str) -> None:
    """Write ``line_col`` as text lines into a new folder.

    The folder must not exist: writing into the input folder (or over an
    earlier result) is refused rather than silently mixing files.
    """
    df.select(line_col).write.mode("errorifexists").text(path)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.text(path).withColumnRenamed("value", "line")
