"""Rows of documents, told apart by id and text where ids are missing or repeat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _joined(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    other = keys.select(F.col("doc_id").alias("_key_id"), F.col("text_key").alias("_key_text"))
    same = docs["doc_id"].eqNullSafe(other["_key_id"]) & (F.xxhash64(docs["text"]) == other["_key_text"])
    return docs.join(other, same, how)


def rows_of(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of ``docs`` whose ``doc_id`` and text hash stand in ``keys`` (``doc_id``, ``text_key``)."""
    return _joined(docs, keys, "left_semi")


def without_rows(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Rows of ``docs`` that ``keys`` does not name; other texts under a named id stay."""
    return _joined(docs, keys, "left_anti")
