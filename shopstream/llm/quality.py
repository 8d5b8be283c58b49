"""Importance resampling: take the raw documents that look most like a target corpus.

Two bags of hashed word n-grams, one counted over target texts and one over
all raw texts, give each document an importance weight.  Gumbel noise on the
log weights turns "take the k largest" into sampling without replacement.
"""

from __future__ import annotations

import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.staging import staged
from shopstream.llm.words import run_codes
from shopstream.session import ship_package
from shopstream.sources.tables import read_table

BUCKETS = 10_000
TARGET_ROWS = 20_000
KEPT_SHARE = 0.5
SEED = 29

#: A list of keys this short is sorted on the driver.
FEW_KEYS = 10_000

_TOKEN = re.compile(rb"[0-9a-z\x80-\xff]+|[^0-9a-z\x80-\xff\s]+")


def ngram_buckets(text: str | None) -> np.ndarray:
    """Hash buckets of all words, runs of punctuation, and pairs of these."""
    tokens = _TOKEN.findall((text or "").encode("utf-8", "surrogatepass").lower())
    codes = np.fromiter(map(zlib.crc32, tokens), np.uint32, len(tokens)).astype(np.uint64)
    return (np.concatenate([codes, run_codes(codes, 2)]) % np.uint64(BUCKETS)).astype(np.int64)


def importance_ratios(docs: DataFrame, target_ids: DataFrame, target_rows: int = TARGET_ROWS) -> np.ndarray:
    """Log ratio of each bucket's frequency in target texts and in all texts.

    The target is ``docs`` with a ``doc_id`` in ``target_ids``; beyond
    ``target_rows`` of these, the ones with the smallest hashes.  The raw
    counts cover every document.
    """
    ship_package(docs.sparkSession)
    chosen = (target_ids.select("doc_id").where("doc_id is not null").distinct()
              .orderBy(F.xxhash64("doc_id")).limit(target_rows).withColumn("target", F.lit(True)))

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for text, target in zip(batch["text"], batch["target"].to_pylist()):
                found = np.bincount(ngram_buckets(text.as_py()), minlength=BUCKETS)
                counts[0] += found
                if target:
                    counts[1] += found
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.arange(BUCKETS, dtype=np.int32)), pa.array(counts[0]), pa.array(counts[1])],
            ["bucket", "raw", "target"])

    rows = (docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id", "left")
            .select("text", "target").mapInArrow(counted, "bucket int, raw bigint, target bigint")
            .groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).collect())
    counts = np.zeros((2, BUCKETS))
    for row in rows:
        counts[:, row["bucket"]] = row["raw"], row["target"]
    share = (counts + 1) / (counts.sum(1, keepdims=True) + BUCKETS)
    return np.log(share[1] / share[0])


def log_weights(docs: DataFrame, ratios: np.ndarray) -> DataFrame:
    """``doc_id`` and ``log_weight`` of every row; 0 for texts without words.

    The weight is how much likelier the target's bag of n-grams makes the whole
    text than the raw one does: the sum of its n-grams' log ratios.
    """
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(ratios)

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = (ngram_buckets(text.as_py()) for text in batch["text"])
            weights = [float(sent.value[one].sum()) for one in found]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(weights, pa.float64())],
                                             ["doc_id", "log_weight"])

    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
            .mapInArrow(weighed, "doc_id bigint, log_weight double"))


def kth_largest(rows: DataFrame, column: str, k: int) -> float:
    """The ``k``-th largest number of a column without nulls, by ever finer histograms."""
    low, high = rows.agg(F.min(column), F.max(column)).first()
    while True:
        inside = rows.where(F.col(column).between(low, high))
        width = (high - low) / 1024
        if inside.count() <= FEW_KEYS or low + width == low:
            keys = sorted((row[0] for row in inside.select(column).limit(FEW_KEYS).collect()), reverse=True)
            return keys[min(k, len(keys)) - 1]
        level = F.least(F.floor((F.col(column) - low) / width), F.lit(1023)).alias("level")
        for row in inside.groupBy(level).agg(F.count("*").alias("n"), F.min(column).alias("low"),
                                             F.max(column).alias("high")).orderBy(F.desc("level")).collect():
            if k <= row["n"]:
                low, high = row["low"], row["high"]
                break
            k -= row["n"]


def resample(weights: DataFrame, share: float = KEPT_SHARE, seed: int = SEED) -> DataFrame:
    """Add ``key`` (log weight plus Gumbel noise) and ``selected`` to weighed documents.

    The ``share`` with the largest keys is selected.  Noise depends on
    ``doc_id`` and ``seed`` only, so a repeated run selects the same, and rows
    that repeat a document share their fate.  Documents without an id are told
    apart by their weight.
    """
    nameless = F.when(F.col("doc_id").isNull(), F.col("log_weight"))
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", nameless), 11) + 0.5) / float(1 << 53)
    keyed = staged(weights.withColumn("key", F.col("log_weight") - F.log(-F.log(uniform))), "weighed")
    k = math.ceil(share * keyed.count())
    least = kth_largest(keyed, "key", k) if k else math.inf
    return keyed.withColumn("selected", F.col("key") >= least)


def quality_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Select half of ``documents``, preferring those like the texts that ``labels`` marks as good."""
    docs = read_table(spark, tables_dir, "documents")
    good = read_table(spark, tables_dir, "labels").where("quality = 1")
    return resample(log_weights(docs, importance_ratios(docs, good)))
