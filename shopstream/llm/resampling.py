"""Draw the documents most like a target corpus, by importance resampling.

Word runs hashed into buckets are counted over a target corpus and over the raw
one.  A document's weight is the sum of its buckets' log frequency ratios, and
Gumbel noise turns "take the highest scores" into sampling without replacement.

Web corpora repeat their lines.  The raw counts come from distinct lines, each
read once and multiplied by its occurrences; runs that cross a line end are
added from the lines' first and last words.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.llm.staging import staged
from shopstream.llm.words import alphanumeric_words
from shopstream.session import ship_package
from shopstream.sources.tables import read_table

BUCKETS = 10_000
LONGEST_RUN = 1
LEAST_WORDS = 20
DRAWN_PERCENT = 10
SEED = 2024

#: Weights and noise are whole thousandths of a natural logarithm.
UNIT = 1000

#: Features hashed before they are added up.
BLOCK_FEATURES = 1 << 20


def feature_buckets(words: list[bytes], longest_run: int = LONGEST_RUN) -> np.ndarray:
    """Buckets of all runs of 1 to ``longest_run`` consecutive words, joined by one space."""
    runs = words if longest_run == 1 else [
        b" ".join(words[at:at + size]) for size in range(1, longest_run + 1) for at in range(len(words) - size + 1)]
    return np.fromiter(map(crc32, runs), np.uint32, len(runs)) % BUCKETS


def crossing_runs(text: str, longest_run: int) -> list[bytes]:
    """The runs of 2 to ``longest_run`` words that do not lie within one line of ``text``."""
    reach = longest_run - 1
    runs = []
    before: list[tuple[int, bytes]] = []
    for number, line in enumerate(text.split("\n")):
        words = alphanumeric_words(line)
        near = before + [(number, word) for word in words[:reach]]
        for start in range(len(before)):
            for end in range(start + 2, min(start + longest_run, len(near)) + 1):
                if near[end - 1][0] == number and near[start][0] != number:
                    runs.append(b" ".join(word for _, word in near[start:end]))
        before = (before + [(number, word) for word in words[-reach:]])[-reach:]
    return runs


def bucket_counts(docs: DataFrame, longest_run: int = LONGEST_RUN) -> np.ndarray:
    """How often each bucket's features occur in all texts of ``docs``; null texts have none.

    Only ``BUCKETS`` numbers reach the driver.
    """
    ship_package(docs.sparkSession)
    text = F.col("text").cast("string")
    lines = (docs.select(F.explode(F.split(text, "\n")).alias("line")).where("line != ''")
             .groupBy("line").agg(F.count("*").alias("times")))

    def summed(found: Iterator[tuple[np.ndarray, int]]) -> pa.RecordBatch:
        counts = np.zeros(BUCKETS, np.int64)
        kept: list[tuple[np.ndarray, int]] = []
        size = 0

        def add() -> None:
            if kept:
                times = np.repeat([n for _, n in kept], [len(one) for one, _ in kept])
                np.add.at(counts, np.concatenate([one for one, _ in kept]), times)
                kept.clear()

        for one in found:
            kept.append(one)
            size += len(one[0])
            if size >= BLOCK_FEATURES:
                add()
                size = 0
        add()
        return pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(counts)], ["bucket", "n"])

    def within(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield summed((feature_buckets(alphanumeric_words(line.as_py()), longest_run), times) for batch in batches
                     for line, times in zip(batch["line"], batch["times"].to_pylist()))

    def across(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield summed((feature_buckets(crossing_runs(text.as_py() or "", longest_run)), 1)
                     for batch in batches for text in batch["text"])

    found = lines.mapInArrow(within, "bucket bigint, n bigint")
    if longest_run > 1:
        found = found.union(docs.select(text.alias("text")).mapInArrow(across, "bucket bigint, n bigint"))
    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in found.where("n > 0").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Log ratio of each bucket's smoothed frequency in the target and in the raw corpus."""
    raw_all, target_all = float(raw.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(UNIT * math.log((t + 1.0) * raw_all / ((s + 1.0) * target_all)))
                     for s, t in zip(raw.tolist(), target.tolist())], np.int64)


def scored(docs: DataFrame, gains: np.ndarray, longest_run: int = LONGEST_RUN, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of every row.

    The score is the weight plus Gumbel noise drawn from the seed and
    ``doc_id``, or from the text where that is null, so a repeated run draws
    the same.  Texts without words, null ones included, have weight 0.
    """
    ship_package(docs.sparkSession)
    schema = pa.schema([(name, pa.int64()) for name in ("doc_id", "n_words", "n_features", "weight", "score")])

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = text.as_py() or ""
                words = alphanumeric_words(text)
                features = feature_buckets(words, longest_run)
                weight = int(gains[features].sum())
                name = f"{seed}:{text if doc_id is None else doc_id}".encode("utf-8", "surrogatepass")
                uniform = (int.from_bytes(hashlib.sha256(name).digest()[:4]) + 0.5) / (1 << 32)
                noise = math.floor(-UNIT * math.log(-math.log(uniform)))
                rows.append((doc_id, len(words), len(features), weight, weight + noise))
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*rows)]
                                             or [pa.array([], pa.int64())] * 5, schema=schema)

    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
            .mapInArrow(weighed, "doc_id bigint, n_words bigint, n_features bigint, weight bigint, score bigint"))


def ranked(rows: DataFrame, order: list[Column]) -> DataFrame:
    """Add ``rank``, counted from 1 in the given order, without bringing all rows to one task.

    Rows are sorted into ranges and written; the ranges' sizes, one number for
    each, then tell where each range starts.
    """
    at = F.monotonically_increasing_id()
    placed = staged(rows.orderBy(*order).withColumn("_at", at), "ranked")
    part = F.shiftright("_at", 33)
    sizes = placed.groupBy(part.alias("_part")).agg(F.count("*").alias("_rows"), F.min("_at").alias("_first"))
    before = F.coalesce(F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                        F.lit(0))
    starts = sizes.select("_part", "_first", before.alias("_before"))
    return (placed.withColumn("_part", part).join(F.broadcast(starts), "_part")
            .select(*rows.columns, (F.col("_before") + F.col("_at") - F.col("_first") + 1).alias("rank")))


def drawn(rows: DataFrame, least_words: int = LEAST_WORDS, percent: int = DRAWN_PERCENT) -> DataFrame:
    """Rank the ``percent`` of sufficiently long documents that score highest.

    ``rank`` is null for documents that are not drawn.  Ties go to the smaller
    ``doc_id``, null ids last.
    """
    rows = staged(rows, "scored")
    long_enough = F.col("n_words") >= least_words
    last = rows.where(long_enough).count() * percent // 100
    order = [long_enough.desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    return ranked(rows, order).withColumn("rank", F.when(F.col("rank") <= last, F.col("rank")))


def target_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a tenth of ``documents``, preferring those like the texts of ``benchmark``."""
    docs = read_table(spark, tables_dir, "documents")
    gains = bucket_gains(bucket_counts(docs), bucket_counts(read_table(spark, tables_dir, "benchmark")))
    return drawn(scored(docs, gains)).select("doc_id", "n_features", "weight", "score", "rank")
