"""Toxicity scores from character n-grams.

A linear classifier over which n-grams a text holds.  Each n-gram's feature is
scaled by its naive Bayes log-count ratio, so n-grams that tell the classes
apart carry more weight before the fit even begins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopstream.llm.staging import staged
from shopstream.session import ship_package
from shopstream.sources.tables import read_table

NGRAM_SIZES = (4, 5, 6, 7)
HASH_BITS = 20
FEATURES = 4096

#: Labelled texts that a model is fitted on, at most.  The fit is the only
#: part that does not see all rows; scores cover every text.
FIT_ROWS = 10_000

#: An n-gram must be in so many labelled texts to be a feature.
LEAST_TEXTS = 5

#: Tasks that count n-grams; each may send a row for each of 2**HASH_BITS.
COUNT_TASKS = 6

#: Characters hashed at once, so that memory does not grow with a text.
BLOCK_CHARS = 1 << 18

STEPS = 300
STEP_SIZE = 0.05
PENALTY = 1.0

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def ngram_blocks(text: str | None) -> Iterator[np.ndarray]:
    """Hashes, below 2**HASH_BITS, of all n-grams of the lower-cased text, white space as one space."""
    plain = f" {' '.join((text or '').lower().split())} "
    for at in range(0, len(plain), BLOCK_CHARS):
        part = plain[at:at + BLOCK_CHARS + max(NGRAM_SIZES) - 1]
        codes = np.frombuffer(part.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
        hashes = codes
        for size in range(2, max(NGRAM_SIZES) + 1):
            hashes = hashes[:-1] * _MULTIPLIER + codes[size - 1:]
            if size in NGRAM_SIZES and len(hashes):
                mixed = hashes ^ (hashes >> np.uint64(31))
                yield (mixed * _MULTIPLIER >> np.uint64(64 - HASH_BITS)).astype(np.int32)
            if len(hashes) < 2:
                break


@dataclass
class ToxicityModel:
    """``weights`` has one number for each n-gram hash, most of them 0."""

    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        held = [block[self.weights[block] != 0] for block in ngram_blocks(text)]
        total = self.bias + float(self.weights[np.unique(np.concatenate(held))].sum()) if held else self.bias
        return float(1 / (1 + np.exp(-np.clip(total, -500, 500))))


def _class_counts(texts: DataFrame) -> DataFrame:
    """In how many toxic and other texts each n-gram hash occurs."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << HASH_BITS), np.int64)
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
                seen = np.zeros(1 << HASH_BITS, bool)
                for block in ngram_blocks(text.as_py()):
                    seen[block] = True
                counts[toxic] += seen
        held = np.flatnonzero(counts.any(0))
        for at in range(0, len(held), 1 << 16):
            part = held[at:at + (1 << 16)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(part.astype(np.int32)), pa.array(counts[0, part]), pa.array(counts[1, part])],
                ["ngram", "other", "toxic"])

    return (texts.coalesce(COUNT_TASKS).mapInArrow(counted, "ngram int, other bigint, toxic bigint")
            .groupBy("ngram").agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic")))


def _features_held(texts: DataFrame, place: np.ndarray) -> DataFrame:
    """The places, in the list of features, of the n-grams that each text holds."""
    sent = texts.sparkSession.sparkContext.broadcast(place)

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = np.concatenate([np.zeros(0, np.int32), *(
                    sent.value[block] for block in ngram_blocks(text.as_py()))])
                rows.append(np.unique(found[found >= 0]))
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(rows, pa.list_(pa.int32()))],
                                             ["toxic", "held"])

    return texts.select("text", "toxic").mapInArrow(held, "toxic int, held array<int>")


def _fit(held: list[np.ndarray], toxic: np.ndarray, ratios: np.ndarray) -> tuple[np.ndarray, float]:
    """Penalised logistic regression by adaptive gradient steps."""
    row = np.repeat(np.arange(len(held)), [len(one) for one in held])
    feature = np.concatenate([np.zeros(0, np.int64), *held]).astype(np.int64)
    value = ratios[feature]
    share = np.clip(toxic.mean(), 1e-3, 1 - 1e-3)
    solved = np.append(np.zeros(len(ratios)), np.log(share / (1 - share)))
    mean, square = np.zeros(len(solved)), np.zeros(len(solved))
    for step in range(1, STEPS + 1):
        total = np.bincount(row, value * solved[feature], len(held)) + solved[-1]
        error = 1 / (1 + np.exp(-np.clip(total, -500, 500))) - toxic
        slope = np.append(np.bincount(feature, value * error[row], len(ratios)) + PENALTY * solved[:-1],
                          error.sum())
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
        solved -= STEP_SIZE * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return solved[:-1], float(solved[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> ToxicityModel:
    """Learn from the texts of ``docs`` that ``labels`` (``doc_id``, ``toxic`` 0 or 1) marks.

    Beyond ``fit_rows`` labels, those with the smallest hashes of ``doc_id``
    are taken.  The counts, at most ``FEATURES`` n-grams and which of these
    each labelled text holds reach the driver; texts do not.  Without labels
    every text scores one half.
    """
    ship_package(docs.sparkSession)
    chosen = (labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull())
              .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "toxic").limit(fit_rows))
    texts = staged(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
                   .select("text", "toxic"), "labelled-texts")
    sizes = {row["toxic"]: row["count"] for row in texts.groupBy("toxic").count().collect()}
    weights = np.zeros(1 << HASH_BITS, np.float32)
    if not sizes:
        return ToxicityModel(weights, 0.0)
    rate = [(F.col(name) + 1) / F.lit(sizes.get(n, 0) + 2) for n, name in enumerate(("other", "toxic"))]
    seen = F.col("other") + F.col("toxic")
    ratio = F.log(rate[1] / rate[0])
    features = (_class_counts(texts).where(seen >= LEAST_TEXTS)
                .select("ngram", ratio.alias("ratio"), (F.abs(ratio) * F.sqrt(seen)).alias("strength"))
                .orderBy(F.desc("strength"), "ngram").limit(FEATURES).collect())
    place = np.full(1 << HASH_BITS, -1, np.int32)
    ngrams = np.array([row["ngram"] for row in features], np.int64)
    ratios = np.array([row["ratio"] for row in features], float)
    place[ngrams] = np.arange(len(ngrams))
    rows = _features_held(texts, place).collect()
    solved, bias = _fit([np.array(row["held"], np.int64) for row in rows],
                        np.array([row["toxic"] for row in rows], float), ratios)
    weights[ngrams] = solved * ratios
    return ToxicityModel(weights, bias)


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every row's whole text; null counts as empty."""
    ship_package(docs.sparkSession)
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [sent.value.score(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores, pa.float64())],
                                             ["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
            .mapInArrow(scored, "doc_id bigint, score double"))


def held_out() -> Column:
    """Whether a row's label is kept for testing: a fifth of all, by a checksum of ``doc_id``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every row of ``documents``, learned from ``labels`` that are not held out."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_toxicity(docs, read_table(spark, tables_dir, "labels").where(~held_out()))
    return toxicity_scores(docs, model).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without those scored one half or more by a model learned from ``labels``.

    Each row is judged by its own text, also where ids are missing or repeat.
    """
    sent = docs.sparkSession.sparkContext.broadcast(fit_toxicity(docs, labels.where(~held_out())))

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([sent.value.score(text) for text in texts], dtype=float)

    return docs.where(score(F.coalesce("text", F.lit(""))) < 0.5)
