"""Nearest neighbours by randomly rotated one-bit codes.

A vector is centred, rotated and kept as the signs of its components with two
correction numbers.  Inner products with a query are estimated from the packed
bits; a bound on the estimate's error tells which vectors could still be among
the nearest, and only those are measured exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopstream.llm.staging import staged
from shopstream.session import ship_package
from shopstream.sources.tables import read_table

NEIGHBOURS = 10
SEED = 11

#: Queries sent to all workers at once; more are searched block by block.
QUERY_BLOCK = 2048

#: Queries estimated together, to bound memory.
QUERIES_AT_ONCE = 64

#: Bits of a quantized query component.
QUERY_BITS = 6

#: Standard deviations of the estimate allowed for; at 4 about one true
#: neighbour in 30,000 is missed.
ERROR_DEVIATIONS = 4.0

CODES = "vec_id bigint, embedding array<double>, bits binary, norm double, agreement double"


@dataclass
class Rotation:
    """Centre and random rotation shared by an index and its queries."""

    centre: np.ndarray
    turn: np.ndarray

    def apply(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rotated unit vectors from the centre, and their lengths."""
        moved = (vectors - self.centre) @ self.turn
        norms = np.linalg.norm(moved, axis=1)
        return moved / np.where(norms > 0, norms, 1)[:, None], norms


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector has only finite components, not all 0, and the usual number of them."""
    numbers = vectors.select(F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")).where(
        F.col("vec_id").isNotNull() & (F.size("embedding") > 0)
        & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0))
    usual = numbers.agg(F.mode(F.size("embedding"), True)).first()[0]
    return numbers.where(F.size("embedding") == F.lit(usual))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def fit_rotation(vectors: DataFrame, seed: int = SEED) -> Rotation | None:
    """The mean of all usable vectors and a random orthogonal matrix."""
    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                total = _matrix(batch["embedding"]).sum(0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(len(total)), pa.int32()), pa.array(total),
                     pa.array([batch.num_rows] * len(total), pa.int64())], ["at", "total", "n"])

    rows = (vectors.select("embedding").mapInArrow(added, "at int, total double, n bigint")
            .groupBy("at").agg((F.sum("total") / F.sum("n")).alias("mean")).orderBy("at").collect())
    if not rows:
        return None
    normal = np.random.default_rng(seed).standard_normal((len(rows), len(rows)))
    return Rotation(np.array([row["mean"] for row in rows]), np.linalg.qr(normal)[0])


def encode(vectors: DataFrame, rotation: Rotation) -> DataFrame:
    """One-bit codes of usable vectors.

    ``bits`` are the packed signs, ``norm`` the distance from the centre, and
    ``agreement`` the inner product of the unit vector and its code.
    """
    sent = vectors.sparkSession.sparkContext.broadcast(rotation)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            units, norms = sent.value.apply(_matrix(batch["embedding"]))
            packed = np.packbits(units > 0, axis=1, bitorder="little")
            agreement = np.abs(units).sum(1) / np.sqrt(units.shape[1])
            yield pa.RecordBatch.from_arrays(
                [batch["vec_id"], batch["embedding"], pa.array([row.tobytes() for row in packed]),
                 pa.array(norms), pa.array(agreement)], ["vec_id", "embedding", "bits", "norm", "agreement"])

    return vectors.mapInArrow(coded, CODES)


def _estimates(bits: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Inner products of sign codes and unit queries, and the error of quantizing each query.

    A query is cut to small integers; bit planes of these meet the packed signs
    in AND and population counts.
    """
    size = queries.shape[1]
    low, high = queries.min(1, keepdims=True), queries.max(1, keepdims=True)
    step = np.maximum(high - low, 1e-12) / ((1 << QUERY_BITS) - 1)
    levels = np.rint((queries - low) / step).astype(np.int64)
    error = np.linalg.norm(low + levels * step - queries, axis=1)
    total = np.zeros((len(queries), len(bits)), np.int64)
    for plane in range(QUERY_BITS):
        packed = np.packbits(levels >> plane & 1, axis=1, bitorder="little")
        total += np.bitwise_count(packed[:, None] & bits[None]).sum(2, dtype=np.int64) << plane
    positive = step * total + low * np.bitwise_count(bits).sum(1, dtype=np.int64)
    whole = (low * size + step * levels.sum(1, keepdims=True))
    return (2 * positive - whole) / np.sqrt(size), error


def _exact(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    return np.sqrt(((vectors - query) ** 2).sum(1))


def _search_codes(codes: DataFrame, queries: list, rotation: Rotation, k: int) -> DataFrame:
    """The ``k`` nearest of each task's share of the codes, for a block of queries."""
    ids = np.array([row["vec_id"] for row in queries])
    asked = np.array([row["embedding"] for row in queries], float)
    sent = codes.sparkSession.sparkContext.broadcast((ids, asked, rotation))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, asked, rotation = sent.value
        units, lengths = rotation.apply(asked)
        near = np.full((len(ids), k), np.inf)
        who = np.full((len(ids), k), np.iinfo(np.int64).max)
        for batch in batches:
            if not batch.num_rows:
                continue
            vec_ids, vectors = batch["vec_id"].to_numpy(), _matrix(batch["embedding"])
            bits = np.frombuffer(b"".join(batch["bits"].to_pylist()), np.uint8).reshape(len(vec_ids), -1)
            norm, agreement = batch["norm"].to_numpy(), np.maximum(batch["agreement"].to_numpy(), 1e-6)
            spread = ERROR_DEVIATIONS * np.sqrt(np.maximum(1 - agreement ** 2, 0) / max(1, vectors.shape[1] - 1))
            for at in range(0, len(ids), QUERIES_AT_ONCE):
                part = slice(at, at + QUERIES_AT_ONCE)
                products, error = _estimates(bits, units[part])
                cosine, doubt = products / agreement, (spread + error[:, None]) / agreement
                base = norm ** 2 + lengths[part, None] ** 2
                both = 2 * norm * lengths[part, None]
                least = base - both * np.minimum(1, cosine + doubt)
                most = base - both * np.maximum(-1, cosine - doubt)
                for n, query in enumerate(range(at, min(at + QUERIES_AT_ONCE, len(ids)))):
                    other = vec_ids != ids[query]
                    bounds = most[n][other]
                    limit = np.partition(bounds, k - 1)[k - 1] if len(bounds) >= k else np.inf
                    limit = min(limit, near[query, -1] ** 2) * (1 + 1e-9) + 1e-9
                    check = np.flatnonzero(other & (least[n] <= limit))
                    found = np.concatenate([near[query], _exact(vectors[check], asked[query])])
                    names = np.concatenate([who[query], vec_ids[check]])
                    best = np.lexsort((names, found))[:k]
                    near[query], who[query] = found[best], names[best]
        held = np.isfinite(near)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(ids, k).reshape(-1, k)[held]), pa.array(who[held]), pa.array(near[held])],
            ["query_id", "vec_id", "score"])

    return codes.mapInArrow(searched, "query_id bigint, vec_id bigint, score double")


def nearest(vectors: DataFrame, is_query, k: int = NEIGHBOURS) -> DataFrame:
    """The ``k`` nearest other vectors of every vector for which ``is_query`` holds.

    ``vectors`` has ``vec_id`` and ``embedding``.  Rows: ``query_id``, ``rank``
    (from 1), ``vec_id`` and ``score``, the Euclidean distance of the original
    vectors; ties go to the smaller ``vec_id``.  Null, zero and non-finite
    vectors take no part.  Queries are sent to the codes in blocks, and each
    task keeps ``k`` rows a query, so nothing grows with the table but the
    number of blocks.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    vectors = usable(vectors)
    rotation = fit_rotation(vectors)
    empty = spark.createDataFrame([], "query_id bigint, vec_id bigint, score double")
    if rotation is None:
        return empty.select("query_id", F.lit(0).alias("rank"), "vec_id", "score")
    codes = staged(encode(vectors, rotation), "vector-codes")
    queries = codes.where(is_query).select("vec_id", "embedding")
    blocks = -(-queries.count() // QUERY_BLOCK)
    found = empty
    for block in range(blocks):
        asked = queries.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).collect()
        if asked:
            found = found.union(_search_codes(codes, asked, rotation, k))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return (found.withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth row of ``embeddings``."""
    return nearest(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0)
