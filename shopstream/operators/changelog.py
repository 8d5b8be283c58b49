"""Retraction changelog of a running count, computed in batch.

Rows are taken one by one in a given order.  Per key, ``total`` is the
number of rows so far whose counted column is non-null.  A key's first row
emits ``(true, total)`` (even 0); a later row that changes the total emits
``(false, old)`` then ``(true, new)``; a row that leaves it unchanged emits
nothing.  Each output row carries the order columns of the row that caused it.

Distributed prefix count: a running count over a whole key would put one key
(possibly a third of all rows) into a single sorted task.  Instead the order is
cut into buckets by a coarse, order-preserving bucket expression; a window
counts within each (key, bucket), and a small table of per-bucket totals
gives every bucket its offset.  A task then never holds more than one bucket
of one key.  The offsets table has one row per (key, bucket); Spark may
broadcast it when its measured size is small, and otherwise joins it by
(key, bucket), which the big side is already partitioned by, so the big side
is never shuffled a second time.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default bucket width along ``seq``: rows per (key, bucket) window task.
DEFAULT_BUCKET_ROWS = 1 << 20


def count_changelog(rows: DataFrame, key: str, counted: str,
                    order_cols: Sequence[str],
                    bucket: Sequence[Column] | None = None,
                    total_name: str = "total",
                    prior: DataFrame | None = None) -> DataFrame:
    """Changelog rows ``(*order_cols, is_insert, key, total)``.

    ``bucket`` lists expressions that never decrease along ``order_cols``
    (default: ``seq`` in blocks of :data:`DEFAULT_BUCKET_ROWS`).  ``prior``
    holds ``(key, total)`` of keys already seen before these rows (for a
    stream, the state after earlier micro-batches): their totals continue
    and their first row here is not a first row.
    """
    if bucket is None:
        bucket = [F.floor(F.col(order_cols[0]) / DEFAULT_BUCKET_ROWS)]
    bucket_names = [f"_b{i}" for i in range(len(bucket))]
    # The key travels as a one-field struct: never null itself, so plain
    # equality joins it (a null age range included) and the offset join can
    # reuse the (key, bucket) partitioning of the window below.
    base = rows.select(
        F.struct(F.col(key).alias("k")).alias("_key"), *order_cols,
        F.col(counted).isNotNull().cast("bigint").alias("_c"),
        *[b.alias(n) for b, n in zip(bucket, bucket_names)])

    part = ["_key", *bucket_names]
    w_local = Window.partitionBy(*part).orderBy(*order_cols)
    local = (base.withColumn("_pos", F.row_number().over(w_local))
             .withColumn("_k", F.sum("_c").over(
                 w_local.rowsBetween(Window.unboundedPreceding, Window.currentRow))))

    before = Window.partitionBy("_key").orderBy(*bucket_names).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = (base.groupBy(*part).agg(F.count(F.lit(1)).alias("_n"), F.sum("_c").alias("_kb"))
               .select(*[F.col(c).alias(f"o{c}") for c in part],
                       F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_n_before"),
                       F.coalesce(F.sum("_kb").over(before), F.lit(0)).alias("_k_before")))
    if prior is not None:
        start = prior.select(F.struct(F.col(key).alias("k")).alias("_pkey"),
                             F.col(total_name).alias("_ptotal"))
        offsets = (offsets.join(start, F.col("o_key") == F.col("_pkey"), "left")
                   .select(*[F.col(f"o{c}") for c in part],
                           (F.col("_n_before") + F.when(F.col("_pkey").isNotNull(), 1)
                            .otherwise(0)).alias("_n_before"),
                           (F.col("_k_before") + F.coalesce(F.col("_ptotal"), F.lit(0)))
                           .alias("_k_before")))
    cond = reduce(lambda a, b: a & b, [F.col(c) == F.col(f"o{c}") for c in part])
    joined = local.join(offsets, cond, "inner")

    total = F.col("_k_before") + F.col("_k")
    first = (F.col("_n_before") + F.col("_pos")) == 1
    change = F.struct(F.lit(False).alias("is_insert"), (total - 1).alias("total"))
    insert = F.struct(F.lit(True).alias("is_insert"), total.alias("total"))
    events = (F.when(first, F.array(insert))
              .when(F.col("_c") == 1, F.array(change, insert)))
    out = joined.select(*order_cols, F.col("_key"), F.explode(events).alias("_e"))
    return out.select(*order_cols, F.col("_e.is_insert").alias("is_insert"),
                      F.col("_key.k").alias(key), F.col("_e.total").alias(total_name))


def age_count_changelog(face: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Changelog of identified sightings per age range, in ``seq`` order."""
    return count_changelog(face, "ageRange", "id", ["seq"],
                           bucket=[F.floor(F.col("seq") / bucket_rows)])


AGE_COUNT_CHANGELOG_SQL = """
WITH o AS (
  SELECT seq, ageRange, (id IS NOT NULL)::INT AS c,
         row_number() OVER (PARTITION BY ageRange ORDER BY seq) AS pos,
         sum((id IS NOT NULL)::INT) OVER (PARTITION BY ageRange ORDER BY seq
                                          ROWS UNBOUNDED PRECEDING) AS total
  FROM face_sightings)
SELECT seq, true AS is_insert, ageRange, CAST(total AS BIGINT) AS total FROM o WHERE pos = 1
UNION ALL
SELECT seq, false, ageRange, CAST(total - 1 AS BIGINT) FROM o WHERE pos > 1 AND c = 1
UNION ALL
SELECT seq, true, ageRange, CAST(total AS BIGINT) FROM o WHERE pos > 1 AND c = 1
"""


def next_totals(rows: DataFrame, key: str, counted: str, prior: DataFrame | None,
                total_name: str = "total") -> DataFrame:
    """Per-key totals after ``rows``: the prior totals plus these rows' counts."""
    here = rows.groupBy(key).agg(F.count(counted).alias(total_name))
    if prior is None:
        return here
    both = prior.select(key, total_name).unionByName(here)
    return both.groupBy(key).agg(F.sum(total_name).alias(total_name))
