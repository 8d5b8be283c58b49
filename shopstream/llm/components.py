"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Rows ``(node, root)`` for every node of ``links``, whose columns are ``a`` and ``b``.

    ``root`` is the smallest node reachable.  Every round points each node's
    larger neighbours, then its smaller ones, at the smallest node near it, so
    paths shrink to stars in a logarithmic number of rounds.  Each round is a
    written table.  Links to oneself and repeated links change nothing; links
    with a null end are left out.  No links give no rows.
    """
    pairs = staged(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a is not null and b is not null and a != b").distinct(), "links")
    before = None
    while (now := _signature(pairs)) != before:
        before = now
        pairs = staged(_small_star(_large_star(pairs)), "links")
    roots = pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)


def _signature(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def _large_star(pairs: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node next to it."""
    both = pairs.union(pairs.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return (both.join(least, "a").where("b > a")
            .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())


def _small_star(pairs: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these."""
    least = pairs.groupBy("a").agg(F.min("b").alias("least"))
    moved = pairs.join(least, "a").where("b > least").select(F.col("b").alias("a"), F.col("least").alias("b"))
    return least.select("a", F.col("least").alias("b")).union(moved).distinct()
