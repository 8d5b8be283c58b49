"""Approximate distinct visitors (HyperLogLog++), for scale.

``approx_count_distinct`` keeps a fixed-size register array per group, so a
group's state does not grow with its visitors and merges cheaply across
tasks -- unlike an exact distinct count, which shuffles every
(group, visitor) pair.  ``rsd=0.01`` keeps estimates well within 5% (five
standard errors); small groups are counted almost exactly by the sketch's
linear-counting range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.time import utc_day_of_millis

DEFAULT_RSD = 0.01


def approx_unique_visitors_by_age(face: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    return face.groupBy("ageRange").agg(
        F.approx_count_distinct("visitorId", rsd).alias("unique_visitors"))


def approx_daily_unique_visitors(face: DataFrame, rsd: float = DEFAULT_RSD) -> DataFrame:
    rows = face.where(F.col("enterTime").isNotNull() & F.col("visitorId").isNotNull())
    return rows.groupBy(utc_day_of_millis("enterTime").alias("day"), "ageRange").agg(
        F.count(F.lit(1)).alias("visits"),
        F.approx_count_distinct("visitorId", rsd).alias("unique_visitors"))
