"""What is known of single visitors: profiles, staff badges, erasure."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopstream.functions.text import stripped
from shopstream.functions.time import utc_day_of_millis, utc_hour_start_of_millis


def visitor_profiles(sightings: DataFrame) -> DataFrame:
    """The usual age range, gender and site of each known visitor, with visits and last sighting.

    Each is the value most of the visitor's sightings carry, of equally
    frequent ones the first in code point order.  Blank texts and the age range
    ``unknown`` are no values.  Both texts are stripped, gender in upper case.
    """
    def usual(value: Column) -> Column:
        return F.mode(F.nullif(value, F.lit("")), True)

    age = stripped("ageRange")
    return sightings.where("visitorId is not null").groupBy("visitorId").agg(
        usual(F.when(F.lower(age) != "unknown", age)).alias("ageRange"),
        usual(F.upper(stripped("gender"))).alias("gender"), usual(F.col("projectName")).alias("projectName"),
        F.count("*").alias("visits"), F.timestamp_millis(F.max("enterTime")).alias("last_seen"))


VISITOR_PROFILES_SQL = r"""
WITH s AS (
  SELECT visitorId, enterTime, nullif(projectName, '') AS p,
         nullif(regexp_replace(ageRange, '^[\s\x{3000}\x{a0}]+|[\s\x{3000}\x{a0}]+$', '', 'g'), '') AS a,
         upper(nullif(regexp_replace(gender, '^[\s\x{3000}\x{a0}]+|[\s\x{3000}\x{a0}]+$', '', 'g'), '')) AS g
  FROM (SELECT DISTINCT seq, visitorId, enterTime, ageRange, gender FROM face_sightings)
  LEFT JOIN sighting_cameras USING (seq) LEFT JOIN camera_sites USING (cameraId) WHERE visitorId IS NOT NULL),
v AS (SELECT visitorId, unnest([{'k': 'a', 'v': CASE WHEN lower(a) <> 'unknown' THEN a END},
                                {'k': 'g', 'v': g}, {'k': 'p', 'v': p}], recursive := true) FROM s),
n AS (SELECT visitorId, k, v, row_number() OVER (PARTITION BY visitorId, k ORDER BY count(*) DESC, v) AS place
      FROM v WHERE v IS NOT NULL GROUP BY visitorId, k, v),
u AS (SELECT visitorId, max(v) FILTER (WHERE k = 'a') AS ageRange, max(v) FILTER (WHERE k = 'g') AS gender,
             max(v) FILTER (WHERE k = 'p') AS projectName FROM n WHERE place = 1 GROUP BY visitorId),
t AS (SELECT visitorId, count(*) AS visits, make_timestamp(max(enterTime) * 1000) AS last_seen FROM s GROUP BY 1)
SELECT visitorId, ageRange, gender, projectName, visits, last_seen FROM t LEFT JOIN u USING (visitorId)
"""


def staff_badges(face: DataFrame, least_days: int = 5, least_hours: float = 6.0) -> DataFrame:
    """Known visitors who are seen as staff are: on many days, and through most of each.

    Per ``visitorId`` seen on at least ``least_days`` UTC days, in at least
    ``least_hours`` different hours of a day on average: those ``days``, the mean
    ``hours_a_day`` and all its ``sightings``; redelivered rows count once.
    Sightings are first reduced to hours, so a badge seen all day is a few rows.
    """
    hours = (face.where("visitorId is not null and enterTime is not null")
             .select("seq", "visitorId", "enterTime").distinct()
             .groupBy("visitorId", utc_hour_start_of_millis("enterTime").alias("hour"),
                      utc_day_of_millis("enterTime").alias("day")).agg(F.count("*").alias("sightings")))
    return (hours.groupBy("visitorId", "day").agg(F.count("*").alias("hours"), F.sum("sightings").alias("sightings"))
            .groupBy("visitorId").agg(F.count("*").alias("days"), F.avg("hours").alias("hours_a_day"),
                                      F.sum("sightings").alias("sightings"))
            .where((F.col("days") >= least_days) & (F.col("hours_a_day") >= least_hours)))


STAFF_BADGES_SQL = """
WITH d AS (SELECT visitorId, enterTime // 86400000 AS day, count(DISTINCT enterTime // 3600000) AS hours,
                  count(DISTINCT seq) AS n
           FROM face_sightings WHERE visitorId IS NOT NULL AND enterTime IS NOT NULL GROUP BY 1, 2)
SELECT visitorId, count(*) AS days, avg(hours) AS hours_a_day, CAST(sum(n) AS BIGINT) AS sightings
FROM d GROUP BY visitorId HAVING count(*) >= 5 AND avg(hours) >= 6
"""


def without_visitors(sightings: DataFrame, visitor_ids: Sequence[int]) -> DataFrame:
    """Rows of other and of unknown visitors."""
    return sightings.where(~F.coalesce(F.col("visitorId").isin(*visitor_ids), F.lit(False)))


def mentions_number(text: str, numbers: Sequence[int]) -> Column:
    """Whether one of ``numbers`` stands in a text with no other digit next to it."""
    return F.col(text).rlike(f"(?<![0-9])(?:{'|'.join(map(str, numbers))})(?![0-9])")
