"""Visit and visitor counts over face sightings.

A *visit* is one sighting row; a *visitor* is a distinct ``visitorId``.
Grouping keys are compared exactly (case, white space and Unicode matter) and
a null key forms its own group, as in SQL.  All counts are BIGINT.

Scale notes: every aggregate here is partial-aggregated before its shuffle,
so a hot key (one badge seen all day) collapses map-side.  Exact distinct
counts are planned by Spark as a two-level aggregation (key + visitor, then
key), which spills instead of holding a per-group set in memory.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.text import has_visible_text, hour_of
from shopstream.functions.time import (
    epoch_millis_to_timestamp,
    utc_day_of_millis,
    utc_hour_start_of_millis,
)
from shopstream.session import spread


def record_count(face: DataFrame) -> DataFrame:
    """One row: all records, repeats and nulls included."""
    return face.agg(F.count(F.lit(1)).alias("records"))


RECORD_COUNT_SQL = "SELECT count(*) AS records FROM face_sightings"


def visits_by_age(face: DataFrame) -> DataFrame:
    return face.groupBy("ageRange").agg(F.count(F.lit(1)).alias("visits"))


VISITS_BY_AGE_SQL = """
SELECT ageRange, count(*) AS visits FROM face_sightings GROUP BY ageRange
"""


def visits_and_visitors_by_age(face: DataFrame) -> DataFrame:
    """Visits and distinct visitors in one pass; a null visitor counts once.

    The null visitor is a 0/1 flag added to the distinct count of known
    visitors, which keeps the plan a plain two-level aggregation.
    """
    return face.groupBy("ageRange").agg(
        F.count(F.lit(1)).alias("visits"),
        (F.count_distinct("visitorId")
         + F.max(F.col("visitorId").isNull().cast("bigint"))).alias("unique_visitors"))


VISITS_AND_VISITORS_BY_AGE_SQL = """
SELECT ageRange, count(*) AS visits,
       count(DISTINCT visitorId) + max(CASE WHEN visitorId IS NULL THEN 1 ELSE 0 END)
         AS unique_visitors
FROM face_sightings GROUP BY ageRange
"""


def age_visitor_pairs(face: DataFrame) -> DataFrame:
    """Distinct (ageRange, visitorId) pairs, null visitors included."""
    return face.select("ageRange", "visitorId").distinct()


AGE_VISITOR_PAIRS_SQL = "SELECT DISTINCT ageRange, visitorId FROM face_sightings"


def unique_visitors_by_age(face: DataFrame) -> DataFrame:
    """Distinct non-null visitors per age range (0 when all are null)."""
    return face.groupBy("ageRange").agg(F.count_distinct("visitorId").alias("total"))


UNIQUE_VISITORS_BY_AGE_SQL = """
SELECT ageRange, count(DISTINCT visitorId) AS total FROM face_sightings GROUP BY ageRange
"""


def identified_visits_by_age(face: DataFrame) -> DataFrame:
    """Rows with a non-null sighting id per age range."""
    return face.groupBy("ageRange").agg(F.count("id").alias("total"))


IDENTIFIED_VISITS_BY_AGE_SQL = """
SELECT ageRange, count(id) AS total FROM face_sightings GROUP BY ageRange
"""


def nonblank_gender(face: DataFrame) -> DataFrame:
    """Rows whose gender holds at least one non-white-space character."""
    return face.where(has_visible_text("gender"))


# DuckDB's regex engine has no White_Space property; \s plus the Unicode
# separator classes and U+0085 cover the same characters.
_DUCK_VISIBLE = r"regexp_matches(gender, '[^\s\p{Z}\x{85}]')"

NONBLANK_GENDER_SIGHTINGS_SQL = f"""
SELECT * FROM face_sightings WHERE gender IS NOT NULL AND {_DUCK_VISIBLE}
"""


def visits_by_age_gender(face: DataFrame) -> DataFrame:
    return (nonblank_gender(face).groupBy("ageRange", "gender")
            .agg(F.count(F.lit(1)).alias("visits")))


VISITS_BY_AGE_GENDER_SQL = f"""
SELECT ageRange, gender, count(*) AS visits FROM face_sightings
WHERE gender IS NOT NULL AND {_DUCK_VISIBLE} GROUP BY ageRange, gender
"""


def visits_by_age_hour_gender(face: DataFrame) -> DataFrame:
    """Counts per exact (ageRange, dateTime, gender), showing only the hour.

    Groups on the whole time text, so equal (ageRange, hour, gender) rows may
    repeat across days; the result is a multiset.
    """
    grouped = (nonblank_gender(face).groupBy("ageRange", "dateTime", "gender")
               .agg(F.count(F.lit(1)).alias("visits")))
    return grouped.select("ageRange", hour_of("dateTime").alias("hour"), "gender", "visits")


VISITS_BY_AGE_HOUR_GENDER_SQL = f"""
SELECT ageRange, CASE WHEN length(dateTime) >= 10 THEN substr(dateTime, 9, 2) END AS hour,
       gender, visits
FROM (SELECT ageRange, dateTime, gender, count(*) AS visits FROM face_sightings
      WHERE gender IS NOT NULL AND {_DUCK_VISIBLE} GROUP BY ageRange, dateTime, gender)
"""


def hourly_visits_by_age_gender(face: DataFrame) -> DataFrame:
    """Visits and distinct visitors per UTC clock hour of ``enterTime``."""
    rows = face.where(F.col("enterTime").isNotNull() & has_visible_text("gender"))
    return (rows.groupBy(utc_hour_start_of_millis("enterTime").alias("hour_start"),
                         "ageRange", "gender")
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.count_distinct("visitorId").alias("unique_visitors")))


HOURLY_VISITS_BY_AGE_GENDER_SQL = f"""
SELECT make_timestamp((enterTime - enterTime % 3600000) * 1000) AS hour_start,
       ageRange, gender, count(*) AS visits, count(DISTINCT visitorId) AS unique_visitors
FROM face_sightings
WHERE enterTime IS NOT NULL AND gender IS NOT NULL AND {_DUCK_VISIBLE}
GROUP BY 1, 2, 3
"""


def daily_visitors_by_age(face: DataFrame) -> DataFrame:
    """Visits, distinct known visitors and unknown-visitor visits per UTC day.

    Rows without ``enterTime`` form the null day.
    """
    return (face.groupBy(utc_day_of_millis("enterTime").alias("day"), "ageRange")
            .agg(F.count(F.lit(1)).alias("visits"),
                 F.count_distinct("visitorId").alias("unique_visitors"),
                 F.count_if(F.col("visitorId").isNull()).alias("unknown_visits")))


DAILY_VISITORS_BY_AGE_SQL = """
SELECT CAST(make_timestamp(enterTime * 1000) AS DATE) AS day, ageRange,
       count(*) AS visits, count(DISTINCT visitorId) AS unique_visitors,
       count(*) FILTER (WHERE visitorId IS NULL) AS unknown_visits
FROM face_sightings GROUP BY 1, 2
"""


def visitor_first_last_seen(face: DataFrame) -> DataFrame:
    """Per known visitor: visits, first/last sighting, days seen, age ranges."""
    known = face.where(F.col("visitorId").isNotNull())
    return known.groupBy("visitorId").agg(
        F.count(F.lit(1)).alias("visits"),
        epoch_millis_to_timestamp(F.min("enterTime")).alias("first_seen"),
        epoch_millis_to_timestamp(F.max("enterTime")).alias("last_seen"),
        F.count_distinct(utc_day_of_millis("enterTime")).alias("days"),
        F.count_distinct("ageRange").alias("age_ranges"))


VISITOR_FIRST_LAST_SEEN_SQL = """
SELECT visitorId, count(*) AS visits,
       make_timestamp(min(enterTime) * 1000) AS first_seen,
       make_timestamp(max(enterTime) * 1000) AS last_seen,
       count(DISTINCT CAST(make_timestamp(enterTime * 1000) AS DATE)) AS days,
       count(DISTINCT ageRange) AS age_ranges
FROM face_sightings WHERE visitorId IS NOT NULL GROUP BY visitorId
"""


def sighting_hour(face: DataFrame) -> DataFrame:
    return face.select("seq", "dateTime", hour_of("dateTime").alias("hour"))


SIGHTING_HOUR_SQL = """
SELECT seq, dateTime, CASE WHEN length(dateTime) >= 10 THEN substr(dateTime, 9, 2) END AS hour
FROM face_sightings
"""


def late_sighting_counts(face: DataFrame, delay: str = "5 minutes") -> DataFrame:
    """How late records arrive after their sighting time, per UTC day.

    Redelivered copies (same ``seq``) count once.  ``lag`` is ``arrived_at``
    minus ``enterTime``; a record is late when its lag exceeds ``delay``
    (compared at microsecond precision); ``max_lag_ms`` is floored to whole
    milliseconds and may be negative when a camera clock runs ahead.
    """
    rows = (face.where(F.col("enterTime").isNotNull())
            .select("seq", "enterTime", "arrived_at")
            .dropDuplicates(["seq"]))
    lag_micros = F.unix_micros("arrived_at") - F.col("enterTime") * 1000
    delay_micros = F.unix_micros(F.timestamp_micros(F.lit(0)) + F.expr(f"INTERVAL {delay}"))
    return (rows.groupBy(utc_day_of_millis("enterTime").alias("day"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(lag_micros > delay_micros).alias("late"),
                 F.max(F.unix_millis("arrived_at") - F.col("enterTime")).alias("max_lag_ms")))


LATE_SIGHTING_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT seq, enterTime, arrived_at FROM face_sightings
           WHERE enterTime IS NOT NULL)
SELECT CAST(make_timestamp(enterTime * 1000) AS DATE) AS day, count(*) AS records,
       count(*) FILTER (WHERE epoch_us(arrived_at) - enterTime * 1000 > 300000000) AS late,
       max(epoch_us(arrived_at) // 1000 - enterTime) AS max_lag_ms
FROM r GROUP BY 1
"""


def dedup_by_seq(df: DataFrame, key: str = "seq") -> DataFrame:
    """One row per ``key``; copies sharing it are identical records.

    Shuffles on the key, which is close to unique, so no partition is hot.
    """
    return df.dropDuplicates([key])


FACE_SIGHTINGS_DEDUP_SQL = "SELECT DISTINCT * FROM face_sightings"


def returning_visitors_by_day(face: DataFrame) -> DataFrame:
    """Known visitors per UTC day and age range, split into new and returning.

    A visitor is *new* on the first UTC day they are seen at all (in any age
    range) and *returning* on every later day.  Sightings without
    ``enterTime`` or ``visitorId`` are left out.  The sightings are first
    reduced to distinct (visitor, day, age range) rows, so a badge seen all
    day costs a few rows before the join with each visitor's first day.
    """
    day = utc_day_of_millis("enterTime").alias("day")
    seen = (face.where(F.col("enterTime").isNotNull() & F.col("visitorId").isNotNull())
            .select("visitorId", day, "ageRange").distinct())
    first = seen.groupBy("visitorId").agg(F.min("day").alias("first_day"))
    joined = seen.join(first, "visitorId")
    return joined.groupBy("day", "ageRange").agg(
        F.count(F.lit(1)).alias("visitors"),
        F.count_if(F.col("day") == F.col("first_day")).alias("new_visitors"),
        F.count_if(F.col("day") > F.col("first_day")).alias("returning_visitors"))


RETURNING_VISITORS_BY_DAY_SQL = """
WITH seen AS (
  SELECT DISTINCT visitorId, CAST(make_timestamp(enterTime * 1000) AS DATE) AS day, ageRange
  FROM face_sightings WHERE enterTime IS NOT NULL AND visitorId IS NOT NULL),
first AS (SELECT visitorId, min(day) AS first_day FROM seen GROUP BY visitorId)
SELECT day, ageRange, count(*) AS visitors,
       count(*) FILTER (WHERE day = first_day) AS new_visitors,
       count(*) FILTER (WHERE day > first_day) AS returning_visitors
FROM seen JOIN first USING (visitorId) GROUP BY day, ageRange
"""


def _sighting() -> Column:
    """Time, then age range: the least and greatest are a visitor's first and last sighting."""
    return F.struct("enterTime", "ageRange")


def visitor_dwell_by_age(face: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """How long known visitors stay: first to last sighting within a UTC day.

    For each (day, visitor) the dwell is the time from the first to the last
    ``enterTime`` that day, in minutes; the age range is that of the first
    sighting, of the smallest if several are equally early.  Per (day, age range):
    ``visitors``, the mean dwell and the median and 90th-percentile dwell.
    Percentiles come from Spark's approximate percentile sketch (relative
    rank error 1/``accuracy``), so no group's values are ever held whole.
    """
    day = utc_day_of_millis("enterTime").alias("day")
    per_visit = (face.where(F.col("enterTime").isNotNull() & F.col("visitorId").isNotNull())
                 .groupBy(day, "visitorId")
                 .agg(((F.max("enterTime") - F.min("enterTime")) / 60_000.0).alias("dwell"),
                      F.min(_sighting())["ageRange"].alias("ageRange")))
    return per_visit.groupBy("day", "ageRange").agg(
        F.count(F.lit(1)).alias("visitors"),
        F.avg("dwell").alias("mean_dwell_minutes"),
        F.percentile_approx("dwell", 0.5, accuracy).alias("median_dwell_minutes"),
        F.percentile_approx("dwell", 0.9, accuracy).alias("p90_dwell_minutes"))


def visitor_flow_by_hour(face: DataFrame) -> DataFrame:
    """Known visitors arriving and leaving per UTC hour and age range.

    A visitor *arrives* in the hour of their first sighting of a UTC day and
    *leaves* in the hour of their last one (the same hour for a single
    sighting), each under the age range of that sighting.  Sightings are first
    reduced to one row per (day, visitor), so a badge seen all day is one row.
    """
    day = utc_day_of_millis("enterTime").alias("day")
    stays = (face.where(F.col("enterTime").isNotNull() & F.col("visitorId").isNotNull())
             .groupBy(day, "visitorId").agg(F.min(_sighting()).alias("first"), F.max(_sighting()).alias("last")))
    moves = stays.select(
        F.explode(F.array(
            F.struct(utc_hour_start_of_millis("first.enterTime").alias("hour_start"),
                     F.col("first.ageRange").alias("ageRange"),
                     F.lit(1).alias("arrive"), F.lit(0).alias("leave")),
            F.struct(utc_hour_start_of_millis("last.enterTime").alias("hour_start"),
                     F.col("last.ageRange").alias("ageRange"),
                     F.lit(0).alias("arrive"), F.lit(1).alias("leave")))).alias("m"))
    return (moves.groupBy(F.col("m.hour_start").alias("hour_start"), F.col("m.ageRange").alias("ageRange"))
            .agg(F.sum(F.col("m.arrive").cast("bigint")).alias("arrivals"),
                 F.sum(F.col("m.leave").cast("bigint")).alias("departures")))


VISITOR_FLOW_BY_HOUR_SQL = """
WITH s AS (
  SELECT enterTime AS t, ageRange,
         row_number() OVER (v ORDER BY enterTime, ageRange NULLS FIRST) = 1 AS first,
         row_number() OVER (v ORDER BY enterTime DESC, ageRange DESC NULLS LAST) = 1 AS last
  FROM face_sightings WHERE enterTime IS NOT NULL AND visitorId IS NOT NULL
  WINDOW v AS (PARTITION BY CAST(make_timestamp(enterTime * 1000) AS DATE), visitorId)),
m AS (SELECT make_timestamp((t - t % 3600000) * 1000) AS hour_start, ageRange, 1 AS a, 0 AS d FROM s WHERE first
      UNION ALL
      SELECT make_timestamp((t - t % 3600000) * 1000), ageRange, 0, 1 FROM s WHERE last)
SELECT hour_start, ageRange, CAST(sum(a) AS BIGINT) AS arrivals, CAST(sum(d) AS BIGINT) AS departures
FROM m GROUP BY 1, 2
"""


def visitor_crossover_by_day(face: DataFrame) -> DataFrame:
    """How stable the cameras' age estimate is, per UTC day.

    ``visitors`` counts known visitors seen that day; ``crossover`` those
    placed in more than one (non-null) age range that day; ``share`` is
    their fraction.  The per-visitor step is a distinct count over (day,
    visitor), partial-aggregated, so a badge seen all day is a few rows.
    """
    day = utc_day_of_millis("enterTime").alias("day")
    per_visitor = (face.where(F.col("enterTime").isNotNull() & F.col("visitorId").isNotNull())
                   .groupBy(day, "visitorId")
                   .agg(F.count_distinct("ageRange").alias("ranges")))
    out = per_visitor.groupBy("day").agg(
        F.count(F.lit(1)).alias("visitors"),
        F.count_if(F.col("ranges") > 1).alias("crossover"))
    return out.select("day", "visitors", "crossover",
                      (F.col("crossover") / F.col("visitors")).alias("share"))


VISITOR_CROSSOVER_BY_DAY_SQL = """
WITH v AS (SELECT CAST(make_timestamp(enterTime * 1000) AS DATE) AS day, visitorId,
                  count(DISTINCT ageRange) AS ranges
           FROM face_sightings WHERE enterTime IS NOT NULL AND visitorId IS NOT NULL
           GROUP BY 1, 2)
SELECT day, count(*) AS visitors, count(*) FILTER (WHERE ranges > 1) AS crossover,
       count(*) FILTER (WHERE ranges > 1) / count(*) AS share
FROM v GROUP BY day
"""


def sighting_blocks(face: DataFrame, gap_ms: int) -> DataFrame:
    """First and last ``enterTime`` and number of sightings per visitor and block of ``gap_ms``.

    Sightings in one block are less than the gap apart, so they belong to one
    visit.  However often a visitor is seen, a block is one row, and blocks of
    separate parts of the input add up (:func:`merged_blocks`).  Rows without a
    visitor or a time are left out.
    """
    known = face.where(F.col("visitorId").isNotNull() & F.col("enterTime").isNotNull())
    block = F.col("enterTime") - F.pmod("enterTime", F.lit(gap_ms))
    return known.groupBy("visitorId", block.alias("block")).agg(
        F.min("enterTime").alias("first"), F.max("enterTime").alias("last"),
        F.count(F.lit(1)).alias("sightings"))


def merged_blocks(blocks: DataFrame) -> DataFrame:
    return blocks.groupBy("visitorId", "block").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("sightings").alias("sightings"))


def visits_of_blocks(blocks: DataFrame, gap_ms: int) -> DataFrame:
    """Visits from merged blocks: neighbours at most ``gap_ms`` apart are one visit."""
    in_order = Window.partitionBy("visitorId").orderBy("block")
    pause = F.col("first") - F.lag("last").over(in_order)
    return (spread(blocks, "visitorId").withColumn("opens", F.when(pause <= gap_ms, 0).otherwise(1))
            .withColumn("visit", F.sum("opens").over(in_order))
            .groupBy("visitorId", "visit")
            .agg(epoch_millis_to_timestamp(F.min("first")).alias("visit_start"),
                 epoch_millis_to_timestamp(F.max("last")).alias("visit_end"),
                 F.sum("sightings").alias("sightings"))
            .drop("visit"))


VISIT_SESSIONS_SQL = """
WITH seen AS (SELECT DISTINCT seq, visitorId, enterTime FROM face_sightings
              WHERE visitorId IS NOT NULL AND enterTime IS NOT NULL),
paused AS (SELECT *, CASE WHEN enterTime - lag(enterTime) OVER (PARTITION BY visitorId ORDER BY enterTime, seq)
                               <= 1800000 THEN 0 ELSE 1 END AS opens FROM seen),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY visitorId ORDER BY enterTime, seq
                                        ROWS UNBOUNDED PRECEDING) AS visit FROM paused)
SELECT visitorId, make_timestamp(min(enterTime) * 1000) AS visit_start,
       make_timestamp(max(enterTime) * 1000) AS visit_end, count(*) AS sightings
FROM numbered GROUP BY visitorId, visit
"""
