"""Advertisement engagement totals.

Sums skip nulls (SQL semantics) and are null when every value is null;
integer measures are summed as BIGINT so totals cannot wrap, and double
measures are summed exactly (as decimals) so totals do not depend on the
order rows are added in.  Fields that are
not aggregated are carried from one chosen row of the group -- the smallest
``seq`` (arrival order), or any ordering column the caller names -- taking all
of them from the same row through one struct.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.schemas import AD_FIELDS, AD_MEASURES, AD_TOTAL_KEYS

# Fields carried from the group's first row, in record order.
AD_CARRIED = [n for n, _ in AD_FIELDS if n not in AD_MEASURES + AD_TOTAL_KEYS]


# Exact type for double measures while summing: reported in seconds and
# halves, they are exact in 10 decimal places.
EXACT_SUM_TYPE = "decimal(28,10)"


def exact_double_sum(col: str) -> Column:
    """Sum a DOUBLE column exactly and round once back to DOUBLE.

    A plain double sum depends on the order rows are added in, so the same
    total could print as ``237.87`` or ``237.87000000000003`` depending on
    partitioning; the exact decimal sum does not.  What the decimal cannot
    hold (tiny, huge and non-finite values) is added as doubles.
    """
    exact = F.coalesce(F.col(col).try_cast(EXACT_SUM_TYPE), F.lit(0).cast(EXACT_SUM_TYPE))
    return F.sum(exact).cast("double") + F.sum(F.col(col) - exact.cast("double"))


def _measure_sums() -> list[Column]:
    return [exact_double_sum("duration").alias("duration"),
            exact_double_sum("exposuresNumber").alias("exposuresNumber"),
            F.sum(F.col("touchNumber").cast("bigint")).alias("touchNumber"),
            F.sum(F.col("watchNumber").cast("bigint")).alias("watchNumber")]


def ad_totals(ads: DataFrame, order_by: Column | str = "seq") -> DataFrame:
    """Totals per (deviceNumber, advertisementName, sex) with first-row fields.

    ``min_by`` over a struct keeps the carried fields together; it is a
    partial aggregate, so a hot screen collapses before the shuffle.
    """
    order = F.col(order_by) if isinstance(order_by, str) else order_by
    first = F.min_by(F.struct(*AD_CARRIED), order).alias("_first")
    out = ads.groupBy(*AD_TOTAL_KEYS).agg(*_measure_sums(), first)
    return out.select(*AD_TOTAL_KEYS, *AD_MEASURES,
                      *[F.col(f"_first.{n}").alias(n) for n in AD_CARRIED])


AD_TOTALS_SQL = """
SELECT deviceNumber, advertisementName, sex,
       sum(duration) AS duration, sum(exposuresNumber) AS exposuresNumber,
       CAST(sum(touchNumber) AS BIGINT) AS touchNumber,
       CAST(sum(watchNumber) AS BIGINT) AS watchNumber,
       arg_min_null(deviceType, seq) AS deviceType, arg_min_null(dateTime, seq) AS dateTime,
       arg_min_null(playDuration, seq) AS playDuration,
       arg_min_null(advertisementCode, seq) AS advertisementCode,
       arg_min_null(screenType, seq) AS screenType, arg_min_null(playTime, seq) AS playTime,
       arg_min_null(projectName, seq) AS projectName, arg_min_null(age, seq) AS age
FROM ad_plays GROUP BY deviceNumber, advertisementName, sex
"""


def ad_totals_by_project_day(ads: DataFrame) -> DataFrame:
    """Plays, distinct screens and engagement per (projectName, dateTime)."""
    return ads.groupBy("projectName", "dateTime").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("deviceNumber").alias("devices"),
        *_measure_sums())


AD_TOTALS_BY_PROJECT_DAY_SQL = """
SELECT projectName, dateTime, count(*) AS plays, count(DISTINCT deviceNumber) AS devices,
       sum(duration) AS duration, sum(exposuresNumber) AS exposuresNumber,
       CAST(sum(touchNumber) AS BIGINT) AS touchNumber,
       CAST(sum(watchNumber) AS BIGINT) AS watchNumber
FROM ad_plays GROUP BY projectName, dateTime
"""


def ad_totals_by_device_day(ads: DataFrame) -> DataFrame:
    """Daily plays and engagement per (dateTime, deviceNumber, advertisementName).

    Redelivered copies (same ``seq``) are removed first; only the columns the
    totals need are shuffled for that.
    """
    needed = ["seq", "dateTime", "deviceNumber", "advertisementName", "playTime"] + AD_MEASURES
    rows = ads.select(*needed).dropDuplicates(["seq"])
    return rows.groupBy("dateTime", "deviceNumber", "advertisementName").agg(
        F.count(F.lit(1)).alias("plays"), *_measure_sums(),
        F.min("playTime").alias("first_play"))


AD_TOTALS_BY_DEVICE_DAY_SQL = """
WITH r AS (SELECT DISTINCT * FROM ad_plays)
SELECT dateTime, deviceNumber, advertisementName, count(*) AS plays,
       sum(duration) AS duration, sum(exposuresNumber) AS exposuresNumber,
       CAST(sum(touchNumber) AS BIGINT) AS touchNumber,
       CAST(sum(watchNumber) AS BIGINT) AS watchNumber, min(playTime) AS first_play
FROM r GROUP BY dateTime, deviceNumber, advertisementName
"""


# Viewer age bands (upper bounds inclusive), the same bands the cameras use.
AGE_BANDS = [(17, "0-17"), (25, "18-25"), (35, "26-35"), (45, "36-45"), (60, "46-60")]
OLDEST_BAND = "60+"
UNKNOWN_BAND = "unknown"


def age_band(age_text: Column) -> Column:
    """Band of an age given as text; ``unknown`` when it is not a whole number."""
    years = F.when(age_text.rlike(r"^[0-9]+$"), age_text.try_cast("int"))
    band = F.when(years.isNull(), F.lit(UNKNOWN_BAND))
    for upper, name in AGE_BANDS:
        band = band.when(years <= upper, F.lit(name))
    return band.otherwise(F.lit(OLDEST_BAND))


def ad_engagement_by_age_band(ads: DataFrame) -> DataFrame:
    """Plays and engagement per advertisement and viewer age band.

    Redelivered copies (same ``seq``) count once.
    """
    rows = (ads.select("seq", "advertisementName", "age", *AD_MEASURES)
            .dropDuplicates(["seq"]))
    return rows.groupBy("advertisementName", age_band(F.col("age")).alias("age_band")).agg(
        F.count(F.lit(1)).alias("plays"), *_measure_sums())


AD_ENGAGEMENT_BY_AGE_BAND_SQL = """
WITH r AS (SELECT DISTINCT seq, advertisementName, age, duration, exposuresNumber,
                  touchNumber, watchNumber FROM ad_plays),
b AS (SELECT *, CASE WHEN NOT regexp_full_match(coalesce(age, ''), '[0-9]+') THEN 'unknown'
                     WHEN CAST(age AS INT) <= 17 THEN '0-17'
                     WHEN CAST(age AS INT) <= 25 THEN '18-25'
                     WHEN CAST(age AS INT) <= 35 THEN '26-35'
                     WHEN CAST(age AS INT) <= 45 THEN '36-45'
                     WHEN CAST(age AS INT) <= 60 THEN '46-60' ELSE '60+' END AS age_band
      FROM r)
SELECT advertisementName, age_band, count(*) AS plays, sum(duration) AS duration,
       sum(exposuresNumber) AS exposuresNumber, CAST(sum(touchNumber) AS BIGINT) AS touchNumber,
       CAST(sum(watchNumber) AS BIGINT) AS watchNumber
FROM b GROUP BY advertisementName, age_band
"""


def screen_idle_gaps(ads: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Per screen and play day: plays, first and last play, longest idle gap.

    The longest gap (seconds between consecutive plays by ``playTime``) is
    found without sorting a whole screen-day in one task: plays are cut into
    ``bucket_seconds`` buckets, gaps inside a bucket come from a window over
    that bucket alone, and gaps between buckets from a window over the
    per-bucket first/last plays (at most one row per bucket).  Plays without
    a ``HH:mm:ss`` play time are left out; copies (same ``seq``) count once.
    """
    clock = F.split(F.col("playTime"), ":")
    secs = (clock.getItem(0).try_cast("int") * 3600 + clock.getItem(1).try_cast("int") * 60
            + clock.getItem(2).try_cast("int"))
    rows = (ads.where(F.col("playTime").rlike(r"^[0-9]{2}:[0-9]{2}:[0-9]{2}$"))
            .select("seq", "deviceNumber", "dateTime", secs.alias("t"))
            .dropDuplicates(["seq"])
            .withColumn("b", F.floor(F.col("t") / bucket_seconds)))
    keys = ["deviceNumber", "dateTime"]
    in_bucket = Window.partitionBy(*keys, "b").orderBy("t")
    inner = (rows.withColumn("gap", F.col("t") - F.lag("t").over(in_bucket))
             .groupBy(*keys, "b")
             .agg(F.count(F.lit(1)).alias("plays"), F.min("t").alias("lo"),
                  F.max("t").alias("hi"), F.max("gap").alias("gap")))
    across = Window.partitionBy(*keys).orderBy("b")
    buckets = inner.withColumn("cross_gap", F.col("lo") - F.lag("hi").over(across))
    out = buckets.groupBy(*keys).agg(
        F.sum("plays").alias("plays"), F.min("lo").alias("_first"), F.max("hi").alias("_last"),
        F.greatest(F.max("gap"), F.max("cross_gap")).alias("longest_gap_seconds"))

    def as_text(c):
        return F.format_string("%02d:%02d:%02d", F.floor(c / 3600), F.floor(c % 3600 / 60),
                               c % 60)
    return out.select(*keys, "plays", as_text(F.col("_first")).alias("first_play"),
                      as_text(F.col("_last")).alias("last_play"),
                      F.col("longest_gap_seconds").cast("bigint").alias("longest_gap_seconds"))


SCREEN_IDLE_GAPS_SQL = """
WITH r AS (SELECT DISTINCT seq, deviceNumber, dateTime, playTime FROM ad_plays
           WHERE regexp_full_match(playTime, '[0-9]{2}:[0-9]{2}:[0-9]{2}')),
t AS (SELECT deviceNumber, dateTime, playTime,
             CAST(substr(playTime, 1, 2) AS INT) * 3600 + CAST(substr(playTime, 4, 2) AS INT) * 60
             + CAST(substr(playTime, 7, 2) AS INT) AS s FROM r),
g AS (SELECT *, s - lag(s) OVER (PARTITION BY deviceNumber, dateTime ORDER BY s) AS gap FROM t)
SELECT deviceNumber, dateTime, count(*) AS plays, min(playTime) AS first_play,
       max(playTime) AS last_play, CAST(max(gap) AS BIGINT) AS longest_gap_seconds
FROM g GROUP BY deviceNumber, dateTime
"""


def ad_play_completion(ads: DataFrame) -> DataFrame:
    """How much of each advertisement's spot viewers watched.

    Plays with both ``duration`` (seconds watched) and ``playDuration``
    (seconds of the spot, positive) count; copies (same ``seq``) count once.
    Per advertisement: plays, watched and spot seconds, their ratio, and the
    plays watched to the end (duration at least the spot's length).
    """
    rows = (ads.select("seq", "advertisementName", "duration", "playDuration")
            .where(F.col("duration").isNotNull() & (F.col("playDuration") > 0))
            .dropDuplicates(["seq"]))
    out = rows.groupBy("advertisementName").agg(
        F.count(F.lit(1)).alias("plays"),
        exact_double_sum("duration").alias("watched_seconds"),
        F.sum(F.col("playDuration").cast("bigint")).alias("spot_seconds"),
        F.count_if(F.col("duration") >= F.col("playDuration")).alias("full_views"))
    return out.select("advertisementName", "plays", "watched_seconds", "spot_seconds",
                      (F.col("watched_seconds") / F.col("spot_seconds")).alias("completion"),
                      "full_views")


AD_PLAY_COMPLETION_SQL = """
WITH r AS (SELECT DISTINCT seq, advertisementName, duration, playDuration FROM ad_plays
           WHERE duration IS NOT NULL AND playDuration > 0)
SELECT advertisementName, count(*) AS plays, sum(duration) AS watched_seconds,
       CAST(sum(playDuration) AS BIGINT) AS spot_seconds,
       sum(duration) / sum(playDuration) AS completion,
       count(*) FILTER (WHERE duration >= playDuration) AS full_views
FROM r GROUP BY advertisementName
"""


def device_health_by_day(ads: DataFrame) -> DataFrame:
    """Per screen and play day, plays that report nothing useful.

    ``plays`` counts plays (copies sharing a ``seq`` once);
    ``no_measures`` those whose four engagement measures are all null;
    ``bad_play_time`` those without an ``HH:mm:ss`` play time;
    ``unknown_viewer`` those whose viewer age is null or not a whole number.
    A screen whose counts climb is likely failing.
    """
    rows = (ads.select("seq", "deviceNumber", "dateTime", "playTime", "age", *AD_MEASURES)
            .dropDuplicates(["seq"]))
    no_measures = F.coalesce(*[F.col(m).cast("double") for m in AD_MEASURES]).isNull()
    good_time = F.coalesce(F.col("playTime").rlike(r"^[0-9]{2}:[0-9]{2}:[0-9]{2}$"), F.lit(False))
    known_age = F.coalesce(F.col("age").rlike(r"^[0-9]+$"), F.lit(False))
    return rows.groupBy("deviceNumber", "dateTime").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_if(no_measures).alias("no_measures"),
        F.count_if(~good_time).alias("bad_play_time"),
        F.count_if(~known_age).alias("unknown_viewer"))


DEVICE_HEALTH_BY_DAY_SQL = """
WITH r AS (SELECT DISTINCT seq, deviceNumber, dateTime, playTime, age, duration,
                  exposuresNumber, touchNumber, watchNumber FROM ad_plays)
SELECT deviceNumber, dateTime, count(*) AS plays,
       count(*) FILTER (WHERE duration IS NULL AND exposuresNumber IS NULL
                        AND touchNumber IS NULL AND watchNumber IS NULL) AS no_measures,
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(playTime,
                        '[0-9]{2}:[0-9]{2}:[0-9]{2}'), false)) AS bad_play_time,
       count(*) FILTER (WHERE NOT coalesce(regexp_full_match(age, '[0-9]+'), false))
         AS unknown_viewer
FROM r GROUP BY deviceNumber, dateTime
"""


def ad_plays_by_hour(ads: DataFrame) -> DataFrame:
    """Plays and engagement per shopping site and hour of play time.

    The hour is the ``HH`` of an ``HH:mm:ss`` play time (plays without one
    are left out); copies sharing a ``seq`` count once.  Per (projectName,
    hour): plays, distinct screens, seconds watched and watch count, to
    schedule spots when sites are busiest.
    """
    rows = (ads.where(F.col("playTime").rlike(r"^[0-9]{2}:[0-9]{2}:[0-9]{2}$"))
            .select("seq", "projectName", F.substring("playTime", 1, 2).alias("hour"),
                    "deviceNumber", "duration", "watchNumber")
            .dropDuplicates(["seq"]))
    return rows.groupBy("projectName", "hour").agg(
        F.count(F.lit(1)).alias("plays"),
        F.count_distinct("deviceNumber").alias("screens"),
        exact_double_sum("duration").alias("duration"),
        F.sum(F.col("watchNumber").cast("bigint")).alias("watchNumber"))


AD_PLAYS_BY_HOUR_SQL = """
WITH r AS (SELECT DISTINCT seq, projectName, substr(playTime, 1, 2) AS hour, deviceNumber,
                  duration, watchNumber
           FROM ad_plays WHERE regexp_full_match(playTime, '[0-9]{2}:[0-9]{2}:[0-9]{2}'))
SELECT projectName, hour, count(*) AS plays, count(DISTINCT deviceNumber) AS screens,
       sum(duration) AS duration, CAST(sum(watchNumber) AS BIGINT) AS watchNumber
FROM r GROUP BY projectName, hour
"""
