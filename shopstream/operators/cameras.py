"""What cameras tell about visits: people on site at once, routes, outages and shared visitors."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.time import MILLIS_PER_DAY, MILLIS_PER_HOUR, parse_as_of, utc_day_of_millis
from shopstream.operators.visits import sighting_blocks, visits_of_blocks
from shopstream.session import spread

MINUTE_MS = 60_000
HOURS_PER_WEEK = 168

#: A camera is silent at a tenth of the usual sightings, and out if it misses so many.
SILENT_SHARE = 10
LEAST_MISSED = 20

#: The sketches hold 2 ** 14 visitors each and are exact below that.
SKETCH_BITS = 14


def site_peak_occupancy(sightings: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Most visitors on site at once, and the first moment of it, per site and UTC day.

    ``sightings`` has ``projectName``, ``visitorId`` and ``enterTime``.  A
    visitor stays at a site from the first to the last of sightings at most
    ``gap_minutes`` apart.  Arrivals and departures are added up within each
    minute and then over the day's minutes, so no task sorts a whole day.
    """
    gap_ms = gap_minutes * MINUTE_MS
    who = F.struct("projectName", "visitorId")
    known = sightings.where("projectName is not null and visitorId is not null and enterTime is not null")
    stays = visits_of_blocks(sighting_blocks(known.select(who.alias("visitorId"), "enterTime"), gap_ms), gap_ms)
    first, last = F.unix_millis("visit_start"), F.unix_millis("visit_end")
    touched = F.sequence(F.floor(first / MILLIS_PER_DAY), F.floor(last / MILLIS_PER_DAY))
    daily = stays.select(F.col("visitorId.projectName"), first.alias("first"), last.alias("last"),
                         F.explode(touched).alias("day"))
    midnight = F.col("day") * MILLIS_PER_DAY
    comes = F.struct(F.greatest("first", midnight).alias("at"), F.lit(1).alias("change"))
    goes = F.struct((F.least("last", midnight + MILLIS_PER_DAY - 1) + 1).alias("at"), F.lit(-1).alias("change"))
    changes = (daily.select("projectName", "day", F.inline(F.array(comes, goes)))
               .withColumn("minute", F.floor(F.col("at") / MINUTE_MS)))
    changes = spread(changes, "projectName", "day", "minute")
    # Changes at one moment count together.
    minute = (Window.partitionBy("projectName", "day", "minute").orderBy("at")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    present = F.struct(F.sum("change").over(minute).alias("present"), (-F.col("at")).alias("before"))
    minutes = (changes.withColumn("present", present).groupBy("projectName", "day", "minute")
               .agg(F.sum("change").alias("change"), F.max("present").alias("most")))
    earlier = Window.partitionBy("projectName", "day").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    there = F.coalesce(F.sum("change").over(earlier), F.lit(0))
    peaks = minutes.withColumn("there", there).groupBy("projectName", "day").agg(F.max(
        F.struct((F.col("there") + F.col("most.present")).alias("peak"), F.col("most.before"))).alias("most"))
    return peaks.select("projectName", F.date_from_unix_date(F.col("day").cast("int")).alias("day"),
                        F.col("most.peak").alias("peak"), F.timestamp_millis(-F.col("most.before")).alias("peak_at"))


SITE_PEAK_OCCUPANCY_SQL = """
WITH seen AS (SELECT DISTINCT seq, projectName, visitorId, enterTime AS t
              FROM face_sightings JOIN sighting_cameras USING (seq) JOIN camera_sites USING (cameraId)
              WHERE visitorId IS NOT NULL AND t IS NOT NULL AND projectName IS NOT NULL),
paused AS (SELECT *, CASE WHEN t - lag(t) OVER w <= 1800000 THEN 0 ELSE 1 END AS opens FROM seen
           WINDOW w AS (PARTITION BY projectName, visitorId ORDER BY t, seq)),
numbered AS (SELECT *, sum(opens) OVER (PARTITION BY projectName, visitorId ORDER BY t, seq
                                        ROWS UNBOUNDED PRECEDING) AS stay FROM paused),
stays AS (SELECT projectName, min(t) AS a, max(t) AS b FROM numbered GROUP BY projectName, visitorId, stay),
days AS (SELECT projectName, unnest(range(a // 86400000, b // 86400000 + 1)) AS day, a, b FROM stays),
cut AS (SELECT projectName, day, greatest(a, day * 86400000) AS a, least(b, day * 86400000 + 86399999) AS b FROM days),
counted AS (SELECT x.projectName, x.day, x.a, count(*) AS present
            FROM (SELECT DISTINCT projectName, day, a FROM cut) x
            JOIN cut y ON x.projectName = y.projectName AND x.day = y.day AND x.a BETWEEN y.a AND y.b GROUP BY ALL)
SELECT projectName, DATE '1970-01-01' + CAST(day AS INT) AS day, max(present) AS peak,
       make_timestamp(min_by(a, (-present, a)) * 1000) AS peak_at
FROM counted GROUP BY projectName, day
"""


def camera_sightings(face: DataFrame, cameras: DataFrame, *columns: str) -> DataFrame:
    """Each sighting with a known camera once: ``seq``, ``cameraId`` and ``columns``."""
    return (spread(face.select("seq", *columns), "seq").dropDuplicates(["seq"]).join(cameras, "seq")
            .select("seq", "cameraId", *columns))


def camera_outages(sightings: DataFrame, from_day: dt.date | str, weeks: int = 4) -> DataFrame:
    """Unbroken spans in which a camera saw far less than at the same hours of other weeks.

    ``sightings`` has ``cameraId`` and ``enterTime``.  A camera counts from its
    first hour in the period.  After counting, a camera has one row for each
    hour of the period, however many sightings there are.  Means are compared
    as whole numbers over a common denominator, so no limit is missed by
    rounding.
    """
    start = int(parse_as_of(str(from_day)).timestamp() * 1000)
    end = weeks * HOURS_PER_WEEK
    hour = F.floor((F.col("enterTime") - start) / MILLIS_PER_HOUR)
    seen = (sightings.where("cameraId is not null").select("cameraId", hour.alias("hour"))
            .where((F.col("hour") >= 0) & (F.col("hour") < end))
            .groupBy("cameraId", "hour").agg(F.count("*").alias("sightings")))
    hours = seen.groupBy("cameraId").agg(F.min("hour").alias("first")).select(
        "cameraId", "first", F.explode(F.sequence("first", F.lit(end - 1).cast("bigint"))).alias("hour"))
    same_hour = Window.partitionBy("cameraId", F.col("hour") % HOURS_PER_WEEK)
    filled = (hours.join(seen, ["cameraId", "hour"], "left").fillna(0, ["sightings"])
              .withColumn("others", F.sum("sightings").over(same_hour) - F.col("sightings"))
              .withColumn("weeks", F.count("*").over(same_hour) - 1))
    # Of one camera's hours, some recur in `most` other weeks and some in one less.
    most = F.ceil((end - F.col("first")) / HOURS_PER_WEEK) - 1
    scale = F.greatest(most, F.lit(1)) * F.greatest(most - 1, F.lit(1))
    scaled = F.when(F.col("weeks") > 0, F.col("others") * (scale / F.col("weeks")).cast("bigint")).otherwise(0)
    silent = (filled.withColumn("scale", scale).withColumn("scaled", scaled)
              .where(SILENT_SHARE * F.col("sightings") * F.col("scale") <= F.col("scaled")))
    run = F.col("hour") - F.row_number().over(Window.partitionBy("cameraId").orderBy("hour"))
    spans = silent.withColumn("run", run).groupBy("cameraId", "run", "scale").agg(
        F.min("hour").alias("first"), F.max("hour").alias("last"), F.sum("sightings").alias("sightings"),
        F.sum("scaled").alias("scaled"))
    return spans.where(F.col("scaled") >= LEAST_MISSED * F.col("scale")).select(
        "cameraId", F.timestamp_millis(start + F.col("first") * MILLIS_PER_HOUR).alias("outage_start"),
        F.timestamp_millis(start + (F.col("last") + 1) * MILLIS_PER_HOUR).alias("outage_end"),
        "sightings", (F.col("scaled") / F.col("scale")).alias("expected"))


# Outages from 2026-03-02 over four weeks.
CAMERA_OUTAGES_SQL = """
WITH seen AS (SELECT cameraId, (enterTime - 1772409600000) // 3600000 AS h
              FROM (SELECT DISTINCT seq, enterTime FROM face_sightings) JOIN sighting_cameras USING (seq)
              WHERE enterTime >= 1772409600000 AND enterTime < 1774828800000),
n AS (SELECT cameraId, h, count(*) AS n FROM seen GROUP BY ALL),
hours AS (SELECT cameraId, unnest(range(min(h), 672)) AS h FROM n GROUP BY cameraId),
f AS (SELECT cameraId, h, coalesce(n, 0) AS n FROM hours LEFT JOIN n USING (cameraId, h)),
e AS (SELECT a.cameraId, a.h, any_value(a.n) AS n, coalesce(avg(b.n), 0) AS e
      FROM f a LEFT JOIN f b ON a.cameraId = b.cameraId AND a.h % 168 = b.h % 168 AND a.h != b.h GROUP BY a.cameraId, a.h),
s AS (SELECT *, h - row_number() OVER (PARTITION BY cameraId ORDER BY h) AS run FROM e WHERE n * 10 <= e + 1e-9)
SELECT cameraId, make_timestamp((1772409600000 + min(h) * 3600000) * 1000) AS outage_start,
       make_timestamp((1772409600000 + (max(h) + 1) * 3600000) * 1000) AS outage_end,
       CAST(sum(n) AS BIGINT) AS sightings, sum(e) AS expected
FROM s GROUP BY cameraId, run HAVING sum(e) >= 20 - 1e-9
"""


def visitor_routes(sightings: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """The cameras that each visit passed, in ``route``, each once and in order of its first sighting.

    ``sightings`` has ``seq``, ``cameraId``, ``visitorId`` and ``enterTime``.
    """
    known = sightings.where("visitorId is not null and enterTime is not null")
    # Blocks are shorter than the gap, so a camera seen twice in one needs its first sighting only.
    gap_ms = gap_minutes * MINUTE_MS
    block = F.floor(F.col("enterTime") / gap_ms)
    passed = known.groupBy("visitorId", block.alias("block"), "cameraId").agg(
        F.min(F.struct("enterTime", "seq")).alias("at"), F.max("enterTime").alias("last"))
    blocks = passed.groupBy("visitorId", "block").agg(F.min("at.enterTime").alias("first"), F.max("last").alias("last"))
    in_order = Window.partitionBy("visitorId").orderBy("block")
    opens = F.when(F.col("first") - F.lag("last").over(in_order) <= gap_ms, 0).otherwise(1)
    visits = (blocks.withColumn("opens", opens).withColumn("visit", F.sum("opens").over(in_order))
              .select("visitorId", "block", "visit"))
    firsts = (passed.join(visits, ["visitorId", "block"]).groupBy("visitorId", "visit", "cameraId")
              .agg(F.min("at").alias("at")))
    ordered = F.array_sort(F.collect_list(F.struct("at.enterTime", "at.seq", "cameraId")))
    return firsts.groupBy("visitorId", "visit").agg(ordered.alias("passed")).select(
        F.col("passed.cameraId").alias("route"))


def common_paths(routes: DataFrame, min_visits: int = 10) -> DataFrame:
    """Orders of two or more cameras that at least ``min_visits`` routes hold, whatever lies in between.

    Frequent sequences are mined by prefix projection, which never lists the
    rare ones.
    """
    rows = routes.where(F.size("route") > 1).cache()
    visits, longest = rows.agg(F.count("*"), F.max(F.size("route"))).first()
    if visits < min_visits:
        rows.unpersist()
        return rows.sparkSession.createDataFrame([], "path array<bigint>, visits bigint")
    steps = rows.select(F.transform("route", lambda camera: F.array(camera)).alias("sequence"))
    mined = PrefixSpan(minSupport=(min_visits - 0.5) / visits, maxPatternLength=longest
                       ).findFrequentSequentialPatterns(steps)
    return mined.where(F.size("sequence") > 1).select(F.flatten("sequence").alias("path"), F.col("freq").alias("visits"))


def daily_site_visitors(sightings: DataFrame) -> DataFrame:
    """A sketch of the known visitors per site and UTC day; sketches of several days merge."""
    known = sightings.where("projectName is not null and visitorId is not null and enterTime is not null")
    return known.groupBy("projectName", utc_day_of_millis("enterTime").alias("day")).agg(
        F.theta_sketch_agg("visitorId", SKETCH_BITS).alias("visitors"))


def shared_reach(summaries: DataFrame, sites: DataFrame, from_day: dt.date | str, to_day: dt.date | str) -> DataFrame:
    """Estimated visitors of each two sites, and of both, between two days, from daily summaries alone."""
    asked = summaries.where(F.col("day").between(F.lit(str(from_day)).cast("date"), F.lit(str(to_day)).cast("date")))
    merged = asked.groupBy("projectName").agg(F.theta_union_agg("visitors", SKETCH_BITS).alias("visitors"))
    named = sites.where("projectName is not null").select("projectName").distinct().join(merged, "projectName", "left")
    one, other = (named.select(F.col("projectName").alias(f"site_{side}"), F.col("visitors").alias(f"sketch_{side}"))
                  for side in "ab")

    def estimate(sketch):
        return F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("bigint")

    both = F.theta_intersection("sketch_a", "sketch_b")
    return one.join(other, F.col("site_a") < F.col("site_b")).select(
        "site_a", "site_b", estimate("sketch_a").alias("visitors_a"), estimate("sketch_b").alias("visitors_b"),
        estimate(both).alias("shared"))
