"""Tumbling and sliding time windows.

Windows are epoch-aligned and half-open ``[start, end)``; results carry the
bounds as flat ``window_start``/``window_end`` columns.  The same functions
serve batch and streaming input (a stream adds a watermark upstream when it
wants windows to close and state to be freed).

Scale notes: each aggregate is partial-aggregated per map task before the
shuffle on (window, key), so a hot product, badge or key costs one row per
task and window.  Batch sliding sums first add up each key's slide-long
panes and then spread the pane totals over the size / slide windows covering
them (5 for 2.5 s every 0.5 s); streams, which allow one aggregation, expand
each row into its windows inside the same codegen stage instead.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopstream.functions.time import epoch_millis_to_timestamp


def _bounds() -> list[Column]:
    return [F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end")]


def tumbling_product_max(orders: DataFrame, size: str = "5 minutes",
                         time_col: str = "ts", order_by: str = "seq") -> DataFrame:
    """Largest amount per window and product, with the first order's user.

    ``user`` belongs to the group's smallest-``order_by`` order, not to the
    largest order; it is null when that order's user is null.
    """
    out = orders.groupBy(F.window(time_col, size), "product").agg(
        F.min_by("user", F.col(order_by)).alias("user"),
        F.max("amount").alias("amount"))
    return out.select(*_bounds(), "product", "user", "amount")


TUMBLING_PRODUCT_MAX_SQL = """
SELECT make_timestamp(epoch_us(ts) // 300000000 * 300000000) AS window_start,
       make_timestamp(epoch_us(ts) // 300000000 * 300000000 + 300000000) AS window_end,
       product, arg_min_null(user, seq) AS user, max(amount) AS amount
FROM shop_orders GROUP BY 1, 2, 3
"""


def window_face_id_sum(face: DataFrame, size: str = "5 minutes",
                       time_col: str = "arrived_at", order_by: str = "seq",
                       keys: tuple[str, ...] = ()) -> DataFrame:
    """Sum of sighting ids per arrival window, across all keys by default.

    ``ageRange`` and ``gender`` come together from the window's last record
    (largest ``order_by``).  Pass ``keys=("ageRange", "gender")`` for one row
    per window and key instead.
    """
    rows = face.where(F.col("id").isNotNull())
    out = rows.groupBy(F.window(time_col, size), *keys).agg(
        F.max_by(F.struct("ageRange", "gender"), F.col(order_by)).alias("_last"),
        F.sum("id").alias("id"))
    return out.select(*_bounds(), F.col("_last.ageRange").alias("ageRange"),
                      F.col("_last.gender").alias("gender"), "id")


WINDOW_FACE_ID_SUM_SQL = """
SELECT make_timestamp(epoch_us(arrived_at) // 300000000 * 300000000) AS window_start,
       make_timestamp(epoch_us(arrived_at) // 300000000 * 300000000 + 300000000) AS window_end,
       arg_max_null(ageRange, seq) AS ageRange, arg_max_null(gender, seq) AS gender,
       CAST(sum(id) AS BIGINT) AS id
FROM face_sightings WHERE id IS NOT NULL GROUP BY 1, 2
"""


def window_face_id_sum_by_age_gender(face: DataFrame, size: str = "5 minutes",
                                     time_col: str = "arrived_at") -> DataFrame:
    """Sum and count of sighting ids per arrival window, age range and gender."""
    rows = face.where(F.col("id").isNotNull())
    out = rows.groupBy(F.window(time_col, size), "ageRange", "gender").agg(
        F.sum("id").alias("id"), F.count(F.lit(1)).alias("sightings"))
    return out.select(*_bounds(), "ageRange", "gender", "id", "sightings")


WINDOW_FACE_ID_SUM_BY_AGE_GENDER_SQL = """
SELECT make_timestamp(epoch_us(arrived_at) // 300000000 * 300000000) AS window_start,
       make_timestamp(epoch_us(arrived_at) // 300000000 * 300000000 + 300000000) AS window_end,
       ageRange, gender, CAST(sum(id) AS BIGINT) AS id, count(*) AS sightings
FROM face_sightings WHERE id IS NOT NULL GROUP BY 1, 2, 3, 4
"""


def with_sighting_time(face: DataFrame, name: str = "sighted_at") -> DataFrame:
    """Add ``enterTime`` as a TIMESTAMP column, for event-time windows."""
    return face.withColumn(name, epoch_millis_to_timestamp("enterTime"))


def tumbling_visits_by_age(face: DataFrame, size: str = "5 minutes") -> DataFrame:
    """Visits and identified visits per event-time window of ``enterTime``."""
    rows = face.where(F.col("enterTime").isNotNull())
    if "sighted_at" not in rows.columns:
        rows = with_sighting_time(rows)
    out = rows.groupBy(F.window("sighted_at", size), "ageRange").agg(
        F.count(F.lit(1)).alias("visits"), F.count("id").alias("identified"))
    return out.select(*_bounds(), "ageRange", "visits", "identified")


TUMBLING_VISITS_BY_AGE_SQL = """
SELECT make_timestamp(enterTime // 300000 * 300000 * 1000) AS window_start,
       make_timestamp((enterTime // 300000 * 300000 + 300000) * 1000) AS window_end,
       ageRange, count(*) AS visits, count(id) AS identified
FROM face_sightings WHERE enterTime IS NOT NULL GROUP BY 1, 2, 3
"""


def _duration_micros(text: str) -> int:
    number, unit = text.split()
    scale = {"microsecond": 1, "millisecond": 1_000, "second": 1_000_000,
             "minute": 60_000_000, "hour": 3_600_000_000, "day": 86_400_000_000,
             "week": 604_800_000_000}[unit.lower().rstrip("s")]
    return int(float(number) * scale)


def sliding_key_sum(ticks: DataFrame, size: str = "2500 milliseconds",
                    slide: str = "500 milliseconds", time_col: str = "ts",
                    key: Column | str = "key", with_rows: bool = False,
                    method: str = "auto") -> DataFrame:
    """Per-key sums over sliding windows; each row lands in size/slide windows.

    ``key`` may be any grouping column or expression.  ``with_rows`` adds the
    row count per window and key (the whole-window form of the same result).

    Two plans give the same rows:

    * ``"panes"`` (batch, when size is a multiple of slide): sum per key and
      slide-long pane first, then spread each pane total over the size/slide
      windows covering it.  Dense feeds, where a key has many rows per pane,
      shrink by orders of magnitude before the expansion;
    * ``"window"``: ``F.window`` expands every row into its windows before the
      partial aggregate.  Streams use it (a stream allows one aggregation).

    ``"auto"`` picks panes for batch input and the window form for streams.
    """
    key_col = (F.col(key) if isinstance(key, str) else key).alias("key")
    size_us, slide_us = _duration_micros(size), _duration_micros(slide)
    if method == "auto":
        method = "window" if ticks.isStreaming or size_us % slide_us else "panes"
    if method == "panes":
        per_pane = size_us // slide_us
        pane = F.floor(F.unix_micros(time_col) / slide_us).alias("pane")
        aggs = [F.sum("value").alias("value")]
        if with_rows:
            aggs.append(F.count(F.lit(1)).alias("rows"))
        panes = ticks.groupBy(key_col, pane).agg(*aggs)
        spread = panes.select(
            "key", F.explode(F.sequence(F.col("pane") - (per_pane - 1), F.col("pane"))).alias("w"),
            "value", *(["rows"] if with_rows else []))
        totals = [F.sum("value").alias("value")]
        if with_rows:
            totals.append(F.sum("rows").alias("rows"))
        out = spread.groupBy("key", "w").agg(*totals)
        return out.select(F.timestamp_micros(F.col("w") * slide_us).alias("window_start"),
                          F.timestamp_micros(F.col("w") * slide_us + size_us).alias("window_end"),
                          "key", "value", *(["rows"] if with_rows else []))
    aggs = [F.sum("value").alias("value")]
    if with_rows:
        aggs.append(F.count(F.lit(1)).alias("rows"))
    out = ticks.groupBy(F.window(time_col, size, slide), key_col).agg(*aggs)
    return out.select(*_bounds(), "key", "value", *(["rows"] if with_rows else []))


#: Ticks whose arrival one task puts in order.
ARRIVAL_BLOCK = 1 << 20


def with_clock(ticks: DataFrame, before: dt.datetime | None = None) -> DataFrame:
    """Add ``clock``: the latest ``ts`` of all ticks with a smaller ``seq``, and of ``before``.

    Ticks are put in order within blocks of ``seq``; the latest time of each
    block, a small table, carries on from block to block.
    """
    ticks = ticks.withColumn("_block", F.floor(F.col("seq") / ARRIVAL_BLOCK))
    earlier = (Window.unboundedPreceding, -1)
    blocks = ticks.groupBy("_block").agg(F.max("ts").alias("_latest")).select(
        "_block", F.max("_latest").over(Window.orderBy("_block").rowsBetween(*earlier)).alias("_before"))
    inside = F.max("ts").over(Window.partitionBy("_block").orderBy("seq").rowsBetween(*earlier))
    return (ticks.withColumn("_inside", inside).join(blocks, "_block")
            .withColumn("clock", F.greatest("_inside", "_before", F.lit(before).cast("timestamp")))
            .drop("_block", "_inside", "_before"))


def on_time_and_late_sums(ticks: DataFrame, delay_ms: int, size_ms: int = 2500, slide_ms: int = 500) -> DataFrame:
    """Per sliding window and key, the sums of ticks on time and of late ones, and the number of late ones.

    A tick is late for the windows that ended at least ``delay_ms`` before its
    ``clock``: the first few of those it falls in.  So ticks are added up by
    key, pane and number of windows missed before they spread over windows.
    """
    per_pane = size_ms // slide_ms
    pane = F.floor(F.unix_micros("ts") / (1000 * slide_ms))
    ended = F.floor((F.unix_micros("clock") - 1000 * (delay_ms + size_ms)) / (1000 * slide_ms))
    missed = F.greatest(F.lit(0), F.least(F.lit(per_pane), F.coalesce(ended - pane + per_pane, F.lit(0))))
    panes = ticks.groupBy("key", pane.alias("pane"), missed.alias("missed")).agg(
        F.sum("value").alias("value"), F.count("*").alias("ticks"))
    at = F.sequence(F.lit(0), F.lit(per_pane - 1))
    spread = panes.select("key", "pane", "missed", "value", "ticks", F.explode(at).alias("at"))
    late = F.col("at") < F.col("missed")
    start = (F.col("pane") - per_pane + 1 + F.col("at")) * slide_ms
    return (spread.groupBy(start.alias("start"), "key").agg(
        F.sum(F.when(late, 0).otherwise(F.col("value"))).alias("on_time"),
        F.sum(F.when(late, F.col("value")).otherwise(0)).alias("late"),
        F.sum(F.when(late, F.col("ticks")).otherwise(0)).alias("late_ticks"))
        .select(F.timestamp_millis("start").alias("window_start"),
                F.timestamp_millis(F.col("start") + size_ms).alias("window_end"),
                "key", "on_time", "late", "late_ticks"))


# Sums of windows that ticks reached over five seconds after their end.
LATE_TICK_CORRECTIONS_SQL = """
WITH t AS (SELECT *, max(epoch_us(ts)) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS clock
           FROM keyed_ticks),
w AS (SELECT (epoch_us(ts) // 500000 - i) * 500000 AS s, key, value, clock FROM t CROSS JOIN range(5) r(i)),
l AS (SELECT *, coalesce(clock >= s + 7500000, false) AS late FROM w)
SELECT make_timestamp(s) AS window_start, make_timestamp(s + 2500000) AS window_end, key,
       CAST(coalesce(sum(value) FILTER (WHERE NOT late), 0) AS BIGINT) AS on_time,
       CAST(sum(value) FILTER (WHERE late) AS BIGINT) AS late, CAST(sum(value) AS BIGINT) AS value
FROM l GROUP BY s, key HAVING bool_or(late)
"""

SLIDING_KEY_SUM_SQL = """
WITH p AS (SELECT epoch_us(ts) // 500000 AS pane, key, value FROM keyed_ticks)
SELECT make_timestamp((pane - i) * 500000) AS window_start,
       make_timestamp((pane - i) * 500000 + 2500000) AS window_end,
       key, CAST(sum(value) AS BIGINT) AS value
FROM p CROSS JOIN range(5) r(i) GROUP BY 1, 2, 3
"""

SLIDING_KEY_SUM_WHOLE_WINDOW_SQL = """
WITH p AS (SELECT epoch_us(ts) // 500000 AS pane, key, value FROM keyed_ticks)
SELECT make_timestamp((pane - i) * 500000) AS window_start,
       make_timestamp((pane - i) * 500000 + 2500000) AS window_end,
       key, CAST(sum(value) AS BIGINT) AS value, count(*) AS rows
FROM p CROSS JOIN range(5) r(i) GROUP BY 1, 2, 3
"""
