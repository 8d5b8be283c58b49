"""Rendering results as record text lines and search documents."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.functions.documents import document_json, text_fields
from shopstream.functions.text import delimited_text, record_line, tuple_line
from shopstream.functions.time import report_day
from shopstream.schemas import AD_FIELDS, FACE_FIELDS

# (field, quoted?) in record order: text fields print inside single quotes.
FACE_LINE_FIELDS = [(n, t == "string") for n, t in FACE_FIELDS]
AD_LINE_FIELDS = [(n, t == "string") for n, t in AD_FIELDS]


# Advertisement fields holding doubles, printed in plain decimal notation.
AD_DOUBLE_FIELDS = [n for n, t in AD_FIELDS if t == "double"]


def face_line():
    return record_line("FaceData", FACE_LINE_FIELDS)


def ad_line():
    return record_line("AdvertisementMonitorData", AD_LINE_FIELDS, doubles=AD_DOUBLE_FIELDS)


def face_record_lines(face: DataFrame) -> DataFrame:
    return face.select("seq", face_line().alias("line"))


def ad_record_lines(ads: DataFrame) -> DataFrame:
    return ads.select("seq", ad_line().alias("line"))


def age_total_lines(totals: DataFrame) -> DataFrame:
    """``FaceDataDTO{ageRange='A', total=T}`` per unique-visitor total."""
    line = record_line("FaceDataDTO", [("ageRange", True), ("total", False)])
    return totals.select("ageRange", "total", line.alias("line"))


def count_tuple_lines(counts: DataFrame, key: str, count: str) -> DataFrame:
    """``(key,count)`` tuple text per row."""
    return counts.select(key, count, tuple_line(key, count).alias("line"))


def order_documents(orders: DataFrame) -> DataFrame:
    """Single-field documents ``{"data": "user | product | amount"}``."""
    data = delimited_text(["user", "product", "amount"])
    return (orders.select("seq", data.alias("data"))
            .select("seq", "data", document_json("data").alias("doc")))


def product_window_documents(maxima: DataFrame) -> DataFrame:
    """Per-field text documents of windowed product maxima (nulls stay null)."""
    return maxima.select("window_start", "window_end",
                         *text_fields({"user": "user", "product": "product", "amount": "amount"}))


def face_window_documents(sums: DataFrame, prefix: str,
                          as_of: dt.datetime | str | None,
                          day_pattern: str = "yyyy-MM-dd") -> DataFrame:
    """Per-field documents of window id sums, routed to ``prefix + day``.

    The index day is fixed from ``as_of`` for the whole run; it does not
    follow the window's own day.
    """
    index = F.lit(prefix + report_day(as_of, 0, day_pattern))
    return sums.select(index.alias("index"), "window_start", "window_end",
                       *text_fields({"ageRange": "ageRange", "gender": "gender", "id": "id"}))


def _sql_text(col: str) -> str:
    return f"coalesce(CAST({col} AS VARCHAR), 'null')"


def sql_record(type_name: str, fields: list[tuple[str, bool]]) -> str:
    """DuckDB SQL rendering the same record text as :func:`record_line`."""
    parts = []
    for i, (name, quoted) in enumerate(fields):
        sep = "" if i == 0 else ", "
        value = _sql_text(name)
        parts.append(f"'{sep}{name}=''' || {value} || ''''" if quoted
                     else f"'{sep}{name}=' || {value}")
    return f"'{type_name}{{' || " + " || ".join(parts) + " || '}'"


FACE_RECORD_LINES_SQL = (
    f"SELECT seq, {sql_record('FaceData', FACE_LINE_FIELDS)} AS line FROM face_sightings")

AD_RECORD_LINES_SQL = (
    f"SELECT seq, {sql_record('AdvertisementMonitorData', AD_LINE_FIELDS)} AS line "
    "FROM ad_plays")

AGE_TOTAL_LINES_SQL = """
SELECT ageRange, total,
       'FaceDataDTO{ageRange=''' || coalesce(ageRange, 'null') || ''', total=' || total || '}'
         AS line
FROM (SELECT ageRange, count(DISTINCT visitorId) AS total FROM face_sightings GROUP BY ageRange)
"""

ORDER_DOCUMENTS_SQL = """
WITH u AS (SELECT * FROM shop_orders WHERE (feed = 'A' AND amount > 2) OR (feed = 'B' AND amount < 2)),
d AS (SELECT seq, coalesce(CAST(user AS VARCHAR), 'null') || ' | ' || coalesce(product, 'null')
                  || ' | ' || CAST(amount AS VARCHAR) AS data FROM u)
SELECT seq, data, CAST(json_object('data', data) AS VARCHAR) AS doc FROM d
"""

PRODUCT_WINDOW_DOCUMENTS_SQL = """
SELECT make_timestamp(epoch_us(ts) // 300000000 * 300000000) AS window_start,
       make_timestamp(epoch_us(ts) // 300000000 * 300000000 + 300000000) AS window_end,
       CAST(arg_min_null(user, seq) AS VARCHAR) AS user, product,
       CAST(max(amount) AS VARCHAR) AS amount
FROM shop_orders GROUP BY 1, 2, product
"""

# Documents as held by an index: one per order id (seq) of the merged orders.
ORDER_INDEX_DOCUMENTS_SQL = """
SELECT DISTINCT CAST(seq AS VARCHAR) AS doc_id,
       coalesce(CAST(user AS VARCHAR), 'null') || ' | ' || coalesce(product, 'null')
         || ' | ' || CAST(amount AS VARCHAR) AS data
FROM shop_orders WHERE (feed = 'A' AND amount > 2) OR (feed = 'B' AND amount < 2)
"""

# Window id sums as documents of today's face index.
FACE_WINDOW_DOCUMENTS_SQL = """
SELECT 'face-' || strftime(current_date, '%Y-%m-%d') AS index,
       make_timestamp(epoch_us(arrived_at) // 300000000 * 300000000) AS window_start,
       make_timestamp(epoch_us(arrived_at) // 300000000 * 300000000 + 300000000) AS window_end,
       arg_max_null(ageRange, seq) AS ageRange, arg_max_null(gender, seq) AS gender,
       CAST(sum(id) AS VARCHAR) AS id
FROM face_sightings WHERE id IS NOT NULL GROUP BY 2, 3
"""

# Sliding key sums as documents of today's tick index.
SLIDING_SUM_DOCUMENTS_SQL = """
WITH p AS (SELECT epoch_us(ts) // 500000 AS pane, key, value FROM keyed_ticks)
SELECT 'ticks-' || strftime(current_date, '%Y%m%d') AS index,
       make_timestamp((pane - i) * 500000) AS window_start,
       make_timestamp((pane - i) * 500000 + 2500000) AS window_end,
       CAST(key AS VARCHAR) AS key, CAST(sum(value) AS VARCHAR) AS value
FROM p CROSS JOIN range(5) r(i) GROUP BY 2, 3, key
"""
