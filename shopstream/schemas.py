"""Record layouts of the events the jobs consume.

Field names and order follow the JSON records the cameras, screens and shops
send (camelCase), because the rendered record text and the log schemas depend
on that order.
"""

from __future__ import annotations

# Face sighting fields in record order: (name, Spark SQL type).
FACE_FIELDS: list[tuple[str, str]] = [
    ("ageRange", "string"),
    ("enterTime", "bigint"),
    ("dateTime", "string"),
    ("gender", "string"),
    ("id", "bigint"),
    ("visitorId", "bigint"),
]

# Advertisement monitor fields in record order: (name, Spark SQL type).
AD_FIELDS: list[tuple[str, str]] = [
    ("advertisementName", "string"),
    ("deviceType", "int"),
    ("dateTime", "string"),
    ("sex", "int"),
    ("watchNumber", "int"),
    ("deviceNumber", "string"),
    ("duration", "double"),
    ("touchNumber", "int"),
    ("playDuration", "int"),
    ("advertisementCode", "string"),
    ("screenType", "int"),
    ("playTime", "string"),
    ("projectName", "string"),
    ("exposuresNumber", "double"),
    ("age", "string"),
]

# Order fields in record order.
ORDER_FIELDS: list[tuple[str, str]] = [
    ("user", "bigint"),
    ("product", "string"),
    ("amount", "int"),
]

# Advertisement measures summed by the engagement totals.
AD_MEASURES = ["duration", "exposuresNumber", "touchNumber", "watchNumber"]

# Advertisement grouping key of the engagement totals.
AD_TOTAL_KEYS = ["deviceNumber", "advertisementName", "sex"]

def ddl_of(fields: list[tuple[str, str]]) -> str:
    """The DDL string for ``(name, type)`` pairs, e.g. for stream schemas."""
    return ", ".join(f"`{n}` {t.upper()}" for n, t in fields)


# Line-record layout of landed log files: one row per text line.
LOG_LINE_FIELDS: list[tuple[str, str]] = [
    ("file_name", "string"),
    ("line_no", "bigint"),
    ("line", "string"),
    ("modified_at", "timestamp"),
]

FACE_SIGHTING_FIELDS: list[tuple[str, str]] = (
    [("seq", "bigint"), ("arrived_at", "timestamp")] + FACE_FIELDS)
AD_PLAY_FIELDS: list[tuple[str, str]] = (
    [("seq", "bigint"), ("arrived_at", "timestamp")] + AD_FIELDS)
SHOP_ORDER_FIELDS: list[tuple[str, str]] = [
    ("seq", "bigint"), ("feed", "string"), ("ts", "timestamp"),
    ("user", "bigint"), ("product", "string"), ("amount", "int")]
KEYED_TICK_FIELDS: list[tuple[str, str]] = [
    ("seq", "bigint"), ("instance", "int"), ("ts", "timestamp"),
    ("key", "bigint"), ("value", "bigint")]
