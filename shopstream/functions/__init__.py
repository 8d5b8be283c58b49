"""Column expressions shared by the operators (all JVM-side, no Python UDFs)."""

from shopstream.functions.text import (
    delimited_text,
    has_visible_text,
    hour_of,
    record_line,
    tuple_line,
)
from shopstream.functions.time import (
    epoch_millis_to_timestamp,
    load_time_literal,
    parse_as_of,
    report_day,
    utc_day_of_millis,
)
from shopstream.functions.documents import document_json, text_fields

__all__ = [
    "delimited_text", "has_visible_text", "hour_of", "record_line", "tuple_line",
    "epoch_millis_to_timestamp", "load_time_literal", "parse_as_of", "report_day",
    "utc_day_of_millis", "document_json", "text_fields",
]
