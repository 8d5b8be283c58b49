"""Search documents: every field rendered as text, nulls kept as JSON null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_fields(fields: dict[str, Column | str]) -> list[Column]:
    """Columns cast to text and aliased to their document field names.

    Integers become decimal text; a null stays null (JSON null in the
    document), never the word ``null``.
    """
    out = []
    for name, col in fields.items():
        c = F.col(col) if isinstance(col, str) else col
        out.append(c.cast("string").alias(name))
    return out


def document_json(*names: str) -> Column:
    """The JSON object of the named columns, writing nulls explicitly."""
    return F.to_json(F.struct(*[F.col(n) for n in names]),
                     {"ignoreNullFields": "false"})
