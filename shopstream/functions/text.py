"""Text expressions: record lines, delimited text, hours and blank checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex: one character outside the Unicode White_Space property
# (space, tab, U+3000 ideographic space, no-break spaces and the like).
_VISIBLE_CHAR = r"[^\p{IsWhite_Space}]"


def _as_text(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string"), F.lit("null"))


def has_visible_text(col: Column | str) -> Column:
    """True when the value holds at least one non-white-space character.

    Null, empty and white-space-only values (including tabs and U+3000) give
    false.  ``trim`` is not enough: it only strips ASCII spaces.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(_VISIBLE_CHAR), F.lit(False))


def hour_of(col: Column | str) -> Column:
    """Characters 9-10 (1-based) of a ``yyyyMMddHH...`` time text.

    Null when the text is null or shorter than ten characters; the characters
    are returned whatever they are, so ``2026-03-02 10:11:12`` gives ``02``.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.when(F.length(c) >= 10, F.substring(c, 9, 2))


def plain_double_text(col: Column | str) -> Column:
    """A DOUBLE as the shortest decimal that reads back to it, never in
    scientific notation, with at least one digit after the point.

    Spark's string cast already gives the shortest digits, but switches to
    ``1.0E7`` / ``5.0E-4`` outside [0.001, 10^7); those are rewritten by
    moving the point.  ``NaN`` and ``Infinity`` stay as they are.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = c.cast("string")
    pattern = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$"
    sign = F.regexp_extract(text, pattern, 1)
    digits = F.concat(F.regexp_extract(text, pattern, 2), F.regexp_extract(text, pattern, 3))
    digits = F.regexp_replace(digits, "0+$", "")
    digits = F.when(digits == "", F.lit("0")).otherwise(digits)
    exp = F.regexp_extract(text, pattern, 4).cast("int")
    width = exp + 1
    big_int = F.when(F.length(digits) <= width, F.rpad(digits, width, F.lit("0"))) \
        .otherwise(F.substr(digits, F.lit(1), width))
    big_frac = F.when(F.length(digits) <= width, F.lit("0")) \
        .otherwise(F.substr(digits, width + 1))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    plain = F.when(exp >= 0, F.concat(big_int, F.lit("."), big_frac)).otherwise(small)
    rewritten = F.concat(sign, plain)
    return F.when(text.contains("E"), rewritten).otherwise(text)


def record_line(type_name: str, fields: Sequence[tuple[str, bool]],
                source: dict[str, Column] | None = None,
                doubles: Sequence[str] = ()) -> Column:
    """Render ``Type{a='x', b=1}`` record text from columns.

    ``fields`` lists ``(column, quoted)`` in output order; quoted fields are
    wrapped in single quotes without escaping.  Nulls print as ``null``, also
    between the quotes.  Integers print in plain decimal; the columns named
    in ``doubles`` print as the shortest plain decimal that reads back to the
    value, with at least one digit after the point (``6.0``, ``16.86``).
    """
    source = source or {}
    parts: list[Column] = [F.lit(type_name + "{")]
    for i, (name, quoted) in enumerate(fields):
        sep = "" if i == 0 else ", "
        col = source.get(name, F.col(name))
        value = (F.coalesce(plain_double_text(col), F.lit("null")) if name in doubles
                 else _as_text(col))
        if quoted:
            parts += [F.lit(f"{sep}{name}='"), value, F.lit("'")]
        else:
            parts += [F.lit(f"{sep}{name}="), value]
    parts.append(F.lit("}"))
    return F.concat(*parts)


def tuple_line(*cols: Column | str) -> Column:
    """Render ``(a,b,...)`` tuple text, nulls as ``null``."""
    parts: list[Column] = [F.lit("(")]
    for i, c in enumerate(cols):
        if i:
            parts.append(F.lit(","))
        parts.append(_as_text(c))
    parts.append(F.lit(")"))
    return F.concat(*parts)


def delimited_text(cols: Sequence[Column | str], sep: str = " | ") -> Column:
    """Join values as text with ``sep``; a null becomes the word ``null``.

    Plain ``concat_ws`` would silently drop null values instead.
    """
    return F.concat_ws(sep, *[_as_text(c) for c in cols])


def stripped(col: Column | str) -> Column:
    """The text without Unicode white space at either end."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, r"^\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")
