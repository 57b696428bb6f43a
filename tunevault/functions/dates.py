"""Partial release dates: validity, padding and formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A stored date is YYYY, YYYY-MM or YYYY-MM-DD in ASCII digits.
VALID_DATE = "^[0-9]{4}(-[0-9]{2}(-[0-9]{2})?)?\\z"


def valid_or_null(col: Column) -> Column:
    """True when the date is null or well-formed."""
    return col.isNull() | col.rlike(VALID_DATE)


def padded_date(col: Column) -> Column:
    """Append ``-01-01`` and cut to ten characters; null unless a real calendar date."""
    text = F.substring(F.concat(col, F.lit("-01-01")), 1, 10)
    parsed = F.try_to_date(text, "yyyy-MM-dd")
    real = text.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$") & (F.date_format(parsed, "yyyy-MM-dd") == text)
    return F.when(real, text)


def format_padded(padded: Column, fmt: str) -> Column:
    """Render a padded ``YYYY-MM-DD`` text with ``%Y``, ``%m``, ``%d`` and literal text."""
    parts: list[Column] = []
    literal = []
    i = 0
    while i < len(fmt):
        ch = fmt[i]
        if ch != "%":
            literal.append(ch)
            i += 1
            continue
        code = fmt[i + 1] if i + 1 < len(fmt) else ""
        if code not in ("Y", "m", "d"):
            raise ValueError(f"unsupported date format code %{code} in {fmt!r}")
        if literal:
            parts.append(F.lit("".join(literal)))
            literal = []
        start, length = {"Y": (1, 4), "m": (6, 2), "d": (9, 2)}[code]
        parts.append(F.substring(padded, start, length))
        i += 2
    if literal:
        parts.append(F.lit("".join(literal)))
    if not parts:
        return F.when(padded.isNotNull(), F.lit(""))
    return F.concat(*parts)
