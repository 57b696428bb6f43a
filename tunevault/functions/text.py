"""Case folding, tokenising and LIKE helpers shared by browse and search.

Folding touches ASCII A-Z only, so accented letters keep their code points and sort
after ASCII, exactly as a NOCASE collation does. Tokens are maximal runs of ASCII
letters, ASCII digits and any character at code point 128 or above.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
LOWER = "abcdefghijklmnopqrstuvwxyz"

# A token after ASCII folding (Java regex syntax, code-point aware).
TOKEN_PATTERN = "[a-z0-9\\x{80}-\\x{10FFFF}]+"
_PY_TOKEN = re.compile("[a-z0-9\u0080-\U0010ffff]+")


def ascii_lower(col: Column) -> Column:
    """Lower-case ASCII letters only."""
    return F.translate(col, UPPER, LOWER)


def py_ascii_lower(text: str) -> str:
    return text.translate(str.maketrans(UPPER, LOWER))


def tokens(col: Column) -> Column:
    """The token array of a text column; null text gives an empty array."""
    found = F.regexp_extract_all(ascii_lower(col.cast("string")), F.lit(TOKEN_PATTERN), 0)
    return F.coalesce(found, F.array().cast("array<string>"))


def py_tokens(text: str | None) -> list[str]:
    """Tokens of a query value, by the same rule as :func:`tokens`."""
    if text is None:
        return []
    return _PY_TOKEN.findall(py_ascii_lower(text))


def like_prefix(col: Column, prefix: str) -> Column:
    """``col LIKE prefix || '%'`` with ASCII case ignored; ``%`` and ``_`` stay wildcards.

    A backslash is a plain character, so it is doubled for Spark's default escape.
    """
    pattern = py_ascii_lower(prefix).replace("\\", "\\\\") + "%"
    return ascii_lower(col).like(pattern)
