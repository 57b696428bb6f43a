"""Percent-encoding of paths and query values, and decoding of stored URIs.

``url_encode`` is form encoding (space as ``+``, a small safe set), so each encoder
fixes it up to RFC 3986 style with upper-case hex over the UTF-8 bytes.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

TRACK_PREFIX = "local:track:"
DIRECTORY_PREFIX = "local:directory:"

# Characters url_encode escapes that a path keeps: '~' and '/'.
_PATH_KEEP = {"%7E": "~", "%2F": "/"}
# Characters url_encode escapes that a query value keeps: ~ ! $ ' ( ) , ; : @ / ?
_QUERY_KEEP = {
    "%7E": "~",
    "%21": "!",
    "%24": "$",
    "%27": "'",
    "%28": "(",
    "%29": ")",
    "%2C": ",",
    "%3B": ";",
    "%3A": ":",
    "%40": "@",
    "%2F": "/",
    "%3F": "?",
}


def _fix(encoded: Column, keep: Mapping[str, str]) -> Column:
    out = F.replace(encoded, F.lit("+"), F.lit("%20"))
    for escaped, char in keep.items():
        out = F.replace(out, F.lit(escaped), F.lit(char))
    return out


def encode_path(col: Column) -> Column:
    """Keep ASCII letters, digits, ``_ . - ~ /``; escape every other UTF-8 byte."""
    return F.replace(_fix(F.url_encode(col), _PATH_KEEP), F.lit("*"), F.lit("%2A"))


def encode_query_value(col: Column) -> Column:
    """Keep ASCII letters, digits and ``-._~!$'()*,;:@/?``; escape the rest."""
    return _fix(F.url_encode(col), _QUERY_KEEP)


def track_uri(path: Column) -> Column:
    return F.concat(F.lit(TRACK_PREFIX), encode_path(path))


def file_uri(path: Column, media_root: str) -> Column:
    root = "/" + media_root.strip("/")
    return F.concat(F.lit(f"file://{root}/"), encode_path(path))


def decode_percent(col: Column) -> Column:
    """Percent-decode as UTF-8, keeping ``+`` and any ``%`` not followed by two hex digits.

    Malformed UTF-8 comes back with U+FFFD in it; see :func:`introduced_replacement`.
    """
    protected = F.regexp_replace(F.replace(col, F.lit("+"), F.lit("%2B")), "%(?![0-9A-Fa-f]{2})", "%25")
    return F.try_url_decode(protected)


def introduced_replacement(raw: Column, decoded: Column) -> Column:
    """True when decoding produced U+FFFD that the raw text did not spell out."""
    repl = "�"
    before = F.size(F.split(raw, repl, -1)) + F.size(F.split(F.upper(raw), "%EF%BF%BD", -1)) - 2
    after = F.size(F.split(decoded, repl, -1)) - 1
    return after > before


def directory_uri(facets: Mapping[str, str | Column], **updates: str | Column) -> Column:
    """``local:directory?k=v&...``: keys keep first-seen order, a repeated key takes the new value."""
    merged: dict[str, str | Column] = dict(facets)
    for key, value in updates.items():
        merged[key] = value
    parts: list[Column] = []
    for n, (key, value) in enumerate(merged.items()):
        val = value if isinstance(value, Column) else F.lit(value)
        parts.append(F.lit(("?" if n == 0 else "&") + key + "="))
        parts.append(encode_query_value(val))
    return F.concat(F.lit("local:directory"), *parts)
