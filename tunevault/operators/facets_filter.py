"""Facet filters shared by browsing and scoped search.

A facet value is either text or a one-column DataFrame of allowed keys (for example
the URIs of every artist with a given name). Text becomes a plain predicate; a key
set becomes a left join against its distinct keys, so it may be any size.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Union

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunevault.functions.text import like_prefix

FacetValue = Union[str, int, DataFrame]

# The stored column each URI or text facet compares with.
FACET_COLUMN = {
    "album": "album",
    "albumartist": "album_artists",
    "artist": "artists",
    "composer": "composers",
    "performer": "performers",
    "genre": "genre",
}
KNOWN_FACETS = (*FACET_COLUMN, "date", "max-age")


def max_age_predicate(last_modified: Column, age_seconds: int, now_seconds: int) -> Column:
    """Modified within ``age_seconds`` of ``now_seconds``; a null time fails."""
    cutoff = (int(now_seconds) - int(age_seconds)) * 1000
    return last_modified >= F.lit(cutoff).cast("bigint")


class FacetFrame:
    """Collects the joins that key-set facets need and the predicates over the result."""

    def __init__(self, df: DataFrame):
        self.df = df
        self._n = 0

    def _flag(self, column: str, keys: DataFrame) -> Column:
        self._n += 1
        key, flag = f"__facet_key{self._n}", f"__facet_hit{self._n}"
        distinct = keys.select(F.col(keys.columns[0]).alias(key)).distinct().withColumn(flag, F.lit(True))
        self.df = self.df.join(distinct, self.df[column] == distinct[key], "left").drop(key)
        return F.coalesce(F.col(flag), F.lit(False))

    def equals(self, column: str, value: FacetValue) -> Column:
        if isinstance(value, DataFrame):
            return self._flag(column, value)
        return F.col(column) == F.lit(value)

    def facet(self, key: str, value: FacetValue, artist_either: bool, now: int | None) -> Column | None:
        """Predicate for one facet; ``None`` for an unknown key."""
        if key == "date":
            return like_prefix(F.col("date"), str(value))
        if key == "max-age":
            if now is None:
                raise ValueError("a max-age filter needs now")
            return max_age_predicate(F.col("last_modified"), int(value), now)
        if key == "artist" and artist_either:
            return self.equals("artists", value) | self.equals("album_artists", value)
        column = FACET_COLUMN.get(key)
        if column is None:
            return None
        return self.equals(column, value)

    def group(self, facets: Mapping[str, FacetValue], artist_either: bool = False, now: int | None = None) -> Column | None:
        """AND of the known facets of one group; ``None`` when none is known."""
        preds = [p for k, v in facets.items() if (p := self.facet(k, v, artist_either, now)) is not None]
        if not preds:
            return None
        out = preds[0]
        for p in preds[1:]:
            out = out & p
        return out

    def any_group(self, groups: Sequence[Mapping[str, FacetValue]], artist_either: bool = True, now: int | None = None) -> Column:
        """OR of the groups; empty or all-unknown groups are dropped; none left means no restriction."""
        preds = [p for g in groups if (p := self.group(g, artist_either, now)) is not None]
        if not preds:
            return F.lit(True)
        out = preds[0]
        for p in preds[1:]:
            out = out | p
        return out
