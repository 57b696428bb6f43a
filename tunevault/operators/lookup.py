"""Lookups by key: tracks, albums, artists, existence and the stored-row count.

Keys arrive as a DataFrame so a whole batch is answered by one join instead of one
query per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunevault.catalog import Catalog
from tunevault.operators.views import attach, nest_tracks, valid_track


def count_tracks(catalog: Catalog) -> DataFrame:
    """Stored track rows, invalid ones included."""
    return catalog.track.agg(F.count(F.lit(1)).alias("tracks"))


def lookup_tracks(catalog: Catalog, keys: DataFrame) -> DataFrame:
    """Nested records of the valid tracks whose uri is one of ``keys`` (column ``uri``)."""
    wanted = keys.select("uri").distinct()
    track = catalog.track.join(wanted, "uri", "left_semi")
    return nest_tracks(catalog, only_valid=True, track=track)


def _valid_with_album_artist(catalog: Catalog) -> DataFrame:
    base = catalog.track.select("uri", "album", "artists", "date")
    joined = attach(base, catalog, album_columns=["date", "artists", "uri"])
    return joined.filter(valid_track(F.col("date"), F.col("album_date")))


def album_tracks(catalog: Catalog) -> DataFrame:
    """(album_uri, uri) for every valid track with an album."""
    base = catalog.track.select("uri", "album", "date")
    joined = attach(base, catalog, album_columns=["date"])
    valid = joined.filter(valid_track(F.col("date"), F.col("album_date")) & F.col("album").isNotNull())
    return valid.select(F.col("album").alias("album_uri"), "uri")


def artist_tracks(catalog: Catalog) -> DataFrame:
    """(artist_uri, uri) where the artist is the track artist or the album artist."""
    valid = _valid_with_album_artist(catalog)
    who = F.array_distinct(F.array_compact(F.array(F.col("artists"), F.col("album_artists"))))
    return valid.select(F.explode(who).alias("artist_uri"), "uri")


def track_exists(catalog: Catalog, keys: DataFrame) -> DataFrame:
    """One row per distinct key with whether any stored track (valid or not) has it."""
    wanted = keys.select("uri")
    # The keys filter the catalog first, so only tracks that were asked for are shuffled.
    stored = catalog.track.select("uri").join(wanted, "uri", "left_semi").distinct().withColumn("__hit", F.lit(True))
    joined = wanted.distinct().join(stored, "uri", "left")
    return joined.select("uri", F.coalesce(F.col("__hit"), F.lit(False)).alias("exists"))
