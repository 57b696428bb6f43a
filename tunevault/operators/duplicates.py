"""Tracks and artists that a collection seems to hold more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunevault.catalog import Catalog
from tunevault.functions.text import ascii_lower, tokens


def duplicate_tracks(catalog: Catalog) -> DataFrame:
    """Groups of tracks whose titles and artist names have the same tokens: (title, artist, copies, uris).

    Letter case of ASCII letters, punctuation and spacing don't matter, accents do. Tracks without an
    artist row, a title token or an artist token are left out; invalid tracks count.
    """
    written = lambda name: F.array_join(tokens(F.col(name)), " ")
    artist = catalog.artist.select(F.col("uri").alias("artists"), written("name").alias("artist"))
    named = catalog.track.select("uri", "artists", written("name").alias("title")).join(artist, "artists")
    keyed = named.filter((F.col("title") != "") & (F.col("artist") != ""))
    groups = keyed.groupBy("title", "artist").agg(F.count(F.lit(1)).alias("copies"), F.sort_array(F.collect_list("uri")).alias("uris"))
    return groups.filter(F.col("copies") > 1)


def artist_groups(artist: DataFrame) -> DataFrame:
    """One row per artist after merging: (uri, name, sortname, musicbrainz_id, merged).

    Rows with the same musicbrainz_id are one artist. A row without one joins the artist that bears
    its name, in any ASCII case, if only one id does; else the rows of that name without an id are an
    artist. The row with the smallest uri gives the name; ``merged`` lists all uris in order.
    """
    named = artist.withColumn("folded", ascii_lower(F.col("name")))
    ids = named.groupBy("folded").agg(F.min("musicbrainz_id").alias("low"), F.max("musicbrainz_id").alias("high"))
    ids = ids.select(F.col("folded").alias("known"), F.when(F.col("low") == F.col("high"), F.col("low")).alias("only_id"))
    keyed = named.join(ids, F.col("folded").eqNullSafe(F.col("known")), "left").withColumn("id", F.coalesce("musicbrainz_id", "only_id"))
    rows = F.sort_array(F.collect_list(F.struct("uri", "name", "sortname", "musicbrainz_id")))
    groups = keyed.groupBy("id", F.when(F.col("id").isNull(), F.col("folded")).alias("of_name")).agg(rows.alias("rows"))
    first = lambda field: F.get(F.array_compact(F.col(f"rows.{field}")), F.lit(0)).alias(field)
    return groups.select(
        F.col("rows")[0]["uri"].alias("uri"), F.col("rows")[0]["name"].alias("name"), first("sortname"), first("musicbrainz_id"),
        F.array_distinct("rows.uri").alias("merged"),
    )


def merge_artists(catalog: Catalog, groups: DataFrame) -> Catalog:
    """The catalog with one artist row per group, and tracks and albums that name only those."""
    pairs = groups.select(F.col("uri").alias("kept"), F.explode("merged").alias("gone"))
    pairs = pairs.filter(F.col("kept") != F.col("gone"))

    def renamed(rows: DataFrame, column: str) -> DataFrame:
        columns = [F.coalesce("kept", column).alias(column) if c == column else F.col(c) for c in rows.columns]
        return rows.join(pairs, F.col(column) == F.col("gone"), "left").select(*columns)

    track = catalog.track
    for role in ("artists", "composers", "performers"):
        track = renamed(track, role)
    return Catalog(artist=groups.select(*catalog.artist.columns), album=renamed(catalog.album, "artists"), track=track)


def artist_uses(catalog: Catalog, groups: DataFrame) -> DataFrame:
    """``groups`` with the numbers of tracks and albums of a merged catalog that name each artist."""
    roles = F.array_distinct(F.array_compact(F.array("artists", "composers", "performers")))
    tracks = catalog.track.select(F.explode(roles).alias("uri")).groupBy("uri").agg(F.count(F.lit(1)).alias("tracks"))
    albums = catalog.album.groupBy(F.col("artists").alias("uri")).agg(F.count(F.lit(1)).alias("albums"))
    return groups.join(tracks, "uri", "left").join(albums, "uri", "left").fillna(0, ["tracks", "albums"])
