"""Browsing: track, album and artist references under facet filters, grouped
listings, the listing orders, discographies and drill-down directory references.

Album browsing lets a different track meet each filter; grouped browsing needs one
track to meet them all. The two are deliberately separate operators.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunevault.catalog import Catalog
from tunevault.functions.ordering import with_group_position, with_position
from tunevault.functions.text import ascii_lower
from tunevault.functions.uris import directory_uri
from tunevault.operators.facets_filter import FacetFrame, FacetValue
from tunevault.operators.views import attach

DEFAULT_ROLES = ("artist", "albumartist")
ALL_ROLES = ("artist", "albumartist", "composer", "performer")


def name_order(name: str = "name") -> list[Column]:
    """Name with ASCII folded, then uri: the default listing order."""
    return [ascii_lower(F.col(name)), F.col("uri")]


def _tracks_with_album_artist(catalog: Catalog, needs_album_artist: bool) -> DataFrame:
    cols = ["uri", "name", "album", "artists", "composers", "performers", "genre", "date", "last_modified"]
    track = catalog.track.select(*cols)
    if needs_album_artist:
        return attach(track, catalog, album_columns=["artists"])
    return track.withColumn("album_artists", F.lit(None).cast("string"))


def filtered_tracks(catalog: Catalog, filters: Mapping[str, FacetValue], now: int | None = None) -> DataFrame:
    """Track rows (invalid included) meeting every known filter; unknown keys are skipped."""
    base = _tracks_with_album_artist(catalog, "albumartist" in filters)
    frame = FacetFrame(base)
    predicate = frame.group(filters, artist_either=False, now=now)
    return frame.df if predicate is None else frame.df.filter(predicate)


def browse_tracks(catalog: Catalog, filters: Mapping[str, FacetValue], now: int | None = None) -> DataFrame:
    """Track references under ANDed filters, in name order (pos, type, uri, name)."""
    refs = filtered_tracks(catalog, filters, now).select(F.lit("track").alias("type"), "uri", "name")
    return with_position(refs, name_order()).select("pos", "type", "uri", "name")


def filtered_albums(catalog: Catalog, filters: Mapping[str, FacetValue], now: int | None = None) -> DataFrame:
    """(uri, name, artists), in no order, of albums where each track filter is met by some track of the album.

    ``albumartist`` tests the album's own artist; ``album`` is ignored. Albums with
    no track never qualify.
    """
    album = catalog.album.select("uri", "name", "artists")
    per_track = {k: v for k, v in filters.items() if k not in ("album", "albumartist")}
    track = catalog.track.select("album", "artists", "composers", "performers", "genre", "date", "last_modified")
    track = track.withColumn("album_artists", F.lit(None).cast("string")).filter(F.col("album").isNotNull())
    frame = FacetFrame(track)
    preds = []
    for key, value in per_track.items():
        pred = frame.facet(key, value, artist_either=False, now=now)
        if pred is not None:
            preds.append(pred)
    # One row per album: did any track meet each filter? (partial aggregation per task)
    flags = [F.bool_or(F.coalesce(p, F.lit(False))).alias(f"__f{i}") for i, p in enumerate(preds)]
    if flags:
        per_album = frame.df.groupBy("album").agg(*flags)
        met = per_album
        for i in range(len(preds)):
            met = met.filter(F.col(f"__f{i}"))
        album = album.join(met.select(F.col("album").alias("uri")), "uri", "left_semi")
    else:
        album = album.join(track.select(F.col("album").alias("uri")).distinct(), "uri", "left_semi")
    if "albumartist" in filters:
        aframe = FacetFrame(album)
        pred = aframe.equals("artists", filters["albumartist"])
        album = aframe.df.filter(pred)
    return album


def browse_albums(catalog: Catalog, filters: Mapping[str, FacetValue], now: int | None = None) -> DataFrame:
    """Album references under ``filters``, in name order."""
    refs = filtered_albums(catalog, filters, now).select(F.lit("album").alias("type"), "uri", "name")
    return with_position(refs, name_order()).select("pos", "type", "uri", "name")


def role_keys(catalog: Catalog, roles: Sequence[str] | None) -> DataFrame | None:
    """Distinct artist URIs holding any of ``roles``; ``None`` for all artists."""
    if roles is None:
        return None
    unknown = set(roles) - set(ALL_ROLES)
    if unknown:
        raise ValueError(f"unknown roles {sorted(unknown)}")
    parts = []
    for role in roles:
        if role == "albumartist":
            parts.append(catalog.album.select(F.col("artists").alias("uri")))
        else:
            column = {"artist": "artists", "composer": "composers", "performer": "performers"}[role]
            parts.append(catalog.track.select(F.col(column).alias("uri")))
    keys = parts[0]
    for p in parts[1:]:
        keys = keys.unionByName(p)
    return keys.filter(F.col("uri").isNotNull()).distinct()


def artists_with_roles(catalog: Catalog, roles: Sequence[str] | None = DEFAULT_ROLES) -> DataFrame:
    keys = role_keys(catalog, roles)
    return catalog.artist if keys is None else catalog.artist.join(keys, "uri", "left_semi")


def browse_artists(catalog: Catalog, roles: Sequence[str] | None = DEFAULT_ROLES) -> DataFrame:
    """Artist references holding any of the roles (artist OR album artist by default)."""
    refs = artists_with_roles(catalog, roles).select(F.lit("artist").alias("type"), "uri", "name")
    return with_position(refs, name_order()).select("pos", "type", "uri", "name")


def grouped_refs(catalog: Catalog, filters: Mapping[str, FacetValue], now: int | None = None) -> DataFrame:
    """Filtered tracks collapsed to one album reference each; tracks without an existing album stay."""
    tracks = filtered_tracks(catalog, filters, now).select("uri", "name", "album")
    albums = catalog.album.select(F.col("uri").alias("__album_uri"), F.col("name").alias("__album_name"))
    joined = tracks.join(albums, tracks["album"] == albums["__album_uri"], "left")
    found = F.col("__album_uri").isNotNull()
    refs = joined.select(
        F.when(found, F.lit("album")).otherwise(F.lit("track")).alias("type"),
        F.when(found, F.col("__album_uri")).otherwise(F.col("uri")).alias("uri"),
        F.when(found, F.col("__album_name")).otherwise(F.col("name")).alias("name"),
    )
    return refs.distinct()


def browse_grouped(catalog: Catalog, filters: Mapping[str, FacetValue], now: int | None = None) -> DataFrame:
    """Grouped references: albums first, then name with ASCII folded, then uri."""
    refs = grouped_refs(catalog, filters, now)
    return with_position(refs, [F.col("type"), *name_order()]).select("pos", "type", "uri", "name")


def updated_within(catalog: Catalog, age_seconds: int, now: int) -> DataFrame:
    """The recent-updates listing: grouped references of tracks modified within ``age_seconds``."""
    return browse_grouped(catalog, {"max-age": age_seconds}, now)


def order_by_name(catalog: Catalog) -> DataFrame:
    """Every album and track: albums first, then name with ASCII folded, then uri."""
    albums = catalog.album.select(F.lit("album").alias("type"), "uri", "name")
    tracks = catalog.track.select(F.lit("track").alias("type"), "uri", "name")
    refs = albums.unionByName(tracks)
    return with_position(refs, [F.col("type"), *name_order()], cast="bigint").select("pos", "type", "uri", "name")


def album_track_order(catalog: Catalog) -> DataFrame:
    """Each album's track listing by disc, track number, then name (code points), nulls first."""
    tracks = catalog.track.filter(F.col("album").isNotNull()).select(
        F.col("album").alias("album_uri"), "uri", "name", "disc_no", "track_no"
    )
    order = [
        F.col("disc_no").asc_nulls_first(),
        F.col("track_no").asc_nulls_first(),
        F.col("name").asc_nulls_first(),
        F.col("uri"),
    ]
    ranked = with_group_position(tracks, ["album_uri"], order)
    return ranked.select("album_uri", "pos", "uri", "name", "disc_no", "track_no")


def artist_sortname_order(catalog: Catalog, roles: Sequence[str] | None = DEFAULT_ROLES) -> DataFrame:
    """Artists by sort name falling back to name, ASCII folded, then uri."""
    artists = artists_with_roles(catalog, roles).select("uri", "name", "sortname")
    key = ascii_lower(F.coalesce(F.col("sortname"), F.col("name")))
    return with_position(artists, [key, F.col("uri")]).select("pos", "uri", "name", "sortname")


def artist_discography(catalog: Catalog) -> DataFrame:
    """Per artist: own albums, guest albums narrowed to the artist, then loose tracks.

    Own and guest albums sort together by case-sensitive name, loose tracks follow by
    name with ASCII folded; uri breaks ties.
    """
    artist = catalog.artist.select(F.col("uri").alias("artist_uri"))
    album = catalog.album.select("uri", "name", "artists")
    own = album.join(artist, album["artists"] == artist["artist_uri"]).select(
        "artist_uri", F.lit("album").alias("type"), "uri", "name"
    )
    track = catalog.track.filter(F.col("artists").isNotNull()).select(
        F.col("artists").alias("artist_uri"), F.col("uri").alias("track_uri"), F.col("name").alias("track_name"), "album"
    )
    track = track.join(artist, "artist_uri", "left_semi")
    with_album = track.join(
        album.select(F.col("uri").alias("album"), F.col("name").alias("album_name"), F.col("artists").alias("album_artist")),
        "album",
        "left",
    )
    has_album = F.col("album_name").isNotNull()
    guest_rows = with_album.filter(has_album & ~F.col("album_artist").eqNullSafe(F.col("artist_uri")))
    guest = guest_rows.select("artist_uri", "album", "album_name").distinct().select(
        "artist_uri",
        F.lit("directory").alias("type"),
        directory_uri({"type": "track"}, album=F.col("album"), artist=F.col("artist_uri")).alias("uri"),
        F.col("album_name").alias("name"),
    )
    loose = with_album.filter(~has_album).select(
        "artist_uri", F.lit("track").alias("type"), F.col("track_uri").alias("uri"), F.col("track_name").alias("name")
    )
    rows = own.unionByName(guest).unionByName(loose)
    section = F.when(F.col("type") == "track", F.lit(1)).otherwise(F.lit(0))
    key = F.when(F.col("type") == "track", ascii_lower(F.col("name"))).otherwise(F.col("name"))
    ranked = with_group_position(rows, ["artist_uri"], [section, key, F.col("uri")])
    return ranked.select("artist_uri", "pos", "type", "uri", "name")


def drilldown_albums(catalog: Catalog, facets: Mapping[str, str], now: int | None = None) -> DataFrame:
    """Albums under ``facets`` as directories listing their tracks with the facets so far."""
    albums = filtered_albums(catalog, facets, now)
    uri = directory_uri(facets, type="track", album=F.col("uri"))
    return albums.select(F.lit("directory").alias("type"), uri.alias("uri"), "name")


def drilldown_artists(catalog: Catalog, facets: Mapping[str, str], roles: Sequence[str] | None = DEFAULT_ROLES) -> DataFrame:
    """Artists (artist browsing honours only roles) as directories carrying the facets so far."""
    artists = artists_with_roles(catalog, roles)
    uri = directory_uri(facets, artist=F.col("uri"))
    return artists.select(F.lit("directory").alias("type"), uri.alias("uri"), "name")
