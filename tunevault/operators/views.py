"""Joined views of the catalog: tracks with their album and artists, albums with their
artist, the fifteen search fields, validity and nested track records.

Every join is a left join from the larger table to a dimension keyed by a unique
``uri``, so no row is lost or repeated. Only the joins a caller asks for are built:
an unused left join is not removed by the optimizer. Join strategy is left to
adaptive execution, which broadcasts a dimension only when its measured size is
small and splits the hot compilation-artist partition when it is not.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunevault import schemas
from tunevault.catalog import Catalog
from tunevault.functions.dates import valid_or_null

ROLE_COLUMN = {"artist": "artists", "composer": "composers", "performer": "performers"}


def _artist_side(artist: DataFrame, prefix: str, columns: Iterable[str]) -> DataFrame:
    cols = [F.col("uri").alias(f"__{prefix}_key")]
    cols += [F.col(c).alias(f"{prefix}_{c}") for c in columns]
    return artist.select(*cols)


def _album_side(album: DataFrame, columns: Iterable[str]) -> DataFrame:
    cols = [F.col("uri").alias("__album_key")]
    cols += [F.col(c).alias(f"album_{c}") for c in columns]
    return album.select(*cols)


def attach(
    track: DataFrame,
    catalog: Catalog,
    album_columns: Iterable[str] = (),
    role_columns: dict[str, Iterable[str]] | None = None,
) -> DataFrame:
    """Left-join only the requested album and artist columns onto ``track``.

    ``album_columns`` become ``album_<c>``; ``role_columns`` maps a role (artist,
    composer, performer, albumartist) to artist columns that become ``<role>_<c>``.
    A requested albumartist also brings ``album_artists``.
    """
    role_columns = dict(role_columns or {})
    album_columns = list(dict.fromkeys(album_columns))
    if "albumartist" in role_columns and "artists" not in album_columns:
        album_columns.append("artists")
    out = track
    if album_columns:
        side = _album_side(catalog.album, album_columns)
        out = out.join(side, out["album"] == side["__album_key"], "left").drop("__album_key")
    for role, columns in role_columns.items():
        side = _artist_side(catalog.artist, role, columns)
        ref = F.col("album_artists") if role == "albumartist" else out[ROLE_COLUMN[role]]
        out = out.join(side, ref == side[f"__{role}_key"], "left").drop(f"__{role}_key")
    return out


def valid_track(own_date: Column, album_date: Column) -> Column:
    """Valid when the track's date and its album's date are each null or well-formed."""
    return valid_or_null(own_date) & valid_or_null(album_date)


def invalid_reason(own_date: Column, album_date: Column) -> Column:
    return F.when(~valid_or_null(own_date), F.lit("track date")).when(~valid_or_null(album_date), F.lit("album date"))


def track_validity(catalog: Catalog) -> DataFrame:
    """Each track with ``valid`` and, when invalid, ``reason`` (own date tested first)."""
    joined = attach(catalog.track.select("uri", "album", "date"), catalog, album_columns=["date"])
    return joined.select(
        "uri",
        valid_track(F.col("date"), F.col("album_date")).alias("valid"),
        invalid_reason(F.col("date"), F.col("album_date")).alias("reason"),
    )


def valid_tracks(catalog: Catalog, track: DataFrame | None = None) -> DataFrame:
    """Track rows (all columns) that pass the date rules."""
    base = catalog.track if track is None else track
    joined = attach(base, catalog, album_columns=["date"])
    return joined.filter(valid_track(F.col("date"), F.col("album_date"))).drop("album_date")


ARTIST_ATTRS = ("name", "sortname", "musicbrainz_id")
ALBUM_ATTRS = ("name", "num_tracks", "num_discs", "date", "musicbrainz_id", "images")


def tracks_view(catalog: Catalog) -> DataFrame:
    """Each track with album, artist, composer, performer and album artist columns."""
    roles = {r: ARTIST_ATTRS for r in ("artist", "composer", "performer", "albumartist")}
    joined = attach(catalog.track, catalog, album_columns=[*ALBUM_ATTRS, "artists"], role_columns=roles)
    cols = ["uri", "name", "genre", "track_no", "disc_no", "date", "length", "bitrate", "comment"]
    cols += ["musicbrainz_id", "last_modified"]
    out = [F.col(c) for c in cols]
    out.append(F.col("album").alias("album_uri"))
    out += [F.col(f"album_{c}") for c in ALBUM_ATTRS]
    for role in ("artist", "composer", "performer", "albumartist"):
        ref = F.col("album_artists") if role == "albumartist" else F.col(ROLE_COLUMN[role])
        out.append(ref.alias(f"{role}_uri"))
        out += [F.col(f"{role}_{c}") for c in ARTIST_ATTRS]
    return joined.select(*out)


def albums_view(catalog: Catalog) -> DataFrame:
    """Each album with its artist's columns."""
    side = _artist_side(catalog.artist, "artist", ARTIST_ATTRS)
    joined = catalog.album.join(side, catalog.album["artists"] == side["__artist_key"], "left")
    return joined.select(
        "uri",
        "name",
        "num_tracks",
        "num_discs",
        "date",
        "musicbrainz_id",
        "images",
        F.col("artists").alias("artist_uri"),
        "artist_name",
        "artist_sortname",
        "artist_musicbrainz_id",
    )


# What each search field needs from the joined tables.
_FIELD_NEEDS = {
    "album": ("album", "name"),
    "albumartist": ("albumartist", "name"),
    "artist": ("artist", "name"),
    "composer": ("composer", "name"),
    "performer": ("performer", "name"),
    "musicbrainz_albumid": ("album", "musicbrainz_id"),
    "musicbrainz_artistid": ("artist", "musicbrainz_id"),
    "date": ("album", "date"),
}


def search_columns(fields: Iterable[str]) -> dict[str, Column]:
    """Expressions for the search fields over a frame built by :func:`search_view`'s joins."""
    exprs = {
        "uri": F.col("uri"),
        "track_name": F.col("name"),
        "album": F.col("album_name"),
        "artist": F.col("artist_name"),
        "composer": F.col("composer_name"),
        "performer": F.col("performer_name"),
        "albumartist": F.col("albumartist_name"),
        "genre": F.col("genre"),
        "track_no": F.col("track_no"),
        "disc_no": F.col("disc_no"),
        "date": F.coalesce(F.col("date"), F.col("album_date")),
        "comment": F.col("comment"),
        "musicbrainz_trackid": F.col("musicbrainz_id"),
        "musicbrainz_albumid": F.col("album_musicbrainz_id"),
        "musicbrainz_artistid": F.col("artist_musicbrainz_id"),
    }
    return {f: exprs[f] for f in fields}


def search_base(
    catalog: Catalog, fields: Iterable[str], track: DataFrame | None = None, album_columns: Iterable[str] = ()
) -> DataFrame:
    """Track rows joined with exactly what ``fields`` and the validity rule need.

    Adds ``__valid``; the field expressions come from :func:`search_columns`.
    ``album_columns`` asks for more album columns (``artists`` becomes ``album_artists``).
    """
    fields = list(fields)
    album_cols = {"date", *album_columns}
    roles: dict[str, set[str]] = {}
    for f in fields:
        if f not in schemas.SEARCH_FIELDS:
            raise ValueError(f"unknown search field {f!r}")
        need = _FIELD_NEEDS.get(f)
        if need is None:
            continue
        part, column = need
        if part == "album":
            album_cols.add(column)
        else:
            roles.setdefault(part, set()).add(column)
    base = catalog.track if track is None else track
    joined = attach(base, catalog, album_columns=sorted(album_cols), role_columns={r: sorted(c) for r, c in roles.items()})
    return joined.withColumn("__valid", valid_track(F.col("date"), F.col("album_date")))


def search_view(catalog: Catalog, fields: Iterable[str] = schemas.SEARCH_FIELDS, with_valid: bool = False) -> DataFrame:
    """Tracks under the fifteen search field names (invalid rows included)."""
    fields = list(fields)
    base = search_base(catalog, fields)
    exprs = search_columns(fields)
    cols = [e.alias(f) for f, e in exprs.items()]
    if with_valid:
        cols.append(F.col("__valid").alias("valid"))
    return base.select(*cols)


def _artist_struct(prefix: str, ref: Column) -> Column:
    return F.struct(
        ref.alias("uri"),
        F.col(f"{prefix}_name").alias("name"),
        F.col(f"{prefix}_sortname").alias("sortname"),
        F.col(f"{prefix}_musicbrainz_id").alias("musicbrainz_id"),
    )


_ARTIST_ARRAY = "array<struct<uri:string,name:string,sortname:string,musicbrainz_id:string>>"


def _role_array(ref: Column, prefix: str) -> Column:
    return F.when(ref.isNotNull(), F.array(_artist_struct(prefix, ref))).otherwise(F.array().cast(_ARTIST_ARRAY))


def nest_tracks(catalog: Catalog, only_valid: bool = False, track: DataFrame | None = None) -> DataFrame:
    """Wide track rows to nested records with album and artist structs."""
    roles = {r: ("name", "sortname", "musicbrainz_id") for r in ("artist", "composer", "performer", "albumartist")}
    base = catalog.track if track is None else track
    joined = attach(
        base,
        catalog,
        album_columns=["name", "artists", "num_tracks", "num_discs", "date", "musicbrainz_id", "uri"],
        role_columns=roles,
    )
    if only_valid:
        joined = joined.filter(valid_track(F.col("date"), F.col("album_date")))
    album_found = F.col("album_uri").isNotNull()
    album = F.when(
        F.col("album").isNotNull(),
        F.struct(
            F.col("album").alias("uri"),
            F.col("album_name").alias("name"),
            F.when(album_found, _role_array(F.col("album_artists"), "albumartist")).alias("artists"),
            F.col("album_num_tracks").alias("num_tracks"),
            F.col("album_num_discs").alias("num_discs"),
            F.col("album_date").alias("date"),
            F.col("album_musicbrainz_id").alias("musicbrainz_id"),
        ),
    )
    return joined.select(
        "uri",
        "name",
        album.alias("album"),
        _role_array(F.col("artists"), "artist").alias("artists"),
        _role_array(F.col("composers"), "composer").alias("composers"),
        _role_array(F.col("performers"), "performer").alias("performers"),
        "genre",
        "track_no",
        "disc_no",
        "date",
        "length",
        "bitrate",
        "comment",
        "musicbrainz_id",
        "last_modified",
    )


def scan_tracks(catalog: Catalog) -> DataFrame:
    """All valid tracks as nested records."""
    return nest_tracks(catalog, only_valid=True)
