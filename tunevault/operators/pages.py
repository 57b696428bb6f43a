"""Pages as a client opens them: a few artists and albums by key, or all pages of the facet menus.

Keys meet the catalog before anything is sorted, so opening a page costs its own entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunevault.catalog import Catalog
from tunevault.functions.dates import padded_date
from tunevault.functions.ordering import with_group_position
from tunevault.functions.text import ascii_lower
from tunevault.functions.uris import directory_uri, encode_query_value
from tunevault.operators.browse import album_track_order, artist_discography

ARTIST_FIELDS = ("artist", "albumartist", "composer", "performer")


def open_pages(catalog: Catalog, terms: DataFrame) -> DataFrame:
    """Pages of the artists and albums that search terms (field, value) name exactly.

    An artist's page is its discography, an album's its track listing; columns page_uri, pos,
    type, uri, name. Each page equals its part of the full listing.
    """
    named = lambda fields: terms.filter(F.col("field").isin(*fields)).select(F.col("value").alias("name")).distinct()
    artists = catalog.artist.join(named(ARTIST_FIELDS), "name", "left_semi")
    albums = catalog.album.join(named(["album"]), "name", "left_semi").select(F.col("uri").alias("album"))
    listed = artist_discography(catalog.replace(artist=artists))
    tracks = album_track_order(catalog.replace(track=catalog.track.join(albums, "album", "left_semi")))
    return listed.withColumnRenamed("artist_uri", "page_uri").unionByName(
        tracks.select(F.col("album_uri").alias("page_uri"), "pos", F.lit("track").alias("type"), "uri", "name")
    )


def facet_pages(catalog: Catalog) -> DataFrame:
    """Every page behind the genre and release-year menus: (page_uri, pos, type, uri, name).

    A track appears on the page of its genre and on that of the year its date starts with, as its album
    if that has a row. All pages come from one pass over the tracks; a genre with any number of
    entries is numbered by a sort that spreads over tasks.
    """
    years = catalog.track.select(F.substring(padded_date(F.col("date")), 1, 4).alias("year")).filter("year is not null").distinct()
    track = catalog.track.select("uri", "name", "album", "genre", F.substring("date", 1, 4).alias("year"))
    track = track.join(years.withColumn("menu_year", F.col("year")), "year", "left")
    pages = F.array_compact(F.array(directory_uri({}, genre=F.col("genre")), directory_uri({}, date=F.col("menu_year"))))
    album = catalog.album.select(F.col("uri").alias("album"), F.col("name").alias("album_name"), F.lit(True).alias("found"))
    placed = track.join(album, "album", "left").select("*", F.explode(pages).alias("page_uri"))
    found = F.col("found").isNotNull()
    shown = F.concat("page_uri", F.lit("&type=track&album="), encode_query_value(F.col("album")))
    entries = placed.select(
        "page_uri",
        F.when(found, F.lit("directory")).otherwise(F.lit("track")).alias("type"),
        F.when(found, shown).otherwise(F.col("uri")).alias("uri"),
        F.when(found, F.col("album_name")).otherwise(F.col("name")).alias("name"),
        F.when(found, F.col("album")).otherwise(F.col("uri")).alias("own_uri"),
    ).distinct()
    ranked = with_group_position(entries, ["page_uri"], [F.col("type"), ascii_lower(F.col("name")), F.col("own_uri")])
    return ranked.select("page_uri", "pos", "type", "uri", "name")
