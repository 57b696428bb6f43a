"""The state of a stored catalog: faults to mend before it is served, and its size by genre and year."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunevault.catalog import Catalog
from tunevault.functions.dates import VALID_DATE
from tunevault.operators.views import search_base, search_columns

# Columns that name a row of another table.
TRACK_REFERENCES = {"album": "album", "artists": "artist", "composers": "artist", "performers": "artist"}
ALBUM_REFERENCES = {"artists": "artist"}


def _references(rows: DataFrame, table: str, columns: dict[str, str]) -> DataFrame:
    named = F.array(*[F.struct(F.lit(f).alias("field"), F.col(f).alias("value"), F.lit(t).alias("target")) for f, t in columns.items()])
    return rows.select(F.lit(table).alias("table"), "uri", F.inline(F.filter(named, lambda r: r["value"].isNotNull())))


def check_catalog(catalog: Catalog, image_store: DataFrame) -> DataFrame:
    """One row per fault: (table, uri, field, value, problem).

    'missing row' is a reference to an album or artist that is not there, 'malformed date' one that is
    not YYYY, YYYY-MM or YYYY-MM-DD, 'lost picture' an album's image that the store lacks. Null is no
    fault, an empty text is.
    """
    pictures = catalog.album.select(
        F.lit("album").alias("table"), "uri", F.lit("images").alias("field"), F.explode("images").alias("value"), F.lit("picture").alias("target")
    ).filter(F.col("value").isNotNull())
    references = (
        _references(catalog.track, "track", TRACK_REFERENCES)
        .unionByName(_references(catalog.album, "album", ALBUM_REFERENCES))
        .unionByName(pictures)
    )
    stored = [(catalog.album, "album"), (catalog.artist, "artist"), (image_store, "picture")]
    known = [rows.select(F.lit(target).alias("target"), F.col("uri").alias("value")) for rows, target in stored]
    # An artist named by a tenth of all tracks is looked up once, not once per track.
    named = references.select("target", "value").distinct()
    missing = named.join(known[0].unionByName(known[1]).unionByName(known[2]), ["target", "value"], "left_anti")
    problem = F.when(F.col("target") == "picture", "lost picture").otherwise("missing row")
    broken = references.join(missing, ["target", "value"]).select("table", "uri", "field", "value", problem.alias("problem"))

    def malformed(rows: DataFrame, table: str) -> DataFrame:
        wrong = rows.filter(~F.col("date").rlike(VALID_DATE))
        return wrong.select(F.lit(table).alias("table"), "uri", F.lit("date").alias("field"), F.col("date").alias("value"), F.lit("malformed date").alias("problem"))

    return broken.unionByName(malformed(catalog.track, "track")).unionByName(malformed(catalog.album, "album")).distinct()


def _sums() -> list[Column]:
    return [
        F.coalesce(F.sum("n"), F.lit(0)).alias("tracks"),
        F.count_distinct("album").alias("albums"),
        F.count_distinct("artists").alias("artists"),
        F.coalesce(F.sum("ms"), F.lit(0)).alias("length"),
    ]


def collection_summary(catalog: Catalog) -> DataFrame:
    """Tracks, albums, artists and playing time (ms) by genre and year, by each alone, and in all.

    The year is that of the track's date, or its album's where it has none; a malformed date gives
    none. An album spread over several years counts once in its genre's row. An empty collection
    has the single row 'all' with zeros.
    """
    date = search_columns(["date"])["date"]
    year = F.when(date.rlike(VALID_DATE), F.substring(date, 1, 4))
    tracks = search_base(catalog, ["date"]).select("genre", year.alias("year"), "album", "artists", "length")
    # One row per album and artist from here on, so that the subtotals do not copy every track.
    albums = tracks.groupBy("genre", "year", "album", "artists").agg(F.count(F.lit(1)).alias("n"), F.sum("length").alias("ms"))
    sets = [[F.col("genre"), F.col("year")], [F.col("genre")], [F.col("year")]]
    level = F.element_at(F.array(*map(F.lit, ["genre and year", "genre", "year"])), (F.grouping_id() + 1).cast("int"))
    parts = albums.groupingSets(sets, "genre", "year").agg(level.alias("level"), *_sums())
    none = F.lit(None).cast("string")
    whole = albums.agg(*_sums()).select(F.lit("all").alias("level"), none.alias("genre"), none.alias("year"), "tracks", "albums", "artists", "length")
    return parts.select(*whole.columns).unionByName(whole)
