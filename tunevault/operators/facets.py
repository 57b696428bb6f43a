"""Facet listings: distinct field values, release dates, years and genres."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunevault import schemas
from tunevault.catalog import Catalog
from tunevault.functions.dates import format_padded, padded_date
from tunevault.functions.ordering import with_position
from tunevault.functions.uris import directory_uri
from tunevault.operators.search import exact_predicate, needed_fields
from tunevault.operators.views import search_base, search_columns

FIELD_ALIASES = {"track": "track_name"}


def distinct_values(catalog: Catalog, field: str, terms: Iterable[tuple[str, str]] = ()) -> DataFrame:
    """Distinct non-null values of ``field`` among tracks meeting every exact term.

    Invalid tracks are included. ``track`` names ``track_name`` for the output field
    only; ``any`` in a term means any of the fifteen fields; an unknown field raises.
    """
    field = FIELD_ALIASES.get(field, field)
    if field not in schemas.SEARCH_FIELDS:
        raise ValueError(f"unknown search field {field!r}")
    terms = list(terms)
    for f, _ in terms:
        if f != "any" and f not in schemas.SEARCH_FIELDS:
            raise ValueError(f"unknown search field {f!r}")
    needed = needed_fields([field], terms)
    base = search_base(catalog, needed)
    cols = search_columns(needed)
    predicate = F.lit(True)
    for f, v in terms:
        predicate = predicate & exact_predicate(f, v, cols)
    value = cols[field]
    return base.filter(predicate & value.isNotNull()).select(value.cast("string").alias("value")).distinct()


def date_values(catalog: Catalog, fmt: str = "%Y-%m-%d") -> DataFrame:
    """Distinct formatted release dates from the tracks' own dates (column ``value``)."""
    padded = padded_date(F.col("date"))
    dated = catalog.track.select(padded.alias("__padded")).filter(F.col("__padded").isNotNull()).distinct()
    return dated.select(format_padded(F.col("__padded"), fmt).alias("value")).distinct()


def date_facets(catalog: Catalog, fmt: str = "%Y-%m-%d") -> DataFrame:
    """Distinct formatted dates, ascending as text, with a 1-based ``pos``."""
    values = date_values(catalog, fmt)
    return with_position(values, [F.col("value")]).select("pos", "value")


def release_years(catalog: Catalog) -> DataFrame:
    """The root listing of release years as directory references."""
    years = date_facets(catalog, "%Y")
    return years.select("pos", "value", directory_uri({}, date=F.col("value")).alias("uri"))


def genre_facets(catalog: Catalog) -> DataFrame:
    """One directory reference per distinct genre (exact text)."""
    genres = catalog.track.select("genre").filter(F.col("genre").isNotNull()).distinct()
    return genres.select(
        F.lit("directory").alias("type"),
        directory_uri({}, genre=F.col("genre")).alias("uri"),
        F.col("genre").alias("name"),
    )
