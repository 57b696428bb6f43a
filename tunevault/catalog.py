"""The stored catalog: three DataFrames read with declared schemas."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tunevault import schemas
from tunevault.session import lookup


@dataclass(frozen=True)
class Catalog:
    """Artist, album and track tables. Operators return new catalogs; none mutates."""

    artist: DataFrame
    album: DataFrame
    track: DataFrame

    def replace(self, **tables: DataFrame) -> "Catalog":
        return Catalog(
            artist=tables.get("artist", self.artist),
            album=tables.get("album", self.album),
            track=tables.get("track", self.track),
        )


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table stored as ``<root>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(f"{root.rstrip('/')}/{name}.parquet")


def load_catalog(spark: SparkSession, root: str) -> Catalog:
    return Catalog(
        artist=read_table(spark, root, "artist"),
        album=read_table(spark, root, "album"),
        track=read_table(spark, root, "track"),
    )


def with_lookups(catalog: Catalog) -> Catalog:
    """The same catalog, with its artists and albums sent to every executor where they are few enough.

    For work that joins all tracks to them, which else shuffles the tracks once per join.
    """
    return catalog.replace(artist=lookup(catalog.artist, row_bytes=200), album=lookup(catalog.album, row_bytes=250))
