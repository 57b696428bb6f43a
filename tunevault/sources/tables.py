"""Writing, clearing and upgrading the stored catalog.

Every write goes to a folder that must not exist yet, so a reader never sees a
half-written catalog and nothing is appended to an earlier version.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunevault import schemas
from tunevault.catalog import Catalog, load_catalog
from tunevault.operators.search import build_text_index
from tunevault.operators.upkeep import prune_catalog


def conform(df: DataFrame, schema) -> DataFrame:
    """Select and cast to a declared schema; missing columns become null."""
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)


def write_tables(tables: Mapping[str, DataFrame], out_dir: str) -> None:
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{out_dir.rstrip('/')}/{name}.parquet")


def read_catalog(spark: SparkSession, root: str) -> Catalog:
    return load_catalog(spark, root)


def write_catalog(spark: SparkSession, catalog: Catalog, out_dir: str, prune: bool = True) -> DataFrame:
    """Write the (pruned) catalog with declared types; returns (table, rows) read back."""
    final = prune_catalog(catalog) if prune else catalog
    write_tables(
        {
            "artist": conform(final.artist, schemas.ARTIST),
            "album": conform(final.album, schemas.ALBUM),
            "track": conform(final.track, schemas.TRACK),
        },
        out_dir,
    )
    written = load_catalog(spark, out_dir)
    return table_counts({"artist": written.artist, "album": written.album, "track": written.track})


def table_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "rows") for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def clear_catalog(spark: SparkSession, catalog: Catalog, out_dir: str) -> DataFrame:
    """Write empty artist, album, track and image tables with unchanged schemas."""
    empty = {
        "artist": conform(catalog.artist, schemas.ARTIST).where(F.lit(False)),
        "album": conform(catalog.album, schemas.ALBUM).where(F.lit(False)),
        "track": conform(catalog.track, schemas.TRACK).where(F.lit(False)),
        "images": spark.createDataFrame([], schemas.IMAGE_STORE),
    }
    write_tables(empty, out_dir)
    root = out_dir.rstrip("/")
    read_back = {name: spark.read.schema(df.schema).parquet(f"{root}/{name}.parquet") for name, df in empty.items()}
    return table_counts(read_back)


def backfill_catalog(artist: DataFrame, album: DataFrame, track: DataFrame) -> tuple[Catalog, DataFrame]:
    """Bring an older extract up to the current schema and rebuild its text index.

    Extracts written before artists had sort names lack that column; it is added as
    null. Columns already present pass through unchanged.
    """
    upgraded = Catalog(
        artist=conform(artist, schemas.ARTIST),
        album=conform(album, schemas.ALBUM),
        track=conform(track, schemas.TRACK),
    )
    return upgraded, build_text_index(upgraded)
