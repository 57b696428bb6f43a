"""Cover art: sizes from stored image names, profiling picture bytes, the
content-addressed image store, folder-art matching and garbage collection.

Picture bytes are read once, in the profiling pass, where each row gets its digest,
format, size and store URI. Every later join and de-duplication works on those small
columns; bytes travel only when the store itself is written.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunevault.functions.images import image_format, image_size, size_from_name
from tunevault.operators.ingest import last_component
from tunevault.operators.upkeep import prune_albums
from tunevault.session import lookup, shared_dir

# File-name patterns of album art found next to the audio files.
DEFAULT_ART_PATTERNS = ("*.jpg", "*.jpeg", "*.png")
EMBEDDED_KINDS = ("image", "preview-image")
FOLDER_KIND = "folder"

# ---------------------------------------------------------------- names in album rows


def album_image_entries(album: DataFrame) -> DataFrame:
    """(album_uri, uri, width, height): the distinct images of each album."""
    entries = album.select(F.col("uri").alias("album_uri"), F.explode(F.array_distinct("images")).alias("image"))
    entries = entries.filter(F.col("image").isNotNull())
    width, height = size_from_name(F.col("image"))
    return entries.select("album_uri", F.col("image").alias("uri"), width.alias("width"), height.alias("height"))


def image_dimensions(album: DataFrame) -> DataFrame:
    """Every distinct stored image URI with the size its name carries."""
    uris = album.select(F.explode("images").alias("uri")).filter(F.col("uri").isNotNull()).distinct()
    width, height = size_from_name(F.col("uri"))
    return uris.select("uri", width.alias("width"), height.alias("height"))


def track_images(track: DataFrame, album: DataFrame) -> DataFrame:
    """(track_uri, uri, width, height): the images of each track's album."""
    entries = album_image_entries(album)
    tracks = track.filter(F.col("album").isNotNull()).select(F.col("uri").alias("track_uri"), F.col("album").alias("album_uri"))
    return tracks.join(entries, "album_uri").select("track_uri", "uri", "width", "height")


def referenced_images(album: DataFrame) -> DataFrame:
    """Distinct image URIs any album uses."""
    return album.select(F.explode("images").alias("image_uri")).filter(F.col("image_uri").isNotNull()).distinct()


# ---------------------------------------------------------------- picture bytes


def store_uri(digest: Column, fmt: Column, width: Column, height: Column) -> Column:
    sized = width.isNotNull() & height.isNotNull()
    size = F.concat(F.lit("-"), width.cast("string"), F.lit("x"), height.cast("string"))
    return F.concat(F.lit("/local/"), digest, F.when(sized, size).otherwise(F.lit("")), F.lit("."), fmt)


def profile_images(artwork: DataFrame, keep_content: bool = False) -> DataFrame:
    """Format, size, digest, byte count and store URI of every artwork row.

    Unknown formats keep a null ``uri``. ``content`` is dropped unless asked for.
    """
    fmt = image_format(F.col("content"))
    staged = artwork.withColumn("format", fmt)
    width, height = image_size(F.col("content"), F.col("format"))
    profiled = staged.select(
        "art_id",
        "path",
        "kind",
        "format",
        width.alias("width"),
        height.alias("height"),
        F.md5(F.col("content")).alias("digest"),
        F.octet_length(F.col("content")).cast("bigint").alias("bytes"),
        *(["content"] if keep_content else []),
    )
    known = F.col("format") != "unknown"
    return profiled.withColumn(
        "uri", F.when(known, store_uri(F.col("digest"), F.col("format"), F.col("width"), F.col("height")))
    )


def store_images(artwork: DataFrame, existing: DataFrame | None = None, keep_content: bool = False) -> DataFrame:
    """One row per distinct picture of a known format, named by digest and size.

    Identical bytes found in many tracks collapse in a partial aggregation, so the
    collection-wide generic cover costs one row per task, not one per track. With an
    ``existing`` store only new digests are returned.
    """
    return distinct_pictures(profile_images(artwork, keep_content).filter(F.col("format") != "unknown"), existing, keep_content)


def distinct_pictures(profiled: DataFrame, existing: DataFrame | None = None, keep_content: bool = False) -> DataFrame:
    """One row per digest of profiled pictures of known formats."""
    aggs = [F.max(c).alias(c) for c in ("uri", "format", "width", "height", "bytes")]
    if keep_content:
        aggs.append(F.min_by("content", "art_id").alias("content"))
    distinct = profiled.groupBy("digest").agg(*aggs)
    if existing is not None:
        distinct = distinct.join(existing.select("digest"), "digest", "left_anti")
    cols = ["uri", "digest", "format", "width", "height", "bytes"] + (["content"] if keep_content else [])
    return distinct.select(*cols)


def with_content(store: DataFrame, artwork: DataFrame) -> DataFrame:
    """``store`` with the bytes of its pictures, found by digest; no others are shuffled."""
    shared_dir(store.sparkSession)
    store = store.checkpoint()
    bytes_of = artwork.select(F.md5("content").alias("digest"), "content")
    wanted = bytes_of.join(lookup(store.select("digest"), row_bytes=64), "digest", "left_semi")
    content = wanted.groupBy("digest").agg(F.first("content").alias("content"))
    return store.join(content, "digest").select(*store.columns, "content")


def prune_images(store: DataFrame, album: DataFrame, track: DataFrame) -> DataFrame:
    """Each stored image with ``used``: whether some album that still has tracks lists it."""
    surviving = prune_albums(album, track)
    used = referenced_images(surviving).withColumnRenamed("image_uri", "__used_uri").withColumn("__hit", F.lit(True))
    joined = store.join(used, store["uri"] == used["__used_uri"], "left")
    return joined.select(*store.columns, F.coalesce(F.col("__hit"), F.lit(False)).alias("used"))


def prune_image_store(store: DataFrame, album: DataFrame, track: DataFrame) -> DataFrame:
    """The store without pictures no surviving album uses: write it as the next version."""
    usage = prune_images(store.select("uri"), album, track).filter("used").select("uri")
    return store.join(usage, "uri", "left_semi")


# ---------------------------------------------------------------- folder art


def glob_to_regex(pattern: str) -> str:
    """A case-sensitive regex for a file-name glob with ``*``, ``?`` and ``[...]``."""
    out, i = [], 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "*":
            out.append(".*")
        elif ch == "?":
            out.append(".")
        elif ch == "[" and "]" in pattern[i + 1 :]:
            end = pattern.index("]", i + 1)
            body = pattern[i + 1 : end]
            if body.startswith("!"):
                body = "^" + body[1:]
            out.append("[" + body.replace("\\", "\\\\") + "]")
            i = end
        else:
            out.append(re.escape(ch))
        i += 1
    return "^" + "".join(out) + "\\z"


def parent_folder(path: Column) -> Column:
    return F.regexp_extract(path, "(?s)^(.*)/[^/]*\\z", 1)


def art_tracks(built: DataFrame) -> DataFrame:
    """Distinct paths of accepted built tracks that carry a non-empty album name."""
    named = F.col("album_name").isNotNull() & (F.col("album_name") != "")
    return built.filter(named).select("path").distinct()


def folder_pictures(tracks: DataFrame, inventory: DataFrame, patterns: Sequence[str] = DEFAULT_ART_PATTERNS) -> DataFrame:
    """(folder, image_path): listed image files in the folders of ``tracks``, each once."""
    regex = "|".join(f"(?:{glob_to_regex(p)})" for p in patterns)
    files = inventory.filter(F.col("error").isNull()).select(F.col("path").alias("image_path"))
    images = files.filter(last_component(F.col("image_path")).rlike(regex)).distinct()
    folders = tracks.select(parent_folder(F.col("path")).alias("folder")).distinct()
    return images.withColumn("folder", parent_folder(F.col("image_path"))).join(folders, "folder", "left_semi").select("folder", "image_path")


def match_folder_art(tracks: DataFrame, inventory: DataFrame, patterns: Sequence[str] = DEFAULT_ART_PATTERNS) -> DataFrame:
    """(path, image_path): listed image files in exactly the track's own folder."""
    keyed = tracks.select("path").distinct().withColumn("folder", parent_folder(F.col("path")))
    return keyed.join(folder_pictures(tracks, inventory, patterns), "folder").select("path", "image_path")


def art_index(artwork: DataFrame) -> DataFrame:
    """(path, kind, uri) of every artwork row of a known format.

    The filter uses only the format (plain byte tests), so the optimizer never moves
    the JPEG size UDF below a join or runs it on rows about to be dropped.
    """
    return known_pictures(artwork).select("path", "kind", "uri")


def known_pictures(artwork: DataFrame) -> DataFrame:
    """Every artwork row of a known format, profiled, without its bytes."""
    return profile_images(artwork).filter(F.col("format") != "unknown")


def embedded_artwork(tracks: DataFrame, artwork: DataFrame) -> DataFrame:
    """Artwork rows embedded at the paths of ``tracks``."""
    return artwork.filter(F.col("kind").isin(*EMBEDDED_KINDS)).join(tracks.select("path"), "path", "left_semi")


def folder_artwork(artwork: DataFrame, pictures: DataFrame) -> DataFrame:
    """Folder-art rows of the image files that ``pictures`` (folder, image_path) lists."""
    listed = pictures.select(F.col("image_path").alias("path"))
    return artwork.filter(F.col("kind") == FOLDER_KIND).join(listed, "path", "left_semi")


def track_artwork(
    tracks: DataFrame, artwork: DataFrame, inventory: DataFrame, patterns: Sequence[str] = DEFAULT_ART_PATTERNS
) -> DataFrame:
    """(path, images): each track's embedded pictures and folder art as sorted store URIs.

    Only the pictures that belong to ``tracks`` are read and profiled, each once. Folder art is
    gathered once per folder and then given to the folder's tracks, so a flat folder of many
    tracks and pictures never becomes a row for each pair. Tracks without a picture have no row.
    """
    pictures = folder_pictures(tracks, inventory, patterns)
    return images_of_tracks(tracks, art_index(embedded_artwork(tracks, artwork)), art_index(folder_artwork(artwork, pictures)))


def images_of_tracks(tracks: DataFrame, embedded: DataFrame, placed: DataFrame) -> DataFrame:
    """(path, images) from the profiled pictures embedded in ``tracks`` and those placed in their folders."""
    own = embedded.groupBy("path").agg(F.collect_set("uri").alias("own"))
    placed = placed.withColumn("folder", parent_folder(F.col("path")))
    shared = placed.groupBy("folder").agg(F.collect_set("uri").alias("shared"))
    keyed = tracks.select("path").distinct().withColumn("folder", parent_folder(F.col("path")))
    joined = keyed.join(own, "path", "left").join(shared, "folder", "left")
    images = F.array_union(F.coalesce("own", F.array().cast("array<string>")), F.coalesce("shared", F.array().cast("array<string>")))
    found = joined.filter(F.col("own").isNotNull() | F.col("shared").isNotNull())
    return found.select("path", F.array_sort(images).alias("images"))
