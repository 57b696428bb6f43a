"""The incremental rescan as one composed plan.

diff the listing against the catalog -> plan add/update paths (optionally the first
N in path order) -> pick each planned path's scan result (same mtime, highest seq,
replays dropped) -> gate -> convert tags -> validate -> give albums and artists
content URIs -> collect art -> upsert -> prune -> store new pictures, drop unused ones
-> refresh the text index. Rejected files land in a quarantine table with a reason.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunevault.catalog import Catalog, with_lookups
from tunevault.operators import artwork as art
from tunevault.operators import ingest
from tunevault.operators.search import build_text_index, index_tasks, refresh_text_index
from tunevault.operators.upkeep import delete_paths, prune_albums, prune_artists, upsert
from tunevault.session import shared_dir


def _fixed(df: DataFrame) -> DataFrame:
    """Cut lineage at a stage boundary with a reliable checkpoint in the shared folder.

    Later stages read each boundary several times; without the cut every use would
    re-plan and re-run the whole history, and a lost executor would recompute it.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


@dataclass(frozen=True)
class SyncResult:
    catalog: Catalog
    diff: DataFrame
    quarantine: DataFrame  # path, seq, stage, reason
    image_store: DataFrame  # stored and newly found pictures that some album still uses
    text_index: DataFrame


def planned_results(scan_results: DataFrame, plan: DataFrame) -> DataFrame:
    """Each planned path's scan result: same mtime as listed, replays dropped, highest seq."""
    # Replays are copies, so the highest seq of a path is one result. Every step goes by path: the
    # log, with all its tags, is shuffled once.
    planned = plan.groupBy("path").agg(F.collect_set("mtime_ms").alias("__planned"))
    matching = scan_results.join(planned, "path").filter(F.array_contains("__planned", F.col("mtime_ms")))
    return matching.groupBy("path").agg(F.max_by(F.struct(*scan_results.columns), F.col("seq")).alias("__r")).select("__r.*")


@dataclass(frozen=True)
class AppliedResults:
    checked: DataFrame  # every gated-in result after validation (accepted flag, reason)
    quarantine: DataFrame  # path, seq, stage, reason
    art_tracks: DataFrame  # paths of accepted tracks with an album name
    rows: DataFrame  # normalized rows, one per accepted path (see ingest.normalized_rows)


def gate_and_validate(chosen: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Gate the chosen results and validate the tracks built from the rest.

    Returns the gate's rejects (path, seq, stage, reason) and every validated track
    with its ``accepted`` flag and ``reason``.
    """
    gated = chosen.withColumn("reason", ingest.gate_reason(F.col("playable"), F.col("duration")))
    gate_rejects = gated.filter(F.col("reason").isNotNull()).select("path", "seq", F.lit("gate").alias("stage"), "reason")
    built = ingest.tags_to_tracks(gated.filter(F.col("reason").isNull()))
    return gate_rejects, ingest.validate_tracks(built)


def _quarantined(gate_rejects: DataFrame, checked: DataFrame) -> DataFrame:
    valid_rejects = checked.filter(~F.col("accepted")).select("path", "seq", F.lit("validate").alias("stage"), "reason")
    return gate_rejects.unionByName(valid_rejects)


def quarantine(chosen: DataFrame) -> DataFrame:
    """Results a rescan would reject, with the stage (gate or validate) and the reason.

    Runs only the gate and validation; no artwork is read and nothing is normalized.
    """
    gate_rejects, checked = gate_and_validate(chosen)
    return _quarantined(gate_rejects, checked)


def apply_results(
    chosen: DataFrame,
    profiled: DataFrame,
    inventory: DataFrame,
    art_patterns: Sequence[str] = art.DEFAULT_ART_PATTERNS,
) -> AppliedResults:
    """Gate, convert, validate and normalize one result per path; collect their art.

    ``profiled`` holds the artwork's pictures of known formats without their bytes.
    """
    # The scan log is searched once: tracks and quarantine both come from the chosen results.
    gate_rejects, checked = gate_and_validate(_fixed(chosen))
    accepted = checked.filter(F.col("accepted"))
    art_tracks = art.art_tracks(accepted)
    placed = art.folder_artwork(profiled, art.folder_pictures(art_tracks, inventory, art_patterns))
    images = art.images_of_tracks(art_tracks, art.embedded_artwork(art_tracks, profiled), placed)
    rows = _fixed(ingest.normalized_rows(accepted, images))
    return AppliedResults(checked, _quarantined(gate_rejects, checked), art_tracks, rows)


def sync_catalog(
    catalog: Catalog,
    inventory: DataFrame,
    scan_results: DataFrame,
    artwork: DataFrame,
    *,
    force: bool = False,
    limit: int | None = None,
    included: Sequence[str] = (),
    excluded: Sequence[str] = ingest.DEFAULT_EXCLUDED_SUFFIXES,
    art_patterns: Sequence[str] = art.DEFAULT_ART_PATTERNS,
    image_store: DataFrame | None = None,
    text_index: DataFrame | None = None,
) -> SyncResult:
    diff = _fixed(ingest.scan_diff(inventory, catalog, force=force, included=included, excluded=excluded))
    if limit is None:
        plan = diff.filter(F.col("action").isin("add", "update"))
    else:
        plan = ingest.scan_plan(diff, limit)
    # Pictures are read once for their digests and once more for the bytes of those to be stored.
    profiled = _fixed(art.known_pictures(artwork))
    applied = apply_results(planned_results(scan_results, plan), profiled, inventory, art_patterns)
    rows = applied.rows

    removed = diff.filter(F.col("action") == "remove").select("path")
    kept = delete_paths(catalog.track, removed.unionByName(rows.select("path")))
    # Albums are pruned by the tracks, artists by both: each table is made once, then read by the next.
    track = _fixed(kept.unionByName(rows.select(*ingest.TRACK_COLUMNS)))
    album = _fixed(prune_albums(upsert(catalog.album, ingest.album_rows(rows)), track))
    artist = _fixed(prune_artists(upsert(catalog.artist, ingest.artist_rows(rows)), album, track))
    pruned = Catalog(artist=artist, album=album, track=track)

    # Pictures of applied tracks: embedded ones at the track path, folder art paired with it.
    in_folders = art.folder_artwork(profiled, art.folder_pictures(applied.art_tracks, inventory, art_patterns))
    found = art.distinct_pictures(art.embedded_artwork(applied.art_tracks, profiled).unionByName(in_folders))
    if image_store is not None:
        found = found.join(image_store.select("uri"), "uri", "left_anti")
    store = art.with_content(art.prune_image_store(found, pruned.album, pruned.track), artwork)
    if image_store is not None:
        store = art.prune_image_store(image_store, pruned.album, pruned.track).unionByName(store, allowMissingColumns=True)

    if text_index is None:
        index = build_text_index(with_lookups(pruned), tasks=index_tasks(pruned))
    else:
        index = refresh_text_index(with_lookups(catalog), text_index, with_lookups(pruned))
    return SyncResult(
        catalog=pruned,
        diff=diff,
        quarantine=applied.quarantine,
        image_store=store,
        text_index=index,
    )


def write_sync(spark: SparkSession, result: SyncResult, out_dir: str) -> Catalog:
    """Write every table of a sync to a new folder, which the next rescan can start from.

    Returns the catalog read back. Unused pictures are not in the written store, which is how
    they are deleted.
    """
    from tunevault.operators.text_index import write_text_index
    from tunevault.sources.tables import read_catalog, write_tables

    write_tables(
        {
            "artist": result.catalog.artist,
            "album": result.catalog.album,
            "track": result.catalog.track,
            "quarantine": result.quarantine,
            "image_store": result.image_store,
        },
        out_dir,
    )
    written = read_catalog(spark, out_dir)
    write_text_index(result.text_index, f"{out_dir.rstrip('/')}/fts.parquet")
    return written
