"""Ready-to-run jobs over a folder of catalog tables.

Each job takes a session and the folder holding ``<table>.parquet`` files, runs one
operator with the parameters a media library uses by default (or a representative
query), and returns a DataFrame. Jobs that write tables write them to a fresh
folder under the session's shared folder and return what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunevault.catalog import Catalog, load_catalog, read_table, with_lookups
from tunevault.operators import artwork as art
from tunevault.operators import browse, changes, duplicates, facets, health, ingest, lookup, pages, search, text_index, upkeep, views
from tunevault.plans.sync import planned_results, quarantine, write_sync
from tunevault.plans.sync import sync_catalog as run_sync
from tunevault.session import fresh_dir
from tunevault.sources import tables

# The moment the recency listings are measured from: 2027-01-01 00:00 UTC, epoch seconds.
LISTING_NOW = 1798761600
LAST_WEEK_SECONDS = 604800
LAST_MONTH_SECONDS = 2592000
MEDIA_ROOT = "/music"
COMPILATION_ARTIST = "Various Artists"


def _compilation_keys(spark: SparkSession, root: str) -> DataFrame:
    """URIs of every artist row named exactly like the compilation artist."""
    return read_table(spark, root, "artist").filter(F.col("name") == COMPILATION_ARTIST).select("uri")


def _uri_keys(spark: SparkSession, root: str) -> DataFrame:
    terms = read_table(spark, root, "search_terms")
    return terms.filter(F.col("field") == "uri").select(F.col("value").alias("uri")).distinct()


# ---------------------------------------------------------------- views and lookups


def tracks_view(spark: SparkSession, root: str) -> DataFrame:
    return views.tracks_view(load_catalog(spark, root))


def albums_view(spark: SparkSession, root: str) -> DataFrame:
    return views.albums_view(load_catalog(spark, root))


def search_view(spark: SparkSession, root: str) -> DataFrame:
    return views.search_view(load_catalog(spark, root))


def nest_tracks(spark: SparkSession, root: str) -> DataFrame:
    return views.nest_tracks(load_catalog(spark, root))


def scan_tracks(spark: SparkSession, root: str) -> DataFrame:
    return views.scan_tracks(load_catalog(spark, root))


def skip_invalid_rows(spark: SparkSession, root: str) -> DataFrame:
    return views.track_validity(load_catalog(spark, root))


def lookup_track(spark: SparkSession, root: str) -> DataFrame:
    return lookup.lookup_tracks(load_catalog(spark, root), _uri_keys(spark, root))


def lookup_album(spark: SparkSession, root: str) -> DataFrame:
    return lookup.album_tracks(load_catalog(spark, root))


def lookup_artist(spark: SparkSession, root: str) -> DataFrame:
    return lookup.artist_tracks(load_catalog(spark, root))


def track_exists(spark: SparkSession, root: str) -> DataFrame:
    return lookup.track_exists(load_catalog(spark, root), _uri_keys(spark, root))


def count_tracks(spark: SparkSession, root: str) -> DataFrame:
    return lookup.count_tracks(load_catalog(spark, root))


# ---------------------------------------------------------------- browse and facets


def browse_tracks(spark: SparkSession, root: str) -> DataFrame:
    filters = {"albumartist": _compilation_keys(spark, root), "genre": "Rock", "date": "19"}
    return browse.browse_tracks(load_catalog(spark, root), filters)


def browse_albums(spark: SparkSession, root: str) -> DataFrame:
    return browse.browse_albums(load_catalog(spark, root), {"genre": "Jazz", "date": "20"})


def browse_artists(spark: SparkSession, root: str) -> DataFrame:
    return browse.browse_artists(load_catalog(spark, root))


def browse_grouped(spark: SparkSession, root: str) -> DataFrame:
    return browse.browse_grouped(load_catalog(spark, root), {"genre": "Rock", "date": "19"})


def filter_date_prefix(spark: SparkSession, root: str) -> DataFrame:
    return browse.filtered_tracks(load_catalog(spark, root), {"date": "20_0"}).select("uri", "date")


def filter_max_age(spark: SparkSession, root: str) -> DataFrame:
    tracks = browse.filtered_tracks(load_catalog(spark, root), {"max-age": 15552000}, now=LISTING_NOW)
    return tracks.select("uri", "last_modified")


def updated_last_week(spark: SparkSession, root: str) -> DataFrame:
    return browse.updated_within(load_catalog(spark, root), LAST_WEEK_SECONDS, LISTING_NOW)


def updated_last_month(spark: SparkSession, root: str) -> DataFrame:
    return browse.updated_within(load_catalog(spark, root), LAST_MONTH_SECONDS, LISTING_NOW)


def date_facets(spark: SparkSession, root: str) -> DataFrame:
    return facets.date_facets(load_catalog(spark, root), "%Y-%m-%d")


def release_years(spark: SparkSession, root: str) -> DataFrame:
    return facets.release_years(load_catalog(spark, root))


def genre_facets(spark: SparkSession, root: str) -> DataFrame:
    return facets.genre_facets(load_catalog(spark, root))


def distinct_values(spark: SparkSession, root: str) -> DataFrame:
    return facets.distinct_values(load_catalog(spark, root), "albumartist", [("genre", "Rock")])


def order_by_name(spark: SparkSession, root: str) -> DataFrame:
    return browse.order_by_name(load_catalog(spark, root))


def album_track_order(spark: SparkSession, root: str) -> DataFrame:
    return browse.album_track_order(load_catalog(spark, root))


def artist_sortname_order(spark: SparkSession, root: str) -> DataFrame:
    return browse.artist_sortname_order(load_catalog(spark, root))


def artist_discography(spark: SparkSession, root: str) -> DataFrame:
    return browse.artist_discography(load_catalog(spark, root))


def drilldown_refs(spark: SparkSession, root: str) -> DataFrame:
    catalog = load_catalog(spark, root)
    where = {"genre": "Rock"}
    albums = browse.drilldown_albums(catalog, where).select(F.lit("album").alias("source"), "uri", "name")
    artists = browse.drilldown_artists(catalog, where).select(F.lit("artist").alias("source"), "uri", "name")
    return albums.unionByName(artists)


# ---------------------------------------------------------------- search


def search_exact(spark: SparkSession, root: str) -> DataFrame:
    terms = [("artist", COMPILATION_ARTIST), ("genre", "Rock"), ("track_no", "3")]
    return search.search_exact(load_catalog(spark, root), terms)


def search_exact_any(spark: SparkSession, root: str) -> DataFrame:
    return search.search_exact_any(load_catalog(spark, root), COMPILATION_ARTIST)


def fulltext_field(spark: SparkSession, root: str) -> DataFrame:
    return search.fulltext(load_catalog(spark, root), [("album", "Night River")])


def fulltext_any(spark: SparkSession, root: str) -> DataFrame:
    return search.fulltext(load_catalog(spark, root), [("any", "ghost 夜")])


def fulltext_prefix(spark: SparkSession, root: str) -> DataFrame:
    return search.fulltext_prefix(load_catalog(spark, root), "track_name", "Sil")


def fulltext_phrase(spark: SparkSession, root: str) -> DataFrame:
    return search.fulltext_phrase(load_catalog(spark, root), "comment", "summer city")


def fulltext_boolean(spark: SparkSession, root: str) -> DataFrame:
    return search.fulltext_boolean(
        load_catalog(spark, root), "track_name", all_of=["night"], any_of=["river", "ocean"], none_of=["live"]
    )


def fulltext_near(spark: SparkSession, root: str) -> DataFrame:
    return search.fulltext_near(load_catalog(spark, root), "comment", "fire", "river", 10)


def fulltext_intersect(spark: SparkSession, root: str) -> DataFrame:
    terms = [("track_name", "love"), ("artist", "the"), ("any", "rock")]
    return search.fulltext(load_catalog(spark, root), terms)


def search_scoped(spark: SparkSession, root: str) -> DataFrame:
    scopes = [
        {"genre": "Rock", "date": "19"},
        {"artist": _compilation_keys(spark, root)},
        {},
        {"bogus": "x"},
    ]
    return search.search_scoped(load_catalog(spark, root), [("any", "night")], scopes)


def search_page(spark: SparkSession, root: str) -> DataFrame:
    return search.search_page(load_catalog(spark, root), [("any", "love")], limit=100, offset=100)


def search_library(spark: SparkSession, root: str) -> DataFrame:
    """The second page of a search for 'night' among a genre's tracks of one century and all compilations."""
    uris = ["local:directory?type=album&genre=Rock&date=19", "local:directory", "local:track:x"]
    scopes = [*search.uri_scopes(uris), {"artist": _compilation_keys(spark, root)}]
    return search.search_library(load_catalog(spark, root), [("any", "night")], scopes, limit=50, offset=10)


def open_pages(spark: SparkSession, root: str) -> DataFrame:
    """The pages of the artists and albums that users' searches name."""
    return pages.open_pages(load_catalog(spark, root), read_table(spark, root, "search_terms"))


def facet_pages(spark: SparkSession, root: str) -> DataFrame:
    return pages.facet_pages(load_catalog(spark, root))


def duplicate_tracks(spark: SparkSession, root: str) -> DataFrame:
    return duplicates.duplicate_tracks(load_catalog(spark, root))


def merge_artists(spark: SparkSession, root: str) -> DataFrame:
    """Artists after merging, with their numbers of tracks and albums; the merged catalog is written to a fresh folder."""
    folder = fresh_dir(spark, "merged")
    catalog = load_catalog(spark, root)
    tables.write_tables({"groups": duplicates.artist_groups(catalog.artist)}, folder)
    groups = spark.read.parquet(f"{folder}/groups.parquet")
    merged = duplicates.merge_artists(catalog, groups)
    tables.write_tables({"artist": merged.artist, "album": merged.album, "track": merged.track}, folder)
    return duplicates.artist_uses(load_catalog(spark, folder), groups)


def check_catalog(spark: SparkSession, root: str) -> DataFrame:
    return health.check_catalog(load_catalog(spark, root), read_table(spark, root, "image_store"))


def collection_summary(spark: SparkSession, root: str) -> DataFrame:
    return health.collection_summary(load_catalog(spark, root))


def batch_search(spark: SparkSession, root: str) -> DataFrame:
    result = search.batch_search(load_catalog(spark, root), read_table(spark, root, "search_terms"))
    return result.results


def batch_search_errors(spark: SparkSession, root: str) -> DataFrame:
    """Requests of the search batch that name an unknown field: (request_id, field, reason)."""
    return search.request_errors(read_table(spark, root, "search_terms"))


def build_text_index(spark: SparkSession, root: str) -> DataFrame:
    return search.build_text_index(load_catalog(spark, root))


# ---------------------------------------------------------------- ingest steps


def _inputs(spark: SparkSession, root: str):
    return (
        load_catalog(spark, root),
        read_table(spark, root, "inventory"),
        read_table(spark, root, "scan_results"),
        read_table(spark, root, "artwork"),
    )


def eligible_files(spark: SparkSession, root: str) -> DataFrame:
    return ingest.eligible_files(read_table(spark, root, "inventory"))


def key_inventory(spark: SparkSession, root: str) -> DataFrame:
    return ingest.key_inventory(read_table(spark, root, "inventory"), MEDIA_ROOT)


def resolve_locations(spark: SparkSession, root: str) -> DataFrame:
    stored = read_table(spark, root, "track").select("uri")
    return ingest.resolve_locations(stored.unionByName(_uri_keys(spark, root)), MEDIA_ROOT)


def scan_diff(spark: SparkSession, root: str) -> DataFrame:
    catalog, inventory, _, _ = _inputs(spark, root)
    return ingest.scan_diff(inventory, catalog)


def scan_plan(spark: SparkSession, root: str) -> DataFrame:
    catalog, inventory, _, _ = _inputs(spark, root)
    return ingest.scan_plan(ingest.scan_diff(inventory, catalog), limit=1000)


def audio_gate(spark: SparkSession, root: str) -> DataFrame:
    return ingest.audio_gate(read_table(spark, root, "scan_results")).select("seq", "path", "accepted", "reason")


def _built(spark: SparkSession, root: str) -> DataFrame:
    gated = ingest.audio_gate(read_table(spark, root, "scan_results"))
    return ingest.tags_to_tracks(gated.filter("accepted"))


def tags_to_tracks(spark: SparkSession, root: str) -> DataFrame:
    return _built(spark, root).select(*ingest.TAGGED_COLUMNS)


def validate_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Every built track with the verdict on it; rejected ones are also written to a quarantine table."""
    checked = ingest.validate_tracks(_built(spark, root))
    rejected = checked.filter(~F.col("accepted")).select("path", "seq", "reason")
    tables.write_tables({"quarantine": rejected}, fresh_dir(spark, "validated"))
    return checked.select("seq", "uri", "name", "has_album", "accepted", "reason")


def _accepted(spark: SparkSession, root: str) -> DataFrame:
    return ingest.validate_tracks(_built(spark, root)).filter("accepted")


def assign_entity_ids(spark: SparkSession, root: str) -> DataFrame:
    return ingest.assign_entity_ids(_accepted(spark, root))


def _normalized(spark: SparkSession, root: str, folder: str) -> Catalog:
    """Write the accepted tracks' stored rows, and their albums and artists, and read them back."""
    accepted = _accepted(spark, root)
    # Pictures are profiled only for accepted tracks: rejected ones never reach an album.
    images = art.track_artwork(
        art.art_tracks(accepted), read_table(spark, root, "artwork"), read_table(spark, root, "inventory")
    )
    # All three tables come from one written batch, so the scan log and artwork are read once.
    tables.write_tables({"batch": ingest.normalized_rows(accepted, images)}, folder)
    rows = spark.read.parquet(f"{folder}/batch.parquet")
    tables.write_tables({"artist": ingest.artist_rows(rows), "album": ingest.album_rows(rows), "track": rows.select(*ingest.TRACK_COLUMNS)}, folder)
    return load_catalog(spark, folder)


def normalize_tracks(spark: SparkSession, root: str) -> DataFrame:
    """Stored rows of the scan log's accepted tracks; their albums and artists are written beside them."""
    return _normalized(spark, root, fresh_dir(spark, "normalized")).track


def upsert_catalog(spark: SparkSession, root: str) -> DataFrame:
    """The track table with the scan log's tracks in it; all three tables are written to a fresh folder."""
    batch = _normalized(spark, root, fresh_dir(spark, "normalized"))
    folder = fresh_dir(spark, "upserted")
    after = upkeep.upsert_catalog(load_catalog(spark, root), batch.track, batch.album, batch.artist)
    tables.write_tables({"artist": after.artist, "album": after.album, "track": after.track}, folder)
    return read_table(spark, folder, "track")


def delete_tracks(spark: SparkSession, root: str) -> DataFrame:
    catalog, inventory, _, _ = _inputs(spark, root)
    return upkeep.delete_tracks(catalog, ingest.scan_diff(inventory, catalog))


def prune_albums(spark: SparkSession, root: str) -> DataFrame:
    catalog = load_catalog(spark, root)
    return upkeep.prune_albums(catalog.album, catalog.track)


def prune_artists(spark: SparkSession, root: str) -> DataFrame:
    return upkeep.prune_catalog(load_catalog(spark, root)).artist


# ---------------------------------------------------------------- artwork


def image_dimensions(spark: SparkSession, root: str) -> DataFrame:
    return art.image_dimensions(read_table(spark, root, "album"))


def album_images(spark: SparkSession, root: str) -> DataFrame:
    return art.album_image_entries(read_table(spark, root, "album"))


def track_images(spark: SparkSession, root: str) -> DataFrame:
    catalog = load_catalog(spark, root)
    return art.track_images(catalog.track, catalog.album)


def referenced_images(spark: SparkSession, root: str) -> DataFrame:
    return art.referenced_images(read_table(spark, root, "album"))


def profile_images(spark: SparkSession, root: str) -> DataFrame:
    return art.profile_images(read_table(spark, root, "artwork")).select("art_id", "format", "width", "height")


def store_images(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct picture found; those the store lacks are written to a fresh folder, to be added to it."""
    folder = fresh_dir(spark, "pictures")
    tables.write_tables({"found": art.store_images(read_table(spark, root, "artwork"), keep_content=True)}, folder)
    found = spark.read.parquet(f"{folder}/found.parquet")
    stored = read_table(spark, root, "image_store").select("digest")
    tables.write_tables({"added": found.join(stored, "digest", "left_anti")}, folder)
    return found.drop("content")


def prune_images(spark: SparkSession, root: str) -> DataFrame:
    """Every stored picture and whether it is used; the store without unused ones is written anew."""
    catalog = load_catalog(spark, root)
    store = art.store_images(read_table(spark, root, "artwork"), keep_content=True)
    tables.write_tables({"image_store": art.prune_image_store(store, catalog.album, catalog.track)}, fresh_dir(spark, "pruned"))
    return art.prune_images(store, catalog.album, catalog.track).select("uri", "used")


def match_folder_art(spark: SparkSession, root: str) -> DataFrame:
    return art.match_folder_art(art.art_tracks(_built(spark, root)), read_table(spark, root, "inventory"))


def track_artwork(spark: SparkSession, root: str) -> DataFrame:
    return art.track_artwork(
        art.art_tracks(_built(spark, root)), read_table(spark, root, "artwork"), read_table(spark, root, "inventory")
    )


# ---------------------------------------------------------------- whole runs and storage


def quarantine_report(spark: SparkSession, root: str) -> DataFrame:
    """Files the next rescan would reject: (path, seq, stage, reason), stage 'gate' or 'validate'."""
    catalog, inventory, scan_results, _ = _inputs(spark, root)
    plan = ingest.scan_diff(inventory, catalog).filter(F.col("action").isin("add", "update"))
    return quarantine(planned_results(scan_results, plan))


def _sync(spark: SparkSession, root: str, label: str, **options) -> DataFrame:
    catalog, inventory, scan_results, artwork = _inputs(spark, root)
    result = run_sync(catalog, inventory, scan_results, artwork, **options)
    return write_sync(spark, result, fresh_dir(spark, label)).track


def sync_catalog(spark: SparkSession, root: str) -> DataFrame:
    return _sync(spark, root, "sync")


def sync_catalog_forced(spark: SparkSession, root: str) -> DataFrame:
    return _sync(spark, root, "sync-forced", force=True)


def sync_catalog_limited(spark: SparkSession, root: str) -> DataFrame:
    return _sync(spark, root, "sync-limited", limit=1000)


def image_store_sync(spark: SparkSession, root: str) -> DataFrame:
    """The image store after a rescan: stored and new pictures that a remaining album uses.

    The rescan's tables, the new store among them, are written to a fresh folder.
    """
    catalog, inventory, scan_results, artwork = _inputs(spark, root)
    result = run_sync(catalog, inventory, scan_results, artwork, image_store=read_table(spark, root, "image_store"))
    folder = fresh_dir(spark, "image-store")
    write_sync(spark, result, folder)
    return read_table(spark, folder, "image_store").drop("content")


def refresh_text_index(spark: SparkSession, root: str) -> DataFrame:
    catalog, inventory, scan_results, artwork = _inputs(spark, root)
    before = search.build_text_index(with_lookups(catalog))
    result = run_sync(catalog, inventory, scan_results, artwork, text_index=before)
    return result.text_index


def search_after_rescan(spark: SparkSession, root: str) -> DataFrame:
    """Answers to the batch of user searches on the rescanned catalog, from its stored text index.

    The rescan's tables and the requests that name an unknown field are written to a fresh folder.
    """
    catalog, inventory, scan_results, artwork = _inputs(spark, root)
    folder = fresh_dir(spark, "searched")
    after = write_sync(spark, run_sync(catalog, inventory, scan_results, artwork), folder)
    requests = read_table(spark, root, "search_terms")
    tables.write_tables({"search_errors": search.request_errors(requests)}, folder)
    return text_index.search_text_index(after, f"{folder}/fts.parquet", requests)


def rescan_changes(spark: SparkSession, root: str) -> DataFrame:
    """What the next rescan adds, removes and changes, with the names of the changed fields."""
    catalog, inventory, scan_results, artwork = _inputs(spark, root)
    return changes.track_changes(catalog, run_sync(catalog, inventory, scan_results, artwork).catalog)


def write_catalog(spark: SparkSession, root: str) -> DataFrame:
    return tables.write_catalog(spark, load_catalog(spark, root), fresh_dir(spark, "catalog"))


def clear_catalog(spark: SparkSession, root: str) -> DataFrame:
    return tables.clear_catalog(spark, load_catalog(spark, root), fresh_dir(spark, "cleared"))
