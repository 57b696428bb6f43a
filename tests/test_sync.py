"""Properties of the incremental rescan on the smallest tables."""

import pytest
from compare import rows_of_spark
from pyspark.sql import functions as F

from tunevault import jobs, schemas
from tunevault.catalog import Catalog, load_catalog, read_table
from tunevault.operators.artwork import profile_images
from tunevault.operators.search import build_text_index
from tunevault.plans.sync import planned_results, sync_catalog, write_sync
from tunevault.session import fresh_dir


@pytest.fixture(scope="module")
def inputs(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    return (
        load_catalog(spark, root),
        read_table(spark, root, "inventory"),
        read_table(spark, root, "scan_results"),
        read_table(spark, root, "artwork"),
    )


@pytest.fixture(scope="module")
def synced(inputs):
    catalog, inventory, results, artwork = inputs
    before = build_text_index(catalog)
    return sync_catalog(catalog, inventory, results, artwork, text_index=before)


def test_refreshed_index_equals_rebuild(synced):
    assert rows_of_spark(synced.text_index) == rows_of_spark(build_text_index(synced.catalog))


def test_quarantine_does_not_search_the_scan_log_again(inputs, synced):
    log = inputs[2].inputFiles()
    assert log and not set(log) & set(synced.quarantine.inputFiles())


def test_the_scan_log_is_shuffled_once(spark):
    # A made-up log: a replay, an older reading, and one planned with another mtime.
    log = [(1, "a", 5, "old"), (2, "a", 5, "new"), (2, "a", 5, "new"), (3, "a", 6, "moved on"), (4, "b", 7, "b"), (5, "c", 8, "c")]
    results = spark.createDataFrame(log, "seq long, path string, mtime_ms long, title string")
    plan = spark.createDataFrame([("a", 5), ("b", 7), ("c", None)], "path string, mtime_ms long")
    chosen = planned_results(results.hint("merge"), plan)
    assert sorted(tuple(r) for r in chosen.collect()) == [(2, "a", 5, "new"), (4, "b", 7, "b")]
    executed = chosen._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[-1]
    assert executed.count("Exchange hashpartitioning") == 2  # the log and the plan


def test_keys_unique_and_references_resolve(synced):
    cat = synced.catalog
    for table in (cat.artist, cat.album, cat.track):
        assert table.count() == table.select("uri").distinct().count()
    albums = cat.album.select(F.col("uri").alias("album"))
    assert cat.track.filter(F.col("album").isNotNull()).join(albums, "album", "left_anti").count() == 0
    artists = cat.artist.select("uri")
    for column in ("artists", "composers", "performers"):
        refs = cat.track.select(F.col(column).alias("uri")).filter(F.col("uri").isNotNull())
        assert refs.join(artists, "uri", "left_anti").count() == 0
    album_refs = cat.album.select(F.col("artists").alias("uri")).filter(F.col("uri").isNotNull())
    assert album_refs.join(artists, "uri", "left_anti").count() == 0


def test_second_sync_changes_nothing(inputs, synced):
    _, inventory, results, artwork = inputs
    again = sync_catalog(synced.catalog, inventory, results, artwork)
    assert rows_of_spark(again.catalog.track) == rows_of_spark(synced.catalog.track)
    assert rows_of_spark(again.catalog.album) == rows_of_spark(synced.catalog.album)


def rescan_rows(spark):
    """Made-up rescan of five files: one newer, one replayed, one too short, one of unknown length and one gone."""
    stored = [("kept.ogg", 10), ("newer.ogg", 10), ("gone.ogg", 10)]
    track = [(f"local:track:{p}", f"old {p}", None, None, None, None, "Folk", None, None, None, None, None, "old note", None, m) for p, m in stored]
    inventory = [("kept.ogg", 10), ("newer.ogg", 20), ("new.ogg", 5), ("short.ogg", 5), ("unread.ogg", 5)]
    tags = lambda title: {"title": [title], "artist": ["Ana Quill"]}
    results = [
        (1, "newer.ogg", 20, True, 900, tags("first read"), None, None),
        (4, "newer.ogg", 20, True, 900, tags("last read"), None, None),
        (2, "newer.ogg", 20, True, 900, tags("second read"), None, None),
        (9, "newer.ogg", 10, True, 900, tags("read before the file changed"), None, None),
        (3, "new.ogg", 5, True, 100, tags("new"), None, None),
        (3, "new.ogg", 5, True, 100, tags("new"), None, None),
        (5, "short.ogg", 5, True, 99, tags("short"), None, None),
        (6, "unread.ogg", 5, True, None, tags("unread"), None, None),
    ]
    catalog = Catalog(
        artist=spark.createDataFrame([], schemas.ARTIST), album=spark.createDataFrame([], schemas.ALBUM), track=spark.createDataFrame(track, schemas.TRACK)
    )
    listed = spark.createDataFrame([(p, m, None, None) for p, m in inventory], schemas.INVENTORY)
    return catalog, listed, spark.createDataFrame(results, schemas.SCAN_RESULTS), spark.createDataFrame([], schemas.ARTWORK)


def test_rescan_rules_by_hand(spark):
    catalog, inventory, results, artwork = rescan_rows(spark)
    result = sync_catalog(catalog, inventory, results, artwork)
    rows = {r["uri"].removeprefix("local:track:"): (r["name"], r["genre"], r["comment"]) for r in result.catalog.track.collect()}
    # The highest seq of the listed mtime wins, and no old value survives in a replaced row.
    assert rows == {"kept.ogg": ("old kept.ogg", "Folk", "old note"), "newer.ogg": ("last read", None, None), "new.ogg": ("new", None, None)}
    rejected = {(r["path"], r["seq"], r["stage"], r["reason"]) for r in result.quarantine.collect()}
    assert rejected == {("short.ogg", 5, "gate", "too short"), ("unread.ogg", 6, "gate", "no duration")}
    # Only the first planned file in path order is applied; the removal is not left out.
    limited = sync_catalog(catalog, inventory, results, artwork, limit=1).catalog.track
    assert {r["name"] for r in limited.collect()} == {"old kept.ogg", "old newer.ogg", "new"}


def test_a_batch_is_written_as_three_tables(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    batch = jobs._normalized(spark, root, fresh_dir(spark, "batch"))
    albums, artists = ({r["uri"] for r in t.collect()} for t in (batch.album, batch.artist))
    track = batch.track.collect()
    assert {r["album"] for r in track} - {None} == albums and len(albums) > 1
    assert {r[role] for r in track for role in ("artists", "composers", "performers")} - {None} <= artists
    assert {r["artists"] for r in batch.album.collect()} - {None} <= artists


def test_result_does_not_depend_on_partitioning(spark, inputs, synced):
    catalog, inventory, results, artwork = inputs
    spread = sync_catalog(catalog, inventory.repartition(7), results.repartition(3), artwork.repartition(5))
    assert rows_of_spark(spread.catalog.track) == rows_of_spark(synced.catalog.track)


def test_image_store_lasts_across_rescans(spark, data_dir, inputs):
    catalog, inventory, results, artwork = inputs
    stored = read_table(spark, f"{data_dir}/sf0.001", "image_store")
    # A made-up picture that no album uses.
    unused = stored.limit(1).withColumn("uri", F.lit("/local/unused.png")).withColumn("digest", F.lit("unused"))
    folder = fresh_dir(spark, "first")
    first = write_sync(spark, sync_catalog(catalog, inventory, results, artwork, image_store=stored.union(unused)), folder)
    store = read_table(spark, folder, "image_store")

    found = {r["uri"] for r in profile_images(artwork).filter("uri is not null").collect()}
    before = {r["uri"] for r in stored.collect()}
    used = {uri for r in first.album.collect() for uri in r["images"] or []}
    uris = [r["uri"] for r in store.collect()]
    assert len(uris) == len(set(uris)) > 0
    assert before & used <= set(uris) <= used & (before | found)

    again = sync_catalog(first, inventory, results, artwork, image_store=store)
    assert sorted(r["uri"] for r in again.image_store.collect()) == sorted(uris)
