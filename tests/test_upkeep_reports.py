"""Merged artists, moved files, catalog faults, the collection's summary and a scan's progress, worked out by hand."""

import datetime

from tunevault import schemas
from tunevault.catalog import Catalog
from tunevault.operators import duplicates, health
from tunevault.session import fresh_dir
from tunevault.streaming import progress


def table(spark, schema, *rows):
    return spark.createDataFrame([tuple(row.get(f.name) for f in schema) for row in rows], schema)


def catalog(spark, artist=(), album=(), track=()):
    return Catalog(table(spark, schemas.ARTIST, *artist), table(spark, schemas.ALBUM, *album), table(spark, schemas.TRACK, *track))


def test_artists_merge_by_id_then_by_an_unambiguous_name(spark):
    artists = [
        dict(uri="b", name="Orla Finch", musicbrainz_id="1"), dict(uri="a", name="O. Finch", musicbrainz_id="1"),
        dict(uri="c", name="ORLA FINCH", sortname="Finch, Orla"),
        dict(uri="d", name="Tern", musicbrainz_id="2"), dict(uri="e", name="tern", musicbrainz_id="3"), dict(uri="f", name="TERN"), dict(uri="g", name="Tern"),
        dict(uri="h", name="Élan"), dict(uri="i", name="élan"),
    ]
    tracks = [dict(uri="t1", artists="c", composers="b", comment="x"), dict(uri="t2", performers="g"), dict(uri="t3", artists="elsewhere"), dict(uri="t4")]
    stored = catalog(spark, artists, [dict(uri="m", name="M", artists="b"), dict(uri="n", name="N")], tracks)
    groups = duplicates.artist_groups(stored.artist)
    merged = duplicates.merge_artists(stored, groups)
    got = {r["uri"]: r.asDict() for r in duplicates.artist_uses(merged, groups).collect()}
    assert {u: r["merged"] for u, r in got.items()} == {"a": ["a", "b", "c"], "d": ["d"], "e": ["e"], "f": ["f", "g"], "h": ["h"], "i": ["i"]}
    assert got["a"] == dict(uri="a", name="O. Finch", sortname="Finch, Orla", musicbrainz_id="1", merged=["a", "b", "c"], tracks=1, albums=1)
    assert (got["f"]["tracks"], got["h"]["tracks"], got["h"]["albums"]) == (1, 0, 0)
    assert {r["uri"]: (r["artists"], r["composers"], r["performers"], r["comment"]) for r in merged.track.collect()} == {
        "t1": ("a", "a", None, "x"), "t2": (None, None, "f", None), "t3": ("elsewhere", None, None, None), "t4": (None,) * 4}
    assert sorted((r["uri"], r["artists"]) for r in merged.album.fillna("-").collect()) == [("m", "a"), ("n", "-")]
    assert merged.artist.count() == 6 and merged.track.columns == stored.track.columns


def test_every_fault_of_a_catalog_is_listed_once(spark):
    stored = catalog(
        spark, [dict(uri="ann", name="Ann")],
        [dict(uri="m", name="M", artists="bob", date="1999-1", images=["p", "q", "q", None]), dict(uri="n", name="N", artists="ann", date="2001-13")],
        [dict(uri="t", name="T", album="gone", artists="ann", composers="", performers="bob", date="2001\n"), dict(uri="u", name="U", album="m")],
    )
    faults = health.check_catalog(stored, table(spark, schemas.IMAGE_STORE, dict(uri="p")))
    assert sorted(map(tuple, faults.collect())) == [
        ("album", "m", "artists", "bob", "missing row"), ("album", "m", "date", "1999-1", "malformed date"), ("album", "m", "images", "q", "lost picture"),
        ("track", "t", "album", "gone", "missing row"), ("track", "t", "composers", "", "missing row"),
        ("track", "t", "date", "2001\n", "malformed date"), ("track", "t", "performers", "bob", "missing row"),
    ]
    assert health.check_catalog(catalog(spark), table(spark, schemas.IMAGE_STORE)).count() == 0


def test_summary_counts_an_album_of_two_years_once(spark):
    tracks = [dict(uri="1", album="m", artists="a", genre="Folk", length=5), dict(uri="2", album="m", artists="b", genre="Folk", date="2002-03", length=7),
              dict(uri="3", artists="a", date="soon")]
    stored = catalog(spark, album=[dict(uri="m", name="M", date="2001")], track=tracks)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in health.collection_summary(stored).collect()}
    assert got == {
        ("genre and year", "Folk", "2001"): (1, 1, 1, 5), ("genre and year", "Folk", "2002"): (1, 1, 1, 7), ("genre and year", None, None): (1, 0, 1, 0),
        ("genre", "Folk", None): (2, 1, 2, 12), ("genre", None, None): (1, 0, 1, 0),
        ("year", None, "2001"): (1, 1, 1, 5), ("year", None, "2002"): (1, 1, 1, 7), ("year", None, None): (1, 0, 1, 0), ("all", None, None): (3, 1, 2, 12),
    }
    assert [tuple(r) for r in health.collection_summary(catalog(spark)).collect()] == [("all", None, None, 0, 0, 0, 0)]


def test_progress_counts_late_and_repeated_entries_in_their_hour(spark):
    log, counts, state = (fresh_dir(spark, name) for name in ("log", "counts", "state"))

    def write(*entries):
        rows = [dict(seq=seq, path=f"{seq}.mp3", playable=length is not None, duration=length, scanned_at=datetime.datetime(2026, 5, 1, hour, minute)) for seq, hour, minute, length in entries]
        table(spark, schemas.SCAN_RESULTS, *rows).coalesce(1).write.mode("append").parquet(log)

    def read():
        progress.follow_scan(spark, log, counts, state, files_per_batch=1)
        return [(r["hour"].hour, r["files"], r["failed"], r["done"]) for r in progress.scan_progress(spark, counts).orderBy("hour").collect()]

    write((1, 8, 0, 500), (2, 8, 59, None))
    write((3, 10, 0, 99), (2, 8, 59, None))
    assert read() == [(8, 2, 1, 2), (10, 1, 1, 3)]
    write((4, 7, 30, 100), (1, 8, 0, 500), (5, 8, 10, 800))
    assert read() == [(7, 1, 0, 1), (8, 3, 1, 4), (10, 1, 1, 5)]
    assert read() == [(7, 1, 0, 1), (8, 3, 1, 4), (10, 1, 1, 5)]


def test_many_small_log_files_are_one_batch(spark):
    log, counts, state = (fresh_dir(spark, name) for name in ("log", "counts", "state"))
    rows = [dict(seq=i, path=f"{i}.mp3", playable=True, duration=500, scanned_at=datetime.datetime(2026, 5, 1, 8)) for i in range(120)]
    table(spark, schemas.SCAN_RESULTS, *rows).coalesce(1).write.option("maxRecordsPerFile", 1).parquet(log)
    progress.follow_scan(spark, log, counts, state)
    assert [(r["files"], r["batch"]) for r in spark.read.parquet(counts).collect()] == [(120, 0)]
