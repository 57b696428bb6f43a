"""Diff, plan, gate, tag conversion, validation, entity URIs and normalization."""

import datetime

from pyspark.sql import functions as F

from tunevault import schemas
from tunevault.catalog import Catalog
from tunevault.operators import ingest

TS = datetime.datetime(2026, 12, 12)


def results(spark, rows):
    full = [(seq, path, 1000, playable, duration, tags, None, TS) for seq, path, playable, duration, tags in rows]
    return spark.createDataFrame(full, schemas.SCAN_RESULTS)


def catalog_of(spark, tracks, albums=()):
    track_rows = [
        (uri, name, album, None, None, None, None, None, None, date, None, None, None, None, lm)
        for uri, name, album, date, lm in tracks
    ]
    album_rows = [(uri, "Album", None, None, None, date, None, None) for uri, date in albums]
    return Catalog(
        artist=spark.createDataFrame([], schemas.ARTIST),
        album=spark.createDataFrame(album_rows, schemas.ALBUM),
        track=spark.createDataFrame(track_rows, schemas.TRACK),
    )


def test_audio_gate_boundaries_and_replays(spark):
    rows = [
        (1, "a.wav", True, 99, {}),
        (2, "b.wav", True, 100, {}),
        (3, "c.wav", True, 101, {}),
        (4, "d.wav", False, 500, {}),
        (5, "e.wav", None, None, None),
        (6, "f.wav", True, None, {}),
        (6, "f.wav", True, None, {}),
    ]
    got = {r["seq"]: (r["accepted"], r["reason"]) for r in ingest.audio_gate(results(spark, rows)).collect()}
    assert got == {
        1: (False, "too short"),
        2: (True, None),
        3: (True, None),
        4: (False, "not playable"),
        5: (False, "not playable"),
        6: (False, "no duration"),
    }


def test_tags_to_tracks_and_fallback(spark):
    good = {
        "title": ["  Padded  "],
        "artist": ["A", "B"],
        "track_no": [" 3 "],
        "date": ["2001-02"],
        "encoder": ["x"],
        "album": ["Disc"],
    }
    bad_number = {"title": ["T"], "track_no": ["3/12"], "artist": ["A"]}
    bad_date = {"title": ["T"], "date": ["31-12-2006"]}
    rows = [(1, "x y/01 Song.flac", True, 1000, good), (2, "x/2.mp3", True, 1000, bad_number), (3, "x/3.mp3", True, 1000, bad_date)]
    built = {r["seq"]: r for r in ingest.tags_to_tracks(results(spark, rows)).collect()}
    assert built[1]["uri"] == "local:track:x%20y/01%20Song.flac"
    assert built[1]["name"] == "  Padded  "
    assert built[1]["artist_names"] == ["A", "B"]
    assert built[1]["track_no"] == 3 and built[1]["date"] == "2001-02" and not built[1]["fallback"]
    for seq, name in ((2, "2.mp3"), (3, "3.mp3")):
        assert built[seq]["fallback"] and built[seq]["name"] == name
        assert built[seq]["artist_names"] == [] and built[seq]["track_no"] is None and built[seq]["length"] == 1000


def test_validate_tracks(spark):
    rows = [
        (1, "d/%41 b.mp3", True, 1000, {"artist": ["A"]}),
        (2, "d/2.mp3", True, 1000, {"title": ["T"], "artist": ["A", ""]}),
        (3, "d/3.mp3", True, 1000, {"title": ["T"], "composer": ["C"], "albumartist": [""], "album": ["X"]}),
        (4, "d/4.mp3", True, 1000, {"title": [""], "album": [""]}),
    ]
    checked = {r["seq"]: r for r in ingest.validate_tracks(ingest.tags_to_tracks(results(spark, rows))).collect()}
    assert checked[1]["accepted"] and checked[1]["name"] == "%41 b.mp3"
    assert checked[2]["reason"] == "nameless artist"
    assert checked[3]["reason"] == "nameless artist"
    assert checked[4]["accepted"] and checked[4]["name"] == "4.mp3" and not checked[4]["has_album"]


def test_entity_ids_follow_their_laws(spark):
    disc = {"album": ["Set"], "albumartist": ["P"], "num_discs": ["2"], "artist": ["P"], "title": ["t"]}
    rows = [
        (1, "s/1-01.mp3", True, 1000, {**disc, "num_tracks": ["10"]}),
        (2, "s/2-01.mp3", True, 1000, {**disc, "num_tracks": ["12"]}),
        (3, "s/x.mp3", True, 1000, {**disc, "album": ["set"]}),
        (4, "s/y.mp3", True, 1000, {**disc, "artist": ["P "]}),
    ]
    accepted = ingest.validate_tracks(ingest.tags_to_tracks(results(spark, rows))).filter("accepted")
    ids = ingest.assign_entity_ids(accepted).collect()
    albums = {r["name"]: r["uri"] for r in ids if r["kind"] == "album"}
    artists = {r["name"]: r["uri"] for r in ids if r["kind"] == "artist"}
    assert set(albums) == {"Set", "set"} and albums["Set"] != albums["set"]
    assert set(artists) == {"P", "P "} and all(u.startswith("local:artist:md5:") for u in artists.values())
    tracks, album_rows, _ = ingest.normalize_tracks(accepted)
    per_path = {r["uri"]: r["album"] for r in tracks.collect()}
    assert per_path["local:track:s/1-01.mp3"] == per_path["local:track:s/2-01.mp3"] == albums["Set"]
    assert album_rows.filter(F.col("uri") == albums["Set"]).count() == 1


def test_highest_seq_wins_whole_row(spark):
    rows = [
        (7, "a/1.mp3", True, 1000, {"title": ["new"], "genre": ["Jazz"]}),
        (3, "a/1.mp3", True, 2000, {"title": ["old"], "comment": ["kept?"]}),
    ]
    accepted = ingest.validate_tracks(ingest.tags_to_tracks(results(spark, rows))).filter("accepted")
    track, _, _ = ingest.normalize_tracks(accepted)
    (row,) = track.collect()
    assert (row["name"], row["genre"], row["comment"], row["length"]) == ("new", "Jazz", None, 1000)


def test_scan_diff_classes(spark):
    catalog = catalog_of(
        spark,
        [
            ("local:track:gone.mp3", "g", None, None, 5),
            ("local:track:locked/x.mp3", "x", None, None, 5),
            ("local:track:same.mp3", "s", None, None, 5),
            ("local:track:newer.mp3", "n", None, None, 5),
            ("local:track:older.mp3", "o", None, None, 5),
            ("local:track:nulltime.mp3", "t", None, None, None),
            ("local:track:bad%20date.mp3", "b", None, "31-12-2006", 5),
            ("local:track:bad-album.mp3", "b", "local:album:1", None, 5),
        ],
        albums=[("local:album:1", "12-1996")],
    )
    inventory = spark.createDataFrame(
        [
            ("locked", None, "Permission denied", 13),
            ("same.mp3", 5, None, None),
            ("newer.mp3", 6, None, None),
            ("older.mp3", 4, None, None),
            ("nulltime.mp3", 4, None, None),
            ("bad date.mp3", 5, None, None),
            ("bad-album.mp3", 5, None, None),
            ("new.MP3", 1, None, None),
            ("_intro.mp3", 1, None, None),
            (".hidden/a.mp3", 1, None, None),
            ("cover.JPG", 1, None, None),
            ("README", 1, None, None),
        ],
        schemas.INVENTORY,
    )
    got = {r["path"]: r["action"] for r in ingest.scan_diff(inventory, catalog).collect()}
    assert got == {
        "gone.mp3": "remove",
        "locked/x.mp3": "kept",
        "same.mp3": "unchanged",
        "newer.mp3": "update",
        "older.mp3": "unchanged",
        "nulltime.mp3": "update",
        "bad date.mp3": "update",
        "bad-album.mp3": "update",
        "new.MP3": "add",
        "_intro.mp3": "add",
        ".hidden/a.mp3": "ignored",
        "cover.JPG": "ignored",
        "README": "add",
    }
    forced = {r["path"]: r["action"] for r in ingest.scan_diff(inventory, catalog, force=True).collect()}
    assert forced["same.mp3"] == forced["older.mp3"] == "update"
    plan = ingest.scan_plan(ingest.scan_diff(inventory, catalog), limit=3).collect()
    assert [r["path"] for r in plan] == ["README", "_intro.mp3", "bad date.mp3"]


def test_a_missing_media_root_removes_nothing(spark):
    catalog = catalog_of(spark, [("local:track:Harbour/Tide.ogg", "Tide", None, None, 5)])
    missing = spark.createDataFrame([("", None, "No such file or directory", 2)], schemas.INVENTORY)
    assert [r["action"] for r in ingest.scan_diff(missing, catalog).collect()] == ["kept"]


def test_plan_orders_by_path_components(spark):
    diff = spark.createDataFrame(
        [("a b/c", "add", 1, None), ("a/b", "add", 1, None), ("a/a b", "update", 1, None)],
        "path string, action string, mtime_ms long, last_modified long",
    )
    assert [r["path"] for r in ingest.scan_plan(diff).orderBy("rank").collect()] == ["a/a b", "a/b", "a b/c"]


def test_quarantine_report_lists_gate_and_validation_rejects(spark, data_dir):
    from tunevault import jobs

    rows = jobs.quarantine_report(spark, f"{data_dir}/sf0.01").collect()
    assert rows
    assert {r["stage"] for r in rows} <= {"gate", "validate"}
    assert all(r["reason"] for r in rows)
    assert len({r["path"] for r in rows}) == len(rows)
