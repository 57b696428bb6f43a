"""Picture profiling, the content-addressed store and image names."""

import hashlib
import struct

from pyspark.sql import functions as F

from tunevault.functions.images import jpeg_size_of
from tunevault.operators import artwork as art


def png(w, h):
    return bytes.fromhex("89504E470D0A1A0A") + struct.pack(">I", 13) + b"IHDR" + struct.pack(">ii", w, h) + b"\x08\x02\x00\x00\x00"


def gif(w, h, version=b"GIF89a"):
    return version + struct.pack("<HH", w, h) + b"\x00\x00\x00"


def jpeg(w, h, first_segments=b""):
    app0 = b"\xff\xe0" + struct.pack(">H", 16) + b"JFIF\x00" + b"\x01\x01\x00\x00\x01\x00\x01\x00\x00"
    sof = b"\xff\xc0" + struct.pack(">H", 17) + b"\x08" + struct.pack(">HH", h, w) + b"\x03" + b"\x00" * 9
    return b"\xff\xd8" + app0 + first_segments + sof + b"\xff\xd9"


def huffman_segment():
    return b"\xff\xc4" + struct.pack(">H", 6) + b"\x00\x01\x02\x03"


def test_jpeg_walk_skips_non_frame_markers():
    assert jpeg_size_of(jpeg(640, 480)) == (640, 480)
    assert jpeg_size_of(jpeg(300, 200, huffman_segment())) == (300, 200)
    assert jpeg_size_of(b"\xff\xd8\xff\xe0\x00") == (None, None)


def test_profile_formats_and_sizes(spark):
    rows = [
        (1, "a/t.mp3", "image", png(300, 200)),
        (2, "a/t.mp3", "image", gif(10, 20, b"GIF87a")),
        (3, "a/t.mp3", "image", gif(11, 21)),
        (4, "a/t.mp3", "image", jpeg(640, 480, huffman_segment())),
        (5, "a/t.mp3", "image", bytes.fromhex("FFD8FFE1") + b"\x00" * 4),
        (6, "a/t.mp3", "image", b"PIF81a\x00\x00\x00\x00"),
        (7, "a/t.mp3", "image", b"\xff"),
        (8, "a/t.mp3", "image", png(300, 200)[:20]),
        (9, "a/t.mp3", "image", png(0, 200)),
    ]
    df = spark.createDataFrame(rows, "art_id long, path string, kind string, content binary")
    got = {r["art_id"]: (r["format"], r["width"], r["height"]) for r in art.profile_images(df).collect()}
    assert got == {
        1: ("png", 300, 200),
        2: ("gif", 10, 20),
        3: ("gif", 11, 21),
        4: ("jpeg", 640, 480),
        5: ("jpeg", None, None),
        6: ("unknown", None, None),
        7: ("unknown", None, None),
        8: ("png", None, None),
        9: ("png", None, None),
    }


def test_store_keeps_each_picture_once(spark):
    cover = png(300, 200)
    rows = [
        (1, "a/1.mp3", "image", cover),
        (2, "a/2.mp3", "preview-image", cover),
        (3, "a/cover.png", "folder", cover),
        (4, "b/1.mp3", "image", b"junk-bytes"),
        (5, "b/2.mp3", "image", gif(5, 6)),
    ]
    df = spark.createDataFrame(rows, "art_id long, path string, kind string, content binary")
    store = {r["digest"]: r for r in art.store_images(df).collect()}
    digest = hashlib.md5(cover).hexdigest()
    assert len(store) == 2
    assert store[digest]["uri"] == f"/local/{digest}-300x200.png"
    assert store[digest]["bytes"] == len(cover)
    existing = art.store_images(df.filter(F.col("art_id") == 1))
    assert [r["format"] for r in art.store_images(df, existing=existing).collect()] == ["gif"]


def test_folder_art_matches_own_folder_case_sensitively(spark):
    inventory = spark.createDataFrame(
        [
            ("x/a.mp3", 1, None),
            ("x/cover.jpg", 1, None),
            ("x/Cover.JPG", 1, None),
            ("x/sub/front.png", 1, None),
            ("y/front.jpeg", 1, None),
            ("x/bad.png", None, "Permission denied"),
        ],
        "path string, mtime_ms long, error string",
    )
    tracks = spark.createDataFrame([("x/a.mp3",), ("y/b.mp3",)], "path string")
    pairs = sorted(tuple(r) for r in art.match_folder_art(tracks, inventory).collect())
    assert pairs == [("x/a.mp3", "x/cover.jpg"), ("y/b.mp3", "y/front.jpeg")]


def test_sizes_from_names(spark):
    albums = spark.createDataFrame(
        [
            ("b1", ["/local/abc-300x200.jpeg", "/local/abc.png", "/local/d-1x2.PNG", "/local/abc-300x200.jpeg"]),
            ("b2", None),
            ("b3", []),
        ],
        "uri string, images array<string>",
    )
    got = sorted(tuple(r) for r in art.album_image_entries(albums).collect())
    assert got == [
        ("b1", "/local/abc-300x200.jpeg", 300, 200),
        ("b1", "/local/abc.png", None, None),
        ("b1", "/local/d-1x2.PNG", None, None),
    ]


def test_flat_folder_gives_every_track_all_pictures_without_pairing_rows(spark):
    n_tracks, n_pictures = 40, 30
    tracks = spark.createDataFrame([(f"flat/{i}.mp3",) for i in range(n_tracks)] + [("flat/0.mp3",), ("bare/x.mp3",)], "path string")
    names = [f"flat/cover{i}.png" for i in range(n_pictures)]
    inventory = spark.createDataFrame([(name, None) for name in names], "path string, error string")
    rows = [(i, name, "folder", png(i + 1, 7)) for i, name in enumerate(names)] + [(99, "flat/1.mp3", "image", png(99, 7))]
    artwork = spark.createDataFrame(rows, "art_id long, path string, kind string, content binary")
    got = {r["path"]: r["images"] for r in art.track_artwork(tracks, artwork, inventory, ["cover*.png"]).collect()}
    assert sorted(got) == sorted(f"flat/{i}.mp3" for i in range(n_tracks))
    assert all(len(images) == n_pictures + (path == "flat/1.mp3") and images == sorted(images) for path, images in got.items())
    assert art.match_folder_art(tracks, inventory, ["cover*.png"]).count() == n_tracks * n_pictures
