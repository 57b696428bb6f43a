"""Declared schemas of the stored catalog, its inputs and its nested records.

Nothing is inferred: every read applies one of these.
"""

from pyspark.sql import types as T

ARTIST = T.StructType(
    [
        T.StructField("uri", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("sortname", T.StringType()),
        T.StructField("musicbrainz_id", T.StringType()),
    ]
)

ALBUM = T.StructType(
    [
        T.StructField("uri", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("artists", T.StringType()),
        T.StructField("num_tracks", T.IntegerType()),
        T.StructField("num_discs", T.IntegerType()),
        T.StructField("date", T.StringType()),
        T.StructField("musicbrainz_id", T.StringType()),
        T.StructField("images", T.ArrayType(T.StringType())),
    ]
)

TRACK = T.StructType(
    [
        T.StructField("uri", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("album", T.StringType()),
        T.StructField("artists", T.StringType()),
        T.StructField("composers", T.StringType()),
        T.StructField("performers", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("track_no", T.IntegerType()),
        T.StructField("disc_no", T.IntegerType()),
        T.StructField("date", T.StringType()),
        T.StructField("length", T.LongType()),
        T.StructField("bitrate", T.IntegerType()),
        T.StructField("comment", T.StringType()),
        T.StructField("musicbrainz_id", T.StringType()),
        T.StructField("last_modified", T.LongType()),
    ]
)

INVENTORY = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("mtime_ms", T.LongType()),
        T.StructField("error", T.StringType()),
        T.StructField("errno", T.IntegerType()),
    ]
)

SCAN_RESULTS = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("mtime_ms", T.LongType()),
        T.StructField("playable", T.BooleanType()),
        T.StructField("duration", T.LongType()),
        T.StructField("tags", T.MapType(T.StringType(), T.ArrayType(T.StringType()))),
        T.StructField("error", T.StringType()),
        T.StructField("scanned_at", T.TimestampType()),
    ]
)

ARTWORK = T.StructType(
    [
        T.StructField("art_id", T.LongType()),
        T.StructField("path", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("content", T.BinaryType()),
    ]
)

SEARCH_TERMS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("field", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("exact", T.BooleanType()),
    ]
)

# The image store: one row per distinct picture, named by its content digest.
IMAGE_STORE = T.StructType(
    [
        T.StructField("uri", T.StringType()),
        T.StructField("digest", T.StringType()),
        T.StructField("format", T.StringType()),
        T.StructField("width", T.IntegerType()),
        T.StructField("height", T.IntegerType()),
        T.StructField("bytes", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)

# The full-text index: one row per (token, field, track).
POSTINGS = T.StructType(
    [
        T.StructField("token", T.StringType()),
        T.StructField("field", T.StringType()),
        T.StructField("uri", T.StringType()),
        T.StructField("positions", T.ArrayType(T.IntegerType())),
    ]
)

TABLES = {
    "artist": ARTIST,
    "album": ALBUM,
    "track": TRACK,
    "inventory": INVENTORY,
    "scan_results": SCAN_RESULTS,
    "artwork": ARTWORK,
    "image_store": IMAGE_STORE,
    "search_terms": SEARCH_TERMS,
}

# Nested records returned by lookups and scans.
ARTIST_RECORD = ARTIST
ALBUM_RECORD = T.StructType(
    [
        T.StructField("uri", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("artists", T.ArrayType(ARTIST_RECORD)),
        T.StructField("num_tracks", T.IntegerType()),
        T.StructField("num_discs", T.IntegerType()),
        T.StructField("date", T.StringType()),
        T.StructField("musicbrainz_id", T.StringType()),
    ]
)

# The fifteen search fields, in their documented order; two of them are integers.
SEARCH_FIELDS = [
    "uri",
    "track_name",
    "album",
    "artist",
    "composer",
    "performer",
    "albumartist",
    "genre",
    "track_no",
    "disc_no",
    "date",
    "comment",
    "musicbrainz_trackid",
    "musicbrainz_albumid",
    "musicbrainz_artistid",
]
INTEGER_FIELDS = ["track_no", "disc_no"]
TEXT_FIELDS = [f for f in SEARCH_FIELDS if f not in INTEGER_FIELDS]
