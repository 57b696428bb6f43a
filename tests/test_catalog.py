"""Lookups, browsing, search and upkeep on a small made-up catalog, with results worked out by hand.

Ana sings most of "Dawn Chorus" (two discs; Bo has one song on it), the Lamps made "Ferry Songs".
"Market Day" has a malformed date, which makes its track invalid. "Unplayed" has no track, and
nobody plays with Cy. Two songs are on no album; one of them has a malformed date.
"""

import pytest
from pyspark.sql import functions as F

from tunevault import schemas
from tunevault.catalog import Catalog
from tunevault.operators import browse, duplicates, facets, lookup, pages, search, views
from tunevault.session import shared_dir
from tunevault.sources.tables import conform

ANA, BO, CY, LAMPS = (f"local:artist:{n}" for n in ("ana", "bo", "cy", "lamps"))
DAWN, FERRY, MARKET, UNPLAYED = (f"local:album:{n}" for n in ("dawn", "ferry", "market", "unplayed"))
LIGHT, GULLS, DUSK, BOAT, STALL, DEMO, BELL = (
    f"local:track:{n}.ogg" for n in ("dawn/1", "dawn/2", "dawn/3", "ferry/1", "market/1", "demo", "bell")
)
ARTISTS = [
    (ANA, "Ana Quill", "Quill, Ana", "id-ana"),
    (BO, "Bo Tarn", None, None),
    (CY, "Cy", None, None),
    (LAMPS, "The Lamps", "Lamps, The", None),
]
ALBUMS = [
    (DAWN, "Dawn Chorus", ANA, 3, 2, "1998", "id-dawn", ["/local/aa-30x20.png"]),
    (FERRY, "Ferry Songs", LAMPS, 1, 1, "2004-05", None, None),
    (MARKET, "Market Day", None, None, None, "12-1996", None, []),
    (UNPLAYED, "Unplayed", BO, None, None, None, None, None),
]
# uri, name, album, artist, composer, performer, genre, track, disc, date, length, bitrate, comment, id, modified
TRACKS = [
    (LIGHT, "First Light", DAWN, ANA, None, None, "Folk", 1, 1, "1998-03", 61000, 192, None, "id-light", 5000),
    (GULLS, "Gulls", DAWN, BO, ANA, None, "Folk", 2, 1, "1998-03-09", 62000, 192, "tide out, tide in", None, 6000),
    (DUSK, "last light", DAWN, ANA, None, LAMPS, "Rock", 1, 2, "2001", 63000, 192, None, None, 7000),
    (BOAT, "Night Boat", FERRY, LAMPS, None, None, "Rock", 7, None, None, 64000, 256, "one slow tide", None, 8000),
    (STALL, "Stall 9", MARKET, BO, None, None, None, None, None, "2003", 65000, 128, None, None, 9000),
    (DEMO, "first light!", None, ANA, None, None, "folk", None, None, "1999-02-30", 66000, 96, None, None, 10000),
    (BELL, "Bell", None, None, None, LAMPS, "Folk", None, None, "31-12-2006", 67000, 96, None, None, None),
]


@pytest.fixture(scope="module")
def small(spark):
    shared_dir(spark)
    return Catalog(
        artist=spark.createDataFrame(ARTISTS, schemas.ARTIST),
        album=spark.createDataFrame(ALBUMS, schemas.ALBUM),
        track=spark.createDataFrame(TRACKS, schemas.TRACK),
    )


def uris(df, col="uri"):
    return [r[col] for r in (df.orderBy("pos") if "pos" in df.columns else df.orderBy(col)).collect()]


def as_set(df):
    return {tuple(r) for r in df.collect()}


def with_comment(catalog, **comments):
    """The catalog with other comments, by the track's constant name."""
    column = F.lit("x")
    for name, text in comments.items():
        column = F.when(F.col("uri") == globals()[name], text).otherwise(column)
    return catalog.replace(track=catalog.track.withColumn("comment", column))


# ---------------------------------------------------------------- facets and lookups


def test_counts_and_distinct_values(small):
    assert lookup.count_tracks(small).first()["tracks"] == 7
    assert uris(facets.distinct_values(small, "genre"), "value") == ["Folk", "Rock", "folk"]
    assert uris(facets.distinct_values(small, "album", [("genre", "Folk")]), "value") == ["Dawn Chorus"]
    assert uris(facets.distinct_values(small, "albumartist"), "value") == ["Ana Quill", "The Lamps"]
    assert uris(facets.distinct_values(small, "track_no"), "value") == ["1", "2", "7"]
    with pytest.raises(ValueError):
        facets.distinct_values(small, "label")


def test_dates_are_padded_and_must_exist(small):
    assert uris(facets.date_facets(small), "value") == ["1998-03-01", "1998-03-09", "2001-01-01", "2003-01-01"]
    assert uris(facets.release_years(small), "value") == ["1998", "2001", "2003"]


def test_lookups_leave_invalid_tracks_out(small):
    assert as_set(lookup.album_tracks(small)) == {(DAWN, LIGHT), (DAWN, GULLS), (DAWN, DUSK), (FERRY, BOAT)}
    assert as_set(lookup.artist_tracks(small)) == {
        (ANA, LIGHT), (ANA, GULLS), (ANA, DUSK), (ANA, DEMO), (BO, GULLS), (LAMPS, BOAT),
    }
    assert {r["uri"] for r in views.scan_tracks(small).collect()} == {LIGHT, GULLS, DUSK, BOAT, DEMO}


def test_nested_records(small):
    rec = {r["uri"]: r for r in views.nest_tracks(small).collect()}
    assert rec[GULLS]["album"]["artists"][0]["name"] == "Ana Quill" and rec[GULLS]["composers"][0]["uri"] == ANA
    assert rec[STALL]["album"]["artists"] == [] and rec[STALL]["album"]["date"] == "12-1996"
    assert rec[BELL]["album"] is None and rec[BELL]["artists"] == []


# ---------------------------------------------------------------- browsing


def test_browse_by_role_and_facet(small):
    assert uris(browse.browse_artists(small, roles=None)) == [ANA, BO, CY, LAMPS]
    assert uris(browse.browse_artists(small, roles=["albumartist"])) == [ANA, BO, LAMPS]
    assert uris(browse.browse_artists(small, roles=["composer"])) == [ANA]
    assert uris(browse.browse_tracks(small, {"artist": ANA})) == [LIGHT, DEMO, DUSK]
    assert uris(browse.browse_tracks(small, {"albumartist": ANA, "genre": "Folk"})) == [LIGHT, GULLS]
    assert uris(browse.browse_tracks(small, {"date": "1998"})) == [LIGHT, GULLS]
    assert uris(browse.browse_albums(small, {})) == [DAWN, FERRY, MARKET]


def test_an_album_may_meet_filters_by_different_tracks(small):
    # Bo's song is Folk, the Rock song is Ana's; no track is both.
    both = {"artist": BO, "genre": "Rock"}
    assert uris(browse.browse_albums(small, both)) == [DAWN]
    assert uris(browse.browse_grouped(small, both)) == []
    assert [(r["type"], r["uri"]) for r in browse.browse_grouped(small, {"genre": "Folk"}).orderBy("pos").collect()] == [("album", DAWN), ("track", BELL)]


def test_drilldown_carries_the_facets(small):
    assert uris(browse.drilldown_albums(small, {"genre": "Rock"})) == [
        f"local:directory?genre=Rock&type=track&album={DAWN}", f"local:directory?genre=Rock&type=track&album={FERRY}",
    ]


def test_pages_open_by_name(spark, small):
    # Made-up search terms: the first names an artist, the second an album, the others nothing.
    terms = spark.createDataFrame(
        [(1, "composer", "Bo Tarn", True), (2, "album", "Dawn Chorus", False), (3, "artist", "bo tarn", True), (4, "any", "Cy", True)], schemas.SEARCH_TERMS
    )
    guest = f"local:directory?type=track&album={DAWN}&artist={BO}"
    assert as_set(pages.open_pages(small, terms)) == {
        (BO, 1, "directory", guest, "Dawn Chorus"), (BO, 2, "directory", f"local:directory?type=track&album={MARKET}&artist={BO}", "Market Day"),
        (BO, 3, "album", UNPLAYED, "Unplayed"),
        (DAWN, 1, "track", LIGHT, "First Light"), (DAWN, 2, "track", GULLS, "Gulls"), (DAWN, 3, "track", DUSK, "last light"),
    }


def test_facet_pages_list_albums_once(small):
    listed = {}
    for r in pages.facet_pages(small).orderBy("page_uri", "pos").collect():
        listed.setdefault(r["page_uri"].removeprefix("local:directory?"), []).append((r["type"], r["name"]))
    assert listed == {
        "genre=Folk": [("directory", "Dawn Chorus"), ("track", "Bell")],
        "genre=Rock": [("directory", "Dawn Chorus"), ("directory", "Ferry Songs")],
        "genre=folk": [("track", "first light!")],
        "date=1998": [("directory", "Dawn Chorus")],
        "date=2001": [("directory", "Dawn Chorus")],
        "date=2003": [("directory", "Market Day")],
    }


def test_duplicates_ignore_case_and_marks_but_not_accents(spark, small):
    assert as_set(duplicates.duplicate_tracks(small).select("title", "artist", "copies")) == {("first light", "ana quill", 2)}
    accented = small.track.withColumn("name", F.when(F.col("uri") == DEMO, "Fïrst light").otherwise(F.col("name")))
    assert duplicates.duplicate_tracks(small.replace(track=accented)).count() == 0


# ---------------------------------------------------------------- search


def test_exact_and_fulltext_search(small):
    assert uris(search.search_exact(small, [("any", "Ana Quill")])) == [LIGHT, GULLS, DUSK, DEMO]
    assert uris(search.search_exact(small, [("track_name", "first light")])) == []
    assert uris(search.fulltext(small, [("track_name", "LIGHT first")])) == [LIGHT, DEMO]
    assert uris(search.fulltext(small, [("any", "lamps")])) == [DUSK, BOAT]
    assert uris(search.fulltext(small, [("date", "2004")])) == [BOAT]
    assert uris(search.search_exact(small, [("track_no", "01")])) == [LIGHT, DUSK]
    assert uris(search.search_exact(small, [("track_no", "9" * 20)])) == []


def test_scopes(small):
    tide = [("comment", "tide")]
    assert uris(search.search_scoped(small, tide, [{"artist": ANA}])) == [GULLS]  # by its album artist
    assert uris(search.search_scoped(small, tide, [{}, {"bogus": "x"}])) == [GULLS, BOAT]
    scopes = search.uri_scopes([f"{BO}", "local:directory?type=album&genre=Rock&date=20", "local:directory", "local:track:x", "local:directory?type=album"])
    assert scopes == [{"artist": BO}, {"genre": "Rock", "date": "20"}]
    assert as_set(search.search_library(small, [("any", "local")], scopes)) == {(1, GULLS, "Gulls"), (2, DUSK, "last light")}
    assert as_set(search.search_library(small, [("any", "local")], scopes, limit=5, offset=1)) == {(2, DUSK, "last light")}
    assert search.search_library(small, [("any", "local")], []).count() == 0


def test_phrases_and_near_terms_stay_in_one_field(small):
    assert uris(search.fulltext_phrase(small, "comment", "slow tide")) == [BOAT]
    assert uris(search.fulltext_phrase(small, "any", "boat one")) == []
    # A term near itself needs two places.
    assert uris(search.fulltext_near(small, "comment", "tide", "tide", 1)) == [GULLS]
    assert uris(search.fulltext_near(with_comment(small, BOAT="sea wind"), "comment", "wind", "sea", 0)) == [BOAT]


def test_result_pages_number_all_matches(small):
    valid = sorted([LIGHT, GULLS, DUSK, BOAT, DEMO])
    for offset, limit in [(0, 2), (1, 3), (4, 5), (5, 1)]:
        page = as_set(search.search_page(small, [], limit=limit, offset=offset).select("pos", "uri"))
        assert page == {(i + 1, valid[i]) for i in range(offset, min(offset + limit, 5))}


# Made-up requests, each with the answer cut to two tracks. Request 6 names an unknown field; 7 has
# no token; 8 and 9 need a rare and a common term; 10 mixes exact and full-text terms.
REQUESTS = {
    1: ([("any", "local", False)], [LIGHT, GULLS]),
    2: ([("any", "LOCAL", False), ("any", "local", False)], [LIGHT, GULLS]),
    3: ([("track", "Night Boat", True)], [BOAT]),
    4: ([("any", "Ana Quill", True)], [LIGHT, GULLS]),
    5: ([("any", "07", True)], [BOAT]),
    6: ([("label", "x", False), ("any", "local", False)], []),
    7: ([("any", "?!", False), ("any", "local", False)], []),
    8: ([("any", "local", False), ("comment", "tide", False), ("artist", "tarn", False)], [GULLS]),
    9: ([("any", "local", False), ("any", "nowhere", False)], []),
    10: ([("genre", "Rock", True), ("album", "chorus dawn", False)], [DUSK]),
    11: ([("any", "stall", False)], []),
}


def request_rows(spark):
    rows = [(i, field, value, exact) for i, (terms, _) in REQUESTS.items() for field, value, exact in terms]
    return spark.createDataFrame(rows + rows[:2], schemas.SEARCH_TERMS)


def answered(results):
    return {(r["request_id"], r["pos"], r["uri"]) for r in results.collect()}


EXPECTED = {(i, pos, uri) for i, (_, found) in REQUESTS.items() for pos, uri in enumerate(found, 1)}


def test_batch_search(spark, small):
    result = search.batch_search(small, request_rows(spark), limit=2)
    # A full-text value without a token matches nothing on its own and with others.
    assert answered(result.results) == EXPECTED
    assert as_set(result.errors) == {(6, "label", "unknown field")}


def test_requests_are_answered_slice_by_slice(spark, small, monkeypatch):
    monkeypatch.setattr(search, "FIRST_SLICE", 1)
    monkeypatch.setattr(search, "SLICE_GROWTH", 2)
    for limit in (1, 2):
        found = search.batch_search(small, request_rows(spark), limit=limit).results
        assert answered(found) == {row for row in EXPECTED if row[1] <= limit}


def test_matches_are_grouped_where_their_tracks_are(spark, small, monkeypatch):
    monkeypatch.setattr(search, "MOST_MATCHED_BYTES", 10_000)
    tasks = search.index_tasks(small, 10_000)
    conditions = search.search_conditions(request_rows(spark))
    met = search._met_conditions(small, conditions, search.token_occurrences(small, tasks), tasks)
    assert met.rdd.getNumPartitions() == tasks > 1
    # A track that is stored twice is still one answer.
    for catalog in (small, small.replace(track=small.track.union(small.track))):
        assert answered(search.batch_search(catalog, request_rows(spark), limit=2).results) == EXPECTED


def test_requests_share_the_matches_of_their_words(spark, small):
    # Each request has a value of its own, but together they hold four words.
    values = ["local tide", "tide local", "local, tide", "tide lantern", "lantern dawn local"]
    rows = [(i, "any", value, False) for i, value in enumerate(values)]
    assert search.search_conditions(spark.createDataFrame(rows, schemas.SEARCH_TERMS)).count() == 4


def test_index_tasks_follow_the_length_of_texts(spark, small):
    def tasks(n, words):
        """Tasks for ``n`` made-up tracks whose comments hold so many different words."""
        comment = F.array_join(F.sequence(F.lit(1), F.lit(words)).cast("array<string>"), " ")
        rows = spark.range(n).select(F.concat(F.lit("local:track:"), "id").alias("uri"), comment.alias("comment"))
        return search.index_tasks(small.replace(track=conform(rows, schemas.TRACK)))

    assert tasks(0, 1) == tasks(2_000, 10) == 1
    # 10 million postings of over 100 bytes each would not fit into the memory of one task.
    assert tasks(2_000, 5_000) > 1_000_000_000 / search.MOST_POSTING_BYTES


# ---------------------------------------------------------------- changes and upkeep


def renamed(small):
    """The Lamps have another name, a track is gone, another has moved, one differs in two fields, and all file times differ."""
    artist = small.artist.withColumn("name", F.when(F.col("uri") == LAMPS, "The Lamp").otherwise(F.col("name")))
    track = small.track.filter(F.col("uri") != STALL).withColumn("uri", F.when(F.col("uri") == BELL, "local:track:new.ogg").otherwise(F.col("uri")))
    track = track.withColumn("genre", F.when(F.col("uri") == LIGHT, "folk").otherwise(F.col("genre")))
    track = track.withColumn("length", F.when(F.col("uri") == LIGHT, None).otherwise(F.col("length")))
    return small.replace(artist=artist, track=track.withColumn("last_modified", F.lit(1).cast("long")))


def test_refreshed_index_equals_a_new_one(small):
    after = renamed(small)
    refreshed = search.refresh_text_index(small, search.build_text_index(small), after)
    key = lambda df: sorted((r["token"], r["field"], r["uri"], tuple(r["positions"])) for r in df.collect())
    assert key(refreshed) == key(search.build_text_index(after))
