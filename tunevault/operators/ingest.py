"""Incremental ingest: keying the folder listing, deciding what to scan, gating and
converting extracted tags, validating, and giving albums and artists stable URIs.

Each step is a table-in, table-out job so a sync is one Spark plan: the listing and
catalog meet in one full outer join, scan results are de-duplicated by ``seq`` and
reduced to one winner per path with ``max_by`` (a partial aggregation, safe for hot
keys), and entity URIs are content digests computed row by row with no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunevault.catalog import Catalog
from tunevault.functions.dates import VALID_DATE, valid_or_null
from tunevault.functions.ordering import with_position
from tunevault.functions.uris import (
    DIRECTORY_PREFIX,
    TRACK_PREFIX,
    decode_percent,
    file_uri,
    introduced_replacement,
    track_uri,
)
from tunevault.operators.views import attach, valid_track

# Suffixes never scanned as audio unless an include list says otherwise.
DEFAULT_EXCLUDED_SUFFIXES = (".cue", ".directory", ".html", ".jpeg", ".jpg", ".log", ".nfo", ".pdf", ".png", ".txt", ".zip")

# Shortest playable duration in milliseconds; exactly this much passes.
MIN_DURATION_MS = 100

INTEGER_TAGS = ("track_no", "disc_no", "num_tracks", "num_discs", "bitrate")

# ---------------------------------------------------------------- paths and URIs


def last_component(path: Column) -> Column:
    return F.element_at(F.split(path, "/"), -1)


def is_hidden(path: Column) -> Column:
    """Some /-separated component starts with a dot."""
    return F.exists(F.split(path, "/"), lambda c: c.startswith("."))


def suffix(path: Column) -> Column:
    """Text after the last dot of the file name, with the dot, lower-cased; '' without a dot."""
    return F.lower(F.regexp_extract(last_component(path), "(\\.[^.]*)$", 1))


def eligible(path: Column, included: Sequence[str] = (), excluded: Sequence[str] = DEFAULT_EXCLUDED_SUFFIXES) -> Column:
    """Not hidden, and an allowed suffix: a non-empty include list decides alone."""
    sfx = suffix(path)
    if included:
        allowed = sfx.isin(*[s.lower() for s in included])
    else:
        allowed = ~sfx.isin(*[s.lower() for s in excluded])
    return ~is_hidden(path) & allowed


def eligible_files(inventory: DataFrame, included: Sequence[str] = (), excluded: Sequence[str] = DEFAULT_EXCLUDED_SUFFIXES) -> DataFrame:
    """Each listed file (error rows left out) with its suffix and whether it may be scanned."""
    files = inventory.filter(F.col("error").isNull())
    return files.select("path", suffix(F.col("path")).alias("suffix"), eligible(F.col("path"), included, excluded).alias("eligible"))


def key_inventory(inventory: DataFrame, media_root: str) -> DataFrame:
    """Track URI and file URI of every listed file."""
    files = inventory.filter(F.col("error").isNull())
    return files.select("path", track_uri(F.col("path")).alias("uri"), file_uri(F.col("path"), media_root).alias("file_uri"))


def catalog_path(uri: Column) -> Column:
    """The relative path a track URI names: prefix removed, percent-decoded."""
    return decode_percent(F.regexp_replace(uri, "^" + TRACK_PREFIX, ""))


def resolve_locations(uris: DataFrame, media_root: str) -> DataFrame:
    """Relative path and file URI for each track or directory URI (column ``uri``).

    Other prefixes give 'bad uri'; undecodable bytes 'not utf-8'; a '..' component
    'outside root'. A raw '?' or '#' and what follows are dropped first.
    """
    distinct = uris.select("uri").distinct()
    prefix = F.when(F.col("uri").startswith(TRACK_PREFIX), F.lit(TRACK_PREFIX)).when(
        F.col("uri").startswith(DIRECTORY_PREFIX), F.lit(DIRECTORY_PREFIX)
    )
    rest = F.regexp_replace(F.substring(F.col("uri"), F.length(prefix) + 1, 1 << 30), "(?s)[?#].*", "")
    decoded = decode_percent(rest)
    error = (
        F.when(prefix.isNull(), F.lit("bad uri"))
        .when(decoded.isNull() | introduced_replacement(rest, decoded), F.lit("not utf-8"))
        .when(F.exists(F.split(decoded, "/"), lambda c: c == ".."), F.lit("outside root"))
    )
    staged = distinct.select("uri", decoded.alias("__path"), error.alias("error"))
    ok = F.col("error").isNull()
    return staged.select(
        "uri",
        F.when(ok, F.col("__path")).alias("path"),
        F.when(ok, file_uri(F.col("__path"), media_root)).alias("file_uri"),
        "error",
    )


# ---------------------------------------------------------------- diff and plan


def _proper_ancestors(path: Column) -> Column:
    """Every folder above ``path``; the first is the media root, whose path is empty."""
    parts = F.split(path, "/")
    n = F.size(parts)
    idx = F.sequence(F.lit(1), n - 1)
    folders = F.when(n > 1, F.transform(idx, lambda i: F.array_join(F.slice(parts, 1, i), "/")))
    return F.concat(F.array(F.lit("")), F.coalesce(folders, F.array().cast("array<string>")))


def scan_diff(
    inventory: DataFrame,
    catalog: Catalog,
    force: bool = False,
    included: Sequence[str] = (),
    excluded: Sequence[str] = DEFAULT_EXCLUDED_SUFFIXES,
) -> DataFrame:
    """Classify every path of the listing and the catalog.

    remove: catalogued, no file, not under a folder that failed to list (those are
    'kept'). update: both, and the file is newer, the stored time is null, the stored
    row is invalid, or ``force``. unchanged: both otherwise. add/ignored: file only,
    eligible or not. Columns: path, action, mtime_ms, last_modified.
    """
    files = inventory.filter(F.col("error").isNull()).select("path", "mtime_ms")
    failed = inventory.filter(F.col("error").isNotNull()).select(F.col("path").alias("__failed")).distinct()
    stored = attach(catalog.track.select("uri", "album", "date", "last_modified"), catalog, album_columns=["date"])
    stored = stored.select(
        catalog_path(F.col("uri")).alias("path"),
        "last_modified",
        (~valid_track(F.col("date"), F.col("album_date"))).alias("__invalid"),
        F.lit(True).alias("__stored"),
    )
    both = files.withColumn("__file", F.lit(True)).join(stored, "path", "full_outer")
    in_file = F.coalesce(F.col("__file"), F.lit(False))
    in_cat = F.coalesce(F.col("__stored"), F.lit(False))

    # Catalog-only paths under a folder that failed to list are kept, not removed.
    gone = both.filter(in_cat & ~in_file).select("path", F.explode(_proper_ancestors(F.col("path"))).alias("__anc"))
    protected = gone.join(failed, gone["__anc"] == failed["__failed"], "left_semi").select(
        F.col("path").alias("__protected_path")
    ).distinct().withColumn("__protected", F.lit(True))
    both = both.join(protected, both["path"] == protected["__protected_path"], "left")
    under_failed = F.coalesce(F.col("__protected"), F.lit(False))

    stale = F.lit(force) | (F.col("mtime_ms") > F.col("last_modified")) | F.col("last_modified").isNull() | F.col("__invalid")
    action = (
        F.when(in_cat & ~in_file, F.when(under_failed, F.lit("kept")).otherwise(F.lit("remove")))
        .when(in_cat & in_file, F.when(stale, F.lit("update")).otherwise(F.lit("unchanged")))
        .when(eligible(F.col("path"), included, excluded), F.lit("add"))
        .otherwise(F.lit("ignored"))
    )
    return both.select("path", action.alias("action"), "mtime_ms", "last_modified")


def path_order(path: Column) -> Column:
    """Component-wise path order: 'a/b' sorts before 'a b/c'."""
    return F.split(path, "/")


def scan_plan(diff: DataFrame, limit: int | None = None) -> DataFrame:
    """Add and update paths in path order, ranked; only the first ``limit`` kept.

    Removals are not part of the plan and are never capped.
    """
    todo = diff.filter(F.col("action").isin("add", "update")).select("path", "action", "mtime_ms")
    if limit is None:
        return with_position(todo, [path_order(F.col("path"))], name="rank").select("rank", "path", "action", "mtime_ms")
    # A top-k: each partition keeps its first `limit` rows, so only limit x partitions are merged.
    top = todo.orderBy(path_order(F.col("path"))).limit(limit)
    return with_position(top, [path_order(F.col("path"))], name="rank").select("rank", "path", "action", "mtime_ms")


# ---------------------------------------------------------------- scan results


def distinct_results(scan_results: DataFrame) -> DataFrame:
    """Drop replayed log rows: rows with the same seq are copies."""
    return scan_results.dropDuplicates(["seq"])


def gate_reason(playable: Column, duration: Column) -> Column:
    return (
        F.when(~F.coalesce(playable, F.lit(False)), F.lit("not playable"))
        .when(duration.isNull(), F.lit("no duration"))
        .when(duration < MIN_DURATION_MS, F.lit("too short"))
    )


def audio_gate(scan_results: DataFrame) -> DataFrame:
    """Accept or reject each distinct result: (seq, path, accepted, reason) plus the input columns."""
    results = distinct_results(scan_results)
    reason = gate_reason(F.col("playable"), F.col("duration"))
    return results.withColumn("reason", reason).withColumn("accepted", F.col("reason").isNull())


def _tag_list(key: str) -> Column:
    return F.coalesce(F.try_element_at(F.col("tags"), F.lit(key)), F.array().cast("array<string>"))


def _tag(key: str) -> Column:
    return F.get(F.try_element_at(F.col("tags"), F.lit(key)), 0)


def _int_tag_ok(key: str) -> Column:
    raw = _tag(key)
    return raw.isNull() | F.trim(raw).rlike("^[0-9]+\\z")


def _int_tag(key: str) -> Column:
    return F.trim(_tag(key)).try_cast("int")


TAGGED_COLUMNS = [
    "seq",
    "uri",
    "name",
    "album_name",
    "albumartist_name",
    "album_date",
    "num_tracks",
    "num_discs",
    "album_musicbrainz_id",
    "artist_names",
    "artist_sortname",
    "artist_musicbrainz_id",
    "composer_names",
    "performer_names",
    "genre",
    "track_no",
    "disc_no",
    "date",
    "bitrate",
    "comment",
    "musicbrainz_id",
    "length",
    "last_modified",
    "fallback",
]


def tags_to_tracks(accepted: DataFrame) -> DataFrame:
    """Build a flat track record from each accepted result's tags.

    Single-valued fields take the first value as is; roles keep every value in
    order. A non-numeric integer tag or a malformed date makes the record fall back
    to a bare track named after the file. Also keeps ``path``, ``mtime_ms`` and
    ``albumartist_names`` (every album-artist value) for the later steps.
    """
    valid = F.lit(True)
    for key in INTEGER_TAGS:
        valid = valid & _int_tag_ok(key)
    valid = valid & valid_or_null(_tag("date")) & valid_or_null(_tag("album_date"))
    full = ~F.col("fallback")
    empty = F.array().cast("array<string>")

    def keep(col: Column) -> Column:
        return F.when(full, col)

    def keep_list(col: Column) -> Column:
        return F.when(full, col).otherwise(empty)

    staged = accepted.withColumn("fallback", ~valid)
    return staged.select(
        "seq",
        "path",
        "mtime_ms",
        track_uri(F.col("path")).alias("uri"),
        F.when(full, _tag("title")).otherwise(last_component(F.col("path"))).alias("name"),
        keep(_tag("album")).alias("album_name"),
        keep(_tag("albumartist")).alias("albumartist_name"),
        keep_list(_tag_list("albumartist")).alias("albumartist_names"),
        keep(_tag("album_date")).alias("album_date"),
        keep(_int_tag("num_tracks")).alias("num_tracks"),
        keep(_int_tag("num_discs")).alias("num_discs"),
        keep(_tag("musicbrainz_albumid")).alias("album_musicbrainz_id"),
        keep_list(_tag_list("artist")).alias("artist_names"),
        keep(_tag("artist_sortname")).alias("artist_sortname"),
        keep(_tag("musicbrainz_artistid")).alias("artist_musicbrainz_id"),
        keep_list(_tag_list("composer")).alias("composer_names"),
        keep_list(_tag_list("performer")).alias("performer_names"),
        keep(_tag("genre")).alias("genre"),
        keep(_int_tag("track_no")).alias("track_no"),
        keep(_int_tag("disc_no")).alias("disc_no"),
        keep(_tag("date")).alias("date"),
        keep(_int_tag("bitrate")).alias("bitrate"),
        keep(_tag("comment")).alias("comment"),
        keep(_tag("musicbrainz_trackid")).alias("musicbrainz_id"),
        F.col("duration").alias("length"),
        F.col("mtime_ms").alias("last_modified"),
        "fallback",
    )


def _nameless(names: Column) -> Column:
    return F.exists(names, lambda n: n.isNull() | (n == ""))


def validate_tracks(built: DataFrame) -> DataFrame:
    """Accept or reject built tracks, filling the name and settling the album.

    'no uri' when the uri is missing; 'nameless artist' when any artist, composer,
    performer or album-artist value is empty. A missing name becomes the decoded file
    name; an empty album name means no album. Adds name, has_album, accepted, reason.
    """
    nameless = (
        _nameless(F.col("artist_names"))
        | _nameless(F.col("composer_names"))
        | _nameless(F.col("performer_names"))
        | _nameless(F.col("albumartist_names"))
    )
    reason = F.when(F.col("uri").isNull(), F.lit("no uri")).when(nameless, F.lit("nameless artist"))
    file_name = decode_percent(last_component(F.regexp_replace(F.col("uri"), "^" + TRACK_PREFIX, "")))
    name = F.when(F.col("name").isNull() | (F.col("name") == ""), file_name).otherwise(F.col("name"))
    has_album = F.col("album_name").isNotNull() & (F.col("album_name") != "")
    return (
        built.withColumn("name", name)
        .withColumn("has_album", has_album)
        .withColumn("reason", reason)
        .withColumn("accepted", F.col("reason").isNull())
    )


# ---------------------------------------------------------------- entity URIs

_JSON = {"ignoreNullFields": "false"}


def artist_record(name: Column, sortname: Column, mbid: Column) -> Column:
    return F.struct(name.alias("name"), sortname.alias("sortname"), mbid.alias("musicbrainz_id"))


def artist_uri(record: Column) -> Column:
    """'local:artist:md5:' + digest of the artist's (name, sortname, musicbrainz_id), nulls included."""
    return F.concat(F.lit("local:artist:md5:"), F.md5(F.to_json(record, _JSON)))


def album_record(name: Column, artists: Column, num_discs: Column, date: Column, mbid: Column) -> Column:
    return F.struct(
        name.alias("name"),
        F.array_sort(artists).alias("artists"),
        num_discs.alias("num_discs"),
        date.alias("date"),
        mbid.alias("musicbrainz_id"),
    )


def album_uri(record: Column) -> Column:
    """'local:album:md5:' + digest of the album record; ``num_tracks`` is left out so discs merge."""
    return F.concat(F.lit("local:album:md5:"), F.md5(F.to_json(record, _JSON)))


def _plain_artists(names: Column) -> Column:
    return F.transform(names, lambda n: artist_record(n, F.lit(None).cast("string"), F.lit(None).cast("string")))


def _track_artists(names: Column, sortname: Column, mbid: Column) -> Column:
    """Sort name and MusicBrainz id describe the artist only when exactly one is named."""
    single = F.size(names) == 1
    return F.transform(
        names,
        lambda n: artist_record(n, F.when(single, sortname), F.when(single, mbid)),
    )


def with_entities(accepted: DataFrame) -> DataFrame:
    """Add artist records per role and the album record and URI (null without an album)."""
    staged = accepted.select(
        "*",
        _track_artists(F.col("artist_names"), F.col("artist_sortname"), F.col("artist_musicbrainz_id")).alias("__artists"),
        _plain_artists(F.col("composer_names")).alias("__composers"),
        _plain_artists(F.col("performer_names")).alias("__performers"),
        _plain_artists(F.col("albumartist_names")).alias("__albumartists"),
    )
    record = album_record(
        F.col("album_name"), F.col("__albumartists"), F.col("num_discs"), F.col("album_date"), F.col("album_musicbrainz_id")
    )
    return staged.withColumn("__album_uri", F.when(F.col("has_album"), album_uri(record)))


def assign_entity_ids(accepted: DataFrame) -> DataFrame:
    """One row per distinct artist and album of the accepted tracks, with its URI.

    Columns: kind, name, sortname, musicbrainz_id, num_discs, date, uri.
    """
    staged = with_entities(accepted)
    artist_lists = F.concat(
        F.col("__artists"),
        F.col("__composers"),
        F.col("__performers"),
        F.when(F.col("has_album"), F.col("__albumartists")).otherwise(F.slice(F.col("__albumartists"), 1, 0)),
    )
    artists = staged.select(F.explode(artist_lists).alias("__a")).select(
        F.lit("artist").alias("kind"),
        F.col("__a.name").alias("name"),
        F.col("__a.sortname").alias("sortname"),
        F.col("__a.musicbrainz_id").alias("musicbrainz_id"),
        F.lit(None).cast("int").alias("num_discs"),
        F.lit(None).cast("string").alias("date"),
        artist_uri(F.col("__a")).alias("uri"),
    )
    albums = staged.filter(F.col("has_album")).select(
        F.lit("album").alias("kind"),
        F.col("album_name").alias("name"),
        F.lit(None).cast("string").alias("sortname"),
        F.col("album_musicbrainz_id").alias("musicbrainz_id"),
        "num_discs",
        F.col("album_date").alias("date"),
        F.col("__album_uri").alias("uri"),
    )
    return artists.unionByName(albums).dropDuplicates(["uri"])


def _first_uri(records: Column) -> Column:
    first = F.get(records, 0)
    return F.when(first.isNotNull(), artist_uri(first))


TRACK_COLUMNS = [
    "uri",
    "name",
    "album",
    "artists",
    "composers",
    "performers",
    "genre",
    "track_no",
    "disc_no",
    "date",
    "length",
    "bitrate",
    "comment",
    "musicbrainz_id",
    "last_modified",
]


def normalized_rows(accepted: DataFrame, images: DataFrame | None = None) -> DataFrame:
    """One stored-track row per path (highest seq wins, whole row), with what its album
    and artist rows need: ``path``, ``seq``, ``__album_row`` and ``__artist_rows``.

    A role keeps the URI of its first artist. ``images`` maps ``path`` to ``images``.
    """
    staged = with_entities(accepted)
    if images is not None:
        staged = staged.join(images.select("path", F.col("images").alias("__images")), "path", "left")
    else:
        staged = staged.withColumn("__images", F.lit(None).cast("array<string>"))
    album_row = F.when(
        F.col("__album_uri").isNotNull(),
        F.struct(
            F.col("__album_uri").alias("uri"),
            F.col("album_name").alias("name"),
            _first_uri(F.col("__albumartists")).alias("artists"),
            F.col("num_tracks").alias("num_tracks"),
            F.col("num_discs").alias("num_discs"),
            F.col("album_date").alias("date"),
            F.col("album_musicbrainz_id").alias("musicbrainz_id"),
            F.col("__images").alias("images"),
        ),
    )
    every = F.concat(
        F.col("__artists"),
        F.col("__composers"),
        F.col("__performers"),
        F.when(F.col("has_album"), F.col("__albumartists")).otherwise(F.slice(F.col("__albumartists"), 1, 0)),
    )
    artist_rows = F.transform(
        every,
        lambda a: F.struct(
            artist_uri(a).alias("uri"),
            a["name"].alias("name"),
            a["sortname"].alias("sortname"),
            a["musicbrainz_id"].alias("musicbrainz_id"),
        ),
    )
    rows = staged.select(
        "seq",
        "path",
        "uri",
        "name",
        F.col("__album_uri").alias("album"),
        _first_uri(F.col("__artists")).alias("artists"),
        _first_uri(F.col("__composers")).alias("composers"),
        _first_uri(F.col("__performers")).alias("performers"),
        "genre",
        "track_no",
        "disc_no",
        "date",
        "length",
        "bitrate",
        "comment",
        "musicbrainz_id",
        "last_modified",
        album_row.alias("__album_row"),
        artist_rows.alias("__artist_rows"),
    )
    return rows.groupBy("path").agg(F.max_by(F.struct(*rows.columns), F.col("seq")).alias("__r")).select("__r.*")


def album_rows(rows: DataFrame) -> DataFrame:
    """Album rows of normalized tracks: the last track in path order decides the whole row."""
    with_album = rows.filter(F.col("album").isNotNull())
    best = with_album.groupBy("album").agg(F.max_by(F.col("__album_row"), F.split(F.col("path"), "/")).alias("__a"))
    return best.select("__a.*")


def artist_rows(rows: DataFrame) -> DataFrame:
    """One row per distinct artist of normalized tracks (equal URIs mean equal records)."""
    return rows.select(F.explode("__artist_rows").alias("__a")).select("__a.*").dropDuplicates(["uri"])


def normalize_tracks(accepted: DataFrame, images: DataFrame | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split accepted tracks into stored (track, album, artist) rows.

    One track row per path, the highest seq winning as a whole row. Albums take the
    album artist's URI and the images of their last track in path order.
    """
    rows = normalized_rows(accepted, images)
    return rows.select(*TRACK_COLUMNS), album_rows(rows), artist_rows(rows)
