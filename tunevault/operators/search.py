"""Exact and full-text search over the fifteen search fields, the postings index, and
batch answering of many user searches at once.

Single searches evaluate predicates on token arrays in one scan of the joined
tracks. The postings table (token, field, uri, positions) serves batch search: each
distinct query token is joined to the postings instead of testing every request
against every track.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from urllib.parse import parse_qsl

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunevault import schemas
from tunevault.catalog import Catalog, with_lookups
from tunevault.functions.ordering import with_position
from tunevault.functions.text import ascii_lower, py_ascii_lower, py_tokens, tokens
from tunevault.operators.changes import track_changes
from tunevault.operators.facets_filter import KNOWN_FACETS, FacetFrame, FacetValue
from tunevault.operators.views import search_base, search_columns
from tunevault.session import lookup, shared_dir

FIELD_ALIASES = {"track": "track_name"}
_INTEGER_TEXT = re.compile(r"[+-]?[0-9]+")

# Batch search reads this many tracks first, then slices so many times larger.
FIRST_SLICE = 4_096
SLICE_GROWTH = 4

# A task of the index build sorts about so many bytes of postings at most, so that they stay in its
# memory, and the postings of so many tracks at least as long as there are idle cores.
MOST_POSTING_BYTES, LEAST_TRACKS = 384 << 20, 5_000
# A task of batch search groups the words of its tracks that are asked for, each for up to two conditions.
MOST_MATCHED_BYTES = 128 << 20
# What a posting takes in memory besides its uri, and the usual bytes of a word and its separator.
POSTING_BYTES, WORD_BYTES = 128, 6


def canonical_field(field: str) -> str:
    field = FIELD_ALIASES.get(field, field)
    if field != "any" and field not in schemas.SEARCH_FIELDS:
        raise ValueError(f"unknown search field {field!r}")
    return field


def needed_fields(fields: Iterable[str], terms: Iterable[tuple[str, object]] = ()) -> list[str]:
    """Search fields a query touches; ``any`` touches all fifteen."""
    wanted = list(fields) + [f for f, _ in terms]
    if "any" in wanted:
        return list(schemas.SEARCH_FIELDS)
    return [f for f in schemas.SEARCH_FIELDS if f in wanted]


def exact_predicate(field: str, value: str, cols: Mapping[str, Column] | None = None) -> Column:
    """Whole-value, case-sensitive equality; integer fields match integer text by number."""
    field = canonical_field(field)
    cols = cols if cols is not None else search_columns(schemas.SEARCH_FIELDS)
    number = int(value) if _INTEGER_TEXT.fullmatch(value or "") else None
    if number is not None and not -(2**31) <= number < 2**31:
        number = None  # no integer field can hold it

    # Plain comparisons (null where the field is null) stay pushable to the Parquet scan;
    # these predicates are only ever used un-negated, where null filters like false.
    def one(f: str) -> Column:
        if f in schemas.INTEGER_FIELDS:
            return F.lit(False) if number is None else cols[f] == F.lit(number)
        return cols[f] == F.lit(value)

    if field == "any":
        out = F.lit(False)
        for f in schemas.SEARCH_FIELDS:
            out = out | one(f)
        return out
    return one(field)


def field_tokens(field: str, cols: Mapping[str, Column]) -> Column:
    """Token array of one field, or of all fifteen for ``any``."""
    if field == "any":
        return F.flatten(F.array(*[tokens(cols[f]) for f in schemas.SEARCH_FIELDS]))
    return tokens(cols[field])


def has_token(text: Column, token: str) -> Column:
    """The text has ``token`` among its tokens.

    A token can only occur where the folded text contains it as a substring, so that
    cheap test runs first and the regex tokenizer only sees the rows that pass it.
    """
    folded = ascii_lower(text.cast("string"))
    return F.coalesce(folded.contains(token), F.lit(False)) & F.array_contains(tokens(text), token)


def field_has_token(field: str, token: str, cols: Mapping[str, Column]) -> Column:
    fields = schemas.SEARCH_FIELDS if field == "any" else [field]
    return reduce(lambda a, b: a | b, [has_token(cols[f], token) for f in fields])


def fulltext_predicate(field: str, value: str, cols: Mapping[str, Column]) -> Column:
    """Every token of ``value`` occurs among the field's tokens."""
    field = canonical_field(field)
    wanted = list(dict.fromkeys(py_tokens(value)))
    if not wanted:
        return F.lit(False)
    return reduce(lambda a, b: a & b, [field_has_token(field, t, cols) for t in wanted])


def _matching(catalog: Catalog, fields: Sequence[str], build, scopes=None, now=None) -> DataFrame:
    """Valid tracks meeting ``build(cols)``, optionally within facet scopes; (uri, name)."""
    needed = needed_fields(list(fields) + ["track_name"])
    base = search_base(catalog, needed, album_columns=["artists"] if scopes is not None else ())
    cols = search_columns(needed)
    predicate = build(cols)
    if scopes is not None:
        frame = FacetFrame(base)
        scope = frame.any_group(scopes, artist_either=True, now=now)
        base = frame.df
        predicate = predicate & scope
    return base.filter(F.col("__valid") & predicate).select("uri", "name")


def search_exact(catalog: Catalog, terms: Sequence[tuple[str, str]]) -> DataFrame:
    """Valid tracks whose fields equal every (field, value) term."""
    terms = [(canonical_field(f), v) for f, v in terms]

    def build(cols):
        out = F.lit(True)
        for f, v in terms:
            out = out & exact_predicate(f, v, cols)
        return out

    return _matching(catalog, [f for f, _ in terms], build)


def search_exact_any(catalog: Catalog, value: str) -> DataFrame:
    """Valid tracks where ``value`` equals any one of the fifteen fields."""
    return search_exact(catalog, [("any", value)])


def fulltext(catalog: Catalog, terms: Sequence[tuple[str, str]], scopes=None, now=None) -> DataFrame:
    """Valid tracks matching every full-text (field, value) term."""
    terms = [(canonical_field(f), v) for f, v in terms]

    def build(cols):
        out = F.lit(True)
        for f, v in terms:
            out = out & fulltext_predicate(f, v, cols)
        return out

    return _matching(catalog, [f for f, _ in terms], build, scopes, now)


def fulltext_prefix(catalog: Catalog, field: str, prefix: str) -> DataFrame:
    """Valid tracks where some token of ``field`` starts with ``prefix`` (ASCII-folded)."""
    field = canonical_field(field)
    wanted = py_ascii_lower(prefix)

    def build(cols):
        fields = schemas.SEARCH_FIELDS if field == "any" else [field]
        hits = [
            F.coalesce(ascii_lower(cols[f].cast("string")).contains(wanted), F.lit(False))
            & F.exists(tokens(cols[f]), lambda t: t.startswith(wanted))
            for f in fields
        ]
        return reduce(lambda a, b: a | b, hits)

    return _matching(catalog, [field], build)


def fulltext_phrase(catalog: Catalog, field: str, phrase: str) -> DataFrame:
    """Valid tracks where the phrase's tokens are consecutive within one field."""
    field = canonical_field(field)
    words = py_tokens(phrase)

    def build(cols):
        if not words:
            return F.lit(False)
        fields = schemas.SEARCH_FIELDS if field == "any" else [field]
        needle = " " + " ".join(words) + " "
        hits = [
            F.coalesce(ascii_lower(cols[f].cast("string")).contains(words[0]), F.lit(False))
            & F.concat(F.lit(" "), F.array_join(tokens(cols[f]), " "), F.lit(" ")).contains(needle)
            for f in fields
        ]
        out = hits[0]
        for h in hits[1:]:
            out = out | h
        return out

    return _matching(catalog, [field], build)


def fulltext_boolean(
    catalog: Catalog, field: str, all_of: Sequence[str] = (), any_of: Sequence[str] = (), none_of: Sequence[str] = ()
) -> DataFrame:
    """Valid tracks whose field holds every all-of token, one any-of token and no none-of token."""
    field = canonical_field(field)
    must = [t for v in all_of for t in py_tokens(v)]
    some = [t for v in any_of for t in py_tokens(v)]
    never = [t for v in none_of for t in py_tokens(v)]

    def build(cols):
        toks = field_tokens(field, cols)
        out = F.lit(True)
        for t in must:
            out = out & field_has_token(field, t, cols)
        if some:
            either = F.lit(False)
            for t in some:
                either = either | F.array_contains(toks, t)
            out = out & either
        for t in never:
            out = out & ~F.array_contains(toks, t)
        if not (must or some):
            out = F.lit(False)
        return out

    return _matching(catalog, [field], build)


def _positions(toks: Column, token: str) -> Column:
    marked = F.transform(toks, lambda t, i: F.when(t == token, i))
    return F.array_compact(marked)


def fulltext_near(catalog: Catalog, field: str, first: str, second: str, distance: int = 10) -> DataFrame:
    """Valid tracks where the two terms occur in one field with at most ``distance`` tokens between."""
    field = canonical_field(field)
    a, b = py_tokens(first), py_tokens(second)
    if len(a) > 1 or len(b) > 1:
        raise ValueError("near terms must be single tokens")

    def build(cols):
        if not a or not b:
            return F.lit(False)
        fields = schemas.SEARCH_FIELDS if field == "any" else [field]
        out = F.lit(False)
        for f in fields:
            toks = tokens(cols[f])
            pa, pb = _positions(toks, a[0]), _positions(toks, b[0])
            # Every other position within reach of an occurrence of the first term; the second
            # term must occur at one of them. No lambda refers to the token array, so
            # the field is tokenised once per row.
            around = lambda p: F.concat(F.sequence(p - (distance + 1), p - 1), F.sequence(p + 1, p + (distance + 1)))
            reach = F.flatten(F.transform(pa, around))
            folded = ascii_lower(cols[f].cast("string"))
            guard = F.coalesce(folded.contains(a[0]) & folded.contains(b[0]), F.lit(False))
            out = out | (guard & F.coalesce(F.arrays_overlap(reach, pb), F.lit(False)))
        return out

    return _matching(catalog, [field], build)


def search_scoped(
    catalog: Catalog,
    terms: Sequence[tuple[str, str]],
    scopes: Sequence[Mapping[str, FacetValue]],
    exact: bool = False,
    now: int | None = None,
) -> DataFrame:
    """A search restricted to an OR of AND-groups of browse facets.

    ``artist`` in a scope means track artist OR album artist. Empty groups and groups
    of only unknown keys are dropped; with none left there is no restriction.
    """
    terms = [(canonical_field(f), v) for f, v in terms]
    pred = exact_predicate if exact else fulltext_predicate

    def build(cols):
        out = F.lit(True)
        for f, v in terms:
            out = out & pred(f, v, cols)
        return out

    return _matching(catalog, [f for f, _ in terms], build, scopes, now)


def search_page(
    catalog: Catalog,
    terms: Sequence[tuple[str, str]],
    exact: bool = False,
    limit: int = 100,
    offset: int = 0,
) -> DataFrame:
    """One page of matches ordered by uri, with ``pos`` over all matches.

    An empty query pages over all valid tracks. Every match is ranked by a distributed sort,
    so no task holds more than its share however deep the page.
    """
    terms = [(canonical_field(f), v) for f, v in terms]
    if not terms:
        matches = _matching(catalog, [], lambda cols: F.lit(True))
    elif exact:
        matches = search_exact(catalog, terms)
    else:
        matches = fulltext(catalog, terms)
    ranked = with_position(matches, [F.col("uri")])
    page = (F.col("pos") > offset) & (F.col("pos") <= offset + limit)
    return ranked.filter(page).select("pos", "uri", "name")


def uri_scopes(uris: Iterable[str]) -> list[dict[str, str]]:
    """The facets that scope URIs stand for; URIs that name none are dropped.

    A directory URI carries facets as its query, an artist URI is that artist.
    """
    groups = []
    for uri in uris:
        if uri.startswith("local:artist:"):
            groups.append({"artist": uri})
        elif uri.startswith("local:directory?"):
            facets = {k: v for k, v in parse_qsl(uri.partition("?")[2], keep_blank_values=True) if k in KNOWN_FACETS}
            groups += [facets] if facets else []
    return groups


def search_library(
    catalog: Catalog,
    terms: Sequence[tuple[str, str]],
    scopes: Sequence[Mapping[str, FacetValue]] | None = None,
    limit: int = 100,
    offset: int = 0,
) -> DataFrame:
    """One page of a full-text search within scopes: (pos, uri, name), by uri, ``pos`` over all matches.

    A track counts once however many scopes hold it. Without ``scopes`` the whole library is
    searched; an empty list of them holds nothing.
    """
    if scopes is not None and not scopes:
        matches = fulltext(catalog, terms).limit(0)
    else:
        matches = fulltext(catalog, terms, scopes)
    ranked = with_position(matches, [F.col("uri")])
    return ranked.filter((F.col("pos") > offset) & (F.col("pos") <= offset + limit)).select("pos", "uri", "name")


# ---------------------------------------------------------------- postings index


def with_token_postings(df: DataFrame, toks: str, out: str) -> DataFrame:
    """Add ``out``, array<struct<token, positions>> of the non-empty token array ``toks``:
    each distinct token once, with its ascending positions.

    Worked out inside the row: (token, position) pairs are sorted, a run of one token
    starts where the token differs from its predecessor, and a run's positions are a
    slice of the sorted pairs, so the cost is O(n log n) and long texts are indexed
    whole. The sorted pairs and run starts are real columns: a lambda that indexed an
    array expression would re-evaluate the expression for every element.
    """
    pairs, starts = F.col("__pairs"), F.col("__starts")
    n = F.size(pairs)
    staged = df.withColumn(
        "__pairs", F.sort_array(F.transform(toks, lambda t, i: F.struct(t.alias("token"), i.alias("pos"))))
    ).withColumn(
        "__starts",
        F.filter(
            F.sequence(F.lit(0), n - 1),
            lambda i: (i == 0) | (pairs[i]["token"] != pairs[F.greatest(i - 1, F.lit(0))]["token"]),
        ),
    )
    runs = F.arrays_zip(starts.alias("s"), F.concat(F.slice(starts, 2, n), F.array(n)).alias("e"))
    postings = F.transform(
        runs,
        lambda r: F.struct(
            pairs[r["s"]]["token"].alias("token"),
            F.transform(F.slice(pairs, r["s"] + 1, r["e"] - r["s"]), lambda p: p["pos"]).alias("positions"),
        ),
    )
    return staged.withColumn(out, postings).drop("__pairs", "__starts")


def _field_tokens(catalog: Catalog, track: DataFrame | None = None, tasks: int | None = None) -> DataFrame:
    """(uri, field, toks): one row per track and search field with at least one token."""
    base = search_base(catalog, schemas.SEARCH_FIELDS, track)
    if tasks is not None:
        base = base.repartition(tasks, "uri")
    cols = search_columns(schemas.SEARCH_FIELDS)
    entries = F.array(*[F.struct(F.lit(f).alias("field"), tokens(c).alias("toks")) for f, c in cols.items()])
    per_field = base.select("uri", F.explode(entries).alias("__e")).select("uri", "__e.field", "__e.toks")
    return per_field.filter(F.size("toks") > 0)


def index_tasks(catalog: Catalog, most_bytes: int = MOST_POSTING_BYTES) -> int:
    """Into how many tasks the index of a catalog is divided, so that each holds ``most_bytes`` of postings at most.

    The postings are estimated from the length of the tracks' texts, as each repeats its track's
    uri; names of albums and artists count as a word a field.
    """
    texts = [F.coalesce(F.octet_length(c), F.lit(0)) for c in ("uri", "name", "genre", "comment", "musicbrainz_id")]
    words = reduce(lambda a, b: a + b, texts) / WORD_BYTES + len(schemas.SEARCH_FIELDS)
    size = F.sum(words * (F.octet_length("uri") + POSTING_BYTES))
    tracks, posting_bytes = catalog.track.agg(F.count(F.lit(1)), F.coalesce(size, F.lit(0.0))).first()
    cores = catalog.track.sparkSession.sparkContext.defaultParallelism
    return max(1, math.ceil(posting_bytes / most_bytes), min(cores, tracks // LEAST_TRACKS))


def build_text_index(catalog: Catalog, track: DataFrame | None = None, tasks: int | None = None) -> DataFrame:
    """Postings (token, field, uri, positions) for every track row, invalid ones included.

    A posting's key holds the uri, and one track row carries all of its tokens, so the
    postings are grouped within each row: the build is a single map-only pass with no
    shuffle, however hot a token ('local', 'track') is. ``tasks`` spreads the tracks over so
    many tasks first, which costs far less than to spread their postings.
    """
    per_field = with_token_postings(_field_tokens(catalog, track, tasks), "toks", "__postings")
    # Postings of a non-empty token array are never empty, so explode_outer gives the same
    # rows as explode; it keeps the optimizer from copying the postings expression into
    # an inferred non-empty filter below, where it would be evaluated per element.
    entries = per_field.select("uri", "field", F.explode_outer("__postings").alias("__p"))
    return entries.select("__p.token", "field", "uri", "__p.positions")


def token_occurrences(catalog: Catalog, tasks: int | None = None) -> DataFrame:
    """(token, field, uri), each once: the postings without positions, spread by track over ``tasks`` if given."""
    per_field = _field_tokens(catalog, tasks=tasks)
    return per_field.select(F.explode(F.array_distinct("toks")).alias("token"), "field", "uri")


def refresh_text_index(old: Catalog, old_index: DataFrame, new: Catalog) -> DataFrame:
    """Bring postings built from ``old`` in step with ``new``, touching only changed tracks.

    A track is re-indexed when any of its search fields changed, including through a
    renamed album or artist; removed tracks lose their postings. The result equals
    :func:`build_text_index` of ``new``.
    """
    # A hash stands for each changed track, so that the old postings need no shuffle. A track that
    # shares one is indexed anew as well, with the same result.
    mark = F.xxhash64("uri").alias("__mark")
    shared_dir(new.track.sparkSession)
    changed = lookup(track_changes(old, new, schemas.SEARCH_FIELDS).select(mark).distinct().checkpoint())
    columns = ["token", "field", "uri", "positions"]
    kept = old_index.select("*", mark).join(changed, "__mark", "left_anti").select(*columns)
    fresh = build_text_index(new, new.track.select("*", mark).join(changed, "__mark", "left_semi").drop("__mark"))
    return kept.unionByName(fresh.select(*columns))


# ---------------------------------------------------------------- batch search


@dataclass(frozen=True)
class BatchSearchResult:
    results: DataFrame  # request_id, pos, uri
    errors: DataFrame  # request_id, field, reason


def field_values(catalog: Catalog, tasks: int | None = None) -> DataFrame:
    """(kind, field, key, uri): every non-null search field value of every track.

    Text fields keep their text (kind 'text'); integer fields their decimal text (kind 'int').
    ``tasks`` spreads the tracks over so many tasks, as :func:`token_occurrences` does.
    """
    base = search_base(catalog, schemas.SEARCH_FIELDS)
    if tasks is not None:
        base = base.repartition(tasks, "uri")
    cols = search_columns(schemas.SEARCH_FIELDS)
    entries = F.array(
        *[
            F.struct(
                F.lit("int" if f in schemas.INTEGER_FIELDS else "text").alias("kind"),
                F.lit(f).alias("field"),
                c.cast("string").alias("key"),
            )
            for f, c in cols.items()
        ]
    )
    exploded = base.select("uri", F.explode(entries).alias("__e"))
    return exploded.select("__e.kind", "__e.field", "__e.key", "uri").filter(F.col("key").isNotNull())


def integer_key(value: Column) -> Column:
    return F.when(value.rlike("^[+-]?[0-9]+\\z"), value.try_cast("bigint").cast("string"))


def request_terms(requests: DataFrame) -> DataFrame:
    """Distinct (request_id, field, value, exact) with field aliases resolved."""
    field = F.col("field")
    for alias, target in FIELD_ALIASES.items():
        field = F.when(F.col("field") == alias, F.lit(target)).otherwise(field)
    return requests.select("request_id", field.alias("field"), "value", "exact").distinct()


def request_errors(requests: DataFrame) -> DataFrame:
    """(request_id, field, reason) for each unknown field a search request names.

    Such a request is reported instead of answered. Needs only the requests, so the
    report never runs the matching.
    """
    fields_ok = F.col("field").isin(*schemas.SEARCH_FIELDS, "any")
    bad = request_terms(requests).filter(~fields_ok)
    return bad.select("request_id", "field", F.lit("unknown field").alias("reason")).distinct()


def search_conditions(requests: DataFrame) -> DataFrame:
    """(condition, exact, field, value, requests): what the batch asks for, each once, numbered from 1.

    A full-text value stands for each of its tokens; one without any has a condition that nothing
    meets, as no token is empty. ``requests`` lists the requests that set the condition.
    """
    terms = request_terms(requests)
    terms = terms.join(request_errors(requests).select("request_id").distinct(), "request_id", "left_anti")
    words = F.explode_outer(F.array_distinct(tokens(F.col("value"))))
    text = terms.filter(~F.col("exact")).select("request_id", "exact", "field", words.alias("value")).withColumn("value", F.coalesce("value", F.lit("")))
    every = text.unionByName(terms.filter("exact").select("request_id", "exact", "field", "value"))
    asked = every.groupBy("exact", "field", "value").agg(F.collect_set("request_id").alias("requests"))
    return with_position(asked, [F.col("exact"), F.col("field"), F.col("value")], "condition").checkpoint()


def _met_conditions(catalog: Catalog, conditions: DataFrame, postings: DataFrame, tasks: int | None) -> DataFrame:
    """(uri, met, place): the valid tracks that meet a condition, with all they meet; places ascend by uri.

    Postings spread by track over ``tasks`` are grouped where they are, without another shuffle.
    """
    unique = conditions.select("condition", "exact", F.col("field").alias("asked"), "value")
    in_field = (F.col("asked") == "any") | (F.col("asked") == F.col("field"))
    words = lookup(unique.filter(~F.col("exact")).select("condition", "asked", F.col("value").alias("token")))
    by_word = postings.select("token", "field", "uri").join(words, "token").filter(in_field)
    # Text fields compare text, integer fields numbers; any field may be met either way.
    number = F.struct(F.lit("int").alias("kind"), integer_key(F.col("value")).alias("key"))
    text = F.struct(F.lit("text").alias("kind"), F.col("value").alias("key"))
    numeric = F.col("asked").isin(*schemas.INTEGER_FIELDS)
    keys = F.when(F.col("asked") == "any", F.array(text, number)).when(numeric, F.array(number)).otherwise(F.array(text))
    exact = lookup(unique.filter("exact").select("condition", "asked", F.inline(keys)))
    by_value = field_values(catalog, tasks).join(exact, ["kind", "key"]).filter(in_field)
    matches = by_word.select("uri", "condition").union(by_value.select("uri", "condition"))
    met = matches.groupBy("uri").agg(F.collect_set("condition").alias("met"))
    # Only the uris are sorted: the lists of conditions are far larger.
    valid = with_position(search_base(catalog, []).filter("__valid").select("uri"), [F.col("uri")], "place")
    if tasks is not None:
        valid = valid.repartition(tasks, "uri")  # to where the matches of each uri are
    return met.join(valid.groupBy("uri").agg(F.min("place").alias("place")), "uri").checkpoint()


def answer_requests(
    catalog: Catalog, requests: DataFrame, postings: DataFrame, limit: int = 100, conditions: DataFrame | None = None, tasks: int | None = None
) -> DataFrame:
    """(request_id, pos, uri): the first ``limit`` valid tracks by uri that meet all terms of a request.

    Every track is given the list of conditions it meets, which grows with the tracks and not with
    the requests. Requests that ask for the same are answered once. Tracks are then read in order
    of uri, in slices of growing size, and a request leaves as soon as it has ``limit`` answers, so
    that the matches of common words are never gathered.
    """
    shared_dir(catalog.track.sparkSession)
    conditions = search_conditions(requests) if conditions is None else conditions
    tracks = _met_conditions(catalog, conditions, postings, tasks)
    counts = tracks.select(F.explode("met").alias("condition")).groupBy("condition").agg(F.count(F.lit(1)).alias("n"))
    counted = conditions.join(counts, "condition", "left").select("requests", "condition", F.coalesce("n", F.lit(0)).alias("n"))
    sized = counted.select(F.explode("requests").alias("request_id"), "n", "condition")
    # The rarest condition comes first; a request with one that nothing meets has no answer.
    wanted = sized.groupBy("request_id").agg(F.sort_array(F.collect_list(F.struct("n", "condition"))).alias("sized")).filter(F.col("sized")[0]["n"] > 0)
    alike = wanted.groupBy(F.col("sized.condition").alias("needed")).agg(F.collect_list("request_id").alias("requests"))
    searches = alike.withColumn("search", F.monotonically_increasing_id()).checkpoint()

    total = tracks.agg(F.max("place")).first()[0] or 0
    pending, found = searches.select("search", "needed"), searches.select("search", F.lit(0).alias("place")).limit(0)
    start, end = 0, FIRST_SLICE
    in_order = Window.partitionBy("search").orderBy("place")
    while start < total:
        part = tracks.filter((F.col("place") > start) & (F.col("place") <= end)).select("place", "met", F.explode("met").alias("condition"))
        asked = lookup(pending.select("search", "needed", F.col("needed")[0].alias("condition"), F.get("needed", F.lit(1)).alias("second")))
        # Most tracks that fail miss the second rarest condition, which is cheaper to test than all.
        rest = F.col("second").isNull() | (F.array_contains("met", F.col("second")) & ((F.size("needed") == 2) | (F.size(F.array_except("needed", "met")) == 0)))
        hits = part.join(asked, "condition").filter(rest).select("search", "place")
        first = hits.withColumn("n", F.row_number().over(in_order)).filter(F.col("n") <= limit).select("search", "place")
        found = found.union(first.checkpoint())
        start, end = end, end * SLICE_GROWTH
        if start < total:
            answered = found.groupBy("search").count().filter(F.col("count") >= limit)
            pending = pending.join(answered, "search", "left_anti").checkpoint()
    ranked = found.withColumn("pos", F.row_number().over(in_order)).filter(F.col("pos") <= limit)
    named = ranked.join(tracks.select("place", "uri"), "place")
    return named.join(searches.select("search", F.explode("requests").alias("request_id")), "search").select("request_id", "pos", "uri")


def batch_search(catalog: Catalog, requests: DataFrame, limit: int = 100, index: DataFrame | None = None) -> BatchSearchResult:
    """Answer a batch of searches given as rows (request_id, field, value, exact).

    A request's rows are ANDed terms. Matches are limited to valid tracks, ranked by uri per
    request, and the first ``limit`` kept. Requests naming an unknown field are reported, not
    answered. Full-text terms are looked up in ``index`` if given, else in the tracks' own tokens.
    """
    catalog = with_lookups(catalog)
    tasks = index_tasks(catalog, MOST_MATCHED_BYTES) if index is None else None
    postings = token_occurrences(catalog, tasks) if index is None else index
    return BatchSearchResult(results=answer_requests(catalog, requests, postings, limit, tasks=tasks), errors=request_errors(requests))
