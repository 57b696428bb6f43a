"""Column helpers: percent coding, tokens, dates, LIKE prefixes and positions."""

import pytest
from pyspark.sql import functions as F

from tunevault.functions.dates import format_padded, padded_date
from tunevault.functions.ordering import with_group_position, with_position
from tunevault.functions.text import like_prefix, py_tokens, tokens
from tunevault.functions.dates import valid_or_null
from tunevault.functions.uris import directory_uri, encode_path, encode_query_value
from tunevault.operators.ingest import catalog_path, resolve_locations


def one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("o")).first()["o"]


@pytest.mark.parametrize(
    "path, encoded",
    [
        ("Harbour/Tide.flac", "Harbour/Tide.flac"),
        ("low tide.ogg", "low%20tide.ogg"),
        ("salt+foam.ogg", "salt%2Bfoam.ogg"),
        ("žlu", "%C5%BElu"),
        ("\t\x7f", "%09%7F"),
        ("a~b_c-d.e*f(g)", "a~b_c-d.e%2Af%28g%29"),
    ],
)
def test_encode_path_and_back(spark, path, encoded):
    assert one(spark, encode_path, path) == encoded
    assert one(spark, lambda c: catalog_path(F.concat(F.lit("local:track:"), c)), encoded) == path


def test_query_values_keep_their_safe_set(spark):
    assert one(spark, encode_query_value, "Rock & Roll=1+2 (x)*!$';:@/?~,") == "Rock%20%26%20Roll%3D1%2B2%20(x)*!$';:@/?~,"


def test_directory_uri_keeps_first_seen_order_and_new_values(spark):
    uri = directory_uri({"genre": "Rock", "type": "album"}, type="track", album=F.lit("local:album:1"))
    out = spark.range(1).select(uri.alias("u")).first()["u"]
    assert out == "local:directory?genre=Rock&type=track&album=local:album:1"


def test_resolve_locations_errors(spark):
    rows = [
        ("local:track:Harbour/Tide.flac",),
        ("local:track:salt+foam.ogg",),
        ("local:track:low%20tide.ogg?x=1#y",),
        ("local:directory:Old%20Tapes",),
        ("Harbour/Tide",),
        ("local:shelf:Harbour",),
        ("local:track:%FF%FE",),
        ("local:track:a/../b",),
        ("local:track:100%zz",),
    ]
    df = resolve_locations(spark.createDataFrame(rows, "uri string"), "/music")
    got = {r["uri"]: (r["path"], r["file_uri"], r["error"]) for r in df.collect()}
    assert got["local:track:Harbour/Tide.flac"] == ("Harbour/Tide.flac", "file:///music/Harbour/Tide.flac", None)
    assert got["local:track:salt+foam.ogg"] == ("salt+foam.ogg", "file:///music/salt%2Bfoam.ogg", None)
    assert got["local:track:low%20tide.ogg?x=1#y"][0] == "low tide.ogg"
    assert got["local:directory:Old%20Tapes"][0] == "Old Tapes"
    assert got["Harbour/Tide"][2] == "bad uri"
    assert got["local:shelf:Harbour"][2] == "bad uri"
    assert got["local:track:%FF%FE"] == (None, None, "not utf-8")
    assert got["local:track:a/../b"][2] == "outside root"
    assert got["local:track:100%zz"][0] == "100%zz"


@pytest.mark.parametrize(
    "text, expected",
    [
        ("Hello, World!", ["hello", "world"]),
        ("Ärger naïve Éclair", ["Ärger", "naïve", "Éclair"]),
        ("夜 ghost-town 42", ["夜", "ghost", "town", "42"]),
        ("***", []),
        (None, []),
    ],
)
def test_tokens_match_python_rule(spark, text, expected):
    assert py_tokens(text) == expected
    assert one(spark, tokens, text) == expected


def test_like_prefix_wildcards_and_ascii_case(spark):
    df = spark.createDataFrame([("2010-01",), ("2X0",), ("2000",), ("19a\\b",), (None,)], "d string")
    hits = lambda p: sorted(r["d"] for r in df.filter(like_prefix(F.col("d"), p)).collect())
    assert hits("20_0") == ["2000", "2010-01"]
    assert hits("2x") == ["2X0"]
    assert hits("19A\\") == ["19a\\b"]


def test_date_padding_and_format(spark):
    rows = [("2014",), ("2015-03",), ("2020-09-01",), ("12-1996",), ("1999-13",), ("2019/05/01",), ("2021-02-30",)]
    df = spark.createDataFrame(rows, "d string").select("d", padded_date(F.col("d")).alias("p"))
    got = {r["d"]: r["p"] for r in df.collect()}
    assert got == {
        "2014": "2014-01-01",
        "2015-03": "2015-03-01",
        "2020-09-01": "2020-09-01",
        "12-1996": None,
        "1999-13": None,
        "2019/05/01": None,
        "2021-02-30": None,
    }
    assert one(spark, lambda c: format_padded(c, "%d.%m.%Y!"), "2015-03-15") == "15.03.2015!"
    with pytest.raises(ValueError):
        format_padded(F.col("v"), "%H")


def test_positions_equal_a_brute_force_sort(spark):
    # Made-up names with case, accents and ties, spread over many partitions.
    names = ["b", "A", "a", "É", "é", "Z", "z", "b", "ab", "Ab"] * 7
    rows = [(f"u{i:03d}", n) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, "uri string, name string").repartition(5)
    fold = lambda s: s.translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))
    expected = {u: i + 1 for i, (u, n) in enumerate(sorted(rows, key=lambda r: (fold(r[1]), r[0])))}
    from tunevault.functions.text import ascii_lower

    ranked = with_position(df, [ascii_lower(F.col("name")), F.col("uri")])
    assert {r["uri"]: r["pos"] for r in ranked.collect()} == expected


def test_group_positions_equal_a_brute_force_sort(spark):
    rows = [(f"g{i % 3}", f"u{i:03d}", (i * 7) % 5) for i in range(40)]
    df = spark.createDataFrame(rows, "g string, uri string, k int").repartition(4)
    ranked = with_group_position(df, ["g"], [F.col("k"), F.col("uri")])
    expected = {}
    for g in {r[0] for r in rows}:
        members = sorted((r for r in rows if r[0] == g), key=lambda r: (r[2], r[1]))
        expected.update({r[1]: i + 1 for i, r in enumerate(members)})
    assert {r["uri"]: r["pos"] for r in ranked.collect()} == expected


def test_token_postings_equal_a_brute_force_grouping(spark):
    from tunevault.operators.search import with_token_postings

    # Made-up texts: repeats, a single token, non-ASCII tokens and a long text.
    texts = [
        "b a b a c a",
        "x",
        "Night night NIGHT river",
        "æøå zz æøå 9 9",
        " ".join(f"w{i % 37}" for i in range(3000)),
    ]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, t string")
    got = {
        r["id"]: {p["token"]: list(p["positions"]) for p in r["p"]}
        for r in with_token_postings(df.select("id", tokens(F.col("t")).alias("toks")), "toks", "p").collect()
    }
    for i, text in enumerate(texts):
        expected = {}
        for pos, tok in enumerate(py_tokens(text)):
            expected.setdefault(tok, []).append(pos)
        assert got[i] == expected


def test_a_trailing_newline_is_no_date(spark):
    assert one(spark, valid_or_null, "2014") is True
    assert one(spark, valid_or_null, "2014\n") is False
