"""Near-duplicate documents by dart-throwing MinHash and exact comparison.

Every shingle of a text owns a region of the (weight, rank) plane as wide as its weight.
Hashed darts fall on the plane at one per unit of area, each with a coordinate; the signature
keeps the earliest dart (lowest rank) of every coordinate. Two texts share a coordinate's dart
with the probability of their weighted Jaccard similarity, and darts past the rank where all
coordinates are filled are never thrown. Bands of coordinates bring candidates together, and
each link is confirmed on the texts' full shingle sets.
"""

from __future__ import annotations

import hashlib
import math
import re

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunevault.llm.batches import map_texts
from tunevault.llm.components import connected_components, local_roots
from tunevault.session import shared_dir

WORDS = 5
SIMILARITY = 0.8
BANDS = 20
ROWS = 5
SMALL_BUCKET = 16
BLOCK = 512
MATRIX_COLUMNS = 4_096
TEXTS_PER_PASS = 256
WORD = re.compile(r"\w+")
_MIX = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_STEP = np.uint64(0x9E3779B97F4A7C15)
# Chance that a unit of area holds at most 0, 1, 2, ... darts (a Poisson law of mean 1).
_DARTS = np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)])


def mix(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * _MIX[0]
    x = (x ^ (x >> np.uint64(27))) * _MIX[1]
    return x ^ (x >> np.uint64(31))


class Shingler:
    """Distinct hashed word shingles of a text, with how often each occurs."""

    def __init__(self, words: int = WORDS, cache_entries: int = 400_000):
        self.words, self.cache_entries = words, cache_entries
        self.hashes: dict[str, int] = {}

    def _hash(self, word: str) -> int:
        value = self.hashes[word] = int.from_bytes(hashlib.blake2b(word.encode("utf-8", "replace"), digest_size=8).digest(), "little")
        return value

    def __call__(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        if len(self.hashes) > self.cache_entries:
            self.hashes.clear()
        known = self.hashes
        found = WORD.findall(text.lower())
        words = np.fromiter([known[w] if w in known else self._hash(w) for w in found], np.uint64, len(found))
        if not len(words):
            return words, np.zeros(0, np.int64)
        size = min(self.words, len(words))  # a shorter text is one shingle
        value = np.zeros(len(words) - size + 1, np.uint64)
        for i in range(size):
            value = mix(value * _STEP + words[i : len(words) - size + 1 + i])
        return np.unique(value, return_counts=True)


def dart_signatures(elements: np.ndarray, weights: np.ndarray, sizes: np.ndarray, coordinates: int) -> np.ndarray:
    """Signatures (one row of ``coordinates`` per text) of texts' weighted elements laid end to end.

    A coordinate without a dart, as in a text without elements, is the largest integer.
    """
    text = np.repeat(np.arange(len(sizes)), sizes)
    total = np.bincount(text, weights=weights, minlength=len(sizes))
    # Rank below which a text expects enough darts to fill every coordinate, save once in e**6 texts.
    reach = coordinates * (math.log(coordinates) + 6) / np.maximum(total, 1e-12)
    signature = np.full((len(sizes), coordinates), np.iinfo(np.uint64).max, np.uint64)
    wide, high = np.ceil(weights).astype(np.int64), np.ceil(reach).astype(np.int64)[text]
    cells = wide * high
    owner = np.repeat(np.arange(len(elements)), cells)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(cells) - cells, cells)
    column, row = nth // high[owner], nth % high[owner]
    cell = mix(elements[owner] + mix(column.astype(np.uint64) * _STEP + np.uint64(1)) + row.astype(np.uint64) * _STEP)
    darts = np.searchsorted(_DARTS, (cell >> np.uint64(11)).astype(float) / 2.0**53, side="right")
    thrown = np.repeat(np.arange(len(cell)), darts)
    nth = np.arange(len(thrown)) - np.repeat(np.cumsum(darts) - darts, darts)
    dart = mix(cell[thrown] + (nth.astype(np.uint64) + np.uint64(1)) * _STEP)
    place, source = mix(dart), owner[thrown]
    weight_at = column[thrown] + (place >> np.uint64(40)).astype(float) / 2.0**24
    rank = row[thrown] + (dart >> np.uint64(32)).astype(float) / 2.0**32
    inside = (weight_at < weights[source]) & (rank < reach[text[source]])
    dart, source, place = dart[inside], source[inside], place[inside]
    # Rank first, so that the smallest value is the earliest dart; the rest tells darts apart.
    value = (np.minimum(rank[inside] * 2.0**20, 2.0**43).astype(np.uint64) << np.uint64(20)) | (dart & np.uint64(0xFFFFF))
    slot = text[source] * coordinates + ((place & np.uint64(0xFFFFFFFF)) % np.uint64(coordinates)).astype(np.int64)
    np.minimum.at(signature.reshape(-1), slot, value)
    return signature


def band_keys(signature: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit key per band; equal keys mean equal coordinates throughout the band."""
    parts = signature.reshape(len(signature), bands, -1)
    key = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64) * _STEP, parts.shape[:2]).copy()
    for i in range(parts.shape[2]):
        key = mix(key + parts[:, :, i] * _STEP)
    return key.view(np.int64)


def sign_documents(docs: DataFrame, bands: int, rows: int, words: int, weighted: bool) -> DataFrame:
    """``doc_id, copy, bands``: the digest of the text and its band keys (none without words)."""

    def signer():
        shingle = Shingler(words)

        def sign(texts):
            out = {"copy": [hashlib.md5(t.encode("utf-8", "replace")).digest() if t is not None else None for t in texts], "bands": []}
            for at in range(0, len(texts), TEXTS_PER_PASS):
                found = [shingle(t or "") for t in texts[at : at + TEXTS_PER_PASS]]
                sizes = np.array([len(s) for s, _ in found])
                weights = np.concatenate([n for _, n in found]).astype(float)
                keys = band_keys(dart_signatures(np.concatenate([s for s, _ in found]), weights if weighted else np.ones(len(weights)), sizes, bands * rows), bands)
                out["bands"] += [k if n else [] for k, n in zip(keys, sizes)]
            return out, None

        return sign

    return map_texts(docs, signer, "copy binary, bands array<long>")


def shingle_sets(texts: DataFrame, words: int, weighted: bool) -> DataFrame:
    """``node, shingles``: distinct shingles, a repeated one counted anew each time if ``weighted``."""

    def setter():
        shingle = Shingler(words)

        def sets(batch):
            out = []
            for text in batch:
                values, times = shingle(text or "")
                if weighted:
                    nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                    values = mix(np.repeat(values, times) + nth.astype(np.uint64) * _STEP)
                out.append(values.view(np.int64))
            return {"shingles": out}, None

        return sets

    return map_texts(texts, setter, "shingles array<long>", keep=("node",))


def confirm(pairs: DataFrame, shingles: DataFrame, similarity: float) -> DataFrame:
    """The pairs ``a, b`` whose shingle sets have a Jaccard similarity of at least ``similarity``."""
    left = shingles.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    right = shingles.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    shared = F.size(F.array_intersect("of_a", "of_b"))
    joined = pairs.join(left, "a").join(right, "b")
    return joined.filter(shared >= similarity * (F.size("of_a") + F.size("of_b") - shared)).select("a", "b")


def _centres(members: DataFrame) -> DataFrame:
    """Pairs of every bucket member with its bucket's centre: the member that meets most others over
    all its buckets, as edited copies resemble their original more than each other."""
    joined = members.join(members.groupBy("bucket").agg(F.max_by("node", "met").alias("centre")), "bucket")
    return joined.select(F.greatest("node", "centre").alias("a"), F.least("node", "centre").alias("b")).filter("a <> b").distinct()


def shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the given sets share, by products of bounded incidence matrices."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    repeated = times > 1
    number = np.cumsum(repeated) - 1
    owner, column = owner[repeated[column]], number[column[repeated[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(repeated.sum()), MATRIX_COLUMNS):
        a, b = np.searchsorted(column, [first, first + MATRIX_COLUMNS])
        present = np.zeros((len(sets), MATRIX_COLUMNS), np.float32)
        present[owner[a:b], column[a:b] - first] = 1
        total += present @ present.T
    return total


def _compare_blocks(members: DataFrame, shingles: DataFrame, similarity: float) -> DataFrame:
    """Links ``a, b`` that join what is similar in large buckets, of which two blocks meet in a task."""
    blocks = F.ceil(F.col("size") / BLOCK)
    own = F.pmod(F.xxhash64("node"), blocks)
    dealt = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    dealt = dealt.select("bucket", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "node")

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        nodes, sets = block["node"].to_numpy(), block["shingles"].tolist()
        sizes = np.array([len(s) for s in sets])
        shared = shared_shingles(sets)
        linked = shared >= similarity * (sizes[:, None] + sizes - shared) - 1e-3
        roots, _ = local_roots(linked, nodes, nodes)
        return pd.DataFrame({"a": nodes, "b": roots})[roots != nodes]

    return dealt.join(shingles, "node").groupBy("bucket", "low", "high").applyInPandas(compare, "a long, b long")


def link_classes(members: DataFrame, shingles: DataFrame, similarity: float) -> DataFrame:
    """``node, component`` over the confirmed links among bucket mates (``bucket, node, met``).

    First every member is compared with its bucket's centre, which joins most groups of copies
    at the cost of their members. Where a bucket still holds different components, all its
    members are compared: as pairs in a small bucket, block by block in a large one.
    """
    links = confirm(_centres(members), shingles, similarity).checkpoint()
    classes = connected_components(links)
    placed = members.join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    apart = placed.groupBy("bucket").agg(
        F.count(F.lit(1)).alias("size"), F.min("component").alias("least"), F.max("component").alias("most")
    )
    left = placed.join(apart.filter("least < most").select("bucket", "size"), "bucket").select("bucket", "node", "component", "size").checkpoint()
    mates = left.filter(F.col("size") <= SMALL_BUCKET)
    other = mates.select("bucket", F.col("node").alias("b"), F.col("component").alias("component_b"))
    pairs = mates.join(other, "bucket").filter("node > b and component <> component_b").select(F.col("node").alias("a"), "b")
    more = confirm(pairs.distinct(), shingles, similarity).checkpoint()
    large = _compare_blocks(left.filter(F.col("size") > SMALL_BUCKET), shingles, similarity).checkpoint()
    return connected_components(links.union(more).union(large))


def near_duplicates(
    docs: DataFrame,
    similarity: float = SIMILARITY,
    words: int = WORDS,
    bands: int = BANDS,
    rows: int = ROWS,
    weighted: bool = False,
) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, class_id, copy`` (digest of the text).

    Texts are linked from a Jaccard similarity of ``similarity`` of their word shingles on, counted
    as often as they occur if ``weighted``; ``class_id`` is the smallest doc_id reachable by links.
    Equal texts, empty ones too, are one class. A null text is a class of its own, named by its
    doc_id. A text under ``words`` words is a single shingle. An empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    signed = sign_documents(docs, bands, rows, words, weighted).checkpoint()
    # One node per distinct text; written first, so that node numbers stay as they are.
    texts = signed.filter("copy is not null").groupBy("copy").agg(F.min("doc_id").alias("first_id"), F.any_value("bands").alias("bands"))
    nodes = texts.withColumn("node", F.monotonically_increasing_id()).checkpoint()
    banded = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = banded.join(banded.groupBy("bucket").count().filter("count > 1"), "bucket").checkpoint()
    # Bucket mates met over all bands; the node's hash in the low digits settles ties.
    met = shared.groupBy("node").agg((F.sum("count") * 1_000_000 + F.pmod(F.xxhash64("node"), F.lit(1_000_000))).alias("met"))
    members = shared.select("bucket", "node").join(met, "node").checkpoint()

    wanted = members.select("node").distinct().join(nodes.select("node", "copy"), "node")
    bodies = docs.select("text", F.unhex(F.md5("text")).alias("copy")).join(wanted, "copy").dropDuplicates(["node"])
    classes = link_classes(members, shingle_sets(bodies, words, weighted).checkpoint(), similarity)

    named = nodes.select("node", "copy", "first_id").join(classes, "node", "left").withColumn("component", F.coalesce("component", "node"))
    names = named.groupBy("component").agg(F.min("first_id").alias("class_id"))
    by_copy = named.join(names, "component").select("copy", "class_id")
    joined = signed.select("doc_id", "copy").join(by_copy, "copy", "left")
    return joined.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), "copy")


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """``docs`` with one row per class: of the class's smallest doc_id, one row of those that repeat it.

    Rows without a text, and rows without a doc_id whose class has none, all stay.
    """
    columns = docs.columns
    classes = near_duplicates(docs, **options).filter("copy is not null")
    kept = classes.filter("doc_id = class_id").groupBy("class_id").agg(F.min("copy").alias("__copy"))
    keyed = docs.withColumn("__copy", F.unhex(F.md5("text")))
    first = keyed.join(kept.withColumnRenamed("class_id", "doc_id"), ["doc_id", "__copy"], "left_semi").dropDuplicates(["doc_id"])
    rest = keyed.filter(F.col("text").isNull() | F.col("doc_id").isNull())
    return first.union(rest.select(first.columns)).select(*columns)
