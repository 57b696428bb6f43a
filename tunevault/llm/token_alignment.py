"""Align the tokens that two vocabularies give the same texts, and count which ids belong together.

Both token sequences of a text cover the same bytes. An as-of merge, keyed by document, gives
each token start the token of the other side that covers it; both directions together are all
overlaps, and overlapping tokens with equal ends close a group, the smallest stretch that both
sides cut alike. Spark then counts in how many documents each pair of ids shares a group.
"""

from __future__ import annotations

import hashlib
import json
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunevault.llm.batches import map_texts
from tunevault.llm.token_counts import PRE_TOKEN
from tunevault.session import fresh_dir

BYTES_AT_ONCE = 1_500_000
BROADCAST_PAIRS = 3_000_000
LARGE_GROUP = 4_096
# A pair of ids is one number: the first id above the lowest 16 bits, the second in them.
PAIR_BITS = 32
PAIR = (1 << PAIR_BITS) - 1


def byte_ranks(vocabulary: dict) -> dict[bytes, int]:
    """Token bytes to ids of a byte-level vocabulary, which writes each byte as one character.

    Printable bytes stand for themselves, the others for the characters from 256 on, in order.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [b for b in range(256) if b not in printable]
    byte_of = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {token["content"] for token in vocabulary["added_tokens"]}
    return {bytes(byte_of[c] for c in t): i for t, i in vocabulary["model"]["vocab"].items() if t not in special}


class TokenPairs:
    """Token ids of a text by a byte-level vocabulary (first) and a piece vocabulary (second)."""

    def __init__(self, byte_vocabulary: str, piece_vocabulary: bytes):
        ranks = byte_ranks(json.loads(byte_vocabulary))
        self.first = tiktoken.Encoding("first", pat_str=PRE_TOKEN.pattern, mergeable_ranks=ranks, special_tokens={})
        self.second = sentencepiece.SentencePieceProcessor(model_proto=piece_vocabulary)
        self.pieces = [self._piece(i) for i in range(self.second.vocab_size())]
        self.first_bytes = np.zeros(max(ranks.values()) + 1, np.int64)
        self.first_bytes[list(ranks.values())] = [len(token) for token in ranks]
        self.second_bytes = np.asarray([len(p) for p in self.pieces], np.int64)

    def _piece(self, i: int) -> bytes:
        piece = self.second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.second.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, text: str) -> tuple[list[int], list[int]] | None:
        """Ids of space + ``text`` by both, or None where the tokens do not spell it."""
        if not text:
            return None
        second = self.second.encode(text, num_threads=1)
        if b"".join([self.pieces[i] for i in second]) != b" " + text.encode():
            return None
        return self.first.encode_ordinary(" " + text), second


def group_ends(rows_a, ends_a, rows_b, ends_b) -> tuple[np.ndarray, np.ndarray]:
    """Which tokens of each side close a group; tokens lie in order, with ends over all documents."""
    starts_a, starts_b = np.concatenate([[0], ends_a[:-1]]), np.concatenate([[0], ends_b[:-1]])
    a = pd.DataFrame({"row": rows_a, "start": starts_a, "a": np.arange(len(rows_a))})
    b = pd.DataFrame({"row": rows_b, "start": starts_b, "b": np.arange(len(rows_b))})
    covering = [pd.merge_asof(left, right, on="start", by="row")[["a", "b"]] for left, right in ((a, b), (b, a))]
    closes_a, closes_b = np.zeros(len(a), bool), np.zeros(len(b), bool)
    for overlap in covering:
        i, j = overlap["a"].to_numpy(), overlap["b"].to_numpy()
        equal = ends_a[i] == ends_b[j]
        closes_a[i[equal]] = True
        closes_b[j[equal]] = True
    return closes_a, closes_b


def id_pairs(ids_a, ids_b, n_a, n_b, rows) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``row << 32 | pair`` of all token pairs in a group, in order, and their numbers of links.

    Group ``g`` of document ``rows[g]`` has the next ``n_a[g]`` and ``n_b[g]`` tokens.
    """
    first_a, first_b = np.cumsum(n_a) - n_a, np.cumsum(n_b) - n_b
    large = n_a * n_b > LARGE_GROUP
    links = np.where(large, 0, n_a * n_b)
    group = np.repeat(np.arange(len(rows)), links)
    within = np.arange(len(group)) - np.repeat(np.cumsum(links) - links, links)
    at_a, at_b = np.divmod(within, n_b[group])
    keys = (rows[group] << PAIR_BITS) | (ids_a[first_a[group] + at_a] << 16) | ids_b[first_b[group] + at_b]
    keys, counts = np.unique(keys, return_counts=True)
    if not large.any():
        return keys, counts
    # A long stretch without a common cut repeats few ids: count the ids of each side first.
    parts = [(keys, counts)]
    for g in np.flatnonzero(large):
        a, times_a = np.unique(ids_a[first_a[g] : first_a[g] + n_a[g]], return_counts=True)
        b, times_b = np.unique(ids_b[first_b[g] : first_b[g] + n_b[g]], return_counts=True)
        parts.append((((rows[g] << PAIR_BITS) | (a[:, None] << 16) | b).ravel(), (times_a[:, None] * times_b).ravel()))
    every = np.concatenate([k for k, _ in parts])
    distinct, place = np.unique(every, return_inverse=True)
    return distinct, np.bincount(place, np.concatenate([c for _, c in parts])).astype(np.int64)


class Aligner:
    """Groups, links and id pairs of a batch of encoded texts."""

    def __init__(self, encoder: TokenPairs):
        self.encoder = encoder
        # Every id as text with each separator that can follow it: within a side, between the
        # sides and between groups.
        self.texts = [f"{i}{mark}".encode() for i in range(1 << 16) for mark in (",", "|", ";")]

    def align(self, texts: list[str]) -> list[tuple]:
        """(n_a, n_b, n_groups, n_links, groups_sha256, pairs) per text; a pair has its links above it."""
        encoded = [self.encoder.encode(t) for t in texts]
        some = [i for i, e in enumerate(encoded) if e]
        out = [(0, 0, 0, 0, "", [])] * len(texts)
        if not some:
            return out
        ids_a, ids_b = (np.fromiter(chain.from_iterable(encoded[i][side] for i in some), np.int64) for side in (0, 1))
        total_a, total_b = (np.asarray([len(encoded[i][side]) for i in some]) for side in (0, 1))
        rows_a, rows_b = np.repeat(np.arange(len(some)), total_a), np.repeat(np.arange(len(some)), total_b)
        closes_a, closes_b = group_ends(
            rows_a, np.cumsum(self.encoder.first_bytes[ids_a]), rows_b, np.cumsum(self.encoder.second_bytes[ids_b])
        )
        last_a, last_b = np.flatnonzero(closes_a), np.flatnonzero(closes_b)
        n_a, n_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        rows = rows_a[last_a]
        n_groups = np.bincount(rows, minlength=len(some))
        n_links = np.add.reduceat(n_a * n_b, np.cumsum(n_groups) - n_groups)
        digests = self._digests(ids_a, ids_b, last_a, last_b, n_a, n_b, total_a + total_b)
        keys, counts = id_pairs(ids_a, ids_b, n_a, n_b, rows)
        cuts = np.searchsorted(keys, np.arange(len(some) + 1) << PAIR_BITS)
        pairs = (counts << PAIR_BITS) | (keys & PAIR)
        for at, i in enumerate(some):
            out[i] = (total_a[at], total_b[at], n_groups[at], n_links[at], digests[at], pairs[cuts[at] : cuts[at + 1]])
        return out

    def _digests(self, ids_a, ids_b, last_a, last_b, n_a, n_b, totals) -> list[str]:
        """SHA-256 of each text's groups written as ``a1,a2|b1;a3|b2,b3``."""
        mark_a, mark_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
        mark_a[last_a], mark_b[last_b] = 1, 2
        order = np.empty(len(ids_a) + len(ids_b), np.int64)
        order[np.arange(len(ids_a)) + np.repeat(np.cumsum(n_b) - n_b, n_a)] = ids_a * 3 + mark_a
        order[np.arange(len(ids_b)) + np.repeat(np.cumsum(n_a), n_b)] = ids_b * 3 + mark_b
        texts, out, start = self.texts, [], 0
        for end in np.cumsum(totals).tolist():
            out.append(hashlib.sha256(b"".join([texts[k] for k in order[start:end].tolist()])[:-1]).hexdigest())
            start = end
        return out


def slices(texts: list, most: int):
    """Runs of texts with about ``most`` characters, so that the arrays of a run stay small."""
    start, held = 0, 0
    for i, text in enumerate(texts):
        held += len(text or "")
        if held >= most:
            yield texts[start : i + 1]
            start, held = i + 1, 0
    if start < len(texts):
        yield texts[start:]


def align_tokens(docs: DataFrame, byte_vocabulary: str, piece_vocabulary: str, broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """One row per document: ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``.

    ``n_a`` and ``n_b`` count the tokens of space + text by both vocabularies, ``n_links`` the
    pairs of an ``a`` and a ``b`` token within a group. The count of a pair of ids is the number of
    documents that link it; ``count_sum`` adds it up over the links, ``n_best`` counts the links
    whose count no other pair with the same first id exceeds. Null and empty texts, and texts that the
    tokens do not spell byte for byte, have no tokens: zeros and an empty digest. Repeated rows
    each count as a document; an empty table gives no rows. A task holds a few copies of its
    longest text's tokens, whatever the table's size.
    """
    spark = docs.sparkSession
    with open(byte_vocabulary, encoding="utf-8") as a, open(piece_vocabulary, "rb") as b:
        files = spark.sparkContext.broadcast((a.read(), b.read()))

    def aligner():
        aligned = Aligner(TokenPairs(*files.value))
        names = ("n_a", "n_b", "n_groups", "n_links", "groups_sha256", "pairs")

        def align(texts):
            found = [row for part in slices(texts, BYTES_AT_ONCE) for row in aligned.align(part)]
            return dict(zip(names, zip(*found))), None

        return align

    columns = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>"
    folder = fresh_dir(spark, "alignment")
    map_texts(docs, aligner, columns).withColumn("row", F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)

    linked = rows.select("row", F.explode("pairs").alias("link"))
    pair = F.col("link").bitwiseAND(PAIR).alias("pair")
    counts = linked.select(pair).groupBy("pair").agg(F.count(F.lit(1)).alias("documents")).checkpoint()
    first_id = F.shiftright("pair", 16)
    highest = counts.groupBy(first_id.alias("a")).agg(F.max("documents").alias("highest"))
    known = counts.join(highest, first_id == F.col("a")).select("pair", "documents", (F.col("documents") == F.col("highest")).alias("best"))
    if counts.count() <= broadcast_pairs:
        known = F.broadcast(known)
    links = F.col("links")
    sums = linked.select("row", pair, F.shiftright("link", PAIR_BITS).alias("links")).join(known, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), links).otherwise(0)).alias("n_best"), F.sum(links * F.col("documents")).alias("count_sum")
    )
    zero = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long").alias(name)
    return rows.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", zero("n_best"), zero("count_sum"), "groups_sha256"
    )
