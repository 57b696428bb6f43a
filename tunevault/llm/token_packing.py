"""Pack token pieces into fixed-length sequences as a cutting-stock problem.

Documents are cut at the sequence length; the remaining pieces form a histogram of length
classes. Column generation solves the linear program over patterns (which classes share a
sequence): a knapsack dynamic program prices new patterns with the dual values until none
improves. Rounded-down pattern counts plus a largest-first rest cover every piece. Pieces
are ranked inside their class by Spark, and a rank tells the pattern copy a piece fills.
Only the histogram, of at most ``capacity / grain`` rows, reaches the driver.
"""

from __future__ import annotations

import re
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tunevault.llm.batches import held_by_worker, map_texts, text_files
from tunevault.llm.token_counts import special_strings
from tunevault.session import shared_dir

CAPACITY = 2048
GRAIN = 8
END_ID = 1
CACHE_ENTRIES = 600_000
ROWS_PER_RANKED_GROUP = 1_000_000


# Latin text whose lower case splits alike before and after the vocabulary's own normalisation.
PLAIN = re.compile(r"[\t-\r -~À-ÖØ-öø-ÿ]*")
PARTS = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[a-zß-öø-ÿ]+|[0-9]|[^\s0-9a-zß-öø-ÿ]+")


class ChunkEncoder:
    """Token ids of texts as little-endian unsigned 32-bit bytes, equal to the library's.

    The vocabulary splits a text into words, digits and runs of marks, which encode
    independently and are remembered. Plain Latin text is split that way here; other text only
    at white space, which no token crosses. Texts holding a special string, or one of the
    separators on which Python and the library disagree, are encoded whole.
    """

    ODD = "\x1c\x1d\x1e\x1f"

    def __init__(self, tokenizer_json: str, cache_entries: int = CACHE_ENTRIES):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.whole = [*special_strings(tokenizer_json), *self.ODD]
        self.cache: dict[str, bytes] = {}
        self.cache_entries = cache_entries

    def ids(self, text: str) -> bytes:
        return np.asarray(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        if any(mark in text for mark in self.whole):
            return self.ids(text)
        if PLAIN.fullmatch(text):
            parts = PARTS.findall(text.lower())
        else:
            chunks = text.split()
            parts = [p for c in chunks for p in (PARTS.findall(c.lower()) if PLAIN.fullmatch(c) else (c,))]
        missing = set(parts).difference(self.cache)
        if missing:
            if len(self.cache) + len(missing) > self.cache_entries:
                self.cache.clear()
                missing = set(parts)
            self.cache.update(self._encode_parts(list(missing)))
        return b"".join(map(self.cache.__getitem__, parts))

    def _encode_parts(self, parts: list[str]) -> dict[str, bytes]:
        """Encode distinct parts in one call and divide the ids by where each token starts."""
        found = self.tokenizer.encode(" ".join(parts), add_special_tokens=False)
        ids = np.asarray(found.ids, "<u4")
        starts = np.fromiter((a for a, _ in found.offsets), np.int64, len(ids))
        ends = np.cumsum([len(p) + 1 for p in parts])
        cuts = [0, *np.searchsorted(starts, ends).tolist()]
        return {p: ids[a:b].tobytes() for p, a, b in zip(parts, cuts, cuts[1:])}


def cut_pieces(docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int, with_ids: bool) -> DataFrame:
    """One row per piece: ``doc_id, start, length, ids_crc32, doc_tokens`` and, if asked for, ``ids``."""
    files = text_files(docs.sparkSession, tokenizer_path)
    end = np.asarray([end_id], "<u4").tobytes()

    def cutter():
        vocabulary = files.value[0]
        encoder = held_by_worker(vocabulary, lambda: ChunkEncoder(vocabulary))

        def cut(texts):
            out = {"start": [], "length": [], "ids_crc32": [], "doc_tokens": [], "ids": []}
            rows = []
            for row, text in enumerate(texts):
                ids = encoder.encode(text or "") + end
                total = len(ids) // 4
                for start in range(0, total, capacity):
                    piece = ids[4 * start : 4 * (start + capacity)]
                    rows.append(row)
                    out["start"].append(start)
                    out["length"].append(len(piece) // 4)
                    out["ids_crc32"].append(zlib.crc32(piece))
                    out["doc_tokens"].append(total)
                    out["ids"].append(piece if with_ids else None)
            return out, rows

        return cut

    columns = "start long, length long, ids_crc32 long, doc_tokens long, ids binary"
    pieces = map_texts(docs, cutter, columns)
    return pieces if with_ids else pieces.drop("ids")


def best_pattern(sizes: np.ndarray, values: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """Unbounded knapsack: the multiset of sizes within ``capacity`` of the greatest value."""
    best = np.zeros(capacity + 1)
    taken = np.full(capacity + 1, -1)
    for room in range(int(sizes[0]), capacity + 1):
        fits = np.searchsorted(sizes, room, side="right")
        gains = best[room - sizes[:fits]] + values[:fits]
        k = int(gains.argmax())
        if gains[k] > best[room - 1]:
            best[room], taken[room] = gains[k], k
        else:
            best[room] = best[room - 1]
    pattern, room = np.zeros(len(sizes)), capacity
    while room > 0:
        if taken[room] < 0:
            room -= 1
            continue
        pattern[taken[room]] += 1
        room -= int(sizes[taken[room]])
    return float(best[capacity]), pattern


def solve_patterns(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float = 1e-3, rounds: int = 4_000
) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (columns) and how often to use each in the linear program's near-optimal solution.

    Stops when at most ``gap`` of the sequences could still be saved, by the dual bound or by
    the room that the pieces need, or after ``rounds`` pivots; each pivot keeps a full solution.
    """
    copies = capacity // sizes
    room = float(sizes @ demand) / capacity
    basis = np.diag(copies.astype(float))
    inverse = np.diag(1.0 / copies)
    used = inverse @ demand
    for _ in range(rounds):
        if used.sum() <= (1 + gap) * room:
            break
        duals = inverse.sum(axis=0)
        value, pattern = best_pattern(sizes, np.maximum(duals, 0), capacity)
        if value <= 1 + gap:
            break
        step = inverse @ pattern
        ratios = np.where(step > 1e-9, used / np.where(step > 1e-9, step, 1), np.inf)
        leaves = int(ratios.argmin())
        if not np.isfinite(ratios[leaves]):
            break
        basis[:, leaves] = pattern
        pivot = inverse[leaves] / step[leaves]
        inverse = inverse - np.outer(step, pivot)
        inverse[leaves] = pivot
        used = np.maximum(used - ratios[leaves] * step, 0)
        used[leaves] = ratios[leaves]
    return basis, used


def plan_sequences(histogram: dict[int, int], capacity: int) -> pd.DataFrame:
    """Which ranks of each size class fill which sequences.

    ``histogram`` maps a class size to its number of pieces. Each row gives ranks
    ``first_rank`` up to the next row's of its class to a run of equal sequences from
    ``first_sequence`` on, ``per_sequence`` pieces each, starting at slot ``first_slot``.
    """
    sizes = np.array(sorted(histogram), dtype=np.int64)
    left = np.array([histogram[s] for s in sizes], dtype=np.int64)
    runs: list[tuple[np.ndarray, int]] = []

    def use(pattern: np.ndarray, times: int) -> None:
        nonlocal left
        if times > 0:
            runs.append((pattern, times))
            left = left - pattern * times

    if len(sizes):
        patterns, used = solve_patterns(sizes, left.astype(float), capacity)
        for column in np.argsort(-used, kind="stable"):
            pattern = np.rint(patterns[:, column]).astype(np.int64)
            has = pattern > 0
            use(pattern, min(int(used[column] + 1e-6), int((left[has] // pattern[has]).min())))
    while left.any():  # the rest: fill a sequence largest first, as often as that pattern fits
        pattern, room = np.zeros_like(left), capacity
        for k in np.flatnonzero(left)[::-1]:
            pattern[k] = min(int(left[k]), room // int(sizes[k]))
            room -= int(pattern[k] * sizes[k])
        has = pattern > 0
        use(pattern, int((left[has] // pattern[has]).min()))

    rows, rank, sequence = [], dict.fromkeys(sizes.tolist(), 0), 0
    for pattern, times in runs:
        slot = 0
        for k in np.flatnonzero(pattern)[::-1]:
            size, each = int(sizes[k]), int(pattern[k])
            rows.append((size, rank[size], sequence, each, slot))
            rank[size] += each * times
            slot += each
        sequence += times
    columns = ["size", "first_rank", "first_sequence", "per_sequence", "first_slot"]
    return pd.DataFrame(rows, columns=columns).sort_values(["size", "first_rank"], ignore_index=True)


def place(plan: pd.DataFrame, size: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and slot of each (size class, rank)."""
    sequence, slot = np.empty(len(size), np.int64), np.empty(len(size), np.int64)
    for value in np.unique(size):
        rows, at = plan[plan["size"] == value], np.flatnonzero(size == value)
        run = rows.iloc[np.searchsorted(rows["first_rank"].to_numpy(), rank[at], side="right") - 1]
        inside, each = rank[at] - run["first_rank"].to_numpy(), run["per_sequence"].to_numpy()
        sequence[at] = run["first_sequence"].to_numpy() + inside // each
        slot[at] = run["first_slot"].to_numpy() + inside % each
    return sequence, slot


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
    grain: int = GRAIN,
    with_ids: bool = True,
) -> DataFrame:
    """One row per piece with its ``sequence_id`` and ``offset`` in a sequence of ``capacity`` tokens.

    Every id of every document (its text's ids, then ``end_id``) lies in exactly one piece.
    ``ids`` holds a piece's token ids as little-endian unsigned 32-bit integers; without
    ``with_ids`` only their CRC-32 travels. Null texts count as empty and give one piece of the
    end id; repeated rows are packed each; an empty table gives no rows. Lengths are grouped in
    classes of ``grain`` tokens, which costs at most ``grain - 1`` padding tokens per piece.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    if capacity % grain:
        raise ValueError("capacity must be a multiple of grain")
    pieces = cut_pieces(docs, tokenizer_path, capacity, end_id, with_ids)
    pieces = pieces.withColumn("size", F.ceil(F.col("length") / grain).cast("long")).checkpoint()

    # A class may hold a third of all pieces, so it is ranked in salted groups whose sizes add up.
    groups = 64 + pieces.count() // ROWS_PER_RANKED_GROUP
    salted = pieces.withColumn("salt", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))
    sizes = salted.groupBy("size", "salt").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    histogram = {r["size"]: r["n"] for r in sizes.groupBy("size").agg(F.sum("n").alias("n")).collect()}
    plan = spark.sparkContext.broadcast(plan_sequences(histogram, capacity // grain))

    before = Window.partitionBy("size").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("size", "salt", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    within = Window.partitionBy("size", "salt").orderBy("doc_id", "start", "ids_crc32")
    ranked = salted.withColumn("rank", F.row_number().over(within) - 1).join(offsets, ["size", "salt"])

    @F.pandas_udf("sequence_id long, slot long")
    def placed(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        sequence, slot = place(plan.value, size.to_numpy(), rank.to_numpy())
        return pd.DataFrame({"sequence_id": sequence, "slot": slot})

    at = ranked.withColumn("at", placed("size", F.col("rank") + F.col("before")))
    earlier = Window.partitionBy("at.sequence_id").orderBy("at.slot").rowsBetween(Window.unboundedPreceding, -1)
    columns = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    return at.select(
        *columns,
        F.col("at.sequence_id").alias("sequence_id"),
        F.coalesce(F.sum("length").over(earlier), F.lit(0)).alias("offset"),
        *(["ids"] if with_ids else []),
    )
