"""Mine hard negatives: rows of another label that score close to, but below, an anchor's positives.

Scores are integer inner products of quantised vectors. Every vector stores its angles to a few
reference directions. By the triangle inequality for angles, two such angles bound the angle
between two vectors, and the cosines of the bounds times both lengths bound their score. Only
pairs whose bounds reach into a wanted window of scores are scored. The anchors are a stated
share of the rows and meet all rows block by block; nothing is collected but a bounded sample
that the reference directions are chosen from, which changes the speed and never the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunevault.session import shared_dir

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
# A negative scores from 30 to 90 hundredths of its positive.
LOWEST, HIGHEST = 30, 90
REFERENCES = 8
SAMPLE = 2_000
ANCHOR_BLOCK = 512
ROW_BLOCK = 8_192
# Angles near zero carry errors of about the root of a double's precision.
SLACK = 1e-6
EXACT = 2.0**52

VECTOR = "vec_id long, label long, anchor boolean, dims int, packed binary"


def quantised(vectors: DataFrame, label: Column, anchor: Column) -> DataFrame:
    """Usable rows with ``floor(256 * x)`` of each component, packed as doubles, which hold it exactly."""
    source = vectors.select(
        F.col("vec_id").cast("long"), label.cast("long").alias("label"), F.coalesce(anchor, F.lit(False)).alias("anchor"), F.col("embedding").cast("array<double>")
    ).filter("label is not null and embedding is not null and size(embedding) > 0")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(3)
            flat = np.floor(column.flatten().to_numpy(zero_copy_only=False) * SCALE)  # a null component becomes NaN
            dims = column.value_lengths().to_numpy(zero_copy_only=False)
            ends = np.cumsum(dims)
            rows = [flat[end - n : end] for n, end in zip(dims, ends)]
            usable = np.flatnonzero([np.isfinite(row).all() for row in rows])
            kept = batch.select([0, 1, 2]).take(pa.array(usable, pa.int64()))
            packed = pa.array([rows[i].tobytes() for i in usable], pa.binary())
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(dims[usable], pa.int32()), packed], names=["vec_id", "label", "anchor", "dims", "packed"])

    # A repeated vec_id counts once, as the greatest of its rows.
    found = source.mapInArrow(pack, VECTOR).groupBy("vec_id").agg(F.max(F.struct("label", "anchor", "dims", "packed")).alias("row"))
    return found.select("vec_id", "row.*")


def matrix(packed) -> np.ndarray:
    return np.frombuffer(b"".join(packed), "<f8").reshape(len(packed), -1)


def lengths(vectors: np.ndarray) -> np.ndarray:
    """Euclidean lengths that do not overflow for very large components."""
    largest = np.maximum(np.abs(vectors).max(axis=1), 1)
    return largest * np.sqrt(((vectors / largest[:, None]) ** 2).sum(axis=1))


def units(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(lengths(vectors), 1)[:, None]


def reference_directions(sample: np.ndarray, count: int = REFERENCES) -> np.ndarray:
    """Directions far from each other: each next one has the smallest greatest cosine to those before."""
    sample = units(sample)
    chosen = [0]
    nearest = sample @ sample[0]
    while len(chosen) < min(count, len(sample)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, sample @ sample[chosen[-1]])
    return sample[chosen]


def angles(vectors: np.ndarray, references: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(units(vectors) @ references.T, -1, 1))


def score_bounds(angles_a, lengths_a, angles_b, lengths_b) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest possible score of every pair from the stored angles of both sides.

    The cosines of the difference and the sum of two angles are sums of products, so the
    bounds of all pairs are small matrix products. Sums beyond half a turn bound nothing.
    """
    low = np.full((len(angles_a), len(angles_b)), -1.0)
    high = np.ones_like(low)
    for a, b in zip(angles_a.T, angles_b.T):
        cosines, sines = np.outer(np.cos(a), np.cos(b)), np.outer(np.sin(a), np.sin(b))
        np.minimum(high, cosines + sines, out=high)
        np.maximum(low, np.where(a[:, None] + b <= np.pi, cosines - sines, -1), out=low)
    scale = np.outer(lengths_a, lengths_b)
    return np.floor((low - SLACK) * scale) - 1, np.ceil((high + SLACK) * scale) + 1


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Integer inner products of whole-numbered doubles; Python's integers where doubles would round."""
    if lengths(a).max() * lengths(b).max() < EXACT:
        return (a @ b.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    largest = np.iinfo(np.int64).max
    return np.clip(whole(a) @ whole(b).T, -largest, largest).astype(np.int64)


def best_first(ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
    return np.lexsort((ids, -scores))


def with_angles(rows: DataFrame, references) -> DataFrame:
    """``rows`` plus ``angles``, the packed angles to the broadcast reference directions."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch.column(3).to_numpy()
            packed, out = batch.column(4).to_pylist(), [b""] * batch.num_rows
            for n in np.unique(dims):
                at = np.flatnonzero(dims == n)
                for i, row in zip(at, angles(matrix([packed[i] for i in at]), references.value[int(n)])):
                    out[i] = row.tobytes()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.binary())], names=[*batch.schema.names, "angles"])

    return rows.mapInArrow(add, f"{VECTOR}, angles binary")


class Block:
    """Anchors and rows of one block pair, with the bounds of all their scores."""

    def __init__(self, frame: pd.DataFrame):
        asked = frame["asked"].to_numpy()
        self.anchors, self.rows = frame[asked], frame[~asked]
        if self.empty:
            return
        self.a, self.b = matrix(self.anchors["packed"].tolist()), matrix(self.rows["packed"].tolist())
        self.anchor_ids, self.row_ids = self.anchors["vec_id"].to_numpy(), self.rows["vec_id"].to_numpy()
        angles_a, angles_b = matrix(self.anchors["angles"].tolist()), matrix(self.rows["angles"].tolist())
        self.low, self.high = score_bounds(angles_a, lengths(self.a), angles_b, lengths(self.b))

    @property
    def empty(self) -> bool:
        return self.anchors.empty or self.rows.empty

    def scores(self, wanted: np.ndarray) -> np.ndarray:
        """Scores of the wanted pairs; rows and anchors without any are not scored."""
        out = np.zeros(wanted.shape, np.int64)
        a, b = np.flatnonzero(wanted.any(axis=1)), np.flatnonzero(wanted.any(axis=0))
        if len(a) and len(b):
            out[np.ix_(a, b)] = exact_scores(self.a[a], self.b[b])
        return out


def dealt(anchors: DataFrame, rows: DataFrame, by: list[str], anchor_block: int, row_block: int) -> DataFrame:
    """Anchors (``asked``) and rows of each pair of blocks, under the keys ``by``, ``anchor_block``, ``row_block``.

    A group of any size is split into blocks, so no task holds more than two of them.
    """
    sizes = anchors.groupBy(*by).agg(F.ceil(F.count(F.lit(1)) / anchor_block).alias("anchor_blocks")).join(
        rows.groupBy(*by).agg(F.ceil(F.count(F.lit(1)) / row_block).alias("row_blocks")), by
    )
    place = lambda blocks: F.pmod(F.xxhash64("vec_id"), F.col(blocks))
    every = lambda blocks: F.explode(F.sequence(F.lit(0).cast("long"), F.col(blocks) - 1))
    asked = anchors.join(sizes, by).withColumn("anchor_block", place("anchor_blocks")).withColumn("row_block", every("row_blocks"))
    held = rows.join(sizes, by).withColumn("row_block", place("row_blocks")).withColumn("anchor_block", every("anchor_blocks"))
    both = asked.withColumn("asked", F.lit(True)).unionByName(held.withColumn("asked", F.lit(False)), allowMissingColumns=True)
    return both.drop("anchor_blocks", "row_blocks").groupBy(*by, "anchor_block", "row_block")


def ranked(found: DataFrame, by: list[str], other: str, score: str, most: int) -> DataFrame:
    """The first ``most`` rows per key, higher scores first and then smaller ids; ``rank`` counts from 1."""
    order = Window.partitionBy(*by).orderBy(F.desc(score), other)
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= most)


def hard_negatives(
    vectors: DataFrame,
    label: Column,
    anchor: Column,
    positives: int = POSITIVES,
    negatives: int = NEGATIVES,
    sample_rows: int = SAMPLE,
    anchor_block: int = ANCHOR_BLOCK,
    row_block: int = ROW_BLOCK,
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``label`` and ``anchor`` are expressions over ``vectors`` (``vec_id``, ``embedding``): a row's label,
    and whether it is asked for. An anchor's positives are its best other rows of the same label;
    for each, the best rows of other labels that score 30 to 90 hundredths of it are returned.
    Rows with a null label or vector, an empty vector, or a null or non-finite component take no
    part; vectors of different lengths never meet; a repeated vec_id counts once. Ties go to the
    smaller vec_id. Scores beyond 64 bits count as the largest such number. An anchor without a
    positive, and a positive without a negative, have no rows; an empty table gives none.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    rows = quantised(vectors, label, anchor).checkpoint()
    references = {}
    for dims, in rows.select("dims").distinct().collect():
        drawn = rows.filter(F.col("dims") == dims).orderBy(F.xxhash64("vec_id")).limit(sample_rows).select("packed").collect()
        references[dims] = reference_directions(matrix([r["packed"] for r in drawn]))
    rows = with_angles(rows, spark.sparkContext.broadcast(references)).checkpoint()
    columns = ["vec_id", "label", "dims", "packed", "angles"]
    anchors = rows.filter("anchor").select(*columns)

    def nearest(frame: pd.DataFrame) -> pd.DataFrame:
        block, out = Block(frame), []
        if not block.empty:
            other = block.anchor_ids[:, None] != block.row_ids
            # A row whose highest possible score lies below the wanted number of sure scores is out.
            low = np.where(other, block.low, -np.inf)
            sure = np.partition(low, -positives, axis=1)[:, -positives] if low.shape[1] > positives else np.full(len(low), -np.inf)
            wanted = other & (block.high >= sure[:, None])
            scores = block.scores(wanted)
            for i, anchor_id in enumerate(block.anchor_ids):
                at = np.flatnonzero(wanted[i])
                at = at[best_first(block.row_ids[at], scores[i, at])[:positives]]
                out.append(pd.DataFrame({"anchor_id": anchor_id, "positive_id": block.row_ids[at], "positive_score": scores[i, at]}))
        return pd.concat(out) if out else pd.DataFrame({"anchor_id": [], "positive_id": [], "positive_score": []}, dtype="int64")

    alike = dealt(anchors, rows.select(*columns), ["label", "dims"], anchor_block, row_block)
    close = ranked(alike.applyInPandas(nearest, "anchor_id long, positive_id long, positive_score long"), ["anchor_id"], "positive_id", "positive_score", positives)
    # No score is 30 to 90 hundredths of a negative one.
    close = close.filter("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.sort_array(F.collect_list(F.struct("positive_score", "positive_id")), asc=False).alias("positives")
    )

    def below(frame: pd.DataFrame) -> pd.DataFrame:
        block, out = Block(frame), []
        if not block.empty:
            wanted_by = [[(int(p["positive_score"]), int(p["positive_id"])) for p in found] for found in block.anchors["positives"]]
            windows = [[(-(-LOWEST * score // 100), HIGHEST * score // 100) for score, _ in found] for found in wanted_by]
            overlapping = np.zeros(block.low.shape, bool)
            for i, found in enumerate(windows):
                for lowest, highest in found:
                    overlapping[i] |= (block.low[i] <= highest) & (block.high[i] >= lowest)
            overlapping &= block.anchors["label"].to_numpy()[:, None] != block.rows["label"].to_numpy()
            scores = block.scores(overlapping)
            for i, anchor_id in enumerate(block.anchor_ids):
                at = np.flatnonzero(overlapping[i])
                at = at[best_first(block.row_ids[at], scores[i, at])]
                ordered = -scores[i, at]
                for (score, positive_id), (lowest, highest) in zip(wanted_by[i], windows[i]):
                    start, stop = np.searchsorted(ordered, -highest), np.searchsorted(ordered, -lowest, side="right")
                    kept = at[start : min(stop, start + negatives)]
                    out.append(pd.DataFrame({
                        "anchor_id": anchor_id, "positive_id": positive_id, "positive_score": score,
                        "negative_id": block.row_ids[kept], "negative_score": scores[i, kept],
                    }))
        names = ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"]
        return pd.concat(out) if out else pd.DataFrame({n: [] for n in names}, dtype="int64")

    others = dealt(anchors.join(close, "vec_id"), rows.select(*columns), ["dims"], anchor_block, row_block)
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    found = ranked(others.applyInPandas(below, schema), ["anchor_id", "positive_id"], "negative_id", "negative_score", negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
