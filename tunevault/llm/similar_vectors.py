"""Near-duplicate vectors by product quantisation, without losing a link.

Vectors lie in inverted lists of their nearest coarse centroid; each holds a short code of its
residual, one codeword per subspace, and the length of what the code misses. A vector looks
into every list that can hold a neighbour within the wanted angle. Distances to the codes
come from one table lookup per subspace, and what the codes cannot rule out is compared by
exact cosine. The index is fitted on a bounded sample; every vector is indexed.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunevault.llm.components import connected_components, local_roots
from tunevault.session import shared_dir

COSINE = 0.98
SAMPLE = 20_000
SUBSPACES = 8
CODEWORDS = 64
VECTORS_PER_LIST = 4_000
MOST_LISTS = 1_024
BLOCK = 1_024


def kmeans(points: np.ndarray, k: int, rounds: int = 8, seed: int = 5) -> np.ndarray:
    centres = points[np.random.default_rng(seed).choice(len(points), min(k, len(points)), replace=False)].copy()
    for _ in range(rounds):
        nearest = squared_distances(points, centres).argmin(axis=1)
        for c in np.unique(nearest):
            centres[c] = points[nearest == c].mean(axis=0)
    return centres


def squared_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a * a).sum(axis=1)[:, None] - 2 * a @ b.T + (b * b).sum(axis=1), 0)


class Quantiser:
    """Coarse centroids and one codebook of residuals per subspace, for unit vectors."""

    def __init__(self, sample: np.ndarray, lists: int):
        self.centroids = kmeans(sample, lists)
        residuals = sample - self.centroids[squared_distances(sample, self.centroids).argmin(axis=1)]
        parts = min(SUBSPACES, sample.shape[1])
        self.parts = np.array_split(np.arange(sample.shape[1]), parts)
        self.codebooks = [kmeans(residuals[:, part], CODEWORDS) for part in self.parts]

    def encode(self, units: np.ndarray, lists: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Codes, and the distance between each vector and what its code stands for."""
        residuals, missed = units - self.centroids[lists], np.zeros(len(units))
        codes = np.empty((len(units), len(self.parts)), np.uint8)
        for s, part in enumerate(self.parts):
            distances = squared_distances(residuals[:, part], self.codebooks[s])
            codes[:, s] = distances.argmin(axis=1)
            missed += distances.min(axis=1)
        return codes, np.sqrt(missed)

    def probes(self, units: np.ndarray, reach: float) -> np.ndarray:
        """Which lists can hold a vector within ``reach``: those whose border is as near."""
        distances = squared_distances(units, self.centroids)
        home = distances.argmin(axis=1)
        apart = np.sqrt(squared_distances(self.centroids, self.centroids))
        near = distances - distances[np.arange(len(units)), home][:, None] <= 2 * (reach + 1e-6) * apart[home] + 1e-9
        near[np.arange(len(units)), home] = True
        return near

    def code_distances(self, queries: np.ndarray, at: int, codes: np.ndarray) -> np.ndarray:
        """Distances of queries to coded vectors of list ``at`` by table lookup."""
        residuals = queries - self.centroids[at]
        total = np.zeros((len(queries), len(codes)))
        for s, part in enumerate(self.parts):
            total += squared_distances(residuals[:, part], self.codebooks[s])[:, codes[:, s]]
        return np.sqrt(total)


def unit_vectors(packed) -> np.ndarray:
    vectors = np.frombuffer(b"".join(packed), "<f8").reshape(len(packed), -1)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def read_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, dims, packed, copy``; the last three are null where a vector links with nothing."""
    schema = "vec_id long, label long, dims int, packed binary, copy binary"
    source = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims, packed, copies = [], [], []
            column, labels = batch.column(2), batch.column(1).to_pylist()
            flat = column.flatten().to_numpy(zero_copy_only=False)  # a null component becomes NaN
            ends = np.cumsum([0 if n is None else n for n in pa.compute.list_value_length(column).to_pylist()])
            for label, start, end in zip(labels, [0, *ends], ends):
                vector = np.asarray(flat[start:end], "<f8")
                usable = label is not None and len(vector) and np.isfinite(vector).all() and np.isfinite(n := np.linalg.norm(vector)) and n > 0
                data = vector.tobytes() if usable else None
                dims.append(len(vector) if usable else None)
                packed.append(data)
                copies.append(hashlib.md5(data + str(label).encode()).digest() if usable else None)
            arrays = [batch.column(0), batch.column(1), pa.array(dims, pa.int32()), pa.array(packed, pa.binary()), pa.array(copies, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, names=["vec_id", "label", "dims", "packed", "copy"])

    return source.mapInArrow(pack, schema)


def similar_vectors(vectors: DataFrame, cosine: float = COSINE, sample_rows: int = SAMPLE) -> DataFrame:
    """One row per row of ``vectors``: ``vec_id, n_links, component_id, kept``.

    Vectors are linked if their labels are equal and their cosine is at least ``cosine``. A null
    label, and a vector that is null, empty, zero or has a null or non-finite component, link
    with nothing, and so do vectors of another length. ``n_links`` counts directly linked other
    rows, ``component_id`` is the smallest vec_id reachable and ``kept`` marks that vector.
    Equal vectors are compared once. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    rows = read_vectors(vectors).checkpoint()
    distinct = rows.filter("copy is not null").groupBy("copy").agg(
        F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("first_id"), *[F.any_value(c).alias(c) for c in ("label", "dims", "packed")]
    )
    nodes = distinct.withColumn("node", F.monotonically_increasing_id()).checkpoint()
    reach = math.sqrt(max(0.0, 2 - 2 * cosine))  # distance of unit vectors at the wanted cosine
    found = None
    for size in nodes.groupBy("dims").count().collect():
        own = nodes.filter(F.col("dims") == size["dims"])
        share = min(1.0, sample_rows / size["count"])
        draw = F.pmod(F.xxhash64("copy"), F.lit(1 << 30)) <= int(share * (1 << 30))
        sample = [r["packed"] for r in own.filter(draw).select("packed").collect()]
        lists = int(min(MOST_LISTS, 1 + size["count"] // VECTORS_PER_LIST))
        if sample:
            links = _links(own, spark.sparkContext.broadcast(Quantiser(unit_vectors(sample), lists)), cosine, reach)
            found = links if found is None else found.union(links)
    if found is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    found = found.checkpoint()
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    classes = connected_components(found.filter("root is not null").select("node", "root"))
    placed = nodes.select("node", "copy", "copies", "first_id").join(counts, "node", "left").join(classes, "node", "left")
    placed = placed.withColumn("component", F.coalesce("component", "node"))
    names = placed.groupBy("component").agg(F.min("first_id").alias("component_id"))
    by_copy = placed.join(names, "component").select(
        "copy", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    joined = rows.select("vec_id", "copy").join(by_copy, "copy", "left")
    component = F.coalesce("component_id", "vec_id")
    return joined.select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )


def _links(nodes: DataFrame, quantiser, cosine: float, reach: float) -> DataFrame:
    """``node, links, root``: linked rows found per list, and a smallest linked node of the block."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            units = unit_vectors(batch.column(3).to_pylist())
            near = quantiser.value.probes(units, reach)
            home = squared_distances(units, quantiser.value.centroids).argmin(axis=1)
            row, at = np.nonzero(near)
            stored = np.arange(len(units))
            source = np.concatenate([stored, row])
            columns = batch.select([0, 1, 2, 3]).take(pa.array(source))
            at, query = np.concatenate([home, at]), np.arange(len(source)) >= len(units)
            yield pa.RecordBatch.from_arrays([*columns.columns, pa.array(at, pa.int32()), pa.array(query)], names=["node", "label", "copies", "packed", "list", "query"])

    entries = nodes.select("node", "label", "copies", "packed").mapInArrow(
        index, "node long, label long, copies long, packed binary, list int, query boolean"
    )
    # A list of any size is compared block by block, so that no task holds more than two blocks.
    sizes = entries.groupBy("label", "list").agg(
        F.ceil(F.count_if(~F.col("query")) / BLOCK).alias("stored_blocks"), F.ceil(F.count_if("query") / BLOCK).alias("query_blocks")
    ).filter("stored_blocks > 0")
    sized = entries.join(sizes, ["label", "list"])
    own = F.pmod(F.xxhash64("node"), F.when(F.col("query"), F.col("query_blocks")).otherwise(F.col("stored_blocks")))
    others = F.when(F.col("query"), F.col("stored_blocks")).otherwise(F.col("query_blocks"))
    dealt = sized.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), others - 1)))
    dealt = dealt.select(
        "node", "label", "copies", "packed", "list", "query",
        F.when(F.col("query"), F.col("other")).otherwise(F.col("own")).alias("stored_block"),
        F.when(F.col("query"), F.col("own")).otherwise(F.col("other")).alias("query_block"),
    )

    def compare(block: pd.DataFrame) -> pd.DataFrame:
        stored, queries = block[~block["query"]], block[block["query"]]
        none = pd.DataFrame({"node": pd.Series(dtype="int64"), "links": pd.Series(dtype="int64"), "root": pd.Series(dtype="int64")})
        if stored.empty or queries.empty:
            return none
        at = int(block["list"].iloc[0])
        held, asked = unit_vectors(stored["packed"].tolist()), unit_vectors(queries["packed"].tolist())
        codes, missed = quantiser.value.encode(held, np.full(len(held), at))
        possible = quantiser.value.code_distances(asked, at, codes) - missed <= reach + 1e-6
        a, b = np.flatnonzero(possible.any(axis=1)), np.flatnonzero(possible.any(axis=0))
        node_a, node_b = queries["node"].to_numpy()[a], stored["node"].to_numpy()[b]
        linked = (asked[a] @ held[b].T >= cosine) & (node_a[:, None] != node_b)
        links = linked @ stored["copies"].to_numpy()[b]
        a, b = linked.any(axis=1), linked.any(axis=0)
        if not a.any():
            return none
        root_a, root_b = local_roots(linked[np.ix_(a, b)], node_a[a], node_b[b])
        return pd.DataFrame({
            "node": np.concatenate([node_a[a], node_b[b]]),
            "links": np.concatenate([links[a], np.zeros(b.sum(), np.int64)]),
            "root": np.concatenate([root_a, root_b]),
        })

    return dealt.groupBy("label", "list", "stored_block", "query_block").applyInPandas(compare, "node long, links long, root long")
