"""Connected components of a distributed list of links, by alternating star contractions."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def local_roots(linked: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest node reachable from each row and column node inside one block of links."""
    largest = np.iinfo(np.int64).max
    while True:
        down = np.minimum(columns, np.where(linked, rows[:, None], largest).min(axis=0))
        across = np.minimum(rows, np.where(linked, down, largest).min(axis=1))
        if (down == columns).all() and (across == rows).all():
            return rows, columns
        rows, columns = across, down


def ordered(links: DataFrame) -> DataFrame:
    """Distinct links ``a > b`` of the two columns ``a`` and ``b``, without links of a node to itself."""
    return links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _towards_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """Tie each node's neighbours to the smallest node of the neighbourhood.

    ``larger`` moves the neighbours above the node, otherwise those below it and itself. The
    smallest neighbour is a partial aggregate and the join can split a node with very many links.
    """
    both = links.union(links.select("b", "a")) if larger else links
    least = both.groupBy("a").agg(F.min("b").alias("least"))
    joined = both.join(least, "a").select("a", "b", F.least("a", "least").alias("least"))
    if larger:
        moved = joined.filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
    return ordered(moved)


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node with a link: the smallest node reachable from it.

    ``links`` has two columns of long node ids, in any order and with repeats. Each pass is
    written to the checkpoint folder, so a lost executor repeats at most one pass.
    """
    edges = ordered(links.toDF("a", "b")).checkpoint()
    state = None
    while True:
        edges = _towards_smallest(_towards_smallest(edges, larger=True), larger=False).checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == state:
            break
        state = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
