"""Exact 1-based positions over a distributed sort.

A window without PARTITION BY pulls every row into one task, and a window over a
hot group (the compilation artist) does the same for that group. Instead the rows are
range-sorted across all partitions, checkpointed so the order is fixed, and each row
adds its partition's offset (from one count per partition) to its index within the
partition. Group positions subtract the first global position of the group, found
by an ordinary aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunevault.session import shared_dir

_PART = "__part"
_ROW = "__row"


def with_position(df: DataFrame, order: Sequence[Column], name: str = "pos", cast: str = "int") -> DataFrame:
    """Add ``name``: the 1-based rank of each row under ``order`` (which must be total)."""
    shared_dir(df.sparkSession)
    columns = df.columns
    tagged = (
        df.orderBy(*order)
        .select("*", F.spark_partition_id().alias(_PART), F.monotonically_increasing_id().alias(_ROW))
        .checkpoint(eager=True)
    )
    # One row per partition: bounded by the partition count, so broadcasting it is safe.
    sizes = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(_PART, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    local_index = F.col(_ROW) - F.shiftleft(F.col(_PART).cast("long"), 33)
    pos = (F.col("__offset") + local_index + 1).cast(cast).alias(name)
    return tagged.join(F.broadcast(offsets), _PART).select(*columns, pos)


def with_group_position(
    df: DataFrame, group: Sequence[str], order: Sequence[Column], name: str = "pos", cast: str = "int"
) -> DataFrame:
    """Add ``name``: the 1-based rank of each row within its group under ``order``."""
    keyed = [F.col(g) for g in group]
    ranked = with_position(df, [*keyed, *order], name="__global", cast="long")
    starts = ranked.groupBy(*group).agg(F.min("__global").alias("__start"))
    joined = ranked.join(starts, list(group))
    return joined.select(*df.columns, (F.col("__global") - F.col("__start") + 1).cast(cast).alias(name))
