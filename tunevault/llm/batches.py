"""Run a per-batch text function on the executors while other columns pass through untouched."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# A text function takes some texts of an Arrow batch (None for null) and returns the new
# columns, plus the source row of every output row (None when rows map one to one).
TextFunction = Callable[[list], tuple[dict, "np.ndarray | None"]]

# Texts given to a text function at once: some return thousands of values a text.
TEXTS_AT_ONCE = 256

# What this Python worker holds beyond a task, and the keys that its present work asked for.
_held: dict[str, object] = {}
_asked: set[str] = set()


def held_by_worker(key: str, build: Callable[[], object]) -> object:
    """An object built once per Python worker, so that its caches serve all tasks of the same work.

    For use inside ``make``. A worker outlives a job, so it lets go of the object as soon as it
    starts a text function that does not ask for it.
    """
    _asked.add(key)
    if key not in _held:
        _held[key] = build()
    return _held[key]


def start_work(make: Callable[[], TextFunction]) -> TextFunction:
    """The text function of ``make``, after letting go of what only earlier work needed."""
    _asked.clear()
    apply = make()
    for key in _held.keys() - _asked:
        del _held[key]
    return apply


def map_texts(
    df: DataFrame,
    make: Callable[[], TextFunction],
    columns: str,
    keep: Sequence[str] = ("doc_id",),
    text: str = "text",
) -> DataFrame:
    """Columns ``keep`` of ``df`` plus ``columns`` (a DDL string) computed from ``text``.

    ``make`` runs once per task and returns the text function, so caches and models live as
    long as the task. Spark bounds a batch by rows and bytes, so memory does not grow with
    the table. A column listed in both ``keep`` and ``columns`` takes the computed value. The text
    is sent to Python once, also where it is kept.
    """
    added = StructType.fromDDL(columns)
    kept = [c for c in keep if c not in added.names]
    source = df.select(*kept) if text in kept else df.select(*kept, text)
    position = source.columns.index(text)
    schema = StructType([*source.schema.fields[: len(kept)], *added.fields])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = start_work(make)
        slices = (b.slice(at, TEXTS_AT_ONCE) for b in batches for at in range(0, b.num_rows, TEXTS_AT_ONCE))
        for batch in slices:
            computed, rows = apply(batch.column(position).to_pylist())
            carried = batch.select(list(range(len(kept))))
            if rows is not None:
                carried = carried.take(pa.array(rows, pa.int64()))
            arrays = [carried.column(i).cast(arrow.field(i).type) for i in range(len(kept))]
            arrays += [pa.array(computed[f.name], type=arrow.field(f.name).type) for f in added.fields]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    return source.mapInArrow(run, schema)


def text_files(spark, *paths: str):
    """Broadcast small model files by value: executors need not share the driver's disk."""
    contents = []
    for path in paths:
        with open(path, encoding="utf-8") as handle:
            contents.append(handle.read())
    return spark.sparkContext.broadcast(contents)
