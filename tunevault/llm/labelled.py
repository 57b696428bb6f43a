"""Training rows for the learned operators: held-out rows and bounded samples per class."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_CLASSES = 1_000


def in_fold(key: str, folds: int, fold: int) -> Column:
    """Whether CRC-32 of ``key`` as text leaves remainder ``fold``; false for a null key."""
    return F.coalesce(F.crc32(F.col(key).cast("string")) % folds == fold, F.lit(False))


def class_sample(rows: DataFrame, label: str, per_class: int, key: str = "doc_id") -> DataFrame:
    """About ``per_class`` rows of every non-null ``label`` value, drawn from the whole table by a hash.

    The commonest ``MOST_CLASSES`` values count as classes. A class with fewer rows is kept whole.
    ``weight`` is the number of rows that a sampled row stands for.
    """
    rows = rows.filter(F.col(label).isNotNull())
    sizes = rows.groupBy(label).count().orderBy(F.desc("count"), label).limit(MOST_CLASSES).collect()
    if not sizes:
        return rows.limit(0).withColumn("weight", F.lit(1.0))
    shares = F.create_map(*[F.lit(x) for r in sizes for x in (r[label], min(1.0, per_class / r["count"]))])
    draw = F.pmod(F.xxhash64(F.col(key), F.lit("class sample")), F.lit(1 << 30)) / float(1 << 30)
    share = F.coalesce(shares[F.col(label)], F.lit(0.0))
    return rows.filter(draw < share).withColumn("weight", 1 / share)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int, train: Column) -> DataFrame:
    """``doc_id, text, label, weight`` of a bounded sample of the labelled documents that ``train`` admits."""
    sample = class_sample(labels.filter(train).select("doc_id", F.col(label).alias("label")), "label", per_class)
    # The sample's size is bounded by the classes times per_class, so it can be broadcast.
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(sample), "doc_id")
