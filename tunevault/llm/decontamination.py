"""Find benchmark items inside documents by size-partitioned MinHash containment search.

The similarity of a short item to a long document says little about containment, so items
are partitioned by size, and for each partition documents are read in overlapping windows of
four times its smallest size: an item lies whole in some window and makes up at least a
quarter of it. Window and item are sketched by their smallest shingle hashes under one
random order; a shared one makes a candidate, which the full shingle sets then confirm. Items too
short for a shingle are looked up as one exact phrase.
Everything runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunevault.session import shared_dir

WORDS = 5
CONTAINMENT = 0.8
SKETCH = 24
BROADCAST_BYTES = 100 << 20
ROW_BYTES = 40  # of a joined row, besides its arrays


def words_of(text: str) -> Column:
    """Lower-case words of a text column; none for a null text."""
    parted = F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), r"[^\p{L}\p{N}_]+")
    return F.array_remove(parted, "")


def shingles_of(words: str, size: int = WORDS) -> Column:
    """Hashes of all runs of ``size`` words of an array column, in order; none if it is shorter."""
    runs = F.size(words) - size + 1
    columns = [F.slice(words, i + 1, F.greatest(runs, F.lit(0))).alias(f"w{i}") for i in range(size)]
    return F.transform(F.arrays_zip(*columns), lambda run: F.xxhash64(run))


def with_shingles(df: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` plus the shingle hashes of ``text``."""
    return df.select(*keep, words_of(text).alias("words")).select(*keep, shingles_of("words").alias("shingles"))


def sketch(hashes: Column, size: int) -> Column:
    return F.slice(F.array_sort(F.array_distinct(hashes)), 1, size)


def window_sketches(shingles: str, smallest: int, size: int) -> Column:
    """All sketch values of the windows for items of ``smallest`` to twice as many shingles."""
    stride, length = 2 * smallest, 4 * smallest
    starts = F.sequence(F.lit(1), F.greatest(F.size(shingles) - stride, F.lit(1)), F.lit(stride))
    return F.array_distinct(F.flatten(F.transform(starts, lambda at: sketch(F.slice(shingles, at, length), size))))


def broadcast_if_small(df: DataFrame, size: int) -> DataFrame:
    """Mark a side of a join for broadcasting if its measured ``size`` in bytes stays within the bound."""
    return F.broadcast(df) if size <= BROADCAST_BYTES else df


def runs_of(df: DataFrame, key: str, lengths: list[int]) -> DataFrame:
    """``key, words, length, run``: hashes of all runs of ``lengths`` words, and how many words the text has."""
    runs = F.array(*[F.struct(F.lit(n).alias("length"), F.array_distinct(shingles_of("words", n)).alias("runs")) for n in lengths])
    parted = df.select(key, words_of("text").alias("words")).select(key, F.size("words").alias("words"), F.inline_outer(runs))
    return parted.select(key, "words", "length", F.explode_outer("runs").alias("run"))


def find_phrases(docs: DataFrame, items: DataFrame) -> DataFrame | None:
    """``doc_id, item_id`` for items under five words that stand in a document word for word; None without such items."""
    sizes = items.select(F.size(words_of("text")).alias("length")).filter(F.col("length").between(1, WORDS - 1))
    lengths = {r["length"]: r["count"] for r in sizes.groupBy("length").count().collect()}
    if not lengths:
        return None
    phrases = runs_of(items, "item_id", sorted(lengths)).filter("words = length").select("item_id", "length", "run")
    runs = runs_of(docs, "doc_id", sorted(lengths)).select("doc_id", "length", "run")
    return runs.join(broadcast_if_small(phrases, sum(lengths.values()) * ROW_BYTES), ["length", "run"]).select("doc_id", "item_id")


def find_items(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT, size: int = SKETCH) -> DataFrame:
    """``doc_id, item_id, shared, shingles, containment`` for every item a document contains.

    ``containment`` is the share of the item's distinct five-word shingles found anywhere in the
    whole text. An item under five words counts as one shingle, which a document must hold word
    for word. Null and texts without a word are found nowhere. A doc_id or item_id that occurs on
    several rows stands for its best match.
    """
    shared_dir(docs.sparkSession)
    indexed = with_shingles(items, ["item_id"]).select("item_id", F.array_distinct("shingles").alias("item"))
    indexed = indexed.filter(F.size("item") > 0).distinct().withColumn(
        "smallest", F.pow(F.lit(2), F.floor(F.log2(F.size("item")))).cast("int")
    ).checkpoint()
    sizes = indexed.groupBy("smallest").agg(F.count(F.lit(1)).alias("items"), F.sum(F.size("item")).alias("shingles")).collect()
    partitions = sorted(r["smallest"] for r in sizes)
    n_items, n_shingles = sum(r["items"] for r in sizes), sum(r["shingles"] for r in sizes)

    values = indexed.select("item_id", "smallest", F.explode(sketch(F.col("item"), size)).alias("value"))
    by_window = F.array(*[
        F.struct(F.lit(s).alias("smallest"), window_sketches("shingles", s, size).alias("values")) for s in partitions
    ]) if partitions else F.array().cast("array<struct<smallest: int, values: array<bigint>>>")
    windows = with_shingles(docs, ["doc_id"]).select("doc_id", F.inline_outer(by_window))
    drawn = windows.select("doc_id", "smallest", F.explode_outer("values").alias("value"))
    candidates = drawn.join(broadcast_if_small(values, min(n_items * size, n_shingles) * ROW_BYTES), ["smallest", "value"]).select("doc_id", "item_id")
    candidates = candidates.distinct().checkpoint()

    suspects = candidates.groupBy("doc_id").agg(F.collect_set("item_id").alias("items"))
    texts = docs.select("doc_id", "text").join(broadcast_if_small(suspects, candidates.count() * ROW_BYTES), "doc_id")
    bodies = with_shingles(texts, ["doc_id", "items"]).select("doc_id", "shingles", F.explode_outer("items").alias("item_id"))
    checked = bodies.join(broadcast_if_small(indexed.select("item_id", "item"), n_items * ROW_BYTES + n_shingles * 8), "item_id")
    shared = F.size(F.array_intersect("item", "shingles"))
    found = checked.select("doc_id", "item_id", shared.alias("shared"), F.size("item").alias("shingles"))
    found = found.withColumn("containment", F.col("shared") / F.col("shingles")).filter(F.col("containment") >= containment)
    phrases = find_phrases(docs, items)
    if phrases is not None:
        one = F.lit(1)
        found = found.unionByName(phrases.select("doc_id", "item_id", one.alias("shared"), one.alias("shingles"), F.lit(1.0).alias("containment")))
    best = found.groupBy("doc_id", "item_id").agg(F.max(F.struct("containment", "shared", "shingles")).alias("best"))
    return best.select("doc_id", "item_id", "best.shared", "best.shingles", "best.containment")


def drop_contaminated(docs: DataFrame, items: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """``docs`` without the documents that contain a benchmark item; rows without a doc_id stay.

    Items under five words are left out: such phrases are common in texts that never saw a benchmark.
    """
    telling = items.filter(F.size(words_of("text")) >= WORDS)
    found = find_items(docs, telling, containment).select("doc_id").distinct().checkpoint()
    return docs.join(broadcast_if_small(found, found.count() * ROW_BYTES), "doc_id", "left_anti").select(*docs.columns)
