"""Reject poor documents, and boilerplate lines that many documents of one host share.

Each text's words, symbols and repeats are counted in the row. Its lines are normalised and
hashed together with their host; a line that more than a set number of the host's distinct
texts hold is boilerplate and is removed, and a document that loses most of its words is
rejected. Equal texts count as one text, so copies of a good page do not make it boilerplate.
Everything runs on built-in functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunevault.llm.decontamination import shingles_of
from tunevault.session import shared_dir

SPACES = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
MOST_TEXTS = 20
MOST_REMOVED = 0.5
LEAST_WORDS = 50
BROADCAST_LINES = 1_000_000

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def repeated_words(hashes: str) -> tuple[Column, Column]:
    """(sorted windows, words within windows that occur twice or more) of an array of window hashes.

    The first column must exist under the name ``sorted_windows`` before the second is used.
    Equal windows are neighbours once sorted, so a text of any length takes n log n steps.
    """
    at = F.col("sorted_windows")
    some = F.size(F.array_distinct(hashes)) < F.size(hashes)
    indexed = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
    arranged = F.when(some, F.sort_array(indexed)).otherwise(F.slice(indexed, 1, 0))
    same = lambda i, j: F.coalesce(F.get(at, i)["hash"] == F.get(at, j)["hash"], F.lit(False))
    found = F.filter(F.transform(at, lambda w, i: F.when(same(i, i - 1) | same(i, i + 1), w["at"])), lambda p: p.isNotNull())
    # A window covers three words, less those that the window before it covered.
    nothing = F.struct(F.lit(0).cast("long").alias("words"), F.lit(-3).alias("last"))
    step = lambda done, p: F.struct((done["words"] + F.least(F.lit(3), p - done["last"])).alias("words"), p.alias("last"))
    return arranged, F.aggregate(F.sort_array(found), nothing, step, lambda done: done["words"])


def measured(docs: DataFrame, host: str, keep: list[str]) -> DataFrame:
    """``keep``, the counts, and ``lines``: each line's hash with its host, and its number of words."""
    text = F.coalesce(F.col("text"), F.lit(""))
    # Letter case, numbers, marks and spacing do not tell boilerplate lines apart.
    plain = F.regexp_replace(F.regexp_replace(F.lower(text), r"\p{N}+", "0"), r"[^\p{L}0\n]+", " ")
    staged = docs.select(
        *[F.col(c).alias(f"keep_{i}") for i, c in enumerate(keep)],
        F.col(host).alias("host"),
        F.xxhash64(text, F.reverse(text)).alias("text_hash"),
        (F.length(text) - F.length(without(text, SPACES))).alias("n_spaces"),
        F.length(text).alias("n_chars"),
        (F.length(text) - F.length(without(text, SYMBOLS))).cast("long").alias("n_symbols"),
        F.split(text, "\n").alias("raw"),
        F.split(plain, "\n").alias("plain"),
    )
    words = F.transform("raw", lambda line: F.array_remove(F.split(line, "[ \t-\r]+"), ""))
    staged = staged.withColumn("by_line", words).withColumn("words", F.flatten("by_line"))
    filled = F.filter(F.zip_with("raw", "by_line", lambda line, w: F.when(F.size(w) > 0, line)), lambda line: line.isNotNull())
    staged = staged.withColumn("filled", filled).withColumn("windows", shingles_of("words", 3))
    arranged, repeats = repeated_words("windows")
    line = lambda text, w: F.struct(F.xxhash64("host", F.trim(text)).alias("line"), F.size(w).alias("words"))
    return staged.withColumn("sorted_windows", arranged).select(
        *[f"keep_{i}" for i in range(len(keep))],
        "host",
        "text_hash",
        F.size("words").cast("long").alias("n_words"),
        (F.col("n_chars") - F.col("n_spaces")).cast("long").alias("word_chars"),
        "n_symbols",
        (F.size("filled") - F.size(F.array_distinct("filled"))).cast("long").alias("n_dup_lines"),
        repeats.alias("n_repeat_words"),
        F.zip_with("plain", "by_line", line).alias("lines"),
    )


def common_lines(rows: DataFrame, most_texts: int) -> DataFrame:
    """``line``: hashes of lines that more than ``most_texts`` distinct texts of their host hold."""
    held = F.array_distinct(F.transform(F.filter("lines", lambda e: e["words"] > 0), lambda e: e["line"]))
    texts = rows.select("host", "text_hash", held.alias("held")).groupBy("host", "text_hash").agg(F.first("held").alias("held"))
    counted = texts.select(F.explode("held").alias("line")).groupBy("line").agg(F.count(F.lit(1)).alias("texts"))
    return counted.filter(F.col("texts") > most_texts).select("line")


def filter_lines(
    docs: DataFrame, host: str = "source", keep=("doc_id",), most_texts: int = MOST_TEXTS, most_removed: float = MOST_REMOVED
) -> DataFrame:
    """Columns ``keep``, the counts, ``removed_lines``, ``n_removed_words``, ``base_failed`` and ``kept``.

    One row per row of ``docs``. ``removed_lines`` are the 0-based numbers of the lines to remove;
    :func:`without_lines` removes them. ``base_failed`` marks texts under 50 words and texts of
    which more than half the words lie in repeated three-word windows. ``kept`` is false for those
    and for documents that lose more than ``most_removed`` of their words. A null text counts as
    empty and fails; a null host is a host of its own; an empty table gives no rows.
    """
    shared_dir(docs.sparkSession)
    keep = list(keep)
    # The row number is fixed by the checkpoint, so rows with equal keys stay apart.
    rows = measured(docs, host, keep).withColumn("row", F.monotonically_increasing_id()).checkpoint()
    common = common_lines(rows, most_texts).checkpoint()
    if common.count() <= BROADCAST_LINES:
        common = F.broadcast(common)
    lines = rows.select("row", F.posexplode("lines").alias("at", "entry")).select("row", "at", "entry.line", "entry.words")
    removed = lines.filter("words > 0").join(common, "line").groupBy("row").agg(
        F.sort_array(F.collect_list("at")).alias("removed_lines"), F.sum("words").alias("n_removed_words")
    )
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    lost = F.coalesce("n_removed_words", F.lit(0)).cast("long")
    return rows.join(removed, "row", "left").select(
        *[F.col(f"keep_{i}").alias(c) for i, c in enumerate(keep)],
        *COUNTS,
        F.coalesce("removed_lines", F.array().cast("array<int>")).alias("removed_lines"),
        lost.alias("n_removed_words"),
        failed.alias("base_failed"),
        (~failed & (lost <= most_removed * F.col("n_words"))).alias("kept"),
    )


def without_lines(df: DataFrame, text: str = "text", removed: str = "removed_lines") -> DataFrame:
    """``df`` with the lines numbered in ``removed`` taken out of ``text``."""
    cuts = F.concat(F.array(F.lit(-1)), F.col(removed), F.array(F.size("__lines")))
    staged = df.withColumn("__lines", F.split(text, "\n")).withColumn("__cuts", cuts)
    between = F.zip_with(
        F.slice("__cuts", 1, F.size("__cuts") - 1),
        F.slice("__cuts", 2, F.size("__cuts")),
        lambda a, b: F.slice("__lines", a + 2, b - a - 1),
    )
    return staged.withColumn(text, F.array_join(F.flatten(between), "\n")).drop("__lines", "__cuts")
