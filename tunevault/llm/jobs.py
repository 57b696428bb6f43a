"""Ready-to-run corpus jobs over a folder with ``documents``, ``labels``, ``benchmark``, ``pages`` and ``embeddings``.

Each job takes a session and the folder and covers every row of its table. Tokenizer files
come from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunevault.llm import (
    decontamination, hard_negatives, languages, line_quality, near_duplicates, quality, secret_scan, similar_vectors, token_alignment,
    token_counts, token_packing, toxicity, web_archive,
)
from tunevault.llm.labelled import in_fold
from tunevault.session import fresh_dir

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"
CAPTURED_AT = "2026-01-01T00:00:00Z"


def read_corpus(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Every document's tokens in sequences of 2,048: one row per piece."""
    docs = read_corpus(spark, root, "documents")
    return token_packing.pack_documents(docs, tokenizer_file(PACKING_TOKENIZER), with_ids=False)


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Counts of the rules' secrets per document, a digest of their spans, and all spans found."""
    found = secret_scan.find_secrets(read_corpus(spark, root, "documents"))
    by_rule = F.filter("secrets", lambda s: s["rule"])
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["rule"] & (s["kind"] == kind))).cast("long")
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")
    return found.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in secret_scan.KINDS],
        F.sha2(joined(by_rule).cast("binary"), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The main language of every document, learned from the rows that are not held out."""
    held_out = in_fold("doc_id", 4, 2)
    labelled = languages.label_languages(read_corpus(spark, root, "documents"), ~held_out)
    return labelled.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "spans")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """A quality score for every document, learned from the rows that are not held out."""
    held_out = in_fold("doc_id", 4, 2)
    scored = quality.score_quality(read_corpus(spark, root, "documents"), read_corpus(spark, root, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 512 tokens."""
    return token_counts.count_tokens(read_corpus(spark, root, "documents"), tokenizer_file(COUNTING_TOKENIZER))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document, learned from the rows that are not held out."""
    held_out = in_fold("doc_id", 3, 1)
    scored = toxicity.score_toxicity(read_corpus(spark, root, "documents"), read_corpus(spark, root, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted", "matches")


def vector_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Links and groups of near-equal embeddings with the same label."""
    return similar_vectors.similar_vectors(read_corpus(spark, root, "embeddings"))


def archive_records(spark: SparkSession, root: str) -> DataFrame:
    """Metadata and plain-text records of every crawled page."""
    return web_archive.derive_records(web_archive.response_records(read_corpus(spark, root, "pages"), CAPTURED_AT))


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Text and metadata records of every page with a url.

    The records are also written as WARC files, and the ids of pages without a url, which the
    format cannot hold, as a table; both lie with the records in one fresh folder.
    """
    folder = fresh_dir(spark, "page-archive")
    pages = read_corpus(spark, root, "pages")
    pages.filter("url is null").select("page_id").write.parquet(f"{folder}/without_url.parquet")
    web_archive.page_records(pages, CAPTURED_AT).write.parquet(f"{folder}/records.parquet")
    records = spark.read.parquet(f"{folder}/records.parquet")
    web_archive.write_warc(records, f"{folder}/warc", compression="none")
    return records.select("page_id", F.col("record_type").alias("type"), "record_id", "refers_to", "target_uri", "block")


def document_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The class of near-equal texts that each document belongs to."""
    classes = near_duplicates.near_duplicates(read_corpus(spark, root, "documents"))
    return classes.select("doc_id", "class_id", (F.col("doc_id") == F.col("class_id")).alias("kept"))


def contaminated_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return decontamination.find_items(read_corpus(spark, root, "documents"), read_corpus(spark, root, "benchmark"))


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Counts of words, symbols and repeats of every document, and whether the quality rules keep it."""
    ruled = line_quality.filter_lines(read_corpus(spark, root, "documents"))
    return ruled.select("doc_id", *line_quality.COUNTS, "base_failed", "kept", "n_removed_words")


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document."""
    docs = read_corpus(spark, root, "documents")
    return token_alignment.align_tokens(docs, tokenizer_file(COUNTING_TOKENIZER), tokenizer_file(PIECE_TOKENIZER))


def mined_negatives(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives of every hundredth embedding; the label of every seventh is off by one, as noise."""
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.hard_negatives(read_corpus(spark, root, "embeddings"), noisy, F.col("vec_id") % 100 == 0)
