"""Prepare a document corpus for language-model training, stage by stage.

Each stage takes what the stage before kept, removes or changes documents, and returns the
columns of ``documents``; the last returns packed training sequences. Stages are written as
Parquet and read again, so a lost executor or a restart repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunevault.llm import decontamination, near_duplicates, secret_scan, token_packing, toxicity
from tunevault.llm.jobs import PACKING_TOKENIZER, read_corpus, tokenizer_file
from tunevault.session import fresh_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity score does not reject."""
    # The other columns travel as one, so that no column's name can clash with the score's own.
    others = F.struct(*[c for c in docs.columns if c != "text"]).alias("row")
    held = docs.select("doc_id", "text", others)
    scored = toxicity.score_toxicity(held, read_corpus(spark, sf_dir, "labels"), F.lit(True), keep=("row", "text"))
    fields = [F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]
    return scored.filter("predicted = 0").select(*fields)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-equal texts."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return decontamination.drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in the place of every secret."""
    return secret_scan.redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents with their token ids and places in training sequences."""
    return token_packing.pack_documents(docs, tokenizer_file(PACKING_TOKENIZER))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_copies),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", redact_credentials),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; the result is read from the last stage's table."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = fresh_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
