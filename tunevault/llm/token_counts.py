"""Exact token counts through a two-tier table of pre-token lengths.

Byte-level BPE merges only inside a pre-token, so a text's token count is the sum over its
pre-tokens. The counts of the frequent ones are worked out once and broadcast as a compact
table; the others are encoded by the tokenizer and remembered in a cache of each worker.
No pre-token of the full corpus is ever shuffled.
"""

from __future__ import annotations

import json

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tunevault.llm.batches import map_texts, text_files

# The split pattern of byte-level BPE vocabularies: words, numbers and symbols take one
# leading space; a run of white space leaves its last character to what follows.
PRE_TOKEN = regex.compile(
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SAMPLE_ROWS = 2_000
FREQUENT = 50_000
CACHE_ENTRIES = 400_000


def special_strings(tokenizer_json: str) -> list[str]:
    """Added tokens, which the library recognises inside a text before it splits it."""
    return [token["content"] for token in json.loads(tokenizer_json).get("added_tokens") or []]


class PreTokenLengths:
    """Token counts of texts; ``frequent`` is the shared tier, ``cache`` the worker's own."""

    def __init__(self, tokenizer_json: str, frequent: dict[str, int], cache_entries: int = CACHE_ENTRIES):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.specials = special_strings(tokenizer_json)
        self.frequent = frequent
        self.cache: dict[str, int] = {}
        self.cache_entries = cache_entries

    def encode(self, text: str) -> int:
        return len(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def count(self, text: str) -> int:
        if any(special in text for special in self.specials):
            return self.encode(text)
        frequent, cache, total = self.frequent, self.cache, 0
        for token in PRE_TOKEN.findall(text):
            length = frequent.get(token) or cache.get(token)
            if length is None:
                length = self.encode(token)
                if len(cache) >= self.cache_entries:
                    cache.clear()
                cache[token] = length
            total += length
        return total


def frequent_lengths(docs: DataFrame, tokenizer_json: str, sample_rows: int, frequent: int) -> dict[str, int]:
    """Lengths of the commonest pre-tokens of about ``sample_rows`` rows drawn from the whole table.

    The sample only decides which lookups are fast; every count stays exact without it.
    """
    rows = docs.count()
    if not rows or not frequent:
        return {}

    def pre_tokens():
        def split(texts):
            out, source = [], []
            for row, text in enumerate(texts):
                found = PRE_TOKEN.findall(text or "")
                out += found
                source += [row] * len(found)
            return {"token": out}, source

        return split

    sample = docs.select("text").sample(min(1.0, sample_rows / rows), seed=7)
    counted = map_texts(sample, pre_tokens, "token string", keep=()).groupBy("token").count()
    common = counted.orderBy(F.desc("count"), "token").limit(frequent).select("token").toPandas()["token"]
    encoder = PreTokenLengths(tokenizer_json, {})
    return {token: encoder.encode(token) for token in common}


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    limit: int = 512,
    sample_rows: int = SAMPLE_ROWS,
    frequent: int = FREQUENT,
) -> DataFrame:
    """One row per document: ``doc_id, n_bytes, n_tokens, over_limit``.

    Null texts count as empty (0 bytes, 0 tokens); special strings inside a text count as the
    library's default has it; repeated rows each give a row; an empty table gives no rows.
    """
    spark = docs.sparkSession
    files = text_files(spark, tokenizer_path)
    table = spark.sparkContext.broadcast(frequent_lengths(docs, files.value[0], sample_rows, frequent))

    def counter():
        lengths = PreTokenLengths(files.value[0], table.value)

        def count(texts):
            texts = [t or "" for t in texts]
            tokens = [lengths.count(t) for t in texts]
            return {
                "n_bytes": [len(t.encode("utf-8")) for t in texts],
                "n_tokens": tokens,
                "over_limit": [n > limit for n in tokens],
            }, None

        return count

    return map_texts(docs, counter, "n_bytes long, n_tokens long, over_limit boolean")
