"""Derive metadata and plain-text records from archived web responses (WARC 1.1).

Every response gives two records that name it in WARC-Refers-To: a ``metadata`` record with
the source's HTTP headers, digest, title and language, and a ``conversion`` record with the
page's text. The two name each other, so any of the three leads to the others.
Pages whose responses are not kept are archived as a conversion record and a metadata record
that refers to it.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunevault.llm.batches import map_texts
from tunevault.llm.html_text import on_one_line, read_page

END = "\r\n"
HTTP_HEADERS = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8"


def plain_text(text: str) -> str:
    """A page's text with one line per block and white space collapsed."""
    lines = (" ".join(line.split()) for line in text.split("\n"))
    return "\n".join(line for line in lines if line)


def record_id(*parts: Column) -> Column:
    """A record id that depends only on ``parts``, so repeated runs name records alike."""
    digest = F.md5(F.concat_ws("\n", *[F.coalesce(p.cast("string"), F.lit("")) for p in parts]))
    pieces = [F.substring(digest, a, n) for a, n in ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *pieces), F.lit(">"))


def sha256(block: Column) -> Column:
    return F.concat(F.lit("sha256:"), F.sha2(block.cast("binary"), 256))


def response_records(pages: DataFrame, captured_at: str, http_headers: str = HTTP_HEADERS) -> DataFrame:
    """Crawled pages (``page_id, url, html``) as response records captured at one time.

    A null page counts as empty. Repeated rows give records with equal ids.
    """
    payload = F.coalesce("html", F.lit(""))
    return pages.select(
        "page_id",
        record_id(F.lit("response"), F.col("page_id"), F.col("url"), payload).alias("record_id"),
        F.col("url").alias("target_uri"),
        F.lit(captured_at).alias("date"),
        F.lit(http_headers).alias("http_headers"),
        payload.alias("payload"),
    )


def derive_records(responses: DataFrame) -> DataFrame:
    """Two records per response: ``page_id, record_type, record_id, refers_to, related_id, target_uri,
    date, content_type, content_length, block_digest, source_digest, source_headers, block``.

    ``source_digest`` is that of the response's payload, ``content_length`` counts the block's
    bytes. An empty payload gives a metadata record and a conversion record with an empty block.
    """

    def reader():
        def read(pages):
            found = [read_page(p) for p in pages]
            return {
                "title": [" ".join(p.title.split()) for p in found],
                "language": [" ".join(p.language.split()) for p in found],
                "converted": [plain_text(p.text) for p in found],
                "digest": [hashed(p) for p in pages],
            }, None

        return read

    keep = ("page_id", "record_id", "target_uri", "date", "http_headers")
    pages = map_texts(responses, reader, "title string, language string, converted string, digest string", keep=keep, text="payload")
    metadata_id = record_id(F.lit("metadata"), F.col("record_id"))
    conversion_id = record_id(F.lit("conversion"), F.col("record_id"))
    fields = F.concat_ws(
        END,
        F.concat(F.lit("source-digest: "), "digest"),
        F.concat(F.lit("title: "), "title"),
        F.concat(F.lit("language: "), "language"),
        F.concat(F.lit("conversion: "), conversion_id),
        F.concat(F.lit("http-header: "), F.replace(F.col("http_headers"), F.lit(END), F.lit(END + "http-header: "))),
    )
    kinds = F.array(
        _record("metadata", metadata_id, conversion_id, "application/warc-fields", F.concat(fields, F.lit(END))),
        _record("conversion", conversion_id, metadata_id, "text/plain; charset=utf-8", F.col("converted")),
    )
    records = pages.select(
        "page_id", F.col("record_id").alias("refers_to"), "target_uri", "date", F.col("digest").alias("source_digest"),
        F.col("http_headers").alias("source_headers"), F.inline(kinds),
    )
    return records.select(
        "page_id", "record_type", "record_id", "refers_to", "related_id", "target_uri", "date", "content_type",
        F.octet_length("block").cast("long").alias("content_length"), sha256(F.col("block")).alias("block_digest"),
        "source_digest", "source_headers", "block",
    )


def page_records(pages: DataFrame, captured_at: str) -> DataFrame:
    """Two records per page that has a url: ``page_id, record_type, record_id, refers_to, target_uri,
    date, content_type, content_length, block_digest, block``.

    The ``conversion`` record holds the page's text on one line, the ``metadata`` record its title
    and language and refers to the conversion. Null html counts as empty, which gives two empty
    blocks. Ids depend on the page alone, so a repeated run names records alike, and wholly equal
    rows share theirs. Other columns of ``pages`` are left out.
    """

    def reader():
        def read(pages):
            found = [read_page(p) for p in pages]
            # A line break would end the metadata field that holds the language.
            fields = [(("title", on_one_line(p.title)), ("language", re.sub(r"[\r\n]+", " ", p.language))) for p in found]
            return {
                "converted": [on_one_line(p.text) for p in found],
                "described": ["".join(f"{name}: {value}{END}" for name, value in page if value) for page in fields],
            }, None

        return read

    held = pages.filter(F.col("url").isNotNull())
    own = record_id(F.lit("page"), F.col("page_id"), F.col("url"), F.coalesce("html", F.lit("")))
    held = held.select("page_id", F.col("url").alias("target_uri"), own.alias("page"), F.coalesce("html", F.lit("")).alias("payload"))
    parsed = map_texts(held, reader, "converted string, described string", keep=("page_id", "target_uri", "page"), text="payload")
    conversion_id = record_id(F.lit("conversion"), F.col("page"))
    kinds = F.array(
        _record("conversion", conversion_id, F.lit(None).cast("string"), "text/plain; charset=utf-8", F.col("converted")),
        _record("metadata", record_id(F.lit("metadata"), F.col("page")), conversion_id, "application/warc-fields", F.col("described")),
    )
    return parsed.select("page_id", "target_uri", F.inline(kinds)).select(
        "page_id", "record_type", "record_id", F.col("related_id").alias("refers_to"), "target_uri", F.lit(captured_at).alias("date"),
        "content_type", F.octet_length("block").cast("long").alias("content_length"), sha256(F.col("block")).alias("block_digest"), "block",
    )


def hashed(text: str) -> str:
    return "sha256:" + hashlib.sha256(text.encode("utf-8", "replace")).hexdigest()


def _record(kind: str, own: Column, related: Column, content_type: str, block: Column) -> Column:
    return F.struct(
        F.lit(kind).alias("record_type"), own.alias("record_id"), related.alias("related_id"),
        F.lit(content_type).alias("content_type"), block.alias("block"),
    )


def serialised(records: DataFrame) -> DataFrame:
    """Column ``record``: each record as it stands in a WARC file, less the final line feed."""
    header = lambda name, value: F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "))
    head = F.concat_ws(
        END,
        F.lit("WARC/1.1"),
        header("WARC-Type", F.col("record_type")),
        header("WARC-Record-ID", F.col("record_id")),
        header("WARC-Refers-To", F.col("refers_to")),
        header("WARC-Target-URI", F.col("target_uri")),
        header("WARC-Date", F.col("date")),
        header("WARC-Block-Digest", F.col("block_digest")),
        header("Content-Type", F.col("content_type")),
        header("Content-Length", F.col("content_length")),
    )
    return records.select(F.concat(head, F.lit(END * 2), "block", F.lit(END + "\r")).alias("record"))


def write_warc(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Write records as WARC files, one per partition, to a new folder.

    With gzip a file is compressed as a whole. Readers that seek to single records need files
    without compression ("none").
    """
    serialised(records).write.option("lineSep", "\n").option("compression", compression).text(path)
