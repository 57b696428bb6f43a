"""Reading HTML pages, whole or broken, and archiving them as linked records; all pages are made up for the tests."""

import os
import re
import time
from html.parser import HTMLParser

import pytest

from tunevault.llm import jobs, secret_scan, web_archive
from tunevault.llm.html_text import on_one_line, read_page
from tunevault.session import shared_dir


@pytest.mark.parametrize(("page", "text"), [
    ("a<b>b</b>c<p>d<li>e<br>f", "abc d e f"),
    ("1 < 2 &amp; 3 &lt; 4 <5", "1 < 2 & 3 < 4 <5"),
    ('<a href="x>y">one</a><a title=\'>\' b"=c>two</a>', "onetwo"),
    ("<!-->a<!--->b<!-- c --!>d<!-- <p> e", "abd"),
    ("a<!DOCTYPE x>b<?php c ?>d</>e</3>f", "abdef"),
    ("a<script>if (b < c) '<p>'</script >d<style>e</style>f", "adf"),
    ("<script><!-- <script>a</script> b --></script>c", "c"),
    ("<textarea><b>&lt;</textarea>a<xmp><i>&lt;</xmp>", "<b><a <i>&lt;"),
    ("&am<i>p;", "&amp;"),
    ('a<p title="never closed > b', "a"),
    ("a<title>never closed <p> b", "a"),
    ("a\r\n \t b  c ", "a b  c"),
    ("", ""),
])
def test_text_of_a_page(page, text):
    assert on_one_line(read_page(page).text) == text


@pytest.mark.parametrize(("page", "title", "language"), [
    ("<HTML class=a LANG=de-AT><title>A <b>b</b> &amp; c</TITLE><title>d</title>", "A <b>b</b> & c", "de-AT"),
    ("<html lang='' lang=en><html lang=fr><!-- <title>a</title> --><title/>b</title>", "b", ""),
    ("<html data-lang=en><script><title>a</title></script>", "", ""),
    ("<html><html lang = \"pt\">", "", "pt"),
])
def test_title_and_language_of_a_page(page, title, language):
    assert read_page(page)[:2] == (title, language)


@pytest.mark.parametrize("piece", ["<title>", "<title", "<a ", '<a b="', "<!--", "<!---", "<script><!--", "</", "<", "&", "<a b =   "])
def test_time_grows_with_the_page(piece):
    def seconds(page):
        start = time.process_time()
        read_page(page)
        return time.process_time() - start

    short, long = (min(seconds(piece * n) for _ in range(3)) for n in (10_000, 80_000))
    assert long < 24 * short + 0.1  # eight times the page; quadratic time would be 64 times


def test_many_secrets_in_one_text_are_checked_in_one_pass():
    text = " ".join(f"secret = made{i:07d}up and q{i:07d}w{i:09d}" for i in range(20_000))
    spans = secret_scan.rule_spans(text)
    start = time.process_time()
    found = secret_scan.candidates(text, spans)
    assert time.process_time() - start < 5
    assert len(spans) == len(found) == 20_000 and all(value[0] == "q" for _, _, value in found)


def test_page_records_refer_to_each_other(spark):
    page = '<html lang="en"><head><title> A\n&amp; B </title></head><body><p>One<li>zwölf</body></html>'
    rows = [(1, "http://example.org/", page, "x"), (2, "http://example.org/", None, "x"), (3, None, page, "x"), (4, "", "<p>a", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, block string")
    shared_dir(spark)
    records = web_archive.page_records(pages, "2026-01-01T00:00:00Z")
    got = {(r["page_id"], r["record_type"]): r for r in records.collect()}
    assert sorted(got) == [(i, kind) for i in (1, 2, 4) for kind in ("conversion", "metadata")]
    assert len({r["record_id"] for r in got.values()}) == 6
    assert all(got[i, "metadata"]["refers_to"] == got[i, "conversion"]["record_id"] and got[i, "conversion"]["refers_to"] is None for i in (1, 2, 4))
    assert got[1, "conversion"]["block"] == "One zwölf" and got[1, "conversion"]["content_length"] == 10
    assert got[1, "metadata"]["block"] == "title: A & B\r\nlanguage: en\r\n" and got[2, "metadata"]["block"] == ""
    assert web_archive.page_records(pages.limit(0), "2026-01-01T00:00:00Z").count() == 0


class Reader(HTMLParser):
    """A second reading of well-formed pages, on the standard library's parser."""

    def __init__(self, page):
        super().__init__()
        self.open, self.text, self.title = "", "", ""
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.open = tag
        self.text += "" if tag in ("a", "b", "title", "script", "style", "meta") else " "

    def handle_endtag(self, tag):
        self.open = ""
        self.text += "" if tag in ("a", "b", "title", "script", "style", "meta") else " "

    def handle_data(self, data):
        if self.open == "title":
            self.title += data
        elif self.open not in ("script", "style"):
            self.text += data


def test_archived_pages_equal_a_second_reading_and_their_files(spark):
    root = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    pages = [r for r in jobs.read_corpus(spark, root, "pages").collect() if r["url"] is not None]
    archived = jobs.archived_pages(spark, root)
    blocks = {(r["page_id"], r["type"]): r["block"] for r in archived.collect()}
    assert len(blocks) == 2 * len(pages) > 0
    for page in pages:
        read = Reader(page["html"] or "")
        assert blocks[page["page_id"], "conversion"] == re.sub(r"[ \t\r\n]+", " ", read.text).strip(" ")
        title = re.sub(r"[ \t\r\n]+", " ", read.title).strip(" ")
        assert blocks[page["page_id"], "metadata"].startswith(f"title: {title}\r\n" if title else "language: ")

    folder = os.path.dirname(archived.inputFiles()[0].removeprefix("file:").replace("//", "/")).removesuffix("/records.parquet")
    held = []
    for name in sorted(os.listdir(f"{folder}/warc")):
        if not name.startswith("part-"):
            continue
        with open(f"{folder}/warc/{name}", "rb") as file:
            while line := file.readline():
                assert line == b"WARC/1.1\r\n"
                fields = {}
                while (line := file.readline()) != b"\r\n":
                    key, value = line.decode().rstrip("\r\n").split(": ", 1)
                    fields[key] = value
                held.append((fields["WARC-Record-ID"], file.read(int(fields["Content-Length"])).decode()))
                assert file.read(4) == b"\r\n\r\n"
    assert sorted(held) == sorted((r["record_id"], r["block"]) for r in archived.collect())
