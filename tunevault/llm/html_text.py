"""Read title, language and text of an HTML page the way browsers split it into tags and text.

Every page has a result, however broken: a comment, tag or title that is never closed runs to
the end of the page. Each character is passed once, so time grows in proportion to the page.
Text stays in the order of the source; it is not moved out of tables.
"""

from __future__ import annotations

import html
import re
from typing import NamedTuple

# Attribute names may hold quotes; only a quote right after "=" opens a quoted value.
ATTRIBUTE = r"""(=?[^\x20\t\n\f\r/>=]*+)(?:[\x20\t\n\f\r]*+=[\x20\t\n\f\r]*+("[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z)|[^\x20\t\n\f\r>"'][^\x20\t\n\f\r>]*+)?+)?+"""
ATTRIBUTES = re.compile(ATTRIBUTE)
MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"|<(?P<end>/?)(?P<name>[a-zA-Z][^\x20\t\n\f\r/>]*+)(?P<attributes>(?:[\x20\t\n\f\r/]++|(?=[^>])" + ATTRIBUTE + r")*+)(?:(?P<closed>>)|\Z)"
    r"|<(?:[!?]|/(?=[^a-zA-Z]))[^>]*+(?:>|\Z)",
    re.DOTALL,
)
SCRIPT_MARK = re.compile(r"<!--(?!-*>)|-->|</?script(?=[\x20\t\n\f\r/>])", re.IGNORECASE)

# Elements whose content holds no tags; in the first two, character references still count.
REFERENCES_ONLY = {"title", "textarea"}
RAW = {"style", "xmp", "iframe", "noembed", "noframes"}
UNSEEN = {"script", "style", "title"}
# Elements that browsers lay out as blocks, lists, list items or table rows, and the line break.
BREAKS = set(
    "address article aside blockquote body br caption center dd details dialog dir div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li listing main menu nav ol optgroup option p"
    " plaintext pre search section summary table tbody tfoot thead tr ul xmp".split()
)


class Page(NamedTuple):
    """``text`` has a line break for every tag of a block; white space is as in the source."""

    title: str
    language: str
    text: str


def content_end(page: str, name: str, at: int) -> int:
    """Where the content of element ``name``, which holds no tags and starts at ``at``, ends."""
    if name == "plaintext":
        return len(page)
    if name != "script":
        end = re.compile(rf"</{name}(?=[\x20\t\n\f\r/>])", re.IGNORECASE).search(page, at)
        return end.start() if end else len(page)
    # Inside a comment, a script may hold whole script elements of its own.
    comment = nested = False
    for mark in SCRIPT_MARK.finditer(page, at):
        kind = mark[0].lower()
        if kind == "<!--":
            comment = True
        elif kind == "-->":
            comment = nested = False
        elif kind == "<script":
            nested = comment
        elif nested:
            nested = False
        else:
            return mark.start()
    return len(page)


def language_of(attributes: str) -> str | None:
    """The value of the first ``lang`` attribute of a tag."""
    for name, value in ATTRIBUTES.findall(attributes):
        if name.lower() == "lang":
            return html.unescape(value[1:-1] if value[:1] in ("'", '"') else value)
    return None


def read_page(page: str) -> Page:
    """Title, language and text of a page; the first title counts, and the first ``lang`` of an html tag."""
    title = language = None
    parts, at = [], 0
    while at < len(page):
        tag = MARKUP.search(page, at)
        if not tag:
            break
        parts.append(html.unescape(page[at : tag.start()]))
        at = tag.end()
        if not tag["closed"]:
            continue
        name = tag["name"].lower()
        if name in BREAKS:
            parts.append("\n")
        if tag["end"]:
            continue
        if name == "html" and language is None:
            language = language_of(tag["attributes"])
        if name in REFERENCES_ONLY or name in RAW or name in ("script", "plaintext"):
            end = content_end(page, name, at)
            content = page[at:end]
            if name in REFERENCES_ONLY:
                content = html.unescape(content)
            if name == "title" and title is None:
                title = content
            if name not in UNSEEN:
                parts.append(content)
            at = end
    parts.append(html.unescape(page[at:]))
    return Page(title or "", language or "", "".join(parts).replace("\0", ""))


def on_one_line(text: str) -> str:
    """``text`` with runs of spaces, tabs and line breaks as one space and none at the ends."""
    return re.sub(r"[ \t\r\n]+", " ", text).strip(" ")
