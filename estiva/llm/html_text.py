"""Extract visible text, links and head metadata from HTML with a lenient single-pass parser."""

from __future__ import annotations

import re
from dataclasses import dataclass, field
from html import unescape

# Elements that start a new line of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote br caption dd details div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 header hr li main nav ol option p pre section summary table td"
    " th tr ul".split()
)

# The attribute that holds the URL for each linking element.
LINK_ATTRIBUTES = {
    "a": "href",
    "area": "href",
    "form": "action",
    "iframe": "src",
    "img": "src",
    "link": "href",
    "script": "src",
}

# Unclosed markup matches to the end of the page, so no input is scanned twice.
_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"?|'[^']*+'?)?+)*+"""
_MARKUP = re.compile(
    rf"""<(?: !--.*?(?:-->|\Z)
            | (script|style|title|textarea|template)(?=[\s/>])({_ATTRIBUTES})>?
              (.*?)(?:</\1(?=[\s/>])[^>]*+>?|\Z)
            | (/?[a-z][^\s/>]*+)({_ATTRIBUTES})>?
            | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"?|'([^']*+)'?|(\S*+)))?"""
)
_OVERSIZED_CHAR_REF = re.compile(r"&#0*+[0-9]{8,}+;?|&#0{99,}+")


@dataclass
class ParsedPage:
    """Content extracted from a page. Links are unresolved; ``base`` is their base URL, if set."""

    text: str = ""
    title: str | None = None
    language: str | None = None
    base: str | None = None
    metas: list[dict[str, str]] = field(default_factory=list)
    links: list[dict[str, str]] = field(default_factory=list)


def parse_html(html: str) -> ParsedPage:
    """Parse an HTML page into text, links and metadata.

    Drops scripts, styles and comments, breaks lines at block elements and collapses whitespace.
    """
    page, parts = ParsedPage(), _MARKUP.split(html)
    lines = []
    line_parts = [parts[0]]
    anchor = None
    anchor_text = []
    for raw_tag, raw_attributes, content, tag, attributes, text in zip(
        *[iter(parts[1:])] * 6
    ):
        tag = (tag or raw_tag or "").lower()
        attributes = attributes or raw_attributes
        if anchor is not None and tag in ("a", "/a"):
            anchor["text"], anchor = _plain("".join(anchor_text)), None
        if tag.lstrip("/") in BLOCK_TAGS:
            lines.append("".join(line_parts))
            line_parts = []
        elif tag in LINK_ATTRIBUTES:
            if url := _parse_attributes(attributes).get(LINK_ATTRIBUTES[tag]):
                page.links.append(
                    {"path": f"{tag.upper()}@/{LINK_ATTRIBUTES[tag]}", "url": url}
                )
                if tag == "a":
                    anchor, anchor_text = page.links[-1], []
        elif tag == "meta":
            page.metas.append(_parse_attributes(attributes))
        elif tag == "title" and page.title is None:
            page.title = _plain(content or "")
        elif tag == "html":
            page.language = page.language or _parse_attributes(attributes).get("lang")
        elif tag == "base":
            page.base = page.base or _parse_attributes(attributes).get("href")
        line_parts.append(text)
        if anchor is not None:
            anchor_text.append(text)
    page.text = "\n".join(
        filter(None, map(_plain, filter(None, [*lines, "".join(line_parts)])))
    )
    return page


def _parse_attributes(markup: str | None) -> dict[str, str]:
    attributes: dict[str, str] = {}
    for name, *value in _ATTRIBUTE.findall(markup or ""):
        attributes.setdefault(name.lower(), _unescape_entities("".join(value)))
    return attributes


def _plain(text: str) -> str:
    return " ".join(_unescape_entities(text).split())


def _unescape_entities(text: str) -> str:
    return unescape(_OVERSIZED_CHAR_REF.sub("�", text)) if "&" in text else text
