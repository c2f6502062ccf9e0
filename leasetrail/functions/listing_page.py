"""Extract fields from the HTML of a listing page.

Resolving element nesting requires a stack, so this step runs in Python as an Arrow UDF.
"""

import re
import sys
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html import unescape

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from leasetrail.functions.markup import (
    ATTRIBUTE_NAME,
    ATTRIBUTES,
    EQUALS,
    IGNORED_MARKUP,
    TAG_NAME,
    ATTRIBUTE_VALUE,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MALFORMED_TAG = r"/?[a-z].*|/[^>]*+>"
_MARKUP = re.compile(
    rf"<(?:{IGNORED_MARKUP}|(/?)({TAG_NAME})({ATTRIBUTES})>|{_MALFORMED_TAG})",
    re.I | re.S | re.A,
)
_ATTRIBUTE = re.compile(rf"({ATTRIBUTE_NAME})(?:{EQUALS}({ATTRIBUTE_VALUE}))?")
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_WHITESPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and c not in "\x1c\x1d\x1e\x1f"
)

_LISTING_SCHEMA = (
    "struct<raw_address:string,price:string,sqft:string,items:array<string>>"
)
_LISTING_ARROW_TYPE = pa.struct(
    {
        "raw_address": pa.string(),
        "price": pa.string(),
        "sqft": pa.string(),
        "items": pa.list_(pa.string()),
    }
)


class _Element:
    """An HTML element spanning the page's text nodes from `start` (inclusive) to `end` (exclusive)."""

    def __init__(
        self,
        name: str,
        attributes: str,
        parent: "_Element | None",
        start: int,
        end: int,
    ):
        self.name = name
        self.attributes = attributes
        self.parent = parent
        self.start = start
        self.end = end

    def has_class(self, class_name: str) -> bool:
        values = (
            value
            for name, value in _ATTRIBUTE.findall(self.attributes)
            if name.lower() == "class"
        )
        return class_name in next(values, "").strip("\"'").split()


class _ParsedPage:
    """A page's text nodes and elements, in document order. Closing an element also closes its unclosed descendants."""

    def __init__(self, html: str):
        tokens = _MARKUP.split(html)
        self.nodes = tokens[::4]
        self.elements: list[_Element] = []
        current = _Element("", "", None, 0, len(self.nodes))
        open_counts = defaultdict(int)
        for position, (closing_slash, name, attributes) in enumerate(
            zip(tokens[1::4], tokens[2::4], tokens[3::4]), 1
        ):
            if name is None:
                continue
            name = name.lower()
            if closing_slash:
                tag_depth = open_counts[name]
                while tag_depth and open_counts[name] == tag_depth:
                    open_counts[current.name] -= 1
                    current.end, current = position, current.parent
            elif name in _VOID_ELEMENTS or (
                attributes.endswith("/") and _is_self_closing(attributes)
            ):
                self.elements.append(
                    _Element(name, attributes, current, position, position)
                )
            else:
                current = _Element(name, attributes, current, position, len(self.nodes))
                open_counts[name] += 1
                self.elements.append(current)

    def named(self, name: str) -> list[_Element]:
        return [element for element in self.elements if element.name == name]

    def of_class(self, name: str) -> list[_Element]:
        return [
            element
            for element in self.elements
            if name in element.attributes and element.has_class(name)
        ]

    def text(self, element: _Element, trim: str = _WHITESPACE) -> str:
        return "".join(
            [
                _safe_unescape(node).strip(trim)
                for node in self.nodes[element.start : element.end]
            ]
        )

    def first_text(self, elements: Iterator[_Element]) -> str | None:
        return next(map(self.text, elements), None)


def parse_listing_page(html: str) -> dict:
    """Extract a page's address, price and size strings (None if missing) and its included items."""
    page = _ParsedPage(html)
    headings = page.named("h1")
    return {
        "raw_address": page.first_text(
            _filter_descendants(headings, page.of_class("addr"))
        ),
        "price": page.first_text(
            _filter_descendants(
                page.named("span"),
                _filter_descendants(headings, page.of_class("price")),
            )
        ),
        "sqft": _size(page),
        "items": _extract_included_items(page),
    }


def extract_listing_fields(html: Column) -> Column:
    """Return `parse_listing_page` as a struct column. Null pages are treated as empty and invalid UTF-8 is replaced."""

    @arrow_udf(_LISTING_SCHEMA)
    def read_listing_pages(pages: pa.Array) -> pa.Array:
        # Dictionary-encode the batch so that duplicate pages are parsed only once.
        encoded = pages.fill_null(b"").dictionary_encode()
        records = [
            parse_listing_page(page.decode(errors="replace"))
            for page in encoded.dictionary.to_pylist()
        ]
        return pa.array(records, _LISTING_ARROW_TYPE).take(encoded.indices)

    return read_listing_pages(html.cast("binary"))


def _size(page: _ParsedPage) -> str | None:
    """Return the <small> text of the first table cell containing "SqFt", without falling back to later cells."""
    scanned_end = 0
    for cell in page.named("td"):
        if cell.start >= scanned_end:
            if "SqFt" in page.text(cell, trim=""):
                return page.first_text(_filter_descendants(page.named("small"), [cell]))
            scanned_end = cell.end
    return None


def _extract_included_items(page: _ParsedPage) -> list[str]:
    """Return the non-empty list items of the block that contains the "Included" title."""
    for title in page.of_class("section-title"):
        if title.name == "span" and page.text(title).upper() == "INCLUDED":
            block = title.parent
            while block and block.name not in ("div", "section"):
                block = block.parent
            return list(
                filter(
                    None,
                    map(
                        page.text,
                        _filter_descendants(page.named("li"), [block or title.parent]),
                    ),
                )
            )
    return []


def _filter_descendants(
    elements: Iterable[_Element], containers: Iterable[_Element]
) -> Iterator[_Element]:
    """Yield the elements nested in any of the containers. Both inputs must be in document order."""
    containers = iter(containers)
    next_container = next(containers, None)
    max_end = 0
    for element in elements:
        while next_container and next_container.start < element.start:
            max_end = max(max_end, next_container.end)
            next_container = next(containers, None)
        if element.start < max_end:
            yield element


def _is_self_closing(attributes: str) -> bool:
    """Check that a trailing slash closes the tag and is not part of an unquoted attribute value."""
    return _ATTRIBUTE.sub("_", attributes).endswith("/")


def _safe_unescape(text: str) -> str:
    try:
        return unescape(text)
    except ValueError:
        # A numeric entity with thousands of digits exceeds Python's integer string conversion limit.
        return text
