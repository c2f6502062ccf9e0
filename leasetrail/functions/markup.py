"""Regex patterns for tokenizing HTML, and link extraction.

Link extraction needs no DOM tree, so it runs in the JVM. The patterns behave the same in Java and Python.
"""

import json
from html import unescape
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    concat,
    conv,
    decode,
    from_json,
    length,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    split,
    substr,
    transform,
    translate,
    try_element_at,
    unhex,
    when,
)

from leasetrail.functions.binding import bind_once
from leasetrail.functions.web import absolute_url
from leasetrail.settings import LISTING_LINK_MARKER

WHITESPACE = r" \t\n\r\f"
NAME_END = rf"(?=[{WHITESPACE}/>])"
TAG_NAME = rf"[a-zA-Z][^{WHITESPACE}/>]*+"
ATTRIBUTE_NAME = rf"[^{WHITESPACE}/>][^{WHITESPACE}/>=]*+"
EQUALS = rf"[{WHITESPACE}]*+=[{WHITESPACE}]*+"
ATTRIBUTE_VALUE = rf"""(?>"[^"]*+"?|'[^']*+'?|[^{WHITESPACE}>]*+)"""
ATTRIBUTES = rf"(?:[^>=]++|=[{WHITESPACE}]*+{ATTRIBUTE_VALUE})*+"

# Attributes of a tag that is not self-closing. A trailing slash is still allowed as part of an unquoted value.
_NON_SELF_CLOSING_ATTRIBUTES = (
    rf"(?:[^>=/]++|/(?!>)|=[{WHITESPACE}]*+{ATTRIBUTE_VALUE})*+"
)

# Matches comments, declarations, scripts and styles after the "<". On a truncated page they extend to the end of input.
IGNORED_MARKUP = "|".join(
    [
        r"!--(?:-?>|.*?(?:--!?>|$))",
        r"[!?][^>]*+>?",
        *(
            rf"{tag}{NAME_END}{_NON_SELF_CLOSING_ATTRIBUTES}>.*?(?:</{tag}{NAME_END}[^>]*+>?|$)"
            for tag in ("script", "style")
        ),
    ]
)

_BEFORE_HREF = rf"(?:[{WHITESPACE}/]++|(?!href[{WHITESPACE}/>=]){ATTRIBUTE_NAME}(?:{EQUALS}{ATTRIBUTE_VALUE})?+)*+"
_ANCHOR = rf"a{NAME_END}{_BEFORE_HREF}href{EQUALS}({ATTRIBUTE_VALUE}){ATTRIBUTES}>"

# Also consume other markup so that anchor-like text inside it is skipped; only anchors populate the capture group.
_MARKUP = rf"(?is)<(?:{_ANCHOR}|{IGNORED_MARKUP}|{TAG_NAME}{ATTRIBUTES})"

_ENTITY = r"^&(#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[A-Za-z0-9]+[;=]?)"
_REPLACEMENT_CHARACTER = 0xFFFD

# HTML decodes numeric entities 128 to 159 as Windows-1252, not as C1 control characters.
_C1_REPLACEMENTS = "".join(unescape(f"&#{code};") for code in range(128, 160))


def extract_listing_links(html: Column, marker: str = LISTING_LINK_MARKER) -> Column:
    """Return the distinct absolute URLs of anchors whose href contains `marker`; an empty array for a null page."""
    raw_hrefs = array_remove(
        regexp_extract_all(coalesce(html, lit("")), lit(_MARKUP), 1), ""
    )
    hrefs = transform(
        raw_hrefs, lambda raw_href: decode_entities(_strip_quotes(raw_href))
    )
    return array_distinct(
        transform(
            F.filter(hrefs, lambda href: href.contains(marker)),
            lambda h: absolute_url(h),
        )
    )


def decode_entities(value: Column) -> Column:
    """Decode the HTML entities in an attribute value. As in browsers, "&copy=1" is not treated as an entity."""

    def decode_segment(segment: Column) -> Column:
        def replace_entity(entity: Column) -> Column:
            return coalesce(
                concat(_decode_entity(entity), substr(segment, length(entity) + 2)),
                segment,
            )

        return bind_once(regexp_extract(segment, _ENTITY, 1), replace_entity)

    decoded = array_join(transform(split(value, "(?=&)"), decode_segment), "")
    return when(value.contains("&"), decoded).otherwise(value)


def _decode_entity(entity: Column) -> Column:
    """Decode a single entity such as "amp;", "#45;" or "#x2D;"; null for an unknown name."""
    digits = translate(entity, "#xX;", "")
    from_hex = conv(regexp_extract(digits, "^0*(.{1,6})$", 1), 16, 10)
    code_point = (
        when(entity.rlike("^#[xX]"), from_hex).otherwise(digits).try_cast("int")
    )
    code_point = when(
        code_point.between(1, 0xD7FF) | code_point.between(0xE000, 0x10FFFF), code_point
    ).otherwise(_REPLACEMENT_CHARACTER)
    decoded_numeric = decode(unhex(lpad(F.hex(code_point), 8, "0")), "UTF-32")
    decoded_numeric = translate(
        decoded_numeric, "".join(map(chr, range(128, 160))), _C1_REPLACEMENTS
    )
    decoded_named = try_element_at(
        from_json(lit(json.dumps(html5)), "map<string,string>"), entity
    )
    return when(entity.startswith("#"), decoded_numeric).otherwise(decoded_named)


def _strip_quotes(value: Column) -> Column:
    is_quoted = value.startswith('"') | value.startswith("'")
    return when(is_quoted, substr(value, lit(2), length(value) - 2)).otherwise(value)
