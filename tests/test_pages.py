import random

import pytest
from pyspark.sql.functions import col

from leasetrail.functions.listing_page import extract_listing_fields, parse_listing_page
from leasetrail.functions.markup import decode_entities, extract_listing_links
from tests import awkward_tables
from tests.brute_force import pages
from tests.support import evaluate, url

# All pages in this file are synthetic, and some are deliberately malformed.
PAGE = """
<div class="addr"><h1> 12 King<br>St  </h1></div>
<div class="price"><h1><span>$2,150</span>/mo</h1></div>
<table><tr><td>Beds 2</td><td><small>700-799</small> SqFt</td><td><small>9</small> SqFt</td></tr></table>
<section><span class="section-title"> Included </span><ul><li>Heat</li><li> </li><li>Water</li></ul></section>
"""
EXPECTED_FIELDS = {
    "raw_address": "12 KingSt",
    "price": "$2,150",
    "sqft": "700-799",
    "items": ["Heat", "Water"],
}
EMPTY_FIELDS = {"raw_address": None, "price": None, "sqft": None, "items": []}


@pytest.mark.parametrize(
    ("html", "found"),
    [
        (PAGE, EXPECTED_FIELDS),
        ("", {}),
        ("<td>SqFt on request</td><td><small>900</small> SqFt</td>", {}),
        ("<div class=addr><h1></h1></div>", {"raw_address": ""}),
        (
            '<script src="a.js"/><div class=addr><h1>1<style>b {}</style> Elm',
            {"raw_address": "1Elm"},
        ),
        (
            "<div class=addr><h1>1 Elm<script src=/a/>x=1</script>",
            {"raw_address": "1 Elm"},
        ),
        ("<div class=addr><h1>Cut of<b cla", {"raw_address": "Cut of"}),
        (
            "<div><span class=section-title>included</span><li>A<li>B</div><li>C",
            {"items": ["AB", "B"]},
        ),
    ],
)
def test_parses_known_listing_pages(html, found):
    assert parse_listing_page(html) == EMPTY_FIELDS | found


def test_listing_parser_matches_element_tree_reference():
    rng = random.Random(5)
    for html in (awkward_tables.random_listing_page(rng) for _ in range(5000)):
        assert parse_listing_page(html) == pages.extract_page_fields(html), html


def test_link_extraction_matches_element_tree_reference(spark):
    rng = random.Random(5)
    full_pages = [
        awkward_tables.random_search_page(rng, rng.sample(awkward_tables.URLS, 4))
        for _ in range(1000)
    ]
    html_pages = full_pages + [html[: rng.randrange(len(html))] for html in full_pages]
    actual = evaluate(spark, extract_listing_links(col("html")), html=html_pages)
    assert [sorted(links) for links in actual] == [
        sorted(pages.links(html)) for html in html_pages
    ]


def test_trailing_slash_in_unquoted_attribute_does_not_close_script_tag(spark):
    html_pages = [
        f'<script src={value}><a href="{url(1)}"></script>'
        for value in ("/a/", "/a /", '"a"/')
    ]
    assert evaluate(spark, extract_listing_links(col("html")), html=html_pages) == [
        [],
        [url(1)],
        [url(1)],
    ]


def test_decodes_html_entities_in_links(spark):
    expected = {
        "a&amp;b&amp;amp;": "a&b&amp;",
        "&#45;&#x2d;&#X00002D&#45": "----",
        "&eacute;&sol;&#x1F3E0;": "é/\U0001f3e0",
        "&#150;&#x80;&#129;&#160;": "–€\x81\xa0",
        "?x=1&copy=2&region=3&nosuch;&": "?x=1&copy=2&region=3&nosuch;&",
        f"&#0;&#xD800;&#{'9' * 30};&#x{'F' * 30};": "�" * 4,
    }
    assert evaluate(spark, decode_entities(col("value")), value=expected) == list(
        expected.values()
    )


def test_large_malformed_pages_are_fully_parsed(spark):
    filler = (
        "<td><span><div>" * 30_000
        + f"<p {'a=b ' * 50_000}><a {'c ' * 50_000}>&#{'1' * 5000};"
        + "</td>" * 30_000
    )
    html = (filler + PAGE + f'<a href="{url(1)}">').encode() + b"\xff"
    html_col = col("html").cast("string")
    assert (
        evaluate(spark, extract_listing_fields(html_col), html=[html])[0].asDict()
        == EXPECTED_FIELDS
    )
    assert evaluate(spark, extract_listing_links(html_col), html=[html]) == [[url(1)]]
