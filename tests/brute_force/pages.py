"""Reference implementations of address cleaning and page parsing, built on the standard library's HTML parser."""

import re
from collections.abc import Iterator
from functools import cache
from html.parser import HTMLParser
from itertools import count

from leasetrail.functions.address import STANDARD_RULES, STREET_TYPES
from tests.brute_force import group_by, newest, select_fields

# Unicode whitespace: Python's \s excluding the four control characters U+001C to U+001F.
SPACE = r"[^\S\x1c-\x1f]+"


class Node:
    def __init__(self, tag: str, attributes: dict, parent: "Node | None"):
        self.tag = tag
        self.attributes = attributes
        self.children = []
        self.ancestors = [parent, *parent.ancestors] if parent else []
        self.classes = (attributes.get("class") or "").split()

    def below(self, tag: str) -> Iterator["Node"]:
        for child in self.children:
            if isinstance(child, Node):
                yield from [child] * (child.tag == tag)
                yield from child.below(tag)

    def strings(self) -> list[str]:
        if self.tag in ("script", "style"):
            return []
        return [
            text
            for child in self.children
            for text in ([child] if isinstance(child, str) else child.strings())
        ]

    def text(self) -> str:
        return "".join(
            re.sub(rf"\A{SPACE}|{SPACE}\Z", "", text) for text in self.strings()
        )


class TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.root = self.current = Node("", {}, None)

    def handle_starttag(self, tag, attrs):
        node = Node(tag, dict(reversed(attrs)), self.current)
        self.current.children.append(node)
        if tag not in ("area", "br", "hr", "img", "input", "link", "meta"):
            self.current = node

    def handle_endtag(self, tag):
        matching_nodes = [
            node for node in (self.current, *self.current.ancestors) if node.tag == tag
        ]
        self.current = (
            matching_nodes[0].ancestors[0] if matching_nodes else self.current
        )
        self.current.children.append("")

    def handle_comment(self, data):
        self.current.children.append("")

    def handle_data(self, data):
        siblings = self.current.children
        siblings.append(
            (siblings.pop() if siblings and isinstance(siblings[-1], str) else "")
            + data
        )


@cache
def tree(html: str | None) -> Node:
    builder = TreeBuilder()
    builder.feed(html or "")
    # Browsers drop truncated markup at the end of a page, whereas some Python versions would flush it as text.
    if not re.match("</?[a-zA-Z]|<[!?]", builder.rawdata):
        builder.close()
    return builder.root


def is_ok(capture: dict) -> bool:
    return capture["http_status"] in range(200, 300)


def to_absolute_url(url: str) -> str:
    return url if url[:4] == "http" else "https://rentals.example" + url


def normalize_whitespace(text: str) -> str:
    return re.sub(SPACE, " ", text).strip(" ")


@cache
def address_parts(raw: str) -> dict:
    text, notes = normalize_whitespace(raw), {}

    def extract_note(match: re.Match) -> str:
        notes.setdefault(match[0].lower(), match[0])
        return " "

    for rule in STANDARD_RULES.notes:
        text = re.sub(f"(?i){rule.pattern}", extract_note, text)
    expanded = re.sub(
        r"\w+", lambda word: STREET_TYPES.get(word[0].capitalize(), word[0]), text
    )
    address = re.sub(",+", ",", normalize_whitespace(expanded).replace(" ,", ","))
    return {"address": address, "unit_details": ", ".join(notes.values())}


def links(html: str | None) -> set[str]:
    hrefs = (anchor.attributes.get("href") or "" for anchor in tree(html).below("a"))
    return {to_absolute_url(href) for href in hrefs if "/listings/RNT-" in href}


def extract_page_fields(html: str | None) -> dict:
    root = tree(html)

    def find_headings(class_name: str) -> list[Node]:
        return [
            h1
            for h1 in root.below("h1")
            if any(class_name in ancestor.classes for ancestor in h1.ancestors)
        ]

    def get_first_text(nodes) -> str | None:
        return next((node.text() for node in nodes), None)

    sqft_cells = [td for td in root.below("td") if "SqFt" in "".join(td.strings())]
    titles = [
        s
        for s in root.below("span")
        if "section-title" in s.classes and s.text().upper() == "INCLUDED"
    ]
    sections = [
        min(title.ancestors, key=lambda node: node.tag not in ("div", "section"))
        for title in titles[:1]
    ]
    return {
        "raw_address": get_first_text(find_headings("addr")),
        "price": get_first_text(
            span for h1 in find_headings("price") for span in h1.below("span")
        ),
        "sqft": get_first_text(
            small for cell in sqft_cells[:1] for small in cell.below("small")
        ),
        "items": [
            item.text()
            for section in sections
            for item in section.below("li")
            if item.text()
        ],
    }


def parse_listing(html: str | None) -> dict:
    fields = {
        name: "N/A" if value is None else value
        for name, value in extract_page_fields(html).items()
    }
    items = fields.pop("items")
    included = {
        "included": ", ".join(items) or "None listed",
        "included_count": len(items),
    }
    return {**fields, **address_parts(fields["raw_address"]), **included}


def successful_fetches(tables: dict) -> list[dict]:
    return [
        {**fetch, "url": to_absolute_url(fetch["url"])}
        for fetch in tables["detail_pages"]
        if is_ok(fetch)
    ]


def scans(tables: dict) -> list[dict]:
    """Return one record per run and search, reading pages in order up to the first empty, failed or missing one."""
    records = []
    for captures in group_by(
        tables["search_pages"], lambda c: (c["run_ts"], c["search_id"])
    ).values():
        pages = newest(filter(is_ok, captures), "capture_id", lambda c: c["page_skip"])
        captured_skips = {capture["page_skip"] for capture in captures}
        stop_skip = next(
            skip
            for skip in count(0, 100)
            if skip not in pages or not links(pages[skip]["html"])
        )
        records.append(
            {
                **select_fields(captures[0], "run_ts", "search_id"),
                "stop_skip": stop_skip,
                "outcome": (
                    "complete"
                    if stop_skip in pages
                    else "failed" if stop_skip in captured_skips else "missing"
                ),
                "ignored_pages": sum(skip > stop_skip for skip in captured_skips),
                "read": [
                    links(pages[skip]["html"]) for skip in range(0, stop_skip, 100)
                ],
            }
        )
    incomplete_runs = {
        scan["run_ts"] for scan in records if scan["outcome"] != "complete"
    }
    return [
        {**scan, "run_complete": scan["run_ts"] not in incomplete_runs}
        for scan in records
    ]


def snapshot_discover(tables: dict) -> list[dict]:
    discovered = {
        (s["run_ts"], url, s["run_complete"])
        for s in scans(tables)
        for page in s["read"]
        for url in page
    }
    return [dict(zip(("run_ts", "url", "run_complete"), row)) for row in discovered]


def discovery_page_stats(tables: dict) -> list[dict]:
    return [
        {
            **select_fields(scan, "run_ts", "search_id"),
            "page_skip": 100 * index,
            "page_listings": len(page),
            "new_unique": len(page.difference(*scan["read"][:index])),
            "total_discovered": len(page.union(*scan["read"][:index])),
        }
        for scan in scans(tables)
        for index, page in enumerate(scan["read"])
    ]


def scan_completeness(tables: dict) -> list[dict]:
    rows = scans(tables)
    for scan in rows:
        pages = scan.pop("read")
        scan |= {
            "url_count": len(set().union(*pages)),
            "repeated_pages": len(pages) - len(set(map(frozenset, pages))),
        }
    return rows


def address_clean(tables: dict) -> list[dict]:
    raw_addresses = {sighting["raw_address"] for sighting in tables["sightings"]} - {
        None
    }
    return [{"raw_address": raw, **address_parts(raw)} for raw in raw_addresses]


def listing_extract(tables: dict) -> list[dict]:
    latest = newest(
        successful_fetches(tables),
        "fetch_id",
        lambda fetch: (fetch["run_ts"], fetch["url"]),
    )
    return [
        {**select_fields(fetch, "run_ts", "url"), **parse_listing(fetch["html"])}
        for fetch in latest.values()
    ]


def stream_listing_upsert(tables: dict) -> list[dict]:
    latest = newest(successful_fetches(tables), "fetch_id", lambda fetch: fetch["url"])
    return [
        {
            **select_fields(fetch, "url", "fetch_id", "run_ts"),
            **parse_listing(fetch["html"]),
        }
        for fetch in latest.values()
    ]


def included_items(tables: dict) -> list[dict]:
    return [
        {"url": url, "item_pos": position, "item": item}
        for url, fetch in newest(
            successful_fetches(tables), "fetch_id", lambda fetch: fetch["url"]
        ).items()
        for position, item in enumerate(extract_page_fields(fetch["html"])["items"])
    ]


def extraction_coverage(tables: dict) -> list[dict]:
    rows, previous_shares = [], {}
    for run_ts, listings in sorted(
        group_by(listing_extract(tables), lambda listing: listing["run_ts"]).items()
    ):
        for name in ("raw_address", "price", "sqft", "included"):
            found = sum(
                (
                    r["included_count"] > 0
                    if name == "included"
                    else r[name] not in ("", "N/A")
                )
                for r in listings
            )
            counts = {
                "record_count": len(listings),
                "found_count": found,
                "found_share": found / len(listings),
            }
            rows.append(
                {
                    "run_ts": run_ts,
                    "field_name": name,
                    **counts,
                    "previous_share": previous_shares.get(name),
                }
            )
            previous_shares[name] = counts["found_share"]
    return rows
