"""Generate small input tables covering edge cases: nulls, ties, duplicates, hot keys and malformed documents.

All addresses, pages and API responses are synthetic, and many are deliberately corrupted.
"""

import json
import math
import random
from datetime import datetime, timedelta
from decimal import Decimal

from leasetrail.operators.history import TRACKED_FIELDS
from leasetrail.schemas import TRANSIT_CELLS
from leasetrail.settings import SITE_URL
from tests.support import url

# 02:30 on 9 March 2025 does not exist in the tests' session time zone (DST gap).
LOGGED_DAYS = (
    -90,
    -83,
    -70,
    -69.5,
    -60,
    -41,
    -30,
    -29,
    -22,
    -15,
    -14,
    -8,
    -7,
    -1,
    0,
    1,
)
LOGGED_RUNS = [
    datetime(2025, 3, 9, 2, 30) + timedelta(days=days) for days in LOGGED_DAYS
]
CAPTURED_RUNS = [
    datetime(2025, 3, 12, 6, 0, 0, 250_000 * (d % 2)) + timedelta(days=d)
    for d in range(6)
]

URLS = [url(number) for number in range(36)] + [
    url("é"),
    url("\U0001f3e0"),
    url("Ａ"),
    url("1/"),
    url("1?a=1&b=2"),
]
STATUSES = [200] * 8 + [204, 299, 199, 300, 404, 429, 500, None]
ADDRESSES = [
    *["1 Tower St"] * 6,
    *[
        "1 TOWER ST #4",
        "1 Tower Street Unit 4",
        "1 Tower\tSt (rear) UPPER upper",
        "1 Towr St",
        "12 St Clair Ave W",
    ],
    *[
        "Unit 5, 7 Élm Rd , , Toronto",
        "7 Élm Rd. 2nd  Floor",
        "9 Stéphane Dr Apt.3F bsmt",
    ],
    *["Élm Rd", "N/A", "", "  ", None],
    *[
        "٣ Elm Ct ٢F",
        '3 "Oak" Ln\\',
        "main 2nd floor floor 8 Gdns Upper",
        "5 Pine Cres (open",
        "#7 - 5 Pine Cres",
    ],
]
CLEAN_ADDRESSES = [
    *["1 Tower Street"] * 4,
    *["1 TOWER Street", "1 Towr Street", "1 Tower Stret.", "11 Tower Street"],
    *["Tower Street", "12 Street Clair Avenue W"],
    *[
        ", 7 Élm Road, Toronto",
        "7 Élm Road.",
        "7 Élm Road",
        "élm road",
        "- 5 Pine Crescent",
        "5",
        "5 ",
        "N/A",
        "",
        ",",
    ],
]
PRICES = ["$2,000", "$2000/mo", "$1,900", "$1,899.99", "1,750 - 2,500", "$2,500.005"]
PRICES += ["$0", "Call", "", None, "9" * 11, ",5,"]
SIZES = [
    "700-799",
    "1,050",
    "900+",
    "< 700",
    "N/A",
    "0",
    "800-700",
    "1234567",
    "7 00",
    "700\n",
    "-5",
    "<5+",
    "",
    None,
]
INCLUDED = [
    "Heat, Water",
    "heat,HEAT , Gym",
    "None listed",
    "none listed, Gym",
    " ,\tHeat,",
    "",
    None,
]
NEIGHBOURHOODS = ["Hub"] * 12 + ["hub", "Hub ", "Près", "", None]
DURATION_CELLS = [
    "0.40",
    "0.40",
    "1.05",
    "999999.59",
    "0.4",
    "0.60",
    "1.05\n",
    "N/A",
    "No Route",
    "Geocode Fail",
    None,
]
TEXT_CELLS = ["0", "2", "007", "1234567890", "N/A", "[1, 2]", ' say "hi" ']
TEXT_CELLS += ["a\r\nb\rc\nd", "\\", '\\"', "#x", "\0", "", None, "x\ry", '""']


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return {
        "crawl_runs": [
            {"run_ts": run_ts, "finished_ts": None if index in (5, 15) else run_ts}
            for index, run_ts in enumerate(LOGGED_RUNS)
            if index != 8
        ],
        "destinations": [
            {"dest_code": "main", "lat": 43.65, "lon": -79.38},
            {"dest_code": "campus", "lat": 43.7, "lon": -79.5},
        ],
        "saved_searches": [
            {"search_id": search_id, "params": _random_params(rng)}
            for search_id in range(60)
        ],
        "search_pages": _with_ids_and_duplicates(
            rng, "capture_id", _random_search_pages(rng)
        ),
        "detail_pages": _with_ids_and_duplicates(
            rng, "fetch_id", [_random_detail_capture(rng) for _ in range(260)]
        ),
        "geocode_responses": _with_ids_and_duplicates(
            rng, "lookup_id", [_random_geocode_lookup(rng) for _ in range(45)]
        ),
        "plan_responses": _with_ids_and_duplicates(
            rng, "plan_id", [_random_plan_capture(rng) for _ in range(300)]
        ),
        "trip_legs": _with_duplicates(rng, _random_trip_legs(rng)),
        "sightings": _with_ids_and_duplicates(
            rng, "sighting_id", _random_sightings(rng)
        ),
        "listing_attrs": [
            _random_attributes(rng, listing_url)
            for listing_url in [*URLS[3:], *(url(f"X{n}") for n in range(260))]
        ],
        "live_listings": [_random_sheet_row(rng, row_no) for row_no in range(30)],
        "lost_listings": [_random_sheet_row(rng, row_no) for row_no in range(60)],
    }


def random_listing_page(rng: random.Random) -> str:
    """Generate listing HTML with fields in random order, decoy elements, unbalanced tags and occasional truncation."""
    fragments = [
        f'<div class="addr"><h1>{rng.choice(ADDRESSES) or ""}</h1></div>',
        "<P CLASS='x  addr'><b><H1> 12 King<br>St <!-- x --> &amp; Co&nbsp;",
        '<h1 class="addr">Decoy</h1><div class="addr-note" title="addr"><h1>Decoy</h1></div>',
        '<div class=price><h1>$1</h1><h1><i><span title="a>b">&#36;2,150</span></i>/mo</h1></div>',
        '<div class="price"><span>Decoy</span><h1><span/><span>late</span>',
        "<table><tr><td>Beds<td><small>700-799</small> SqFt</td></table>",
        "<td>Sq<b>Ft</b><table><td><small>< 700</small></td></table></td>",
        "<td>Sq <b>Ft</b><small>no</small></td><td title=SqFt><small>no</small></td>",
        "<td>SqFt on request</td>",
        '<section><span class="a section-title"> in<b>cluded </b></span><ul><li>Heat<li> <li>A, B</ul></section>',
        '<span class="section-title">INCLUDED</span><ol><li>Gym<ul><li>Pool</li></ul></li><li>Gym</li></ol>',
        '<div><span class="section-title">Not included</span><li>Hydro</li></div>',
        '<script>"<div class=addr><h1>No</h1></div>"</script><!-- <td><small>1</small>SqFt</td> -->',
        *[
            "</div>",
            "</section>",
            "</li>",
            "<div>",
            "<p>",
            "</p>",
            "<img src=a/>",
            "<a href=x/>",
            " text\x1f",
        ],
    ]
    html = "".join(rng.choices(fragments, k=rng.randrange(12)))
    return html if rng.random() < 0.8 else html[: rng.randrange(len(html) + 1)]


def random_search_page(rng: random.Random, urls: list[str]) -> str:
    """Generate search HTML linking to `urls` with varied syntax and escaping, plus decoys the parser must ignore."""
    link_templates = [
        '<a href="{}">',
        "<A class=x\nHREF = '{}'>",
        '<a title="a > b" data-href="/listings/RNT-no" href="{}" href="/listings/RNT-no">',
        "<a title=' href=/listings/RNT-no ' hidden href={} >",
        '<a/href="{}"/>',
    ]
    decoys = [
        '<!-- <a href="/listings/RNT-no"> -->',
        "<SCRIPT type=x>'<a href=/listings/RNT-no>'</script >",
        '<area href="/listings/RNT-no"><abbr href="/listings/RNT-no">',
        "<p title='<a href=/listings/RNT-no>'>",
        '<a href="/listings/rnt-no"><a name=top><a href><a href="">',
        "< a href=/listings/RNT-no> it's 1 < 2",
    ]
    links = []
    for href in urls:
        href = rng.choice([href, href.removeprefix(SITE_URL)]).replace(
            "&", rng.choice(["&", "&amp;"])
        )
        href = href.replace("-", rng.choice(["-", "&#45;", "&#x2D;"])).replace(
            "/", rng.choice(["/", "/", "&sol;"])
        )
        links.append(rng.choice(link_templates).format(href) + "Home</a>")
    body = links + rng.sample(decoys, 3)
    rng.shuffle(body)
    return "".join(body) + rng.choice(
        ["", "", '<a href="/listings/RNT-cut', '<!-- <a href="/listings/RNT-no">']
    )


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    rows = (
        rows
        + rng.choices(rows, k=len(rows) // 8)
        + [rng.choice(rows)] * (len(rows) // 3)
    )
    rng.shuffle(rows)
    return rows


def _with_ids_and_duplicates(
    rng: random.Random, id_col: str, rows: list[dict]
) -> list[dict]:
    row_ids = rng.sample(range(-5, 2 * len(rows)), len(rows))
    return _with_duplicates(
        rng, [{**row, id_col: row_id} for row, row_id in zip(rows, row_ids)]
    )


def _random_capture(rng: random.Random, **fields) -> dict:
    run_ts = fields.get("run_ts") or rng.choice(CAPTURED_RUNS)
    delay = timedelta(
        seconds=rng.choice([0, 599.75, 600, 1800.5, 3600, 3600.25, 4200, 80_000])
    )
    return {
        "run_ts": run_ts,
        "fetched_ts": run_ts + delay,
        "http_status": rng.choice(STATUSES),
        **fields,
    }


def _random_search_pages(rng: random.Random) -> list[dict]:
    rows = []
    for run_ts in CAPTURED_RUNS:
        is_incomplete = run_ts in (CAPTURED_RUNS[0], CAPTURED_RUNS[3])
        for search_id in range(6):
            pages = [
                rng.sample(URLS, rng.randint(1, 6)) for _ in range(rng.randrange(4))
            ]
            pages += [page[::-1] for page in pages if rng.random() < 0.3] + [[]]
            pages_by_offset = {100 * index: page for index, page in enumerate(pages)}
            pages_by_offset |= {
                offset: [url("stale")]
                for offset in rng.sample([-100, 50, 100 * len(pages), 1950], 2)
            }
            for offset, page in pages_by_offset.items():
                page_key = {
                    "run_ts": run_ts,
                    "search_id": search_id,
                    "page_skip": offset,
                }
                html = (
                    None
                    if not page and rng.random() < 0.3
                    else random_search_page(rng, page)
                )
                if rng.random() < 0.4:
                    failure = {
                        "http_status": rng.choice([500, None]),
                        "html": random_search_page(rng, [url("error")]),
                    }
                    rows.append(_random_capture(rng, **page_key, **failure))
                if not is_incomplete or rng.random() < 0.6:
                    rows.append(
                        _random_capture(rng, **page_key, http_status=200, html=html)
                    )
                if page and rng.random() < 0.2:
                    rows.append(
                        _random_capture(
                            rng,
                            **page_key,
                            http_status=206,
                            html=random_search_page(rng, rng.sample(URLS, 2)),
                        )
                    )
    return rows


def _random_detail_capture(rng: random.Random) -> dict:
    listing_url = rng.choice(URLS)
    html = random_listing_page(rng) if rng.random() < 0.95 else None
    return _random_capture(
        rng,
        url=rng.choice([listing_url, listing_url.removeprefix(SITE_URL)]),
        html=html,
    )


def _random_geocode_lookup(rng: random.Random) -> dict:
    def random_coordinate():
        edge_cases = [0, " +4.3e1 ", ".5", "NaN", "1e999", "4d", "", None, True, [1]]
        return rng.choice(
            [rng.uniform(-100, 100), f"{rng.uniform(43, 44):.5f}"] * 4 + edge_cases
        )

    location = {"lat": random_coordinate(), "lon": random_coordinate()}
    body = json.dumps([location, {"lat": 1, "lon": 1}])
    edge_case_bodies = [
        " [ ] ",
        body[:-1],
        body + " x",
        json.dumps(location),
        '[{"LAT": 1, "lon": 1}]',
        "[null]",
        "null",
        "",
        None,
    ]
    return _random_capture(
        rng,
        address=rng.choice(CLEAN_ADDRESSES),
        body=body if rng.random() < 0.75 else rng.choice(edge_case_bodies),
    )


def _random_plan_capture(rng: random.Random) -> dict:
    def maybe_corrupt(record: dict, probability: float) -> dict:
        key = rng.choice(list(record))
        if rng.random() < probability:
            return {name: value for name, value in record.items() if name != key}
        return (
            {**record, key: rng.choice([None, "60", 60.5, {}])}
            if rng.random() < probability
            else record
        )

    def build_leg() -> dict:
        fields = _random_leg(rng)
        route = {"shortName": fields["short_name"], "longName": fields["long_name"]}
        times = {"startTime": fields["start_ms"] or 0, "endTime": fields["end_ms"]}
        return maybe_corrupt(
            {
                "mode": fields["leg_mode"],
                **times,
                "route": rng.choice([route, route, None]),
            },
            0.03,
        )

    def build_itinerary() -> dict:
        duration = rng.choice([-61, 600, 600, 3599, 3665])
        return maybe_corrupt(
            {
                "duration": duration,
                "legs": [build_leg() for _ in range(rng.randrange(5))],
            },
            0.03,
        )

    response = {
        "data": {
            "plan": {
                "itineraries": [build_itinerary() for _ in range(rng.randrange(6))]
            }
        }
    }
    body = json.dumps(response, indent=rng.choice([None, 1]))
    edge_case_bodies = [
        body[:-1],
        body + "}",
        json.dumps({**response, "errors": None}),
        json.dumps({**response, "Errors": 1}),
        None,
    ]
    edge_case_bodies += ['{"data": null}', '{"data": []}', '{"data": {"plan": 5}}']
    edge_case_bodies += ['{"data": {"plan": {"itineraries": [null]}}}', "{}", "[]"]
    body = body if rng.random() < 0.8 else rng.choice(edge_case_bodies)
    return _random_capture(
        rng,
        url=rng.choice(URLS),
        dest_code=rng.choice(["main"] * 4 + ["campus", "Main"]),
        body=body,
    )


def _random_leg(rng: random.Random) -> dict:
    start_ms = rng.choice([None, -1, 999, 30_000, 90_999, 150_000, 210_000, 720_500])
    return {
        "leg_mode": rng.choice(
            ["WALK", "WALK", "BICYCLE", "CAR", "walk", *["BUS"] * 12, "TRAM"]
        ),
        "start_ms": start_ms,
        "end_ms": rng.choice(
            [None, -2000, *[(start_ms or 0) + rng.randrange(100_000)] * 8]
        ),
        "short_name": rng.choice(
            ["7", "7", "7", "7 ", 'É"x', "", None, str(rng.randrange(200))]
        ),
        "long_name": rng.choice(["Line, One", "", None]),
    }


def _random_trip_legs(rng: random.Random) -> list[dict]:
    plan_keys = {
        (
            rng.choice(URLS),
            rng.choice(["main", "main", "campus"]),
            rng.choice(LOGGED_RUNS),
        )
        for _ in range(130)
    }
    rows = []
    for listing_url, dest_code, run_ts in sorted(plan_keys):
        for itin_pos in rng.sample(range(20), rng.choice([1, 2, 3, 13])):
            base_duration = rng.choice([0, 899, 900, 1800, 3665]) + 60 * rng.randrange(
                3
            )
            itinerary_key = {
                "url": listing_url,
                "dest_code": dest_code,
                "run_ts": run_ts,
                "itin_pos": itin_pos,
            }
            for leg_pos in rng.sample(range(90), rng.randint(1, 4)):
                duration_sec = base_duration + rng.choice([0, 0, 5])
                rows.append(
                    {
                        **itinerary_key,
                        "leg_pos": leg_pos,
                        "duration_sec": duration_sec,
                        **_random_leg(rng),
                    }
                )
    for index, route_names in enumerate(
        [["S2", "a", "b", "c", "d", "7"], ["S1", "a"], ["lone", "apart"]]
    ):
        itinerary_key = {
            "url": url(f"X{index}"),
            "dest_code": "main",
            "run_ts": LOGGED_RUNS[0],
            "itin_pos": 0,
        }
        for leg_pos, name in enumerate(route_names):
            route = {
                "short_name": name,
                "leg_mode": "SUBWAY" if name[0] == "S" else "BUS",
            }
            rows.append(
                {
                    **itinerary_key,
                    "leg_pos": leg_pos,
                    "duration_sec": -30,
                    **_random_leg(rng),
                    **route,
                }
            )
    return rows


def _random_sightings(rng: random.Random) -> list[dict]:
    values_by_field = dict(
        zip(TRACKED_FIELDS, (ADDRESSES, NEIGHBOURHOODS, PRICES, SIZES, INCLUDED))
    )
    rows = []
    for listing_url in [*URLS, None]:
        fields = {name: rng.choice(values) for name, values in values_by_field.items()}
        for run_ts in LOGGED_RUNS[rng.randrange(10) :]:
            for _ in range(
                0 if run_ts == LOGGED_RUNS[11] else rng.choice([0, 1, 1, 1, 2])
            ):
                fields |= {
                    name: rng.choice(values)
                    for name, values in values_by_field.items()
                    if rng.random() < 0.2
                }
                logged_ts = run_ts + timedelta(
                    hours=rng.choice([0, 23.5, 24, 24.001, 200])
                )
                rows.append(
                    {
                        "run_ts": run_ts,
                        "url": listing_url,
                        "logged_ts": logged_ts,
                        **fields,
                    }
                )
    return rows


def _random_attributes(rng: random.Random, listing_url: str) -> dict:
    jitter = rng.choice([0, 0, 1e-6, 1e-4, 4e-3, 4e-3])
    lat, lon = (centre + rng.uniform(-jitter, jitter) for centre in (43.66, -79.39))
    if rng.random() < 0.25:
        lat, lon = rng.choice(
            [(0.0, 0.0), (None, lon), (lat, None), (math.nan, lon), (math.inf, lon)]
            + [(91.0, 0.0), (0.0, 5.0), (-0.0, 5.0)]
            + [
                (10.0, 179.9999),
                (10.0, -180.0),
                (89.9999, rng.uniform(-180, 180)),
                (90.0, 0.0),
            ]
        )
    random_price = f"{rng.uniform(1500, 2600):.2f}"
    price = rng.choice(
        [
            None,
            "0",
            "1",
            "1750",
            "2000",
            "2000",
            "2500",
            "2500.01",
            "25000",
            random_price,
        ]
    )
    return {
        "url": listing_url,
        "raw_address": rng.choice(
            [*ADDRESSES, *(f"{rng.randrange(60)} Long Rd" for _ in range(20))]
        ),
        "neighbourhood": rng.choice(NEIGHBOURHOODS),
        "area": rng.choice(["Toronto"] * 5 + ["toronto", None]),
        "lat": lat,
        "lon": lon,
        "listing_class": rng.choice(["FREE", "CONDO", "CONDO", "CONDO ", None]),
        "availability": rng.choice(["A"] * 6 + ["U", None]),
        "sale_or_rent": rng.choice(["RENT"] * 12 + ["SALE", "rent", None]),
        "laundry": rng.choice(["Ensuite", "Ensuite", "Ensuite", "Coin", None]),
        "price": price and Decimal(price),
        "bedrooms": rng.choice([2, 2, 2, 3, 0, -1, None]),
        "bathrooms": rng.choice([2, 2, 2, 1, None]),
    }


def _random_sheet_row(rng: random.Random, row_no: int) -> dict:
    timestamps = [
        *LOGGED_RUNS[::2],
        LOGGED_RUNS[2] + timedelta(microseconds=999_999),
        None,
    ]
    return {
        "row_no": row_no,
        "url": rng.choice([*URLS, None, None]),
        "raw_address": rng.choice(ADDRESSES),
        "address": rng.choice([*CLEAN_ADDRESSES, *["1 tower street"] * 12, None]),
        "unit_details": rng.choice(["", "", None, "Upper", "UPPER"]),
        "price": rng.choice(PRICES + PRICES[:5] * 2),
        "sqft": rng.choice(SIZES),
        "included": rng.choice(INCLUDED),
        "included_count": rng.choice([0, 2, None]),
        "first_seen": rng.choice(timestamps),
        **{
            name: rng.choice(DURATION_CELLS if "duration" in name else TEXT_CELLS)
            for name in TRANSIT_CELLS
        },
        "lost_date": rng.choice(timestamps),
        "status": rng.choice(["Gone", None]),
    }


def _random_params(rng: random.Random) -> list[dict | None]:
    values_by_param = {
        "area": ["Toronto", "toronto"],
        "class": ["FREE", "CONDO", "CONDO"],
        "availability": ["A", "U"],
        "saleOrRent": ["RENT"],
        "laundryAccess": ["Ensuite", ""],
        "bedrooms": ["2", "3", "02", "-1"],
        "bathrooms": ["2", "2.0"],
        "latitude": [
            ">=43.66",
            "<=43.66",
            "<=43.662",
            ">=0",
            "<=-0",
            ">=1000",
            "43",
            ">= 43",
            "<=90",
        ],
        "longitude": [">=-79.391", "<=-79.39", ">=-180", "<=5", ">=1e1"],
        "price": [">=1750", "<=2500", "<=2500.005", ">=1750\n", ">2000"],
        "$skip": ["0", "700"],
        "$loc": ["a b~*é&=+%7E\U0001f3e0"],
        None: ["x"],
    }
    names = rng.choices([*values_by_param, "latitude", "longitude"], k=rng.randrange(6))
    entries = [
        {
            "param": name,
            "vals": rng.choices([*values_by_param[name], None], k=rng.randrange(4)),
        }
        for name in names
    ]
    null_entries = [
        None,
        {"param": "price", "vals": None},
        {"param": "$skip", "vals": None},
    ]
    return entries + rng.choices(null_entries, k=rng.randrange(2))
