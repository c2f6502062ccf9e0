"""Tests for parsing trip planner and geocoder responses. All responses are synthetic."""

import json
import random

from leasetrail.operators import geocoding, planner
from tests.brute_force import runs
from tests.support import make_df, read_tables, collect_dicts

WALK = {"mode": "WALK"}


def make_bus_leg(route_name: str, start_seconds: int) -> dict:
    return {
        "mode": "BUS",
        "startTime": start_seconds * 1000,
        "route": {"shortName": route_name},
    }


def make_plan_response(*trips: tuple) -> str:
    return json.dumps(
        {
            "data": {
                "plan": {
                    "itineraries": [
                        {"duration": duration, "legs": legs}
                        for duration, *legs in trips
                    ]
                }
            }
        }
    )


def test_selects_best_trips(spark):
    subway = {
        "mode": "SUBWAY",
        "startTime": 1,
        "route": {"shortName": "", "longName": "Line 1"},
    }
    trip_with_transfers = (1860, make_bus_leg("501", 720), subway, {"mode": "TRAM"})
    expected = {
        make_plan_response(
            (2400, WALK, make_bus_leg("501", 0)),
            trip_with_transfers,
            (2400, make_bus_leg("501", 1440)),
            (2700, WALK),
        ): [
            *("0.40", "0", "501", "~12m"),
            *("0.31", "2", "[501, Line 1, TRAM]", "[~12m, Single Trip, Single Trip]"),
        ],
        make_plan_response((600, WALK), (900, make_bus_leg("7", 0))): [
            "0.10",
            "0",
            "Walk Only",
            "N/A",
        ]
        * 2,
        make_plan_response(
            (3665, make_bus_leg("9", 0)), (3700, make_bus_leg("9", 150))
        ): ["1.01", "0", "9", "~2m"]
        * 2,
        make_plan_response(
            (3665, make_bus_leg("9", 0)), (3700, make_bus_leg("9", 210))
        ): ["1.01", "0", "9", "~4m"]
        * 2,
        make_plan_response(
            (3599, make_bus_leg("9", 0)), (3600, make_bus_leg("9", 0))
        ): ["0.59", "0", "9", "Single Trip"]
        * 2,
        make_plan_response(
            (60, make_bus_leg("b", 0)),
            (60, make_bus_leg("a", 0)),
            (61, make_bus_leg("b", 20)),
        ): ["0.01", "0", "b", "~0m"]
        * 2,
        make_plan_response(): ["No Route", "N/A", "N/A", "N/A"] * 2,
        "bad": ["N/A"] * 8,
    }
    best_trips_df = planner.select_best_trips(
        planner.parse_answers(make_df(spark, body=expected)), ["body"]
    )
    assert {body: fields for body, _, *fields in best_trips_df.collect()} == expected


def test_planner_responses_get_first_matching_reason(spark):
    expected = {
        None: "unparseable",
        "[]": "unparseable",
        "{} {}": "unparseable",
        "{},0": "unparseable",
        "{'data': 1}": "unparseable",
        '{"errors": null, "data": null}': "errors_key",
        '{"data": null}': "bad_data",
        ' {"Errors": 1, "message": "errors"}\n': "no_itineraries",
        '{"data": {"errors": [], "plan": {"itineraries": {}}}}': "no_itineraries",
        make_plan_response((60, {}), ("60",)): "bad_itinerary",
        make_plan_response((60.0,)): "bad_itinerary",
        make_plan_response((True,)): "bad_itinerary",
        make_plan_response(
            (0.001,), (1e-50,), (10**50,), ([1, "a", {"b": 0.5}],)
        ): "bad_itinerary",
        '{"data": {"plan": {"itineraries": [{"duration": 1, "legs": null}]}}}': "bad_itinerary",
        make_plan_response((60, WALK), (60, {"mode": 3})): "bad_leg",
        make_plan_response((60, None)): "bad_leg",
        make_plan_response((60, {"mode": "BUS", "startTime": None})): "bad_leg",
        make_plan_response(
            (
                60,
                {"mode": "WALK", "startTime": None},
                {"mode": "BUS", "route": "7", "endTime": "x"},
            )
        ): "ok",
        '{"data": {"plan": {"itineraries": [{"duration": 1}]}}}': "ok",
    }
    assert (
        dict(
            planner.parse_answers(make_df(spark, body=expected))
            .select("body", "reason")
            .collect()
        )
        == expected
    )


def test_parses_geocoder_responses(spark):
    cases = [
        (
            200,
            '[{"lat": "43.5", "lon": -79}, {"lat": 0, "lon": 0}]',
            ("hit", 43.5, -79.0),
        ),
        (200, '[{"lat": " +4.35e1 ", "lon": "500."}]', ("hit", 43.5, 500.0)),
        (200, '[{"lat": 0.0000001, "lon": -1E-3}]', ("hit", 1e-7, -0.001)),
        (200, " [ ] ", ("no_result", None, None)),
        (200, '[{"lat": "43.5"}, {"lat": 1, "lon": 1}]', ("malformed", None, None)),
        (200, '[{"lat": "Infinity", "lon": 1}]', ("malformed", None, None)),
        (200, '[{"lat": "43,5", "lon": 1}]', ("malformed", None, None)),
        (200, '{"lat": 1, "lon": 1}', ("malformed", None, None)),
        (200, "[]]", ("malformed", None, None)),
        (201, '[{"lat": 1, "lon": 1}]', ("http_error", None, None)),
        (None, None, ("http_error", None, None)),
    ]
    statuses, bodies, expected = zip(*cases)
    parsed_df = geocoding.parse_responses(
        make_df(spark, http_status=statuses, body=bodies)
    )
    assert parsed_df.select("outcome", "lat", "lon").collect() == list(expected)


def test_accepts_duplicate_json_keys_regardless_of_session_config(spark, configured):
    strict_conf = {"spark.sql.variant.allowDuplicateKeys": "false"}
    with configured(strict_conf):
        lookups_df = make_df(
            spark, http_status=[200], body=['[{"lat":"1","lon":"2"},{"a":1,"a":2}]']
        )
        assert geocoding.parse_responses(lookups_df).select(
            "outcome", "lat", "lon"
        ).collect() == [("hit", 1, 2)]
    with configured(strict_conf):
        plans_df = make_df(
            spark,
            body=['{"a":1,"a":2,"data":{"plan":{"itineraries":[{"duration":60}]}}}'],
        )
        assert planner.parse_answers(plans_df).first().transit_status == "OK"


def damaged(bodies: list[str | None], count: int) -> list[str]:
    """Sample response bodies and fuzz each with one random insertion, replacement or deletion."""
    rng, fuzzed_bodies = random.Random(7), []
    for body in rng.choices(sorted(set(filter(None, bodies))), k=count):
        pos = rng.randrange(len(body) + 1)
        fuzzed_bodies.append(
            body[:pos]
            + rng.choice([*' ",:{}[]0-+.e\\\t', "", "null"])
            + body[pos + rng.randrange(2) :]
        )
    return fuzzed_bodies


def test_fuzzed_planner_responses_match_strict_json_parser(spark, folders):
    bodies = damaged(
        [row["body"] for row in read_tables(folders["awkward"])["plan_responses"]], 4000
    )
    best_trips_df = planner.select_best_trips(
        planner.parse_answers(make_df(spark, body=bodies)), []
    )
    assert collect_dicts(best_trips_df) == [
        runs.parse_transit_fields(body) for body in bodies
    ]


def test_fuzzed_geocoder_responses_match_strict_json_parser(spark, folders):
    bodies = damaged(
        [row["body"] for row in read_tables(folders["awkward"])["geocode_responses"]],
        4000,
    )
    parsed_df = geocoding.parse_responses(
        make_df(spark, body=bodies, http_status=[200] * len(bodies))
    )
    expected = [
        runs.hit({"body": body, "http_status": 200}) or (None, None) for body in bodies
    ]
    assert parsed_df.select("lat", "lon").collect() == expected
