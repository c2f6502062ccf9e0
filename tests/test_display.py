"""Example-based tests for the display formats used by the site and the sheets."""

from decimal import Decimal
from itertools import product

from pyspark.sql.functions import col, struct

from leasetrail.functions import display
from leasetrail.functions.web import form_encode
from leasetrail.plans.trips import access_score
from tests.support import evaluate


def evaluate_by_text(spark, expression, texts) -> dict:
    return dict(zip(texts, evaluate(spark, expression, text=texts)))


def test_rent_parses_first_amount(spark):
    expected = {
        "$2,150/mo": 2150,
        "$1,750 - $2,500": 1750,
        "1,2,3.456": Decimal("123.45"),
        ".5": 5,
        "9999999999.99": Decimal("9999999999.99"),
        "10000000000": None,
        "٣": None,
        "Call for price": None,
    }
    assert evaluate_by_text(spark, display.rent(col("text")), expected) == expected


def test_parse_sqft_range_returns_bounds(spark):
    expected = {
        "1,050": (1050, 1050),
        "700 - 799": (700, 799),
        "900+": (900, None),
        "< 700": (None, 700),
        "800-700": (None, None),
        "700 sq ft": (None, None),
    }
    assert (
        evaluate_by_text(
            spark, struct(*display.parse_sqft_range(col("text"))), expected
        )
        == expected
    )


def test_durations_parse_as_hours_and_minutes_not_decimals(spark):
    expected = {"1.05": 65, "0.40": 40, "0.4": None, "0.60": None, "No Route": None}
    assert (
        evaluate_by_text(spark, display.parse_duration_minutes(col("text")), expected)
        == expected
    )


def test_form_encoding(spark):
    expected = {
        "$skip": "%24skip",
        "a b~*_.-": "a+b~%2A_.-",
        ">=é": "%3E%3D%C3%A9",
        "%7E": "%257E",
    }
    assert evaluate_by_text(spark, form_encode(col("text")), expected) == expected


def test_access_score_decreases_with_duration_transfers_and_wait_time(spark):
    inputs_best_to_worst = [[0, 1, 2700, 2701, 10**6], [0, 1, 9], [0, 5, 10**7, None]]
    cases = list(product(*inputs_best_to_worst))
    columns = dict(zip("abc", zip(*cases)))
    scores = dict(
        zip(cases, evaluate(spark, access_score(*map(col, columns)), **columns))
    )
    assert all(0 < score < 100 for score in scores.values())
    for case, (position, values) in product(cases, enumerate(inputs_best_to_worst)):
        for worse_value in values[values.index(case[position]) + 1 :]:
            assert (
                scores[(*case[:position], worse_value, *case[position + 1 :])]
                < scores[case]
            )
