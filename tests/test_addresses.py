import random

import pytest
from pyspark.sql.functions import col

from leasetrail.functions.address import (
    STANDARD_RULES,
    STREET_TYPES,
    STRICT_RULES,
    split_address,
)
from leasetrail.plans.listings import address_clean_strict
from tests.brute_force.pages import address_parts
from tests.support import evaluate, read_tables, collect_dicts

# All addresses in this file are fictional.
SHARED_RULE_CASES = {
    "4 Wild Rose Gdns Upper": ("4 Wild Rose Gardens", "Upper"),
    "123 Main St 2F": ("123 Main Street", "2F"),
    "55 King St Main Floor": ("55 King Street", "Main Floor"),
    "100 Queen St (2nd bedroom)": ("100 Queen Street", "(2nd bedroom)"),
    "7 Elm Rd 2nd Floor (main floor) bedroom 2": (
        "7 Elm Road",
        "(main floor), 2nd Floor, bedroom 2",
    ),
    "7 Elm Crt UPPER upper": ("7 Elm Court", "UPPER"),
    "Lower 7 Elm Ct": ("7 Elm Court", "Lower"),
    "100 Queen St, Unit 5, Toronto": ("100 Queen Street, Toronto", "Unit 5"),
    "9 Oak AVE \n W # PH-7": ("9 Oak Avenue W", "# PH-7"),
    "69 Stéphane Pky Unit12": ("69 Stéphane Parkway", "Unit12"),
    "5 Hwy 7 3rd Fl": ("5 Highway 7", "3rd Fl"),
    "5 Elm Rd 3rd(rear)Fl": ("5 Elm Road", "(rear), 3rd Fl"),
    "1 Ash Gdn main fl": ("1 Ash Garden", "main fl"),
    "1 Ash Terr upper floor": ("1 Ash Terrace", "upper floor"),
    "1 Ash Ter lower floor": ("1 Ash Terrace", "lower floor"),
    "1 Ash Av bsmnt": ("1 Ash Avenue", "bsmnt"),
    "1 Ash Blvd basement": ("1 Ash Boulevard", "basement"),
    "1 Ash Cres 2nd bedroom": ("1 Ash Crescent", "2nd bedroom"),
    "1 Ash Pl Apt. 3": ("1 Ash Place", "Apt. 3"),
    "12 King St Garden Suite": ("12 King Street Garden Suite", ""),
    "12 King St Lower Garden": ("12 King Street Garden", "Lower"),
    "5 Elm Rd UnitB": ("5 Elm Road", "UnitB"),
    "12 KingSt": ("12 KingSt", ""),
    "N/A": ("N/A", ""),
    "  ": ("", ""),
    None: None,
}
STANDARD_VS_STRICT_CASES = {
    "12 St Clair Ave W": [
        ("12 Street Clair Avenue W", ""),
        ("12 St Clair Avenue W", ""),
    ],
    "12 St. George St. Bsmt": [
        ("12 Street. George Street.", "Bsmt"),
        ("12 St. George Street", "Bsmt"),
    ],
    "3 Mount St Louis Rd": [
        ("3 Mount Street Louis Road", ""),
        ("3 Mount St Louis Road", ""),
    ],
    "9 Upper Canada Dr": [("9 Canada Drive", "Upper"), ("9 Upper Canada Drive", "")],
    "9 Lower Elm Crt E Lower": [
        ("9 Elm Court E", "Lower"),
        ("9 Lower Elm Court E", "Lower"),
    ],
    "9 Lower Esplanade": [("9 Esplanade", "Lower"), ("9 Lower Esplanade", "")],
    "1 United Dr Unit 4": [("1 Drive", "United, Unit 4"), ("1 United Drive", "Unit 4")],
    "12A St Clair": [("12A Street Clair", ""), ("12A St Clair", "")],
    "12A Upper Canada": [("12A Canada", "Upper"), ("12A Upper Canada", "")],
    "7 Elm Rd Unit 2nd Fl": [
        ("7 Elm Road Unit", "2nd Fl"),
        ("7 Elm Road", "Unit 2nd Fl"),
    ],
    "6 Unity Rd": [("6 Road", "Unity"), ("6 Unity Road", "")],
    "8 Aptly Rd": [("8 Road", "Aptly"), ("8 Aptly Road", "")],
    "7 Elm Crt  Unit Upper": [
        ("7 Elm Court Unit", "Upper"),
        ("7 Elm Court", "Unit Upper"),
    ],
    "Unit 5, 100 Queen St": [
        (", 100 Queen Street", "Unit 5"),
        ("100 Queen Street", "Unit 5"),
    ],
    "#1204 - 55 Bay St": [("- 55 Bay Street", "#1204"), ("55 Bay Street", "#1204")],
    "2 Fir Ln (side door": [
        ("2 Fir Lane (side door", ""),
        ("2 Fir Lane", "(side door"),
    ],
}


@pytest.mark.parametrize(
    ("rules", "column"),
    [(STANDARD_RULES, 0), (STRICT_RULES, 1)],
    ids=["standard", "strict"],
)
def test_splits_known_addresses(spark, rules, column):
    expected = SHARED_RULE_CASES | {
        raw: results[column] for raw, results in STANDARD_VS_STRICT_CASES.items()
    }
    assert (
        dict(
            zip(
                expected,
                evaluate(spark, split_address(col("raw"), rules), raw=expected),
            )
        )
        == expected
    )


def test_rule_prefiltering_matches_brute_force(spark):
    rng = random.Random(3)
    words = [
        *STREET_TYPES,
        *"2nd 3F floor fl main upper Lower bsmnt Bſmt basement unıt UNİT apt. bedroom 12 é".split(),
    ]
    separators = [" ", " ", " ", "", ",", " , ", "#", "(", ")", "-", " "]
    raw_addresses = [
        "".join(
            rng.choice(words) + rng.choice(separators) for _ in range(rng.randrange(9))
        )
        for _ in range(3000)
    ]
    actual = evaluate(spark, split_address(col("raw")), raw=raw_addresses)
    assert [parts.asDict() for parts in actual] == [
        address_parts(raw) for raw in raw_addresses
    ]


def test_strict_rules_preserve_street_names_in_sample(spark, folders):
    cleaned = collect_dicts(address_clean_strict(spark, folders["sample"]))
    assert len(cleaned) == len(
        {row["raw_address"] for row in read_tables(folders["sample"])["sightings"]}
        - {None}
    )
    numbered = [
        row
        for row in cleaned
        if row["raw_address"].split()[:1] and row["raw_address"].split()[0].isdigit()
    ]
    assert all(
        row["address"].split()[:2] == row["raw_address"].split()[:2] for row in numbered
    )
