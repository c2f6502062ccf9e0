"""Split a free-text address into a geocodable street address and its unit or floor details."""

import json
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_position,
    col,
    concat,
    contains,
    from_json,
    get,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    struct,
    transform,
    translate,
    trim,
    upper,
    when,
)

from leasetrail.functions.binding import bind_once, with_bound_column


class RewriteRule(NamedTuple):
    """A regex replacement for addresses. Every match contains `cue`, so addresses without it skip the regex.

    `cue` must not contain spaces, because this substring prefilter runs before earlier rules have inserted theirs.
    """

    cue: str
    pattern: str
    replacement: str = " "


@dataclass(frozen=True)
class AddressRules:
    """Rewrite rules, each applied to the output of the previous one. Matches of `notes` become the unit details."""

    notes: Sequence[RewriteRule]
    street_types: Sequence[RewriteRule]
    punctuation: Sequence[RewriteRule]


# Street type abbreviations and their expansions.
STREET_TYPES = {
    "Gdns": "Gardens",
    "Gdn": "Garden",
    "Crt": "Court",
    "Ct": "Court",
    "Terr": "Terrace",
    "Ter": "Terrace",
    "Ave": "Avenue",
    "Av": "Avenue",
    "Rd": "Road",
    "St": "Street",
    "Dr": "Drive",
    "Blvd": "Boulevard",
    "Cres": "Crescent",
    "Ln": "Lane",
    "Pl": "Place",
    "Pky": "Parkway",
    "Hwy": "Highway",
}

_ORDINAL = r"\d+(?:st|nd|rd|th)"
_UNIT_ID = r"[A-Za-z0-9-]+"

# Patterns for floor, unit and room details, in extraction order.
_PARENTHETICAL_RULES = [RewriteRule("(", r"\([^)]*\)")]
_FLOOR_RULES = [
    RewriteRule("floor", rf"\b{_ORDINAL}\s+floor\b"),
    RewriteRule("fl", rf"\b{_ORDINAL}\s+fl\b"),
    RewriteRule("f", r"\b\d+F\b"),
    RewriteRule("main", r"\bmain\s+floor\b"),
    RewriteRule("main", r"\bmain\s+fl\b"),
    RewriteRule("upper", r"\bupper\s+floor\b"),
    RewriteRule("lower", r"\blower\s+floor\b"),
]
_LEVEL_RULES = [RewriteRule(word, rf"\b{word}\b") for word in ("upper", "lower")]
_BASEMENT_RULES = [
    RewriteRule(word, rf"\b{word}\b") for word in ("bsmnt", "bsmt", "basement")
]
_UNIT_RULES = [
    RewriteRule("uni", rf"\bunit\s*#?\s*{_UNIT_ID}\b"),
    RewriteRule("apt", rf"\bapt\.?\s*#?\s*{_UNIT_ID}\b"),
]
_UNIT_NUMBER_RULES = [RewriteRule("#", rf"#\s*{_UNIT_ID}")]
_BEDROOM_RULES = [
    RewriteRule("bedroom", rf"\b{_ORDINAL}\s+bedroom\b"),
    RewriteRule("bedroom", r"\bbedroom\s+\d+\b"),
]

_COMMA_RULES = [RewriteRule(",", r"\s+,", ","), RewriteRule(",", r",\s*,+", ",")]

# All stored addresses and geocoder keys depend on these rules. They over-match: "1 United Dr" loses "United".
STANDARD_RULES = AddressRules(
    notes=[
        *_PARENTHETICAL_RULES,
        *_FLOOR_RULES,
        *_LEVEL_RULES,
        *_BASEMENT_RULES,
        *_UNIT_RULES,
        *_UNIT_NUMBER_RULES,
        *_BEDROOM_RULES,
    ],
    street_types=[
        RewriteRule(abbrev, rf"\b{abbrev}\b", expansion)
        for abbrev, expansion in STREET_TYPES.items()
    ],
    punctuation=_COMMA_RULES,
)

_OTHER_STREET_TYPES = (
    "Way",
    "Sq",
    "Square",
    "Cir",
    "Circle",
    "Trail",
    "Gate",
    "Grove",
    "Mews",
    "Quay",
)
_ANY_STREET_TYPE = "|".join(
    dict.fromkeys([*STREET_TYPES, *STREET_TYPES.values(), *_OTHER_STREET_TYPES])
)
_STREET_TYPE = rf" (?:{_ANY_STREET_TYPE})\b(?! (?:suite|level)\b)"
_NAME_WORD = r"(?:[ -](?!(?:upper|lower)\b)\p{L}[\w'’.]*)"
_NOT_FIRST_IN_NAME = r"(?:(?<!\d[a-z]? )|(?!\w+\.?[ -]\p{L}{3}))"
_TITLES = ("St", "Dr")

# A unit ID may directly follow "unit" unless it could be part of the word: "UnitE" and "UNITB" match, "Unite" does not.
_END_OF_UNIT_WORD = r"(?:(?!\p{L})|(?=(?:[a-d]|(?-i:(?<=[a-z])[A-Z]))\d*\b))"


def _level(word: str) -> str:
    """Build a regex for "upper" or "lower" after the street type, or elsewhere if not part of the street name."""
    after_street_type = rf"(?<=[a-z] (?:{_ANY_STREET_TYPE})\.? )"
    return rf"\b(?:{after_street_type}{word}\b|{_NOT_FIRST_IN_NAME}{word}\b(?!{_NAME_WORD}*?{_STREET_TYPE}))"


def _street_suffix_pattern(abbrev: str) -> str:
    """Build a regex for "St" or "Dr", unless it starts a street name or is followed by a name and a street type."""
    return rf"\b{_NOT_FIRST_IN_NAME}{abbrev}\b(?!\.?{_NAME_WORD}+?{_STREET_TYPE})"


# Preserves "St" as Saint, Upper/Lower in street names and words that merely start with "unit"; strips stray separators.
STRICT_RULES = AddressRules(
    notes=[
        RewriteRule("(", r"\([^)]*\)?"),
        *(
            RewriteRule(
                word,
                rf"\b{word}{_END_OF_UNIT_WORD}\.? ?#? ?{_UNIT_ID}(?: fl(?:oor)?)?\b",
            )
            for word in ("unit", "apt", "suite")
        ),
        *_FLOOR_RULES,
        *(RewriteRule(word, _level(word)) for word in ("upper", "lower")),
        *_BASEMENT_RULES,
        *_UNIT_NUMBER_RULES,
        *_BEDROOM_RULES,
    ],
    street_types=[
        RewriteRule(
            abbrev,
            (_street_suffix_pattern(abbrev) if abbrev in _TITLES else rf"\b{abbrev}\b")
            + r"(?:\.(?!\w))?",
            expansion,
        )
        for abbrev, expansion in STREET_TYPES.items()
    ],
    punctuation=[*_COMMA_RULES, RewriteRule("", r"^[\s,-]+|[\s,.-]+$", "")],
)


def split_address(raw_address: Column, rules: AddressRules = STANDARD_RULES) -> Column:
    """Return a struct of `address` and `unit_details`. Blank input gives empty fields; null input gives null."""

    def extract_notes(acc: Column, rule: Column) -> Column:
        text, pattern = acc["text"], rule["pattern"]
        notes = concat(acc["notes"], regexp_extract_all(text, pattern, 0))
        return struct(
            regexp_replace(text, pattern, " ").alias("text"), notes.alias("notes")
        )

    def finalize(acc: Column) -> Column:
        street = normalize_whitespace(_apply_rules(acc["text"], rules.street_types))
        address = bind_once(street, lambda text: _apply_rules(text, rules.punctuation))
        return struct(
            address.alias("address"),
            _concat_distinct(acc["notes"]).alias("unit_details"),
        )

    def split(text: Column) -> Column:
        initial = struct(
            text.alias("text"), array().cast("array<string>").alias("notes")
        )
        initial = initial.cast("struct<text:string,notes:array<string>>")
        return aggregate(
            _applicable_rules(rules.notes, text), initial, extract_notes, finalize
        )

    return when(
        raw_address.isNotNull(), bind_once(normalize_whitespace(raw_address), split)
    )


def with_address_parts(
    df: DataFrame, rules: AddressRules = STANDARD_RULES
) -> DataFrame:
    """Add `address` and `unit_details` columns parsed from `raw_address`."""
    parsed_df = with_bound_column(
        df, "_parts", split_address(col("raw_address"), rules)
    )
    return parsed_df.select(*df.columns, "_parts.*")


def normalize_whitespace(text: Column) -> Column:
    """Collapse each run of Unicode whitespace to a single space and trim both ends."""
    return trim(regexp_replace(text, r"(?U)\s+", " "))


def has_street_number(address: Column) -> Column:
    """Check that the address contains a digit; "N/A" or a bare street name would group unrelated homes together."""
    return address.rlike("[0-9]")


def lookup_key(address: Column) -> Column:
    """Lowercase the address and strip dots, leading separators and anything after a comma; null if empty."""
    normalized = translate(lower(address), ".", "")
    return nullif(trim(regexp_extract(normalized, "^[ ,-]*([^,]*)", 1)), lit(""))


def street_key(key: Column) -> Column:
    """Strip the house number from a lookup key; null if the key has no house number."""
    return nullif(regexp_extract(key, "(?s)^[0-9]+ +(.*)", 1), lit(""))


def _applicable_rules(rules: Sequence[RewriteRule], text: Column) -> Column:
    """Return the rules whose `cue` occurs in `text`, in order. Most addresses match only one or two."""
    records = [
        {
            "cue": r.cue.upper(),
            "pattern": f"(?iU){r.pattern}",
            "replacement": r.replacement,
        }
        for r in rules
    ]
    rules_array = from_json(
        lit(json.dumps(records)),
        "array<struct<cue:string,pattern:string,replacement:string>>",
    )
    return bind_once(
        upper(lower(text)),
        lambda casefolded: F.filter(
            rules_array, lambda rule: contains(casefolded, rule["cue"])
        ),
    )


def _apply_rules(text: Column, rules: Sequence[RewriteRule]) -> Column:
    return aggregate(
        _applicable_rules(rules, text),
        text,
        lambda acc, rule: regexp_replace(acc, rule["pattern"], rule["replacement"]),
    )


def _concat_distinct(notes: Column) -> Column:
    """Deduplicate the notes case-insensitively, keeping the first occurrence, and join them with commas."""

    def deduplicate(lowercased: Column) -> Column:
        return transform(
            array_distinct(lowercased),
            lambda key: get(notes, array_position(lowercased, key) - 1),
        )

    return array_join(
        bind_once(transform(notes, lambda note: lower(note)), deduplicate), ", "
    )
