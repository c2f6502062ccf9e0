"""Synthetic training data for the default PII model, used when a corpus has no span labels of its own.

No real data is used: entities are randomly generated in common formats and surrounded by filler words and hard
negatives (strings that resemble PII but are not).
"""

import re
from random import Random
from string import ascii_lowercase, digits

from leasetrail.llm.span_crf import Span
from leasetrail.llm.span_tokens import STREET_SUFFIXES, WORD_CLASSES

# Template syntax: 9 is a random digit, <a|b> is a random choice, {name} is filled in by `_sample_placeholder`, and
# text after ~ is context outside the labelled span.
_DATE_TEMPLATES = (
    "{day} {Month} {year}",
    "{Month} {day}, {year}",
    "{year}-99-99",
    "99/99/{year}",
    "99.99.{year}",
)
_DOMAIN_TEMPLATE = "{word}<|9>.<||{word}.><com|org|net|edu|de|fr|es|io|co.uk|{word}>"
_ADDRESS_TEMPLATES = (
    "<9|99|999|9999> {Word} <||{Word} >{Street}",
    "<9|99|999|9999> {Word} <||{Word} >{Street}",
    "<9|99|999><|,> <{via}|avenue|boulevard> <|de |du |des |de la >{Word}<|| {Word}>",
    "{Via} <||de |del |de la >{Word}<|,> <9|99|999>",
    "{Word}{ending} <9|9|99|99|999|99a>",
)
_FAMILY_NAME_TEMPLATE = "<{Word}|{Word}|{Word}|{Surname}|{Word}-{Word}|{particle} {Word}|van der {Word}|de la {Word}>"
_FULL_NAME_TEMPLATE = (
    f"<{{Given}}|{{Word}}|{{Word}}> <|||||{{A}}. >{_FAMILY_NAME_TEMPLATE}"
)
_UNCASED_NAME_TEMPLATES = "{given} <{word}|{surname}>", "{GIVEN} <{WORD}|{SURNAME}>"

# Context cues that precede or follow a person's name.
_NAME_CUES = (
    "my name is",
    "name:",
    "signed by",
    "sincerely,",
    "regards,",
    "written by",
    "author:",
    "attn:",
    "patient",
)
_ADDRESSEE_CUES = (
    "contact",
    "dear",
    "ask",
    "thanks to",
    "call",
    "email",
    "met",
    "according to",
    "spoke with",
    "sent by",
)
_REPORTING_VERBS = (
    "said",
    "says",
    "wrote",
    "told",
    "asked",
    "replied",
    "explained",
    "lives",
    "died",
)

# Each entry is (entity kind, preceding cues, templates). An empty cue means the entity can appear in any context.
_ENTITY_TEMPLATES = (
    (
        "mailbox",
        ("", "", "email:", "write to"),
        (f"{{word}}<|99|.99|.{{word}}|_{{word}}|-{{word}}>@{_DOMAIN_TEMPLATE}",),
    ),
    (
        "mailbox",
        ("", "email:"),
        ("{word} <at|[at]|(at)> {word} <dot|[dot]|(dot)> <com|org|net|edu>",),
    ),
    ("host", ("", "", "from", "ip"), ("{byte}.{byte}.{byte}.{byte}",)),
    (
        "account",
        ("", "", "card"),
        ("9999999999999999", "9999 9999 9999 9999", "9999-9999-9999-9999"),
    ),
    (
        "account",
        ("", "account"),
        ("{A}{A}99 9999 9999 9999 9999< 99|| 9999>", "9999 999999 99999"),
    ),
    (
        "telephone",
        ("", "call", "tel:"),
        ("<|+9 >(999) 999-9999", "<|+9 |9->999-999-9999", "999.999.9999"),
    ),
    (
        "telephone",
        ("", "phone:"),
        ("+99 99 9999 9999", "+99 999 9999999", "+99999999999", "+99 9 99 99 99 99"),
    ),
    (
        "telephone",
        ("call", "tel:", "phone:", "fax", "mobile"),
        ("999-9999", "9999999999", "999 9999 9999"),
    ),
    ("ssn", ("", "ssn", "social security number"), ("999-99-9999",)),
    (
        "birthdate",
        ("born", "born on", "dob:", "date of birth:", "birthday is"),
        _DATE_TEMPLATES,
    ),
    ("address", ("", "", "at", "lives at", "address:"), _ADDRESS_TEMPLATES),
    ("address", ("",), _ADDRESS_TEMPLATES),
    (
        "name",
        ("", "", "by"),
        (f"{{Given}} {_FAMILY_NAME_TEMPLATE}", "{Given} <||{A}. |{Given} >{Word}"),
    ),
    (
        "name",
        ("",),
        (
            "{Word} {Surname}",
            "{given} {surname}",
            "{GIVEN} {SURNAME}",
            f"{{Given}} {_FAMILY_NAME_TEMPLATE}",
        ),
    ),
    ("name", ("Mr", "Dr."), (f"<||{{Given}} |{{Word}} >{_FAMILY_NAME_TEMPLATE}",)),
    (
        "name",
        _NAME_CUES,
        (
            _FULL_NAME_TEMPLATE,
            _FULL_NAME_TEMPLATE,
            _FULL_NAME_TEMPLATE,
            *_UNCASED_NAME_TEMPLATES,
        ),
    ),
    ("name", _ADDRESSEE_CUES, (_FULL_NAME_TEMPLATE,)),
    (
        "name",
        _ADDRESSEE_CUES,
        (_FULL_NAME_TEMPLATE, _FULL_NAME_TEMPLATE, *_UNCASED_NAME_TEMPLATES),
    ),
    (
        "name",
        ("",),
        tuple(f"{_FULL_NAME_TEMPLATE}~ {verb}" for verb in _REPORTING_VERBS),
    ),
)

_HARD_NEGATIVE_TEMPLATES = (
    *_DATE_TEMPLATES,
    "<on|since|published|updated> <{day} {Month} {year}|{year}-99-99|99/99/{year}>",
    "<9|99|999|9999|99999|999999|99999999|9999999999>",
    "<version|Version|v|section|{Word}> 9<|.9|.99|.9.9|.99.999>",
    "<$|€|>9<9|,999|,999,999><|.99|%>",
    "<9|99>:99",
    "<pages 99-999|{year}-{year}|ISBN 999-9-99-999999-9>",
    "{year} {year} <|{year}>",
    "99 999 9 99 999",
    "<9|99|{year}> {Word} <|{Word}>",
    '{word} = "{hex}"',
    "{A}{A}<99|-999|{A}9{A}999>",
    "{Word} {Word}< {Word}|| {Word} {Word}>",
    "<the|in|of> {Word} {Word}",
    "{Word} {WORD} {Word}",
    "<@|#>{word}",
    f"<www.|https://|at >{_DOMAIN_TEMPLATE}",
    "{word} at {word} {word}",
    "<{given} {word}|{GIVEN} {WORD}|{word} {surname}|{Word} {particle} {word}>",
    "{WORD} {WORD} {WORD} {WORD}",
    f"<{'|'.join(_ADDRESSEE_CUES)}> <{{common}}|{{word}}> <{{word}}|{{Word}}>",
    f"<{{Word}}|{{common}}> {{word}} <{'|'.join(_REPORTING_VERBS)}>",
)

_PLACEHOLDER_VALUES = {
    "common": "the of and to a in is it at by on for from with that was de la der und".split(),
    **WORD_CLASSES,
    "ending": STREET_SUFFIXES,
    "a": ascii_lowercase,
    "byte": range(256),
    "day": range(1, 29),
    "year": range(1930, 2030),
}


def generate_synthetic_examples(
    count: int, seed: int = 0
) -> list[tuple[str, list[Span]]]:
    """Generate `count` sentences with labelled PII spans. The output is deterministic for a given `seed`."""
    rng = Random(seed)
    return [_generate_sentence(rng) for _ in range(count)]


def _generate_sentence(rng: Random) -> tuple[str, list[Span]]:
    text, spans = "", []
    for is_entity in rng.sample([True, False, rng.random() < 0.3], 3):
        for _ in range(rng.randrange(3)):
            text += (
                _fill_template(
                    "<{common}|{common}|{word}|{word}|{Word}|{WORD}><||||||,|.>", rng
                )
                + " "
            )
        if is_entity:
            kind, cues, templates = rng.choice(_ENTITY_TEMPLATES)
            text += f"{rng.choice(cues)} ".lstrip()
            entity, _, context = _fill_template(rng.choice(templates), rng).partition(
                "~"
            )
            spans.append((kind, len(text), len(text) + len(entity)))
            entity += context
        else:
            entity = _fill_template(rng.choice(_HARD_NEGATIVE_TEMPLATES), rng)
        text += entity + _fill_template(
            "< {word} | {word} | {common} |, |. |.\n|\n|!! |; >", rng
        )
    return text, spans


def _fill_template(template: str, rng: Random) -> str:
    expanded = re.sub(
        r"<([^>]*)>", lambda match: rng.choice(match[1].split("|")), template
    )
    return re.sub(
        r"9|\{(\w+)\}",
        lambda match: (
            _sample_placeholder(match[1], rng) if match[1] else rng.choice(digits)
        ),
        expanded,
    )


def _sample_placeholder(name: str, rng: Random) -> str:
    """Sample a value from `_PLACEHOLDER_VALUES`, or a random word if `name` is unlisted, matching the case of `name`."""
    fallback = ["".join(rng.choices(ascii_lowercase, k=rng.randint(2, 9)))]
    value = str(rng.choice(_PLACEHOLDER_VALUES.get(name.lower(), fallback)))
    return (
        value.upper() if name.isupper() else value.title() if name.istitle() else value
    )
