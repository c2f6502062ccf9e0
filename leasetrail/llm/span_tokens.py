"""Vectorized tokenizer for the span model: words, numbers, punctuation and line breaks, with per-token attributes."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from leasetrail.llm.arrays import GOLDEN_GAMMA, HashIndex, sizes_to_offsets, mix64

# Token kinds, as bit flags. The words "at" and "dot" each have two flags set.
WORD, CAPITALISED, SHOUTED, NUMBER, MIXED, AT, DOT, OPENING, BREAK, MARK = (
    1 << bit for bit in range(10)
)
ALPHANUMERIC = WORD | CAPITALISED | SHOUTED | NUMBER | MIXED

# Gazetteers of words with the same role in names, addresses and dates. Unlisted names are recognised from context.
WORD_CLASSES = {
    "given": """ahmed alice ana andrea anna antonio barbara carlos carmen charles claire daniel david elena elizabeth
    emily emma fatima francisco george hans hiroshi isabel ivan james jane javier jean jennifer jessica john jose joseph
    juan julia karen klaus laura linda lisa lucas luis manuel maria marie mary matthew michael michelle miguel mohammed
    nicolas olga patricia paul pedro peter pierre priya richard robert sandra sarah sofia sophie stefan susan thomas
    ursula wei william wolfgang yuki""".split(),
    "surname": """anderson bernard brown davis dubois fernandez fischer garcia gonzalez ivanov johnson jones khan kumar
    lopez martin martinez miller müller nguyen patel rodriguez rossi schmidt schneider silva singh smith suzuki taylor
    wang weber williams wilson zhang""".split(),
    "title": "mr mrs ms miss dr prof herr frau mme sr sra".split(),
    "particle": "van von der den de del della di da du des la le bin al".split(),
    "street": "street st avenue ave road rd drive lane boulevard blvd court way place square terrace crescent".split(),
    "via": "rue chemin quai allée impasse calle avenida plaza paseo via viale piazza rua".split(),
    "month": "january february march april may june july august september october november december".split(),
}

# Suffixes of German and Dutch street names, which are written as one word before the house number.
STREET_SUFFIXES = (
    "straße",
    "strasse",
    "weg",
    "platz",
    "allee",
    "gasse",
    "straat",
    "laan",
    "gracht",
)

_SMALL, _CAPITAL, _DIGIT, _SIGN = 1, 2, 4, 8
_SPECIAL_TOKEN_FLAGS = {
    "@": AT,
    "at": WORD | AT,
    ".": DOT,
    "dot": WORD | DOT,
    "+": OPENING,
    "(": OPENING,
    "\n": BREAK,
}


@dataclass(frozen=True)
class Tokens:
    """Token attributes as parallel arrays. Text i covers `bounds[i]` to `bounds[i + 1]` and ends with a line break.

    `start` and `end` are code point offsets within the token's text. `word` is a case-insensitive hash of the token.
    `shape` is a hash of its kind, word class and, for numbers, length. For numbers, `word` equals `shape`.
    """

    bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    spaced: np.ndarray
    kind: np.ndarray
    word: np.ndarray
    shape: np.ndarray
    digits: np.ndarray


def tokenize(texts: Sequence[str]) -> Tokens:
    """Split texts into tokens: alphanumeric runs, line breaks, and any other single non-whitespace character."""
    joined = "\n".join([*texts, ""])
    char_classes, is_continuation, start, end, word = _scan_characters(joined)
    first_class = char_classes[start]
    rest_classes = np.bitwise_or.reduceat(char_classes * is_continuation, start)
    class_flags = first_class | rest_classes
    length = end - start
    is_capitalised = (first_class == _CAPITAL) & (rest_classes <= _SMALL)
    conditions = [
        class_flags == _SIGN,
        class_flags == _DIGIT,
        class_flags & _DIGIT > 0,
        rest_classes == _CAPITAL,
        is_capitalised,
    ]
    kind = np.select(
        conditions, [MARK, NUMBER, MIXED, SHOUTED, CAPITALISED], WORD
    ).astype(np.uint32)
    special_idx = _lookup_word_indices(word, list(_SPECIAL_TOKEN_FLAGS))
    is_special = (special_idx >= 0) & (class_flags & _CAPITAL == 0)
    kind[is_special] = np.array([*_SPECIAL_TOKEN_FLAGS.values()])[
        special_idx[is_special]
    ]

    word_to_class = {
        member: class_id
        for class_id, members in enumerate(WORD_CLASSES.values(), 2)
        for member in members
    }
    subtype = np.where(
        length == 1,
        1,
        np.array([*word_to_class.values(), 0])[
            _lookup_word_indices(word, list(word_to_class))
        ],
    )
    numeric_idx = np.flatnonzero(class_flags & _DIGIT)
    mixed_subtype = (
        8 * first_class[numeric_idx]
        + rest_classes[numeric_idx]
        + 64 * length[numeric_idx].clip(max=5)
    )
    subtype[numeric_idx] = np.where(
        kind[numeric_idx] == NUMBER, length[numeric_idx].clip(max=20), mixed_subtype
    )
    for idx in numeric_idx[
        (kind[numeric_idx] == NUMBER) & (length[numeric_idx] == 3)
    ].tolist():
        subtype[idx] += 20 * (joined[start[idx] : end[idx]] > "255")
    for idx in (numeric_idx[kind[numeric_idx - 1] == CAPITALISED] - 1).tolist():
        subtype[idx] += 20 * joined.endswith(STREET_SUFFIXES, start[idx], end[idx])
    shape = np.where(class_flags == _SIGN, word, mix64(subtype << 16 | kind))
    word[numeric_idx] = shape[numeric_idx]
    word[(subtype == word_to_class["mr"]) & (class_flags & _DIGIT == 0)] = (
        word_to_class["mr"]
    )

    text_starts = sizes_to_offsets(
        np.array([len(text) + 1 for text in texts], np.int64)
    )
    bounds = np.searchsorted(start, text_starts)
    offset = np.repeat(text_starts[:-1], np.diff(bounds))
    spaced = (start != np.roll(end, 1)) | (kind == BREAK) | (np.roll(kind, 1) == BREAK)
    digit_counts = np.add.reduceat(char_classes == _DIGIT, start, dtype=np.uint32)
    return Tokens(
        bounds, start - offset, end - offset, spaced, kind, word, shape, digit_counts
    )


def _scan_characters(text: str) -> tuple[np.ndarray, ...]:
    """Return each character's class and token-continuation flag, and each token's start, end and hash."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.intp)
    alphabet = np.flatnonzero(np.bincount(code_points))
    class_lookup = np.zeros(alphabet[-1] + 1, np.uint8)
    hash_lookup = np.zeros(alphabet[-1] + 1, np.uint64)
    class_lookup[alphabet] = [
        _classify_character(chr(code_point)) for code_point in alphabet.tolist()
    ]
    hash_lookup[alphabet] = mix64(
        np.array([ord(chr(code_point).lower()[0]) for code_point in alphabet.tolist()])
    )
    char_classes = class_lookup[code_points]
    char_hashes = np.where(class_lookup, hash_lookup, 0)[code_points]
    is_alnum = char_classes & (_SMALL | _CAPITAL | _DIGIT) > 0
    is_continuation = is_alnum & np.roll(is_alnum, 1)
    start, last = (
        np.flatnonzero((char_classes > 0) & ~np.roll(is_continuation, shift))
        for shift in (0, -1)
    )
    bigram_hashes = char_hashes * (
        (np.roll(char_hashes, 1) >> 17) * is_continuation + GOLDEN_GAMMA
    )
    return (
        char_classes,
        is_continuation,
        start,
        last + 1,
        np.add.reduceat(bigram_hashes, start),
    )


def _classify_character(character: str) -> int:
    if character.isalnum():
        return (
            _DIGIT
            if character.isdecimal()
            else _CAPITAL if character.istitle() else _SMALL
        )
    return 0 if character.isspace() and character != "\n" else _SIGN


def _lookup_word_indices(words: np.ndarray, vocabulary: list[str]) -> np.ndarray:
    """Return the index of each word hash in `vocabulary`, or -1 if absent. Vocabulary entries must be single tokens."""
    return HashIndex(_scan_characters(" ".join([*vocabulary, ""]))[-1]).find(words)
