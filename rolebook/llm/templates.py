"""Convert texts to templates: token sequences with typed placeholders for numbers, names and units.

A token is a run of letters, a number with its separators, a unit symbol, or an ideograph. Case and all other
characters are ignored. A name is a capitalized word that is not in any of the word lists below. *Sentences* are
delimited by line breaks, quotation marks, colons, semicolons and sentence-ending punctuation.
"""

import re
import zlib
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# English number words.
_NUMBER_WORDS = frozenset(
    """zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
    dozen""".split()
)
# Units of length, mass, volume, time, speed, currency and percentage, in singular form.
_UNITS = frozenset(
    """mm cm km millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches foot feet ft
    yard mile mg kg gram kilogram ounce oz pound lb ton tonne ml liter litre gallon pint cup second minute hour day
    week month year mph kph knot $ € £ ¥ cent dollar euro yen rupee % percent ° degree""".split()
)
# Words that commonly start sentences and questions. They are not treated as names, even when capitalized.
_SENTENCE_STARTERS = frozenset(
    """a after all an and are as assume at before but by calculate can choose compute consider convert determine did
    do does during each every explain find for from given how if in is it its let no not of on or she he his her
    since so solve suppose that the their then there these they this those to was we were what when where which while
    who whom whose why will with write you""".split()
)
# Pronouns change when a name is swapped, so they are all normalized to the same token.
_PRONOUNS = frozenset("he she him her his hers himself herself".split())

_PLAIN, _NUMBER, _UNIT, _NAME = range(4)

# A character's class is the index of the capture group that matches it, or 0 if none does.
_CHAR_CLASS_PATTERN = re.compile(
    r"([$€£¥%°\u3040-\u30ff\u3400-\u9fff])|(\d)|([^\W_])|([\n\r\"“”«»:;.!?：；。！？])"
)
_ALONE, _DIGIT, _BREAK = 1, 2, 4
_NUMBER_SEPARATORS = [ord(separator) for separator in ".,:/"]
_BASE, _MODULUS = 0x9E3779B5, 2**32


class SymbolSequence(NamedTuple):
    """A batch of texts as a flat ``symbols`` array, with parallel arrays for each symbol's value hash (``values``),
    text index (``owners``), offsets in that text, and whether it ``opens`` or ``closes`` a sentence.
    """

    symbols: np.ndarray
    values: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    opens: np.ndarray
    closes: np.ndarray

    def template(self, start: int, stop: int) -> tuple[list[int], list[int]]:
        """Return a slice of the symbols and their slot ids: 0 for words, else numbered by the value's first occurrence."""
        symbols = self.symbols[start:stop].tolist()
        values = self.values[start:stop].tolist()
        slot_ids = {}
        slots = [
            0 if symbol > _NAME else slot_ids.setdefault(value, len(slot_ids) + 1)
            for symbol, value in zip(symbols, values)
        ]
        return symbols, slots


def encode_literal_and_template(
    texts: Sequence[str],
) -> tuple[SymbolSequence, SymbolSequence]:
    """Encode the texts both as literal tokens and as templates, in which adjacent slots of the same type are merged.

    The literal encoding detects duplicates that differ in capitalization or consist mostly of slots.
    """
    token_hashes, token_types, text_indices, starts, ends, sentence_ids = _tokenize(
        texts
    )
    lexicon_indices = np.minimum(
        np.searchsorted(_LEXICON[0], token_hashes), _LEXICON.shape[1] - 1
    )
    in_lexicon = np.flatnonzero(_LEXICON[0, lexicon_indices] == token_hashes)
    token_hashes[in_lexicon], token_types[in_lexicon] = _LEXICON[
        1:, lexicon_indices[in_lexicon]
    ]

    is_boundary = np.ones(len(token_hashes) + 1, bool)
    is_boundary[1:-1] = (
        (token_types[1:] == _PLAIN)
        | (token_types[1:] != token_types[:-1])
        | (text_indices[1:] != text_indices[:-1])
    )
    boundaries = np.flatnonzero(is_boundary)
    first, last = boundaries[:-1], boundaries[1:] - 1
    values = np.diff(np.r_[0, np.cumsum(token_hashes)][boundaries])
    prev_sentence_ids = np.r_[-1, sentence_ids][:-1]
    next_sentence_ids = np.r_[sentence_ids, -1][1:]

    def get_positions(
        first: np.ndarray | slice, last: np.ndarray | slice
    ) -> tuple[np.ndarray, ...]:
        opens = prev_sentence_ids[first] != sentence_ids[last]
        closes = sentence_ids[first] != next_sentence_ids[last]
        return text_indices[first], starts[first], ends[last], opens, closes

    template_sequence = SymbolSequence(
        np.where(token_types, token_types, token_hashes)[first],
        values,
        *get_positions(first, last),
    )
    return (
        SymbolSequence(
            token_hashes, token_hashes, *get_positions(slice(None), slice(None))
        ),
        template_sequence,
    )


def _tokenize(texts: Sequence[str]) -> tuple[np.ndarray, ...]:
    """Return each token's case-folded hash, type (from its surface form), text index, start, end and sentence id."""
    code_points = np.frombuffer(
        "\n".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
    ).astype(np.intp)
    alphabet = np.flatnonzero(np.bincount(code_points))
    char_table = np.zeros((6, alphabet[-1] + 1), np.uint32)
    char_table[:, alphabet] = np.transpose(
        [_char_properties(chr(code_point)) for code_point in alphabet.tolist()]
    )
    class_lookup, is_upper, is_lower, weight, inverse_power, power = char_table

    char_classes = class_lookup.astype(np.uint8)[code_points]
    digit_indices = np.flatnonzero(char_classes == _DIGIT)
    between_digits = digit_indices[:-1][np.diff(digit_indices) == 2] + 1
    char_classes[
        between_digits[np.isin(code_points[between_digits], _NUMBER_SEPARATORS)]
    ] = _DIGIT
    run_ends = np.flatnonzero(
        (char_classes[1:] != char_classes[:-1]) | (char_classes[1:] == _ALONE)
    )
    is_break = char_classes[run_ends[1:]] == _BREAK
    is_token = (char_classes[run_ends[1:]] > 0) & ~is_break
    before_first = run_ends[:-1][is_token]
    last = run_ends[1:][is_token]

    # Compute polynomial prefix hashes, so that the hash of any substring can be derived by subtraction.
    prefix_hashes = np.cumsum(
        weight[code_points] * np.cumprod(inverse_power[code_points], dtype=np.uint32),
        dtype=np.uint32,
    )
    hashes = (prefix_hashes[last] - prefix_hashes[before_first]) * np.cumprod(
        power[code_points], dtype=np.uint32
    )[before_first]
    token_types = np.where(
        char_classes[last] == _DIGIT,
        _NUMBER,
        _NAME * (is_upper[code_points[before_first + 1]] & is_lower[code_points[last]]),
    )
    offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    text_indices = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(before_first, offsets))
    )
    starts = before_first - offsets[text_indices]
    ends = last - offsets[text_indices]
    return (
        hashes.astype(np.int64) + _NAME + 1,
        token_types,
        text_indices,
        starts,
        ends,
        np.cumsum(is_break)[is_token],
    )


def _char_properties(char: str) -> tuple[int, ...]:
    """Return a character's class, case flags, hash weight and base powers. Case folding may yield several letters."""
    folded = char.casefold()
    match = _CHAR_CLASS_PATTERN.match(char)
    weight = sum(
        zlib.crc32(letter.encode()) * _BASE**exponent
        for exponent, letter in enumerate(reversed(folded))
    )
    powers = pow(_BASE, -len(folded), _MODULUS), pow(_BASE, len(folded), _MODULUS)
    return (
        match.lastindex if match else 0,
        char.isupper(),
        char.islower(),
        weight % _MODULUS,
        *powers,
    )


def _build_lexicon() -> np.ndarray:
    """Build a three-row lookup table: sorted word hashes, the hashes of their canonical forms, and their token types."""
    entries = {word: (word, _PLAIN) for word in _SENTENCE_STARTERS} | dict.fromkeys(
        _PRONOUNS, ("they", _PLAIN)
    )
    entries |= {word: (word, _NUMBER) for word in _NUMBER_WORDS}
    entries |= {
        form: (unit, _UNIT)
        for unit in _UNITS
        for form in (unit, f"{unit}s" if unit.isalpha() else unit)
    }
    canonical_forms, token_types = zip(*entries.values())
    table = np.array(
        [_tokenize(list(entries))[0], _tokenize(canonical_forms)[0], token_types]
    )
    return np.ascontiguousarray(table[:, np.argsort(table[0])])


_LEXICON = _build_lexicon()
