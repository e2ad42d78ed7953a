import pytest

from rolebook.functions import text
from rolebook.functions.frames import literal_rows
from tests.support import PADDING, address_form

# Synthetic strings covering every kind of padding and some Unicode case-mapping edge cases.
TEXT_SAMPLES = [
    None,
    "",
    " ",
    "\t\r\n\x00",
    " a b ",
    "\x1fa\x00",
    "\u00a0a\u3000",
    "a \u2028",
    "a\u0085",
    "!",
    "ΟΔΟΣ",
    "İß",
]
TEXT_SAMPLES += ["１２ Ｅlm Rd.", "e\u0301", "㎡Ⅳ½", "ｶﾞ", "𠀀 路٣"]


def apply_to_samples(spark, function, samples):
    df = literal_rows(spark, enumerate(samples), "place int, text string")
    return [row[0] for row in df.orderBy("place").select(function("text")).collect()]


@pytest.mark.parametrize(
    ("function", "in_python"),
    [
        (text.trim_to_null, lambda value: value.strip(PADDING) or None),
        (text.lower_trimmed, lambda value: value.lower().strip(PADDING) or None),
        (text.upper_trimmed, lambda value: value.upper().strip(PADDING) or None),
        (text.has_non_ascii, lambda value: not value.isascii()),
        (text.letters_and_digits, address_form),
    ],
)
def test_text_functions_match_python_reference(spark, function, in_python):
    assert apply_to_samples(spark, function, TEXT_SAMPLES) == [
        None if value is None else in_python(value) for value in TEXT_SAMPLES
    ]


def test_only_padding_counts_as_blank(spark):
    assert apply_to_samples(
        spark, text.is_filled, [None, "", " \x00", "\u3000", "a"]
    ) == [False, False, False, True, True]


def test_name_normalization_removes_commas_and_whitespace(spark):
    assert apply_to_samples(
        spark, text.name_form, ["Vel,\u3000 ANA\t", " , ", "a\u00a0b"]
    ) == ["velana", None, "a\u00a0b"]
