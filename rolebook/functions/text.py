"""Column expressions for text cleaning and normalization."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    char_length,
    coalesce,
    java_method,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_replace,
    upper,
    when,
)

# All characters up to and including U+0020 are trimmed as whitespace. U+00A0 and U+3000 are not.
_TRIM_CHARS = "".join(map(chr, range(0x21)))


def strip(text: Column | str) -> Column:
    """Trim leading and trailing whitespace and control characters (U+0000 to U+0020)."""
    return btrim(text, lit(_TRIM_CHARS))


def trim_to_null(text: Column | str) -> Column:
    """Trim ``text``, returning null if the result is empty."""
    return nullif(strip(text), lit(""))


def is_filled(text: Column | str) -> Column:
    """Return whether ``text`` is neither null nor blank. The result is never null."""
    return trim_to_null(text).isNotNull()


def lower_trimmed(text: Column | str) -> Column:
    """Lowercase and trim ``text``, returning null if blank. Normalizes emails for storage and search."""
    return trim_to_null(lower(text))


def upper_trimmed(text: Column | str) -> Column:
    """Uppercase and trim ``text``, returning null if blank. Normalizes identity codes for comparison."""
    return trim_to_null(upper(text))


def name_form(name: Column | str) -> Column:
    """Normalize a name by lowercasing it and removing commas and whitespace. Return null if the result is empty."""
    return nullif(regexp_replace(lower(name), r"[\x00-\x20,\x{3000}]+", ""), lit(""))


def has_non_ascii(text: Column | str) -> Column:
    return octet_length(text) > char_length(text)


def normalize_nfkc(text: Column | str) -> Column:
    """Apply Unicode NFKC normalization using Spark's bundled ICU library. Skip ASCII text, which is already NFKC."""
    normalized = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("compose"), text, lit(True)
    )
    return coalesce(when(has_non_ascii(text), normalized), text)


def letters_and_digits(text: Column | str) -> Column:
    """Normalize ``text`` for address matching: fold character width and case, and keep only letters and digits."""
    return regexp_replace(lower(normalize_nfkc(text)), r"[^\p{L}\p{Nd}]+", "")
