"""Normalization and matching helpers for names, EINs and search terms."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    coalesce,
    concat,
    contains,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    rlike,
    split,
    trim,
    when,
)

from exemptlake.functions.columns import ColumnOrName, as_column

# All Unicode whitespace characters; the highest code point is U+3000.
_WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Match an entire numeric string, with optional sign and padding. Group 1 captures the number.
INTEGER_PATTERN = r"(?U)\A\s*+([+-]?[0-9]++)\s*+\z"
NUMBER_PATTERN = (
    r"(?U)\A\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]{1,4})?)\s*+\z"
)


def strip(text: ColumnOrName) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` removes only spaces."""
    return btrim(text, lit(_WHITESPACE))


def strip_ein(text: ColumnOrName) -> Column:
    """Remove hyphens and surrounding whitespace from an Employer Identification Number (EIN)."""
    return strip(replace(text, lit("-")))


def normalize_ein(text: ColumnOrName) -> Column:
    """Zero-pad an EIN to at least nine digits. Return null if it is not an unsigned integer.

    Sources that send the EIN as a number lose its leading zeros, so every load pads it.
    """
    digits = regexp_substr(strip_ein(text), lit(r"\A[0-9]+\z"))
    padded = regexp_replace(concat(lit("0" * 9), digits), "^0+(?=[0-9]{9})", "")
    return when(rlike(text, lit(r"\A[0-9]{9}\z")), as_column(text)).otherwise(padded)


def normalize_org_name(name: ColumnOrName) -> Column:
    """Lowercase an organization name and trim surrounding spaces. Tabs are preserved."""
    return lower(trim(name))


def normalize_text(text: ColumnOrName) -> Column:
    """Normalize a person's name or title for matching: lowercase, trim and collapse spaces."""
    single_spaced = when(contains(text, lit("  ")), regexp_replace(text, "  +", " "))
    return lower(trim(coalesce(single_spaced, text)))


def _join_words(text: ColumnOrName, separator: str) -> Column:
    return lower(trim(regexp_replace(text, r"[^\p{L}\p{N}]+", separator)))


def tokenize_words(text: ColumnOrName) -> Column:
    """Split text into lowercase alphanumeric tokens."""
    return array_remove(split(_join_words(text, " "), " "), "")


def trigrams(text: ColumnOrName) -> Column:
    """Extract the distinct character trigrams from the words in a string.

    Each word is padded with two leading spaces and one trailing space to give prefixes more
    weight. The words are concatenated into one string, and trigrams that extend into the next
    word's padding are skipped.
    """
    padded = concat(lit("  "), _join_words(text, "  "), lit(" "))
    return array_distinct(regexp_extract_all(padded, lit("(?=(.(?!  )..))."), 1))


def fold_case(text: ColumnOrName) -> Column:
    """Lowercase text and normalize the Greek final sigma so casing is position-independent."""
    return replace(lower(text), lit("ς"), lit("σ"))


def contains_pattern(search_text: ColumnOrName) -> Column:
    """Build a LIKE pattern matching ``search_text`` anywhere in a ``fold_case``-normalized name.

    ``%`` and ``_`` remain wildcards and a backslash escapes the next character. Backslashes before
    ordinary characters are removed because Spark rejects them.
    """
    pattern = concat(lit("%"), fold_case(search_text), lit("%"))
    return regexp_replace(pattern, r"(?s)(\\[%_\\])|\\(.)", "$1$2")
