"""NTEE sector codes, such as E22, and their display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    create_map,
    lit,
    substring,
    try_element_at,
)

from exemptlake.functions.columns import ColumnOrName

# Display labels for the sector letters that health organizations file under.
SECTOR_LABELS = {
    "E": "Health – General",
    "F": "Mental Health",
    "G": "Disease & Disorders",
    "H": "Medical Research",
    "I": "Crime & Legal",
    "J": "Employment",
    "K": "Food & Nutrition",
    "L": "Housing",
    "M": "Public Safety",
    "P": "Human Services",
    "Q": "International",
    "T": "Philanthropy",
}
_SEPARATOR = " — "


def ntee_letter(code: ColumnOrName) -> Column:
    """Return the first character of a sector code, preserving empty strings and nulls."""
    return substring(code, 1, 1)


def _lookup_label(code: ColumnOrName) -> Column:
    label_map = create_map(
        *(lit(text) for entry in SECTOR_LABELS.items() for text in entry)
    )
    return try_element_at(label_map, ntee_letter(code))


def facet_label(code: ColumnOrName) -> Column:
    """Format a sector letter and label for a search facet. The label defaults to the letter."""
    letter = ntee_letter(code)
    return concat(letter, lit(_SEPARATOR), coalesce(_lookup_label(code), letter))


def detail_label(code: ColumnOrName) -> Column:
    """Format the full code followed by its label, if any. Return '' for a missing code."""
    return concat_ws(_SEPARATOR, code, _lookup_label(code))
