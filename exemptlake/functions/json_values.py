"""Type coercion for loosely typed JSON.

Sources may send the same field as a number, string or boolean, or omit it. Coercion depends on
the source type: the number 0 becomes an empty string, while the string "0" is kept. JSON is
therefore parsed into Spark's variant type, which preserves the source type.

Converters take the name of a variant column or struct field. Mappings apply them to dozens of
fields, so each is built as a single SQL expression to reduce JVM round trips.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    nullif,
    schema_of_variant,
    when,
)

from exemptlake.functions.columns import ColumnOrName
from exemptlake.functions.text import INTEGER_PATTERN, NUMBER_PATTERN, strip


def variant_struct_type(keys: Iterable[str]) -> str:
    """Build a DDL struct type that extracts ``keys`` from a JSON object as variants in one pass."""
    return f"struct<{', '.join(f'{key}: variant' for key in keys)}>"


def json_type(field: str) -> Column:
    """Return the JSON type name: string, number, boolean, null, array or object."""
    return expr(f"""
        CASE substring_index(schema_of_variant({field}), '<', 1)
            WHEN 'BIGINT' THEN 'number'
            WHEN 'STRING' THEN 'string'
            WHEN 'VOID' THEN 'null'
            WHEN 'BOOLEAN' THEN 'boolean'
            WHEN 'ARRAY' THEN 'array'
            WHEN 'OBJECT' THEN 'object'
            ELSE 'number'
        END""")


def to_string_or_digits(field: str) -> Column:
    """Cast a string or integer variant to a string, returning null for other types.

    Integers that overflow bigint are stored as decimals with 19 or more digits.
    """
    return expr(rf"""
        IF(schema_of_variant({field}) RLIKE r'^(STRING|BIGINT|DECIMAL\((19|[23]\d),0\))',
           CAST({field} AS string), NULL)""")


def coerce_text(field: str) -> Column:
    """Coerce a value to a string. Missing, null, zero, false and empty containers become ''."""
    return expr(f"""
        CASE WHEN schema_of_variant({field}) = 'STRING' THEN CAST({field} AS string)
             WHEN to_json({field}) NOT IN ('null', '0', '0.0', 'false', '[]', '{{}}')
                 THEN to_json({field})
             ELSE ''
        END""")


def coalesce_text(preferred: str, fallback: str) -> Column:
    """Apply ``coerce_text`` to ``preferred``, or to ``fallback`` if the result is empty."""
    return coalesce(nullif(coerce_text(preferred), lit("")), coerce_text(fallback))


def _parse_number(field: str, string_pattern: str) -> Column:
    return expr(f"""
        IF(schema_of_variant({field}) = 'STRING',
           try_cast(regexp_extract(CAST({field} AS string), r'{string_pattern}') AS double),
           try_cast({field} AS double))""")


def coerce_amount(field: str) -> Column:
    """Coerce a number, boolean, or decimal or scientific string to a double; otherwise null."""
    return _parse_number(field, NUMBER_PATTERN)


def coerce_int(field: str) -> Column:
    """Coerce like ``coerce_amount``, but strings must be integers: accepts 12.7 but not "12.7"."""
    return _parse_number(field, INTEGER_PATTERN)


def truncate_to_integer(number: ColumnOrName, integer_type: str) -> Column:
    """Truncate a double toward zero, returning null if it overflows ``integer_type``.

    2^63 is handled explicitly because the cast alone would clamp it to the maximum bigint.
    """
    return nullif(number, lit(2.0**63)).try_cast(integer_type)


def coerce_boolean(field: str) -> Column:
    """Parse a JSON boolean or a Y/N string, ignoring case and padding; otherwise return null."""
    text = col(field).cast("string")
    stripped = strip(text)
    return (
        when(schema_of_variant(field) == "BOOLEAN", text == "true")
        .when(stripped.isin("Y", "y"), True)
        .when(stripped.isin("N", "n"), False)
    )
