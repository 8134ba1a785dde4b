"""Strict parsing of JSON strings into Spark's variant type."""

from __future__ import annotations

import json
import sys
import uuid

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    concat,
    lit,
    octet_length,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import VariantType
from pyspark.sql.variant_utils import VariantBuilder

from exemptlake.functions.columns import ColumnOrName, as_column

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SENTINEL = uuid.uuid4().hex
# Spark's parser rejects numbers over 1,000 characters, keys over 50,000 and strings over
# 20 million. Input shorter than the smallest limit cannot hit any of them.
_MIN_PARSER_LIMIT = 1_000
_MAX_DECIMAL_DIGITS = 38
# Maximum variant size supported by Spark.
MAX_VARIANT_BYTES = 128 * 1024 * 1024


def _parse_in_spark(json_col: ColumnOrName) -> Column:
    """Parse JSON with Spark's native parser, rejecting trailing content.

    Spark ignores anything after the first value, so the input is wrapped in an array with a random
    sentinel. The input is a single complete value only if the sentinel is the second element.
    """
    wrapped = try_parse_json(concat(lit("["), json_col, lit(f',"{_SENTINEL}"]')))

    def unwrap(pair: Column) -> Column:
        is_single_value = try_variant_get(pair, "$[1]", "string") == _SENTINEL
        return when(is_single_value, try_variant_get(pair, "$[0]", "variant"))

    # Bind the array to a lambda variable so it isn't reparsed for each reference.
    return transform(array(wrapped), unwrap)[0]


class _LargeVariantBuilder(VariantBuilder):
    """Variant builder using the format's 4-byte offsets. PySpark's default is limited to 16 MiB."""

    def _get_integer_size(self, value: int) -> int:
        return 4


def _parse_int_or_string(digits: str) -> int | str:
    return int(digits) if len(digits.lstrip("-")) <= _MAX_DECIMAL_DIGITS else digits


def _parse_in_python(texts: pa.Array) -> pa.Array:
    def parse(text: str) -> dict | None:
        try:
            normalized = json.dumps(
                json.loads(text, parse_int=_parse_int_or_string), allow_nan=False
            )
            value, metadata = _LargeVariantBuilder(MAX_VARIANT_BYTES).build(normalized)
        except (ValueError, RecursionError):
            return None
        return {"value": value, "metadata": metadata}

    variants = [text and parse(text) for text in texts.to_pylist()]
    return pa.array(variants, to_arrow_type(VariantType()))


def with_parsed_json(
    df: DataFrame,
    output_col: str,
    json_col: ColumnOrName,
    path: str = "",
    as_type: str = "variant",
) -> DataFrame:
    """Add a column with the JSON value at ``path``, or null on invalid JSON or a type mismatch.

    Long inputs that Spark rejects fall back to a Python parser, which has no limit on value
    length. The fallback keeps integers that exceed decimal precision as strings of digits.
    Input exceeding ``MAX_VARIANT_BYTES`` or 1,000 nesting levels is treated as invalid JSON.
    """
    needs_fallback = col(output_col).isNull() & (
        octet_length(json_col) > _MIN_PARSER_LIMIT
    )
    # Mark the UDF nondeterministic so Spark doesn't inline the parse into each downstream filter.
    fallback_udf = arrow_udf(_parse_in_python, VariantType()).asNondeterministic()
    fallback_value = fallback_udf(when(needs_fallback, as_column(json_col)))
    value = try_variant_get(coalesce(output_col, fallback_value), f"${path}", as_type)
    return df.withColumn(output_col, _parse_in_spark(json_col)).withColumn(
        output_col, value
    )
