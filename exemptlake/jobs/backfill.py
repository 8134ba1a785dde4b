"""Backfill promoted columns of the filings table from its stored raw JSON, without refetching."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import length, when

from exemptlake.functions.json_parsing import with_parsed_json
from exemptlake.functions.json_values import (
    variant_struct_type,
    coerce_amount,
    to_string_or_digits,
    truncate_to_integer,
    coerce_boolean,
)
from exemptlake.schema import FILINGS, PROMOTED_FIELDS
from exemptlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def backfill_from_json(filings: DataFrame) -> DataFrame:
    """Populate each promoted column from the key of the same name in ``raw_json``.

    Values that are missing, unparseable or too large for their column become null.
    """
    columns = {
        name: truncate_to_integer(coerce_amount(f"fields.{name}"), data_type)
        for name, data_type in PROMOTED_FIELDS.items()
        if data_type == "bigint"
    }
    columns["unrelbusinc"] = coerce_boolean("fields.unrelbusinc")
    code = to_string_or_digits("fields.nonpfrea")
    columns["nonpfrea"] = when(length(code) <= FILINGS.max_lengths["nonpfrea"], code)
    parsed = with_parsed_json(
        filings, "fields", "raw_json", as_type=variant_struct_type(PROMOTED_FIELDS)
    )
    return parsed.withColumns(columns).drop("fields")


def backfill_filing_fields(warehouse: Warehouse) -> int:
    """Rewrite the filings table with the promoted columns populated and return its row count.

    The backfill is idempotent and runs in a single pass without a shuffle.
    """
    warehouse.replace(FILINGS, backfill_from_json(warehouse.read(FILINGS)))
    row_count = warehouse.read(FILINGS).count()
    log.info("Backfilled %d filings", row_count)
    return row_count
