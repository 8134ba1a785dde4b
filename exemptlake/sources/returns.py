"""Parse the filer, tax year and personnel from e-filed returns (Form 990 XML)."""

from __future__ import annotations

from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    nullif,
    posexplode,
    regexp_extract,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from exemptlake.functions.columns import coalesce_empty
from exemptlake.functions.finance import tax_year
from exemptlake.functions.text import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    normalize_ein,
    strip,
)
from exemptlake.sources.unpacking import RETURN_SCHEMA, parse_batches

# XML value of a checked checkbox.
_CHECKBOX_CHECKED = "X"


def _parse_number(text: Column, pattern: str, sql_type: str) -> Column:
    """Parse a numeric element: 0 if missing or empty, null if invalid or out of range."""
    digits = when(text != "", regexp_extract(text, pattern, 1)).otherwise("0")
    return digits.try_cast(sql_type)


def _parse_person(group: Column) -> Column:
    def parse_amount(tag: str) -> Column:
        return _parse_number(group[tag], INTEGER_PATTERN, "bigint")

    return struct(
        strip(group["PersonNm"]).alias("person_name"),
        strip(coalesce_empty(group["TitleTxt"])).alias("title"),
        parse_amount("ReportableCompFromOrgAmt").alias("compensation"),
        parse_amount("ReportableCompFromRltdOrgAmt").alias("related_comp"),
        parse_amount("OtherCompensationAmt").alias("other_comp"),
        _parse_number(
            group["AverageHoursPerWeekRt"], NUMBER_PATTERN, "decimal(5,1)"
        ).alias("hours_per_week"),
        group["OfficerInd"].eqNullSafe(_CHECKBOX_CHECKED).alias("is_officer"),
        group["KeyEmployeeInd"].eqNullSafe(_CHECKBOX_CHECKED).alias("is_key_employee"),
    )


@cache
def _parse_named_people() -> Column:
    return transform(
        F.filter("groups", lambda group: group["PersonNm"] != ""), _parse_person
    )


def parse_returns(documents: DataFrame, with_people: bool = True) -> DataFrame:
    """Replace ``xml_text`` with ``well_formed``, ``ein``, ``tax_year`` and ``person_groups``.

    ``with_people`` adds ``people``, the named persons in document order, and ``bad_number``, which
    marks the whole return invalid if any of their numeric fields fails to parse. XML namespaces
    are ignored, and malformed XML produces nulls rather than an error.
    """
    passthrough_schema = documents.drop("xml_text").schema
    schema = StructType([*passthrough_schema, *from_arrow_schema(RETURN_SCHEMA)])
    raw = documents.mapInArrow(partial(parse_batches, with_people=with_people), schema)
    header = [
        *passthrough_schema.names,
        "well_formed",
        normalize_ein("filer").alias("ein"),
        nullif(tax_year("period_end").cast("int"), lit(0)).alias("tax_year"),
        "person_groups",
    ]
    if not with_people:
        return raw.select(*header)
    bad_number = expr(
        """
        exists(people, person -> person.compensation IS NULL OR person.related_comp IS NULL
                              OR person.other_comp IS NULL OR person.hours_per_week IS NULL)"""
    )
    return raw.select(*header, _parse_named_people().alias("people")).withColumn(
        "bad_number", bad_number
    )


def parse_return_files(files: DataFrame, with_people: bool = True) -> DataFrame:
    """Parse returns that landed as standalone XML files, deduplicated by ``file_id``."""
    documents = files.select("file_id", "xml_text").dropDuplicates(["file_id"])
    return parse_returns(documents, with_people)


def explode_officers(returns: DataFrame) -> DataFrame:
    """Explode parsed returns to one row per named person, skipping returns with ``bad_number``.

    ``position`` is the person's 1-based index within the return.
    """
    passthrough_columns = returns.drop(
        "well_formed", "person_groups", "people", "bad_number"
    ).columns
    # Avoid a filter: predicate pushdown would duplicate the expression that parses ``people``.
    people = posexplode(when(~col("bad_number"), col("people")))
    return returns.select(*passthrough_columns, people.alias("index", "person")).select(
        *passthrough_columns, (col("index") + 1).alias("position"), "person.*"
    )
