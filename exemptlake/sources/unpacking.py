"""ZIP extraction and XML parsing of returns, run in Python on Arrow batches inside Spark tasks.

Spark has no ZIP codec. Its XML functions either fail the job on malformed input or accept some of
it, and find elements only at fixed paths. These helpers only extract raw strings; Spark does all
casting, validation and matching.
"""

from __future__ import annotations

import lzma
import struct
import sys
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The XML element for one officer, director or key employee, and the child elements to extract.
PERSON_GROUP_TAG = "Form990PartVIISectionAGrp"
PERSON_TAGS = (
    "PersonNm",
    "TitleTxt",
    "AverageHoursPerWeekRt",
    "OfficerInd",
    "KeyEmployeeInd",
    "ReportableCompFromOrgAmt",
    "ReportableCompFromRltdOrgAmt",
    "OtherCompensationAmt",
)

MEMBER_SCHEMA = pa.schema(
    {
        "position": pa.int32(),
        "member_name": pa.string(),
        "status": pa.string(),
        "xml_text": pa.string(),
    }
)
RETURN_SCHEMA = pa.schema(
    {
        "well_formed": pa.bool_(),
        "filer": pa.string(),
        "period_end": pa.string(),
        "person_groups": pa.int32(),
        "groups": pa.list_(pa.struct(dict.fromkeys(PERSON_TAGS, pa.string()))),
    }
)

# Extracted members are flushed as a batch once they total this many characters.
BATCH_CHARACTERS = 16_000_000

# Exceptions raised by ZIP files that are corrupt, encrypted or use unsupported compression.
_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    MemoryError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def _extract_member(
    archive: zipfile.ZipFile, entry: zipfile.ZipInfo, max_bytes: int
) -> dict:
    if entry.file_size > max_bytes:
        return {"status": "damaged"}
    try:
        # An explicit length bounds the read even if the member's declared size is wrong.
        with archive.open(entry) as member:
            return {
                "status": "ok",
                "xml_text": member.read(entry.file_size + 1).decode(),
            }
    except UnicodeDecodeError:
        return {"status": "not_utf8"}
    except _ZIP_ERRORS:
        return {"status": "damaged"}


def _iter_members(content: pa.Buffer | None, max_bytes: int) -> Iterator[dict]:
    try:
        archive = zipfile.ZipFile(pa.BufferReader(content or b""))
    except _ZIP_ERRORS:
        yield {"position": 0, "status": "bad_archive"}
        return
    for position, entry in enumerate(archive.infolist(), start=1):
        extracted = _extract_member(archive, entry, max_bytes)
        yield {"position": position, "member_name": entry.filename, **extracted}


def _chunk_members(members: Iterable[dict]) -> Iterator[list[dict]]:
    chunk, char_count = [], 0
    for member in members:
        chunk.append(member)
        char_count += len(member.get("xml_text", ""))
        if char_count >= BATCH_CHARACTERS:
            yield chunk
            chunk, char_count = [], 0
    if chunk:
        yield chunk


def _concat_columns(left: pa.RecordBatch, right: pa.RecordBatch) -> pa.RecordBatch:
    return pa.record_batch(
        left.columns + right.columns, left.schema.names + right.schema.names
    )


def unzip_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Explode each row's ``zip_bytes`` into one ``MEMBER_SCHEMA`` row per archive member."""
    for batch in batches:
        archives = batch.drop_columns("zip_bytes")
        members = (
            {"row": row_index, **member}
            for row_index, content in enumerate(batch["zip_bytes"])
            for member in _iter_members(content.as_buffer(), max_bytes)
        )
        for chunk in _chunk_members(members):
            archive_rows = archives.take([member["row"] for member in chunk])
            yield _concat_columns(
                archive_rows, pa.RecordBatch.from_pylist(chunk, MEMBER_SCHEMA)
            )


def _extract_return_fields(xml: pa.Buffer | None, with_people: bool) -> dict:
    # The bytes are UTF-8 regardless of the declared encoding. The parser skips a byte-order mark.
    parser = ElementTree.XMLParser(encoding="utf-8")
    document = ElementTree.Element("document")
    try:
        document.append(ElementTree.fromstring(xml or b"", parser))
    except ElementTree.ParseError:
        return {"well_formed": False}
    groups = document.findall(".//{*}" + PERSON_GROUP_TAG)
    return {
        "well_formed": True,
        "filer": document.findtext(".//{*}Filer/{*}EIN"),
        "period_end": document.findtext(".//{*}TaxPeriodEndDt"),
        "person_groups": len(groups),
        # Iterate over children in reverse to keep the first occurrence of a duplicate tag.
        "groups": [
            {child.tag.rpartition("}")[2]: child.text for child in group[::-1]}
            for group in (groups if with_people else ())
        ],
    }


def parse_batches(
    batches: Iterable[pa.RecordBatch], with_people: bool
) -> Iterator[pa.RecordBatch]:
    """Parse each row's ``xml_text`` and replace it with the ``RETURN_SCHEMA`` columns."""
    for batch in batches:
        returns = [
            _extract_return_fields(text.as_buffer(), with_people)
            for text in batch["xml_text"]
        ]
        parsed = pa.RecordBatch.from_pylist(returns, RETURN_SCHEMA)
        yield _concat_columns(batch.drop_columns("xml_text"), parsed)
