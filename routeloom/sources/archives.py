"""Read downloaded zip archives, each containing one CSV file of tickets or coupons.

A zip member is not splittable, so a single task must decompress it. That task only splits the text into
line-aligned chunks, which are then shuffled and parsed across all executors. This keeps a large archive
from exhausting a task's memory or being parsed on a single core. Oversized lines are reduced to their
required fields for the same reason.
"""

import codecs
import io
import lzma
import zipfile
import zlib
from collections.abc import Iterator, Sequence
from typing import IO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from routeloom.functions.logic import first_match
from routeloom.functions.periods import has_period_mismatch
from routeloom.schemas import (
    CSV_HEADERS,
    CSV_SCHEMAS,
    FLAG,
    INT,
    LONG,
    TEXT,
    build_schema,
)
from routeloom.sources.csv_files import (
    is_data_line,
    add_field_positions,
    parse_by_position,
)
from routeloom.sources.long_lines import read_line_chunks, shorten_header, shorten_line

_ARCHIVE_SCHEMA = build_schema(
    archive_name=TEXT, kind=TEXT, file_year=INT, file_quarter=INT
)
_CHUNK_SCHEMA = build_schema(
    _ARCHIVE_SCHEMA, header=TEXT, first_line_no=LONG, text=TEXT, is_cut=FLAG
)
_UNREADABLE_CHUNK = {"text": None}
_COMBINED_CSV_SCHEMA = build_schema(
    **{
        field.name: field.dataType
        for schema in CSV_SCHEMAS.values()
        for field in schema
    }
)

ARCHIVE_COLUMNS = tuple(_ARCHIVE_SCHEMA.names)
ARCHIVE_STATUS_SCHEMA = build_schema(
    _ARCHIVE_SCHEMA, status=TEXT, n_rows=LONG, n_bad=LONG, n_off_period=LONG
)
CHUNK_BYTES = 1 << 20

# Lines above this size are read in chunks instead of being loaded fully into memory.
MAX_LINE_BYTES = 64 << 20

# Captures kind, year and quarter from a file name such as ``...Coupon_2019_3.zip`` or ``Ticket_2019_Q3.ZIP``.
ARCHIVE_NAME_PATTERN = r"(?i)(ticket|coupon)s?_([0-9]{4})_q?([1-4])(?![0-9]).*\.zip$"

# Exceptions that the standard library raises for a corrupt, encrypted or incorrectly encoded archive.
_CORRUPT_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
    OverflowError,
)


def read_archive_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the zip files under ``input_dir``, extracting kind, year and quarter from their names.

    Files that do not match ``ARCHIVE_NAME_PATTERN`` are skipped. ``plans.workflows.ingest_folder`` reports them.
    """
    files = spark.read.format("binaryFile").load(input_dir, recursiveFileLookup=True)
    file_name = F.col("_metadata.file_name")
    return files.where(file_name.rlike(ARCHIVE_NAME_PATTERN)).select(
        file_name.alias("archive_name"),
        F.lower(F.regexp_extract(file_name, ARCHIVE_NAME_PATTERN, 1)).alias("kind"),
        F.regexp_extract(file_name, ARCHIVE_NAME_PATTERN, 2)
        .try_cast("int")
        .alias("file_year"),
        F.regexp_extract(file_name, ARCHIVE_NAME_PATTERN, 3)
        .try_cast("int")
        .alias("file_quarter"),
        F.col("content").alias("zip_bytes"),
    )


def unpack_archives(archives: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Parse archives into one row per line, with both ticket and coupon columns and at least one row per archive.

    ``is_data`` distinguishes data lines from headers and empty lines. ``reason`` is null for a valid line and
    ``unreadable`` on the row that marks a corrupt archive. Only invalid lines retain their ``line_text``.

    The same validation rules apply to lines of any length. Above ``MAX_LINE_BYTES``, ``line_text`` omits unused
    field values, and the line is rejected as ``too_long`` if the required fields alone exceed that size.
    """
    required_headers = F.coalesce(
        *[
            F.when(F.col("kind") == kind, F.lit(_get_required_headers(kind)))
            for kind in CSV_SCHEMAS
        ]
    )
    chunks = (
        archives.select(*ARCHIVE_COLUMNS, "zip_bytes")
        .mapInArrow(
            lambda batches: _decompress_archives(batches, chunk_bytes), _CHUNK_SCHEMA
        )
        .hint("rebalance", "archive_name", "first_line_no")
    )
    lines = (
        add_field_positions(chunks, "header", required_headers)
        .select(
            "*", F.posexplode_outer(F.split("text", "\n")).alias("offset", "line_text")
        )
        .withColumn("line_no", F.col("first_line_no") + F.col("offset"))
        .select(
            *ARCHIVE_COLUMNS, "line_no", "line_text", "is_cut", "n_fields", "positions"
        )
    )
    is_too_long = F.col("is_cut") & (
        F.isnull("reason") | ~F.col("reason").isin("header", "field_count")
    )
    reason = first_match(
        {"unreadable": F.isnull("line_text"), "too_long": is_too_long}, F.col("reason")
    )
    return (
        parse_by_position(lines, _COMBINED_CSV_SCHEMA)
        .withColumns(
            {"is_data": F.coalesce(is_data_line(), F.lit(False)), "reason": reason}
        )
        .withColumn("line_text", F.when(F.isnotnull("reason"), F.col("line_text")))
        .drop("is_cut")
    )


def validate_archives(lines: DataFrame) -> DataFrame:
    """Return each unpacked archive's status and its counts of valid lines, invalid lines and period mismatches.

    The status is ``unreadable``, ``bad_header``, ``wrong_period`` or ``ok``. An archive of unknown
    kind is unreadable. The counts are null for the first two statuses.
    """
    is_valid = F.col("is_data") & F.isnull("reason")
    counts = {
        "n_rows": F.count_if(is_valid),
        "n_bad": F.count_if(F.col("is_data") & F.isnotnull("reason")),
        "n_off_period": F.count_if(is_valid & has_period_mismatch()),
    }
    is_unreadable = F.count_if(F.col("reason") == "unreadable") > 0
    has_bad_header = F.count_if(F.col("reason") == "header") > 0
    failures = {
        "unreadable": is_unreadable,
        "bad_header": has_bad_header,
        "wrong_period": counts["n_off_period"] > 0,
    }
    return lines.groupBy(*ARCHIVE_COLUMNS).agg(
        first_match(failures, "ok").alias("status"),
        *[
            F.when(~(is_unreadable | has_bad_header), count).alias(name)
            for name, count in counts.items()
        ],
    )


def _get_required_headers(kind: str) -> list[str | None]:
    return [
        CSV_HEADERS[name] if name in CSV_SCHEMAS[kind].names else None
        for name in _COMBINED_CSV_SCHEMA.names
    ]


def _decompress_archives(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Decompress archives into chunk rows, yielding record batches with roughly ``chunk_bytes`` of text each."""
    schema = to_arrow_schema(_CHUNK_SCHEMA)
    for batch in batches:
        buffer, buffer_size = [], 0
        for archive, payload in zip(
            batch.select(ARCHIVE_COLUMNS).to_pylist(), batch["zip_bytes"], strict=True
        ):
            kind = archive["kind"]
            for chunk in (
                _read_chunks(payload.as_py(), kind, chunk_bytes)
                if kind in CSV_SCHEMAS
                else [_UNREADABLE_CHUNK]
            ):
                buffer.append(archive | chunk)
                buffer_size += len(chunk["text"] or "")
                if buffer_size >= chunk_bytes:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffer_size = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _read_chunks(payload: bytes, kind: str, chunk_bytes: int) -> Iterator[dict]:
    """Yield the CSV member in line-aligned chunks. A chunk with null text marks the archive as unreadable.

    A checksum mismatch is only detected at the end of the member, so that marker may follow valid chunks.
    """
    try:
        with zipfile.ZipFile(io.BytesIO(payload)) as archive:
            members = [
                member
                for member in archive.infolist()
                if member.filename.endswith(".csv")
            ]
            if len(members) != 1:
                raise zipfile.BadZipFile("expected exactly one CSV member")
            with archive.open(members[0]) as stream:
                yield from _split_into_chunks(
                    stream,
                    [name for name in _get_required_headers(kind) if name],
                    chunk_bytes,
                )
    except _CORRUPT_ARCHIVE_ERRORS:
        yield _UNREADABLE_CHUNK


def _split_into_chunks(
    stream: IO[bytes], required_headers: Sequence[str], chunk_bytes: int
) -> Iterator[dict]:
    """Split a CSV stream into line-aligned chunks. Each oversized line is shortened on read and yielded separately."""
    header_chunks = read_line_chunks(
        stream,
        stream.readline(len(codecs.BOM_UTF8)).removeprefix(codecs.BOM_UTF8),
        chunk_bytes,
    )
    header = shorten_header(header_chunks, required_headers, MAX_LINE_BYTES)
    chunk = {"header": header.decode(), "first_line_no": 1}
    yield chunk | {"text": header.decode()}
    chunk["first_line_no"] += 1
    while block := stream.read(chunk_bytes) + (
        line_tail := stream.readline(MAX_LINE_BYTES)
    ):
        split_offset = (
            block.rfind(b"\n") + 1 if len(line_tail) >= MAX_LINE_BYTES else len(block)
        )
        yield chunk | {"text": _decode(block[:split_offset])}
        chunk["first_line_no"] += block.count(b"\n")
        if split_offset < len(block):
            line, within_limit = shorten_line(
                read_line_chunks(stream, block[split_offset:], chunk_bytes),
                header,
                MAX_LINE_BYTES,
            )
            yield chunk | {"text": line.decode(), "is_cut": not within_limit}
            chunk["first_line_no"] += 1


def _decode(lines: bytes) -> str:
    return lines.replace(b"\r\n", b"\n").removesuffix(b"\n").decode("utf-8")
