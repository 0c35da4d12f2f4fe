"""Read CSV lines of any length in bounded memory by keeping only the required fields.

An oversized line is read in chunks and reduced to a short line with the same field count and required values,
so it can be parsed and validated like any other line.
"""

import codecs
from collections.abc import Collection, Iterable, Iterator
from itertools import islice
from typing import IO

import numpy as np

# Placeholder for a dropped field value.
TRUNCATION_MARKER = "…".encode()

_MAX_HEADER_NAME_BYTES = 1000
_PREVIEW_BYTES = 1000


def read_line_chunks(
    stream: IO[bytes], prefix: bytes, chunk_bytes: int
) -> Iterator[bytes]:
    """Yield one line in chunks, starting with ``prefix`` and continuing from ``stream``.

    Strips the line terminator. Raises ``UnicodeDecodeError`` if the line is not valid UTF-8.
    """
    decoder = codecs.getincrementaldecoder("utf-8")()
    chunk = prefix
    while not chunk.endswith(b"\n") and (next_chunk := stream.readline(chunk_bytes)):
        # Carry the last byte over to the next chunk, as it may be the first half of a CRLF.
        decoder.decode(chunk[:-1])
        yield chunk[:-1]
        chunk = chunk[-1:] + next_chunk
    decoder.decode(chunk, final=True)
    yield chunk.removesuffix(b"\r\n").removesuffix(b"\n")


def split_fields(chunks: Iterable[bytes], max_bytes: int) -> Iterator[bytes]:
    """Split a chunked line on unquoted commas, preserving quotes and truncating each field to ``max_bytes``."""
    field, in_quotes = b"", False
    for chunk in chunks:
        byte_values = np.frombuffer(chunk, np.uint8)
        start = 0
        quoted_mask = np.logical_xor.accumulate(
            np.append(in_quotes, byte_values == ord('"'))
        )
        for comma_index in np.flatnonzero((byte_values == ord(",")) & ~quoted_mask[1:]):
            yield (field + chunk[start:comma_index])[:max_bytes]
            field, start = b"", comma_index + 1
        field = field + chunk[start : start + max_bytes - len(field)]
        in_quotes = quoted_mask[-1]
    yield field


def shorten_header(
    chunks: Iterable[bytes], required_headers: Collection[str], max_fields: int
) -> bytes:
    """Blank out all names except ``required_headers``. Return an empty header if it exceeds ``max_fields``."""
    header_lookup = {
        variant.encode(): name.encode()
        for name in required_headers
        for variant in (name, f'"{name}"')
    }
    fields = split_fields(chunks, _MAX_HEADER_NAME_BYTES)
    buffer = bytearray()
    for field in islice(fields, max_fields):
        buffer += header_lookup.pop(field, b"") + b","
    return b"" if sum(1 for _ in fields) else bytes(buffer[:-1])


def shorten_line(
    chunks: Iterable[bytes], short_header: bytes, max_bytes: int
) -> tuple[bytes, bool]:
    """Replace non-empty fields that are unnamed in ``short_header`` with a placeholder.

    Returns the shortened line and whether the named fields fit within ``max_bytes``. Once that limit is exceeded,
    long fields are truncated to a preview. Extra fields beyond the header collapse into a single placeholder.
    """
    fields = split_fields(chunks, max_bytes + 1)
    buffer = bytearray()
    remaining_bytes = max_bytes
    for name, field in zip(
        split_fields([short_header], _MAX_HEADER_NAME_BYTES), fields, strict=False
    ):
        if not name:
            field = field and TRUNCATION_MARKER
        elif (remaining_bytes := remaining_bytes - len(field)) < 0:
            field = field[:_PREVIEW_BYTES].decode(errors="ignore").encode()
        buffer += field + b","
    return (
        bytes(buffer + TRUNCATION_MARKER if sum(1 for _ in fields) else buffer[:-1]),
        remaining_bytes >= 0,
    )
