"""Pack an airport code and its state code into a single 64-bit integer.

Spark uses hash aggregation only when all aggregation buffers are fixed-width, and otherwise sorts its entire input.
The upper seven bytes store both codes. The low byte stores their sizes in four bits each: 0 for null, or length + 1.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Marks codes that are too long to pack. It is greater than any packed value, so a max aggregation detects it.
TOO_LONG_SENTINEL = 2**63 - 1

_TEXT_BYTES = 7


def pack_place(airport_col: str, state_col: str) -> Column:
    """Pack two code columns into a long, or return ``TOO_LONG_SENTINEL`` if they do not fit. Never null."""
    airport_size, state_size = (
        F.coalesce(F.octet_length(code) + 1, F.lit(0))
        for code in (airport_col, state_col)
    )
    text = F.concat_ws("", airport_col, state_col)
    text_as_long = F.conv(F.concat(F.lit("0"), F.hex(text)), 16, 10).try_cast("long")
    packed = F.shiftleft(text_as_long, 8) + 16 * airport_size + state_size
    return F.when(F.octet_length(text) <= _TEXT_BYTES, packed).otherwise(
        TOO_LONG_SENTINEL
    )


def unpack_place(place_col: str, airport_col: str, state_col: str) -> dict[str, Column]:
    """Unpack ``place_col`` into airport and state codes, keyed by the given output column names."""
    airport_len, state_len = (
        F.shiftright(place_col, shift).bitwiseAND(15).cast("int") - 1
        for shift in (4, 0)
    )
    text = F.unhex(F.hex(F.shiftrightunsigned(place_col, 8) + 2 ** (8 * _TEXT_BYTES)))

    def extract(length: Column, trailing_bytes: Column | int) -> Column:
        return F.when(
            length >= 0,
            F.substring(text, -length - trailing_bytes, length).cast("string"),
        )

    return {
        airport_col: extract(airport_len, F.greatest(state_len, F.lit(0))),
        state_col: extract(state_len, 0),
    }
