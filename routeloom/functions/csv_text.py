"""Column expressions for strict parsing of CSV lines.

Spark's CSV reader applies a schema by position and does not report why a line failed. These expressions
support a different column order per file and an error reason per malformed line, and run entirely in the JVM.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType

# Possessive quantifiers avoid deep regex recursion on fields with thousands of characters.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
_SIMPLE_QUOTES_PATTERN = r'\A[^"]*+(?:(?<![^,])"[^",]*+"(?![^,])[^"]*+)*+\z'
_INTEGER_PATTERN = r"(?:-?[0-9]++(?:\.0++)?)?"
_DECIMAL_PATTERN = r"(?:-?[0-9]++(?:\.[0-9]++)?)?"


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields. A trailing comma adds an empty field.

    Most lines have no embedded commas or quotes and use a plain split, which is twice as fast.
    """
    fast_path = F.split(F.replace(line, F.lit('"')), ",")
    fallback = F.transform(
        F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD_PATTERN), 1),
        _unquote,
    )
    return F.when(line.rlike(_SIMPLE_QUOTES_PATTERN), fast_path).otherwise(fallback)


def are_plain_numbers(dtypes: Mapping[str, DataType]) -> Column:
    """Check whether each given string column is empty or a plain decimal number matching its data type.

    ``1.00`` is a valid integer and ``1.50`` is not. ``1e3``, ``+1`` and ``NaN`` are rejected.
    """
    pattern = ",".join(
        _INTEGER_PATTERN if isinstance(dt, IntegralType) else _DECIMAL_PATTERN
        for dt in dtypes.values()
    )
    return F.concat_ws(",", *dtypes).rlike(rf"\A{pattern}\z")


def try_cast_text(raw_col: str, dtype: DataType) -> Column:
    """Cast a string column to ``dtype``, returning null if the value is empty or the cast fails."""
    value_expr = (
        f"substring_index(`{raw_col}`, '.', 1)"
        if isinstance(dtype, IntegralType)
        else f"`{raw_col}`"
    )
    return F.expr(
        f"if(`{raw_col}` = '', NULL, try_cast({value_expr} AS {dtype.simpleString()}))"
    )


def has_overflow(raw_col: str, parsed_col: str, dtype: DataType) -> Column:
    """Check whether the plain number in ``raw_col`` overflowed when cast into ``parsed_col``."""
    if isinstance(dtype, IntegralType):
        return F.expr(f"`{parsed_col}` IS NULL AND `{raw_col}` != ''")
    return F.expr(f"abs(`{parsed_col}`) = double('inf')")


def _unquote(field: Column) -> Column:
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )
