"""Parse raw CSV files with varying layouts by header name, recording a rejection reason for each invalid line."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from routeloom.execution import broadcast_if_small
from routeloom.functions.csv_text import (
    are_plain_numbers,
    try_cast_text,
    has_overflow,
    split_fields,
)
from routeloom.functions.logic import any_of, first_match
from routeloom.schemas import CSV_HEADERS
from routeloom.sources.stages import staged, write_report
from routeloom.sources.storage import new_scratch_path

MAX_BROADCAST_FILES = 200_000


def read_lines(spark: SparkSession, path: str, name_pattern: str = "") -> DataFrame:
    """Read the matching text files under ``path`` into ``file_name, line_no, line_text`` rows, numbered from 1.

    Large files are still read in parallel: each input split numbers its own lines, offset by the line
    counts of the preceding splits.
    """
    files = spark.read.text(path, recursiveFileLookup=True).filter(
        F.col("_metadata.file_name").rlike(name_pattern)
    )
    lines = files.select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split_start"),
        F.monotonically_increasing_id().alias("position"),
        F.col("value").alias("line_text"),
    )
    file_window = Window.partitionBy("file_name").orderBy("split_start")
    line_offset = F.sum("n_lines").over(file_window) - F.col("n_lines")
    splits = (
        lines.groupBy("file_name", "split_start")
        .agg(F.count("*").alias("n_lines"), F.min("position").alias("first_position"))
        .select(
            "file_name",
            "split_start",
            (line_offset - F.col("first_position") + 1).alias("shift"),
        )
    )
    return lines.join(
        broadcast_if_small(splits, MAX_BROADCAST_FILES), ["file_name", "split_start"]
    ).select(
        "file_name", (F.col("position") + F.col("shift")).alias("line_no"), "line_text"
    )


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``path``, ``length`` and ``file_name`` of each file under ``path`` without reading its contents."""
    files = spark.read.format("binaryFile").load(path, recursiveFileLookup=True)
    return files.select("path", "length", "_metadata.file_name")


def load_lines(
    lines: DataFrame, schema: StructType, quarantine_dir: str | None = None
) -> DataFrame:
    """Return valid lines as typed rows and write invalid lines to ``quarantine_dir`` or a new scratch directory.

    Each line is parsed once into a staging table that feeds both outputs. The quarantine path is logged.
    """
    invalid_line_text = F.when(F.isnotnull("reason"), F.col("line_text"))
    parsed = staged(
        parse_files(lines, schema).withColumn("line_text", invalid_line_text)
    )
    write_report(
        bad_lines(parsed),
        f"{quarantine_dir or new_scratch_path(lines.sparkSession)}/bad_lines",
    )
    return good_lines(parsed)


def parse_files(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse each data line using the header in line 1 of its file.

    Each column in ``schema`` is looked up by its ``CSV_HEADERS`` entry, falling back to the column
    name. The result adds these columns and ``reason``, which is null for a valid line.
    """
    required_headers = F.lit([CSV_HEADERS.get(name, name) for name in schema.names])
    layouts = add_field_positions(
        lines.filter(F.col("line_no") == 1), "line_text", required_headers
    )
    layouts = layouts.select("file_name", "n_fields", "positions")
    data_lines = lines.filter(is_data_line()).join(
        broadcast_if_small(layouts, MAX_BROADCAST_FILES), "file_name", "left"
    )
    return parse_by_position(data_lines, schema)


def good_lines(parsed: DataFrame) -> DataFrame:
    """Return the successfully parsed lines as typed rows."""
    return parsed.filter(F.col("reason").isNull()).drop("reason", "line_text")


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Return the invalid lines with their original text and rejection reason."""
    return parsed.filter(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "reason", "line_text"
    )


def is_data_line() -> Column:
    """Return a predicate that excludes headers and empty lines."""
    return (F.col("line_no") > 1) & (F.col("line_text") != "")


def add_field_positions(
    df: DataFrame, header_column: str, required_headers: Column
) -> DataFrame:
    """Add the header's field count as ``n_fields`` and the indexes of ``required_headers`` as ``positions``.

    ``positions`` is null if a required header is missing. A null entry in ``required_headers`` marks a column
    that is not required for this file and is read as empty.
    """
    with_names = _evaluate_once(df, names=split_fields(F.col(header_column)))
    positions = F.transform(
        required_headers, lambda name: (F.array_position("names", name) - 1).cast("int")
    )
    valid_positions = F.when(F.array_min(positions) >= 0, positions)
    return _evaluate_once(
        with_names, n_fields=F.size("names"), positions=valid_positions
    ).drop("names")


def parse_by_position(lines: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``line_text`` using the layout from :func:`add_field_positions`, adding typed columns and ``reason``."""
    passthrough_columns = [
        name for name in lines.columns if name not in ("n_fields", "positions")
    ]
    raw_columns = {name: f"{name}_text" for name in schema.names}
    numeric_fields = [
        field for field in schema if isinstance(field.dataType, NumericType)
    ]

    df = _evaluate_once(lines, fields=split_fields(F.col("line_text"))).selectExpr(
        *passthrough_columns,
        "positions IS NULL AS lacks_header",
        "size(fields) != n_fields AS is_ragged",
        *[
            f"coalesce(get(fields, get(positions, {i})), '') AS `{name}`"
            for i, name in enumerate(raw_columns.values())
        ],
    )
    df = df.withColumns(
        {
            field.name: try_cast_text(raw_columns[field.name], field.dataType)
            for field in schema
        }
    )
    has_valid_format = are_plain_numbers(
        {raw_columns[field.name]: field.dataType for field in numeric_fields}
    )
    failures = {
        "header": F.col("lacks_header"),
        "field_count": F.col("is_ragged"),
        "number": ~has_valid_format
        | any_of(
            has_overflow(raw_columns[field.name], field.name, field.dataType)
            for field in numeric_fields
        ),
        "no_id": F.isnull("itin_id") if "itin_id" in raw_columns else F.lit(False),
    }
    return _evaluate_once(df, reason=first_match(failures)).select(
        *passthrough_columns, *schema.names, "reason"
    )


def _evaluate_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a Spark generator so that downstream filters do not re-evaluate them."""
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*[expr.alias(name) for name, expr in columns.items()]))
        ),
    )
