"""Assign global row numbers without moving all rows to a single partition."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routeloom.execution import collect_bounded, create_small_df
from routeloom.llm.frames import settled, unique_column_name
from routeloom.schemas import LONG, build_schema
from routeloom.sources.stages import Stage, staged

_MAX_PARTITIONS = 2_000_000

# monotonically_increasing_id() uses this many low bits for the row offset and the upper bits for the partition ID.
_ROW_OFFSET_BITS = 33


def add_global_row_number(
    df: DataFrame, output_col: str, *order_by: Column | str, stage: Stage = staged
) -> DataFrame:
    """Add ``output_col`` with 1-based row numbers in ``order_by`` order.

    Each range partition numbers its own rows and adds the row count of the preceding partitions. The sorted data is
    materialized first because Spark would choose different partition boundaries if it recomputed the sort.
    """
    partition_col = unique_column_name(df, "part")
    offset_col = unique_column_name(df, "before")
    sorted_df = settled(
        df.orderBy(*order_by).withColumn(output_col, F.monotonically_increasing_id()),
        stage,
    )
    sorted_df = sorted_df.withColumn(
        partition_col, F.shiftright(output_col, _ROW_OFFSET_BITS)
    )
    row_counts = dict(
        sorted(
            collect_bounded(
                sorted_df.groupBy(partition_col).count(), _MAX_PARTITIONS, "partitions"
            )
        )
    )
    offsets = zip(row_counts, accumulate(row_counts.values(), initial=0), strict=False)
    offsets_df = create_small_df(
        df.sparkSession,
        offsets,
        build_schema(**{partition_col: LONG, offset_col: LONG}),
    )
    row_number = F.col(offset_col) + F.col(output_col) % 2**_ROW_OFFSET_BITS + 1
    return (
        sorted_df.join(F.broadcast(offsets_df), partition_col)
        .withColumn(output_col, row_number)
        .drop(partition_col, offset_col)
    )
