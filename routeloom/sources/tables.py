"""Read the standard input tables, each stored as a Parquet file or directory named after the table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from routeloom.execution import collect_bounded
from routeloom.functions.periods import Period
from routeloom.schemas import FILE_PERIOD_COLUMNS, TABLE_SCHEMAS

MAX_PERIODS = 10_000


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the tables in ``schemas.TABLE_SCHEMAS`` with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_raw_tables(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw ticket and coupon tables."""
    return read_table(spark, data_dir, "tickets"), read_table(
        spark, data_dir, "coupons"
    )


def list_periods(
    df: DataFrame, columns: Sequence[str] = FILE_PERIOD_COLUMNS
) -> list[Period]:
    """Return the distinct quarters in ``df`` in chronological order."""
    return sorted(
        map(
            tuple,
            collect_bounded(df.select(*columns).distinct(), MAX_PERIODS, "quarters"),
        )
    )
