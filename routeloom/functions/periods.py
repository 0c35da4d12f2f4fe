"""Predicates that compare a row's reported quarter with the quarter of its source file."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from routeloom.functions.logic import any_of
from routeloom.schemas import REPORTED_PERIOD_COLUMNS, FILE_PERIOD_COLUMNS

Period = tuple[int, int]


def has_period() -> Column:
    return F.col("survey_year").isNotNull() & F.col("survey_quarter").isNotNull()


def has_period_mismatch() -> Column:
    """Return whether the reported period is missing or differs from the file period. Never null."""
    same_year = F.col("survey_year").eqNullSafe(F.col("file_year"))
    return ~(same_year & F.col("survey_quarter").eqNullSafe(F.col("file_quarter")))


def is_late() -> Column:
    """Return whether the row arrived late, in a file for a quarter after its reported period."""
    return has_period() & _precedes(REPORTED_PERIOD_COLUMNS, FILE_PERIOD_COLUMNS)


def is_early() -> Column:
    """Return whether the reported period is later than the file period."""
    return has_period() & _precedes(FILE_PERIOD_COLUMNS, REPORTED_PERIOD_COLUMNS)


def in_periods(
    periods: Iterable[Period], columns: Sequence[str] = FILE_PERIOD_COLUMNS
) -> Column:
    """Return whether the year and quarter in ``columns`` match any of ``periods``. Supports partition pruning."""
    year, quarter = map(F.col, columns)
    return any_of((year == period[0]) & (quarter == period[1]) for period in periods)


def _precedes(left_cols: Sequence[str], right_cols: Sequence[str]) -> Column:
    (year, quarter), (other_year, other_quarter) = map(F.col, left_cols), map(
        F.col, right_cols
    )
    return (year < other_year) | ((year == other_year) & (quarter < other_quarter))
