"""Helpers for combining column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def quoted(name: str) -> str:
    """Backtick-quote a column name for SQL and ``col``, so that it can contain dots, spaces or any other character."""
    return "`" + name.replace("`", "``") + "`"


def all_not_null(*columns: str) -> Column:
    """Check whether all ``columns`` are non-null. Unlike ``dropna``, this supports Parquet predicate pushdown."""
    return F.expr(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def add_up(terms: Iterable[Column]) -> Column:
    """Sum the terms from left to right. The result is null if any term is null."""
    return reduce(operator.add, terms)


def first_match(
    conditions: Mapping[object, Column], otherwise: object = None
) -> Column:
    """Build a CASE WHEN expression that returns the label of the first true condition."""
    (label, condition), *rest = conditions.items()
    case_expr = F.when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(otherwise)


def all_matches(conditions: Mapping[object, Column]) -> Column:
    """Return an array of the labels of all true conditions, in the given order."""
    return F.array_compact(
        F.array(*[F.when(condition, label) for label, condition in conditions.items()])
    )


def concat_matches(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated labels of all true conditions, or an empty string if none match."""
    return F.concat_ws(
        ",", *[F.when(condition, label) for label, condition in conditions.items()]
    )
