"""Detect fare outliers per route.

Screening applies the same dollar limits to every trip, so it accepts a fare that is normal nationwide but implausible
for a short route. This module derives Tukey fences (Tukey, 1977) from each route's exact quartiles. Fares are
right-skewed, so the fences use the *ratio* Q3 / Q1 instead of the interquartile range.

Two scans compute the quartiles and a third flags the tickets. Tickets are not shuffled as long as the routes are few
enough to broadcast.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeloom.execution import broadcast_if_small
from routeloom.functions.logic import first_match, all_not_null
from routeloom.operators.quantiles import quantile_summary
from routeloom.operators.route_reports import QUARTILES
from routeloom.operators.traffic import MAX_BROADCAST_ROUTES
from routeloom.sources.stages import Stage, staged

FENCE_COLUMNS = ("low_fence", "high_fence")
VERDICT_COLUMN = "fare_verdict"


@dataclass(frozen=True)
class FenceRule:
    """Outlier fence settings, applied to routes with at least ``min_fares`` fares.

    The fences extend beyond the quartiles by a factor of ``(Q3 / Q1) ** reach``. The ratio is floored at
    ``min_ratio``; otherwise a route with one standard fare would flag every other fare.
    """

    reach: float = 3.0
    min_fares: int = 8
    min_ratio: float = 1.25

    def __post_init__(self):
        if not (self.reach >= 0 and self.min_ratio >= 1):
            raise ValueError("expected a reach of at least 0 and a ratio of at least 1")


DEFAULT_RULE = FenceRule()


def fare_fences(
    itineraries: DataFrame, rule: FenceRule = DEFAULT_RULE, stage: Stage = staged
) -> DataFrame:
    """Compute ``n_tickets``, ``n_fares``, fare-per-mile quartiles and the lower and upper fence for each route.

    The fences are null if the route has too few fares or its first quartile is not positive.
    """
    tickets_with_route = itineraries.filter(F.isnotnull("od_ndir"))
    summary = quantile_summary(
        tickets_with_route, ["od_ndir"], "fare_per_mile", QUARTILES, stage
    )
    q1, q3 = F.col("fare_q1"), F.col("fare_q3")
    is_eligible = (F.col("n_values") >= rule.min_fares) & (q1 > 0)
    factor = F.when(
        is_eligible, F.pow(F.greatest(q3 / q1, F.lit(rule.min_ratio)), rule.reach)
    )
    fences = summary.withColumns({"low_fence": q1 / factor, "high_fence": q3 * factor})
    return fences.withColumnsRenamed({"n_rows": "n_tickets", "n_values": "n_fares"})


def flag_fare_outliers(itineraries: DataFrame, fences: DataFrame) -> DataFrame:
    """Add the route's fences and a ``fare_verdict`` to each ticket, replacing those columns if present.

    The verdict is ``too_low`` or ``too_high`` strictly outside the fences, ``unjudged`` if the fare or fences are null,
    and ``usual`` otherwise. ``fences`` must have one row per route and is read twice. It may come from different
    quarters than the tickets.
    """
    valid_fences = fences.filter(all_not_null(*FENCE_COLUMNS)).select(
        "od_ndir", *FENCE_COLUMNS
    )
    tickets = itineraries.drop(*FENCE_COLUMNS, VERDICT_COLUMN)
    fare = F.col("fare_per_mile")
    verdict_conditions = {
        "unjudged": ~all_not_null("fare_per_mile", *FENCE_COLUMNS),
        "too_low": fare < F.col("low_fence"),
        "too_high": fare > F.col("high_fence"),
    }
    joined = tickets.join(
        broadcast_if_small(valid_fences, MAX_BROADCAST_ROUTES), "od_ndir", "left"
    )
    return joined.select(
        *tickets.columns,
        *FENCE_COLUMNS,
        first_match(verdict_conditions, "usual").alias(VERDICT_COLUMN)
    )


def drop_fare_outliers(flagged: DataFrame) -> DataFrame:
    """Remove the outliers found by :func:`flag_fare_outliers` and drop the fence and verdict columns."""
    return flagged.filter(F.col(VERDICT_COLUMN).isin("usual", "unjudged")).drop(
        *FENCE_COLUMNS, VERDICT_COLUMN
    )
