"""Aggregate tickets into route features. All tickets are weighted equally.

All features except the median are derived from *ticket totals*: counts and sums per route and carrier.
These are partially aggregated before the shuffle, so high-traffic routes do not cause skew, and they are
additive across quarters or micro-batches. The same scan also builds a fare histogram, so that a second
scan only has to fetch the few fares around each median.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routeloom.functions.logic import all_not_null, alias_columns
from routeloom.functions.tickets import STOP_CLASSES, stop_classes
from routeloom.operators.filters import MATCH_MASK_COLUMNS, Selections
from routeloom.operators.quantiles import (
    QuantileSearch,
    bucket_aggs,
    coarse_bucket,
    bucket_merge_aggs,
)
from routeloom.schemas import CABIN_FLAGS, ROUTE_FEATURES_SCHEMA
from routeloom.sources.stages import Stage, staged

ROUTE = ("od_ndir",)
FEATURE_COLUMNS = tuple(
    name for name in ROUTE_FEATURES_SCHEMA.names if name not in ROUTE
)

# Whether a route's top carrier is its most or its least frequent one.
CarrierRule = Literal["most", "least"]

_FARE_COLUMN = "fare_per_mile"
_CLASSES = (*CABIN_FLAGS, *STOP_CLASSES)
_MEAN_COLUMNS = ("distance", "round_trip", "on_line", "tk_op_share")
_AGG_INPUT_COLUMNS = ("rp_carrier", "n_coupons", *CABIN_FLAGS.values(), *_MEAN_COLUMNS)

# A task that merges study counts buffers them three times: in the partial aggregate, the final aggregate and a sort.
_MERGE_PARALLELISM_FACTOR = 4


def route_features(
    itineraries: DataFrame, keys: Sequence[str] = ROUTE, rule: CarrierRule = "most"
) -> DataFrame:
    """Return one row per non-null key with its cabin mix, stop mix, top carrier, median fare and averages.

    The tickets are scanned eagerly. If that leaves a median unresolved, evaluating the result scans them again.
    """
    return features_from_digest(build_ticket_digest(itineraries, keys), keys, rule)


def compute_study_route_features(
    itineraries: DataFrame,
    selections: Selections,
    rule: CarrierRule = "most",
    stage: Stage = staged,
) -> DataFrame:
    """Compute the route features for every ``study_id`` in two scans, regardless of the number of studies.

    Tickets that match the same studies are pre-aggregated together. Only those aggregates are replicated per study,
    and only after repartitioning by route, so they can be merged and ranked without another shuffle.
    """
    keys = ["mask_no", "selection", *ROUTE]
    tagged_tickets = selections.mark(itineraries)
    n_tasks = _estimate_merge_tasks(itineraries, selections)
    by_route = _compute_totals_and_buckets(
        tagged_tickets, [*MATCH_MASK_COLUMNS, *ROUTE]
    ).repartition(n_tasks, "mask_no", *ROUTE)
    by_selection = selections.repeat_for_each(by_route)
    counts = by_selection.groupBy(*keys, "rp_carrier", "band").agg(
        *alias_columns(_totals_merge_aggs() | bucket_merge_aggs())
    )
    digest = _build_median_search(keys).settle(
        counts, selections.repeat_for_each(tagged_tickets), stage
    )
    return selections.for_each_study(
        features_from_digest(digest, ["selection", *ROUTE], rule)
    )


def build_ticket_digest(
    itineraries: DataFrame, keys: Sequence[str] = ROUTE, stage: Stage = staged
) -> DataFrame:
    """Reduce each key to the few rows needed to compute its features: ticket totals and median fare buckets."""
    return _build_median_search(keys).settle(
        _compute_totals_and_buckets(itineraries, keys),
        itineraries.filter(all_not_null(*keys)),
        stage,
    )


def features_from_digest(
    digest: DataFrame, keys: Sequence[str] = ROUTE, rule: CarrierRule = "most"
) -> DataFrame:
    """Compute the route table from the output of :func:`build_ticket_digest`."""
    feature_aggs = _feature_aggs(rule) | _build_median_search(keys).results()
    return (
        digest.groupBy(*keys)
        .agg(*alias_columns(feature_aggs))
        .select(*keys, *FEATURE_COLUMNS)
    )


def compute_ticket_totals(
    itineraries: DataFrame, keys: Sequence[str] = ROUTE
) -> DataFrame:
    """Aggregate prepared tickets into counts and sums per non-null key and reporting carrier."""
    return (
        itineraries.filter(all_not_null(*keys))
        .groupBy(*keys, "rp_carrier")
        .agg(*alias_columns(_totals_aggs()))
    )


def add_tallies(tallies: DataFrame, keys: Sequence[str] = ROUTE) -> DataFrame:
    """Merge the ticket totals of several batches into one row per key and carrier."""
    return tallies.groupBy(*keys, "rp_carrier").agg(
        *alias_columns(_totals_merge_aggs())
    )


def features_from_totals(
    tallies: DataFrame, keys: Sequence[str] = ROUTE, rule: CarrierRule = "most"
) -> DataFrame:
    """Compute every route feature except the median fare from one row of totals per key and carrier."""
    feature_aggs = _feature_aggs(rule)
    return tallies.groupBy(*keys).agg(
        *[
            feature_aggs[name].alias(name)
            for name in FEATURE_COLUMNS
            if name in feature_aggs
        ]
    )


def attach_medians(
    features: DataFrame, medians: DataFrame, keys: Sequence[str] = ROUTE
) -> DataFrame:
    """Left-join median fares onto a route table. Routes without fares get a null median."""
    return features.join(medians, list(keys), "left").select(*keys, *FEATURE_COLUMNS)


def compute_carrier_shares(itineraries: DataFrame) -> DataFrame:
    """Compute each carrier's ticket count, share and rank per route, excluding tickets with a null carrier."""
    rank_window = Window.partitionBy("od_ndir").orderBy(
        F.desc("n_tickets"), "rp_carrier"
    )
    route_tickets = F.sum("n_tickets").over(
        rank_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return compute_ticket_totals(itineraries.filter(F.isnotnull("rp_carrier"))).select(
        "od_ndir",
        "rp_carrier",
        "n_tickets",
        route_tickets.alias("route_tickets"),
        (F.col("n_tickets") / route_tickets).alias("carrier_share"),
        F.row_number().over(rank_window).alias("carrier_rank"),
    )


def find_leading_carriers(itineraries: DataFrame) -> DataFrame:
    """Return each route's most and least frequent carriers with their shares."""
    (top, top_share), (least, least_share) = _top_carrier_aggs(
        "most"
    ), _top_carrier_aggs("least")
    return (
        compute_ticket_totals(itineraries)
        .groupBy("od_ndir")
        .agg(
            F.count("rp_carrier").alias("n_carriers"),
            top.alias("top_carrier"),
            top_share.alias("share_top_carrier"),
            least.alias("least_carrier"),
            least_share.alias("share_least_carrier"),
        )
    )


def _build_median_search(keys: Sequence[str]) -> QuantileSearch:
    return QuantileSearch(keys, _FARE_COLUMN, {_FARE_COLUMN: 0.5})


def _estimate_merge_tasks(itineraries: DataFrame, selections: Selections) -> int:
    """Derive the task count from the input size. AQE would use the shuffle size, measured before rows are replicated."""
    n_scaled_partitions = max(
        1, itineraries.rdd.getNumPartitions() * selections.n_masks
    )
    return _MERGE_PARALLELISM_FACTOR * min(
        n_scaled_partitions,
        int(itineraries.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )


def _compute_totals_and_buckets(
    itineraries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row of totals per key and carrier, and one row of counts per key and fare bucket."""
    is_totals_row = F.col("is_tally")
    totals_aggs = {
        name: F.when(is_totals_row, agg) for name, agg in _totals_aggs().items()
    }
    # Grouping sets would shuffle every sum with both row types. Nulling each type's unused columns keeps rows small.
    masked_inputs = {
        name: F.when(is_totals_row, F.col(name))
        for name in _AGG_INPUT_COLUMNS
        if name not in keys
    }
    return (
        itineraries.filter(all_not_null(*keys))
        .withColumn("is_tally", F.explode(F.lit([True, False])))
        .withColumns(
            masked_inputs | {_FARE_COLUMN: F.when(~is_totals_row, F.col(_FARE_COLUMN))}
        )
        .groupBy(
            *keys, "rp_carrier", coarse_bucket(_FARE_COLUMN).alias("band"), "is_tally"
        )
        .agg(*alias_columns(totals_aggs | bucket_aggs(_FARE_COLUMN)))
        .drop("is_tally")
    )


def _totals_aggs() -> dict[str, Column]:
    classes = {
        cabin: F.col(flag) for cabin, flag in CABIN_FLAGS.items()
    } | stop_classes()
    aggs = {"n_tickets": F.count("*")} | {
        f"n_{name}": F.count_if(condition) for name, condition in classes.items()
    }
    aggs |= {f"n_{name}": F.count(name) for name in _MEAN_COLUMNS}
    return aggs | {f"sum_{name}": F.sum(name) for name in _MEAN_COLUMNS}


def _totals_merge_aggs() -> dict[str, Column]:
    return {name: F.sum(name) for name in _totals_aggs()}


def _feature_aggs(rule: CarrierRule) -> dict[str, Column]:
    n_tickets = F.sum("n_tickets")
    carrier, share = _top_carrier_aggs(rule)
    aggs = {"n_tickets": n_tickets, "top_carrier": carrier, "share_top_carrier": share}
    aggs |= {f"prop_{name}": F.sum(f"n_{name}") / n_tickets for name in _CLASSES}
    return aggs | {
        name: F.try_divide(F.sum(f"sum_{name}"), F.sum(f"n_{name}"))
        for name in _MEAN_COLUMNS
    }


def _top_carrier_aggs(rule: CarrierRule) -> tuple[Column, Column]:
    """Return aggregates over ticket totals for the top carrier and its share. Ties go to the lowest carrier code."""
    if rule not in ("most", "least"):
        raise ValueError(f"the carrier rule must be 'most' or 'least', not {rule!r}")
    has_carrier = F.isnotnull("rp_carrier")
    rank = -F.col("n_tickets") if rule == "most" else F.col("n_tickets")
    top = F.min(F.when(has_carrier, F.struct(rank.alias("rank"), "rp_carrier")))
    return top["rp_carrier"], F.abs(top["rank"]) / F.sum(
        F.when(has_carrier, F.col("n_tickets"))
    )
