"""Incrementally update stored tables with late-arriving rows, corrections and new quarters. Updates are idempotent."""

from collections.abc import Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from routeloom.execution import (
    broadcast_if_small,
    cached,
    checkpoint,
    flag_candidates,
    build_bloom_filter,
    run_concurrently,
)
from routeloom.functions.logic import any_of, first_match, all_not_null
from routeloom.functions.periods import in_periods, is_late
from routeloom.functions.tickets import DEFAULT_LIMITS, FareLimits
from routeloom.operators.itineraries import prepare_tickets
from routeloom.operators.quantiles import exact_median
from routeloom.operators.routes import (
    ROUTE,
    add_tallies,
    attach_medians,
    features_from_totals,
    compute_ticket_totals,
)
from routeloom.operators.screening import latest_versions
from routeloom.schemas import (
    REPORTED_PERIOD_COLUMNS,
    INT,
    LONG,
    PREPARED_TICKET_SCHEMA,
    ROUTE_FEATURES_SCHEMA,
    TABLE_SCHEMAS,
    TICKET_SCHEMA,
    build_schema,
)
from routeloom.sources.stages import read_stage, replace_periods, staging
from routeloom.sources.storage import OutputLayout, exists
from routeloom.sources.tables import list_periods
from routeloom.sources.upserts import (
    UpsertTable,
    MergeOnReadTable,
    PartitionedUpsertTable,
)

MAX_BROADCAST_IDS = 4_000_000

# IDs increase over time, so one batch covers few ranges. Range numbers wrap around to bound the partition count.
ID_RANGE_BITS = 22
N_ID_RANGES = 1021

_MAX_SPANS_PER_SCAN = 32


def id_range() -> Column:
    """Return the number of the ID range containing ``itin_id``. It can be used as a partition key for raw rows."""
    return F.pmod(F.shiftright("itin_id", ID_RANGE_BITS), F.lit(N_ID_RANGES)).cast(
        "int"
    )


def prepared_ticket_table(spark: SparkSession, layout: OutputLayout) -> UpsertTable:
    """Return the prepared ticket table maintained by :func:`merge_new_rows`."""
    return UpsertTable(
        spark,
        layout.stage("current_prepared_tickets"),
        PREPARED_TICKET_SCHEMA,
        ["itin_id"],
    )


def rebuild_itineraries(
    table: UpsertTable | PartitionedUpsertTable,
    tickets: DataFrame,
    coupons: DataFrame,
    ids: DataFrame,
    limits: FareLimits = DEFAULT_LIMITS,
    new_ranges: Sequence[int] = (),
) -> None:
    """Rebuild the given itineraries from all their raw rows, and upsert or delete them in ``table``.

    ``ids`` must be unique on ``itin_id``. It is read several times, so cache or checkpoint it. Scans skip files and
    row groups outside the ID bounds, and prune partitions if the raw rows are partitioned by ``id_range``. A Bloom
    filter drops nearly all other itineraries during the scan, so selecting the raw rows needs no shuffle.

    If both the table and the raw rows are partitioned by ``id_range``, pass the ranges not yet in the table as
    ``new_ranges`` and exclude their IDs from ``ids``. Every itinerary in those ranges is prepared.
    """
    ids = ids.select(F.col("itin_id").cast(LONG))
    bounds = F.min("itin_id").alias("lowest"), F.max("itin_id").alias("highest")
    ranges = ids.groupBy(id_range().alias("id_range")).agg(*bounds).collect()
    in_id_bounds = any_of(
        F.col("itin_id").between(*span) for span in _coalesce_ranges(ranges)
    )

    def filter_candidates(df: DataFrame, bloom_filter: DataFrame) -> DataFrame:
        pruned = df.filter(in_id_bounds)
        if "id_range" in df.columns:
            pruned = pruned.filter(
                F.col("id_range").isin([row.id_range for row in ranges])
            )
        candidates = (
            flag_candidates(pruned, ids, "is_candidate", bloom_filter)
            .filter("is_candidate")
            .drop("is_candidate")
        )
        return (
            candidates.union(df.filter(F.col("id_range").isin(*new_ranges)))
            if new_ranges
            else candidates
        )

    with cached(build_bloom_filter(ids)) as bloom_filter, staging(
        ids.sparkSession
    ) as stage:
        raw_tables = filter_candidates(tickets, bloom_filter), filter_candidates(
            coupons, bloom_filter
        )
        in_new_range = id_range().isin(*new_ranges) if new_ranges else None
        rebuilt = prepare_tickets(
            *raw_tables,
            limits,
            stage=stage,
            only=ids if ranges else None,
            besides=in_new_range,
        )
        if isinstance(table, PartitionedUpsertTable):
            partitions = [(row.id_range, row.lowest) for row in ranges]
            table.replace(
                ids,
                rebuilt,
                partitions + [(idx, idx << ID_RANGE_BITS) for idx in new_ranges],
                bloom_filter,
            )
        else:
            table.replace(ids, rebuilt)


def merge_late_rows(
    tickets: DataFrame,
    coupons: DataFrame,
    layout: OutputLayout,
    limits: FareLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Merge rows that arrived in a later quarter's file, and return the outcome for each affected itinerary.

    If the table does not exist yet, it is first initialized from the on-time rows.
    """
    table = prepared_ticket_table(tickets.sparkSession, layout)
    is_late_row = is_late()
    if not table.exists():
        table.insert(
            prepare_tickets(
                tickets.filter(~is_late_row), coupons.filter(~is_late_row), limits
            )
        )
    return merge_new_rows(tickets, coupons, is_late_row, layout, limits)


def merge_new_rows(
    tickets: DataFrame,
    coupons: DataFrame,
    is_new: Column,
    layout: OutputLayout,
    limits: FareLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Rebuild itineraries with a raw row matching ``is_new``, such as a batch filter, and return their outcomes."""
    table = prepared_ticket_table(tickets.sparkSession, layout)
    affected_ids = (
        tickets.filter(is_new)
        .select("itin_id")
        .union(coupons.filter(is_new).select("itin_id"))
    )
    ids = checkpoint(affected_ids.distinct())
    before = table.read()
    rebuild_itineraries(table, tickets, coupons, ids, limits)
    return _describe_changes(ids, before, table.read())


def current_ticket_table(spark: SparkSession, layout: OutputLayout) -> MergeOnReadTable:
    """Return the table of latest raw tickets. Versions are ranked on read, so older ones never replace newer ones."""
    received_at_type = TABLE_SCHEMAS["tickets"]["received_at"].dataType
    schema = build_schema(
        TICKET_SCHEMA, file_year=INT, file_quarter=INT, received_at=received_at_type
    )
    return MergeOnReadTable(
        spark, layout.stage("current_tickets"), schema, latest_versions
    )


def upsert_tickets(batch: DataFrame, layout: OutputLayout) -> None:
    """Upsert a batch, which may contain duplicates and corrections, into the current ticket table."""
    current_ticket_table(batch.sparkSession, layout).apply(latest_versions(batch))


def route_table(spark: SparkSession, layout: OutputLayout) -> UpsertTable:
    """Return the route table maintained by :func:`merge_quarters_into_routes`."""
    return UpsertTable(
        spark, layout.stage("current_routes"), ROUTE_FEATURES_SCHEMA, ROUTE
    )


def merge_quarters_into_routes(itineraries: DataFrame, layout: OutputLayout) -> None:
    """Merge complete quarters of prepared tickets, new or corrected, into the route table.

    Tickets from earlier quarters are not rescanned. All features, including the exact median, are derived from
    the totals and fare frequencies stored for each quarter. Only the affected routes are recomputed.
    """
    spark = itineraries.sparkSession
    periods = list_periods(itineraries, REPORTED_PERIOD_COLUMNS)
    is_replaced = in_periods(periods, REPORTED_PERIOD_COLUMNS)
    keys = [*ROUTE, *REPORTED_PERIOD_COLUMNS]
    totals_path = layout.stage("quarterly_tallies")
    fares_path = layout.stage("quarterly_fares")
    fare_counts = (
        itineraries.filter(all_not_null(*ROUTE, "fare_per_mile"))
        .groupBy(*keys, "fare_per_mile")
        .count()
    )

    def read_or_empty(template: DataFrame, path: str) -> DataFrame:
        return (
            read_stage(spark, path, template.schema)
            if exists(spark, path)
            else template.limit(0)
        )

    with cached(compute_ticket_totals(itineraries, keys)) as totals, cached(
        fare_counts
    ) as fares:
        old_totals = read_or_empty(totals, totals_path)
        old_fares = read_or_empty(fares, fares_path)
        affected_routes = checkpoint(
            totals.union(old_totals.filter(is_replaced)).select(*ROUTE).distinct()
        )
        route_keys = broadcast_if_small(affected_routes, MAX_BROADCAST_IDS)
        unchanged_totals, unchanged_fares = (
            df.filter(~is_replaced).join(route_keys, list(ROUTE), "left_semi")
            for df in (old_totals, old_fares)
        )
        features = features_from_totals(add_tallies(totals.union(unchanged_totals)))
        medians = exact_median(
            fares.union(unchanged_fares), ROUTE, "fare_per_mile", weight="count"
        )
        # Write the routes first: a retry needs the old totals to identify all affected routes.
        route_table(spark, layout).replace(
            affected_routes, attach_medians(features, medians)
        )
        run_concurrently(
            spark,
            lambda: replace_periods(
                totals, totals_path, periods, REPORTED_PERIOD_COLUMNS
            ),
            lambda: replace_periods(
                fares, fares_path, periods, REPORTED_PERIOD_COLUMNS
            ),
        )


def describe_route_changes(routes: DataFrame, new_tickets: DataFrame) -> DataFrame:
    """Add each route's count of ``new_tickets`` and its merge outcome: kept, inserted or updated."""
    counts = new_tickets.groupBy(*ROUTE).agg(F.count("*").alias("n_added"))
    outcomes = {
        "kept": F.col("n_added") == 0,
        "inserted": F.col("n_added") == F.col("n_tickets"),
    }
    routes_with_counts = routes.join(counts, list(ROUTE), "left").fillna({"n_added": 0})
    return routes_with_counts.withColumn("outcome", first_match(outcomes, "updated"))


def _coalesce_ranges(ranges: Sequence[Row]) -> list[tuple[int, int]]:
    """Merge ``ranges`` into at most ``_MAX_SPANS_PER_SCAN`` spans for one predicate, splitting at the widest gaps."""
    intervals = sorted((row.lowest, row.highest) for row in ranges)
    starts = [start for start, _ in intervals]
    ends = list(accumulate((end for _, end in intervals), max))
    split_indices = sorted(
        range(1, len(intervals)), key=lambda i: ends[i - 1] - starts[i]
    )[: _MAX_SPANS_PER_SCAN - 1]
    return [
        (starts[first], ends[stop - 1])
        for first, stop in pairwise(sorted({0, *split_indices, len(intervals)}))
    ]


def _describe_changes(ids: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    snapshots = after.select(
        "itin_id", F.lit(True).alias("is_after"), "itin_fare", "tk_op_share"
    ).unionByName(
        before.select("itin_id", F.lit(False).alias("is_after")),
        allowMissingColumns=True,
    )
    snapshots = snapshots.join(
        broadcast_if_small(ids, MAX_BROADCAST_IDS), "itin_id", "left_semi"
    )
    snapshots = snapshots.unionByName(ids, allowMissingColumns=True)
    n_before = F.count_if(~F.col("is_after"))
    n_after = F.count_if("is_after")
    outcomes = {
        "absent": n_before + n_after == 0,
        "inserted": n_before == 0,
        "deleted": n_after == 0,
    }
    return snapshots.groupBy("itin_id").agg(
        n_before.alias("rows_before"),
        n_after.alias("rows_after"),
        first_match(outcomes, "rebuilt").alias("outcome"),
        F.sum("itin_fare").alias("total_fare"),
        F.avg("tk_op_share").alias("mean_tk_op_share"),
    )
