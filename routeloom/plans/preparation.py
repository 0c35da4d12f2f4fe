"""Build the prepared stages from raw tickets and coupons, as a full refresh or incrementally by quarter."""

import logging
from collections.abc import Sequence
from functools import partial
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routeloom.execution import run_concurrently, create_small_df
from routeloom.functions.periods import Period, in_periods, has_period_mismatch
from routeloom.functions.tickets import DEFAULT_LIMITS, FareLimits
from routeloom.operators.checks import (
    check_prepared_tickets,
    invalid_breaks,
    is_invalid_ticket,
    require,
)
from routeloom.operators.itineraries import prepare_coupons, prepare_tickets
from routeloom.schemas import (
    REPORTED_PERIOD_COLUMNS,
    FILE_PERIOD_COLUMNS,
    INT,
    PREPARED_TICKET_SCHEMA,
    TABLE_SCHEMAS,
    build_schema,
)
from routeloom.sources.stages import (
    Stage,
    mark_finished,
    write_with_metrics,
    read_stage,
    replace_periods,
    staging,
    write_report,
    write_stage,
)
from routeloom.sources.storage import OutputLayout, list_names, touch
from routeloom.sources.tables import list_periods

log = logging.getLogger(__name__)

# The prepared stages are partitioned by quarter. The pooled stages are fully overwritten on each run.
TICKET_STAGE = "prepared_tickets"
COUPON_STAGE = "prepared_coupons"
POOLED_TICKET_STAGE = "pooled_tickets"
POOLED_COUPON_STAGE = "pooled_coupons"


def save_prepared_tickets(
    tickets: DataFrame,
    coupons: DataFrame,
    layout: OutputLayout,
    limits: FareLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Overwrite, validate and return the pooled ticket stage, which joins rows across quarters."""
    path = layout.stage(POOLED_TICKET_STAGE)
    with staging(tickets.sparkSession) as stage:
        saved = _save_and_validate(
            prepare_tickets(tickets, coupons, limits, stage=stage),
            partial(write_stage, path=path),
        )
    mark_finished(saved.sparkSession, path)
    return saved


def read_pooled_tickets(spark: SparkSession, layout: OutputLayout) -> DataFrame:
    """Read the prepared tickets saved by :func:`save_prepared_tickets`."""
    return read_stage(spark, layout.stage(POOLED_TICKET_STAGE), PREPARED_TICKET_SCHEMA)


def save_prepared_coupons(
    coupons: DataFrame, kept: DataFrame, layout: OutputLayout
) -> DataFrame:
    """Overwrite the pooled coupon stage with the legs of the itineraries in ``kept``, and return it."""
    path = layout.stage(POOLED_COUPON_STAGE)
    saved = write_stage(prepare_coupons(coupons, kept), path)
    mark_finished(saved.sparkSession, path)
    return saved


def report_invalid_breaks(coupons: DataFrame, layout: OutputLayout) -> None:
    """Write a report of unrecognized trip break markers and their counts."""
    write_report(invalid_breaks(coupons), layout.report("pooled_invalid_breaks"))


def prepare_quarters(
    tickets: DataFrame,
    coupons: DataFrame,
    layout: OutputLayout,
    periods: Sequence[Period],
    limits: FareLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Overwrite the ticket and coupon stage partitions for ``periods``, and return their prepared tickets.

    Each row's reported quarter must match its file's quarter. All quarters are processed in one pass, but rows
    are never joined across quarters.
    """
    tickets, coupons = (df.filter(in_periods(periods)) for df in (tickets, coupons))

    def write_partitions(df: DataFrame, path: str) -> DataFrame:
        return replace_periods(df, path, periods, REPORTED_PERIOD_COLUMNS)

    with staging(tickets.sparkSession) as stage:
        prepared = prepare_tickets(
            tickets, coupons, limits, REPORTED_PERIOD_COLUMNS, stage
        )
        saved = _save_and_validate(
            prepared, partial(write_partitions, path=layout.stage(TICKET_STAGE))
        )
    run_concurrently(
        saved.sparkSession,
        lambda: write_partitions(
            prepare_coupons(coupons, saved, REPORTED_PERIOD_COLUMNS),
            layout.stage(COUPON_STAGE),
        ),
        lambda: write_partitions(
            invalid_breaks(coupons, REPORTED_PERIOD_COLUMNS),
            layout.report("invalid_breaks"),
        ),
    )
    return saved


def read_prepared_quarters(spark: SparkSession, layout: OutputLayout) -> DataFrame:
    """Read the prepared tickets of all quarters saved by :func:`prepare_quarters`."""
    return read_stage(spark, layout.stage(TICKET_STAGE), TABLE_SCHEMAS["itineraries"])


def backfill_quarters(
    tickets: DataFrame,
    coupons: DataFrame,
    layout: OutputLayout,
    redo: Sequence[Period] = (),
    quarters_per_pass: int = 4,
    limits: FareLimits = DEFAULT_LIMITS,
) -> DataFrame:
    """Prepare every ingested quarter that is unfinished or in ``redo``, and summarize the stored data per quarter.

    Rows whose reported quarter differs from their file's quarter are quarantined. An interruption loses at most
    the current pass.
    """
    spark = tickets.sparkSession
    commit_log = QuarterCommitLog(spark, layout.progress("backfill"))
    all_periods = list_periods(
        tickets.select(*FILE_PERIOD_COLUMNS).union(coupons.select(*FILE_PERIOD_COLUMNS))
    )
    for period in redo:
        commit_log.reopen(period)
    for periods in batched(
        [period for period in all_periods if not commit_log.is_finished(period)],
        quarters_per_pass,
    ):
        _run_backfill_pass(tickets, coupons, layout, periods, limits)
        for period in periods:
            commit_log.finish(period)
        log.info("prepared quarters %s", periods)
    return _summarize_quarters(spark, layout, all_periods)


class QuarterCommitLog:
    """Track finished quarters. Each state change adds a numbered marker file, and the latest is the current state."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def is_finished(self, period: Period) -> bool:
        markers = list_names(self._spark, self._folder(period))
        return bool(markers) and markers[-1].endswith("finished")

    def finish(self, period: Period) -> None:
        self._record(period, "finished")

    def reopen(self, period: Period) -> None:
        self._record(period, "reopened")

    def _record(self, period: Period, state: str) -> None:
        marker_dir = self._folder(period)
        touch(
            self._spark,
            f"{marker_dir}/{len(list_names(self._spark, marker_dir)):06d}-{state}",
        )

    def _folder(self, period: Period) -> str:
        return f"{self._path}/{period[0]}Q{period[1]}"


def _save_and_validate(tickets: DataFrame, write: Stage) -> DataFrame:
    """Write prepared tickets, counting invalid rows in the same pass. Rescan only to add examples to the error."""
    saved, metrics = write_with_metrics(
        write,
        tickets,
        n_tickets=F.count("*"),
        n_unsound=F.count_if(is_invalid_ticket()),
    )
    if metrics.n_unsound:
        require(
            check_prepared_tickets(saved),
            "a trip type and exactly one cabin flag on every prepared ticket",
        )
    log.info("prepared %s tickets", metrics.n_tickets)
    return saved


def _run_backfill_pass(
    tickets: DataFrame,
    coupons: DataFrame,
    layout: OutputLayout,
    periods: Sequence[Period],
    limits: FareLimits,
) -> None:
    is_mismatch = has_period_mismatch()

    def quarantine(df: DataFrame, name: str) -> None:
        replace_periods(
            df.filter(in_periods(periods) & is_mismatch),
            layout.quarantine(name),
            periods,
            FILE_PERIOD_COLUMNS,
        )

    run_concurrently(
        tickets.sparkSession,
        lambda: prepare_quarters(
            tickets.filter(~is_mismatch),
            coupons.filter(~is_mismatch),
            layout,
            periods,
            limits,
        ),
        lambda: quarantine(tickets, "off_period_tickets"),
        lambda: quarantine(coupons, "off_period_coupons"),
    )


def _summarize_quarters(
    spark: SparkSession, layout: OutputLayout, periods: Sequence[Period]
) -> DataFrame:
    """Return totals from the prepared stages and quarantine tables for each of ``periods``."""
    zero = F.lit(0).cast("bigint")
    zero_totals = dict.fromkeys(
        ("n_off_period", "n_tickets", "n_legs", "n_routes"), zero
    ) | {"total_fare": F.lit(0.0)}
    subtotals = create_small_df(
        spark, periods, build_schema(file_year=INT, file_quarter=INT)
    ).withColumns(zero_totals)
    if not periods:
        return subtotals

    def count_rows(
        path: str, period_columns: Sequence[str], count_column: str
    ) -> DataFrame:
        df = read_stage(spark, path, TABLE_SCHEMAS["coupons"]).filter(
            in_periods(periods, period_columns)
        )
        return (
            df.groupBy(*period_columns).count().toDF(*FILE_PERIOD_COLUMNS, count_column)
        )

    table_summaries = [
        count_rows(
            layout.quarantine("off_period_tickets"), FILE_PERIOD_COLUMNS, "n_off_period"
        ),
        count_rows(
            layout.quarantine("off_period_coupons"), FILE_PERIOD_COLUMNS, "n_off_period"
        ),
        count_rows(layout.stage(COUPON_STAGE), REPORTED_PERIOD_COLUMNS, "n_legs"),
        read_prepared_quarters(spark, layout)
        .filter(in_periods(periods, REPORTED_PERIOD_COLUMNS))
        .groupBy(*REPORTED_PERIOD_COLUMNS)
        .agg(F.count("*"), F.count_distinct("od_ndir"), F.sum("itin_fare"))
        .toDF(*FILE_PERIOD_COLUMNS, "n_tickets", "n_routes", "total_fare"),
    ]
    for summary in table_summaries:
        subtotals = subtotals.unionByName(summary, allowMissingColumns=True)
    return subtotals.groupBy(*FILE_PERIOD_COLUMNS).agg(
        *[F.sum(name).alias(name) for name in zero_totals]
    )
