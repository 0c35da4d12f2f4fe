"""Streaming jobs for raw input data: archives, tickets and legs.

These jobs do not use watermarks, because legs and duplicates can arrive months late and must still be handled.
Each job resumes from its checkpoint and writes idempotently, so replaying a batch does not duplicate its output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, StructType

from routeloom.execution import cached
from routeloom.functions.tickets import DEFAULT_LIMITS, FareLimits, passes_screening
from routeloom.operators.checks import daily_delivery_counts
from routeloom.operators.screening import SCREENED_COLUMNS, screen_tickets
from routeloom.plans.landing import land_archives
from routeloom.plans.updates import id_range, rebuild_itineraries
from routeloom.schemas import (
    COUPON_SCHEMA,
    FILE_PERIOD_COLUMNS,
    LONG,
    PREPARED_TICKET_SCHEMA,
    TEXT,
    TICKET_SCHEMA,
    build_schema,
)
from routeloom.sources.stages import (
    write_with_metrics,
    read_stage,
    overwrite_partitions,
)
from routeloom.sources.storage import OutputLayout
from routeloom.sources.upserts import UpsertTable, PartitionedUpsertTable
from routeloom.streaming.running import start, override_state_store_conf

# Leg counts are partially aggregated before the shuffle, so a few partitions are enough at any input volume.
DAILY_COUNT_PARTITIONS = 4


def start_archive_ingest(
    archives: DataFrame, layout: OutputLayout, interval: str | None = None
) -> StreamingQuery:
    """Validate incoming archives and write them to the raw tables or to quarantine.

    Quarters are subpartitioned by batch, so do not share ``layout`` with the batch job that overwrites quarters.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def write_batch(df: DataFrame, path: str) -> None:
            overwrite_partitions(
                df.withColumn("batch", F.lit(batch_id)),
                path,
                [*FILE_PERIOD_COLUMNS, "batch"],
            )

        land_archives(batch_df, layout, write_batch)

    return start(
        archives.writeStream.foreachBatch(process_batch),
        layout,
        "archive_ingest",
        interval,
    )


def start_ticket_screening(
    tickets: DataFrame,
    layout: OutputLayout,
    interval: str | None = None,
    limits: FareLimits = DEFAULT_LIMITS,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Deduplicate the tickets that pass screening and append them to a table.

    Deduplication state uses ``state_partitions`` partitions, defaulting to the session's shuffle partition count. The
    count is fixed on the first run and the state is unbounded, so size it for the expected future volume.
    """
    spark = tickets.sparkSession
    writer = screen_tickets(tickets, limits).writeStream.format("parquet")
    with override_state_store_conf(
        spark,
        state_partitions or int(spark.conf.get("spark.sql.shuffle.partitions")),
        on_disk=True,
    ):
        return start(
            writer.option("path", layout.stage("screened_tickets")),
            layout,
            "ticket_screening",
            interval,
        )


def read_screened_tickets(spark: SparkSession, layout: OutputLayout) -> DataFrame:
    return read_stage(
        spark,
        layout.stage("screened_tickets"),
        StructType([TICKET_SCHEMA[name] for name in SCREENED_COLUMNS]),
    )


def start_ticket_preparation(
    tickets: DataFrame,
    coupons: DataFrame,
    layout: OutputLayout,
    interval: str | None = None,
    limits: FareLimits = DEFAULT_LIMITS,
) -> StreamingQuery:
    """Incrementally update the prepared ticket table as tickets and legs arrive separately and out of order.

    A late leg can retract an earlier result, which a stream-stream join cannot express. Instead, each batch is added to
    a history table and the affected itineraries are rebuilt from it. The history and output tables are partitioned by
    ID range, so a batch lists, reads and writes only the ranges it affects. A new range contains only the current
    batch's data, so ID lookups are needed only in existing ranges.
    """
    history_path = layout.raw("arrivals")
    screened_df = tickets.filter(passes_screening(limits)).select(
        *TICKET_SCHEMA.names, F.lit(True).alias("is_ticket")
    )
    legs_df = coupons.select(
        *COUPON_SCHEMA.names, F.lit(False).alias("is_ticket")
    ).drop("mkt_id", "rp_carrier")

    def write_history(df: DataFrame) -> None:
        partition_columns = ["id_range", "batch"]
        overwrite_partitions(
            df.sortWithinPartitions(*partition_columns, "itin_id"),
            history_path,
            partition_columns,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        tagged_df = batch_df.withColumns(
            {"id_range": id_range(), "batch": F.lit(batch_id)}
        )
        _, metrics = write_with_metrics(
            write_history, tagged_df, ranges=F.collect_set("id_range")
        )
        if partition_dirs := [
            f"{history_path}/id_range={number}" for number in metrics.ranges
        ]:
            history_df = (
                spark.read.schema(tagged_df.schema)
                .option("basePath", history_path)
                .parquet(*partition_dirs)
            )
            tickets_and_legs = history_df.filter("is_ticket"), history_df.filter(
                "NOT is_ticket"
            )
            table = open_live_ticket_table(spark, layout)
            new_ranges = [
                number for number in metrics.ranges if not table.has_partition(number)
            ]
            updates_df = history_df.filter(
                (F.col("batch") == batch_id) & ~F.col("id_range").isin(new_ranges)
            )
            with cached(updates_df.select("itin_id").distinct()) as affected_ids:
                rebuild_itineraries(
                    table, *tickets_and_legs, affected_ids, limits, new_ranges
                )

    arrivals_df = screened_df.unionByName(legs_df, allowMissingColumns=True)
    return start(
        arrivals_df.writeStream.foreachBatch(process_batch),
        layout,
        "ticket_preparation",
        interval,
    )


def open_live_ticket_table(
    spark: SparkSession, layout: OutputLayout
) -> PartitionedUpsertTable:
    return PartitionedUpsertTable(
        spark,
        layout.stage("live_tickets"),
        PREPARED_TICKET_SCHEMA,
        ["itin_id"],
        "id_range",
        id_range(),
    )


def start_delivery_checks(
    coupons: DataFrame, layout: OutputLayout, interval: str | None = None
) -> StreamingQuery:
    """Maintain counts of incoming legs and their data quality issues. State is one row per day and carrier."""

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table = open_delivery_check_table(batch_df.sparkSession, layout)
        if table.has_version(batch_id):
            # The counts are already written, but the batch must still run for Spark to commit its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, batch_id)

    writer = (
        daily_delivery_counts(coupons)
        .writeStream.outputMode("update")
        .foreachBatch(upsert_batch)
    )
    with override_state_store_conf(coupons.sparkSession, DAILY_COUNT_PARTITIONS):
        return start(writer, layout, "delivery_checks", interval)


def open_delivery_check_table(spark: SparkSession, layout: OutputLayout) -> UpsertTable:
    count_fields = dict.fromkeys(
        ("n_rows", "n_off_period", "n_bad_break", "n_no_fare_class"), LONG
    )
    schema = build_schema(received_day=DateType(), rp_carrier=TEXT, **count_fields)
    return UpsertTable(
        spark, layout.report("delivery_checks"), schema, ["received_day", "rp_carrier"]
    )
