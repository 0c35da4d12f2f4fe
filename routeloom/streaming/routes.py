"""Streaming jobs for prepared tickets and route profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from routeloom.execution import cached
from routeloom.operators.model import ClusterModel
from routeloom.operators.routes import (
    ROUTE,
    add_tallies,
    features_from_totals,
    compute_ticket_totals,
)
from routeloom.schemas import (
    DOUBLE,
    FLAG,
    INT,
    ROUTE_FEATURES_SCHEMA,
    TABLE_SCHEMAS,
    build_schema,
)
from routeloom.sources.stages import read_stage
from routeloom.sources.storage import OutputLayout
from routeloom.sources.upserts import UpsertTable, MergeOnReadTable
from routeloom.streaming.running import start

UNASSIGNED_CLUSTER = -1


def start_route_features(
    itineraries: DataFrame, layout: OutputLayout, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update all route features except the median.

    Each batch adds its aggregates to a table of running totals, then upserts the features of the affected routes.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        with cached(compute_ticket_totals(batch_df)) as batch_totals:
            totals_table = MergeOnReadTable(
                spark, layout.stage("live_tallies"), batch_totals.schema, add_tallies
            )
            totals_table.apply(batch_totals, batch_id)
            updated_totals = totals_table.read().join(
                batch_totals, list(ROUTE), "left_semi"
            )
            open_live_route_table(spark, layout).upsert(
                features_from_totals(updated_totals), batch_id
            )

    return start(
        itineraries.writeStream.foreachBatch(process_batch),
        layout,
        "route_features",
        interval,
    )


def open_live_route_table(spark: SparkSession, layout: OutputLayout) -> UpsertTable:
    schema = StructType(
        [field for field in ROUTE_FEATURES_SCHEMA if field.name != "fare_per_mile"]
    )
    return UpsertTable(spark, layout.stage("live_routes"), schema, ROUTE)


def start_cluster_assignment(
    profiles: DataFrame,
    model: ClusterModel,
    layout: OutputLayout,
    interval: str | None = None,
) -> StreamingQuery:
    """Append incoming route profiles with their assigned cluster (-1 if incomplete) and an unknown-carrier flag."""
    is_unknown = F.isnotnull("top_carrier") & ~F.col("top_carrier").isin(
        model.scaler.carriers
    )
    assignments_df = (
        model.label(profiles)
        .fillna({"cluster_no": UNASSIGNED_CLUSTER})
        .withColumn("has_unknown_carrier", is_unknown)
    )
    writer = assignments_df.writeStream.format("parquet").option(
        "path", layout.result("assigned_profiles")
    )
    return start(writer, layout, "cluster_assignment", interval)


def read_assigned_profiles(spark: SparkSession, layout: OutputLayout) -> DataFrame:
    schema = build_schema(
        TABLE_SCHEMAS["route_profiles"],
        cluster_no=INT,
        sq_distance=DOUBLE,
        has_unknown_carrier=FLAG,
    )
    return read_stage(spark, layout.result("assigned_profiles"), schema)


def summarize_assignments(assignments_df: DataFrame) -> DataFrame:
    """Compute cluster sizes and fit metrics per run. Rising distances or unknown carriers indicate model drift."""
    return assignments_df.groupBy("run_id", "cluster_no").agg(
        F.count("*").alias("n_routes"),
        F.avg("sq_distance").alias("mean_sq_distance"),
        F.count_if("has_unknown_carrier").alias("n_unknown_carrier"),
    )
