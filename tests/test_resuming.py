"""Tests that batch jobs resume after interruption, are idempotent and apply corrections."""

import pytest

from routeloom.functions.periods import in_periods
from routeloom.operators.filters import TicketFilter
from routeloom.operators.routes import route_features
from routeloom.plans import aggregation, preparation, updates, workflows
from routeloom.queries import cleaning_sql, updates_sql
from routeloom.sources import upserts
from routeloom.sources.tables import read_raw_tables, read_table
from tests.building import frame, make_itinerary
from tests.comparing import assert_matches_sql, assert_same_rows, values
from tests.stopping import list_data_files, stopped_at


@pytest.fixture
def raw(spark, messy_dir):
    return read_raw_tables(spark, messy_dir)


def test_backfill_resumes_and_rewrites_only_uncommitted_or_requested_quarters(
    raw, messy_dir, layout
):
    def list_partition_files(quarter: int) -> set:
        return list_data_files(
            f"{layout.stage(preparation.TICKET_STAGE)}/survey_year=2019/survey_quarter={quarter}"
        )

    with stopped_at(preparation.QuarterCommitLog, "finish", call=2):
        preparation.backfill_quarters(*raw, layout, quarters_per_pass=1)
    committed_files = list_partition_files(2)
    uncommitted_files = list_partition_files(3)
    assert committed_files and uncommitted_files and not list_partition_files(4)

    assert_matches_sql(
        preparation.backfill_quarters(*raw, layout),
        messy_dir,
        cleaning_sql.QUARTER_TOTALS,
    )
    assert list_partition_files(2) == committed_files
    assert not list_partition_files(3) & uncommitted_files

    other_partition_files = list_partition_files(3) | list_partition_files(4)
    rerun_totals = preparation.backfill_quarters(*raw, layout, redo=[(2019, 2)])
    assert_matches_sql(rerun_totals, messy_dir, cleaning_sql.QUARTER_TOTALS)
    assert not list_partition_files(2) & committed_files
    assert list_partition_files(3) | list_partition_files(4) == other_partition_files


def test_full_pipeline_reuses_completed_stages(raw, layout, tmp_path):
    expected = workflows.raw_to_route_clusters(
        *raw, str(tmp_path / "unbroken"), 5
    ).collect()
    with stopped_at(aggregation, "mark_finished"):
        workflows.raw_to_route_clusters(*raw, layout.root, 5)
    tickets_path = layout.stage(preparation.POOLED_TICKET_STAGE)
    routes_path = layout.stage(aggregation.ROUTE_STAGE)
    committed_files = list_data_files(tickets_path)
    uncommitted_files = list_data_files(routes_path)

    assert_same_rows(
        workflows.raw_to_route_clusters(*raw, layout.root, 5).collect(), expected
    )
    assert list_data_files(tickets_path) == committed_files
    assert not list_data_files(routes_path) & uncommitted_files

    all_files = list_data_files(layout.root)
    workflows.raw_to_route_clusters(*raw, layout.root, 5)
    assert list_data_files(layout.root) == all_files


@pytest.mark.parametrize("max_broadcast_ids", [updates.MAX_BROADCAST_IDS, 0])
def test_late_row_merge_is_idempotent_and_matches_full_load(
    spark, raw, messy_dir, layout, monkeypatch, max_broadcast_ids
):
    monkeypatch.setattr(updates, "MAX_BROADCAST_IDS", max_broadcast_ids)
    assert_matches_sql(
        updates.merge_late_rows(*raw, layout), messy_dir, updates_sql.LATE_ROW_OUTCOMES
    )
    assert (
        updates.merge_late_rows(*raw, layout)
        .filter("rows_before != rows_after")
        .isEmpty()
    )
    assert_matches_sql(
        updates.prepared_ticket_table(spark, layout).read(),
        messy_dir,
        cleaning_sql.PREPARED_TICKETS,
    )


def test_incremental_merges_match_full_load(spark, raw, messy_dir, layout, monkeypatch):
    monkeypatch.setattr(updates, "ID_RANGE_BITS", 0)
    for quarter in (2, 3, 4):
        ingested_dfs = [df.filter(f"file_quarter <= {quarter}") for df in raw]
        updates.merge_new_rows(*ingested_dfs, in_periods([(2019, quarter)]), layout)
    assert_matches_sql(
        updates.prepared_ticket_table(spark, layout).read(),
        messy_dir,
        cleaning_sql.PREPARED_TICKETS,
    )


def test_upsert_handles_out_of_order_duplicate_and_interrupted_batches(
    spark, raw, messy_dir, layout
):
    def upsert_quarter(quarter: int) -> None:
        updates.upsert_tickets(raw[0].filter(f"file_quarter = {quarter}"), layout)

    table = updates.current_ticket_table(spark, layout)
    upsert_quarter(4)
    committed_rows = table.read().collect()
    with stopped_at(upserts, "mark_finished"):
        upsert_quarter(3)
    assert_same_rows(table.read().collect(), committed_rows)
    for quarter in (3, 4, 2):
        upsert_quarter(quarter)
    assert_matches_sql(
        table.read().drop("received_at"), messy_dir, updates_sql.CURRENT_TICKETS
    )


def test_corrected_quarter_replaces_its_contribution_to_route_aggregates(spark, layout):
    def merge_itineraries(rows: list[dict]) -> None:
        updates.merge_quarters_into_routes(frame(spark, "itineraries", rows), layout)

    earlier_rows = [
        make_itinerary(1, "A-B", survey_quarter=1),
        make_itinerary(2, "C-D", survey_quarter=1),
    ]
    corrected_rows = [make_itinerary(3, "A-B", fare_per_mile=0.6, rp_carrier="AA")]
    merge_itineraries(
        [
            *earlier_rows,
            make_itinerary(3, "A-B"),
            make_itinerary(4, "C-D"),
            make_itinerary(5, "E-F"),
        ]
    )
    with stopped_at(updates, "replace_periods", call=2):
        merge_itineraries(corrected_rows)
    merge_itineraries(corrected_rows)
    expected = route_features(
        frame(spark, "itineraries", earlier_rows + corrected_rows)
    )
    assert_same_rows(
        updates.route_table(spark, layout).read().collect(), expected.collect()
    )


def test_changing_filter_overwrites_filtered_stage_and_indicator_columns(
    spark, messy_dir, layout
):
    itineraries = read_table(spark, messy_dir, "itineraries")
    routes = aggregation.filter_and_aggregate(itineraries, TicketFilter(), layout)
    saved_routes = spark.read.parquet(layout.stage(aggregation.ROUTE_STAGE))
    assert all(
        sum(row[len(routes.columns) :]) == (row.top_carrier is not None)
        for row in saved_routes.collect()
    )
    assert "cabin_sum" in values(
        spark.read.parquet(layout.report("doubtful_routes")), "problem"
    )

    aggregation.filter_and_aggregate(itineraries, TicketFilter(carrier=["NA"]), layout)
    assert set(
        values(
            spark.read.parquet(layout.stage(aggregation.FILTERED_STAGE)), "rp_carrier"
        )
    ) == {"NA"}
    assert spark.read.parquet(layout.stage(aggregation.ROUTE_STAGE)).columns == [
        *routes.columns,
        "carrier_NA",
    ]
