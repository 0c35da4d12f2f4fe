"""Tests for stream recovery when a failure between writing and committing a micro-batch makes Spark replay it."""

import pytest

from routeloom import execution
from routeloom.plans.landing import extract_archives, summarize_landing
from routeloom.plans.updates import ID_RANGE_BITS
from routeloom.queries import cleaning_sql, streams_sql
from routeloom.sources import upserts
from routeloom.sources.models import model_from_table
from routeloom.sources.storage import OutputLayout
from routeloom.sources.tables import read_table
from routeloom.streaming import arrivals, routes
from routeloom.streaming.running import (
    ROCKSDB_STATE_STORE_CONF,
    replay_table,
    read_parquet_stream,
)
from tests.building import leg, read_rows, ticket, write_file, write_tables
from tests.comparing import assert_matches_sql, assert_same_rows, values
from tests.metering import collect_stream_metrics
from tests.stopping import list_data_files, stopped_at


class Inbox:
    """A streaming source directory that tests populate with Parquet files."""

    def __init__(self, spark, folder, table):
        self.spark = spark
        self.folder = folder / table
        self.table = table
        self.folder.mkdir()

    def receive(self, *batches: list[dict]) -> "Inbox":
        for rows in batches:
            # Files must appear atomically, so write outside the source directory and then rename.
            temp_path = self.folder.with_suffix(".draft")
            write_file(temp_path, self.table, rows)
            temp_path.rename(
                self.folder / f"{len(list(self.folder.iterdir()))}.parquet"
            )
        return self

    def stream(self):
        return read_parquet_stream(
            self.spark, str(self.folder), self.table, files_per_batch=1
        )


@pytest.fixture
def in_halves(spark, tmp_path, messy_dir):
    def create_stream(table: str):
        rows = read_rows(messy_dir, table)
        return Inbox(spark, tmp_path, table).receive(rows[1::2], rows[::2]).stream()

    return create_stream


def test_archives_are_ingested_exactly_once(
    spark, in_halves, messy_dir, layout, tmp_path
):
    archives = in_halves("survey_archives")
    with stopped_at(arrivals, "land_archives", call=2, after=True):
        arrivals.start_archive_ingest(archives, layout).awaitTermination()
    arrivals.start_archive_ingest(archives, layout).awaitTermination()
    batch_layout = OutputLayout(str(tmp_path / "batch"))
    extract_archives(read_table(spark, messy_dir, "survey_archives"), batch_layout)
    assert_same_rows(
        summarize_landing(spark, layout).collect(),
        summarize_landing(spark, batch_layout).collect(),
    )


def test_tickets_are_prepared_exactly_once(spark, in_halves, messy_dir, layout):
    streams = in_halves("tickets"), in_halves("coupons")
    with stopped_at(upserts, "mark_finished", call=2):
        arrivals.start_ticket_preparation(*streams, layout).awaitTermination()
    arrivals.start_ticket_preparation(*streams, layout).awaitTermination()
    assert_matches_sql(
        arrivals.open_live_ticket_table(spark, layout).read(),
        messy_dir,
        cleaning_sql.PREPARED_TICKETS,
    )


def test_late_rows_complete_update_and_invalidate_itineraries(spark, layout, tmp_path):
    tickets = Inbox(spark, tmp_path, "tickets")
    coupons = Inbox(spark, tmp_path, "coupons")

    def run_and_read_ids() -> list[int]:
        arrivals.start_ticket_preparation(
            tickets.stream(), coupons.stream(), layout
        ).awaitTermination()
        return values(arrivals.open_live_ticket_table(spark, layout).read(), "itin_id")

    tickets.receive([ticket(1), ticket(2), ticket(3)])
    coupons.receive([leg(1), leg(2), leg(4)])
    assert run_and_read_ids() == [1, 2]
    tickets.receive([ticket(2, itin_fare=99.0), ticket(4)])
    coupons.receive([leg(1, seq_num=2, trip_break=None, fare_class=None), leg(3)])
    assert run_and_read_ids() == [2, 2, 3, 4]


def test_small_late_batch_prunes_history_partitions_by_id_range(
    spark, layout, tmp_path
):
    tickets = Inbox(spark, tmp_path, "tickets")
    coupons = Inbox(spark, tmp_path, "coupons")
    ids = [id_range << ID_RANGE_BITS for id_range in range(4)]
    tickets.receive(list(map(ticket, ids)))
    coupons.receive(list(map(leg, ids[:3])))
    arrivals.start_ticket_preparation(
        tickets.stream(), coupons.stream(), layout
    ).awaitTermination()

    # Corrupt the other partitions so the batch fails if it reads any of their files.
    other_files = [
        path
        for path in list_data_files(layout.raw("arrivals"))
        if "id_range=3" not in path.parts
    ]
    assert len({path.parent for path in other_files}) == 3
    for path in other_files:
        path.write_bytes(b"not a table")
    coupons.receive([leg(ids[3])])
    arrivals.start_ticket_preparation(
        tickets.stream(), coupons.stream(), layout
    ).awaitTermination()
    assert (
        values(arrivals.open_live_ticket_table(spark, layout).read(), "itin_id") == ids
    )


def test_id_lookup_scans_only_existing_ranges_with_single_filter(
    spark, layout, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    tickets = Inbox(spark, tmp_path, "tickets")
    coupons = Inbox(spark, tmp_path, "coupons")

    def run_batch(ids: list[int]):
        streams = (
            tickets.receive(list(map(ticket, ids))).stream(),
            coupons.receive(list(map(leg, ids))).stream(),
        )
        return collect_stream_metrics(
            spark, arrivals.start_ticket_preparation(*streams, layout)
        )

    # Five rows are scanned per ID: the ticket and leg from both the source and the history, plus their trip.
    assert sum(run_batch(list(range(1000))).scanned_rows) == 5 * 1000
    # The duplicate leg adds a second trip break, which invalidates itinerary 0.
    assert len(run_batch([0, 1000, 1 << ID_RANGE_BITS]).shuffles) <= 11
    assert values(arrivals.open_live_ticket_table(spark, layout).read(), "itin_id") == [
        *range(1, 1001),
        1 << ID_RANGE_BITS,
    ]


def test_replayed_batch_handles_edge_cases_in_new_and_existing_ranges(
    spark, layout, tmp_path, monkeypatch
):
    monkeypatch.setattr(execution, "MAX_FILTER_WORDS", 1)
    tickets = Inbox(spark, tmp_path, "tickets")
    coupons = Inbox(spark, tmp_path, "coupons")
    initial_ids = list(range(200))
    new_ids = [1 << ID_RANGE_BITS, 2 << ID_RANGE_BITS, -5]
    late_tickets = [
        *map(ticket, new_ids * 2),
        ticket(1, rp_carrier=None),
        ticket(3 << ID_RANGE_BITS),
    ]
    late_legs = [
        *map(leg, new_ids[:2]),
        leg(new_ids[2], origin=None, dest_state=""),
        leg(2, seq_num=None, fare_class=None),
    ]
    tickets.receive(list(map(ticket, initial_ids)))
    coupons.receive(list(map(leg, initial_ids)))
    arrivals.start_ticket_preparation(
        tickets.stream(), coupons.stream(), layout
    ).awaitTermination()

    streams = (
        tickets.receive(late_tickets).stream(),
        coupons.receive(late_legs).stream(),
    )
    with stopped_at(upserts, "mark_finished", call=3):
        arrivals.start_ticket_preparation(*streams, layout).awaitTermination()
    arrivals.start_ticket_preparation(*streams, layout).awaitTermination()
    all_inputs = {
        "tickets": [*map(ticket, initial_ids), *late_tickets],
        "coupons": [*map(leg, initial_ids), *late_legs],
    }
    data_dir = write_tables(tmp_path / "whole", **all_inputs)
    assert_matches_sql(
        arrivals.open_live_ticket_table(spark, layout).read(),
        data_dir,
        cleaning_sql.PREPARED_TICKETS,
    )


def test_batches_do_not_rewrite_unaffected_partitions(spark, layout, tmp_path):
    tickets = Inbox(spark, tmp_path, "tickets")
    coupons = Inbox(spark, tmp_path, "coupons")
    hot_ids = list(range(17))
    cold_id = 1 << ID_RANGE_BITS
    table = arrivals.open_live_ticket_table(spark, layout)
    cold_dir = f"{layout.stage('live_tickets')}/id_range=1"
    tickets.receive([ticket(hot_ids[0]), ticket(cold_id)])
    coupons.receive(list(map(leg, [*hot_ids, cold_id])))
    arrivals.start_ticket_preparation(
        tickets.stream(), coupons.stream(), layout
    ).awaitTermination()
    cold_files = list_data_files(cold_dir)

    tickets.receive(*[[ticket(itin_id)] for itin_id in hot_ids[1:]])
    arrivals.start_ticket_preparation(
        tickets.stream(), coupons.stream(), layout
    ).awaitTermination()
    assert values(table.read(), "itin_id") == [*hot_ids, cold_id]
    assert cold_files and list_data_files(cold_dir) == cold_files
    active_versions = {
        tuple(path.split("/")[-3:-1]) for path in table.read().inputFiles()
    }
    assert active_versions == {
        ("id_range=0", "version=16"),
        ("id_range=1", "version=0"),
    }


def test_screening_state_is_distributed_across_shuffle_partitions(
    spark, layout, tmp_path, configure
):
    configure({"spark.sql.shuffle.partitions": "3"})
    query = arrivals.start_ticket_screening(
        Inbox(spark, tmp_path, "tickets").receive([ticket(1)]).stream(), layout
    )
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 3


def test_daily_counts_preserve_state_across_batch_replay(
    spark, in_halves, messy_dir, layout
):
    coupons = in_halves("coupons")
    with stopped_at(upserts, "mark_finished", after=True):
        arrivals.start_delivery_checks(coupons, layout).awaitTermination()
    arrivals.start_delivery_checks(coupons, layout).awaitTermination()
    counts = arrivals.open_delivery_check_table(spark, layout).read()
    assert_matches_sql(counts, messy_dir, streams_sql.DAILY_DELIVERY_COUNTS)


def test_routes_recover_from_failure_between_aggregate_and_feature_writes(
    spark, in_halves, messy_dir, layout
):
    itineraries = in_halves("itineraries")
    with stopped_at(upserts, "mark_finished", call=3, after=True):
        routes.start_route_features(itineraries, layout).awaitTermination()
    routes.start_route_features(itineraries, layout).awaitTermination()
    assert_matches_sql(
        routes.open_live_route_table(spark, layout).read(),
        messy_dir,
        streams_sql.LIVE_ROUTE_FEATURES,
    )


def test_running_stream_processes_new_files_and_preserves_aggregates_across_snapshot(
    spark, messy_dir, layout, tmp_path, monkeypatch
):
    monkeypatch.setattr(upserts, "SNAPSHOT_INTERVAL", 2)
    rows = read_rows(messy_dir, "itineraries")
    source = Inbox(spark, tmp_path, "itineraries")
    query = routes.start_route_features(
        source.stream(), layout, interval="100 milliseconds"
    )
    try:
        for offset in range(4):
            source.receive(rows[offset::4])
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(
        routes.open_live_route_table(spark, layout).read(),
        messy_dir,
        streams_sql.LIVE_ROUTE_FEATURES,
    )


def test_duplicates_are_detected_after_restart(spark, messy_dir, layout, tmp_path):
    rows = read_rows(messy_dir, "tickets")
    source = Inbox(spark, tmp_path, "tickets")
    for batch in (rows[::2], rows):
        arrivals.start_ticket_screening(
            source.receive(batch).stream(), layout
        ).awaitTermination()
    assert_matches_sql(
        arrivals.read_screened_tickets(spark, layout),
        messy_dir,
        streams_sql.SCREENED_TICKETS,
    )
    assert all(spark.conf.get(key, None) is None for key in ROCKSDB_STATE_STORE_CONF)


def test_profiles_are_assigned_to_clusters_exactly_once_across_restart(
    spark, messy_dir, layout, tmp_path
):
    rows = read_rows(messy_dir, "route_profiles")
    source = Inbox(spark, tmp_path, "route_profiles")
    model = model_from_table(read_table(spark, messy_dir, "saved_models"), 3)
    for batch in (rows[::2], rows[1::2]):
        routes.start_cluster_assignment(
            source.receive(batch).stream(), model, layout
        ).awaitTermination()
    summary = routes.summarize_assignments(routes.read_assigned_profiles(spark, layout))
    assert_matches_sql(summary, messy_dir, streams_sql.ASSIGNMENT_SUMMARY)


def test_single_file_is_replayed_in_multiple_batches(spark, messy_dir, layout):
    query = arrivals.start_delivery_checks(
        replay_table(spark, messy_dir, "coupons", n_batches=3), layout
    )
    query.awaitTermination()
    batch_sizes = [progress.numInputRows for progress in query.recentProgress]
    assert (len(batch_sizes), sum(batch_sizes)) == (
        3,
        len(read_rows(messy_dir, "coupons")),
    )
