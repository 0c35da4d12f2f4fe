"""Check that each query with a SQL equivalent returns the same column names, types and rows as that SQL."""

import pytest

from routeloom.queries import (
    cleaning,
    cleaning_sql,
    features,
    features_sql,
    ingest,
    ingest_sql,
    network,
    network_sql,
    quality,
    quality_sql,
    routes,
    routes_sql,
    scoring,
    scoring_sql,
    streams,
    streams_sql,
    studies,
    studies_sql,
    updates,
    updates_sql,
)
from tests.comparing import assert_matches_sql

SQL_BY_QUERY = {
    ingest.prepare_from_csv: ingest_sql.TICKETS_FROM_CSV,
    ingest.read_ticket_csv: ingest_sql.LOADED_TICKETS,
    ingest.read_coupon_csv: ingest_sql.LOADED_COUPONS,
    ingest.csv_rejected_lines: ingest_sql.REJECTED_LINES,
    ingest.stage_csv_round_trip: ingest_sql.TICKETS_AFTER_CSV,
    cleaning.prepare_tickets: cleaning_sql.PREPARED_TICKETS,
    cleaning.prepare_coupons: cleaning_sql.PREPARED_COUPONS,
    cleaning.backfill_quarters: cleaning_sql.QUARTER_TOTALS,
    cleaning.dedup_tickets: cleaning_sql.DISTINCT_TICKETS,
    cleaning.screen_tickets: cleaning_sql.SCREENING_VERDICTS,
    cleaning.drop_missing_fare_class: cleaning_sql.ITINERARIES_WITH_FARE_CLASSES,
    cleaning.itinerary_endpoints: cleaning_sql.ITINERARY_ENDPOINTS,
    cleaning.break_consistency: cleaning_sql.BREAK_CONSISTENCY,
    cleaning.break_mismatch_count: cleaning_sql.BREAK_MISMATCH_COUNT,
    cleaning.cleaning_funnel: cleaning_sql.CLEANING_FUNNEL,
    cleaning.fare_limit_sensitivity: cleaning_sql.FARE_LIMIT_SENSITIVITY,
    cleaning.sample_itineraries: cleaning_sql.SAMPLED_ITINERARIES,
    quality.check_period: quality_sql.PERIOD_CHECK,
    quality.check_break_domain: quality_sql.BREAK_MARKERS,
    quality.check_missing_values: quality_sql.MISSING_VALUES,
    quality.check_ticket_key: quality_sql.REPEATED_TICKET_KEYS,
    quality.check_cabin_partition: quality_sql.CABIN_PARTITION,
    quality.check_route_coverage: quality_sql.ROUTE_COVERAGE,
    quality.check_route_profiles: quality_sql.ROUTE_PROFILE_CHECK,
    quality.reconcile_tickets_coupons: quality_sql.TICKET_COUPON_MISMATCHES,
    studies.filter_itineraries: studies_sql.ONE_WAY_HUB_TICKETS,
    studies.filter_and_aggregate: studies_sql.MEDIUM_ROUND_TRIP_ROUTES,
    studies.filter_by_pattern: studies_sql.PATTERN_MATCHES,
    studies.study_scope_counts: studies_sql.STUDY_SCOPE_COUNTS,
    studies.study_route_features: studies_sql.STUDY_ROUTE_FEATURES,
    routes.route_features: routes_sql.ROUTE_FEATURES,
    routes.route_features_by_least_carrier: routes_sql.ROUTE_FEATURES_BY_LEAST_CARRIER,
    routes.distinct_routes: routes_sql.DISTINCT_ROUTES,
    routes.route_carrier_shares: routes_sql.CARRIER_SHARES,
    routes.route_top_carrier: routes_sql.LEADING_CARRIERS,
    routes.state_pair_features: routes_sql.STATE_PAIR_FEATURES,
    routes.route_quarter_trends: routes_sql.QUARTER_TRENDS,
    routes.fares_by_stops_and_cabin: routes_sql.FARE_QUARTILES,
    routes.route_fare_outliers: routes_sql.FLAGGED_FARES,
    network.segment_traffic: network_sql.SEGMENT_TRAFFIC,
    network.connecting_airports: network_sql.CONNECTING_AIRPORTS,
    network.operating_partners: network_sql.OPERATING_PARTNERS,
    network.directional_markets: network_sql.DIRECTIONAL_MARKETS,
    updates.merge_late_rows: updates_sql.LATE_ROW_OUTCOMES,
    updates.upsert_ticket_corrections: updates_sql.CURRENT_TICKETS,
    updates.merge_quarter_into_routes: updates_sql.MERGED_ROUTES,
    features.carrier_indicators: features_sql.CARRIER_INDICATORS,
    features.feature_scaler: features_sql.RUN_SCALERS,
    features.standardize_features: features_sql.SCALED_FEATURES,
    features.feature_correlations: features_sql.FEATURE_CORRELATIONS,
    scoring.assign_clusters: scoring_sql.ASSIGNED_CLUSTERS,
    scoring.cluster_summary: scoring_sql.CLUSTER_PROFILES,
    scoring.export_cluster_results: scoring_sql.EXPORTED_SUMMARIES,
    scoring.choose_k: scoring_sql.MODEL_COSTS,
    scoring.silhouette_samples: scoring_sql.SILHOUETTES,
    scoring.silhouette_summary: scoring_sql.SILHOUETTE_SUMMARY,
    scoring.intercluster_distance: scoring_sql.INTERCLUSTER_DISTANCES,
    scoring.cluster_extremes: scoring_sql.CLUSTER_EXTREMES,
    scoring.cluster_migration: scoring_sql.CLUSTER_TRANSITIONS,
    scoring.cluster_carrier_traffic: scoring_sql.CARRIER_TRAFFIC,
    scoring.feature_drift: scoring_sql.FEATURE_DRIFT,
    streams.stream_screen_tickets: streams_sql.SCREENED_TICKETS,
    streams.stream_prepare_tickets: cleaning_sql.PREPARED_TICKETS,
    streams.stream_delivery_checks: streams_sql.DAILY_DELIVERY_COUNTS,
    streams.stream_route_features: streams_sql.LIVE_ROUTE_FEATURES,
    streams.stream_assign_clusters: streams_sql.ASSIGNMENT_SUMMARY,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), data_dir, SQL_BY_QUERY[query])
