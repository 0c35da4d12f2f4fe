"""DuckDB SQL for the expected output of the streaming jobs after all input is processed."""

from routeloom.queries.cleaning_sql import (
    DISTINCT_TICKETS,
    IS_PERIOD_MISMATCH,
    PASSES_SCREENING,
)
from routeloom.queries.routes_sql import ROUTE_FEATURES
from routeloom.queries.scoring_sql import build_cluster_assignment_ctes

SCREENED_TICKETS = f"""
SELECT itin_id, n_coupons, origin, round_trip, on_line, fare_per_mile, rp_carrier, itin_fare, distance
FROM ({DISTINCT_TICKETS}) WHERE {PASSES_SCREENING}
"""

DAILY_DELIVERY_COUNTS = f"""
SELECT received_at::DATE AS received_day, rp_carrier, count(*) AS n_rows,
    count(*) FILTER ({IS_PERIOD_MISMATCH}) AS n_off_period,
    count(*) FILTER (trip_break NOT IN ('X', '0', '1')) AS n_bad_break,
    count(*) FILTER (fare_class IS NULL) AS n_no_fare_class
FROM coupons GROUP BY 1, 2
"""

LIVE_ROUTE_FEATURES = f"SELECT * EXCLUDE fare_per_mile FROM ({ROUTE_FEATURES})"

ASSIGNMENT_SUMMARY = f"""{build_cluster_assignment_ctes("k = 3")}
SELECT p.run_id, coalesce(cluster_no, -1) AS cluster_no, count(*) AS n_routes, avg(sq_distance) AS mean_sq_distance,
    count(*) FILTER ('carrier_' || p.top_carrier NOT IN (SELECT feature FROM models)) AS n_unknown_carrier
FROM route_profiles p LEFT JOIN labelled USING (profile_id) GROUP BY 1, 2
"""
