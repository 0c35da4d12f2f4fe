"""DuckDB SQL equivalents of the prepared ticket filters."""

from routeloom.queries.routes_sql import features_by

ONE_WAY_HUB_TICKETS = """
SELECT * FROM itineraries
WHERE (origin_ndir IN ('QAX', 'JBQ', 'XCQ') OR dest_ndir IN ('QAX', 'JBQ', 'XCQ'))
    AND contains(state_ndir, 'XC') AND rp_carrier IN ('K0', 'V0', 'R0') AND round_trip = 0
"""

_MEDIUM_ROUND_TRIPS = """
SELECT * FROM itineraries
WHERE (origin_state_ndir IN ('XC', 'XN', 'XI') OR dest_state_ndir IN ('XC', 'XN', 'XI'))
    AND distance > 800 AND distance < 2500 AND round_trip = 1
"""

MEDIUM_ROUND_TRIP_ROUTES = features_by("od_ndir", f"({_MEDIUM_ROUND_TRIPS})")

PATTERN_MATCHES = """
SELECT itin_id, od_ndir, state_ndir, rp_carrier, round_trip, itin_fare, distance FROM itineraries
WHERE regexp_matches(state_ndir, 'X[A-N]') AND regexp_matches(od_ndir, '^J|QAX') AND contains(rp_carrier, 'K')
"""


def _build_filter_predicate(
    option_column: str, regex_column: str, list_columns: str
) -> str:
    return f"""CASE WHEN coalesce({option_column}, '') = '' THEN true
        WHEN contains({option_column}, ',') THEN list_has_any(string_split({option_column}, ','), [{list_columns}])
        ELSE try(regexp_matches({regex_column}, {option_column})) END"""


_STUDY_TICKETS = f"""
SELECT study_id, itineraries.* FROM studies JOIN itineraries
    ON {_build_filter_predicate("state_opt", "state_ndir", "origin_state_ndir, dest_state_ndir")}
    AND {_build_filter_predicate("airport_opt", "od_ndir", "origin_ndir, dest_ndir")}
    AND {_build_filter_predicate("carrier_opt", "rp_carrier", "rp_carrier")}
    AND (round_trip_opt IS NULL OR round_trip = round_trip_opt::INT)
    AND (distance_min IS NULL OR distance > distance_min)
    AND (distance_max IS NULL OR distance < distance_max)
"""

STUDY_SCOPE_COUNTS = f"""
SELECT study_id, count(itin_id) AS n_tickets, count(DISTINCT od_ndir) AS n_routes, avg(itin_fare) AS mean_fare
FROM studies LEFT JOIN ({_STUDY_TICKETS}) USING (study_id) GROUP BY 1
"""

STUDY_ROUTE_FEATURES = features_by("study_id, od_ndir", f"({_STUDY_TICKETS})")
