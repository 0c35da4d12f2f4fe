"""Data-quality reports in DuckDB SQL."""

from routeloom.queries.cleaning_sql import DISTINCT_TICKETS
from routeloom.schemas import COUPON_SCHEMA, NUMERIC_FEATURES, TICKET_SCHEMA

HAS_PERIOD = "survey_year IS NOT NULL AND survey_quarter IS NOT NULL"
IS_LATE = (
    f"({HAS_PERIOD} AND [survey_year, survey_quarter] < [file_year, file_quarter])"
)
IS_COMPLETE = (
    "(" + " AND ".join(f"{name} IS NOT NULL" for name in NUMERIC_FEATURES) + ")"
)

_CABIN_FLAGS = "(coach_only::INT + first_only::INT + business_only::INT + unknown_only::INT + mixed_cabin::INT)"

PERIOD_CHECK = f"""
SELECT table_name, file_year, file_quarter, count(*) AS n_rows,
    count(*) FILTER (NOT ({HAS_PERIOD})) AS n_missing,
    count(*) FILTER ({IS_LATE}) AS n_earlier,
    count(*) FILTER ({HAS_PERIOD} AND [survey_year, survey_quarter] > [file_year, file_quarter]) AS n_later,
    n_missing + n_earlier + n_later = 0 AS passed
FROM (SELECT 'tickets' AS table_name, * FROM tickets UNION ALL BY NAME SELECT 'coupons' AS table_name, * FROM coupons)
GROUP BY 1, 2, 3
"""

BREAK_MARKERS = """
SELECT trip_break, count(*) AS n_rows, count(DISTINCT itin_id) AS n_itineraries,
    CASE WHEN trip_break IN ('X', '1') THEN 1 WHEN trip_break IS NULL OR trip_break = '0' THEN 0 END AS cleaned,
    cleaned IS NOT NULL AS passed
FROM coupons GROUP BY 1
"""

MISSING_VALUES = " UNION ALL ".join(
    f"""
SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS n_rows, count(*) - count({name}) AS n_null,
    count(DISTINCT itin_id) FILTER ({name} IS NULL) AS n_itineraries, n_null = 0 AS passed
FROM {table}"""
    for table, schema in (("tickets", TICKET_SCHEMA), ("coupons", COUPON_SCHEMA))
    for name in schema.names
)

_DIFFERING_COLUMNS = ", ".join(
    f"CASE WHEN count(DISTINCT [{name}]) > 1 THEN '{name}' END"
    for name in TICKET_SCHEMA.names
)

REPEATED_TICKET_KEYS = f"""
SELECT itin_id, sum(n_copies)::BIGINT AS n_rows, count(*) AS n_versions, concat_ws(',', {_DIFFERING_COLUMNS}) AS differing
FROM ({DISTINCT_TICKETS}) GROUP BY 1 HAVING n_rows > 1
"""

CABIN_PARTITION = f"""
SELECT survey_year, survey_quarter, count(*) AS n_rows, sum({_CABIN_FLAGS})::BIGINT AS n_flags,
    count(*) FILTER ({_CABIN_FLAGS} = 0) AS n_no_flag, count(*) FILTER ({_CABIN_FLAGS} > 1) AS n_many_flags,
    n_no_flag = 0 AND n_many_flags = 0 AS passed
FROM itineraries GROUP BY 1, 2
"""

ROUTE_COVERAGE = " UNION ALL ".join(
    f"""
SELECT od_ndir, '{problem}' AS problem, count(*) AS n_tickets
FROM itineraries WHERE od_ndir IS NOT NULL GROUP BY 1 HAVING {condition}"""
    for problem, condition in {
        "no_carrier": "bool_and(rp_carrier IS NULL)",
        "no_fare": "bool_and(fare_per_mile IS NULL)",
        "no_distance": "bool_and(distance IS NULL)",
        "no_on_line": "bool_and(on_line IS NULL)",
        "no_tk_op_share": "bool_and(tk_op_share IS NULL)",
        "cabin_sum": f"100 * abs(sum({_CABIN_FLAGS}) - count(*)) >= count(*)",
    }.items()
)

_NULL_MEASURES = ", ".join(
    f"CASE WHEN bool_or({name} IS NULL) THEN '{name}' END" for name in NUMERIC_FEATURES
)

ROUTE_PROFILE_CHECK = f"""
SELECT run_id, count(*) AS n_routes, count(*) FILTER (NOT {IS_COMPLETE}) AS n_incomplete,
    count(*) - count(*) FILTER (cabins > 0.99 AND cabins < 1.01) AS n_bad_cabin_sum,
    concat_ws(',', {_NULL_MEASURES}) AS null_measures,
    count(*) FILTER ({IS_COMPLETE}) >= 17 AS can_sweep, n_incomplete = 0 AND n_bad_cabin_sum = 0 AS passed
FROM (SELECT *, prop_coach + prop_first + prop_business + prop_unknown + prop_mixed AS cabins FROM route_profiles)
GROUP BY 1
"""

TICKET_COUPON_MISMATCHES = """
WITH legs AS (
    SELECT itin_id, count(*) AS n, list_sort(list(coalesce(seq_num, 0))) AS numbers, sum(distance) AS flown
    FROM coupons GROUP BY 1
)
SELECT itin_id, 'no_ticket' AS problem FROM legs ANTI JOIN tickets USING (itin_id)
UNION SELECT itin_id, 'no_coupons' FROM tickets ANTI JOIN legs USING (itin_id)
UNION SELECT itin_id, 'sequence' FROM legs WHERE numbers <> generate_series(1, n)
UNION SELECT itin_id, 'leg_count' FROM tickets JOIN legs USING (itin_id) WHERE n_coupons <> n
UNION SELECT itin_id, 'distance' FROM tickets JOIN legs USING (itin_id) WHERE abs(distance - flown) > 0.5
UNION SELECT itin_id, 'origin' FROM tickets t JOIN coupons c USING (itin_id) WHERE seq_num = 1 AND t.origin <> c.origin
"""
