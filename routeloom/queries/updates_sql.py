"""DuckDB SQL that fully recomputes the expected results of the incremental updates."""

from routeloom.queries.cleaning_sql import (
    PREPARED_TICKETS,
    TICKET_COLUMNS,
    prepared_tickets,
)
from routeloom.queries.quality_sql import IS_LATE
from routeloom.queries.routes_sql import ROUTE_FEATURES

LATE_ROW_OUTCOMES = f"""
WITH timely_tickets AS (SELECT * FROM tickets WHERE NOT {IS_LATE}),
timely_coupons AS (SELECT * FROM coupons WHERE NOT {IS_LATE}),
touched AS (SELECT itin_id FROM tickets WHERE {IS_LATE} UNION SELECT itin_id FROM coupons WHERE {IS_LATE}),
earlier AS (SELECT itin_id, count(*) AS n FROM ({prepared_tickets("timely_tickets", "timely_coupons")}) GROUP BY 1),
later AS (
    SELECT itin_id, count(*) AS n, sum(itin_fare) AS total_fare, avg(tk_op_share) AS mean_tk_op_share
    FROM ({PREPARED_TICKETS}) GROUP BY 1
)
SELECT itin_id, coalesce(earlier.n, 0) AS rows_before, coalesce(later.n, 0) AS rows_after,
    CASE WHEN rows_before = 0 AND rows_after = 0 THEN 'absent' WHEN rows_before = 0 THEN 'inserted'
        WHEN rows_after = 0 THEN 'deleted' ELSE 'rebuilt' END AS outcome,
    total_fare, mean_tk_op_share
FROM touched LEFT JOIN earlier USING (itin_id) LEFT JOIN later USING (itin_id)
"""

CURRENT_TICKETS = f"""
SELECT {TICKET_COLUMNS}, file_year, file_quarter FROM tickets
QUALIFY row_number() OVER (
    PARTITION BY itin_id
    ORDER BY received_at DESC, {TICKET_COLUMNS.replace(",", " DESC NULLS LAST,")} DESC NULLS LAST,
        file_year DESC, file_quarter DESC
) = 1
"""

MERGED_ROUTES = f"""
WITH added AS (
    SELECT od_ndir, count(*) AS n FROM itineraries
    WHERE [survey_year, survey_quarter] = (SELECT max([survey_year, survey_quarter]) FROM itineraries) GROUP BY 1
)
SELECT routes.*, coalesce(n, 0) AS n_added,
    CASE WHEN n IS NULL THEN 'kept' WHEN n = n_tickets THEN 'inserted' ELSE 'updated' END AS outcome
FROM ({ROUTE_FEATURES}) routes LEFT JOIN added USING (od_ndir)
"""
