"""DuckDB reference queries that apply the cleaning rules sequentially, used to verify the fused Spark plans."""

TICKET_COLUMNS = """itin_id, n_coupons, origin, round_trip, on_line, dollar_cred, fare_per_mile, bulk_fare,
    rp_carrier, itin_fare, distance, itin_geo_type"""

COUPON_COLUMNS = """itin_id, mkt_id, seq_num, n_coupons, origin, dest, trip_break, tk_carrier, op_carrier,
    rp_carrier, fare_class, distance, origin_state, dest_state"""

REGULAR_FARE = "dollar_cred = 1 AND itin_geo_type = 2 AND bulk_fare = 0"

PASSES_SCREENING = f"""{REGULAR_FARE}
    AND (round_trip = 0 AND itin_fare > 25 AND itin_fare < 2500 OR round_trip = 1 AND itin_fare > 50)"""

IS_PERIOD_MISMATCH = "(survey_year IS DISTINCT FROM file_year OR survey_quarter IS DISTINCT FROM file_quarter)"

_IS_DESTINATION = """(t.round_trip = 0 AND d.seq_num = d.n_coupons
    OR t.round_trip = 1 AND d.seq_num <> d.n_coupons AND d.trip_break IN ('X', '1'))"""


def sorted_pair(first: str, second: str) -> str:
    return f"CASE WHEN {first} <= {second} THEN {first} || '-' || {second} ELSE {second} || '-' || {first} END"


def prepared_tickets(tickets: str, coupons: str, join_key: str = "itin_id") -> str:
    """Build the prepared tickets query from the named ticket and coupon relations, joined on ``join_key``."""
    return f"""
WITH screened AS (
    SELECT DISTINCT {join_key} AS trip, {TICKET_COLUMNS} FROM {tickets} WHERE {PASSES_SCREENING}
), classed AS (
    SELECT * FROM screened WHERE trip NOT IN (SELECT {join_key} FROM {coupons} WHERE fare_class IS NULL)
), legs AS (
    SELECT {join_key} AS trip,
        count(*) FILTER (trip_break IN ('X', '1')) AS n_breaks,
        coalesce(sum(distance) FILTER (tk_carrier = op_carrier), 0) AS own_distance,
        bool_and(fare_class IN ('X', 'Y')) AS coach_only, bool_and(fare_class IN ('F', 'G')) AS first_only,
        bool_and(fare_class IN ('C', 'D')) AS business_only, bool_and(fare_class = 'U') AS unknown_only
    FROM {coupons} GROUP BY 1
)
SELECT t.itin_id, t.n_coupons, t.round_trip, t.on_line, t.fare_per_mile, t.rp_carrier, t.itin_fare, t.distance,
    o.origin, o.origin_state, d.dest, d.dest_state,
    {sorted_pair("o.origin", "d.dest")} AS od_ndir,
    left(od_ndir, 3) AS origin_ndir, right(od_ndir, 3) AS dest_ndir,
    {sorted_pair("o.origin_state", "d.dest_state")} AS state_ndir,
    left(state_ndir, 2) AS origin_state_ndir, right(state_ndir, 2) AS dest_state_ndir,
    own_distance / nullif(t.distance, 0) AS tk_op_share,
    coach_only, first_only, business_only, unknown_only,
    NOT (coach_only OR first_only OR business_only OR unknown_only) AS mixed_cabin
    {"" if join_key == "itin_id" else f", t.trip AS {join_key}"}
FROM classed t
JOIN legs ON legs.trip = t.trip AND n_breaks = t.round_trip + 1
JOIN {coupons} o ON o.{join_key} = t.trip AND o.seq_num = 1
JOIN {coupons} d ON d.{join_key} = t.trip AND {_IS_DESTINATION}
"""


PREPARED_TICKETS = prepared_tickets("tickets", "coupons")

PREPARED_COUPONS = f"""
SELECT itin_id, mkt_id, seq_num, n_coupons, origin, dest,
    CASE WHEN trip_break IN ('X', '1') THEN 1 ELSE 0 END AS trip_break,
    tk_carrier, op_carrier, rp_carrier, fare_class, distance, origin_state, dest_state,
    origin || '-' || dest AS flt_dir, {sorted_pair("origin", "dest")} AS flt_ndir,
    distance * CASE WHEN tk_carrier = op_carrier THEN 1 ELSE 0 END AS tk_op_distance
FROM coupons WHERE itin_id IN (SELECT itin_id FROM ({PREPARED_TICKETS}))
"""

QUARTER_TOTALS = f"""
WITH own_tickets AS (
    SELECT *, concat_ws('/', file_year, file_quarter, itin_id) AS quarter_trip FROM tickets WHERE NOT {IS_PERIOD_MISMATCH}
), own_coupons AS (
    SELECT *, concat_ws('/', file_year, file_quarter, itin_id) AS quarter_trip FROM coupons WHERE NOT {IS_PERIOD_MISMATCH}
), prepared AS (
    SELECT * FROM ({prepared_tickets("own_tickets", "own_coupons", "quarter_trip")})
    JOIN (SELECT DISTINCT quarter_trip, file_year, file_quarter FROM own_tickets) USING (quarter_trip)
), quarters AS (
    SELECT file_year, file_quarter, count(*) FILTER ({IS_PERIOD_MISMATCH}) AS n_off_period
    FROM (SELECT * FROM tickets UNION ALL BY NAME SELECT * FROM coupons) GROUP BY ALL
), ticket_totals AS (
    SELECT file_year, file_quarter, count(*) AS n_tickets, count(DISTINCT od_ndir) AS n_routes, sum(itin_fare) AS fare
    FROM prepared GROUP BY ALL
), leg_totals AS (
    SELECT file_year, file_quarter, count(*) AS n_legs
    FROM own_coupons WHERE quarter_trip IN (SELECT quarter_trip FROM prepared) GROUP BY ALL
)
SELECT file_year, file_quarter, n_off_period, coalesce(n_tickets, 0) AS n_tickets, coalesce(n_legs, 0) AS n_legs,
    coalesce(n_routes, 0) AS n_routes, coalesce(fare, 0) AS total_fare
FROM quarters
LEFT JOIN ticket_totals USING (file_year, file_quarter)
LEFT JOIN leg_totals USING (file_year, file_quarter)
"""

DISTINCT_TICKETS = (
    f"SELECT {TICKET_COLUMNS}, count(*) AS n_copies FROM tickets GROUP BY ALL"
)

SCREENING_VERDICTS = f"""
SELECT itin_id, round_trip, rp_carrier, itin_fare,
    CASE WHEN dollar_cred IS DISTINCT FROM 1 THEN 'not_credible'
        WHEN itin_geo_type IS DISTINCT FROM 2 THEN 'geography'
        WHEN bulk_fare IS DISTINCT FROM 0 THEN 'bulk'
        WHEN round_trip IS NULL OR round_trip NOT IN (0, 1) THEN 'trip_type'
        WHEN itin_fare IS NULL THEN 'no_fare'
        WHEN itin_fare <= 25 OR round_trip = 1 AND itin_fare <= 50 THEN 'below_floor'
        WHEN round_trip = 0 AND itin_fare >= 2500 THEN 'above_cap'
        ELSE 'kept' END AS verdict
FROM ({DISTINCT_TICKETS})
"""

_ROWS_PER_ITINERARY = """
SELECT itin_id, coalesce(t.n, 0) AS n_ticket_rows, coalesce(c.n, 0) AS n_coupon_rows, leg_distance
FROM (SELECT itin_id, count(*) AS n FROM tickets GROUP BY 1) t
FULL JOIN (SELECT itin_id, count(*) AS n, sum(distance) AS leg_distance FROM coupons GROUP BY 1) c USING (itin_id)
"""

ITINERARIES_WITH_FARE_CLASSES = f"""
SELECT * EXCLUDE leg_distance FROM ({_ROWS_PER_ITINERARY})
WHERE itin_id NOT IN (SELECT itin_id FROM coupons WHERE fare_class IS NULL)
"""

SAMPLED_ITINERARIES = (
    f"SELECT * FROM ({_ROWS_PER_ITINERARY}) WHERE itin_id::VARCHAR LIKE '%0'"
)

ITINERARY_ENDPOINTS = f"""
SELECT t.itin_id, t.round_trip, t.origin AS ticket_origin, o.origin, o.origin_state, d.dest, d.dest_state
FROM ({DISTINCT_TICKETS}) t
JOIN coupons o ON o.itin_id = t.itin_id AND o.seq_num = 1
JOIN coupons d ON d.itin_id = t.itin_id AND {_IS_DESTINATION}
"""

_BREAK_COUNTS = """
SELECT itin_id, count(*) AS n_legs, count(*) FILTER (trip_break IN ('X', '1')) AS n_breaks FROM coupons GROUP BY 1
"""

BREAK_CONSISTENCY = f"""
SELECT *, coalesce(round_trip = 0 AND n_breaks = 1 OR round_trip = 1 AND n_breaks = 2, false) AS consistent
FROM (SELECT DISTINCT itin_id, round_trip FROM tickets) JOIN ({_BREAK_COUNTS}) USING (itin_id)
"""

BREAK_MISMATCH_COUNT = f"""
WITH classed AS (
    SELECT itin_id,
        itin_id IN (SELECT itin_id FROM ({PREPARED_TICKETS})) AS kept,
        itin_id IN (SELECT itin_id FROM tickets WHERE {PASSES_SCREENING}) AS has_ticket
    FROM (SELECT itin_id FROM coupons EXCEPT SELECT itin_id FROM coupons WHERE fare_class IS NULL)
)
SELECT count(*) AS n_itineraries, count(*) FILTER (kept) AS n_kept, count(*) FILTER (NOT kept) AS n_dropped,
    count(*) FILTER (NOT has_ticket) AS n_no_ticket, count(*) FILTER (has_ticket AND NOT kept) AS n_mismatch
FROM classed
"""

CLEANING_FUNNEL = f"""
WITH deduplicated AS ({DISTINCT_TICKETS}),
regular AS (SELECT * FROM deduplicated WHERE {REGULAR_FARE}),
floored AS (SELECT * FROM regular WHERE round_trip = 0 AND itin_fare > 25 OR round_trip = 1 AND itin_fare > 50),
capped AS (SELECT * FROM floored WHERE round_trip = 1 OR itin_fare < 2500),
classed AS (SELECT * FROM capped WHERE itin_id NOT IN (SELECT itin_id FROM coupons WHERE fare_class IS NULL)),
located AS (
    SELECT t.* FROM classed t
    JOIN coupons o ON o.itin_id = t.itin_id AND o.seq_num = 1
    JOIN coupons d ON d.itin_id = t.itin_id AND {_IS_DESTINATION}
), steps AS (
    SELECT rp_carrier, 1 AS step FROM tickets
    UNION ALL SELECT rp_carrier, 2 FROM deduplicated
    UNION ALL SELECT rp_carrier, 3 FROM regular
    UNION ALL SELECT rp_carrier, 4 FROM floored
    UNION ALL SELECT rp_carrier, 5 FROM capped
    UNION ALL SELECT rp_carrier, 6 FROM classed
    UNION ALL SELECT rp_carrier, 7 FROM located
    UNION ALL SELECT rp_carrier, 8 FROM ({PREPARED_TICKETS})
)
SELECT rp_carrier, count(*) FILTER (step = 1) AS n_raw, count(*) FILTER (step = 2) AS n_distinct,
    count(*) FILTER (step = 3) AS n_quality, count(*) FILTER (step = 4) AS n_floor,
    count(*) FILTER (step = 5) AS n_cap, count(*) FILTER (step = 6) AS n_fare_class,
    count(*) FILTER (step = 7) AS n_endpoints, count(*) FILTER (step = 8) AS n_prepared
FROM steps GROUP BY 1
"""

FARE_LIMIT_SENSITIVITY = f"""
SELECT fare_floor, fare_cap, count(itin_id) AS n_kept, avg(itin_fare) AS mean_fare,
    median(fare_per_mile) AS median_fare_per_mile
FROM (SELECT fare_floor, unnest([1000, 2500, 5000]) AS fare_cap FROM (SELECT unnest([0, 10, 25, 50]) AS fare_floor))
LEFT JOIN (SELECT * FROM ({DISTINCT_TICKETS}) WHERE {REGULAR_FARE})
    ON round_trip = 0 AND itin_fare > fare_floor AND itin_fare < fare_cap
    OR round_trip = 1 AND itin_fare > 2 * fare_floor
GROUP BY ALL
"""
