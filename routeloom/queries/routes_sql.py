"""Route-level queries in DuckDB SQL."""

_STOP_CLASS = """CASE
    WHEN round_trip = 0 AND n_coupons = 1 OR round_trip = 1 AND n_coupons = 2 THEN 'nonstop'
    WHEN round_trip = 0 AND n_coupons = 2 OR round_trip = 1 AND n_coupons IN (3, 4) THEN 'onestop'
    WHEN round_trip = 0 AND n_coupons > 2 OR round_trip = 1 AND n_coupons > 4 THEN 'multistop'
    ELSE 'none' END"""


def features_by(
    keys: str, source: str = "itineraries", carrier_order: str = "DESC"
) -> str:
    """Build SQL that aggregates ``source`` into route features by the comma-separated ``keys``, excluding null keys."""
    return f"""
WITH keyed AS (
    SELECT *, {_STOP_CLASS} AS stop_class FROM {source} WHERE {keys.replace(",", " IS NOT NULL AND")} IS NOT NULL
), leaders AS (
    SELECT {keys}, rp_carrier AS top_carrier, count(*) / sum(count(*)) OVER (PARTITION BY {keys}) AS share_top_carrier
    FROM keyed WHERE rp_carrier IS NOT NULL GROUP BY {keys}, rp_carrier
    QUALIFY row_number() OVER (PARTITION BY {keys} ORDER BY count(*) {carrier_order}, rp_carrier) = 1
)
SELECT {keys}, count(*) AS n_tickets, top_carrier,
    avg(coach_only::INT) AS prop_coach, avg(first_only::INT) AS prop_first, avg(business_only::INT) AS prop_business,
    avg(unknown_only::INT) AS prop_unknown, avg(mixed_cabin::INT) AS prop_mixed, share_top_carrier,
    avg((stop_class = 'nonstop')::INT) AS prop_nonstop, avg((stop_class = 'onestop')::INT) AS prop_onestop,
    avg((stop_class = 'multistop')::INT) AS prop_multistop, median(fare_per_mile) AS fare_per_mile,
    avg(distance) AS distance, avg(round_trip) AS round_trip, avg(on_line) AS on_line, avg(tk_op_share) AS tk_op_share
FROM keyed LEFT JOIN leaders USING ({keys}) GROUP BY {keys}, top_carrier, share_top_carrier
"""


ROUTE_FEATURES = features_by("od_ndir")

ROUTE_FEATURES_BY_LEAST_CARRIER = features_by("od_ndir", carrier_order="ASC")

QUARTERLY_ROUTE_FEATURES = features_by("od_ndir, survey_year, survey_quarter")

DISTINCT_ROUTES = """
SELECT od_ndir, min(period) AS first_period, max(period) AS last_period, count(DISTINCT period) AS n_periods,
    count(DISTINCT [origin, dest]) FILTER (origin IS NOT NULL AND dest IS NOT NULL) AS n_directions
FROM (SELECT *, survey_year::BIGINT * 10 + survey_quarter AS period FROM itineraries)
WHERE od_ndir IS NOT NULL GROUP BY 1
"""

CARRIER_SHARES = """
SELECT od_ndir, rp_carrier, count(*) AS n_tickets, (sum(count(*)) OVER (PARTITION BY od_ndir))::BIGINT AS route_tickets,
    n_tickets / route_tickets AS carrier_share,
    (row_number() OVER (PARTITION BY od_ndir ORDER BY count(*) DESC, rp_carrier))::INT AS carrier_rank
FROM itineraries WHERE od_ndir IS NOT NULL AND rp_carrier IS NOT NULL GROUP BY 1, 2
"""

LEADING_CARRIERS = f"""
SELECT od_ndir, count(rp_carrier) AS n_carriers,
    first(rp_carrier ORDER BY carrier_rank) AS top_carrier, max(carrier_share) AS share_top_carrier,
    first(rp_carrier ORDER BY n_tickets, rp_carrier) AS least_carrier, min(carrier_share) AS share_least_carrier
FROM ({DISTINCT_ROUTES}) LEFT JOIN ({CARRIER_SHARES}) USING (od_ndir) GROUP BY 1
"""

STATE_PAIR_FEATURES = f"""
SELECT * FROM (SELECT state_ndir, count(DISTINCT od_ndir) AS n_routes FROM itineraries GROUP BY 1)
JOIN ({features_by("state_ndir")}) USING (state_ndir)
"""

QUARTER_TRENDS = f"""
WITH quarterly AS ({QUARTERLY_ROUTE_FEATURES})
SELECT q.od_ndir, q.survey_year, q.survey_quarter, q.n_tickets, q.fare_per_mile, q.top_carrier,
    p.n_tickets AS prior_tickets, p.fare_per_mile AS prior_fare_per_mile, p.top_carrier AS prior_top_carrier,
    q.top_carrier <> p.top_carrier AS leader_changed
FROM quarterly q LEFT JOIN quarterly p
    ON p.od_ndir = q.od_ndir AND p.survey_quarter = q.survey_quarter AND p.survey_year = q.survey_year - 1
"""

FARE_QUARTILES = f"""
SELECT rp_carrier, {_STOP_CLASS} AS stop_class,
    CASE WHEN coach_only THEN 'coach' WHEN first_only THEN 'first' WHEN business_only THEN 'business'
        WHEN unknown_only THEN 'unknown' WHEN mixed_cabin THEN 'mixed' ELSE 'none' END AS cabin,
    count(*) AS n_tickets, quantile_cont(fare_per_mile, 0.25) AS fare_q1,
    quantile_cont(fare_per_mile, 0.5) AS fare_median, quantile_cont(fare_per_mile, 0.75) AS fare_q3
FROM itineraries GROUP BY 1, 2, 3
"""

FLAGGED_FARES = """
WITH quartiles AS (
    SELECT od_ndir, quantile_cont(fare_per_mile, 0.25) AS q1, quantile_cont(fare_per_mile, 0.75) AS q3
    FROM itineraries GROUP BY 1 HAVING count(fare_per_mile) >= 8
), fences AS (
    SELECT od_ndir, pow(greatest(q3 / q1, 1.25), 3) AS factor, q1 / factor AS low_fence, q3 * factor AS high_fence
    FROM quartiles WHERE q1 > 0
)
SELECT itineraries.*, low_fence, high_fence,
    CASE WHEN fare_per_mile IS NULL OR low_fence IS NULL THEN 'unjudged' WHEN fare_per_mile < low_fence THEN 'too_low'
        WHEN fare_per_mile > high_fence THEN 'too_high' ELSE 'usual' END AS fare_verdict
FROM itineraries LEFT JOIN fences USING (od_ndir)
"""
