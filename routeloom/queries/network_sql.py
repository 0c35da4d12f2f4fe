"""Flight network queries in DuckDB SQL."""

from routeloom.queries.cleaning_sql import COUPON_COLUMNS, sorted_pair

_DISTINCT_LEGS = f"""
SELECT *, coalesce(trip_break IN ('X', '1'), false) AS ends FROM (SELECT DISTINCT {COUPON_COLUMNS} FROM coupons)
"""

SEGMENT_TRAFFIC = f"""
WITH segments AS (
    SELECT origin, dest, {sorted_pair("origin", "dest")} AS flt_ndir, count(*) AS n_legs,
        count(DISTINCT itin_id) AS n_itineraries, count(DISTINCT op_carrier) AS n_operators,
        coalesce(sum(distance), 0) AS total, coalesce(sum(distance) FILTER (tk_carrier = op_carrier), 0) AS own
    FROM coupons WHERE origin IS NOT NULL AND dest IS NOT NULL GROUP BY 1, 2
)
SELECT s.* EXCLUDE (total, own), s.n_legs + coalesce(back.n_legs, 0) AS n_both_ways,
    s.total AS total_distance, s.own / nullif(s.total, 0) AS own_share
FROM segments s LEFT JOIN segments back ON back.origin = s.dest AND back.dest = s.origin AND s.origin <> s.dest
"""

CONNECTING_AIRPORTS = f"""
WITH legs AS ({_DISTINCT_LEGS}), linked AS (
    SELECT *, EXISTS (
        SELECT 1 FROM legs n WHERE n.itin_id = l.itin_id AND n.seq_num = l.seq_num::BIGINT + 1 AND n.origin = l.dest
    ) AS continues
    FROM legs l WHERE dest IS NOT NULL
)
SELECT dest AS airport, count(*) AS n_arrivals, count(*) FILTER (ends) AS n_ending,
    count(*) FILTER (NOT ends AND continues) AS n_connecting,
    count(*) FILTER (NOT ends AND NOT continues) AS n_unlinked, n_connecting / n_arrivals AS connect_share
FROM linked GROUP BY 1
"""

OPERATING_PARTNERS = """
SELECT *, total_distance / nullif(sum(total_distance) OVER (PARTITION BY tk_carrier), 0) AS distance_share
FROM (
    SELECT tk_carrier, op_carrier, coalesce(tk_carrier = op_carrier, false) AS is_own, count(*) AS n_legs,
        count(*) FILTER (fare_class IN ('X', 'Y')) AS n_coach, count(*) FILTER (fare_class IN ('F', 'G')) AS n_first,
        count(*) FILTER (fare_class IN ('C', 'D')) AS n_business, count(*) FILTER (fare_class = 'U') AS n_unknown,
        coalesce(sum(distance), 0) AS total_distance
    FROM coupons GROUP BY 1, 2
)
"""

DIRECTIONAL_MARKETS = f"""
WITH legs AS ({_DISTINCT_LEGS}), ordered AS (
    SELECT itin_id FROM legs GROUP BY 1 HAVING list_sort(list(coalesce(seq_num, 0))) = generate_series(1, count(*))
), numbered AS (
    SELECT *, 1 + (SELECT count(*) FROM legs e WHERE e.itin_id = l.itin_id AND e.seq_num < l.seq_num AND e.ends) AS n
    FROM legs l WHERE itin_id IN (SELECT itin_id FROM ordered)
)
SELECT itin_id, n::INT AS market_no, first(origin ORDER BY seq_num) AS origin, last(dest ORDER BY seq_num) AS dest,
    count(*) AS n_legs,
    first(coalesce(origin, '?') ORDER BY seq_num) || '-' || string_agg(coalesce(dest, '?'), '-' ORDER BY seq_num)
        AS airport_path,
    sum(distance) AS distance, last(ends ORDER BY seq_num) AS ends_at_break
FROM numbered GROUP BY 1, 2
"""
