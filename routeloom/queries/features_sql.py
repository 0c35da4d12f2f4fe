"""Feature engineering queries in DuckDB SQL."""

from routeloom.queries.quality_sql import IS_COMPLETE
from routeloom.schemas import NUMERIC_FEATURES

COMPLETE_PROFILES = f"SELECT * FROM route_profiles WHERE {IS_COMPLETE}"

# Unscaled value of the feature named in the ``feature`` column. The row must also include the route's columns.
RAW_VALUE = f"""CASE feature {" ".join(f"WHEN '{name}' THEN {name}" for name in NUMERIC_FEATURES)}
    ELSE (feature IS NOT DISTINCT FROM 'carrier_' || top_carrier)::DOUBLE END"""

CARRIER_INDICATORS = """
WITH vocabulary AS (
    SELECT run_id, top_carrier AS code, row_number() OVER (PARTITION BY run_id ORDER BY top_carrier) - 1 AS place
    FROM route_profiles WHERE top_carrier IS NOT NULL GROUP BY 1, 2
)
SELECT profile_id, run_id, 'carrier_' || code AS feature, place::INT AS feature_no,
    (top_carrier IS NOT DISTINCT FROM code)::INT AS is_top
FROM route_profiles JOIN vocabulary USING (run_id)
"""

RUN_SCALERS = f"""
WITH used AS ({COMPLETE_PROFILES}), vocabulary AS (
    SELECT run_id, {list(NUMERIC_FEATURES)} || list_sort(list_distinct(list('carrier_' || top_carrier))) AS names
    FROM used GROUP BY 1
), features AS (SELECT run_id, unnest(names) AS feature, generate_subscripts(names, 1) - 1 AS place FROM vocabulary)
SELECT run_id, feature, place::INT AS feature_no, count(*) AS n_routes, avg(value) AS feature_mean,
    CASE WHEN count(DISTINCT value) = 1 THEN 1 ELSE stddev_pop(value) END AS feature_scale
FROM (SELECT run_id, feature, place, {RAW_VALUE} AS value FROM used JOIN features USING (run_id)) GROUP BY 1, 2, 3
"""

SCALED_FEATURES = f"""
WITH used AS ({COMPLETE_PROFILES}), entries AS (
    SELECT *, unnest({list(NUMERIC_FEATURES)} || (SELECT list_distinct(list('carrier_' || top_carrier)) FROM used)) AS feature
    FROM used
)
SELECT *, CASE WHEN min(raw_value) OVER same = max(raw_value) OVER same THEN 0
    ELSE (raw_value - avg(raw_value) OVER same) / stddev_pop(raw_value) OVER same END AS scaled_value
FROM (SELECT profile_id, feature, {RAW_VALUE} AS raw_value FROM entries)
WINDOW same AS (PARTITION BY feature)
"""

FEATURE_CORRELATIONS = f"WITH used AS ({COMPLETE_PROFILES})" + " UNION ALL ".join(f"""
SELECT '{a}' AS feature_a, '{b}' AS feature_b, count(*) AS n_routes,
    CASE WHEN min({a}) < max({a}) AND min({b}) < max({b}) THEN corr({a}, {b}) END AS correlation
FROM used""" for a in NUMERIC_FEATURES for b in NUMERIC_FEATURES if a < b)
