"""Brute-force DuckDB SQL for cluster assignments and diagnostics using the saved models."""

from routeloom.queries.features_sql import COMPLETE_PROFILES, RAW_VALUE, SCALED_FEATURES
from routeloom.queries.quality_sql import IS_COMPLETE
from routeloom.queries.routes_sql import QUARTERLY_ROUTE_FEATURES, ROUTE_FEATURES
from routeloom.schemas import NUMERIC_FEATURES


def build_cluster_assignment_ctes(
    model_filter: str, routes_sql: str = COMPLETE_PROFILES, key: str = "profile_id"
) -> str:
    """Build the ``entries`` (feature values) and ``labelled`` (nearest cluster) CTEs for the matching saved models."""
    return f"""
WITH used AS ({routes_sql}), models AS (SELECT * FROM saved_models WHERE {model_filter}), entries AS (
    SELECT {key}, k, feature, {RAW_VALUE} AS raw_value, (raw_value - feature_mean) / feature_scale AS scaled
    FROM (SELECT *, unnest((SELECT list(DISTINCT k) FROM models)) AS k FROM used)
    JOIN (SELECT * FROM models WHERE cluster_no = 0) USING (k)
), vectors AS (SELECT {key}, k, list(scaled ORDER BY feature) AS vector FROM entries GROUP BY ALL),
centers AS (SELECT k, cluster_no, list(center ORDER BY feature) AS center FROM models GROUP BY ALL),
labelled AS (
    SELECT used.*, k, vector, cluster_no, list_distance(vector, center) ** 2 AS sq_distance
    FROM used JOIN vectors USING ({key}) JOIN centers USING (k)
    QUALIFY row_number() OVER (PARTITION BY {key}, k ORDER BY sq_distance, cluster_no) = 1
)"""


ASSIGNED_CLUSTERS = f"""{build_cluster_assignment_ctes("k = 3")}
SELECT profile_id, p.run_id, p.od_ndir, cluster_no, sq_distance
FROM route_profiles p LEFT JOIN labelled USING (profile_id)
"""

CLUSTER_PROFILES = f"""{build_cluster_assignment_ctes("k = 3")}
SELECT cluster_no, feature, count(*) AS n_routes, avg(raw_value) AS cluster_mean, overall_mean
FROM entries
JOIN labelled USING (profile_id)
JOIN (SELECT feature, avg(raw_value) AS overall_mean FROM entries GROUP BY 1) USING (feature)
GROUP BY ALL
"""

EXPORTED_SUMMARIES = f"""{build_cluster_assignment_ctes("k IN (3, 5)")}
SELECT k, cluster_no, count(*) AS n_routes, {", ".join(f"avg({name}) AS {name}" for name in NUMERIC_FEATURES)}
FROM labelled GROUP BY 1, 2
"""

MODEL_COSTS = f"""{build_cluster_assignment_ctes("true")},
costs AS (
    SELECT k, coalesce(sum(sq_distance), 0) AS wcss
    FROM (SELECT DISTINCT k FROM models) LEFT JOIN labelled USING (k) GROUP BY 1
), gaps AS (
    SELECT *, count(*) OVER () AS n,
        1 - (wcss - min(wcss) OVER ()) / nullif(max(wcss) OVER () - min(wcss) OVER (), 0)
        - (k - min(k) OVER ()) / nullif(max(k) OVER () - min(k) OVER (), 0) AS d
    FROM costs
), peaks AS (SELECT * FROM gaps QUALIFY d >= lag(d) OVER (ORDER BY k) AND d >= lead(d) OVER (ORDER BY k)), knee AS (
    SELECT min(p.k) AS k FROM peaks p JOIN gaps g ON g.k > p.k AND g.d < p.d - 1 / (p.n - 1)
    WHERE NOT EXISTS (SELECT 1 FROM peaks other WHERE other.k > p.k AND other.k <= g.k)
)
SELECT k, wcss, k IS NOT DISTINCT FROM (SELECT k FROM knee) AS is_knee, coalesce((SELECT k FROM knee), 3) AS chosen_k
FROM costs
"""

SILHOUETTES = f"""{build_cluster_assignment_ctes("k = 3")}, to_clusters AS (
    SELECT r.profile_id, other.cluster_no = r.cluster_no AS is_own, avg(list_distance(r.vector, other.vector)) AS mean
    FROM labelled r JOIN labelled other ON other.run_id = r.run_id AND other.profile_id <> r.profile_id
    GROUP BY r.profile_id, r.cluster_no, other.cluster_no
), means AS (
    SELECT profile_id, min(mean) FILTER (is_own) AS a, min(mean) FILTER (NOT is_own) AS b FROM to_clusters GROUP BY 1
)
SELECT profile_id, run_id, cluster_no,
    CASE WHEN b IS NULL THEN NULL WHEN a IS NULL OR a + b = 0 THEN 0 ELSE (b - a) / greatest(a, b) END AS silhouette
FROM labelled LEFT JOIN means USING (profile_id)
"""

SILHOUETTE_SUMMARY = f"""
SELECT run_id, coalesce(cluster_no, -1) AS cluster_no, count(*) AS n_routes,
    count(*) FILTER (silhouette < 0) AS n_negative, avg(silhouette) AS mean_silhouette,
    min(silhouette) AS min_silhouette, max(silhouette) AS max_silhouette
FROM ({SILHOUETTES}) scores GROUP BY GROUPING SETS ((run_id, scores.cluster_no), (run_id))
"""

INTERCLUSTER_DISTANCES = f"""{build_cluster_assignment_ctes("k = 5")}, means AS (
    SELECT cluster_no, feature, count(*) AS n, avg(scaled) AS mean
    FROM entries JOIN labelled USING (profile_id) GROUP BY ALL
), clusters AS (
    SELECT * FROM centers
    LEFT JOIN (SELECT cluster_no, n, list(mean ORDER BY feature) AS centroid FROM means GROUP BY ALL) USING (cluster_no)
)
SELECT a.cluster_no AS cluster_a, b.cluster_no AS cluster_b,
    coalesce(a.n, 0) AS n_routes_a, coalesce(b.n, 0) AS n_routes_b,
    list_distance(a.center, b.center) AS center_distance, list_distance(a.centroid, b.centroid) AS centroid_distance
FROM clusters a JOIN clusters b ON a.cluster_no < b.cluster_no
"""

CLUSTER_EXTREMES = f"""{build_cluster_assignment_ctes("k = 3")}, ranked AS (
    SELECT *, 'typical' AS side, row_number() OVER (PARTITION BY cluster_no ORDER BY sq_distance, profile_id) AS place
    FROM labelled
    UNION ALL
    SELECT *, 'unusual', row_number() OVER (PARTITION BY cluster_no ORDER BY sq_distance DESC, profile_id) FROM labelled
)
SELECT cluster_no, side, place::INT AS place, profile_id, od_ndir, top_carrier, sq_distance
FROM ranked WHERE place <= 10
"""

_COMPLETE_QUARTERS = f"SELECT * FROM ({QUARTERLY_ROUTE_FEATURES}) WHERE {IS_COMPLETE}"

CLUSTER_TRANSITIONS = f"""{build_cluster_assignment_ctes("k = 3", _COMPLETE_QUARTERS, "od_ndir, survey_year, survey_quarter")}
SELECT later.survey_year, later.survey_quarter, earlier.cluster_no AS from_cluster, later.cluster_no AS to_cluster,
    count(*) AS n_routes, sum(later.n_tickets)::BIGINT AS n_tickets
FROM labelled later JOIN labelled earlier ON earlier.od_ndir = later.od_ndir
    AND 4 * earlier.survey_year + earlier.survey_quarter + 1 = 4 * later.survey_year + later.survey_quarter
GROUP BY ALL
"""

CARRIER_TRAFFIC = f"""{build_cluster_assignment_ctes("k = 3", f"SELECT * FROM ({ROUTE_FEATURES}) WHERE {IS_COMPLETE}", "od_ndir")},
totals AS (
    SELECT coalesce(cluster_no, -1) AS cluster_no, rp_carrier, count(*) AS n_tickets,
        count(DISTINCT od_ndir) AS n_routes, sum(itin_fare) AS total_fare
    FROM itineraries LEFT JOIN labelled USING (od_ndir) GROUP BY 1, 2
)
SELECT *, n_tickets / sum(n_tickets) OVER (PARTITION BY cluster_no) AS share_of_cluster,
    n_tickets / sum(n_tickets) OVER (PARTITION BY rp_carrier) AS share_of_carrier
FROM totals
"""

FEATURE_DRIFT = f"""
SELECT feature, CASE WHEN k IS NULL THEN 'new' WHEN mean IS NULL THEN 'gone' ELSE 'known' END AS status,
    feature_mean AS model_mean, coalesce(mean, 0) AS current_mean, (current_mean - model_mean) / feature_scale AS shift
FROM (SELECT * FROM saved_models WHERE k = 3 AND cluster_no = 0)
FULL JOIN (SELECT feature, avg(raw_value) AS mean FROM ({SCALED_FEATURES}) GROUP BY 1) USING (feature)
"""
