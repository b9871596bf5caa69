"""DuckDB reference queries used in tests to verify the final output of the serving streams."""

from driftwatch.plans.requests_sql import VALIDATED_REQUESTS
from driftwatch.plans.scoring_sql import with_scores

_WITH_RESPONSES = f"""
{with_scores(f"WITH {VALIDATED_REQUESTS} SELECT request_id AS id, * FROM checked_requests")},
answers AS (
    SELECT request.request_id, request.endpoint,
        IF(NOT request.accepted, 422, IF(ours.id IS NULL, 503, 200)) AS status_code,
        ours.prediction, round(ours.score, 4) AS prediction_proba,
        ours.version_no::VARCHAR AS model_version, theirs.prediction AS shadow_prediction,
        theirs.score AS shadow_proba, 'shadow-v' || theirs.version_no AS shadow_version
    FROM to_score AS request
    LEFT JOIN (FROM scored WHERE accepted AND stage = 'Production') AS ours ON ours.id = request.id
    LEFT JOIN (FROM scored WHERE endpoint = '/shadow' AND stage = 'Staging') AS theirs
        ON theirs.id = ours.id
)"""

RESPONSES_SQL = f"""
{_WITH_RESPONSES}
SELECT request_id, status_code, prediction, prediction_proba,
    ['<=50K', '>50K'][prediction + 1] AS income_label, model_version
FROM answers WHERE endpoint = '/predict'
"""

SHADOW_COMPARISONS_SQL = f"""
{_WITH_RESPONSES}
SELECT request_id, prediction, prediction_proba, model_version, shadow_prediction, shadow_proba,
    shadow_version, prediction != shadow_prediction AS diverged
FROM answers WHERE endpoint = '/shadow' AND status_code = 200
"""

SERVING_COUNTERS_SQL = f"""
{_WITH_RESPONSES},
answered AS (FROM answers WHERE endpoint IN ('/predict', '/shadow'))
SELECT 'request_count_total' AS metric, endpoint, status_code::VARCHAR AS tag,
    count(*)::DOUBLE AS reading
FROM answered GROUP BY ALL
UNION ALL
SELECT 'prediction_total', '', prediction::VARCHAR, count(*)
FROM answered WHERE prediction IS NOT NULL GROUP BY ALL
UNION ALL
SELECT 'shadow_divergence_rate', '', '', coalesce(avg((prediction != shadow_prediction)::INT), 0)
FROM answered
UNION ALL
SELECT 'model_version_info', '', coalesce(max(version_no)::VARCHAR, 'none'), 1
FROM (
    SELECT version_no FROM stage_events WHERE model_name = 'income_model'
    GROUP BY 1 HAVING arg_max(stage, (changed_at, event_id)) = 'Production'
)
"""
