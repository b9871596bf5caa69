"""DuckDB reference queries that tests use to verify the drift diagnosis jobs."""

from driftwatch.plans.features_sql import CLEANED_FEATURES
from driftwatch.plans.monitoring_sql import (
    RECENT_INFERENCES,
    WITH_RECENT_DISTANCES,
    with_distances,
)
from driftwatch.schema import FEATURES, LABEL, MONITORED_NUMERIC, CATEGORICAL_FEATURES

VALUE_PROFILE_SQL = f"""
{WITH_RECENT_DISTANCES}
SELECT feature, value AS feature_value, r AS reference_count, c AS current_count,
    p AS reference_share, q AS current_share
FROM shares
"""

LARGEST_SHARE_CHANGES_SQL = f"""
{WITH_RECENT_DISTANCES}
SELECT feature, row_number() OVER (
        PARTITION BY feature ORDER BY abs(c * reference_values - r * current_values) DESC, value
    )::INT AS value_rank,
    value AS category, p AS reference_share, q AS current_share, q - p AS share_change
FROM shares WHERE feature IN {CATEGORICAL_FEATURES} AND q - p IS NOT NULL QUALIFY value_rank <= 5
"""


def _drift_scores_sql(group_col: str, source_sql: str) -> str:
    current_sql = (
        f"SELECT coalesce({group_col}::VARCHAR, 'none') AS part, * FROM {source_sql}"
    )
    return f"""
    {with_distances(f"FROM (SELECT DISTINCT part FROM ({current_sql})), reference_snapshot", current_sql)}
    SELECT TRY_CAST(part AS BIGINT) AS {group_col}, max(current_rows) AS current_rows,
        coalesce(list(feature ORDER BY feature) FILTER (drifted), []) AS drifted_features,
        max(drift_score) AS drift_score, max(drift_score) > 0.15 AS drift_detected
    FROM distances GROUP BY part
    """


CALLER_SCORES_SQL = _drift_scores_sql("caller_id", RECENT_INFERENCES)
BATCH_SCORES_SQL = _drift_scores_sql(
    "batch_id", f"(SELECT batch_id, {CLEANED_FEATURES} FROM census_raw)"
)

_BY_SCOPE = f"""
SELECT 'all' AS part, * FROM {RECENT_INFERENCES}
UNION ALL
SELECT 'production', * FROM {RECENT_INFERENCES} WHERE model_version NOT LIKE 'shadow-v%'
QUALIFY request_id IS NULL OR inference_id = min(inference_id) OVER (PARTITION BY request_id)
"""

SCOPE_DISTANCES_SQL = f"""
{with_distances("SELECT unnest(['all', 'production']) part, * FROM reference_snapshot", _BY_SCOPE)}
SELECT part AS scope_name, feature, current_rows, distance, drifted, drift_score FROM distances
"""

_WITH_SPLIT_DISTANCES = with_distances(
    "SELECT 0 AS part, * FROM features_train",
    "SELECT 0 AS part, * FROM features_test",
    (*FEATURES, LABEL),
)

SPLIT_DISTANCES_SQL = f"""
{_WITH_SPLIT_DISTANCES}
SELECT feature AS column_name, distance_name AS test_name, distinct_values, distance,
    IF(continuous, largest_gap, NULL) AS ks_statistic, drifted
FROM distances
"""

_WITH_DAY_DISTANCES = with_distances(
    "FROM (SELECT DISTINCT logged_at::DATE AS part FROM inference_log), features_train",
    "SELECT logged_at::DATE AS part, * FROM inference_log",
    MONITORED_NUMERIC,
)

# The exact KS statistics that `drift_approximate` estimates.
DAILY_KS_SQL = f"""
{_WITH_DAY_DISTANCES}
SELECT part AS event_date, feature, reference_values AS train_values, current_values,
    largest_gap AS ks_statistic
FROM distances WHERE has_both
"""

SCORE_DISTANCES_SQL = """
WITH scores AS (
    SELECT model_version, logged_at::DATE + later::INT AS event_date, later > 0 AS in_baseline,
        prediction_proba::DOUBLE AS score
    FROM inference_log, range(8) AS days(later) WHERE prediction_proba IS NOT NULL
),
sizes AS (
    SELECT model_version, event_date, count(*) FILTER (in_baseline) AS baseline_rows,
        count(*) FILTER (NOT in_baseline) AS current_rows,
        avg(score) FILTER (in_baseline) AS baseline_mean,
        avg(score) FILTER (NOT in_baseline) AS current_mean,
        greatest(stddev_pop(score) FILTER (in_baseline), 0.001) AS deviation
    FROM scores GROUP BY 1, 2 HAVING baseline_rows > 0 AND current_rows > 0
),
strips AS (
    SELECT *, (lead(score) OVER rising - score) * abs(
        count(*) FILTER (in_baseline) OVER rising / baseline_rows
        - count(*) FILTER (NOT in_baseline) OVER rising / current_rows) AS area
    FROM scores JOIN sizes USING (model_version, event_date)
    WINDOW rising AS (PARTITION BY model_version, event_date ORDER BY score)
)
SELECT model_version, event_date, baseline_rows, current_rows, baseline_mean, current_mean,
    sum(area / deviation) AS distance, sum(area / deviation) >= 0.1 AS drifted
FROM strips GROUP BY ALL
"""
