"""DuckDB reference queries used in tests to verify the final output of the log streams."""

from driftwatch.plans.audits_sql import DIVERGENCE, WITH_PAIRS

DAILY_LOG_COUNTS_SQL = """
SELECT logged_at::DATE AS event_date, model_version, count(*) AS row_count,
    count(prediction) AS scored_rows, min(inference_id) AS min_id, max(inference_id) AS max_id,
    min(logged_at) AS first_at, max(logged_at) AS last_at
FROM inference_log GROUP BY 1, 2
"""

FIRST_WRITES_SQL = """
SELECT inference_id, logged_at, request_id, model_version, prediction, prediction_proba
FROM inference_log
QUALIFY request_id IS NULL
    OR inference_id = min(inference_id) OVER (PARTITION BY request_id, model_version)
"""

HOURLY_DIVERGENCE_SQL = f"""
{WITH_PAIRS}
SELECT date_trunc('hour', logged_at) AS hour_start, {DIVERGENCE} FROM pairs GROUP BY 1
"""
