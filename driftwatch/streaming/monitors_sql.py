"""DuckDB reference queries used in tests to verify the final output of the monitoring streams."""

from driftwatch.plans.monitoring_sql import WITH_DAILY_DISTANCES
from driftwatch.plans.promotion_sql import STAGES
from driftwatch.plans.validation_sql import RULE_RESULTS, rule_outcomes_sql

DAILY_FEATURE_CHECKS_SQL = f"""
SELECT logged_at::DATE AS event_date, check_name || ':' || column_name AS check_name, {RULE_RESULTS}
FROM ({rule_outcomes_sql("inference_log", "logged_at", with_label=False)}) GROUP BY 1, 2
"""

CURRENT_STAGES_SQL = f"""
WITH {STAGES}
SELECT model_name, version_no, stage, run_id, changed_at, registered_at, event_count,
    version_no = max(version_no) OVER (PARTITION BY model_name, stage) AS latest_in_stage
FROM stages JOIN (
    SELECT model_name, version_no, min(changed_at) AS registered_at, count(*) AS event_count
    FROM stage_events GROUP BY 1, 2
) USING (model_name, version_no)
"""

DAILY_DRIFT_SCORES_SQL = f"""
{WITH_DAILY_DISTANCES}
SELECT part AS check_date, max(current_rows) AS current_rows,
    round(max(drift_score), 6) AS drift_score, max(drift_score) > 0.15 AS drift_detected,
    IF(max(drift_score) >= 0.15, 'red', IF(max(drift_score) >= 0.1, 'yellow', 'green')) AS severity
FROM distances GROUP BY 1
"""
