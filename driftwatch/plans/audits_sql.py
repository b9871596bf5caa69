"""DuckDB reference queries that tests use to verify the serving audit jobs."""

WITH_PAIRS = """
WITH sides AS (
    SELECT *, model_version LIKE 'shadow-v%' AS is_shadow FROM inference_log
    WHERE request_id IS NOT NULL AND prediction IS NOT NULL
    QUALIFY inference_id = min(inference_id) OVER (PARTITION BY request_id, is_shadow)
),
pairs AS (
    SELECT request_id, ours.logged_at, ours.model_version AS production_version,
        theirs.model_version AS shadow_version, ours.prediction != theirs.prediction AS differs
    FROM sides AS ours JOIN sides AS theirs USING (request_id)
    WHERE theirs.is_shadow AND NOT ours.is_shadow
)"""

DIVERGENCE = """count(*) AS pair_count, count(*) FILTER (differs) AS diverged,
    IF(pair_count = 0, 0, diverged / pair_count) AS divergence_rate,
    IF(divergence_rate >= 0.25, 'red', IF(divergence_rate >= 0.1, 'yellow', 'green')) AS severity"""

DIVERGENCE_BY_VERSIONS_SQL = f"""
{WITH_PAIRS}
SELECT production_version, shadow_version, {DIVERGENCE} FROM pairs GROUP BY 1, 2
UNION ALL SELECT '*', '*', {DIVERGENCE} FROM pairs
"""

RUNNING_DIVERGENCE_SQL = f"""
{WITH_PAIRS}
SELECT request_id, instance_id, finished_at, differs AS diverged,
    count(*) OVER so_far AS shadow_total_requests,
    count(*) FILTER (differs) OVER so_far AS diverged_so_far,
    diverged_so_far / shadow_total_requests AS shadow_divergence_rate
FROM pairs JOIN (SELECT DISTINCT * FROM served_requests) USING (request_id)
WINDOW so_far AS (PARTITION BY instance_id ORDER BY finished_at, request_id)
"""

MISSING_LOG_ROWS_SQL = """
SELECT date_trunc('hour', finished_at) AS hour_start, count(*) AS served,
    count(*) FILTER (production_rows = 0) AS lost,
    count(*) FILTER (production_rows > 1) AS logged_twice,
    count(*) FILTER (endpoint = '/shadow' AND shadow_rows = 0) AS shadow_lost,
    lost / served AS lost_share
FROM (
    SELECT request_id, finished_at, endpoint,
        count(*) FILTER (model_version NOT LIKE 'shadow-v%') AS production_rows,
        count(*) FILTER (model_version LIKE 'shadow-v%') AS shadow_rows
    FROM (SELECT DISTINCT * FROM served_requests WHERE status_code = 200)
    LEFT JOIN inference_log USING (request_id) GROUP BY 1, 2, 3
) GROUP BY 1
"""

SERVED_VERSIONS_SQL = """
WITH history AS (FROM stage_events WHERE model_name = 'income_model'),
stages_then AS (
    SELECT since, version_no, stage
    FROM (SELECT DISTINCT changed_at AS since FROM history) JOIN history ON changed_at <= since
    QUALIFY row_number() OVER (
        PARTITION BY since, version_no ORDER BY changed_at DESC, event_id DESC) = 1
),
champions AS (
    SELECT since, max(version_no) FILTER (stage = 'Production') AS champion
    FROM stages_then GROUP BY 1
)
SELECT logged_at::DATE AS event_date, model_version,
    coalesce(champion::VARCHAR, 'none') AS champion_version, count(*) AS row_count,
    max(logged_at) AS last_at, model_version != champion_version AS stale
FROM inference_log ASOF LEFT JOIN champions ON logged_at >= since
WHERE model_version NOT LIKE 'shadow-v%' GROUP BY 1, 2, 3
"""
