"""DuckDB reference queries that compute the expected results for the dashboard job tests."""

from driftwatch.plans.promotion_sql import STAGES

SERVED_REQUESTS = "(SELECT DISTINCT * FROM served_requests)"

_BUCKETS = """(
    SELECT upper_bound, upper_bound::DOUBLE AS high, lag(high, 1, 0) OVER (ORDER BY high) AS low
    FROM unnest(['0.005', '0.01', '0.025', '0.05', '0.1', '0.25', '0.5', '1.0', '2.5', '+Inf'])
        AS bounds(upper_bound))"""


def bucket_percentile_sql(requests_sql: str, group_cols: str) -> str:
    """Return SQL for each group's `request_count` and `p95_seconds`, based on latency buckets."""
    return f"""(
        SELECT {group_cols}, request_count, IF(isinf(high), low,
            low + (high - low) * (19 * request_count / 20 - below) / (reached - below))
            AS p95_seconds
        FROM (
            SELECT {group_cols}, low, high, count(latency_seconds) AS request_count,
                count(*) FILTER (latency_seconds <= high) AS reached,
                count(*) FILTER (latency_seconds <= low AND low > 0) AS below
            FROM {requests_sql}, {_BUCKETS} GROUP BY ALL
        ) WHERE 20 * reached >= 19 * request_count AND 20 * below < 19 * request_count)"""


def _latest_gauges_sql(samples_sql: str) -> str:
    return f"""(
        SELECT scrape_target, metric, reading, scraped_at, CASE
            WHEN reading >= IF(metric = 'drift_score', 0.15, 0.25) THEN 'red'
            WHEN reading >= 0.1 THEN 'yellow' ELSE 'green' END AS severity
        FROM {samples_sql}
        WHERE metric IN ('drift_score', 'shadow_divergence_rate') AND NOT isnan(reading)
        QUALIFY row_number() OVER (
            PARTITION BY scrape_target, metric ORDER BY scraped_at DESC, reading DESC) = 1)"""


_READINGS = "(SELECT DISTINCT * FROM metric_samples WHERE NOT isnan(reading))"
_SERIES_KEY = "scrape_target, metric, endpoint, tag"
_COUNTER_DELTA = "IF(reading < earlier, reading, reading - earlier)"
_ORDERED_READINGS = f"""(
    SELECT *, lag(reading) OVER series AS earlier, lead(reading) OVER series IS NULL AS is_last
    FROM {_READINGS} WINDOW series AS (PARTITION BY {_SERIES_KEY} ORDER BY scraped_at))"""

REQUEST_COUNTS_SQL = f"""
SELECT IF(endpoint IS NULL, 'total', IF(status_code IS NULL, 'endpoint', 'status')) AS level_name,
    endpoint, status_code, count(*) AS request_count
FROM {SERVED_REQUESTS} GROUP BY ROLLUP (endpoint, status_code)
"""

DAILY_PREDICTIONS_SQL = f"""
SELECT event_date, prediction, IF(prediction = 1, '>50K', '<=50K') AS income_label, request_count,
    request_count / sum(request_count) OVER (PARTITION BY event_date) AS day_share,
    sum(request_count) OVER (PARTITION BY prediction ORDER BY event_date)::BIGINT AS running_count
FROM (
    SELECT finished_at::DATE AS event_date, prediction, count(*) AS request_count
    FROM {SERVED_REQUESTS} WHERE prediction IS NOT NULL GROUP BY 1, 2
)
"""

LATENCY_BUCKETS_SQL = f"""
SELECT endpoint, upper_bound, count(*) FILTER (latency_seconds <= high) AS bucket_count,
    count(*) AS total_count, sum(latency_seconds) AS total_seconds
FROM {SERVED_REQUESTS}, {_BUCKETS} WHERE latency_seconds IS NOT NULL GROUP BY 1, 2
"""

LATEST_GAUGES_SQL = f"SELECT * FROM {_latest_gauges_sql('metric_samples')}"

COUNTER_TOTALS_SQL = f"""
SELECT metric, endpoint, tag, count(*) FILTER (is_last) AS target_count,
    count(*) FILTER (reading < earlier) AS reset_count, sum(reading) FILTER (is_last) AS last_total,
    last_total + sum(IF(reading < earlier, earlier, 0)) AS lifetime_total
FROM {_ORDERED_READINGS} WHERE metric IN ('request_count_total', 'prediction_total') GROUP BY 1, 2, 3
"""

COUNTER_RATES_SQL = f"""
WITH windowed AS (
    SELECT *, time_bucket(INTERVAL 15 SECONDS, scraped_at) + to_seconds(15 * later) AS window_end
    FROM {_READINGS}, range(5) AS ticks(later)
    WHERE metric = 'request_count_total' AND scraped_at <= window_end
        AND scraped_at > window_end - INTERVAL 60 SECONDS
)
SELECT scrape_target, endpoint, tag AS status_code, window_end, sum({_COUNTER_DELTA}) AS increase,
    increase / epoch(max(scraped_at) - min(scraped_at)) AS per_second
FROM (
    SELECT *, lag(reading) OVER (PARTITION BY {_SERIES_KEY}, window_end ORDER BY scraped_at) AS earlier
    FROM windowed
) GROUP BY 1, 2, 3, 4 HAVING count(*) > 1
"""

FLEET_PERCENTILE_SQL = f"""
WITH sums AS (
    SELECT date_trunc('minute', scraped_at) AS minute_start, endpoint, tag::DOUBLE AS high,
        sum({_COUNTER_DELTA}) AS counted
    FROM {_ORDERED_READINGS} WHERE metric = 'request_latency_seconds_bucket' AND earlier IS NOT NULL
    GROUP BY 1, 2, 3
),
buckets AS (
    SELECT *, max(counted) OVER rising AS reached, lag(high) OVER rising AS low,
        coalesce(max(counted) OVER (rising ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
            AS below,
        max(counted) OVER whole AS request_count, isinf(max(high) OVER whole) AS is_complete
    FROM sums
    WINDOW whole AS (PARTITION BY minute_start, endpoint),
        rising AS (PARTITION BY minute_start, endpoint ORDER BY high)
)
SELECT minute_start, endpoint, request_count, IF(isinf(high), low, coalesce(low, 0)
    + (high - coalesce(low, 0)) * (19 * request_count / 20 - below) / (reached - below))
    AS p95_seconds
FROM buckets WHERE is_complete AND request_count > 0 AND 20 * reached >= 19 * request_count
QUALIFY high = min(high) OVER (PARTITION BY minute_start, endpoint)
"""

DASHBOARD_PANELS_SQL = f"""
WITH {STAGES},
so_far AS (FROM {SERVED_REQUESTS} WHERE finished_at < TIMESTAMP '2025-05-01'),
last_minute AS (FROM so_far WHERE finished_at >= TIMESTAMP '2025-04-30 23:59:00'),
last_hour AS (
    FROM metric_samples
    WHERE scraped_at >= TIMESTAMP '2025-04-30 23:00:00' AND scraped_at < TIMESTAMP '2025-05-01'
)
SELECT metric AS panel, scrape_target AS series, reading, severity FROM {_latest_gauges_sql("last_hour")}
UNION ALL SELECT 'request_rate', endpoint || ' ' || status_code, count(*) / 60, NULL
FROM last_minute GROUP BY 2
UNION ALL SELECT 'latency_p95', endpoint, p95_seconds, NULL
FROM {bucket_percentile_sql("last_minute", "endpoint")}
UNION ALL SELECT 'prediction_distribution', prediction::VARCHAR, count(*), NULL
FROM so_far WHERE prediction IS NOT NULL GROUP BY 2
UNION ALL SELECT 'total_requests', 'total', count(*), NULL FROM so_far HAVING count(*) > 0
UNION ALL SELECT 'model_version', coalesce(max(champion)::VARCHAR, 'none'), 1, NULL
FROM holders WHERE model_name = 'income_model'
"""
